-- Every game's declared funnel steps.
SELECT * FROM (SELECT app, generate_subscripts(funnel_steps, 1)::INT AS step_no,
  unnest(funnel_steps) AS spec FROM app_registry) WHERE spec IS NOT NULL
