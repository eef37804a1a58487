-- The registry without the apps in review.
SELECT * FROM app_registry WHERE NOT coalesce(in_review, false)
