-- Every event with the mask of the ladder stages it logs and the highest spine stage among them.
-- uses: flat_events, ladder_stages
SELECT e.*, coalesce(logged.mask, 0) AS stages, coalesce(logged.far, -1) AS spine_stage
FROM flat_events e, LATERAL (
  SELECT bit_or(1::BIGINT << stage_no) AS mask, max(stage_no) FILTER (stage_no <= 22) AS far
  FROM ladder_stages
  WHERE CASE WHEN stage_no BETWEEN 16 AND 21 THEN e.event_name = 'class_up'
    AND e.level >= stage_no - 14
    WHEN stage_no = 25 THEN e.event_name = 'ad_impression' AND e.result = 'earned'
    ELSE e.event_name = 'onb_step' AND e.step = stage END) logged
