-- uses: widget_rows
WITH shown AS (
  SELECT app, widget_no,
    coalesce(CASE WHEN spec.as_number THEN own.as_integer::VARCHAR ELSE own.as_text END,
      '(none)') AS param_value,
    count(*) AS events, count(DISTINCT user_pseudo_id) AS users
  FROM widget_rows WHERE spec.kind = 'breakdown' GROUP BY app, widget_no, param_value
  QUALIFY row_number() OVER (PARTITION BY app, widget_no ORDER BY count(*) DESC, param_value) <= 25
)
SELECT *, events / sum(events) OVER (PARTITION BY app, widget_no) AS share_of_shown FROM shown
