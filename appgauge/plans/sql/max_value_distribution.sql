-- uses: widget_rows
SELECT app, widget_no, max_value, count(*) AS users FROM (
  SELECT app, widget_no, max(own.as_integer) AS max_value FROM widget_rows
  WHERE spec.kind = 'maxval' AND user_pseudo_id IS NOT NULL GROUP BY app, widget_no, user_pseudo_id)
WHERE max_value IS NOT NULL GROUP BY ALL
