-- uses: widget_rows
WITH pairs AS (
  SELECT app, widget_no, user_pseudo_id,
    CASE WHEN spec.param IS NULL THEN ''
      WHEN spec.split <> '' THEN split_part(coalesce(own.as_text, ''), spec.split, 1)
      ELSE coalesce(own.as_text, '(none)') END AS param_value,
    coalesce(CASE spec.dim WHEN 'install_source' THEN install_source WHEN 'country' THEN country
      WHEN 'os_version' THEN os_version WHEN 'cert' THEN apk_cert END, '(none)') AS dim_value
  FROM widget_rows WHERE spec.kind = 'crosstab'
), shown AS (
  SELECT app, widget_no, param_value, dim_value, count(*) AS events,
    count(DISTINCT user_pseudo_id) AS users
  FROM pairs GROUP BY app, widget_no, param_value, dim_value
  QUALIFY row_number() OVER (PARTITION BY app, widget_no
    ORDER BY count(*) DESC, param_value, dim_value) <= 60
)
SELECT *, events / sum(events) OVER (PARTITION BY app, widget_no) AS share_of_shown FROM shown
