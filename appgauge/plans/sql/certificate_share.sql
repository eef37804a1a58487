-- uses: certificate_evidence
SELECT scope, app, cert, count(*) AS users, cert IN ('0a1b2c3d4e5f6a7b', '(none)') AS is_ok
FROM (SELECT scope, app, coalesce(cert, '(none)') AS cert FROM certificate_evidence)
GROUP BY scope, app, cert
QUALIFY row_number() OVER (PARTITION BY scope, app
  ORDER BY users DESC, cert) <= if(scope = 'final', 12, 10)
