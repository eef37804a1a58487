-- uses: certificate_evidence
SELECT * FROM certificate_evidence WHERE cert_events > 0
