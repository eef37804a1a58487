-- uses: all_signups, live_builds
SELECT s.* EXCLUDE (has_stayed) FROM all_signups s JOIN live_builds USING (app, version)
WHERE country <> '' AND is_live
