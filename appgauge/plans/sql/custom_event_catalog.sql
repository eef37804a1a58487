-- The names left out are those of the events that the analytics SDK logs by itself.
-- uses: event_catalog
SELECT * FROM event_catalog WHERE event_name NOT IN (
  'screen_view', 'user_engagement', 'session_start', 'first_open', 'app_remove',
  'firebase_campaign', 'os_update', 'app_update', 'app_clear_data', 'ad_impression',
  'in_app_purchase', 'notification_receive', 'notification_open', 'notification_dismiss',
  'notification_foreground', 'first_visit', 'page_view', 'dynamic_link_first_open',
  'dynamic_link_app_open', 'app_exception'
)
