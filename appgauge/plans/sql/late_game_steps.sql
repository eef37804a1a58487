-- The late game's steps: the event of each and, for the first actions, the step it carries.
SELECT * FROM (VALUES (0, 'city_enter', 'city_enter'), (1, 'first_conquer', 'city_onb_step'),
  (2, 'first_upgrade', 'city_onb_step'), (3, 'first_rent', 'city_onb_step'),
  (4, 'first_event', 'city_onb_step'), (5, 'city_complete', 'city_complete')) steps(number, label,
  event)
