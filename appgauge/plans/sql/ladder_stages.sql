-- The ladder's stages by number; 0 to 22 are the spine.
SELECT (generate_subscripts(names, 1) - 1)::INT AS stage_no, unnest(names) AS stage
FROM (SELECT ['new_game', 'intro_done', 'dev_concept', 'dev_design', 'dev_prototype', 'dev_alpha',
  'dev_beta', 'dev_launch', 'first_ops', 'property_1', 'property_2', 'property_3', 'property_4',
  'property_5', 'game_sale', 'first_donate', 'class2', 'class3', 'class4', 'class5', 'class6',
  'class7', 'first_rebirth', 'first_manager', 'first_finance', 'first_ad'] AS names)
