WITH scores AS ${usable_scores}
SELECT * FROM ${threshold_choices} WHERE method = 'distance_to_line'
