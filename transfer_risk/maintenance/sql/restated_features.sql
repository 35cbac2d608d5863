WITH corrected AS ${corrected_transfers}
SELECT * FROM (WITH transfers AS (SELECT * FROM corrected) SELECT * FROM ${feature_table})
