WITH history AS ${transfers_with_history}
SELECT * FROM ${features_from_history}
