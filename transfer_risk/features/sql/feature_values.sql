-- One row per transfer of `features` and feature.
SELECT transfer_id, split, is_fraud, feature, value
FROM (SELECT transfer_id, split, is_fraud, COLUMNS('amount|^event_[hd]|weekend|_prev|_trans_')::DOUBLE FROM features)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (transfer_id, split, is_fraud))))
