"""Aggregate expressions shared by all reports. Amounts are expected to be finite or null."""

from transfer_risk.functions.values import IS_LABELLED

FRAUD_COUNT = "count_if(is_fraud = 1)"
FRAUD_RATE = f"try_divide({FRAUD_COUNT}, count_if({IS_LABELLED}))"
SUCCESS_RATE = "avg(int(transaction_successful))"
AMOUNT_SUM = "coalesce(sum(amount), 0D)"

AMOUNT_STATISTICS = {
    "amount_mean": "avg(amount)",
    "amount_std": "stddev_samp(amount)",
    "amount_min": "min(amount)",
    "amount_max": "max(amount)",
    "amount_sum": AMOUNT_SUM,
}
