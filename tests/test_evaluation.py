"""Check curves, metrics, thresholds and calibration against hand-computed or brute-force results on small inputs."""

import math
import random
from statistics import fmean, variance

import pytest

from tests.support import assert_same_rows, collect_rows, table
from transfer_risk.evaluation.calibration import (
    calibrate,
    fit_isotonic,
    reliability_curve,
)
from transfer_risk.evaluation.curves import precision_recall_curve, roc_curve
from transfer_risk.evaluation.estimates import (
    NUM_BIN_EDGES,
    estimate_ranking_metrics,
    score_histogram,
)
from transfer_risk.evaluation.metrics import (
    THRESHOLD_METRICS,
    confusion_matrix,
    ranking_metrics,
    roc_auc_intervals,
)
from transfer_risk.evaluation.sweep import sweep_thresholds
from transfer_risk.evaluation.thresholds import (
    choose_thresholds,
    choose_max_savings_threshold,
)
from transfer_risk.settings import THRESHOLD_METHODS

GROUPS = ["model_name"]
SCORES = [
    (0.9, 1),
    (0.8, 1),
    (0.7, 0),
    (0.7, 1),
    (0.5, 0),
    (0.4, 0),
    (0.3, 1),
    (0.1, 0),
]
INVALID_SCORES = [(None, 1), (math.nan, 0), (math.inf, 1), (0.6, None), (0.6, 2)]


def make_scores_df(spark, labeled_scores, name="m"):
    rows = [
        (name, transfer_id, score, label)
        for transfer_id, (score, label) in enumerate(labeled_scores)
    ]
    return table(
        spark, "model_name string, transfer_id bigint, score double, is_fraud int", rows
    )


def make_sweep_points(spark, labeled_scores):
    return sweep_thresholds(
        make_scores_df(spark, labeled_scores + INVALID_SCORES), GROUPS
    )


def get_thresholds_by_method(spark, labeled_scores, **options):
    thresholds_df = choose_thresholds(
        make_sweep_points(spark, labeled_scores), GROUPS, THRESHOLD_METHODS, **options
    )
    return dict(thresholds_df.select("method", "threshold").collect())


def test_precision_recall_curve(spark):
    assert_same_rows(
        precision_recall_curve(make_sweep_points(spark, SCORES), []),
        [
            (None, 0, 0, 1.0, 0.0),
            (0.9, 1, 0, 1.0, 0.25),
            (0.8, 2, 0, 1.0, 0.5),
            (0.7, 3, 1, 0.75, 0.75),
            (0.5, 3, 2, 0.6, 0.75),
            (0.4, 3, 3, 0.5, 0.75),
            (0.3, 4, 3, 4 / 7, 1.0),
            (0.1, 4, 4, 0.5, 1.0),
        ],
    )


def test_roc_curve_drops_only_redundant_points(spark, either_size):
    thresholds = {
        row.threshold
        for row in roc_curve(make_sweep_points(spark, SCORES), GROUPS).collect()
    }
    assert thresholds == {None, 0.9, 0.8, 0.7, 0.4, 0.3, 0.1}


def test_ranking_metrics(spark):
    average_precision = (1 + 1 + 3 / 4 + 4 / 7) / 4
    assert_same_rows(
        ranking_metrics(make_sweep_points(spark, SCORES), GROUPS),
        [("m", 8, 4, 0.78125, average_precision)],
    )


def test_each_method_selects_expected_threshold(spark):
    assert get_thresholds_by_method(spark, SCORES) == {
        "max_precision_at_recall": 0.7,
        "distance_to_line": 0.3,
        "distance_to_ideal": 0.7,
    }


def test_ties_are_broken_by_lowest_threshold(spark):
    assert (
        get_thresholds_by_method(spark, SCORES, min_recall=0.25)[
            "max_precision_at_recall"
        ]
        == 0.8
    )


def test_unreachable_min_recall_falls_back_to_highest_recall(spark):
    assert (
        get_thresholds_by_method(spark, SCORES, min_recall=1.5)[
            "max_precision_at_recall"
        ]
        == 0.1
    )


def test_distance_to_line_selects_top_score_when_its_label_is_negative(spark):
    assert (
        get_thresholds_by_method(spark, [(0.95, 0), *SCORES])["distance_to_line"]
        == 0.95
    )


def test_scores_without_fraud(spark):
    negatives = [(score, 0) for score, _ in SCORES]
    assert set(get_thresholds_by_method(spark, negatives).values()) == {0.1}
    assert_same_rows(
        ranking_metrics(make_sweep_points(spark, negatives), GROUPS),
        [("m", 8, 0, None, 0.0)],
    )


def test_rejects_unknown_threshold_method(spark):
    with pytest.raises(ValueError, match="unknown threshold method"):
        choose_thresholds(make_sweep_points(spark, SCORES), GROUPS, ["best_f1"])


def test_confusion_matrix_rates_with_extreme_class_imbalance(spark):
    counts_df = table(
        spark,
        "alert boolean, pos bigint, neg bigint",
        [(True, 330, 75), (False, 16, 410_233)],
    )
    (rates,) = collect_rows(
        confusion_matrix(counts_df, [], "alert").select(*THRESHOLD_METRICS)
    )
    assert rates == pytest.approx((0.814815, 0.953757, 0.878828, 0.000986), abs=5e-7)


def test_isotonic_calibration_matches_max_min_formula(spark, either_size):
    rng = random.Random(0)
    train_scores = [
        (score, int(rng.random() < score))
        for score in (rng.randrange(5, 36) / 40 for _ in range(300))
    ]
    knots = sorted({score for score, _ in train_scores})

    def mean_label(low, high):
        labels = [label for score, label in train_scores if low <= score <= high]
        return sum(labels) / len(labels)

    def predict_probability(score):
        knot = max((knot for knot in knots if knot <= score), default=knots[0])
        return max(
            min(mean_label(low, high) for high in knots if high >= knot)
            for low in knots
            if low <= knot
        )

    test_scores = [(step / 80, None) for step in range(-2, 83)]
    scores_df = make_scores_df(spark, [*test_scores, (math.nan, 1)]).union(
        make_scores_df(spark, [(0.5, 1)], name="unfitted")
    )
    calibrated_df = calibrate(
        scores_df,
        fit_isotonic(make_scores_df(spark, train_scores + INVALID_SCORES), GROUPS),
        GROUPS,
    )
    expected = [
        ("unfitted", 0.5, None),
        *[("m", score, predict_probability(score)) for score, _ in test_scores],
    ]
    assert_same_rows(
        calibrated_df.select("model_name", "score", "probability"), expected
    )


def test_estimates_are_accurate_for_rare_fraud_skewed_scores_and_ties(spark):
    df = spark.range(150_000).selectExpr(
        "id AS transfer_id", "rand(1) AS luck", "rand(2) AS noise"
    )
    df = df.selectExpr(
        "transfer_id",
        """stack(5, 'near zero', int(luck < 0.1), pow(noise, IF(luck < 0.1, 3, 30)) * 1e-12,
                    'near one', int(luck < 0.1), 1 - pow(noise, IF(luck < 0.1, 4, 1)) * 1e-7,
                    'rare', int(luck < 0.0005), noise + IF(luck < 0.0005, 0.4, 0),
                    'tied', int(luck < 0.3), round(noise - luck, 1),
                    'no fraud', 0, noise) AS (model_name, is_fraud, score)""",
    )
    histogram_df = spark.createDataFrame(score_histogram(df, GROUPS).toArrow())
    assert (
        max(num_bins for _, num_bins in histogram_df.groupBy(*GROUPS).count().collect())
        <= 2 * NUM_BIN_EDGES + 1
    )
    exact_metrics = sorted(
        ranking_metrics(sweep_thresholds(df, GROUPS), GROUPS).collect()
    )
    for estimate, exact in zip(
        sorted(estimate_ranking_metrics(histogram_df, GROUPS).collect()),
        exact_metrics,
        strict=True,
    ):
        assert estimate[:3] == exact[:3]
        assert estimate.roc_auc_estimate == pytest.approx(exact.roc_auc, abs=0.001)
        assert estimate.average_precision_estimate == pytest.approx(
            exact.average_precision, abs=0.01
        )


def test_roc_auc_interval_matches_pairwise_calculation(spark):
    positive_scores, negative_scores = (
        [score for score, label in SCORES if label == target_label]
        for target_label in (1, 0)
    )
    concordance = [
        [(pos > neg) + (pos == neg) / 2 for neg in negative_scores]
        for pos in positive_scores
    ]
    auc = fmean(map(fmean, concordance))
    std_error = math.sqrt(
        variance(map(fmean, concordance)) / 4
        + variance(map(fmean, zip(*concordance))) / 4
    )
    (actual,) = roc_auc_intervals(make_sweep_points(spark, SCORES), GROUPS).collect()
    assert actual[1:] == pytest.approx(
        (8, 4, auc, std_error, auc - 1.959964 * std_error, 1.0)
    )


def test_reliability_curve_matches_hand_computed_values(spark):
    bins_df = reliability_curve(
        make_scores_df(
            spark, [(0.1, 0), (0.3, 1), (0.5, 0), (1.0, 1), *INVALID_SCORES]
        ),
        GROUPS,
        bins=2,
    )
    assert_same_rows(
        bins_df, [("m", 0, 2, 0.2, 0.5, 0.25), ("m", 1, 2, 0.75, 0.5, 0.125)]
    )


@pytest.mark.parametrize(
    ("review_cost", "expected"),
    [
        (10, (0.3, 7, 4, 1440.0, 1370.0)),
        (100, (0.7, 4, 3, 1400.0, 1000.0)),
        (2000, (math.inf, 0, 0, 0.0, 0.0)),
    ],
)
def test_max_savings_threshold_can_suppress_all_alerts(spark, review_cost, expected):
    amounts = enumerate([1000.0, math.nan, 9999.0, 400.0, 5.0, 5.0, 40.0, 5.0])
    transfers_df = table(spark, "transfer_id bigint, amount double", amounts)
    assert_same_rows(
        choose_max_savings_threshold(
            make_scores_df(spark, SCORES), transfers_df, review_cost
        ),
        [("m", *expected)],
    )
