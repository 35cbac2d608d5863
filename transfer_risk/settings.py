"""Pipeline configuration and defaults."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

THRESHOLD_METHODS = ("max_precision_at_recall", "distance_to_line", "distance_to_ideal")
MIN_RECALL = 0.7

# Minimum score that triggers an alert when no threshold has been selected for the scorer.
ALERT_THRESHOLD = 0.5


def check_threshold_method(method: str) -> None:
    if method not in THRESHOLD_METHODS:
        raise ValueError(
            f"unknown threshold method {method!r}; use one of {', '.join(THRESHOLD_METHODS)}"
        )


@dataclass(frozen=True)
class Periods:
    """Cutoff timestamps for the warm-up, training and validation periods, and the bank's time zone.

    A row exactly on a cutoff belongs to the later period. ``zone`` is a UTC offset or region ID
    used to derive hours, weekdays and dates, regardless of the Spark session time zone.
    """

    warmup_end: datetime = datetime.fromisoformat("2021-02-01 00:00:00+03:00")
    train_end: datetime = datetime.fromisoformat("2021-03-01 00:00:00+03:00")
    val_end: datetime = datetime.fromisoformat("2021-03-16 00:00:00+03:00")
    zone: str = "+03:00"

    def __post_init__(self) -> None:
        if any(
            cutoff.utcoffset() is None
            for cutoff in (self.warmup_end, self.train_end, self.val_end)
        ):
            raise ValueError("every cut-off needs a UTC offset")
        if not self.warmup_end <= self.train_end <= self.val_end:
            raise ValueError(
                "the cut-offs must be in order: warm-up, training, validation"
            )


@dataclass(frozen=True)
class TrainingConfig:
    """Classifier hyperparameters and alert threshold selection settings.

    ``c`` is the inverse L2 regularization strength, and ``fill_value`` is used to impute missing features.
    """

    c: float = 1.0
    max_iterations: int = 1000
    fill_value: float = 0.0
    threshold_method: str = "distance_to_line"
    min_recall: float = MIN_RECALL

    def __post_init__(self) -> None:
        check_threshold_method(self.threshold_method)
        if self.c <= 0:
            raise ValueError("c must be positive")
