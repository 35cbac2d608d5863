"""Curves, metrics, thresholds and calibration for any table with ``score`` and ``is_fraud``."""
