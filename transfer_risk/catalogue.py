"""Registry of built-in reports, keyed by name."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from transfer_risk.detection import queries as detection
from transfer_risk.evaluation import queries as evaluation
from transfer_risk.exploration import queries as exploration
from transfer_risk.features import queries as features
from transfer_risk.graph import queries as graph
from transfer_risk.maintenance import queries as maintenance
from transfer_risk.models import queries as models

Report = Callable[[SparkSession, str], DataFrame]

MODULES = (exploration, features, models, evaluation, detection, graph, maintenance)


def discover_reports(modules: Sequence[ModuleType] = MODULES) -> dict[str, Report]:
    """Return the public functions of the ``queries`` modules, keyed by name.

    Each takes a SparkSession and a directory of Parquet tables.
    """
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if not name.startswith("_")
        and getattr(member, "__module__", None) == module.__name__
    }
