"""Automatic detection of extra numeric transfer columns to use as features."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from transfer_risk.functions.values import finite_or_null
from transfer_risk.sources.tables import TRANSFER_COLUMNS

# Numeric columns that are not features: IDs, the label, line numbers and auto-named index columns.
NON_FEATURE_PATTERN = re.compile(
    r"(?i:(.*[\W_])?id|is_?fraud|file_line|_c\d+|unnamed: \d+|__index_level_\d+__|)|.*[a-z]I[Dd]"
)

# Columns added during scoring, and SQL keywords that would not parse as column names.
RESERVED_NAMES = (
    "log_odds",
    "score",
    "flagged",
    "null",
    "true",
    "false",
    "case",
    "not",
    "distinct",
    "all",
)


def with_extra_features(transfers: DataFrame, taken: Collection[str]) -> DataFrame:
    """Select the standard columns, followed by each extra numeric feature as a finite double or null.

    Column names are sanitised by replacing special characters with ``_``. A name is prefixed with ``extra_``
    if it is reserved, already used, listed in ``taken`` or does not start with a letter.
    """
    used_names = {*TRANSFER_COLUMNS, *RESERVED_NAMES, *taken}
    extra_exprs = []
    for field in transfers.schema:
        is_feature = isinstance(
            field.dataType, NumericType
        ) and not NON_FEATURE_PATTERN.fullmatch(field.name)
        if is_feature and field.name not in TRANSFER_COLUMNS:
            name = re.sub(r"[^A-Za-z0-9_]+", "_", field.name)
            while name.lower() in used_names or not name[0].isalpha():
                name = f"extra_{name}"
            used_names.add(name.lower())
            extra_exprs.append(
                f"{finite_or_null(f'double(`{field.name.replace("`", "``")}`)')} AS {name}"
            )
    return transfers.selectExpr(*TRANSFER_COLUMNS, *extra_exprs)
