"""Read directories of CSV exports in which column order varies by file and records may be malformed.

Spark's CSV source applies one header to all files, drops line numbers and silently repairs malformed
quoting. The files are therefore read with the text source, then split and validated with built-in SQL
functions. Every record is either cast to typed columns or quarantined with its location and the reason.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from transfer_risk.functions.values import aliased_columns
from transfer_risk.operators.joins import lookup_join
from transfer_risk.operators.sizes import materialize_if_large
from transfer_risk.sources.hidden_files import list_hidden_exports, read_hidden_lines
from transfer_risk.sources.scratch import materialize


class FieldFormat(NamedTuple):
    """A field's data type, the regex its entire text must match, and the SQL template that converts it."""

    data_type: str
    pattern: str | None
    conversion: str

    def fits(self, value_expr: str) -> str:
        return rf"{value_expr} RLIKE r'\A(?:{self.pattern})\z'"


TEXT = FieldFormat("string", None, "{}")
TIME = FieldFormat(
    "timestamp",
    r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?[+-]\d\d:\d\d",
    "try_cast({} AS timestamp)",
)
ISO_TIME = TIME._replace(
    pattern=r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?([+-]\d\d:\d\d|Z)"
)
NUMBER = FieldFormat(
    "double", r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN", "try_cast({} AS double)"
)
INTEGER = FieldFormat("bigint", r"[+-]?\d+", "try_cast({} AS bigint)")
FLAG = FieldFormat("boolean", r"(?i)0|1|false|true", "try_cast({} AS boolean)")
LABEL = FieldFormat("int", FLAG.pattern, f"int({FLAG.conversion})")


class Field(NamedTuple):
    header: str
    column: str
    form: FieldFormat


@dataclass(frozen=True)
class Export:
    """The declared schema of an export: the fields to select by header name, and whether to keep extra columns."""

    fields: tuple[Field, ...]
    keeps_extras: bool = False

    @property
    def schema(self) -> str:
        """The output schema of ``parse_lines`` as a DDL string."""
        fields_ddl = ", ".join(
            f"{field.column} {field.form.data_type}" for field in self.fields
        )
        rejection_ddl = "reason string, line_text string, header string"
        return f"file_name string, file_line bigint, line_id bigint, {fields_ddl}, extras {_EXTRAS_TYPE}, {rejection_ddl}"


TRANSFER_EXPORT = Export(
    (
        Field("UserID", "user_id", TEXT),
        Field("EventTime", "event_time", TIME),
        Field("RecipientID", "recipient_id", TEXT),
        Field("Amount", "amount", NUMBER),
        Field("Currency", "currency", TEXT),
        Field("IsFraud", "is_fraud", LABEL),
    ),
    keeps_extras=True,
)
CARD_EXPORT = Export(
    (
        Field("UserID", "user_id", TEXT),
        Field("EventTime", "event_time", TIME),
        Field("MerchantID", "merchant_id", INTEGER),
        Field("MerchantType", "merchant_type", TEXT),
        Field("Amount", "amount", NUMBER),
        Field("Country", "country", TEXT),
        Field("TransactionSuccessful", "transaction_successful", FLAG),
    )
)

_EXTRAS_TYPE = "array<struct<name: string, value: string>>"

# Matches one field and its trailing comma. The field is either quoted, with inner quotes doubled, or has no quotes.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+),'


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read lines from the plain or compressed files at ``path`` using ``spark.read`` or ``spark.readStream``.

    Streaming reads accept files of any age, overriding Spark's one-week default. Batch reads also include
    the files found by ``list_hidden_exports``, which streaming reads cannot.
    """
    lines_df = (
        reader.option("maxFileAge", "100000d")
        .text(path, lineSep="\n")
        .selectExpr(
            "_metadata.file_name AS escaped_name",
            "_metadata.file_path AS file_path",
            "_metadata.file_block_start AS block_start",
            "value",
        )
    )
    hidden_uris = (
        [] if lines_df.isStreaming else list_hidden_exports(lines_df.sparkSession, path)
    )
    return (
        lines_df.unionByName(read_hidden_lines(lines_df.sparkSession, hidden_uris))
        if hidden_uris
        else lines_df
    )


def parse_lines(
    lines_df: DataFrame, export: Export, iso_times: bool = False
) -> DataFrame:
    """Parse the output of ``read_lines`` into one row per record, with the columns of ``export.schema``.

    ``file_line`` starts at 1 for the header, and ``line_id`` increases across all files in name order. Accepted
    records have typed values and a null ``reason``; rejected records have a reason, the raw text and the header.
    Empty lines are skipped, empty fields and NaN become null, and whitespace is not trimmed. With ``iso_times``,
    timestamps may also use a ``T`` separator and a ``Z`` offset.
    """
    return _parse_and_validate(
        _number_lines(lines_df, export).filter("file_line > 1 AND line_text <> ''"),
        export,
        iso_times,
    )


def reparse_rejected(
    rejected_df: DataFrame, export: Export, iso_times: bool = False
) -> DataFrame:
    """Parse and validate records that ``parse_lines`` previously rejected."""
    lines_df = rejected_df.select(
        "file_name", "file_line", "line_id", "line_text", "header"
    )
    return _parse_and_validate(_with_header_layout(lines_df, export), export, iso_times)


def _with_header_layout(df: DataFrame, export: Export) -> DataFrame:
    """Add the header's column count (``width``), 1-based declared field positions (``places``) and ``other_names``."""
    names_expr = f"coalesce(transform({_split_fields_sql('header')}, name -> {_unquote_sql('name')}), array())"
    declared_names = [f"'{field.header}'" for field in export.fields]
    indexed_names_expr = (
        "transform(names, (name, place) -> struct(name AS name, place AS place))"
    )
    return df.selectExpr("*", f"{names_expr} AS names").selectExpr(
        *df.columns,
        "size(names) AS width",
        f"array({', '.join(f'array_position(names, {name})' for name in declared_names)}) AS places",
        f"filter({indexed_names_expr}, other -> other.name NOT IN ('', {', '.join(declared_names)})) AS other_names",
    )


def _parse_and_validate(
    lines_df: DataFrame, export: Export, iso_times: bool
) -> DataFrame:
    text_exprs, value_exprs, error_cases = [], [], []
    for i, (_, column, field_format) in enumerate(export.fields):
        field_format = ISO_TIME if iso_times and field_format is TIME else field_format
        text_exprs.append(
            f"nullif({_unquote_sql(f'get(fields, int(places[{i}]) - 1)')}, '') AS {column}_text"
        )
        value_expr = field_format.conversion.format(f"{column}_text")
        if field_format.pattern:
            value_expr = (
                f"IF({field_format.fits(f'{column}_text')}, {value_expr}, NULL)"
            )
            error_cases.append(
                f"WHEN {column}_text IS NOT NULL AND {column} IS NULL THEN 'bad_{column}'"
            )
        value_exprs.append(f"{value_expr} AS {column}")
    reason_expr = f"""CASE WHEN array_contains(places, 0) THEN 'missing_column'
                      WHEN fields IS NULL THEN 'broken_quoting'
                      WHEN size(fields) <> width THEN 'wrong_field_count'
                      {" ".join(error_cases)} END"""
    extra_lambda = f"other -> struct(other.name AS name, nullif({_unquote_sql('fields[other.place]')}, '') AS value)"
    extras_expr = f"IF(reason IS NULL AND size(other_names) > 0, transform(other_names, {extra_lambda}), NULL)"
    return (
        lines_df.selectExpr("*", f"{_split_fields_sql('line_text')} AS fields")
        .selectExpr("*", *text_exprs)
        .selectExpr("*", *value_exprs)
        .selectExpr("*", f"{reason_expr} AS reason")
        .selectExpr(
            "file_name",
            "file_line",
            "line_id",
            *[_value_if_accepted_sql(field) for field in export.fields],
            f"CAST({extras_expr if export.keeps_extras else 'NULL'} AS {_EXTRAS_TYPE}) AS extras",
            "reason",
            *[
                f"IF(reason IS NULL, NULL, {column}) AS {column}"
                for column in ("line_text", "header")
            ],
        )
    )


def _value_if_accepted_sql(field: Field) -> str:
    value_expr = (
        f"nanvl({field.column}, NULL)" if field.form is NUMBER else field.column
    )
    return f"IF(reason IS NULL, {value_expr}, NULL) AS {field.column}"


def _split_fields_sql(line: str) -> str:
    """Build SQL that splits a line into fields, keeping their quotes, or returns null if the quoting is malformed."""
    return rf"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                     WHEN {line} || ',' RLIKE r'\A(?:{_FIELD_PATTERN})++\z'
                         THEN regexp_extract_all({line} || ',', r'{_FIELD_PATTERN}') END"""


def _unquote_sql(field: str) -> str:
    return f"""IF(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def _number_lines(lines_df: DataFrame, export: Export) -> DataFrame:
    """Add line numbers and each file's header layout, using a single join and without sorting the lines.

    Each task assigns a counter to the lines of its file block as it reads them. The counters are materialized
    with the lines because another scan might split the files differently; this also lets a large compressed
    file be parsed in parallel. Candidate headers are stored in a separate column to avoid rescanning the text.
    The window functions process only one row per block, that is, one per input split.
    """
    indexed_df = materialize(
        lines_df.selectExpr(
            "* EXCEPT (value)",
            r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
            f"IF(block_start = 0 AND contains(line_text, '{export.fields[0].header}'), line_text, NULL) AS header",
            "xxhash64(file_path, block_start) AS block",
            "monotonically_increasing_id() AS counter",
        )
    )
    file_window = "PARTITION BY file_path ORDER BY block_start"
    global_window = "ORDER BY file_name, file_path, block_start"
    preceding_lines_sql = "coalesce(sum(lines) OVER ({} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    block_keys = ["block", "escaped_name", "file_path", "block_start"]
    blocks_df = (
        indexed_df.groupBy(*block_keys, "header")
        .agg(*aliased_columns(lines="count(*)", first_counter="min(counter)"))
        .groupBy(*block_keys)
        .agg(
            *aliased_columns(
                lines="sum(lines)",
                first_counter="min(first_counter)",
                header="min_by(header, first_counter)",
            )
        )
        .selectExpr("*", "url_decode(replace(escaped_name, '+', '%2B')) AS file_name")
        .selectExpr(
            "block",
            "file_name",
            f"first(header) OVER ({file_window}) AS header",
            f"{preceding_lines_sql.format(file_window)} - first_counter + 1 AS file_offset",
            f"{preceding_lines_sql.format(global_window)} - first_counter AS folder_offset",
        )
    )
    layouts_df = materialize_if_large(_with_header_layout(blocks_df, export))
    return lookup_join(
        indexed_df.select("block", "counter", "line_text"),
        layouts_df,
        ["block"],
        ["counter"],
    ).selectExpr(
        "*", "file_offset + counter AS file_line", "folder_offset + counter AS line_id"
    )
