"""Read and write prediction files: CSV part files, each with the header ``user_id, business_id, prediction``.

Like the input files, they are unquoted CSV, which is splittable but cannot represent a comma or a line break
in an ID. With ``escaped=True``, those characters and the percent sign are percent-encoded.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    try_url_decode,
    url_encode,
)

from starcast.schemas import BUSINESS, PAIR_KEYS, USER
from starcast.sources.csv_lines import parse_decimal
from starcast.sources.filesystem import StoragePath, safe_overwrite_writer

# The header has a space after each comma; the data lines do not.
HEADER = "user_id, business_id, prediction"

# Disable quoting and comments by setting them to characters that never occur within a line.
_KEEP_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_UNQUOTED_CSV_OPTIONS = {
    **_KEEP_WHITESPACE_OPTIONS,
    "quote": "\r",
    "escape": "\r",
    "escapeQuotes": False,
    "comment": "\n",
    "emptyValue": "",
}

_ESCAPES = {"%": "%25", ",": "%2C", "\r": "%0D", "\n": "%0A"}


def has_csv_safe_ids() -> Column:
    """Return a predicate that is true if both IDs can be written without quoting."""
    safe_id_pattern = r"\A[^,\r\n]++\z"
    return col(USER).rlike(safe_id_pattern) & col(BUSINESS).rlike(safe_id_pattern)


def write_predictions(predictions: DataFrame, path: str, escaped: bool = False) -> None:
    """Write ``user_id, business_id, prediction`` rows, overwriting any previous output.

    With a ``predictor`` column, the output is partitioned into ``predictor=<name>`` directories with
    URL-encoded names. Otherwise, a ``seq`` column sorts the rows across part files in filename order.
    """
    predictions = _with_escaped_ids(predictions) if escaped else predictions
    columns = [col(name.strip()).alias(name) for name in HEADER.split(",")]
    if "predictor" in predictions.columns:
        output_df = predictions.select(
            *columns, url_encode("predictor").alias("predictor")
        )
        writer = safe_overwrite_writer(output_df, path).partitionBy("predictor")
    else:
        ordered_df = (
            predictions.orderBy("seq") if "seq" in predictions.columns else predictions
        )
        writer = safe_overwrite_writer(ordered_df.select(columns), path)
    writer.options(header=True, **_UNQUOTED_CSV_OPTIONS).format("csv").save()


def read_predictions(
    spark: SparkSession, path: str, escaped: bool = False
) -> DataFrame:
    """Read ``predictor, user_id, business_id, prediction`` rows. ``predictor`` is empty for unpartitioned data."""
    if not any(
        name.startswith("predictor=") for name in StoragePath(spark, path).names()
    ):
        return _read_numeric_rows(spark, path, "prediction", escaped).select(
            lit("").alias("predictor"), "*"
        )
    df = _read_numeric_rows(spark, path, "prediction", escaped, "predictor")
    return df.select(
        coalesce(try_url_decode("predictor"), lit("")).alias("predictor"),
        *PAIR_KEYS,
        "prediction",
    )


def write_labels(labels: DataFrame, path: str, escaped: bool = False) -> None:
    """Write a validation file of ``user_id,business_id,stars`` in place of earlier output."""
    labels = _with_escaped_ids(labels) if escaped else labels
    writer = safe_overwrite_writer(labels.select(*PAIR_KEYS, "stars"), path)
    writer.options(header=True, **_UNQUOTED_CSV_OPTIONS).format("csv").save()


def read_labels(spark: SparkSession, path: str, escaped: bool = False) -> DataFrame:
    """``user_id, business_id, stars`` for the lines of a validation file that carry a label."""
    return _read_numeric_rows(spark, path, "stars", escaped)


def _with_escaped_ids(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: _replace_all(col(name), _ESCAPES.items()) for name in PAIR_KEYS}
    )


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def _read_numeric_rows(
    spark: SparkSession, path: str, value_col: str, escaped: bool, *partition_cols: str
) -> DataFrame:
    """Read the rows whose third field is numeric. This also drops headers, regardless of their spelling."""
    schema = ", ".join(
        f"{name} string" for name in (*PAIR_KEYS, value_col, *partition_cols)
    )
    raw_df = spark.read.schema(schema).options(**_UNQUOTED_CSV_OPTIONS).csv(path)
    unescapes = (
        [(code, character) for character, code in reversed(_ESCAPES.items())]
        if escaped
        else []
    )
    id_cols = {
        name: _replace_all(coalesce(name, lit("")), unescapes) for name in PAIR_KEYS
    }
    return raw_df.withColumns(
        {**id_cols, value_col: parse_decimal(col(value_col))}
    ).dropna(subset=[value_col])
