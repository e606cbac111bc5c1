"""Data-quality checks. Each check returns its violating rows; none means a pass.

``check_summary`` computes many checks on one relation in a single aggregation
and returns them as rows of (relation, column_name, check_name, failures).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalekit.schemas import ACCEPTED_FLAT_TYPES


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def values_outside(df: DataFrame, column: str, accepted: Sequence[str] = ACCEPTED_FLAT_TYPES) -> DataFrame:
    """Distinct non-NULL values of ``column`` outside ``accepted``, with their row count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key combinations (NULL equal to NULL) occurring in more than one row."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def check_summary(
    df: DataFrame,
    relation: str,
    not_null: Sequence[str] = (),
    unique: Sequence[str] = (),
    accepted_values: dict[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Failure counts of the declared checks on one relation, one row per check.

    not_null counts NULL rows; unique counts distinct non-NULL values that repeat;
    accepted_values counts distinct non-NULL values outside the list. All NULL
    counts come from one pass over the relation.
    """
    parts: list[DataFrame] = []
    if not_null:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
        stack = ", ".join(f"'{c}', `{c}`" for c in not_null)
        parts.append(
            counts.selectExpr(f"stack({len(not_null)}, {stack}) as (column_name, failures)").select(
                F.lit(relation).alias("relation"), "column_name", F.lit("not_null").alias("check_name"), "failures"
            )
        )
    for c in unique:
        parts.append(
            repeated_values(df, c).agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(relation).alias("relation"), F.lit(c).alias("column_name"), F.lit("unique").alias("check_name"), "failures"
            )
        )
    for c, values in (accepted_values or {}).items():
        parts.append(
            values_outside(df, c, values).agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(relation).alias("relation"),
                F.lit(c).alias("column_name"),
                F.lit("accepted_values").alias("check_name"),
                "failures",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("relation", "column_name", "check_name", F.col("failures").cast("bigint").alias("failures"))
