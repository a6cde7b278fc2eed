"""Profiles of the exports: fill rates and referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_fill(df: DataFrame, table: str) -> DataFrame:
    """(table, column, rows, non_null, fill_rate) for every column, in one scan."""
    counts = df.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(df.columns)])
    stack = ", ".join(f"'{c}', n{i}" for i, c in enumerate(df.columns))
    return counts.selectExpr(f"stack({len(df.columns)}, {stack}) AS (column, non_null)", "rows").select(
        F.lit(table).alias("table"), "column", "rows", "non_null",
        F.when(F.col("rows") > 0, F.col("non_null") / F.col("rows")).alias("fill_rate"))


def reference_check(source: DataFrame, key: str, target: DataFrame, target_key: str, name: str) -> DataFrame:
    """(reference, rows, null_refs, unmatched) of ``source.key`` against ``target.target_key``.

    The source is first reduced to one row per key value (a partial
    aggregation, so a heavily used key costs one row), then matched against
    the target's distinct keys.
    """
    per_key = source.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    known = target.select(F.col(target_key).alias("_key")).filter(F.col("_key").isNotNull()).distinct()
    flagged = per_key.join(known.withColumn("_known", F.lit(True)), "_key", "left")
    return flagged.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_n"))), F.lit(0)).alias("null_refs"),
        F.coalesce(F.sum(F.when(F.col("_key").isNotNull() & F.col("_known").isNull(), F.col("_n"))),
                   F.lit(0)).alias("unmatched"),
    ).select(F.lit(name).alias("reference"), "rows", "null_refs", "unmatched")
