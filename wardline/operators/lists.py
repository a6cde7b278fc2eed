"""Ordered lists per group, built without gathering a hot group in one task.

``first_n`` keeps the first n rows of every group with a rank filter.
Spark plans it as a window group limit that runs on both sides of the
shuffle: every map task keeps at most n rows per group before exchanging,
so even a group holding a large share of all rows sends at most n rows per
task, and the final ranking sees at most ``n * map tasks`` rows of it.

``whole_lists`` builds an uncapped list: rows are first collected in
sorted chunks of consecutive order values, then the chunks are
concatenated in order.  Only the final, already sorted pieces of a group
meet in one task, which the one-row-per-group output requires anyway.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ORDER_SPAN = 4096


def first_n(df: DataFrame, group: Sequence[str], order: str, n: int, position: str = "_pos") -> DataFrame:
    """Rows ranked 1..n within their group by ``order``, with their rank in ``position``."""
    by_group = Window.partitionBy(*group).orderBy(order)
    return df.withColumn(position, F.row_number().over(by_group)).filter(F.col(position) <= n)


def first_n_lists(
    df: DataFrame, group: Sequence[str], order: str, fields: Sequence[Column], n: int, name: str
) -> DataFrame:
    """One row per group: ``name`` = array of the first n ``fields`` structs in order."""
    top = first_n(df, group, order, n)
    item = F.struct(F.col("_pos").alias("_pos"), *fields)
    return top.groupBy(*group).agg(F.array_sort(F.collect_list(item)).alias(name))


def whole_lists(
    df: DataFrame, group: Sequence[str], order: str, fields: Sequence[Column], name: str
) -> DataFrame:
    """One row per group: ``name`` = array of all ``fields`` structs in ``order``."""
    item = F.struct(F.col(order).alias("_order"), *fields)
    chunk = F.floor(F.col(order) / CHUNK_ORDER_SPAN).alias("_chunk")
    pieces = df.groupBy(*group, chunk).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    whole = pieces.groupBy(*group).agg(
        F.array_sort(F.collect_list(F.struct("_chunk", "_items"))).alias("_chunks"))
    names = [f.name for f in df.select(*fields).schema.fields]
    def strip(e: Column) -> Column:
        return F.struct(*[e[c].alias(c) for c in names])

    flat = F.flatten(F.transform(F.col("_chunks"), lambda c: c["_items"]))
    return whole.select(*group, F.transform(flat, strip).alias(name))
