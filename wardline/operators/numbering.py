"""Gap-free numbering in a global order without a single-task window.

``number_rows`` sorts with a range partitioning (the sort key is sampled, so
partitions are balanced even when one patient holds many records), cuts the
lineage by writing the sorted rows to the checkpoint folder, counts the rows of every partition,
prefix-sums that per-partition table and adds each row's position inside
its partition.  Positions come from ``monotonically_increasing_id``, which
encodes the partition index in its upper bits.

``running_distinct_count`` turns "distinct keys seen so far" into a running
sum of first-sight flags, computed per block of consecutive numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.session import materialize

_PART, _POS, _N, _OFFSET = "_part", "_pos", "_n", "_offset"

# Rows per block of the running distinct count; the per-block offsets table
# has one row per block, which keeps its broadcast small.
COUNTER_BLOCK = 1_000_000


def _partition_offsets(df: DataFrame, value: Column) -> DataFrame:
    """Per partition: the sum of ``value`` over all earlier partitions.

    One row per partition (or block), so broadcasting it is bounded by the
    partition count.
    """
    sizes = df.groupBy(_PART).agg(F.sum(value).alias(_N))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(
        sizes.select(_PART, F.coalesce(F.sum(_N).over(before), F.lit(0)).cast("long").alias(_OFFSET))
    )


def number_rows(df: DataFrame, order: Sequence[Column], counter: str = "counter") -> DataFrame:
    """Add ``counter`` = 1..n in ``order`` (ties are numbered in an arbitrary order).

    The sorted rows are written to the checkpoint folder and read back, so
    the numbers stay fixed if a task or executor is lost afterwards.
    """
    ordered = (
        df.orderBy(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    ordered = materialize(ordered, "numbered")
    offsets = _partition_offsets(ordered, F.lit(1))
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        ordered.join(offsets, _PART)
        .withColumn(counter, F.col(_OFFSET) + local + 1)
        .drop(_PART, _POS, _OFFSET)
    )


def running_distinct_count(df: DataFrame, key: Column, counter: str, out: str) -> DataFrame:
    """Add ``out`` = number of distinct ``key`` values among rows 1..``counter``.

    ``counter`` must number the rows 1..n.  The first row of each key is
    found by an aggregation (partial aggregation makes a hot key cheap) and
    joined back on the unique counter, never on the key itself.  The running
    sum of first-sight flags is taken per block of ``COUNTER_BLOCK``
    consecutive counters plus the flags of all earlier blocks, so no window
    spans all rows.
    """
    keyed = df.withColumn("_key", key)
    firsts = keyed.groupBy("_key").agg(F.min(counter).alias(counter)).select(
        counter, F.lit(1).alias("_first"))
    flagged = (
        keyed.join(firsts, counter, "left")
        .withColumn("_first", F.coalesce(F.col("_first"), F.lit(0)))
        .withColumn(_PART, F.floor((F.col(counter) - 1) / COUNTER_BLOCK))
    )
    offsets = _partition_offsets(flagged, F.col("_first"))
    inside = Window.partitionBy(_PART).orderBy(counter).rowsBetween(Window.unboundedPreceding, 0)
    return (
        flagged.join(offsets, _PART)
        .withColumn(out, F.col(_OFFSET) + F.sum("_first").over(inside))
        .drop("_key", "_first", _PART, _OFFSET)
    )
