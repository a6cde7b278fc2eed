"""Applying a numpy function to the text column of a DataFrame, Arrow batch by Arrow batch."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from wardline.llm.words import Slice, slices

PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def share_package(spark: SparkSession) -> None:
    """Let Python workers on machines with the same folders import this library; others need --py-files."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", PACKAGE_ROOT)


def text_key(text: Column) -> list[Column]:
    """Two hashes that stand for a text."""
    text = F.coalesce(text, F.lit(""))
    return [F.xxhash64(text).alias("_a"), F.xxhash64(F.lit(1), text).alias("_b")]


def under_own_names(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(docs)``, which must keep the columns, with names that no operator uses for all but doc_id and text."""
    names = [c if c in ("doc_id", "text") else f"column_{i}_" for i, c in enumerate(docs.columns)]
    return change(docs.toDF(*names)).toDF(*docs.columns)


def with_text_columns(docs: DataFrame, text: str, keep: Sequence[str], fields: str,
                      function: Callable[..., Sequence], using: Sequence[str] = ()) -> DataFrame:
    """The columns ``keep`` of every row, followed by the columns ``fields`` (a DDL string).

    ``function`` gets the texts of some consecutive rows (null counts as empty), then their values of the
    columns ``using``, and returns one array of their length for each field.
    """
    def every_row(part: Slice, *values: pa.Array) -> tuple[None, Sequence]:
        return None, function(part, *values)

    return text_rows(docs, text, keep, fields, every_row, using)


def text_rows(docs: DataFrame, text: str, keep: Sequence[str], fields: str,
              function: Callable[..., tuple[np.ndarray | None, Sequence]], using: Sequence[str] = ()) -> DataFrame:
    """Like ``with_text_columns``, but any number of rows for each text.

    ``function`` first returns the text number that each row of its arrays belongs to.
    """
    added = T.StructType.fromDDL(fields)
    schema = T.StructType([docs.schema[name] for name in keep] + list(added))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(schema)
        for batch in rows:
            for part in slices(batch.column(batch.num_columns - 1)):
                columns = [c.slice(part.first, len(part)) for c in batch.columns[:-1]]
                owner, new = function(part, *columns[len(keep):])
                kept = columns[:len(keep)] if owner is None else [c.take(pa.array(owner)) for c in columns[:len(keep)]]
                arrays = [c.cast(f.type) if c.type != f.type else c for c, f in zip(kept, target)]
                arrays += [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, type=f.type)
                           for c, f in zip(new, list(target)[len(kept):])]
                yield pa.RecordBatch.from_arrays(arrays, names=target.names)

    share_package(docs.sparkSession)
    # by position, so names that occur twice do no harm
    source = docs.select(*[F.col(name).alias(f"_{i}") for i, name in enumerate([*keep, *using])],
                         F.col(text).cast("string").alias("_text"))
    return source.mapInArrow(batches, schema)
