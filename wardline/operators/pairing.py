"""Pair each case with a control that is like it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.numbering import number_rows


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    return reduce(and_, [left[c].eqNullSafe(right[f"_{c}"]) for c in columns])


def _placed(people: DataFrame, alike: Sequence[str], person: str) -> DataFrame:
    """``people`` with their place, by id, among those with the same values of ``alike``.

    Places come from one numbering of all people, less the number at which a group starts, so a group of any
    size is spread over the tasks.
    """
    numbered = number_rows(people.select(*alike, person), [*[F.col(c) for c in alike], F.col(person)], "_number")
    starts = numbered.groupBy(*[F.col(c).alias(f"_{c}") for c in alike]).agg(F.min("_number").alias("_start"))
    return numbered.join(starts, _same(numbered, starts, alike)).select(
        *alike, person, (F.col("_number") - F.col("_start")).alias("_place"))


def matched_controls(cases: DataFrame, controls: DataFrame, alike: Sequence[str], person: str) -> DataFrame:
    """case_id, the columns ``alike`` and control_id (null if none is left) for every case.

    A control has the same values of ``alike`` as its case (two nulls are the same) and serves one case only.
    Within each group the first case by id gets the first control and so on, so as many cases as possible have
    one, and the same people always give the same pairs.
    """
    first = _placed(cases, alike, person)
    second = _placed(controls, alike, person).select(
        F.col(person).alias("control_id"), *[F.col(c).alias(f"_{c}") for c in alike], F.col("_place").alias("_turn"))
    return first.join(second, (F.col("_place") == F.col("_turn")) & _same(first, second, alike), "left").select(
        F.col(person).alias("case_id"), *alike, "control_id")
