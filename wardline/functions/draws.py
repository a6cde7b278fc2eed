"""Seeded, reproducible random choices.

A draw hashes the seed, a per-field salt and the row's business key with
xxhash64, so a row gets the same value under any partitioning, retry or
cluster size, and different fields of one row draw independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 20230525


def _bucket(seed: int, field: str, keys: Sequence[Column], modulus: int) -> Column:
    digest = F.xxhash64(F.lit(seed), F.lit(field), *keys)
    return F.pmod(digest, F.lit(modulus))


def uniform_choice(values: Sequence[str], seed: int, field: str, *keys: Column) -> Column:
    """One of ``values`` with equal chance."""
    index = _bucket(seed, field, keys, len(values)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def weighted_choice(
    choices: Sequence[tuple[str, float]], seed: int, field: str, *keys: Column, scale: int = 10
) -> Column:
    """One of the values with chance proportional to its weight.

    Weights are scaled to integers (``scale`` sets the resolution) and
    compared cumulatively with the hashed bucket.
    """
    weights = [round(w * scale) for _, w in choices]
    total = sum(weights)
    bucket = _bucket(seed, field, keys, total)
    bound = 0
    expr = None
    for (value, _), weight in zip(choices, weights):
        bound += weight
        cond = bucket < F.lit(bound)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr
