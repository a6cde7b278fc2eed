"""Hot-deck imputation: a missing value is taken from a randomly drawn record of someone similar.

Donors are numbered in the order of the details that make people similar.  All donors who agree in the first
of these details then have consecutive numbers, whatever number of further details is ignored.  So a cell is a
range of numbers, a draw is one number of it, and each drawn donor is found by an equality join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.draws import DEFAULT_SEED
from wardline.operators.numbering import number_rows

# A cell with fewer donors ignores one more detail.
MIN_DONORS = 5


def _same(left: DataFrame, right: DataFrame, names: Sequence[str]) -> Column:
    same = F.lit(True)
    for name in names:
        same = same & left[name].eqNullSafe(right[f"_{name}"])
    return same


def draw_donors(recipients: DataFrame, donors: DataFrame, details: Sequence[str], recipient_id: str, donor_id: str, value: str,
                seed: int = DEFAULT_SEED, min_donors: int = MIN_DONORS) -> DataFrame:
    """(recipient_id, ignored, donor_id, value) of every recipient, with one donor of its cell drawn at random.

    Both tables have the columns ``details``, the one to be ignored first coming last; two nulls agree.  Cells
    widen until they hold ``min_donors``, at last to all donors.  Without any donor, donor and value are null.
    A draw depends on the seed and the recipient's id alone.
    """
    numbered = number_rows(donors.select(*details, donor_id, value),
                           [*[F.asc_nulls_first(d) for d in details], F.col(donor_id)], "_number")
    cells = recipients.select(*details).distinct()
    for ignored in range(len(details) + 1):
        names = list(details[:len(details) - ignored])
        ranges = numbered.groupBy(*[F.col(n).alias(f"_{n}") for n in names]).agg(
            F.struct(F.min("_number").alias("first"), F.count(F.lit(1)).alias("donors")).alias(f"_range{ignored}"))
        cells = cells.join(ranges, _same(cells, ranges, names), "left").drop(*[f"_{n}" for n in names])
    widest = F.col(f"_range{len(details)}")
    chosen = F.struct(F.lit(len(details)).alias("ignored"), widest["first"].alias("first"), widest["donors"].alias("donors"))
    for ignored in reversed(range(len(details))):
        own = F.col(f"_range{ignored}")
        chosen = F.when(own["donors"] >= min_donors, F.struct(
            F.lit(ignored).alias("ignored"), own["first"].alias("first"), own["donors"].alias("donors"))).otherwise(chosen)
    cells = cells.select(*[F.col(d).alias(f"_{d}") for d in details], chosen.alias("_cell"))
    drawn = F.col("_cell.first") + F.pmod(F.xxhash64(F.lit(seed), F.lit("donor"), F.col(recipient_id)), F.col("_cell.donors"))
    asked = recipients.join(cells, _same(recipients, cells, details)).select(
        recipient_id, F.col("_cell.ignored").alias("ignored"), drawn.alias("_number"))
    return asked.join(numbered.select("_number", donor_id, value), "_number", "left").select(recipient_id, "ignored", donor_id, value)
