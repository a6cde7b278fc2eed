"""Encounter selection: class, discharge years and current versions."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INPATIENT = "inpatient"
EMERGENCY = "emergency"
# Encounter classes the extracts may select.
ENCOUNTER_CLASSES = ("inpatient", "outpatient", "ambulatory", "wellness", "virtual",
                     "urgentcare", "emergency")

_YEAR_RANGE = re.compile(r"^\s*(\d{4})\s*-\s*(\d{4})\s*$")


def of_class(encounters: DataFrame, encounter_class: str | None = INPATIENT) -> DataFrame:
    """Rows whose class equals ``encounter_class`` exactly; ``None`` keeps all rows."""
    if encounter_class is None:
        return encounters
    return encounters.filter(F.col("encounter_class") == F.lit(encounter_class))


def parse_year_range(text: str) -> tuple[int, int]:
    """Parse an inclusive 'YYYY-YYYY' range; reject malformed or reversed ranges."""
    match = _YEAR_RANGE.match(text or "")
    if not match:
        raise ValueError(f"year range must look like 'YYYY-YYYY', got {text!r}")
    first, last = int(match.group(1)), int(match.group(2))
    if first > last:
        raise ValueError(f"year range starts after it ends: {text!r}")
    return first, last


def discharged_in_years(encounters: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Rows whose stop time falls in [first_year-01-01, (last_year+1)-01-01) UTC.

    A half-open range on the raw timestamp reaches the Parquet scan as a
    pushed filter; a null stop time never passes.
    """
    low = dt.datetime(first_year, 1, 1, tzinfo=dt.timezone.utc)
    high = dt.datetime(last_year + 1, 1, 1, tzinfo=dt.timezone.utc)
    return encounters.filter((F.col("stop_ts") >= F.lit(low)) & (F.col("stop_ts") < F.lit(high)))


def current_versions(encounters: DataFrame) -> DataFrame:
    """The current version of every encounter id, with its version count.

    The current version has the latest ``exported_at``, ties going to the
    greater ``src_order``.  It is found with one aggregation over a struct
    that leads with the ordering key, so partial aggregation collapses
    heavily re-exported ids before the shuffle.
    """
    cols = [c for c in encounters.columns if c not in ("encounter_id",)]
    ordered = F.struct(F.col("exported_at").alias("_k1"), F.col("src_order").alias("_k2"),
                       *[F.col(c) for c in cols])
    latest = encounters.groupBy("encounter_id").agg(
        F.max(ordered).alias("_v"), F.count(F.lit(1)).cast("int").alias("versions"))
    return latest.select("encounter_id", *[F.col(f"_v.{c}").alias(c) for c in cols], "versions")
