"""Discharge files split by year that a new export brings up to date, rewriting only the years it changes.

The folder of a split holds one generation for each refresh: the rewritten years, and a list of all years of
that state with a digest of each and the place of its files.  The list is written last, so a refresh that
stops on the way leaves the state before it in force.  Digests are compared, so years that didn't change are
neither read nor written.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import encounters
from wardline.plans import sql_text as q
from wardline.session import work_dir
from wardline.sinks.files import YEAR_PARTITION
from wardline.sources.tables import read_table

YEARS = "years"
# What an export says about itself; an unchanged encounter that is exported again gets new values.
EXPORT_COLUMNS = ("src_order", "exported_at")
FIRST_EXPORTS_END = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class StoredYear:
    """One year of a split: its rows, their digest, and the folder of its files (none without rows)."""

    year: int
    rows: int
    digest: str
    folder: str | None


def discharges(exported: DataFrame) -> DataFrame:
    """Current inpatient discharges without the export's own columns, with their year."""
    current = encounters.current_versions(exported).drop("versions", *EXPORT_COLUMNS)
    return encounters.of_class(current).filter("stop_ts is not null").withColumn(YEAR_PARTITION, F.year("stop_ts"))


def _folder(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def stored_years(spark: SparkSession, root: str) -> dict[int, StoredYear]:
    """The years of the latest complete refresh below ``root``."""
    files, path = _folder(spark, root)
    names = sorted((s.getPath().getName() for s in files.listStatus(path)), reverse=True) if files.exists(path) else []
    for name in names:
        files, done = _folder(spark, f"{root}/{name}/{YEARS}/_SUCCESS")
        if files.exists(done):
            return {r.year: StoredYear(*r) for r in spark.read.parquet(f"{root}/{name}/{YEARS}").collect()}
    return {}


def read_years(spark: SparkSession, root: str) -> DataFrame | None:
    """All rows of the split at ``root``; none if it has no rows."""
    tables = [spark.read.parquet(y.folder).withColumn(YEAR_PARTITION, F.lit(y.year))
              for y in stored_years(spark, root).values() if y.folder]
    out = tables[0] if tables else None
    for table in tables[1:]:
        out = out.unionByName(table)
    return out


def refresh_years(rows: DataFrame, root: str) -> list[tuple[int, int, bool]]:
    """Bring the split at ``root`` to the state of ``rows``: (year, rows, refreshed) of each year of either state.

    ``rows`` have a year in YEAR_PARTITION and are told apart by all their columns.  Files of years that did not
    change stay as they are.  Files that a refresh replaces are no longer listed, but stay too: who keeps
    the folder decides when to delete them.
    """
    spark = rows.sparkSession
    values = [c for c in rows.columns if c != YEAR_PARTITION]
    # a null leaves a hash as it was, so the hash also takes in which values are null
    parts = [*values, *[F.col(c).isNull() for c in values]]
    sums = [F.sum(F.xxhash64(F.lit(seed), *parts).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    found = rows.groupBy(YEAR_PARTITION).agg(F.count(F.lit(1)), F.concat_ws("/", *sums)).collect()  # a row per year
    before, now = stored_years(spark, root), {year: (n, digest) for year, n, digest in found}
    changed = {y for y in before.keys() | now.keys()
               if now.get(y, (0, "")) != ((before[y].rows, before[y].digest) if y in before else (0, ""))}
    if changed or not before:
        # names sort by time of writing
        generation = f"{root}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
        if some := sorted(changed & now.keys()):
            rows.filter(F.col(YEAR_PARTITION).isin(some)).repartitionByRange(YEAR_PARTITION, *values[:1]).write.mode(
                "errorifexists").partitionBy(YEAR_PARTITION).parquet(f"{generation}/data")
        listed = [(y, n, digest, f"{generation}/data/{YEAR_PARTITION}={y}" if y in changed else before[y].folder)
                  for y, (n, digest) in now.items()]
        spark.createDataFrame(listed, "year int, rows long, digest string, folder string").coalesce(1).write.mode(
            "errorifexists").parquet(f"{generation}/{YEARS}")
    return [(y, now.get(y, (0,))[0], y in changed) for y in sorted(before.keys() | now.keys())]


def yearly_refresh(spark: SparkSession, source_dir: str, first_exports_end: dt.datetime = FIRST_EXPORTS_END) -> DataFrame:
    """Write the discharges exported before a moment, split by year, then bring them up to date with all exports.

    Returns each year's discharges and whether its files were rewritten.  What the second state replaces was
    written by this same run, so it is deleted.
    """
    root = work_dir(spark, "discharge-years")
    exported = read_table(spark, source_dir, "encounters")
    refresh_years(discharges(exported.filter(F.col("exported_at") < F.lit(first_exports_end))), root)
    first = stored_years(spark, root)
    years = refresh_years(discharges(exported), root)
    kept = {y.folder for y in stored_years(spark, root).values()}
    for folder in {y.folder for y in first.values()} - kept - {None}:
        files, path = _folder(spark, folder)
        files.delete(path, True)
    return spark.createDataFrame(years, "dsch_yr int, discharges long, refreshed boolean")


_COMPARED = "start_ts, stop_ts, patient_id, organization_id, payer_id, code, description, total_cost, reason_code, reason_description"


def _state(name: str, where: str) -> str:
    return f"""{name} AS (SELECT encounter_id, CAST(year(timezone('UTC', stop_ts)) AS INTEGER) AS yr, {_COMPARED} FROM (
  SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY exported_at DESC, src_order DESC) AS rn
  FROM encounters WHERE {where}) WHERE rn = 1 AND {q.INPATIENT} AND stop_ts IS NOT NULL)"""


YEARLY_REFRESH_SQL = f"""
WITH {_state('before', "exported_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'")}, {_state('after', 'true')},
moved AS (SELECT yr FROM (FROM before EXCEPT FROM after) UNION SELECT yr FROM (FROM after EXCEPT FROM before))
SELECT y.yr AS dsch_yr, (SELECT count(*) FROM after a WHERE a.yr = y.yr) AS discharges,
  y.yr IN (SELECT yr FROM moved) AS refreshed
FROM (SELECT yr FROM before UNION SELECT yr FROM after) y
"""
