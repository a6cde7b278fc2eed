"""Ingest of the source exports and the current-state encounter table."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.operators import encounters
from wardline.session import materialize, passing_work, work_dir
from wardline.sources.csv_exports import read_checked_csv
from wardline.sources.lookups import crosswalk_lookup, registry_lookup
from wardline.sources.schemas import SCHEMAS, SOURCE_TABLES
from wardline.sources.tables import read_table

# Sortable position of a row in its export file (file, then row in file).
FILE_ORDER = "file_order"


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``file_order``: (file path, row index in file), which sorts in export order."""
    return df.withColumn(FILE_ORDER, F.struct(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))


def ingest_sources(spark: SparkSession, source_dir: str, out_dir: str) -> dict[str, str]:
    """Write every export (declared schema, file order kept) and the two prepared lookups.

    Nothing is dropped or de-duplicated.  Returns table name -> written path.
    """
    written = {}
    for table in SOURCE_TABLES:
        path = f"{out_dir}/{table}"
        with_file_order(read_table(spark, source_dir, table)).write.mode("errorifexists").parquet(path)
        written[table] = path
    lookups = {
        "crosswalk_lookup": crosswalk_lookup(read_table(spark, source_dir, "code_crosswalk")),
        "registry_lookup": registry_lookup(read_table(spark, source_dir, "hospital_registry")),
    }
    for name, df in lookups.items():
        path = f"{out_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        written[name] = path
    return written


def source_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest every export and return (table, rows) counted from the written tables."""
    root = out_dir or work_dir(spark, "ingest")
    written = ingest_sources(spark, source_dir, root)
    parts = [spark.read.parquet(written[t]).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table"), "rows") for t in SOURCE_TABLES]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


SOURCE_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", count(*) AS rows FROM {t}" for t in SOURCE_TABLES)


QUARANTINE, LOADED = "quarantine", "loaded"


@passing_work()
def load_checked_export(spark: SparkSession, csv_dir: str, table: str, out_dir: str) -> DataFrame:
    """Load the CSV files of one export into a typed table and set its malformed records aside.

    Writes ``loaded`` (the table's columns) and ``quarantine`` (also fault, file and the record's text; what could
    be parsed of its fields is filled) below ``out_dir``, and returns the latter.  Each record is in one of both.
    """
    checked = materialize(read_checked_csv(spark, csv_dir, table), "checked-csv")  # so the text is parsed once
    checked.filter("fault is null").select(*SCHEMAS[table].names).write.mode("errorifexists").parquet(f"{out_dir}/{LOADED}")
    checked.filter("fault is not null").write.mode("errorifexists").parquet(f"{out_dir}/{QUARANTINE}")
    return spark.read.parquet(f"{out_dir}/{QUARANTINE}")


# --- current-state encounter table -------------------------------------------------

VERSION_KEYS = "versions_seen"
CURRENT = "current"
# The table is split by a hash of the encounter id; a merge rewrites only the parts that its rows belong to.
PART = "part"
PARTS = 16
KEYS = T.StructType([f for f in SCHEMAS["encounters"].fields if f.name in ("encounter_id", "src_order")])


def merge_encounters(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Merge a batch of encounter rows into the current-state table at ``target``.

    Every part keeps the (encounter_id, src_order) pairs seen so far and the
    current version of every id.  Both are recomputed from the part's
    previous state and the batch with set union and "latest wins", so merging
    a batch again, or batches in another order, gives the same table.  A merge
    writes the parts it touches to a new folder under ``target`` and only then
    marks it complete, so a stop mid-merge leaves the previous state in force
    and the merge can simply be rerun; nothing written before is replaced.
    """
    cols = [f.name for f in SCHEMAS["encounters"].fields]
    part = F.pmod(F.xxhash64("encounter_id"), F.lit(PARTS)).cast("int").alias(PART)
    rows = batch.select(*cols)
    touched = [r[PART] for r in rows.select(part).distinct().collect()]  # PARTS numbers at most
    seen = rows.select("encounter_id", "src_order").unionByName(_stored(spark, target, VERSION_KEYS, KEYS, touched))
    current = rows.unionByName(_stored(spark, target, CURRENT, SCHEMAS["encounters"], touched))
    seen = seen.distinct()
    latest = encounters.current_versions(current).drop("versions")
    counts = seen.groupBy("encounter_id").agg(F.count(F.lit(1)).cast("int").alias("versions"))
    folder = f"{target.rstrip('/')}/{_next_generation(spark, target):010d}-{uuid.uuid4().hex[:8]}"
    for name, table in ((VERSION_KEYS, seen), (CURRENT, latest.join(counts, "encounter_id"))):
        table.select("*", part).repartitionByRange(PART, "encounter_id").write.mode("errorifexists").partitionBy(
            PART).parquet(f"{folder}/{name}")
    _mark_complete(spark, folder)
    return current_encounters(spark, target)


def _stored(spark: SparkSession, target: str, name: str, schema: T.StructType, parts: Collection[int]) -> DataFrame:
    """Rows of the given parts, each from the latest complete merge that wrote it."""
    by_folder: dict[str, list[int]] = {}
    for part, folder in stored_parts(spark, target).items():
        if part in parts:
            by_folder.setdefault(folder, []).append(part)
    rows = spark.createDataFrame([], schema)
    split = T.StructType([*schema.fields, T.StructField(PART, T.IntegerType())])
    for folder, mine in by_folder.items():
        rows = rows.unionByName(spark.read.schema(split).parquet(f"{folder}/{name}").filter(
            F.col(PART).isin(mine)).drop(PART))
    return rows


def current_encounters(spark: SparkSession, target: str) -> DataFrame:
    """The current version of every encounter id in the table at ``target``, with its version count."""
    schema = T.StructType([*SCHEMAS["encounters"].fields, T.StructField("versions", T.IntegerType())])
    return _stored(spark, target, CURRENT, schema, range(PARTS))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, path = _fs(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []


def _generations(spark: SparkSession, target: str) -> list[str]:
    """Folders of all merges, complete or not, oldest first."""
    return [name for name in _names(spark, target) if name.split("-", 1)[0].isdigit()]


def _next_generation(spark: SparkSession, target: str) -> int:
    existing = _generations(spark, target)
    return int(existing[-1].split("-", 1)[0]) + 1 if existing else 0


def _mark_complete(spark: SparkSession, folder: str) -> None:
    fs, path = _fs(spark, f"{folder}/_COMPLETE")
    fs.create(path, True).close()


def stored_parts(spark: SparkSession, target: str) -> dict[int, str]:
    """Part number -> folder of the latest complete merge that wrote it."""
    latest = {}
    for name in _generations(spark, target):
        folder = f"{target.rstrip('/')}/{name}"
        fs, marker = _fs(spark, f"{folder}/_COMPLETE")
        if fs.exists(marker):
            latest |= {int(part.split("=")[1]): folder for part in _names(spark, f"{folder}/{CURRENT}")
                       if part.startswith(f"{PART}=")}
    return latest


def encounter_upsert(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge the encounters export into a current-state table keyed by encounter_id.

    Returns the current table with every encounters column and the version
    count.  Merging into an existing ``target`` adds to its state; merging
    the same rows again leaves it unchanged.
    """
    root = target or work_dir(spark, "encounters-current")
    rows = read_table(spark, source_dir, "encounters")
    return merge_encounters(spark, rows, root).select(
        *[f.name for f in SCHEMAS["encounters"].fields], "versions")


ENCOUNTER_UPSERT_SQL = """
SELECT * EXCLUDE (rn, n), CAST(n AS INTEGER) AS versions FROM (
  SELECT encounter_id, src_order, start_ts, stop_ts, patient_id, organization_id, payer_id, encounter_class,
    code, description, total_cost, reason_code, reason_description, exported_at,
    row_number() OVER (PARTITION BY encounter_id ORDER BY exported_at DESC, src_order DESC) AS rn,
    count(*) OVER (PARTITION BY encounter_id) AS n
  FROM encounters) WHERE rn = 1
"""
