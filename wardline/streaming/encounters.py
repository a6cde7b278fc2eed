"""Keeping discharge tables current while encounter exports stream in.

Encounter rows arrive as Parquet files in any order, some months late and
some revising earlier rows.  A streaming aggregation keeps the current
version of every ``encounter_id`` in Spark's state store (latest
``exported_at`` wins, ties to the greater ``src_order``), so each
micro-batch costs work in proportion to its own rows.  In update mode every
batch emits the new current rows of the ids it touched; they are appended
to a change log, one folder per batch id.  A batch replayed after a stop
finds its folder already complete and writes nothing; a replay of a batch
whose write had failed writes a fresh attempt folder (a failed write leaves
no data files behind, and repeated rows of a batch are identical).  The stream's checkpoint holds the processed files and the state.  No
row is discarded for lateness: there is no watermark, the current state
decides what counts.  The discharge tables read the latest change of each
id, so a revised version replaces (or removes) the row or count of its
earlier version.  Each job merges the changes since its last call into a
compacted state, so a read never goes back over the whole log.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import codes, dates
from wardline.operators import encounters
from wardline.session import ensure_utc, work_dir
from wardline.sources.schemas import SCHEMAS
from wardline.sources.tables import read_table

CHANGES = "changes"
COMPACTED = "compacted"
BATCH = "batch_id"
ATTEMPT = "attempt"

# What picks the current version of an encounter, and what each discharge table needs of it.
VERSION_COLUMNS = ("encounter_id", "src_order", "exported_at")
TABLE_COLUMNS = ("patient_id", "encounter_class", "start_ts", "stop_ts", "total_cost")
DAILY_COLUMNS = ("encounter_class", "stop_ts")

# The state of a long history (one row per encounter id) does not fit in
# executor memory, so streams keep it in Spark's RocksDB state store, whose
# changelog checkpoints go to the stream's checkpoint folder, unless the
# session chose a store already.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _has_complete_attempt(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return False
    return any(fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
               for status in fs.listStatus(path))


def run_encounter_stream(spark: SparkSession, source: str, state: str, checkpoint: str,
                         glob: str = "encounters*.parquet", files_per_batch: int | None = None,
                         columns: Sequence[str] | None = None) -> None:
    """Process every encounter file available under ``source`` into ``state``, then stop.

    Rerunning with the same ``checkpoint`` continues where the last run
    stopped; files already processed are not read again.  ``columns`` limits what
    is kept of each encounter, and must stay the same for a checkpoint.
    """
    ensure_utc(spark)
    use_durable_state(spark)
    reader = spark.readStream.schema(SCHEMAS["encounters"]).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(source)
    if columns:
        rows = rows.select(*VERSION_COLUMNS, *columns)
    latest = encounters.current_versions(rows)

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, f"{state}/{CHANGES}/{BATCH}={batch_id}")

    query = (latest.writeStream.outputMode("update").foreachBatch(append_changes)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _newest(spark: SparkSession, folder: str, number: re.Pattern) -> tuple[int, str] | None:
    """The subfolder with the greatest number in its name that holds finished output, here or one level down."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        if (match := number.fullmatch(name)) and (done or _has_complete_attempt(spark, f"{folder}/{name}")):
            found.append((int(match[1]), f"{folder}/{name}"))
    return max(found, default=None)


def current_state(spark: SparkSession, state: str) -> DataFrame:
    """The current version of every encounter id: its latest change since the compacted state, or its row there."""
    changes = spark.read.parquet(f"{state}/{CHANGES}").drop(ATTEMPT)
    compacted = _newest(spark, f"{state}/{COMPACTED}", re.compile(r"(\d+)-\w+"))
    if compacted:
        batch, folder = compacted
        changes = changes.filter(F.col(BATCH) > batch).unionByName(
            spark.read.parquet(folder).withColumn(BATCH, F.lit(batch)))
    cols = [c for c in changes.columns if c not in ("encounter_id", BATCH)]
    latest = changes.groupBy("encounter_id").agg(
        F.max(F.struct(F.col(BATCH).alias("_b"), *[F.col(c) for c in cols])).alias("_v"))
    return latest.select("encounter_id", *[F.col(f"_v.{c}").alias(c) for c in cols])


def compact_changes(spark: SparkSession, state: str) -> DataFrame:
    """Write the current state as of the latest batch, unless that is done, and return it."""
    newest = _newest(spark, f"{state}/{CHANGES}", re.compile(rf"{BATCH}=(\d+)"))
    compacted = _newest(spark, f"{state}/{COMPACTED}", re.compile(r"(\d+)-\w+"))
    if compacted and compacted[0] >= newest[0]:
        return spark.read.parquet(compacted[1])
    folder = f"{state}/{COMPACTED}/{newest[0]}-{uuid.uuid4().hex[:12]}"
    current_state(spark, state).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def discharge_table(current: DataFrame, patients: DataFrame) -> DataFrame:
    """Current inpatient discharges of known patients with dates, stay and charge."""
    rows = encounters.of_class(current).join(patients.select("patient_id"), "patient_id")
    admit, dsch = dates.utc_date(F.col("start_ts")), dates.utc_date(F.col("stop_ts"))
    return rows.select(
        "encounter_id", "patient_id", admit.alias("admit_date"), dsch.alias("dsch_date"),
        dates.days_between(admit, dsch).alias("los"), codes.charge_dollars(F.col("total_cost")).alias("charge"))


def daily_discharges(current: DataFrame) -> DataFrame:
    """Current inpatient discharges counted per UTC discharge date."""
    rows = encounters.of_class(current).filter(F.col("stop_ts").isNotNull())
    return rows.groupBy(dates.utc_date(F.col("stop_ts")).alias("dsch_date")).agg(
        F.count(F.lit(1)).alias("discharges"))


def export_files(spark: SparkSession, source_dir: str, table: str) -> tuple[str, str]:
    """Folder and name pattern of the files of one export: one file, or a folder of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{table}.parquet")
    folder = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
    return (path.toString(), "*.parquet") if folder else (source_dir, f"{table}*.parquet")


def use_durable_state(spark: SparkSession) -> None:
    """Keep the state of streams in STATE_STORE_CONF's store, unless the session chose one."""
    for key, value in STATE_STORE_CONF.items():
        if not spark.conf.get(key, None):
            spark.conf.set(key, value)


def append_batch(batch: DataFrame, folder: str, *partitions: str) -> None:
    """Write a micro-batch once: a replay of one that was written whole writes nothing."""
    if not _has_complete_attempt(batch.sparkSession, folder):
        batch.write.mode("errorifexists").partitionBy(*partitions).parquet(f"{folder}/{ATTEMPT}={uuid.uuid4().hex[:12]}")


def _streamed_state(spark: SparkSession, source_dir: str, state_dir: str | None, columns: Sequence[str]) -> DataFrame:
    """Stream the folder's encounter export into the state below ``state_dir``."""
    root = state_dir or work_dir(spark, "encounter-stream")
    source, glob = export_files(spark, source_dir, "encounters")
    run_encounter_stream(spark, source, f"{root}/state", f"{root}/checkpoint", glob=glob, columns=columns)
    return compact_changes(spark, f"{root}/state")


def streaming_discharge_extract(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the encounter exports into current state; return the discharge table.

    Calls with the same ``state_dir`` read only files that arrived since the last one.
    """
    current = _streamed_state(spark, source_dir, state_dir, TABLE_COLUMNS)
    return discharge_table(current, read_table(spark, source_dir, "patients"))


def streaming_daily_discharges(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the encounter exports into current state; return daily discharge counts.

    Calls with the same ``state_dir`` read only files that arrived since the last one.
    """
    return daily_discharges(_streamed_state(spark, source_dir, state_dir, DAILY_COLUMNS))


_CURRENT_SQL = """WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY exported_at DESC, src_order DESC) AS rn
    FROM encounters) WHERE rn = 1)"""

STREAMING_DISCHARGE_EXTRACT_SQL = _CURRENT_SQL + """
SELECT c.encounter_id, c.patient_id, CAST(timezone('UTC', c.start_ts) AS DATE) AS admit_date,
  CAST(timezone('UTC', c.stop_ts) AS DATE) AS dsch_date,
  CAST(date_diff('day', CAST(timezone('UTC', c.start_ts) AS DATE), CAST(timezone('UTC', c.stop_ts) AS DATE))
    AS INTEGER) AS los,
  CASE WHEN TRY_CAST(split_part(c.total_cost, '.', 1) AS BIGINT) > 9999999 THEN 9999999
       ELSE TRY_CAST(split_part(c.total_cost, '.', 1) AS BIGINT) END AS charge
FROM cur c JOIN patients p ON c.patient_id = p.patient_id
WHERE c.encounter_class = 'inpatient'
"""

STREAMING_DAILY_DISCHARGES_SQL = _CURRENT_SQL + """
SELECT CAST(timezone('UTC', stop_ts) AS DATE) AS dsch_date, count(*) AS discharges
FROM cur WHERE encounter_class = 'inpatient' AND stop_ts IS NOT NULL GROUP BY 1
"""
