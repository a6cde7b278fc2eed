"""Matching claim lines to inpatient encounters while both exports stream in.

A line belongs to an encounter row if both have the same encounter id and were exported at most 60 days apart,
whichever came first.  Spark keeps the rows of both sides that may still find a partner in its state store
and drops them once the exports have moved on by more than that, so the state doesn't grow with history.
A row dropped without a partner is reported then: an encounter without a claim, or a line without an
encounter.  A line that arrives later than that matches nothing any more and is not kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import encounters
from wardline.session import ensure_utc, work_dir
from wardline.sources.schemas import SCHEMAS
from wardline.sources.tables import read_table
from wardline.streaming.encounters import BATCH, append_batch, export_files, use_durable_state

MATCH_DAYS = 60
MATCHES = "matches"
# What a stored row is about: an encounter with or without a line, or a line alone.
ABOUT, ENCOUNTER, LINE = "about", "encounter", "line"
# One store for each partition of the join's state instead of four; a stream goes on with the format it began with.
STATE_FORMAT = ("spark.sql.streaming.join.stateFormatVersion", "3")
_RESULT = "src_order long, claim_order long, encounter_id string, diagnosis_code string, present_on_admission string"


def _stays(rows: DataFrame) -> DataFrame:
    return encounters.of_class(rows).select("src_order", "encounter_id", F.col("exported_at").alias("stay_exported"))


def _lines(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("src_order").alias("claim_order"), F.col("encounter_id").alias("claimed_id"), "diagnosis_code",
                       "present_on_admission", F.col("exported_at").alias("line_exported"))


def run_matching_stream(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int | None = None) -> None:
    """Match all encounter and claim files that arrived below ``source_dir``, then stop.

    Called again with the same ``state_dir``, it goes on where it stopped.
    """
    ensure_utc(spark)
    use_durable_state(spark)
    spark.conf.set(*STATE_FORMAT)

    def stream(table: str) -> DataFrame:
        source, glob = export_files(spark, source_dir, table)
        reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", glob)
        return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)

    # exports arrive in order, so the latest row of each side tells how far it has come
    stays = _stays(stream("encounters")).withWatermark("stay_exported", "0 seconds")
    lines = _lines(stream("claims")).filter("line_exported is not null").withWatermark("line_exported", "0 seconds")
    near = F.expr(f"line_exported BETWEEN stay_exported - INTERVAL {MATCH_DAYS} DAYS AND stay_exported + INTERVAL {MATCH_DAYS} DAYS")
    matched = stays.join(lines, (F.col("encounter_id") == F.col("claimed_id")) & near, "full_outer")
    kept = matched.withColumn(ABOUT, F.when(F.col("src_order").isNotNull(), ENCOUNTER).otherwise(LINE)).drop(
        "stay_exported", "line_exported")
    query = (kept.writeStream.outputMode("append")
             .foreachBatch(lambda batch, number: append_batch(batch, f"{state_dir}/{MATCHES}/{BATCH}={number}", ABOUT))
             .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def settled(spark: SparkSession, state_dir: str, about: str) -> DataFrame:
    """What the stream has reported so far about encounters (with their lines) or about lines without one."""
    schema = f"{_RESULT}, claimed_id string, {ABOUT} string"
    found = spark.read.schema(schema).option("recursiveFileLookup", "false").parquet(f"{state_dir}/{MATCHES}")
    return found.filter(F.col(ABOUT) == about)


def claims_matching_stream(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every inpatient encounter row with each of its claim lines, or alone, once both exports have been streamed.

    The result takes the exports as complete: encounters that still wait for a line count as unmatched.  Lines
    of no inpatient encounter are written to ``unmatched-lines`` in a folder of this call.
    """
    root = state_dir or work_dir(spark, "claims-stream")
    run_matching_stream(spark, source_dir, root)
    reported = settled(spark, root, ENCOUNTER)
    waiting = _stays(read_table(spark, source_dir, "encounters")).join(reported.select("src_order"), "src_order", "left_anti")
    lines = _lines(read_table(spark, source_dir, "claims"))
    lines.join(reported.filter("claim_order is not null").select("claim_order"), "claim_order", "left_anti").write.parquet(
        f"{work_dir(spark, 'claims-stream')}/unmatched-lines")
    columns = ["src_order", "claim_order", "encounter_id", "diagnosis_code", "present_on_admission"]
    return reported.select(*columns).unionByName(waiting.select("src_order", "encounter_id"), allowMissingColumns=True)


CLAIMS_MATCHING_STREAM_SQL = f"""
SELECT e.src_order, c.src_order AS claim_order, e.encounter_id, c.diagnosis_code, c.present_on_admission
FROM encounters e LEFT JOIN claims c ON c.encounter_id = e.encounter_id
  AND c.exported_at BETWEEN e.exported_at - INTERVAL {24 * MATCH_DAYS} HOURS AND e.exported_at + INTERVAL {24 * MATCH_DAYS} HOURS
WHERE e.encounter_class = 'inpatient'
"""
