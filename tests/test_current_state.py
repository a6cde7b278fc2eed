"""The current-state encounter merge and the streaming jobs built on it."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same, data_dir
from wardline.plans import ingest
from wardline.sources.tables import read_table
from wardline.streaming import encounters as streaming


def _scratch():
    return tempfile.mkdtemp(prefix="wardline-test-")


def test_merge_is_idempotent_and_order_free(spark):
    src = data_dir("sf0.001")
    rows = read_table(spark, src, "encounters")
    early = rows.filter(F.col("exported_at") < "2019-01-01")
    late = rows.filter((F.col("exported_at") >= "2019-01-01") | F.col("exported_at").isNull())
    a, b = os.path.join(_scratch(), "a"), os.path.join(_scratch(), "b")
    ingest.merge_encounters(spark, late, a)
    ingest.merge_encounters(spark, early, a)
    ingest.merge_encounters(spark, early, a)
    ingest.merge_encounters(spark, rows, b)
    got_a = sorted((tuple(r) for r in ingest.current_encounters(spark, a).collect()), key=repr)
    got_b = sorted((tuple(r) for r in ingest.current_encounters(spark, b).collect()), key=repr)
    assert got_a == got_b
    assert len(got_a) == rows.select("encounter_id").distinct().count()


def test_incomplete_merge_is_ignored(spark):
    src = data_dir("sf0.001")
    target = os.path.join(_scratch(), "t")
    ingest.merge_encounters(spark, read_table(spark, src, "encounters"), target)
    # a merge that stopped before finishing leaves a folder without its marker
    os.makedirs(os.path.join(target, "0000000001-stopped", "current", "part=0"))
    assert {os.path.basename(f)[:10] for f in ingest.stored_parts(spark, target).values()} == {"0000000000"}
    ingest.merge_encounters(spark, read_table(spark, src, "encounters"), target)
    assert {os.path.basename(f)[:10] for f in ingest.stored_parts(spark, target).values()} == {"0000000002"}


def test_small_merge_writes_only_its_part(spark):
    rows = read_table(spark, data_dir("sf0.001"), "encounters")
    target = os.path.join(_scratch(), "t")
    ingest.merge_encounters(spark, rows, target)
    before = ingest.stored_parts(spark, target)
    again = rows.filter(F.col("src_order") == 1).withColumn("src_order", F.lit(10**9).cast("long")).withColumn(
        "exported_at", F.lit("2030-01-01").cast("timestamp"))
    merged = ingest.merge_encounters(spark, again, target)
    after = ingest.stored_parts(spark, target)
    assert len([p for p in after if after[p] != before[p]]) == 1
    assert merged.count() == rows.select("encounter_id").distinct().count()
    assert merged.filter("src_order = 1000000000").first().versions >= 2


def test_stream_restart_with_late_and_revised_files(spark):
    src = data_dir("sf0.001")
    rows = read_table(spark, src, "encounters")
    landing, root = os.path.join(_scratch(), "landing"), _scratch()
    os.makedirs(landing)
    # the newest exports arrive first, the older ones after a restart
    rows.filter(F.col("exported_at") >= "2020-01-01").coalesce(1).write.parquet(os.path.join(root, "f1"))
    rows.filter(F.col("exported_at") < "2020-01-01").coalesce(1).write.parquet(os.path.join(root, "f2"))
    state, checkpoint = os.path.join(root, "state"), os.path.join(root, "checkpoint")
    for i, part in enumerate(("f1", "f2")):
        for f in os.listdir(os.path.join(root, part)):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(root, part, f), os.path.join(landing, f"encounters-{i}.parquet"))
        streaming.run_encounter_stream(spark, landing, state, checkpoint)
    streaming.run_encounter_stream(spark, landing, state, checkpoint)
    current = streaming.current_state(spark, state)
    assert_same(streaming.daily_discharges(current), src, streaming.STREAMING_DAILY_DISCHARGES_SQL)
    patients = read_table(spark, src, "patients")
    assert_same(streaming.discharge_table(current, patients), src, streaming.STREAMING_DISCHARGE_EXTRACT_SQL)


def test_stream_reads_a_table_folder(spark):
    src = data_dir("sf0.001")
    tables = _scratch()
    for name in ("encounters", "patients"):
        read_table(spark, src, name).repartition(3).write.parquet(os.path.join(tables, f"{name}.parquet"))
    assert_same(streaming.streaming_daily_discharges(spark, tables), src, streaming.STREAMING_DAILY_DISCHARGES_SQL)


def test_registered_stream_continues_from_its_state(spark):
    src = data_dir("sf0.001")
    tables, root = _scratch(), _scratch()
    read_table(spark, src, "patients").write.parquet(os.path.join(tables, "patients.parquet"))
    rows, table = read_table(spark, src, "encounters"), os.path.join(tables, "encounters.parquet")
    rows.filter("src_order % 2 = 0").coalesce(1).write.parquet(table)
    for job in (streaming.streaming_daily_discharges, streaming.streaming_discharge_extract):
        job(spark, tables, os.path.join(root, job.__name__))
    late = rows.filter("src_order % 2 = 1")
    late.coalesce(1).write.mode("append").parquet(table)
    for job, sql in ((streaming.streaming_daily_discharges, streaming.STREAMING_DAILY_DISCHARGES_SQL),
                     (streaming.streaming_discharge_extract, streaming.STREAMING_DISCHARGE_EXTRACT_SQL)):
        state = os.path.join(root, job.__name__)
        for _ in range(2):
            assert_same(job(spark, tables, state), src, sql)
        changes = spark.read.parquet(os.path.join(state, "state", "changes"))
        # the second call read the late file only, the third none
        assert {r.batch_id for r in changes.select("batch_id").distinct().collect()} == {0, 1}
        assert changes.filter("batch_id = 1").count() == late.select("encounter_id").distinct().count()
