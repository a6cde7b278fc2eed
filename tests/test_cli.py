"""The command line runs a job end to end."""

import glob
import os
import tempfile

from tests.compare import data_dir
from wardline.__main__ import main


def test_cli_writes_a_report_and_an_extract(spark):
    out = tempfile.mkdtemp(prefix="wardline-test-")
    main(["demographic_counts", "--source", data_dir("sf0.001"), "--out", f"{out}/counts"])
    assert glob.glob(f"{out}/counts/part-*.csv")
    main(["inpatient_fixed_width_extract", "--source", data_dir("sf0.001"), "--out", f"{out}/fw",
          "--encounter-class", "emergency", "--population", "20", "--single-file"])
    lines = [line for f in glob.glob(f"{out}/fw/part-*") for line in open(f, encoding="utf-8").read().split("\n") if line]
    assert lines and all(len(line) == 1431 for line in lines)
    assert os.path.exists(f"{out}/fw/_SUCCESS") and len(glob.glob(f"{out}/fw/part-*")) == 1


def test_cli_selects_a_cohort_for_a_yearly_extract(spark):
    out = tempfile.mkdtemp(prefix="wardline-test-")
    main(["pdd_yearly_extract", "--source", data_dir("sf0.001"), "--out", f"{out}/women", "--sex", "F",
          "--ages", "20-90", "--as-of", "2024-12-31", "--years", "2010-2024"])
    rows = spark.read.option("header", True).csv(f"{out}/women/full")
    assert {r.sex for r in rows.select("sex").distinct().collect()} == {"F"}
    assert sum(r.records for r in spark.read.parquet(f"{out}/women/counts").collect()) == rows.count()
