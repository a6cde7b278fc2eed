"""Sketch-based reports against exact answers on the test tables."""

import duckdb
from pyspark.sql import functions as F

from tests.compare import data_dir, duck
from wardline.operators import patients
from wardline.plans import reports


def test_distinct_patients_within_tolerance(spark):
    src = data_dir("sf0.01")
    got = {r.organization_id: r.patients_approx for r in
           reports.approx_distinct_patients_by_facility(spark, src).collect()}
    exact = dict(duck(src).execute(
        "SELECT organization_id, count(DISTINCT patient_id) FROM encounters "
        "WHERE encounter_class = 'inpatient' AND organization_id IS NOT NULL GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    for org, n in exact.items():
        if n <= 100:
            assert got[org] == n
        else:
            assert abs(got[org] - n) <= 0.05 * n


def test_stay_quantiles_satisfy_rank_bounds(spark):
    src = data_dir("sf0.01")
    got = {r.organization_id: r for r in reports.approx_stay_quantiles(spark, src).collect()}
    stays = duck(src).execute(
        "SELECT organization_id, date_diff('day', CAST(timezone('UTC', start_ts) AS DATE), "
        "CAST(timezone('UTC', stop_ts) AS DATE)) FROM encounters WHERE encounter_class = 'inpatient' "
        "AND organization_id IS NOT NULL AND stop_ts IS NOT NULL").fetchall()
    per_org = {}
    for org, los in stays:
        per_org.setdefault(org, []).append(los)
    assert got.keys() == per_org.keys()
    for org, values in per_org.items():
        n = len(values)
        assert got[org].n == n
        e = max(1, 0.01 * n)
        for q, v in ((0.5, got[org].los_p50), (0.9, got[org].los_p90)):
            assert v in values
            assert sum(x < v for x in values) <= q * n + e
            assert sum(x <= v for x in values) >= q * n - e


def test_sample_is_reproducible_and_sized(spark):
    from wardline.plans import selection
    src = data_dir("sf0.01")
    one = {r.patient_id for r in selection.cohort_sample(spark, src, 100, 11).collect()}
    two = {r.patient_id for r in selection.cohort_sample(spark, src, 100, 11).collect()}
    other = {r.patient_id for r in selection.cohort_sample(spark, src, 100, 12).collect()}
    everyone = {r[0] for r in duckdb.sql(f"SELECT patient_id FROM '{src}/patients.parquet'").fetchall()}
    assert one == two and len(one) == 100 and one <= everyone and one != other
    assert len({r.patient_id for r in selection.cohort_sample(spark, src, 10 ** 6, 11).collect()}) == len(everyone)


def test_sample_takes_the_lowest_ranks(spark):
    """The sample is the same as from ranking every patient, for any size."""
    people = spark.range(3000).select(F.concat(F.lit("p"), F.col("id")).alias("patient_id"))
    ranked = [r.patient_id for r in people.orderBy(F.xxhash64(F.lit(5), "patient_id"), "patient_id").collect()]
    for size in (0, 1, 100, 2900, 3000, 5000):
        assert {r.patient_id for r in patients.sample(people, size, 5).collect()} == set(ranked[:size])
    assert patients.sample(people.limit(0), 10, 5).count() == 0
