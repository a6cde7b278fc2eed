"""Matching streams that stop and go on; the rows are made up for the test."""

import datetime as dt

from tests.builders import table, ts
from wardline.streaming import claims

START = ts("2020-01-01T00:00:00Z")


def _write(spark, folder, part, stays, lines):
    rows = [dict(src_order=i, encounter_id=e, encounter_class=c, exported_at=START + dt.timedelta(days)) for i, e, c, days in stays]
    table(spark, "encounters", rows).coalesce(1).write.mode("append").parquet(f"{folder}/encounters.parquet")
    rows = [dict(src_order=i, claim_id=f"c{i}", encounter_id=e, diagnosis_code=f"d{part}", exported_at=START + dt.timedelta(days))
            for i, e, days in lines]
    table(spark, "claims", rows).coalesce(1).write.mode("append").parquet(f"{folder}/claims.parquet")


def test_a_restart_gives_the_same_rows(spark, tmp_path):
    folder, state = f"{tmp_path}/tables", f"{tmp_path}/state"
    parts = [([(1, "a", "inpatient", 0), (2, "b", "inpatient", 1), (3, "x", "outpatient", 1)], [(10, "a", 0), (11, "a", 5), (12, "x", 6)]),
             ([(4, "a", "inpatient", 40), (5, "late", "inpatient", 41)], [(13, "a", 50), (14, "b", 61), (15, "early", 62)]),
             ([(6, "early", "inpatient", 122), (7, "last", "inpatient", 200)], [(16, "b", 130), (17, "late", 200)])]
    for number, (stays, lines) in enumerate(parts):
        _write(spark, folder, number, stays, lines)
        claims.run_matching_stream(spark, folder, state)
    unmatched = {r.src_order for r in claims.settled(spark, state, claims.ENCOUNTER).filter("claim_order is null").collect()}
    assert unmatched == {5}  # too old for any further line; the last one still waits
    want = {(1, 10), (1, 11), (1, 13), (4, 10), (4, 11), (4, 13), (2, 14), (5, None), (6, 15), (7, None)}
    for again in (state, None):  # gone on with, and in one go
        rows = [(r.src_order, r.claim_order) for r in claims.claims_matching_stream(spark, folder, again).collect()]
        assert len(rows) == len(set(rows)) and set(rows) == want
    alone = {r.claim_order for r in claims.settled(spark, state, claims.LINE).collect()}
    assert alone == {12, 16}  # the line exported last still waits
