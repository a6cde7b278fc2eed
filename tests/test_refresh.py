"""Refreshing discharge files by year; the encounters are made up for the test."""

import os

from tests.builders import table, ts
from tests.compare import data_dir, rows_of_spark
from wardline.plans import refresh
from wardline.sources.tables import read_table


def _stay(number, stop, **more):
    return dict(dict(encounter_id=f"e{number}", src_order=number, start_ts=ts("2019-12-01T00:00:00Z"), stop_ts=stop and ts(stop),
                     encounter_class="inpatient", exported_at=ts("2021-01-01T00:00:00Z"), total_cost="1"), **more)


def _files(root):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns
            for folder, _, names in os.walk(root) if os.path.basename(folder) != refresh.YEARS for f in names if f.startswith("part-")}


def test_only_changed_years_are_written(spark, tmp_path):
    root = f"{tmp_path}/split"
    first = [_stay(1, "2019-12-31T23:00:00Z"), _stay(2, "2020-01-01T00:00:00Z"), _stay(3, "2021-05-01T00:00:00Z"),
             _stay(4, "2022-05-01T00:00:00Z", payer_id="a", reason_code=None), _stay(5, None)]

    def run(rows):
        return refresh.refresh_years(refresh.discharges(table(spark, "encounters", rows)), root)

    assert run(first) == [(2019, 1, True), (2020, 1, True), (2021, 1, True), (2022, 1, True)]
    before = _files(root)
    assert run(first) == [(2019, 1, False), (2020, 1, False), (2021, 1, False), (2022, 1, False)]
    assert _files(root) == before

    again = dict(exported_at=ts("2021-02-01T00:00:00Z"))
    second = first + [_stay(1, "2019-12-31T23:00:00Z", **again | {"src_order": 11}),  # the same once more
                      _stay(2, "2019-12-30T00:00:00Z", **again),  # moves to another year, which leaves 2020 empty
                      _stay(4, "2022-05-01T00:00:00Z", payer_id=None, reason_code="a", **again)]  # a value changes its column
    assert run(second) == [(2019, 2, True), (2020, 0, True), (2021, 1, False), (2022, 1, True)]
    assert before.items() <= _files(root).items()
    full = refresh.discharges(table(spark, "encounters", second))
    assert rows_of_spark(refresh.read_years(spark, root).select(*full.columns)) == rows_of_spark(full)
    assert 2020 not in refresh.stored_years(spark, root)
    assert run(second) == [(2019, 2, False), (2021, 1, False), (2022, 1, False)]
    assert run([]) == [(2019, 0, True), (2021, 0, True), (2022, 0, True)]
    assert refresh.read_years(spark, root) is None


def test_an_interrupted_refresh_leaves_the_state_before(spark, tmp_path):
    root = f"{tmp_path}/split"
    rows = refresh.discharges(table(spark, "encounters", [_stay(1, "2020-01-01T00:00:00Z")]))
    refresh.refresh_years(rows, root)
    rows.write.partitionBy(refresh.YEAR_PARTITION).parquet(f"{root}/99990101T000000.000000-x/data")
    assert list(refresh.stored_years(spark, root)) == [2020]
    assert refresh.refresh_years(rows, root) == [(2020, 1, False)]


def test_files_equal_a_full_run(spark, monkeypatch, tmp_path):
    root = f"{tmp_path}/split"
    monkeypatch.setattr(refresh, "work_dir", lambda *_: root)
    refresh.yearly_refresh(spark, data_dir("sf0.001"))
    full = refresh.discharges(read_table(spark, data_dir("sf0.001"), "encounters"))
    assert rows_of_spark(refresh.read_years(spark, root).select(*full.columns)) == rows_of_spark(full)
    folders = {os.path.dirname(f) for f in _files(root)}
    assert folders == {y.folder for y in refresh.stored_years(spark, root).values()}
