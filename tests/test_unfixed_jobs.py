"""Jobs without a fixed statement: brute-force versions, round trips and distributions."""

import collections

import duckdb
from pyspark.sql import functions as F

from tests.builders import table, ts
from tests.compare import data_dir
from tests.test_linkage import _brute_force
from wardline.functions import codes, dates
from wardline.operators import enrich
from wardline.operators.layouts import PDD_FIELDS
from wardline.plans import reports, rules
from wardline.plans.extracts import pdd_fill_rates
from wardline.sources.lookups import city_lookup


def _within_four_sigma(counts: dict, probabilities: dict) -> None:
    n = sum(counts.values())
    assert set(counts) <= set(probabilities)
    for value, p in probabilities.items():
        expected, sigma = n * p, (n * p * (1 - p)) ** 0.5
        assert abs(counts.get(value, 0) - expected) <= 4 * sigma + 1e-9, (value, counts.get(value, 0), expected)


def test_drawn_fields_follow_their_distributions(spark):
    rows = rules.admission_fields(spark, data_dir("sf0.1")).collect()
    _within_four_sigma(collections.Counter(r.admtype_ns for r in rows),
                       {v: 1 / len(codes.ADMISSION_TYPES) for v in codes.ADMISSION_TYPES})
    newborn = [r for r in rows if r.admtype_ns == "4"]
    _within_four_sigma(collections.Counter(r.srcpo_ns for r in newborn), {"5": 0.5, "6": 0.5})
    disp = rules.disposition_draw(spark, data_dir("sf0.1")).collect()
    _within_four_sigma(collections.Counter(r.disp for r in disp),
                       {v: 1 / len(codes.DISPOSITION_CODES) for v in codes.DISPOSITION_CODES})
    dnr = rules.dnr_flag(spark, data_dir("sf0.1")).collect()
    _within_four_sigma(collections.Counter(r.dnr for r in dnr), {"Y": 0.5, "N": 0.5})


def test_language_imputation_codes_and_draws(spark):
    source = data_dir("sf0.1")
    rows = rules.language_imputation(spark, source).collect()
    stated = dict(duckdb.sql(
        f"SELECT src_order, value FROM '{source}/observations.parquet' "
        "WHERE description = 'Preferred language'").fetchall())
    drawn = collections.Counter()
    for r in rows:
        if r.obs_order is not None and stated[r.obs_order] is not None:
            assert r.pls_wrtin == stated[r.obs_order]
        else:
            drawn[r.pls_wrtin] += 1
        assert r.pls_abbr == codes.LANGUAGE_CODES.get(r.pls_wrtin, codes.LANGUAGE_DEFAULT)
    total = sum(w for _, w in codes.LANGUAGE_WEIGHTS)
    _within_four_sigma(drawn, {v: w / total for v, w in codes.LANGUAGE_WEIGHTS})


def test_dates_survive_their_layout_texts(spark):
    rows = rules.tolerant_date_parse(spark, data_dir("sf0.01")).collect()
    assert rows and all(r.round_trip_ok for r in rows)


def test_hospital_cities_get_their_county(spark):
    cities = table(spark, "city_county", [
        dict(src_order=1, city="Fremont", county="Kern"), dict(src_order=2, city="FREMONT", county="Alameda"),
        dict(src_order=3, city="Fresno", county="Fresno County"), dict(src_order=4, city="Reno", county="Washoe")])
    orgs = spark.createDataFrame([("fremont",), ("FRESNO",), ("Reno",), ("Nowhere",), (" Fresno",), (None,)], "city string")
    got = enrich.with_city_county(orgs, "city", "code", city_lookup(cities)).collect()
    assert {r.city: r.code for r in got} == {
        "fremont": "01", "FRESNO": "10", "Reno": "00", "Nowhere": "19", " Fresno": "19", None: None}


def _readmissions(spark, folder, stays):
    """Readmissions after the stays (first and last day, or None while open) of one patient."""
    rows = [dict(encounter_id=f"e{i}", src_order=i, patient_id="p1", organization_id="o1", encounter_class="inpatient",
                 start_ts=ts(f"{a}T10:00:00Z"), stop_ts=ts(f"{b}T09:00:00Z") if b else None,
                 exported_at=ts("2024-01-01T00:00:00Z")) for i, (a, b) in enumerate(stays)]
    table(spark, "encounters", rows).write.parquet(f"{folder}/encounters.parquet")
    table(spark, "patients", [dict(patient_id="p1", src_order=1)]).write.parquet(f"{folder}/patients.parquet")
    (row,) = reports.readmissions_30d(spark, str(folder)).collect()
    return row.discharges, row.readmissions


def test_readmissions_count_open_and_overlapping_stays(spark, tmp_path):
    assert _readmissions(spark, tmp_path / "open", [("2023-01-01", "2023-01-05"), ("2023-02-04", None)]) == (1, 1)
    assert _readmissions(spark, tmp_path / "late", [("2023-01-01", "2023-01-05"), ("2023-02-05", None)]) == (1, 0)
    # the second stay overlaps the first; the third follows both
    stays = [("2023-01-01", "2023-01-10"), ("2023-01-05", "2023-01-20"), ("2023-01-25", "2023-01-26")]
    assert _readmissions(spark, tmp_path / "overlap", stays) == (3, 2)


def test_slash_dates_parse(spark):
    texts = spark.createDataFrame([("02/28/1990",), ("2/8/1990",), ("02281990",), ("1990-02-28",), ("soon",)], "t string")
    got = [str(r.d) for r in texts.select(dates.parse_date_text(F.col("t")).alias("d")).collect()]
    assert got == ["1990-02-28", "1990-02-08", "1990-02-28", "1990-02-28", "None"]


def test_record_numbering_opens_only_its_own_tables(spark, tmp_path):
    for name in ("patients", "encounters", "observations", "claims", "coverages", "code_crosswalk"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir('sf0.001')}/{name}.parquet")
    assert rules.record_numbering(spark, str(tmp_path)).count() > 0


def test_linkage_on_patients_matches_brute_force(spark):
    source = data_dir("sf0.01")
    rows = duckdb.sql(f"SELECT patient_id, src_order, ssn, birth_date, street FROM '{source}/patients.parquet'").fetchall()
    got = {r.patient_id: (r.person_id, r.group_size) for r in
           reports.patient_linkage_components(spark, source).collect()}
    assert got == _brute_force(rows)


def test_pdd_fill_rates_match_counts(spark):
    source = data_dir("sf0.001")
    laid = rules.layout_conform(spark, source)
    rates = {r.column: (r.filled, r.rows) for r in pdd_fill_rates(spark, source).collect()}
    rows = laid.collect()
    assert len(rates) == 213
    for field, name in zip(PDD_FIELDS, laid.columns):
        filled = sum(1 for r in rows if r[name] is not None and str(r[name]) != "")
        assert rates[field.fieldid] == (filled, len(rows))
