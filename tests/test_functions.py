"""Column expressions on hand-derived boundary cases."""

import datetime as dt

from pyspark.sql import functions as F

from wardline.functions import codes, dates
from wardline.functions.draws import uniform_choice, weighted_choice
from wardline.operators import layouts


def _one_col(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_age_in_days(spark):
    df = spark.createDataFrame([(0,), (1,), (365,), (366,), (None,)], "d int")
    birth = F.lit(dt.date(2020, 1, 1))
    at = F.date_add(birth, F.col("d"))
    got = [r[0] for r in df.select(dates.age_in_days(birth, at)).collect()]
    assert got == [1, 1, 365, 0, 0]


def test_stay_and_adjusted_stay(spark):
    df = spark.createDataFrame([(dt.date(2023, 5, 1), dt.date(2023, 5, 1)),
                                (dt.date(2023, 5, 1), dt.date(2023, 4, 28)),
                                (dt.date(2023, 5, 1), None)], "a date, b date")
    los = dates.days_between(F.col("a"), F.col("b"))
    got = [tuple(r) for r in df.select(los, dates.adjusted_stay(los)).collect()]
    assert got == [(0, 1), (-3, 1), (None, None)]


def test_completed_years_leap_day_and_reversed(spark):
    rows = [(dt.date(2000, 2, 29), dt.date(2001, 2, 28), 1),
            (dt.date(2000, 2, 29), dt.date(2004, 2, 28), 3),
            (dt.date(2000, 2, 29), dt.date(2004, 2, 29), 4),
            (dt.date(1990, 2, 28), dt.date(2023, 5, 27), 33),
            (dt.date(2020, 6, 15), dt.date(2019, 6, 20), 0),
            (dt.date(2020, 6, 15), dt.date(2019, 6, 10), -1),
            (None, dt.date(2019, 6, 10), None)]
    df = spark.createDataFrame(rows, "b date, a date, want int")
    got = df.select(dates.completed_years(F.col("b"), F.col("a")).alias("y"), "want").collect()
    assert [r.y for r in got] == [r.want for r in got]


def test_age_bands_turn_a_year_early(spark):
    assert _one_col(spark, [0, 3, 4, 8, 9, None], lambda c: dates.age_band(c, 5), "int") == [
        "00", "00", "01", "01", "02", None]
    assert _one_col(spark, [8, 9, 33], lambda c: dates.age_band(c, 10), "int") == ["00", "01", "03"]


def test_weekday_code_saturday_is_zero(spark):
    days = [dt.date(2023, 5, 27), dt.date(2023, 5, 28), dt.date(2023, 5, 29)]
    assert _one_col(spark, days, dates.weekday_code, "date") == [0, 1, 2]


def test_tolerant_date_parse(spark):
    got = _one_col(spark, ["02281990", "19900228", "1990-02-28", "02/28/1990", "2/28/1990", "garbage", None],
                   dates.parse_date_text)
    assert got == [dt.date(1990, 2, 28)] * 5 + [None, None]


def test_charge_is_cut_and_capped(spark):
    got = _one_col(spark, ["0.99", "10000000.00", None, "n/a", "12345.99", "500", "12.3456"],
                   codes.charge_dollars)
    assert got == [0, 9999999, None, None, 12345, 500, 12]


def test_payer_category_rules(spark):
    df = spark.createDataFrame([("Medicaid", "GOVERNMENT"), ("Medicare", "GOVERNMENT"),
                                ("Medi-Cal", "GOVERNMENT"), ("Aetna", "PRIVATE"),
                                ("NO_INSURANCE", "NO_INSURANCE"), ("Odd", None), ("Odd", "government")],
                               "name string, ownership string")
    pdd = codes.payer_category(F.col("name"), F.col("ownership"), codes.OTHER_GOVERNMENT_PDD)
    ip = codes.payer_category(F.col("name"), F.col("ownership"), codes.OTHER_GOVERNMENT_INPATIENT)
    got = [tuple(r) for r in df.select(pdd, ip).collect()]
    assert got == [("02", "06"), ("01", "01"), ("02", "02"), ("03", "03"), ("08", "08"),
                   ("09", "09"), ("09", "09")]


def test_county_codes(spark):
    got = _one_col(spark, ["Kern County", "Alameda County", "Yuba County", "Invalid", "Nowhere County",
                           "kern County", None], codes.county_code)
    assert got == ["15", "01", "58", "-", "00", "00", None]


def test_lookups_exact_match(spark):
    assert _one_col(spark, ["white", "White", None, "native"], codes.race_code) == ["R5", "99", "99", "R1"]
    assert _one_col(spark, ["hispanic", "Hispanic ", None], codes.ethnicity_code) == ["E1", "99", "99"]
    assert _one_col(spark, ["M", "F", "female", None], codes.sex_code) == ["M", "F", "U", "U"]
    assert _one_col(spark, ["Spanish", "", "spanish", None], codes.language_code) == ["SPA", "", "-", "-"]
    assert _one_col(spark, ["HMO", "PPO", " PPO", None], codes.coverage_type_code) == ["1", "2", "-", "-"]
    assert _one_col(spark, ["Kaiser", "Aetna", "Other"], codes.plan_code) == ["0055", "0176", "0000"]
    assert _one_col(spark, ["788", "999", None], codes.drg_whitelist) == ["788", "", ""]


def test_ssn_forms(spark):
    assert _one_col(spark, ["999-12-3456", "999123456", None], codes.ssn_key) == [
        "999123456", "999123456", "000000001"]


def test_fixed_width_cuts_and_pads(spark):
    fields = [layouts.Field("code", 7, "code"), layouts.Field("n", 8, "n", justify=layouts.RIGHT),
              layouts.Field("blank", 3, None)]
    df = spark.createDataFrame([("169553002", "123"), (None, None)], "code string, n string")
    lines = [r.value for r in layouts.fixed_width_lines(df, fields).collect()]
    assert lines == ["1695530" + "     123" + "   ", " " * 18]


def test_draws_are_reproducible_under_repartitioning(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "k")
    draw = uniform_choice(["a", "b", "c"], 7, "f", F.col("k")).alias("v")
    one = {r.k: r.v for r in df.select("k", draw).collect()}
    other = {r.k: r.v for r in df.repartition(13).select("k", draw).collect()}
    assert one == other
    reseeded = {r.k: r.v for r in df.select("k", uniform_choice(["a", "b", "c"], 8, "f", F.col("k")).alias("v")).collect()}
    assert reseeded != one


def test_weighted_draw_frequencies_within_four_sigma(spark):
    n = 100000
    df = spark.range(0, n).withColumnRenamed("id", "k")
    counts = {r.v: r["count"] for r in df.select(
        weighted_choice(codes.LANGUAGE_WEIGHTS, 1, "pls", F.col("k")).alias("v")).groupBy("v").count().collect()}
    total = sum(w for _, w in codes.LANGUAGE_WEIGHTS)
    for value, weight in codes.LANGUAGE_WEIGHTS:
        p = weight / total
        expected, sigma = n * p, (n * p * (1 - p)) ** 0.5
        assert abs(counts.get(value, 0) - expected) <= 4 * sigma, value


def test_layout_shapes():
    assert len(layouts.PDD_FIELDS) == 213
    assert len(layouts.INPATIENT_FIELDS) == 154
    assert len(layouts.INPATIENT_VERBOSE_FIELDS) == 159
    assert layouts.LINE_WIDTH == 1431
    assert len({f.fieldid for f in layouts.PDD_FIELDS}) == 213


def test_repeating_groups_order():
    pdd = [f.fieldid for f in layouts.PDD_FIELDS]
    start = pdd.index("odiag1")
    assert pdd[start:start + 4] == ["odiag1", "opoa1", "odiag2", "opoa2"]
    assert pdd[start + 46:start + 48] == ["odiag24", "opoa24"]
    proc = pdd.index("proc_p")
    assert pdd[proc:proc + 6] == ["proc_p", "proc_pdt", "proc_pdy", "oproc1", "procdt1", "procdy1"]
    assert pdd[proc + 72:proc + 75] == ["oproc24", "procdt24", "procdy24"]
    assert pdd[proc + 75:proc + 77] == ["ecm1", "epoa1"]
    names = [f.name for f in layouts.INPATIENT_FIELDS]
    assert names[names.index("Principal Procedure Code"):][:4] == [
        "Principal Procedure Code", "Principal Procedure Date", "Principal Procedure Days", "Procedure Code 1"]
    widths = {f.name: f.width for f in layouts.INPATIENT_FIELDS}
    assert widths["Diagnosis 1"] == 7 and widths["Procedure Days 24"] == 8 and widths["Not in Use 2"] == 356


def test_lookup_keys_with_quotes_and_backslashes(spark):
    table = {"O'Brien": "Q", "a\\b": "B", "": "E"}
    got = _one_col(spark, ["O'Brien", "a\\b", "", "other", None], lambda c: codes.lookup(c, table, "d"))
    assert got == ["Q", "B", "E", "d", "d"]
