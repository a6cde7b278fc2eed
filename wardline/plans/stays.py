"""Reports over current inpatient stays: episodes, bed census, coverage, expected stay, comorbidity.

Every job first reduces its rows to a grain that the calendar, the code tables or the organizations bound
(for example one row per patient and admission date), so a patient or organization that holds a large share
of all stays costs no task more than that.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions import dates
from wardline.operators import diagnoses
from wardline.operators.lists import whole_lists
from wardline.plans import sql_text as q
from wardline.plans.reports import current_inpatient
from wardline.session import materialize
from wardline.sources.lookups import crosswalk_lookup
from wardline.sources.tables import read_table

# Width in years of the age bands that stays are compared within.
AGE_BAND_YEARS = 10
# A sequence of procedures is common if this share of all stays has it, and this many stays.
COMMON_PERCENT, COMMON_STAYS = 2, 5


def _with_dates(stays: DataFrame) -> DataFrame:
    """Add the UTC dates ``first`` and ``until``; an open stay reaches to the day it was exported."""
    return stays.withColumn("first", dates.utc_date(F.col("start_ts"))).withColumn(
        "until", dates.utc_date(F.coalesce("stop_ts", "exported_at")))


_DATED_SQL = f"""{q.CURRENT},
s AS (SELECT encounter_id, patient_id, organization_id, stop_ts IS NULL AS is_open, {q.utc_date('start_ts')} AS a,
        {q.utc_date('coalesce(stop_ts, exported_at)')} AS b
      FROM cur WHERE {q.INPATIENT})"""


def care_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inpatient stays of a patient that share a date, directly or through others, as one episode of care.

    An admission on the day of a discharge (a transfer) continues the episode.
    """
    stays = _with_dates(current_inpatient(
        spark, source_dir, "patient_id", "organization_id", "start_ts", "stop_ts")).filter("patient_id IS NOT NULL")
    per_day = stays.groupBy("patient_id", "organization_id", "first").agg(
        F.max(F.greatest("first", "until")).alias("last"), F.count(F.lit(1)).alias("stays"),
        F.bool_or(F.col("stop_ts").isNull()).alias("open"))
    in_order = Window.partitionBy("patient_id").orderBy("first")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("_reached").isNull() | (F.col("first") > F.col("_reached")), F.col("first"))
    latest_begin = F.last(begins, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return per_day.withColumn("_reached", reached).withColumn("admit_date", latest_begin).groupBy(
        "patient_id", "admit_date").agg(
        F.max("last").alias("end_date"), F.sum("stays").alias("stays"),
        F.count_distinct("organization_id").alias("organizations"), F.bool_or("open").alias("still_open"))


CARE_EPISODES_SQL = f"""
WITH {_DATED_SQL},
t AS (SELECT * REPLACE (greatest(a, b) AS b) FROM s WHERE patient_id IS NOT NULL),
f AS (SELECT DISTINCT patient_id, a AS admit_date FROM t WHERE NOT EXISTS (
        SELECT 1 FROM t o WHERE o.patient_id = t.patient_id AND o.a < t.a AND o.b >= t.a))
SELECT t.patient_id, f.admit_date, max(t.b) AS end_date, count(*) AS stays,
  count(DISTINCT t.organization_id) AS organizations, bool_or(t.is_open) AS still_open
FROM t ASOF JOIN f ON t.patient_id = f.patient_id AND t.a >= f.admit_date
GROUP BY 1, 2
"""


def daily_inpatient_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupied beds and distinct patients per organization and day.

    The day of discharge is not occupied.  Stays become changes of the count on their first day and on the day
    after their last; only the sums of these changes are spread over the calendar, never the stays.
    """
    stays = _with_dates(current_inpatient(
        spark, source_dir, "organization_id", "patient_id", "start_ts", "stop_ts")).filter("until > first")
    alike = stays.groupBy("organization_id", "patient_id", "first", "until").agg(F.count(F.lit(1)).alias("n"))
    # unknown patients are never counted, so their rows are spread by date
    one_patient = Window.partitionBy(
        "organization_id", "patient_id", F.when(F.col("patient_id").isNull(), F.col("first"))).orderBy("first", "until")
    covered = F.max("until").over(one_patient.rowsBetween(Window.unboundedPreceding, -1))
    present = alike.withColumn("seen_from", F.greatest(F.col("first"), covered)).withColumn(
        "seen", (F.col("patient_id").isNotNull() & (F.col("until") > F.col("seen_from"))).cast("long"))

    def change(day: str, beds: Column, patients: Column) -> Column:
        return F.struct(F.col(day).alias("day"), beds.alias("beds"), patients.alias("patients"))

    nothing = F.lit(0).cast("long")
    changes = present.select("organization_id", F.inline(F.array(
        change("first", F.col("n"), nothing), change("seen_from", nothing, F.col("seen")),
        change("until", -F.col("n"), -F.col("seen")))))
    per_day = changes.groupBy("organization_id", "day").agg(
        F.sum("beds").alias("beds"), F.sum("patients").alias("patients"))
    calendar = Window.partitionBy("organization_id").orderBy("day")
    level = per_day.select(
        "organization_id", "day", F.lead("day").over(calendar).alias("next"),
        F.sum("beds").over(calendar).alias("beds"), F.sum("patients").over(calendar).alias("patients"))
    return level.filter("beds > 0").select(
        "organization_id", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "beds", "patients")


DAILY_INPATIENT_CENSUS_SQL = f"""
WITH {_DATED_SQL},
d AS (SELECT organization_id, patient_id, CAST(unnest(generate_series(a, b - 1, INTERVAL 1 DAY)) AS DATE) AS day
      FROM s WHERE b > a)
SELECT organization_id, day, count(*) AS beds, count(DISTINCT patient_id) AS patients FROM d GROUP BY 1, 2
"""


def coverage_at_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    """The patient's coverage in force on the admission date of every stay, null where there is none.

    Of several, the one that started last counts, then the smallest id.
    """
    stays = current_inpatient(spark, source_dir, "patient_id", "start_ts").select(
        "encounter_id", "patient_id", dates.utc_date(F.col("start_ts")).alias("admitted"))
    policy = F.struct("coverage_id", "payer_id", "coverage_type")
    policies = read_table(spark, source_dir, "coverages").filter("start_date IS NOT NULL").groupBy(
        "patient_id", "start_date", "end_date").agg(F.min(policy).alias("policy"))
    in_force = (F.col("start_date") <= F.col("admitted")) & (
        F.col("end_date").isNull() | (F.col("end_date") >= F.col("admitted")))
    latest_first = F.struct((-F.unix_date("start_date")).alias("age"), F.col("policy"))
    chosen = stays.filter("patient_id IS NOT NULL").select("patient_id", "admitted").distinct().join(
        policies, "patient_id").filter(in_force).groupBy("patient_id", "admitted").agg(
        F.min(latest_first)["policy"].alias("policy"))
    return stays.join(chosen, ["patient_id", "admitted"], "left").select("encounter_id", "policy.*")


COVERAGE_AT_ADMISSION_SQL = f"""
WITH {_DATED_SQL},
m AS (SELECT s.encounter_id, c.coverage_id, c.payer_id, c.coverage_type, row_number() OVER (
        PARTITION BY s.encounter_id ORDER BY c.start_date DESC NULLS LAST, c.coverage_id) AS rn
      FROM s LEFT JOIN coverages c ON c.patient_id = s.patient_id AND c.start_date <= s.a
        AND (c.end_date IS NULL OR c.end_date >= s.a))
SELECT encounter_id, coverage_id, payer_id, coverage_type FROM m WHERE rn = 1
"""


def expected_stay_by_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean stay of each organization against the mean of patients of the same sex and age anywhere."""
    cur = current_inpatient(spark, source_dir, "organization_id", "patient_id", "start_ts", "stop_ts")
    people = read_table(spark, source_dir, "patients").select("patient_id", "sex", "birth_date")
    left = dates.utc_date(F.col("stop_ts"))
    days = dates.adjusted_stay(dates.days_between(dates.utc_date(F.col("start_ts")), left))
    band = F.floor((dates.completed_years(F.col("birth_date"), left) + 1) / AGE_BAND_YEARS)
    groups = cur.filter("stop_ts IS NOT NULL").join(people, "patient_id").filter(F.col("birth_date") <= left).groupBy(
        "organization_id", "sex", band.alias("band")).agg(F.count(F.lit(1)).alias("n"), F.sum(days).alias("days"))
    alike = Window.partitionBy("sex", "band")
    usual = groups.withColumn("usual", F.sum("days").over(alike) / F.sum("n").over(alike))
    return usual.groupBy("organization_id").agg(
        F.sum("n").alias("discharges"), (F.sum("days") / F.sum("n")).alias("mean_stay"),
        (F.sum(F.col("n") * F.col("usual")) / F.sum("n")).alias("expected_stay"),
    ).withColumn("ratio", F.col("mean_stay") / F.col("expected_stay"))


EXPECTED_STAY_BY_FACILITY_SQL = f"""
WITH {_DATED_SQL},
d AS (SELECT s.organization_id, greatest(date_diff('day', a, b), 1) AS stay,
        avg(greatest(date_diff('day', a, b), 1)) OVER (
          PARTITION BY p.sex, floor(({q.years_between('p.birth_date', 'b')} + 1) / 10)) AS usual
      FROM s JOIN patients p ON s.patient_id = p.patient_id WHERE NOT is_open AND p.birth_date <= b)
SELECT organization_id, count(*) AS discharges, avg(stay) AS mean_stay, avg(usual) AS expected_stay,
  avg(stay) / avg(usual) AS ratio
FROM d GROUP BY 1
"""


def comorbid_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of ICD codes that discharges have together, and how much more often than by chance.

    Discharges with the same set of codes are counted once with their number before pairs are formed.
    """
    mapped = diagnoses.mapped_claim_lines(read_table(spark, source_dir, "claims"),
                                          crosswalk_lookup(read_table(spark, source_dir, "code_crosswalk")))
    found = mapped.join(current_inpatient(spark, source_dir), "encounter_id", "left_semi")
    code_sets = materialize(
        found.groupBy("encounter_id").agg(F.sort_array(F.collect_set("icd_code")).alias("codes"))
        .groupBy("codes").agg(F.count(F.lit(1)).alias("n")), "code-sets")
    with_code = code_sets.select(F.explode("codes").alias("code"), "n").groupBy("code").agg(F.sum("n").alias("n"))
    later = F.slice("codes", F.col("pos") + 2, F.size("codes"))
    pairs = code_sets.select("codes", "n", F.posexplode("codes").alias("pos", "code_a")).select(
        "code_a", F.explode(later).alias("code_b"), "n").groupBy("code_a", "code_b").agg(F.sum("n").alias("together"))
    total = code_sets.agg(F.sum("n")).scalar()
    return pairs.join(with_code.toDF("code_a", "a"), "code_a").join(with_code.toDF("code_b", "b"), "code_b").select(
        "code_a", "code_b", "together", (F.col("together").cast("double") * total / (F.col("a").cast("double") * F.col("b"))).alias("lift"))


COMORBID_DIAGNOSES_SQL = f"""
WITH {q.CURRENT}, {q.CROSSWALK},
d AS (SELECT DISTINCT e.encounter_id, w.icd_code AS code
      FROM cur e JOIN claims c ON c.encounter_id = e.encounter_id JOIN cw w ON c.diagnosis_code = w.snomed_code
      WHERE e.{q.INPATIENT} AND w.icd_code <> ''),
k AS (SELECT code, count(*) AS n FROM d GROUP BY 1),
p AS (SELECT x.code AS code_a, y.code AS code_b, count(*) AS together
      FROM d x JOIN d y ON x.encounter_id = y.encounter_id AND x.code < y.code GROUP BY 1, 2)
SELECT code_a, code_b, together,
  together * (SELECT count(DISTINCT encounter_id) FROM d) / (a.n * b.n) AS lift
FROM p JOIN k a ON a.code = code_a JOIN k b ON b.code = code_b
"""


def readmission_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of inpatients not yet readmitted by days since discharge (Kaplan-Meier).

    A discharge is followed until the patient's next stay begins on a later date.  Follow-up ends without a
    readmission at death or with the last day of the export, so recent discharges count only for the days that
    they could be observed.  A patient's stays are first reduced to distinct dates.
    """
    known = read_table(spark, source_dir, "patients").select("patient_id", "death_date")
    stays = current_inpatient(spark, source_dir, "patient_id", "start_ts", "stop_ts").join(known, "patient_id").select(
        "patient_id", "death_date", dates.utc_date(F.col("start_ts")).alias("start"), dates.utc_date(F.col("stop_ts")).alias("stop"))
    stays = materialize(stays, "followed-stays")
    last_day = read_table(spark, source_dir, "encounters").agg(F.max(dates.utc_date(F.col("start_ts")))).scalar()
    starts = stays.groupBy("patient_id", "start").agg(F.count(F.lit(1)).alias("stays")).groupBy("patient_id").agg(
        F.collect_list(F.struct("start", "stays")).alias("starts"))
    # a stay that ends before it begins must not count as its own readmission
    discharged = stays.filter("stop is not null").groupBy(
        "patient_id", "death_date", "stop", F.when(F.col("start") > F.col("stop"), F.col("start")).alias("own")).agg(
        F.count(F.lit(1)).alias("n"))
    later = F.filter("starts", lambda s: (s["start"] > F.col("stop")) & ((s["stays"] > 1) | ~s["start"].eqNullSafe(F.col("own"))))
    followed = discharged.join(starts, "patient_id").withColumns({
        "back": F.array_min(F.transform(later, lambda s: s["start"])), "end": F.least("death_date", last_day)})
    readmitted = F.col("back").isNotNull() & (F.col("back") <= F.col("end"))
    per_day = followed.select(F.datediff(F.when(readmitted, F.col("back")).otherwise(F.col("end")), F.col("stop")).alias("day"),
                              F.when(readmitted, F.col("n")).otherwise(0).alias("back"), "n").filter("day >= 1").groupBy("day").agg(
        F.sum("n").alias("n"), F.sum("back").alias("readmitted"))
    # windows over days of follow-up, not over stays
    longer = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("at_risk", F.sum("n").over(longer)).filter("readmitted > 0").select(
        "day", "at_risk", "readmitted", F.product(1 - F.col("readmitted") / F.col("at_risk")).over(until).alias("not_readmitted"))


READMISSION_CURVE_SQL = f"""
WITH {q.CURRENT},
s AS (SELECT c.encounter_id, c.patient_id, p.death_date, {q.utc_date('c.start_ts')} AS a, {q.utc_date('c.stop_ts')} AS b
      FROM cur c JOIN patients p ON c.patient_id = p.patient_id WHERE c.{q.INPATIENT}),
f AS (SELECT s.b, s.encounter_id, least(s.death_date, (SELECT max({q.utc_date('start_ts')}) FROM encounters)) AS stop,
        min(o.a) AS back
      FROM s LEFT JOIN s o ON o.patient_id = s.patient_id AND o.encounter_id <> s.encounter_id AND o.a > s.b
      WHERE s.b IS NOT NULL GROUP BY ALL),
d AS (SELECT CAST(date_diff('day', b, CASE WHEN back <= stop THEN back ELSE stop END) AS INTEGER) AS day,
        coalesce(back <= stop, false) AS readmitted FROM f),
k AS (SELECT day, (SELECT count(*) FROM d r WHERE r.day >= d.day) AS at_risk, count(*) AS readmitted
      FROM d WHERE day >= 1 AND readmitted GROUP BY 1)
SELECT day, at_risk, readmitted, product(1 - readmitted / at_risk) OVER (ORDER BY day) AS not_readmitted FROM k
"""


def procedure_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequences of two or more procedures that many inpatient stays have in this order, with the number of stays."""
    stays = current_inpatient(spark, source_dir).select("encounter_id")
    coded = read_table(spark, source_dir, "procedures").select("encounter_id", "src_order", "code").filter("code is not null")
    lists = materialize(whole_lists(coded.join(stays, "encounter_id", "left_semi"), ["encounter_id"], "src_order",
                                    [F.col("code")], "codes").select(F.transform("codes", lambda c: F.array(c["code"])).alias("sequence")),
                        "procedure-sequences")
    total = lists.count()
    needed = max(COMMON_STAYS, -(-total * COMMON_PERCENT // 100))
    if total < needed:
        return spark.createDataFrame([], "sequence array<string>, stays long")
    # half a stay less than needed, so that rounding can't ask for one more
    miner = PrefixSpan(minSupport=(needed - 0.5) / total, maxPatternLength=2**31 - 1, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(lists)
    return found.filter(F.size("sequence") > 1).select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("stays"))
