"""Reports over the exports: input quality, volumes, charges and study measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions import codes, dates
from wardline.operators import disclosure, encounters, enrich, linkage, patients, profiling
from wardline.plans import sql_text as q
from wardline.sources.lookups import crosswalk_lookup, registry_lookup
from wardline.sources.schemas import SCHEMAS, SOURCE_TABLES
from wardline.sources.tables import read_table

# Entries of the distinct-count sketch, as a power of two: counts up to there are exact, others within about 1%.
DISTINCT_SKETCH_BITS = 14
# Accuracy of the quantile sketch (rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10_000
TOP_PROCEDURES = 5
DELIVERY_CONCEPTS = tuple(concept for concept, _ in codes.DELIVERY_DRGS)


def source_fill_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, non-null values and fill rate of every column of every source export."""
    parts = [profiling.column_fill(read_table(spark, source_dir, t), t) for t in SOURCE_TABLES]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


SOURCE_FILL_RATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{f.name}' AS \"column\", count(*) AS rows, count(\"{f.name}\") AS non_null, "
    f"CASE WHEN count(*) > 0 THEN count(\"{f.name}\") / count(*) END AS fill_rate FROM {t}"
    for t in SOURCE_TABLES for f in SCHEMAS[t].fields)


def _inpatient_with_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    enc = encounters.of_class(read_table(spark, source_dir, "encounters")).select("patient_id")
    pats = read_table(spark, source_dir, "patients").select("patient_id", "sex", "race", "ethnicity")
    return enc.join(pats, "patient_id")


def demographic_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inpatient discharges and distinct patients by sex, race code and ethnicity code."""
    rows = _inpatient_with_patient(spark, source_dir)
    return rows.groupBy(
        "sex", codes.race_code(F.col("race")).alias("race1"),
        codes.ethnicity_code(F.col("ethnicity")).alias("ethncty"),
    ).agg(F.count(F.lit(1)).alias("discharges"), F.count_distinct("patient_id").alias("patients"))


DEMOGRAPHIC_COUNTS_SQL = f"""
SELECT p.sex, {q.race('p.race')} AS race1, {q.ethnicity('p.ethnicity')} AS ethncty,
  count(*) AS discharges, count(DISTINCT p.patient_id) AS patients
FROM encounters e JOIN patients p ON e.patient_id = p.patient_id
WHERE e.{q.INPATIENT} GROUP BY 1, 2, 3
"""


def current_inpatient(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Current versions of encounters whose class is inpatient, with ``columns``.

    Only the columns a report needs are read and carried through the
    version aggregation.
    """
    rows = read_table(spark, source_dir, "encounters").select(
        "encounter_id", "src_order", "exported_at", "encounter_class", *columns)
    return encounters.of_class(encounters.current_versions(rows))


def discharges_by_facility_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, patients, charges and mean stay per organization and discharge year."""
    cur = current_inpatient(spark, source_dir, "organization_id", "patient_id", "start_ts", "stop_ts",
                            "total_cost").filter(F.col("stop_ts").isNotNull())
    admit, dsch = dates.utc_date(F.col("start_ts")), dates.utc_date(F.col("stop_ts"))
    return cur.groupBy("organization_id", F.year(dsch).alias("dsch_yr")).agg(
        F.count(F.lit(1)).alias("discharges"),
        F.count_distinct("patient_id").alias("patients"),
        F.sum(codes.charge_dollars(F.col("total_cost"))).alias("total_charge"),
        F.avg(dates.days_between(admit, dsch)).alias("avg_los"),
    )


DISCHARGES_BY_FACILITY_YEAR_SQL = f"""
WITH {q.CURRENT}
SELECT organization_id, CAST(year(timezone('UTC', stop_ts)) AS INTEGER) AS dsch_yr,
  count(*) AS discharges, count(DISTINCT patient_id) AS patients,
  CAST(sum({q.charge('total_cost')}) AS BIGINT) AS total_charge,
  avg(date_diff('day', {q.utc_date('start_ts')}, {q.utc_date('stop_ts')})) AS avg_los
FROM cur WHERE {q.INPATIENT} AND stop_ts IS NOT NULL GROUP BY 1, 2
"""


def charges_by_payer_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discharges and charges of current inpatient discharges per payer category."""
    cur = current_inpatient(spark, source_dir, "payer_id", "total_cost")
    rows = enrich.with_payer(cur, read_table(spark, source_dir, "payers"))
    charge = codes.charge_dollars(F.col("total_cost"))
    return rows.groupBy("pay_cat").agg(
        F.count(F.lit(1)).alias("discharges"), F.count(charge).alias("charged"),
        F.sum(charge).alias("total_charge"),
    ).withColumn("avg_charge", F.when(F.col("charged") > 0, F.col("total_charge") / F.col("charged")))


CHARGES_BY_PAYER_CATEGORY_SQL = f"""
WITH {q.CURRENT},
r AS (SELECT {q.payer_category('y.name', 'y.ownership', '02')} AS pay_cat, {q.charge('c.total_cost')} AS charge
      FROM cur c LEFT JOIN payers y ON c.payer_id = y.payer_id WHERE c.{q.INPATIENT})
SELECT pay_cat, count(*) AS discharges, count(charge) AS charged, CAST(sum(charge) AS BIGINT) AS total_charge,
  CASE WHEN count(charge) > 0 THEN sum(charge) / count(charge) END AS avg_charge
FROM r GROUP BY pay_cat
"""


def unmapped_diagnosis_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim diagnosis codes the crosswalk cannot translate, with line and encounter counts."""
    claims = read_table(spark, source_dir, "claims").filter(F.col("diagnosis_code").isNotNull())
    lookup = crosswalk_lookup(read_table(spark, source_dir, "code_crosswalk"))
    joined = claims.join(lookup, claims["diagnosis_code"] == lookup["snomed_code"], "left")
    unmapped = joined.filter(F.col("icd_code").isNull() | (F.col("icd_code") == ""))
    return unmapped.groupBy("diagnosis_code").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("encounter_id").alias("encounters"))


UNMAPPED_DIAGNOSIS_CODES_SQL = f"""
WITH {q.CROSSWALK}
SELECT c.diagnosis_code, count(*) AS lines, count(DISTINCT c.encounter_id) AS encounters
FROM claims c LEFT JOIN cw ON c.diagnosis_code = cw.snomed_code
WHERE c.diagnosis_code IS NOT NULL AND (cw.icd_code IS NULL OR cw.icd_code = '')
GROUP BY c.diagnosis_code
"""

# Foreign keys of the exports: (source table, column, target table, target column).
REFERENCES = (
    ("encounters", "patient_id", "patients", "patient_id"),
    ("encounters", "organization_id", "organizations", "organization_id"),
    ("encounters", "payer_id", "payers", "payer_id"),
    ("procedures", "encounter_id", "encounters", "encounter_id"),
    ("observations", "encounter_id", "encounters", "encounter_id"),
    ("claims", "encounter_id", "encounters", "encounter_id"),
    ("claims", "coverage_id", "coverages", "coverage_id"),
    ("coverages", "patient_id", "patients", "patient_id"),
    ("coverages", "payer_id", "payers", "payer_id"),
    ("patient_attributes", "patient_id", "patients", "patient_id"),
)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reference: source rows, rows with a null key and rows whose key matches nothing."""
    parts = [
        profiling.reference_check(read_table(spark, source_dir, s), c, read_table(spark, source_dir, t), tc,
                                  f"{s}.{c}")
        for s, c, t, tc in REFERENCES
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s}.{c}' AS reference, count(*) AS rows, count(*) FILTER (WHERE s.{c} IS NULL) AS null_refs, "
    f"count(*) FILTER (WHERE s.{c} IS NOT NULL AND s.{c} NOT IN (SELECT {tc} FROM {t} WHERE {tc} IS NOT NULL)) "
    f"AS unmatched FROM {s} s"
    for s, c, t, tc in REFERENCES)


def shared_ssn_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """SSN keys carried by more than one patient."""
    return patients.shared_ssns(read_table(spark, source_dir, "patients"))


SHARED_SSN_PATIENTS_SQL = """
SELECT replace(ssn, '-', '') AS ssn_key, count(DISTINCT patient_id) AS n_patients,
  arg_min(patient_id, src_order) AS first_patient
FROM patients WHERE ssn IS NOT NULL GROUP BY 1 HAVING count(DISTINCT patient_id) >= 2
"""


def postpartum_larc_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of delivery discharges with a contraceptive device placed in the same stay, per year."""
    cur = current_inpatient(spark, source_dir, "stop_ts").filter(F.col("stop_ts").isNotNull()).select(
        "encounter_id", F.year(dates.utc_date(F.col("stop_ts"))).alias("dsch_yr"))
    procs = read_table(spark, source_dir, "procedures").filter(
        F.col("code").isin(*DELIVERY_CONCEPTS, *codes.DEVICE_CONCEPTS))
    flags = procs.groupBy("encounter_id").agg(
        F.max(F.col("code").isin(*DELIVERY_CONCEPTS).cast("int")).alias("delivery"),
        F.max(F.col("code").isin(*codes.DEVICE_CONCEPTS).cast("int")).alias("device"))
    rows = cur.join(flags, "encounter_id").filter(F.col("delivery") == 1)
    return rows.groupBy("dsch_yr").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("device") == 1, True)).alias("with_device"),
    ).withColumn("rate", F.col("with_device") / F.col("deliveries"))


POSTPARTUM_LARC_RATE_SQL = f"""
WITH {q.CURRENT},
f AS (SELECT encounter_id,
        bool_or(code IN ('11466000', '85548006', '66348005')) AS delivery,
        bool_or(code IN ('65200003', '169553002')) AS device
      FROM procedures GROUP BY encounter_id)
SELECT CAST(year(timezone('UTC', c.stop_ts)) AS INTEGER) AS dsch_yr, count(*) AS deliveries,
  count(*) FILTER (WHERE f.device) AS with_device,
  count(*) FILTER (WHERE f.device) / count(*) AS rate
FROM cur c JOIN f ON f.encounter_id = c.encounter_id
WHERE c.{q.INPATIENT} AND c.stop_ts IS NOT NULL AND f.delivery
GROUP BY 1
"""


def top_procedures_per_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most frequent procedure codes of current inpatient discharges per organization."""
    cur = current_inpatient(spark, source_dir, "organization_id").filter(F.col("organization_id").isNotNull()).select(
        "encounter_id", "organization_id")
    procs = read_table(spark, source_dir, "procedures").filter(F.col("code").isNotNull()).select(
        "encounter_id", "code")
    counts = procs.join(cur, "encounter_id").groupBy("organization_id", "code").agg(
        F.count(F.lit(1)).alias("procedures"))
    rank = F.row_number().over(Window.partitionBy("organization_id").orderBy(
        F.col("procedures").desc(), F.col("code").asc()))
    return counts.withColumn("rank", rank).filter(F.col("rank") <= TOP_PROCEDURES).select(
        "organization_id", "rank", "code", "procedures")


TOP_PROCEDURES_PER_FACILITY_SQL = f"""
WITH {q.CURRENT},
n AS (SELECT c.organization_id, p.code, count(*) AS procedures
      FROM procedures p JOIN cur c ON p.encounter_id = c.encounter_id
      WHERE c.{q.INPATIENT} AND c.organization_id IS NOT NULL AND p.code IS NOT NULL
      GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY organization_id ORDER BY procedures DESC, code ASC)
        AS INTEGER) AS rank FROM n)
SELECT organization_id, rank, code, procedures FROM r WHERE rank <= 5
"""


def approx_distinct_patients_by_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct patients with an inpatient encounter per organization.

    One theta sketch per organization, which is exact until it is full.
    """
    rows = encounters.of_class(read_table(spark, source_dir, "encounters")).filter(
        F.col("organization_id").isNotNull())
    sketch = F.theta_sketch_agg("patient_id", DISTINCT_SKETCH_BITS)
    return rows.groupBy("organization_id").agg(
        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long").alias("patients_approx"))


def approx_stay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile length of stay per organization."""
    rows = encounters.of_class(read_table(spark, source_dir, "encounters")).filter(
        F.col("organization_id").isNotNull() & F.col("stop_ts").isNotNull())
    los = dates.days_between(dates.utc_date(F.col("start_ts")), dates.utc_date(F.col("stop_ts")))
    quantiles = F.percentile_approx(los, [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("n"), quantiles.alias("_q")).select(
        "organization_id", "n", F.col("_q")[0].cast("int").alias("los_p50"),
        F.col("_q")[1].cast("int").alias("los_p90"))


def patient_linkage_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of patient rows linked by SSN or by birth date and street, transitively."""
    pats = read_table(spark, source_dir, "patients").select("patient_id", "src_order", "ssn", "birth_date", "street")
    return linkage.connected_components(pats)


def unmatched_facilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Organizations with inpatient encounters whose name finds no registry entry."""
    enc = encounters.of_class(read_table(spark, source_dir, "encounters")).filter(
        F.col("organization_id").isNotNull())
    per_org = enc.groupBy("organization_id").agg(F.count(F.lit(1)).alias("inpatient_rows"))
    orgs = read_table(spark, source_dir, "organizations").select("organization_id", "name")
    names = registry_lookup(read_table(spark, source_dir, "hospital_registry")).select("name")
    unmatched = orgs.join(names, "name", "left_anti")
    return unmatched.join(per_org, "organization_id").select("organization_id", "name", "inpatient_rows")


UNMATCHED_FACILITIES_SQL = f"""
SELECT o.organization_id, o.name, count(*) AS inpatient_rows
FROM encounters e JOIN organizations o ON e.organization_id = o.organization_id
WHERE e.{q.INPATIENT} AND o.name NOT IN (SELECT ltrim(name) FROM hospital_registry WHERE name IS NOT NULL)
GROUP BY 1, 2
"""


def discharges_by_county_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current inpatient discharges and distinct patients per patient county code and discharge year."""
    cur = current_inpatient(spark, source_dir, "patient_id", "stop_ts").filter(F.col("stop_ts").isNotNull()).select(
        "patient_id", F.year(dates.utc_date(F.col("stop_ts"))).alias("dsch_yr"))
    pats = read_table(spark, source_dir, "patients").select(
        "patient_id", codes.county_code(F.col("county")).alias("patcnty"))
    return cur.join(pats, "patient_id").groupBy("patcnty", "dsch_yr").agg(
        F.count(F.lit(1)).alias("discharges"), F.count_distinct("patient_id").alias("patients"))


DISCHARGES_BY_COUNTY_YEAR_SQL = f"""
WITH {q.CURRENT}
SELECT {q.county('p.county')} AS patcnty, CAST(year(timezone('UTC', c.stop_ts)) AS INTEGER) AS dsch_yr,
  count(*) AS discharges, count(DISTINCT p.patient_id) AS patients
FROM cur c JOIN patients p ON c.patient_id = p.patient_id
WHERE c.{q.INPATIENT} AND c.stop_ts IS NOT NULL
GROUP BY 1, 2
"""


def payer_mix_by_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current inpatient discharges per organization and payer category, with their share."""
    cur = current_inpatient(spark, source_dir, "organization_id", "payer_id")
    rows = enrich.with_payer(cur, read_table(spark, source_dir, "payers"))
    counts = rows.groupBy("organization_id", "pay_cat").agg(F.count(F.lit(1)).alias("discharges"))
    per_org = Window.partitionBy("organization_id")
    return counts.withColumn("share", F.col("discharges") / F.sum("discharges").over(per_org))


PAYER_MIX_BY_FACILITY_SQL = f"""
WITH {q.CURRENT},
n AS (SELECT c.organization_id, {q.payer_category('y.name', 'y.ownership', '02')} AS pay_cat, count(*) AS discharges
      FROM cur c LEFT JOIN payers y ON c.payer_id = y.payer_id WHERE c.{q.INPATIENT} GROUP BY 1, 2)
SELECT organization_id, pay_cat, discharges,
  discharges / sum(discharges) OVER (PARTITION BY organization_id) AS share
FROM n
"""

# Days after discharge within which a new admission counts as a readmission.
READMISSION_DAYS = 30


def readmissions_30d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discharges followed by the same patient's next admission within 30 days, per organization.

    Current inpatient stays of known patients count; the next admission may still be open, and stays that
    overlap the first don't hide it.  Admissions are listed per patient and stretch of 31 days, so a
    discharge finds all that matter in its own stretch and the next one.
    """
    cur = current_inpatient(spark, source_dir, "patient_id", "organization_id", "start_ts", "stop_ts")
    stays = cur.join(read_table(spark, source_dir, "patients").select("patient_id"), "patient_id")

    def stretch(ts: str) -> Column:
        return F.floor(F.unix_date(dates.utc_date(F.col(ts))) / (READMISSION_DAYS + 1)).alias("_stretch")

    admitted = stays.groupBy("patient_id", stretch("start_ts")).agg(F.collect_list("start_ts").alias("_starts"))
    following = admitted.select("patient_id", (F.col("_stretch") - 1).alias("_stretch"), F.col("_starts").alias("_later"))
    discharged = stays.filter(F.col("stop_ts").isNotNull()).withColumn("_stretch", stretch("stop_ts"))
    near = discharged.join(admitted, ["patient_id", "_stretch"], "left").join(
        following, ["patient_id", "_stretch"], "left")

    def readmitted(start: Column) -> Column:
        gap = F.datediff(dates.utc_date(start), dates.utc_date(F.col("stop_ts")))
        return (start >= F.col("stop_ts")) & (start > F.col("start_ts")) & (gap <= READMISSION_DAYS)

    found = F.coalesce(F.exists("_starts", readmitted), F.lit(False)) | F.coalesce(
        F.exists("_later", readmitted), F.lit(False))
    return near.groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("discharges"), F.count_if(found).alias("readmissions"),
    ).withColumn("rate", F.col("readmissions") / F.col("discharges"))


READMISSIONS_30D_SQL = f"""
WITH {q.CURRENT},
s AS (SELECT c.* FROM cur c JOIN patients p ON c.patient_id = p.patient_id WHERE c.{q.INPATIENT}),
d AS (SELECT organization_id, EXISTS (
        SELECT 1 FROM s n WHERE n.patient_id = s.patient_id AND n.start_ts >= s.stop_ts AND n.start_ts > s.start_ts
          AND date_diff('day', {q.utc_date('s.stop_ts')}, {q.utc_date('n.start_ts')}) <= 30) AS again
      FROM s WHERE stop_ts IS NOT NULL)
SELECT organization_id, count(*) AS discharges, count(*) FILTER (WHERE again) AS readmissions,
  count(*) FILTER (WHERE again) / count(*) AS rate
FROM d GROUP BY organization_id
"""


def publishable_discharge_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current discharges by sex, race and ethnicity with all totals, hidden where a small group would be known."""
    people = read_table(spark, source_dir, "patients").select(
        "patient_id", codes.sex_code(F.col("sex")).alias("sex"), codes.race_code(F.col("race")).alias("race1"),
        codes.ethnicity_code(F.col("ethnicity")).alias("ethncty"))
    columns = ["sex", "race1", "ethncty"]
    counted = current_inpatient(spark, source_dir, "patient_id").join(people, "patient_id").cube(*columns).agg(
        F.count(F.lit(1)).alias("discharges")).filter("discharges > 0").fillna(disclosure.TOTAL, columns)
    # a row for each combination of codes, some hundred at most
    counts = {(r.sex, r.race1, r.ethncty): r.discharges for r in counted.collect()}
    hidden = disclosure.hidden_groups(counts)
    return spark.createDataFrame([(*group, None if group in hidden else n) for group, n in counts.items()],
                                 "sex string, race1 string, ethncty string, discharges long")
