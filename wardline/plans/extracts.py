"""The discharge extracts: PDD and inpatient layouts, files and per-year splits."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import encounters, layouts
from wardline.plans import records, selection
from wardline.plans import sql_text as q
from wardline.session import passing_work, work_dir
from wardline.sinks import files
from wardline.sources.tables import Sources

PDD_YEARS = "2015-2020"


def pdd_records(src: Sources, options: records.ExtractOptions = records.ExtractOptions(),
                long_names: bool = False, stages: records.StageCounts | None = None) -> DataFrame:
    """Discharge records in the 213-column PDD layout (short ids unless ``long_names``)."""
    return layouts.conform(records.discharge_records(src, options, stages=stages), layouts.PDD_FIELDS,
                           use_ids=not long_names)


def inpatient_records(src: Sources, options: records.ExtractOptions = records.ExtractOptions(),
                      verbose: bool = False) -> DataFrame:
    """Discharge records in the inpatient layout (159 columns when ``verbose``)."""
    fields = layouts.INPATIENT_VERBOSE_FIELDS if verbose else layouts.INPATIENT_FIELDS
    return layouts.conform(records.discharge_records(src, options, fields), fields)


def inpatient_lines(src: Sources, options: records.ExtractOptions = records.ExtractOptions()) -> DataFrame:
    """Inpatient records as fixed-width lines of 1,431 characters."""
    return layouts.fixed_width_lines(records.discharge_records(src, options, layouts.INPATIENT_FIELDS),
                                     layouts.INPATIENT_FIELDS)


def _written(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None, text: bool = False,
             single_file: bool = False) -> DataFrame:
    """Write the extract, then return it as read back from the written files.

    Reading the files back costs one scan and shows what was delivered: in
    CSV an empty text and a null are both written as nothing, so both come
    back as null.  ``single_file`` writes one file (for extracts small
    enough for one task).
    """
    path = out_dir or work_dir(spark, name)
    if text:
        files.write_fixed_width(df, path, single_file=single_file)
        return spark.read.text(path)
    files.write_csv(df, path, single_file=single_file)
    return spark.read.schema(df.schema).options(**files.CSV_OPTIONS).csv(path)


Options = records.ExtractOptions | None


@passing_work()
def pdd_extract(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                options: Options = None, single_file: bool = False) -> DataFrame:
    """PDD records written as CSV with short field ids; returns the written records."""
    src = Sources.load(spark, source_dir)
    return _written(spark, pdd_records(src, options or records.ExtractOptions()), "pdd", out_dir,
                    single_file=single_file)


@passing_work()
def extract_run_report(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                       options: Options = None) -> DataFrame:
    """Write the PDD extract and return how many rows passed each of its stages in that run."""
    src, stages = Sources.load(spark, source_dir), records.StageCounts()
    _written(spark, pdd_records(src, options or records.ExtractOptions(), stages=stages), "pdd", out_dir)
    return spark.createDataFrame(list(stages.rows().items()), "stage string, rows long")


EXTRACT_RUN_REPORT_SQL = f"""
WITH {q.CROSSWALK}, {q.LANGUAGE_ROWS}, {q.GROUPS}, {q.RECORDS},
known AS (SELECT encounter_id FROM encounters e JOIN patients p ON e.patient_id = p.patient_id WHERE e.{q.INPATIENT}),
proc AS (SELECT encounter_id FROM procedures WHERE encounter_id IN (SELECT encounter_id FROM known)),
dx AS (SELECT c.encounter_id, c.coverage_id FROM claims c JOIN cw ON c.diagnosis_code = cw.snomed_code AND cw.icd_code <> ''
       WHERE c.coverage_id IS NOT NULL AND c.encounter_id IN (SELECT encounter_id FROM known))
SELECT 'inpatient' AS stage, count(*) AS rows FROM encounters WHERE {q.INPATIENT}
UNION ALL SELECT 'with_patient', count(*) FROM known
UNION ALL SELECT 'with_language', count(*) FROM known k LEFT JOIN lang l ON l.encounter_id = k.encounter_id
UNION ALL SELECT 'procedures', count(*) FROM proc
UNION ALL SELECT 'procedure_lists', count(DISTINCT encounter_id) FROM proc
UNION ALL SELECT 'diagnoses', count(*) FROM dx
UNION ALL SELECT 'diagnosis_lists', count(*) FROM (SELECT DISTINCT encounter_id, coverage_id FROM dx)
UNION ALL SELECT 'records', count(*) FROM rec
"""


@passing_work()
def pdd_verbose_extract(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        options: Options = None, single_file: bool = False) -> DataFrame:
    """PDD records written as CSV under the layout's long names."""
    src = Sources.load(spark, source_dir)
    laid_out = pdd_records(src, options or records.ExtractOptions(), long_names=True)
    return _written(spark, laid_out, "pdd-verbose", out_dir, single_file=single_file)


@passing_work()
def inpatient_csv_extract(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                          options: Options = None, single_file: bool = False) -> DataFrame:
    """Inpatient records (154 columns) written as CSV."""
    src = Sources.load(spark, source_dir)
    return _written(spark, inpatient_records(src, options or records.ExtractOptions()), "inpatient", out_dir,
                    single_file=single_file)


@passing_work()
def inpatient_verbose_extract(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                              options: Options = None, single_file: bool = False) -> DataFrame:
    """Inpatient records plus facility name and whole code lists (159 columns) written as CSV."""
    src = Sources.load(spark, source_dir)
    laid_out = inpatient_records(src, options or records.ExtractOptions(), verbose=True)
    return _written(spark, laid_out, "inpatient-verbose", out_dir, single_file=single_file)


@passing_work()
def inpatient_fixed_width_extract(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                                  options: Options = None, single_file: bool = False) -> DataFrame:
    """Inpatient records written as fixed-width text lines of 1,431 characters."""
    src = Sources.load(spark, source_dir)
    lines = inpatient_lines(src, options or records.ExtractOptions())
    return _written(spark, lines, "inpatient-fw", out_dir, text=True, single_file=single_file)


def study_options(src: Sources, years: tuple[int, int] | None = None) -> records.ExtractOptions:
    """The contraception study's selection: emergency encounters of its cohort."""
    return records.ExtractOptions(encounter_class=selection.STUDY_ENCOUNTER_CLASS, years=years,
                                  cohort=records.study_cohort(src, selection.STUDY_AS_OF))


@passing_work()
def larc_study_extract(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Study preset: PDD extract of emergency encounters of the study cohort."""
    src = Sources.load(spark, source_dir)
    return _written(spark, pdd_records(src, study_options(src)), "larc-study", out_dir)


def _split_by_year(spark: SparkSession, recs: DataFrame, lay_out: Callable[..., DataFrame], root: str,
                   as_text: bool = False) -> DataFrame:
    """Write the full extract, one folder per year and the records per year; return the latter.

    ``recs`` are numbered records and ``lay_out(recs, keep=columns)`` gives them their output columns.  Records are
    dealt to tasks by year before they are laid out, so that the shuffle moves them in their compact form.
    """
    write = files.write_fixed_width if as_text else files.write_csv
    write(lay_out(recs), f"{root}/full")
    year = F.col(records.YEAR).alias(files.YEAR_PARTITION)
    dealt = recs.select("*", year).repartitionByRange(files.YEAR_PARTITION, "counter").sortWithinPartitions(
        files.YEAR_PARTITION, "counter")
    files.write_by_year(lay_out(dealt, keep=(files.YEAR_PARTITION,)), f"{root}/by_year", as_text=as_text)
    recs.groupBy(F.col(records.YEAR).cast("int").alias("dsch_yr")).agg(
        F.count(F.lit(1)).alias("records")).write.mode("errorifexists").parquet(f"{root}/counts")
    return spark.read.parquet(f"{root}/counts")


def _pdd_by_year(spark: SparkSession, src: Sources, options: records.ExtractOptions, root: str,
                 long_names: bool = False) -> DataFrame:
    lay_out = partial(layouts.conform, fields=layouts.PDD_FIELDS, use_ids=not long_names)
    return _split_by_year(spark, records.discharge_records(src, options), lay_out, root)


@passing_work()
def pdd_yearly_extract(spark: SparkSession, source_dir: str, years: str = PDD_YEARS,
                       out_dir: str | None = None, long_names: bool = False, options: Options = None) -> DataFrame:
    """PDD records of a discharge-year range, written whole and split per year.

    The range is validated first and takes the place of the one in ``options``; the year column stays inside
    each file (as ``dsch_yr``, or ``Discharge Year`` with ``long_names``) and years without records get no folder.
    """
    span = encounters.parse_year_range(years)
    chosen = replace(options or records.ExtractOptions(), years=span)
    return _pdd_by_year(spark, Sources.load(spark, source_dir), chosen, out_dir or work_dir(spark, "pdd-yearly"),
                        long_names)


@passing_work()
def study_yearly_extract(spark: SparkSession, source_dir: str, years: str = PDD_YEARS,
                         out_dir: str | None = None) -> DataFrame:
    """The study's PDD extract of a discharge-year range, written whole and split per year."""
    span = encounters.parse_year_range(years)
    src = Sources.load(spark, source_dir)
    return _pdd_by_year(spark, src, study_options(src, span), out_dir or work_dir(spark, "study-yearly"))


@passing_work()
def inpatient_yearly_extract(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                             fixed_width: bool = False, verbose: bool = False, options: Options = None) -> DataFrame:
    """Inpatient records written whole and split per discharge year (null year included).

    CSV by default, with the code lists of the verbose layout if ``verbose``, or fixed-width lines with
    ``fixed_width``.  The inpatient layouts have no year column; the discharge date inside every file carries
    the year, and the split uses a helper copy of it.
    """
    if fixed_width and verbose:
        raise ValueError("the verbose layout has no fixed widths")
    fields = layouts.INPATIENT_VERBOSE_FIELDS if verbose else layouts.INPATIENT_FIELDS
    recs = records.discharge_records(Sources.load(spark, source_dir), options or records.ExtractOptions(), fields)
    lay_out = partial(layouts.fixed_width_lines if fixed_width else layouts.conform, fields=fields)
    return _split_by_year(spark, recs, lay_out, out_dir or work_dir(spark, "inpatient-yearly"), as_text=fixed_width)


_YEARLY_RECORDS = f"""
WITH {q.CROSSWALK}, {q.LANGUAGE_ROWS}, {q.GROUPS}, {q.RECORDS}
SELECT CAST(year(timezone('UTC', stop_ts)) AS INTEGER) AS dsch_yr, count(*) AS records FROM rec
"""

PDD_YEARLY_EXTRACT_SQL = _YEARLY_RECORDS + """WHERE stop_ts >= TIMESTAMPTZ '2015-01-01 00:00:00+00'
  AND stop_ts < TIMESTAMPTZ '2021-01-01 00:00:00+00'
GROUP BY 1
"""

INPATIENT_YEARLY_EXTRACT_SQL = _YEARLY_RECORDS + "GROUP BY 1\n"

STUDY_YEARLY_EXTRACT_SQL = f"""
WITH {q.CROSSWALK}, {q.LANGUAGE_ROWS}, {q.GROUPS},
women AS (SELECT patient_id FROM patients p WHERE sex = 'F' AND state = 'California'
  AND {q.years_between('birth_date', "DATE '2024-12-31'")} BETWEEN 15 AND 50
  AND EXISTS (SELECT 1 FROM patient_attributes a WHERE a.patient_id = p.patient_id AND a.number_of_children >= 1))
SELECT CAST(year(timezone('UTC', e.stop_ts)) AS INTEGER) AS dsch_yr, count(*) AS records
FROM encounters e JOIN women w ON e.patient_id = w.patient_id
LEFT JOIN lang l ON l.encounter_id = e.encounter_id
LEFT JOIN grp g ON g.encounter_id = e.encounter_id
LEFT JOIN coverages c ON c.coverage_id = g.coverage_id
WHERE e.encounter_class = 'emergency' AND year(timezone('UTC', e.stop_ts)) BETWEEN 2015 AND 2020
GROUP BY 1
"""


def pdd_fill_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of non-empty values in every column of the PDD extract."""
    laid_out = pdd_records(Sources.load(spark, source_dir))
    filled = [F.count(F.when(F.col(f"`{c}`").cast("string") != "", True)).alias(f"f{i}")
              for i, c in enumerate(laid_out.columns)]
    totals = laid_out.agg(F.count(F.lit(1)).alias("rows"), *filled)
    stack = ", ".join(f"'{c}', f{i}" for i, c in enumerate(laid_out.columns))
    return totals.selectExpr(f"stack({len(laid_out.columns)}, {stack}) AS (column, filled)", "rows").select(
        "column", "filled", "rows",
        F.when(F.col("rows") > 0, F.col("filled") / F.col("rows")).alias("fill_rate"))
