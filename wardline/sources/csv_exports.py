"""Positional CSV exports of the patient simulator.

The simulator's CSV files are read by column position: header names are
ignored, every field is text and only an empty field is null.  Timestamps
(``yyyy-MM-dd'T'HH:mm:ss'Z'``) and dates (``yyyy-MM-dd``) are parsed
tolerantly (a bad value becomes null instead of failing the job), and the
rows get a gap-free ``src_order`` in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardline.operators.numbering import number_rows
from wardline.session import ensure_utc
from wardline.sources.lookups import learned_city_county
from wardline.sources.schemas import CSV_POSITIONS, SCHEMAS

TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
DATE_TEXT = "yyyy-MM-dd"


def read_csv_export(spark: SparkSession, path: str, table: str, header: bool = True) -> DataFrame:
    """Read one simulator CSV export into the table's named, typed columns."""
    ensure_utc(spark)
    positions = CSV_POSITIONS[table]
    width = max(positions) + 1
    schema = StructType([StructField(f"_c{i}", StringType(), True) for i in range(width)])
    raw = (
        spark.read.schema(schema)
        .option("header", str(header).lower())
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    types = {f.name: f.dataType.simpleString() for f in SCHEMAS[table].fields}
    cols = []
    for pos, name in sorted(positions.items()):
        text = F.col(f"_c{pos}")
        if types.get(name) == "timestamp":
            cols.append(F.try_to_timestamp(text, F.lit(TIMESTAMP_TEXT)).alias(name))
        elif types.get(name) == "date":
            cols.append(F.try_to_date(text, DATE_TEXT).alias(name))
        else:
            cols.append(text.alias(name))
    file_order = F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"),
                          F.monotonically_increasing_id())
    positioned = raw.select(*cols, file_order.alias("_file_order"))
    return number_rows(positioned, [F.col("_file_order")], "src_order").drop("_file_order")


# A timestamp with its fraction, as complete exports carry it.
FULL_TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"
RECORD = "_record"


def read_checked_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read CSV files that hold all columns of ``table``, and find the malformed records.

    Adds ``fault``, ``file`` and ``record``.  A record with too few fields is ``short``, one with too many
    ``long``, and one whose filled field doesn't fit its column's type has a ``value`` fault; ``record`` is then
    its text as it stands in the file.  All three are null for sound records, whose values are unchanged, but
    that empty text is null.  Values may hold line breaks, so a file is read by one task: large exports
    should come as several files.
    """
    ensure_utc(spark)
    columns = SCHEMAS[table]
    rows = spark.read.schema(StructType([*columns, StructField(RECORD, StringType())])).options(
        header="true", escape='"', multiLine="true", mode="PERMISSIVE", columnNameOfCorruptRecord=RECORD,
        timestampFormat=FULL_TIMESTAMP_TEXT, dateFormat=DATE_TEXT).csv(path)
    # a doubled quote ends one quoted part and begins the next, so what is left outside has only separators
    separators = F.length(F.regexp_replace(F.regexp_replace(RECORD, '"[^"]*"', ""), "[^,]", ""))
    fault = F.when(separators < len(columns) - 1, "short").when(separators > len(columns) - 1, "long").when(
        F.col(RECORD).isNotNull(), "value")
    return rows.select(*columns.names, fault.alias("fault"),
                       F.when(F.col(RECORD).isNotNull(), F.col("_metadata.file_path")).alias("file"),
                       F.col(RECORD).alias("record"))


# Where the simulator writes each export, relative to its output folder.
EXPORT_FILES = {
    "patients": "csv/patients.csv",
    "encounters": "csv/encounters.csv",
    "procedures": "csv/procedures.csv",
    "observations": "csv/observations.csv",
    "organizations": "csv/organizations.csv",
    "payers": "csv/payers.csv",
    "claims": "cpcds/CPCDS_Claims.csv",
    "coverages": "cpcds/CPCDS_Coverages.csv",
}


def _declared(df: DataFrame, table: str) -> DataFrame:
    """All declared columns of ``table`` in order; columns the CSV lacks are null."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in SCHEMAS[table].fields
    ])


def ingest_csv_exports(spark: SparkSession, export_dir: str, crosswalk_csv: str, registry_csv: str,
                       out_dir: str, header: bool = True, cities_csv: str | None = None) -> dict[str, str]:
    """Turn the simulator's CSV exports into the Parquet tables the jobs read.

    ``export_dir`` is the simulator's output folder; ``crosswalk_csv`` (concept
    code, ICD code) and ``registry_csv`` (the facility registry) are the two
    lookup files.  Every table gets its declared schema, ``src_order`` in file
    order, and null for columns the CSV does not carry.  The CSV exports have
    no patient attribute table, so an empty one is written.  ``cities_csv`` (city, county) places hospitals
    in counties; without it the cities are learned from the patients' addresses.  Returns table
    name -> written folder (``<out_dir>/<table>.parquet``).
    """
    sources = {table: f"{export_dir.rstrip('/')}/{rel}" for table, rel in EXPORT_FILES.items()}
    sources["code_crosswalk"] = crosswalk_csv
    sources["hospital_registry"] = registry_csv
    written = {}
    for table, path in sources.items():
        target = f"{out_dir.rstrip('/')}/{table}.parquet"
        _declared(read_csv_export(spark, path, table, header), table).write.mode("errorifexists").parquet(target)
        written[table] = target
    target = f"{out_dir.rstrip('/')}/patient_attributes.parquet"
    spark.createDataFrame([], SCHEMAS["patient_attributes"]).write.mode("errorifexists").parquet(target)
    written["patient_attributes"] = target
    target = f"{out_dir.rstrip('/')}/city_county.parquet"
    cities = (read_csv_export(spark, cities_csv, "city_county", header) if cities_csv
              else learned_city_county(spark.read.parquet(written["patients"])))
    _declared(cities, "city_county").write.mode("errorifexists").parquet(target)
    written["city_county"] = target
    return written
