"""Loading the source exports of one extract run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardline.session import ensure_utc
from wardline.sources.schemas import SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one export with its declared schema (never inferred)."""
    ensure_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


@dataclass(frozen=True)
class Sources:
    """The exports a discharge extract reads, as lazy DataFrames."""

    patients: DataFrame
    encounters: DataFrame
    procedures: DataFrame
    observations: DataFrame
    organizations: DataFrame
    payers: DataFrame
    claims: DataFrame
    coverages: DataFrame
    code_crosswalk: DataFrame
    hospital_registry: DataFrame
    patient_attributes: DataFrame
    city_county: DataFrame

    @staticmethod
    def load(spark: SparkSession, source_dir: str) -> "Sources":
        return _StoredSources(spark, source_dir)


class _StoredSources(Sources):
    """Sources that open each table when it is first used, so a job needs only its own."""

    def __init__(self, spark: SparkSession, source_dir: str):
        object.__setattr__(self, "_folder", (spark, source_dir))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        table = read_table(*self._folder, name)
        object.__setattr__(self, name, table)
        return table
