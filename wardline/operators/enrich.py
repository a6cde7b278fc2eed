"""Encounter enrichment from the lookup tables and observations.

Lookup tables are recoded before the join, so the small side does the
work.  The joins carry no broadcast hint: Spark broadcasts a side only when
its measured size is below ``spark.sql.autoBroadcastJoinThreshold`` (and,
with AQE, re-checks that at run time), and otherwise joins by shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import codes
from wardline.functions.draws import DEFAULT_SEED, weighted_choice

# Characters of the registry id reported as the short and long facility id.
FACILITY_ID_SHORT = 6
FACILITY_ID_LONG = 9


def with_city_county(df: DataFrame, city_col: str, out: str, city_table: DataFrame) -> DataFrame:
    """Add ``out``: the county code of ``city_col`` through ``city_table``.

    Cities match in upper case; accents and spaces count.  An unknown city is
    placed in Los Angeles county, a null city in none.
    """
    table = city_table.select("city_key", "county_name")
    keyed = df.withColumn("_city_key", F.upper(F.col(city_col)))
    joined = keyed.join(table, keyed["_city_key"] == table["city_key"], "left")
    county = F.coalesce(F.col("county_name"), F.lit(codes.DEFAULT_COUNTY))
    return joined.withColumn(out, F.when(F.col(city_col).isNotNull(), codes.county_code(county))).drop(
        "_city_key", "city_key", "county_name")


def facility_ids(organizations: DataFrame, registry: DataFrame) -> DataFrame:
    """Per organization: name, state facility ids, hospital ZIP and city."""
    orgs = organizations.select("organization_id", F.col("name").alias("facility_name"), "city", "zip")
    ids = registry.select(F.col("name").alias("_reg_name"), "hcai_id")
    matched = orgs.join(ids, orgs["facility_name"] == ids["_reg_name"], "left")
    hcai = F.coalesce(F.col("hcai_id"), F.lit(""))
    return matched.select(
        "organization_id",
        "facility_name",
        F.right(hcai, F.lit(FACILITY_ID_SHORT)).alias("oshpd_id"),
        F.right(hcai, F.lit(FACILITY_ID_LONG)).alias("oshpd_id9"),
        F.substring("zip", 1, 5).alias("hplzip"),
        "city",
    )


def facility_table(organizations: DataFrame, registry: DataFrame, city_table: DataFrame) -> DataFrame:
    """The same with the county code of the hospital's city instead of the city."""
    return with_city_county(facility_ids(organizations, registry), "city", "hplcnty", city_table).drop("city")


def with_facility(encounters: DataFrame, facilities: DataFrame) -> DataFrame:
    """Attach facility name, ids, ZIP and county; no organization gives empty ids."""
    joined = encounters.join(facilities, "organization_id", "left")
    return joined.withColumn("oshpd_id", F.coalesce("oshpd_id", F.lit(""))).withColumn(
        "oshpd_id9", F.coalesce("oshpd_id9", F.lit("")))


def payer_table(payers: DataFrame) -> DataFrame:
    """Per payer: category under both layout rules and the plan code."""
    name, ownership = F.col("name"), F.col("ownership")
    return payers.select(
        "payer_id",
        F.col("name").alias("payer_name"),
        codes.payer_category(name, ownership, codes.OTHER_GOVERNMENT_PDD).alias("pay_cat"),
        codes.payer_category(name, ownership, codes.OTHER_GOVERNMENT_INPATIENT).alias("pay_cat_ip"),
        codes.plan_code(name).alias("plan_code"),
    )


def with_payer(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Attach payer categories and plan code; an unknown payer is category 09, plan 0000."""
    joined = encounters.join(payer_table(payers), "payer_id", "left")
    return (
        joined.withColumn("pay_cat", F.coalesce("pay_cat", F.lit("09")))
        .withColumn("pay_cat_ip", F.coalesce("pay_cat_ip", F.lit("09")))
        .withColumn("plan_code", F.coalesce("plan_code", F.lit(codes.PLAN_DEFAULT)))
    )


def language_rows(observations: DataFrame) -> DataFrame:
    """(obs_order, encounter_id, language) of every preferred-language observation."""
    return observations.filter(F.col("description") == codes.LANGUAGE_OBSERVATION).select(
        F.col("src_order").alias("obs_order"), "encounter_id", F.col("value").alias("language"))


def with_languages(encounters: DataFrame, languages: DataFrame) -> DataFrame:
    """One row per encounter row and language row (a row with nulls when none)."""
    return encounters.join(languages, "encounter_id", "left")


def impute_language(language: Column, seed: int, *keys: Column) -> Column:
    """The stated language, or a weighted seeded draw when it is null."""
    drawn = weighted_choice(codes.LANGUAGE_WEIGHTS, seed, "pls_wrtin", *keys)
    return F.coalesce(language, drawn)


def with_language_codes(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``pls_wrtin`` (imputed write-in) and ``pls_abbr`` (layout code).

    Draws are keyed on the encounter row and the language row.
    """
    filled = df.withColumn(
        "pls_wrtin", impute_language(F.col("language"), seed, F.col("src_order"), F.col("obs_order")))
    return filled.withColumn("pls_abbr", codes.language_code(F.col("pls_wrtin")))
