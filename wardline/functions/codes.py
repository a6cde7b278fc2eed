"""Code tables of the discharge layouts and the expressions that apply them.

All matches are exact and case-sensitive unless a function says otherwise;
a value that is not in a table takes the table's default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Race text -> layout race code; anything else is '99'.
RACE_CODES = {"native": "R1", "asian": "R2", "black": "R3", "hawaiian": "R4",
              "white": "R5", "other": "R9"}
RACE_DEFAULT = "99"

# Ethnicity text -> layout ethnicity code; anything else is '99'.
ETHNICITY_CODES = {"hispanic": "E1", "nonhispanic": "E2"}
ETHNICITY_DEFAULT = "99"

# Sex codes the layout accepts; anything else is 'U'.
SEX_CODES = ("M", "F")
SEX_DEFAULT = "U"

# Preferred language name -> layout abbreviation; empty text stays empty,
# anything else is '-'.
LANGUAGE_CODES = {"English": "ENG", "Spanish": "SPA", "Mandarin": "CMN", "Tagalog": "TGL",
                  "Vietnamese": "VIE", "Korean": "KOR", "Farsi": "PES", "Armenian": "ARM",
                  "Arabic": "ARA", "Hindi": "HIN", "": ""}
LANGUAGE_DEFAULT = "-"

# Relative weights of the languages drawn when the preferred language is
# missing (they total 96.9 and are used relative to each other).
LANGUAGE_WEIGHTS = (("English", 58.2), ("Spanish", 28.8), ("Mandarin", 3.2), ("Tagalog", 2.2),
                    ("Vietnamese", 1.5), ("Korean", 1.0), ("Farsi", 0.5), ("Armenian", 0.5),
                    ("Arabic", 0.5), ("Hindi", 0.5))

# Coverage (plan) type -> layout type of coverage; anything else is '-'.
COVERAGE_TYPE_CODES = {"HMO": "1", "PPO": "2", "EPO": "2", "POS": "2"}
COVERAGE_TYPE_DEFAULT = "-"

# Payer name -> state plan code number; anything else is '0000'.
PLAN_CODES = {"Humana": "0476", "Blue Cross Blue Shield": "0043", "UnitedHealthcare": "0126",
              "Aetna": "0176", "Cigna Health": "0152", "Anthem": "0303", "Kaiser": "0055"}
PLAN_DEFAULT = "0000"

# Government payer names (lower-cased) with their own payer category.
GOVERNMENT_CATEGORIES = {"medicare": "01", "dual eligible": "01", "medi-cal": "02", "medical": "02"}
# Category of any other government payer, per layout: the PDD layout counts
# it as Medi-Cal, the inpatient layout as other government.
OTHER_GOVERNMENT_PDD = "02"
OTHER_GOVERNMENT_INPATIENT = "06"

# Payer categories under which the type of coverage is reported as '0'
# (other indigent, self pay, other payer).
SELF_PAY_CATEGORIES = ("07", "08", "09")
# Types of coverage under which the plan code is reported as '0000'.
NON_HMO_COVERAGE = ("0", "2", "3")

# California's 58 counties in alphabetical order; a county's code is its
# position, Alameda 01 through Yuba 58.
CALIFORNIA_COUNTIES = (
    "Alameda", "Alpine", "Amador", "Butte", "Calaveras", "Colusa", "Contra Costa", "Del Norte",
    "El Dorado", "Fresno", "Glenn", "Humboldt", "Imperial", "Inyo", "Kern", "Kings", "Lake",
    "Lassen", "Los Angeles", "Madera", "Marin", "Mariposa", "Mendocino", "Merced", "Modoc",
    "Mono", "Monterey", "Napa", "Nevada", "Orange", "Placer", "Plumas", "Riverside",
    "Sacramento", "San Benito", "San Bernardino", "San Diego", "San Francisco", "San Joaquin",
    "San Luis Obispo", "San Mateo", "Santa Barbara", "Santa Clara", "Santa Cruz", "Shasta",
    "Sierra", "Siskiyou", "Solano", "Sonoma", "Stanislaus", "Sutter", "Tehama", "Trinity",
    "Tulare", "Tuolumne", "Ventura", "Yolo", "Yuba",
)
COUNTY_CODES = {name: f"{i:02d}" for i, name in enumerate(CALIFORNIA_COUNTIES, start=1)}
COUNTY_INVALID = ("Invalid", "-")
COUNTY_OTHER = "00"
# County assumed for a city that no city table knows.
DEFAULT_COUNTY = "Los Angeles"

# Delivery procedure concepts and the MS-DRG each implies, highest priority
# first; any of them puts the stay in major diagnostic category 14.
DELIVERY_DRGS = (("11466000", "788"), ("85548006", "768"), ("66348005", "807"))
DELIVERY_MDC = "14"
# DRG values the reports keep; all others are blanked.
DRG_WHITELIST = ("788", "768", "807")

# Contraceptive-device procedure concepts recoded to ICD-10-PCS codes by a
# weighted draw: concept -> ((code, weight), ...).
DEVICE_RECODES = {
    "65200003": (("0UH97HZ", 99), ("0UH98HZ", 1)),
    "169553002": (("0JHD3HZ", 10), ("0JHF3HZ", 90)),
}
# Long-acting reversible contraceptive device concepts (raw codes).
DEVICE_CONCEPTS = tuple(DEVICE_RECODES)

# Disposition of patient codes, drawn uniformly.
DISPOSITION_CODES = (
    "00", "01", "02", "03", "04", "05", "06", "07", "20", "21", "43", "50", "51",
    "61", "62", "63", "64", "65", "66", "69", "70", "81", "82", "83", "84", "85",
    "86", "87", "88", "89", "90", "91", "92", "93", "94", "95",
)

# Type of admission, point of origin and route of admission choices.
ADMISSION_TYPES = ("1", "2", "3", "4", "5", "9")
ORIGINS = ("1", "2", "4", "5", "6", "8", "D", "E", "F", "G")
ORIGINS_FOR_NEWBORN = ("5", "6")          # when the type of admission is 4
NEWBORN_ADMISSION = "4"
ROUTE_DEFAULT = "3"
ROUTES_FOR_EMERGENCY = ("1", "2")         # when the type of admission is 1
EMERGENCY_ADMISSION = "1"
DNR_FLAGS = ("Y", "N")

# Null social security numbers are reported as this value.
SSN_NULL = "000000001"
# Null patient ZIP codes are reported as this value.
ZIP_NULL = "XXXXX"
# Highest total charge the layouts can carry.
CHARGE_CAP = 9_999_999
# Type of care reported for every record (acute care).
TYPE_OF_CARE = 1
# The observation that carries the preferred language.
LANGUAGE_OBSERVATION = "Preferred language"


def sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def lookup(col: Column, table: dict[str, str], default: str | None) -> Column:
    """Exact-match recode of ``col`` through ``table``; misses and nulls get ``default``.

    The table becomes one constant map, so a recode is a single expression
    however many entries the table has.
    """
    pairs = ", ".join(f"{sql_text(k)}, {sql_text(v)}" for k, v in table.items())
    found = F.try_element_at(F.expr(f"map({pairs})"), col)
    return F.coalesce(found, F.lit(default).cast("string"))


def race_code(race: Column) -> Column:
    return lookup(race, RACE_CODES, RACE_DEFAULT)


def ethnicity_code(ethnicity: Column) -> Column:
    return lookup(ethnicity, ETHNICITY_CODES, ETHNICITY_DEFAULT)


def sex_code(sex: Column) -> Column:
    return F.when(sex.isin(*SEX_CODES), sex).otherwise(F.lit(SEX_DEFAULT))


def language_code(language: Column) -> Column:
    return lookup(language, LANGUAGE_CODES, LANGUAGE_DEFAULT)


def coverage_type_code(coverage_type: Column) -> Column:
    return lookup(coverage_type, COVERAGE_TYPE_CODES, COVERAGE_TYPE_DEFAULT)


def plan_code(payer_name: Column) -> Column:
    return lookup(payer_name, PLAN_CODES, PLAN_DEFAULT)


def payer_category(name: Column, ownership: Column, other_government: str = OTHER_GOVERNMENT_PDD) -> Column:
    """Payer category from the payer's ownership and (lower-cased) name.

    A missing payer (null ownership) falls to '09', other payer.
    """
    gov = lookup(F.lower(name), GOVERNMENT_CATEGORIES, other_government)
    return (
        F.when(ownership == "GOVERNMENT", gov)
        .when(ownership == "PRIVATE", F.lit("03"))
        .when(ownership == "NO_INSURANCE", F.lit("08"))
        .otherwise(F.lit("09"))
    )


def county_code(county: Column) -> Column:
    """County text ('<Name> County') -> two-digit California county code.

    'Invalid' gives '-', other text '00'; null stays null.
    """
    name = F.replace(county, F.lit(" County"), F.lit(""))
    known = lookup(name, {COUNTY_INVALID[0]: COUNTY_INVALID[1], **COUNTY_CODES}, COUNTY_OTHER)
    return F.when(county.isNull(), F.lit(None).cast("string")).otherwise(known)


def charge_dollars(total_cost: Column) -> Column:
    """Whole dollars of a decimal text (cut, not rounded), capped; null if not a number."""
    dollars = F.substring_index(total_cost, ".", 1).try_cast("bigint")
    return F.when(dollars > CHARGE_CAP, F.lit(CHARGE_CAP).cast("bigint")).otherwise(dollars)


def ssn_key(ssn: Column) -> Column:
    """SSN without hyphens; a missing SSN is reported as 000000001."""
    return F.translate(F.coalesce(ssn, F.lit(SSN_NULL)), "-", "")


def delivery_drg(has_code: dict[str, Column]) -> Column:
    """MS-DRG from flags telling which delivery concepts a stay has."""
    (first_concept, first_drg), *rest = DELIVERY_DRGS
    expr = F.when(has_code[first_concept], F.lit(first_drg))
    for concept, drg in rest:
        expr = expr.when(has_code[concept], F.lit(drg))
    return expr


def drg_whitelist(drg: Column) -> Column:
    """Keep the delivery DRGs, blank out every other value."""
    return F.when(drg.isin(*DRG_WHITELIST), drg).otherwise(F.lit(""))
