"""File sinks of the extracts.

CSV follows the layouts' dialect: a header line, '"' as quote and escape,
null and empty text both written as nothing, and no trimming of values.
Large extracts are written as a folder of part files so every task writes
its own share; ``single_file`` gathers small extracts into one file.  By
default a writer refuses a folder that already exists rather than
replacing what is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Folder-name column of per-year splits; the layout's own year column stays
# inside the files.
YEAR_PARTITION = "discharge_year"


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> str:
    """Write ``df`` as CSV in the layouts' dialect, with a header line."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path


def write_fixed_width(lines: DataFrame, path: str, single_file: bool = False,
                      mode: str = "errorifexists") -> str:
    """Write one text line per record (column ``value``), no header."""
    out = lines.coalesce(1) if single_file else lines
    out.write.mode(mode).text(path)
    return path


def write_by_year(df: DataFrame, path: str, year: str = YEAR_PARTITION, as_text: bool = False,
                  mode: str = "errorifexists") -> str:
    """One folder per value of ``year`` (``discharge_year=YYYY``); years without rows get none.

    The folders are named by a copy of ``year``, so a year column of the layout stays in every file.  With
    ``as_text`` the frame holds fixed-width lines in ``value``.  Rows should come dealt to tasks by year, or each
    task writes a file for every year.
    """
    out = df.withColumn(YEAR_PARTITION, F.col(year)).write.mode(mode).partitionBy(YEAR_PARTITION)
    if as_text:
        out.text(path)
    else:
        out.options(**CSV_OPTIONS).csv(path)
    return path
