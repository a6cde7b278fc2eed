"""wardline: hospital discharge extracts built as Spark DataFrame jobs.

The library turns the exports of a patient-care system (patients,
encounters, procedures, observations, claims, coverages, payers,
organizations, a diagnosis crosswalk and a hospital registry) into
hospital discharge records in California's patient discharge (PDD) and
inpatient reporting layouts, and runs the profiling and study reports
that go with them.

Layout of the package:

* ``sources``   - table schemas, readers for Parquet and positional CSV
  exports, lookup preparation and the ingest job.
* ``functions`` - column expressions: code tables, dates, seeded draws.
* ``operators`` - DataFrame -> DataFrame steps: filters, enrichment joins,
  list building, slotting, numbering, layouts, profiling.
* ``plans``     - end-to-end jobs that read a source folder and return a
  DataFrame (and, for extracts, write the files).
* ``sinks``     - CSV, fixed-width and per-year writers.
* ``streaming`` - Structured Streaming jobs over encounter exports.
"""

from wardline.session import build_session, ensure_utc, work_dir

__all__ = ["build_session", "ensure_utc", "work_dir"]
