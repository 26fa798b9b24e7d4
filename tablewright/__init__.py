"""tablewright: Spark DataFrame operators and jobs for turning messy operational
feeds into clean tables and reports.

The package is organised by role:

* ``sources``   -- declared schemas, table and file readers, warehouse writers
* ``functions`` -- column-level helpers (timestamps, nested JSON, value fixes)
* ``operators`` -- DataFrame-to-DataFrame operators (cleaning, ranking,
  profiling, quality checks, joins, catalog lookups)
* ``plans``     -- the credit, bar and trip jobs and their report queries
* ``streaming`` -- incremental versions of the jobs on Structured Streaming
"""

from tablewright.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
