"""tarmac: airline on-time analytics as composable PySpark DataFrame jobs.

The library reads monthly on-time flight records (Parquet tables or the
monthly ZIP/CSV archives), and builds seasonal delay profiles, exact box
plots, noon delay forecasts, data-quality reports and streaming upkeep of
those results. Every function takes and returns DataFrames (or paths), so
Catalyst plans the work end to end.
"""

__version__ = "0.1.0"
