"""Named jobs: each takes (spark, tables_dir), reads the tables it needs and
returns its result as a lazy DataFrame.

Where a job's result can be stated in plain SQL, the module beside it holds that
SQL as a constant named ``<JOB>_SQL`` (DuckDB dialect, tables as views under
their names); the tests run both and compare.
"""
