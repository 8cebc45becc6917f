"""Named jobs. Each takes ``(spark, base_dir)``, reads the input tables it
needs from ``base_dir`` and returns a DataFrame; nothing is collected.

Where a job's answer can be stated in SQL, the module next to it holds that
SQL as a constant named ``<JOB>_SQL`` (DuckDB dialect, over views named after
the input tables), used by the tests as an independent check.
"""
