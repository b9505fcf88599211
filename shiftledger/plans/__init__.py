"""Ready-to-run jobs: each takes ``(spark, data_dir)``, reads the staffing tables
of ``data_dir`` and runs one operator with a fixed set of parameters.

Next to many jobs sits an SQL statement (``*_SQL``) that states the same
result over the raw tables, registered as views under their own names; the
tests run it in DuckDB and compare.
"""
