"""Entry points for every job and report, with the signature `query(spark, data_dir) -> DataFrame`.

`data_dir` is a read-only input holding the catalogue, copies of the three indexes and the logs, each as
`<table>.parquet`. A query that writes uses its own new folder and returns what it wrote, so it acts as a dry run of the
job against the copies, without modifying live data. The `*_sql` modules define equivalent DuckDB queries for the tests.
"""
