"""Named queries, each a function that takes a SparkSession and a folder of Parquet tables.

Queries wire tables to operators or jobs and contain no business logic. Those that run a job accept
an `output` folder, which defaults to a new folder under `spark.checkpoint.dir`. Where a query can
be expressed in plain SQL, `sql/<name>.sql` provides an independent reference implementation, and
the tests compare the two results.
"""
