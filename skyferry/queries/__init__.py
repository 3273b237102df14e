"""Job entry points that take a SparkSession and a directory of Parquet tables (see ``skyferry.sources.archive``).

The input tables are read-only. All job output, including the job's own copy of the store, goes to a new directory
under ``spark.checkpoint.dir``. To run a job against a persistent store, use ``skyferry.plans`` or the command line.
"""
