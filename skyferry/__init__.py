"""Migrate an archive of station weather forecasts into a fact store and verify the result.

``functions``  SQL expressions for names, times, units and text fields
``sources``    readers and writers: Parquet, JDBC, spools, load files, catalogs and the fact store
``operators``  DataFrame transformations
``plans``      batch jobs that read data, apply changes and write reports
``streaming``  streaming equivalents of the batch jobs
``queries``    entry points for running each job on a directory of Parquet tables
"""

__version__ = "0.1.0"
