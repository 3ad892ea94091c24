"""Entry points for every result in the library: ``query(spark, data_dir)`` returns a DataFrame.

Date-dependent queries also take a ``run_date``. A query that wraps a job runs it in a new scratch
folder and reads back its main output table. To keep a job's output, or to persist state between daily
runs, call the job through :mod:`creditloom.jobs` or from the command line.

The ``sql`` folder holds independent DuckDB reference implementations of these queries for the tests.
"""
