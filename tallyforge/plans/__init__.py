"""Batch jobs, organised into one package per domain.

Each job is a function ``job(spark, data_dir, ...)`` that returns its main result. Jobs that also write files
take an ``output_dir``. A ``.sql`` file next to a job holds the equivalent DuckDB query, used by the tests.
"""
