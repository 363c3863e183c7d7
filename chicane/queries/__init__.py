"""Predefined queries over a folder of input tables, each a function of ``(spark, data_dir)``.

Queries that run a job write to a scratch folder and return the job's result. To persist the output,
call the job in ``chicane.plans`` or ``chicane.streaming`` with your own output folder. The ``_sql``
modules contain equivalent DuckDB SQL that the tests use as a reference.
"""
