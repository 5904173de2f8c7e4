"""Named queries over a data directory, each a function of ``(spark, data_dir)`` that returns a DataFrame.

A data directory contains one ``<table>.parquet`` per table in :mod:`tallygrove.sources.tables`. Queries that run a
job write to a new store in the cluster's shared scratch space; call the job in :mod:`tallygrove.plans` directly to
choose the location. The ``*_sql`` modules define equivalent DuckDB SQL queries for the tests.
"""
