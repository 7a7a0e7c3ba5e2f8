"""Batch jobs that read input tables, apply operators and write any output tables.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. ``data_dir`` contains the
exported source tables and is read-only. ``store_dir`` is where the job writes its output and reads
the output of earlier jobs; if omitted, the job uses a new, empty store.

The ``*_sql`` modules contain equivalent DuckDB SQL queries, used as reference implementations in tests.
"""
