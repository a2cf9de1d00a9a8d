"""Entry points that run each job on a directory of Parquet tables: ``query(spark, data_dir) -> DataFrame``.

The input directory is never modified. Jobs that write use a scratch folder, and their results are read back from
that output. Streaming jobs consume a replay of their input table.

The ``..._SQL`` constant next to a query is a straightforward reference implementation in DuckDB SQL. The tests
compare each query's result against it.
"""
