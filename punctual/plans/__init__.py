"""Named queries, with one subpackage per subject area.

Each subpackage defines its queries in `queries.py`, as functions of `(spark, data, **options)` that
return a DataFrame. `data` is a `Dataset` or the path to a directory of Parquet tables. Queries that
write tables take an `output` directory, which defaults to a new one in the shared scratch directory.

The accompanying `.sql` files are independent reference implementations in DuckDB SQL. The tests
check every query against its reference statement.
"""
