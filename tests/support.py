"""Test helpers for writing small tables, querying them with DuckDB, and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from punctual.plans.catalog import load_statement
from punctual.schemas import TABLES
from punctual.sources.store import Store

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema, filling missing columns with nulls."""
    schema = pa.schema(
        {field.name: _ARROW_TYPES[field.data_type] for field in TABLES[name].fields}
    )
    return pa.Table.from_pylist(list(rows), schema)


def append_table_file(folder: Path, name: str, rows: Iterable[dict]) -> None:
    """Atomically add a Parquet file to a table, so a running stream never reads a partial file."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> Path:
    """Write every declared table to `folder`. Tables with no rows provided are written empty."""
    for name in TABLES:
        append_table_file(folder, name, tables.get(name, []))
    return folder


def read_rows(folder: Path, name: str) -> list[dict]:
    return pq.read_table(folder / f"{name}.parquet").to_pylist()


def run_sql(folder: Path, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = folder / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def run_statement(folder: Path, name: str) -> list[dict]:
    """Run the named SQL statement in DuckDB and return its rows."""
    return run_sql(folder, load_statement(name))


@contextmanager
def interrupted(after: int = 0, once_published: bool = False) -> Iterator[None]:
    """Inject a crash into `Store.publish` once `after` calls succeed and expect the job to fail."""
    original_publish = Store.publish
    attempts = count()

    def publish_or_fail(store: Store) -> None:
        should_succeed = next(attempts) < after
        if should_succeed or once_published:
            original_publish(store)
        if not should_succeed:
            raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Store, "publish", publish_or_fail)
        yield


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(df: DataFrame, key_col: str, value_col: str) -> dict:
    rows = collect_rows(df)
    assert len({row[key_col] for row in rows}) == len(rows), f"{key_col} repeats"
    return {row[key_col]: row[value_col] for row in rows}


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring order and comparing floats with a tolerance."""
    actual, expected = (_sort_rows(rows) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_rows(rows: DataFrame | list[dict]) -> list[dict]:
    def sort_key(row: dict) -> list[str]:
        columns_floats_last = sorted(
            row, key=lambda name: (isinstance(row[name], float), name)
        )
        values = (row[name] for name in columns_floats_last)
        return [str(v.timestamp() if isinstance(v, datetime) else v) for v in values]

    return sorted(
        collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=sort_key
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-6)
    return actual == expected and type(actual) is type(expected)
