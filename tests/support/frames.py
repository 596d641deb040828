"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sortyard.queries.statements import get_statement
from sortyard.schemas import TABLES

_SCALAR_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ARROW_TYPES = {
    **_SCALAR_TYPES,
    **{f"array<{name}>": pa.list_(dtype) for name, dtype in _SCALAR_TYPES.items()},
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``rows``. ``schema`` is a table name or a DDL string."""
    columns = [column.split() for column in TABLES.get(schema, schema).split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.pop(name, [])), data_dir / f"{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect ``result`` as a multiset of tuples, with timestamps in UTC."""
    if columns:
        result = result.select(list(columns))
    table = result.toArrow() if isinstance(result, DataFrame) else result
    normalized_columns = [
        (
            column.cast(_SCALAR_TYPES["timestamp"])
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return Counter(
        zip(*(column.to_pylist() for column in normalized_columns), strict=True)
    )


def collect_records(result: DataFrame) -> list[SimpleNamespace]:
    """Collect ``result`` as objects with one attribute per column and timestamps in UTC."""
    return [SimpleNamespace(**row) for row in result.toArrow().to_pylist()]


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[tuple], *columns: str
) -> None:
    """Assert that ``result``, or its selected ``columns``, equals ``expected`` in any row order."""
    actual_rows = collect_rows(result, *columns)
    expected_rows = Counter(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert not extra and not missing, (
        f"{len(extra)} unexpected, such as {extra[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that ``result`` matches the named reference SQL query in columns, types and rows."""
    actual = result.toArrow()
    expected = run_sql(get_statement(query_name), data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows(actual, collect_rows(expected).elements())
