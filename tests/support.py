"""Helpers for building small inputs and comparing tables."""

import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chicane.sources.tables import InputTable

START_TIME = datetime(2024, 6, 1, tzinfo=UTC)
ROW_DEFAULTS = {
    "series_id": 1,
    "season": 2024,
    "round_no": 1,
    "session_code": "R",
    "event_code": "2024_1",
    "model_name": "m",
    "split_name": "test",
    "received_at": START_TIME,
    "issued_at": START_TIME,
    "modified_at": START_TIME,
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

type Rows = Iterable[Mapping[str, Any]]


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def hours_after_start(hours: int) -> datetime:
    return START_TIME + timedelta(hours=hours)


def format_duration(seconds: float | None) -> str | None:
    """Format seconds (less than one day) as a duration string in the source feed format."""
    return (
        None
        if seconds is None
        else f"0 days {START_TIME + timedelta(seconds=seconds):%H:%M:%S.%f}"
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_input_table(table: InputTable, rows: Rows) -> pa.Table:
    """Build an Arrow input table. Rows default to sequential IDs and the same race."""
    id_column = next(iter(table.types))
    records = [
        {id_column: n, **ROW_DEFAULTS, **row} for n, row in enumerate(rows, start=1)
    ]
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    return pa.Table.from_pylist(records, schema)


def create_input_df(spark: SparkSession, table: InputTable, rows: Rows) -> DataFrame:
    return spark.createDataFrame(create_input_table(table, rows))


def write_input(input_dir: Path, table: InputTable, rows: Rows) -> str:
    """Write rows as a Parquet input table in `input_dir` and return the directory path."""
    input_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_input_table(table, rows), table.path(str(input_dir)))
    return str(input_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    rows = sorted((tuple(row) for row in df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_single_row(df: DataFrame) -> dict[str, Any]:
    [row] = df.collect()
    return row.asDict()


def assert_row_contains(row: Mapping[str, Any], **expected: Any) -> None:
    assert {name: row[name] for name in expected} == pytest.approx(expected, abs=1e-6)


def roc_auc(labelled_scores: Iterable[tuple[int, float]]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked (positive, negative) pairs."""
    labels, scores = np.array(list(labelled_scores)).T
    differences = scores[labels == 1, None] - scores[None, labels == 0]
    return float((np.sign(differences) + 1).mean() / 2)


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `input_dir`."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order, with a 1e-9 tolerance for doubles."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    sort_fields = sorted(
        actual.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    names = [column.name for column in sort_fields]
    actual_rows, expected_rows = (
        sorted(zip(*(table[name].to_pylist() for name in names)), key=_sort_key)
        for table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            mismatches = {
                n: (a, b)
                for n, a, b in zip(names, row, expected_row)
                if not _is_close(a, b)
            }
            assert not mismatches, f"{mismatches} in {row[:8]}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (c.name, "list" if pa.types.is_list(c.type) else str(c.type))
        for c in table.schema
    ]


def _is_close(a: Any, b: Any) -> bool:
    both_doubles = isinstance(a, float) and isinstance(b, float)
    return abs(a - b) <= 1e-9 * max(1, abs(b)) if both_doubles else a == b


def _sort_key(row: tuple) -> tuple:
    rounded = (round(x, 7) if isinstance(x, float) else x for x in row)
    return tuple((0,) if x is None else (1, x) for x in rounded)
