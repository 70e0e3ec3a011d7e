"""Helpers for building small input tables and comparing results."""

from __future__ import annotations

import io
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stockcast.sources.inputs import SCHEMAS


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def make_till_row(**overrides) -> dict:
    """Build a valid till row, with optional column overrides."""
    return {
        "transaction_id": "R1",
        "shop_id": 1,
        "sale_date": date(2026, 3, 2),
        "item_id": "A",
        "item_name": "Tea",
        "quantity": 1,
        "source_file": "sales_mar_2026.csv",
        "received_at": datetime(2026, 3, 2, 21),
    } | overrides


def make_upload_row(file_id: int, **overrides) -> dict:
    """Build a sales upload row without CSV text, with optional column overrides."""
    return {
        "file_id": file_id,
        "upload_id": file_id,
        "shop_id": 1,
        "uploaded_at": datetime(2026, 3, 28, 8),
        "file_role": "sales",
        "file_name": "sales_mar_2026.csv",
    } | overrides


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's schema, filling missing columns with nulls."""
    schema = pq.read_schema(f"{sample_dir('sf0.001')}/{table_name}.parquet")
    return pa.Table.from_pylist(
        list(rows), pa.schema((field.name, field.type) for field in schema)
    )


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_input_file(data_dir: Path | str, table_name: str, table: pa.Table) -> Path:
    """Add a Parquet file to an input table's directory and return the file's path."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"delivery{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(table, path)
    return path


def run_duckdb_query(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB over a directory of input tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) of a small DataFrame as sorted tuples, nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


@contextmanager
def override_spark_conf(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily set Spark config options. On exit they reset to defaults, not previous values."""
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def capture_executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the plans of all queries run in the block."""

    def list_executions() -> object:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    prior_executions, plans = list_executions(), []
    last_execution_id = (
        -1 if prior_executions.isEmpty() else prior_executions.last().executionId()
    )
    yield plans
    newest_first = list_executions().reverseIterator()
    while (
        newest_first.hasNext()
        and (execution := newest_first.next()).executionId() > last_execution_id
    ):
        plans.append(execution.physicalPlanDescription() or "")


def get_file_mtimes(directory: str, pattern: str = "**/*") -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each matching path in a directory."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).glob(pattern)}


def _is_inexact(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(data_type) or pa.types.is_list(data_type)


def _flatten_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(column) if pa.types.is_list(column.type) else column
    ).to_numpy()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles may differ by about 1e-9."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not _is_inexact(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if not pa.types.is_list(actual_col.type):
            assert (
                actual_col.type == expected_col.type
            ), f"{name} is {actual_col.type} instead of {expected_col.type}"
        if _is_inexact(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} has other nulls"
            np.testing.assert_allclose(
                _flatten_to_numpy(actual_col),
                _flatten_to_numpy(expected_col),
                rtol=1e-11,
                atol=1.5e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            mismatched_rows = [
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            ]
            raise AssertionError(
                f"{name} differs: {mismatched_rows[0]} instead of {mismatched_rows[1]}"
            )
