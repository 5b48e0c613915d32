"""Helpers shared by the tests."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyforge.sources.tables import SCHEMAS


def to_records(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_pandas(rows: DataFrame) -> pd.DataFrame:
    return rows.toArrow().to_pandas()


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def load(data_dir: str, name: str) -> pd.DataFrame:
    """Read a table into pandas, replacing infinite values with NaN."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet").replace(
        [math.inf, -math.inf], math.nan
    )


def load_csv(folder: Path) -> pd.DataFrame:
    return pd.concat(pd.read_csv(path) for path in sorted(folder.glob("*.csv")))


def write_table(folder: Path, name: str, rows: Iterable[dict], part: int = 0) -> str:
    """Write a part file for a table in ``SCHEMAS``, filling missing columns with nulls, and return the data directory."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        folder / f"{name}.parquet" / f"part-{part}.parquet",
    )
    return str(folder)


def write_rows(folder: Path, name: str, columns: str, *rows: Sequence) -> str:
    """Write positional rows for the given columns using ``write_table``. Trailing nulls may be omitted."""
    return write_table(folder, name, (dict(zip(columns.split(), row)) for row in rows))


def day(offset_days: float) -> datetime:
    """Return the timestamp ``offset_days`` days after the start of Wednesday, 1 March 2023."""
    return datetime(2023, 3, 1) + timedelta(days=offset_days)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query on the tables in ``data_dir`` using in-process DuckDB."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    return a == b


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-8,
) -> None:
    """Assert that the rows match within a floating-point tolerance, ignoring row order."""
    actual = (
        to_records(actual.toArrow()) if isinstance(actual, DataFrame) else list(actual)
    )
    expected = list(expected)
    assert len(actual) == len(expected)
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: Sequence) -> tuple:
        exact_values = [
            str(value) for i, value in enumerate(row) if i not in float_indices
        ]
        return exact_values, [
            "" if row[i] is None else f"{row[i] + 0.0:.5e}"
            for i in sorted(float_indices)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} differs from the expected {expected_row}"


def _columns(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, column types and rows as the reference SQL query."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _columns(actual) == _columns(expected)
    assert_same_rows(to_records(actual), to_records(expected))


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / negatives
