"""Helpers for building small test tables and comparing results with reference SQL."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse import schemas
from tillhouse.session import session_setting
from tillhouse.sources.warehouse import Table


def make_arrow_table(table_name, rows):
    schema = to_arrow_schema(schemas.INPUTS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(source_dir, rows_by_table):
    """Write every input table as Parquet; tables not in ``rows_by_table`` are empty."""
    Path(source_dir).mkdir(parents=True, exist_ok=True)
    for name in schemas.INPUTS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            f"{source_dir}/{name}.parquet",
        )
    return str(source_dir)


def to_tuples(table):
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_rows(frame, *columns):
    return to_tuples((frame.select(*columns) if columns else frame).toArrow())


def bag(frame, *columns):
    return Counter(collect_rows(frame, *columns))


def run_duckdb_query(source_dir, sql):
    """Run SQL in DuckDB against the input tables in ``source_dir``."""
    with duckdb.connect() as conn:
        for name in schemas.INPUTS:
            path = Path(source_dir) / f"{name}.parquet"
            if path.exists():
                conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result, source_dir, sql):
    """Assert that types and rows match the SQL result. Extra columns must be valid surrogate keys."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_duckdb_query(source_dir, sql)
    for name in set(actual.column_names) - set(expected.column_names):
        keys = actual[name].to_pylist()
        if name == "earlier_key":
            assert all(
                old in (None, new)
                for old, new in zip(keys, actual["sale_key"].to_pylist())
            )
        else:
            assert name.endswith("_key")
            assert all(key > 0 for key in keys)
            _assert_one_to_one(actual, name)

    actual = actual.select(expected.column_names)
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    exact_mask = [not pa.types.is_floating(dtype) for dtype in actual.schema.types]

    def sort_key(row):
        return [
            (value is None, value)
            for value, is_exact in zip(row, exact_mask)
            if is_exact
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
        return left == right

    for row, expected_row in zip(
        sorted(to_tuples(actual), key=sort_key),
        sorted(to_tuples(expected), key=sort_key),
    ):
        assert all(map(values_match, row, expected_row)), f"{row} != {expected_row}"


def _assert_one_to_one(table, surrogate_key):
    """Assert that the key is unique per model or, in a bridge table, maps 1:1 to its natural key."""
    scope_columns = ["model"] if "model" in table.column_names else []
    distinct_count = len(set(to_tuples(table.select([*scope_columns, surrogate_key]))))
    if {"product_key", "promotion_key"} <= set(table.column_names):
        natural_key = surrogate_key.replace("_key", "_id")
        pairs = set(to_tuples(table.select([natural_key, surrogate_key])))
        assert distinct_count == len(table[natural_key].unique()) == len(pairs)
    else:
        assert distinct_count == table.num_rows


@contextmanager
def counting_written_rows():
    """Count the rows written to each warehouse table within the context."""
    original_write, counts = Table._write, Counter()

    def write_and_count(table, version, df):
        directories = original_write(table, version, df)
        name = "/".join(table.location.split("/")[-2:])
        counts[name] += table._scan(version, directories).count()
        return directories

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", write_and_count)
        yield counts


def count_shuffled_rows(df):
    """Execute ``df`` and return the number of shuffle records written."""

    def sum_shuffle_records(plan):
        name, children = plan.nodeName(), plan.children()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_records(plan.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_records(plan.plan())
        node_records = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def shuffled_joins(spark):
    """Disable broadcasting to force shuffle joins, as with large dimension tables."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tillhouse.operators.joins.ALWAYS_BROADCAST_BYTES", -1)
        with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            yield


@contextmanager
def stopping_before_commit(table_name):
    """Inject and expect a failure after the table's files are written but before they are committed."""
    original_write = Table._write

    def write_and_fail(table, version, df):
        directories = original_write(table, version, df)
        if table.location.endswith(table_name):
            raise OSError("stopped by the test")
        return directories

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", write_and_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
