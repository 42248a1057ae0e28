"""Test helpers for building small source tables and comparing results."""

import io
import itertools
import math
import os
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from duetide.sources.outputs import Output
from duetide.sources.schemas import SCHEMAS
from duetide.specs import spec_sql

TODAY = date(2025, 4, 28)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(offset: int) -> date:
    return TODAY + timedelta(offset)


def make_timestamp(days: int = 0, **offset: float) -> datetime:
    """Return a timestamp at the given offset from midnight UTC on ``TODAY``."""
    return datetime(TODAY.year, TODAY.month, TODAY.day, tzinfo=UTC) + timedelta(
        days, **offset
    )


def make_snapshot_row(company: int, **values: object) -> dict:
    """Build today's snapshot row for an in-scope company with an open deadline.

    ``values`` override the defaults.
    """
    return {
        "day": TODAY,
        "companyid": company,
        "companyname": f"COMPANY {company}",
        "entity_code": "FIRM_SG",
        "staff_grouping": "ampoc 1",
        "companystatus": "live",
        "next_fye_to_file": "2024-12-31",
        "loaded_at": make_timestamp(hours=1),
    } | values


def make_subscription_row(subscription: int, company: int, **values: object) -> dict:
    """Build an active filing-extension subscription row. ``values`` override the defaults."""
    return {
        "subscription_id": subscription,
        "company": company,
        "type": "corporate_secretary",
        "original_status": "active",
        "company_status": "live",
        "internalname": "extension_of_time_agm",
        "updated_at": make_timestamp(),
    } | values


def make_subscription_event(
    event: int, subscription: int, company: int, **values: object
) -> dict:
    envelope = {
        "event_id": event,
        "event_kind": "upsert",
        "received_at": make_timestamp(),
    }
    return envelope | make_subscription_row(subscription, company, **values)


def make_webhook_event(
    event: int, company: int, payload: str | None, **values: object
) -> dict:
    return {
        "event_id": event,
        "event_kind": "upsert",
        "companyid": company,
        "entitycode": "FIRM_SG",
        "payload": payload,
        "modified_at": make_timestamp(),
        "received_at": make_timestamp(),
    } | values


def make_reply_row(reply_id: int, text: str | None, **values: object) -> dict:
    return {
        "reply_id": reply_id,
        "run_id": 1,
        "day": TODAY,
        "staff_grouping": "ampoc 1",
        "reply": text,
        "requested_at": make_timestamp(),
        "received_at": make_timestamp(seconds=5),
    } | values


def make_batch_request_row(batch: int, company: int, **values: object) -> dict:
    batch_key = {
        "run_id": 1,
        "day": TODAY,
        "staff_grouping": "ampoc 1",
        "batch_no": batch,
    }
    return batch_key | {"companyid": company} | values


def make_batch_reply_row(
    reply_id: int, batch: int, text: str | None, **values: object
) -> dict:
    return make_reply_row(reply_id, text, batch_no=batch, **values)


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


class SourceDirectory:
    """A directory of Parquet source tables that tests append to one file at a time."""

    def __init__(self, root: Path) -> None:
        self.path = str(root)
        self._files = 0
        for table in SCHEMAS:
            self.add(table, [])

    def add(self, table: str, rows: Iterable[dict]) -> None:
        table_dir = Path(self.path, f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        self._files += 1
        # Write to a hidden path and rename so streaming readers never see a partial file.
        # They process files in modification-time order, so give each file a later mtime.
        temp_path = table_dir / "_incomplete"
        pq.write_table(_to_arrow_table(table, rows), temp_path)
        os.utime(temp_path, (make_timestamp().timestamp() + self._files,) * 2)
        temp_path.rename(table_dir / f"part-{self._files:04d}.parquet")


# Make small tables behave like large ones: disable auto-broadcast joins and partition coalescing
# so every shuffle feeds many tasks.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class Stopped(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def stop_at_publication(number: int, *, completed: bool) -> Iterator[None]:
    """Simulate a crash the ``number``-th time the job publishes an output.

    Raise ``Stopped`` just after publishing if ``completed`` is true, otherwise just before.
    """
    original_publish = Output._publish
    call_counter = itertools.count(1)

    def publish_with_crash(*args: object, **kwargs: object) -> None:
        should_crash = next(call_counter) == number
        if completed or not should_crash:
            original_publish(*args, **kwargs)
        if should_crash:
            raise Stopped

    with mock.patch.object(Output, "_publish", publish_with_crash):
        yield


def create_source_df(
    spark: SparkSession, table: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the source table's schema."""
    return spark.createDataFrame(_to_arrow_table(table, rows))


def run_sql(source: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(source, f"{table}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same rows, including duplicates, in any order.

    Floats are compared with a tolerance because summation order affects rounding.
    """
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"\n{row}\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_spec(df: DataFrame, spec_name: str, source: str) -> None:
    actual = df.toArrow()
    expected = run_sql(source, spec_sql(spec_name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(df: DataFrame) -> float:
    """Run the query and return its total uncompressed shuffle size in bytes."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    sizes = re.findall(
        r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w)", plan.getvalue()
    )
    return sum(float(size) * 1024 ** "BKMG".index(unit) for size, unit in sizes)


def _to_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    rows = list(rows)
    assert all(row.keys() <= SCHEMAS[table].keys() for row in rows)
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    return (2,) if value != value else (1, value)


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
