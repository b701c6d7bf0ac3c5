"""Helpers for building test inputs and comparing results."""

import datetime
import itertools
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow import schemas
from tillflow.queries.equivalents import load_equivalent_sql, prepend_view_ctes
from tillflow.streaming.runs import Run

NOON = datetime.datetime(2024, 1, 15, 12, tzinfo=datetime.UTC)
TODAY = NOON.date()
DAY = 86_400


def at(seconds: float) -> datetime.datetime:
    """Return the timestamp ``seconds`` after ``NOON``."""
    return NOON + datetime.timedelta(seconds=seconds)


def epoch_ms_at(seconds: float) -> int:
    return round(at(seconds).timestamp() * 1000)


def money(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def order(
    order_id, arrival_seconds=0, paid=100, original=120, placed=0, **fields
) -> dict:
    amounts = {
        "final_total_amount": money(paid),
        "original_total_amount": money(original),
    }
    return (
        {
            "id": order_id,
            "arrived_at": at(arrival_seconds),
            "create_time": at(placed),
            "user_id": 1,
        }
        | amounts
        | fields
    )


def make_order_line(line_id, order_id, arrival_seconds=0, price=40, **fields) -> dict:
    keys = {"id": line_id, "order_id": order_id, "sku_id": 1}
    return (
        keys
        | {
            "arrived_at": at(arrival_seconds),
            "create_time": NOON,
            "order_price": money(price),
            "sku_num": 1,
        }
        | fields
    )


def make_change_record(arrival_seconds=0, change_type="update", **fields) -> dict:
    return {"arrived_at": at(arrival_seconds), "change_type": change_type} | fields


def app_log(mid, seconds, launch=True, **common) -> dict:
    ts = None if seconds is None else epoch_ms_at(seconds)
    return {
        "arrived_at": NOON,
        "common": {"mid": mid} | common,
        "start_json": "{}" if launch else None,
        "ts": ts,
    }


def create_df(
    spark: SparkSession, schema: str | StructType, rows: list[tuple]
) -> DataFrame:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


class PipelineHarness:
    """Manages a pipeline test's input tables and its sibling output and checkpoint directories."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark = spark
        self.path, self.output, self.progress = (
            str(root / name) for name in ("inbox", "output", "progress")
        )
        self._numbers = itertools.count(1)
        for table in schemas.INPUTS:
            Path(self.path, f"{table}.parquet").mkdir(parents=True)
            self.deliver(table)

    def deliver(self, table: str, *rows: dict) -> None:
        """Append one Parquet file to an input table. Rows without a ``seq`` get the next sequence numbers."""
        sequenced_rows = [
            {"seq": next(self._numbers), "arrived_at": NOON} | row for row in rows
        ]
        arrow_table = pa.Table.from_pylist(
            sequenced_rows, to_arrow_schema(schemas.INPUTS[table])
        )
        table_dir = Path(self.path, f"{table}.parquet")
        filename = f"{next(self._numbers):08}.parquet"
        pq.write_table(arrow_table, table_dir / f".{filename}")
        (table_dir / f".{filename}").rename(table_dir / filename)

    def run(self, **options) -> Run:
        return Run(self.spark, self.output, self.progress, **options)

    def forget_last_commits(self) -> None:
        """Delete each job's latest checkpoint commit to simulate a crash between writing output and committing."""
        for commits_dir in Path(self.progress).glob("**/checkpoint/commits"):
            last_batch_id = max(
                (int(path.name) for path in commits_dir.glob("[0-9]*")), default=None
            )
            for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (commits_dir / filename).unlink(missing_ok=True)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(
        *[table[name].to_pylist() for name in columns or table.column_names],
        strict=True,
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in schemas.INPUTS:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def collect_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return collect_sorted_rows(
        connect_duckdb(data_dir).sql(prepend_view_ctes(statement)).to_arrow_table()
    )


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    def count_occurrences(rows: list[tuple]) -> Counter:
        return Counter(
            tuple(
                f"{value:.9e}" if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    assert result.columns == expected.column_names
    actual_counts = count_occurrences(collect_sorted_rows(result))
    expected_counts = count_occurrences(collect_sorted_rows(expected))
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])


def assert_matches_reference_sql(
    query_name: str, result: DataFrame, data_dir: str
) -> None:
    assert_same_rows(
        result,
        connect_duckdb(data_dir).sql(load_equivalent_sql(query_name)).to_arrow_table(),
    )


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def evict_cached_blocks(spark: SparkSession) -> list[int]:
    """Evict all cached blocks to simulate losing the only executor, and return the affected RDD IDs."""
    rdd_ids = list(spark._jsc.getPersistentRDDs())
    for rdd_id in rdd_ids:
        spark._jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
    return rdd_ids


@contextmanager
def repeated_losses(spark: SparkSession, seconds_between: float) -> Iterator[None]:
    """Periodically drop the only executor's shuffle outputs and cached blocks while the context is active."""
    stop_event = threading.Event()

    def simulate_executor_loss():
        spark_env = spark._jsc.sc().env()
        while not stop_event.wait(seconds_between):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            evict_cached_blocks(spark)

    fault_injector = threading.Thread(target=simulate_executor_loss)
    fault_injector.start()
    try:
        yield
        assert fault_injector.is_alive()
    finally:
        stop_event.set()
        fault_injector.join()
