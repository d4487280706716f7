"""Tests for late-arriving data and replay of micro-batches that fail after writing their output."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from starmart.schemas import INT, SOURCE_SCHEMAS, TEXT, struct_of
from starmart.sources.parquet import ParquetTable
from starmart.streaming import sales
from starmart.streaming.latest import LatestRows
from tests.support import assert_rows, list_data_files, create_df, table


class FileStreamSource:
    """A Parquet directory for one source table and the streaming DataFrame that reads it."""

    def __init__(self, spark, base_dir, source):
        self.table = ParquetTable(spark, str(base_dir / source), SOURCE_SCHEMAS[source])
        self.table.create()
        self.stream = spark.readStream.schema(self.table.schema).parquet(
            self.table.path
        )

    def receive(self, *rows):
        self.table.append(table(self.table.spark, self.table.schema, list(rows)))


@pytest.fixture
def crash_and_resume(monkeypatch):
    """Return a helper that runs a query, injects a failure after ``method_name`` returns, then restarts the query."""

    def run(start_query, target, method_name, when=lambda self: True):
        original_method = getattr(target, method_name)

        def call_then_fail(self, *args, **kwargs):
            original_method(self, *args, **kwargs)
            if when(self):
                raise RuntimeError("failure made up for the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made up"
        ):
            patch.setattr(target, method_name, call_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def at(hour, minute=0, second=0):
    return datetime(2024, 3, 10, hour, minute, second)


def make_purchase(order_id, *time_parts):
    return {
        "customer_id": "c",
        "order_id": order_id,
        "order_purchase_timestamp": str(at(*time_parts)),
    }


def test_small_upsert_skips_compacted_files_and_versions_are_compacted(spark, tmp_path):
    latest_rows = LatestRows.at(
        spark, str(tmp_path), struct_of(name=TEXT, value=INT), "name"
    )
    expected = {}
    for batch_id, names in enumerate(["abcd", "a", "", "be", "a", "f", "fb"]):
        if batch_id == 4:
            # Deliberately corrupt the compacted files from the first four batches so any read of them fails.
            compacted_contents = {
                file: file.read_bytes()
                for file in list_data_files(tmp_path / "level=2")
            }
            for file in compacted_contents:
                file.write_text("not Parquet")
        latest_rows.upsert(
            create_df(
                spark, "name string, value int", [(name, batch_id) for name in names]
            ),
            batch_id,
        )
        expected |= dict.fromkeys(names, batch_id)
    for file, content in compacted_contents.items():
        file.write_bytes(content)
    assert_rows(latest_rows.read(), list(expected.items()))
    assert {file.parent.name for file in list_data_files(tmp_path)} == {
        "level=0",
        "level=1",
        "level=2",
    }
