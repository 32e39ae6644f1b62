"""Loading the warehouse tables, with Spark's JDBC reader and writer replaced by a recorder.

No database takes part: the recorder keeps what would be sent.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql.readwriter import DataFrameReader, DataFrameWriter

from tillroll.operators import summaries as S
from tillroll.plans import batch, sales
from tillroll.sources.jdbc import WarehouseConnection, write_table

TABLES = ["sales_transactions", *(f"agg_{name}" for name in S.PUBLISHED_SUMMARIES)]


class Recorder:
    """Tables by name as a database would hold them, and how each was written."""

    def __init__(self, monkeypatch):
        self.tables, self.calls = {}, []
        recorder, option, mode = self, DataFrameWriter.option, DataFrameWriter.mode

        def set_option(writer, key, value):
            writer.__dict__.setdefault("seen", {})[key] = value
            return option(writer, key, value)

        def set_mode(writer, value):
            writer.__dict__.setdefault("seen", {})["mode"] = value
            return mode(writer, value)

        def write(writer, url, table, mode=None, properties=None):
            recorder.calls.append((table, url, writer.seen, properties, writer._df.rdd.getNumPartitions()))
            recorder.tables[table] = writer._df.collect()

        def read(reader, url, table, properties=None, **_):
            name = re.search(r"FROM (\S+)\)", table)[1]
            return reader._spark.createDataFrame([(len(recorder.tables[name]),)], "row_count long")

        monkeypatch.setattr(DataFrameWriter, "option", set_option)
        monkeypatch.setattr(DataFrameWriter, "mode", set_mode)
        monkeypatch.setattr(DataFrameWriter, "jdbc", write)
        monkeypatch.setattr(DataFrameReader, "jdbc", read)


@pytest.mark.parametrize("schema", [None, "analytics"])
def test_all_tables_are_replaced_and_counted(spark, small_dir, monkeypatch, schema):
    recorder = Recorder(monkeypatch)
    connection = WarehouseConnection(
        host="warehouse", port=5433, database="pos", user="loader", password="made-up", schema=schema, extra={"sslmode": "require"}, num_partitions=3
    )
    counts = {r.table_name: r.row_count for r in batch.load_warehouse_tables(spark, small_dir, connection).collect()}
    prefix = f"{schema}." if schema else ""
    assert [call[0] for call in recorder.calls] == [prefix + t for t in TABLES]
    for _, url, options, properties, partitions in recorder.calls:
        assert url == "jdbc:postgresql://warehouse:5433/pos"
        assert options == {"mode": "overwrite", "truncate": "true"}
        assert properties == {
            "driver": "org.postgresql.Driver", "batchsize": "10000", "user": "loader", "password": "made-up", "sslmode": "require"
        }
        assert partitions <= 3
    assert list(counts) == TABLES
    fact = sales.enrich_sales(spark, small_dir)
    assert counts["sales_transactions"] == fact.count()
    sent = {r.transaction_id: r.total_amount for r in recorder.tables[prefix + "sales_transactions"]}
    assert {i: float(a) for i, a in sent.items()} == {r.transaction_id: r.total_amount for r in fact.collect()}
    for name, summary in S.PUBLISHED_SUMMARIES.items():
        rows = recorder.tables[f"{prefix}agg_{name}"]
        assert counts[f"agg_{name}"] == len(rows) == summary.compute(fact).count()
        assert [*rows[0].asDict()] == summary.columns


def test_connection_parameters(spark, monkeypatch):
    recorder = Recorder(monkeypatch)
    rows = spark.range(5, numPartitions=5)
    write_table(rows, "other.sales", WarehouseConnection(schema="analytics", url="jdbc:made-up:x", driver="a.Driver", truncate=False, num_partitions=2))
    (table, url, options, properties, partitions), = recorder.calls
    assert (table, url, partitions) == ("other.sales", "jdbc:made-up:x", 2)
    assert options["truncate"] == "false" and properties == {"driver": "a.Driver", "batchsize": "10000"}
