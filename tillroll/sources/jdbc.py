"""Warehouse tables in a relational database, through Spark's JDBC source.

The batch replaces the fact table ``sales_transactions`` and one
``agg_<summary>`` table per summary.  With ``truncate`` the tables are
emptied and refilled, so keys, column types and grants declared in the
database survive the load; without it Spark drops and recreates them.
Table names may be schema-qualified (``analytics.sales_transactions``).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FACT_TABLE = "sales_transactions"
SUMMARY_TABLE_PREFIX = "agg_"


@dataclass(frozen=True)
class WarehouseConnection:
    """Where and how to load: connection settings and table naming."""

    host: str = "localhost"
    port: int = 5432
    database: str = "sales_analytics"
    user: str = ""
    password: str = ""
    schema: str | None = None
    url: str | None = None
    driver: str = "org.postgresql.Driver"
    truncate: bool = True
    batch_size: int = 10_000
    num_partitions: int = 8
    extra: Mapping[str, str] = field(default_factory=dict)

    def jdbc_url(self) -> str:
        return self.url or f"jdbc:postgresql://{self.host}:{self.port}/{self.database}"

    def qualified(self, table: str) -> str:
        return table if "." in table or not self.schema else f"{self.schema}.{table}"

    def properties(self) -> dict[str, str]:
        props = {"driver": self.driver, "batchsize": str(self.batch_size)}
        if self.user:
            props["user"] = self.user
        if self.password:
            props["password"] = self.password
        props.update(self.extra)
        return props


def write_table(df: DataFrame, table: str, conn: WarehouseConnection) -> None:
    """Replace the content of ``table`` with ``df``.

    Writes run in at most ``num_partitions`` parallel connections so a large
    cluster does not overwhelm the database.
    """
    (
        df.coalesce(conn.num_partitions)
        .write.mode("overwrite")
        .option("truncate", str(conn.truncate).lower())
        .jdbc(conn.jdbc_url(), conn.qualified(table), properties=conn.properties())
    )


def write_warehouse_tables(fact: DataFrame, summaries: Mapping[str, DataFrame], conn: WarehouseConnection) -> list[str]:
    """Replace the fact table and one ``agg_<name>`` table per summary; return the table names."""
    tables = [FACT_TABLE]
    write_table(fact, FACT_TABLE, conn)
    for name, df in summaries.items():
        table = f"{SUMMARY_TABLE_PREFIX}{name}"
        write_table(df, table, conn)
        tables.append(table)
    return tables


def table_row_counts(spark: SparkSession, tables: list[str], conn: WarehouseConnection) -> DataFrame:
    """Row count of each table, counted by the database."""
    rows = []
    for table in tables:
        query = f"(SELECT COUNT(*) AS row_count FROM {conn.qualified(table)}) counted"
        n = spark.read.jdbc(conn.jdbc_url(), query, properties=conn.properties()).select(
            F.col("row_count").cast("long")
        )
        rows.append(n.select(F.lit(table).alias("table_name"), "row_count"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
