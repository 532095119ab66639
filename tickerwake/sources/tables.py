"""Readers of the landed Parquet tables, each with its declared schema.

A declared schema keeps nested ``entities`` stable when files disagree and lets
Catalyst prune down to the nested fields a job actually uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerwake.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table by name from a data folder."""
    return read_table(spark, table_path(data_dir, name), name)


def read_sql(spark: SparkSession, query: str) -> DataFrame:
    """Run SQL against the session catalog and return its rows (the generic SQL source)."""
    return spark.sql(query)


@dataclass(frozen=True)
class KeyRange:
    """A whole-number column and its range, by which the rows of a query are read in parts of ``step`` keys.

    Rows outside the range, and those without a key, come with the first or last part.
    """

    column: str
    least: int
    greatest: int
    step: int = 1_000_000

    @property
    def parts(self) -> int:
        return max(-(-(self.greatest - self.least + 1) // self.step), 1)


def jdbc_options(query: str, keys: KeyRange | None = None) -> dict[str, str]:
    """How the rows of a SQL query are read over JDBC: by one connection, or by one for each part of a key range."""
    if keys is None or keys.parts == 1:
        return {"query": query}
    return {
        "dbtable": f"({query}) AS found",
        "partitionColumn": keys.column,
        "lowerBound": str(keys.least),
        "upperBound": str(keys.greatest + 1),
        "numPartitions": str(keys.parts),
    }


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict | None = None, keys: KeyRange | None = None) -> DataFrame:
    """Read the rows of a SQL query from an external database over JDBC, in parallel if their key range is given."""
    return spark.read.format("jdbc").options(url=url, **jdbc_options(query, keys), **(properties or {})).load()


def timeline_of_accounts(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Posts of the active watched accounts, authors matched exactly.

    The account list holds one row per account, so the semi join never
    multiplies posts.
    """
    active = accounts.where(F.col("active")).select("author")
    return posts.join(active, "author", "left_semi")
