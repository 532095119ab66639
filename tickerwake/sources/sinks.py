"""Writers of the job tables and of the published text report.

Tables live in the session catalog, so Spark owns their files: an overwrite
replaces only what Spark itself wrote for that table.  A report is a view of the
table that holds its last complete version.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def overwrite_table(df: DataFrame, table: str) -> DataFrame:
    """Replace a catalog table with ``df`` and return the table as stored."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def reset_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Drop a table if it exists and recreate it empty with ``schema``."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, schema=schema, source="parquet")
    return spark.table(table)


def append_table(df: DataFrame, table: str) -> DataFrame:
    """Append ``df`` to an existing table, binding columns by name; nothing is replaced."""
    spark = df.sparkSession
    columns = spark.table(table).columns
    df.select(*columns).write.insertInto(table)
    return spark.table(table)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append ``df`` to a table of an external database over JDBC, columns bound by name."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


# Every text survives a round trip, line ends included.  A null is an empty cell.
REPORT_OPTIONS = {
    "header": "false",
    "multiLine": "true",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def report_cell(text: Column) -> Column:
    """A text as it stands in a report: an empty one as ``\\e``, to tell it from a null, and what looks like that with one more backslash."""
    return F.when(text == "", "\\e").when(text.rlike(r"^\\+e$"), F.concat(F.lit("\\"), text)).otherwise(text)


def cell_text(cell: Column) -> Column:
    """The text that ``report_cell`` wrote."""
    return F.when(cell == "\\e", "").when(cell.rlike(r"^\\+e$"), cell.substr(F.lit(2), F.length(cell))).otherwise(cell)


# Properties of a view: the table it shows, and the number of its last numbered write.
VERSION_PROPERTY = "tickerwake.version"
WRITE_PROPERTY = "tickerwake.write"
# Column of keyed tables that numbers the write a row came with.
WRITTEN = "written"
# Property of a table: the version before it.
BEFORE_PROPERTY = "tickerwake.before"


def publish_version(
    rows: DataFrame, view: str, source: str = "parquet", options: dict | None = None, parts: tuple[str, ...] = ()
) -> DataFrame:
    """Write ``rows`` to a table of their own, partitioned by ``parts``, then point ``view`` at it; return the view's rows.

    The view changes only when the table is complete, so a failure at any step
    leaves the previous version in place, ``rows`` may be read from the view
    itself, and frames that read an earlier version stay readable.
    """
    spark = rows.sparkSession
    written = f"{view}_{uuid.uuid4().hex[:12]}"
    try:
        rows.write.format(source).options(**(options or {})).partitionBy(*parts).saveAsTable(written)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {written}")  # this run's own table
        raise
    known = _properties(spark, view)
    if VERSION_PROPERTY in known:
        spark.sql(f"ALTER TABLE {written} SET TBLPROPERTIES ('{BEFORE_PROPERTY}' = '{known[VERSION_PROPERTY]}')")
    _made_here.add(written)
    properties = {VERSION_PROPERTY: written, WRITE_PROPERTY: known.get(WRITE_PROPERTY, "0")}
    listed = ", ".join(f"'{name}' = '{value}'" for name, value in properties.items())
    spark.sql(f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ({listed}) AS SELECT * FROM {written}")
    return spark.table(view)


_made_here: set[str] = set()  # versions that this process wrote


def _properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()} if spark.catalog.tableExists(table) else {}


def latest_version(spark: SparkSession, view: str) -> str:
    """The name of the table that a view of ``publish_version`` shows."""
    return _properties(spark, view)[VERSION_PROPERTY]


def versions(spark: SparkSession, view: str) -> list[str]:
    """The tables of all versions of a view that still exist, newest first."""
    found, name = [], latest_version(spark, view)
    while name and spark.catalog.tableExists(name):
        found.append(name)
        name = _properties(spark, name).get(BEFORE_PROPERTY)
    return found


def expire_versions(spark: SparkSession, view: str, keep: int) -> list[str]:
    """Drop all but the newest ``keep`` versions of a view, with their files; return the old ones that are left.

    The version that the view shows always stays.  Only tables that this process
    wrote are dropped; those of earlier runs are the caller's to drop, by name.
    """
    found = versions(spark, view)
    kept, old = found[: max(keep, 1)], found[max(keep, 1) :]
    left = [name for name in old if name not in _made_here]
    for newer, older in zip([kept[-1], *left], [*left, ""]):
        spark.sql(f"ALTER TABLE {newer} SET TBLPROPERTIES ('{BEFORE_PROPERTY}' = '{older}')")
    for name in old:
        if name in _made_here:
            spark.sql(f"DROP TABLE {name}")
            _made_here.remove(name)
    return left


def publish_report(rows: DataFrame, view: str) -> DataFrame:
    """Write ``rows`` as a CSV report with one header row and point ``view`` at it.

    The header is the first line of the first file, and the rows follow in their
    own order, so the files read in name order form one report.
    """
    spark = rows.sparkSession
    header = spark.range(1).select(*[F.lit(c).alias(c) for c in rows.columns])
    report = header.unionByName(rows.select(*[report_cell(F.col(c).cast("string")).alias(c) for c in rows.columns]))
    publish_version(report, view, "csv", REPORT_OPTIONS)
    return read_report(spark, view)


def read_report(spark: SparkSession, view: str) -> DataFrame:
    """The rows of a published report, header line excluded; ``line``, if it has one, as a number."""
    report = spark.table(view)
    is_header = functools.reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(c)) for c in report.columns])
    rows = report.where(~is_header).select(*[cell_text(F.col(c)).alias(c) for c in report.columns])
    return rows.withColumn("line", F.col("line").cast("int")) if "line" in report.columns else rows


def newest_rows(schema: StructType, keys: list[str], order: list[str]) -> str:
    """SQL for the current state of a keyed table: of each key, the row with the greatest ``order`` columns, nulls lowest."""
    columns, by_key = ", ".join(schema.fieldNames()), ", ".join(keys)
    greatest = ", ".join(f"{name} DESC NULLS LAST" for name in order)
    placed = f"SELECT *, row_number() OVER (PARTITION BY {by_key} ORDER BY {greatest}) AS place FROM {{changes}}"
    return f"SELECT {columns} FROM ({placed}) WHERE place = 1"


def create_keyed_table(spark: SparkSession, table: str, schema: StructType, current: str) -> DataFrame:
    """Create an empty keyed table: a log of changes, and ``table``, a view of what they amount to.

    ``current`` is a query over ``{changes}`` that folds all rows of a key into
    one.  Folding twice must give the same as folding once, so that a change may
    be appended again after a failure and the log may be compacted at any time.
    A column ``written``, the number of the write, orders changes and is not shown.
    """
    publish_version(spark.createDataFrame([], schema), _changes(table))
    spark.sql(f"CREATE OR REPLACE VIEW {_state(table)} AS {current.format(changes=_changes(table))}")
    shown = ", ".join(name for name in schema.fieldNames() if name != WRITTEN)
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT {shown} FROM {_state(table)}")
    return spark.table(table)


def upsert(updates: DataFrame, table: str) -> DataFrame:
    """Merge ``updates`` into a keyed table by appending them to its changes; return the table's current rows.

    Stored rows are neither read nor rewritten, so the cost is that of the updates.
    """
    spark = updates.sparkSession
    append_table(updates, latest_version(spark, _changes(table)))
    return spark.table(table)


def publish_report_parts(lines: DataFrame, order: list[str], part: str, view: str) -> DataFrame:
    """Write ``lines`` as one CSV report per value of ``part``, and return them without the headers.

    ``lines`` hold the headers, too; those of a report are sorted by ``order``, whose
    columns that start with ``_`` are not written.
    """
    spark = lines.sparkSession
    sorted_lines = lines.repartition(part).sortWithinPartitions(part, *order)
    columns = [name for name in lines.columns if name != part and not name.startswith("_")]
    publish_version(sorted_lines.select(*[report_cell(F.col(c)).alias(c) for c in columns], part), view, "csv", REPORT_OPTIONS, (part,))
    is_header = functools.reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(c)) for c in columns])
    return spark.table(view).where(~is_header).select(part, *[cell_text(F.col(c)).alias(c) for c in columns])


def next_write(spark: SparkSession, table: str) -> int:
    """The number of the next write to a keyed table, greater than that of any before, whatever the clock says."""
    number = int(_properties(spark, _changes(table)).get(WRITE_PROPERTY, "0")) + 1
    spark.sql(f"ALTER VIEW {_changes(table)} SET TBLPROPERTIES ('{WRITE_PROPERTY}' = '{number}')")
    return number


def compact(spark: SparkSession, table: str, order: str | None = None) -> None:
    """Replace the changes of a keyed table by its current rows, so that reading it folds less.

    Nothing else may write to the table meanwhile.  With ``order``, each file holds a
    range of that column, so that readers of some values skip the other files.
    """
    rows = spark.table(_state(table))
    publish_version(rows.repartitionByRange(order).sortWithinPartitions(order) if order else rows, _changes(table))


def _changes(table: str) -> str:
    return f"{table}_changes"


def _state(table: str) -> str:
    return f"{table}_state"
