"""Session settings the jobs rely on, and where they keep their tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DATABASE_CONF = "tickerwake.database"


# Largest side Spark may broadcast once its size has been measured at run time.
RUNTIME_BROADCAST_BYTES = str(32 * 1024 * 1024)


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and let joins broadcast only measured sides.

    Every time in the data is a UTC instant and every day boundary is 00:00 UTC.
    The expressions in ``functions.times`` do not depend on the session zone,
    but printing and collecting timestamps do.

    Planning-time size estimates do not grow through ``explode``, so a side that
    fans out could be broadcast on a wrong guess.  Static broadcasts are turned
    off; adaptive execution still broadcasts a join side after its shuffle has
    measured it below ``RUNTIME_BROADCAST_BYTES``, and falls back to a
    sort-merge join (with skewed partitions split) otherwise.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", RUNTIME_BROADCAST_BYTES)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep streaming state there.  A local session that names
    no folder gets a private temporary one, set once; on a cluster, where the
    executors could not read it, that is an error.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        configured = tempfile.mkdtemp(prefix="tickerwake-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def job_database(spark: SparkSession) -> str:
    """The catalog database that holds this session's job tables.

    Its location sits under the checkpoint root, so every executor can reach it.
    A database already named in the session conf is reused.
    """
    name = spark.conf.get(DATABASE_CONF, None)
    if name and spark.catalog.databaseExists(name):
        return name
    name = name or "tickerwake"
    location = new_work_dir(spark, "warehouse")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    spark.conf.set(DATABASE_CONF, name)
    return name
