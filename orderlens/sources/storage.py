"""Tables this library stores: per-order snapshots, bucketed copies and result tables.

Stored tables live under the shared folder that the cluster names in ``spark.checkpoint.dir``. Every write goes to a
fresh sub-folder, so a run never overwrites or deletes what another run wrote; the table
name in the session catalog points at the newest copy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

LIBRARY_FOLDER = "orderlens"


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A folder no other write has used: ``<root>/orderlens/<name>/<time>-<random>``."""
    run = time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:12]
    return f"{storage_root(spark)}/{LIBRARY_FOLDER}/{name}/{run}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the cluster's shared storage and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs
    no more than its running tasks, and a result used twice is computed once.
    """
    location = new_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def save_table(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Store ``df`` as the named Parquet table ``name`` in a fresh folder and read it back."""
    spark = df.sparkSession
    location = location or new_location(spark, name)
    df.write.format("parquet").option("path", location).mode("overwrite").saveAsTable(name)
    return spark.table(name)


def save_bucketed_table(df: DataFrame, name: str, key: str, buckets: int, location: str | None = None) -> DataFrame:
    """Store ``df`` bucketed and sorted by ``key`` so later aggregates and joins on it skip the shuffle.

    Each bucket is written by one task as one file.
    """
    spark = df.sparkSession
    location = location or new_location(spark, name)
    (
        df.repartition(buckets, key)
        .write.format("parquet")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", location)
        .mode("overwrite")
        .saveAsTable(name)
    )
    return spark.table(name)
