"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from orderlens.sources.merge import BatchStore


def read_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``source_dir``, oldest first.

    A micro-batch takes ``files_per_trigger`` files, or all that have landed.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Process everything that has landed so far, in micro-batches, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def store_batches(store: BatchStore, prefix: str, merge: Callable[[DataFrame], None]):
    """A ``foreachBatch`` function that merges each micro-batch into ``store`` exactly once.

    ``merge`` writes the parts that the batch changes. The micro-batch's epoch id is the batch
    identity: an epoch replayed after a failure finds that it was merged and is skipped.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        batch_id = f"{prefix}-{epoch_id}"
        if not store.is_applied(batch_id):
            merge(batch)
            store.commit(batch_id)

    return apply


def replaced(current: DataFrame, changed: DataFrame) -> DataFrame:
    """Replace the rows of ``current`` whose first column appears in ``changed`` (null matches null)."""
    key = current.columns[0]
    keys = changed.select(F.col(key).alias("_changed_key")).distinct()
    kept = current.join(keys, F.col(key).eqNullSafe(F.col("_changed_key")), "left_anti")
    return kept.unionByName(changed.select(*current.columns))
