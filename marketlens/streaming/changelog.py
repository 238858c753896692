"""A keyed result table kept current by a streaming aggregation.

Spark's streaming aggregation holds the authoritative state per key in its checkpointed
state store. In update mode each micro-batch emits only the keys it changed; the sink
writes them under ``_epoch=<batch id>``, replacing that folder if a restarted run repeats
the batch, so a restart never duplicates rows. Reading the table takes, per key, the row
of the newest epoch: a merge-on-read upsert that needs no transactional table format.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Keeps the state of a stream on the executors' disks instead of in their memory.
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_SETTING = "spark.sql.streaming.stateStore.providerClass"


def write_changes(updates: DataFrame, out_path: str, checkpoint: str, query_name: str | None = None) -> None:
    """Run ``updates`` (a streaming aggregation) until its source is drained, appending changes.

    A checkpoint keeps the kind of state store that it was begun with.
    """

    def sink(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/_epoch={epoch}")

    writer = (updates.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    spark = updates.sparkSession
    before = spark.conf.get(STATE_SETTING, None)
    spark.conf.set(STATE_SETTING, DISK_STATE)
    try:
        writer.start().awaitTermination()
    finally:
        if before is None:
            spark.conf.unset(STATE_SETTING)
        else:
            spark.conf.set(STATE_SETTING, before)


def read_current(spark: SparkSession, out_path: str, key_cols: Sequence[str], schema: str) -> DataFrame:
    """The row of the newest epoch for each key."""
    changes = spark.read.schema(f"{schema}, _epoch BIGINT").parquet(out_path)
    columns = [c for c in changes.columns if c != "_epoch"]
    values = F.struct(*[c for c in columns if c not in key_cols])
    newest = changes.groupBy(*key_cols).agg(F.max_by(values, "_epoch").alias("_newest"))
    return newest.select(*key_cols, "_newest.*").select(*columns)


def parquet_stream(spark: SparkSession, source_dir: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """Parquet files arriving in ``source_dir``, oldest first, a few files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False).parquet(source_dir))
