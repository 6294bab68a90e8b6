"""Results of a streaming job kept as batches of rows.

``write_updates`` stores each micro-batch under its own ``batch_id=<n>`` folder,
overwriting that folder when Spark replays the batch after a failure, so every batch
lands exactly once. A stateful stream in update mode emits, per micro-batch, the keys whose
value changed; ``latest`` reads them back and keeps, per key, the value of the newest
batch: the stream's current result. Both are ordinary parallel writes and a shuffle on the
key, so the result never passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = "batch_id"


def write_updates(updates: DataFrame, sink: str, checkpoint: str, transform=None, side_outputs=None):
    """Prepare to write a stream to ``sink``; returns the writer.

    ``transform`` maps each micro-batch before it is written; ``side_outputs`` maps a
    folder to a function of the micro-batch whose rows are written there the same way; a
    stream with side outputs must keep no state, as each output reads the batch anew.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{sink}/{BATCH}={batch_id}")
        for folder, make in (side_outputs or {}).items():
            make(batch).write.mode("overwrite").parquet(f"{folder}/{BATCH}={batch_id}")

    return updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)


def latest(spark: SparkSession, sink: str, keys, schema=None) -> DataFrame:
    """Per key, the rows of the newest batch that updated it."""
    reader = spark.read.schema(f"{schema}, {BATCH} bigint") if schema else spark.read
    stored = reader.parquet(sink)
    newest = F.max(BATCH).over(Window.partitionBy(*keys))
    return stored.withColumn("_newest", newest).filter(F.col(BATCH) == F.col("_newest")).drop("_newest", BATCH)
