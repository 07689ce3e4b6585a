"""Running stream jobs, and logging the result table of each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_stream(writer, trigger_once: bool) -> StreamingQuery:
    q = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    if trigger_once:
        q.awaitTermination()
    return q


def _batch_log(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch_id={batch_id}")
    return write


def log_writer(df: DataFrame, folder: str, checkpoint: str, mode: str = "update"):
    return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .foreachBatch(_batch_log(folder)))
