"""Start streaming queries and backfill them from existing tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.scratch import new_scratch_path, scratch_scope
from tallyhouse.sources.folders import Folder
from tallyhouse.streaming.state import DEFAULT_BUCKETS


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and bucketing settings for a streaming query."""

    state_folder: str
    """A folder in shared storage. A query restarted with the same folder resumes from its checkpoint."""
    every: str | None = None
    """Trigger interval, such as ``2 hours``. If unset, the query processes all available data and then stops."""
    buckets: int = DEFAULT_BUCKETS
    """Number of hash buckets for new tables. Batches read whole buckets, so aim for a few hundred MB each."""

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query that writes to a built-in Spark sink."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.state_folder}/progress"
        )

    def each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` per micro-batch. The last batch may be replayed on restart."""

        def process_and_clean_up(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch.sparkSession):
                process_batch(batch, batch_id)

        return self.start(stream.writeStream.foreachBatch(process_and_clean_up))


def backfill(
    history: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_chunks: int = 2,
) -> None:
    """Replay a table through a streaming job in chunks, restarting the job from its checkpoint for each chunk.

    Rows are assigned round-robin to keep chunk sizes balanced. This is safe because no job depends on arrival order.
    """
    spark = history.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "backfill"))
    round_robin_index = F.monotonically_increasing_id() + F.spark_partition_id()
    chunked = history.withColumn(
        "instalment", F.pmod(round_robin_index, F.lit(num_chunks))
    )
    chunked.write.partitionBy("instalment").parquet(folder.path)

    inbox = Folder(spark, f"{folder.path}/inbox")
    inbox.create()
    for chunk_id, name in folder.numbered("instalment=").items():
        folder.move(name, f"inbox/{chunk_id}")
        start_query(
            spark.readStream.schema(history.schema).parquet(
                inbox.path, recursiveFileLookup=True
            )
        ).awaitTermination()
