"""Exactly-once sink that writes each micro-batch as one run of a table store.

None of the streams has a watermark. Reviews arrive newest first and replays can come at any time,
so any watermark would drop valid rows as late data. Streaming state therefore never expires. It is
kept on disk in RocksDB, with changelog checkpointing so that each batch persists only its changes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from thumbscope.runtime import settings
from thumbscope.sources.store import Tables, TableStore

FOLD_EVERY_BATCHES = 64

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A ``stream`` and the transformation from each micro-batch to rows to append to named tables.

    A batch never reads the output of earlier batches. ``folds`` maps each table of running totals
    to a compaction function that reduces it to one row per key. The result periodically replaces
    the table to keep reads cheap.
    """

    stream: DataFrame
    rows_to_append: Callable[[DataFrame], Tables]
    folds: Mapping[str, Callable[[TableStore], DataFrame]] = field(default_factory=dict)
    output_mode: str = "append"

    def store_batch(self, root: str, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch as run ``2 * batch_id``, unless that run is already committed.

        That happens when the query failed after writing the batch but before Spark committed it
        to the checkpoint. Odd run IDs are reserved for compaction.
        """
        store = TableStore(batch_df.sparkSession, root)
        if store.has_run(2 * batch_id):
            # The batch must still be evaluated to update the query's state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.new_run(2 * batch_id) as run:
            run.write(append=self.rows_to_append(batch_df))
        if self.folds and (batch_id + 1) % FOLD_EVERY_BATCHES == 0:
            store.write(
                replace={table: compact(store) for table, compact in self.folds.items()}
            )

    def start(self, root: str, every: str | None = None) -> StreamingQuery:
        """Start the query from the checkpoint in the store at ``root``.

        ``every`` is the processing-time trigger interval. If it is omitted, the query processes
        all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{root}/_progress")
            .foreachBatch(partial(self.store_batch, root))
            .trigger(**trigger)
        )
        with settings(self.stream.sparkSession, _ROCKSDB_STATE_STORE_CONF):
            return writer.start()
