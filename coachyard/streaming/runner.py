"""An idempotent streaming sink that commits each micro-batch to the warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coachyard.schema import Table
from coachyard.session import overridden
from coachyard.sources.files import Location
from coachyard.sources.scratch import materialize, scratch_scope
from coachyard.sources.warehouse import Draft, Warehouse

# Late records are never dropped, so state is never evicted. RocksDB keeps it on disk and off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query captures the session config at startup, so queries must start one at a time.
_start_lock = Lock()


@dataclass(frozen=True)
class StreamTarget:
    """The sink and trigger configuration for a streaming job.

    Attributes:
        every: the trigger interval, such as "1 minute". If unset, the job processes all available data
            and then stops, which suits scheduled runs.
        state_partitions: the number of state store partitions, fixed on the job's first run. Defaults to
            the session's number of shuffle partitions.
    """

    warehouse: Warehouse
    every: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        stream: DataFrame,
        table: Table,
        write_batch: Callable[[Draft, DataFrame], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume the single stream that writes to `table`, passing each micro-batch to `write_batch`.

        The batch id is committed atomically with the data, so a committed batch replayed after a restart is not
        written twice. `write_batch` receives a materialized batch, which it can read repeatedly and with
        adaptive query execution (unavailable in stateful streaming queries).
        """
        spark = self.warehouse.spark

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                # Compute even an already committed batch, because that is what updates Spark's state store.
                materialized = materialize(batch, spark)
                draft = self.warehouse.draft()
                progress = draft.progress(table)
                if batch_id > progress.get("stream batch", -1):
                    write_batch(draft, materialized)
                    progress["stream batch"] = batch_id
                    draft.publish()

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(commit_batch)
            .trigger(**trigger)
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with _start_lock, overridden(spark, STATE_SETTINGS | shuffle_conf):
            return writer.start(checkpointLocation=self._checkpoint(table))

    def _checkpoint(self, table: Table) -> str:
        # The checkpoint path is stored in the table's manifest, so recreating the table resets its stream.
        draft = self.warehouse.draft()
        progress = draft.progress(table)
        if "stream checkpoint" not in progress:
            progress["stream checkpoint"] = f"_streams/{table.name}-{uuid4().hex}"
            draft.publish()
        path = f"{self.warehouse.root}/{progress['stream checkpoint']}"
        if "stream batch" in progress and not Location(draft.spark, path).exists():
            # Batch ids would restart at 0, and new batches would be skipped as already committed.
            raise FileNotFoundError(
                f"The stream into {table.name} cannot resume without its checkpoint {path}"
            )
        return path
