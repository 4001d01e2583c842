"""The newest visible snapshot of each dataset, maintained while manifest rows stream in.

Snapshot times (latest modified per snapshot) are a streaming aggregation kept in the state store,
so late and repeated manifest rows only ever raise a snapshot's time to its true maximum.  The
aggregation runs in complete mode; its result is one row per snapshot, bounded by the manifest,
and each micro-batch recomputes the per-dataset choice from it and replaces the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.snapshots import latest_from_times


def start_latest_snapshot(manifest_stream: DataFrame, result_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the query; ``result_path`` always holds latest_snapshots over the rows seen so far."""
    times = manifest_stream.groupBy("dataset_name", "snapshot_id").agg(F.max("modified").alias("modified"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        latest_from_times(batch).write.mode("overwrite").parquet(result_path)

    writer = times.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
