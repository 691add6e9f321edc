"""Stream sinks that stay exactly-once across restarts.

Every micro-batch writes into its own ``batch_id=N`` folder with overwrite,
so a batch replayed after a failure replaces its own output and never adds
a second copy.  Readers see the union of batch folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoplayer.sources.topics import write_serving, write_topic


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start(df: DataFrame, checkpoint: str, write_batch: Callable[[DataFrame, int], None],
          output_mode: str = "append", trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start a checkpointed query that hands each micro-batch to ``write_batch``.

    Its state lies in RocksDB, which the keyed state of the jobs needs, whatever
    the session uses; a query keeps the settings that it was started with.
    """
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id)))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    conf = df.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.unset(STATE_STORE) if before is None else conf.set(STATE_STORE, before)


def serving_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A batch writer loading rows into a serving table as JSON lines."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_serving(transform(batch) if transform else batch, path, batch_id)
    return write


def topic_writer(path: str, key: list[str] | None = None, topic: str | None = None, offset: str | None = None,
                 transform: Callable[[DataFrame], DataFrame] | None = None):
    """A batch writer appending rows as JSON records to a (keyed) topic."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_topic(transform(batch) if transform else batch, path, batch_id, key=key, topic=topic, offset=offset)
    return write


def run(df: DataFrame, checkpoint: str, write_batch, output_mode: str = "append", trigger: dict | None = None) -> None:
    """Run a query until its available input is processed (the default trigger), then return."""
    q = start(df, checkpoint, write_batch, output_mode, trigger)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
