"""Run a ``foreachBatch`` handler over the micro-batches of a stream."""

import json
from collections.abc import Callable, Iterable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.layout.compaction import compact
from tallyhouse.sources.files import Folder
from tallyhouse.sources.steps import Batch
from tallyhouse.sources.stored import StoredTable

BATCHES_PER_COMPACTION = 50


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, Batch], None],
    checkpoint_location: str,
    trigger_interval: timedelta | None = None,
    tables_to_compact: Iterable[StoredTable] = (),
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch and its identifier, resuming from ``checkpoint_location``.

    With ``trigger_interval``, the query keeps running with one batch per interval. Otherwise it stops once caught up.
    Small files in ``tables_to_compact`` are compacted every ``BATCHES_PER_COMPACTION`` batches.
    """
    tables = list(tables_to_compact)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            Folder(stream_df.sparkSession, checkpoint_location).read("metadata")
        )["id"]
        batch_handler(batch_df, Batch(stream_id, batch_id))
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in tables:
                compact(table)

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_location
    )
    if trigger_interval is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{trigger_interval // timedelta(milliseconds=1)} milliseconds"
    ).start()
