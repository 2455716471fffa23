"""Run a list of steps on each micro-batch from one or more feeds."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.columns import quoted
from tallyhouse.frames import union_with_label
from tallyhouse.session import STORED_BYTES_PER_SHUFFLE_PARTITION, sized_shuffles
from tallyhouse.storage.tables import TableGroup
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.feeds import Feed

_FEED_COLUMN = "_feed"


@dataclass(frozen=True)
class Batch:
    """A micro-batch: raw rows keyed by source name, plus the query ID and batch ID.

    After a restart, Spark replays the unfinished batch. A step that needs exactly-once semantics
    commits the batch's progress marker (``receipt``) with its tables, and checks ``is_in`` to skip
    batches it has already committed.
    For file-based sources, ``files`` holds the ``path`` of each landing file in the batch.
    """

    rows: Mapping[str, DataFrame]
    stream_id: str
    number: int
    files: Mapping[str, DataFrame] = field(default_factory=dict)

    @property
    def receipt(self) -> dict[str, int]:
        return {self.stream_id: self.number}

    def is_in(self, group: TableGroup) -> bool:
        return group.progress.get(self.stream_id, -1) >= self.number


class _LazySourceRows(Mapping[str, DataFrame]):
    """Maps source names to DataFrames, opening a source's files only on first access."""

    def __init__(self, readers: Mapping[str, Callable[[], DataFrame]]) -> None:
        self._readers = {source: cache(reader) for source, reader in readers.items()}

    def __getitem__(self, source: str) -> DataFrame:
        return self._readers[source]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._readers)

    def __len__(self) -> int:
        return len(self._readers)


Step = Callable[[Warehouse, Batch], None]


def follow(
    warehouse: Warehouse, name: str, feeds: Sequence[Feed], steps: Sequence[Step]
) -> DataStreamWriter:
    """Build a stream writer that runs ``steps`` on each micro-batch of ``feeds``.

    The caller sets the trigger and starts the query. Reusing ``name`` resumes from its checkpoint.
    All feeds share one query, so each table has a single writer whichever feed has new data.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readers, files = {}, {}
        for feed in feeds:
            source = feed.spec.name
            columns = map(quoted, feed.stream.columns)
            feed_df = batch_df.where(F.col(_FEED_COLUMN) == source).select(*columns)
            readers[source] = partial(feed.to_rows, feed_df)
            if feed.lists_files:
                files[source] = feed_df
        # The query ID survives restarts. Losing the checkpoint changes it and resets the batch IDs.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch = Batch(_LazySourceRows(readers), query_id, batch_id, files)
        size = _estimate_batch_bytes(warehouse, feeds, batch_df)
        # The batch uses the stream's cloned session, while stored tables use the original.
        with sized_shuffles(batch_df.sparkSession, size), sized_shuffles(
            warehouse.spark, size
        ):
            for step in steps:
                step(warehouse, batch)

    stream = union_with_label(
        _FEED_COLUMN, {feed.spec.name: feed.stream for feed in feeds}
    )
    checkpoint = warehouse.root / "streams" / name
    return stream.writeStream.option(
        "checkpointLocation", checkpoint.path
    ).foreachBatch(process_batch)


def _estimate_batch_bytes(
    warehouse: Warehouse, feeds: Sequence[Feed], batch_df: DataFrame
) -> int:
    """Estimate the bytes a batch will process, for sizing shuffles.

    Assumes one shuffle partition's worth of bytes per input partition, with the size of the feeds'
    largest silver table as a lower bound.
    """
    silver_sizes = (
        warehouse.group("silver", f.spec.name).table(f.spec.name).size for f in feeds
    )
    return max(
        batch_df.rdd.getNumPartitions() * STORED_BYTES_PER_SHUFFLE_PARTITION,
        *silver_sizes,
    )


def catch_up(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
