"""Upsert a stream into a keyed table with exactly-once semantics.

Batch N is committed as table version N. On restart, Spark replays the unfinished batch with the same rows:
if it was already committed it is skipped; otherwise its partial output is overwritten.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from formbook.runtime import materialize
from formbook.sources.keyed_table import KeyedTable
from formbook.sources.output import Output


@dataclass(frozen=True)
class MicroBatch:
    rows: DataFrame
    number: int
    output: Output

    def append(self, table_name: str, df: DataFrame) -> DataFrame:
        """Write `df` to this batch's partition of a side table and read it back. A replay overwrites the partition."""
        return self.output.within(table_name).table(f"batch={self.number}", df)


@dataclass(frozen=True)
class StreamingTable:
    query: StreamingQuery
    table: KeyedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the table."""
        self.query.awaitTermination()
        return self.table.read()


def start_upsert_stream(
    stream: DataFrame,
    output: Output,
    key_cols: Sequence[str],
    reduce_fn: Callable[[MicroBatch], DataFrame],
    merge_fn: Callable[[DataFrame], DataFrame] | None,
    interval: str | None,
) -> StreamingTable:
    """Start a query that maintains ``table`` in `output`, resuming from the ``checkpoint`` there.

    `reduce_fn` reduces a batch to one row per key. `merge_fn` merges those rows with the stored rows for
    the same keys; if it is None, the stored rows are replaced. With a trigger `interval` such as ``1 minute``
    the query runs indefinitely; otherwise it stops after processing all available data.
    """
    table = KeyedTable(output.within("table"), key_cols)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            # Upstream stateful operators only commit their state if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        changes = reduce_fn(MicroBatch(batch_df, batch_id, output))
        if merge_fn is not None and table.version() is not None:
            changes = materialize(changes)
            changes = merge_fn(table.read_keys(changes).unionByName(changes))
        table.commit(changes, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(upsert_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return StreamingTable(
        writer.option("checkpointLocation", output.claim("checkpoint")).start(), table
    )
