"""Write CSV with high-cardinality partitioning to a mounted file system.

On such file systems, Spark's writer spawns a process per folder and file unless Hadoop's native library is
installed, then moves the folders into place sequentially. Here Spark formats the records and tasks write them
directly to the destination.
"""

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.text import column
from formbook.runtime import single_row
from formbook.sources.csv_files import CSV_DIALECT

# Spark's partition name for a null or empty value.
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
# Characters that Spark percent-encodes in partition folder names.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def write_partitioned_csv(
    df: DataFrame, partition_by: Sequence[str], folder: str, max_records: int
) -> None:
    """Write `df` in the ``partitionBy`` layout. Rows must be sorted within partitions by `partition_by`."""
    data_cols = [name for name in df.columns if name not in partition_by]
    header = (
        single_row(
            df.sparkSession, F.to_csv(F.struct(*map(F.lit, data_cols)), CSV_DIALECT)
        )
        .first()[0]
        .encode()
    )

    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        records = chain.from_iterable(
            zip(*[values.to_pylist() for values in batch.columns]) for batch in batches
        )
        for values, group in groupby(records, itemgetter(slice(-1))):
            partition_dir = os.path.join(
                folder, *map(_partition_dir_name, partition_by, values)
            )
            os.makedirs(partition_dir, exist_ok=True)
            lines = map(itemgetter(-1), group)
            for file_index, first_line in enumerate(lines):
                # Rename the temp file only once it is complete. The final name is stable across task retries.
                name = f"part-{task.partitionId():05d}-{file_index:03d}.csv"
                temp_path = os.path.join(
                    partition_dir, f".{name}.{task.taskAttemptId()}"
                )
                with open(temp_path, "wb") as f:
                    f.writelines(
                        line + b"\n"
                        for line in chain(
                            [header, first_line], islice(lines, max_records - 1)
                        )
                    )
                os.replace(temp_path, os.path.join(partition_dir, name))
        return iter(())

    record = (
        F.to_csv(F.struct(*map(column, data_cols)), CSV_DIALECT)
        .cast("binary")
        .alias("_record")
    )
    df.select(
        *[column(name).cast("string") for name in partition_by], record
    ).mapInArrow(write_batches, "unused int").collect()


def _partition_dir_name(name: str, value: str | None) -> str:
    return f"{name}=" + _ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value or DEFAULT_PARTITION_NAME
    )
