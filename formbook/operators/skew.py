"""Detect hot groups that are too large for one task, and split them into ordered slices.

A small random sample is used only to choose the slice boundaries, as in Spark's own range partitioning.
Every row is still processed, and results do not depend on the boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.runtime import shuffle_parallelism
from formbook.settings import MIN_SLICE_ROWS

SLICES_PER_TASK = 4
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 32
SORTED_TASK_ROWS = 500_000


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries that split a table's hot groups into slices."""

    is_hot: Column
    """Whether a row belongs to a hot group."""
    place: Column
    """A row's group hash and sort keys, as a struct comparable to a boundary."""
    cuts: Sequence[str]
    """The sorted boundaries as JSON, which supports any key type and packs many values into one literal."""
    cut_type: str

    def number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's slice number. Within a group, numbers are consecutive and increase in sort order."""
        return self._count_cuts(
            df, output_col, lambda boundary: boundary <= F.col("_place")
        )

    def last_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the highest slice number of each row's group."""
        return self._count_cuts(
            df, output_col, lambda boundary: boundary["group"] <= F.col("_place.group")
        )

    def _count_cuts(
        self, df: DataFrame, output_col: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Count the boundaries that satisfy `predicate` for each row, using binary search.

        One projection per step keeps the search within whole-stage codegen. Each step receives only the
        boundaries it can reach, so every boundary appears in the plan once.
        """
        df = df.withColumns(
            {
                "_place": F.when(self.is_hot, self.place.cast(self.cut_type)),
                output_col: F.lit(0),
            }
        )
        for stride in [
            1 << power for power in reversed(range(len(self.cuts).bit_length()))
        ]:
            candidates_json = "[" + ",".join(self.cuts[stride - 1 :: 2 * stride]) + "]"
            candidates = F.from_json(F.lit(candidates_json), f"array<{self.cut_type}>")
            boundary = F.get(candidates, F.expr(f"int({output_col} DIV {2 * stride})"))
            df = df.withColumn(
                output_col,
                F.col(output_col) + F.when(predicate(boundary), stride).otherwise(0),
            )
        return df.drop("_place")


def hot_key_condition(df: DataFrame, by: Sequence[str]) -> Column:
    """Build a predicate on the `by` columns that matches the hot groups of `df`."""
    hot_groups_df = _sample_hot_groups(df, by, order=())
    group_hashes = (
        [row.group for row in hot_groups_df.select("group").collect()]
        if hot_groups_df is not None
        else []
    )
    return _group_hash(by).isin(group_hashes) if group_hashes else F.lit(False)


def find_slice_boundaries(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], n_rows: int | None = None
) -> SliceBoundaries | None:
    """Find slice boundaries for each hot group by `order` (ascending, nulls first), or None if no group is hot.

    Pass `n_rows` to avoid an extra scan to count the rows.
    """
    hot_groups_df = _sample_hot_groups(df, by, order, n_rows)
    if hot_groups_df is None:
        return None
    boundaries_df = hot_groups_df.select(
        "group", F.posexplode("cuts").alias("index", "cut")
    )
    boundaries = sorted(boundaries_df.withColumn("cut", F.to_json("cut")).collect())
    if not boundaries:
        return None
    return SliceBoundaries(
        is_hot=_group_hash(by).isin(sorted({row.group for row in boundaries})),
        place=_place(by, order),
        cuts=[row.cut for row in boundaries],
        cut_type=boundaries_df.schema["cut"].dataType.simpleString(),
    )


def range_sort(df: DataFrame, order: Sequence[Column], like: DataFrame) -> DataFrame:
    """Sort `df` (ascending, nulls first), sampling partition boundaries from `like`, a table with similar sort keys.

    A plain ``orderBy`` computes every column twice, the first time only to sample the keys.
    """
    n_rows = like.count()
    boundaries = find_slice_boundaries(like, (), order, n_rows)
    if boundaries is None:
        return df.orderBy(*order)
    n_slices = len(boundaries.cuts) + 1
    n_partitions = min(
        n_slices,
        max(
            df.sparkSession.sparkContext.defaultParallelism, n_rows // SORTED_TASK_ROWS
        ),
    )
    partition_id = F.expr(f"int(_slice * {n_partitions}L DIV {n_slices})")
    return (
        boundaries.number(df, "_slice")
        .repartitionById(n_partitions, partition_id)
        .drop("_slice")
        .sortWithinPartitions(*order)
    )


def _sample_hot_groups(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], n_rows: int | None = None
) -> DataFrame | None:
    """Return the hash and slice boundaries of each group that exceeds one task's share of the rows.

    The sample has about `SAMPLES_PER_SLICE` rows for each of at most `MAX_SLICES` slices, which bounds
    the size of both the collected lists and the result.
    """
    spark = df.sparkSession
    total_rows = df.count() if n_rows is None else n_rows
    n_slices = min(MAX_SLICES, SLICES_PER_TASK * shuffle_parallelism(spark))
    rows_per_slice = max(MIN_SLICE_ROWS.read(spark), total_rows // n_slices)
    if total_rows <= SLICES_PER_TASK * rows_per_slice:
        return None
    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    return (
        df.select(_place(by, order).alias("place"))
        .sample(samples_per_slice / rows_per_slice, seed=0)
        .groupBy(F.col("place.group").alias("group"))
        .agg(F.sort_array(F.collect_list("place")).alias("places"))
        .filter(F.size("places") > SLICES_PER_TASK * samples_per_slice)
        .selectExpr(
            "group",
            f"filter(places, (place, index) -> (index + 1) % {samples_per_slice} = 0) AS cuts",
        )
    )


def _group_hash(by: Sequence[str]) -> Column:
    """Hash the grouping keys. Collisions are harmless: colliding groups just share slice boundaries."""
    return F.xxhash64(*by) if by else F.lit(0).cast("bigint")


def _place(by: Sequence[str], order: Sequence[Column]) -> Column:
    sort_keys = [key.alias(f"key{index}") for index, key in enumerate(order)]
    return F.struct(_group_hash(by).alias("group"), *sort_keys)
