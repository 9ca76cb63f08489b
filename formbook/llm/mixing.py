"""Mix sources according to target weights with exact token budgets, using only Spark SQL expressions.

Documents have ``doc_id``, ``source`` and ``size`` columns, where ``size`` is a token count in any unit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from formbook.errors import InputError, require_columns
from formbook.llm.words import truncate_words
from formbook.operators.lookup import Lookup
from formbook.operators.windows import with_row_index
from formbook.runtime import materialize, shuffle_parallelism

RANGES_PER_TASK = 4
MAX_RANGE_ROWS = 1_000_000


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Return ``source, n_docs, source_size`` for each source. Null is treated as its own source."""
    require_columns(docs, ["source", "size"], "the document table")
    return materialize(
        docs.groupBy("source").agg(
            F.count("*").alias("n_docs"),
            F.sum(_non_negative_size()).alias("source_size"),
        )
    )


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add a ``weight`` column, assigning `weights` round-robin to sources sorted by name (nulls last)."""
    ranked = with_row_index(
        sources, "rank", [F.col("source").isNull(), F.col("source")]
    )
    weight_array = F.array(*[F.lit(float(weight)) for weight in weights])
    return ranked.withColumn(
        "weight", F.get(weight_array, (F.col("rank") % len(weights)).cast("int"))
    ).drop("rank")


def compute_source_targets(
    sources: DataFrame, share: float = 1.0, max_epochs: float = 3.0
) -> DataFrame:
    """Add a ``target`` column that allocates `share` times the total size across sources by ``weight``.

    Each target is capped at `max_epochs` times its source's size. The excess is redistributed to the other sources
    by weight until none exceeds its cap. If all sources are capped, the mix is smaller than requested. Sources
    without a positive weight get a target of 0.
    """
    require_columns(sources, ["source_size", "weight"], "the source table")
    if share < 0 or max_epochs < 0:
        raise InputError("share and max_epochs cannot be negative")
    sources = materialize(sources)
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining_budget = F.sum(F.col("source_size") * float(share)) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = next_scale


def sample_to_targets(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken``, the number of tokens sampled from a document across all epochs.

    A source's budget is its rounded target. Full epochs are allocated first. The remainder is filled with documents
    ordered by a hash of `seed` and their id, truncating the last one, so ``taken`` sums exactly to the budget.

    Duplicate rows and rows with null ids are included, and hash ties are broken by id and size. Null or negative
    sizes are treated as 0. Sources missing from `targets` contribute no tokens. The three output columns overwrite
    any of the same name and other columns are preserved. Empty input produces empty output.
    """
    require_columns(docs, ["doc_id", "source", "size"], "the document table")
    n_docs = targets.select(F.sum("n_docs")).first()[0] or 0
    rows_per_range = min(
        max(n_docs // (RANGES_PER_TASK * shuffle_parallelism(docs.sparkSession)), 1),
        MAX_RANGE_ROWS,
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("source").alias("stream")
    source_plans = targets.select(
        join_key,
        "source_size",
        "target",
        F.ceil(F.col("n_docs") / rows_per_range).alias("n_ranges"),
    )
    sort_key = F.xxhash64(F.lit(seed), "doc_id")
    keyed_docs = docs.select(
        join_key,
        sort_key.alias("key"),
        _non_negative_size().alias("size"),
        F.struct("*").alias("row"),
    )
    docs_with_offsets = _with_token_offsets(
        Lookup.of(source_plans, ["stream"]).attach(keyed_docs)
    )

    budget = F.round("target").cast("long")
    source_size = F.greatest("source_size", F.lit(1))
    full_epochs = F.call_function("div", budget, source_size)
    partial_epoch_tokens = F.greatest(
        F.lit(0), F.least(F.col("size"), budget % source_size - F.col("tokens_before"))
    )
    sampled_tokens = F.coalesce(
        full_epochs * F.col("size") + partial_epoch_tokens, F.lit(0)
    )
    row = (
        F.col("row")
        .withField("source_size", F.col("source_size"))
        .withField("target", F.col("target"))
    )
    return docs_with_offsets.select(
        row.withField("taken", sampled_tokens).alias("row")
    ).select("row.*")


def explode_epochs(sampled_docs: DataFrame) -> DataFrame:
    """Return one row per document per sampled ``epoch``. Sizes must be word counts.

    If the budget covers only part of a copy, its ``text`` is truncated to the sampled number of words.
    """
    n_copies = F.expr("(taken + size - 1) DIV size")
    n_words = F.col("taken") - F.col("epoch") * F.col("size")
    text = F.col("text")
    return (
        sampled_docs.filter("taken > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_copies - 1)))
        .withColumn(
            "text",
            F.when(n_words < F.col("size"), truncate_words(text, n_words)).otherwise(
                text
            ),
        )
    )


def _non_negative_size() -> Column:
    return F.greatest(F.col("size").cast("long"), F.lit(0))


def _with_token_offsets(df: DataFrame) -> DataFrame:
    """Add ``tokens_before``, the cumulative size of the preceding rows in the same ``stream``, ordered by key.

    Keys are uniformly distributed, so equal-width ranges have similar row counts. Each range is sorted
    independently, and only the range totals go through the per-stream window.
    """
    key_fraction = F.shiftright("key", 11) / float(1 << 53) + 0.5
    bucketed = df.withColumn(
        "range",
        F.floor(
            key_fraction
            * F.coalesce("n_ranges", F.lit(shuffle_parallelism(df.sparkSession)))
        ),
    )
    range_offsets = (
        bucketed.groupBy("stream", "range")
        .agg(F.sum("size").alias("size"))
        .select(
            "stream",
            "range",
            _preceding_size_sum(Window.partitionBy("stream").orderBy("range")).alias(
                "range_start"
            ),
        )
    )
    range_window = Window.partitionBy("stream", "range").orderBy(
        "key", "row.doc_id", "size"
    )
    return (
        Lookup.compute(range_offsets, ["stream", "range"])
        .attach(bucketed)
        .withColumn(
            "tokens_before", F.col("range_start") + _preceding_size_sum(range_window)
        )
    )


def _preceding_size_sum(window: WindowSpec) -> Column:
    return F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("size")
