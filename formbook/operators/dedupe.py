"""Deduplicate matches by keeping the most complete version of each, and report the removed versions.

Deduplication uses aggregation rather than window ranking, so duplicates of a hot key are combined
map-side, before the shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.text import column, text_key
from formbook.operators.key_filter import split_by_bloom_filter
from formbook.operators.lookup import Lookup
from formbook.runtime import materialize
from formbook.schema import STAT_COLUMNS, TEAM_COLUMNS

# The two columns that identify a scraped row, in tie-breaking order.
FILE_AND_LINE = ("source_file", "line_no")


def completeness() -> Column:
    """Count the non-null stats in a row."""
    return F.expr(" + ".join(f"int({name} IS NOT NULL)" for name in STAT_COLUMNS))


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column], *aggs: Column
) -> DataFrame:
    """Return the first row per key in `order_by` order, plus any `aggs` computed over all of the key's rows."""
    payload = F.struct(*[column(name) for name in df.columns if name not in key])
    deduplicated = df.groupBy(*key).agg(
        F.min_by(payload, F.struct(*order_by)).alias("_best"), *aggs
    )
    return deduplicated.select(*key, "_best.*", *deduplicated.columns[len(key) + 1 :])


def keep_most_complete(
    df: DataFrame, lineage_cols: Sequence[str] = FILE_AND_LINE
) -> DataFrame:
    """Keep the most complete row per trimmed, non-empty ``match_id``, breaking ties by lowest `lineage_cols`."""
    scored = df.withColumns(
        {"match_id": text_key("match_id"), "completeness": completeness()}
    )
    return deduplicate_by_key(
        scored.filter("match_id IS NOT NULL"),
        ["match_id"],
        _version_order(lineage_cols),
    )


def rows_without_id(df: DataFrame) -> DataFrame:
    """Return the rows with a null or blank ``match_id``, which `keep_most_complete` excludes."""
    return df.filter(text_key("match_id").isNull())


def get_first_seen_rows(df: DataFrame) -> DataFrame:
    """Return the earliest scraped row per trimmed ID, with its ``first_day`` and the ID's row count, ``sightings``."""
    keyed = df.select(
        text_key("match_id").alias("match_id"),
        "scraped_at",
        *FILE_AND_LINE,
        *TEAM_COLUMNS,
    )
    order_by = [F.col(name) for name in ("scraped_at", *FILE_AND_LINE)]
    earliest = deduplicate_by_key(
        keyed.filter("match_id IS NOT NULL"),
        ["match_id"],
        order_by,
        F.count("*").alias("sightings"),
    )
    return earliest.selectExpr(
        "match_id",
        *FILE_AND_LINE,
        *TEAM_COLUMNS,
        "date(scraped_at) AS first_day",
        "sightings",
    )


def drop_exact_duplicates(
    df: DataFrame, line_col: str = "line_no", is_stored: bool = False
) -> DataFrame:
    """Deduplicate on all columns except `line_col`, keeping its minimum and the row count as ``copies``.

    If `is_stored`, the table is cheap to rescan, so row hashes are counted first and only likely duplicates
    are shuffled.
    """
    data_cols = [column(name) for name in df.columns if name != line_col]
    if not is_stored:
        return df.groupBy(*data_cols).agg(
            F.min(line_col).alias(line_col), F.count("*").alias("copies")
        )
    candidates, unique_rows = _split_duplicate_candidates(df, data_cols)
    return drop_exact_duplicates(candidates, line_col).union(
        unique_rows.select(*data_cols, line_col, F.lit(1))
    )


def match_versions(
    df: DataFrame,
    lineage_cols: Sequence[str] = FILE_AND_LINE,
    key: Callable[[str], Column] = text_key,
    is_stored: bool = False,
) -> DataFrame:
    """Drop exact duplicates, then add ``completeness`` and the normalized ID as ``match_key``."""
    derived_cols = {"match_key": key("match_id"), "completeness": completeness()}
    return drop_exact_duplicates(df, lineage_cols[-1], is_stored).withColumns(
        derived_cols
    )


@dataclass(frozen=True)
class MergeResult:
    """All match versions, split into three disjoint DataFrames."""

    kept: DataFrame
    removed: DataFrame
    """Superseded versions; ``kept_file``, ``kept_line_no`` and ``kept_completeness`` describe the retained one."""
    without_id: DataFrame


def merge_versions(
    versions: DataFrame, lineage_cols: Sequence[str] = FILE_AND_LINE
) -> MergeResult:
    """Select each match's most complete version from `match_versions` output. The input is scanned several times."""
    file_col, line_col = lineage_cols
    version_info = F.struct(
        F.col(file_col).alias("kept_file"),
        F.col(line_col).alias("kept_line_no"),
        F.col("completeness").alias("kept_completeness"),
    )
    candidates, unique_rows = _split_duplicate_candidates(
        versions.filter("match_key IS NOT NULL"), [F.col("match_key")]
    )
    best_versions = (
        candidates.groupBy("match_key")
        .agg(
            F.min_by(version_info, F.struct(*_version_order(lineage_cols))).alias(
                "winner"
            ),
            F.count("*").alias("versions"),
        )
        .filter("versions > 1")
        .select("match_key", "winner.*")
    )
    best_version_lookup = Lookup.compute(best_versions, ["match_key"])
    annotated = best_version_lookup.attach(candidates)
    if not best_version_lookup.is_small:
        annotated = materialize(annotated)
    annotated = annotated.unionByName(unique_rows, allowMissingColumns=True)
    annotated = annotated.withColumn("match_id", F.col("match_key")).drop(
        "match_key", "copies"
    )
    is_superseded = F.expr(
        f"coalesce({file_col} != kept_file OR {line_col} != kept_line_no, false)"
    )
    return MergeResult(
        kept=annotated.filter(~is_superseded).drop(
            "kept_file", "kept_line_no", "kept_completeness", "completeness"
        ),
        removed=annotated.filter(is_superseded),
        without_id=versions.filter("match_key IS NULL").drop("match_key"),
    )


def merge_counts(versions: DataFrame) -> DataFrame:
    """Return one row of reconciliation counts: each record is an exact duplicate, missing an ID, superseded or kept."""
    per_id = versions.groupBy("match_key").agg(
        F.count("*").alias("versions"), F.sum("copies").alias("loaded")
    )
    return per_id.selectExpr(
        "coalesce(sum(loaded), 0) AS rows_loaded",
        "coalesce(sum(versions), 0) AS rows_distinct",
        "coalesce(sum(loaded - versions), 0) AS exact_removed",
        "coalesce(sum(versions) FILTER (WHERE match_key IS NULL), 0) AS rows_without_id",
        "count(match_key) FILTER (WHERE versions > 1) AS duplicated_ids",
        "coalesce(sum(versions - 1) FILTER (WHERE match_key IS NOT NULL), 0) AS rows_removed",
        "count(match_key) AS final_rows",
    )


def find_duplicate_id_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose trimmed ID is duplicated. Filtering to these first avoids shuffling the rest."""
    keyed = df.withColumn("_key", text_key("match_id"))
    duplicate_keys = (
        keyed.groupBy("_key").agg(F.count("_key").alias("n")).filter("n > 1").drop("n")
    )
    return Lookup.compute(duplicate_keys, ["_key"]).attach(keyed, "inner").drop("_key")


def summarize_version_conflicts(versions: DataFrame) -> DataFrame:
    """Count the versions, source files and conflicting stats of each ID that has multiple versions."""
    conflict_count_sql = " + ".join(
        f"if(min({name}) != max({name}), 1, 0)" for name in STAT_COLUMNS
    )
    per_id = versions.groupBy(F.col("match_key").alias("match_id")).agg(
        F.count("match_key").alias("versions"),
        F.count_distinct("source_file").alias("n_files"),
        F.min("completeness").alias("min_completeness"),
        F.max("completeness").alias("max_completeness"),
        F.expr(conflict_count_sql).alias("conflicts"),
    )
    return per_id.filter("versions > 1")


def _split_duplicate_candidates(
    df: DataFrame, key: Sequence[Column]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible duplicates on `key` and definitely unique rows. Only hashes are shuffled."""
    key_hash = F.xxhash64(*key)
    return split_by_bloom_filter(
        df,
        key_hash,
        df.groupBy(key_hash.alias("hash")).count().filter("count > 1").select("hash"),
    )


def _version_order(lineage_cols: Sequence[str]) -> list[Column]:
    return [-F.col("completeness"), *map(F.col, lineage_cols)]
