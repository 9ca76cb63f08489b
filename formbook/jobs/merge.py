"""Merge season files into one table, keeping the most complete record for each match."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.errors import InputError
from formbook.functions.text import numeric_key, text_key
from formbook.operators.dedupe import match_versions, merge_counts, merge_versions
from formbook.operators.season_files import (
    FILE_AND_RECORD,
    parse_match_records,
    discover_column_names,
    split_season_files,
    with_extra_columns,
)
from formbook.runtime import materialize, run_concurrently, single_row
from formbook.schema import STAT_COLUMNS
from formbook.sources.output import Output


def require_season_files(files: DataFrame) -> DataFrame:
    """Split the season files in `files` into headers and records. Raise `InputError` if there are none."""
    season_files = split_season_files(files)
    if season_files.isEmpty():
        raise InputError(
            "no file is named like a cleaned season, such as league_2024_matches_clean.csv"
        )
    return season_files


def merge_season_files(
    files: DataFrame, output: Output, for_training: bool = False
) -> DataFrame:
    """Merge the CSV files loaded by `read_file_folder` and return the merged records as string columns.

    The result has the union of all files' columns. See `write_merge` for the outputs. `for_training` compares
    ids numerically, so 7 and 7.0 are the same match, and adds each record's ``result`` based on its source file.
    """
    season_files = require_season_files(files)
    columns = discover_column_names(season_files)
    if "match_id" not in columns.names:
        raise InputError(
            f"no season file has a match_id column; their headers are {', '.join(columns.names)}"
        )
    return write_merge(
        match_versions(
            parse_match_records(season_files, for_training),
            FILE_AND_RECORD,
            numeric_key if for_training else text_key,
        ),
        FILE_AND_RECORD,
        output,
        file_names=season_files.select("source_file"),
        scored_stats=[name for name in STAT_COLUMNS if name in columns.names],
        present=lambda records: with_extra_columns(records, columns),
    )


def report_season_merge(files: DataFrame, output: Output) -> dict[str, int]:
    """Dry-run the merge of `files`: write only the report and return its counts."""
    season_files = split_season_files(files)
    file_names = season_files.select("source_file")
    counts, columns = run_concurrently(
        output.spark,
        lambda: _compute_merge_counts(
            match_versions(parse_match_records(season_files), FILE_AND_RECORD),
            file_names,
        ),
        lambda: discover_column_names(season_files),
    )
    _write_report(
        counts,
        [name for name in STAT_COLUMNS if name in columns.names],
        file_names,
        output,
    )
    return counts


def write_merge(
    versions: DataFrame,
    origin: Sequence[str],
    output: Output,
    file_names: DataFrame,
    scored_stats: Sequence[str] = STAT_COLUMNS,
    present: Callable[[DataFrame], DataFrame] = lambda records: records,
) -> DataFrame:
    """Deduplicate match versions, write the result and audit tables, and return the deduplicated records.

    Writes the tables ``matches``, ``removed_duplicates`` and ``without_id``, each transformed by
    `present`, and a text ``report``. Audit tables are written even when empty, to overwrite earlier output.
    """
    versions = materialize(versions)
    merge_result, counts = run_concurrently(
        output.spark,
        lambda: merge_versions(versions, origin),
        lambda: _compute_merge_counts(versions, file_names),
    )
    matches, *_ = run_concurrently(
        output.spark,
        lambda: output.table("matches", present(merge_result.kept)),
        lambda: output.table("removed_duplicates", present(merge_result.removed)),
        lambda: output.table("without_id", present(merge_result.without_id)),
        lambda: _write_report(counts, scored_stats, file_names, output),
    )
    if (n_written := matches.count()) != counts["final_rows"]:
        raise RuntimeError(
            f"the merge wrote {n_written} rows for {counts['final_rows']} distinct ids"
        )
    return matches


def _compute_merge_counts(versions: DataFrame, file_names: DataFrame) -> dict[str, int]:
    return {"n_files": file_names.count(), **merge_counts(versions).first().asDict()}


def _write_report(
    counts: Mapping[str, int],
    scored_stats: Sequence[str],
    file_names: DataFrame,
    output: Output,
) -> None:
    """Write the merge report using Spark, since the file list grows with the input."""
    summary = [f"{name}: {count}" for name, count in counts.items()]
    summary += [f"stat columns scored: {', '.join(scored_stats) or 'none'}", "files:"]
    header = single_row(
        output.spark, F.lit(0).alias("part"), F.lit("\n".join(summary)).alias("text")
    )
    file_lines = file_names.select(
        F.lit(1), F.concat(F.lit("  "), file_names.columns[0])
    )
    output.lines(
        "report", header.union(file_lines).orderBy("part", "text").select("text")
    )
