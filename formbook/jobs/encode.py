"""Encode teams as shared numeric ids and add match result labels."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.headers import normalize_headers
from formbook.functions.text import column, column_as_id
from formbook.operators.match_table import find_match_columns, resolve_result_column
from formbook.operators.skew import range_sort
from formbook.operators.team_ids import extend_team_ids, fit_team_ids, with_team_ids
from formbook.runtime import materialize, run_concurrently
from formbook.schema import TEAM_COLUMNS, TEAM_ID_COLUMNS
from formbook.sources.output import Output
from formbook.sources.team_map import read_team_map, write_team_map

log = logging.getLogger(__name__)


def encode_matches(matches: DataFrame, output: Output) -> DataFrame:
    """Return all input columns with normalized names, plus both team ids and the ``result`` label.

    Writes this table as ``matches``, sorted by match id if present, and the team id mapping as ``team_map``.
    """
    matches = normalize_headers(matches)
    column_map = find_match_columns(matches, required=TEAM_COLUMNS)
    result = resolve_result_column(matches)
    if result is None:
        log.warning("found neither a result nor goal columns, so every result is null")
        result = F.lit(None).cast("int")
    standard_cols = {name: column(column_map[name]) for name in TEAM_COLUMNS}
    if "match_id" in column_map:
        standard_cols["match_id"] = column_as_id(matches, "match_id")
    labelled = matches.withColumns({**standard_cols, "result": result})

    team_ids = fit_team_ids(labelled)
    output_cols = dict.fromkeys(
        [*matches.columns, *TEAM_COLUMNS, *TEAM_ID_COLUMNS, "result"]
    )
    encoded = with_team_ids(labelled, team_ids).select(*map(column, output_cols))
    sort_keys = [F.isnull("match_id"), F.col("match_id")]
    sorted_df = (
        range_sort(encoded, sort_keys, like=labelled)
        if "match_id" in column_map
        else encoded
    )
    saved_df, _ = run_concurrently(
        output.spark,
        lambda: output.table("matches", sorted_df),
        lambda: write_team_map(team_ids, output),
    )
    return saved_df


def extend_team_map(
    map_path: str, match_tables: list[DataFrame], output: Output
) -> DataFrame:
    """Add the teams in `match_tables` to a saved mapping, write it as ``team_map`` and return it with ``is_new``.

    Existing ids never change, so trained models stay valid. The output may overwrite the input mapping.
    """
    extended = materialize(
        extend_team_ids(read_team_map(output.spark, map_path), *match_tables)
    )
    write_team_map(extended, output)
    return extended
