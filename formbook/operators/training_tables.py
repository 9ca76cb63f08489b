"""Build labelled feature tables with dataset splits directly from typed matches, without intermediate files."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.errors import InputError
from formbook.functions.outcomes import match_result
from formbook.operators.chances import MAX_FRACTION, with_probabilities
from formbook.operators.form import (
    DEFAULT_FORM_SETTINGS,
    FormSettings,
    finalize_features,
    form_features,
    paired_form,
)
from formbook.operators.splits import (
    find_split_boundaries,
    is_train_split,
    apply_split_boundaries,
    split_by_time,
)
from formbook.operators.target_encoding import RECORD_COLUMNS, with_team_records_before
from formbook.runtime import materialize, run_concurrently
from formbook.schema import SIDES, TEAM_COLUMNS, TEST, TRAIN

MAX_SEASONS = 10_000


def build_split_features(
    matches: DataFrame,
    settings: FormSettings = DEFAULT_FORM_SETTINGS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return teams, ``split``, ``result`` and imputed form features, computed independently per `by` group."""
    labels = matches.select(
        "match_id", *by, match_result().alias("result"), *TEAM_COLUMNS
    )
    features, boundaries = run_concurrently(
        matches.sparkSession,
        lambda: form_features(matches, settings, by, keep=labels),
        lambda: find_split_boundaries(matches, by),
    )
    # Median imputation only leaves nulls in all-null features, which have no training median either.
    return apply_split_boundaries(features.table, boundaries).fillna(
        0.0, settings.shrunk_columns
    )


def build_leak_free_features(
    matches: DataFrame, settings: FormSettings = DEFAULT_FORM_SETTINGS
) -> DataFrame:
    """Return ``split`` and form features, fitting the chance unit, priors and fill values on training data only."""
    split_df = split_by_time(matches)
    return form_features(
        split_df,
        settings,
        learn_on=is_train_split(),
        keep=split_df.select("match_id", "split"),
    ).table


def build_walk_forward_features(
    matches: DataFrame, settings: FormSettings = DEFAULT_FORM_SETTINGS
) -> DataFrame:
    """Build one leak-free fold per ``test_season``, with that season as test and all earlier seasons as train.

    Rolling form depends on the test season only through the chance unit, so seasons with the same unit
    (usually all of them) share one rolling window pass. The team records used for target encoding are
    joined to each match before it is exploded into one row per test season.
    """
    labels = matches.select(
        "match_id", "season", match_result().alias("result"), *TEAM_COLUMNS
    )
    fold_dfs = []
    for seasons in _test_seasons_by_unit(matches) or [[]]:
        probabilities = with_probabilities(
            matches, learn_on=F.col("season") < min(seasons, default=0)
        )
        match_features = materialize(
            with_team_records_before(labels, seasons).join(
                paired_form(probabilities, settings), "match_id"
            )
        )
        test_season = F.explode(F.lit(seasons).cast("array<int>"))
        fold_dfs.append(
            match_features.withColumn("test_season", test_season).filter(
                "season <= test_season"
            )
        )
    split = F.when(F.col("season") < F.col("test_season"), TRAIN).otherwise(TEST)
    folds = reduce(DataFrame.unionByName, fold_dfs).withColumn("split", split)
    folds = folds.withColumns(
        {name: F.try_element_at(name, F.col("test_season")) for name in RECORD_COLUMNS}
    )
    return finalize_features(folds, settings, ["test_season"], is_train_split()).table


def _test_seasons_by_unit(matches: DataFrame) -> list[list[int]]:
    """Group all seasons except the first by whether each side's chances in earlier seasons are percentages."""
    is_percent_exprs = [F.max(f"chances_{side}") > MAX_FRACTION for side in SIDES]
    seasons = (
        matches.groupBy("season")
        .agg(*is_percent_exprs)
        .orderBy("season")
        .take(MAX_SEASONS + 1)
    )
    if len(seasons) > MAX_SEASONS:
        raise InputError(
            f"season has over {MAX_SEASONS} different values, so it cannot be a year"
        )
    seasons_by_unit = defaultdict(list)
    is_percent = (False, False)
    for (_, home_is_percent, away_is_percent), next_row in pairwise(seasons):
        is_percent = (
            is_percent[0] or bool(home_is_percent),
            is_percent[1] or bool(away_is_percent),
        )
        seasons_by_unit[is_percent].append(next_row.season)
    return list(seasons_by_unit.values())
