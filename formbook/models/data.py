"""Model feature lists and validated data for training and evaluation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.errors import InputError, require_columns
from formbook.functions.outcomes import most_likely_result
from formbook.functions.text import column_as_id, column_as_double
from formbook.operators.form import FormSettings
from formbook.runtime import materialize
from formbook.schema import (
    PROBABILITY_COLUMNS,
    RESULTS,
    SPLITS,
    TEAM_COLUMNS,
    TEAM_ID_COLUMNS,
    TRAIN,
)

FORM_FEATURES = (
    "home_xg_shr5",
    "away_xg_shr5",
    "home_chance_prob_shr5",
    "away_chance_prob_shr5",
    "home_win_rate_shr5",
    "away_win_rate_shr5",
    "form_diff_shr5",
    "xg_diff_shr5",
    "chance_prob_diff_shr5",
)
TREE_FEATURES = FORM_FEATURES + TEAM_ID_COLUMNS
# Form settings that compute only the features above.
MODEL_FORM_SETTINGS = FormSettings(stats=("xg", "chance_prob", "win_rate"))

PREDICTION_COLUMNS = (*PROBABILITY_COLUMNS, "predicted")
MAX_ROWS_PER_TASK = 500_000
SMALL_FIT_TASKS = 8


@dataclass(frozen=True)
class TrainingData:
    rows: DataFrame
    """The labelled matches of all three splits: ``match_id``, ``split``, ``result`` and the model's features."""
    sizes: Mapping[str, int]
    """Number of labelled matches per split."""
    dropped: Mapping[str, int]
    """Number of matches per split that were dropped because they have no result."""
    teams_by_id: bool = False
    """Whether team ids are used in place of team names."""

    @classmethod
    def of(
        cls,
        splits: Mapping[str, DataFrame],
        features: Sequence[str],
        encoded: DataFrame | None = None,
    ) -> "TrainingData":
        """Validate and union the three splits, whose columns may be typed or strings.

        A split without a ``result`` column gets it by joining the `encoded` match table. If the features include
        team names and any split has only team ids, the ids are used as names in all splits.
        """
        missing = [name for name in SPLITS if name not in splits]
        if missing:
            raise InputError(f"the splits {', '.join(missing)} are missing")
        teams_by_id = set(TEAM_COLUMNS) <= set(features) and any(
            map(_has_only_team_ids, splits.values())
        )
        if teams_by_id:
            splits = {name: _with_ids_as_names(name, splits[name]) for name in SPLITS}
        typed_splits = [
            _cast_split(name, splits[name], features, encoded) for name in SPLITS
        ]
        rows = materialize(reduce(DataFrame.unionByName, typed_splits))
        counts = (
            rows.groupBy("split")
            .agg(F.count("result"), F.count_if(F.isnull("result")))
            .collect()
        )
        sizes = dict.fromkeys(SPLITS, 0) | {
            name: labelled for name, labelled, _ in counts
        }
        dropped = dict.fromkeys(SPLITS, 0) | {
            name: unlabelled for name, _, unlabelled in counts
        }
        if not sizes[TRAIN]:
            raise InputError("the training set has no match with a result")
        return cls(rows.filter("result IS NOT NULL"), sizes, dropped, teams_by_id)

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == TRAIN)

    @property
    def held_out(self) -> DataFrame:
        return self.rows.filter(F.col("split") != TRAIN)


def repartition_for_training(
    rows: DataFrame, n_rows: int, min_rows_per_task: int
) -> DataFrame:
    """Repartition and sort `n_rows` matches deterministically by ``match_id`` for iterative training.

    Every iteration incurs per-task overhead, so `min_rows_per_task` limits the partition count for small tables.
    The count is independent of cluster size, because MLlib samples per partition and the same seed must produce
    the same model on any cluster.
    """
    n_partitions = max(
        2,
        min(SMALL_FIT_TASKS, n_rows // min_rows_per_task),
        n_rows // MAX_ROWS_PER_TASK,
    )
    return rows.repartition(n_partitions, "match_id").sortWithinPartitions("match_id")


def with_prediction(rows: DataFrame, scores: Column) -> DataFrame:
    """Add the `PREDICTION_COLUMNS` from an array of three scores proportional to the probabilities."""
    probabilities = [
        F.expr(f"_scores[{result}] / (_scores[0] + _scores[1] + _scores[2])")
        for result in RESULTS
    ]
    return (
        rows.withColumn("_scores", scores)
        .withColumns(dict(zip(PROBABILITY_COLUMNS, probabilities)))
        .withColumn("predicted", most_likely_result(F.array(*PROBABILITY_COLUMNS)))
        .drop("_scores")
    )


def log_loss() -> Column:
    """Return the negative natural log of the predicted probability of each row's true result."""
    return -F.ln(F.get(F.array(*PROBABILITY_COLUMNS), "result"))


def _has_only_team_ids(rows: DataFrame) -> bool:
    return set(TEAM_ID_COLUMNS) <= set(rows.columns) and not set(TEAM_COLUMNS) <= set(
        rows.columns
    )


def _with_ids_as_names(split_name: str, rows: DataFrame) -> DataFrame:
    require_columns(rows, TEAM_ID_COLUMNS, f"the {split_name} split")
    team_ids = [
        column_as_double(rows, column).cast("string") for column in TEAM_ID_COLUMNS
    ]
    return rows.withColumns(dict(zip(TEAM_COLUMNS, team_ids)))


def _cast_split(
    split_name: str, rows: DataFrame, features: Sequence[str], encoded: DataFrame | None
) -> DataFrame:
    if "result" not in rows.columns and encoded is not None:
        require_columns(rows, ["match_id", *features], f"the {split_name} split")
        require_columns(encoded, ["match_id", "result"], "the encoded table")
        results = encoded.select(
            column_as_id(encoded, "match_id").alias("match_id"), "result"
        )
        rows = rows.withColumn("match_id", column_as_id(rows, "match_id")).join(
            results, "match_id", "left"
        )
    require_columns(rows, ["match_id", *features, "result"], f"the {split_name} split")
    result = column_as_double(rows, "result")
    return rows.select(
        column_as_id(rows, "match_id").alias("match_id"),
        F.lit(split_name).alias("split"),
        F.when(result.isin(*RESULTS), result.cast("int")).alias("result"),
        *[
            (
                column
                if column in TEAM_COLUMNS
                else column_as_double(rows, column).alias(column)
            )
            for column in features
        ],
    )
