"""Split a feature table chronologically into training, validation and test sets."""

import re
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.errors import InputError, require_columns
from formbook.functions.text import column_as_id, column_as_double
from formbook.operators.form import DEFAULT_FORM_SETTINGS, FILL_CHOICES
from formbook.operators.splits import (
    SPLIT_ENDS,
    impute_from_train,
    find_split_boundaries,
    apply_split_boundaries,
)
from formbook.runtime import run_concurrently
from formbook.schema import SPLITS
from formbook.sources.csv_files import read_csv, read_external_csv
from formbook.sources.files import join_path, list_names
from formbook.sources.output import Output
from formbook.sources.tables import read_stored


@dataclass(frozen=True)
class SplitSettings:
    ends: tuple[float, float] = SPLIT_ENDS
    """Cumulative fractions of all matches at which the training and validation sets end."""
    history: int = DEFAULT_FORM_SETTINGS.history
    """Rolling window size the features were built with, used to identify their columns."""
    fill: str = DEFAULT_FORM_SETTINGS.fill

    def __post_init__(self) -> None:
        if not 0 <= self.ends[0] <= self.ends[1] <= 1:
            raise InputError("the sets must end in order, at shares from 0 to 1")
        if self.fill not in FILL_CHOICES:
            raise InputError(
                f"fill must be one of {', '.join(FILL_CHOICES)}, not {self.fill}"
            )


DEFAULT_SPLIT = SplitSettings()


def write_splits(
    features: DataFrame, output: Output, settings: SplitSettings = DEFAULT_SPLIT
) -> DataFrame:
    """Return the table with a ``split`` column and missing values imputed from the training set.

    Writes ``train``, ``val`` and ``test`` as CSV, and their row counts to ``report.json``.
    """
    table = _split_and_fill(features, settings)
    write_tasks = [
        partial(output.as_csv().table, name, df)
        for name, df in separate_splits(table).items()
    ]
    run_concurrently(
        output.spark, *write_tasks, partial(_report_split_sizes, table, output)
    )
    return table


def store_split_table(
    features: DataFrame, output: Output, settings: SplitSettings = DEFAULT_SPLIT
) -> DataFrame:
    """Like `write_splits`, but write a single Parquet table, ``matches``, which preserves column types."""
    table = output.table("matches", _split_and_fill(features, settings))
    _report_split_sizes(table, output)
    return table


def separate_splits(table: DataFrame) -> dict[str, DataFrame]:
    """Return the training, validation and test sets, filtered on the ``split`` column."""
    require_columns(table, ["split"], "the split table")
    return {name: table.filter(F.col("split") == name).drop("split") for name in SPLITS}


def read_split_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the splits written by `write_splits` back into one table with their original column types."""
    splits = [
        read_stored(spark, join_path(folder, name)).withColumn("split", F.lit(name))
        for name in SPLITS
    ]
    return reduce(DataFrame.unionByName, splits)


def read_splits(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the splits from either split job's output, or from standalone files such as ``league_train.csv``."""
    entries = list_names(spark, folder)
    if "matches" in entries:
        return separate_splits(read_stored(spark, join_path(folder, "matches")))
    splits = {}
    for name in SPLITS:
        matching_files = [
            entry for entry in entries if re.fullmatch(rf"(.*_)?{name}\.csv", entry)
        ]
        if name in entries:
            splits[name] = read_csv(spark, join_path(folder, name))
        elif len(matching_files) > 1:
            raise InputError(
                f"{folder} has several files for the {name} split: {', '.join(matching_files)}"
            )
        elif matching_files:
            splits[name] = read_external_csv(
                spark, join_path(folder, matching_files[0])
            )
    missing = [name for name in SPLITS if name not in splits]
    if missing:
        raise InputError(f"{folder} lacks the splits {', '.join(missing)}")
    return splits


def _split_and_fill(features: DataFrame, settings: SplitSettings) -> DataFrame:
    require_columns(features, ["match_id"], "the feature table")
    suffixes = (f"_shr{settings.history}", f"matches_played_roll{settings.history}")
    string_columns = [
        name
        for name, dtype in features.dtypes
        if dtype == "string" and name.endswith(suffixes)
    ]
    casts = {
        "match_id": column_as_id(features, "match_id"),
        **{name: column_as_double(features, name) for name in string_columns},
    }
    typed = features.withColumns(casts)
    return impute_from_train(
        apply_split_boundaries(typed, find_split_boundaries(typed, ends=settings.ends)),
        settings.history,
        settings.fill,
    )


def _report_split_sizes(table: DataFrame, output: Output) -> None:
    sizes = dict.fromkeys(SPLITS, 0) | dict(table.groupBy("split").count().collect())
    output.report({"total": sum(sizes.values()), **sizes})
