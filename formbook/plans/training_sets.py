"""Queries that prepare training data: team encoding, splitting, class weighting and imputation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.outcomes import result_or_away_win, match_result
from formbook.functions.text import column
from formbook.jobs.encode import encode_matches, extend_team_map
from formbook.jobs.split import read_split_table, write_splits
from formbook.jobs.workflow import FROM_SCRAPED_ROWS, FROM_SEASON_FILES, run_stages
from formbook.operators import splits
from formbook.operators.dedupe import completeness
from formbook.operators.form import DEFAULT_FORM_SETTINGS, form_features
from formbook.operators.impute import fill_with_medians
from formbook.operators.target_encoding import TeamEncodings
from formbook.operators.team_ids import fit_team_ids, with_team_ids
from formbook.schema import (
    AWAY_WIN,
    DETAIL_COLUMNS,
    DRAW,
    HOME_WIN,
    STAT_COLUMNS,
    TEAM_COLUMNS,
    TEAM_ID_COLUMNS,
)
from formbook.sources.output import Output
from formbook.sources.tables import read_table, table_path
from formbook.sources.team_map import read_team_map, write_team_map


def encode_teams(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode home and away teams with a shared numeric id map and label each match with its result."""
    encoded = encode_matches(
        _read_archive(spark, data_dir), Output.at(spark, output_dir, "encoded")
    )
    return encoded.select("match_id", *TEAM_COLUMNS, *TEAM_ID_COLUMNS, "result")


def team_encoder_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign team ids, save the map as JSON and return the reloaded map."""
    map_path = write_team_map(
        fit_team_ids(_read_archive(spark, data_dir)),
        Output.at(spark, output_dir, "team-map"),
    )
    return read_team_map(spark, map_path)


def extend_team_encoder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add new teams from updates and upcoming matches to the archive's saved map, preserving existing ids."""
    output = Output.at(spark, output_dir, "extended-team-map")
    map_path = write_team_map(
        fit_team_ids(_read_archive(spark, data_dir)), output, "archive_team_map"
    )
    feeds = [
        read_table(spark, data_dir, name)
        for name in ("match_updates", "upcoming_matches")
    ]
    return extend_team_map(map_path, feeds, output)


def team_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's smoothed win and draw rates, at home and away, on the training set."""
    return TeamEncodings.fit(_labelled_train(spark, data_dir)).teams.table


def prepare_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the form feature table chronologically and write the train, validation and test sets."""
    archive = _read_archive(spark, data_dir)
    encoded = with_team_ids(archive, fit_team_ids(archive))
    labelled = encoded.select(
        *map(column, archive.columns), *TEAM_ID_COLUMNS
    ).withColumn("result", match_result())
    features = form_features(archive, keep=labelled).table
    split_df = write_splits(features, Output.at(spark, output_dir, "splits"))
    return split_df.select(
        "match_id", "split", "result", *DEFAULT_FORM_SETTINGS.feature_columns
    )


def raw_rows_to_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Run the clean, merge, encode, form feature and split stages on scraped rows, skipping completed stages.

    If `stage` is given, run only that stage and return its full table.
    """
    output = Output.at(spark, output_dir, "rows-to-splits")
    source_paths = [table_path(data_dir, "raw_matches")]
    stage_df = run_stages(
        FROM_SCRAPED_ROWS,
        lambda: read_table(spark, data_dir, "raw_matches"),
        output,
        stage,
        source_paths,
    )
    columns = (
        "match_id",
        *TEAM_ID_COLUMNS,
        "split",
        "result",
        *DEFAULT_FORM_SETTINGS.feature_columns,
    )
    return stage_df if stage else stage_df.select(*columns)


def season_folder_to_split_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the merge, encode, form feature and split stages on season files as CSV, then read back the splits."""
    output = Output.at(spark, output_dir, "files-to-splits").as_csv()
    source_paths = [table_path(data_dir, "season_files")]
    run_stages(
        FROM_SEASON_FILES,
        lambda: read_table(spark, data_dir, "season_files"),
        output,
        source_paths=source_paths,
    )
    columns = (
        "source_file",
        "season",
        *DETAIL_COLUMNS,
        *TEAM_ID_COLUMNS,
        "result",
        *DEFAULT_FORM_SETTINGS.feature_columns,
    )
    return read_split_table(spark, output.path("split")).select(
        "match_id", "split", *columns
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all matches chronologically and assign the first 70% to train, 15% to validation and 15% to test."""
    return splits.with_ordinal_and_split(
        _read_archive(spark, data_dir).select("match_id")
    )


def approx_chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split matches chronologically at boundaries estimated in one pass. Order is exact; ratios are approximate."""
    match_ids = _read_archive(spark, data_dir).select("match_id")
    return splits.apply_split_boundaries(
        match_ids, splits.estimate_split_boundaries(match_ids)
    )


def split_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's size, id range, label counts and number of matches dropped for a missing score."""
    result = match_result()
    return (
        splits.split_by_time(_read_archive(spark, data_dir))
        .groupBy("split")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("match_id").alias("first_id"),
            F.max("match_id").alias("last_id"),
            F.count_if(result.isNull()).alias("dropped"),
            F.count(result).alias("kept"),
            F.count_if(result == HOME_WIN).alias("home_wins"),
            F.count_if(result == DRAW).alias("draws"),
            F.count_if(result == AWAY_WIN).alias("away_wins"),
        )
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the training matches so that home wins, draws and away wins have equal total weight."""
    return splits.with_balanced_weights(
        _labelled_train(spark, data_dir).select("match_id", "result")
    )


def train_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing statistics in all three splits with the training set's medians."""
    n_filled = (len(STAT_COLUMNS) - completeness()).alias("n_filled")
    split_df = splits.split_by_time(_read_archive(spark, data_dir)).select(
        "match_id", "split", *STAT_COLUMNS, n_filled
    )
    return fill_with_medians(
        split_df, STAT_COLUMNS, learn_on=splits.is_train_split(), default=0.0
    )


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a random 20% of matches for testing, stratified by result."""
    return splits.with_holdout(
        _read_archive(spark, data_dir).select(
            "match_id", result_or_away_win().alias("result")
        )
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the training matches to four folds, stratified by result."""
    return splits.with_folds(
        _labelled_train(spark, data_dir).select("match_id", "result")
    )


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_archive")


def _labelled_train(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = splits.split_by_time(_read_archive(spark, data_dir)).filter(
        splits.is_train_split()
    )
    return train_df.withColumn("result", match_result()).filter("result IS NOT NULL")
