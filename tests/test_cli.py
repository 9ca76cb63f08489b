"""Test the CLI commands end to end, from raw CSV files to predictions."""

import pandas as pd

from formbook.cli import main
from formbook.plans.training_sets import prepare_splits
from formbook.schema import RAW_MATCH_COLUMNS
from tests.support import read_report


def test_pipeline_runs_from_raw_files_to_predictions(spark, small_dir, tmp_path):
    scraped_pdf = pd.read_parquet(f"{small_dir}/raw_matches.parquet")
    scraped_pdf = scraped_pdf[
        scraped_pdf.match_id.str.fullmatch("[1-9][0-9]*", na=False)
    ]
    (tmp_path / "raw").mkdir()
    for filename, file_pdf in scraped_pdf.groupby("source_file"):
        file_pdf[list(RAW_MATCH_COLUMNS)].assign(referee="someone").rename(
            columns=str.upper
        ).to_csv(tmp_path / "raw" / filename)

    for command, source in [
        ("clean", "raw"),
        ("merge", "clean/cleaned"),
        ("encode", "merge/matches"),
        ("features", "encode/matches"),
        ("split", "features/matches"),
        ("softmax", "split"),
    ]:
        assert main([command, str(tmp_path / source), str(tmp_path / command)]) == 0
    upcoming_path = f"{small_dir}/upcoming_matches.parquet"
    paths = [
        tmp_path / "softmax/model",
        tmp_path / "encode/matches",
        upcoming_path,
        tmp_path / "score",
    ]
    assert main(["score", *map(str, paths)]) == 0

    assert read_report(tmp_path / "split")["total"] == scraped_pdf.match_id.nunique()
    assert (
        spark.read.parquet(str(tmp_path / "features/matches")).first().referee
        == "someone"
    )
    assert spark.read.parquet(
        str(tmp_path / "score/predictions")
    ).dropna().count() == len(pd.read_parquet(upcoming_path))


def test_named_query_writes_result_table(spark, small_dir, tmp_path):
    assert main(["query", "team_strength", small_dir, str(tmp_path)]) == 0
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "team",
        "played",
        "wins",
        "strength",
    ]


def test_missing_input_logs_error_and_returns_exit_code_one(spark, tmp_path, caplog):
    assert main(["split", str(tmp_path / "nowhere"), str(tmp_path)]) == 1
    assert "not found" in caplog.text


def test_models_train_on_prepared_splits_with_cli_options(spark, small_dir, tmp_path):
    def run_command(command, options=""):
        assert (
            main(
                [
                    command,
                    str(tmp_path / "splits"),
                    str(tmp_path / command),
                    *options.split(),
                ]
            )
            == 0
        )
        return tmp_path / command

    def read_settings(output_dir):
        return read_report(output_dir / "model", "model.json")["settings"]

    prepare_splits(spark, small_dir, str(tmp_path / "splits"))
    grid_options = "--tune --folds 2 --grid-n-trees 2 --grid-max-depth 2 3 --grid-min-split 2 --grid-max-features sqrt"
    train_dir = run_command(
        "train",
        f"--smoothing 3 --max-rounds 2 --max-depth 2 --learning-rate 0.3 {grid_options}",
    )
    assert read_settings(train_dir / "softmax") == {"smoothing": 3, "teams_by_id": True}
    assert (
        read_settings(train_dir / "boosted")["learning_rate"] == 0.3
        and read_report(train_dir / "boosted")["rounds_run"] == 2
    )
    assert [
        len(trial["fold_scores"])
        for trial in read_report(train_dir / "forest", "search.json")["trials"]
    ] == [2, 2]

    untuned_dir = run_command("forest")
    assert (
        read_settings(untuned_dir)["n_trees"],
        read_settings(untuned_dir)["max_depth"],
    ) == (200, 10)
    assert read_report(untuned_dir, "search.json") == {"best": None, "trials": []}
    assert (
        read_report(run_command("tune-smoothing", "--weights 7"))["best"]["smoothing"]
        == 7
    )


def test_csv_output_is_readable_by_downstream_commands(spark, tmp_path):
    (tmp_path / "seasons").mkdir()
    (tmp_path / "seasons/a_2020_clean.csv").write_text(
        'match_id,teams_home,teams_away\n1," A, ""x""",B\n'
    )
    for command, source in (
        ("merge", "seasons"),
        ("encode", "merge/matches"),
        ("from-seasons", "seasons"),
    ):
        assert (
            main(
                [
                    command,
                    str(tmp_path / source),
                    str(tmp_path / command),
                    "--format",
                    "csv",
                ]
            )
            == 0
        )
    for table_dir in ("encode/matches", "from-seasons/split/test"):
        result_pdf = pd.concat(map(pd.read_csv, (tmp_path / table_dir).glob("*.csv")))
        assert result_pdf[["teams_home", "away_team_id"]].values.tolist() == [
            [' A, "x"', 1]
        ]
