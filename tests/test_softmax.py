"""Tests that the softmax models reach the same optimum as a gradient descent reference on features built in pandas."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from formbook.errors import InputError
from formbook.models.data import FORM_FEATURES, TrainingData
from formbook.plans import form_sql, incremental, incremental_sql, predictions
from formbook.schema import PROBABILITY_COLUMNS, RESULT_NAMES
from formbook.sources.output import Output
from formbook.sources.tables import read_table
from tests.brute_force import softmax_probabilities, fit_softmax
from tests.support import assert_same_rows, make_table, read_report, run_sql, to_tuples

SOFTMAX_TOLERANCE = 1e-4


class ReferenceSoftmax:
    def __init__(self, train, smoothing=10):
        self.train, self.smoothing = train, smoothing
        encoded = self.encode(train)
        self.medians = encoded.median()
        self.means = encoded.mean()
        stddevs = encoded.std(ddof=0)
        self.scales = stddevs.where(stddevs > 1e-12, 1)
        self.weights = fit_softmax(self.matrix(train), train.result.to_numpy(int))

    def encode(self, matches):
        encoded = matches[list(FORM_FEATURES)].astype(float)
        for side, win_label in (("home", 2), ("away", 0)):
            for name, result in ((f"{side}win", win_label), ("draw", 1)):
                is_outcome = self.train.result == result
                by_team = is_outcome.groupby(self.train[f"teams_{side}"])
                rates = (by_team.sum() + self.smoothing * is_outcome.mean()) / (
                    by_team.size() + self.smoothing
                )
                encoded[f"{side}_enc_{name}"] = (
                    matches[f"teams_{side}"].map(rates).fillna(is_outcome.mean())
                )
        return encoded

    def matrix(self, matches):
        return (
            (self.encode(matches).fillna(self.medians) - self.means) / self.scales
        ).to_numpy()

    def predict(self, matches, keep_cols):
        probs = softmax_probabilities(self.matrix(matches), self.weights)
        return [
            (*row, *p.tolist(), int(p.argmax()))
            for row, p in zip(matches[keep_cols].to_numpy().tolist(), probs)
        ]


def labelled_features(data_dir, **options):
    return (
        run_sql(form_sql.features(**options), data_dir)
        .to_pandas()
        .dropna(subset="result")
        .astype({"result": int})
    )


@pytest.fixture(scope="module")
def baseline(spark, awkward_dir, tmp_path_factory):
    output = Output(spark, str(tmp_path_factory.mktemp("softmax")))
    features = labelled_features(awkward_dir)
    return (
        predictions.softmax_baseline(spark, awkward_dir, output.folder),
        output,
        features,
    )


@pytest.fixture(scope="module")
def plain(baseline):
    return ReferenceSoftmax(baseline[2].query("split == 'train'"))


def test_baseline_matches_reference_and_reports_metrics(baseline, plain):
    predictions_df, output, features = baseline
    assert_same_rows(
        predictions_df,
        plain.predict(
            features.query("split != 'train'"), ["match_id", "split", "result"]
        ),
        SOFTMAX_TOLERANCE,
    )

    report = read_report(output.folder)
    test = predictions_df.where("split = 'test'").toPandas()
    assert report["labelled_rows"] == features.split.value_counts().to_dict()
    assert report["dropped_without_result"]["train"] > 0
    assert (
        report["scores"]["test"]["accuracy"] == (test.result == test.predicted).mean()
    )
    assert (
        report["scores"]["test"]["confusion_matrix"]
        == pd.crosstab(test.result, test.predicted).values.tolist()
    )
    assert list(report["scores"]["val"]["class_report"]) == [
        *RESULT_NAMES,
        "macro avg",
        "weighted avg",
    ]


def test_class_report_table_matches_saved_report(spark, awkward_dir, baseline):
    scores = read_report(baseline[1].folder)["scores"]
    expected = [
        (name, label, *row.values())
        for name in scores
        for label, row in scores[name]["class_report"].items()
    ]
    assert_same_rows(predictions.softmax_class_report(spark, awkward_dir), expected)


def test_smoothing_search_matches_reference_log_losses(spark, awkward_dir, baseline):
    train, val = (baseline[2][baseline[2].split == name] for name in ("train", "val"))

    def compute_losses(smoothing):
        model = ReferenceSoftmax(train, smoothing)
        return [
            -np.mean([np.log(p[label]) for label, *p in model.predict(pdf, ["result"])])
            for pdf in (train, val)
        ]

    trials = [
        (weight, len(train), len(val), *map(float, compute_losses(weight)))
        for weight in (1, 3, 10, 30, 100)
    ]
    expected = [
        (*trial, trial == min(trials, key=lambda row: row[-1])) for trial in trials
    ]
    assert_same_rows(
        predictions.encoding_smoothing_search(spark, awkward_dir),
        expected,
        SOFTMAX_TOLERANCE,
    )


def test_calibration_counts_each_match_once_per_outcome(spark, awkward_dir, baseline):
    pdf = (
        baseline[0].toPandas().rename(columns=dict(zip(PROBABILITY_COLUMNS, range(3))))
    )
    pdf = pdf.melt(["split", "result"], [0, 1, 2], "outcome", "p")
    bins = pdf.assign(hit=pdf.result == pdf.outcome).groupby(
        ["split", "outcome", (pdf.p * 10).astype(int)]
    )
    expected = bins.agg(
        n=("hit", "size"),
        hits=("hit", "sum"),
        mean=("p", "mean"),
        share=("hit", "mean"),
    )
    actual_df = predictions.probability_calibration(spark, awkward_dir)
    assert_same_rows(
        actual_df, expected.reset_index().itertuples(index=False), SOFTMAX_TOLERANCE
    )


def test_predictions_and_standings_use_updated_history_and_archive_model(
    spark, awkward_dir, plain, output
):
    default_teams = {"teams_home": "unknown_home", "teams_away": "unknown_away"}
    merged = (
        run_sql(incremental_sql.UPSERT_MATCH_UPDATES, awkward_dir)
        .to_pandas()
        .fillna(default_teams)
    )
    upcoming = pd.read_parquet(f"{awkward_dir}/upcoming_matches.parquet").fillna(
        default_teams
    )
    priors = dict(
        to_tuples(
            run_sql(f"SELECT stat, prior FROM ({form_sql.FORM_PRIORS})", awkward_dir)
        )
    )
    team_rows = pd.concat(
        merged.assign(
            team=merged[f"teams_{team_side}"],
            xg=merged[f"xg_{team_side}"],
            chance_prob=merged[f"chances_{team_side}"] / 100,
            gd=merged[f"goals_{team_side}"] - merged[f"goals_{opponent_side}"],
            win_rate=merged[f"goals_{team_side}"] > merged[f"goals_{opponent_side}"],
        )
        for team_side, opponent_side in (("home", "away"), ("away", "home"))
    ).sort_values("match_id", kind="stable")
    for side in ("home", "away"):
        fixtures = zip(upcoming[f"teams_{side}"], upcoming.match_id)
        histories = [
            team_rows[(team_rows.team == team) & (team_rows.match_id < match_id)].tail(
                5
            )
            for team, match_id in fixtures
        ]
        upcoming[f"{side}_updated"] = [
            history.update_id.count() for history in histories
        ]
        for stat in ("xg", "chance_prob", "win_rate"):
            window_stats = [
                (history[stat].count(), history[stat].mean()) for history in histories
            ]
            upcoming[f"{side}_{stat}_shr5"] = [
                (n * mean + 5 * priors[stat]) / (n + 5) for n, mean in window_stats
            ]
    for name, stat in (
        ("xg", "xg"),
        ("chance_prob", "chance_prob"),
        ("form", "win_rate"),
    ):
        upcoming[f"{name}_diff_shr5"] = (
            upcoming[f"home_{stat}_shr5"] - upcoming[f"away_{stat}_shr5"]
        )
    expected = plain.predict(upcoming, ["match_id", "home_updated", "away_updated"])
    assert upcoming.home_updated.any()
    assert_same_rows(
        incremental.updates_to_predictions(spark, awkward_dir, output.folder),
        expected,
        SOFTMAX_TOLERANCE,
    )

    # Reusing the output folder reapplies the same updates, so this also checks idempotency.
    standings = incremental.projected_standings(
        spark, awkward_dir, output.folder
    ).toPandas()
    played = team_rows.dropna(subset="gd")
    totals = defaultdict(lambda: np.zeros(5))
    for side in played.itertuples():
        totals[side.league, side.season, side.team] += (
            1,
            3 * (side.gd > 0) + (side.gd == 0),
            side.gd,
            0,
            0,
        )
    for match, (*_, p_away, p_draw, p_home, _) in zip(upcoming.itertuples(), expected):
        for team, p_win in ((match.teams_home, p_home), (match.teams_away, p_away)):
            if match.match_id not in played.match_id.values:
                totals[match.league, match.season, team] += (
                    0,
                    0,
                    0,
                    1,
                    3 * p_win + p_draw,
                )
    assert len(standings) == len(totals)
    for row in standings.itertuples(index=False):
        assert row[3:8] == pytest.approx(totals[row[:3]], abs=0.01)
    ranked = standings.sort_values(
        ["projected_points", "goal_diff", "team"], ascending=[False, False, True]
    )
    assert list(ranked.place) == list(
        ranked.groupby(["league", "season"]).cumcount() + 1
    )


def test_backtest_refits_each_season_with_mixed_chance_units(
    spark, awkward_dir, tmp_path
):
    mixed_unit_chances = F.expr("if(season = 2020, chances_home / 100, chances_home)")
    archive_df = read_table(spark, awkward_dir, "match_archive").withColumn(
        "chances_home", mixed_unit_chances
    )
    archive_df.write.parquet(str(tmp_path / "match_archive.parquet"))

    expected = []
    for season in range(2021, 2025):
        features = labelled_features(tmp_path, learn_on=f"season < {season}")
        train = features[features.season < season]
        test = features[features.season == season]
        scored = ReferenceSoftmax(train).predict(test, ["result"])
        log_loss = np.mean([-np.log(row[1 + row[0]]) for row in scored])
        expected.append(
            (
                season,
                len(train),
                len(test),
                log_loss,
                np.mean([row[0] == row[-1] for row in scored]),
            )
        )
    assert_same_rows(
        predictions.walk_forward_backtest(spark, str(tmp_path)), expected, 1e-6
    )


def test_training_data_joins_labels_and_raises_on_missing_inputs(spark):
    unlabelled = make_table(
        spark, [("1", "0.5"), ("2", "x"), ("3", "2")], "match_id string, form string"
    )
    splits = {
        "train": unlabelled,
        "val": unlabelled.withColumn("result", F.lit("1.0")),
        "test": unlabelled.limit(0),
    }
    labels_df = make_table(spark, [(1, 2), (2, 0)], "match_id bigint, result int")

    data = TrainingData.of(splits, ["form"], labels_df)
    assert_same_rows(data.train, [(1, "train", 2, 0.5), (2, "train", 0, None)])
    assert (data.sizes, data.dropped) == (
        {"train": 2, "val": 3, "test": 0},
        {"train": 1, "val": 0, "test": 0},
    )
    with pytest.raises(InputError, match="train split lacks the columns other, result"):
        TrainingData.of(splits, ["form", "other"])
    with pytest.raises(InputError, match="val, test are missing"):
        TrainingData.of({"train": unlabelled}, ["form"])
