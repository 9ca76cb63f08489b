"""Test queries against hand-computed results on small tables."""

import math
from datetime import datetime

import pytest

from formbook.plans import forecasts, form, scraped
from formbook.schema import MATCH_SCHEMA, RAW_MATCH_SCHEMA
from tests.support import assert_same_rows, make_table

# C only plays away, and A plays itself once. Matches 1-4 are the training set, and match 5 is the validation set.
MATCHES = [
    (1, "A", "B", 2, 0, 2.0, 1.0),
    (2, "A", "C", 0, 1, 1.0, 3.0),
    (3, "A", "A", 3, 1, None, None),
    (4, "B", "C", None, 1, 4.0, None),
    (5, "A", "B", 1, 1, 3.0, 2.0),
    (6, "B", "C", 0, 2, 9.0, 9.0),
]
COLUMNS = (
    "match_id",
    "teams_home",
    "teams_away",
    "goals_home",
    "goals_away",
    "xg_home",
    "xg_away",
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("by-hand")
    chances = [
        ("a", "50%", " 30 "),
        ("a", "90", "1"),
        ("a", "n/a", "5"),
        ("b", "0.7", "0.6"),
    ]
    user_values = [(7, 1.0), (7, math.nan), (7, 3.0), (7, 8.0), (None, 5.0), (8, 1.0)]
    tables = {
        "match_archive": (
            [dict(zip(COLUMNS, match)) for match in MATCHES],
            MATCH_SCHEMA,
        ),
        "raw_matches": (
            [
                {
                    "source_file": source_file,
                    "line_no": line_no,
                    "chances_home": home,
                    "chances_away": away,
                }
                for line_no, (source_file, home, away) in enumerate(chances)
            ],
            RAW_MATCH_SCHEMA,
        ),
        "events": (
            [
                (i, user_id, datetime(2024, 1, 1 + i), value)
                for i, (user_id, value) in enumerate(user_values)
            ],
            "event_id long, user_id long, ts timestamp_ntz, value double",
        ),
    }
    for name, (rows, schema) in tables.items():
        make_table(spark, rows, schema).write.parquet(str(tmp_dir / f"{name}.parquet"))
    return str(tmp_dir)


def test_venue_form(spark, data_dir):
    form_df = form.venue_rolling_form(spark, data_dir)
    expected_home = [
        (1, 0, None, None, 0.5),
        (2, 1, 2.0, 2.0, 1.0),
        (3, 2, 1.5, 0.5, 0.5),
        (4, 0, None, None, 0.5),
    ]
    expected_home += [(5, 3, 1.5, 1.0, 2 / 3), (6, 1, 4.0, None, 0.0)]
    expected_away = [(match_id, 0, None, None, 0.5) for match_id in (1, 2, 3)]
    expected_away += [
        (4, 1, 3.0, 1.0, 1.0),
        (5, 1, 1.0, -2.0, 0.0),
        (6, 2, 3.0, 1.0, 0.5),
    ]
    actual_df = form_df.select(
        "is_home", "match_id", "played", "rolling_xg", "rolling_gd", "form"
    )
    assert_same_rows(
        actual_df,
        [(1, *row) for row in expected_home] + [(0, *row) for row in expected_away],
    )


def test_strength_counts_self_match_once(spark, data_dir):
    assert_same_rows(
        form.team_strength(spark, data_dir),
        [("A", 4, 2, 0.5), ("B", 4, 0, 0.0), ("C", 3, 2, 2 / 3)],
    )
    expected_to_date = [
        (1, 0, 0, None, None, None),
        (2, 1, 0, 1.0, None, None),
        (3, 2, 2, 0.5, 0.5, 0.0),
    ]
    expected_to_date += [
        (4, 1, 1, 0.0, 1.0, -1.0),
        (5, 3, 2, 2 / 3, 0.0, 2 / 3),
        (6, 3, 2, 0.0, 0.5, -0.5),
    ]
    assert_same_rows(form.strength_to_date(spark, data_dir), expected_to_date)


def test_venue_table_imputes_means_for_away_only_team(spark, data_dir):
    row = form.venue_feature_table(spark, data_dir).filter("match_id = 6").first()
    assert (row.home_team, row.away_team, row.result, row.home_form, row.away_form) == (
        1,
        2,
        0,
        0,
        0.5,
    )
    assert (row.rolling_xg_home, row.rolling_xg_away, row.xg_diff) == (4, 1, 3)
    assert (row.away_strength, row.strength_diff) == pytest.approx((1 / 6, 1 / 3))


def test_adjusted_strength_converges_to_fixed_point(spark, data_dir):
    a, b, c = (
        row.rating
        for row in sorted(form.opponent_adjusted_strength(spark, data_dir).collect())
    )
    assert (a, b, c) == pytest.approx(
        ((1 + 2 * b + c) / 8, (-4 + 2 * a + c) / 8, (3 + a + b) / 7)
    )


def test_shrinkage_sweep(spark, data_dir):
    # The rolling xG means in the training set are 2, 1.5, 1.5, 1 and 3.
    # In match 5, A's xG is 3 and B's is 2. B's previous values are 1 and 4.
    def compute_rmse(window_size, weight):
        prediction_a = (1 + 1.5 * weight) / (1 + weight) if window_size == 3 else 1.5
        return math.hypot(
            prediction_a - 3, (5 + 1.5 * weight) / (2 + weight) - 2
        ) / math.sqrt(2)

    expected = [
        (size, weight, 1.5, 2, compute_rmse(size, weight))
        for size in (3, 5, 10)
        for weight in (0, 2, 5, 10)
    ]
    assert_same_rows(form.shrinkage_sweep(spark, data_dir), expected)


def test_event_form(spark, data_dir):
    expected = [
        (0, 7, 0, None, None),
        (1, 7, 1, 1.0, 1.0),
        (2, 7, 1, 1.0, 1.0),
        (3, 7, 2, 2.0, 9 / 7),
    ]
    expected += [(4, None, None, None, 1.0), (5, 8, 0, None, None)]
    assert_same_rows(form.event_rolling_form(spark, data_dir), expected)


def test_draw_probability(spark, data_dir):
    expected = [
        ("a", 0, 0.5, 0.3, 0.2),
        ("a", 1, 0.9, 0.01, 0.09),
        ("a", 2, None, 0.05, None),
        ("b", 3, 0.7, 0.6, 0.0),
    ]
    assert_same_rows(scraped.draw_probability(spark, data_dir), expected)


def test_baseline_accuracy(spark, data_dir):
    expected = [
        ("majority", "train", 3, 2, 2 / 3),
        ("majority", "val", 1, 0, 0.0),
        ("majority", "test", 1, 0, 0.0),
    ]
    expected += [
        ("form", "train", 3, 0, 0.0),
        ("form", "val", 1, 0, 0.0),
        ("form", "test", 1, 1, 1.0),
    ]
    assert_same_rows(forecasts.baseline_accuracy(spark, data_dir), expected)
