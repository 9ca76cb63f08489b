"""Test pruning match history to the rows needed to compute form for upcoming fixtures."""

from formbook.operators.form import (
    FormSettings,
    rolling_form_with_fixtures,
    select_required_history,
)
from tests.support import assert_same_rows, make_table


def test_prunes_history_to_required_rows_without_changing_fixture_form(spark):
    settings = FormSettings(stats=("xg",))
    sides = [
        (match_id, match_id % 2, team, match_id / 8)
        for team in ("long", "idle")
        for match_id in range(1000)
    ]
    sides += [
        (None, 1, "short", 9.0),
        (3, 1, "short", 1.0),
        (3, 0, "short", None),
        (950, 1, "short", 2.0),
    ]
    played_df = make_table(
        spark, sides, "match_id bigint, is_home int, team string, xg double"
    )
    fixtures = [(900, "long", "short"), (910, "new", "long"), (None, "long", None)]
    upcoming_df = make_table(
        spark, fixtures, "match_id bigint, teams_home string, teams_away string"
    )

    pruned_df = select_required_history(played_df, upcoming_df, settings)
    expected = [
        *[("long", match_id) for match_id in range(895, 910)],
        ("short", None),
        ("short", 3),
        ("short", 3),
    ]
    assert_same_rows(pruned_df.select("team", "match_id"), expected)
    form_dfs = [
        rolling_form_with_fixtures(df, upcoming_df, settings).filter("NOT is_played")
        for df in (pruned_df, played_df)
    ]
    assert_same_rows(*form_dfs)
