"""Test that the backtest joins matches to their teams before replicating them for each test season."""

from formbook.models.data import MODEL_FORM_SETTINGS
from formbook.operators.splits import is_train_split
from formbook.operators.target_encoding import RECORD_COLUMNS, TeamEncodings
from formbook.operators.training_tables import build_walk_forward_features
from formbook.schema import MATCH_SCHEMA
from tests.support import assert_same_rows, make_table


def test_applies_per_season_encodings_without_join(spark):
    def make_match(match_id):
        teams = {
            "teams_home": str(match_id % 4) if match_id % 9 else None,
            "teams_away": str(match_id // 13),
        }
        goals = {"goals_home": match_id % 3, "goals_away": 1 if match_id % 7 else None}
        return {"match_id": match_id, "season": 2020 + match_id // 20, **teams, **goals}

    df = build_walk_forward_features(
        make_table(spark, map(make_match, range(80)), MATCH_SCHEMA), MODEL_FORM_SETTINGS
    )
    df = df.filter("result IS NOT NULL").checkpoint()
    encodings = TeamEncodings.fit(df.filter(is_train_split()), ["test_season"])
    encoded_df = encodings.apply(df)
    assert "team#" not in encoded_df._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(
        encoded_df, encodings.apply(df.drop(*RECORD_COLUMNS)).select(encoded_df.columns)
    )
