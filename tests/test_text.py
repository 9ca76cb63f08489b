"""Tests for parsing ids and numbers from dirty strings. All malformed inputs are synthetic."""

import pytest

from formbook.functions import headers, text
from tests.support import make_table, to_tuples

NBSP = "\N{NO-BREAK SPACE}"
OVERFLOW_NUMBER = "9" * 400

CASES = {
    text.percent_number: {
        "45%": 45,
        " 7 %": 7,
        "1,234%": 1234,
        "-5%": -5,
        ".5": 0.5,
        "1e3": 13,
        **dict.fromkeys(
            [
                None,
                "",
                "%",
                "-",
                "<null>",
                "NaN",
                "inf",
                "1.2.3",
                "5-3",
                "--5",
                OVERFLOW_NUMBER,
            ]
        ),
    },
    text.stat_number: {
        **dict.fromkeys(
            ["+3", "03", "3.", "3e0", "3%", "%3", f"{NBSP}3\t", "30E-1"], 3
        ),
        **dict.fromkeys(
            [None, "", ".", "inf", "NaN", "12d", "1f", "1,25", "0x10", "1e999", "1 2"]
        ),
        **dict.fromkeys(["\N{FULLWIDTH DIGIT THREE}", "3\x00"]),
    },
    text.numeric_key: {
        **dict.fromkeys(["7", "07", "7.0", "7.00", f" 7{NBSP}"], 7),
        "9" * 18: 10**18 - 1,
        **dict.fromkeys([None, "", "tbc", "-7", "+7", "7.5", "7e0", "9" * 19]),
    },
    text.text_key: {
        f"{NBSP}Ab c\n": "Ab c",
        "7.0": "7.0",
        "\N{IDEOGRAPHIC SPACE}": None,
        "": None,
        None: None,
    },
}


@pytest.mark.parametrize("parse", CASES, ids=lambda parse: parse.__name__)
def test_parsers_return_parsed_value_or_null(spark, parse):
    df = make_table(
        spark, [(value,) for value in CASES[parse]], "cell string"
    ).repartition(2)
    assert dict(to_tuples(df.select("cell", parse("cell")))) == CASES[parse]


def test_column_as_double_converts_nan_and_infinity_to_null(spark):
    df = make_table(spark, [(1.5,), (float("nan"),), (float("-inf"),)], "`a.b` double")
    assert to_tuples(df.select(text.column_as_double(df, "a.b"))) == [
        (1.5,),
        (None,),
        (None,),
    ]


@pytest.mark.parametrize(
    ("stat", "present", "expected"),
    [
        ("xg", ["xg-home", "xghome", "xg home"], "xg home"),
        ("chances", ["chances_home", "chance-home"], "chance-home"),
        ("shots", ["shots on target_home"], None),
        ("teams", ["home_team", "teams_home"], "teams_home"),
        ("teams", ["away_team", "home\nteam", "team_home"], "home\nteam"),
    ],
)
def test_header_rules_agree_in_python_and_spark(spark, stat, present, expected):
    rule = headers.stat_rule(stat, "home")
    assert rule.find(present) == expected
    headers_df = make_table(spark, [(present,)], "headers array<string>")
    assert headers_df.select(rule.find_in_array("headers")).first()[0] == expected


def test_find_goal_pair_prefers_known_pairs_to_fuzzy_matches():
    assert headers.find_goal_pair(["goal_h", "goal_a", "ftag", "fthg"]) == (
        "fthg",
        "ftag",
    )
    assert headers.find_goal_pair(["fthg", "goal_h", "away goals"]) == (
        "goal_h",
        "away goals",
    )
    assert headers.find_goal_pair(["goals_home", "shots_away"]) is None


def test_normalize_headers_keeps_first_duplicate_column(spark):
    df = make_table(
        spark, [(1, 2, 3)], "` XG_home` int, `Shots on target` int, `xg_home ` int"
    )
    assert headers.normalize_headers(df).first().asDict() == {
        "xg_home": 1,
        "shots on target": 2,
    }
