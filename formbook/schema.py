"""Column names, outcome codes and declared schemas shared by all jobs."""

SIDES = ("home", "away")
TEAM_STATS = ("goals", "xg", "shots", "shots_on_target", "deep", "ppda", "xpts")
INTEGER_STATS = ("goals", "shots", "shots_on_target", "deep")

TEAM_COLUMNS = ("teams_home", "teams_away")
TEAM_ID_COLUMNS = ("home_team_id", "away_team_id")
CHANCE_OUTCOMES = ("home", "away", "draw")
CHANCE_COLUMNS = tuple(f"chances_{outcome}" for outcome in CHANCE_OUTCOMES)
TEAM_STAT_COLUMNS = tuple(f"{stat}_{side}" for stat in TEAM_STATS for side in SIDES)
STAT_COLUMNS = CHANCE_COLUMNS + TEAM_STAT_COLUMNS
DETAIL_COLUMNS = TEAM_COLUMNS + STAT_COLUMNS
RAW_MATCH_COLUMNS = ("match_id", *DETAIL_COLUMNS)
MATCH_COLUMNS = ("match_id", "league", "season", *DETAIL_COLUMNS)

AWAY_WIN, DRAW, HOME_WIN = RESULTS = (0, 1, 2)
RESULT_NAMES = ("Away Win", "Draw", "Home Win")
PROBABILITY_COLUMNS = ("p_away", "p_draw", "p_home")

TRAIN, VAL, TEST = SPLITS = ("train", "val", "test")


def _stat_type(column: str) -> str:
    return "int" if column.rpartition("_")[0] in INTEGER_STATS else "double"


MATCH_SCHEMA = ", ".join(
    [
        "match_id bigint",
        "league string",
        "season int",
        "teams_home string",
        "teams_away string",
    ]
    + [f"{column} {_stat_type(column)}" for column in STAT_COLUMNS]
)
RAW_MATCH_SCHEMA = ", ".join(
    [f"{column} string" for column in RAW_MATCH_COLUMNS]
    + ["source_file string", "line_no bigint", "scraped_at timestamp_ntz"]
)
PAGE_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz, html string"
SEASON_FILE_SCHEMA = "file_name string, modified_at timestamp_ntz, csv_text string"
FORECAST_SCHEMA = "forecast_id bigint, match_id bigint, forecaster string, predicted int, made_at timestamp_ntz"
