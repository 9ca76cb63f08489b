"""Target-encode each team by its home and away win and draw rates, smoothed towards the overall rates."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.operators.lookup import Lookup
from formbook.operators.sides import fill_missing_team_names, with_named_teams
from formbook.runtime import materialize
from formbook.schema import AWAY_WIN, DRAW, HOME_WIN, SIDES

# Weight of the prior (the overall rate), as a pseudo-count of matches.
SMOOTHING = 10.0
ENCODED_FEATURES = (
    "home_enc_homewin",
    "home_enc_draw",
    "away_enc_awaywin",
    "away_enc_draw",
)
# Each team's ``played``, ``wins`` and ``draws`` on its side in the training matches; null if it has none.
RECORD_COLUMNS = tuple(f"_{side}_record" for side in SIDES)
COUNTS = ("played", "wins", "draws")


@dataclass(frozen=True)
class TeamEncodings:
    teams: Lookup
    """Match counts, priors, ``enc_win`` and ``enc_draw``, keyed by group, ``side`` and ``team``."""
    priors: Lookup
    """Overall home win, away win and draw rates, keyed by group."""
    smoothing: float = SMOOTHING

    @classmethod
    def fit(
        cls, train_df: DataFrame, by: Sequence[str] = (), smoothing: float = SMOOTHING
    ) -> "TeamEncodings":
        """Fit the encodings. They are derived from the label, so pass only labelled training data to avoid leakage."""
        records_df = materialize(_team_records(train_df, by))
        prior_exprs = [
            f"2 * sum(if(side = '{side}', wins, 0)) / sum(played) AS {side}_share"
            for side in SIDES
        ]
        prior_exprs.append("sum(draws) / sum(played) AS draw_share")
        priors = Lookup.compute(
            records_df.groupBy(*by).agg(*map(F.expr, prior_exprs)), by
        )
        teams_df = priors.attach(records_df).selectExpr(
            *records_df.columns,
            "if(side = 'home', home_share, away_share) AS prior_win",
            "draw_share AS prior_draw",
        )
        for outcome in ("win", "draw"):
            smoothed_rate = _smoothed(
                f"{outcome}s", "played", f"prior_{outcome}", smoothing
            )
            teams_df = teams_df.withColumn(f"enc_{outcome}", smoothed_rate)
        return cls(Lookup.of(teams_df, [*by, "side", "team"]), priors, smoothing)

    def apply(self, matches_df: DataFrame) -> DataFrame:
        """Add the `ENCODED_FEATURES`. A team unseen on a side falls back to that side's priors.

        The team join is skipped if `matches_df` has the `RECORD_COLUMNS`, which must come from the same training data.
        """
        by = self.priors.on
        encoded_df = named_df = with_named_teams(matches_df)
        feature_exprs = {}
        for side in SIDES:
            team_col = f"teams_{side}"
            win_col = f"{side}_enc_{side}win"
            draw_col = f"{side}_enc_draw"
            if has_team_records(matches_df):
                for name, field, prior_col in (
                    (win_col, "wins", f"{side}_share"),
                    (draw_col, "draws", "draw_share"),
                ):
                    rate = _smoothed(
                        f"_{side}_record.{field}",
                        f"_{side}_record.played",
                        prior_col,
                        self.smoothing,
                    )
                    feature_exprs[name] = F.coalesce(rate, prior_col)
                continue
            rates_df = self.teams.table.filter(F.col("side") == side)
            rates_df = rates_df.selectExpr(
                *by,
                f"team AS {team_col}",
                f"enc_win AS {win_col}",
                f"enc_draw AS {draw_col}",
            )
            encoded_df = (
                self.teams.view(rates_df, [*by, team_col])
                .expecting(named_df)
                .attach(encoded_df)
            )
            feature_exprs |= {
                win_col: F.coalesce(win_col, f"{side}_share"),
                draw_col: F.coalesce(draw_col, "draw_share"),
            }
        temp_cols = ["home_share", "away_share", "draw_share", *RECORD_COLUMNS]
        return (
            self.priors.attach(encoded_df).withColumns(feature_exprs).drop(*temp_cols)
        )


def has_team_records(matches_df: DataFrame) -> bool:
    return set(RECORD_COLUMNS) <= set(matches_df.columns)


def with_team_records(matches_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the `RECORD_COLUMNS`, from which encodings can be computed for any smoothing weight."""
    return _attach_records(
        matches_df,
        _team_records(train_df).select(
            "side", "team", F.struct(*COUNTS).alias("record")
        ),
    )


def with_team_records_before(
    matches_df: DataFrame, seasons: Sequence[int]
) -> DataFrame:
    """Add the `RECORD_COLUMNS` as maps from each of `seasons` to the record in all labelled matches before it."""
    history_df = (
        _team_records(matches_df.filter("result IS NOT NULL"), ["season"])
        .withColumn("until", F.explode(F.lit(list(seasons)).cast("array<int>")))
        .filter("season < until")
        .groupBy("side", "team", "until")
        .agg(F.struct(*[F.sum(name).alias(name) for name in COUNTS]).alias("record"))
    )
    records_by_season = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("until", "record")))
    )
    return _attach_records(
        matches_df,
        history_df.groupBy("side", "team").agg(records_by_season.alias("record")),
    )


def _attach_records(matches_df: DataFrame, records_df: DataFrame) -> DataFrame:
    records_df = materialize(records_df)
    joined_df = named_df = with_named_teams(matches_df)
    for side, name in zip(SIDES, RECORD_COLUMNS):
        side_df = records_df.filter(F.col("side") == side).selectExpr(
            f"team AS teams_{side}", f"record AS {name}"
        )
        joined_df = (
            Lookup.of(side_df, [f"teams_{side}"]).expecting(named_df).attach(joined_df)
        )
    return joined_df


def _team_records(train_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    is_win = F.expr(f"result = if(is_home = 1, {HOME_WIN}, {AWAY_WIN})")
    return (
        fill_missing_team_names(train_df, [*by, "result"])
        .groupBy(*by, F.expr("if(is_home = 1, 'home', 'away') AS side"), "team")
        .agg(
            F.count("*").alias("played"),
            F.count_if(is_win).alias("wins"),
            F.count_if(F.col("result") == DRAW).alias("draws"),
        )
    )


def _smoothed(
    count_col: str, played_col: str, prior_col: str, smoothing: float
) -> Column:
    return (F.col(count_col) + smoothing * F.col(prior_col)) / (
        F.col(played_col) + smoothing
    )
