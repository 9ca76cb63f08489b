"""Maintain each team's current form from a stream of played matches that may arrive out of order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.operators.form import RATE_FLAGS
from formbook.operators.sides import side_order, fill_missing_team_names
from formbook.schema import TEAM_STATS
from formbook.sources.output import Output
from formbook.streaming.sink import MicroBatch, StreamingTable, start_upsert_stream

# Maps each output metric to the side column it averages.
MEASURES = {**{stat: stat for stat in TEAM_STATS}, **RATE_FLAGS}


def follow_team_form(
    matches: DataFrame,
    output: Output,
    interval: str | None = None,
    window_size: int = 5,
) -> StreamingTable:
    """Maintain rolling means over each team's last `window_size` sides. Each batch upserts the changed teams.

    A team's state holds its side count and its ``recent`` sides, newest first. Each task keeps only the
    latest sides per team before the shuffle, so teams with many matches don't cause skew.
    """
    match_order, is_away = side_order()

    def with_means(teams: DataFrame) -> DataFrame:
        means = {
            f"{name}_last{window_size}": _array_mean(f"recent.{source}")
            for name, source in MEASURES.items()
        }
        return teams.withColumns(
            {"last_match_id": F.expr("recent[0].match_id"), **means}
        )

    def aggregate_batch(batch: MicroBatch) -> DataFrame:
        sides = fill_missing_team_names(batch.rows)
        recency_window = Window.partitionBy("team").orderBy(
            match_order.desc(), is_away.desc()
        )
        side_struct = F.struct(
            match_order, is_away.alias("is_away"), *MEASURES.values()
        )
        recent = (
            sides.withColumn("age", F.row_number().over(recency_window))
            .filter(F.col("age") <= window_size)
            .groupBy("team")
            .agg(F.sort_array(F.collect_list(side_struct), asc=False).alias("recent"))
        )
        return with_means(
            sides.groupBy("team")
            .agg(F.count("*").alias("n_sides"))
            .join(recent, "team")
        )

    def merge_states(states: DataFrame) -> DataFrame:
        recent = F.slice(
            F.sort_array(F.flatten(F.collect_list("recent")), asc=False), 1, window_size
        )
        return with_means(
            states.groupBy("team").agg(
                F.sum("n_sides").alias("n_sides"), recent.alias("recent")
            )
        )

    return start_upsert_stream(
        matches, output, ["team"], aggregate_batch, merge_states, interval
    )


def _array_mean(array_col: str) -> Column:
    """Return the mean of an array's non-null values, or null if there are none."""
    non_null = F.array_compact(array_col)
    return F.try_divide(
        F.aggregate(non_null, F.lit(0.0), lambda acc, x: acc + x), F.size(non_null)
    )
