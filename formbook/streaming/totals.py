"""Streams that maintain running totals. Late rows update the totals for their event-time period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.operators.chances import apply_repairs, repair_reason_label, with_repairs
from formbook.operators.dedupe import FILE_AND_LINE
from formbook.operators.forecasts import build_results_lookup, with_results
from formbook.runtime import materialize, repartition_if_needed
from formbook.schema import CHANCE_OUTCOMES
from formbook.sources.output import Output
from formbook.streaming.sink import MicroBatch, StreamingTable, start_upsert_stream


def stream_chance_repairs(
    df: DataFrame, output: Output, interval: str | None = None
) -> StreamingTable:
    """Append repaired rows to ``cleaned``, and maintain their count and mean chances per day and reason."""
    key_cols = ["scrape_day", "reason"]

    def aggregate_totals(partials: DataFrame) -> DataFrame:
        totals = _sum_by_key(
            partials,
            key_cols,
            ["n_rows", *[f"sum_{outcome}" for outcome in CHANCE_OUTCOMES]],
        )
        return totals.selectExpr(
            "*",
            *[
                f"sum_{outcome} / n_rows AS mean_{outcome}"
                for outcome in CHANCE_OUTCOMES
            ],
        )

    def clean_batch(batch: MicroBatch) -> DataFrame:
        cleaned = batch.append(
            "cleaned",
            apply_repairs(
                with_repairs(repartition_if_needed(batch.rows, *FILE_AND_LINE))
            ),
        )
        return aggregate_totals(
            cleaned.select(
                F.col("scraped_at").cast("date").alias("scrape_day"),
                repair_reason_label(),
                F.lit(1).alias("n_rows"),
                *[
                    F.col(f"chances_{outcome}").alias(f"sum_{outcome}")
                    for outcome in CHANCE_OUTCOMES
                ],
            )
        )

    return start_upsert_stream(
        df, output, key_cols, clean_batch, aggregate_totals, interval
    )


def follow_forecast_accuracy(
    forecasts: DataFrame,
    matches: DataFrame,
    output: Output,
    interval: str | None = None,
) -> StreamingTable:
    """Maintain each forecaster's weekly accuracy against the stored `matches`."""
    key_cols = ["forecaster", "week_start"]
    results_lookup = build_results_lookup(matches)

    def aggregate_totals(partials: DataFrame) -> DataFrame:
        totals = _sum_by_key(partials, key_cols, ["n_forecasts", "scored", "hits"])
        return totals.withColumn("accuracy", F.try_divide("hits", "scored"))

    def score_batch(batch: MicroBatch) -> DataFrame:
        return aggregate_totals(
            with_results(materialize(batch.rows), results_lookup).selectExpr(
                "forecaster",
                "trunc(date(made_at), 'week') AS week_start",
                "1 AS n_forecasts",
                "if(correct IS NULL, 0, 1) AS scored",
                "if(correct, 1, 0) AS hits",
            )
        )

    return start_upsert_stream(
        _deduplicate_stream(forecasts),
        output,
        key_cols,
        score_batch,
        aggregate_totals,
        interval,
    )


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row only in the batch where it first appears, however late its duplicates arrive.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle. In a stream,
    ``current_timestamp`` is the batch timestamp, which is stable across replays.
    """
    timestamped = stream.withColumn("batch_time", F.current_timestamp())
    flagged = timestamped.groupBy(*stream.columns).agg(
        F.expr("min(batch_time) = max(batch_time) AS is_first")
    )
    return flagged.filter("is_first").drop("is_first")


def _sum_by_key(df: DataFrame, key_cols: list[str], sum_cols: list[str]) -> DataFrame:
    return df.groupBy(*key_cols).agg(*[F.sum(name).alias(name) for name in sum_cols])
