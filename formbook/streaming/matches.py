"""Streams that maintain one row per match. They use no watermark, so late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.operators.crawl import (
    MATCH_URL,
    latest_fetch_first,
    parse_match_pages,
    standard_bar_columns,
)
from formbook.operators.dedupe import (
    deduplicate_by_key,
    get_first_seen_rows,
    keep_most_complete,
    rows_without_id,
)
from formbook.operators.season_files import (
    FILE_AND_RECORD,
    parse_match_records,
    split_season_files,
)
from formbook.runtime import materialize
from formbook.sources.output import Output
from formbook.streaming.sink import MicroBatch, StreamingTable, start_upsert_stream


def follow_match_pages(
    pages: DataFrame, output: Output, interval: str | None = None
) -> StreamingTable:
    """Upsert each match's statistics from its latest usable page. Later failed fetches don't overwrite them.

    Pages without a match URL or a stats block are quarantined in ``unusable_pages``.
    """

    def keep_latest(df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, ["match_id"], [latest_fetch_first()])

    def extract_stats(batch: MicroBatch) -> DataFrame:
        reject_reason = (
            F.when(~F.col("url").startswith(MATCH_URL), "other_url")
            .when(F.col("failed"), "failed")
            .when(F.isnull("bars"), "no_data")
        )
        parsed = materialize(
            parse_match_pages(batch.rows).withColumn("reason", reject_reason)
        )
        batch.append(
            "unusable_pages",
            parsed.filter("reason IS NOT NULL").drop("bars", "n_records", "failed"),
        )
        match_id = F.substr("url", F.lit(len(MATCH_URL) + 1)).alias("match_id")
        return keep_latest(
            parsed.filter("reason IS NULL").select(
                match_id, "page_id", *standard_bar_columns()
            )
        )

    return start_upsert_stream(
        pages, output, ["match_id"], extract_stats, keep_latest, interval
    )


def stream_season_files(
    files_df: DataFrame, output: Output, interval: str | None = None
) -> StreamingTable:
    """Upsert the most complete record per match from season files. Records with no id go to ``without_id``."""

    def deduplicate(records: DataFrame) -> DataFrame:
        return keep_most_complete(records, FILE_AND_RECORD)

    def parse_batch(batch: MicroBatch) -> DataFrame:
        records = materialize(parse_match_records(split_season_files(batch.rows)))
        batch.append("without_id", rows_without_id(records))
        return deduplicate(records)

    return start_upsert_stream(
        files_df, output, ["match_id"], parse_batch, deduplicate, interval
    )


def stream_earliest_records(
    df: DataFrame, output: Output, interval: str | None = None
) -> StreamingTable:
    """Keep the earliest scraped row per match, regardless of arrival order, and count its ``sightings``."""
    return start_upsert_stream(
        get_first_seen_rows(df),
        output,
        ["match_id"],
        lambda batch: batch.rows,
        None,
        interval,
    )
