"""Repair the outcome percentages of scraped rows."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from formbook.errors import require_columns
from formbook.operators.chances import REPAIR_REASONS, apply_repairs, with_repairs
from formbook.operators.dedupe import FILE_AND_LINE
from formbook.runtime import repartition_if_needed
from formbook.schema import CHANCE_OUTCOMES
from formbook.sources.csv_files import safe_folder_name
from formbook.sources.output import Output


def clean_files(df: DataFrame, output: Output) -> DataFrame:
    """Return the rows with outcome percentages repaired to sum to 100, and the ``reason`` for each repair.

    Writes ``report.json`` and ``cleaned``: CSV partitioned by source file, with all other values unchanged and
    names the merge job recognizes as season files. Each task writes its part of a file in line order.
    """
    require_columns(df, FILE_AND_LINE, "the table of scraped rows")
    cleaned, observation = repair_and_count(repartition_if_needed(df, "source_file"))
    file_name = F.concat(
        F.regexp_replace("source_file", r"\.csv\z", ""), F.lit("_clean.csv")
    )
    output_df = (
        cleaned.drop("reason")
        .withColumn("file", file_name)
        .withColumn("file", safe_folder_name(F.col("file")))
    )
    output.csv_folders("cleaned", output_df, by="file", order_by="line_no")
    write_repair_report(observation, output)
    return apply_repairs(with_repairs(df))


def repair_and_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the repaired rows and an `Observation` that collects repair metrics when they are written."""
    null_counts = [
        F.expr(f"count_if(before_{outcome} IS NULL) AS {outcome}")
        for outcome in CHANCE_OUTCOMES
    ]
    reason_counts = [
        F.count_if(F.col("reason") == reason).alias(reason) for reason in REPAIR_REASONS
    ]
    observation = Observation()
    return (
        apply_repairs(
            with_repairs(df).observe(
                observation, F.count("*").alias("rows"), *null_counts, *reason_counts
            )
        ),
        observation,
    )


def write_repair_report(observation: Observation, output: Output) -> None:
    """Report counts of missing values and repaired rows. Call this after the rows have been written."""
    counts = observation.get
    changed_by_reason = {
        reason: counts[reason] for reason in REPAIR_REASONS if counts[reason]
    }
    output.report(
        {
            "rows": counts["rows"],
            "missing_before": {outcome: counts[outcome] for outcome in CHANCE_OUTCOMES},
            "rows_changed": sum(changed_by_reason.values()),
            "changed_by_reason": changed_by_reason,
        }
    )
