"""Run resumable pipelines that turn scraped rows, season files or stored pages into training sets or a model.

Each stage writes to its own folder and passes its ``matches`` table downstream. It records its run id in
``stage.json``, alongside its input's run id, only after all output is written; the first stage identifies its input
by a fingerprint of the source files. A restart skips only completed stages whose input is unchanged, so it
never reads partial or stale output.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.errors import InputError, require_columns
from formbook.functions.text import numeric_key, stat_number
from formbook.jobs.clean import repair_and_count, write_repair_report
from formbook.jobs.encode import encode_matches
from formbook.jobs.extract import extract_matches
from formbook.jobs.features import add_form_features
from formbook.jobs.merge import merge_season_files, write_merge
from formbook.jobs.split import separate_splits, store_split_table, write_splits
from formbook.jobs.train import train_softmax
from formbook.models.data import TrainingData
from formbook.models.softmax import SOFTMAX_INPUTS
from formbook.operators.dedupe import FILE_AND_LINE, match_versions
from formbook.operators.form import DEFAULT_FORM_SETTINGS
from formbook.runtime import materialize, repartition_if_needed
from formbook.schema import RAW_MATCH_COLUMNS, TEAM_STAT_COLUMNS, STAT_COLUMNS, TRAIN
from formbook.sources.files import fingerprint
from formbook.sources.output import Output
from formbook.sources.tables import read_stored

log = logging.getLogger(__name__)

STAGE_METADATA_FILE = "stage.json"
# A match extracted from pages is identified by its raw id on the site and the league season that lists it.
PAGE_ORIGIN_COLUMNS = ("page_match_id", "listed_in")


@dataclass(frozen=True)
class Stage:
    name: str
    run: Callable[[Any, Output], Any]
    """Receives the previous stage's table, or the workflow's source, and validates its columns."""
    table: str = "matches"
    """Name of the output table that the next stage reads."""


def run_stages(
    stages: Sequence[Stage],
    read_source: Callable[[], Any],
    output: Output,
    only: str | None = None,
    source_paths: Sequence[str] = (),
) -> DataFrame:
    """Run the incomplete stages, or rerun the one named by `only`, and return the last one's output table.

    Rerunning a stage invalidates all downstream stages. Any change to the files at `source_paths` invalidates them all.
    """
    stage_names = [stage.name for stage in stages]
    if only is not None and only not in stage_names:
        raise InputError(
            f"there is no stage {only}; choose from {', '.join(stage_names)}"
        )

    read_input = read_source
    input_id = fingerprint(output.spark, source_paths) if source_paths else None
    for stage in stages[: stage_names.index(only) + 1] if only else stages:
        stage_output = output.within(stage.name)
        run_id = (
            None
            if stage.name == only
            else _get_completed_run_id(stage_output, input_id)
        )
        if run_id:
            log.info("stage %s is finished already", stage.name)
        elif only not in (None, stage.name):
            raise InputError(
                f"stage {only} needs stage {stage.name}, which is not finished"
            )
        else:
            stage_input = read_input()
            # Stages scan their input several times, so materialize CSV input to avoid reparsing it on each pass.
            if stage is not stages[0] and output.table_format == "csv":
                stage_input = materialize(stage_input)
            stage_output.json(
                STAGE_METADATA_FILE, {"run_id": None, "input_id": input_id}
            )
            stage.run(stage_input, stage_output)
            run_id = uuid.uuid4().hex
            stage_output.json(
                STAGE_METADATA_FILE, {"run_id": run_id, "input_id": input_id}
            )
        read_input = partial(
            read_stored,
            output.spark,
            stage_output.path(stage.table),
            f"the output of stage {stage.name}",
        )
        input_id = run_id
    return read_input()


def _get_completed_run_id(stage_output: Output, input_id: str | None) -> str | None:
    try:
        metadata = stage_output.read_json(STAGE_METADATA_FILE)
    except (InputError, json.JSONDecodeError):
        return None
    return metadata["run_id"] if metadata["input_id"] == input_id else None


def _extract(pages: Sequence[DataFrame], output: Output) -> None:
    origin_columns = dict(
        zip(
            PAGE_ORIGIN_COLUMNS,
            (F.col("match_id"), F.concat_ws("/", "league", "season")),
        )
    )
    output.table("rows", extract_matches(*pages, output).withColumns(origin_columns))


def _clean(origin: Sequence[str], rows: DataFrame, output: Output) -> None:
    require_columns(rows, ["match_id", *origin], "the table of scraped rows")
    cleaned, counts = repair_and_count(repartition_if_needed(rows, *origin))
    output.table("matches", cleaned)
    write_repair_report(counts, output)


def _merge(
    origin: Sequence[str], listed_by: str, cleaned: DataFrame, output: Output
) -> None:
    require_columns(cleaned, [*origin, *RAW_MATCH_COLUMNS], "the cleaned table")
    versions = match_versions(
        cleaned.select(*origin, *RAW_MATCH_COLUMNS), origin, numeric_key, is_stored=True
    )
    write_merge(versions, origin, output, cleaned.select(listed_by).distinct())


def _encode(merged: DataFrame, output: Output) -> None:
    require_columns(merged, RAW_MATCH_COLUMNS, "the merged table")
    encode_matches(
        merged.withColumns({name: stat_number(name) for name in TEAM_STAT_COLUMNS}),
        output,
    )


def _encode_records(merged: DataFrame, output: Output) -> None:
    columns = ("source_file", "season", *RAW_MATCH_COLUMNS, "result")
    require_columns(merged, columns, "the merged table")
    encode_matches(
        merged.select(*columns).withColumns(
            {name: stat_number(name) for name in STAT_COLUMNS}
        ),
        output,
    )


def _split(
    write: Callable[[DataFrame, Output], DataFrame], features: DataFrame, output: Output
) -> None:
    require_columns(
        features, DEFAULT_FORM_SETTINGS.feature_columns, "the feature table"
    )
    write(features, output)


def _train(split: DataFrame, output: Output) -> None:
    train_softmax(TrainingData.of(separate_splits(split), SOFTMAX_INPUTS), output)


_FEATURES = Stage("features", add_form_features)
_TO_SPLITS = (
    Stage("encode", _encode),
    _FEATURES,
    Stage("split", partial(_split, store_split_table)),
)

# The source is a table of season files loaded by `read_file_folder`. The last stage writes the three splits as CSV.
FROM_SEASON_FILES = (
    Stage("merge", partial(merge_season_files, for_training=True)),
    Stage("encode", _encode_records),
    _FEATURES,
    Stage("split", partial(_split, write_splits), table=TRAIN),
)

# The source is the table of scraped rows.
FROM_SCRAPED_ROWS = (
    Stage("clean", partial(_clean, FILE_AND_LINE)),
    Stage("merge", partial(_merge, FILE_AND_LINE, "source_file")),
    *_TO_SPLITS,
)

# The source is the league, team and match page tables.
FROM_PAGES = (
    Stage("extract", _extract, table="rows"),
    Stage("clean", partial(_clean, PAGE_ORIGIN_COLUMNS)),
    Stage("merge", partial(_merge, PAGE_ORIGIN_COLUMNS, "listed_in")),
    *_TO_SPLITS,
    Stage("train", _train, table="predictions"),
)
