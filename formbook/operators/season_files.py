"""Parse a table of CSV files (``file_name``, ``csv_text``), using each file's own header.

Headers are treated as data rather than schema: they are resolved per file by column expressions, so one
query plan reads any number of files with any mix of layouts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.csv_text import (
    parse_csv_fields,
    extract_csv_header,
    extract_csv_records,
    null_if_token,
)
from formbook.functions.headers import GOAL_PAIRS, fuzzy_goal_rule, stat_rule
from formbook.functions.outcomes import result_from_score
from formbook.functions.text import parse_decimal, is_integer, is_number, trim
from formbook.operators.match_table import (
    OVERFLOW_COLUMN,
    DiscoveredNames,
    find_most_frequent_names,
)
from formbook.runtime import repartition_if_needed
from formbook.schema import RAW_MATCH_COLUMNS, RESULTS, TEAM_STATS, SIDES

# Matches the name of a cleaned season file; the capture group is the season.
SEASON_FILE_PATTERN = r"(?i)[a-z][_-]?([0-9]{4})(?:[_-]?matches)?[_-]?clean\.csv"
# Columns that downstream jobs require in a season file.
REQUIRED_COLUMNS = (
    "match_id",
    "teams_home",
    "teams_away",
    "chances_home",
    "chances_away",
    "goals_home",
    "goals_away",
)
FILE_AND_RECORD = ("source_file", "record_no")
# Columns that the jobs add to a record. A source column with a conflicting name gets the prefix ``file_``.
RESERVED_NAMES = (
    *FILE_AND_RECORD,
    *(
        "line_no",
        "season",
        "file",
        "reason",
        "other_names",
        "other_cells",
        OVERFLOW_COLUMN,
    ),
    *("copies", "completeness", "kept_file", "kept_line_no", "kept_completeness"),
)
RECORDS_PER_BLOCK = 2000
# A file is a single value of at most 2 GB. With this many tasks per core, other tasks run while it is parsed.
MIN_WAVES_TO_SKIP_REPARTITION = 4


def extract_season(file_name: Column) -> Column:
    """Extract the season from the name of a cleaned season file; return null for any other file."""
    is_season_file = file_name.endswith(".csv") & file_name.rlike(SEASON_FILE_PATTERN)
    return F.when(
        is_season_file, F.regexp_extract(file_name, SEASON_FILE_PATTERN, 1).cast("int")
    )


def split_files(files_df: DataFrame) -> DataFrame:
    """Split each file into ``source_file``, ``season``, trimmed lowercase ``headers`` and unparsed ``records``."""
    headers = F.transform(
        parse_csv_fields(F.col("header")), lambda header: F.lower(trim(header))
    )
    return files_df.withColumn("header", extract_csv_header("csv_text")).select(
        F.col("file_name").alias("source_file"),
        extract_season(F.col("file_name")).alias("season"),
        F.coalesce(headers, F.array()).alias("headers"),
        extract_csv_records("csv_text").alias("records"),
    )


def split_season_files(files_df: DataFrame) -> DataFrame:
    """Apply `split_files` and keep only the cleaned season files, identified by file name."""
    return split_files(files_df).filter("season IS NOT NULL")


def column_names() -> Column:
    """Convert a file's ``headers`` to column names, replacing spaces with underscores."""
    return F.transform(
        "headers", lambda header: F.replace(header, F.lit(" "), F.lit("_"))
    )


def explode_records(
    split_files_df: DataFrame, keep_empty_files: bool = False
) -> DataFrame:
    """Explode ``records`` into one row each, with its ``record_no`` and ``cells``; missing values are null.

    Each file is first split into blocks of records, so that a large file can be distributed across tasks. With
    `keep_empty_files`, a file without records produces one row in which both columns are null.
    """
    block_starts = F.sequence(
        F.lit(1), F.greatest(F.size("records"), F.lit(1)), F.lit(RECORDS_PER_BLOCK)
    )
    record_blocks = F.transform(
        block_starts, lambda start: F.slice("records", start, RECORDS_PER_BLOCK)
    )
    blocks_df = split_files_df.select(
        "*", F.posexplode(record_blocks).alias("_block", "_records")
    ).drop("records")
    explode_fn = F.posexplode_outer if keep_empty_files else F.posexplode
    return (
        repartition_if_needed(
            blocks_df, "source_file", "_block", waves=MIN_WAVES_TO_SKIP_REPARTITION
        )
        .select("*", explode_fn("_records").alias("_place", "_record"))
        .withColumn(
            "record_no", F.expr(f"bigint(_block) * {RECORDS_PER_BLOCK} + _place + 1")
        )
        .withColumn(
            "cells", F.transform(parse_csv_fields(F.col("_record")), null_if_token)
        )
        .drop("_block", "_records", "_place", "_record")
    )


def parse_match_records(
    split_files_df: DataFrame, with_result: bool = False
) -> DataFrame:
    """Parse each record into string columns with the standard names, using the first of any duplicate headers.

    All remaining headers and their values are kept in the arrays ``other_names`` and ``other_cells``.
    `with_result` adds ``result``, as computed by `result_labels`.
    """
    all_indices = F.transform("names", lambda _, index: index)
    layouts_df = (
        split_files_df.withColumn("names", column_names())
        .withColumn(
            "places",
            F.transform(
                F.lit(list(RAW_MATCH_COLUMNS)), lambda name: _index_of(name, "names")
            ),
        )
        .withColumn("other_places", F.array_except(all_indices, "places"))
        .withColumn(
            "other_names",
            F.transform("other_places", lambda index: F.get("names", index)),
        )
    )
    return (
        _labelled_cells(layouts_df) if with_result else explode_records(layouts_df)
    ).selectExpr(
        "source_file",
        "record_no",
        "season",
        *[
            f"get(cells, places[{index}]) AS {name}"
            for index, name in enumerate(RAW_MATCH_COLUMNS)
        ],
        *(["result"] if with_result else []),
        "other_names",
        "transform(other_places, place -> get(cells, place)) AS other_cells",
    )


def discover_column_names(split_files_df: DataFrame) -> DiscoveredNames:
    """Discover the column names used across the files."""
    return find_most_frequent_names(
        split_files_df.select(F.explode(column_names())), RAW_MATCH_COLUMNS
    )


def with_extra_columns(records_df: DataFrame, discovered: DiscoveredNames) -> DataFrame:
    """Add a column for each non-standard header in `discovered` to the output of `parse_match_records`.

    Values of any remaining headers go to `OVERFLOW_COLUMN`, as a JSON array of ``name`` and ``cell`` pairs.
    """
    extra_columns = {}
    used_names = {*RESERVED_NAMES, *records_df.columns}
    for name in (name for name in discovered.names if name not in RAW_MATCH_COLUMNS):
        alias = name
        while (
            not alias
            or alias in used_names
            or (alias != name and alias in discovered.names)
        ):
            alias = f"file_{alias}"
        extra_columns[alias] = F.get(
            "other_cells", _index_of(F.lit(name), "other_names")
        )
    if not discovered.is_complete:
        cells = F.arrays_zip(
            F.col("other_names").alias("name"), F.col("other_cells").alias("cell")
        )
        overflow_cells = F.filter(
            cells, lambda cell: ~cell["name"].isin(discovered.names)
        )
        extra_columns[OVERFLOW_COLUMN] = F.when(
            F.size(overflow_cells) > 0, F.to_json(overflow_cells)
        )
    return records_df.withColumns(extra_columns).drop("other_names", "other_cells")


def parse_scraped_rows(files_df: DataFrame) -> DataFrame:
    """Parse all ``.csv`` files, regardless of name, into a table of scraped rows, keeping every column."""
    split_files_df = split_files(files_df.filter(F.col("file_name").endswith(".csv")))
    records_df = with_extra_columns(
        parse_match_records(split_files_df), discover_column_names(split_files_df)
    )
    return records_df.withColumnRenamed("record_no", "line_no").drop("season")


def file_catalog(files_df: DataFrame) -> DataFrame:
    """Report whether each file is a season file and, if so, its season, size and missing required columns."""
    is_season_file = F.col("season").isNotNull()
    missing_columns = F.array_join(
        F.array_except(F.lit(list(REQUIRED_COLUMNS)), column_names()), ","
    )
    return split_files(files_df).select(
        F.col("source_file").alias("file_name"),
        is_season_file.alias("qualifies"),
        "season",
        F.when(is_season_file, F.size("headers")).alias("n_columns"),
        F.when(is_season_file, F.size("records").cast("bigint")).alias("n_records"),
        F.when(is_season_file, missing_columns).alias("missing_columns"),
    )


def resolve_stat_headers(split_files_df: DataFrame) -> DataFrame:
    """Resolve the header for each file, stat and side from the known aliases; null if none matches."""
    resolved_headers = [
        F.struct(
            F.lit(stat).alias("stat"),
            F.lit(side).alias("side"),
            stat_rule(stat, side).find_in_array("headers").alias("header"),
        )
        for stat in ("teams", "chances", *TEAM_STATS)
        for side in SIDES
    ]
    return split_files_df.select("source_file", F.inline(F.array(*resolved_headers)))


def result_labels(split_files_df: DataFrame) -> DataFrame:
    """Return each record's ``result`` and ``basis``: a ``given`` column, ``named`` or ``fuzzy`` goals, or ``none``."""
    return _labelled_cells(split_files_df).select(
        "source_file", "record_no", "basis", "result"
    )


def _labelled_cells(split_files_df: DataFrame) -> DataFrame:
    known_pairs = F.array(*[F.lit(list(pair)) for pair in GOAL_PAIRS])
    exact_pair = F.get(
        F.filter(
            known_pairs, lambda pair: F.size(F.array_except(pair, "headers")) == 0
        ),
        0,
    )
    fuzzy_pair = F.array(
        *[fuzzy_goal_rule(side).find_in_array("headers") for side in SIDES]
    )
    basis = (
        F.when(F.array_contains("headers", "result"), "given")
        .when(exact_pair.isNotNull(), "named")
        .when(F.size(F.array_compact(fuzzy_pair)) == 2, "fuzzy")
        .otherwise("none")
    )
    layouts_df = split_files_df.withColumns(
        {
            "basis": basis,
            "result_place": _index_of(F.lit("result"), "headers"),
            "goal_places": F.transform(
                F.coalesce(exact_pair, fuzzy_pair),
                lambda name: _index_of(name, "headers"),
            ),
        }
    )
    parsed_df = explode_records(layouts_df).withColumns(
        {
            "given": parse_decimal(F.expr("get(cells, result_place)")),
            "home": parse_decimal(F.expr("get(cells, goal_places[0])")),
            "away": parse_decimal(F.expr("get(cells, goal_places[1])")),
        }
    )
    given_result = F.when(F.col("given").isin(*RESULTS), F.col("given").cast("int"))
    result = F.when(F.col("basis") == "given", given_result).otherwise(
        result_from_score(F.col("home"), F.col("away"))
    )
    return parsed_df.withColumn("result", result)


def infer_file_column_types(split_files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column in each file: ``empty``, ``integer``, ``decimal`` or ``text``."""
    cells_df = (
        explode_records(split_files_df, keep_empty_files=True)
        .select(
            "source_file",
            "record_no",
            "cells",
            F.posexplode_outer("headers").alias("place", "header"),
        )
        .filter("header IS NOT NULL")
        .selectExpr(
            "source_file",
            "record_no",
            "place + 1 AS column_no",
            "header",
            "get(cells, place) AS cell",
        )
    )
    cell = F.col("cell")
    type_rank = (
        F.when(cell.isNull(), 0)
        .when(is_integer(cell), 1)
        .when(is_number(cell), 2)
        .otherwise(3)
    )
    return cells_df.groupBy("source_file", "column_no", "header").agg(
        F.get(F.lit(["empty", "integer", "decimal", "text"]), F.max(type_rank)).alias(
            "column_type"
        ),
        (F.count_if(cell.contains("%")) > 0).alias("has_percent"),
        (F.count("record_no") - F.count("cell")).alias("n_null"),
    )


def _index_of(name: Column, array_col: str) -> Column:
    """Return the 0-based index of `name` in `array_col`, or -1 if it is absent."""
    return (F.array_position(array_col, name) - 1).cast("int")
