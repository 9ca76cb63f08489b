"""Parse CSV text stored in a column. Unlike Spark's CSV reader, these functions allow a different header per file."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that data tools commonly write for missing values.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_LINE = rf"(?!\A\uFEFF|\r?\n|\z){_CELL}(?:,{_CELL})*+"


def extract_csv_header(text: Column | str) -> Column:
    """Return the first non-empty line without its byte order mark, or null if there is no such line."""
    return F.regexp_substr(text, F.lit(_LINE))


def extract_csv_records(text: Column | str) -> Column:
    """Return the records after the header, skipping empty lines. Quoted fields may contain line breaks."""
    return F.slice(F.regexp_extract_all(text, F.lit(_LINE), 0), 2, F.octet_length(text))


def parse_csv_fields(line: Column) -> Column:
    """Split a header or record into unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CELL}),"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def null_if_token(cell: Column) -> Column:
    """Replace empty strings and exact matches of `NULL_TOKENS` with null."""
    return F.when(~cell.isin(*NULL_TOKENS), cell)


def _unquote(cell: Column) -> Column:
    unquoted = F.regexp_replace(cell, rf'\A"({_QUOTED_TEXT})"', "$1")
    return F.when(
        cell.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
