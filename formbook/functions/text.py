"""Parse ids and numbers from scraped text. Malformed values return null instead of raising an error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_PADDING = r"\p{IsWhite_Space}*+"
_INTEGER = r"[+-]?+[0-9]++"
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def null_if_not_finite(number: Column) -> Column:
    """Replace NaN and infinite values with null.

    Infinity minus itself is NaN. Unlike a ``when``, this lets Spark evaluate an expensive `number` only once.
    """
    return F.nanvl(number + (number - number), F.lit(None))


def text_key(text: Column | str) -> Column:
    """Normalize a string key by trimming it and replacing an empty result with null."""
    return null_if_empty(trim(text))


def numeric_key(text: Column | str) -> Column:
    """Parse an id of 1 to 18 digits as a bigint. Also accepts values like ``7.0``, as written by spreadsheets."""
    return null_if_empty(_extract_full_match(text, r"([0-9]{1,18})(?:\.0*+)?+")).cast(
        "bigint"
    )


def parse_decimal(text: Column | str) -> Column:
    """Parse a finite ASCII decimal with an optional sign, decimal point and exponent.

    A plain cast would also accept ``12d``, ``0x1p3`` and ``inf``.
    """
    return null_if_not_finite(
        _extract_full_match(text, f"({_DECIMAL})").try_cast("double")
    )


def stat_number(text: Column | str) -> Column:
    """Parse a statistic as a double, ignoring percent signs."""
    return parse_decimal(_strip_percent(text))


def is_integer(text: Column | str) -> Column:
    """Check whether a statistic contains only digits and an optional sign, ignoring percent signs."""
    return _strip_percent(text).rlike(rf"\A{_PADDING}{_INTEGER}{_PADDING}\z")


def is_number(text: Column) -> Column:
    """Check whether `stat_number` can parse a value. A regex fast path skips the cast for short, plain decimals."""
    return text.rlike(r"\A[0-9]{1,18}\.[0-9]++\z") | stat_number(text).isNotNull()


def percent_number(text: Column | str) -> Column:
    """Parse a scraped percentage after removing everything except digits, decimal points and minus signs."""
    return null_if_not_finite(
        F.regexp_replace(text, r"[^0-9.\-]+", "").try_cast("double")
    )


def column_as_double(df: DataFrame, name: str) -> Column:
    """Convert a numeric or string column of `df` to finite doubles."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, IntegralType):
        return column(name).cast("double")
    if isinstance(data_type, NumericType):
        return null_if_not_finite(column(name).cast("double"))
    return stat_number(column(name))


def column_as_id(df: DataFrame, name: str) -> Column:
    """Convert a numeric or string id column of `df` to bigint."""
    if isinstance(df.schema[name].dataType, NumericType):
        return column(name).try_cast("bigint")
    return numeric_key(column(name))


def _strip_percent(text: Column | str) -> Column:
    return F.replace(text, F.lit("%"))


def _extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the first capture group if the trimmed text fully matches `pattern`, otherwise an empty string."""
    return F.regexp_extract(text, rf"\A{_PADDING}{pattern}{_PADDING}\z", 1)
