"""Join a lookup table of any size to a large, possibly skewed DataFrame using a broadcast or salted join."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from formbook.functions.text import column
from formbook.operators.skew import hot_key_condition
from formbook.runtime import materialize, single_row, shuffle_parallelism
from formbook.settings import MAX_BROADCAST_BYTES

MAX_SALTS = 4096


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is unique on the join keys `on`, or has exactly one row if there are no keys."""

    table: DataFrame
    on: tuple[str, ...]
    is_small: bool
    constants: tuple[Column, ...] = ()
    """Literal columns holding the single row of a lookup without join keys."""
    is_hot: Column | None = None
    """Condition identifying hot keys in the DataFrame to be joined, if already known."""

    @classmethod
    def of(cls, table: DataFrame, on: Sequence[str]) -> "Lookup":
        """Create a lookup and estimate its size. The table should be cheap to rescan, such as a stored one."""
        spark = table.sparkSession
        if not on:
            row = table.first()
            constants = tuple(
                F.lit(row[name]).cast(dtype).alias(name) for name, dtype in table.dtypes
            )
            return cls(
                single_row(spark, *constants), (), is_small=True, constants=constants
            )
        row_size_sql = " + ".join(
            _cell_size_sql(f"`{field.name}`", field.dataType) for field in table.schema
        )
        size_bytes = table.selectExpr(f"sum({row_size_sql})").first()[0] or 0
        return cls(
            table, tuple(on), is_small=size_bytes <= MAX_BROADCAST_BYTES.read(spark)
        )

    @classmethod
    def compute(cls, table: DataFrame, on: Sequence[str]) -> "Lookup":
        """Create a lookup from a derived table, evaluating the table only once."""
        return cls.of(materialize(table) if on else table, on)

    def view(self, table: DataFrame, on: Sequence[str] | None = None) -> "Lookup":
        """Reuse the size estimate for a keyed table of similar size, such as a renamed or filtered copy."""
        return (
            replace(self, table=table)
            if on is None
            else Lookup(table, tuple(on), self.is_small)
        )

    def expecting(self, df: DataFrame) -> "Lookup":
        """Detect hot keys in `df`, so that `attach` need not sample a more expensive DataFrame with the same keys."""
        return (
            self
            if self.is_small
            else replace(self, is_hot=hot_key_condition(df, self.on))
        )

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Left, inner or anti join `df` to the lookup. Small lookups are broadcast; others use a salted join."""
        if not self.on:
            return df.select("*", *self.constants)
        if self.is_small:
            return df.join(F.broadcast(self.table), list(self.on), how)
        is_hot = hot_key_condition(df, self.on) if self.is_hot is None else self.is_hot
        return _salted_join(df, self.table, self.on, is_hot, how)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], is_hot: Column, how: str
) -> DataFrame:
    """Join with hot keys salted across tasks, replicating their lookup rows for each salt value.

    The salt is derived from a row's partition ID and leading columns, so it is stable across task retries.
    Hashing all columns would prevent column pruning and would not distribute identical rows.
    """
    leading_cols = [
        column(name)
        for name, dtype in df.dtypes
        if name not in on and "map<" not in dtype
    ][:2]
    n_salts = F.when(
        is_hot, min(MAX_SALTS, 4 * shuffle_parallelism(df.sparkSession))
    ).otherwise(1)
    # Equal join keys only hash to the same value if they have the same type on both sides.
    lookup_df = lookup_df.withColumns(
        {name: F.col(name).try_cast(df.schema[name].dataType) for name in on}
    )
    return (
        df.withColumn(
            "_salt", F.pmod(F.hash(F.spark_partition_id(), *leading_cols), n_salts)
        )
        .join(
            lookup_df.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))),
            [*on, "_salt"],
            how,
        )
        .drop("_salt")
    )


def _cell_size_sql(value_sql: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes."""
    if isinstance(dtype, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "16L",
                *[
                    _cell_size_sql(f"{value_sql}.`{field.name}`", field.dataType)
                    for field in dtype
                ],
            ]
        )
    if isinstance(dtype, ArrayType):
        item_size_sql = _cell_size_sql("item", dtype.elementType)
        return f"24L + coalesce(aggregate({value_sql}, 0L, (total, item) -> total + {item_size_sql}), 0)"
    if isinstance(dtype, MapType):
        keys_size_sql = _cell_size_sql(
            f"map_keys({value_sql})", ArrayType(dtype.keyType)
        )
        return f"{keys_size_sql} + {_cell_size_sql(f'map_values({value_sql})', ArrayType(dtype.valueType))}"
    return "8L"
