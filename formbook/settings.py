"""Size thresholds that select execution strategies. Set them as Spark config; none drops or changes data."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    key: str
    default: int

    def read(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a lookup table that is broadcast rather than shuffled.
MAX_BROADCAST_BYTES = ConfigLimit("spark.formbook.maxBroadcastBytes", 32 * 1024 * 1024)
# Minimum slice size for a skewed group. Splitting any further isn't worth the overhead.
MIN_SLICE_ROWS = ConfigLimit("spark.formbook.minSliceRows", 1000)
# Maximum group size for computing medians in memory. A task processes up to 128 such groups at once.
MAX_MEDIAN_ROWS = ConfigLimit("spark.formbook.maxMedianRows", 5000)
# Maximum group size for ranking or model fitting in a single task.
MAX_GROUP_ROWS = ConfigLimit("spark.formbook.maxGroupRows", 100_000)
# Maximum number of discovered headers or stat bar titles that get their own columns. Values for less frequent ones
# are stored as JSON in the ``further_cells`` column.
MAX_DISCOVERED_COLUMNS = ConfigLimit("spark.formbook.maxFoundColumns", 2000)
