"""A merge-on-read Parquet table that supports upserts without full rewrites or full scans.

Each commit writes its own folder, partitioned by a hash of the first key column. Readers resolve the latest
row per key and prune to the partitions of the requested keys. An interrupted commit leaves the table
unchanged. Once enough layers accumulate, the newest are compacted into a snapshot; an older, larger layer is
included only when their combined size is comparable to its own.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formbook.errors import InputError
from formbook.operators.dedupe import deduplicate_by_key
from formbook.operators.lookup import Lookup
from formbook.runtime import materialize
from formbook.sources import files
from formbook.sources.output import Output

MAX_BUCKETS = 1 << 17
# Row count at which a layer gets two buckets. The bucket count doubles with every 4x increase in rows.
ROWS_FOR_TWO_BUCKETS = 256


class Layer(NamedTuple):
    """Metadata for one commit or snapshot folder."""

    kind: str
    version: int
    n_rows: int

    @property
    def n_buckets(self) -> int:
        """The bucket count: a power of two, so each bucket of a larger layer maps to one bucket of a smaller one."""
        return min(
            1 << math.isqrt(self.n_rows // ROWS_FOR_TWO_BUCKETS).bit_length(),
            MAX_BUCKETS,
        )


@dataclass(frozen=True)
class KeyedTable:
    """A versioned, single-writer table. Older versions are retained for concurrent readers."""

    output: Output
    key: Sequence[str]
    commits_per_snapshot: int = 16

    def version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        return max(self._finished(), default=None)

    def holds(self, version: int) -> bool:
        """Return whether `version` is already committed, e.g. when a stream replays its last batch."""
        latest = self.version()
        return latest is not None and latest >= version

    def count(self) -> int:
        """Return the number of keys. No scan is needed if every commit supplied `n_added`."""
        n_keys = self._state()["n_keys"]
        return self.read().count() if n_keys is None else n_keys

    def commit(
        self,
        df: DataFrame,
        version: int,
        removed: DataFrame | None = None,
        n_added: int | None = None,
    ) -> None:
        """Upsert `df` and delete the `removed` keys. `version` must be greater than all earlier versions.

        Keys must be unique within the commit. `n_added` is the net change in the key count, if known.
        """
        if self.holds(version):
            raise InputError(f"{self.output.folder} already holds version {version}")
        changes = df.withColumn("_removed", F.lit(False))
        if removed is not None:
            changes = changes.unionByName(
                removed.withColumn("_removed", F.lit(True)), allowMissingColumns=True
            )
        prev_state = None if self.version() is None else self._state()
        # Key types must match across layers for equal keys to have the same hash.
        schema = (
            StructType.fromJson(prev_state["schema"])
            if prev_state
            else changes.schema.toNullable()
        )
        changes = materialize(changes.to(schema))
        layers = [
            *map(Layer._make, prev_state["layers"] if prev_state else []),
            Layer("commits", version, changes.count()),
        ]
        self._write(layers[-1], changes)
        if prev_state is None:
            n_keys = layers[-1].n_rows if removed is None else None
        else:
            n_keys = (
                None
                if None in (prev_state["n_keys"], n_added)
                else prev_state["n_keys"] + n_added
            )
        if len(layers) > self.commits_per_snapshot:
            layers = self._merge_newest(layers, schema)
        state = {"layers": layers, "n_keys": n_keys, "schema": schema.jsonValue()}
        self.output.within("states").json(f"{version}.json", state)
        files.write_text(
            self.output.spark, self.output.path(f"states/_finished/{version}"), ""
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        layers, schema = self._layers()
        return _drop_tombstones(
            self._newest([self._scan(layer, schema) for layer in layers])
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `keys_df`. Only the first key column is required."""
        layers, schema = self._layers()
        join_keys = [name for name in self.key if name in keys_df.columns]
        lookup = Lookup.compute(
            keys_df.select(
                [F.col(name).cast(schema[name].dataType) for name in join_keys]
            ).distinct(),
            join_keys,
        )
        bucket_col = self._bucket(max(layer.n_buckets for layer in layers))
        buckets = [
            bucket for (bucket,) in lookup.table.select(bucket_col).distinct().collect()
        ]
        matched_dfs = [
            lookup.attach(self._scan(layer, schema, buckets), "inner")
            for layer in layers
        ]
        return _drop_tombstones(self._newest(matched_dfs).select(schema.names))

    def changes_after(self, version: int) -> DataFrame:
        """Return the current row for each key upserted after `version`."""
        _, schema = self._layers()
        scans = [
            self._scan(Layer("commits", v, 0), schema)
            for v in self._finished()
            if v > version
        ]
        return _drop_tombstones(self._newest(scans)) if scans else self.read().limit(0)

    def _merge_newest(self, layers: list[Layer], schema: StructType) -> list[Layer]:
        start = len(layers) - 2
        while start and layers[start - 1].n_rows <= 2 * sum(
            layer.n_rows for layer in layers[start:]
        ):
            start -= 1
        merged_df = self._newest(
            [self._scan(layer, schema) for layer in layers[start:]]
        )
        merged_df = materialize(
            merged_df if start else merged_df.filter("NOT _removed")
        )
        snapshot = Layer("snapshots", layers[-1].version, merged_df.count())
        self._write(snapshot, merged_df)
        return [*layers[:start], snapshot]

    def _newest(self, scans: Sequence[DataFrame]) -> DataFrame:
        """Return the latest row per key. The oldest layer is the largest, so it is anti-joined, not aggregated."""
        base_df = scans[0].drop("_version")
        if len(scans) == 1:
            return base_df
        updates_df = reduce(DataFrame.unionByName, scans[1:])
        updates_df = (
            self._latest_versions(updates_df) if len(scans) > 2 else updates_df
        ).drop("_version")
        return (
            base_df.join(updates_df, list(self.key), "left_anti")
            .unionByName(updates_df)
            .select(base_df.columns)
        )

    def _latest_versions(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, self.key, [-F.col("_version")])

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key[0]), n_buckets).cast("int")

    def _scan(
        self, layer: Layer, schema: StructType, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        path = self.output.path(f"{layer.kind}/version={layer.version}")
        df = self.output.spark.read.schema(
            StructType([*schema]).add("_bucket", "integer")
        ).parquet(path)
        if buckets is not None:
            bucket_ids = sorted({-1, *[bucket % layer.n_buckets for bucket in buckets]})
            df = df.filter(f"_bucket IN ({', '.join(map(str, bucket_ids))})")
        return df.drop("_bucket").withColumn("_version", F.lit(layer.version))

    def _write(self, layer: Layer, df: DataFrame) -> None:
        path = self.output.within(layer.kind).claim(f"version={layer.version}")
        bucketed = df.withColumn("_bucket", self._bucket(layer.n_buckets)).hint(
            "rebalance", "_bucket"
        )
        bucketed.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy("_bucket").parquet(path)

    def _layers(self) -> tuple[list[Layer], StructType]:
        state = self._state()
        return list(map(Layer._make, state["layers"])), StructType.fromJson(
            state["schema"]
        )

    def _state(self) -> dict[str, Any]:
        if (version := self.version()) is None:
            raise InputError(f"no table at {self.output.folder}")
        return self.output.within("states").read_json(f"{version}.json")

    def _finished(self) -> list[int]:
        """List the versions that have a commit marker, which is written only after the data and state."""
        return sorted(
            map(
                int,
                files.list_names(
                    self.output.spark, self.output.path("states/_finished")
                ),
            )
        )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter("NOT _removed").drop("_removed")
