"""A table with one row per key, where upsert and lookup costs scale with the number of keys involved."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, pmod

from porchlight import storage
from porchlight.sinks.snapshot import SnapshotTable
from porchlight.workspace import materialize, materialize_with_count

# Rows per Parquet page. Parquet uses per-page min/max statistics to skip pages that cannot match a filter.
_PAGE_ROWS = 1000
# Maximum keys per filter and per IN list. Spark pushes longer IN lists down to Parquet as a single range.
_MAX_FILTER_KEYS = 1024
_KEYS_PER_LIST = 10
# Each layer has more than this many times the rows of the next newer one, keeping the layer count logarithmic.
_LAYER_GROWTH_FACTOR = 3


class KeyedTable(SnapshotTable):
    """A merge-on-read table with one row per non-null ``key``, where newer layers override older ones.

    A merge writes the upserted rows as a new layer, compacting the newest layers into it while they are of similar
    size. Every layer is bucketed and sorted by key, so reads need no shuffle. The first version has one bucket per
    shuffle partition, and later versions carry that count in their names. Each version's ``_layers.json`` lists the
    older versions it depends on.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, storage.qualify_path(spark, path))
        self._key = key

    def read(self) -> DataFrame:
        return (
            self._overlay(map(self._read, self._layers()))
            if self.exists()
            else super().read()
        )

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows for the keys in ``keys_df``, whose key type must match the table's.

        Small lookups read one page per key. Large lookups join against a table scan without shuffling the table.
        """
        return self._rows_of(*self._distinct_keys(keys_df))

    def merge(
        self, df: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert ``df``. ``deduplicate`` receives the new rows and matching stored rows, and returns one per key."""
        if not self.exists():
            self.replace(self._by_bucket(deduplicate(df)))
            return
        updates_df = materialize(df)
        keys_df, n_rows = self._distinct_keys(updates_df)
        if not n_rows:
            return
        merged_df = self._by_bucket(
            deduplicate(
                self._rows_of(keys_df, n_rows).select(df.columns).union(updates_df)
            )
        )
        base_layers = self._layers()
        while (
            base_layers and [*base_layers.values()][-1] <= _LAYER_GROWTH_FACTOR * n_rows
        ):
            layer, n_layer_rows = base_layers.popitem()
            merged_df = self._overlay([self._read(layer), merged_df])
            n_rows = n_rows + n_layer_rows
        self._publish(self._write(merged_df, self._next_version(), base_layers))

    def fold(self) -> None:
        """Compact the table into a single layer without changing its rows."""
        if len(self._layers()) > 1:
            self.replace(self.read())

    def _layers(self) -> dict[str, int]:
        """Return the current version's layers and their row counts, oldest first."""
        if (version := self._current()) is None:
            return {}
        manifest = storage.read_text(
            self._spark, f"{self._path}/{version}/_layers.json"
        )
        return json.loads(manifest) if manifest else {version: 0}

    def _overlay(self, layers: Iterable[DataFrame]) -> DataFrame:
        return reduce(
            lambda older, newer: newer.unionByName(
                older.join(newer, self._key, "anti")
            ),
            layers,
        )

    def _distinct_keys(self, df: DataFrame) -> tuple[DataFrame, int]:
        return materialize_with_count(df.select(self._key).dropna().distinct())

    def _rows_of(self, keys_df: DataFrame, n_keys: int) -> DataFrame:
        layers = self._layers()
        if n_keys > min(_MAX_FILTER_KEYS, sum(layers.values()) / _PAGE_ROWS):
            return self.read().join(self._by_bucket(keys_df), self._key, "semi")
        # Every bucket's pages span the full key range, so the predicate must also specify each key's bucket.
        keys_by_bucket = (
            keys_df.groupBy(self._bucket()).agg(collect_list(self._key)).collect()
        )
        batches = [
            (bucket, batch)
            for bucket, keys in keys_by_bucket
            for batch in batched(keys, _KEYS_PER_LIST)
        ]
        predicate = _any_of(
            [
                (col("_bucket") == bucket) & col(self._key).isin(*batch)
                for bucket, batch in batches
            ]
        )
        return self._overlay(
            self._scan(layer).filter(predicate).drop("_bucket") for layer in layers
        )

    def _bucket(self) -> Column:
        return pmod(F.hash(self._key), self._n_buckets())

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._n_buckets(), self._key)

    def _n_buckets(self) -> int:
        return _parse_bucket_count(self._current() or "") or int(
            self._spark.conf.get("spark.sql.shuffle.partitions")
        )

    def _write(
        self, df: DataFrame, version: str, base_layers: dict[str, int] | None = None
    ) -> str:
        version += f"-buckets{self._n_buckets()}"
        df = df.withColumn("_bucket", self._bucket())
        version_dir = f"{self._path}/{version}"
        write_options = {"parquet.page.row.count.limit": _PAGE_ROWS}
        with self._catalog_name() as table_name:
            writer = df.write.bucketBy(self._n_buckets(), self._key).sortBy(self._key)
            writer.saveAsTable(table_name, "parquet", path=version_dir, **write_options)
        # Store the schema separately, because an empty layer has no bucket files to infer it from.
        df.limit(0).write.parquet(f"{version_dir}/_empty/columns")
        layers = {
            **(base_layers or {}),
            version: self._spark.read.schema(df.schema).parquet(version_dir).count(),
        }
        storage.write_text(
            self._spark, f"{version_dir}/_layers.json", json.dumps(layers)
        )
        return version

    def _read(self, version: str) -> DataFrame:
        return self._scan(version).drop("_bucket")

    def _scan(self, version: str) -> DataFrame:
        if not (n_buckets := _parse_bucket_count(version)):
            return super()._read(version)
        schema_ddl = super()._read(f"{version}/_empty/columns").schema.toDDL()
        location = f"{self._path}/{version}".replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_name() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet "
                f"CLUSTERED BY ({self._key}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table_name)

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark supports bucketing only through its catalog. The table is external, so dropping it keeps the files.
        """
        table_name = f"porchlight_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _parse_bucket_count(version: str) -> int:
    return int(version.partition("-buckets")[2] or 0)


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree because Spark traverses expressions recursively."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
