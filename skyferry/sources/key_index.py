"""A bucketed index of fact keys, used to deduplicate large loads against the store without shuffling the store.

The index consists of *segments*, each covering some of the store's data parts (``pieces``) for one year. Parts are
immutable, so a segment stays valid while all its parts remain in the store. Store writers need not maintain the index:
before a year is read, a new segment is built for any parts that no valid segment covers. Segments written together
share a folder, with one file per bucket, sorted by year.
"""

import hashlib
import json
import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyferry.functions.sql import join_with_commas, literal, is_in
from skyferry.operators.lookup import has_hot_key
from skyferry.operators.relational import empty
from skyferry.schemas import FACT_KEY, PLACE_KEY, to_ddl
from skyferry.sources.filesystem import Folder
from skyferry.sources.table import Table

# Bucket by hash: joins on the key columns are null-safe and normalize numbers, which prevents a bucketed join.
_KEY_HASH = f"xxhash64({join_with_commas(FACT_KEY)}) AS key_hash"
_INDEX_SCHEMA = {**FACT_KEY, "key_hash": "bigint"}

# Rebuild the index when the ratio of the session's shuffle partitions to index buckets exceeds this factor.
_MAX_GROWTH_FACTOR = 4


class _Segment(NamedTuple):
    folder: str
    year: int
    pieces: list[str]


class KeyIndex:
    """An index in the store's ``keys`` subfolder. It holds only derived data and supports a single writer."""

    def __init__(self, store: Table):
        self.spark = store.spark
        self._store = store
        self._folder = Folder(store.spark, store.folder / "keys")

    @staticmethod
    def unstored(facts: DataFrame, keys: DataFrame) -> DataFrame:
        """Anti-join ``facts`` against the ``keys`` returned by ``read``. Only the facts are shuffled."""
        fact_key = f"struct({join_with_commas(FACT_KEY)})"
        stored_key = "stored_key"
        existing_keys = keys.selectExpr(
            "key_hash AS stored_hash", f"{fact_key} AS {stored_key}"
        ).hint("merge")
        # Hashes can collide, so compare full keys too. Use >= and <= because an equality would become a join key.
        condition = expr(
            f"key_hash = stored_hash AND {fact_key} >= {stored_key} AND {fact_key} <= {stored_key}"
        )
        return (
            facts.selectExpr("*", _KEY_HASH)
            .join(existing_keys, condition, "anti")
            .drop("key_hash")
        )

    def read(self, years: Collection[int]) -> DataFrame:
        """Return the keys currently stored for the given years, each with its key_hash."""
        version, buckets, segments = self._state()
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if shuffle_partitions > _MAX_GROWTH_FACTOR * buckets:
            buckets, segments = shuffle_partitions, []
        table = self._register(buckets)
        unindexed = self._store.pieces(years)
        for segment in segments:
            unindexed.get(segment.year, set()).difference_update(segment.pieces)
        if parts_to_index := {
            year: names for year, names in unindexed.items() if names
        }:
            segments += self._write(table, buckets, parts_to_index)
            self._folder.publish_text(
                f"{version + 1:012d}.json",
                json.dumps({"buckets": buckets, "segments": segments}),
            )
        return self._scan(
            table, [segment for segment in segments if segment.year in years]
        )

    def unused_folders(self) -> list[str]:
        """List folders that contain only stale segments or were never committed."""
        used = {segment.folder for segment in self._state()[2]}
        return [
            self._folder / name
            for name in self._folder.glob("*/folder=*")
            if name.partition("=")[2] not in used
        ]

    def _state(self) -> tuple[int, int, list[_Segment]]:
        """Return the latest commit's version, bucket count and still-valid segments."""
        if not (commit_files := self._folder.glob("*.json")):
            return 0, 0, []
        state = json.loads(self._folder.read_text(commit_files[-1]))
        segments = [_Segment(*entry) for entry in state["segments"]]
        live_parts = self._store.pieces({segment.year for segment in segments})
        valid_segments = [
            segment
            for segment in segments
            if live_parts[segment.year].issuperset(segment.pieces)
        ]
        return (
            int(commit_files[-1].removesuffix(".json")),
            state["buckets"],
            valid_segments,
        )

    def _register(self, buckets: int) -> str:
        """Register the index table in each session, since Spark reads bucketing metadata only from its catalog."""
        location = self._folder / f"buckets-{buckets}"
        table = f"skyferry_keys_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table} ({to_ddl(_INDEX_SCHEMA)}, year int, folder string) USING parquet
                PARTITIONED BY (folder) CLUSTERED BY (key_hash) SORTED BY (year, {join_with_commas(PLACE_KEY)})
                INTO {buckets} BUCKETS LOCATION {literal(location)}"""
        )
        return table

    def _write(
        self, table: str, buckets: int, pieces: dict[int, set[str]]
    ) -> list[_Segment]:
        """Write keys to their buckets in one shuffle. Deduplicate first only if a hot key would skew its bucket."""
        folder = uuid.uuid4().hex
        keys = self._store.read_pieces(pieces).selectExpr(*FACT_KEY, _KEY_HASH)
        if has_hot_key(keys, ["key_hash"]):
            keys = keys.distinct()
        bucketed = keys.repartition(buckets, "key_hash").selectExpr(
            "*", self._store.partition_by, literal(folder)
        )
        bucketed.write.insertInto(table)
        return [_Segment(folder, year, sorted(names)) for year, names in pieces.items()]

    def _scan(self, table: str, segments: list[_Segment]) -> DataFrame:
        if not segments:
            return empty(self.spark, _INDEX_SCHEMA)
        years_by_folder: dict[str, list[int]] = {}
        for segment in segments:
            years_by_folder.setdefault(segment.folder, []).append(segment.year)
        partitions = " ".join(
            f"PARTITION (folder = '{folder}')" for folder in years_by_folder
        )
        self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")
        cases = " ".join(
            f"WHEN '{folder}' THEN {is_in('year', years)}"
            for folder, years in years_by_folder.items()
        )
        pushdown_filter = f"{is_in('folder', years_by_folder)} AND {is_in('year', {segment.year for segment in segments})}"
        return (
            self.spark.table(table)
            .where(f"{pushdown_filter} AND CASE folder {cases} END")
            .select(*_INDEX_SCHEMA)
        )
