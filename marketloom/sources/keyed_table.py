"""Upserts by key on plain Parquet."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate, chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from marketloom.functions.sieve import BlockedBloomFilter
from marketloom.sources.files import (
    count_paths,
    glob_literal,
    list_paths,
    qualify_path,
    get_folder_size,
)
from marketloom.sources.key_batch import KeyBatch
from marketloom.sources.schemas import conform_to_schema, empty_table

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_MERGED = "changes-since-"
_SNAPSHOT_FILE_PATTERN = f"-{_SNAPSHOT}/[^/]*$"

# Folders with more files than this get a key range index, so lookups need not open every file.
_FILE_COUNT_THRESHOLD = 32
_KEY_RANGES_PATH = "_lookup/key_ranges"

# Changes larger than this many bytes may have too many keys to broadcast.
_CHANGED_BYTES_THRESHOLD = 4 << 20

_RowFilter = Callable[[DataFrame], DataFrame]

_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.page.row.count.limit": "256",
}
# Each extra candidate halves the smallest Bloom filter that Parquet may choose for a small file.
_KEY_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled": "true",
    "parquet.bloom.filter.candidates.number": "12",
}


class KeyedTable:
    """A merge-on-read table made of one snapshot folder and subsequent change folders.

    Every write goes to a new numbered folder and is committed only once Spark adds the ``_SUCCESS``
    marker. An interrupted job therefore leaves the table unchanged, and an upsert writes only its
    own rows rather than the whole table. The rows written for a key replace all earlier rows with
    that key. Keys must not be null, and concurrent writers are not supported.

    Snapshots and large batches are range-partitioned by key, and all files are sorted and use small
    pages. A ``KeyBatch`` lookup thus reads about one page per key, regardless of table size.

    After ``max_changes`` writes the latest folders are compacted to keep reads cheap. Files are
    never deleted: ``obsolete_folders`` lists what a retention policy may expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        max_changes: int = 32,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.max_changes = max_changes

    def exists(self) -> bool:
        return bool(self._live_folders())

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        return self._current([[folder] for folder in self._live_folders()])

    def rows_with(self, keys: KeyBatch, wide: bool = False) -> DataFrame:
        """Return the stored rows whose key, or key prefix, is in ``keys``.

        ``wide`` rows are Bloom-filtered first, as shuffling them costs more than rereading the keys.
        """

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return (keys.sift if wide else keys.restrict)(
                df, *self.key[: len(keys.columns)]
            )

        commits = [self._paths_with(keys, folder) for folder in self._live_folders()]
        return self._current(commits, filter_by_keys)

    def matching(self, df: DataFrame, *columns: str) -> DataFrame:
        """Look up stored rows by the values in ``columns`` of ``df`` (default: the key columns)."""
        if not self.exists():
            return self.read()
        return self.rows_with(KeyBatch(df, *(columns or self.key)))

    def last_write(self) -> int:
        """Return the latest commit number, or 0 if there is none."""
        return max(map(_parse_folder_number, self._live_folders()), default=0)

    def written_after(self, commit_number: int) -> DataFrame:
        """Return the current rows written or compacted after a given ``last_write`` value."""
        return self._current(
            [
                [folder]
                for folder in self._live_folders()
                if _parse_folder_number(folder) > commit_number
            ]
        )

    def as_sql(self) -> str:
        """Return a query for a view that, unlike ``read``, also reflects future writes.

        Like any view over Parquet, it sees a write as soon as Spark moves the files into place.
        Only an empty snapshot is not detected.
        """
        live_folders = self._live_folders()
        if not live_folders:
            raise FileNotFoundError(f"There is no table in {self.path}")
        root = glob_literal(qualify_path(self.spark, self.path)).replace("`", "``")
        commit_filter = f"_write in ({', '.join(str(_parse_folder_number(folder)) for folder in live_folders)})"
        commit_filter += f" or _write > {_parse_folder_number(live_folders[-1])}"
        key = ", ".join(self.key)
        columns = ", ".join(StructType.fromDDL(self.schema).names)
        last_snapshot_sql = f"(select coalesce(max(_write), 0) from writes where _file rlike '{_SNAPSHOT_FILE_PATTERN}')"
        return f"""
            with writes as (
                select *, _metadata.file_path as _file from parquet.`{root}/[0-9]*-*`
                where {commit_filter})
            select {columns} from (select * from writes where _write >= {last_snapshot_sql})
            left join (select {key}, max(_write) as _last from writes
                       where _file not rlike '{_SNAPSHOT_FILE_PATTERN}' group by {key}) using ({key})
            where _write >= coalesce(_last, 0) and _removed is null"""

    def replace(self, df: DataFrame, is_range_partitioned: bool = False) -> None:
        """Overwrite the table with ``df``.

        Unless ``is_range_partitioned`` is set, ``df`` is range-partitioned by key, which adds a
        shuffle and runs its last stage twice to sample the range boundaries.
        """
        self._write_by_range(
            conform_to_schema(df, self.schema), _SNAPSHOT, is_range_partitioned
        )

    def clear(self) -> bool:
        """Truncate the table and return whether it existed."""
        existed = self.exists()
        if existed:
            self.replace(empty_table(self.spark, self.schema))
        return existed

    def create_if_absent(self, df: DataFrame) -> None:
        if not self.exists():
            self.replace(df)

    def upsert(
        self,
        df: DataFrame,
        removed: DataFrame | None = None,
        materialized: bool = False,
    ) -> None:
        """Upsert ``df`` by key and delete the keys in ``removed`` in the same commit.

        A batch that turns out to be large is rewritten with range partitioning. If ``df`` is
        ``materialized``, its partition count is known in advance, so it is written only once.
        """
        folders = self._live_folders()
        if len(folders) > self.max_changes:
            self._merge(folders)
        changes_df = conform_to_schema(df, self.schema)
        if removed is not None:
            tombstones_df = removed.select(*self.key, lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        commit_type = _CHANGES if folders else _SNAPSHOT
        if materialized and df.rdd.getNumPartitions() > _FILE_COUNT_THRESHOLD:
            self._write_by_range(changes_df, commit_type)
        elif self._has_many_files(new_folder := self._write(changes_df, commit_type)):
            # Any file could contain any key, so a lookup would have to read a page from each.
            self._rewrite([new_folder], is_whole=not folders)

    def insert_new(self, df: DataFrame) -> None:
        """Insert the rows whose key is not already in the table."""
        self.upsert(df.join(self.matching(df), self.key, "left_anti"))

    def newer(self, df: DataFrame, version_column: str) -> DataFrame:
        """Return the rows of ``df`` that are newer than the stored version, or have none stored.

        Upserting only these rows makes replayed or out-of-order updates safe.
        """
        stored_df = self.matching(df).select(
            *self.key, col(version_column).alias("_stored")
        )
        joined_df = df.join(stored_df, self.key, "left")
        return joined_df.filter(f"_stored is null or {version_column} > _stored").drop(
            "_stored"
        )

    def obsolete_folders(self) -> list[str]:
        """List the folders that were superseded or never committed. New reads do not use them."""
        live = self._live_folders()
        return [
            path
            for path in self._all_folders()
            if live and path < live[-1] and path not in live
        ]

    def _merge(self, folders: list[str]) -> None:
        """Compact starting at the first folder that is no larger than all later ones combined.

        This limits write amplification: a row is rewritten only when its folder can double in size,
        never for a few small batches.
        """
        sizes = [get_folder_size(self.spark, folder) for folder in folders]
        suffix_sums = [sum(sizes) - prefix_sum for prefix_sum in accumulate(sizes)]
        start = next(
            (i for i, size in enumerate(sizes) if size <= suffix_sums[i]),
            len(sizes) - 2,
        )
        self._rewrite(folders[start:], is_whole=start == 0)

    def _rewrite(self, folders: list[str], is_whole: bool) -> None:
        latest_df = self._latest([[folder] for folder in folders])
        if is_whole:
            self.replace(latest_df.filter("_removed is null"))
        else:
            self._write_by_range(
                latest_df, f"{_MERGED}{_parse_folder_number(folders[0])}"
            )

    def _all_folders(self) -> list[str]:
        return list_paths(self.spark, self.path, "[0-9]*-*")

    def _live_folders(self) -> list[str]:
        live = []
        for marker in list_paths(self.spark, self.path, "[0-9]*-*/_SUCCESS"):
            folder = marker.removesuffix("/_SUCCESS")
            commit_type = folder.rsplit("/", 1)[1].split("-", 1)[1]
            if commit_type != _CHANGES:
                first_superseded = (
                    0
                    if commit_type == _SNAPSHOT
                    else int(commit_type.removeprefix(_MERGED))
                )
                live = [
                    path
                    for path in live
                    if _parse_folder_number(path) < first_superseded
                ]
            live.append(folder)
        return live

    def _paths_with(self, keys: KeyBatch, folder: str) -> list[str]:
        """Return the files whose key range covers any of ``keys``, or ``folder`` if not prunable."""
        if not (
            keys.is_small
            and list_paths(self.spark, folder, f"{_KEY_RANGES_PATH}/_SUCCESS")
        ):
            return [folder]
        # Safe to collect: one row per file is smaller than Spark's own listing of the folder.
        ranges = (
            self.spark.read.parquet(f"{folder}/{_KEY_RANGES_PATH}")
            .toArrow()
            .to_pydict()
            .values()
        )
        return [
            f"{folder}/{name}"
            for name, *bounds in zip(*ranges)
            if keys.any_between(*bounds)
        ]

    def _current(
        self, commits: list[list[str]], row_filter: _RowFilter | None = None
    ) -> DataFrame:
        if not any(commits):
            return empty_table(self.spark, self.schema)
        latest_df = self._latest(list(filter(None, commits)), row_filter)
        return conform_to_schema(latest_df.filter("_removed is null"), self.schema)

    def _latest(
        self, commits: list[list[str]], row_filter: _RowFilter | None = None
    ) -> DataFrame:
        """Return the latest rows or tombstone for each key, given the paths of each commit."""
        if len(commits) == 1:
            return (
                row_filter(self._scan(commits)) if row_filter else self._scan(commits)
            )
        changes_df = self._scan(commits[1:])
        if row_filter:
            return self._unless_replaced(
                row_filter(self._scan(commits)), row_filter(changes_df)
            )
        if (
            sum(get_folder_size(self.spark, path) for path in chain(*commits[1:]))
            <= _CHANGED_BYTES_THRESHOLD
        ):
            return self._unless_replaced(self._scan(commits), changes_df)
        bloom_filter = BlockedBloomFilter(changes_df.select(self.key))
        older_df = self._scan(commits[:-1])
        retained_df = self._unless_replaced(bloom_filter.possible(older_df), changes_df)
        return retained_df.unionByName(bloom_filter.ruled_out(older_df)).unionByName(
            self._scan(commits[-1:])
        )

    def _unless_replaced(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        # Aggregate only the changed keys, so ``df`` is not shuffled while they can be broadcast.
        last_commit_df = changes_df.groupBy(*self.key).agg(
            F.max("_write").alias("_last")
        )
        current_df = df.join(last_commit_df, self.key, "left").filter(
            "_write = coalesce(_last, _write)"
        )
        return current_df.drop("_last")

    def _scan(self, commits: list[list[str]]) -> DataFrame:
        schema = f"{self.schema}, _removed boolean, _write int"
        return self.spark.read.schema(schema).parquet(*chain.from_iterable(commits))

    def _has_many_files(self, folder: str) -> bool:
        return count_paths(self.spark, folder, "*.parquet") > _FILE_COUNT_THRESHOLD

    def _write_by_range(
        self, df: DataFrame, commit_type: str, is_range_partitioned: bool = False
    ) -> None:
        folder = self._write(
            df if is_range_partitioned else df.repartitionByRange(*self.key),
            commit_type,
        )
        if self._has_many_files(folder):
            bounds = F.min(self.key[0]).alias("lowest"), F.max(self.key[0]).alias(
                "highest"
            )
            ranges_df = (
                self._scan([[folder]]).groupBy("_metadata.file_name").agg(*bounds)
            )
            ranges_df.write.parquet(f"{folder}/{_KEY_RANGES_PATH}")

    def _write(self, df: DataFrame, commit_type: str) -> str:
        commit_number = (
            max(map(_parse_folder_number, self._all_folders()), default=0) + 1
        )
        if "_removed" not in df.columns:
            df = df.withColumn("_removed", expr("boolean(null)"))
        writer = (
            df.withColumn("_write", lit(commit_number))
            .sortWithinPartitions(self.key)
            .write
        )
        for option, value in _KEY_BLOOM_FILTER_OPTIONS.items():
            writer = writer.option(f"{option}#{self.key[0]}", value)
        folder = f"{self.path}/{commit_number:09d}-{commit_type}"
        writer.options(**_WRITE_OPTIONS).parquet(folder)
        return folder


def _parse_folder_number(folder: str) -> int:
    return int(folder.rsplit("/", 1)[1].split("-")[0])
