"""Fact table storage with upserts by business id, whose cost scales with the size of the change rather than the table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, every, lit, when
from pyspark.sql.types import StructType

from pestle.functions.sql import quoted
from pestle.operators.joins import union_by_name
from pestle.operators.key_sets import KeySet
from pestle.operators.schema import conform_to_schema
from pestle.runtime import (
    estimate_size_bytes,
    fits_broadcast,
    get_directory_size,
    list_input_files,
    read_metadata_file,
    run_concurrently,
    staging,
    write_note,
)
from pestle.sources.sorted_runs import SortedRuns
from pestle.sources.table import PartitionedTable, Table

# A rewrite compacts files when their count exceeds SPARE_FILES per partition plus one per BYTES_PER_FILE of data.
SPARE_FILES = 8
BYTES_PER_FILE = 32 * 1024 * 1024
# A multi-partition write sorts its rows. For partitions of at least this size, a separate job is cheaper than the sort.
OWN_JOB_BYTES = 4 * 1024 * 1024
MAX_CONCURRENT_JOBS = 32


@dataclass(frozen=True)
class UpsertResult:
    """Partitions affected by an upsert: ``rewritten`` ones contained an upserted id, ``extended`` ones were append-only."""

    rewritten: frozenset[int]
    extended: frozenset[int]


class FactTable(PartitionedTable):
    """A partitioned table with an index from each ``key`` to the partitions that contain its rows.

    The index is sorted Parquet in the '_ids' subdirectory, which table readers ignore and an overwrite removes along
    with the data. It is append-only and written before the data. It may therefore have stale entries, which cost an
    unnecessary rewrite, but after any failure it still lists every partition that contains an id.
    """

    def __init__(self, spark: SparkSession, path: str, partition_col: str, key: str):
        super().__init__(spark, path, partition_col, rebalance=False)
        self.key = key

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by the partition column into evenly sized tasks. Writes do this automatically when needed."""
        return df.hint("rebalance", self.partition)

    def overwrite(self, df: DataFrame, gathered: bool = False) -> None:
        """Overwrite the table and rebuild its index. Set ``gathered`` to skip the shuffle if ``df`` is already rebalanced."""
        super().overwrite(df if gathered else self.gather(df))
        self._first_ids()

    def partitions_with(self, ids: KeySet) -> frozenset[int]:
        """Return the partitions that may contain the ids. Only the index pages covering those ids are read."""
        return frozenset(
            value
            for (value,) in self._entries(ids)
            .select(self.partition)
            .distinct()
            .collect()
        )

    def upsert(
        self,
        ids: KeySet,
        rebuild: Callable[[DataFrame], DataFrame],
        gathered: bool = False,
    ) -> UpsertResult:
        """Replace all existing rows for the ids, across partitions, with the rows that ``rebuild`` returns for them.

        The new rows are written once, with no extra shuffle if ``gathered`` marks them as already rebalanced. Existing
        rows are searched only for ids found in the index, which are few when the change is mostly inserts.

        Appended and rewritten partitions are committed together, so a failure never loses a row or duplicates one
        across its old and new partitions.
        """
        self.settle()
        with staging() as stage:
            indexed_ids = KeySet.stored(
                stage,
                self._entries(ids),
                [self.key],
                homes=f"collect_set({quoted(self.partition)})",
            )
            rewritten = frozenset(indexed_ids.measured["homes"])
            extended = set()
            existing_df = self.read_partitions(rewritten)
            new_df = conform_to_schema(
                rebuild(indexed_ids.match(existing_df)), self.schema
            )

            def write_partitions(folder: str) -> frozenset[int]:
                if (
                    len(list_input_files(existing_df))
                    > SPARE_FILES * len(rewritten)
                    + estimate_size_bytes(existing_df) // BYTES_PER_FILE
                ):
                    self._writer(
                        self.gather(
                            union_by_name(
                                [new_df, *indexed_ids.remove_in_place(existing_df)]
                            )
                        )
                    ).parquet(folder)
                    self._later_ids().add(ids.match(self._entries_in(folder)))
                else:
                    self._writer(new_df if gathered else self.gather(new_df)).parquet(
                        folder
                    )
                    self._later_ids().add(self._entries_in(folder))
                    if rewritten:
                        self._copy_others(rewritten, indexed_ids, folder)
                extended.update(self._partitions_in(folder) - rewritten)
                return rewritten

            self._swap_in(write_partitions)
        if fragmented := [
            value for value in extended if self.is_fragmented(self._subfolder(value))
        ]:
            self._replace(self.gather(self.read_partitions(fragmented)))
        return UpsertResult(rewritten, frozenset(extended))

    def upsert_most(self, ids: DataFrame, df: DataFrame) -> None:
        """Upsert already rebalanced rows by rewriting the whole table, which is cheaper when most ids change.

        Matches on the few retained ids rather than the many replaced ones. ``ids`` may contain duplicates. Null keys
        never match, so existing rows with a null key are retained.
        """
        self.settle()
        key = col(quoted(self.key))
        existing_df = self.read()
        output_df = conform_to_schema(df, self.schema)
        flagged_ids = existing_df.select(key, lit(True).alias("_stays")).union(
            ids.select(key, key.isNull())
        )
        retained_ids_df = (
            flagged_ids.groupBy(key)
            .agg(every("_stays").alias("_stays"))
            .where("_stays")
            .select(key)
        )
        with staging() as stage:
            if retained_ids := KeySet.stored(stage, retained_ids_df, [self.key]):
                output_df = union_by_name(
                    [
                        output_df,
                        self.gather(
                            union_by_name(
                                [
                                    retained_ids.match(existing_df),
                                    existing_df.where(key.isNull()),
                                ]
                            )
                        ),
                    ]
                )
            self.overwrite(output_df, gathered=True)

    def row_count(self) -> int:
        """Return the row count. Counts are cached by partition fingerprint, so only changed partitions are recounted."""
        cache_path = f"{self.path}/_row_counts.json"
        fingerprints = self.fingerprints()
        count_cache = read_metadata_file(self.spark, cache_path)
        if changed := [
            value
            for value, fingerprint in fingerprints.items()
            if fingerprint not in count_cache
        ]:
            counts = dict(
                self.read_partitions(changed).groupBy(self.partition).count().collect()
            )
            count_cache |= {
                fingerprints[value]: counts.get(value, 0) for value in changed
            }
            write_note(
                self.spark,
                cache_path,
                {
                    fingerprint: count_cache[fingerprint]
                    for fingerprint in fingerprints.values()
                },
            )
        return sum(count_cache[fingerprint] for fingerprint in fingerprints.values())

    def _copy_others(
        self, partitions: frozenset[int], replaced_ids: KeySet, folder: str
    ) -> None:
        """Append existing rows not in ``replaced_ids`` to ``folder``. They are already partitioned, so need no shuffle."""
        sizes = {
            value: get_directory_size(
                self.spark, f"{self.path}/{self._subfolder(value)}"
            )
            for value in partitions
        }
        large_partitions = {
            value for value, size in sizes.items() if size >= OWN_JOB_BYTES
        }
        partition_col = col(quoted(self.partition))
        ids_by_partition = (
            replaced_ids.split_by(
                when(partition_col.isin(large_partitions), partition_col)
            )
            if large_partitions
            else {None: replaced_ids}
        )
        if small_partitions := partitions - large_partitions:
            unshuffled_df, shuffled_df = ids_by_partition[None].remove_in_place(
                self.read_partitions(small_partitions)
            )
            self._writer(self.gather(shuffled_df).unionByName(unshuffled_df)).mode(
                "append"
            ).parquet(folder)

        def copy_partition(value: int) -> None:
            retained_df = union_by_name(
                ids_by_partition[value].remove_in_place(
                    self.read_partitions([value]).drop(self.partition)
                )
            )
            retained_df.write.mode("append").parquet(
                f"{folder}/{self._subfolder(value)}"
            )

        run_concurrently(
            self.spark,
            copy_partition,
            sorted(large_partitions, key=sizes.get, reverse=True),
            MAX_CONCURRENT_JOBS,
        )

    def _entries(self, ids: KeySet) -> DataFrame:
        """Return the index entries for the ids."""
        return ids.select_from(
            union_by_name([self._first_ids(), *self._later_ids().parts()])
        )

    def _entries_in(self, folder: str) -> DataFrame:
        """Read the index columns from the partitions in ``folder``."""
        return self.spark.read.schema(self._index_columns()).parquet(folder)

    def _admit(self, df: DataFrame) -> DataFrame:
        df = super()._admit(df)
        self._later_ids().add(df.select(self.key, self.partition))
        return self.gather(df)

    def _first_ids(self) -> DataFrame:
        """Read the base index, which covers the last full overwrite. If it is missing, build it from the table.

        Ids are sorted within each task, so key ranges may overlap across files, but a lookup still reads only a few
        pages per file.
        """
        index = Table(
            self.spark,
            f"{self.path}/_ids/whole",
            [quoted(self.key)],
            self._index_columns(),
        )
        if not index.exists():
            entries = self.read().select(self.key, self.partition)
            index.overwrite(entries.coalesce(1) if fits_broadcast(entries) else entries)
        return index.read()

    def _later_ids(self) -> SortedRuns:
        return SortedRuns(
            self.spark, f"{self.path}/_ids", self._index_columns(), self.key
        )

    def _index_columns(self) -> StructType:
        return StructType([self.schema[self.key], self.schema[self.partition]])
