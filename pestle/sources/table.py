"""Warehouse tables stored as plain Parquet directories, readable by any tool and written with Spark's save modes."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from pestle.functions.unknown import UNKNOWN_KEY
from pestle.operators.joins import union_by_name
from pestle.operators.schema import conform_to_schema
from pestle.runtime import list_input_files, create_local_df, glob_names
from pestle.sources.folder import TableDirectory

# Small files are compacted once this many writes have added to a directory.
MAX_WRITES = 32
# Parquet keeps min/max statistics per page. Small pages of sorted rows let a filter skip nearly all of them.
SORTED_PAGE_ROWS = 512


class Table:
    """An unpartitioned table. Assumes a single writer at a time.

    Each file is sorted by the SQL expressions in ``order``, if any. Passing ``schema`` avoids inferring it from the
    files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        order: Sequence[str] = (),
        schema: StructType | None = None,
    ):
        self.spark = spark
        self.path = path
        self._folder = TableDirectory(spark, path)
        self._order = order
        self._schema = schema

    def exists(self) -> bool:
        return any(self._names("*.parquet"))

    def file_names(self) -> set[str]:
        """Return the names of the table's top-level data files. Every write generates new file names."""
        return set(self._names("*.parquet"))

    @property
    def schema(self) -> StructType:
        """The stored schema, merged across files because older ones lack columns that were added later."""
        if self._schema is None:
            self._schema = (
                self.spark.read.option("mergeSchema", True)
                .parquet(*self._folder.places())
                .schema
            )
        return self._schema

    def read(self, columns: str | None = None) -> DataFrame:
        """Read all rows, using the DDL string ``columns`` if given and the stored schema otherwise."""
        return union_by_name(
            self.spark.read.schema(columns or self.schema).parquet(path)
            for path in self._folder.places()
        )

    def row_count(self) -> int:
        return self.read().count()

    def overwrite(self, df: DataFrame) -> None:
        """Create the table or replace its data and schema. A failure leaves all the old rows or all the new ones."""
        self._schema = None
        self._folder.replace(lambda staging: self._write_whole(df, staging))
        self._schema = df.schema

    def settle(self) -> None:
        """Complete an interrupted replacement. Call this before reading rows for a partial rewrite."""
        self._folder.settle()

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name. Rejects a DataFrame whose columns differ from the table's."""
        if self.exists():
            self._append(self._admit(df))
        else:
            self.overwrite(df)

    def add_column(self, name: str, data_type: str) -> None:
        """Add a column that is null in existing rows, without rewriting them. No-op if the column exists."""
        if name not in self.schema.names:
            self.settle()
            evolved_df = self.read().withColumn(name, lit(None).cast(data_type))
            self._record_columns(evolved_df, self.path)
            self._schema = evolved_df.schema

    def is_fragmented(self, subfolder: str = ".") -> bool:
        """Return whether at least ``MAX_WRITES`` writes added files. Spark names files 'part-<task>-<write ID>-...'."""
        return (
            len({name.split("-")[2] for name in self._names(f"{subfolder}/part-*-*")})
            >= MAX_WRITES
        )

    def _names(self, pattern: str) -> Iterator[str]:
        return (
            name
            for path in self._folder.places()
            for name in glob_names(self.spark, f"{path}/{pattern}")
        )

    def _admit(self, df: DataFrame) -> DataFrame:
        """Complete any interrupted replacement and return ``df`` conformed to the table schema."""
        self.settle()
        return conform_to_schema(df, self.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return self._sorting_writer(df)

    def _sorting_writer(self, df: DataFrame, *within: str) -> DataFrameWriter:
        if not self._order:
            return df.write
        sorted_df = df.sortWithinPartitions(*within, *map(expr, self._order))
        return sorted_df.write.option("parquet.page.row.count.limit", SORTED_PAGE_ROWS)

    def _write_whole(self, df: DataFrame, folder: str) -> None:
        self._writer(df).parquet(folder)

    def _append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").parquet(self.path)

    def _record_columns(self, template_df: DataFrame, folder: str) -> None:
        template_df.limit(0).write.mode("append").parquet(folder)


class PartitionedTable(Table):
    """A table partitioned by one low-cardinality integer column, such as a day or a month.

    Partitions are swapped atomically, and only after all their new files are written. New rows may therefore be
    derived from the table itself, and a failure leaves all the old rows or all the new ones.

    Rows are rebalanced before a write, which gives each partition a few well-sized files and splits any that is too
    large for one task. Disable ``rebalance`` to avoid that shuffle when a write spans only one or two partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_column: str,
        rebalance: bool = True,
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path, order)
        self._partition = partition_column
        self._rebalance = rebalance

    @cached_property
    def partition(self) -> str:
        """The partition column. An existing table keeps its stored one, unless this is set before an overwrite."""
        return next(self._names("*=*"), self._partition).partition("=")[0]

    @property
    def schema(self) -> StructType:
        """The schema merged from one sample partition and the unknown-key partition, which records added columns."""
        if self._schema is None:
            sample_partition = next(
                filter(self._some_file, self.partitions()), UNKNOWN_KEY
            )
            folders = [
                folder
                for paths in self._locate([sample_partition, UNKNOWN_KEY]).values()
                for folder in paths
            ]
            reader = self.spark.read.option("mergeSchema", True).option(
                "recursiveFileLookup", True
            )
            self._schema = StructType(
                [*reader.parquet(*folders or [self.path]).schema]
            ).add(self.partition, "integer")
        return self._schema

    def exists(self) -> bool:
        return any(map(self._some_file, self.partitions()))

    def partitions(self) -> Iterator[int]:
        seen = set()
        for name in self._names(self._subfolder("*")):
            if name not in seen:
                seen.add(name)
                yield int(name.partition("=")[2])

    def read(self, columns: str | None = None) -> DataFrame:
        if any(self._folder.places().values()):
            return self.read_partitions(self.partitions(), columns)
        return super().read(columns)

    def fingerprints(self) -> dict[int, str]:
        """Return a hash of each partition's file names, which changes with every write to that partition."""
        files = defaultdict(list)
        for subfolder, name in sorted(
            file.rsplit("/", 2)[1:] for file in list_input_files(self.read())
        ):
            files[int(subfolder.partition("=")[2])].append(f"{subfolder}/{name}")
        return {
            value: hashlib.sha256(" ".join(paths).encode()).hexdigest()[:32]
            for value, paths in files.items()
        }

    def read_partition(self, value: int) -> DataFrame:
        """Read one partition, omitting the partition column, without listing the other partitions."""
        data_schema = StructType(
            [column for column in self.schema if column.name != self.partition]
        )
        folders = [
            folder for paths in self._locate([value]).values() for folder in paths
        ]
        return self.spark.read.schema(data_schema).parquet(
            *folders or [f"{self.path}/{self._subfolder(value)}"]
        )

    def read_partitions(
        self, values: Iterable[int], columns: str | None = None
    ) -> DataFrame:
        """Read the given partitions, ignoring missing ones, without listing the files of the others."""
        dfs = [
            self.spark.read.schema(columns or self.schema)
            .option("basePath", base_path)
            .parquet(*folders)
            for base_path, folders in self._locate(values).items()
        ]
        return union_by_name(
            dfs or [create_local_df(self.spark, [], self.schema.toNullable().toDDL())]
        )

    def replace_partitions(self, df: DataFrame, partitions: Iterable[int] = ()) -> None:
        """Overwrite every partition present in ``df``, and truncate any of ``partitions`` that receive no rows."""
        if self.exists():
            self._replace(self._admit(df), partitions)
        else:
            self.overwrite(df)

    def overwrite_partition(self, df: DataFrame, value: int) -> None:
        """Overwrite one partition with ``df``, which must not include the partition column."""
        with_partition_df = df.withColumn(self.partition, lit(value))
        if self.exists():
            self._admit(with_partition_df)
        df.write.mode("overwrite").parquet(f"{self.path}/{self._subfolder(value)}")
        self._schema = self._schema or with_partition_df.schema

    def _replace(self, df: DataFrame, stale_partitions: Iterable[int] = ()) -> None:
        """Replace ``stale_partitions`` and the partitions present in ``df`` with the rows of ``df``."""

        def write_partitions(staging: str) -> set[int]:
            self._writer(df).parquet(staging)
            return {*stale_partitions, *self._partitions_in(staging)}

        self._swap_in(write_partitions)

    def _swap_in(self, write_fn: Callable[[str], Iterable[int]]) -> None:
        """Commit the partitions that ``write_fn`` stages, and drop the old rows of those it returns."""

        def stage_partitions(staging: str) -> set[str]:
            stale = set(write_fn(staging))
            written = self._partitions_in(staging)
            to_truncate = set(filter(self._some_file, stale - written))
            for value in to_truncate:
                self.read_partitions(()).drop(self.partition).write.parquet(
                    f"{staging}/{self._subfolder(value)}"
                )
            return set(map(self._subfolder, (stale & written) | to_truncate))

        self._folder.replace_partitions(stage_partitions)

    def _partitions_in(self, folder: str) -> set[int]:
        return {
            int(name.partition("=")[2])
            for name in glob_names(self.spark, f"{folder}/{self._subfolder('*')}")
        }

    def _locate(self, values: Iterable[int]) -> dict[str, list[str]]:
        """Return the paths of the requested partitions that exist and are not stale, grouped by base path."""
        requested = ",".join(map(str, set(values)))
        partition_paths = defaultdict(list)
        for base_path, stale_partitions in (
            self._folder.places().items() if requested else ()
        ):
            for name in glob_names(
                self.spark, f"{base_path}/{self._subfolder('{' + requested + '}')}"
            ):
                if name not in stale_partitions:
                    partition_paths[base_path].append(f"{base_path}/{name}")
        return partition_paths

    def _some_file(self, value: int) -> str | None:
        return next(self._names(f"{self._subfolder(value)}/*.parquet"), None)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        balanced_df = df.hint("rebalance", self.partition) if self._rebalance else df
        return self._sorting_writer(balanced_df, self.partition).partitionBy(
            self.partition
        )

    def _write_whole(self, df: DataFrame, folder: str) -> None:
        super()._write_whole(df, folder)
        if not any(glob_names(self.spark, f"{folder}/*=*")):
            self._record_columns(df, folder)

    def _record_columns(self, template_df: DataFrame, folder: str) -> None:
        super()._record_columns(
            template_df.drop(self.partition), f"{folder}/{self._subfolder(UNKNOWN_KEY)}"
        )

    def _subfolder(self, value: int | str) -> str:
        return f"{self.partition}={value}"
