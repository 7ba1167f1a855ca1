"""Atomic replacement of a table's files: a failure at any step leaves either all the old rows or all the new ones.

1. Write the new files to a staging directory next to the table. Readers still see the old rows.
2. Mark the staging directory as complete. This is the commit point: readers now get the new rows from staging.
3. Truncate the table, or only its stale partitions, and add a move-in-progress marker to the staging directory.
4. Move the new files into the table directory. During the move, readers use both directories.

A committed staging directory survives a failure, and the next write completes the remaining steps.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import SparkSession

from pestle.functions.sql import quoted
from pestle.runtime import (
    create_local_df,
    glob_names,
    move_file,
    read_metadata_file,
    temporary_folder,
    write_note,
)

# Parquet readers skip names that start with an underscore.
STAGING_COMPLETE_MARKER = "_WHOLE"
MOVE_IN_PROGRESS_MARKER = "_MOVING"
# Lists the partitions that a staging directory replaces. Without this marker, it replaces the whole table.
STALE_MARKER = "_OUTDATED"
# Filename prefix of the single placeholder file left in a truncated partition.
TRUNCATED_MARKER = "_emptied"
# Spark's own success marker. It is moved last, so other tools can tell when the directory is complete.
SUCCESS_MARKER = "_SUCCESS"


class TableDirectory:
    """The storage directory of one table. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        parent, name = posixpath.split(self.path)
        self._parent = parent or "."
        self._label = f"{name}.staged"

    def places(self) -> dict[str, Sequence[str]]:
        """Map each directory that holds the table's data to the names of its stale partitions.

        Unless a replacement is in progress, this is just the table directory, with no stale partitions.
        """
        staging = self._unfinished()
        if staging is None:
            return {self.path: ()}
        if self._has(staging, MOVE_IN_PROGRESS_MARKER):
            return {staging: (), self.path: ()}
        return (
            {staging: (), self.path: self._outdated(staging)}
            if self._has(staging, STALE_MARKER)
            else {staging: ()}
        )

    def replace(self, write_fn: Callable[[str], None]) -> None:
        """Replace the table with what ``write_fn`` writes to a staging directory. It may read from the table itself."""
        with temporary_folder(
            self.spark, self._parent, self._label, is_needed=self._counts
        ) as staging:
            write_fn(staging)
            self.settle()
            write_note(self.spark, f"{staging}/{STAGING_COMPLETE_MARKER}", {})
            self._move_in(staging)

    def replace_partitions(self, write_fn: Callable[[str], Collection[str]]) -> None:
        """Add the partitions that ``write_fn`` writes, and drop the old rows of those whose names it returns.

        Names have the form 'column=value'. Each returned partition needs a new file, even if it has no rows.
        """

        def write_with_stale_marker(staging: str) -> None:
            write_note(
                self.spark,
                f"{staging}/{STALE_MARKER}",
                {"partitions": sorted(write_fn(staging))},
            )

        self.replace(write_with_stale_marker)

    def settle(self) -> None:
        """Complete an interrupted replacement. DataFrames read before this call must be read again."""
        if staging := self._unfinished():
            self._move_in(staging)

    def _move_in(self, staging: str) -> None:
        if not self._has(staging, MOVE_IN_PROGRESS_MARKER):
            if self._has(staging, STALE_MARKER):
                self._truncate_partitions(self._outdated(staging))
            elif self._has(self.path, "*"):
                self._truncate()
            write_note(self.spark, f"{staging}/{MOVE_IN_PROGRESS_MARKER}", {})
        for name in self._contents(staging):
            move_file(self.spark, f"{staging}/{name}", f"{self.path}/{name}")

    def _truncate(self) -> None:
        """Truncate the table with an empty write, which is partitioned so that it leaves no file behind."""
        options = {
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
        empty_df = self.spark.range(0).selectExpr("id", "id AS part")
        empty_df.write.mode("overwrite").options(**options).partitionBy("part").parquet(
            self.path
        )

    def _truncate_partitions(self, names: Sequence[str]) -> None:
        """Truncate partitions in one job. Spark only overwrites those that get a file, so each gets a hidden one."""
        if not names:
            return
        column = names[0].partition("=")[0]
        placeholders = [("", name.partition("=")[2]) for name in names]
        marker_df = create_local_df(
            self.spark,
            placeholders,
            f"{TRUNCATED_MARKER} string, {quoted(column)} string",
        )
        options = {
            "partitionOverwriteMode": "dynamic",
            "mapreduce.output.basename": TRUNCATED_MARKER,
        }
        marker_df.write.mode("overwrite").options(**options).partitionBy(column).text(
            self.path
        )

    def _outdated(self, staging: str) -> list[str]:
        return read_metadata_file(self.spark, f"{staging}/{STALE_MARKER}")["partitions"]

    def _unfinished(self) -> str | None:
        names = glob_names(self.spark, f"{self._parent}/{self._label}-*")
        return next(
            filter(self._counts, (f"{self._parent}/{name}" for name in names)), None
        )

    def _counts(self, staging: str) -> bool:
        return self._has(staging, STAGING_COMPLETE_MARKER) and bool(
            self._contents(staging)
        )

    def _contents(self, staging: str) -> list[str]:
        """List the paths left to move: files for a partition replacement, top-level entries for a full one."""
        if self._has(staging, STALE_MARKER):
            partitions = (
                glob_names(self.spark, f"{staging}/*=*")
                if self._has(staging, "*=*/*")
                else ()
            )
            files = {
                partition: glob_names(self.spark, f"{staging}/{partition}/*")
                for partition in partitions
            }
            return sorted(
                f"{partition}/{name}"
                for partition, names in files.items()
                for name in names
            )
        names = set(glob_names(self.spark, f"{staging}/*")) - {
            STAGING_COMPLETE_MARKER,
            MOVE_IN_PROGRESS_MARKER,
        }
        return sorted(names, key=lambda name: (name == SUCCESS_MARKER, name))

    def _has(self, folder: str, pattern: str) -> bool:
        return any(glob_names(self.spark, f"{folder}/{pattern}"))
