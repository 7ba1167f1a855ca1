"""Bronze storage for a source table's streaming micro-batches, retained until a batch snapshot supersedes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pestle.operators.joins import union_by_name
from pestle.runtime import create_local_df, read_metadata_file, write_note
from pestle.sources.schemas import SourceTable
from pestle.sources.table import PartitionedTable, Table

MICRO_BATCH_ID_COLUMN = "delivery_id"
NO_MICRO_BATCH_ID = -1
# Compaction is triggered when the number of uncompacted micro-batch partitions exceeds this limit.
MAX_RECENT = 16


class MicroBatchStore:
    """Stores micro-batches, which have increasing ids and pass through three states.

    A *recent* micro-batch has its own partition, which a replay overwrites. *Compacted* micro-batches share one table
    sorted by business id. A *retired* micro-batch arrived before the latest snapshot of the source started. That
    snapshot is authoritative for its rows, including deletes, so the micro-batch is never read again.

    Two metadata files track the highest compacted and retired ids. Retiring only writes its metadata file, so a
    snapshot can run concurrently with the stream; the retired rows are deleted by the next compaction.
    """

    def __init__(self, spark: SparkSession, path: str, source: SourceTable):
        self._spark = spark
        self._columns = f"{source.schema}, {MICRO_BATCH_ID_COLUMN} int"
        self._recent = PartitionedTable(spark, path, MICRO_BATCH_ID_COLUMN)
        self._compacted = Table(spark, f"{path}_compacted", [source.business_id])
        self._notes = f"{path}_notes"

    def last_id(self) -> int:
        """Return the highest micro-batch id seen so far, or ``NO_MICRO_BATCH_ID``."""
        return max(
            *self._recent.partitions(),
            self._through("compacted"),
            self._through("retired"),
        )

    def is_retired(self, micro_batch_id: int) -> bool:
        return micro_batch_id <= self._through("retired")

    def exists(self) -> bool:
        """Return whether any non-retired micro-batch exists."""
        return not self.is_retired(self.last_id())

    def read(self) -> DataFrame:
        """Read all non-retired micro-batches, including the ``delivery_id`` column."""
        dfs = [self._read_recent()]
        last_retired_id = self._through("retired")
        # If the compaction metadata is lost, the table's contents are unknown and it must be read.
        if (
            not NO_MICRO_BATCH_ID < self._through("compacted") <= last_retired_id
            and self._compacted.exists()
        ):
            dfs.append(
                self._compacted.read(self._columns).where(
                    col(MICRO_BATCH_ID_COLUMN) > last_retired_id
                )
            )
        return union_by_name(dfs)

    def keep(self, df: DataFrame, micro_batch_id: int) -> DataFrame:
        """Write a micro-batch and return the stored rows. Replaying a micro-batch is idempotent."""
        if len(list(self._recent.partitions())) > MAX_RECENT:
            self.compact()
        self._recent.overwrite_partition(df, micro_batch_id)
        return self._recent.read_partition(micro_batch_id)

    def retire(self, through: int) -> None:
        """Mark micro-batches up to and including id ``through`` as superseded by a snapshot of the source."""
        if not self.is_retired(through):
            write_note(self._spark, f"{self._notes}/retired.json", {"through": through})

    def compact(self) -> None:
        """Merge recent micro-batches into the compacted table and drop retired ones. The stream must not write concurrently.

        A partial failure may leave duplicate rows. This is harmless because loads deduplicate on ``row_id``.
        """
        metadata_path = f"{self._notes}/compacted.json"
        last_retired_id = self._through("retired")
        old_state = read_metadata_file(self._spark, metadata_path)
        new_state = {"after": last_retired_id, "through": self.last_id()}
        if new_state["through"] == NO_MICRO_BATCH_ID or old_state == new_state:
            return
        if old_state.get("after") == last_retired_id:
            self._compacted.append(self._read_recent().hint("rebalance"))
        else:
            self._compacted.overwrite(self.read().hint("rebalance"))
        write_note(self._spark, metadata_path, new_state)
        self._recent.overwrite(self._no_rows())

    def _read_recent(self) -> DataFrame:
        high_water_mark = max(self._through("compacted"), self._through("retired"))
        batch_ids = [
            batch_id
            for batch_id in self._recent.partitions()
            if batch_id > high_water_mark
        ]
        return (
            self._recent.read_partitions(batch_ids)
            if self._recent.exists()
            else self._no_rows()
        )

    def _no_rows(self) -> DataFrame:
        return create_local_df(self._spark, [], self._columns)

    def _through(self, state: str) -> int:
        return read_metadata_file(self._spark, f"{self._notes}/{state}.json").get(
            "through", NO_MICRO_BATCH_ID
        )
