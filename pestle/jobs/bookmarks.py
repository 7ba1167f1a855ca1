"""Detect stale months in a derived table by fingerprinting the file names of its inputs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from pestle.jobs.warehouse import BY_DAY
from pestle.runtime import read_metadata_file, write_note
from pestle.sources.table import PartitionedTable


def _partition_to_month_key(table: PartitionedTable, partition_value: int) -> int:
    """Return a partition's ``month_key``. Floor division maps the unknown date (-1) to the unknown month (-1)."""
    return partition_value // 100 if table.partition == BY_DAY else partition_value


def read_months(table: PartitionedTable, months: Collection[int]) -> DataFrame:
    """Read the given months from a table partitioned by day or by month."""
    return table.read_partitions(
        value
        for value in table.partitions()
        if _partition_to_month_key(table, value) in months
    )


class FingerprintCheckpoint:
    """Per-month fingerprints of a derived table's inputs as of its last refresh.

    Upstream writers do not maintain the checkpoint, so their failures cannot hide a change. It is stored in the table's
    directory and is deleted when the table is overwritten. Without a checkpoint, every month is stale.
    """

    def __init__(self, table: PartitionedTable, inputs: Iterable[PartitionedTable]):
        table.settle()
        self._table = table
        self._note = f"{table.path}/_bookmark.json"
        self._found: dict[int, str] = defaultdict(str)
        for source in inputs:
            for partition_value, fingerprint in sorted(source.fingerprints().items()):
                self._found[
                    _partition_to_month_key(source, partition_value)
                ] += fingerprint

    def months(self) -> set[int]:
        """Return all months present in the table or any of its inputs."""
        return {*self._found, *self._table.partitions()}

    def stale_months(self) -> set[int]:
        saved_fingerprints = read_metadata_file(self._table.spark, self._note)
        return {
            month
            for month in self.months()
            if saved_fingerprints.get(str(month)) != self._found[month]
        }

    def save(self, still_stale: Collection[int] = ()) -> None:
        """Persist the fingerprints captured at initialization, marking all months but ``still_stale`` as current."""
        fingerprints = {
            month: self._found[month]
            for month in self.months()
            if month not in still_stale
        }
        write_note(self._table.spark, self._note, fingerprints)
