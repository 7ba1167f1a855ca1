"""An append-only table optimized for range scans on a single key."""

from __future__ import annotations

from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pestle.functions.sql import quoted
from pestle.operators.joins import union_by_name
from pestle.operators.schema import conform_to_schema
from pestle.runtime import fits_broadcast, staged
from pestle.sources.table import Table


def range_partition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Range-partition by ``key`` so that output files share no keys. Small inputs are coalesced to one partition."""
    return df.coalesce(1) if fits_broadcast(df) else df.repartitionByRange(quoted(key))


class SortedRuns:
    """Tiers of plain Parquet files sorted by ``key``, so a filter on it reads only a few pages of each file.

    New rows are appended to the first tier. Once a tier is fragmented by many writes, it is compacted into the next
    in a single write. This keeps both write amplification and the file count low.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = key

    def parts(self) -> list[DataFrame]:
        """Return one DataFrame per tier, or an empty list if nothing has been added."""
        return [
            tier.read() for tier in takewhile(Table.exists, map(self._tier, count()))
        ]

    def read(self) -> DataFrame:
        return union_by_name(self.parts())

    def add(self, df: DataFrame) -> DataFrame:
        """Append rows and return them as read back from storage. The result is valid until the next append.

        ``df`` may be derived from this table. A failure during compaction may duplicate existing rows, but loses none.
        """
        first_tier = self._tier(0)
        existing_files = first_tier.file_names()
        if first_tier.is_fragmented():
            self._move_on(0, in_place=df)
        else:
            first_tier.append(df)
        new_files = [
            f"{first_tier.path}/{name}"
            for name in first_tier.file_names() - existing_files
        ]
        return self._spark.read.schema(self._schema).parquet(*new_files)

    def _move_on(self, level: int, in_place: DataFrame) -> None:
        """Compact the tier at ``level`` into the next one, then overwrite it with ``in_place``."""
        source_tier = self._tier(level)
        target_tier = self._tier(level + 1)
        with staged(conform_to_schema(in_place, self._schema)) as replacement_df:
            if target_tier.is_fragmented():
                self._move_on(level + 1, replacement_df.limit(0))
            target_tier.append(range_partition_by_key(source_tier.read(), self._key))
            source_tier.overwrite(replacement_df)

    def _tier(self, level: int) -> Table:
        return Table(
            self._spark, f"{self._path}/tier-{level}", [quoted(self._key)], self._schema
        )
