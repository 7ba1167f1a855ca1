"""The bronze copy of a transaction table, laid out for incremental loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, greatest, to_date

from pestle.functions.dates import calendar_attribute
from pestle.sources.table import PartitionedTable

UPDATED_MONTH_COLUMN = "updated_by_month"
# Rows last updated more than this many months before ingestion share one partition.
RECENT_MONTHS = 2


class BronzeTransactionTable:
    """A transaction table with recent rows partitioned by ``updated_at`` month and files sorted by business key.

    An incremental load scans only the newest partitions for changes, and then only the pages around the changed keys.
    Partitioning is needed because Spark does not push ``timestamp_ntz`` filters down to Parquet. Since old rows share
    one partition, most tasks write a single file and no shuffle is needed. Recency is measured from the timestamp in
    ``ingested_at_column``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        business_key: str,
        ingested_at_column: str = "processing_time",
    ):
        self._table = PartitionedTable(
            spark, path, UPDATED_MONTH_COLUMN, rebalance=False, order=[business_key]
        )
        self._copied_at = ingested_at_column

    def exists(self) -> bool:
        return self._table.exists()

    def read(
        self, columns: str | None = None, updated_after: datetime | None = None
    ) -> DataFrame:
        """Read the table, pruned to the partitions that may hold updates after ``updated_after``, if given.

        ``columns`` is an optional DDL string that overrides the stored schema.
        """
        df = self._table.read(columns)
        if updated_after:
            df = df.where(
                col(UPDATED_MONTH_COLUMN)
                >= updated_after.year * 100 + updated_after.month
            )
        return df.drop(UPDATED_MONTH_COLUMN)

    def overwrite(self, df: DataFrame) -> None:
        self._table.overwrite(self._placed(df))

    def append(self, df: DataFrame) -> None:
        self._table.append(self._placed(df))

    def _placed(self, df: DataFrame) -> DataFrame:
        partition_date = greatest(
            to_date("updated_at"), add_months(to_date(self._copied_at), -RECENT_MONTHS)
        )
        return df.withColumn(
            UPDATED_MONTH_COLUMN, calendar_attribute("month_key", partition_date)
        )
