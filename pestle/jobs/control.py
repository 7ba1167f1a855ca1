"""ETL control tables: the load log and a watermark for each fact table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pestle.load import LoadContext, utc_now
from pestle.operators.joins import union_by_name
from pestle.plans.facts import FACTS
from pestle.runtime import in_background, create_local_df, run_concurrently
from pestle.sources.dimension_table import DimensionTable
from pestle.sources.table import Table

logger = logging.getLogger(__name__)

INITIAL_WATERMARK = datetime(1900, 1, 1)
SUCCESS = "Success"
FAILED = "Failed"

StoredTable = Table | DimensionTable


@dataclass(frozen=True)
class _LoadAttempt:
    name: str
    level: int
    started: datetime
    finished: datetime
    table: StoredTable | None = None
    failure: Exception | None = None


class LoadLog:
    """Audit log with one row per load and table. ``row_cnt`` is the total row count after the load, not the delta."""

    COLUMNS = (
        "load_id string, layer string, object_name string, object_type string, load_level int, "
        "started_at timestamp_ntz, finished_at timestamp_ntz, duration_sec double, row_cnt bigint, "
        "status string, error_message string"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = Table(spark, path)

    def read(
        self, load_id: str | None = None, object_name: str | None = None
    ) -> DataFrame:
        """Read the log, optionally filtered by load id, table name or both."""
        log_df = (
            self._table.read()
            if self._table.exists()
            else create_local_df(self._spark, [], self.COLUMNS)
        )
        for column, value in (("load_id", load_id), ("object_name", object_name)):
            if value is not None:
                log_df = log_df.where(col(column) == value)
        return log_df

    def run(
        self,
        load: LoadContext,
        layer: str,
        levels: Mapping[str, int],
        load_table: Callable[[str], StoredTable],
    ) -> None:
        """Load tables by dependency level, concurrently within each level, and log each outcome.

        ``load_table`` returns the loaded table. Row counts and logging for a level run while the next level loads.
        A failure is raised after its level has finished and been logged, so no table is built on a failed dependency.
        """

        def attempt_load(name: str) -> _LoadAttempt:
            started_at = utc_now()
            try:
                table = load_table(name)
            except Exception as exc:
                return _LoadAttempt(
                    name, levels[name], started_at, utc_now(), failure=exc
                )
            return _LoadAttempt(name, levels[name], started_at, utc_now(), table)

        with in_background(self._spark) as submit:
            for level in sorted(set(levels.values())):
                attempts = run_concurrently(
                    self._spark,
                    attempt_load,
                    [name for name in levels if levels[name] == level],
                )
                submit(self._record, load, layer, attempts)
                for attempt in attempts:
                    if attempt.failure:
                        raise attempt.failure

    def _record(
        self, load: LoadContext, layer: str, attempts: Sequence[_LoadAttempt]
    ) -> None:
        def build_log_entry(attempt: _LoadAttempt) -> tuple:
            object_type = attempt.name.removeprefix("gold_").partition("_")[0].title()
            duration_sec = (attempt.finished - attempt.started).total_seconds()
            if attempt.failure:
                result = (
                    None,
                    FAILED,
                    f"{type(attempt.failure).__name__}: {attempt.failure}",
                )
            else:
                result = (attempt.table.row_count(), SUCCESS, None)
            logger.info(
                "%s %s: %s after %.1f s", load.id, attempt.name, result[1], duration_sec
            )
            timing = (attempt.started, attempt.finished, duration_sec)
            return (
                load.id,
                layer,
                attempt.name,
                object_type,
                attempt.level,
                *timing,
                *result,
            )

        entries = run_concurrently(self._spark, build_log_entry, attempts)
        self._table.append(
            create_local_df(self._spark, entries, self.COLUMNS).coalesce(1)
        )


class Watermarks:
    """Track the maximum ``updated_at`` ingested into each fact table, and the load that set it.

    Each watermark is stored in its own directory, so concurrent fact loads never write to the same file.
    """

    COLUMNS = "object_name string, watermark timestamp_ntz, last_load_id string, modified_at timestamp_ntz"

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def read(self, fact_name: str | None = None) -> DataFrame:
        """Read all stored watermarks, or only that of the given fact table."""
        tables = map(
            self._table, [fact_name] if fact_name else [fact.name for fact in FACTS]
        )
        watermark_dfs = [table.read(self.COLUMNS) for table in tables if table.exists()]
        return union_by_name(
            watermark_dfs or [create_local_df(self._spark, [], self.COLUMNS)]
        )

    def get(self, fact_name: str) -> datetime:
        """Return the fact table's watermark. If none is stored, all rows count as new, which is slow but safe."""
        row = self.read(fact_name).first()
        return row.watermark if row else INITIAL_WATERMARK

    def save(
        self, fact_name: str, watermark: datetime | None, load: LoadContext
    ) -> None:
        """Store a watermark. ``None`` means the fact table has not ingested any rows yet."""
        row = (
            (fact_name, watermark, load.id, load.time)
            if watermark
            else (fact_name, INITIAL_WATERMARK, None, None)
        )
        self._table(fact_name).overwrite(
            create_local_df(self._spark, [row], self.COLUMNS)
        )

    def _table(self, fact_name: str) -> Table:
        return Table(self._spark, f"{self._path}/{fact_name}")
