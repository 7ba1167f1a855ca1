"""Load metadata that identifies a single job run."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import lit

from pestle.functions.dates import timestamp_literal

LOAD_AUDIT_COLUMNS = ("load_id", "load_time")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the warehouse stores timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class LoadContext:
    """A run's id and UTC timestamp. Jobs use this instead of the system clock, so runs are reproducible."""

    id: str
    time: datetime = field(default_factory=utc_now)

    def __post_init__(self) -> None:
        if self.time.tzinfo is not None:
            object.__setattr__(
                self, "time", self.time.astimezone(timezone.utc).replace(tzinfo=None)
            )

    @property
    def today(self) -> date:
        return self.time.date()

    def stamps(self) -> list[Column]:
        """Return the ``load_id`` and ``load_time`` audit columns for the rows this run writes."""
        return [
            lit(self.id).alias("load_id"),
            timestamp_literal(self.time).alias("load_time"),
        ]
