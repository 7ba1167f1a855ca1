"""Content of the static dimensions and calendar. Their keys are expressions, so it must be known at planning time."""

from __future__ import annotations

from datetime import date

from pestle.functions.dates import CALENDAR_START
from pestle.plans.dictionaries import StaticDimension


class StaticContent:
    """The declared content that seeds every warehouse. A persisted warehouse may have extended it."""

    def dictionary(self, dimension: StaticDimension) -> StaticDimension:
        """Return the static dimension with all of its current codes."""
        return dimension

    def first_day(self) -> date:
        """Return the calendar's start date."""
        return CALENDAR_START


DEFAULT_STATIC_CONTENT = StaticContent()
