"""The UTC date range covered by a collection."""

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

Day = date | str


def _as_date(day: Day) -> date:
    text = day.isoformat() if isinstance(day, date) else day
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"a day must be written YYYY-MM-DD, got {text!r}")
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise ValueError(f"there is no such day: {text}") from None


@dataclass(frozen=True)
class Period:
    """An inclusive range of UTC dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def of(
        cls, day: Day | None = None, start: Day | None = None, end: Day | None = None
    ) -> "Period":
        """Create a period for one ``day`` or from ``start`` to ``end``. Defaults to today (UTC)."""
        if start is None and end is None:
            single_day = datetime.now(UTC).date() if day is None else _as_date(day)
            return cls(single_day, single_day)
        if day is not None:
            raise ValueError("give either a day or a range, not both")
        if start is None or end is None:
            raise ValueError("a range needs both its start and its end")
        return cls(_as_date(start), _as_date(end))

    @property
    def batch(self) -> str:
        """The name of this period's batch: ``2025-01-06`` or ``2025-01-01_2025-01-31``."""
        return (
            str(self.first) if self.first == self.last else f"{self.first}_{self.last}"
        )

    def days(self) -> list[date]:
        """Return every date in the period in ascending order."""
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]


def parse_datetime(text: str) -> datetime:
    """Parse an ISO 8601 timestamp such as ``2025-03-01T00:00:00Z``.

    The time zone defaults to UTC, and a date without a time is parsed as midnight.
    """
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
