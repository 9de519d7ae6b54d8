"""Watermark margins for tolerating late-arriving data and clock skew in a source table.

A plain high watermark loses rows in two ways. A row that arrives late, because of a long transaction or an offline
device, is already below the watermark. And a single future-dated row pushes the watermark above all subsequent rows
until wall-clock time catches up.
"""

import math
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)
_DAY = timedelta(days=1)


@dataclass(frozen=True)
class WatermarkMargins:
    """Margins that start each batch ``look_back`` below the watermark and keep the watermark ``hold_back`` behind now.

    Both are in seconds; for a numeric watermark, ``look_back`` is in the column's units. Without ``hold_back`` the
    current time is ignored. With it, future-dated rows are deferred until they are due, dates are deferred until the
    day has ended, and no row is missed if it is late by less than the sum of both margins.

    ``zone`` is the time zone of dates and naive timestamps. ``now`` overrides the current time with an ISO timestamp,
    such as one from a scheduler.
    """

    look_back: float = 0
    hold_back: float | None = None
    zone: str = "UTC"
    now: str | None = None

    def __post_init__(self):
        if self.look_back < 0 or (self.hold_back or 0) < 0:
            raise ValueError("A margin cannot be negative")

    def require_fit(self, data_type: DataType) -> None:
        """Raise ``ValueError`` if these margins do not support a watermark of the given type."""
        if not isinstance(
            data_type,
            (
                _TEMPORAL_TYPES
                if self.hold_back is not None
                else (*_TEMPORAL_TYPES, NumericType)
            ),
        ):
            raise ValueError(
                f"A mark of type {data_type.simpleString()} cannot have these margins"
            )

    def start_below(self, watermark: object) -> object:
        """Return the next batch's exclusive lower bound, or None if there is no watermark or the date underflows."""
        if not isinstance(watermark, date):
            return None if watermark is None else watermark - math.ceil(self.look_back)
        lookback = timedelta(seconds=self.look_back)
        try:
            return watermark - (
                lookback
                if isinstance(watermark, datetime)
                else math.ceil(lookback / _DAY) * _DAY
            )
        except OverflowError:
            return None

    def ceiling(self, data_type: DataType) -> date | None:
        """Return the highest watermark currently allowed for the given type, or None if there is no limit."""
        if self.hold_back is None:
            return None
        zone = ZoneInfo(self.zone)
        now = datetime.fromisoformat(self.now) if self.now else datetime.now(UTC)
        cutoff = now.replace(tzinfo=now.tzinfo or zone).astimezone(UTC) - timedelta(
            seconds=self.hold_back
        )
        if data_type == TimestampType():
            return cutoff
        local_cutoff = cutoff.astimezone(zone)
        if data_type == DateType():
            return local_cutoff.date() - _DAY
        # Local times in the hour before a DST fall-back will occur again, so keep the watermark below them.
        dst_overlap = (
            local_cutoff.utcoffset() - local_cutoff.replace(fold=1).utcoffset()
        )
        return local_cutoff.replace(tzinfo=None, fold=0) - dst_overlap
