"""Split a growing feed by landing time into incremental deliveries, each row in exactly one.

A delivery id encodes its high-water mark, so a table's committed ids determine where the next
delivery starts. New rows must have a later landing time than the rows already in the feed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from adweave.feeds import LANDED_AT
from adweave.functions.times import TICK

_DELIVERY_ID_PREFIX = "landed-before-"


class Delivery(NamedTuple):
    """The rows with a landing time in ``[start, end)``, given in epoch microseconds."""

    start: int | None
    end: int

    @property
    def id(self) -> str:
        return f"{_DELIVERY_ID_PREFIX}{self.end}"

    @property
    def so_far(self) -> Column:
        """Predicate matching rows in this delivery or an earlier one."""
        return _landed_before(self.end)

    @property
    def own(self) -> Column:
        return (
            self.so_far
            if self.start is None
            else self.so_far & ~_landed_before(self.start)
        )


def sort_delivery_ids(names: Iterable[str]) -> list[str]:
    """Return the delivery ids in ``names``, oldest first."""
    return sorted(
        (name for name in names if name.startswith(_DELIVERY_ID_PREFIX)),
        key=_parse_delivery_end,
    )


def iter_pending_deliveries(
    df: DataFrame, applied_ids: Iterable[str], cutoff_dates: Sequence[date] = ()
) -> Iterator[Delivery]:
    """Yield deliveries for the unprocessed rows of ``df``, split at the start of each cutoff date.

    If no delivery has been applied, at least one is yielded, so empty input still creates a table.
    """
    high_water_mark = max(
        map(_parse_delivery_end, sort_delivery_ids(applied_ids)), default=None
    )
    max_landed_at = df.agg(unix_micros(F.max(LANDED_AT))).first()[0]
    end = _to_epoch_micros(date.min) if max_landed_at is None else max_landed_at + 1
    for cutoff in sorted(
        {end, *(min(_to_epoch_micros(day), end) for day in cutoff_dates)}
    ):
        if high_water_mark is None or cutoff > high_water_mark:
            yield Delivery(high_water_mark, cutoff)
            high_water_mark = cutoff


def _parse_delivery_end(delivery_id: str) -> int:
    return int(delivery_id.removeprefix(_DELIVERY_ID_PREFIX))


def _to_epoch_micros(day: date) -> int:
    return (day - date(1970, 1, 1)) // TICK


def _landed_before(micros: int) -> Column:
    return col(LANDED_AT) < timestamp_micros(lit(micros))
