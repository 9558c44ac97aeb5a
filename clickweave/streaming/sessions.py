"""Gap sessions kept per key, with repeated events counted at their earliest time.

Spark's session windows count an event when its first copy arrives. Producers may send an earlier copy
later, which can move the start of a session or join two of them, so the events themselves are the
state here: each key holds its recent events, and a timer closes a session once the watermark has
passed its end, when no event can change it any more.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Row
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

STATE = "events"
SESSION = "guid string, start long, end long, events long"


def split_sessions(times: list[int], gap: int) -> Iterator[list[int]]:
    """Sorted times in runs whose neighbours are at most ``gap`` apart."""
    run: list[int] = []
    for time in times:
        if run and time - run[-1] > gap:
            yield run
            run = []
        run.append(time)
    if run:
        yield run


class GapSessions(StatefulProcessor):
    """Sessions of one key. Times are microseconds since the epoch.

    An event stays known for ``keep`` after its session closed, so that a later copy of it, sent with a
    new time, does not open another one.
    """

    def __init__(self, gap: int, keep: int) -> None:
        self.gap, self.keep = gap, keep

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.events = handle.getListState(STATE, "event_id string, time long, closed boolean")

    def _store(self, key: tuple, events: dict[str, tuple[int, bool]], watermark: int) -> Iterator[Row]:
        """Give out closed sessions, store the rest, and wake up when the next one may close."""
        open_from, due = None, None
        for session in split_sessions(sorted(time for time, closed in events.values() if not closed), self.gap):
            end = session[-1] + self.gap
            if end >= watermark:
                open_from, due = session[0], end
                break
            yield Row(guid=key[0], start=session[0], end=end, events=len(session))
        kept = [
            Row(event_id=event_id, time=time, closed=closed or open_from is None or time < open_from)
            for event_id, (time, closed) in events.items()
            if time + self.gap + self.keep >= watermark
        ]
        if kept:
            self.events.put(kept)
            forget = max(row.time for row in kept) + self.gap + self.keep
            self.handle.registerTimer((due or forget) // 1000 + 1)
        else:
            self.events.clear()

    def _held(self) -> dict[str, tuple[int, bool]]:
        return {event_id: (time, closed) for event_id, time, closed in self.events.get()} if self.events.exists() else {}

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        events = self._held()
        for row in rows:
            time, closed = events.get(row.event_id, (row.time, False))
            events[row.event_id] = (time if closed else min(time, row.time), closed)
        yield from self._store(key, events, timerValues.getCurrentWatermarkInMs() * 1000)

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        yield from self._store(key, self._held(), timerValues.getCurrentWatermarkInMs() * 1000)
