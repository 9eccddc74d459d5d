"""Build small feed tables from message lines, for tests.

The lines are made up for the tests; each table is written as a Parquet folder
named like the feed it stands for.
"""

from __future__ import annotations

import datetime as dt
import os

from acctflow.sources import feeds

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> str:
    """ISO text of a time ``seconds`` after 2024-01-01T00:00:00, with milliseconds and Z."""
    t = EPOCH + dt.timedelta(seconds=seconds)
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"


def write_feeds(spark, folder: str, events: dict[str, list[tuple[int, str | None]]],
                arrivals: dict[int, float] | None = None) -> str:
    """Write ``{topic: [(seq, line), ...]}`` as feed tables; arrival defaults to seq seconds."""
    arrivals = arrivals or {}
    for topic in feeds.TOPICS:
        rows = []
        for offset, (seq, line) in enumerate(events.get(topic, [])):
            arrival = EPOCH + dt.timedelta(seconds=arrivals.get(seq, seq))
            rows.append((seq, 0, offset, arrival, line))
        spark.createDataFrame(rows, feeds.FEED_SCHEMA).coalesce(1).write.parquet(
            os.path.join(folder, f"{topic}.parquet"))
    return folder
