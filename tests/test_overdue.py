"""Overdue series against a plain replay, with late files, a restart and repeated rows."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from areastat.sources.tables import SCHEMAS
from areastat.streaming.overdue import WAITS, stale_series_alerts


def replay(rows, frequencies):
    """Alerts by going through each series' arrivals in the order of time."""
    now, first = max(r[2] for r in rows), {}
    for s, d, at in rows:
        first[s, d] = min(at, first.get((s, d), at))
    out = set()
    for s, f in frequencies.items():
        news, latest = [], date.min
        for at in sorted({a for (x, _), a in first.items() if x == s}):
            newest = max(d for (x, d), a in first.items() if x == s and a == at)
            if newest > latest:
                news.append((newest, at))
                latest = newest
        for (d, at), after in zip(news, [a for _, a in news[1:]] + [None]):
            due = at + timedelta(days=WAITS[f])
            if (after or now) > due:
                out.add((s, d, at, due, after))
    return out


def test_alerts_after_late_files_and_a_restart(spark, scratch):
    r = random.Random(8)
    frequencies = {"a": "M", "b": "A", "c": "W"}
    rows = [(s, date(2020, 1, 1) + timedelta(days=30 * r.randint(0, 20)), datetime(2020, 1, 1) + timedelta(days=r.randint(0, 900)))
            for s in [*frequencies, "unlisted"] for _ in range(25)]
    rows += rows[:10]
    catalog = [(s, None, None, None, f, None, None, None, None) for s, f in frequencies.items()]
    spark.createDataFrame(catalog, SCHEMAS["series_catalog"]).write.parquet(f"{scratch}/series_catalog.parquet")
    r.shuffle(rows)
    for part, some in enumerate((rows[:60], rows[60:])):
        saved = [(s, d, ".", d, at, "made up") for s, d, at in some]
        spark.createDataFrame(saved, SCHEMAS["series_observations"]).write.parquet(f"{scratch}/series_observations_{part}.parquet")
        for _ in range(2):
            found = stale_series_alerts(spark, scratch, f"{scratch}/state")
            assert {tuple(x) for x in found.collect()} == replay(rows[:60] if part == 0 else rows, frequencies)
