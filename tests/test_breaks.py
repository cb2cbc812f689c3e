"""Levels of short series against trying every cut."""

from __future__ import annotations

import math
import random
from datetime import date
from itertools import combinations

import numpy as np

from areastat.plans.breaks import split_levels


def best_cut(x, shortest):
    n, price = len(x), 2 * np.var(x) * math.log(len(x))
    cuts = [(0, *c, n) for k in range(n // shortest) for c in combinations(range(1, n), k)]
    allowed = [c for c in cuts if len(c) == 2 or min(np.diff(c)) >= shortest]
    costs = {c: sum(np.var(x[a:b]) * (b - a) + price for a, b in zip(c, c[1:])) for c in allowed or [(0, n)]}
    least = min(costs.values())
    return min((c for c, v in costs.items() if v <= least + 1e-9 * (1 + least)), key=lambda c: (len(c), c))


def test_levels_match_trying_every_cut(spark):
    r = random.Random(3)
    series = {f"s{k}": [r.choice([0, 0, 40]) * (i > r.randint(3, 9)) + r.randint(0, 9) for i in range(r.randint(1, 13))] for k in range(25)}
    series |= {"flat": [5] * 9, "even": [0, 0, 0, 9, 9, 9, 0, 0, 0], "one": [7], "two": [1, 90], "steps": [0] * 4 + [50] * 4 + [100] * 4}
    rows = [(s, date(1990 + 2 * i, 1, 1), float(v)) for s, x in series.items() for i, v in enumerate(x)] + [("one", date(1980, 1, 1), None)]
    found = {}
    for row in split_levels(spark.createDataFrame(r.sample(rows, len(rows)), "series_id string, date date, value double")).collect():
        found.setdefault(row.series_id, []).append((row.segment, row.first_date.year, row.last_date.year, row.periods, round(row.mean_value, 6)))
    for s, x in series.items():
        cut = best_cut(x, 3)
        assert sorted(found[s]) == [(k, 1990 + 2 * a, 1990 + 2 * (b - 1), b - a, round(float(np.mean(x[a:b])), 6))
                                    for k, (a, b) in enumerate(zip(cut, cut[1:]), 1)], s
    assert len(found["even"]) == 3 and len(found["flat"]) == 1
