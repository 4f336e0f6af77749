"""Growth phases against every possible split. All histories are made up."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np

from tests.records import repo_records
from trendlake.operators.phases import split_phases, star_growth_phases


def _cost(days, gains, begins):
    n = len(days)
    pace = [g / d for g, d in zip(gains, days)]
    noise = sum((b - a) ** 2 / (1 / d + 1 / e) for a, b, d, e in zip(pace, pace[1:], days, days[1:])) / (n - 1) if n > 1 else 0
    total = 2 * noise * math.log(n) * (len(begins) - 1)
    for a, b in zip(begins, [*begins[1:], n]):
        own = sum(gains[a:b]) / sum(days[a:b])
        total += sum(d * (p - own) ** 2 for d, p in zip(days[a:b], pace[a:b]))
    return total


def test_the_cheapest_of_all_splits():
    draw = random.Random(1)
    for _ in range(300):
        n = draw.randint(1, 9)
        days = [draw.randint(1, 5) for _ in range(n)]
        gains = [d * draw.choice([3, 3, 3, 50]) + draw.randint(-2, 2) for d in days]
        found = split_phases(np.array(days, float), np.array(gains, float))
        splits = [[0, *rest] for k in range(n) for rest in combinations(range(1, n), k)]
        best = min(_cost(days, gains, s) for s in splits)
        assert math.isclose(_cost(days, gains, found), best, rel_tol=1e-6, abs_tol=1e-6)


def test_a_planted_burst_and_steady_growth(spark):
    rows, burst, steady = [], 100, 100
    for i in range(28):
        burst += 500 if 10 <= i < 14 else 5 + i % 2
        steady += 7
        day = {"batch_date": f"2026-07-{i + 1:02d}"}
        rows += [{"repo_id": 1, "stars": f" {burst}", **day}, {"repo_id": 1, "stars": "3", **day}, {"repo_id": 2, "stars": str(steady), **day}]
    rows += [{"repo_id": 1, "stars": "n/a", "batch_date": "2026-07-30"}, {"repo_id": 3}, {"repo_id": None, "stars": "9"}, {"repo_id": 3, "stars": None, "batch_date": "2026-07-09"}]
    found = [(r.repo_id, r.phase, str(r.start_date), str(r.end_date), r.stars_gained, r.stars_per_day) for r in star_growth_phases(repo_records(spark, rows)).orderBy("repo_id", "phase").collect()]
    assert found == [
        (1, 1, "2026-07-01", "2026-07-10", 50, 50 / 9),
        (1, 2, "2026-07-10", "2026-07-14", 2000, 500.0),
        (1, 3, "2026-07-14", "2026-07-28", 77, 5.5),
        (2, 1, "2026-07-01", "2026-07-28", 189, 7.0),
    ]
    assert star_growth_phases(repo_records(spark, [])).count() == 0
