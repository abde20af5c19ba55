"""Change rates against a plain search for the likeliest one, on made-up visits."""

import datetime as dt
import math
import random

import pytest

from sitesift.operators.revisits import PRIOR_DAYS, recrawl_plan

START = dt.datetime(2026, 3, 1)


def likeliest(changed, same):
    """The rate at which the likelihood's slope changes its sign, by halving."""
    low, high = 1e-9, 1e9
    for _ in range(300):
        r = math.sqrt(low * high)
        slope = sum(t / math.expm1(r * t) if r * t < 700 else 0 for t in changed) - sum(same)
        low, high = (r, high) if slope > 0 else (low, r)
    return low


def test_rates_and_staleness(spark):
    r = random.Random(5)
    visits = [(f"http://h{h}.example/{p}", r.choice([r.uniform(0, 150), 30.0, 30.25]), str(r.randrange(1 + h))) for h in range(6) for p in range(4) for _ in range(9)]
    visits += [("http://once.example/", 3.0, "x")] + [("http://fast.example/", i / 2000, str(i)) for i in range(400)]
    rows = [(i, u, START + dt.timedelta(days=t), digest) for i, (u, t, digest) in enumerate(visits)]
    got = {g.url: g for g in recrawl_plan(spark.createDataFrame(rows, "visit_id long, url string, fetched_at timestamp, digest string")).collect()}

    spans, last = {}, {}
    for _, url, time, digest in sorted(rows, key=lambda v: (v[2], v[0])):
        changed, same = spans.setdefault(url.split("/")[2], ([PRIOR_DAYS], [PRIOR_DAYS]))
        if url in last and time > last[url][0]:
            (changed if digest != last[url][1] else same).append((time - last[url][0]) / dt.timedelta(days=1))
        last[url] = time, digest
    newest = max(time for time, _ in last.values())
    assert set(got) == set(last)
    for url, (time, _) in last.items():
        rate = likeliest(*spans[url.split("/")[2]])
        assert got[url].changes_per_day == pytest.approx(rate, rel=1e-9) and got[url].last_fetched_at == time
        assert got[url].stale == pytest.approx(1 - math.exp(-rate * ((newest - time) / dt.timedelta(days=1))), abs=1e-9)


def test_no_visits(spark):
    assert recrawl_plan(spark.createDataFrame([], "visit_id long, url string, fetched_at timestamp, digest string")).count() == 0
