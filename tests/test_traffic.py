"""Slow hours and audiences against direct computations on made-up requests."""

import collections
import datetime as dt
import random
import statistics

import pytest

from panelstack import schemas
from panelstack.plans import traffic
from panelstack.warehouse import Warehouse

START = dt.datetime(2026, 11, 25, tzinfo=dt.timezone.utc)


def requests(spark, rows):
    return spark.createDataFrame([("id", ts, "GET", path, None, 200, ms, client, None) for ts, path, ms, client in rows], schemas.REQUEST_LOG)


def test_slow_hours_equal_brute_force(spark):
    rng = random.Random(1)
    # Long gaps, so that some hours have no week before them.
    hours = sorted(rng.sample(range(24 * 40), 60) + [0, 168, 169])
    rows = []
    for hour in hours:
        for _ in range(rng.randint(1, 5)):
            ms = None if rng.random() < 0.1 else round(rng.uniform(1, 9) * (8 if rng.random() < 0.1 else 1), 3)
            rows.append((START + dt.timedelta(hours=hour, seconds=rng.randint(0, 3599)), rng.choice(["/manga/a", "/manga/b", "/health", None]), ms, None))
    cells = collections.defaultdict(list)
    for ts, path, ms, _ in rows:
        if ms is not None:
            cells["/manga/{id}" if path and path.startswith("/manga") else path, ts.replace(minute=0, second=0)].append(ms)
    medians = {cell: statistics.median(own) for cell, own in cells.items()}
    found = traffic.slow_hours(requests(spark, rows)).collect()
    assert len(found) == len(medians)
    for row in found:
        hour = row.hour.replace(tzinfo=dt.timezone.utc)
        before = [m for (path, h), m in medians.items() if path == row.endpoint and hour - dt.timedelta(days=7) <= h < hour]
        usual = statistics.median(before) if before else None
        assert row.median_ms == pytest.approx(medians[row.endpoint, hour]) and row.usual_ms == (usual and pytest.approx(usual))
        assert row.slow == bool(before and row.median_ms > 2 * usual)


def test_months_come_from_stored_days(spark, scratch_dir):
    rows = [(START + dt.timedelta(days=i % 10, seconds=i), "/manga", 1.0, f"10.0.{i % 3000}") for i in range(9000)]
    rows += [(START, "/health", 1.0, None), (START, None, 1.0, "x"), (START + dt.timedelta(days=1), None, 1.0, "x")]
    warehouse = Warehouse(spark, scratch_dir)
    for _ in range(2):
        found = {(r.period, r.starts.month, r.starts.day, r.endpoint): (r.requests, r.clients) for r in traffic.endpoint_audience(warehouse, requests(spark, rows)).collect()}
        assert found["day", 11, 25, "/health"] == found["month", 11, 1, "/health"] == (1, 0)
        assert found["month", 11, 1, None] == (2, 1)
        for month in (11, 12):
            days = [own for (period, m, _, endpoint), own in found.items() if (period, m, endpoint) == ("day", month, "/manga")]
            true = len({client for ts, path, _, client in rows if ts.month == month and path == "/manga"})
            assert found["month", month, 1, "/manga"][0] == sum(n for n, _ in days)
            assert found["month", month, 1, "/manga"][1] == pytest.approx(true, rel=0.05)
