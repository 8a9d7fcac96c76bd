"""Network measures, name matching and rolling users against brute force, on small made-up rows."""

import random

import numpy as np
import pytest

from dimstack.operators import matching
from dimstack.plans import audience, weblog
from test_warehouse_loads import hits, write


@pytest.fixture(scope="module")
def links():
    """A hub linked to most others, a chain, and a pair apart; some links repeat or lead to themselves."""
    rng = random.Random(4)
    some = [(rng.randrange(30), rng.randrange(30)) for _ in range(80)]
    return [*some, *((0, i) for i in range(1, 25)), *((i, i + 1) for i in range(29, 40)), (50, 51), (50, 51), (51, 50)]


def neighbours(links):
    out = {}
    for a, b in links:
        if a != b:
            out.setdefault(a, set()).add(b)
            out.setdefault(b, set()).add(a)
    return out


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_every_close_name_is_found(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abé ", k=rng.randint(0, 7)))
    left, right = {word() for _ in range(60)}, {word() for _ in range(60)}
    want = set()
    for a in left - right:
        near = {b: edits(a, b) for b in right - left}
        want |= {(a, b, d) for b, d in near.items() if d == min(near.values()) <= 2}
    frame = lambda names, name: spark.createDataFrame([(n,) for n in [*names, *names, None]], f"{name} string")
    assert set(map(tuple, matching.closest_names(frame(left, "x"), frame(right, "y")).collect())) == want
    assert want


def test_windows_are_answered_from_stored_days(spark, scratch):
    log, wh = f"{scratch}/log", f"{scratch}/wh"
    users = lambda: {
        (r.day.day, r.window_days): r.users for r in audience.rolling_users_exact(spark, log, longest=3, warehouse=wh).collect()
    }
    write(spark, log, "web_events", hits((7 << 50, 1), (-5, 1), (7 << 50, 2), (None, 3)))
    weblog.events_ingest(spark, log, warehouse=wh)
    first = {(1, 1): 2, (1, 2): 2, (1, 3): 2, (2, 1): 1, (2, 2): 2, (2, 3): 2, (3, 1): 0, (3, 2): 1, (3, 3): 2}
    assert users() == first
    stored = audience.rolling_users_exact(spark, log, longest=3, warehouse=wh)
    assert all("/daily_users/" in f for f in stored.inputFiles())
    write(spark, log, "web_events", hits((9, 5), (-5, 5)))
    weblog.events_ingest(spark, log, warehouse=wh)
    assert users() == first | {(4, 1): 0, (4, 2): 0, (4, 3): 1, (5, 1): 2, (5, 2): 2, (5, 3): 2}
    numbers = spark.read.parquet(f"{wh}/user_numbers").collect()
    assert sorted((r.user_id, r.position) for r in numbers) == [(-5, 1), (9, 3), (7 << 50, 2)]


def test_a_log_without_valid_rows_has_no_windows(spark, scratch):
    write(spark, scratch, "web_events", [{"event_time": "N/A", "url": "/", "host": "a"}])
    assert audience.rolling_users_exact(spark, scratch).count() == 0
