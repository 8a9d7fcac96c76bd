"""Changes between table versions, and absences at every level, on small made-up rows."""

import datetime as dt
import random

from dimstack.operators.changes import table_changes
from dimstack.plans import seasons
from test_warehouse_loads import write


def test_planted_changes_are_found(spark):
    rng = random.Random(1)
    old = {(rng.randrange(900), i % 2): (rng.choice(["a", None]), rng.randrange(3)) for i in range(600)}
    new = dict(old)
    keys = sorted(old)
    for key in keys[:5]:
        del new[key]
    for key in keys[5:10]:
        new[key] = ("b", None)
    new |= {(1000 + i, 0): (None, i) for i in range(5)}
    frame = lambda rows: spark.createDataFrame([(*k, *v) for k, v in rows.items()], "x int, y int, v string, w int")
    got = {tuple(r) for r in table_changes(frame(old), frame(new), ["x", "y"], ["v", "w"], buckets=64).collect()}
    want = {(*k, "dropped", *old[k], None, None) for k in keys[:5]}
    want |= {(*k, "changed", *old[k], "b", None) for k in keys[5:10]}
    want |= {(1000 + i, 0, "inserted", None, None, None, i) for i in range(5)}
    assert got == want
    assert table_changes(frame(old), frame(old), ["x", "y"], ["v", "w"]).count() == 0


def test_players_without_a_name_are_told_apart_from_totals(spark, scratch):
    write(spark, scratch, "games", [{"game_id": 1, "game_date_est": dt.date(2002, 1, 5), "season": 2001, "home_team_id": 7}])
    write(spark, scratch, "game_details", [
        {"game_id": 1, "team_id": 7, "player_id": 50, "player_name": "x"},
        {"game_id": 1, "team_id": 8, "player_id": 51, "comment": "NWT - made up"},
    ])
    found = {tuple(r) for r in seasons.absence_rates_all_levels(spark, scratch).collect()}
    assert found == {
        ("x", True, "player and place", 1, 0, 0.0), (None, False, "player and place", 1, 1, 1.0),
        ("x", None, "player", 1, 0, 0.0), (None, None, "player", 1, 1, 1.0),
        (None, True, "place", 1, 0, 0.0), (None, False, "place", 1, 1, 1.0), (None, None, "all", 2, 1, 0.5),
    }
