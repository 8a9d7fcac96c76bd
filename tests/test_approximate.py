"""The approximate reports against exact answers computed by brute force."""

import numpy as np
import pandas as pd

from dimstack.plans import audience, players, seasons, weblog
from dimstack.sources import tables
from support import data_dir


def _within_ranks(values, estimate, lo, hi) -> bool:
    v = np.sort(np.asarray(values, dtype=float))
    return np.quantile(v, lo, method="inverted_cdf") <= estimate <= np.quantile(v, hi, method="inverted_cdf")


def test_monthly_active_users_estimate_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {r.month_start: r.active_users_estimate for r in weblog.monthly_active_users_approx(spark, folder).collect()}
    ev = weblog.valid_events(spark, folder).select("user_id", "event_date").toPandas()
    ev["month"] = pd.to_datetime(ev["event_date"]).dt.to_period("M").dt.start_time.dt.date
    exact = ev.dropna(subset=["user_id"]).groupby("month")["user_id"].nunique().to_dict()
    assert set(got) == set(ev["month"])
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_daily_hit_quantiles_between_exact_ranks(spark):
    folder = data_dir("sf0.01")
    got = {r.day: (r.p50_hits, r.p90_hits) for r in weblog.daily_hits_quantiles_approx(spark, folder).collect()}
    ev = weblog.valid_events(spark, folder).select("user_id", "event_date").toPandas().dropna(subset=["user_id"])
    hits = ev.groupby(["event_date", "user_id"]).size()
    assert set(got) == set(hits.index.get_level_values(0))
    for day, per_user in hits.groupby(level=0):
        p50, p90 = got[day]
        assert _within_ranks(per_user.values, p50, 0.49, 0.51)
        assert _within_ranks(per_user.values, p90, 0.89, 0.91)


def test_season_point_quantiles_between_exact_ranks(spark):
    folder = data_dir("sf0.01")
    got = {r.season: (r.p50_pts, r.p90_pts) for r in players.season_points_quantiles_approx(spark, folder).collect()}
    rows = players.season_rows(spark, folder).select("season", "pts").toPandas().dropna()
    assert set(got) == set(rows["season"])
    for season, group in rows.groupby("season"):
        p50, p90 = got[season]
        assert _within_ranks(group["pts"].values, p50, 0.49, 0.51)
        assert _within_ranks(group["pts"].values, p90, 0.89, 0.91)


def test_rolling_users_from_sketches(spark):
    folder = data_dir("sf0.01")
    exact = {(r.day, r.window_days): r.users for r in audience.rolling_users_exact(spark, folder).collect()}
    found = {(r.day, r.window_days): r.users_estimate for r in audience.rolling_users_sketch(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_quantiles_of_every_span(spark):
    folder = data_dir("sf0.01")
    rows = tables.player_seasons(spark, folder).where("pts is not null").distinct().select("season", "pts").collect()
    found = seasons.points_quantiles_by_span(spark, folder).collect()
    assert len(found) == 27 * 28 // 2
    for r in found[::17]:
        values = sorted(x.pts for x in rows if r.first_season <= x.season <= r.last_season)
        for value, rank in ((r.p50_pts, 0.5), (r.p90_pts, 0.9)):
            below, upto = (sum(v < value for v in values), sum(v <= value for v in values))
            assert below / len(values) - 0.01 <= rank <= upto / len(values) + 0.01
