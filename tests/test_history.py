"""Per-batch history: running totals and the standing top N, against a brute force."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from events import make_events

from viewpulse.operators import history as H


def _brute_standing(rows, n):
    df = pd.DataFrame(rows, columns=["batch_id", "event_id", "publisher_id", "clip", "country", "vt", "ts"])
    out = {}
    for b in sorted(df["batch_id"].unique()):
        upto = df[(df["batch_id"] <= b) & df["publisher_id"].notna()]
        counts = upto.groupby("publisher_id")["event_id"].count().reset_index(name="n")
        counts["key"] = counts["publisher_id"].map(lambda s: s.encode())
        counts = counts.sort_values(["n", "key"], ascending=[False, True]).head(n)
        out[int(b)] = ",".join(counts["publisher_id"])
    return out


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_leaderboard_history_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    pubs = [f"p{i:02d}" for i in range(rng.randint(3, 30))]
    batches = sorted(rng.sample(range(0, 60), rng.randint(1, 12)))
    rows = []
    for b in batches:
        # Publishers rise and fall between batches; some batches have no publisher at all.
        active = rng.sample(pubs, rng.randint(0, len(pubs)))
        for p in active:
            for _ in range(rng.choice([1, 1, 2, 5, 20])):
                eid = None if rng.random() < 0.1 else f"e{len(rows)}"
                rows.append((b, eid, p, "0001", "IT", 1.0, 1704110400.0))
        rows.append((b, f"x{b}", None, "0001", "IT", 1.0, 1704110400.0))
    n = rng.choice([1, 3, 10])
    got = {r[0]: r[1] for r in H.leaderboard_history(make_events(spark, rows), n).collect()}
    assert got == _brute_standing(rows, n)


def test_leaderboard_history_expands_few_candidates(spark):
    # Each batch brings new publishers that are never updated again: the longest possible spans.
    batches, n = 100, 2
    rows = [(b, f"e{b}-{p}-{i}", f"p{b:03d}-{p}", "0001", "IT", 1.0, 1704110400.0) for b in range(batches) for p in range(n) for i in range(1 + b % 7)]
    events = make_events(spark, rows)
    assert H.standing_candidates(events, n).count() <= 2 * n * batches**1.5
    assert {r[0]: r[1] for r in H.leaderboard_history(events, n).collect()} == _brute_standing(rows, n)


def test_cumulative_totals_end_at_all_time_totals(spark):
    rng = random.Random(9)
    rows = [(rng.randint(0, 9), f"e{i}", f"p{rng.randint(0, 5)}", "0001", "IT", round(rng.random() * 30, 1), 1.7e9)
            for i in range(500)]
    cum = H.cumulative_publisher_totals(make_events(spark, rows)).toPandas()
    last = cum.sort_values("batch_id").groupby("publisher_id").tail(1).set_index("publisher_id")
    df = pd.DataFrame(rows, columns=["b", "e", "p", "c", "k", "vt", "ts"])
    for p, g in df.groupby("p"):
        assert last.loc[p, "count"] == len(g)
        assert last.loc[p, "viewable_time"] == pytest.approx(g["vt"].sum(), abs=1e-9)
