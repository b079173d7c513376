"""Likers in common, influence and open visits, against plain counts over small made-up logs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from logpulse.operators import affinity, filters, sessions
from tests.logs import frame, line


@pytest.mark.parametrize("seed", range(3))
def test_also_liked(spark, seed):
    pick = random.Random(seed)
    profiles = [f"id{i}" for i in range(40)]
    # One gateway likes everything, and some profiles have no other liker or the same two.
    likes = [(p, "gateway") for p in profiles] + [(p, "second") for p in profiles[:15]]
    likes += [(pick.choice(profiles[10:]), f"10.0.0.{pick.randint(0, 12)}") for _ in range(90)]
    likers = defaultdict(set)
    for profile, ip in likes:
        likers[profile].add(ip)
    expected = []
    for profile in profiles:
        others = [(-len(likers[profile] & likers[o]) / len(likers[profile] | likers[o]), o, len(likers[profile] & likers[o])) for o in profiles if o != profile]
        best = sorted(o for o in others if o[2] >= 2)[:10]
        expected += [(profile, rank, o, common, -similarity) for rank, (similarity, o, common) in enumerate(best, 1)]
    table = spark.createDataFrame(likes + likes[:20], "profile string, ip string")
    assert sorted(map(tuple, affinity.also_liked(table).collect())) == sorted(expected)
    assert affinity.also_liked(table.where("false")).count() == 0


def test_influence_solves_its_equations(spark):
    pick = random.Random(1)
    names = [f"id{i}" for i in range(30)]
    steps = {(a, b): pick.randint(1, 9) for a, b in ((pick.choice(names[:25]), pick.choice(names)) for _ in range(70)) if a != b}
    steps |= {("x", "y"): 3, ("y", "x"): 1, ("z", "x"): 1}  # visitors who go to and fro
    nodes = {node for pair in steps for node in pair}
    out = defaultdict(int)
    for (a, _), n in steps.items():
        out[a] += n
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(400):
        lost = sum(score for node, score in scores.items() if node not in out)
        new = dict.fromkeys(nodes, (0.15 + 0.85 * lost) / len(nodes))
        for (a, b), n in steps.items():
            new[b] += 0.85 * scores[a] * n / out[a]
        scores = new
    table = spark.createDataFrame([(*pair, n) for pair, n in steps.items()], "profile string, next_profile string, steps long")
    table = table.where("profile <> next_profile")  # as in real steps; Spark carries such conditions through checkpoints
    found = dict(map(tuple, affinity.profile_influence(table).collect()))
    assert found == pytest.approx(scores, rel=1e-3)
    assert affinity.profile_influence(table.where("false")).count() == 0


def test_influence_ends_when_all_gains_shrink_alike(spark, monkeypatch):
    pick, stored = random.Random(3), []
    steps = {(f"id{pick.randrange(20)}", f"id{pick.randrange(20)}") for _ in range(200)}
    table = spark.createDataFrame([(a, b, 1) for a, b in sorted(steps) if a != b], "profile string, next_profile string, steps long")
    checkpoint = type(table).checkpoint
    monkeypatch.setattr(type(table), "checkpoint", lambda self, *args: stored.append(1) or checkpoint(self, *args))
    assert affinity.profile_influence(table).agg({"score": "sum"}).first()[0] == pytest.approx(1)
    assert (len(stored) - 2) * affinity.ROUNDS <= 24  # the links and the start are stored as well


def test_open_visits(spark):
    pick = random.Random(2)
    start = dt.datetime(2024, 1, 5, 21)
    hits = [(f"10.0.0.{pick.randint(1, 9)}", start + dt.timedelta(seconds=pick.randint(0, 6 * 3600))) for _ in range(150)]
    hits += [("10.0.1.1", start), ("10.0.1.1", start + dt.timedelta(seconds=1800)), ("10.0.1.1", start + dt.timedelta(seconds=3601)), ("10.0.1.2", start + dt.timedelta(seconds=3599))]
    visits = []
    for ip in {ip for ip, _ in hits}:
        last = None
        for at in sorted({ts for other, ts in hits if other == ip}):
            if last is None or (at - last).total_seconds() > 1800:
                visits.append([at, at])
            visits[-1][1] = last = at
    expected = []
    for hour in range(8):
        seconds = [start + dt.timedelta(hours=hour, seconds=s) for s in range(3600)]
        opened = [v for v in visits if v[0] <= seconds[-1] and v[1] >= seconds[0]]
        at_once = [sum(a <= second <= b for a, b in opened) for second in seconds]
        if opened:
            expected.append((seconds[0], len(opened), max(at_once), seconds[at_once.index(max(at_once))], sum(at_once) / 3600))
    log = [(pick.choice(["2024-01-05", "2024-01-09"]), line(ip, f"{ts:%Y-%m-%d %H:%M:%S}", "/")) for ip, ts in hits + hits[:30]]
    found = sessions.open_visits(sessions.visits_across_days(filters.successful_hits(frame(spark, log)))).orderBy("hour_start").collect()
    assert list(map(tuple, found)) == expected
