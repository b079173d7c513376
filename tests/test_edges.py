"""Boundary cases of the metrics, on small made-up logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logpulse.operators import filters, geo, profiles, retention, sessions
from tests.logs import frame, line

D = dt.date.fromisoformat


def hits_of(spark, rows):
    return filters.successful_hits(frame(spark, rows))


def test_sessions_gap_ties_and_midnight(spark):
    a, b, c = "10.0.0.1", "10.0.0.2", "10.0.0.3"
    rows = [
        ("2024-01-05", line(a, "2024-01-05 10:00:00", "/", referer="a")),
        ("2024-01-05", line(a, "2024-01-05 10:00:00", "/", referer="b")),
        ("2024-01-05", line(a, "2024-01-05 10:30:00", "/", referer="z")),
        ("2024-01-05", line(a, "2024-01-05 11:00:01", "/", referer="-")),
        ("2024-01-05", line(b, "2024-01-05 09:00:00", "/", referer="c")),
        ("2024-01-05", line(b, "2024-01-05 09:20:00", "/", status=404)),
        ("2024-01-05", line(b, "2024-01-05 09:40:00", "/", referer="c")),
        ("2024-01-05", line(c, "2024-01-05 23:59:00", "/")),
        ("2024-01-06", line(c, "2024-01-06 00:01:00", "/")),
    ]
    s = sessions.sessionize(hits_of(spark, rows))
    avg = {r.day: (r.sessions, r.avg_seconds) for r in sessions.average_session_time(s).collect()}
    assert avg[D("2024-01-05")] == (5, 360.0)
    assert avg[D("2024-01-06")] == (1, 0.0)
    refs = {(r.day, r.referer): r.sessions for r in sessions.session_referers(s).collect()}
    assert refs == {(D("2024-01-05"), "-"): 2, (D("2024-01-05"), "b"): 1, (D("2024-01-05"), "c"): 2,
                    (D("2024-01-06"), "-"): 1}


def test_session_boundary_is_strictly_above_1800_seconds(spark):
    rows = [("2024-01-05", line("10.0.0.9", t, "/")) for t in
            ["2024-01-05 10:00:00", "2024-01-05 10:30:00", "2024-01-05 11:00:01", "2024-01-05 11:30:02"]]
    s = sessions.sessionize(hits_of(spark, rows)).orderBy("start").collect()
    assert [(r.duration, r.hits) for r in s] == [(1800, 2), (0, 1), (0, 1)]


def test_new_users_window(spark):
    def at(ip, day, status=200):
        return (day, line(ip, f"{day} 12:00:00", "/", status=status))
    rows = [at("1.0.0.16", "2024-01-07"), at("1.0.0.16", "2024-01-20"),  # P: seen 13 days before
            at("1.0.0.17", "2024-01-06"), at("1.0.0.17", "2024-01-20"),  # Q: seen 14 days before
            at("1.0.0.18", "2024-01-20"), at("1.0.0.18", "2024-01-20"),  # R: twice on the day
            at("1.0.0.19", "2024-01-19", 404), at("1.0.0.19", "2024-01-20"),  # S: only a 404 before
            at("1.0.0.20", "2024-01-19")]  # T: not on the day
    lines = frame(spark, rows)
    days = lines.select("day").distinct()
    flags = retention.new_user_flags(filters.counted_requests(lines), days)
    got = {r.day: r.users for r in retention.new_users(flags).collect()}
    assert got[D("2024-01-20")] == 3
    new = {r.ip for r in retention.new_users_list(flags).where(F.col("day") == D("2024-01-20")).collect()}
    assert new == {"1.0.0.17", "1.0.0.18", "1.0.0.19"}


def test_like_streak(spark):
    def like(p, day, status=200):
        return (day, line("9.9.9.9", f"{day} 08:00:00", f"/{p}?like=1", status=status))
    rows = [like("id1", "2024-01-03"), like("id1", "2024-01-04"), like("id1", "2024-01-05"), like("id1", "2024-01-05"),
            like("id2", "2024-01-02"), like("id2", "2024-01-03"), like("id2", "2024-01-05"),
            like("id3", "2024-01-03"), like("id3", "2024-01-04"), like("id3", "2024-01-05", 404)]
    rows += [(d, line("9.9.9.9", f"{d} 09:00:00", "/id4")) for d in ["2024-01-03", "2024-01-04", "2024-01-05"]]
    streaks = retention.like_streaks(filters.counted_requests(frame(spark, rows)))
    got = {r.day: r.profiles for r in retention.profile_liked_three_days(streaks).collect()}
    assert got[D("2024-01-05")] == 1


def test_last_three_visitors_and_likers(spark):
    e, f, g, h = "10.1.0.5", "10.1.0.6", "10.1.0.7", "10.1.0.8"
    rows = [("2024-01-05", line(e, "2024-01-05 10:00:00", "/id1?like=1")),
            ("2024-01-06", line(f, "2024-01-06 10:00:00", "/id1?like=1")),
            ("2024-01-09", line(g, "2024-01-09 10:00:00", "/id1?like=1")),
            ("2024-01-09", line(g, "2024-01-09 10:00:00", "/id1?like=1")),
            ("2024-01-10", line(g, "2024-01-10 07:00:00", "/id1?like=1")),
            ("2024-01-10", line(h, "2024-01-10 08:00:00", "/id1"))]
    lines = frame(spark, rows)
    days = lines.select("day").distinct()
    hits = filters.successful_hits(lines)
    got = {(r.day, r.page): r.users for r in profiles.profile_last_three_liked_users(hits, days).collect()}
    assert got[(D("2024-01-10"), "id1")] == [h, g, g]
    likers = {(r.day, r.page): r.users for r in profiles.last_three_likers(hits, days).collect()}
    assert likers[(D("2024-01-10"), "id1")] == [g, f]


def test_geo_floor_lookup(spark):
    ranges = spark.createDataFrame([("100", "199", "XA", "X"), ("300", "399", "YA", "Y")],
                                   "ip_from string, ip_to string, code string, country string")
    typed = geo.read_ip_ranges(ranges)
    ips = ["0.0.0.99", "0.0.0.100", "0.0.0.199", "0.0.0.250", "0.0.1.44", "0.0.1.144", "::1", "1.2.3.256"]
    df = spark.createDataFrame([(i,) for i in ips], "ip string")
    got = {r.ip: r.country for r in geo.ip_country(df, typed).collect()}
    assert got == {"0.0.0.99": None, "0.0.0.100": "X", "0.0.0.199": "X", "0.0.0.250": "X", "0.0.1.44": "Y",
                   "0.0.1.144": "Y", "::1": None, "1.2.3.256": None}


def test_geo_lookup_across_prefixes_and_ties(spark):
    # A range that spans several /16 blocks, two rows sharing a lower bound, and the top of the space.
    ranges = spark.createDataFrame([("16777216", "16777300", "A", "Bee"), ("16777216", "16777300", "A", "Ant"),
                                    ("4294967000", "4294967295", "Z", "Zed")],
                                   "ip_from string, ip_to string, code string, country string")
    df = spark.createDataFrame([("1.0.0.0",), ("1.200.3.4",), ("200.1.1.1",), ("255.255.255.255",), ("0.255.0.0",)],
                               "ip string")
    got = {r.ip: r.country for r in geo.ip_country(df, geo.read_ip_ranges(ranges)).collect()}
    assert got == {"1.0.0.0": "Ant", "1.200.3.4": "Ant", "200.1.1.1": "Ant", "255.255.255.255": "Zed",
                   "0.255.0.0": None}


def test_profile_modes(spark):
    urls = ["/id5", "/id5?like=1", "/friends/id5", "/id5/", "/ID12", "/id012", "/id12?like=1&src=feed", "/likes"]
    rows = [("2024-01-05", line("10.3.0.1", "2024-01-05 10:00:00", u)) for u in urls]
    got = {(r.url, r.mode): r.profile for r in filters.profile_views(hits_of(spark, rows)).collect()}
    assert got == {("/id5", "exact"): "id5", ("/id5", "suffix"): "id5", ("/id5", "anywhere"): "id5",
                   ("/id5?like=1", "anywhere"): "id5",
                   ("/friends/id5", "suffix"): "id5", ("/friends/id5", "anywhere"): "id5",
                   ("/id5/", "anywhere"): "id5",
                   ("/id012", "exact"): "id012", ("/id012", "suffix"): "id012", ("/id012", "anywhere"): "id012",
                   ("/id12?like=1&src=feed", "anywhere"): "id12"}
    markers = {(r.url, r.marker) for r in filters.like_requests(hits_of(spark, rows)).collect()}
    assert markers == {("/id5?like=1", "like=1"), ("/id5?like=1", "like"), ("/id12?like=1&src=feed", "like=1"),
                       ("/id12?like=1&src=feed", "like"), ("/likes", "like")}


def test_sessions_ignore_the_session_time_zone(spark):
    # 02:29 does not exist in New York on 2024-03-10; the log's wall-clock times must still be 1800 s apart.
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [("2024-03-10", line("10.0.0.7", "2024-03-10 01:59:00", "/")),
                ("2024-03-10", line("10.0.0.7", "2024-03-10 02:29:00", "/")),
                ("2024-03-10", line("10.0.0.7", "2024-03-10 02:59:01", "/"))]
        s = sessions.sessionize(hits_of(spark, rows)).orderBy("start").collect()
        assert [(r.duration, r.hits) for r in s] == [(1800, 2), (0, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
