"""IP-to-country lookup and the per-country metrics built on it.

The range file maps a lower bound to a country; an address takes the
country of the range with the greatest lower bound not above it (upper
bounds are ignored, so an address in a gap takes the preceding range).

Spark has no as-of join, and a ``between`` join would plan as a nested
loop.  Instead each range is closed at the next lower bound minus one and
cut at /16 boundaries, so that every piece lies in one /16 prefix.  The
lookup is then an equi-join on the prefix plus a ``between`` on the
piece, which plans as a hash join and yields at most one piece per
address.  The piece table has at most (ranges + 65,536) rows whatever
the traffic, and is broadcast only when its counted size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.columns import IPV4_MAX, ip_to_long


def read_ip_ranges(raw: DataFrame) -> DataFrame:
    """Typed, distinct readable ranges ``ip_from, ip_to bigint, code, country``.

    A row is readable when both bounds are non-empty ASCII digit strings
    with values up to 4294967295 and code and country are present; header,
    comment, empty and non-numeric rows are skipped.
    """
    typed = raw.select(_readable_bound("ip_from").alias("ip_from"), _readable_bound("ip_to").alias("ip_to"),
                       F.col("code"), F.col("country"))
    return (typed.where(F.col("ip_from").isNotNull() & F.col("ip_to").isNotNull()
                        & F.col("code").isNotNull() & F.col("country").isNotNull())
            .distinct())


def with_next_lower_bound(bounds: DataFrame, col: str = "ip_from", out: str = "next_from") -> DataFrame:
    """Add the smallest lower bound strictly greater than ``col``.

    ``bounds`` must hold each value of ``col`` once.  The order is taken
    within each /16 prefix, and across prefixes over the per-prefix minima,
    of which there are at most 65,536; no step sorts the whole table in
    one task.
    """
    b = bounds.withColumn("_p", F.shiftright(F.col(col), 16))
    within = b.withColumn("_next_in_p", F.lead(col).over(Window.partitionBy("_p").orderBy(col)))
    firsts = b.groupBy("_p").agg(F.min(col).alias("_p_min"))
    firsts = firsts.withColumn("_next_p_min", F.lead("_p_min").over(Window.orderBy("_p")))
    return (within.join(F.broadcast(firsts.select("_p", "_next_p_min")), "_p")
            .withColumn(out, F.coalesce("_next_in_p", "_next_p_min"))
            .drop("_p", "_next_in_p", "_next_p_min"))


def lookup_pieces(ranges: DataFrame) -> DataFrame:
    """Contiguous ranges cut into /16 pieces: ``prefix, lo, hi, country``."""
    floor = ranges.groupBy("ip_from").agg(F.min("country").alias("country"))
    closed = with_next_lower_bound(floor).withColumn(
        "end", F.coalesce(F.col("next_from") - 1, F.lit(IPV4_MAX)))
    pieces = closed.select(
        "ip_from", "end", "country",
        F.explode(F.sequence(F.shiftright("ip_from", 16), F.shiftright("end", 16))).alias("prefix"))
    return pieces.select(
        "prefix",
        F.greatest(F.col("ip_from"), F.shiftleft("prefix", 16)).alias("lo"),
        F.least(F.col("end"), F.shiftleft("prefix", 16) + 65535).alias("hi"),
        "country",
        F.col("ip_from").alias("range_from"))


def attach_country(df: DataFrame, ranges: DataFrame, ip_col: str = "ip",
                   pieces: DataFrame | None = None) -> DataFrame:
    """Left-join ``ip_num``, ``country`` and ``range_from`` onto ``df``.

    ``df`` should already be aggregated to one row per address (and day)
    so that the join does not repeat per request.  ``country`` is NULL for
    a non-IPv4 address or one below every range.
    """
    pieces = pieces if pieces is not None else lookup_pieces(ranges)
    keyed = df.withColumn("ip_num", ip_to_long(F.col(ip_col))).withColumn(
        "_prefix", F.shiftright("ip_num", 16))
    p = pieces.alias("_pc")
    joined = keyed.join(
        p, (keyed["_prefix"] == F.col("_pc.prefix")) & keyed["ip_num"].between(F.col("_pc.lo"), F.col("_pc.hi")),
        "left")
    return joined.drop("_prefix", "prefix", "lo", "hi")


def ip_country(requests: DataFrame, ranges: DataFrame) -> DataFrame:
    """One row per distinct address text: ``ip, ip_num, country``."""
    ips = requests.select("ip").distinct()
    return attach_country(ips, ranges).select("ip", "ip_num", "country")


def users_by_country(counted: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct addresses per (day, country); NULL country is one group."""
    per_ip = counted.select("day", "ip").distinct()
    return (attach_country(per_ip, ranges).groupBy("day", "country")
            .agg(F.count(F.lit(1)).alias("users")))


def hits_by_country(counted: DataFrame, ranges: DataFrame) -> DataFrame:
    """Requests per (day, country), pre-aggregated per address before the lookup."""
    per_ip = counted.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("n"))
    return (attach_country(per_ip, ranges).groupBy("day", "country")
            .agg(F.sum("n").alias("hits")))


def likes_by_countries(hits: DataFrame, ranges: DataFrame, marker: str = "like") -> DataFrame:
    """Likes, users and likes per user per (day, country), ordered by day and country."""
    per_ip = hits.groupBy("day", "ip").agg(F.count_if(F.col("url").contains(marker)).alias("likes"))
    out = (attach_country(per_ip, ranges).groupBy("day", "country")
           .agg(F.sum("likes").alias("likes"), F.count(F.lit(1)).alias("users")))
    return (out.withColumn("likes_per_user", F.col("likes") / F.col("users"))
            .orderBy("day", F.col("country").asc_nulls_last()))


def address_figures(counted: DataFrame, hits: DataFrame, marker: str = "like") -> DataFrame:
    """``day, ip, users, hits, likes`` of each address; ``users`` is 1 if it counts as a user that day."""
    seen = counted.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("hits")).select("day", "ip", F.lit(1).alias("users"), "hits", F.lit(0).cast("bigint").alias("likes"))
    liked = (hits.where(F.col("url").contains(marker)).groupBy("day", "ip").agg(F.count(F.lit(1)).alias("likes"))
             .select("day", "ip", F.lit(0).alias("users"), F.lit(0).cast("bigint").alias("hits"), "likes"))
    return seen.unionByName(liked).groupBy("day", "ip").agg(F.max("users").alias("users"), F.sum("hits").alias("hits"), F.sum("likes").alias("likes"))


def country_figures(addresses: DataFrame, ranges: DataFrame) -> DataFrame:
    """``country, value, day, figure`` above 0, from :func:`address_figures`; addresses without a country form a NULL group."""
    names = ("users", "hits", "likes")
    summed = attach_country(addresses, ranges).groupBy("day", "country").agg(*(F.sum(name).cast("bigint").alias(name) for name in names))
    figures = F.explode(F.array(*(F.struct(F.lit(name).alias("figure"), F.col(name).alias("value")) for name in names)))
    return summed.select("day", "country", figures.alias("f")).select("country", "f.value", "day", "f.figure").where("value > 0")


def unresolved_ips(counted: DataFrame, ranges: DataFrame) -> DataFrame:
    """Users and hits the lookup cannot place, per (day, cause)."""
    per_ip = counted.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("n"))
    placed = attach_country(per_ip, ranges)
    cause = (F.when(F.col("ip_num").isNull(), "not_ipv4")
             .when(F.col("country").isNull(), "below_ranges")
             .when(F.col("country") == "-", "unassigned"))
    return (placed.withColumn("cause", cause).where(F.col("cause").isNotNull())
            .groupBy("day", "cause").agg(F.count(F.lit(1)).alias("users"), F.sum("n").alias("hits")))


def _readable_bound(c: str):
    """Bound text as bigint when it is ASCII digits worth at most 2^32 - 1, else NULL."""
    digits = F.regexp_replace(F.col(c), r"^0+(?=[0-9])", "")
    return F.when(F.col(c).rlike(r"^[0-9]+\z") & (F.length(digits) <= 10)
                  & (digits.try_cast("bigint") <= IPV4_MAX), digits.try_cast("bigint"))


def ip_range_quality(raw: DataFrame) -> DataFrame:
    """One row per issue of the range file, with the number of rows concerned.

    ``unreadable`` counts rows the reader skips, ``repeated`` the exact
    copies; the other four are judged over the distinct readable rows in
    lower-bound order, against the next greater lower bound.
    """
    ok = (_readable_bound("ip_from").isNotNull() & _readable_bound("ip_to").isNotNull()
          & F.col("code").isNotNull() & F.col("country").isNotNull())
    unreadable = raw.agg(F.lit("unreadable").alias("issue"), F.count_if(~ok).alias("rows"))
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    repeated = copies.agg(F.lit("repeated").alias("issue"),
                          F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("rows"))

    readable = read_ip_ranges(raw)
    nxt = with_next_lower_bound(readable.select("ip_from").distinct())
    r = readable.join(nxt, "ip_from")
    checks = {
        "inverted": F.col("ip_to") < F.col("ip_from"),
        "gap": F.col("ip_to") + 1 < F.col("next_from"),
        "overlap": F.col("ip_to") >= F.col("next_from"),
        "untidy_name": F.col("country").rlike(r"^\s|\s\z"),
    }
    counted = r.agg(*[F.count_if(c).alias(n) for n, c in checks.items()])
    per_check = counted.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("issue"), F.col(n).alias("rows")) for n in checks])).alias("s")).select("s.*")
    return (unreadable.unionByName(repeated).unionByName(per_check)
            .select("issue", F.col("rows").cast("bigint").alias("rows")))
