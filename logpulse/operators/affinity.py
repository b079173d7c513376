"""Relations between profiles: shared likers, and weight in the paths of visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def also_liked(likes: DataFrame, k: int = 10, least_common: int = 2) -> DataFrame:
    """``profile, rank, other_profile, common_likers, similarity``: the ``k`` profiles whose likers overlap most.

    ``likes`` holds ``profile, ip`` of every like; repeats don't matter.
    Similarity is the share of common likers among all likers of the two;
    pairs with fewer than ``least_common`` (at least 2) aren't ranked.

    Two steps keep shared gateways, which like much, from pairing everything
    with everything.  Profiles with the same likers are compared as one class,
    of which a ranking needs k + 1 members at most.  And as a pair has at least
    two common likers, one of them isn't the busiest address: that one proposes
    no pairs and is only added to the counts of those found.
    """
    if least_common < 2:
        raise ValueError("pairs need at least two common likers")
    likers = likes.select("profile", "ip").distinct()
    busiest = likers.groupBy("ip").count().orderBy(F.desc("count"), "ip").limit(1).select("ip", F.lit(True).alias("busiest"))
    likers = likers.join(F.broadcast(busiest), "ip", "left").withColumn("busiest", F.col("busiest").isNotNull())

    hashes = (F.xxhash64("ip"), F.xxhash64("ip", F.lit(1)))
    same_likers = ("likers", "one", "two")
    profiles = likers.groupBy("profile").agg(
        F.count(F.lit(1)).alias("likers"), F.bit_xor(hashes[0]).alias("one"), F.bit_xor(hashes[1]).alias("two"), F.max("busiest").alias("by_busiest"))
    classes = profiles.groupBy(*same_likers).agg(F.min("profile").alias("class"), F.max("by_busiest").alias("by_busiest"))
    members = profiles.join(classes.select(*same_likers, "class"), list(same_likers)).select("class", "profile")

    light = likers.where(~F.col("busiest")).join(classes.select(F.col("class").alias("profile"), "likers", "by_busiest"), "profile")
    left = light.select("ip", F.col("profile").alias("class"), F.col("likers").alias("own"), "by_busiest")
    right = light.select("ip", F.col("profile").alias("other"), F.col("likers").alias("others"), F.col("by_busiest").alias("other_by_busiest"))
    pairs = (left.join(right, "ip").where("class < other").groupBy("class", "other", "own", "others", (F.col("by_busiest") & F.col("other_by_busiest")).alias("both"))
             .agg(F.count(F.lit(1)).alias("n")).withColumn("common", F.col("n") + F.col("both").cast("int")).where(F.col("common") >= least_common)
             .select("class", "other", "common", (F.col("common") / (F.col("own") + F.col("others") - F.col("common"))).alias("similarity")))
    alike = classes.where(F.col("likers") >= least_common).select("class", F.col("class").alias("other"), F.col("likers").alias("common"), F.lit(1.0).alias("similarity"))
    both_ways = pairs.unionByName(pairs.select(F.col("other").alias("class"), F.col("class").alias("other"), "common", "similarity")).unionByName(alike)

    def best(rows: DataFrame, of: str, by: str, most: int) -> DataFrame:
        order = Window.partitionBy(of).orderBy(F.desc("similarity"), by)
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    # A class is led by its first member, so the k + 1 best classes hold the k + 1 best members.
    first = Window.partitionBy("class").orderBy("profile")
    leading = (members.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
               .select(F.col("class").alias("other"), F.col("profile").alias("other_profile")))
    ranked = best(best(both_ways, "class", "other", k + 1).drop("rank").join(leading, "other"), "class", "other_profile", k + 1)
    found = members.join(ranked.drop("rank", "other"), "class").where("profile <> other_profile")
    return best(found, "profile", "other_profile", k).select("profile", "rank", "other_profile", F.col("common").alias("common_likers"), "similarity")


ROUNDS = 4
# Gains below this share of a sum come from rounding.
ROUNDING = 1e-10


def profile_influence(steps: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """``profile, score``: how often a visitor is at each profile who follows the usual steps without end.

    ``steps`` holds ``profile, next_profile, steps``.  With the chance
    ``damping`` the visitor takes one of the steps from a profile, by their
    number, and else, or where no step leads on, goes to any profile.  The
    scores sum to 1.

    A constant for every profile is passed along the steps and added up round by
    round; scaling the sums to 1 accounts for the profiles that no step leaves.
    If ``ROUNDS`` rounds add to each profile at least a share s and at most a
    share r < 1 of what the same number added before, all that is still to come
    is between s / (1 - s) and r / (1 - r) of the last gain, as later rounds keep
    within the same shares.  The middle of the two is added when half their
    distance is below ``tolerance`` of every sum.
    """
    totals = steps.groupBy("profile").agg(F.sum("steps").alias("total"))
    links = steps.join(totals, "profile").select("profile", "next_profile", (damping * F.col("steps") / F.col("total")).alias("share")).checkpoint()
    start = links.select(F.explode(F.array("profile", "next_profile")).alias("profile")).distinct().withColumn("score", F.lit(1.0)).checkpoint()

    def follow(scores: DataFrame) -> DataFrame:
        passed = links.join(scores, "profile").select(F.col("next_profile").alias("profile"), (F.col("score") * F.col("share")).alias("score"))
        return passed.unionByName(start).groupBy("profile").agg(F.sum("score").alias("score"))

    state = start.withColumn("gain", F.lit(0.0))
    while True:
        scores = state.select("profile", "score")
        for _ in range(ROUNDS):
            scores = follow(scores)
        grown = F.col("new") - F.col("score")
        gain = F.when(grown > ROUNDING * F.col("new"), grown).otherwise(0.0)
        # Profiles that gained nothing twice gain nothing later, so they have no share.
        ratio = F.when((gain == 0) & (F.col("gain") == 0), None).when(F.col("gain") == 0, float("inf")).otherwise(gain / F.nullif("gain", F.lit(0.0)))
        state = state.join(scores.withColumnRenamed("score", "new"), "profile").select("profile", F.col("new").alias("score"), gain.alias("gain"), ratio.alias("ratio")).checkpoint()
        found = state.agg(F.min("ratio").alias("least"), F.max("ratio").alias("most"),
                          F.max(F.col("gain") / F.col("score")).alias("gain"), F.count(F.lit(1)).alias("profiles")).first()
        least, most = found["least"] or 0.0, found["most"] or 0.0
        if most >= 1:
            continue
        low, high = least / (1 - least), most / (1 - most)
        if not found["profiles"] or found["gain"] * (high - low) / 2 <= tolerance:
            state = state.select("profile", (F.col("score") + F.col("gain") * (low + high) / 2).alias("score"))
            total = state.agg(F.sum("score")).first()[0]
            return state.select("profile", (F.col("score") / F.lit(total or 1.0)).alias("score"))
