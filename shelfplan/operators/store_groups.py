"""Stores grouped by how their sales spread over the week.

K-means from several starts at once.  The driver holds only the centres; each round, Spark
gives every store to its nearest centre of each start and averages the groups.  Shares are
added up as whole numbers, so the order of rows never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfplan.functions.dates import iso_weekday
from shelfplan.session import ensure_checkpoint_dir

_UNIT = 10**12
_STARTS = 10
_ROUNDS = 50

Centres = list[list[list[float]]]


def weekday_profiles(valid_sale: DataFrame) -> DataFrame:
    """(branch_id, profile): the share of each weekday, Monday first, in a store's units sold."""
    weekday = iso_weekday(F.col("sale_date"))
    units = valid_sale.where("sale_count > 0").groupBy("branch_id").agg(
        F.sum("sale_count").alias("all"), *[F.coalesce(F.sum(F.when(weekday == d, F.col("sale_count"))), F.lit(0)).alias(f"u{d}") for d in range(1, 8)])
    return units.select("branch_id", F.array(*[F.col(f"u{d}") / F.col("all") for d in range(1, 8)]).alias("profile"))


def _nearest(centres: Column) -> Column:
    """(distance, group) of the centre nearest to ``profile``; the distance is squared."""
    return F.array_min(F.transform(centres, lambda centre, group: F.struct(
        F.aggregate(F.zip_with("profile", centre, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, b: a + b).alias("distance"), group.alias("group"))))


def _first_centres(starts: DataFrame, groups: int) -> Centres:
    """Centres for each start: stores drawn by a hash, the likelier the farther they are from those drawn before."""
    centres: Centres = [[] for _ in range(_STARTS)]
    for turn in range(groups):
        draw = -F.log((F.pmod(F.xxhash64("branch_id", "start", F.lit(turn)), F.lit(1 << 40)) + 1) / float((1 << 40) + 1))
        rows = starts
        if turn:
            rows = starts.withColumn("distance", _nearest(F.element_at(F.lit(centres), F.col("start") + 1))["distance"]).where("distance > 0")
            draw = draw / F.col("distance")
        for start, profile in rows.groupBy("start").agg(F.min(F.struct(draw.alias("draw"), "branch_id", "profile"))["profile"]).collect():
            centres[start].append(list(profile))  # one row per start
        if not all(len(found) == turn + 1 for found in centres):
            break  # there are no more different profiles
    return centres


def store_groups(valid_sale: DataFrame, groups: int = 5) -> DataFrame:
    """(branch_id, group_id, profile): at most ``groups`` groups of stores with similar weekday profiles.

    ``group_id`` is the smallest store of the group.  Stores that never sold a unit are left out.
    """
    if groups < 1:
        raise ValueError("there must be at least one group")
    ensure_checkpoint_dir(valid_sale.sparkSession)
    profiles = weekday_profiles(valid_sale).checkpoint()
    starts = profiles.select("*", F.explode(F.sequence(F.lit(0), F.lit(_STARTS - 1))).alias("start"))
    centres = _first_centres(starts, groups)
    if not centres[0]:
        return profiles.select("branch_id", F.col("branch_id").alias("group_id"), "profile")
    shares = [F.sum(F.round(F.element_at("profile", d) * _UNIT).cast("long")).alias(f"s{d}") for d in range(1, 8)]
    for _ in range(_ROUNDS):
        nearest = starts.withColumn("near", _nearest(F.element_at(F.lit(centres), F.col("start") + 1)))
        found = nearest.groupBy("start", F.col("near.group").alias("group")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.round(F.col("near.distance") * _UNIT).cast("long")).alias("cost"), *shares).collect()
        moved = [[list(centre) for centre in start] for start in centres]
        costs = [0] * _STARTS
        for row in found:  # one row per start and group
            moved[row["start"]][row["group"]] = [row[f"s{d}"] / (row["n"] * _UNIT) for d in range(1, 8)]
            costs[row["start"]] += row["cost"]
        best = min(range(_STARTS), key=lambda start: (costs[start], start))
        if moved == centres:
            break
        centres = moved
    grouped = profiles.withColumn("group", _nearest(F.lit(centres[best]))["group"])
    names = grouped.groupBy("group").agg(F.min("branch_id").alias("group_id"))
    return grouped.join(names, "group").select("branch_id", "group_id", "profile")
