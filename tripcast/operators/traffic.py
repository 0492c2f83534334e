"""Traffic speed as known at a moment: the mean speed of trips that have just ended."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.time import epoch_micros

# Sums of speeds are exact, so what enters a running sum leaves it without a trace.
SPEED_SUM = "decimal(28,12)"


def _places() -> Column:
    """What a trip counts for: the whole city, its pickup zone and its dropoff zone."""
    return F.array(F.lit("city"), F.concat(F.lit("from "), "pickup_cluster"), F.concat(F.lit("to "), "dropoff_cluster"))


def _by_place(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per ``keys`` with a map from place to its ``n`` trips and the sum ``s`` of their speeds."""
    return rows.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("place", F.struct("n", "s")))).alias("found"))


def live_speeds(trips: DataFrame, ended: DataFrame, minutes: int = 60) -> DataFrame:
    """Add the traffic speed over the last ``minutes``, from trips that have ended by each pickup.

    Of ``ended``, those with a dropoff after t - minutes and not after the
    pickup time t, a finite ``avg_speed_h`` and another id count:
    ``n_finished`` is their number, ``speed_finished`` their mean speed,
    ``pickup_cluster_speed`` and ``dropoff_cluster_speed`` the mean of those
    with the same pickup or dropoff zone. Without such trips, a pickup time or
    a zone, the speed is null. No trip's own label, and nothing that ends
    later, has any influence.

    Trips are summed per place and dropoff time before any window. Time is cut
    into pieces as long as the window; a trip counts from its dropoff in one
    piece and until it is too old in the next, so running sums stay within a
    place and a piece. All places asked for at a pickup time come back as one
    row, so ``trips`` is joined once on the time. Each trip keeps only its own
    three places of that row. A row's own id is taken out by a second join, which only finds repeated ids and dropoffs before the pickup.
    """
    span = minutes * 60 * 1_000_000
    speed = F.col("avg_speed_h")
    done = ended.where(speed.isNotNull() & ~F.isnan(speed) & (F.abs(speed) < math.inf) & F.col("dropoff_datetime").isNotNull()).select(
        "id", epoch_micros(F.col("dropoff_datetime")).alias("end"), speed.cast(SPEED_SUM).alias("speed"), _places().alias("places"))
    totals = [F.count("*").alias("n"), F.sum("speed").alias("s")]
    per_end = done.select("end", "speed", F.explode("places").alias("place")).where("place is not null").groupBy("place", "end").agg(*totals)
    piece = F.floor(F.col("end") / span)
    changes = F.array(*[
        F.struct(p.alias("piece"), at.alias("at"), (F.col("n") * sign).alias("n"), (F.col("s") * sign).alias("s"), F.lit(False).alias("asked"))
        for p, at, sign in [(piece, F.col("end"), 1), (piece + 1, (piece + 1) * span, 1), (piece + 1, F.col("end") + span, -1)]
    ])
    keyed = trips.withColumn("_t", epoch_micros(F.col("pickup_datetime")))
    asked = keyed.where("_t is not null").select(F.col("_t").alias("at"), F.explode(_places()).alias("place")).where("place is not null").distinct()
    asked = asked.select("place", F.floor(F.col("at") / span).alias("piece"), "at", F.lit(0).alias("n"), F.lit(0).alias("s"), F.lit(True).alias("asked"))
    moments = per_end.select("place", F.inline(changes)).unionByName(asked).groupBy("place", "piece", "at").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.max("asked").alias("asked"))
    so_far = Window.partitionBy("place", "piece").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    known = moments.select("place", F.col("at").alias("_t"), "asked", F.sum("n").over(so_far).alias("n"), F.sum("s").over(so_far).alias("s"))
    known = _by_place(known.where("asked and n > 0"), "_t").withColumnRenamed("found", "_known")

    pieces = F.array(F.floor(F.col("_t") / span), F.floor(F.col("_t") / span) - 1)
    moments_of_id = keyed.where("_t is not null").select("id", "_t").distinct().withColumn("piece", F.explode(pieces))
    own = moments_of_id.join(done.withColumn("piece", piece), ["id", "piece"]).where((F.col("end") <= F.col("_t")) & (F.col("end") > F.col("_t") - span))
    own = own.select("id", "_t", "speed", F.explode("places").alias("place")).where("place is not null").groupBy("id", "_t", "place").agg(*totals)
    own = _by_place(own, "id", "_t").withColumnRenamed("found", "_own")

    def at_place(found: str, place: int) -> Column:
        return F.try_element_at(found, F.get(_places(), F.lit(place)))

    def others(place: int, part: str) -> Column:
        found = [F.coalesce(x[part], F.lit(0)) for x in (F.col(f"_known{place}"), at_place("_own", place))]
        return found[0] - found[1]

    def mean(place: int) -> Column:
        n = others(place, "n")
        return F.when(n > 0, others(place, "s").cast("double") / n)

    known_here = keyed.join(known, "_t", "left").withColumns({f"_known{i}": at_place("_known", i) for i in range(3)}).drop("_known")
    return known_here.join(own, ["id", "_t"], "left").withColumns({
        "n_finished": others(0, "n").cast("bigint"), "speed_finished": mean(0),
        "pickup_cluster_speed": mean(1), "dropoff_cluster_speed": mean(2),
    }).drop("_t", "_known0", "_known1", "_known2", "_own")
