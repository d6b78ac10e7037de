"""How many trips are under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.reports import join_report_labels
from tripmart.operators.star import DROPOFF, PICKUP

PLACE = ["borough", "zone"]


def peak_trips_under_way(trips: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Per pickup zone label and day: the most trips under way at one moment, and the first such moment.

    Takes distinct valid trips. A trip is under way from its pickup to right before its dropoff. Each
    adds one at its pickup and takes one away at its dropoff, so the number at a moment is the sum of
    all changes up to it. Changes are first added up per moment and per hour. The number at the start of
    an hour follows from one row per hour; then every hour of a zone is summed by itself, so a busy
    zone spreads over many tasks. A day without changes is filled in while trips go on.
    """
    changes = F.explode(F.array(F.struct(F.col(PICKUP).alias("at"), F.lit(1).alias("n")), F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).alias("n"))))
    moments = trips.select("pulocationid", changes.alias("change")).groupBy("pulocationid", "change.at").agg(F.sum("change.n").alias("n"))
    labels = zone_dim.select("location_id", *PLACE)
    moments = join_report_labels(moments, labels, "pulocationid", "location_id").groupBy(*PLACE, "at").agg(F.sum("n").alias("n"))
    hour = [*PLACE, "day", "hour"]
    moments = moments.select(*PLACE, F.to_date("at").alias("day"), F.hour("at").alias("hour"), "at", "n")

    # `best` sorts by most trips, then by time.
    upto = Window.partitionBy(*hour).orderBy("at")
    inside = moments.withColumn("inside", F.sum("n").over(upto))
    per_hour = inside.groupBy(*hour).agg(
        F.min(F.struct((-F.col("inside")).alias("fewer"), "at")).alias("best"), F.sum("n").alias("n"), F.min("at").alias("first")
    )
    earlier = Window.partitionBy(*PLACE).orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    per_hour = per_hour.withColumn("opening", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    best = F.struct((F.col("best.fewer") - F.col("opening")).alias("fewer"), F.col("best.at").alias("at"))
    per_day = per_hour.groupBy(*PLACE, "day").agg(
        F.min(best).alias("best"), F.sum("n").alias("n"), F.min("first").alias("first"), F.min_by("opening", "hour").alias("opening")
    )
    midnight = F.col("day").cast("timestamp_ntz")
    at_midnight = F.struct((-F.col("opening")).alias("fewer"), midnight.alias("at"))
    best = F.when(F.col("first") > midnight, F.least("best", at_midnight)).otherwise(F.col("best"))
    with_change = per_day.select(*PLACE, "day", (-best["fewer"]).alias("peak_trips"), best["at"].alias("peak_start"))

    next_day = F.lead("day").over(Window.partitionBy(*PLACE).orderBy("day"))
    quiet = per_day.select(*PLACE, "day", next_day.alias("next_day"), (F.col("opening") + F.col("n")).alias("peak_trips"))
    quiet = quiet.where((F.col("peak_trips") > 0) & (F.datediff("next_day", "day") > 1))
    days = F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1)))
    quiet = quiet.select(*PLACE, days.alias("day"), "peak_trips").withColumn("peak_start", midnight)
    return with_change.where("peak_trips > 0").unionByName(quiet)
