"""Refunds and the charges that they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.star import DROPOFF, PICKUP

TRIP = ["vendorid", PICKUP, DROPOFF, "pulocationid", "dolocationid", "trip_distance"]


def match_refunds(rows: DataFrame) -> DataFrame:
    """Each refund with the load stamp of the charge it reverses, NULL if no charge is left.

    A refund has a negative total, a charge a positive one. They fit if the trip is the same, a
    missing value equal to a missing one, and the totals add up to 0. Of those that fit each other, the
    first refund by load stamp takes the first charge, the second the second, and so on.

    Rows are counted per trip, amount and load before they are matched. Refunds and charges then hold
    places in two queues, and a load of refunds takes the charges whose places it overlaps. However
    often a trip repeats, a queue has one row per load.
    """
    # Fields of a struct are equal if both are missing.
    key = F.struct(*TRIP, F.abs("total_amount").alias("amount")).alias("trip")
    refunds = rows.where("total_amount < 0").select(key, "load_timestamp")
    charges = rows.where("total_amount > 0").select(key, "load_timestamp")
    charges = charges.join(refunds.select("trip").distinct(), "trip", "left_semi")

    def queue(side: DataFrame, start: str, end: str) -> DataFrame:
        counted = side.groupBy("trip", "load_timestamp").agg(F.count(F.lit(1)).alias("n"))
        upto = F.sum("n").over(Window.partitionBy("trip").orderBy(F.col("load_timestamp").asc_nulls_first()))
        return counted.select("trip", "load_timestamp", (upto - F.col("n")).alias(start), upto.alias(end))

    waiting = queue(refunds, "start", "end")
    taken = queue(charges, "first", "last").withColumnRenamed("load_timestamp", "charge_load_timestamp")
    overlap = (F.col("first") < F.col("end")) & (F.col("last") > F.col("start"))
    matched = waiting.join(taken.withColumnRenamed("trip", "charged"), (F.col("trip") == F.col("charged")) & overlap)
    matched = matched.withColumn("n", F.least("end", "last") - F.greatest("start", "first"))
    n_charges = taken.groupBy("trip").agg(F.max("last").alias("charges"))
    left = waiting.join(n_charges, "trip", "left").withColumn("charge_load_timestamp", F.lit(None).cast("timestamp_ntz"))
    left = left.withColumn("n", F.col("end") - F.greatest("start", F.coalesce("charges", F.lit(0))))
    columns = ["trip", "load_timestamp", "charge_load_timestamp", "n"]
    counted = matched.select(*columns).union(left.where("n > 0").select(*columns))
    repeated = counted.withColumn("n", F.explode(F.sequence(F.lit(1), "n")))
    return repeated.select(
        *[F.col(f"trip.{c}").alias(c) for c in TRIP],
        (-F.col("trip.amount")).alias("total_amount"),
        "load_timestamp",
        "charge_load_timestamp",
    )
