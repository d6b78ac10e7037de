"""Cleaning rules that decide which raw rows become fact trips.

A raw row becomes a trip when its distance is positive, pickup precedes dropoff,
all nine amounts are at least zero, its payment, rate and both zone codes are in
their code lists, and it is not a cash trip with a tip. A NULL in any tested value
fails the rule. Vendor, passenger count and the store-and-forward flag are checked
by the data-quality checks but never cleaned.

The code lists are tiny, so every code test is a broadcast join (behind a size
check) that runs map-side in the same stage as the scan: no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.schemas import AMOUNT_COLUMNS, CASH_LABEL
from tripmart.session import broadcast_if_small, small_or_none

# Rule names in alphabetical order, as rejected rows list them.
RULES = [
    "amounts",
    "cash_tip",
    "distance",
    "dropoff_zone",
    "payment",
    "pickup_zone",
    "rate",
    "time_order",
]


def distance_ok() -> Column:
    """Distance strictly above zero."""
    return F.col("trip_distance") > 0


def time_order_ok() -> Column:
    """Pickup strictly before dropoff."""
    return F.col("tpep_pickup_datetime") < F.col("tpep_dropoff_datetime")


def amounts_ok() -> Column:
    """All nine amounts at least zero.

    A conjunction of nine comparisons rather than `least(...) >= 0`: Spark's
    `least` skips NULLs, while a NULL amount must drop the trip. Each comparison
    is also a filter the Parquet scan can push down.
    """
    return reduce(lambda a, b: a & b, [F.col(c) >= 0 for c in AMOUNT_COLUMNS])


def not_cash_tip(payment_name: str = "payment_name") -> Column:
    """A trip is kept unless it is paid in cash (label compared upper-cased) and tipped."""
    return (F.upper(F.col(payment_name)) != F.lit(CASH_LABEL)) | (F.col("tip_amount") == 0)


def _ids(df: DataFrame, key: str, alias: str) -> DataFrame:
    return broadcast_if_small(df.select(F.col(key).alias(alias)).where(F.col(alias).isNotNull()))


def filter_timestamp_present(df: DataFrame, col: str) -> DataFrame:
    """Rows whose timestamp `col` is not NULL."""
    return df.where(F.col(col).isNotNull())


def filter_positive_distance(trips: DataFrame) -> DataFrame:
    return trips.where(distance_ok())


def filter_time_order(trips: DataFrame) -> DataFrame:
    return trips.where(time_order_ok())


def filter_nonnegative_amounts(trips: DataFrame) -> DataFrame:
    return trips.where(amounts_ok())


def filter_no_cash_tips(trips_with_payment: DataFrame) -> DataFrame:
    """Drops cash trips with a tip; needs the `payment_name` that `join_payment_type` adds."""
    return trips_with_payment.where(not_cash_tip())


def join_payment_type(trips: DataFrame, payment_dim: DataFrame) -> DataFrame:
    """Inner join on the payment code, adding `payment_name`; unknown or NULL codes drop."""
    payments = broadcast_if_small(
        payment_dim.select(F.col("id").alias("payment_type"), F.col("name").alias("payment_name"))
    )
    return trips.join(payments, "payment_type", "inner")


def join_rate_code(trips: DataFrame, rate_dim: DataFrame) -> DataFrame:
    """Keeps trips whose rate code is listed; adds no column."""
    return trips.join(_ids(rate_dim, "id", "ratecodeid"), "ratecodeid", "left_semi")


def join_zones(trips: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Keeps trips whose pickup and dropoff zones are both listed (one dimension, two roles)."""
    trips = trips.join(_ids(zone_dim, "location_id", "pulocationid"), "pulocationid", "left_semi")
    return trips.join(_ids(zone_dim, "location_id", "dolocationid"), "dolocationid", "left_semi")


def join_dates_by_timestamp(trips: DataFrame, pickup_times: DataFrame, dropoff_times: DataFrame) -> DataFrame:
    """Keeps trips whose pickup and dropoff times are held by the date dimensions.

    Takes one-column `datetime` tables. They grow with the trips, but rarely lack many of their
    times. So the times alone are compared first, and trips are only shuffled if more times are
    missing than a broadcast may hold.
    """
    kept = trips
    for column, times in [("tpep_pickup_datetime", pickup_times), ("tpep_dropoff_datetime", dropoff_times)]:
        held = times.select(F.col("datetime").alias(column))
        present = trips.select(column).where(F.col(column).isNotNull())
        missing = small_or_none(present.distinct().join(held, column, "left_anti"))
        if missing is None:
            kept = kept.join(held.distinct(), column, "left_semi")
        else:
            kept = kept.where(F.col(column).isNotNull()).join(missing, column, "left_anti")
    return kept


def clean_trips(
    raw: DataFrame, payment_dim: DataFrame, rate_dim: DataFrame, zone_dim: DataFrame
) -> DataFrame:
    """Raw rows that pass every cleaning rule, with the payment label attached.

    Row rules run first so they are pushed to the scan; the code joins follow:
    payment (supplies the label), rate, pickup zone, dropoff zone.
    """
    trips = filter_nonnegative_amounts(filter_time_order(filter_positive_distance(raw)))
    trips = join_zones(join_rate_code(join_payment_type(trips, payment_dim), rate_dim), zone_dim)
    return filter_no_cash_tips(trips)


def flag_rule_failures(
    raw: DataFrame, payment_dim: DataFrame, rate_dim: DataFrame, zone_dim: DataFrame
) -> DataFrame:
    """Raw rows with one boolean `fail_<rule>` column per cleaning rule.

    Code tests become left joins against the broadcast code lists, each adding a
    found-marker; a row keeps its multiplicity because the lists hold distinct ids.
    """

    def marker(df: DataFrame, key: str, alias: str, flag: str) -> DataFrame:
        return broadcast_if_small(
            df.select(F.col(key).alias(alias), F.lit(True).alias(flag))
            .where(F.col(alias).isNotNull())
            .dropDuplicates([alias])
        )

    payments = broadcast_if_small(
        payment_dim.select(
            F.col("id").alias("payment_type"),
            F.lit(True).alias("_payment_found"),
            # A code is cash when its label, upper-cased, is CASH; if a code had several
            # labels, the trip would survive through any label that is not cash.
            (F.upper(F.col("name")) == F.lit(CASH_LABEL)).alias("_is_cash"),
        )
        .where(F.col("payment_type").isNotNull())
        .groupBy("payment_type")
        .agg(F.max("_payment_found").alias("_payment_found"), F.min("_is_cash").alias("_is_cash"))
    )
    t = (
        raw.join(payments, "payment_type", "left")
        .join(marker(rate_dim, "id", "ratecodeid", "_rate_found"), "ratecodeid", "left")
        .join(marker(zone_dim, "location_id", "pulocationid", "_pu_found"), "pulocationid", "left")
        .join(marker(zone_dim, "location_id", "dolocationid", "_do_found"), "dolocationid", "left")
    )
    fails = {
        "amounts": ~F.coalesce(amounts_ok(), F.lit(False)),
        "cash_tip": F.coalesce(F.col("_is_cash"), F.lit(False))
        & ~F.coalesce(F.col("tip_amount") == 0, F.lit(False)),
        "distance": ~F.coalesce(distance_ok(), F.lit(False)),
        "dropoff_zone": F.col("_do_found").isNull(),
        "payment": F.col("_payment_found").isNull(),
        "pickup_zone": F.col("_pu_found").isNull(),
        "rate": F.col("_rate_found").isNull(),
        "time_order": ~F.coalesce(time_order_ok(), F.lit(False)),
    }
    return t.select(*raw.columns, *[fails[r].alias(f"fail_{r}") for r in RULES])
