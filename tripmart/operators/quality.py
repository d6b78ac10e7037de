"""Data-quality checks on the raw table, the dimensions and the fact.

Each check returns its violations: the offending rows for not-null, relationship
and row checks, or one row per offending value with its count for unique and
accepted-values checks. `quality_summary` runs all 27 declared checks and reports
failures per table, column and check; it scans each large table once, folding
that table's checks into one aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.schemas import (
    CASH_LABEL,
    PAYMENT_TYPE_NAMES,
    QUALITY_SUMMARY_SCHEMA,
    RATE_CODE_NAMES,
    STORE_AND_FORWARD_FLAGS,
)
from tripmart.session import broadcast_if_small


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose `col` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of `col` held by more than one row: `(unique_field, n_records)`."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values of `col` outside `values` (exact match): `(value_field, n_records)`."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(F.col(col).alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_relationships(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Rows of `child` whose non-NULL `col` matches no `key` of `parent`; every copy kept."""
    keys = broadcast_if_small(parent.select(F.col(key).alias(col)).where(F.col(col).isNotNull()))
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti").select(*child.columns)


def check_pickup_before_dropoff(raw: DataFrame) -> DataFrame:
    """Raw rows whose pickup is at or after their dropoff; NULL times pass."""
    return raw.where(F.col("tpep_pickup_datetime") >= F.col("tpep_dropoff_datetime"))


def check_passenger_limit(fact: DataFrame, limit: int = 10) -> DataFrame:
    """Rows with more than `limit` passengers; NULL passes."""
    return fact.where(F.col("passenger_count") > limit)


def lookup_id(dim: DataFrame, label: str) -> Column:
    """Id of the dimension row whose `name`, upper-cased, equals `label`, as a scalar subquery.

    NULL when no row matches; the query fails when several do.
    """
    return dim.where(F.upper(F.col("name")) == F.lit(label)).select("id").scalar()


def cash_payment_id(payment_dim: DataFrame) -> Column:
    return lookup_id(payment_dim, CASH_LABEL)


def filter_by_lookup_label(df: DataFrame, col: str, dim: DataFrame, label: str) -> DataFrame:
    """Rows whose code `col` equals the id the label `label` has in `dim`."""
    return df.where(F.col(col) == lookup_id(dim, label))


def check_no_cash_tips(df: DataFrame, payment_dim: DataFrame) -> DataFrame:
    """Cash trips (code found by label) with a tip above zero."""
    return filter_by_lookup_label(df, "payment_type", payment_dim, CASH_LABEL).where(F.col("tip_amount") > 0)


def _rows(table: str, agg: DataFrame, checks: list[tuple[str, str, str]]) -> DataFrame:
    """Unpivot a one-row aggregate whose i-th column counts the i-th check's failures."""
    entries = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(check).alias("check_name"),
            F.col(alias).cast("long").alias("failures"),
        )
        for column, check, alias in checks
    ]
    return agg.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def _null_count(col: str) -> Column:
    return F.count_if(F.col(col).isNull())


def _keyed_table_checks(df: DataFrame, key: str) -> DataFrame:
    """One aggregate over `key`: values held twice or more, and rows with a NULL key."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("unique"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("not_null"),
    )


def found_marker(dim: DataFrame, key: str, alias: str) -> DataFrame:
    """Distinct keys of a code list as `alias`, each with `_<alias>_found`, for a left join."""
    return broadcast_if_small(
        dim.select(F.col(key).alias(alias), F.lit(True).alias(f"_{alias}_found"))
        .where(F.col(alias).isNotNull())
        .dropDuplicates([alias])
    )


def unaccepted_flag() -> Column:
    """The store-and-forward flag if it is set and not an accepted value, else NULL."""
    flag = F.col("store_and_fwd_flag")
    return F.when(flag.isNotNull() & ~flag.isin(STORE_AND_FORWARD_FLAGS), flag)


def _raw_checks(raw: DataFrame, payment_dim, rate_dim, zone_dim) -> DataFrame:
    t = (
        raw.select(
            "vendorid",
            "ratecodeid",
            "payment_type",
            "pulocationid",
            "dolocationid",
            "store_and_fwd_flag",
            "tpep_pickup_datetime",
            "tpep_dropoff_datetime",
        )
        .join(found_marker(rate_dim, "id", "ratecodeid"), "ratecodeid", "left")
        .join(found_marker(payment_dim, "id", "payment_type"), "payment_type", "left")
        .join(found_marker(zone_dim, "location_id", "pulocationid"), "pulocationid", "left")
        .join(found_marker(zone_dim, "location_id", "dolocationid"), "dolocationid", "left")
    )

    def orphan(col: str) -> Column:
        return F.count_if(F.col(col).isNotNull() & F.col(f"_{col}_found").isNull())

    agg = t.agg(
        _null_count("vendorid").alias("c0"),
        orphan("ratecodeid").alias("c1"),
        orphan("payment_type").alias("c2"),
        orphan("pulocationid").alias("c3"),
        orphan("dolocationid").alias("c4"),
        F.count_distinct(unaccepted_flag()).alias("c5"),
        F.count_if(F.col("tpep_pickup_datetime") >= F.col("tpep_dropoff_datetime")).alias("c6"),
    )
    return _rows(
        "raw_trips",
        agg,
        [
            ("vendorid", "not_null", "c0"),
            ("ratecodeid", "relationships", "c1"),
            ("payment_type", "relationships", "c2"),
            ("pulocationid", "relationships", "c3"),
            ("dolocationid", "relationships", "c4"),
            ("store_and_fwd_flag", "accepted_values", "c5"),
            ("tpep_pickup_datetime", "pickup_before_dropoff", "c6"),
        ],
    )


def _code_dim_checks(table: str, dim: DataFrame, accepted: Sequence[str]) -> DataFrame:
    keyed = _keyed_table_checks(dim, "id")
    name = F.col("name")
    agg = dim.agg(
        _null_count("name").alias("name_nn"),
        F.count_distinct(F.when(name.isNotNull() & ~name.isin(list(accepted)), name)).alias("name_av"),
    )
    return _rows(table, keyed, [("id", "unique", "unique"), ("id", "not_null", "not_null")]).unionByName(
        _rows(table, agg, [("name", "not_null", "name_nn"), ("name", "accepted_values", "name_av")])
    )


def _zone_dim_checks(zone_dim: DataFrame) -> DataFrame:
    keyed = _keyed_table_checks(zone_dim, "location_id")
    agg = zone_dim.agg(_null_count("borough").alias("b"), _null_count("zone").alias("z"))
    return _rows(
        "dim_taxi_zone",
        keyed,
        [("location_id", "unique", "unique"), ("location_id", "not_null", "not_null")],
    ).unionByName(_rows("dim_taxi_zone", agg, [("borough", "not_null", "b"), ("zone", "not_null", "z")]))


def code_list_checks(zone_dim: DataFrame, rate_dim: DataFrame, payment_dim: DataFrame) -> DataFrame:
    """Failures of the twelve checks on the three code dimensions."""
    return (
        _zone_dim_checks(zone_dim)
        .unionByName(_code_dim_checks("dim_rate_code", rate_dim, RATE_CODE_NAMES))
        .unionByName(_code_dim_checks("dim_payment_type", payment_dim, PAYMENT_TYPE_NAMES))
    )


def _date_dim_checks(table: str, dim: DataFrame) -> DataFrame:
    return _rows(
        table,
        _keyed_table_checks(dim, "datetime_id"),
        [("datetime_id", "unique", "unique"), ("datetime_id", "not_null", "not_null")],
    )


def _fact_checks(fact: DataFrame, payment_dim: DataFrame) -> DataFrame:
    cash = cash_payment_id(payment_dim)
    agg = fact.agg(
        _null_count("vendorid").alias("c0"),
        F.count_distinct(unaccepted_flag()).alias("c1"),
        F.count_if(F.col("passenger_count") > 10).alias("c2"),
        F.count_if((F.col("payment_type") == cash) & (F.col("tip_amount") > 0)).alias("c3"),
    )
    return _rows(
        "fct_trips",
        agg,
        [
            ("vendorid", "not_null", "c0"),
            ("store_and_fwd_flag", "accepted_values", "c1"),
            ("passenger_count", "passenger_count_limit", "c2"),
            ("tip_amount", "tip_not_for_cash_payment", "c3"),
        ],
    )


def quality_summary(
    raw: DataFrame,
    pickup_dim: DataFrame,
    dropoff_dim: DataFrame,
    zone_dim: DataFrame,
    rate_dim: DataFrame,
    payment_dim: DataFrame,
    fact: DataFrame,
) -> DataFrame:
    """All 27 declared checks: `(table_name, column_name, check_name, failures, passed)`.

    `failures` counts what the matching check returns: violating rows for not-null,
    relationship and row checks, offending values for unique and accepted values.
    """
    parts = [
        _raw_checks(raw, payment_dim, rate_dim, zone_dim),
        _date_dim_checks("dim_dropoff_date", dropoff_dim),
        _date_dim_checks("dim_pickup_date", pickup_dim),
        code_list_checks(zone_dim, rate_dim, payment_dim),
        _fact_checks(fact, payment_dim),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "column_name", "check_name", "failures", (F.col("failures") == 0).alias("passed")
    ).select(*QUALITY_SUMMARY_SCHEMA.fieldNames())


# Tables whose failed checks stop a refresh before the reports.
BLOCKING_TABLES = [
    "dim_dropoff_date",
    "dim_pickup_date",
    "dim_taxi_zone",
    "dim_rate_code",
    "dim_payment_type",
    "fct_trips",
]

# Every declared check: table, column, check.
DECLARED_CHECKS = [
    ("raw_trips", "vendorid", "not_null"),
    ("raw_trips", "ratecodeid", "relationships"),
    ("raw_trips", "payment_type", "relationships"),
    ("raw_trips", "pulocationid", "relationships"),
    ("raw_trips", "dolocationid", "relationships"),
    ("raw_trips", "store_and_fwd_flag", "accepted_values"),
    ("raw_trips", "tpep_pickup_datetime", "pickup_before_dropoff"),
    ("dim_dropoff_date", "datetime_id", "unique"),
    ("dim_dropoff_date", "datetime_id", "not_null"),
    ("dim_pickup_date", "datetime_id", "unique"),
    ("dim_pickup_date", "datetime_id", "not_null"),
    ("dim_taxi_zone", "location_id", "unique"),
    ("dim_taxi_zone", "location_id", "not_null"),
    ("dim_taxi_zone", "borough", "not_null"),
    ("dim_taxi_zone", "zone", "not_null"),
    ("dim_rate_code", "id", "unique"),
    ("dim_rate_code", "id", "not_null"),
    ("dim_rate_code", "name", "not_null"),
    ("dim_rate_code", "name", "accepted_values"),
    ("dim_payment_type", "id", "unique"),
    ("dim_payment_type", "id", "not_null"),
    ("dim_payment_type", "name", "not_null"),
    ("dim_payment_type", "name", "accepted_values"),
    ("fct_trips", "vendorid", "not_null"),
    ("fct_trips", "store_and_fwd_flag", "accepted_values"),
    ("fct_trips", "passenger_count", "passenger_count_limit"),
    ("fct_trips", "tip_amount", "tip_not_for_cash_payment"),
]
