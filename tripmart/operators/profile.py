"""Profile of landed months, to notice a changed file layout or new codes before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.schemas import TRIP_FIELD_NAMES
from tripmart.sources.trip_files import file_month


def _comparable(field: str, kind: str):
    """A value as text that is equal exactly if the values are."""
    value = F.col(field)
    # Adding zero turns -0.0 into the 0.0 it equals.
    return (value + F.lit(0.0) if kind == "double" else value).cast("string")


def profile_landed_months(landed: DataFrame) -> DataFrame:
    """Per landed month and trip field: rows, share of NULLs now and the month before, distinct and new values.

    The month is that of the file's name; files without one are left out. Rows are first counted per month,
    field and value, so a value that most rows share is one row per task in the shuffle.
    """
    kinds = dict(landed.dtypes)
    fields = F.array(
        *[F.struct(F.lit(name).alias("field"), _comparable(name, kinds[name]).alias("value")) for name in TRIP_FIELD_NAMES]
    )
    counts = (
        landed.select(file_month("source_file").alias("month"), F.explode(fields).alias("f"))
        .where(F.col("month").isNotNull())
        .groupBy("month", "f.field", "f.value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # The first month of each value; a value has one row per month at most.
    first_months = counts.groupBy("field", "value").agg(
        F.min("month").alias("first_month"), F.collect_list(F.struct("month", "n")).alias("months")
    )
    known, is_new = F.col("value").isNotNull(), F.col("m.month") == F.col("first_month")
    per_month = (
        first_months.select("field", "value", "first_month", F.explode("months").alias("m"))
        .groupBy("m.month", "field")
        .agg(
            F.sum("m.n").alias("landed_rows"),
            (F.sum(F.when(known, 0).otherwise(F.col("m.n"))) / F.sum("m.n")).alias("null_share"),
            F.count_if(known).alias("distinct_values"),
            F.count_if(known & is_new).alias("new_values"),
        )
    )
    before = F.lag("null_share").over(Window.partitionBy("field").orderBy("month"))
    return per_month.withColumn("null_share_before", before).select(
        "month", "field", "landed_rows", "null_share", "null_share_before", "distinct_values", "new_values"
    )
