"""Column expressions for trip timestamps and amounts.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
Trip times are wall-clock values without a zone: every expression here works on
TIMESTAMP_NTZ directly and never passes through the session time zone, which
would shift times that fall into a daylight-saving gap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegerType, LongType, StringType

from tripmart.schemas import MONTH_NAMES

EPOCH_NTZ = "1970-01-01 00:00:00"

_UNIT_FIELDS = {"microseconds": "MICROSECOND", "milliseconds": "MILLISECOND", "seconds": "SECOND"}


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp_ntz(c: str | Column, unit: str = "microseconds") -> Column:
    """Wall-clock timestamp that many units after 1970-01-01 00:00:00.

    1704621659000000 microseconds gives 2024-01-07 10:00:59 in any session zone.
    """
    field = _UNIT_FIELDS[unit]
    return F.timestamp_add(field, col_of(c), F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def to_timestamp_ntz(c: str | Column, source_type: DataType, unit: str = "microseconds") -> Column:
    """Convert a stored stamp of any supported physical type to TIMESTAMP_NTZ.

    Integers are epoch values in `unit`; text goes through the ANSI cast, so
    malformed text raises instead of turning into NULL.
    """
    if isinstance(source_type, (LongType, IntegerType)):
        return epoch_to_timestamp_ntz(c, unit)
    if isinstance(source_type, StringType):
        return col_of(c).cast("timestamp_ntz")
    return col_of(c).cast("timestamp_ntz")


def to_int_code(c: str | Column, source_type: DataType) -> Column:
    """Whole-number code or count as int; fractional storage rounds half away from zero."""
    if isinstance(source_type, (DoubleType, FloatType)):
        return F.round(col_of(c)).cast("int")
    return col_of(c).cast("int")


def millisecond_text(c: str | Column) -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss.SSS' of a TIMESTAMP_NTZ, the fraction cut to milliseconds.

    Casting an NTZ value to string gives 'yyyy-MM-dd HH:mm:ss' followed by the
    fraction with trailing zeros removed; it does not depend on the session zone.
    """
    s = col_of(c).cast("string")
    return F.concat(F.substring(s, 1, 19), F.lit("."), F.rpad(F.substring(s, 21, 3), 3, "0"))


def whole_millisecond(c: str | Column) -> Column:
    """A TIMESTAMP_NTZ cut to the millisecond that its key stands for."""
    beyond = (F.extract(F.lit("SECOND"), col_of(c)) * 1_000_000 % 1000).cast("int")
    return F.timestamp_add("MICROSECOND", -beyond, col_of(c))


def datetime_key(c: str | Column) -> Column:
    """Surrogate key of a timestamp: lower-case hex MD5 of its millisecond text."""
    return F.md5(millisecond_text(c))


def key_bytes(c: str | Column) -> Column:
    """A surrogate key as its 16 bytes, half as long in a shuffle as its text."""
    return F.to_binary(col_of(c), F.lit("hex"))


def key_text(c: str | Column) -> Column:
    """The surrogate key that `key_bytes` shortened."""
    return F.lower(F.hex(col_of(c)))


def calendar_parts(c: str | Column) -> list[Column]:
    """year, month, day, weekday (Sunday 0 to Saturday 6), hour, minute, whole second."""
    t = col_of(c)
    return [
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"),
        (F.dayofweek(t) - 1).alias("weekday"),
        F.hour(t).alias("hour"),
        F.minute(t).alias("minute"),
        F.second(t).alias("second"),
    ]


def minute_index(c: str | Column, origin: str = "2000-01-01") -> Column:
    """Minutes from `origin` 00:00 to the start of the timestamp's minute, as bigint.

    Differences of two indexes count minute boundaries crossed. A recent origin
    keeps the indexes small, so sums of many of them stay far from overflow.
    """
    t = col_of(c)
    days = F.datediff(F.to_date(t), F.lit(origin).cast("date")).cast("long")
    return days * 1440 + F.hour(t).cast("long") * 60 + F.minute(t).cast("long")


def minutes_crossed(start: str | Column, end: str | Column) -> Column:
    """Whole-minute duration counting minute boundaries crossed on the wall clock.

    Days between the two dates times 1440, plus the hour difference times 60,
    plus the minute difference; seconds are ignored, so 10:00:59 to 10:01:01
    is 1 and 10:05:00 to 10:05:59 is 0.
    """
    s, e = col_of(start), col_of(end)
    return (
        F.datediff(F.to_date(e), F.to_date(s)).cast("long") * 1440
        + (F.hour(e) - F.hour(s)).cast("long") * 60
        + (F.minute(e) - F.minute(s)).cast("long")
    )


def month_name(c: str | Column) -> Column:
    """'JAN' to 'DEC' for month numbers 1 to 12, otherwise NULL."""
    m = col_of(c)
    expr = F.when(m == 1, F.lit(MONTH_NAMES[0]))
    for i, label in enumerate(MONTH_NAMES[1:], start=2):
        expr = expr.when(m == i, F.lit(label))
    return expr


def cents(c: str | Column) -> Column:
    """Dollar amount as whole cents (bigint), so sums are exact and order-free."""
    return F.round(col_of(c) * 100).cast("long")


def dollars_from_cents(c: str | Column) -> Column:
    """Exact cent total back to a double in dollars."""
    return (col_of(c).cast("double") / F.lit(100.0)).cast("double")


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock TIMESTAMP_NTZ literal; never passes through a time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


# DataFrame forms of the expressions above, for use as plain transforms.


def normalize_timestamps(df: DataFrame, cols: list[str], unit: str = "microseconds") -> DataFrame:
    """Converts each of `cols` to TIMESTAMP_NTZ from its stored type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: to_timestamp_ntz(c, types[c], unit) for c in cols})


def add_surrogate_key(df: DataFrame, col: str, name: str) -> DataFrame:
    """Adds `name`, the MD5 key of timestamp `col`."""
    return df.withColumn(name, datetime_key(col))


def add_calendar_parts(df: DataFrame, col: str) -> DataFrame:
    """Adds year, month, day, weekday, hour, minute and second of timestamp `col`."""
    return df.select("*", *calendar_parts(col))


def add_duration_minutes(df: DataFrame, start: str, end: str, name: str = "duration_minutes") -> DataFrame:
    """Adds the whole minutes between `start` and `end`, counting boundaries crossed."""
    return df.withColumn(name, minutes_crossed(start, end))


def add_month_name(df: DataFrame, col: str, name: str = "month_name") -> DataFrame:
    """Adds the three-letter label of month number `col`."""
    return df.withColumn(name, month_name(col))


def stamp_load_time(df: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    """Adds `load_timestamp`, one value shared by every row of the load.

    Without `load_ts` it is the query's current time as a UTC wall-clock value
    (a streaming query takes it per micro-batch); UTC never runs backwards at a
    daylight-saving change.
    """
    if load_ts is not None:
        return df.withColumn("load_timestamp", ntz_literal(load_ts))
    return df.withColumn("load_timestamp", epoch_to_timestamp_ntz(F.unix_micros(F.current_timestamp())))
