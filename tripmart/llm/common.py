"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tripmart.session import new_run_dir

# Texts whose results a task holds before it passes them on.
TEXTS_AT_ONCE = 500


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_and_read(df: DataFrame, name: str) -> DataFrame:
    """Keep an intermediate table in the shared folder, so that lost executors don't undo it."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores in front as long as the table has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of TEXTS_AT_ONCE, as what is made from a text may be many times as long."""
    for batch in batches:
        yield from (batch.slice(start, TEXTS_AT_ONCE) for start in range(0, batch.num_rows, TEXTS_AT_ONCE))


def map_texts(docs: DataFrame, make: Callable[[], Callable[[str], tuple]], fields: str) -> DataFrame:
    """`doc_id` and the values that a Python function gives for each whole text.

    `make` runs once in each task and returns the function; `fields` names and types its values.
    """
    added = StructType.fromDDL(fields)
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), *added])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = make()
        for batch in small_batches(batches):
            rows = [of_text(text or "") for text in batch.column(1).to_pylist()]
            values = [pa.array(list(column), field.type) for column, field in zip(zip(*rows), list(arrow)[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *values], schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def sum_of_earlier(df: DataFrame, part: str, order: list, value: str, name: str) -> DataFrame:
    """Add `name`: the sum of `value` over all rows before this one in one order of the whole table.

    `part` numbers range partitions in that order, `order` sorts the rows of one part. Only one
    row for each part meets in one task.
    """
    totals = df.groupBy(part).agg(F.sum(value).alias("_total"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col(part), F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(totals, part)
        .withColumn(name, F.col("_base") + F.col("_inside"))
        .drop("_base", "_inside")
    )


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows_at_once: int) -> Iterator[pa.Table]:
    """Join batches of rows sorted by `keys` to tables that never part the rows of one key."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        values = [table.column(key).to_numpy() for key in keys]
        other = np.zeros(table.num_rows, bool)
        for value in values:
            other |= value != value[-1]
        cut = int(np.flatnonzero(other)[-1]) + 1 if other.any() else 0
        first_goes_on = held and all(held[-1].column(key)[-1].as_py() == table.column(key)[0].as_py() for key in keys)
        if not cut and not first_goes_on and held:
            yield pa.concat_tables(held)
            held = []
        held.append(table.slice(0, cut))
        if cut and sum(part.num_rows for part in held) >= rows_at_once:
            yield pa.concat_tables(held)
            held = []
        held.append(table.slice(cut))
        held = [part for part in held if part.num_rows]
    if held:
        yield pa.concat_tables(held)
