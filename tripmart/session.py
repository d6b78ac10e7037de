"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Largest lookup table, in rows, that is ever broadcast. Code lists hold a handful of
# rows and the zone list a few hundred; anything bigger is joined by shuffle instead.
BROADCAST_MAX_ROWS = 200_000
# The same for a lone column of whole numbers, such as hashes, at eight bytes each.
BROADCAST_MAX_NUMBERS = 4_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Tables that jobs write for their own use (load logs, refresh state, stream
    checkpoints) live below it, so every executor and a restarted driver see them.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tripmart/{name}-{uuid.uuid4().hex[:12]}"


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when `df` has at most `max_rows` rows now; reads no more than max_rows + 1."""
    return len(df.select(F.lit(1)).limit(max_rows + 1).collect()) <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the size; otherwise leave the join to a shuffle."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def small_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A DataFrame of driver-side control rows (one per load), broadcast if within the bound."""
    fields = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(fields)
    kinds = to_arrow_schema(fields)
    arrow = pa.Table.from_arrays([pa.array(column, kind.type) for column, kind in zip(columns, kinds)], schema=kinds)
    df = spark.createDataFrame(arrow, fields)
    return F.broadcast(df) if len(rows) <= BROADCAST_MAX_ROWS else df


def small_or_none(df: DataFrame) -> DataFrame | None:
    """A small table as local data of the plan, read once; None for a larger one."""
    max_rows = BROADCAST_MAX_NUMBERS if [kind for _, kind in df.dtypes] == ["bigint"] else BROADCAST_MAX_ROWS
    rows = df.limit(max_rows + 1).toArrow()
    return df.sparkSession.createDataFrame(rows, df.schema) if rows.num_rows <= max_rows else None


def in_memory(df: DataFrame) -> DataFrame:
    """A small table as local data of the plan, read once; a larger one as it is."""
    small = small_or_none(df)
    return df if small is None else small


def at_once(*actions: Callable[[], object]) -> list:
    """Results of independent actions whose jobs share the cluster instead of waiting for each other."""
    with ThreadPoolExecutor(len(actions)) as pool:
        return [done.result() for done in [pool.submit(action) for action in actions]]
