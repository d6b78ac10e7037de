"""Mixing sources to target weights over the course of a training run.

Each source has a schedule, its weight over training time. The integral of the schedule is
the source's share of all words; where in it a document's words fall gives the time at which
the document is due. Sorting by that time gives a curriculum in which the mix changes as the
schedules say.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tripmart.llm.common import read_table, sum_of_earlier, unused_name, write_and_read

# How often the mix may repeat a source.
MAX_REPEATS = 3


@dataclass(frozen=True)
class Schedule:
    """Weight over time, linear between knots (time, weight); time runs from 0 to 1."""

    knots: tuple[tuple[float, float], ...]

    def areas(self) -> list[float]:
        """Integral from the start to each knot."""
        areas = [0.0]
        for (t0, w0), (t1, w1) in zip(self.knots, self.knots[1:]):
            areas.append(areas[-1] + (t1 - t0) * (w0 + w1) / 2)
        return areas

    def time_at(self, share: Column) -> Column:
        """Time by which a share (0 to 1) of the integral has passed."""
        areas, time = self.areas(), F.lit(self.knots[-1][0])
        passed = share * areas[-1]
        for i in range(len(self.knots) - 2, -1, -1):
            (t0, w0), (t1, w1) = self.knots[i], self.knots[i + 1]
            rest, slope = passed - areas[i], (w1 - w0) / (t1 - t0)
            root = F.sqrt(F.greatest(F.lit(w0 * w0) + rest * (2 * slope), F.lit(0.0)))
            inside = F.lit(t0) + F.when(rest > 0, 2 * rest / (w0 + root)).otherwise(0.0)
            time = F.when(passed < areas[i + 1], inside).otherwise(time)
        return time


# Integrals 1, 2 and 3: an even share, one that grows, and one that comes early and fades.
SCHEDULES = (
    Schedule(((0.0, 1.0), (1.0, 1.0))),
    Schedule(((0.0, 1.0), (0.5, 2.0), (1.0, 3.0))),
    Schedule(((0.0, 5.0), (0.5, 3.0), (1.0, 1.0))),
)


@F.pandas_udf(LongType())
def count_words(texts: pd.Series) -> pd.Series:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return texts.map(lambda text: len(text.encode().split()) if text else 0).astype("int64")


def source_targets(sources: DataFrame, schedules: Sequence[Schedule], max_repeats: int) -> DataFrame:
    """Add `schedule` and `target` to `part, source, source_size`, range-partitioned by source.

    The sources take the schedules in turn, by code point, a missing source last. Targets share
    all words by weight. A target stops at `max_repeats` times its source; the others share the rest.
    """
    order = [F.col("source").asc_nulls_last()]
    ranked = sum_of_earlier(sources.withColumn("one", F.lit(1)), "part", order, "one", "place")
    ranked = sum_of_earlier(ranked, "part", order, "source_size", "before_source")
    weights = F.array(*(F.lit(schedule.areas()[-1]) for schedule in schedules))
    number = (F.col("place") % len(schedules)).cast("int")
    ranked = ranked.withColumn("schedule", number).withColumn("weight", F.get(weights, number))
    ranked = write_and_read(ranked.drop("one", "place", "part"), "sources")
    most, total, level = F.col("source_size") * max_repeats, None, 0.0
    while True:  # each round finds sources that the last one's level would fill, so the level rises until it fits
        full = most <= F.col("weight") * level
        row = ranked.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, most).otherwise(0)).alias("full"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
        ).first()
        total = row.total or 0
        if not row.open or (total - row.full) / row.open <= level:
            break
        level = (total - row.full) / row.open
    return ranked.withColumn("target", F.least(most.cast("double"), F.col("weight") * level)).drop("weight")


def fill_gaps(spare: DataFrame, order: list[Column]) -> tuple[DataFrame, DataFrame]:
    """`before, start` of the documents that fill the gaps of their sources, and `last` that end them.

    Each round takes documents of at most half the gap, in order, while they fit. So it takes all
    of these or halves the gap, and rounds stay few. Documents that the mix has used less often come
    first. Of those left in the end, one at most fits.
    """
    filling = None
    while True:
        spare = write_and_read(spare.where("size < 2 * gap"), "spare")
        small = spare.where("size <= gap / 2")
        if filling is not None and small.isEmpty():
            break
        least_used = small.groupBy(F.col("source").alias("of_used")).agg(F.min("used").alias("least"))
        small = small.join(least_used, F.col("source").eqNullSafe(F.col("of_used"))).where("used = least")
        small = sum_of_earlier(small.drop("of_used", "least"), "part", order, "size", "sum")
        first = small.groupBy(F.col("source").alias("of_first")).agg(F.min("sum").alias("first"))
        small = small.join(first, F.col("source").eqNullSafe(F.col("of_first"))).withColumn("sum", F.col("sum") - F.col("first"))
        small = small.where(F.col("sum") + F.col("size") <= F.col("gap"))
        start = (F.col("target") - F.col("gap") + F.col("sum")).alias("start")
        taken = write_and_read(small.select("source", "before", "size", start), "filling")
        filling = taken if filling is None else filling.union(taken)
        filled = taken.groupBy(F.col("source").alias("of_filled")).agg(F.sum("size").alias("filled"))
        spare = spare.join(taken.select("before"), "before", "left_anti")
        spare = spare.join(filled, F.col("source").eqNullSafe(F.col("of_filled")), "left")
        spare = spare.withColumn("gap", F.col("gap") - F.coalesce("filled", F.lit(0))).drop("of_filled", "filled")
    distance = F.struct(F.abs(F.col("gap") - F.col("size")), "mixed")
    return filling, spare.groupBy("source").agg(F.min_by("before", distance).alias("last")).select("last")


def training_positions(
    docs: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """`doc_id, text_hash, size, source_size, target, positions`: when each document is due.

    A source's documents follow one another in an order set by a hash, again and again, while
    they fit its target. Where a long one does not, shorter ones behind it fill the gap, and the
    document whose size comes closest to what is then missing ends the source. Documents not used yet fill
    it before any comes again. `positions` has the time, 0 to 1, of each copy. A missing text has no words, and texts
    without words never come.
    """
    text_hash = F.xxhash64("text")
    sizes = docs.select("doc_id", "source", text_hash.alias("text_hash"), count_words("text").alias("size"))
    sizes = write_and_read(sizes.withColumn("mixed", F.xxhash64("doc_id", "text_hash")), "sizes")
    order = [F.col("source").asc_nulls_last(), F.col("mixed"), F.col("doc_id")]
    placed = sizes.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    placed = sum_of_earlier(write_and_read(placed, "sizes"), "part", order, "size", "before")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.repartitionByRange(order[0]).withColumn("part", F.spark_partition_id())
    targets = source_targets(write_and_read(sources, "sources"), schedules, max_repeats).withColumnRenamed("source", "of")
    rows = placed.join(targets, placed["source"].eqNullSafe(targets["of"]))
    first = F.col("before") - F.col("before_source")
    starts = F.array(*(first + F.col("source_size") * repeat for repeat in range(max_repeats)))
    fitting = F.filter(starts, lambda start: (start + F.col("size") <= F.col("target")) & (F.col("size") > 0))
    rows = write_and_read(rows.withColumn("starts", fitting), "positions")

    taken = rows.groupBy("source").agg(F.sum(F.col("size") * F.size("starts")).alias("taken"))
    missing = rows.join(taken.select(F.col("source").alias("of_taken"), "taken"), F.col("source").eqNullSafe(F.col("of_taken")))
    spare = missing.where((F.size("starts") < max_repeats) & (F.col("size") > 0))
    spare = spare.withColumn("gap", F.col("target") - F.col("taken"))
    filling, last = fill_gaps(spare.select("part", "source", "mixed", "doc_id", "before", "size", "target", "gap", F.size("starts").alias("used")), order)
    # Only documents without words share the number of words before them with another one.
    filling = filling.select(F.col("before").alias("of_filling"), "start")
    rows = rows.join(filling, (rows["before"] == filling["of_filling"]) & (rows["size"] > 0), "left")
    rows = rows.withColumn("starts", F.when(F.col("start").isNull(), F.col("starts").cast("array<double>")).otherwise(F.concat(F.col("starts").cast("array<double>"), F.array("start"))))
    rows = rows.join(last, (rows["before"] == last["last"]) & (rows["size"] > 0), "left")

    def time(share: Column) -> Column:
        found = F.lit(None).cast("double")
        for number, schedule in enumerate(schedules):
            found = F.when(F.col("schedule") == number, schedule.time_at(share)).otherwise(found)
        return found

    positions = F.transform("starts", lambda start: time((start + F.col("size") / 2) / F.col("target")))
    positions = F.when(F.col("last").isNull(), positions).otherwise(F.concat(positions, F.array(F.lit(1.0))))
    return rows.select("doc_id", "text_hash", "size", "source_size", "target", positions.alias("positions"))


def mix_documents(
    docs: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """The copies of documents that the mix takes, with all their columns, sorted by training time.

    Rows that repeat an id and a text share the positions of one of them.
    """
    positions = training_positions(docs, schedules, max_repeats).where(F.size("positions") > 0)
    positions = positions.groupBy("doc_id", "text_hash").agg(F.first("positions").alias("positions"))
    positions = positions.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "positions")
    same = docs["doc_id"].eqNullSafe(positions["_id"]) & (F.xxhash64(docs["text"]) == positions["_hash"])
    due = unused_name(docs, "_position")
    copies = docs.join(positions, same).select(*(docs[c] for c in docs.columns), F.explode(positions["positions"]).alias(due))
    return copies.repartitionByRange(due).sortWithinPartitions(due).drop(due)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of each document, in the order of training."""
    positions = training_positions(read_table(spark, data_dir, "documents"))
    taken = (F.col("size") * F.size("positions")).cast("bigint")
    mixed = positions.select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), F.get("positions", F.lit(0)).alias("position")
    )
    return mixed.orderBy("position", "doc_id")
