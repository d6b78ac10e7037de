"""Fingerprints of documents by MinHash with one permutation, all in Spark's own functions.

Each word shingle is hashed once. The top bits of a hash choose its bin, and each bin keeps
its smallest hash. An empty bin borrows from another bin, tried in an order of its own
(optimal densification), and only the lowest bits of every bin are stored. The share of equal
bins, less what chance makes equal, estimates how many shingles two texts share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.common import read_table

SHINGLE_WORDS = 5
BINS = 256
STORED_BITS = 4
BINS_IN_WORD = 64 // STORED_BITS

# Bits below those that choose a bin; all set, they mark a bin without a hash.
EMPTY = (1 << 56) - 1

# Documents that one window looks at, and the most windows that all documents are dealt to.
BLOCK_DOCUMENTS = 2_000
MOST_BLOCKS = 10_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def fingerprint(text: Column) -> Column:
    """Low bits of all bins, packed into longs. A missing or empty text has only zeros.

    A text with fewer words than a shingle is one shingle.
    """
    white = " \t\n\v\f\r"
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(white))
    words = F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+"))

    def shingles(w: Column) -> Column:
        def shingle(i: Column) -> Column:
            return F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE_WORDS)))

        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0))), shingle)

    empty_bins = F.transform(
        F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)),
        lambda b: F.shiftleft(b.cast("bigint"), 56).bitwiseOR(F.lit(EMPTY)),
    )

    def bin_of(h: Column) -> Column:
        return F.shiftright(h, 56)

    def smallest_of_bins(h: Column) -> Column:
        return F.filter(h, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(h, i - 1))))

    def is_empty(h: Column) -> Column:
        return h.bitwiseAND(F.lit(EMPTY)) == EMPTY

    def filled(bins: Column) -> Column:
        def borrowed(i: Column) -> Column:
            def attempt(seed: Column, k: Column) -> Column:
                # An odd step visits all bins; where it starts and how far it steps depends on i.
                step = F.shiftright(seed, 16).bitwiseAND(F.lit(BINS - 1)) * 2 + 1
                other = F.get(bins, (seed + step * k).bitwiseAND(F.lit(BINS - 1)).cast("int"))
                return F.when(~is_empty(other), other)

            def search(seed: Column) -> Column:
                rest = F.aggregate(
                    F.sequence(F.lit(6), F.lit(BINS - 1)),
                    F.lit(None).cast("bigint"),
                    lambda found, k: F.coalesce(found, attempt(seed, k)),
                )
                return F.coalesce(*(attempt(seed, F.lit(k)) for k in range(6)), rest, F.lit(0))

            return let(F.xxhash64(i), search)

        # Hashed again with the number of the bin, or bins that borrowed one hash would agree in it by chance.
        return F.transform(bins, lambda h, i: F.xxhash64(F.when(is_empty(h), borrowed(i)).otherwise(h), i))

    def packed(bins: Column) -> Column:
        def word(k: Column) -> Column:
            mine = F.slice(bins, k * BINS_IN_WORD + 1, BINS_IN_WORD)
            low = (1 << STORED_BITS) - 1
            return F.aggregate(
                mine,
                F.lit(0).cast("bigint"),
                lambda sofar, h: F.shiftleft(sofar, STORED_BITS).bitwiseOR(h.bitwiseAND(F.lit(low))),
            )

        return F.transform(F.sequence(F.lit(0), F.lit(BINS // BINS_IN_WORD - 1)), word)

    hashes = F.sort_array(F.concat(let(words, shingles), empty_bins))
    found = let(let(let(hashes, smallest_of_bins), filled), packed)
    zeros = F.array_repeat(F.lit(0).cast("bigint"), BINS // BINS_IN_WORD)
    return F.when(trimmed != "", found).otherwise(zeros)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share (0 to 1) of common shingles of two texts, from their fingerprints."""
    ones = sum(1 << (STORED_BITS * k) for k in range(BINS_IN_WORD))

    def different(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        either = bits
        for k in range(1, STORED_BITS):
            either = either.bitwiseOR(F.shiftrightunsigned(bits, k))
        return F.bit_count(either.bitwiseAND(F.lit(ones)))

    unlike = F.aggregate(F.zip_with(a, b, different), F.lit(0), lambda x, y: x + y)
    chance = 1 / (1 << STORED_BITS)
    return F.greatest(F.lit(0.0), (1 - unlike / BINS - chance) / (1 - chance))


def as_text(packed: Column) -> Column:
    return F.array_join(F.transform(packed, lambda word: F.lower(F.lpad(F.hex(word), 16, "0"))), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add `next_<column>`: values of the document that follows in descending order of `doc_id`.

    After the last document comes the first. Missing ids come last, equal ones by a hash of
    the text. Documents are dealt to blocks of neighbouring ids, and the first of a block is
    also put at the end of the block before, so no task sees more than a block.
    """
    about = docs.agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("first")).first()
    n_blocks = min(about.n // BLOCK_DOCUMENTS + 1, MOST_BLOCKS)
    shares = [i / n_blocks for i in range(1, n_blocks)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 10 * MOST_BLOCKS).alias("at")).first() if shares else None
    starts = sorted({*(found.at or ())} if found else ())
    bounds, doc_id = F.array(*map(F.lit, starts)).cast("array<bigint>"), F.col("doc_id")
    above = F.when(doc_id.isNull(), len(starts)).otherwise(F.size(F.filter(bounds, lambda start: start >= doc_id)))

    def place(block: Column, copy: int) -> Column:
        return F.struct(block.alias("block"), F.lit(copy).alias("copy"))

    places = F.array(
        place(above, 0),
        F.when(F.array_contains(bounds, doc_id), place(above - 1, 1)),
        F.when(doc_id.eqNullSafe(F.lit(about.first)), place(F.lit(len(starts)), 2)),
    )
    dealt = docs.withColumn("_place", F.explode(F.filter(places, lambda p: p.isNotNull())))
    order = [F.col("_place.copy") == 2, doc_id.desc_nulls_last(), F.xxhash64("text")]
    window = Window.partitionBy("_place.block").orderBy(*order)
    # All in one step, or each column would deal out all texts again.
    dealt = dealt.withColumns({f"next_{column}": F.lead(column).over(window) for column in columns})
    return dealt.where("_place.copy = 0").drop("_place")


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited one, which ends like the next document begins.

    Half of the text's characters, rounded down, are replaced by the first of the next text.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(own.withColumn("print", fingerprint(F.col("text"))), ["text", "print"])
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", n_chars.cast("bigint").alias("n_chars"), edited.alias("edited"), "print", "next_print")
    rows = rows.withColumn("edited_print", fingerprint(F.col("edited")))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, of their edited texts, and how alike they are."""
    return compare_with_edited(read_table(spark, data_dir, "documents"))
