"""Near-duplicate documents by SimHash.

Documents whose 64-bit fingerprints differ in at most a given number of bits are linked,
directly or through others. The links come from walking a binary trie of fingerprints
against itself: pairs of nodes whose paths already differ in too many bits are left at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import map_texts, read_table, unused_name, whole_groups, write_and_read
from tripmart.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2

# Node pairs that a task visits at once.
PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: each bit as in most XXH64 hashes (seed 42) of its word shingles.

    A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[start : start + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def trie_links(prints: np.ndarray, first_bit: np.ndarray | int, roots: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Pairs of places in `prints` whose values differ in at most `max_bits` bits.

    `prints` is sorted within each root, a range of places that share all bits above
    `first_bit`; pairs are looked for inside each root. A node of the trie is a range of places.
    """
    waiting = [(first_bit, np.column_stack([roots, roots, np.zeros(len(roots), np.int64)]))]
    while waiting:
        bit, pairs = waiting.pop()
        if len(pairs) > PAIRS_AT_ONCE:
            waiting += [(bit, pairs[:PAIRS_AT_ONCE]), (bit, pairs[PAIRS_AT_ONCE:])]
            continue
        a, a_end, b, b_end, bits = pairs.T
        single = (a_end - a == 1) & (b_end - b == 1)
        left, right = a[single], b[single]
        near = (left != right) & (np.bitwise_count(prints[left] ^ prints[right]) <= max_bits)
        if near.any():
            yield np.column_stack([left[near], right[near]])
        a, a_end, b, b_end, bits = pairs[~single].T
        if not len(a) or bit < 0:
            continue
        a_one, b_one = first_with_bit(prints, a, a_end, bit), first_with_bit(prints, b, b_end, bit)
        same = a == b
        children = [
            np.column_stack([a, a_one, b, b_one, bits]),
            np.column_stack([a_one, a_end, b_one, b_end, bits]),
            np.column_stack([a, a_one, b_one, b_end, bits + 1]),
            np.column_stack([a_one, a_end, b, b_one, bits + 1])[~same],
        ]
        pairs = np.concatenate(children)
        waiting.append((bit - 1, pairs[(pairs[:, 1] > pairs[:, 0]) & (pairs[:, 3] > pairs[:, 2]) & (pairs[:, 4] <= max_bits)]))


def first_with_bit(prints: np.ndarray, start: np.ndarray, end: np.ndarray, bit: int) -> np.ndarray:
    """For ranges of a trie's leaves that agree above `bit`, the first place where it is 1, by bisection."""
    low, high = start.copy(), end.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        one = (prints[np.minimum(middle, len(prints) - 1)] >> np.uint64(bit)) & np.uint64(1) == 1
        high = np.where(open_ & one, middle, high)
        low = np.where(open_ & ~one, middle + 1, low)
    return low


def forest(links: np.ndarray, n: int) -> np.ndarray:
    """For each of n places, the smallest place it is linked with, directly or through others."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[links[:, 0]], label[links[:, 1]])
        before = label.copy()
        np.minimum.at(label, label[links[:, 0]], low)
        np.minimum.at(label, label[links[:, 1]], low)
        label = label[label]
        if (label == before).all():
            return label


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """`a, b`: links between distinct fingerprints that join all those within `max_bits`.

    The bits are cut into `max_bits` + 2 blocks. Two near fingerprints agree in at least two
    of them, so every pair of blocks gives a trie for each value of these two, with them on
    top. A task walks its tries and returns a spanning forest, not all pairs. A trie holds
    each fingerprint once however many documents have it.
    """
    n_blocks = max_bits + 2
    edges = [64 * i // n_blocks for i in range(n_blocks + 1)]
    blocks = list(zip(edges, edges[1:]))

    def rotated(first: int, second: int) -> tuple[Column, Column]:
        """The two shared blocks as a key, and all bits with these two on top."""
        order = [first, second, *(i for i in range(n_blocks) if i not in (first, second))]
        value, width = F.lit(0).cast("bigint"), 0
        key = value
        for place, i in enumerate(order):
            start, end = blocks[i]
            part = F.shiftrightunsigned("fingerprint", start).bitwiseAND((1 << (end - start)) - 1)
            value, width = F.shiftleft(value, end - start).bitwiseOR(part), width + end - start
            if place == 1:
                key = value
        return key, value

    tries = [
        F.struct(F.lit(number).alias("trie"), rotated(*pair)[0].alias("key"), rotated(*pair)[1].alias("bits"))
        for number, pair in enumerate(combinations(range(n_blocks), 2))
    ]
    shared_bits = [sum(blocks[i][1] - blocks[i][0] for i in pair) for pair in combinations(range(n_blocks), 2)]
    rows = prints.select("fingerprint", F.explode(F.array(*tries)).alias("t")).select("t.*", "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["trie", "key"], PAIRS_AT_ONCE):
            yield from linked(np.column_stack([column.to_numpy().astype(np.int64) for column in table.columns]))

    def linked(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        for number in np.unique(rows[:, 0]):
            mine = rows[rows[:, 0] == number]
            mine = mine[np.lexsort((mine[:, 2].view(np.uint64), mine[:, 1]))]
            new = np.flatnonzero(np.diff(mine[:, 1], prepend=mine[0, 1] - 1) != 0)
            roots = np.column_stack([new, np.append(new[1:], len(mine))])
            roots = roots[roots[:, 1] - roots[:, 0] > 1]
            label, bits = np.arange(len(mine)), mine[:, 2].view(np.uint64)
            for links in trie_links(bits, 63 - shared_bits[number], roots, max_bits):
                joined = np.column_stack([label[links[:, 0]], label[links[:, 1]]])
                label = forest(joined, len(mine))[label]
            child = np.flatnonzero(label != np.arange(len(mine)))
            yield pa.RecordBatch.from_arrays([pa.array(mine[child, 3]), pa.array(mine[label[child], 3])], ["a", "b"])

    # No rows of a trie but those that share its key with others can have links.
    grouped = rows.repartition("trie", "key").sortWithinPartitions("trie", "key")
    return grouped.mapInArrow(run, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """`doc_id, fingerprint, component_id`: the smallest id among the documents linked with each.

    Missing texts count as empty and are linked like any others. A missing id belongs to the
    component of its text but never names one, unless there is no other.
    """

    def make() -> Callable[[str], tuple]:
        return lambda text: (int(np.uint64(fingerprint(text, shingle_words)).astype(np.int64)),)

    documents = write_and_read(map_texts(docs, make, "fingerprint bigint"), "fingerprints")
    prints = documents.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(near_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    classes = prints.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(smallest, "component").select("fingerprint", "component_id")
    return documents.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each component, with all its columns: that with the smallest id.

    Of rows that share this id, one stays, and a missing id comes after all others. Rows are
    numbered in a written copy, as their order could change when a lost executor's work is repeated.
    """
    row = unused_name(docs, "row")
    numbered = write_and_read(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.col(row).alias("row")).alias("doc_id")
    classes = near_duplicates(numbered.select(key, "text"), shingle_words, max_bits)
    kept = classes.where("doc_id <=> component_id").select(F.col("doc_id.row").alias(row))
    return numbered.join(kept, row, "left_semi").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of all documents."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
