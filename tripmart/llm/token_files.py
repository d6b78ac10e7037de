"""Token ids in Simple-8b files, and reading them back.

Each 64-bit word holds a selector in its top four bits and as many ids as fit below. A file
is a sequence of blocks; a block holds the ids of whole documents and knows where each ends,
so readers decode whole blocks with array operations. Spark's Parquet writer stores the
blocks, which gives atomic commits and works on any storage that Spark reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.byte_bpe import codec, load_tokenizer, tokenizer_file
from tripmart.llm.common import read_table
from tripmart.session import broadcast_if_small, new_run_dir

# (values in a word, bits of each), the selector being the place in this list. The first
# marks an escape: the word holds the place of a value that needs more than 60 bits.
SELECTORS = (
    (1, 0), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7),
    (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60),
)

# A block ends with the document that brings it to this many ids.
BLOCK_IDS = 1 << 16

# `before` counts the ids of earlier blocks of the same part.
BLOCK_SCHEMA = "part int, before bigint, doc_ids array<bigint>, ends array<bigint>, words binary"


def all_of_next(true: np.ndarray, count: int) -> np.ndarray:
    """For each place with `count` values from it on, whether all of these are true."""
    seen = 1
    while seen < count:
        step = min(seen, count - seen)
        true, seen = true[:-step] & true[step:], seen + step
    return true


def pack(values: np.ndarray) -> bytes:
    """Simple-8b words of unsigned integers, after a header of two words (ids, packed words)."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    selector = np.zeros(n, np.int64)
    # Behind the last value, a word may be filled up with any number of zeros.
    narrow = np.ones(n + 60, bool)
    for number in range(len(SELECTORS) - 1, 0, -1):
        count, bits = SELECTORS[number]
        narrow[:n] = values < np.uint64(1 << bits)
        fits = all_of_next(narrow, count)[:n]
        if not fits.any():
            break
        selector[fits] = number
    step = np.array([count for count, _ in SELECTORS])[selector].tolist()
    starts, i = [], 0
    while i < n:
        starts.append(i)
        i += step[i]
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([values, np.zeros(60, np.uint64)])
    for number in np.unique(chosen):
        count, bits = SELECTORS[number]
        mine = np.flatnonzero(chosen == number)
        if number == 0:
            words[mine] |= np.arange(len(mine), dtype=np.uint64)
            continue
        for k in range(count):
            words[mine] |= padded[starts[mine] + k] << np.uint64(k * bits)
    escaped = values[starts[chosen == 0]]
    header = np.array([n, len(words)], np.uint64)
    return np.concatenate([header, words, escaped]).astype("<u8").tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The unsigned integers that `pack` stored."""
    stored = np.frombuffer(data, "<u8")
    n, n_words = int(stored[0]), int(stored[1])
    words, escaped = stored[2 : 2 + n_words], stored[2 + n_words :]
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([count for count, _ in SELECTORS])[chosen]
    starts = np.cumsum(counts) - counts
    values = np.zeros(n + 60, np.uint64)
    for number in np.unique(chosen):
        count, bits = SELECTORS[number]
        mine = np.flatnonzero(chosen == number)
        if number == 0:
            values[starts[mine]] = escaped[(words[mine] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        for k in range(count):
            values[starts[mine] + k] = (words[mine] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    return values[:n]


def write_token_files(docs: DataFrame, tokenizer: Broadcast, end_id: int, path: str) -> None:
    """Encode every whole text, end it with `end_id`, and write blocks in ascending `doc_id`.

    A missing id sorts first; documents that share an id follow one another by text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part, before = codec(tokenizer.value), TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.uint32)
        doc_ids, pieces, ends = [], [], []

        def finished() -> pa.RecordBatch:
            row = {"part": part, "before": before, "doc_ids": doc_ids, "ends": ends, "words": pack(np.concatenate(pieces))}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.concatenate([bpe.encode(text.as_py() or ""), end])
                doc_ids.append(doc_id)
                pieces.append(ids)
                ends.append((ends[-1] if ends else 0) + len(ids))
                if ends[-1] >= BLOCK_IDS:
                    yield finished()
                    before += ends[-1]
                    doc_ids, pieces, ends = [], [], []
        if doc_ids:
            yield finished()

    longs = pa.list_(pa.int64())
    schema = pa.schema({"part": pa.int32(), "before": pa.int64(), "doc_ids": longs, "ends": longs, "words": pa.binary()})
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """`doc_id, start, n_tokens, ids_crc32` of each document, from the files alone.

    `start` counts the ids of all documents before it. Blocks know the ids before them in their
    part, so only the totals of parts are joined to them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["words"]).astype("<u4")
                starts = [0, *row["ends"][:-1]]
                spans = list(zip(starts, row["ends"]))
                columns = {
                    "doc_id": row["doc_ids"],
                    "start": [row["base"] + row["before"] + a for a, _ in spans],
                    "n_tokens": [b - a for a, b in spans],
                    "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in spans],
                }
                yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in columns.values()], list(columns))

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    totals = blocks.groupBy("part").agg(F.max(F.col("before") + F.element_at("ends", -1)).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = blocks.join(broadcast_if_small(bases), "part").select("doc_ids", "ends", "words", "before", "base")
    return placed.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents, each closed by id 2, and list what the files hold."""
    tokenizer = load_tokenizer(spark, tokenizer_file("byte_bpe_50k.json"))
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer, end_id=2, path=path)
    return read_token_files(spark, path)
