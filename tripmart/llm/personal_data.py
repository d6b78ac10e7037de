"""Personal data in texts: known patterns, and words that give a protected person away.

E-mail addresses, IP addresses, card and phone numbers are found by their form. Each of them is
an entity to protect. Other words disclose an entity if seeing them tells a reader that it is
meant: a name that the corpus hardly ever has without the address beside it. How much a word
discloses is the share of the entity's information that it carries, estimated from how often
the corpus has both together and each alone.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripmart.llm.common import map_texts, read_table, write_and_read

KINDS = ("email", "ip", "card", "phone", "generalise", "remove")
SPANS = "array<struct<start: int, kind: int, end: int>>"

# Each search is linear in the text. An address is found by its domain, and what stands before
# the @ by going back from there, no further than the @ before; an IP address starts where digits do.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

WORD = re.compile(r"[^\W_]+(?:['’-][^\W_]+)*")
# Words on each side of an entity that may belong to it, and words beyond them that tell
# whether two mentions are copies of one.
NEAR_WORDS = 5
FAR_WORDS = 5
NEAR_CHARS = 200

# A word is judged if it stands near an entity in so many mentions that aren't copies.
LEAST_MENTIONS = 3
# Share of an entity's information from which on a word is generalised, and from which on removed.
GENERALISED_FROM = 0.95
REMOVED_FROM = 0.99

# Words that may disclose are looked up in a table of so many bits; a chance hit is sorted out later.
FILTER_BITS = 1 << 23
# Words that a task counts before it hands the counts on.
HELD_WORDS = 200_000

# First character, number of the kind, and the character after the last; spans sort in this order.
Span = tuple[int, int, int]


def emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        low = max(end, text.rfind("@", end, m.start()) + 1)
        local = m.start() - low - len(text[low : m.start()].rstrip(LOCAL_CHARS))
        if local:
            end = m.end()
            yield m.start() - local, end


def digits_of(text: str) -> str:
    return "".join(filter("0123456789".__contains__, text))


def is_address(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def is_card(text: str) -> bool:
    """14 to 19 digits with a right check digit by Luhn's rule."""
    digits = digits_of(text)
    if not 14 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def is_phone(text: str) -> bool:
    return 10 <= len(digits_of(text)) <= 15


def known_spans(text: str) -> list[Span]:
    """Matches of the known patterns, in order."""
    found = [(start, 0, end) for start, end in emails(text)]
    for kind, pattern, is_right in ((1, IP, is_address), (2, CARD, is_card), (3, PHONE, is_phone)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if is_right(m[0])]
    return sorted(found)


def mentions(text: str, spans: list[Span]) -> list[tuple[str, list[str], list[int]]]:
    """Each entity of a text with the words near its first mention and two hashes, each of half of those further away."""
    found = {}
    for start, kind, end in spans:
        # The same name for each way of writing an address or number.
        entity = text[start:end].lower() if KINDS[kind] in ("email", "ip") else f"{KINDS[kind]} {digits_of(text[start:end])}"
        if entity in found:
            continue
        before = WORD.findall(text, max(0, start - NEAR_CHARS), start)[-NEAR_WORDS - FAR_WORDS :]
        after = WORD.findall(text, end, end + NEAR_CHARS)[: NEAR_WORDS + FAR_WORDS]
        near = {word.lower() for word in before[-NEAR_WORDS:] + after[:NEAR_WORDS]}
        far = before[:-NEAR_WORDS] + after[NEAR_WORDS:]
        found[entity] = entity, sorted(near), [zlib.crc32(" ".join(far[half::2]).encode()) for half in (0, 1)]
    return [*found.values()]


def text_key(text: str) -> int:
    """Equals Spark's `xxhash64` of the text."""
    key = xxhash.xxh64_intdigest(text.encode(), 42)
    return key - (key >> 63 << 64)


class WordFilter(dict):
    """Whether words may be among those of a table: True for all of these and for few others.

    The table is held as bits set at the words' hashes, so its size is the same for any number of words.
    """

    def __init__(self, bits: bytes) -> None:
        self.bits = bits

    def __missing__(self, word: str) -> bool:
        if len(self) >= HELD_WORDS:
            self.clear()
        at = zlib.crc32(word.encode()) % FILTER_BITS
        found = self[word] = bool(self.bits[at >> 3] >> (at & 7) & 1)
        return found


def word_bits(words: DataFrame) -> bytes:
    """The bits of a `WordFilter` for the column `term`, built by the tasks."""
    place = F.crc32(F.col("term").cast("binary")) % FILTER_BITS + 1
    parts = words.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found, size = bytearray(FILTER_BITS // 8), 4096
    for row in parts.collect():
        found[(row.part - 1) * size : row.part * size] = row.bits
    return bytes(found)


def likely_terms(found: DataFrame) -> DataFrame:
    """`term, entity, together`: words that stand near an entity in several mentions, and in how many texts.

    Mentions that share half of the words further away are copies of one, even if a word was changed.
    Their number is therefore taken as the inverse chance that two random mentions are copies.
    """
    near = found.select(F.explode("mentions").alias("m")).select("m.entity", F.explode("m.near").alias("term"), "m.far")
    groups = near.select("term", "entity", F.posexplode("far").alias("half", "far"))
    groups = groups.groupBy("term", "entity", "half", "far").agg(F.count(F.lit(1)).cast("double").alias("n"))
    halves = groups.groupBy("term", "entity", "half").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("alike"))
    pairs = halves.groupBy("term", "entity").agg(F.first("n").alias("together"), F.max("alike").alias("alike"))
    return pairs.where(F.col("together") ** 2 >= LEAST_MENTIONS * F.col("alike")).drop("alike")


def texts_with(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """`term, texts`: in how many texts each word occurs. The tasks count before they hand on."""
    bits = docs.sparkSession.sparkContext.broadcast(word_bits(terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, counts = WordFilter(bits.value), Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(word for word in {*WORD.findall((text or "").lower())} if wanted[word])
                if len(counts) >= HELD_WORDS:
                    yield counted(counts)
                    counts.clear()
        yield counted(counts)

    def counted(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([*counts], pa.string()), pa.array([*counts.values()], pa.int64())], ["term", "n"])

    counts = docs.select("text").mapInArrow(run, "term string, n bigint")
    return counts.groupBy("term").agg(F.sum("n").alias("texts"))


def disclosing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """`term, disclosure`: words that carry most of the information of an entity, and how much of it.

    The information of an entity is the logarithm of how rare it is. A word carries all of it if it
    never stands in a text without the entity near it, and none if it says nothing about it.
    """
    likely = write_and_read(likely_terms(found), "likely-terms")
    entities = found.select(F.explode("mentions.entity").alias("entity")).groupBy("entity").agg(F.count(F.lit(1)).alias("texts_with"))
    rows = likely.join(texts_with(docs, likely), "term").join(entities, "entity")
    rarity = F.log(F.lit(float(found.count() + 1)) / F.col("texts_with"))
    disclosure = 1 - F.log(F.greatest(F.col("texts") / F.col("together"), F.lit(1.0))) / rarity
    terms = rows.groupBy("term").agg(F.max(disclosure).alias("disclosure"))
    return write_and_read(terms.where(F.col("disclosure") >= GENERALISED_FROM), "disclosing-terms")


def term_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """`doc_id, key, terms`: where disclosing words stand, for the texts that have any outside known spans."""
    bits = docs.sparkSession.sparkContext.broadcast(word_bits(terms))

    def make() -> Callable[[str], tuple]:
        wanted = WordFilter(bits.value)

        def of_text(text: str) -> tuple:
            if not any(wanted[word] for word in {*WORD.findall(text.lower())}):
                return text_key(text), []
            known = known_spans(text)
            starts, reached = [start for start, _, _ in known], [*accumulate((end for *_, end in known), max)]
            found = []
            for m in WORD.finditer(text):
                before = bisect_left(starts, m.end())
                if wanted[word := m[0].lower()] and not (before and reached[before - 1] > m.start()):
                    found.append((word, *m.span()))
            return text_key(text), found

        return of_text

    hits = map_texts(docs, make, "key bigint, hits array<struct<term: string, start: int, end: int>>").distinct()
    hits = hits.select("doc_id", "key", F.explode("hits").alias("hit")).select("doc_id", "key", "hit.*").join(terms, "term")
    kind = F.when(F.col("disclosure") >= REMOVED_FROM, KINDS.index("remove")).otherwise(KINDS.index("generalise"))
    return hits.groupBy("doc_id", "key").agg(F.collect_list(F.struct("start", kind.alias("kind"), "end")).alias("terms"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """`doc_id, key, known, spans` of each whole text: spans of known patterns, and those with disclosing words.

    `key` is a hash of the text. A missing text counts as an empty one and has no spans.
    """

    def make() -> Callable[[str], tuple]:
        def of_text(text: str) -> tuple:
            known = known_spans(text)
            return text_key(text), known, mentions(text, known)

        return of_text

    fields = f"key bigint, known {SPANS}, mentions array<struct<entity: string, near: array<string>, far: array<bigint>>>"
    found = write_and_read(map_texts(docs, make, fields), "personal-data")
    terms = disclosing_terms(docs, found)
    more = term_spans(docs, terms).select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"), "terms")
    same = found["doc_id"].eqNullSafe(more["_id"]) & (found["key"] == more["_key"])
    spans = F.when(F.col("terms").isNull(), F.col("known")).otherwise(F.sort_array(F.concat("known", "terms")))
    return found.join(more, same, "left").select("doc_id", "key", "known", spans.cast(SPANS).alias("spans"))


@F.pandas_udf(StringType())
def without_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts whose known entities have become the name of their kind, and words their general form or nothing."""

    def sanitised(text: str, found: list[dict]) -> str:
        parts, at = [], 0
        for span in found:
            if span["end"] <= at:
                continue
            word, kind = text[span["start"] : span["end"]], KINDS[span["kind"]]
            general = "[number]" if any(c.isdigit() for c in word) else "[name]"
            parts += [text[at : span["start"]], {"generalise": general, "remove": ""}.get(kind, f"[{kind}]")]
            at = span["end"]
        return "".join([*parts, text[at:]])

    return pd.Series([text if found is None else sanitised(text, found) for text, found in zip(texts, spans)])


def sanitise_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data taken out of their texts; other columns stay as they are."""
    found = find_personal_data(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "key"])
    found = found.select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"), F.col("spans").alias("_spans"))
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_key"])
    text = F.when(F.col("_spans").isNull(), docs["text"]).otherwise(without_spans(docs["text"], F.col("_spans")))
    return docs.join(found, same, "left").select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))


def listed(spans: Column) -> Column:
    """Spans as `kind:start:end`, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of all documents: how many of each known kind, a digest of those, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.col("known.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{KINDS[k]}") for k in range(4)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
