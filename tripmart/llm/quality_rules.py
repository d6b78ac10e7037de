"""Quality rules for documents, run as a cascade that stops at the first rejection.

A small sample shows what each rule costs and how many documents it rejects. The cascade
then tries the rules in descending order of rejections per second. The order changes only
the time taken: a document is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import map_texts, read_table

# Documents that the costs of rules are measured on, and the longest text among them.
SAMPLE_DOCUMENTS = 300
SAMPLE_TEXT_CHARS = 50_000

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8


class TextProfile:
    """Measures of one text, each taken when a rule first asks for it.

    Words are runs of characters other than space, tab, line feed, vertical tab, form feed
    and carriage return.
    """

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, " \t\n\v\f\r"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_letters(self) -> int:
        return sum(map(str.isalpha, self.text))

    @cached_property
    def n_capitals(self) -> int:
        return sum(map(str.isupper, self.text))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that have a word."""
        return [line for line in self.text.split("\n") if line.strip(" \t\v\f\r")]

    @property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_stutters(self) -> int:
        """Words equal to the one before."""
        return sum(map(bytes.__eq__, self.words, self.words[1:]))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside windows of eight words that the text holds twice or more."""
        if self.n_words <= WINDOW_WORDS:
            return 0
        number: dict[bytes, int] = {}
        codes = np.array([number.setdefault(word, len(number)) for word in self.words])
        different, width = len(number), 1
        while width < WINDOW_WORDS:  # a window of 2k words is a pair of windows of k words
            if different >= 1 << 31:
                codes = np.unique(codes, return_inverse=True)[1]
                different = int(codes.max()) + 1
            codes = codes[:-width] * different + codes[width:]
            different, width = different * different, width * 2
        _, place, count = np.unique(codes, return_inverse=True, return_counts=True)
        edges = np.zeros(self.n_words + 1, np.int64)
        repeated = np.flatnonzero(count[place] > 1)
        edges[repeated] += 1
        edges[repeated + WINDOW_WORDS] -= 1
        return int(np.count_nonzero(np.cumsum(edges)))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextProfile], bool]


FEW_WORDS = Rule("few_words", lambda t: t.n_words < 20)
REPEATED_WINDOWS = Rule("repeated_windows", lambda t: 100 * t.n_repeat_words > 30 * t.n_words)
BASE_RULES = (FEW_WORDS, REPEATED_WINDOWS)
RULES = (
    *BASE_RULES,
    Rule("many_symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    Rule("stutter", lambda t: 10 * t.n_stutters > 3 * t.n_words),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words),
    Rule("few_letters", lambda t: 10 * t.n_letters < 6 * t.word_chars),
    Rule("capitals", lambda t: 2 * t.n_capitals > t.n_letters),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> list[Rule]:
    """The rules by rejections per second on a sample, best first.

    The sample is the first SAMPLE_DOCUMENTS texts that Spark finds, so it reads a few files
    only. An unusual sample makes the cascade slower, not different.
    """
    short = docs.where(F.length("text") <= SAMPLE_TEXT_CHARS).select("text")
    texts = [row.text for row in short.limit(SAMPLE_DOCUMENTS).collect()]

    def rejected_per_second(rule: Rule) -> float:
        profiles = [TextProfile(text) for text in texts]
        start = time.perf_counter()
        rejected = sum(rule.rejects(profile) for profile in profiles)
        return rejected / max(time.perf_counter() - start, 1e-9)

    return sorted(rules, key=rejected_per_second, reverse=True)


def first_rejection(profile: TextProfile, ordered: Sequence[Rule]) -> str | None:
    return next((rule.name for rule in ordered if rule.rejects(profile)), None)


def keep_good_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that no rule rejects, with all their columns. A missing text is rejected as empty."""
    ordered, place = order_rules(docs, rules), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            kept = [first_rejection(TextProfile(text or ""), ordered) is None for text in texts]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def judge_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measures and verdict of each document: `kept` is false if any rule rejects it.

    `base_failed` tells whether one of BASE_RULES does. `rejected_by` names the first rule to
    reject in the measured order, which may differ between runs where several would.
    """
    ordered = order_rules(docs, [*BASE_RULES, *(rule for rule in rules if rule not in BASE_RULES)])

    def of_text(text: str) -> tuple:
        t = TextProfile(text)
        rejected_by = first_rejection(t, ordered)
        base_failed = any(rule.rejects(t) for rule in BASE_RULES)
        measures = t.n_words, t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words
        return *measures, base_failed, rejected_by is None, rejected_by

    counts = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    return map_texts(docs, lambda: of_text, f"{counts}, base_failed boolean, kept boolean, rejected_by string")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of all documents."""
    return judge_documents(read_table(spark, data_dir, "documents")).drop("rejected_by")
