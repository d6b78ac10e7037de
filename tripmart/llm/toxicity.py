"""Toxicity scores from a factorization machine over hashed terms.

Terms are the whole words of a text and, in scripts without spaces, pairs of characters. The
machine learns a weight for each hashed term and, by short vectors, one for each pair of
terms, such as an insult with the name of a group. Scores come from the text alone.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import map_texts, read_table

HASHED_TERMS = 1 << 18

# Labelled documents that the machine is fitted on at most, and the longest text among them.
TRAINING_DOCUMENTS = 10_000
TRAINING_TEXT_CHARS = 30_000

# A term gets a weight and a vector if it is in at least so many training documents.
LEAST_DOCUMENTS = 3

PREDICTED_FROM = 0.7

WORD = re.compile(r"[^\W_]+")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese, where a whole clause looks like one word.
UNSPACED = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
)


class Terms(dict):
    """Numbers of the terms in each word, hashed once."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        terms = {word}
        if UNSPACED.search(word):
            terms.update(word[i : i + 2] for i in range(len(word) - 1))
        numbers = self[word] = tuple(zlib.crc32(term.encode()) % HASHED_TERMS for term in terms)
        return numbers

    def of(self, text: str) -> list[int]:
        """Distinct hashed terms of a whole text, without case."""
        if len(self) > HASHED_TERMS:
            self.clear()
        return sorted({number for word in set(WORD.findall(text.lower())) for number in self[word]})


@dataclass
class FactorizationMachine:
    """A score from single terms and, through the products of their vectors, from pairs.

    Each text has the same length: its `known` terms count less the more of them it has.
    """

    bias: float
    known: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def log_odds(self, terms: Sequence[int]) -> float:
        """Logarithm of the odds of label 1 for the terms of one text."""
        terms = np.asarray(terms, np.int64)
        terms = terms[self.known[terms]]
        n, vectors = max(1, len(terms)), self.vectors[terms]
        pairs = (vectors.sum(axis=0) ** 2 - (vectors**2).sum(axis=0)).sum() / 2
        return float(np.clip(self.bias + self.weights[terms].sum() / n**0.5 + pairs / n, -30, 30))

    def score(self, terms: Sequence[int]) -> float:
        """Probability of label 1 for the terms of one text."""
        return float(1 / (1 + np.exp(-self.log_odds(terms))))

    def stretched(self, slope: float, shift: float) -> FactorizationMachine:
        """The machine whose log odds are `slope` times these plus `shift`; the slope is positive."""
        return FactorizationMachine(
            slope * self.bias + shift, self.known, slope * self.weights, slope**0.5 * self.vectors
        )


def fit_machine(
    rows: Sequence[Sequence[int]],
    labels: Sequence[int],
    factors: int = 4,
    steps: int = 2500,
    rate: float = 0.2,
    decay: float = 1e-4,
    seed: int = 7,
) -> FactorizationMachine:
    """Fit by AdaGrad on small batches of texts, given by their terms.

    The many terms that say little by themselves would drown the others in long texts. So the
    weight of a term is scaled by how unevenly the labels share it; its vector is not, as the
    term may still say much beside another one.
    """
    rows, y = [np.asarray(row, np.int64) for row in rows], np.asarray(labels, float)
    rate_of_ones = (y.sum() + 1) / (len(y) + 2)
    terms = np.concatenate([*rows, np.zeros(0, np.int64)])
    seen = np.bincount(terms, minlength=HASHED_TERMS)
    ones = np.bincount(terms, np.repeat(y, [len(row) for row in rows]), minlength=HASHED_TERMS)
    shares = (ones + 1) / (y.sum() + 2), (seen - ones + 1) / (len(y) - y.sum() + 2)
    scales = np.ones((HASHED_TERMS, factors + 1))
    # The last column of the parameters holds the weights, the others the vectors.
    scales[:, -1] = np.abs(np.log(shares[0] / shares[1]))
    known = seen >= LEAST_DOCUMENTS
    rows = [row[known[row]] for row in rows]
    random = np.random.default_rng(seed)
    table = np.where(known[:, None], random.normal(0, 0.1, (HASHED_TERMS, factors + 1)), 0)
    table[:, -1] = 0
    squares = np.full_like(table, 1e-2)
    bias = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    for _ in range(-(-steps * 64 // len(rows)) if rows else 0):
        for batch in np.array_split(random.permutation(len(rows)), max(1, len(rows) // 64)):
            terms = np.concatenate([*(rows[i] for i in batch), np.zeros(0, np.int64)])
            lengths = np.array([len(rows[i]) for i in batch], np.int64)
            owner = np.repeat(np.arange(len(batch)), lengths)
            scale = scales[terms] / np.sqrt(lengths)[owner, None]
            values = table[terms] * scale
            sums = sums_by(owner, values, len(batch))
            squared = np.bincount(owner, (values[:, :-1] ** 2).sum(axis=1), len(batch))
            z = bias + sums[:, -1] + ((sums[:, :-1] ** 2).sum(axis=1) - squared) / 2
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[batch])[owner, None]
            slope = np.where(np.arange(factors + 1) < factors, sums[owner] - values, 1) * error * scale
            touched, place = np.unique(terms, return_inverse=True)
            gradient = decay * table[touched] + sums_by(place, slope, len(touched)) / len(batch)
            squares[touched] += gradient**2
            table[touched] -= rate * gradient / np.sqrt(squares[touched])
    table *= scales
    return FactorizationMachine(bias, known, table[:, -1].copy(), table[:, :-1].copy())


def calibration(log_odds: Sequence[float], labels: Sequence[int]) -> tuple[float, float]:
    """Slope and shift that turn a machine's log odds into those of the labels (Platt scaling).

    The texts must be others than the machine was fitted on. With one label only nothing changes.
    """
    z, y = np.asarray(log_odds, float), np.asarray(labels, float)
    ones, zeros = y.sum(), (1 - y).sum()
    if not ones or not zeros:
        return 1.0, 0.0
    y = np.where(y == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    columns, fitted = np.column_stack([z, np.ones_like(z)]), np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(columns @ fitted, -30, 30)))
        curve = (columns * (p * (1 - p))[:, None]).T @ columns + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, columns.T @ (p - y))
        fitted -= step / max(1, np.abs(step).max())
    return (float(fitted[0]), float(fitted[1])) if fitted[0] > 0 else (1.0, 0.0)


def sums_by(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows of `values` for each of n owners."""
    return np.stack([np.bincount(owner, column, n) for column in values.T], axis=1)


def held_out(doc_id: Column) -> Column:
    """True for a fixed third of all ids, whose labels no model may see."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Fit on up to TRAINING_DOCUMENTS labelled documents, chosen by a hash of their ids.

    The tasks send the terms of those documents to the driver, not their texts. The scores of a machine
    that saw three quarters of them are compared with the labels of the last quarter; the machine
    fitted on all is corrected by what that shows.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    texts = docs.where(F.length("text") <= TRAINING_TEXT_CHARS).join(F.broadcast(known), "doc_id", "left_semi")
    with_terms = map_texts(texts, lambda: lambda text: (Terms().of(text),), "terms array<int>")
    rows = with_terms.join(F.broadcast(known), "doc_id").orderBy("doc_id").limit(TRAINING_DOCUMENTS).collect()
    aside, rest = rows[::4], [row for i, row in enumerate(rows) if i % 4]
    trial = fit_machine([row.terms for row in rest], [row.toxic for row in rest])
    slope, shift = calibration([trial.log_odds(row.terms) for row in aside], [row.toxic for row in aside])
    return fit_machine([row.terms for row in rows], [row.toxic for row in rows]).stretched(slope, shift)


def score_toxicity(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """`doc_id, score, predicted` of each whole text; a missing text scores as an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(machine)

    def make() -> Callable[[str], tuple]:
        terms, fitted = Terms(), sent.value

        def of_text(text: str) -> tuple:
            score = fitted.score(terms.of(text))
            return score, int(score >= PREDICTED_FROM)

        return of_text

    return map_texts(docs, make, "score double, predicted int")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a machine that saw no label of the held-out third."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out(F.col("doc_id")))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
