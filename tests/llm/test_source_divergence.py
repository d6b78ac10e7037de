"""Divergence of sources against the sums that define it."""

from __future__ import annotations

import random
import re
from collections import Counter

from tables import write_tables
from pyspark.sql import functions as F

from tripmart.llm import source_divergence
from tripmart.llm.source_divergence import document_source_divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, count string, value int"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(docs: list[tuple], least_documents: int = 10) -> set[tuple]:
    """All rows by the definition: every term of a language for every pair of its sources."""
    groups, in_docs = {}, {}
    for text, lang, source in ((text or "", lang or "", source or "") for text, lang, source in docs):
        terms = [term.translate(LOWER) for term in TERM.findall(text)]
        groups.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        in_docs.setdefault(lang, Counter()).update(set(terms))

    def shares(counts, kept):
        total = sum(counts[term] for term in kept) + 2 * len(kept)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in kept}

    rows = set()
    for lang, sources in groups.items():
        kept = [term for term, n in in_docs[lang].items() if n >= least_documents]
        whole = shares(sum(sources.values(), Counter()), kept)
        share = {source: shares(counts, kept) for source, counts in sources.items()}
        for source, p in share.items():
            def gap(q, terms):
                return sum((p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in terms)

            pairs = [(-gap(q, kept), other) for other, q in share.items() if other != source]
            terms = [(-gap(whole, [t]), t) for t in kept if sources[source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs, key=order)), ("term", sorted(terms, key=order)[:10])):
                rows |= {(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(found)}
    return rows


def order(row):
    return row[0], row[1].encode()


def made_up_documents() -> list[tuple]:
    pick = random.Random(11)
    words = ["Ab", "aB", "é", "É", "中文", "x1y", "don't", "Straße", " ", *(f"w{chr(97 + i)}" for i in range(26))]
    docs = []
    for i in range(700):
        own = words[i % 7 :: 1 + i % 3]
        text = pick.choice([" ", "\n", ", "]).join(pick.choice(own) for _ in range(pick.randint(0, 40)))
        docs.append((text, pick.choice(["en", "fr", None]), pick.choice(["a", "b", "é", "Z", None, "rare"][: 5 + (i % 50 == 0)])))
    docs += [(None, "en", "silent"), ("", "de", "one"), ("few words", "de", "two"), ("few", "it", "alone")]
    return docs + [docs[0]] * 300


def table(spark, docs):
    return spark.createDataFrame([(i, *doc, "x", "y", 1) for i, doc in enumerate(docs)], SCHEMA)


def test_equal_to_the_sums_over_all_terms(spark, tmp_path):
    docs = made_up_documents()
    folder = write_tables(spark, tmp_path, documents=table(spark, docs))
    found = [tuple(row) for row in document_source_divergence(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(docs)


def test_empty_table(spark):
    assert source_divergence.source_divergence(table(spark, []).limit(0)).count() == 0


def test_shares_stay_exact_beyond_a_long(spark):
    row = spark.range(1).select(F.lit(10**14).alias("count"), F.lit(3 * 10**14).alias("total"))
    assert row.select(source_divergence.share(F.col("count"), "total")).first()[0] == 1 + 10**9 * (10**14 + 2) // (3 * 10**14)
