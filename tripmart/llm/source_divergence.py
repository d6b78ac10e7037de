"""How far the word use of sources differs, within each language.

The rows of a term-by-source table have few nonzero counts. A frequent-pattern tree holds them:
each term is a path of its sources in order, with the counts, and terms that begin alike share
nodes. The divergence of two sources is what it would be if no term occurred in either, plus a
correction for the terms of each, plus one for the terms of both. The last is worked out once
for each node and ancestor, however many terms pass through them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.common import read_table, write_and_read
from tripmart.session import broadcast_if_small

# A term counts if at least so many documents of its language have it.
LEAST_DOCUMENTS = 10
# Terms listed for each source.
TOP_TERMS = 10
# Shares are whole billionths.
WHOLE = 1_000_000_000

# Distinct terms that a task adds up before it hands them on.
HELD = 500_000

# Lower-cases A-Z and turns all other ASCII characters but a-z into spaces, in UTF-8 bytes.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """`lang, source, term, count, docs`: partial counts of each source, which only need adding up.

    Each source also has rows with a missing term, so that one without words isn't lost.
    """
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("count", pa.int64()), ("docs", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, Counter] = defaultdict(Counter)
        in_docs: dict[tuple, Counter] = defaultdict(Counter)

        def added_up() -> Iterator[pa.RecordBatch]:
            for (lang, source), of_group in counts.items():
                terms = [None, *(term.decode() for term in of_group)]
                columns = [[lang] * len(terms), [source] * len(terms), terms]
                columns += [[0, *of_group.values()], [0, *(in_docs[lang, source][term] for term in of_group)]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
            counts.clear()
            in_docs.clear()

        for batch in batches:
            texts = batch.column(2).cast(pa.binary()).to_pylist()
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
                terms = text.translate(TERM_BYTES).split()
                counts[lang, source].update(terms)
                in_docs[lang, source].update(set(terms))
            if sum(map(len, counts.values())) > HELD:
                yield from added_up()
        yield from added_up()

    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return texts.mapInArrow(run, "lang string, source string, term string, count bigint, docs bigint")


def share(count: Column | int, total: str) -> Column:
    """Smoothed share of a term in billionths, at least 1; exact beyond the range of a long."""
    smoothed = (F.lit(count) if isinstance(count, int) else count) + 2
    return F.call_function("div", smoothed.cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)"), F.col(total).cast("decimal(20,0)")) + 1


def gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def unlike(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def shared_terms(paths: DataFrame) -> DataFrame:
    """`lang, source, item, value`: for two sources in order, the correction for terms that both have.

    `paths` has, for each language, sorted lists of (source, p, p0) and the number of terms with each:
    p is the share of such a term in the source, p0 that of a term the source lacks. Sorted paths
    that begin alike follow one another, so a node is where a path leaves the one before it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield corrections(batch)

    def corrections(batch: pa.RecordBatch) -> pa.RecordBatch:
        langs, lists = batch.column(0).dictionary_encode(), batch.column(1)
        nodes = lists.flatten()
        sources = nodes.field("source").dictionary_encode()
        lang, source = (c.indices.to_numpy().astype(np.int64) for c in (langs, sources))
        p, p0 = nodes.field("p").to_numpy(), nodes.field("p0").to_numpy()
        lengths = lists.value_lengths().to_numpy().astype(np.int64)
        starts, row = np.cumsum(lengths) - lengths, np.repeat(np.arange(len(lengths)), lengths)
        depth = np.arange(len(row)) - starts[row]

        # The same depth of the path before; any place will do where that path is shorter.
        other = np.minimum(starts[row - 1] + depth, len(row) - 1)
        alike = (row > 0) & (depth < lengths[row - 1]) & (lang[row] == lang[row - 1])
        alike &= (source == source[other]) & (p == p[other]) & (p0 == p0[other])
        leaves = np.minimum.reduceat(np.where(alike, len(row), depth), starts)
        places = np.flatnonzero(depth >= leaves[row])

        # Terms pass through a node until a later path leaves at its depth or above.
        before = np.append(0, np.cumsum(batch.column(2).to_numpy()))
        terms = np.zeros(len(row), np.int64)
        for d in range(int(lengths.max())):
            leaving = np.flatnonzero(leaves <= d)
            passing = np.diff(before[np.append(leaving, len(lengths))])
            deep = lengths[leaving] > d
            terms[starts[leaving[deep]] + d] = passing[deep]

        pairs, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for up in range(1, int(lengths.max())):
            node = places[depth[places] >= up]
            above = node - up
            both = unlike(p[node], p[above]) - unlike(p[node], p0[above]) - unlike(p0[node], p[above])
            both += unlike(p0[node], p0[above])
            pairs.append((lang[row[node]] * len(sources.dictionary) + source[above]) * len(sources.dictionary) + source[node])
            values.append(terms[node] * both)
        pairs, place = np.unique(np.concatenate(pairs), return_inverse=True)
        sums = np.zeros(len(pairs), np.int64)
        np.add.at(sums, place, np.concatenate(values))
        rest, item = np.divmod(pairs, len(sources.dictionary))
        columns = [langs.dictionary.take(pa.array(rest // len(sources.dictionary)))]
        columns += [sources.dictionary.take(pa.array(which)) for which in (rest % len(sources.dictionary), item)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(sums)], ["lang", "source", "item", "value"])

    ordered = paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
    return ordered.select("lang", "path", "terms").mapInArrow(run, "lang string, source string, item string, value bigint")


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """`lang, source, part, item, value, rank`: how each source of a language differs from the others.

    Part `pair` has the divergence from every other source, part `term` the terms that a source uses
    more than its language does. A missing text, language or source counts as an empty one.
    Rows that repeat count again. A language without enough documents has pairs with value 0.
    """
    group, by = ["lang", "source"], Window.partitionBy("lang", "source")
    counts = term_counts(docs).groupBy(*group, "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    counts = write_and_read(counts, "term-counts")
    kept = counts.where("term is not null").groupBy("lang", "term")
    kept = kept.agg(F.sum("docs").alias("docs"), F.sum("count").alias("lang_count")).where(F.col("docs") >= least_documents)
    rows = write_and_read(counts.drop("docs").join(kept.drop("docs"), ["lang", "term"]), "term-rows")

    # One row for each source of a language, as in the result.
    n_terms = rows.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"))
    sizes = rows.groupBy(*group).agg(F.sum("count").alias("size"))
    groups = counts.select(*group).distinct().join(sizes, group, "left").join(n_terms, "lang", "left").fillna(0)
    groups = groups.withColumn("total", F.col("size") + 2 * F.col("n_terms"))
    lang_total = F.sum("size").over(Window.partitionBy("lang")) + 2 * F.col("n_terms")
    groups = groups.withColumn("lang_total", lang_total).where("n_terms > 0").withColumn("p0", share(0, "total")).unionByName(
        groups.where("n_terms = 0").select("*", F.lit(0).cast("bigint").alias("lang_total"), F.lit(1).cast("bigint").alias("p0"))
    )
    groups = write_and_read(groups, "sources")

    placed = rows.join(broadcast_if_small(groups), group)
    placed = placed.withColumn("p", share(F.col("count"), "total")).withColumn("q", share(F.col("lang_count"), "lang_total"))
    terms = placed.where("count > 0 and p > q").select(*group, F.col("term").alias("item"), gap(F.col("p"), F.col("q")).alias("value"))
    best_first = by.orderBy(F.desc("value"), "item")
    terms = terms.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top_terms)

    nodes = F.sort_array(F.collect_list(F.struct("source", "p", "p0"))).alias("path")
    paths = placed.groupBy("lang", "term").agg(nodes).groupBy("lang", "path").agg(F.count(F.lit(1)).alias("terms"))
    both = shared_terms(paths)
    others = broadcast_if_small(groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0")))
    alike = placed.groupBy(*group, "p", "p0").agg(F.count(F.lit(1)).alias("terms"))
    alike = alike.join(others, "lang").where("source != item")
    of_one = F.sum(F.col("terms") * (gap(F.col("p"), F.col("q0")) - gap(F.col("p0"), F.col("q0")))).alias("value")
    of_one = alike.groupBy("lang", "source", "item").agg(of_one)
    of_none = groups.join(others, "lang").where("source != item")
    of_none = of_none.select("lang", "source", "item", (F.col("n_terms") * gap(F.col("p0"), F.col("q0"))).alias("value"))
    turned = [df.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value") for df in (both, of_one)]
    pairs = of_none.union(both).union(turned[0]).union(of_one).union(turned[1])
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.withColumn("rank", F.row_number().over(best_first))
    parts = [df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, df in (("pair", pairs), ("term", terms))]
    return parts[0].union(parts[1])


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of all sources of documents, and the terms that set each apart."""
    return source_divergence(read_table(spark, data_dir, "documents"))
