"""Personal data against the plain patterns, and words that disclose made-up people."""

from __future__ import annotations

import hashlib
import random
import re

from tables import write_tables

from tripmart.llm.personal_data import document_personal_data, sanitise_documents

SCHEMA = "doc_id bigint, text string, key string, spans string, known int"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_right(kind: str, text: str) -> bool:
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text: str | None) -> list[tuple]:
    found = [
        (m.start(), k, f"{kind}:{m.start()}:{m.end()}")
        for k, (kind, pattern) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text or "")
        if is_right(kind, m[0])
    ]
    return [span for *_, span in sorted(found)]


def table(spark, texts):
    return spark.createDataFrame([(i, text, "x", "y", 1) for i, text in enumerate(texts)], SCHEMA)


def found_in(spark, folder, texts):
    return {row.doc_id: row for row in document_personal_data(spark, write_tables(spark, folder, documents=table(spark, texts))).collect()}


def test_known_patterns_in_random_texts(spark, tmp_path):
    pick = random.Random(8)
    # Invented fragments of addresses and numbers; the card number is a public test number.
    parts = ["a", "b.c", "@", "@", ".", "..", "-", " ", "+", "1", "255", "256", "0001", "1.2.3.4", "é", "_", "%", "(", ")"]
    parts += ["x@y.z", "+1 (555) 010-9999", "4111 1111 1111 1111", "4111-1111-1111-1112", "\n", "00000000000000"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 25))) for _ in range(3000)]
    texts += [None, "", "@", "a@b", "1" * 300_000, "a." * 100_000, "@a" * 50_000, "+1" + " " * 100_000]
    rows = found_in(spark, tmp_path, texts)
    assert len(rows) == len(texts)
    for i, text in enumerate(texts[:-4]):
        spans = expected(text)
        assert rows[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), text
        assert [rows[i][f"n_{kind}"] for kind in PATTERNS] == [sum(s.startswith(kind) for s in spans) for kind in PATTERNS]
    assert not any(rows[i].spans for i in range(len(texts) - 4, len(texts)))


def made_up_letters() -> list[str]:
    """Invented letters: one person always signs with an address, and is named once without it."""
    pick = random.Random(4)
    words = ["stone", "river", "cloud", "paper", "green", "seven", "house", "light", "music", "north", "table", "voice", "yours", "from"]

    def prose(n):
        return " ".join(pick.choice(words) for _ in range(n))

    letters = [f"{prose(20)} yours Quillfeather q.f@example.org {prose(20)}" for _ in range(60)]
    copy = f"{prose(20)} from Brambleworth b.w@example.org {prose(20)}"
    copies = [copy.replace("stone", pick.choice(words), 1) for _ in range(40)]
    return [*letters, *copies, f"{prose(9)} Quillfeather {prose(9)}", *(prose(40) for _ in range(300)), None, ""]


def test_words_that_disclose_are_found_where_they_stand_alone(spark, tmp_path):
    texts = made_up_letters()
    rows = found_in(spark, tmp_path, texts)
    for i, text in enumerate(texts):
        names = [m.span() for m in re.finditer("Quillfeather", text or "")]
        added = [span for span in rows[i].spans.split(",") if span.startswith(("generalise", "remove"))]
        assert [tuple(map(int, span.split(":")[1:])) for span in added] == names


def test_sanitised_texts_keep_all_rows_and_columns(spark):
    texts = made_up_letters()
    docs = table(spark, texts).union(table(spark, texts[:1]))
    clean = sanitise_documents(docs)
    rows = clean.collect()
    assert clean.columns == docs.columns and len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id]
        if text is None:
            assert row.text is None
        elif "@" in text or "Quillfeather" in text:
            assert "@" not in row.text and "Quillfeather" not in row.text
        else:
            assert row.text == text


def test_empty_table(spark):
    assert sanitise_documents(table(spark, []).limit(0)).count() == 0
