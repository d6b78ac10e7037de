"""Secrets in texts: known patterns, and strings that zstandard cannot compress.

A long string in the same line as a word such as "credential", or close to one, is a candidate.
Its novelty is the number of bytes it adds to the compressed text around it, less other copies
of it, and common identifiers. Names and prose add little; random keys add nearly all they have.
Keys in blocks of lines are followed from a line found this way over all lines of their block.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import map_texts, read_table

KINDS = ("assign", "access", "hex", "novel")
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Words that make a string suspicious in their line, and in other lines so many characters away.
SENSITIVE = re.compile(
    r"credential|private|bearer|auth|signature|passphrase|passw(?:or)?d|pwd|secret|token|key", re.ASCII | re.IGNORECASE
)
SENSITIVE_REACH = 40
LEAST_CHARS = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_CHARS},}}")
# Lines of a key block hold a candidate and nothing else; the last may be shorter.
BLOCK_LINE = re.compile(rf"^[ \t]*({CANDIDATE.pattern})[ \t\r]*$", re.MULTILINE)
BLOCK_REST = re.compile(r"[ \t\r]*\n[ \t]*([A-Za-z0-9+/=]+)[ \t\r]*\n[ \t]*-----END")
# The sign between a name and its value, unlike those that fill up base64.
EQUALS = re.compile(r"=(?=[^=])")

# Characters on both sides of a candidate that it is compressed with.
SURROUNDING_CHARS = 400
# Added bytes for each character from which on a candidate is reported. Random base64 has 0.75.
LEAST_NOVELTY = 0.65

IDENTIFIERS = (
    "authentication authorization application certificate configuration connection controller credential "
    "description development environment exception implementation initialize instance interface management "
    "parameter permission production properties registration repository resource response service session "
    "signature subscription transaction username validation version public private static function return "
    "import default string integer boolean get_ set_ _id _name _key _token _url http https www com org net "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789"
)

Span = tuple[str, int, int]


def known_spans(text: str) -> list[Span]:
    """Matches of the known patterns, from first to last character (exclusive), by start and kind."""
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def surroundings(text: str, start: int, end: int) -> str:
    """The text on both sides of a string, without other copies of it, whole or cut off."""
    string, low, high = text[start:end], max(0, start - SURROUNDING_CHARS), end + SURROUNDING_CHARS
    cut = text.find(string, max(0, low - len(string) + 1), min(start, low + len(string) - 1))
    low = low if cut < 0 else cut + len(string)
    cut = text.find(string, max(end, high - len(string) + 1), high + len(string) - 1)
    high = high if cut < 0 else cut
    return text[low:start].replace(string, "") + text[end:high].replace(string, "")


def pieces(text: str, start: int, end: int, joint: re.Pattern) -> list[tuple[int, int]]:
    """The pieces between joints that are long enough for a candidate."""
    joints = [m.span() for m in joint.finditer(text, start, end)]
    bounds = zip([start, *(b for _, b in joints)], [*(a for a, _ in joints), end])
    return [(a, b) for a, b in bounds if b - a >= LEAST_CHARS]


def parts(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """The long values in a candidate, or all of it, each also without the sensitive words in it."""
    for value in pieces(text, start, end, EQUALS) or [(start, end)]:
        yield value
        yield from (piece for piece in pieces(text, *value, SENSITIVE) if piece != value)


def suspicious(text: str) -> Iterator[tuple[int, int]]:
    """Candidates with a sensitive word in their line or within reach, before or after them."""
    words = [m.span() for m in SENSITIVE.finditer(text)]
    ends, line_start, line_end = [end for _, end in words], 0, -1
    for m in CANDIDATE.finditer(text) if words else ():
        if m.start() > line_end:
            line_start = text.rfind("\n", 0, m.start()) + 1
            line_end = text.find("\n", m.end())
            line_end = len(text) if line_end < 0 else line_end
        word = bisect_right(ends, min(line_start, m.start() - SENSITIVE_REACH))
        if word < len(words) and words[word][0] < max(line_end, m.end() + SENSITIVE_REACH):
            yield m.span()


def key_blocks(text: str) -> Iterator[list[tuple[int, int]]]:
    """Candidates that alone fill their lines, those of adjoining lines together."""
    block: list[tuple[int, int]] = []
    next_line = -1
    for m in BLOCK_LINE.finditer(text):
        if block and m.start() != next_line:
            yield block
            block = []
        block.append(m.span(1))
        next_line = m.end() + 1
    if block:
        yield block


def copies(text: str, strings: set[str]) -> Iterator[tuple[int, int]]:
    """Where the given candidates, or parts of such, stand in a text; the longest at each place."""
    heads: dict[str, list[str]] = {}
    for string in sorted(strings, key=len, reverse=True):
        heads.setdefault(string[:LEAST_CHARS], []).append(string)
    for m in CANDIDATE.finditer(text) if strings else ():
        at = m.start()
        while at <= m.end() - LEAST_CHARS:
            here = heads.get(text[at : at + LEAST_CHARS], ())
            found = next((string for string in here if text.startswith(string, at)), "")
            if found:
                yield at, at + len(found)
            at += len(found) or 1


class NoveltyScanner:
    def __init__(self) -> None:
        self._zstd = zstandard.ZstdCompressor(level=3, write_content_size=False)

    def novelty(self, around: str, candidate: str) -> float:
        """Compressed bytes that each character of a candidate adds to identifiers and the text around it."""
        known = (IDENTIFIERS + around).encode()
        return (len(self._zstd.compress(known + candidate.encode())) - len(self._zstd.compress(known))) / len(candidate)

    def novel_spans(self, text: str, known: list[Span]) -> list[Span]:
        """All copies of incompressible strings with a sensitive context, less those that overlap known spans."""
        starts = [start for _, start, _ in known]
        reached = [*accumulate((end for _, _, end in known), max)]

        def is_known(start: int, end: int) -> bool:
            before = bisect_left(starts, end)
            return before > 0 and reached[before - 1] > start

        novel: set[str] = set()

        def judge(start: int, end: int) -> None:
            string = text[start:end]
            if string not in novel and not is_known(start, end):
                if self.novelty(surroundings(text, start, end), string) >= LEAST_NOVELTY:
                    novel.add(string)

        for candidate in suspicious(text):
            for start, end in parts(text, *candidate):
                judge(start, end)
        rests = []
        for block in key_blocks(text) if novel else ():
            if any(text[start:end] in novel for start, end in block):
                for start, end in block:
                    judge(start, end)
                rest = BLOCK_REST.match(text, block[-1][1])
                rests += [rest.span(1)] if rest else []
        return [("novel", start, end) for start, end in [*copies(text, novel), *rests] if not is_known(start, end)]


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """`doc_id, known, spans`: spans of each whole text as `kind:start:end`, comma-joined.

    `known` has the spans of known patterns, `spans` those and the novel strings.
    """

    def make() -> Callable[[str], tuple]:
        scanner = NoveltyScanner()

        def of_text(text: str) -> tuple:
            known = known_spans(text)
            return listed(known), listed(in_order(known + scanner.novel_spans(text, known)))

        return of_text

    return map_texts(docs, make, "known string, spans string")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: how many of each known kind, a digest of those, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    counts = [F.regexp_count("known", F.lit(f"{kind}:")).cast("bigint").alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2("known", 256).alias("base_sha256"), "spans")
