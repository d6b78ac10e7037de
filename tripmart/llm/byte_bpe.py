"""Byte-level BPE: token ids and character offsets of whole texts, and texts from token ids.

The vocabulary is a `tokenizers` JSON file or a file of byte ranks (`.tiktoken`), read once
and sent to the tasks. The BPE model of the `tokenizers` library runs on each distinct word
of a task once. Texts in Latin letters are split into the pieces of the split pattern, whose ids
are remembered. In others, no piece crosses a space between two visible characters, so words can
be encoded apart and their ids joined.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from tripmart.llm.common import map_texts, read_table

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Letters, numbers and white space up to U+024F, where all Unicode versions agree on them.
LETTERS, NUMBERS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
BEYOND_LATIN = re.compile("[^\0-ɏ]")

# The split pattern for texts of these characters; words stand first, as they are the most common pieces.
LATIN_PIECES = re.compile(
    f" ?[{LETTERS}]+|'(?:s|t|re|ve|m|ll|d)| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)

# Words whose ids a task remembers; beyond it, it starts again with an empty memory.
REMEMBERED_WORDS = 1_000_000

# Marks that often end a word; a run of them is one piece of the split pattern.
PUNCTUATION = ".,;:!?"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files of this kind.

    Printable Latin-1 bytes stand for themselves, the others get characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in printable)
    table = {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}
    return [table[b] for b in range(256)]


def tokenizer_from_ranks(ranks: dict[bytes, int]) -> Tokenizer:
    """A BPE tokenizer that joins the adjacent pair whose joined bytes have the lowest rank.

    Every way to put a token together from two others becomes a merge, in order of rank.
    """
    characters = byte_characters()
    name = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = [
        (name[token[:at]], name[token[at:]])
        for token in sorted(ranks, key=ranks.__getitem__)
        for at in range(1, len(token))
        if token[:at] in ranks and token[at:] in ranks
    ]
    vocabulary = {name[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Read a vocabulary file on the driver and send it, a few MB, to the executors."""
    with open(path, "rb") as file:
        content = file.read()
    if path.endswith(".tiktoken"):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        content = tokenizer_from_ranks(ranks).to_str().encode()
    return spark.sparkContext.broadcast(content)


class ByteBpe:
    """Encodes and decodes with one vocabulary. Special tokens in a text are ordinary text."""

    def __init__(self, tokenizer_json: bytes):
        tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        characters = byte_characters()
        self._model, self._split = tokenizer.model, tokenizer.pre_tokenizer
        self._character = dict(enumerate(characters))
        byte_of = {character: byte for byte, character in enumerate(characters)}
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self.token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            known = all(c in byte_of for c in token)
            self.token_bytes[number] = bytes(byte_of[c] for c in token) if known else token.encode()
        self._lengths = np.array([len(token) for token in self.token_bytes])
        self._words, self.pieces = _Words(self), _Pieces(self)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        if len(self._words) + len(self.pieces) > REMEMBERED_WORDS:
            self._words.clear()
            self.pieces.clear()
        if not BEYOND_LATIN.search(text):
            return np.frombuffer(self.encode_piece(text), "<u4")
        first, *rest = text.split(" ")
        ids = [self._words[word] for word in rest]
        if None in ids or first[-1:].isspace() or (rest and not first):
            return self._encode_odd_spaces(first, rest)
        return np.frombuffer(b"".join([self.encode_piece(first), *ids]), "<u4")

    def _encode_odd_spaces(self, current: str, rest: list[str]) -> np.ndarray:
        """As encode, but words stay together where the space between them touches other white space."""
        ids, joined = [], [current]

        def finish() -> None:
            known = self._words[joined[1]] if len(joined) == 2 and not joined[0] else None
            ids.append(known or self.encode_piece(" ".join(joined)))

        for word in rest:
            if joined[-1][-1:].isspace() or not joined[-1] or word[:1].isspace() or not word:
                joined.append(word)
            else:
                finish()
                joined = ["", word]
        finish()
        return np.frombuffer(b"".join(ids), "<u4")

    def encode_piece(self, text: str) -> bytes:
        """Ids, as little-endian 32-bit integers, of text that no piece of the split pattern crosses."""
        if not BEYOND_LATIN.search(text):
            return b"".join(map(self.pieces.__getitem__, LATIN_PIECES.findall(text)))
        return b"".join(self._ids_of_mapped(piece) for piece, _ in self._split.pre_tokenize_str(text))

    def ids_of(self, piece: str) -> bytes:
        """Ids of one match of the split pattern."""
        return self._ids_of_mapped(piece.encode().decode("latin-1").translate(self._character))

    def _ids_of_mapped(self, characters: str) -> bytes:
        return array("I", [token.id for token in self._model.tokenize(characters)]).tobytes()

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; a character whose bytes are only partly there becomes U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", errors="replace")

    def character_offsets(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token and the one after its last.

        A character split between tokens belongs to each of them.
        """
        data = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        ends = np.cumsum(self._lengths[ids])
        return character[ends - self._lengths[ids]], character[ends - 1] + 1


class _Words(dict):
    """Ids of a word after a space; None where white space at its edge may join that space."""

    def __init__(self, codec: ByteBpe):
        self._codec = codec

    def __missing__(self, word: str) -> bytes | None:
        if word.isalpha():
            ids = self[word] = self._codec.ids_of(" " + word)
            return ids
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        letters = word.rstrip(PUNCTUATION)
        if letters.isalpha():
            return self[letters] + self._codec.pieces[word[len(letters) :]]
        return self._codec.encode_piece(" " + word)


class _Pieces(dict):
    """Ids of matches of the split pattern."""

    def __init__(self, codec: ByteBpe):
        self._codec = codec

    def __missing__(self, text: str) -> bytes:
        ids = self[text] = self._codec.ids_of(text)
        return ids


@functools.lru_cache(maxsize=2)
def codec(tokenizer_json: bytes) -> ByteBpe:
    """One codec for each vocabulary in a Python process, so later tasks find its words."""
    return ByteBpe(tokenizer_json)


def encode_documents(docs: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """`doc_id, token_ids, starts, ends`: ids of each whole text and the characters they cover."""

    def make() -> Callable[[str], tuple]:
        bpe = codec(tokenizer.value)

        def of_text(text: str) -> tuple:
            ids = bpe.encode(text)
            return ids.astype(np.int32), *(x.astype(np.int32) for x in bpe.character_offsets(text, ids))

        return of_text

    return map_texts(docs, make, "token_ids array<int>, starts array<int>, ends array<int>")


def decode_documents(encoded: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """`doc_id, text` from `doc_id, token_ids`; no ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(tokenizer.value)
        for batch in batches:
            texts = [bpe.decode(np.array(ids or (), np.int64)) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {kind}, text string")


def round_trip_digests(docs: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Encode and decode each whole text; `doc_id, n_tokens` and SHA-256 of ids and decoded bytes."""

    def make() -> Callable[[str], tuple]:
        bpe = codec(tokenizer.value)
        decimal = [str(n).encode() for n in range(len(bpe.token_bytes))]

        def of_text(text: str) -> tuple:
            ids = bpe.encode(text)
            listed = b",".join(map(decimal.__getitem__, ids.tolist()))
            return len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(bpe.decode_bytes(ids)).hexdigest()

        return of_text

    return map_texts(docs, make, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip digests of all documents with the multilingual vocabulary."""
    tokenizer = load_tokenizer(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer)
