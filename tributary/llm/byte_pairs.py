"""Byte-pair encoding and decoding of whole texts by forced-boundary splitting.

Merges join neighbouring bytes, so a pair of bytes that no vocabulary token
holds is never merged: the text can be cut there, and the pieces encoded on
their own.  Most pieces are single words that come back again and again, so
each distinct piece is encoded once by the ``tokenizers`` library and then
looked up.  The result equals encoding the text whole.

The vocabulary must be a byte-level one (GPT-2's pattern, no normaliser).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tributary.llm.text import whole_text
from tributary.llm.words import BYTE_CODES, SPACE, slices, span_codes, text_bytes

#: White space beyond ASCII's, on whose neighbours the splitting pattern looks too.
WIDE_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: A piece that encodes the same way after a line feed: no white space but a leading space.
PLAIN_PIECE = re.compile(rb"(?!.*(?:\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2[\x80\x81]|\xe3\x80\x80)) ?[^\x00-\x20]+")
#: Distinct pieces remembered by one task before it starts afresh.
PIECES_KEPT = 1_000_000


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable bytes
    stand for themselves, the others for the characters from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """Encoder and decoder for one byte-level vocabulary file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        alphabet = byte_alphabet()
        added = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = re.compile("|".join(map(re.escape, added.values())) or r"(?!)")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        joined = np.zeros((256, 256), bool)
        for token, i in vocabulary.items():
            if i in added:
                self.tokens[i] = added[i].encode()
                continue
            self.tokens[i] = bytes(alphabet[c] for c in token)
            pair = np.frombuffer(self.tokens[i], np.uint8)
            joined[pair[:-1], pair[1:]] = True
        self.line_feed = vocabulary[next(c for c, b in alphabet.items() if b == 0x0A)]
        self.cuts = self._certain_cuts(joined).reshape(-1)
        self._forget()

    @staticmethod
    def _certain_cuts(joined: np.ndarray) -> np.ndarray:
        """Byte pairs no token holds, less those where the splitting pattern looks across the cut."""
        cuts = ~joined
        cuts[:, 0x80:0xC0] = False  # inside a character
        cuts[SPACE] = False  # a run of white space is split by what follows it
        marks = [b for b in range(256) if b >= 0x80 or not chr(b).isalnum()]
        cuts[marks, ord("'")] = False  # "'s" is one piece only where no other mark stands before it
        return cuts

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1 << 18, np.int64)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as the library gives them; character offsets are not worked out."""
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, codes: list[int], pieces: list[bytes]) -> None:
        """Encode new pieces: plain ones together, with a line feed after each."""
        plain, others = {}, {}
        for code, piece in zip(codes, pieces):
            (plain if PLAIN_PIECE.fullmatch(piece) else others)[code] = piece
        (together,) = self._ids([b"".join(p + b"\n" for p in plain.values()).decode()])
        feed = together == self.line_feed
        runs = self._ids([p.decode() for p in others.values()])
        ids = np.concatenate([together[~feed], *runs])
        lengths = np.concatenate([np.diff(np.flatnonzero(feed), prepend=-1) - 1, [len(r) for r in runs]])
        n = len(self.known)
        ends = self.ends[n] + np.cumsum(lengths, dtype=np.int64)
        while n + len(ends) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.ends[n] : ends[-1]] = ids
        self.ends[n + 1 : n + 1 + len(ends)] = ends
        self.known.update(zip([*plain, *others], range(n + 1, n + 1 + len(ends))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets where each text's ids begin."""
        data, at = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        cut = np.ones(len(data) + 1, bool)
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        np.take(self.cuts, pairs, out=cut[1:-1])
        cut[at] = True
        bounds = np.flatnonzero(cut)
        codes = span_codes(BYTE_CODES[data], bounds[:-1], bounds[1:])
        distinct, where, piece = np.unique(codes, return_index=True, return_inverse=True)
        if len(self.known) > PIECES_KEPT:
            self._forget()
        distinct = distinct.tolist()
        new = [i for i, code in enumerate(distinct) if code not in self.known]
        if new:
            spans = zip(bounds[where[new]].tolist(), bounds[where[new] + 1].tolist())
            raw = data.tobytes()
            self._learn([distinct[i] for i in new], [raw[a:b] for a, b in spans])
        entry = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[piece]
        lengths = self.ends[entry] - self.ends[entry - 1]
        stops = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.ends[entry - 1] - stops[:-1], lengths) + np.arange(stops[-1])]
        offsets = stops[np.searchsorted(bounds, at)]
        return self._whole_where_needed(texts, ids, offsets)

    def _whole_where_needed(self, texts: pa.Array, ids: np.ndarray, offsets: np.ndarray):
        """Encode texts that hold a special token or wide white space without cutting them."""
        whole = {}
        for i, text in enumerate(texts.to_pylist()):
            if WIDE_SPACE.search(text) or self.special.search(text):
                whole[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        if not whole:
            return ids, offsets
        parts = [whole.get(i, ids[a:b]) for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:]))]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, special tokens included."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The encoder of a vocabulary file, kept for the life of a Python worker."""
    return BytePairs(path)


def encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with the ids of their ``text`` column and each text's offsets."""
    pairs = byte_pairs(path)
    for batch in batches:
        for part in slices(batch):
            yield part, *pairs.encode(part.column("text"))


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text.

    A null text counts as empty and gives no ids; repeated rows and null
    doc_ids are encoded like any other row.  Other columns are ignored.
    """

    def encode(batches):
        for part, ids, offsets in encoded(batches, vocabulary):
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.record_batch([part.column("doc_id"), lists], ["doc_id", "ids"])

    return _id_and_text(docs).mapInArrow(encode, _id_schema(docs, "ids array<int>"))


def decode_ids(rows: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, text): the text of every row's ``ids``; null ids give an empty text."""

    def decode(batches):
        pairs = byte_pairs(vocabulary)
        for batch in batches:
            texts = [pairs.decode(np.array(ids or [], np.int64)) for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return rows.select("doc_id", "ids").mapInArrow(decode, _id_schema(rows, "text string"))


def _id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", whole_text().alias("text"))


def _id_schema(docs: DataFrame, rest: str) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {rest}"


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): proof that every text survives.

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256``
    over the text decoded from them; both are taken where the ids are made, so
    the ids themselves never leave the task.
    """
    def digest(batches):
        pairs = byte_pairs(vocabulary)
        decimal = [str(i) for i in range(len(pairs.tokens))]
        for part, ids, offsets in encoded(batches, vocabulary):
            lists = [ids[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.record_batch(
                [
                    part.column("doc_id"),
                    pa.array(np.diff(offsets), pa.int64()),
                    pa.array([sha256(",".join(map(decimal.__getitem__, x.tolist())).encode()).hexdigest() for x in lists]),
                    pa.array([sha256(pairs.decode(x).encode()).hexdigest() for x in lists]),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return _id_and_text(docs).mapInArrow(
        digest, _id_schema(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    )
