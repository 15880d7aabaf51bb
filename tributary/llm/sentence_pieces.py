"""SentencePiece encoding and decoding of whole texts by backtracking.

A model of merge type joins the neighbours of best score, leftmost first, until
no piece of the vocabulary is made.  The same pieces come out when a text is
read from left to right: take the longest match at each position, keep it if it
and the piece before it would stay apart when merged anew, else try shorter
ones, and step back where none is left.  Positions that failed once are marked,
so no stretch is tried twice and time stays in proportion to the text.

Where no piece of the vocabulary can cross, a text is cut into runs first, and
each distinct run is encoded once.

The model must be of merge type with byte fallback and without user-defined pieces.
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tributary.llm.text import whole_text

#: How the model writes a space.
SPACE_MARK = "▁"
#: Distinct runs and pairs of pieces that one task remembers before it starts afresh.
KEPT = 1_000_000
#: Longer runs seldom come back and are not remembered.
LONG_RUN = 100


class SentencePieces:
    """Encoder and decoder for one model file."""

    def __init__(self, path: str):
        self.model = model = SentencePieceProcessor(model_file=path)
        normal = [
            i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))
        ]
        self.ids = {model.id_to_piece(i): i for i in normal}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # A piece that its own merges do not make never comes out.
        made = {piece for piece in self.ids if self.merge(piece) == [piece]}
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 1, -1) if p[:n] in made), p[:1]) for p in made if len(p) > 1}
        self.matches = ahocorasick.Automaton()
        for piece in made:
            self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        self.runs = self._certain_runs()
        self.apart: dict[tuple[str, str], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    def _certain_runs(self) -> re.Pattern:
        """What to cut a text into: characters that never join others, and words with the spaces before them."""
        longer = [p for p in self.ids if len(p) > 1]
        if any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in longer):
            return re.compile(".+", re.DOTALL)
        joining = set("".join(longer))
        alone = re.escape("".join(c for c in map(chr, range(128)) if c not in joining))
        return re.compile(f"[{alone}]|{SPACE_MARK}*[^{SPACE_MARK}{alone}]+|{SPACE_MARK}+")

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text, by merging step by step."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b) for a, b in pairwise(parts)]
            best = max((s for s in scores if s is not None), default=None)
            if best is None:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether two pieces come out as they are when their text is merged anew."""
        pair = left, right
        if pair not in self.apart:
            if len(self.apart) >= KEPT:
                self.apart.clear()
            self.apart[pair] = self.merge(left + right) == [left, right]
        return self.apart[pair]

    def split(self, text: str) -> list[str]:
        """The pieces of a text of any length, by longest matches and backtracking."""
        longest = list(text)
        for end, piece in self.matches.iter(text):  # by end, so the longest match of a start comes last
            longest[end + 1 - len(piece)] = piece
        longest.append("")
        failed = bytearray(len(text) + 1)
        pieces, at, piece = [], 0, longest[0]
        while at < len(text):
            while piece and (failed[at + len(piece)] or (pieces and not self.stay_apart(pieces[-1], piece))):
                piece = self.shorter.get(piece, "")
            if piece:
                pieces.append(piece)
                at += len(piece)
                piece = longest[at]
            else:
                failed[at] = True
                piece = pieces.pop()
                at -= len(piece)
        return pieces

    def _run_ids(self, run: str) -> tuple[int, ...]:
        ids = []
        for piece in self.split(run):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:  # a character that the vocabulary lacks
                ids.extend(self.bytes[b] for b in piece.encode())
        if len(run) <= LONG_RUN:
            if len(self.known) >= KEPT:
                self.known.clear()
            self.known[run] = tuple(ids)
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """The ids of a text, without begin or end."""
        known = self.known
        return [i for run in self.runs.findall(self.model.normalize(text)) for i in known.get(run) or self._run_ids(run)]

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


@lru_cache(maxsize=2)
def sentence_pieces(path: str) -> SentencePieces:
    """The encoder of a model file, kept for the life of a Python worker."""
    return SentencePieces(path)


def encode_with_pieces(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids): the ids of every whole text, closed by the model's end id.

    A null or empty text gives the end id alone; repeated rows and null doc_ids
    are encoded like any other row, and an empty table gives an empty one.
    Other columns are ignored.
    """

    def encode(batches):
        pieces = sentence_pieces(model)
        end = pieces.model.eos_id()
        for batch in batches:
            ids = [[*pieces.encode(text), end] for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    texts = docs.select("doc_id", whole_text().alias("text"))
    return texts.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_pieces(rows: DataFrame, model: str) -> DataFrame:
    """(doc_id, text): the text of every row's ``ids``; null ids give an empty text."""

    def decode(batches):
        pieces = sentence_pieces(model)
        for batch in batches:
            texts = [pieces.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")


def piece_digests(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): proof that every text survives.

    ``ids_sha256`` is over the decimal ids joined by spaces, ``decoded_sha256``
    over the text decoded from them.  Both are taken where the ids are made, so
    the ids never leave the task.  Null and empty texts count as in
    ``encode_with_pieces``.
    """

    def digest(batches):
        pieces = sentence_pieces(model)
        end = pieces.model.eos_id()
        decimal = [str(i) for i in range(pieces.model.vocab_size())]
        for batch in batches:
            counts, written, decoded = [], [], []
            for text in batch.column("text"):
                ids = [*pieces.encode(text.as_py()), end]
                counts.append(len(ids))
                written.append(sha256(" ".join([decimal[i] for i in ids]).encode()).hexdigest())
                decoded.append(sha256(pieces.decode(ids).encode()).hexdigest())
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(written, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
