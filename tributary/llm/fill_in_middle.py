"""Fill-in-the-middle training texts from seekable compressed storage.

A text is kept as independent zstandard frames of bounded size, each with the
counts of lines and characters up to its end.  To cut a text after a given line
only the frame holding that cut is decompressed, and a rearranged text streams
frame by frame, so a task holds one frame of a long text at a time.  Frames are
written once; every epoch can cut them anew with another seed.

A line ends with its line feed; the last one may lack it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.text import whole_text

#: Bytes of text in one frame.
FRAME_BYTES = 1 << 18
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKERS = re.compile(b"|".join([PREFIX, SUFFIX, MIDDLE]))
MARKER_BYTES = 3
#: The order of the three parts in each form.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

FRAMES = pa.struct(
    [("frames", pa.list_(pa.binary())), ("lines", pa.list_(pa.int64())), ("chars", pa.list_(pa.int64()))]
)
FRAMES_TYPE = "struct<frames: array<binary>, lines: array<bigint>, chars: array<bigint>>"


class Cut(NamedTuple):
    """A place in a framed text: its frame, the byte within it and the characters before it."""

    frame: int
    byte: int
    chars: int


def characters(data: bytes) -> int:
    """Code points of UTF-8 bytes, which may begin or end inside one; it counts where it begins."""
    return int(np.count_nonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80))


class FramedText:
    """One stored text: its frames, and the line feeds and characters up to the end of each."""

    def __init__(self, frames: list[bytes], lines: list[int], chars: list[int], reader: zstandard.ZstdDecompressor):
        self.frames, self.lines, self.chars, self.reader = frames, lines, chars, reader
        self.open = -1, b""

    @staticmethod
    def pack(data: bytes, writer: zstandard.ZstdCompressor) -> dict[str, list]:
        parts = [data[i : i + FRAME_BYTES] for i in range(0, len(data), FRAME_BYTES)]
        return {
            "frames": [writer.compress(p) for p in parts],
            "lines": np.cumsum([p.count(b"\n") for p in parts], dtype=np.int64),
            "chars": np.cumsum([characters(p) for p in parts], dtype=np.int64),
        }

    def frame(self, number: int) -> bytes:
        if self.open[0] != number:
            self.open = number, self.reader.decompress(self.frames[number])
        return self.open[1]

    @property
    def end(self) -> Cut:
        return Cut(len(self.frames), 0, self.chars[-1] if self.chars else 0)

    def after_line(self, line: int) -> Cut:
        """The place where the first ``line`` lines end."""
        if line == 0:
            return Cut(0, 0, 0)
        number = bisect_left(self.lines, line)
        if number == len(self.frames):  # the last line has no line feed
            return self.end
        data, before = self.frame(number), number - 1
        feeds = np.flatnonzero(np.frombuffer(data, np.uint8) == 0x0A)
        byte = int(feeds[line - 1 - (self.lines[before] if number else 0)]) + 1
        return Cut(number, byte, (self.chars[before] if number else 0) + characters(data[:byte]))

    def between(self, start: Cut, stop: Cut) -> Iterator[bytes]:
        """The bytes from one place to another, frame by frame."""
        for number in range(start.frame, min(stop.frame + 1, len(self.frames))):
            first = start.byte if number == start.frame else 0
            yield self.frame(number)[first : stop.byte if number == stop.frame else None]


class Arrangement(NamedTuple):
    """How one text is written for training; the cuts are those of the middle."""

    form: str
    start: Cut
    stop: Cut

    def output(self, text: FramedText) -> Iterator[bytes]:
        """The text as the form orders it, with its markers."""
        if self.form == "plain":
            yield from text.between(Cut(0, 0, 0), text.end)
            return
        spans = {PREFIX: (Cut(0, 0, 0), self.start), MIDDLE: (self.start, self.stop), SUFFIX: (self.stop, text.end)}
        for marker in ORDERS[self.form]:
            yield marker
            yield from text.between(*spans[marker])


def arrange(text: FramedText, n: int, whole: bool, draws: str, fim_percent: int, spm_percent: int) -> Arrangement:
    """Choose cuts and form from the first four 8-digit groups of a hexadecimal hash."""
    one, two, chance, order = (int(draws[i : i + 8], 16) for i in range(0, 32, 8))
    if whole or chance % 100 >= fim_percent:
        return Arrangement("plain", text.end, text.end)
    low, high = sorted((one % (n + 1), two % (n + 1)))
    return Arrangement("spm" if order % 100 < spm_percent else "psm", text.after_line(low), text.after_line(high))


def marked_parts(chunks: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Pieces of a stream, each with the marker it follows; a marker may lie across two chunks."""
    marker, rest = b"", b""
    for chunk in chunks:
        rest += chunk
        while found := MARKERS.search(rest):
            yield marker, rest[: found.start()]
            marker, rest = found[0], rest[found.end() :]
        done = max(len(rest) - MARKER_BYTES + 1, 0)
        yield marker, rest[:done]
        rest = rest[done:]
    yield marker, rest


def restored(output, form: str) -> Iterator[bytes]:
    """The original text from a rearranged one; ``output()`` starts its stream afresh."""
    if form == "plain":
        yield from output()
        return
    for wanted in (PREFIX, MIDDLE, SUFFIX):
        yield from (part for marker, part in marked_parts(output()) if marker == wanted)


def frame_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, n, whole, text): every text as compressed frames, ready to be stored.

    ``n`` is the number of lines.  ``whole`` marks texts that must stay as they
    are: empty or null ones, and those that hold a marker themselves.  Repeated
    rows and null doc_ids are kept; other columns are ignored.
    """

    def pack(batches):
        writer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            counts, whole, packed = [], [], []
            for value in batch.column("text"):
                data = value.as_buffer().to_pybytes()
                counts.append(data.count(b"\n") + (not data.endswith(b"\n") and data != b""))
                whole.append(not data or MARKERS.search(data) is not None)
                packed.append(FramedText.pack(data, writer))
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(whole, pa.bool_()), pa.array(packed, FRAMES)]
            yield pa.record_batch(columns, ["doc_id", "n", "whole", "text"])

    texts = docs.select("doc_id", whole_text().alias("text"))
    return texts.mapInArrow(pack, f"{_id(docs)}, n long, whole boolean, text {FRAMES_TYPE}")


def _id(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"


def _arranged(batch: pa.RecordBatch, fim_percent: int, spm_percent: int) -> Iterator[tuple[FramedText, Arrangement]]:
    """Each stored text of a batch with its arrangement, one after the other: only one has a frame open."""
    reader = zstandard.ZstdDecompressor()
    for stored, n, whole, draws in zip(*(batch.column(c) for c in ("text", "n", "whole", "draws"))):
        text = FramedText(**stored.as_py(), reader=reader)
        yield text, arrange(text, n.as_py(), whole.as_py(), draws.as_py(), fim_percent, spm_percent)


def _with_draws(framed: DataFrame, seed: int) -> DataFrame:
    return framed.withColumn("draws", F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256))


def _lengths(arrangements: list[Arrangement]) -> list[pa.Array]:
    cut = [a if a.form != "plain" else None for a in arrangements]
    return [
        pa.array([a.form for a in arrangements], pa.string()),
        pa.array([a and a.start.chars for a in cut], pa.int64()),
        pa.array([a and a.stop.chars - a.start.chars for a in cut], pa.int64()),
    ]


def fill_in_middle(framed: DataFrame, seed: int, fim_percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output): texts rearranged for infilling.

    ``framed`` comes from ``frame_texts``.  Of all texts, ``fim_percent`` are cut
    after two lines drawn by seed and doc_id; ``spm_percent`` of those begin with
    the suffix.  The others are ``plain``, with null lengths.  Equal doc_ids
    draw alike, a null one as an empty text would.
    """

    def rearrange(batches):
        for batch in batches:
            arrangements, output = [], []
            for text, a in _arranged(batch, fim_percent, spm_percent):
                arrangements.append(a)
                output.append(b"".join(a.output(text)))
            columns = [batch.column("doc_id"), batch.column("n"), *_lengths(arrangements), pa.array(output, pa.binary()).cast(pa.string())]
            yield pa.record_batch(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    schema = f"{_id(framed)}, n long, form string, prefix_chars long, middle_chars long, output string"
    return _with_draws(framed, seed).mapInArrow(rearrange, schema)


def fill_in_middle_digests(framed: DataFrame, seed: int, fim_percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """The result of ``fill_in_middle`` with SHA-256 digests of the output and of the text restored from it.

    Both are taken from the stream of frames; no text is held whole.
    """

    def digest(chunks) -> str:
        total = sha256()
        for chunk in chunks:
            total.update(chunk)
        return total.hexdigest()

    def digests(batches):
        for batch in batches:
            arrangements, written, back = [], [], []
            for text, a in _arranged(batch, fim_percent, spm_percent):
                arrangements.append(a)
                written.append(digest(a.output(text)))
                back.append(digest(restored(lambda: a.output(text), a.form)))
            columns = [batch.column("doc_id"), batch.column("n"), *_lengths(arrangements), pa.array(written, pa.string()), pa.array(back, pa.string())]
            names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
            yield pa.record_batch(columns, names)

    schema = f"{_id(framed)}, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    return _with_draws(framed, seed).mapInArrow(digests, schema)
