"""Removal of passages that repeat across documents, word for word.

A passage is a window of ``WINDOW`` consecutive words.  Each window is named by
its minimiser, the smallest code among its runs of ``SEED`` words; neighbouring
windows mostly share it.  Such a stretch of windows travels as one packed
string (a code for every window) to the partition of its minimiser.  There the
windows are sorted, equal ones meet, and each finds the smallest doc_id in
which it starts.  A word is removed when a window over it also starts in a
document with a smaller doc_id.

Copies within one batch are settled before the shuffle: only the smallest
document's stretch travels for the others, so a passage shared by very many
documents does not crowd one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tributary.llm.text import whole_text
from tributary.llm.words import mix, scan, slices, windows

WINDOW = 50
SEED = 8

_STRETCH = "minimiser long, doc_id long, row long, first int, n int, codes binary"
_SPAN = "doc_id long, row long, low int, high int"


def _minimisers(codes: np.ndarray, counts: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """The smallest seed code within the window at each of ``starts``."""
    size = min(SEED, window)
    at, seeds = windows(codes, counts, size)
    least = np.full(len(codes) + window, np.iinfo(np.uint64).max, np.uint64)
    least[at] = seeds
    span, width = window - size + 1, 1
    while 2 * width <= span:  # minima over twice the width, from two of the former
        least[:-width] = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[starts], least[starts + span - width])


def _stretches(part: pa.RecordBatch, window: int) -> dict[str, np.ndarray]:
    words = scan(part.column("text"))
    codes = words.codes()
    starts, passages = windows(codes, words.counts, window)
    minimisers = _minimisers(codes, words.counts, starts, window)
    new = np.ones(len(starts), bool)
    new[1:] = (starts[1:] != starts[:-1] + 1) | (minimisers[1:] != minimisers[:-1])
    head = np.flatnonzero(new)
    doc = np.repeat(np.arange(part.num_rows), words.counts)[starts[head]]
    return {
        "minimiser": minimisers[head].view(np.int64),
        "doc_id": part.column("doc_id").to_numpy(zero_copy_only=False)[doc],
        "row": part.column("row").to_numpy()[doc],
        "first": (starts[head] - words.first[doc]).astype(np.int32),
        "n": np.diff(np.append(head, len(starts))).astype(np.int32),
        "codes": passages,
    }


def pack_stretches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """One row for each stretch of windows that share a minimiser.

    Of equal stretches in one batch only the one with the smallest doc_id
    carries its windows.  The others are known to repeat it: they keep no codes.
    """
    for batch in batches:
        parts = [_stretches(part, window) for part in slices(batch)]
        if not parts:
            continue
        row = {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
        if not len(row["n"]):
            continue
        ends = np.cumsum(row["n"], dtype=np.int64)
        content = mix(row["codes"][ends - row["n"]]) + row["codes"][ends - 1] * np.uint64(3) + row["n"].astype(np.uint64)
        order = np.lexsort((row["doc_id"], content))
        head = np.r_[True, content[order][1:] != content[order][:-1]]
        least = np.empty_like(row["doc_id"])
        least[order] = row["doc_id"][order][np.flatnonzero(head)[np.cumsum(head) - 1]]
        # The end windows fix every word in between only while they touch.
        settled = (least < row["doc_id"]) & (row["n"] <= window)
        codes = row.pop("codes")[np.repeat(~settled, row["n"])]
        sizes = np.where(settled, 0, row["n"]) * 8
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        row["minimiser"] = np.where(settled, mix(row["doc_id"].view(np.uint64)).view(np.int64), row["minimiser"])
        packed = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(codes)])
        yield pa.record_batch([*map(pa.array, row.values()), packed], [*row, "codes"])


def find_repeats(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Word spans to remove, from stretches sorted by minimiser and doc_id.

    Of the minimiser that a batch ends with, the distinct windows seen so far
    are carried over; their number does not grow with the copies of a passage.
    """
    seen_code, seen_doc, seen_group = np.zeros(0, np.uint64), np.zeros(0, np.int64), None
    for batch in batches:
        if not batch.num_rows:
            continue
        group, doc_id, row, first, n = (batch.column(i).to_numpy() for i in range(5))
        packed = batch.column("codes")
        _, offsets, data = packed.buffers()
        offsets = np.frombuffer(offsets, np.int32)[packed.offset : packed.offset + len(packed) + 1]
        codes = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].copy().view(np.uint64) if data else seen_code[:0]
        carried = np.diff(offsets) // 8
        of = np.repeat(np.arange(len(n)), carried)
        if seen_group != group[0]:
            seen_code, seen_doc = seen_code[:0], seen_doc[:0]
        every = np.concatenate([seen_code, codes])
        docs = np.concatenate([seen_doc, doc_id[of]])
        groups = np.concatenate([np.full(len(seen_code), group[0]), group[of]])
        order = np.lexsort((docs, every, groups))
        every, docs, groups = every[order], docs[order], groups[order]
        head = np.r_[True, (every[1:] != every[:-1]) | (groups[1:] != groups[:-1])] if len(every) else np.zeros(0, bool)
        least = np.empty(len(every), np.int64)
        least[order] = docs[np.flatnonzero(head)[np.cumsum(head) - 1]] if len(every) else docs
        repeated = least[len(seen_code) :] < doc_id[of]
        last = head & (groups == group[-1])
        seen_code, seen_doc, seen_group = every[last], docs[last], group[-1]

        # Neighbouring repeated windows of one stretch make one span of words.
        place = first[of] + np.arange(len(of)) - (np.cumsum(carried) - carried)[of]
        hit = np.flatnonzero(repeated)
        begin = np.r_[True, (hit[1:] != hit[:-1] + 1) | (of[hit][1:] != of[hit][:-1])] if len(hit) else hit.astype(bool)
        low, high = hit[begin], hit[np.r_[begin[1:], True]] if len(hit) else hit
        settled = np.flatnonzero(carried == 0)
        owner = np.concatenate([of[low], settled])
        yield pa.record_batch(
            [
                pa.array(doc_id[owner]),
                pa.array(row[owner]),
                pa.array(np.concatenate([place[low], first[settled]]), pa.int32()),
                pa.array(np.concatenate([place[high], first[settled] + n[settled] - 1]) + window, pa.int32()),
            ],
            ["doc_id", "row", "low", "high"],
        )


def _without(text: str, spans: list[dict]) -> tuple[str, int]:
    """The text less the words in ``spans``, and their number; what separates kept words stays."""
    only = scan(pa.array([text]))
    gone = np.zeros(len(only.starts) + 1, np.int64)
    np.add.at(gone, [s["low"] for s in spans], 1)
    np.add.at(gone, [s["high"] for s in spans], -1)
    gone = np.cumsum(gone)[:-1] > 0
    data = text.encode()
    starts = np.append(only.starts, len(data))  # a removed word goes with the white space behind it
    kept = np.repeat(np.r_[True, ~gone], np.diff(np.r_[0, starts]))
    return np.frombuffer(data, np.uint8)[kept].tobytes().decode(), int(gone.sum())


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with every repeated passage cut out of ``text``, and ``n_removed`` words.

    All columns of ``docs`` stay, in their order; ``n_removed`` comes last and
    replaces a column of that name.  White space between kept words stays.
    Texts that are null, empty or shorter than a window lose nothing.  A row
    without a doc_id has no place in the order: it loses nothing, and nothing is
    removed for its sake.  Rows with equal doc_ids do not count as each other's
    repeats.
    """
    columns = [c for c in docs.columns if c != "n_removed"]
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns if c != "text"]).alias("rest"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("row"),
        F.col("text"),
    )
    spans = (
        keyed.where("doc_id is not null").select("doc_id", "row", whole_text().alias("text"))
        .mapInArrow(lambda batches: pack_stretches(batches, window), _STRETCH)
        .repartition("minimiser")
        .sortWithinPartitions("minimiser", "doc_id")
        .mapInArrow(lambda batches: find_repeats(batches, window), _SPAN)
        .groupBy("doc_id", "row")
        .agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    )

    def cut(batches):
        for batch in batches:
            texts, removed = batch.column("text").to_pylist(), [0] * batch.num_rows
            for i, found in enumerate(batch.column("spans").to_pylist()):
                if found:
                    texts[i], removed[i] = _without(texts[i], found)
            yield pa.record_batch(
                [batch.column("rest"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                ["rest", "text", "n_removed"],
            )

    joined = keyed.join(spans, ["doc_id", "row"], "left").select("rest", "text", "spans")
    schema = StructType([joined.schema["rest"], StructField("text", StringType()), StructField("n_removed", LongType())])
    return joined.mapInArrow(cut, schema).select(
        *[F.col("text") if c == "text" else F.col(f"rest.`{c}`") for c in columns], "n_removed"
    )
