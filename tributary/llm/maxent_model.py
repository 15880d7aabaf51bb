"""Language-model scores from a hashed maximum-entropy model.

A word's probability has two factors: its class given the words before it, and
the word within its class.  The class follows from the word's last two bytes,
so that unseen words have one too.  Its distribution is a softmax over hashed
features of the context: the last words, pairs of classes, and classes further
back with words skipped.  Each task updates the weights by gradient steps over
its own texts, and the tasks' weights are averaged.  Words within a class follow
their counts over all training texts, plus one.

Counts are too many to send to every task.  The texts are dealt into chunks;
each chunk asks for its distinct words once and meets the answers again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.text import staged, whole_text
from tributary.llm.words import mix, scan, slices

CLASSES = 32
WORD_BUCKETS = 1 << 12
FEATURES = 1 + CLASSES**2 + 2 * CLASSES + 2 * WORD_BUCKETS
#: The code of the end of a text, which counts as a word of class 0.
END = 1
#: Text scored by one gradient step, and text in one chunk.
STEP_BYTES = 1 << 17
CHUNK_BYTES = 1 << 24

_CLASS_OF = np.random.default_rng(5).integers(1, CLASSES, 1 << 16).astype(np.int64)


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes and classes of all lower-cased words with an end after each text, and their number by text."""
    words = scan(texts, lower=True)
    data = words.data.astype(np.int64)
    before = np.where(words.ends - words.starts > 1, data[words.ends - 2], 0) if len(data) else words.ends
    classes = _CLASS_OF[before << 8 | data[words.ends - 1]] if len(data) else words.ends
    ends = np.cumsum(words.counts)
    return np.insert(words.codes(), ends, END), np.insert(classes, ends, 0), words.counts + 1


def context_features(codes: np.ndarray, classes: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """The active features of every token, as row numbers of the weights."""
    place = np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts)

    def back(values: np.ndarray, n: int) -> np.ndarray:
        shifted = np.concatenate([np.zeros(min(n, len(values)), values.dtype), values[:-n]])
        return np.where(place >= n, shifted, 0)

    words = (mix(codes) % np.uint64(WORD_BUCKETS)).astype(np.int64)
    pair, skips = 1, 1 + CLASSES**2
    hashed = skips + 2 * CLASSES
    return [
        np.zeros(len(codes), np.int64),
        pair + back(classes, 1) * CLASSES + back(classes, 2),
        skips + back(classes, 3),
        skips + CLASSES + back(classes, 4),
        hashed + back(words, 1),
        hashed + WORD_BUCKETS + back(words, 2),
    ]


def class_chances(weights: np.ndarray, features: list[np.ndarray]) -> np.ndarray:
    """The softmax over classes for every token."""
    total = weights[features[0]]
    for rows in features[1:]:
        total += weights[rows]
    total -= total.max(axis=1, keepdims=True)
    np.exp(total, out=total)
    return total / total.sum(axis=1, keepdims=True)


def train_class_weights(texts: DataFrame, rate: float = 0.2) -> np.ndarray:
    """Class weights learnt from all ``texts`` (text): gradient steps in every task, then a mean by words."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((FEATURES, CLASSES), np.float32)
        squares, n = np.full((FEATURES, CLASSES), 1e-3), 0
        for part in (p for batch in batches for p in slices(batch, size=STEP_BYTES)):
            codes, classes, counts = text_tokens(part.column("text"))
            features = context_features(codes, classes, counts)
            error = -class_chances(weights, features).astype(np.float64)
            error[np.arange(len(codes)), classes] += 1
            slope = np.zeros_like(squares)
            for k in range(CLASSES):
                column = np.ascontiguousarray(error[:, k])
                for rows in features:
                    slope[:, k] += np.bincount(rows, column, FEATURES)
            squares += slope**2
            weights += rate * slope / np.sqrt(squares)
            n += len(codes)
        if n:
            yield pa.record_batch([pa.array([weights.tobytes()]), pa.array([n])], ["weights", "n"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(FEATURES * CLASSES), 0
        for batch in batches:
            for row in batch.to_pylist():
                total += np.frombuffer(row["weights"], np.float32) * float(row["n"])
                n += row["n"]
        if n:
            yield pa.record_batch([pa.array([(total / n).astype(np.float32).tobytes()]), pa.array([n])], ["weights", "n"])

    schema = "weights binary, n long"
    learnt, tasks = texts.mapInArrow(learn, schema), texts.rdd.getNumPartitions()
    while tasks > 1:  # a task never meets more than 32 sets of weights
        tasks = -(-tasks // 32)
        learnt = learnt.repartition(tasks).mapInArrow(average, schema)
    row = learnt.first()
    return np.frombuffer(row["weights"], np.float32).reshape(FEATURES, CLASSES) if row else np.zeros((FEATURES, CLASSES), np.float32)


def wanted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(chunk, word, class, n): the distinct words of each chunk and their count in its training texts."""
    for batch in batches:
        found = []
        for part in slices(batch):
            codes, classes, counts = text_tokens(part.column("text"))
            chunk = np.repeat(part.column("chunk").to_numpy(), counts)
            trained = np.repeat(part.column("trained").to_numpy(zero_copy_only=False), counts)
            key = codes ^ mix(chunk.astype(np.uint64))
            _, at, of = np.unique(key, return_index=True, return_inverse=True)
            found.append((key[at], chunk[at], codes[at], classes[at], np.bincount(of, trained, len(at)).astype(np.int64)))
        if found:
            key, chunk, codes, classes, n = map(np.concatenate, zip(*found))
            _, at, of = np.unique(key, return_index=True, return_inverse=True)
            yield pa.record_batch(
                [chunk[at], codes[at].view(np.int64), classes[at].astype(np.int8), np.bincount(of, n, len(at)).astype(np.int64)],
                ["chunk", "word", "class", "n"],
            )


def score_chunk(weights: np.ndarray, texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Sums over each text of a chunk, and one more row for the vocabulary it first names."""
    word, n, named = (answers.column(c).to_numpy() for c in ("word", "n", "named"))
    kind = answers.column("class").to_numpy()
    new = (named == 1) & (n > 0)
    rows = [{
        "doc_id": None, "trained": None, "n_tokens": None, "n_known": None, "log_counts": None, "log_classes": None,
        "by_class": np.bincount(kind[new], n[new], CLASSES).astype(np.int64),
        "distinct": np.bincount(kind[new], minlength=CLASSES),
    }]
    order = np.argsort(word)
    word, n = word[order], n[order]
    parts = [pa.Table.from_pylist(rows, SUMS)]
    for part in (p for batch in texts.combine_chunks().to_batches() for p in slices(batch, size=STEP_BYTES)):
        codes, classes, counts = text_tokens(part.column("text"))
        seen = n[np.searchsorted(word, codes.view(np.int64))]
        chances = class_chances(weights, context_features(codes, classes, counts))[np.arange(len(codes)), classes]
        text = np.repeat(np.arange(len(counts)), counts)
        by_class = np.bincount(text * CLASSES + classes, minlength=len(counts) * CLASSES)
        parts.append(pa.Table.from_arrays(
            [
                part.column("doc_id"),
                part.column("trained"),
                pa.array(counts, pa.int64()),
                pa.array(np.bincount(text, seen > 0, len(counts)).astype(np.int64)),
                pa.array(np.bincount(text, np.log10(seen + 1.0), len(counts))),
                pa.array(np.bincount(text, np.log10(np.maximum(chances, 1e-30)), len(counts))),
                pa.array(list(by_class.reshape(-1, CLASSES)), pa.list_(pa.int64())),
                pa.nulls(len(counts), pa.list_(pa.int64())),
            ],
            schema=SUMS,
        ))
    return pa.concat_tables(parts)


SUMS = pa.schema([
    ("doc_id", pa.int64()), ("trained", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
    ("log_counts", pa.float64()), ("log_classes", pa.float64()),
    ("by_class", pa.list_(pa.int64())), ("distinct", pa.list_(pa.int64())),
])


def score_texts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts of ``docs`` (doc_id, text, trained).

    The model learns from the rows where ``trained`` is true.  Returns doc_id,
    trained, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (add-one word counts alone) and score (the model).  Null texts
    count as empty: only their end is scored.  Repeated rows and null doc_ids
    are scored like any other row.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"),
        F.coalesce("trained", F.lit(False)).alias("trained"),
    )
    weights = train_class_weights(texts.where("trained").select("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // CHUNK_BYTES + 1))
    dealt = texts.withColumn("chunk", chunk).repartition("chunk")
    word = Window.partitionBy("word")
    answers = dealt.mapInArrow(wanted_words, "chunk long, word long, class byte, n long").select(
        "chunk", "word", "class", F.sum("n").over(word).alias("n"),
        F.row_number().over(word.orderBy("chunk")).alias("named"),
    )
    schema = (
        "doc_id long, trained boolean, n_tokens long, n_known long, log_counts double, log_classes double, "
        "by_class array<long>, distinct array<long>"
    )
    sums = staged(
        spark,
        dealt.groupBy("chunk").cogroup(answers.groupBy("chunk"))
        .applyInArrow(lambda texts, answers: score_chunk(weights, texts, answers), schema),
        "text-sums",
    )
    totals = sums.where("distinct is not null").agg(
        F.array(*[F.sum(F.col("by_class")[k]) for k in range(CLASSES)]).alias("seen"),
        F.array(*[F.sum(F.col("distinct")[k]) for k in range(CLASSES)]).alias("kinds"),
    ).first()
    seen, kinds = np.array(totals["seen"], float), np.array(totals["kinds"], float)  # one number for each class
    if totals["seen"][0] is None:
        seen = kinds = np.zeros(CLASSES)
    spread = F.array(*[F.lit(float(x)) for x in np.log10(seen + kinds + 1)])
    within = F.aggregate(F.zip_with("by_class", spread, lambda n, x: n * x), F.lit(0.0), lambda a, b: a + b)
    return sums.where("distinct is null").select(
        "doc_id", "trained", "n_tokens", "n_known",
        F.lit(int(seen.sum())).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * float(np.log10(seen.sum() + kinds.sum() + 1))).alias("base_score"),
        (F.col("log_counts") + F.col("log_classes") - within).alias("score"),
    )
