"""Near-duplicate texts: all links of high Jaccard similarity between word-shingle sets.

Two sets of sizes s and t reach similarity 3/4 only if at most (s + t) / 7
shingles belong to one of them alone.  The universe of shingles is hashed into
segments, their number set by size band; each differing shingle spoils one
segment at most.  So of the non-empty segments of a set, in any order that all
sets share, the first (s + t) / 7 + 1 include one that the other set holds
alike.  Segments with shingles common in the corpus go last in that order and
are seldom used.  Sets of up to six shingles are one segment, matched by their
neighbourhood of one deletion.  Every candidate pair is verified on the texts.

Equal sets form a class and are compared once.  Each set has a sketch, the
parities of its hashed shingles; as two sketches differ in no more bits than the
sets have differing shingles, most false candidates end there, without their
texts.  Where many classes share a segment, each is first compared with two
others near it; only sets that this leaves in different components are compared in full.
Crowds of many classes are compared in pairs of blocks, each a task's work of
bounded size, which returns no more links than it joins components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.llm.text import may_be_in, staged, whole_text
from tributary.llm.words import mix, scan, slices, span_codes, windows

SHINGLE = 5
#: Shingle codes have 52 bits, so that 12 bits are left for a text's number.
CODE_BITS = np.uint64(52)
TEXTS_AT_ONCE = 1 << 12
#: Bytes of text whose shingles are found at once.  A Python worker keeps the memory of its largest arrays.
BYTES_AT_ONCE = 1 << 18
#: At most so many of the corpus's most common shingles are known to every task.
COMMON_SHINGLES = 50_000
#: Sets of at most this size are matched whole, less one shingle.
SMALL = 6
#: Sets that share a mark are first compared with one of so many before them.
STRIDE = 16
#: Sets that share a mark are compared in blocks where they are more than this.
CROWD = 256
#: Texts of a block copied at once while their shingles are found.
TEXTS_COPIED = 64
#: About so many sets are in one block.
BLOCK_SETS = 1 << 11
#: Marks have 48 bits.  They are most of what is shuffled, and a pair that meets by chance is ruled out later.
MARK_SHIFT = np.uint64(16)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle codes of each text (at most ``TEXTS_AT_ONCE``), and their number."""
    words = scan(texts, lower=True)
    codes = words.codes()
    starts, shingles = windows(codes, words.counts, SHINGLE)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))  # one shingle of all their words
    first = words.first[short]
    text = np.concatenate([np.repeat(np.arange(len(texts)), np.maximum(words.counts - SHINGLE + 1, 0)), short])
    shingles = np.concatenate([shingles, span_codes(codes, first, first + words.counts[short])])
    keys = np.unique(text.astype(np.uint64) << CODE_BITS | shingles >> np.uint64(12))
    counts = np.bincount((keys >> CODE_BITS).astype(np.int64), minlength=len(texts))
    return keys & np.uint64((1 << 52) - 1), counts


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, size=BYTES_AT_ONCE):
            for low in range(0, part.num_rows, TEXTS_AT_ONCE):
                yield part.slice(low, TEXTS_AT_ONCE)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each run of values, zero for an empty run."""
    out = np.zeros(len(counts), np.uint64)
    full = counts > 0
    if len(values):
        out[full] = np.add.reduceat(values, (np.cumsum(counts) - counts)[full])
    return out


def set_codes(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One code for each set, equal for equal sets."""
    return mix(_sums(mix(codes), counts) + counts.astype(np.uint64)).view(np.int64)


def parity_sketches(codes: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """A bit for each of 2**k hash values, odd or even by the set's shingles there; 0.8 to 1.6 bits a shingle.

    Unrelated sets then differ in nearly half of the bits, and similar ones in far fewer.  Sets of up to
    256 shingles have at least a bit for each, since chance weighs more in short sketches."""
    least = np.where(counts > 256, 0.8 * counts, np.maximum(counts, 1) - 0.5)
    bits = np.maximum(64, 1 << np.frexp(least)[1].astype(np.int64))
    first = np.cumsum(bits) - bits
    at = np.repeat(first, counts) + (mix(codes) & np.repeat(bits - 1, counts).astype(np.uint64)).astype(np.int64)
    packed = np.packbits(np.bincount(at, minlength=int(bits.sum())) & 1, bitorder="little").tobytes()
    return [packed[a : a + b] for a, b in zip((first // 8).tolist(), (bits // 8).tolist())]


def may_be_similar(a: tuple[int, int, int], b: tuple[int, int, int]) -> bool:
    """Whether two sets, each as (size, bits, sketch), can reach a similarity of 3/4."""
    if 4 * min(a[0], b[0]) < 3 * max(a[0], b[0]):
        return False
    (_, bits, x), (_, fewer, y) = (a, b) if a[1] >= b[1] else (b, a)
    while bits > fewer:  # parities for half as many hash values
        bits //= 2
        x = (x >> bits) ^ (x & ((1 << bits) - 1))
    return 7 * (x ^ y).bit_count() <= a[0] + b[0]


def _sketched(sizes: pa.Array, sketches: pa.Array) -> list[tuple[int, int, int]]:
    return [(n, 8 * len(s), int.from_bytes(s, "little")) for n, s in zip(sizes.to_pylist(), sketches.to_pylist())]


def describe_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, row, n, set, sketch) of every text, with ``shingle`` null, and
    (shingle, n) for shingles that three or more different sets of a batch hold."""
    for batch in batches:
        found, known = [np.zeros(0, np.uint64)], np.zeros(0, np.int64)
        for part in _pieces([batch]):
            codes, counts = shingle_sets(part.column("text"))
            names = set_codes(codes, counts)
            yield _described(
                doc_id=part.column("doc_id"), row=part.column("row"), n=counts, set=names, sketch=parity_sketches(codes, counts)
            )
            new = np.zeros(len(names), bool)
            new[np.unique(names, return_index=True)[1]] = True
            new &= ~np.isin(names, known)
            known = np.append(known, names[new])
            found.append(codes[np.repeat(new, counts)])
        shingles, n = np.unique(np.concatenate(found), return_counts=True)
        yield _described(shingle=shingles[n > 2].view(np.int64), n=n[n > 2])


DESCRIPTION = "doc_id long, row long, n long, set long, sketch binary, shingle long"


def _described(n: np.ndarray, **columns) -> pa.RecordBatch:
    columns["n"] = n
    kinds = {name: pa.binary() if kind == "binary" else pa.int64() for name, kind in (c.split() for c in DESCRIPTION.split(", "))}
    return pa.record_batch(
        [pa.array(columns[c], kind) if c in columns else pa.nulls(len(n), kind) for c, kind in kinds.items()], list(kinds)
    )


def _segment_marks(codes, counts, cost, chosen, band, spare):
    """(mark, set number) of the first ``spare + 1`` segments of the ``chosen`` sets in a band's partition."""
    of = np.repeat(np.arange(len(counts)), counts)
    mine = chosen[of]
    of, hashed, cost = of[mine], mix(codes[mine]), cost[mine]
    if not len(of):
        return np.zeros(0, np.uint64), of
    # Twice as many segments as the band's largest set has shingles; far more for small sets, where few must do.
    segments = np.where(band < 3, 1 << 20, 2 << (2 * band + 2)).astype(np.uint64)[of]
    key = of.astype(np.uint64) << CODE_BITS | hashed % segments
    order = np.argsort(key)
    key = key[order]
    head = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    of = of[order][head]
    mark = mix(np.add.reduceat(hashed[order], head) + band[of].astype(np.uint64) + np.uint64(1))
    cost = np.maximum.reduceat(cost[order], head)
    order = np.argsort(of.astype(np.uint64) << CODE_BITS | cost << np.uint64(46) | mark >> np.uint64(18))
    of, mark = of[order], mark[order]
    place = np.arange(len(of)) - np.searchsorted(of, of)
    return mark[place <= spare[of]], of[place <= spare[of]]


def _deletion_marks(codes, counts):
    """Marks of whole small sets, and of those sets less one shingle."""
    hashed, of = mix(codes), np.repeat(np.arange(len(counts)), counts)
    whole = _sums(hashed, counts)
    exact = np.flatnonzero((counts >= 3) & (counts < SMALL))
    less = (counts[of] > 3) & (counts[of] <= SMALL)
    return mix(np.concatenate([whole[exact], (whole[of] - hashed)[less]])), np.concatenate([exact, of[less]])


def mark_sets(batches: Iterator[pa.RecordBatch], common: np.ndarray, cost_of: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(mark, n, set): sets of similarity 3/4 or more share a mark.  Equal sets in a batch are marked once."""
    for batch in batches:
        known = np.zeros(0, np.int64)
        for part in _pieces([batch]):
            codes, counts = shingle_sets(part.column("text"))
            names = set_codes(codes, counts)
            new = np.zeros(len(names), bool)
            new[np.unique(names, return_index=True)[1]] = True
            new &= ~np.isin(names, known)
            known = np.append(known, names[new])
            codes, counts, names = codes[np.repeat(new, counts)], counts[new], names[new]
            at = np.minimum(np.searchsorted(common, codes), len(common) - 1) if len(common) else None
            cost = np.where(common[at] == codes, cost_of[at], 0).astype(np.uint64) if len(common) else codes * np.uint64(0)
            band = (np.frexp(np.maximum(counts, 1))[1] - 1) // 2  # band b holds sizes from 4**b
            low = np.left_shift(1, 2 * band)
            found = [
                _segment_marks(codes, counts, cost, counts >= SMALL, band, counts // 3),
                # The partner may lie in the band below, where its own segments count.
                _segment_marks(
                    codes, counts, cost, (low > SMALL) & (3 * counts < 4 * low), band - 1, (counts + low - 1) // 7
                ),
                _deletion_marks(codes, counts),
            ]
            mark, of = map(np.concatenate, zip(*found))
            yield pa.record_batch(
                [(mark >> MARK_SHIFT).view(np.int64), pa.array(counts[of], pa.int32()), names[of]], ["mark", "n", "set"]
            )


def pair_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by mark, size and set: pairs (a, b) to verify and rows of crowded marks.

    Each set is paired with the one before it and with the last set whose place is
    a multiple of ``STRIDE``, so that no set is in many pairs.  With up to three
    sets these are all pairs; the rows of larger marks are returned too, with
    ``mark`` set.
    """
    held = None
    for batch in batches:
        table = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("mark", "n", "set")])
        if held is not None:
            table = np.concatenate([held, table], axis=1)
        if not table.shape[1]:
            continue
        table = _different(table)
        last = int(np.searchsorted(table[0], table[0, -1]))  # this mark may go on in the next batch
        held = table[:, last:]
        if held.shape[1] > TEXTS_AT_ONCE:  # of a crowded mark, rows at either end are enough to go on with
            last, held = table.shape[1], held[:, [0, 1, -2, -1]]
        yield _paired(table[:, :last])
    if held is not None:
        yield _paired(held)


def _different(table: np.ndarray) -> np.ndarray:
    new = np.ones(table.shape[1], bool)
    new[1:] = (table[:, 1:] != table[:, :-1]).any(axis=0)
    return table[:, new]


def _paired(table: np.ndarray) -> pa.RecordBatch:
    mark, n, name = table
    first = np.searchsorted(mark, mark)
    here = np.arange(len(mark))
    before = np.maximum(here - 1, first)
    anchor = before - (before - first) % STRIDE
    pairs = []
    for other, ok in ((here - 1, here > first), (anchor, anchor < here - 1)):
        ok = ok & (4 * n[other] >= 3 * n) if len(n) else ok
        pairs.append(np.stack([name[ok], name[other[ok]]]))
    a, b = np.concatenate(pairs, axis=1)
    size = np.searchsorted(mark, mark, "right") - first
    crowd = size > 3
    return pa.record_batch(
        [
            pa.array(np.r_[np.minimum(a, b), name[crowd]]),
            pa.array(np.r_[np.maximum(a, b), n[crowd]]),
            pa.array(np.r_[np.zeros(len(a), np.int64), mark[crowd]], mask=np.r_[np.ones(len(a), bool), np.zeros(crowd.sum(), bool)]),
        ],
        ["a", "b", "mark"],
    )


def likely_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) that their sizes and sketches do not rule out."""
    for batch in batches:
        left = _sketched(batch.column("one_n"), batch.column("one_sketch"))
        right = _sketched(batch.column("other_n"), batch.column("other_sketch"))
        yield batch.select(["a", "b"]).filter(pa.array(map(may_be_similar, left, right), pa.bool_()))


def pair_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) of sets that share a mark but no component and that their sketches do not
    rule out, from rows sorted by mark and size."""
    held: list[tuple] = []
    for batch in batches:
        found: list[tuple[int, int]] = []
        columns = [batch.column(c).to_pylist() for c in ("mark", "n", "set", "component")]
        for row in zip(*columns, _sketched(batch.column("n"), batch.column("sketch"))):
            if held and held[0][0] != row[0]:
                held = []
            held = [h for h in held if 4 * h[1] >= 3 * row[1]] if held and 4 * held[0][1] < 3 * row[1] else held
            found += [(h[2], row[2]) for h in held if h[3] != row[3] and may_be_similar(h[4], row[4])]
            held.append(row)
        pairs = np.unique(np.sort(np.array(found, np.int64).reshape(-1, 2), axis=1), axis=0)
        yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _wide_sketches(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Parity sketches of one width for all sets, a row of 64-bit words each.

    They are found for a few sets at a time, as the steps need several times the memory of the codes."""
    bits = min(1 << 14, 16 << int(counts.max()).bit_length())
    odd = np.zeros((len(counts), bits // 8), np.uint8)
    ends = np.cumsum(counts)
    for low in range(0, len(counts), TEXTS_COPIED):
        some = counts[low : low + TEXTS_COPIED]
        own = codes[ends[low] - counts[low] : ends[low + len(some) - 1]]
        cells = np.repeat(np.arange(len(some)) * bits, some) + (mix(own) & np.uint64(bits - 1)).astype(np.int64)
        flips = np.bincount(cells, minlength=len(some) * bits).astype(np.uint8) & 1
        odd[low : low + len(some)] = np.packbits(flips, bitorder="little").reshape(len(some), -1)
    return odd.view(np.uint64)


def join_blocks(rows: pa.Table) -> pa.Table:
    """Links (a, b) that join the components of two blocks of sets as all their links would.

    ``rows`` has low and high, the numbers of the two blocks, and for each set
    its own block, name, component and text.
    """
    low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
    own, name = rows.column("own").to_numpy(), rows.column("set").to_numpy()
    order = np.lexsort((name, own))
    second = int(np.searchsorted(own[order], high)) if low < high else 0
    # Texts may be long, so only a few are copied at a time.
    few = [pa.array(order[i : i + TEXTS_COPIED]) for i in range(0, len(order), TEXTS_COPIED)]
    parts = [shingle_sets(rows.column("text").take(chosen).combine_chunks()) for chosen in few]
    codes, counts = map(np.concatenate, zip(*parts))
    ends = np.cumsum(counts)
    sketches = _wide_sketches(codes, counts)
    name, component = name[order], rows.column("component").to_numpy()[order]
    links = []
    for i in range(second if low < high else len(name)):
        first = max(second, i + 1)
        both, n = counts[first:] + counts[i], counts[first:]
        near = (component[first:] != component[i]) & (4 * np.minimum(n, counts[i]) >= 3 * np.maximum(n, counts[i]))
        near = first + np.flatnonzero(near)
        apart = np.bitwise_count(sketches[near] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        own = codes[ends[i] - counts[i] : ends[i]]
        for j in near[7 * apart <= both[near - first]].tolist():
            if component[j] != component[i]:
                shared = len(np.intersect1d(own, codes[ends[j] - counts[j] : ends[j]], assume_unique=True))
                if 100 * shared >= 75 * (counts[i] + counts[j] - shared):
                    links.append((name[i], name[j]))
                    component[component == component[j]] = component[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) whose texts (text, other) have a similarity of 3/4 or more."""
    for part in _pieces(batches):
        keys, sizes = [], []
        for column in ("text", "other"):
            codes, counts = shingle_sets(part.column(column))
            keys.append(np.repeat(np.arange(len(counts), dtype=np.uint64), counts) << CODE_BITS | codes)
            sizes.append(counts)
        shared = np.intersect1d(*keys, assume_unique=True)
        both = np.bincount((shared >> CODE_BITS).astype(np.int64), minlength=part.num_rows)
        linked = 100 * both >= 75 * (sizes[0] + sizes[1] - both)
        yield part.select(["a", "b"]).filter(pa.array(linked))


def link_similar_texts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, row, n_shingles, component_id, component) of every document.

    ``component_id`` is the smallest doc_id reachable by links, itself included.
    A-Z are lower-cased; a text of fewer than five words is one shingle.  Texts
    that are null or have no words hold no shingles and are linked with nothing:
    each is a component of its own.  ``row``, a hash of the text, tells rows with
    equal doc_ids apart.  ``component`` names the component even where no doc_id
    does; it is null without shingles.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("row"), whole_text().alias("text"))
    described = staged(spark, texts.mapInArrow(describe_sets, DESCRIPTION), "shingle-sets")
    sets = described.where("shingle is null").drop("shingle")
    top = (
        described.where("shingle is not null")
        .groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES)
        .toPandas().sort_values("shingle")
    )  # at most COMMON_SHINGLES rows
    common = top["shingle"].to_numpy(np.int64).astype(np.uint64)
    cost = 1 + np.log2(np.maximum(top["n"].to_numpy(float), 1)).astype(np.uint64)

    found = staged(
        spark,
        texts.select("text")
        .mapInArrow(lambda batches: mark_sets(batches, common, cost), "mark long, n int, set long")
        .repartition("mark").sortWithinPartitions("mark", "n", "set")
        .mapInArrow(pair_neighbours, "a long, b long, mark long"),
        "set-pairs",
    )
    one_of_each = sets.where("n > 0").groupBy("set").agg(
        F.min(F.struct("doc_id", "row", "n", "sketch")).alias("of")
    ).select("set", "of.*")
    # Stored, so that each later join reads and shuffles only the columns it needs.
    one_of_each = staged(spark, one_of_each, "different-sets")

    def texts_of(names: DataFrame) -> DataFrame:
        wanted = staged(spark, names.distinct().join(one_of_each.drop("n", "sketch"), "set"), "wanted-texts")
        asked = texts.where(may_be_in(wanted, "doc_id", "row"))
        known = asked.join(wanted, [asked.doc_id.eqNullSafe(wanted.doc_id), asked.row == wanted.row]).select("set", "text")
        return known.dropDuplicates(["set"])

    def verified(pairs: DataFrame) -> DataFrame:
        known = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("set")))
        left = pairs.join(known.select(F.col("set").alias("a"), "text"), "a")
        return staged(
            spark,
            left.join(known.select(F.col("set").alias("b"), F.col("text").alias("other")), "b")
            .select("a", "b", "text", "other").mapInArrow(verify_pairs, "a long, b long"),
            "links",
        )

    sketches = one_of_each.select("set", "n", "sketch")

    likely = (
        found.where("mark is null").select("a", "b").distinct()
        .join(sketches.toDF("a", "one_n", "one_sketch"), "a")  # renamed alike, both sides share one shuffle
        .join(sketches.toDF("b", "other_n", "other_sketch"), "b")
        .mapInArrow(likely_pairs, "a long, b long")
    )
    links = verified(staged(spark, likely, "likely-pairs"))
    components = connected_components(spark, links)
    crowds = found.where("mark is not null").select(F.col("a").alias("set"), F.col("b").alias("n"), "mark")
    labelled = crowds.join(components.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "component", F.coalesce("component", "set")
    )
    torn = labelled.groupBy("mark").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"),
        F.sum(F.xxhash64("set").cast("decimal(20,0)")).alias("members"),
    ).where("low < high")
    # Sets that share one passage share many marks, of which one is enough.
    torn = staged(spark, torn.groupBy("size", "members").agg(F.min("mark").alias("mark")), "torn-marks")
    left = (
        labelled.join(torn.where(F.col("size") <= CROWD).select("mark"), "mark")
        .join(sketches.select("set", "sketch"), "set").select("mark", "n", "set", "component", "sketch")
        .repartition("mark").sortWithinPartitions("mark", "n", "set")
        .mapInArrow(pair_components, "a long, b long").distinct()
    )
    more = verified(staged(spark, left, "likely-pairs"))
    crowded = torn.where(F.col("size") > CROWD)
    if not crowded.isEmpty():
        blocks = F.ceil(F.col("size") / BLOCK_SETS)
        placed = labelled.join(crowded, "mark").select(
            "mark", "set", "component", F.pmod(F.xxhash64("set"), blocks).alias("own"),
            F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"),
        )
        met = placed.join(texts_of(placed.select("set")), "set").select(
            "mark", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
            "own", "set", "component", "text",
        )
        joined = met.groupBy("mark", "low", "high").applyInArrow(join_blocks, "a long, b long")
        more = more.union(staged(spark, joined, "block-links"))
    if not more.isEmpty():
        components = connected_components(spark, links.union(more))

    members = sets.join(components.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "component", F.when(F.col("n") > 0, F.coalesce("component", "set"))
    )
    least = members.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return members.join(least, "component", "left").select(
        "doc_id", "row", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
        "component",
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document, the smallest by doc_id, of every component; columns unchanged.

    Texts without words all stay, but for repeated rows, of which one stays.
    """
    found = link_similar_texts(spark, docs)
    key = F.struct("doc_id", "row").alias("key")
    kept = found.where("component is not null").groupBy("component").agg(F.min(key).alias("key")).select("key.*").union(
        found.where("component is null").select("doc_id", "row").distinct()
    )
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), F.xxhash64("text").alias("row"),
    )
    chosen = keyed.join(kept.fillna(-1, ["doc_id"]), ["doc_id", "row"], "left_semi")
    nth = F.row_number().over(Window.partitionBy("doc_id", "row").orderBy("row"))
    return chosen.withColumn("nth", nth).where("nth = 1").select("document.*")
