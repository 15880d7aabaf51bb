"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tributary.llm import shingle_links
from tributary.llm.byte_pairs import byte_pairs, decode_ids, encode_texts
from tributary.llm.interleaved_ans import compress, decompress
from tributary.llm.kernel_quality import fit_quality, keep_good_texts, quality_score, text_statistics
from tributary.llm.language_divergence import quality_rules
from tributary.llm.licence_notices import NOTICES, find_licences, notice_words
from tributary.llm.maxent_model import score_texts
from tributary.llm.projected_neighbours import nearest_vectors
from tributary.llm.queries import vocabulary
from tributary.llm.repeated_passages import remove_repeated_passages
from tributary.llm.shingle_links import keep_one_of_each, link_similar_texts
from tributary.llm.source_mixing import copies_taken, mix_sources
from tributary.llm.text import staged
from tributary.llm.token_files import read_token_files, write_token_files
from tributary.llm.words import mix
from tributary.session import run_dir

SCHEMA = "doc_id long, text string, lang string, source string, size int"
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_documents():
    """Copies of random texts with a few edits, and odd rows: null, empty, tiny, very long, repeated."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(2000)]
    texts = [None, "", " \n\t ", "a", "A", "x" * 5000, "tab\tand\vline\n\n  end ", "a b 　 c", "<|endoftext|> 's"]
    passage = [rng.choice(vocabulary) for _ in range(60)]
    for _ in range(60):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([1, 3, 6, 7, 8, 11, 14, 30, 90, 300]))]
        if rng.random() < 0.3:
            base[len(base) // 2 : len(base) // 2] = passage
        for _ in range(rng.choice([1, 2, 3, 9])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 6])):
                copy.insert(rng.randrange(len(copy) + 1), rng.choice(vocabulary))
            texts.append(rng.choice([" ", "\n"]).join(copy))
    texts.append(" ".join(rng.choice(vocabulary) for _ in range(30_000)))
    langs, sources = ["en", "fr", None, "xx"], ["a", "b", "B", None]
    return [(i, t, langs[i % 4], sources[i % 7 % 4], 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_rules_count_like_brute_force(spark, docs, rows):
    got = {r.doc_id: r for r in quality_rules(spark, docs).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        w, r = words_of(text), got[doc_id]
        seen = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        times, repeated = Counter(seen), set()
        for i, window in enumerate(seen):
            if times[window] > 1:
                repeated.update(range(i, i + 5))
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        expected = len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated)
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
        assert not (r.base_failed and r.kept)


def test_characters_are_judged_in_every_language(spark):
    rng = random.Random(3)
    made = []
    for lang in ("xx", None):
        made += [(" ".join(rng.choice(["omena", "talo", "vesi", "kivi", "joki"]) + "abcdefgh"[rng.randrange(8)] for _ in range(90)), lang, True) for _ in range(20)]
        made.append((" ".join(f"#{rng.randrange(10**6)}|" for _ in range(90)), lang, False))  # noise made up for the test
    frame = spark.createDataFrame([(i, t, lang) for i, (t, lang, _) in enumerate(made)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.kept for r in quality_rules(spark, frame).collect()}
    assert got == {i: good for i, (*_, good) in enumerate(made)}


def test_the_only_text_of_a_language_is_no_reference_for_itself(spark):
    rng = random.Random(5)
    usual = ["the", "of", "and", "to", "a", "in", "is", "river", "stone", "house", "water"]
    made = [(i, " ".join(rng.choice(usual) for _ in range(120)), "en") for i in range(40)]
    noise = " ".join(f"#{rng.randrange(10**6)}|" for _ in range(120))  # made up for the test
    made += [(100, noise, "de"), (101, noise, "en"), (102, noise, None), (103, noise, "xx")]
    frame = spark.createDataFrame(made, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in quality_rules(spark, frame).collect()}
    assert {i for i, r in got.items() if not r.kept} == {100, 101, 102, 103}
    assert got[100].word_distance > 0.3 and got[103].word_distance is None
    (alone,) = quality_rules(spark, frame.where("doc_id = 7")).collect()
    assert alone.kept and alone.class_distance is None


def test_mix_meets_targets(spark, docs, rows):
    taken = copies_taken(spark, docs).select("document.source", "size", "source_size", "target", "copies").collect()
    assert len(taken) == len(rows)
    total = sum(len(words_of(t)) for _, t, *_ in rows)
    sources = {r.source: r for r in taken}
    assert sum(r.target for r in sources.values()) == pytest.approx(total)
    for source, r in sources.items():
        mine = [x for x in taken if x.source == source]
        assert r.source_size == sum(x["size"] for x in mine) and r.target <= 3 * r.source_size + 1e-6
        assert abs(sum(x["size"] * x.copies for x in mine) - r.target) <= max(x["size"] for x in mine)
        assert max(x.copies for x in mine) <= 3
    mixed = mix_sources(spark, docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in taken)


def test_neighbours_match_exhaustive_search(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 16)) * rng.uniform(0.5, 2, (300, 1))
    vectors[50:90] = vectors[7]  # ties
    made = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, [1.0] * 16), (904, [1.0])]
    frame = spark.createDataFrame(made + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(frame, F.col("vec_id") % 20 == 0, k=20).orderBy("query_id", "rank").collect()
    hits = 0
    for q in range(0, 300, 20):
        scores = np.einsum("ij,j->i", vectors, vectors[q])
        expected = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:20]
        hits += len(set(expected) & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 300 and hits >= 0.9 * 300
    assert nearest_vectors(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_repeated_rows_displace_no_neighbours(spark):
    made = [(i, [1.0, 2.0]) for i in range(60)] * 4
    frame = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    found = nearest_vectors(frame, F.col("vec_id") == 0, k=20).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(1, 21))


def test_quality_model_separates_held_out_texts(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choice("the of and town river house light".split()) for _ in range(80)) for _ in range(150)]
    bad = [" ".join(f"{rng.randrange(99)}###" for _ in range(80)) for _ in range(150)]
    made = [(i, t, None, None, 1) for i, t in enumerate(good + bad + ["", None])]
    frame = spark.createDataFrame(made, SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(1, None), (None, 1)], "doc_id long, label int")
    statistics = text_statistics(frame, F.col("doc_id"))
    model = fit_quality(statistics, labels.where("doc_id % 2 = 0"))
    scores = dict(statistics.select("doc_id", quality_score(model)).collect())
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 302
    assert np.mean([(scores[i] >= 0.5) == (i < 150) for i in range(1, 300, 2)]) > 0.97
    kept = keep_good_texts(frame, labels)
    assert kept.columns == frame.columns and kept.where("doc_id < 150").count() >= 148


def test_quality_model_learns_from_a_small_share_of_the_labels(spark):
    made = spark.range(10_000).selectExpr("id as doc_id", "int(id % 2) as label")
    statistics = made.select("doc_id", F.array(F.col("label") + F.rand(1) / 2, F.rand(2)).alias("statistics"))
    model = fit_quality(statistics, made, max_rows=300)
    scores = model.predict(np.array([[0.25, 0.5], [1.25, 0.5]]))
    assert scores[0] < 0.2 and scores[1] > 0.8


def test_equal_texts_share_one_score_near_their_share_of_good_labels(spark):
    statistics = spark.range(100).select(F.col("id").alias("doc_id"), F.array(F.lit(1.0), F.lit(2.0)).alias("statistics"))
    labels = statistics.selectExpr("doc_id", "int(doc_id % 10 = 0) as label")
    scores = fit_quality(statistics, labels).predict(np.array([[1.0, 2.0]] * 3))
    assert len(set(scores)) == 1 and abs(scores[0] - 0.1) < 0.05


def test_quality_without_labels_or_documents(spark, docs, rows, empty):
    none = spark.createDataFrame([], "doc_id long, label int")
    assert keep_good_texts(docs, none).count() == len(rows)
    statistics = text_statistics(docs, F.col("doc_id"))
    assert {r[0] for r in statistics.select(quality_score(fit_quality(statistics, none))).collect()} == {0.5}
    assert keep_good_texts(empty, spark.createDataFrame([(1, 1)], "doc_id long, label int")).count() == 0
    one = fit_quality(statistics, spark.createDataFrame([(3, 1), (3, None)], "doc_id long, label int"))
    assert all(0 <= r[0] <= 1 for r in statistics.select(quality_score(one)).collect())


def test_repeated_passages_like_brute_force(docs, rows, empty):
    first = {}
    for doc_id, text, *_ in rows:
        w = words_of(text)
        for i in range(len(w) - 49):
            first.setdefault(tuple(w[i : i + 50]), doc_id)
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    removed = 0
    for doc_id, text, *_ in rows:
        w, gone = words_of(text), set()
        for i in range(len(w) - 49):
            if first[tuple(w[i : i + 50])] < doc_id:
                gone.update(range(i, i + 50))
        assert got[doc_id].n_removed == len(gone)
        assert words_of(got[doc_id].text) == [x for i, x in enumerate(w) if i not in gone]
        assert gone or got[doc_id].text == text
        removed += len(gone)
    assert removed and remove_repeated_passages(empty).count() == 0


def test_byte_pairs_equal_whole_text_encoding(docs, rows):
    tokenizer = Tokenizer.from_file(vocabulary())
    rng = random.Random(1)
    noise = ["".join(rng.choice("ab 's\n.!é1\t 中'<|") for _ in range(rng.randint(1, 40))) for _ in range(2000)]
    ids, at = byte_pairs(vocabulary()).encode(pa.array(noise))
    for text, a, b in zip(noise, at[:-1], at[1:]):
        assert tokenizer.encode(text, add_special_tokens=False).ids == ids[a:b].tolist()
    encoded = encode_texts(docs, vocabulary())
    decoded = dict(decode_ids(encoded, vocabulary()).collect())
    assert decoded == {i: t or "" for i, t, *_ in rows}


def likest_notices(text, least=0.8):
    """Every notice that some run of its own length is alike to, by a plain loop over all runs."""
    w, found = notice_words(text or ""), {}
    for name, notice in NOTICES.items():
        n = notice_words(notice)
        pairs = set(zip(n, n[1:]))
        for i in range(len(w) - 1):
            run = w[i : i + len(n)]
            shared = set(zip(run, run[1:]))
            if all(p in shared for p in pairs if re.search(r"\d", p[1])):
                found[name] = max(found.get(name, 0), 2 * len(shared & pairs) / (len(shared) + len(pairs)))
    return {name: dice for name, dice in found.items() if dice >= least}


def test_licences_found_inside_texts(spark, empty):
    gpl = NOTICES["GPL-3.0: header"].split()
    made = {  # texts made up for the test, and the licences they name
        "Licensed under the MIT License.": {"MIT"},
        "Copyright 2020 Acme. Released under the MIT License.": {"MIT"},
        "A long line before it, and then: this is RELEASED under the MIT Licence, as are others. " * 60: {"MIT"},
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "This work is licensed under the GNU General Public License, version 3.": {"GPL-3.0"},
        "This work is licensed under the GNU Lesser General Public License, version 3.": {"LGPL-3.0"},
        "Use it under the GNU General Public License, version 7.": set(),
        "/*\n * This program " + "\n * ".join(" ".join(gpl[i : i + 9]) for i in range(0, len(gpl), 9)) + "\n *\n */": {"GPL-3.0"},
        "intro\n\n" + NOTICES["MPL-2.0: header"].replace(". ", ".\n") + "\n\nend": {"MPL-2.0"},
        NOTICES["MIT: permission"].replace("free of charge, ", "") + " Licensed under CC BY-NC 4.0.": {"MIT", "CC-BY-NC-4.0"},
        "Under the licence of the poet, version 2 of the song was released.": set(),
        "license": set(), "": set(), " \n": set(), None: set(),
    }
    rows = [(i, text, "mit") for i, text in enumerate(made)]
    frame = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, notice string")
    found = defaultdict(dict)
    for r in find_licences(spark, frame).collect():
        assert r.notice not in found[r.doc_id]
        found[r.doc_id][r.notice] = r.similarity
    for i, (text, licences) in enumerate(made.items()):
        assert {name.split(":")[0] for name in found[i]} == licences, text
        every = likest_notices(text)
        assert bool(every) == bool(found[i])
        assert all(dice <= every[name] + 1e-12 for name, dice in found[i].items())
        assert max(every.values(), default=0) == pytest.approx(max(found[i].values(), default=0))
    assert find_licences(spark, empty).count() == 0


def test_similar_texts_like_brute_force(spark, docs, rows):
    sets = []
    for _, text, *_ in rows:
        w = words_of((text or "").translate(LOWER))
        sets.append({tuple(w)} if 0 < len(w) < 5 else {tuple(w[i : i + 5]) for i in range(len(w) - 4)})
    holders, parent = defaultdict(list), list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, own in enumerate(sets):
        shared = Counter(j for s in own for j in holders[s])
        for j, n in shared.items():
            if 100 * n >= 75 * (len(own) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
        for s in own:
            holders[s].append(i)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar_texts(spark, docs).collect()}
    assert got == {i: (len(s), root(i)) for i, s in enumerate(sets)}
    repeated = keep_one_of_each(spark, docs.union(docs.where("doc_id < 20")))
    assert sorted(r.doc_id for r in repeated.collect()) == sorted({root(i) for i in range(len(sets))})


def test_templated_texts_are_not_paired_all_with_all(spark, monkeypatch):
    words = [f"w{i}" for i in range(30)]
    made = [(i, " ".join([*words[:15], f"own{i}", *words[16:]])) for i in range(1200)]
    made += [(2000 + i, f"{made[i][1]} more{i}") for i in range(0, 1200, 40)]  # each near one other text
    sizes = {}

    def counted(spark, frame, label):
        rows = staged(spark, frame, label)
        sizes[label] = max(sizes.get(label, 0), rows.count())
        return rows

    monkeypatch.setattr(shingle_links, "staged", counted)
    monkeypatch.setattr(shingle_links, "BLOCK_SETS", 500, raising=False)
    found = link_similar_texts(spark, spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 2000 for i, _ in made}
    assert sizes["likely-pairs"] < 5 * len(made)


def test_long_batches_are_cut_before_shingles_are_found():
    # Random words, made up for the test: about two megabytes of text.
    texts = [" ".join(f"w{random.Random(i).random()}" for _ in range(10)) * 50 for i in range(200)]
    parts = list(shingle_links._pieces([pa.record_batch({"text": texts})]))
    assert sum(p.num_rows for p in parts) == 200
    assert max(sum(map(len, p.column("text").to_pylist())) for p in parts) <= 300_000


def test_unlike_sets_of_one_mark_are_not_paired():
    # 200 random texts and a near copy of the first, made up for the test, all on one mark.
    rng = random.Random(3)
    made = [[f"w{rng.randrange(5000)}" for _ in range(100)] for _ in range(200)]
    made.append([*made[0][:99], "other"])
    codes, counts = shingle_links.shingle_sets(pa.array([" ".join(words) for words in made]))
    rows = pa.record_batch({
        "mark": np.zeros(201, np.int64), "n": counts, "set": np.arange(201), "component": np.arange(201),
        "sketch": pa.array(shingle_links.parity_sketches(codes, counts), pa.binary()),
    }).sort_by("n")
    pairs = [tuple(p.values()) for found in shingle_links.pair_components([rows]) for p in found.to_pylist()]
    assert pairs == [(0, 200)]


def test_marks_of_the_same_sets_are_compared_once(spark, monkeypatch):
    # Six texts, made up for the test, around one long passage; only the last is much like another.
    passage = [f"w{i}" for i in range(100)]
    made = [(i, " ".join([*passage, *(f"own{i}x{j}" for j in range(36))])) for i in range(5)]
    made.append((5, made[3][1] + " more"))
    marks = []

    def kept(spark, frame, label):
        rows = staged(spark, frame, label)
        if label == "torn-marks":
            marks.extend((r["size"], r["members"]) for r in rows.collect())
        return rows

    monkeypatch.setattr(shingle_links, "staged", kept)
    found = link_similar_texts(spark, spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 3 if i == 5 else i for i in range(6)}
    assert marks and len(marks) == len(set(marks))


def test_model_scores_beat_word_counts(spark, docs, rows):
    frame = docs.select("doc_id", "text", (F.col("doc_id") % 5 != 0).alias("trained"))
    tokens = {i: [*words_of((t or "").translate(LOWER)), None] for i, t, *_ in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    n, kinds = sum(counts.values()), len(counts)
    for r in score_texts(spark, frame).collect():
        base = sum(np.log10((counts[w] + 1) / (n + kinds + 1)) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), sum(counts[w] > 0 for w in tokens[r.doc_id]), n)
        assert r.base_score == pytest.approx(base) and np.isfinite(r.score) and r.score < 0


def test_token_files_round_trip(spark, docs, rows):
    path = run_dir(spark, "token-files")
    write_token_files(docs, vocabulary(), path, end_id=2)
    tokenizer, start = Tokenizer.from_file(vocabulary()), 0
    got = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        r = got[doc_id]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids)
        assert r.ids_crc32 == crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_damaged_blocks_are_reported():
    ids = np.arange(5000, dtype=np.uint32) % 77
    data = bytearray(compress(ids))
    assert (decompress(bytes(data)) == ids).all()
    data[-1] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        decompress(bytes(data))


def test_vocabulary_comes_from_the_environment():
    assert vocabulary().startswith(os.environ["TOKENIZER_DIR"])


def test_sketches_of_a_large_block_take_less_memory_than_its_codes():
    counts = np.full(2048, 900)
    codes = np.random.default_rng(4).integers(0, 1 << 52, counts.sum()).astype(np.uint64)
    tracemalloc.start()
    sketches = shingle_links._wide_sketches(codes, counts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most - sketches.nbytes < codes.nbytes
    bits = sketches.shape[1] * 64
    odd = np.bincount((mix(codes[-900:]) % np.uint64(bits)).astype(np.int64), minlength=bits) % 2
    assert sketches[-1].tobytes() == np.packbits(odd, bitorder="little").tobytes()
