"""Infilling texts, sentence pieces and spelling variants against plain Python, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.test_corpus_operators import SCHEMA, made_up_documents
from tributary.llm import fill_in_middle as fim
from tributary.llm.queries import piece_model
from tributary.llm.sentence_pieces import decode_pieces, encode_with_pieces, piece_digests, sentence_pieces
from tributary.llm.spelling_variants import count_words, one_edit_later, spelling_variants

ODD_TEXTS = ["no line feed", "\n", "\n\n", "a\n", "ends with one\nline\n", "ünïcödé ✓\n日本語\n", "has <P> inside\nitself", "<S", "x\n" * 3000, "é" * 5000]


@pytest.fixture(scope="module")
def rows():
    made = made_up_documents()
    more = [(10_000 + i, t, None, None, 0) for i, t in enumerate(ODD_TEXTS)]
    return made + more + made[:20]  # repeated rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def infilled(doc_id, text, seed, fim_percent=100, spm_percent=50):
    """Line count, form, lengths and output, worked out on the whole text."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    draws = sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    a, b, chance, order = (int(draws[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or chance % 100 >= fim_percent:
        return len(lines), "plain", None, None, text
    a, b = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if order % 100 < spm_percent:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_bytes", [5, 1 << 18])
def test_frames_cut_like_whole_texts(rows, frame_bytes, monkeypatch):
    """Frames of a few bytes put cuts, characters and markers across their borders."""
    monkeypatch.setattr(fim, "FRAME_BYTES", frame_bytes)
    writer, reader = fim.zstandard.ZstdCompressor(), fim.zstandard.ZstdDecompressor()
    for doc_id, text, *_ in rows:
        if frame_bytes < 100 and len(text or "") > 3000:
            continue
        n, form, prefix, middle, output = infilled(doc_id, text, 3)
        packed = fim.FramedText.pack((text or "").encode(), writer)
        framed = fim.FramedText(packed["frames"], packed["lines"].tolist(), packed["chars"].tolist(), reader)
        a = fim.arrange(framed, n, form == "plain", sha256(f"3:{doc_id}".encode()).hexdigest(), 100, 50)
        assert (a.form, b"".join(a.output(framed)).decode()) == (form, output)
        if form != "plain":
            assert (a.start.chars, a.stop.chars - a.start.chars) == (prefix, middle)
        assert b"".join(fim.restored(lambda: a.output(framed), a.form)).decode() == (text or "")


def test_infilling_texts_and_digests(docs, rows):
    framed = fim.frame_texts(docs)
    got = fim.fill_in_middle(framed, seed=5, fim_percent=70, spm_percent=30)
    expected = Counter((i, *infilled(i, t, 5, 70, 30)) for i, t, *_ in rows)
    assert Counter(map(tuple, got.collect())) == expected
    assert {form for _, _, form, *_ in expected} == {"plain", "psm", "spm"}
    digests = fim.fill_in_middle_digests(framed, seed=7).collect()
    sha = lambda text: sha256(text.encode()).hexdigest()
    plain = {i: t or "" for i, t, *_ in rows}
    assert Counter(map(tuple, digests)) == Counter(
        (i, *found[:4], sha(found[4]), sha(plain[i])) for i, t, *_ in rows for found in [infilled(i, t, 7)]
    )


def test_sentence_pieces_equal_the_library(docs, rows):
    model = SentencePieceProcessor(model_file=piece_model())
    expected = {i: model.encode(t or "", add_eos=True) for i, t, *_ in rows}
    encoded = encode_with_pieces(docs, piece_model())
    got = encoded.collect()
    assert len(got) == len(rows) and all(r.ids == expected[r.doc_id] for r in got)
    assert {r.doc_id: r.text for r in decode_pieces(encoded, piece_model()).collect()} == {
        i: model.decode(ids) for i, ids in expected.items()
    }
    for r in piece_digests(docs, piece_model()).collect():
        ids = expected[r.doc_id]
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == sha256(model.decode(ids).encode()).hexdigest()


def test_backtracking_on_random_text():
    """Strings made of vocabulary pieces, spaces and repeated letters make longest matches fail."""
    rng, pieces = random.Random(2), sentence_pieces(piece_model())
    pool = list(pieces.ids)
    for i in range(6000):
        text = [
            "".join(rng.choice(pool).replace("▁", " ") for _ in range(rng.randrange(12))),
            "".join(rng.choice("abcdehimnorstu =") for _ in range(rng.randrange(60))),
            "".join(rng.choice(["aa", "=", "==", "-", "  ", "▁", "\n", "</s>", "<0x0A>", "\0", "日", "🙂"]) for _ in range(20)),
        ][i % 3]
        assert pieces.encode(text) == pieces.model.encode(text), text
        assert "".join(pieces.split(text)) == text


def edits(word, letters):
    """All strings one edit from a word."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    gone = {a + b[1:] for a, b in cuts if b}
    return (gone | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}) - {word}


def test_sorted_scan_finds_every_word_one_edit_away():
    rng = random.Random(5)
    words = sorted({"".join(rng.choice("ab") for _ in range(rng.randrange(1, 9))) for _ in range(300)})
    shared = [0] + [next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) for a, b in zip(words, words[1:])]
    for at, word in enumerate(words):
        near = edits(word, "ab")
        assert list(one_edit_later(words, shared, at)) == [i for i in range(at + 1, len(words)) if words[i] in near]


def variants_by_brute_force(counts):
    letters = set("".join(counts))
    near = {w: [v for v in edits(w, letters) if v in counts] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), counts[w], len(near[w]), form[w] and counts[form[w]]) for w in counts}


def test_variants_equal_brute_force(spark):
    """Chains of ever commoner words, ties, words of one group of stretches and very long words."""
    rng = random.Random(8)
    counts = {"colour": 90, "color": 90, "colours": 9, "colouur": 45, "colouurs": 20, "étude": 7, "etude": 50, "x" * 3000: 9, "x" * 2999: 4}
    for base in ("banana", "abcdefghij", "internationalisation"):
        for _ in range(150):
            word = base
            for _ in range(rng.randrange(4)):
                word = rng.choice(sorted(edits(word, "abn")))
            if len(word) >= 5:
                counts[word] = rng.choice([3, 4, 6, 8, 16, 40])
    got = spelling_variants(spark, spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(got) == len(counts) and set(map(tuple, got)) == variants_by_brute_force(counts)


def test_words_are_counted_in_whole_texts(docs, rows, empty, spark):
    found = Counter()
    for _, text, *_ in rows:
        found.update(re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    lower = Counter()
    for word, n in found.items():
        lower["".join(c.lower() if c < "\x80" else c for c in word)] += n
    expected = {(w, n) for w, n in lower.items() if len(w) >= 2 and n >= 3}
    assert set(map(tuple, count_words(docs, least_letters=2).collect())) == expected
    assert spelling_variants(spark, count_words(empty)).count() == 0


def test_empty_tables(empty):
    framed = fim.frame_texts(empty)
    for frame in (fim.fill_in_middle(framed, 1), fim.fill_in_middle_digests(framed, 1), piece_digests(empty, piece_model())):
        assert frame.count() == 0
