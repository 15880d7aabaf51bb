"""Groups of words that are one letter apart, led by the commonest spelling.

Two words one edit apart agree on all letters before and after the edit.  Each
word is cut into short stretches, and words that agree on all but one stretch
meet in a group.  A group is small: its words differ within a few letters.

Inside a group the words are sorted, and each word's edit distance to the others
is worked out along that list.  Only the three matrix cells around the diagonal
matter.  The matrix rows of letters that an entry shares with the entry before
it are kept, and once a shared prefix is beyond one edit, all entries
with that prefix are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.text import staged, whole_text

#: Letters of a word, both cases; only A-Z have their case dropped.
LETTERS = r"([A-Za-zÀ-ÿ]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters in the stretch that may differ, unless the word is too long for so many stretches.
STRETCH = 3
MOST_STRETCHES = 12
PAIRS_AT_ONCE = 10_000


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n): how often each word occurs in all texts.

    Words are runs of letters, with A-Z lower-cased.  Shorter and rarer ones are
    left out.  Null and empty texts have no words; repeated rows count again.
    """
    found = docs.select(F.explode(F.regexp_extract_all(whole_text(), F.lit(LETTERS))).alias("word"))
    spelt = found.groupBy("word").count()  # fewer words to lower-case
    return (
        spelt.groupBy(F.translate("word", UPPER, LOWER).alias("word"))
        .agg(F.sum("count").alias("n"))
        .where((F.char_length("word") >= least_letters) & (F.col("n") >= least_count))
    )


def _groups(words: DataFrame) -> DataFrame:
    """(key, size, low, high, word, n): each word once for every stretch in which it may differ.

    ``size`` is the length of the shorter word of a pair, so a word also joins
    the groups of words one letter shorter.  The stretch is ``low`` to ``high``.
    """
    length = F.char_length("word")
    sized = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).where("size > 0")
    parts = F.least(F.lit(MOST_STRETCHES), F.greatest(F.lit(2), F.ceil(F.col("size") / STRETCH).cast("int")))
    cut = sized.select("*", parts.alias("parts"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))

    def bound(part: Column) -> Column:
        return F.floor(part * F.col("size") / F.col("parts")).cast("int")

    placed = cut.select("word", "n", "size", bound(F.col("part")).alias("low"), bound(F.col("part") + 1).alias("high"))
    before = F.expr("left(word, low)")
    after = F.expr("right(word, size - high)")
    return placed.select(F.xxhash64("size", "low", before, after).alias("key"), "size", "low", "high", "word", "n")


def one_edit_later(words: list[str], shared: list[int], at: int) -> Iterator[int]:
    """Numbers of the words after ``at`` in a sorted list that are one edit from it.

    ``shared[i]`` is the number of letters that word i shares with word i - 1.
    ``rows[d]`` holds the distances from the first d letters of the current
    entry to the first d - 1, d and d + 1 letters of the word.
    """
    word = words[at]
    padded = f"\0{word}\0\0\0"
    rows = [(2, 0, 1)] + [(1, 0, 1)] * len(word)
    beyond = len(word) + 1  # an entry sharing so many letters with the one before is too far as well
    for i in range(at + 1, len(words)):
        if shared[i] >= beyond:
            continue
        del rows[shared[i] + 1 :]
        entry, beyond = words[i], len(words[i]) + 1
        for d in range(len(rows) - 1, len(entry)):
            less, same, more = rows[d]
            letter = entry[d]
            less = min(less + (padded[d] != letter), same + 1)
            equal = min(same + (padded[d + 1] != letter), more + 1, less + 1)
            further = min(more + (padded[d + 2] != letter), equal + 1)
            rows.append((less, equal, further))
            if min(less, equal, further) > 1:
                beyond = d + 1
                break
        else:
            if abs(len(word) - len(entry)) <= 1 and rows[len(entry)][len(word) - len(entry) + 1] == 1:
                yield i


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all ordered pairs of words one edit apart, each once."""

    def rows(batches):
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in batch.schema.names))

    def compare(batches):
        found = []
        for (_, size, low, high), members in groupby(rows(batches), key=lambda r: r[:4]):
            listed = [r[4:] for r in members]
            if len(listed) == 1:
                continue
            spelt = [word for word, _ in listed]
            shared = [0] + [len(commonprefix(pair)) for pair in zip(spelt, spelt[1:])]
            for i, (word, n) in enumerate(listed):
                for j in one_edit_later(spelt, shared, i):
                    near, near_n = listed[j]
                    edit = len(commonprefix([word, near]))
                    # Other groups hold this pair too; the one whose stretch has the edit reports it.
                    if min(len(word), len(near)) == size and (low <= edit < high or edit == high == size):
                        found += [(word, near, near_n), (near, word, n)]
            if len(found) >= PAIRS_AT_ONCE:
                yield _pairs(found)
                found = []
        yield _pairs(found)

    grouped = _groups(words).repartition("key").sortWithinPartitions("key", "size", "low", "word")
    return grouped.mapInArrow(compare, "word string, near string, near_n long")


def _pairs(found: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*found)) or [[], [], []]
    kinds = [("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())]
    return pa.record_batch([pa.array(c, kind) for c, (_, kind) in zip(columns, kinds)], [name for name, _ in kinds])


def follow_forms(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """(word, root): the last form reached from each word of ``forms`` (word, form).

    Every round joins each chain with the chain that begins where it ends, so
    their length doubles.  No word may lead back to itself.
    """
    chains = staged(spark, forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = staged(spark, chains.join(onward, "root", "left").select("word", "root", "further"), "forms")
        chains = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further is not null").isEmpty():
            return chains


def spelling_variants(spark: SparkSession, words: DataFrame, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n): each word with its commoner spelling.

    ``words`` holds distinct words and their counts (word, n).  A word's form is
    the commonest word one edit away, the smallest of equals, if it is at least
    ``ratio`` times (more than 1) as common; otherwise it is null.  The root is
    the end of the chain of forms, or the word itself.  An empty table gives an
    empty one.
    """
    words = staged(spark, words.select("word", "n"), "words")
    best = near_pairs(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    chosen = -F.col("best.order") >= ratio * F.col("n")
    formed = words.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(chosen, F.col("best.near")).alias("form"),
        F.when(chosen, -F.col("best.order")).alias("form_n"),
    )
    formed = staged(spark, formed, "forms")
    roots = follow_forms(spark, formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
