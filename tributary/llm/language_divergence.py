"""Quality rules: repetition counts and divergence from the language's usual text.

Each text gives two histograms: characters by class, and occurrences of its
language's common words.  A text's reference is the mean histogram over the
other documents of its language, drawn towards that of all documents where the
language has few.  A text is rejected where it is too short, repeats itself, or
lies too far from its reference by Jensen-Shannon distance (0 to 1).  Texts
under a minimum length are not judged by distance, as their histograms say little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.text import let, staged, whole_text, words

#: Frequent function words of each language whose words are compared.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "was", "for", "it", "on", "with", "as", "be", "by"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "eine"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "au"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "se", "las", "por", "un", "para", "con", "no"],
}
SYMBOLS = "[#*$%&|<>]"
#: Characters counted by class; white space and all the rest make two more.
CHARACTER_CLASSES = [SYMBOLS, r"\p{Lu}", r"\p{Nd}", r"[!-/:-@\[-`{-~&&[^#*$%&|<>]]"]
REPEAT_WINDOW = 5
#: So many documents' weight has the usual text of all languages in each language's reference.
PRIOR_DOCUMENTS = 20


def window_codes(codes: Column, window: int = REPEAT_WINDOW) -> Column:
    """A code for each run of ``window`` words, from the codes of the words."""
    return F.transform(
        F.slice(codes, F.lit(1), F.greatest(F.size(codes) - (window - 1), F.lit(0))),
        lambda c, i: F.xxhash64(c, *[codes[i + k] for k in range(1, window)]),
    )


def repeated_window_words(codes: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in windows that occur twice or more, from the codes of a text's windows."""

    def marked(ordered: Column) -> Column:
        same = F.filter(
            ordered,
            lambda x, i: (x["code"] == F.get(ordered, i + 1)["code"])
            | F.coalesce(x["code"] == F.get(ordered, i - 1)["code"], F.lit(False)),
        )
        return F.sort_array(F.transform(same, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        # Each window adds the words up to the next one, the last all of its own.
        steps = F.transform(at, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - x, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    placed = F.sort_array(F.transform(codes, lambda c, i: F.struct(c.alias("code"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(codes)) == F.size(codes), 0).otherwise(let(let(placed, marked), covered))


def text_profiles(docs: DataFrame, lang: Column, *kept: Column) -> DataFrame:
    """Counts and histograms of every whole text, with ``lang`` and the ``kept`` columns.

    A null text counts as empty.  Without a language there is no ``common`` histogram.
    """
    lists = F.create_map(*[x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    text, w = F.col("text"), F.col("w")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.select(F.struct(*kept).alias("kept"), lang.alias("lang"), whole_text().alias("text"))
        .select("kept", "lang", "text", words(text).alias("w"), lines.alias("lines"))
        .select(
            "kept",
            "lang",
            F.size(w).alias("n_words"),
            F.length("text").alias("n_chars"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
            F.array(*[F.regexp_count(text, F.lit(c)) for c in CHARACTER_CLASSES]).alias("classes"),
            let(w, lambda v: F.transform(F.element_at(lists, F.col("lang")), lambda c: F.size(v) - F.size(F.array_remove(v, c)))).alias("common"),
            let(let(F.transform(w, lambda x: F.xxhash64(x)), window_codes), repeated_window_words).alias("n_repeat_words"),
        )
        .select(
            "kept.*",
            "lang",
            *[F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars")],
            F.col("classes")[0].cast("long").alias("n_symbols"),
            F.col("n_dup_lines").cast("long").alias("n_dup_lines"),
            F.col("n_repeat_words").cast("long").alias("n_repeat_words"),
            _shares(F.concat("classes", F.array(F.col("n_chars") - F.col("word_chars"))), F.col("n_chars")).alias("classes"),
            _shares(F.col("common"), F.col("n_words")).alias("common"),
        )
    )


def _shares(counts: Column, total: Column) -> Column:
    """Counts as shares of the total, with the rest as a last bin; null for an empty text."""
    shares = F.transform(counts, lambda c: c / total)
    return F.when(total > 0, F.concat(shares, F.array(1 - F.aggregate(shares, F.lit(0.0), lambda a, b: a + b))))


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Distance of two histograms: 0 where equal, 1 where they share nothing, null where one is null."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    # The sum of equal histograms may fall below zero by rounding.
    return F.sqrt(F.abs(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)) / 2)


def _usual(own: Column, counted: Column, sums: Column, n: Column, all_sums: Column, all_n: Column) -> Column:
    """Mean histogram of a language's other documents and of ``PRIOR_DOCUMENTS`` usual ones.

    ``counted`` is 1 where the sums hold the document's own histogram, else 0; a
    document without a language has no part in the sums of one.
    Null where there is no other document to compare with.
    """
    others = all_n - counted
    in_language = F.when(n.isNull(), 0).otherwise(counted)

    def mean(share: Column, i: Column) -> Column:
        usual = (F.get(all_sums, i) - counted * share) / others
        same_language = F.coalesce(F.get(sums, i), F.lit(0.0)) - in_language * share
        # Differences of sums may fall below zero by rounding.
        n_language = F.coalesce(n, F.lit(0)) - in_language
        return F.greatest((same_language + PRIOR_DOCUMENTS * usual) / (n_language + PRIOR_DOCUMENTS), F.lit(0.0))

    return F.when(others > 0, F.transform(own, mean))


def quality_rules(
    spark: SparkSession,
    docs: DataFrame,
    min_chars: int = 200,
    min_words: int = 80,
    max_distance: float = 0.3,
    max_both: tuple[float, float] = (0.12, 0.24),
) -> DataFrame:
    """Counts, distances and the verdict ``kept`` of every document.

    ``base_failed``: fewer than 10 words, or over a fifth of the words in
    repeated windows.  The distance rules reject a text whose characters or
    words alone lie beyond ``max_distance``, or whose characters and words both lie
    beyond ``max_both``.  A text without words has empty counts and fails; a text that
    is the only one has no distances.  Where the language is null, characters are
    compared with those of all documents.  An empty table gives no rows.
    Without a common-word list the word distance is null, and characters alone
    are compared.  Repeated rows and null doc_ids are judged like any other row;
    other columns are ignored.
    """
    profiles = staged(spark, text_profiles(docs, F.col("lang"), F.col("doc_id")), "text-profiles")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    n_common = max(map(len, COMMON_WORDS.values())) + 1
    sums = [
        F.array(*[F.sum(F.col("classes")[i]) for i in range(len(CHARACTER_CLASSES) + 2)]).alias("class_sums"),
        F.array(*[F.sum(F.get("common", F.lit(i))) for i in range(n_common)]).alias("common_sums"),
        F.count("classes").alias("n_classes"),
        F.count("common").alias("n_common"),
    ]
    passed = profiles.where(~failed)
    overall = passed.agg(*sums).first()
    by_language = passed.where("lang is not null").groupBy(F.col("lang").alias("usual_lang")).agg(*sums)

    def reference(kind: str, own: str) -> Column:
        everything = F.array(*[F.lit(x).cast("double") for x in overall[f"{kind}_sums"]])
        n_all = F.lit(overall["n_classes" if kind == "class" else "n_common"])
        n = F.col("n_classes" if kind == "class" else "n_common")
        return _usual(F.col(own), (~failed).cast("int"), F.col(f"{kind}_sums"), n, everything, n_all)

    classes, common = F.col("class_distance"), F.col("word_distance")
    far = (F.col("word_chars") >= min_chars) & (classes > max_distance) | (F.col("n_words") >= min_words) & (
        (common > max_distance) | (classes > max_both[0]) & (common > max_both[1])
    )
    return (
        profiles.join(by_language, F.col("lang") == F.col("usual_lang"), "left")
        .withColumn("class_distance", let(reference("class", "classes"), lambda usual: jensen_shannon_distance(F.col("classes"), usual)))
        .withColumn("word_distance", let(reference("common", "common"), lambda usual: jensen_shannon_distance(F.col("common"), usual)))
        .withColumn("base_failed", failed)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"),
            "class_distance", "word_distance",
        )
    )
