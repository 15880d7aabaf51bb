"""Licence scan: runs of words compared with the wordings of licence notices.

Texts and notices are reduced to lower-case words, so that line breaks and the
marks of comment blocks play no part.  The likeness of a run of words and a
notice is the Dice coefficient over their sets of word pairs.

A run must share some of a notice's pairs to be alike at all, and any choice of
enough pairs holds one of those.  The longest ones are chosen, which are rare in
prose: only where a text has one of them is a run as long as the notice compared.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.text import let, whole_text

#: Names that statements such as "released under the ..." use, by SPDX identifier.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
}
#: GNU licences: full name, short name and versions.
GNU_LICENCES = [
    ("General Public License", "GPL", ["2.0", "3.0"]),
    ("Lesser General Public License", "LGPL", ["2.1", "3.0"]),
    ("Affero General Public License", "AGPL", ["3.0"]),
]
#: Creative Commons licences: short name and full name.
CREATIVE_COMMONS = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
#: Paragraphs of licence texts and their standard file headers.
PARAGRAPHS = {
    "MIT: permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:"
    ),
    "ISC: permission": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "Apache-2.0: header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "BSD: permission": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:"
    ),
    "BSD-3-Clause: endorsement": (
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission."
    ),
    "MPL-2.0: header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "Unlicense: dedication": "This is free and unencumbered software released into the public domain.",
}


def usual_notices() -> dict[str, str]:
    """Wordings by "identifier: form", one for each licence, version and usual way to write it."""
    found = dict(PARAGRAPHS)

    def statements(licence: str, names: list[str]) -> None:
        for i, name in enumerate(names):
            found[f"{licence}: statement" + (f" {i + 1}" if i else "")] = f"under the {name}"

    for licence, names in NAMES.items():
        statements(licence, names)
    for name, short, versions in GNU_LICENCES:
        for version in versions:
            number = version.removesuffix(".0")
            licence = f"{short}-{version}"
            full = f"GNU {name}"
            statements(licence, [
                f"{full}, version {number}", f"{full} v{number}", f"{full} v{version}", f"{full} {version}",
                f"GNU {short} version {number}", f"{short} version {number}", f"{short} v{number}", f"{short}-{version}",
            ])
            found[f"{licence}: header"] = (
                f"is free software: you can redistribute it and/or modify it under the terms of the {full} as published "
                f"by the Free Software Foundation, either version {number} of the License, or (at your option) any later version."
            )
            found[f"{licence}: fixed header"] = (
                "is free software: you can redistribute it and/or modify it under the terms of the "
                f"{full} version {number} as published by the Free Software Foundation."
            )
    for short, name in CREATIVE_COMMONS:
        for version in ("3.0", "4.0"):
            kind = "International" if version == "4.0" else "Unported"
            found[f"CC-{short}-{version}: statement"] = f"under CC {short} {version}"
            found[f"CC-{short}-{version}: full statement"] = f"under a Creative Commons {name} {version} {kind} License"
    return found


NOTICES = usual_notices()


def normalised_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; "licence" is spelt "license"."""
    return F.array_remove(F.split(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), r"[^\p{L}\p{Nd}]+"), "")


def word_pairs(w: Column) -> Column:
    """The set of neighbouring pairs in an array of words."""
    n = F.greatest(F.size(w) - 1, F.lit(0))
    return F.array_distinct(F.zip_with(F.slice(w, 1, n), F.slice(w, 2, n), lambda a, b: F.concat_ws(" ", a, b)))


def notice_words(notice: str) -> list[str]:
    """The words of a notice, as ``normalised_words`` finds them."""
    return re.findall(r"[^\W_]+", notice.lower().replace("licence", "license"))


def telling_pairs(notice: str, least: float) -> list[str]:
    """The fewest of a notice's pairs, longest first, of which every run alike by ``least`` holds one."""
    w = notice_words(notice)
    pairs = sorted({f"{a} {b}" for a, b in zip(w, w[1:])}, key=lambda p: (-len(p), p))
    return pairs[: len(pairs) - math.ceil(len(pairs) * least / (2 - least) - 1e-9) + 1]


def notices_by_pair(spark: SparkSession, notices: Mapping[str, str]) -> DataFrame:
    """(pair, notices): for every word pair, the notices that hold it and where."""
    rows = []
    for name, text in notices.items():
        w = notice_words(text)
        pairs = [f"{a} {b}" for a, b in zip(w, w[1:])]
        numbers = sorted({p for p in pairs if re.search(r"\d", p.split()[1])})
        rows += [(p, (name, i, len(w), sorted(set(pairs)), numbers)) for i, p in enumerate(pairs)]
    notice = "struct<notice: string, at: int, n_words: int, pairs: array<string>, numbers: array<string>>"
    return spark.createDataFrame(rows, f"pair string, notice {notice}").groupBy("pair").agg(
        F.collect_list("notice").alias("notices")
    )


def find_licences(
    spark: SparkSession, docs: DataFrame, notices: Mapping[str, str] = NOTICES, least: float = 0.8
) -> DataFrame:
    """(doc_id, notice, similarity, first_word) for each notice found in a text.

    Runs are compared wherever a text and a notice share a telling pair of words.
    There the notice most alike counts (ties: the longest, then the last by name),
    if its coefficient is ``least`` or more.  Numbers name a licence's version, so
    a run must hold those of the notice, each after the same word.  ``first_word``
    is where the first such run begins, from 0.

    Texts that are null, empty or without a notice give no row, and an empty table
    none at all.  Rows with equal doc_ids, null included, are reported together;
    other columns are ignored.
    """
    telling = sorted({p for n in notices.values() for p in telling_pairs(n, least)})
    longest = max(len(notice_words(n)) for n in notices.values())
    w, at = F.col("w"), F.col("hit.at")

    def telling_place(word: Column, i: Column) -> Column:
        pair = F.concat_ws(" ", word, F.get(w, i + 1))
        starts = word.isin(sorted({p.split()[0] for p in telling}))
        return F.when(starts & pair.isin(telling), F.struct(
            pair.alias("pair"),
            i.alias("place"),
            F.least(i, F.lit(longest)).alias("at"),
            F.slice(w, F.greatest(i - longest, F.lit(0)) + 1, F.lit(2 * longest)).alias("near"),
        ))

    def likeness(notice: Column) -> Column:
        start = F.greatest(at - notice["at"], F.lit(0))

        def compared(pairs: Column) -> Column:
            shared = F.size(F.array_intersect(pairs, notice["pairs"]))
            dice = 2 * shared / (F.size(pairs) + F.size(notice["pairs"]))
            same_version = F.size(F.array_except(notice["numbers"], pairs)) == 0
            return F.struct(
                F.when(same_version, dice).otherwise(0.0).alias("similarity"),
                notice["n_words"].alias("n_words"),
                notice["notice"].alias("notice"),
                (F.col("hit.place") - at + start).alias("first_word"),
            )

        return let(word_pairs(F.slice(F.col("hit.near"), start + 1, notice["n_words"])), compared)

    found = (
        docs.select("doc_id", normalised_words(whole_text()).alias("w"))
        .select("doc_id", F.explode(F.filter(F.transform(w, telling_place), lambda hit: hit.isNotNull())).alias("hit"))
        .join(F.broadcast(notices_by_pair(spark, notices)), F.col("hit.pair") == F.col("pair"))
        .select("doc_id", F.array_max(F.transform("notices", likeness)).alias("best"))
        .where(F.col("best.similarity") >= least)
    )
    return found.groupBy("doc_id", F.col("best.notice").alias("notice")).agg(
        F.max("best.similarity").alias("similarity"), F.min("best.first_word").alias("first_word")
    )
