"""Licence notices in documents, by likeness to known wordings."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksight.llm.contamination import words_of

# Licence names and common wordings of their notices.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not "
     "use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
     "software and associated documentation files (the \"Software\"), to deal in the Software "
     "without restriction, including without limitation the rights to use, copy, modify, merge, "
     "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
     "to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are "
     "permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
     "without fee is hereby granted, provided that the above copyright notice and this permission "
     "notice appear in all copies."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the "
     "terms of the GNU General Public License version 2 as published by the Free Software "
     "Foundation."),
    *((name, f"This {what} is free software; you can redistribute it and/or modify it under the terms "
       f"of the GNU {kind} Public License as published by the Free Software Foundation; either "
       f"version {version} of the License, or (at your option) any later version.")
      for name, what, kind, version in [
          ("GPL-2.0-or-later", "program", "General", "2"),
          ("GPL-3.0-or-later", "program", "General", "3"),
          ("AGPL-3.0-or-later", "program", "Affero General", "3"),
          ("LGPL-2.1-or-later", "library", "Lesser General", "2.1"),
          ("LGPL-3.0-or-later", "library", "Lesser General", "3")]),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
     "v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    *((f"CC-BY{short}-4.0", f"This work is licensed under a Creative Commons Attribution{terms} 4.0 "
       "International License.")
      for short, terms in [("", ""), ("-SA", "-ShareAlike"), ("-NC", "-NonCommercial"),
                           ("-ND", "-NoDerivatives"), ("-NC-SA", "-NonCommercial-ShareAlike"),
                           ("-NC-ND", "-NonCommercial-NoDerivatives")]),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related "
     "or neighboring rights to this work."),
    *((name, f"SPDX-License-Identifier: {spdx}") for name, spdx in [
        ("MIT", "MIT"), ("Apache-2.0", "Apache-2.0"), ("ISC", "ISC"), ("MPL-2.0", "MPL-2.0"), ("CC0-1.0", "CC0-1.0"),
        ("BSD", "BSD-2-Clause"), ("BSD", "BSD-3-Clause"), ("GPL-2.0", "GPL-2.0-only"), ("GPL-3.0", "GPL-3.0-only"),
        *((n, n) for n in ("GPL-2.0-or-later", "GPL-3.0-or-later", "AGPL-3.0-or-later", "LGPL-2.1-or-later",
                           "LGPL-3.0-or-later", "CC-BY-4.0", "CC-BY-SA-4.0"))]),
]


_KNOWN = "array<struct<license: string, length: int, longest: int, deciding: array<bigint>, pairs: array<bigint>>>"


def _once(value: Column, name: str) -> Column:
    """``value`` as the only row of an explode, so that later steps use the list made.

    The optimiser would make a plain column again wherever it is used.
    """
    return F.explode(F.array(value)).alias(name)


def _words_by_line(text: str) -> Column:
    """Lower-cased words in order, each with whether its line ends there."""
    lines = F.transform(F.split(F.lower(text), "\n"), lambda line: F.filter(
        F.split(line, r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != ""))
    return F.flatten(F.transform(lines, lambda line: F.transform(line, lambda w, i: F.struct(
        w.alias("word"), (i == F.size(line) - 1).alias("last")))))


def _guard_pairs(words: list[str], ratio: float) -> list[tuple[str, str]]:
    """Word pairs, those with the longest words first, of which every text alike has one."""
    pairs = sorted(set(zip(words, words[1:], strict=False)),
                   key=lambda pair: (-max(map(len, pair)), pair))
    return pairs[:math.floor(len(pairs) * (1 - ratio) + 1e-9) + 1]


def _deciding(words: list[str]) -> list[tuple[str, str]]:
    """Word pairs that tell a wording from that of another version, or of another GNU licence."""
    pairs = list(zip(words, words[1:], strict=False))
    return [p for p in pairs if p[1].isdecimal()][-1:] + [p for p in pairs if p[0] == "gnu"][:1]


def _best_end(marks: Column, size: Column, length: Column, deciding: Column) -> Column:
    """Where a passage that begins with ``marks`` is most like a notice, and how much.

    A notice is met only once its deciding word pairs have been seen; ``deciding``
    is the sum of their numbers, 1 and 2.
    """
    def longer(so_far: Column, mark: Column) -> Column:
        new = ((mark["back"] == 0) | (mark["back"] > so_far["length"])).cast("int")
        n, shared = so_far["n"] + new, so_far["shared"] + new * mark["shared"].cast("int")
        whole = (so_far["length"] + 1 >= length) | mark["last"]
        seen = so_far["seen"].bitwiseOR(mark["deciding"])
        dice = F.when(whole & (seen == deciding), 2.0 * shared / (n + size)).otherwise(F.lit(0.0))
        better = dice > so_far["dice"]
        return F.struct(
            (so_far["length"] + 1).alias("length"), n.alias("n"), shared.alias("shared"),
            seen.alias("seen"),
            F.when(better, dice).otherwise(so_far["dice"]).alias("dice"),
            F.when(better, so_far["length"] + 1).otherwise(so_far["best"]).alias("best"))

    return F.aggregate(marks, F.struct(
        F.lit(0).alias("length"), F.lit(0).alias("n"), F.lit(0).alias("shared"),
        F.lit(0).alias("seen"), F.lit(0.0).alias("dice"), F.lit(0).alias("best")), longer)


def license_notices(docs: DataFrame, notices: DataFrame | None = None, id_col: str = "doc_id",
                    text_col: str = "text", least: float = 0.8) -> DataFrame:
    """``doc_id, license, dice``: each licence found in a document, with its best likeness.

    A notice may stand anywhere, also within a line or over several.  Likeness
    is the Dice coefficient over distinct word pairs, ``least`` or more, of a
    wording and a passage as long as the wording or longer; a shorter passage
    must reach the end of its line.  Of passages that overlap only the one
    most like its wording counts, and a wording that names a version is found
    only where that version stands.  ``notices`` has the columns license and
    wording; wordings and texts of under two words match nothing.  Rows with
    the same id, or without one, share their findings.

    Passages are compared around the notices' longest words only: a text
    without any of those word pairs lacks too many to be alike.
    """
    notices = notices or docs.sparkSession.createDataFrame(NOTICES, "license string, wording string")
    ratio = least / (2 - least)
    known, guards, guard_words = [], set(), set()
    # A list of wordings is short reference data.
    for name, words, hashes in notices.distinct().select("license", _once(words_of("wording"), "words")).select(
            "license", "words", F.transform("words", lambda w, i: F.xxhash64(
                w, F.get("words", i + 1)))).collect():
        if len(words) < 2:
            continue
        pairs = dict(zip(zip(words, words[1:], strict=False), hashes, strict=False))
        known.append({"license": name, "length": len(words) - 1,
                      "longest": math.floor((len(words) - 1) / ratio + 1e-9),
                      "deciding": [pairs[p] for p in _deciding(words)],
                      "pairs": sorted(pairs.values())})
        for pair in _guard_pairs(words, ratio):
            guards.add(pairs[pair])
            guard_words.add(max(pair, key=len))
    block = max((notice["longest"] for notice in known), default=1)
    guarded = F.lit(False)
    for word in sorted(guard_words):
        guarded |= F.contains(F.lower("text"), F.lit(word))

    pairs = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where(guarded)
             .select("doc_id", _once(_words_by_line("text"), "words"))
             .select("doc_id", _once(F.transform("words", lambda w, i: F.struct(
                 F.xxhash64(w["word"], F.get("words", i + 1)["word"]).alias("pair"),
                 F.coalesce(F.get("words", i + 1)["last"], F.lit(True)).alias("last"))), "pairs")))
    # A passage begins in the block of its guard pair or the one before.  Blocks next to it are
    # looked at as well, for better passages that overlap.
    met = F.filter(F.transform("pairs", lambda p, i: F.when(
        p["pair"].isin(sorted(guards)), (i / block).cast("int"))), lambda b: b.isNotNull())
    regions = (pairs.select("doc_id", "pairs", _once(F.array_distinct(met), "met")).where(F.size("met") > 0)
               .select("doc_id", F.explode(F.transform(F.array_distinct(F.concat("met", F.transform(
                   "met", lambda b: F.greatest(b - 1, F.lit(0))))), lambda b: F.struct(
                       F.when(b > 0, block).otherwise(0).alias("begin"),
                       F.slice("pairs", F.greatest(b - 1, F.lit(0)) * block + 1, F.lit(4 * block)).alias(
                           "pairs")))).alias("region"))
               .select("doc_id", "region.begin", "region.pairs"))
    wordings = F.from_json(F.lit(json.dumps(known)), _KNOWN)
    near = regions.select("doc_id", "begin", "pairs", _once(F.filter(wordings, lambda n: F.size(
        F.array_intersect(F.col("pairs.pair"), n["pairs"])) >= F.size(n["pairs"]) * ratio - 1e-9),
        "near")).where(F.size("near") > 0)
    # ``back``: how far back the same pair stands, 0 for nowhere; a passage counts it once.
    near = near.select("doc_id", "begin", "near", _once(F.transform("pairs", lambda p, i: F.struct(
        p["pair"].alias("pair"), p["last"].alias("last"), F.array_position(F.reverse(F.slice(
            F.col("pairs.pair"), F.lit(1), i)), p["pair"]).cast("int").alias("back"))), "pairs"))
    marked = near.select("doc_id", "begin", _once(F.transform("near", lambda n: F.struct(
        n["license"].alias("license"), n["length"].alias("length"), n["longest"].alias("longest"),
        F.size(n["pairs"]).alias("size"), F.when(F.size(n["deciding"]) == 2, 3).otherwise(F.size(n["deciding"])).alias("deciding"),
        F.transform("pairs", lambda p: F.struct(
            F.array_contains(n["pairs"], p["pair"]).alias("shared"), p["last"].alias("last"),
            F.array_position(n["deciding"], p["pair"]).cast("int").alias("deciding"),
            p["back"].alias("back"))).alias("marks"))), "near"))
    passages = marked.select("doc_id", "begin", _once(F.filter(F.flatten(F.transform(
        "near", lambda n: F.transform(n["marks"], lambda m, i: F.when(m["shared"], F.struct(
            n["license"].alias("license"), i.alias("start"), _best_end(
                F.slice(n["marks"], i + 1, n["longest"]), n["size"], n["length"], n["deciding"]).alias("end")))))),
        lambda p: p["end"]["dice"] >= least - 1e-9), "passages"))
    best = F.filter("passages", lambda p: (p["start"] >= F.col("begin")) & (
        p["start"] < F.col("begin") + block) & ~F.exists("passages", lambda other: (
            other["end"]["dice"] > p["end"]["dice"] + 1e-9)
            & (other["start"] < p["start"] + p["end"]["best"])
            & (p["start"] < other["start"] + other["end"]["best"])))
    return passages.select("doc_id", F.explode(best).alias("passage")).groupBy(
        "doc_id", F.col("passage.license").alias("license")).agg(
        F.max("passage.end.dice").alias("dice"))
