"""License notices in texts, by similarity to the wording of known licenses.

Lines, and runs of neighbouring lines, are reduced to lower-case words and
compared with license templates by the Dice coefficient of their word pairs:
twice the common pairs over the pairs of both.  A coefficient of ``t`` needs
sizes within a factor of t / (2 - t), so lines that are too short or long for
every template are dropped by their length alone, and the rest only meets
templates of fitting size.

A notice that is wrapped over several lines is found wherever it stands: from
the start of a line, as many words are compared as the template has.

Only texts and lines are split into words that have one of the words without
which no template is similar enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repdesk.llm.tables import read_text_table
from repdesk.session import materialize

#: SPDX identifier -> wordings of its notice or text.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "SPDX-License-Identifier: Apache-2.0"),
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC"),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause"),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "GNU General Public License Version 2, June 1991",
        "SPDX-License-Identifier: GPL-2.0-only"),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "GNU General Public License Version 3, 29 June 2007",
        "SPDX-License-Identifier: GPL-3.0-only"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0"),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
}

LEAST_DICE = 0.8
#: Words of many ordinary texts, which tell of a license only if nothing else does.
ORDINARY = ("and", "any", "by", "following", "for", "general", "in", "including", "is", "of", "or", "source", "that", "the", "this", "to", "under", "use", "with", "work")
LINES = 64                # a notice may be wrapped over so many lines
AHEAD = 4                 # one of so many lines at the start of a wrapped notice has a telling word


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits, and an empty string before or after them at times."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+", -1)


def word_pairs(listed: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    n = F.greatest(F.size(listed) - 1, F.lit(0))
    return F.array_distinct(F.zip_with(F.slice(listed, F.lit(1), n), F.slice(listed, F.lit(2), n), lambda a, b: F.concat_ws(" ", a, b)))


def telling_words(least_dice: float) -> list[str]:
    """Words of which every similar enough text has at least one.

    A text that reaches the coefficient shares more than d / (2 - d) of a
    template's pairs. The longest words of each template, ordinary ones last, are
    taken until the pairs without any of them are fewer.
    """
    found: set[str] = set()
    for text in (t for texts in TEMPLATES.values() for t in texts):
        w = plain_words(text)
        pairs = {*zip(w, w[1:])}
        need = least_dice / (2 - least_dice) * len(pairs)
        for word in sorted({*w}, key=lambda x: (x not in found, x in ORDINARY, -len(x), x)):
            if sum(not {*p} & found for p in pairs) < need:
                break
            found.add(word)
    return sorted(found)


def plain_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def template_pairs(spark: SparkSession) -> DataFrame:
    """One row per template and word pair: template, license, t_pairs and pair. A fixed table of a few hundred rows."""
    rows = [(f"{license}/{k}", license, text) for license, texts in TEMPLATES.items() for k, text in enumerate(texts)]
    pairs = spark.createDataFrame(rows, "template string, license string, text string").withColumn("pairs", word_pairs(F.array_remove(words(F.col("text")), "")))
    return pairs.select("template", "license", F.size("pairs").alias("t_pairs"), F.explode("pairs").alias("pair"))


def _single_lines(documents: DataFrame, least_dice: float) -> DataFrame:
    """(doc_id, line, last_line, license, dice, notice) of lines that are a notice as a whole."""
    fit = least_dice / (2 - least_dice)
    sizes = [len({*zip(w, w[1:])}) for texts in TEMPLATES.values() for w in map(plain_words, texts)]
    units = documents.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line", "notice")).filter(_tells(F.col("notice"), least_dice))
    sized = (units.withColumn("words", words(F.col("notice"))).filter(F.size("words") > fit * min(sizes))
             .withColumn("pairs", word_pairs(F.array_remove("words", ""))).withColumn("n_pairs", F.size("pairs"))
             .filter(F.col("n_pairs").between(fit * min(sizes), max(sizes) / fit)))
    met = (sized.select("doc_id", "line", "notice", "n_pairs", F.explode("pairs").alias("pair"))
           .join(F.broadcast(template_pairs(documents.sparkSession)), "pair")
           .filter((F.col("n_pairs") >= fit * F.col("t_pairs")) & (F.col("t_pairs") >= fit * F.col("n_pairs"))))
    dice = (met.groupBy("doc_id", "line", "notice", "n_pairs", "template", "license", "t_pairs").agg(F.count_distinct("pair").alias("common"))
            .withColumn("dice", 2 * F.col("common") / (F.col("n_pairs") + F.col("t_pairs"))).filter(F.col("dice") >= least_dice))
    return (dice.groupBy("doc_id", "line", "notice").agg(F.min_by(F.struct("license", "dice"), F.struct(-F.col("dice"), F.col("license"))).alias("best"))
            .select("doc_id", (F.col("line") + 1).alias("line"), (F.col("line") + 1).alias("last_line"), "best.license", "best.dice", "notice"))


def _tells(text: Column, least_dice: float) -> Column:
    return F.lower(text).rlike(f"(?<![a-z0-9])(?:{'|'.join(telling_words(least_dice))})(?![a-z0-9])")


def _wrapped(documents: DataFrame, least_dice: float) -> DataFrame:
    """The same for notices that span several lines. Those that start near each other may overlap."""
    lines = F.split("text", "\n", -1)
    known = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(len(w)).alias("n_words"), F.array(*(F.lit(" ".join(p)) for p in sorted({*zip(w, w[1:])}))).alias("pairs"))
                      for name, texts in TEMPLATES.items() for w in map(plain_words, texts)])
    longest = max(len(plain_words(t)) for texts in TEMPLATES.values() for t in texts)
    # blocks of lines overlap, so that each notice lies within the block in whose first half it starts
    blocks = (documents.withColumn("lines", lines).filter(F.size("lines") > 1)
              .select("doc_id", "lines", F.explode(F.sequence(F.lit(0), F.size("lines") - 1, F.lit(LINES))).alias("first"))
              .select("doc_id", "first", F.slice("lines", F.col("first") + 1, 2 * LINES).alias("part"))
              .withColumn("tells", F.transform("part", lambda x: _tells(x, least_dice))).filter(F.exists("tells", lambda x: x)))
    numbered = F.flatten(F.transform("part", lambda x, i: F.transform(F.array_remove(words(x), ""), lambda w: F.struct(i.alias("at"), w.alias("word")))))
    near = lambda i: (i < LINES) & F.exists(F.slice("tells", i + 1, AHEAD), lambda x: x)
    starts = (blocks.withColumn("said", numbered)
              .withColumn("start", F.explode(F.filter(F.sequence(F.lit(0), F.size("part") - 1), near)))
              .withColumn("said", F.slice(F.filter("said", lambda x: x["at"] >= F.col("start")), 1, longest))
              .filter((F.size("said") > 0) & (F.col("said")[0]["at"] == F.col("start"))))
    tried = (starts.withColumn("t", F.explode(known)).withColumn("run", F.slice("said", F.lit(1), F.col("t.n_words")))
             .withColumn("last", F.element_at("run", -1)["at"]).filter("last > start").withColumn("pairs", word_pairs(F.col("run.word")))
             .withColumn("dice", 2 * F.size(F.array_intersect("pairs", "t.pairs")) / (F.size("pairs") + F.size("t.pairs"))).filter(F.col("dice") >= least_dice))
    notice = F.array_join(F.slice("part", F.col("start") + 1, F.col("last") - F.col("start") + 1), "\n")
    return tried.select("doc_id", (F.col("first") + F.col("start") + 1).alias("line"), (F.col("first") + F.col("last") + 1).alias("last_line"), "t.license", "dice", notice.alias("notice"))


def license_notices(documents: DataFrame, least_dice: float = LEAST_DICE) -> DataFrame:
    """License notices by document: doc_id, line, last_line, license, dice and notice.

    Takes doc_id and text; other columns are ignored. Lines count from 1. A
    line that is a notice as a whole gets its most similar license, of equals
    the first by name. A notice may also be wrapped over up to 64 lines, with
    other text before and after it in the document. Of wrapped notices that
    overlap, the most similar counts, then the first; none counts that
    overlaps a line found as a whole and is less similar than it.
    Null and empty texts have none; repeated rows give one result.
    """
    telling = materialize(documents.select("doc_id", F.col("text").cast("string").alias("text")).filter(_tells(F.col("text"), least_dice)), "telling-texts")
    fields = ["dice", "line", "last_line", "license", "notice"]
    found = _single_lines(telling, least_dice).unionByName(_wrapped(telling, least_dice)).groupBy("doc_id").agg(F.collect_set(F.struct(*fields)).alias("all"))
    better = lambda o, x: (o["dice"] > x["dice"]) | ((o["dice"] == x["dice"]) & (F.struct(o["line"], o["last_line"], o["license"]) < F.struct(x["line"], x["last_line"], x["license"])))
    beaten = lambda x: F.exists("all", lambda o: (o["line"] <= x["last_line"]) & (x["line"] <= o["last_line"]) & better(o, x))
    return (found.select("doc_id", F.explode(F.filter("all", lambda x: ~beaten(x))).alias("x"))
            .select("doc_id", "x.line", "x.last_line", "x.license", "x.dice", "x.notice"))


def license_notices_job(spark: SparkSession, base: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(read_text_table(spark, base, "documents"))
