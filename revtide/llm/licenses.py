"""Licences of files from sparse TF-IDF cosines and directory inheritance.

Every line of a file is compared with short licence statements, every passage
that opens like a customary header or a short licence with those, and a licence
file as a whole with them all and with the full licence texts.  A file without
a statement of its own takes the licence of the nearest directory above it that
holds a licence file.  All steps are DataFrame operations.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.sources.tables import materialize

# Customary statements by which files name their licence.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0, the Creative Commons Attribution license.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0, the Creative Commons Attribution ShareAlike license.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
# Titles and further statements of one line.
STATEMENTS = [
    *TEMPLATES.items(),
    ("MIT", "MIT License"),
    ("MIT", "Licensed under the MIT license."),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("AGPL-3.0", "GNU Affero General Public License"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("ISC", "ISC License"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "Attribution-ShareAlike 4.0 International"),
    ("CC-BY-NC-4.0", "Attribution-NonCommercial 4.0 International"),
    ("CC-BY-ND-4.0", "Attribution-NoDerivatives 4.0 International"),
    ("CC-BY-NC-SA-4.0", "Attribution-NonCommercial-ShareAlike 4.0 International"),
    ("CC-BY-NC-ND-4.0", "Attribution-NonCommercial-NoDerivatives 4.0 International"),
]
_GNU = "free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
# Customary headers, which may spread over lines.
HEADERS = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("GPL-2.0", _GNU.format("General Public License", "2")),
    ("GPL-2.0", "free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")),
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
]
FULL_TEXTS = Path(__file__).with_name("license_texts")
# Licences of at most so many characters are also given in full at the top of source files.
SHORT_LICENSE = 2000
# Other endings under which a licence is named in an SPDX tag.
TAG_ENDINGS = ("", "-only", "-or-later")
TAG = r"(?i)spdx-license-identifier:(.*)"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
LEAST_COSINE = 0.7
# Words of letters and digits; version numbers stay whole, and so does a name whose first word is common in German.
TERM = r"mit licen[cs]e(?![\p{L}\p{N}])|[\p{L}\p{N}]+(?:\.\p{N}+)*"
OPENING_TERMS = 5


def reference_texts() -> list[tuple[str, str, str]]:
    """``scope, license, text``: what a ``line``, a ``passage``, a whole ``file`` and a ``tag`` are compared with."""
    full = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(FULL_TEXTS.glob("*.txt"))]
    passages = HEADERS + [(name, text) for name, text in full if len(text) <= SHORT_LICENSE]
    names = sorted({name for name, _ in STATEMENTS + full})
    scopes = {
        "line": STATEMENTS,
        "passage": passages,
        "file": STATEMENTS + HEADERS + full,
        "tag": [(name, re.sub(r"[^a-z0-9]", "", (name + end).lower())) for name in names for end in TAG_ENDINGS],
    }
    return [(scope, name, text) for scope, texts in scopes.items() for name, text in texts]


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def _table(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A small table of literals."""
    structs = [F.struct(*(F.lit(v).alias(n) for v, n in zip(row, names))) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def _unit_vectors(texts: DataFrame, keys: list[str], counts: DataFrame, total: int) -> DataFrame:
    """``keys, term, weight``: the TF-IDF vector of each row's ``text``, of length 1."""
    terms = texts.select(*keys, F.explode(_terms(F.col("text"))).alias("term")).groupBy(*keys, "term").count()
    rarity = F.log(F.lit(total + 2) / (F.coalesce("files", F.lit(0)) + 1))
    terms = terms.join(counts, "term", "left").select(*keys, "term", (F.col("count") * rarity).alias("weight"))
    vectors = terms.groupBy(*keys).agg(
        F.collect_list(F.struct("term", "weight")).alias("vector"), F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm")
    )
    return vectors.select(*keys, "norm", F.inline("vector")).select(*keys, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def necessary_terms(vectors: dict[object, dict[str, float]], least_cosine: float, files: dict[str, int] | None = None) -> set[str]:
    """Terms of which a text must hold one to reach ``least_cosine`` with any of the unit ``vectors``.

    A text that shares only the other terms of a vector has at most their
    norm as its cosine.  Terms that few ``files`` hold are taken first.
    """
    needed, files = set(), files or {}
    for vector in vectors.values():
        rest = 1.0
        for term, weight in sorted(vector.items(), key=lambda t: (-t[1] * t[1] / (files.get(t[0], 0) + 1), t[0])):
            if rest < least_cosine**2 * (1 - 1e-9):
                break
            needed.add(term)
            rest -= weight * weight
    return needed


def _first_terms(number: int) -> Callable[[Column], Column]:
    return lambda text: F.array_join(F.slice(_terms(text), 1, number), " ")


def _passages(text: Column, texts: list[str]) -> tuple[Column, Column]:
    """Whether ``text``, in lower case, has a passage that opens like one of ``texts``, and all such passages.

    A passage has as many terms as the text whose opening it shares, so code
    around it doesn't count; marks of comments and line ends are no terms.
    """
    sizes: dict[str, dict[int, int]] = {}
    for words, size in ((re.findall(r"[^\W_]+(?:\.\d+)*", t.lower()), len(t)) for t in texts):
        opening = r"[^\p{L}\p{N}]+".join(map(re.escape, words[:OPENING_TERMS]))
        sizes.setdefault(opening, {})[len(words)] = size
    found = []
    for opening, lengths in sizes.items():
        starts = F.regexp_extract_all(text, F.lit(rf"(?s)(?=({opening}.{{0,{2 * max(lengths.values())}}}))"), F.lit(1))
        found += [F.transform(starts, _first_terms(n)) for n in lengths]
    return text.rlike("|".join(sizes)), F.array_distinct(F.flatten(F.array(*found)))


def _units(files: DataFrame, cue: str, passages: list[str]) -> DataFrame:
    """``path, scope, text``: the parts of ``files`` that may name a licence; only lines with a ``cue`` are among them."""
    lines = files.select("path", F.explode(F.split("text", "\n", -1)).alias("text")).where(F.lower("text").rlike(cue))
    named = F.split(F.regexp_extract("text", TAG, 1), r"[\s()]+")
    tags = F.transform(named, lambda t: F.struct(F.lit("tag").alias("scope"), F.regexp_replace(F.lower(t), "[^a-z0-9]", "").alias("text")))
    line = F.array(F.struct(F.lit("line").alias("scope"), F.col("text")))
    lines = lines.select("path", F.inline(F.when(F.col("text").rlike(TAG), tags).otherwise(line)))
    opens, found = _passages(F.lower("text"), passages)
    parts = files.where(opens).select("path", F.lit("passage").alias("scope"), F.explode(found).alias("text"))
    whole = files.where(F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE))
    return lines.unionByName(parts).unionByName(whole.select("path", F.lit("file").alias("scope"), "text"))


def license_scan(
    spark: SparkSession, files: DataFrame, references: list[tuple[str, str, str]] | None = None, least_cosine: float = LEAST_COSINE
) -> DataFrame:
    """``path, license, cosine, evidence, directory`` for each path of ``files`` (``path, text``).

    ``evidence`` is ``statement`` where the file itself names the licence,
    ``inherited`` where it comes from the licence file of ``directory``, else
    null.  The rarity of a term is that among all files; of equally similar
    licences the first by name wins.  Null and empty texts name nothing; rows
    that repeat a path count as one file, and a null path as an empty one.
    Other columns are ignored.  ``references`` are those of
    ``reference_texts`` unless given.
    """
    files = files.select(F.coalesce("path", F.lit("")).alias("path"), "text")
    references = reference_texts() if references is None else references
    # One row a term, and one (null) for the number of files.
    held = F.array_distinct(F.coalesce(_terms(F.col("text")), F.array().cast("array<string>")))
    counts = files.select(F.explode(F.array_append(held, F.lit(None))).alias("term")).groupBy("term").agg(F.count("*").alias("files"))
    counts = materialize(spark, counts, "licence-terms")
    total = sum(r["files"] for r in counts.where("term is null").collect())

    names = ["reference", "of_scope", "license", "text"]
    patterns = _table(spark, [(k, *row) for k, row in enumerate(references)], names)
    patterns = _unit_vectors(patterns, names[:3], counts, total).withColumnRenamed("weight", "of_license")
    patterns = materialize(spark, patterns, "licence-references")
    vectors: dict[object, dict[str, float]] = {}
    of_lines = patterns.where("of_scope = 'line'").join(counts, "term", "left").collect()
    for row in of_lines:
        vectors.setdefault(row["reference"], {})[row["term"]] = row["of_license"]
    cues = necessary_terms(vectors, least_cosine, {r["term"]: r["files"] or 0 for r in of_lines})
    cue = "|".join(re.escape(t) for t in sorted({*cues, "spdx"}))
    cue = rf"(?<![\p{{L}}\p{{N}}])(?:{cue})(?![\p{{L}}\p{{N}}])"

    units = _units(files, cue, [text for scope, _, text in references if scope == "passage"])
    units = materialize(spark, units.withColumn("digest", F.xxhash64("text")).distinct(), "licence-units")
    keys = ["path", "scope", "digest"]
    cosines = _unit_vectors(units, keys, counts, total).withColumnRenamed("term", "unit_term")
    same = (F.col("unit_term") == F.col("term")) & (F.col("scope") == F.col("of_scope"))
    cosines = cosines.join(F.broadcast(patterns), same)
    cosines = cosines.groupBy(*keys, "license", "reference").agg(F.sum(F.col("weight") * F.col("of_license")).alias("cosine"))
    # Rounded, so that the order of summing can't decide between equals.
    cosines = cosines.withColumn("cosine", F.round("cosine", 9)).where(F.col("cosine") >= least_cosine)
    best = F.min(F.struct((-F.col("cosine")).alias("distance"), "license")).alias("best")
    own = materialize(spark, cosines.groupBy("path").agg(best), "own-licences")

    above = _inherited(files, own).withColumnRenamed("best", "inherited")
    out = files.select("path", _directory("path").alias("folder")).distinct().join(own, "path", "left").join(above, "folder", "left")
    found, stated = F.coalesce("best", "inherited"), F.col("best").isNotNull()
    evidence = F.when(stated, "statement").when(F.col("inherited").isNotNull(), "inherited")
    return out.select(
        "path",
        found["license"].alias("license"),
        (-found["distance"]).alias("cosine"),
        evidence.alias("evidence"),
        F.when(~stated, F.col("directory")).alias("directory"),
    )


def _directory(path: str) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*)/[^/]*$", 1)


def _inherited(files: DataFrame, own: DataFrame) -> DataFrame:
    """``folder, directory, best``: for each folder the nearest one above or equal to it with a licence file."""
    given = own.where(F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE))
    given = given.groupBy(_directory("path").alias("directory")).agg(F.min("best").alias("best"))
    parts = F.split("folder", "/", -1)
    folders = files.select(_directory("path").alias("folder")).distinct()
    above = folders.select("folder", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth"))
    above = above.withColumn("directory", F.array_join(F.slice(parts, 1, F.col("depth")), "/"))
    nearest = above.join(given, "directory").groupBy("folder").agg(F.max(F.struct("depth", "directory", "best")).alias("nearest"))
    return nearest.select("folder", "nearest.directory", "nearest.best")
