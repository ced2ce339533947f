"""Licences of files: similarity of headers to templates, then inheritance down the directory tree.

Whole files and the passages that speak of licensing are compared, as sparse
TF-IDF vectors, with the standard texts in ``license_texts`` and with the
statements by which files name a licence. Alike is not enough: name and version
must agree too, and an SPDX identifier settles the matter. Files that state no licence take that
of the nearest directory above them that holds a licence file; this is a join
of paths, made once per directory and not per file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from nacelle.llm.work import python_ready, written


GNU_HEADER = """This {work} is free software; you can redistribute it and/or modify it under the terms of the {name} as published by
     the Free Software Foundation; either version {version} of the License, or (at your option) any later version."""
GNU_NAMING = "This {work} is licensed under the {name}, version {version}."
GNU_LICENSES = (
    ("GPL-1.0", "program", "GNU General Public License", "1"), ("GPL-2.0", "program", "GNU General Public License", "2"),
    ("GPL-3.0", "program", "GNU General Public License", "3"), ("LGPL-2.0", "library", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "library", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "library", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "program", "GNU Affero General Public License", "3"),
)
# Statements by which files name their licence, by SPDX identifier.
STATEMENTS = (
    ("MIT", "Released under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
     documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
     to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
     with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    *((spdx, form.format(work=work, name=name, version=version)) for spdx, work, name, version in GNU_LICENSES for form in (GNU_NAMING, GNU_HEADER)),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    *((f"GFDL-{version}", f"""Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation
     License, Version {version} or any later version published by the Free Software Foundation.""") for version in ("1.2", "1.3")),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MPL-1.1", """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file
     except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"""),
    ("MPL-1.1", "Licensed under the Mozilla Public License, version 1.1."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
     provided that the above copyright notice and this permission notice appear in all copies."""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    # Titles of licences whose full texts are not among the standard ones.
    ("AGPL-3.0", "GNU Affero General Public License, version 3, 19 November 2007"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
# A text this much like a standard text is that licence, whatever others it mentions.
SAME_TEXT = 0.8
LICENSE_FILE = re.compile(r"(?i)^(licen[cs]e|copying|unlicense)([-._].*)?$")
CUE = re.compile(r"(?i)licen[cs]e|copyright|permission|redistribut|public domain|unencumbered")
TERM = re.compile(r"[a-z]+|\d+")
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+()-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+()-]+)*)")
# Names of licences, some with their short forms; a version is a number of at most two digits soon after the name.
NAMES = (("apache", r"apache"), ("mpl", r"mozilla|mpl"), ("agpl", r"gnu affero|agpl"), ("lgpl", r"gnu lesser|gnu library|lgpl"),
         ("gfdl", r"gnu free documentation|gfdl"), ("gpl", r"gnu general|gpl"), ("mit", r"mit"), ("bsd", r"bsd"), ("cc0", r"cc0"),
         ("attribution", r"cc[ -]by(?:-[a-z]+)*|attribution(?:-[a-z]+)+|attribution(?= \d)"))
NAME = re.compile(r"\b(?:" + "|".join(f"(?P<{name}>{form})" for name, form in NAMES) + r")(?![a-z])")
VERSION = re.compile(r"(?<![\d.])\d{1,2}(?:\.\d+)*(?![\w.]*\d)")
CC_TERMS = {"noncommercial": "nc", "noderivatives": "nd", "noderivs": "nd", "sharealike": "sa"}


def named_licenses(text: str) -> list[tuple[str, str]]:
    """Name and version of the licences that a text mentions, in its order; a mention without a version has an empty one."""
    text = re.sub(r"[\s#*/;]+", " ", text.lower())
    found, mentions = [], list(NAME.finditer(text))
    for mention, following in zip(mentions, [*(m.start() for m in mentions[1:]), len(text)]):
        name = mention.lastgroup
        if name == "attribution":
            name = "-".join(["by", *sorted(CC_TERMS.get(t, t) for t in re.split("[ -]", mention[0]) if t not in ("cc", "by", "attribution"))])
        version = VERSION.search(text, mention.end(), min(following, mention.end() + 100))
        found.append((name, re.sub(r"(\.0)+$", "", version[0]) if version else ""))
    return found


def same_license(statement: list[tuple[str, str]], passage: list[tuple[str, str]]) -> bool:
    """Whether a passage names just what a statement names, if that names any; a repeated name may leave out its version."""
    def full(named):
        return {(name, version) for name, version in named if version or not any(n == name and v for n, v in named)}
    return not statement or full(statement) == full(passage)


def same_title(standard: list[tuple[str, str]], text: list[tuple[str, str]]) -> bool:
    """Whether the first licence that a text names with its version is that of the standard text, if that has one."""
    first = [next((n for n in named if n[1]), None) for named in (standard, text)]
    return first[0] is None or first[0] == first[1]


def standard_texts() -> list[tuple[str, str]]:
    """SPDX identifier and full text of each licence in ``license_texts``."""
    files = sorted((resources.files("nacelle.llm") / "license_texts").iterdir(), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt")]


class LicenseMatcher:
    """Sparse unit vectors of the templates, with an index from each term to the templates that use it."""

    def __init__(self):
        texts = standard_texts()
        templates = [*texts, *STATEMENTS]
        self.n_texts = len(texts)
        counts = [Counter(TERM.findall(text.lower())) for _, text in templates]
        self.n, self.used = len(counts), Counter(term for c in counts for term in c)
        self.names = [name for name, _ in templates]
        self.named = [named_licenses(text) for _, text in templates]
        self.index: dict[str, list[tuple[int, float]]] = {}
        for number, count in enumerate(counts):
            for term, weight in self.vector(count).items():
                self.index.setdefault(term, []).append((number, weight))

    def vector(self, count: Counter) -> dict[str, float]:
        """Unit TF-IDF vector; a term that no template uses counts as the rarest."""
        raw = {t: (1 + math.log(c)) * (1 + math.log((1 + self.n) / (1 + self.used[t]))) for t, c in count.items()}
        norm = math.sqrt(sum(w * w for w in raw.values()))
        return {t: w / norm for t, w in raw.items()}

    def similarities(self, passage: str) -> dict[int, float]:
        """Cosine of a passage to each template that shares a term with it."""
        scores: Counter = Counter()
        for term, weight in self.vector(Counter(TERM.findall(passage.lower()))).items():
            for number, other in self.index.get(term, ()):
                scores[number] += weight * other
        return scores

    def best(self, passage: str, texts_only: bool = False) -> tuple[float, str | None]:
        """The most similar template that means the same licence."""
        named = named_licenses(passage)
        for number, score in sorted(self.similarities(passage).items(), key=lambda x: (-x[1], x[0])):
            if number < self.n_texts:
                agrees = same_title(self.named[number], named)
            else:
                agrees = not texts_only and same_license(self.named[number], named)
            if agrees:
                return score, self.names[number]
        return 0.0, None

    def scan(self, text: str | None) -> tuple[float, str | None]:
        """The licence of an SPDX identifier, else the standard text that the file holds, else the best match among its lines and paragraphs that speak of licensing."""
        best: tuple[float, str | None] = (0.0, None)
        if not text or not CUE.search(text):
            return best
        if identifier := SPDX.search(text):
            return 1.0, re.sub(r"(?:-only|-or-later|\+)(?![\w-])", "", identifier[1])
        paragraphs = re.split(r"\n[ \t\r]*\n", text)
        speaking = [n for n, paragraph in enumerate(paragraphs) if CUE.search(paragraph)]
        # A licence may stand among other text, so the part from its first to its last such paragraph is compared too.
        part = "\n\n".join(paragraphs[speaking[0]:speaking[-1] + 1]) if speaking else text
        best = max((self.best(x, texts_only=True) for x in {text, part}), key=lambda x: (x[0], x[1] or ""))
        if best[0] >= SAME_TEXT:
            return best
        for paragraph in (paragraphs[n] for n in speaking):
            for passage in {paragraph, *(line for line in paragraph.split("\n") if CUE.search(line))}:
                best = max(best, self.best(passage), key=lambda x: (x[0], x[1] or ""))
        return best


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", id_col: str = "doc_id",
                  min_similarity: float = 0.6) -> DataFrame:
    """``id_col, path_col, license, similarity, license_from`` for every file.

    ``license`` is the file's own if it or a passage is at least ``min_similarity``
    like a standard text or statement of the same name and version, or what
    its SPDX identifier says ("or later" left out), else that of the nearest directory at or above it with a
    licence file that states one, else null. ``license_from`` says which:
    ``header``, the directory (the root is the empty string), or null. Of
    several licence files in a directory the most similar decides, then the
    first by path. Null texts state nothing; a null path inherits nothing.
    """
    python_ready()
    matcher = LicenseMatcher()

    @F.arrow_udf("struct<similarity:double,license:string>")
    def scanned(texts: pa.Array) -> pa.Array:
        found = [matcher.scan(x.as_py()) for x in texts]
        return pa.array([{"similarity": s, "license": name if s >= min_similarity else None} for s, name in found],
                        pa.struct([("similarity", pa.float64()), ("license", pa.string())]))

    parts = F.split(F.regexp_replace("path", "^/+", ""), "/+")
    own = (files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), scanned(F.col(text_col)).alias("own"))
           .select("id", "path", "own.*", F.array_join(F.slice(parts, F.lit(1), F.size(parts) - 1), "/").alias("dir"),
                   F.element_at(parts, -1).rlike(LICENSE_FILE.pattern).alias("is_license")))
    own = written(own, "licenses")  # read three times below; the texts are scanned once
    stated = (own.filter("is_license and license is not null").groupBy("dir")
              .agg(F.min(F.struct((-F.col("similarity")).alias("rank"), "path", "license")).alias("best"))
              .select(F.col("dir").alias("above"), "best.license"))
    levels = F.when(F.col("dir") == "", F.array().cast("array<string>")).otherwise(F.split("dir", "/"))
    above = F.transform(F.sequence(F.lit(0), F.size(levels)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(levels, F.lit(1), n), "/").alias("above")))
    inherited = (own.filter("license is null and dir is not null").select("dir").distinct().select("dir", F.inline(above))
                 .join(stated, "above").groupBy("dir").agg(F.max(F.struct("depth", "above", "license")).alias("nearest"))
                 .select("dir", F.col("nearest.above").alias("above"), F.col("nearest.license").alias("passed_on")))
    return (own.join(inherited, "dir", "left")
            .select(F.col("id").alias(id_col), F.col("path").alias(path_col), F.coalesce("license", "passed_on").alias("license"), "similarity",
                    F.when(F.col("license").isNotNull(), F.lit("header")).otherwise(F.col("above")).alias("license_from")))
