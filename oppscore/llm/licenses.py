"""Tell which licence each file of a source tree is under.

Whole licence files and comments are compared with licence texts and standard headers by the cosine
of sparse TF-IDF vectors; where none matches, single sentences are compared with short notices.
Files without one inherit the licence of the nearest directory above them that holds a licence
file. Built-in functions and joins do all of it.
"""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oppscore.session import work_dir

#: Notices by SPDX identifier, as licences ask for them in file headers.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted. BSD 3-Clause License",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
}
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} General Public License as published by the Free"
    " Software Foundation, either version {1} of the License, or (at your option) any later version. This program is distributed in the hope that it will be"
    " useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} General"
    " Public License for more details. You should have received a copy of the GNU {0} General Public License along with this program. If not, see"
    " <https://www.gnu.org/licenses/>."
)
#: Standard headers of source files.
HEADERS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain'
    " a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under"
    ' the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific'
    " language governing permissions and limitations under the License.",
    "GPL-2.0": _GNU.format("", "2"),
    "GPL-3.0": _GNU.format("", "3"),
    "LGPL-2.1": _GNU.format("Lesser", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser", "3"),
    "AGPL-3.0": _GNU.format("Affero", "3"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You"
    " can obtain one at https://mozilla.org/MPL/2.0/.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
}
#: What the Affero licence has besides the words of GPL-3.0.
_REMOTE = (
    " Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this License, if you modify the Program, your"
    " modified version must prominently offer all users interacting with it remotely through a computer network an opportunity to receive the Corresponding"
    " Source of your version by providing access to the Corresponding Source from a network server at no charge."
)
#: A line with one of these words can be part of a notice.
TELLING = r"(?i)licen[cs]e|copyright|redistribut|permission is hereby"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.[a-z]+)?$"
LEAST_COSINE = 0.6
#: The same for whole texts, which share their common words with any legal text.
LEAST_TEXT_COSINE = 0.8
#: Who holds the rights since when is no part of a licence.
HOLDER_LINE = r"(?im)^\W*copyright\s+(\(c\)|©|[0-9]{4}).*$"
#: What is compared: whole licence files and comments first, else single sentences.
WHOLE, SENTENCE = 0, 1
ENTRIES = "array<struct<license_id:string,v:double>>"
COMMENT_LINE = r"^\s*(#|//|--|;|%|dnl\b)"
ENCLOSED_COMMENT = r"(?s)(/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\"|'''.*?'''|\(\*.*?\*\))"


def license_texts() -> list[tuple[str, str]]:
    """Texts and standard headers, named by SPDX identifier, ``/`` and what they are."""
    texts = {p.stem: p.read_text() for p in (Path(__file__).parent / "license_texts").glob("*.txt")}
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU GENERAL PUBLIC", "GNU AFFERO GENERAL PUBLIC").replace("the GNU General", "the GNU Affero General") + _REMOTE
    return [(f"{name}/text", text) for name, text in sorted(texts.items())] + [(f"{name}/header", text) for name, text in HEADERS.items()]


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"([a-z]+(?:-[a-z0-9]+)*|[0-9]+(?:\.[0-9]+)*)"), 1)


def template_vectors(templates: DataFrame) -> DataFrame:
    """TF-IDF vectors of ``templates`` (``step``, ``license_id``, ``text``) by token: ``idf``, and
    each template's share of its unit vector. Every step has document frequencies of its own."""
    known = templates.select("step", "license_id", F.explode(_tokens(F.col("text"))).alias("token")).groupBy("step", "license_id", "token").agg(F.count("*").alias("tf"))
    total = templates.groupBy("step").agg(F.countDistinct("license_id").alias("total"))
    idf = known.groupBy("step", "token").agg(F.count("*").alias("df")).join(total, "step")
    idf = idf.select("step", "token", (F.log((1 + F.col("total")) / F.col("df")) + 0.1).alias("idf"))
    weighed = known.join(idf, ["step", "token"]).withColumn("w", F.col("tf") * F.col("idf"))
    lengths = weighed.groupBy("step", "license_id").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("length"))
    entry = F.struct("license_id", (F.col("w") / F.col("length")).alias("v"))
    return weighed.join(lengths, ["step", "license_id"]).groupBy("step", "token").agg(F.first("idf").alias("idf"), F.collect_list(entry).alias("entries"))


def match_notices(notices: DataFrame, vectors: DataFrame) -> DataFrame:
    """``step``, ``digest``, ``license_id`` and ``similarity`` of each distinct text of ``notices``
    (``step``, ``digest``, ``notice``) that matches a template of its step; ties go to the first id.

    Texts are sent to one task each when their copies are merged, and stay there."""
    texts = notices.select("step", "digest", "notice").dropDuplicates(["step", "digest"])
    terms = texts.select("step", "digest", F.explode(_tokens(F.col("notice"))).alias("token")).groupBy("step", "digest", "token").agg(F.count("*").alias("tf"))
    weighed = terms.join(vectors, ["step", "token"], "left").withColumn("w", F.col("tf") * F.coalesce("idf", F.lit(1.0)))
    # The entry without a licence sums up the squared length of the text itself.
    itself = F.array(F.struct(F.lit(None).cast("string").alias("license_id"), F.col("w").alias("v")))
    products = weighed.select("step", "digest", "w", F.inline(F.concat(itself, F.coalesce("entries", F.array().cast(ENTRIES)))))
    dots = products.groupBy("step", "digest", "license_id").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
    # No text has more rows here than there are templates.
    met = dots.groupBy("step", "digest").agg(
        F.sqrt(F.max(F.when(F.col("license_id").isNull(), F.col("dot")))).alias("length"),
        F.collect_list(F.when(F.col("license_id").isNotNull(), F.struct("license_id", "dot"))).alias("dots"),
    )
    best = F.array_min(F.transform("dots", lambda d: F.struct((-F.round(d.dot / F.col("length"), 9)).alias("s"), d.license_id.alias("license_id"))))
    least = F.when(F.col("step") == WHOLE, LEAST_TEXT_COSINE).otherwise(LEAST_COSINE)
    return met.withColumn("m", best).where(-F.col("m.s") >= least).select("step", "digest", "m.license_id", (-F.col("m.s")).alias("similarity"))


def comments(text: Column) -> Column:
    """Whole comments of a source file: enclosed ones, and runs of comment lines."""
    enclosed = F.regexp_extract_all(text, F.lit(ENCLOSED_COMMENT), 1)
    lines = F.transform(F.split(text, r"\r\n|\r|\n"), lambda line: F.when(line.rlike(COMMENT_LINE), F.regexp_replace(line, COMMENT_LINE, " ")).otherwise("\0"))
    return F.concat(enclosed, F.split(F.array_join(lines, "\n"), "\0"))


def scan_licenses(files: DataFrame, templates: DataFrame, texts: DataFrame) -> DataFrame:
    """The licence of each file: ``path``, ``license_id``, ``similarity``, ``origin``, ``from_path``.

    ``files`` has ``path``, with ``/`` between names, and ``text``; other columns are ignored.
    Licence files as a whole and every comment are compared with ``texts``. In files where none matches, every sentence that can be part of a
    notice is compared with ``templates``. The best match counts. Several texts of one licence differ
    in what follows a ``/`` in their ``license_id``. ``origin`` is ``own`` for a file's own notice, ``inherited`` for one from the
    nearest licence file above it, which ``from_path`` names, and null without either. Null and
    empty texts have no notice of their own; a null path inherits nothing. Repeated rows of one
    path count once, and no rows give no rows. Notices, template vectors and the files' own licences
    are written below the work folder, where they stay until its owner removes them.
    """
    spark = files.sparkSession
    root = f"{work_dir(spark)}/licences-{uuid.uuid4().hex}"

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    names = F.split("path", "/")
    is_license = F.coalesce(F.element_at(names, -1).rlike(LICENCE_FILE), F.lit(False))
    wholes = F.when(is_license, F.array("text")).otherwise(F.filter(comments(F.col("text")), lambda c: c.rlike(TELLING)))
    # Lines may break within a name such as Attribution-NonCommercial.
    unbroken = lambda text: F.regexp_replace(F.regexp_replace(text, HOLDER_LINE, ""), r"(?<=\w)-[ \t]*\r?\n[\s*#/]*(?=\w)", "-")
    lines = F.filter(F.split("text", r"[\r\n]+"), lambda line: line.rlike(TELLING))
    # A notice may share its line with other text: its sentence is what counts.
    sentences = F.filter(F.flatten(F.transform(lines, lambda line: F.split(line, r"(?<=[.;!?])\s+(?=[A-Z])"))), lambda s: s.rlike(TELLING))
    told = F.concat(
        F.transform(wholes, lambda c: F.struct(F.lit(WHOLE).alias("step"), unbroken(c).alias("notice"))),
        F.transform(sentences, lambda s: F.struct(F.lit(SENTENCE).alias("step"), s.alias("notice"))),
    )
    notices = files.where(F.col("text").rlike(TELLING)).select("path", F.inline(told))
    notices = written(notices.select("path", "step", F.sha2("notice", 256).alias("digest"), "notice"), "notices")
    known = texts.select(F.lit(WHOLE).alias("step"), "license_id", "text").unionByName(templates.select(F.lit(SENTENCE).alias("step"), "license_id", "text"))
    matches = match_notices(notices, written(template_vectors(known), "templates"))
    matched = notices.select("path", "step", "digest").join(matches, ["step", "digest"]).withColumn("license_id", F.substring_index("license_id", "/", 1))
    own = matched.groupBy("path").agg(F.min(F.struct("step", (-F.col("similarity")).alias("s"), "license_id")).alias("m"))
    own = written(own.select("path", "m.license_id", (-F.col("m.s")).alias("similarity")), "own")

    holders = own.where(F.element_at(names, -1).rlike(LICENCE_FILE)).select(
        F.array_join(F.slice(names, 1, F.size(names) - 1), "/").alias("folder"), F.col("path").alias("from_path"), "license_id", "similarity"
    )
    holders = holders.groupBy("folder").agg(F.min(F.struct("from_path", "license_id", "similarity")).alias("h"))
    paths = files.select("path").distinct()
    open_paths = paths.join(own, "path", "left_anti").where(F.col("path").isNotNull())
    folders = open_paths.select(F.array_join(F.slice(names, 1, F.size(names) - 1), "/").alias("place")).distinct()
    parts = F.split("place", "/")
    above = folders.select("place", F.posexplode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("depth", "folder"))
    nearest = above.join(holders, "folder").groupBy("place").agg(F.max_by("h", "depth").alias("h"))
    inherited = open_paths.withColumn("place", F.array_join(F.slice(names, 1, F.size(names) - 1), "/")).join(nearest, "place")
    answers = own.select("path", "license_id", "similarity", F.lit("own").alias("origin"), F.col("path").alias("from_path")).unionByName(
        inherited.select("path", "h.license_id", "h.similarity", F.lit("inherited").alias("origin"), "h.from_path")
    )
    return paths.join(answers, "path", "left")
