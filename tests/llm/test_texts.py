"""Packing, pieces, secrets, pages and licences against direct computations."""

import itertools
import os
import socket
import ssl
import textwrap
import unittest
import zlib
from pathlib import Path

import numpy as np
import pytest
from oppscore.llm import catalog, html, licenses, packing, pieces, secrets
from pyspark.sql import functions as F
from tokenizers import Tokenizer


def test_packed_pieces_hold_every_token_once(spark, odd_docs, no_docs):
    definition = catalog.tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    rows = packing.pack(odd_docs.repartition(3), definition, length=64).collect()
    expected = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1] for r in odd_docs.collect()}
    for r in rows:
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == expected[r.doc_id][r.start : r.start + r.length]
        assert r.doc_tokens == len(expected[r.doc_id])
    assert sum(r.length for r in rows) == sum(map(len, expected.values())) + len(expected[10])
    places = sorted(r.sequence_id * 64 + r.offset + i for r in rows for i in range(r.length))
    assert places == list(range(len(places)))
    assert packing.pack(no_docs, definition).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_decode_to_the_text(odd_docs, no_docs, vocabulary):
    back = pieces.decode(pieces.encode(odd_docs, vocabulary), vocabulary)
    assert {(r.doc_id, r.text) for r in back.collect()} == {(r.doc_id, r.text or "") for r in odd_docs.collect()}
    assert pieces.encode(no_docs, vocabulary).count() == 0


def test_pieces_have_the_best_total_score():
    spelled = {"a": -3.0, "b": -3.0, "ab": -4.0, "ba": -2.5, "aba": -6.0, "bb": -7.0}
    small = pieces.Vocabulary({p: (i, s) for i, (p, s) in enumerate(spelled.items())}, list(range(100, 356)))
    encoder, names = pieces.Encoder(small), list(spelled)

    def best(word: str) -> float:
        return max((s + best(word[len(p) :]) for p, s in spelled.items() if word.startswith(p)), default=float("-inf")) if word else 0.0

    for n in range(1, 8):
        for word in map("".join, itertools.product("ab", repeat=n)):
            assert sum(spelled[names[i]] for i in encoder.best(word)) == best(word)


def test_secrets_by_pattern_and_by_randomness(spark, odd_docs, no_docs):
    # All keys here are made up for the test.
    key = secrets.random_strings(5, seed=77)[3]
    texts = [f"see {key} there", "password: abcdefgh, token=ab", "AKIA" + "Z" * 12 + " " + "f" * 32, "incomprehensibilities_are_ordinary_words", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ordinary = [(w, 0) for w in ("ordinary_identifier_names", "configuration", "incomprehensibilities", "words_are_written_like_this") for _ in range(9)]
    samples = spark.createDataFrame([*ordinary, *((s, 1) for s in secrets.random_strings(200))], "text string, label int")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.scan(docs, samples).collect()}
    assert found == {0: [("random", 4, 44)], 1: [("assign", 0, 18)], 2: [("access", 0, 16), ("hex", 17, 49)], 3: [], 4: []}
    clean = {r.doc_id: r.text for r in secrets.redact(docs, samples).collect()}
    assert clean == {0: "see [secret] there", 1: "[secret], token=ab", 2: "[secret] [secret]", 3: texts[3], 4: None}
    assert secrets.scan(no_docs, samples).count() == 0 and secrets.scan(odd_docs, samples).count() == odd_docs.count()


def test_tokens_beside_fixed_spans_and_masks():
    # Random strings made up for the test.
    keys = secrets.random_strings(60, seed=9)
    text = " ".join(f"{'token=' * (i % 3 == 0)}{key}{'/' * (i % 5 == 0)}" for i, key in enumerate(keys))
    found = secrets.fixed_spans(text)
    free = [m for m in secrets.TOKEN.finditer(text) if all(m.end() <= a or b <= m.start() for _, a, b, _ in found)]
    assert [m.span() for m in secrets.open_tokens(text, found)] == [m.span() for m in free] and found and free
    spans = [("assign", 2, 6, None), ("hex", 4, 8, None), ("random", 9, 11, None)]
    assert secrets.masked("0123456789abc", spans, "*") == "01*8*bc"


def test_ordinary_names_are_no_secrets(spark, sf001):
    ratio = secrets.fit_ratio([(r.text, r.label) for r in catalog.secret_samples(spark.read.parquet(f"{sf001}/documents.parquet")).collect()])
    told = lambda tokens: sum(bool(secrets.find_spans(t, ratio)) for t in tokens) / len(tokens)
    assert told(["wp-content/uploads/2019/05/photo", "src/main/java/org/apache/spark/sql", "2024-01-15-2024-02-20", "getUserAccountSettingsById"]) == 0
    # Names that the samples don't hold: modules and their members in the standard library.
    root = Path(os.__file__).parent
    paths = [str(p.relative_to(root).with_suffix("")) for d in ("asyncio", "concurrent", "email", "importlib", "unittest", "xml") for p in (root / d).rglob("*.py")]
    members = [f"{m.__name__}/{n}" for m in (os, unittest.TestCase, zlib, itertools, socket, ssl) for n in dir(m)]
    names = [n for n in paths + members if secrets.TOKEN.fullmatch(n)]
    assert len(names) > 200 and told(names) < 0.02
    assert told(secrets.random_strings(500, seed=78)) > 0.98


PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>Big &amp; small</h1><p>First <b>bold</b>
 part.<br><p>Ok.<div class="comments"><p>Nice post, thank you for it!</p></div></article><aside>More</aside><footer>&copy; us</footer></body></html>"""


def test_page_text_is_the_article(spark):
    pages = spark.createDataFrame([(0, PAGE), (1, None), (2, ""), (3, "<nav><a>x</a></nav>"), (0, PAGE)], "page_id long, html string").withColumn("text", F.lit(1))
    got = sorted((r.page_id, r.text) for r in html.main_texts(pages, html.learn(pages)).collect())
    assert got == [(0, "Big & small First bold part. Ok.")] * 2 + [(1, ""), (2, ""), (3, "")]


def test_names_around_the_page_leave_its_text(spark, sf001):
    weights = html.learn(spark.read.parquet(f"{sf001}/pages.parquet"))
    prose = [f"Paragraph {i} tells at some length, and in whole sentences, what happened on the river that day." for i in range(6)]
    text = "".join(f"<p>{p}</p>" for p in prose)
    menu, comments = '<ul class="menu"><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul>', f'<div class="comments">{"<p>I was there too, and it was nothing like what is told here, believe me.</p>" * 9}</div>'
    for body in (f"<div>{text}</div>", f"<article>{text}</article>", f"<main>{text}</main>", f"<div>{text}</div>{comments}", f"<article>{text}{comments}</article>"):
        for page in (
            f"<body class='right-sidebar'>{menu}{body}</body>",
            f"<body><form id='aspnetForm'>{menu}{body}</form></body>",
            f"<body><div id='nav-page'>{menu}{body}</div><footer>All rights reserved.</footer></body>",
            f"<body class='has-banner'><form>{menu}<div class='with sidebar'>{body}</div></form></body>",
            f"<html><head><title>River</title><body>{menu}{body}</body></html>",
            f"<head><title>River</title>{menu}{body}",
        ):
            assert html.main_text(page, weights) == " ".join(prose), page
    assert html.main_text("<body><div class='cookie-notice'>We use cookies.</div></body>", weights) == ""


def test_cut_is_minimal():
    rng = np.random.default_rng(2)
    for _ in range(30):
        gains = rng.normal(size=8)
        edges = {(i, j): float(rng.random()) for i in range(8) for j in range(i + 1, 8) if rng.random() < 0.4}

        def cost(labels) -> float:
            cut = sum(c for (i, j), c in edges.items() if labels[i] != labels[j])
            return cut + sum(max(g, 0) if not on else max(-g, 0) for g, on in zip(gains, labels, strict=True))

        least = min(map(cost, itertools.product([False, True], repeat=8)))
        assert abs(cost(html.minimum_cut(gains, edges)) - least) < 1e-6


def test_licences_are_own_or_from_the_nearest_folder(spark):
    files = [("LICENSE", "Released under the MIT License."), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."), ("a/b/c/x.py", "code"), ("a/y.py", None),
             ("a/b/z.py", "text\nThis work is licensed under the GNU General Public License, version 3.\nmore"), (None, "x"), ("a/y.py", None)]
    got = {r.path: (r.license_id, r.origin, r.from_path) for r in catalog.file_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got["a/b/c/x.py"] == ("Apache-2.0", "inherited", "a/b/COPYING") and got["a/y.py"] == ("MIT", "inherited", "LICENSE")
    assert got["a/b/z.py"] == ("GPL-3.0", "own", "a/b/z.py") and got[None] == (None, None, None) and len(got) == 6
    assert set(licenses.NOTICES) >= {"MIT", "Apache-2.0"} and zlib.crc32(b"") == 0


def test_whole_licence_texts_and_wrapped_headers(spark):
    texts, files, expected = dict(licenses.license_texts()), [], {}
    for name, text in texts.items():
        spdx, kind = name.split("/")
        if kind == "text":
            files += [(f"{spdx}/LICENSE", f"Copyright (c) 2021 Some Authors\n\n{text}"), (f"{spdx}/src/a.py", "x = 1")]
            expected |= {f"{spdx}/LICENSE": spdx, f"{spdx}/src/a.py": spdx}
        for mark, (start, end) in {"#": ("", ""), " *": ("/*\n", "\n */")}.items():
            if kind == "header" or spdx in ("MIT", "BSD-2-Clause", "BSD-3-Clause"):
                path = f"headers/{spdx}{len(mark)}.c"
                wrapped = "\n".join(f"{mark} {line}" for line in textwrap.wrap(text, 70))
                files.append((path, f"{start}{mark} Copyright 2021 Some Authors\n{mark}\n{wrapped}{end}\nint x;\n"))
                expected[path] = spdx
    files.append(("page.txt", "Some text.\nThis work is licensed under a Creative Commons Attribution 4.0 International License.\nMore."))
    expected["page.txt"] = "CC-BY-4.0"
    files.append(("other/LICENSE", "All rights reserved. No part of this program may be copied without the written permission of the copyright holder."))
    expected["other/LICENSE"] = None
    got = {r.path: r.license_id for r in catalog.file_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == expected
