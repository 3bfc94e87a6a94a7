"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

import pytest
from oppscore.llm import spelling


def near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i:] == b[i + 1 :] or (len(a) == len(b) and a[i + 1 :] == b[i + 1 :])


def brute(counts: dict[str, int]) -> set[tuple]:
    forms, rows = {}, {}
    for word, n in counts.items():
        others = [(-counts[o], o) for o in counts if near(word, o)]
        best = min(others, default=None)
        if best and -best[0] >= 5 * n:
            forms[word] = best[1]
        rows[word] = (n, len(others), -best[0] if word in forms else None)
    def end(word):
        return end(forms[word]) if word in forms else word
    return {(word, forms.get(word), end(word), *row) for word, row in rows.items()}


@pytest.mark.parametrize("list_words", [3, 20_000])
def test_variants_equal_all_pairs(spark, monkeypatch, list_words):
    monkeypatch.setattr(spelling, "LIST_WORDS", list_words)
    rng, letters = random.Random(5), "abcé"
    words = {"".join(rng.choices(letters, k=rng.randint(5, 9))) for _ in range(250)}
    for word in list(words) * 3:
        i = rng.randrange(len(word))
        words.add(word[:i] + rng.choice(["", *letters]) + word[i + rng.randint(0, 1) :])
    counts = {word: rng.choice([3, 5, 6, 25, 30, 150, 900]) for word in words}
    rows = spark.createDataFrame([(word, n) for word, n in counts.items()] + [(None, 9)], "word string, n int")
    got = spelling.variants(rows.selectExpr("word", "explode(sequence(1, n)) one")).collect()
    expected = brute({word: n for word, n in counts.items() if len(word) >= 6 and n >= 5})
    assert {tuple(row) for row in got} == expected and len(got) == len(expected)
    assert any(row.root != row.form for row in got if row.form)


def test_words_are_longest_runs_of_letters(spark, odd_docs, no_docs):
    odd = spark.createDataFrame([(1, "Straße-ÀÉabcd abcde×fg x1abcdefg2 ABCDEFGHIJŸ"), (2, None)], "doc_id long, text string")
    for docs in (odd, odd_docs):
        expected = Counter()
        for row in docs.collect():
            lowered = re.sub("[A-Z]", lambda m: m[0].lower(), row.text or "")
            expected.update((row.doc_id, w) for w in re.findall("[a-zÀ-ÿ]+", lowered) if len(w) >= 6)
        assert Counter(map(tuple, spelling.words_of(docs).collect())) == expected
    assert spelling.variants(spelling.words_of(no_docs)).count() == 0
