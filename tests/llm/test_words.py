"""Memory and work for the words of large batches."""

import tracemalloc

import pyarrow as pa
from oppscore.llm import catalog
from oppscore.llm.packing import WordTokenizer, word_tokenizer
from oppscore.llm.words import shingles, slices, split_words


def test_a_large_batch_takes_little_more_memory_than_its_text():
    texts = [" ".join(f"w{i}x{j}" for j in range(400)) for i in range(3_000)]
    batch = pa.record_batch([texts], names=["text"])
    tracemalloc.start()
    try:
        rows = sum(len(shingles(split_words(part.column("text")), 4)[1]) - 1 for part in slices(batch, "text"))
        _, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert rows == 3_000 and most < 40e6, most


def test_words_are_tokenized_once_in_a_process():
    definition = catalog.tokenizer_definition()
    tokenizer = WordTokenizer(definition)
    direct, asked = tokenizer.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            asked.extend(word for text in texts for word in text.split())
            return direct.encode_batch_fast(texts, **options)

    tokenizer.tokenizer = Counting()
    # Made up for the test, with the tokenizer's own marks in words.
    texts = ["It's <|endoftext|>x  áb\n" + " ".join(f"w{i}x{j}" for j in range(900)) for i in range(5)] + [None, "", "日本語\x00語 IT'S"]
    for _ in range(2):
        for text in texts:
            ids, borders = tokenizer.encode(pa.array([text], pa.string()))
            words = [direct.encode(word, add_special_tokens=False).ids for word in (text or "").split()]
            assert ids.tolist() == [i for word in words for i in word] and borders.tolist() == [0, len(ids)]
    assert len(asked) == len(set(asked)) == 3 + 5 * 900 + 1
    assert word_tokenizer(definition) is word_tokenizer(definition)
