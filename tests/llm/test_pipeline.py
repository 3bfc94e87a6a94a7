"""The whole preparation of a corpus: what each stage takes out, and that all else arrives."""

import corpus_pipeline
import numpy as np
from oppscore.llm import catalog, secrets
from tokenizers import Tokenizer


def test_stages_drop_copies_mask_secrets_and_keep_the_rest(spark, tmp_path):
    rng = np.random.default_rng(8)
    words = [f"{a}{b}" for a in ("ba", "do", "ki", "lu", "me") for b in ("ran", "sel", "tip", "von", "zu")]
    prose = lambda n: " ".join(rng.choice(words, n).tolist())
    texts = {i: prose(60) for i in range(40)}
    # Labels, an insult and a key made up for the test.
    texts |= {i: f"{prose(20)} you worthless grobnik {prose(20)}" for i in range(40, 80)}
    texts |= {100: texts[3].replace(" ", "  "), 101: texts[4] + " end", 102: None, 103: "", 104: f"{prose(9)} {secrets.random_strings(1)[0]} {prose(9)}"}
    rows = [(i, t, "web", "en", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, int(i >= 40)) for i in range(80)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    packed = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda r: (r.doc_id, r.start))
    kept = {i: t for i, t in texts.items() if not 40 <= i < 80 and i not in (100, 101, 103)}
    assert {r.doc_id for r in packed} == set(kept)
    tokenizer = Tokenizer.from_str(catalog.tokenizer_definition())
    for i, text in kept.items():
        ids = [t for r in packed if r.doc_id == i for t in np.frombuffer(bytes(r.ids), "<u4").tolist()]
        expected = (text or "").replace(secrets.random_strings(1)[0], "[secret]")
        assert ids == [*tokenizer.encode(expected, add_special_tokens=False).ids, 1]


def test_no_documents_give_no_sequences(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string, lang string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
