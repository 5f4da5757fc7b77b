"""All stages of the corpus pipeline over odd rows made up here."""

from __future__ import annotations

import random

import corpus_pipeline
from encore.llm.language import held_out


def test_all_stages(spark, tmp_path):
    draw = random.Random(2)
    english = "the of and to in is that it was for on are with they at be this from have or by one had not but what all were when".split()
    french = "le la les de des et est dans que qui pour une sur avec pas plus par mais nous vous sont cette tout ils elle au aux du".split()

    def text(words, n=90):
        return " ".join(draw.choices(words, k=n))

    passage, leak = " ".join(f"passage{k}" for k in range(60)), " ".join(f"question {k} asks" for k in range(6))
    rows = [(k, text(english if k % 2 else french), ["fr", "en"][k % 2]) for k in range(60)]
    rows += [(100, rows[0][1], "fr"), (101, rows[1][1] + " end", None), (102, text(english), None)]
    rows += [(110, f"{text(english)}\n{passage}", "en"), (111, f"{text(french)}\n{passage}", "fr"), (120, f"{text(english)} {leak}", "en")]
    rows += [(130, None, "en"), (131, "", None), (132, "12 345 !", "en")]
    docs = spark.createDataFrame([(k, x, lang, None if k % 7 == 0 else "s", len(x or "")) for k, x, lang in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", leak), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    before = spark.conf.get(corpus_pipeline.BATCH_SETTING)
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING) == before
    assert set(found) == {*range(60), 102, 110, 111}
    assert found[102].lang == "en"  # as predicted; it was null
    assert passage in found[110].text and passage not in found[111].text
    assert all(found[k].text == x for k, x, _ in rows if k in found and k != 111)
    assert all(r.n_tokens == len(r.token_ids) > 0 for r in found.values())
    assert docs.where(held_out()).count() > 5

    none = f"{tmp_path}/none"
    docs.limit(0).write.parquet(f"{none}/documents.parquet")
    spark.read.parquet(f"{tmp_path}/benchmark.parquet").write.parquet(f"{none}/benchmark.parquet")
    assert corpus_pipeline.run(spark, none).count() == 0
