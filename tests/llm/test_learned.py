"""Operators that learn from labelled rows: held-out accuracy, and exact checks of their parts."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from encore.llm import language, quality, urls
from encore.llm.tokens import load_encoding, rank_file
from encore.sources.tables import read_table

MULTI = "byte_bpe_multi_50k.tiktoken"


def test_language_of_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    model = language.learn_languages(docs.where(~language.held_out()), rank_file(MULTI))
    rows = docs.where(language.held_out()).select("lang", language.identify("text", model).alias("found")).collect()
    assert len(rows) > 100
    assert np.mean([r.lang == r.found.lang for r in rows]) > 0.98
    assert all(0 <= r.found.score <= 1 for r in rows)


def test_word_probability_sums_all_segmentations():
    ranks = rank_file(MULTI)
    encoding = load_encoding(ranks)
    share = np.random.default_rng(1).random((encoding.n_vocab, 2))
    share /= share.sum(0)
    pieces = {encoding.decode_single_token_bytes(i): share[i] for i in range(encoding.n_vocab)}

    def total(word: bytes) -> np.ndarray:
        sums = [np.ones(2, np.longdouble)]
        for end in range(1, len(word) + 1):
            sums.append(sum((sums[k] * pieces[word[k:end]] for k in range(end) if word[k:end] in pieces), np.zeros(2, np.longdouble)))
        return sums[-1]

    words = [b"the", "été".encode(), b"a", b"inter", b"zq", ("数据处理" * 7)[:27].encode(), b"internationalisation" * 40, b"the" * 11]
    got = language.LanguageModel(ranks, ["x", "y"], share).word_scores(words)
    assert np.allclose(got, np.array([np.log(total(b" " + x)) for x in words], float))


def test_long_pieces_count():
    """A word that is a piece of its own is as probable as that piece, if no other has any probability."""
    ranks = rank_file(MULTI)
    encoding = load_encoding(ranks)
    pieces = {encoding.decode_single_token_bytes(i): i for i in range(encoding.n_vocab)}
    words = [x for x in pieces if x[:1] == b" " and x[1:].isalpha() and len(x) > 10]
    for word in (min(words, key=len), max(words, key=len)):
        share = np.zeros((encoding.n_vocab, 1))
        share[pieces[word]] = 0.5
        assert np.allclose(language.LanguageModel(ranks, ["x"], share).word_scores([word[1:], b"a"])[0], np.log(0.5))


def test_language_of_odd_texts(spark):
    made = [(1, "the cat and the dog", "en"), (2, "le chat et la mer", "fr"), (3, None, "en"), (4, "ça", None), (5, "12 !? …", "en"), (6, "", "fr"), (7, "x" * 500, "en")]
    docs = spark.createDataFrame(made, "doc_id bigint, text string, lang string")
    model = language.learn_languages(docs, rank_file(MULTI))
    got = {r.doc_id: r.found for r in docs.select("doc_id", language.identify("text", model).alias("found")).collect()}
    assert got[1].lang == "en" and got[2].lang == "fr" and got[4].lang in ("en", "fr") and got[7].lang in ("en", "fr")
    assert all((got[k].lang, got[k].score) == ("und", 0.0) for k in (3, 5, 6))
    unlabelled = language.learn_languages(docs.where("lang is null"), rank_file(MULTI))
    assert {r[0].lang for r in docs.select(language.identify("text", unlabelled)).collect()} == {"und"}
    assert language.keep_identified(docs, rank_file(MULTI)).columns == docs.columns


def test_texts_stay_where_no_language_is_known(spark):
    made = [(1, "the cat", None), (2, "ça", None), (3, None, None), (4, "12 !?", None), (5, "", None), (6, "1\nпривет", None)]
    docs = spark.createDataFrame(made, "doc_id bigint, text string, lang string")
    assert {r.doc_id for r in language.keep_identified(docs, rank_file(MULTI)).collect()} == {1, 2, 6}
    out = next(k for k in range(100) if spark.range(k, k + 1).select(language.held_out("id")).first()[0])
    docs = spark.createDataFrame([(out, "the cat", "en"), (out, "42", "en")], docs.schema)
    assert [r.text for r in language.keep_identified(docs, rank_file(MULTI)).collect()] == ["the cat"]


def test_quality_of_held_out_documents(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    rows = quality.scored_documents(docs, labels.where(~out)).join(labels.where(out), "doc_id").collect()
    assert len(rows) > 80
    assert np.mean([r.kept == (r.quality == 1 and r.toxic != 1) for r in rows]) > 0.93
    assert np.mean([r.kept == (r.quality == 1) for r in rows if r.toxic != 1]) > 0.93
    assert np.mean([not r.kept for r in rows if r.toxic == 1]) > 0.7


def test_toxic_documents_in_plain_prose_are_bad(spark):
    """Documents made up here; the toxic ones differ from the others by one word only, and are labelled as of good quality."""
    text = "This is document {} about the {} weather of the day.\nIt has some plain words and ends well."
    docs = spark.createDataFrame([(k, text.format(k, "Nasty" if k % 4 == 0 else "sunny"), "s", "en") for k in range(400)], "doc_id bigint, text string, source string, lang string")
    labels = docs.where("doc_id < 200").selectExpr("doc_id", "1 as quality", "int(doc_id % 4 = 0) as toxic")
    assert all(r.kept == (r.doc_id % 4 != 0) for r in quality.scored_documents(docs, labels).collect())


def test_sites_with_few_labels_stay_near_the_prior(spark):
    groups = [("a", 1.0, 100, 90.0), ("b", 0.0, 100, 10.0), ("c", 0.0, 1, 1.0), ("d", 0.0, 0, 0.0)]
    frame = spark.createDataFrame([(x, n, good, 0.5) for x, _, n, good in groups], "site string, n bigint, good double, prior double")
    share = {r.site: r.share for r in quality.shrunk(frame, "share").collect()}
    assert share["a"] > 0.85 and share["b"] < 0.15 and 0.5 < share["c"] < 0.9 and share["d"] == 0.5


def test_quality_with_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "s", "en"), (2, "Some words.", "s", "en"), (None, "More words.", "s", None)], "doc_id bigint, text string, source string, lang string")
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    rows = quality.scored_documents(docs, none).collect()
    assert len(rows) == 4 and all(math.isclose(r.score, 0.5) and r.kept for r in rows)
    some = spark.createDataFrame([(2, 1, 0), (2, None, 0), (None, 0, 0), (1, 0, 1)], "doc_id bigint, quality int, toxic int")
    assert quality.scored_documents(docs, some).count() == 4
    assert quality.scored_documents(docs.limit(0), some).count() == 0


def pages(spark, found):
    return spark.createDataFrame([(k, x, "other", "x") for k, x in enumerate(found)], "page_id bigint, url string, rule string, host string")


def test_url_parts_and_the_longest_rule(spark):
    want = {
        "https://News.Example.ORG/es/5?x=1": ("news.example.org", "/es/5", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2#/es/": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://org?q=a://b/": ("org", "", None, "allow"),
        "a.com/fr/1": ("", "", None, "allow"),
        "http://É.com/fr/1": ("É.com", "/fr/1", "com/fr/", "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls_given = [*want, "http://example.org/en/12"]
    rows = urls.judged_urls(pages(spark, urls_given)).collect()
    assert len(rows) == len(urls_given)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == want[urls_given[r.page_id]]
    assert urls.judged_urls(pages(spark, urls_given).limit(0)).count() == 0


def test_templates_learn_from_the_rules_verdicts(spark):
    """Most pages of one host are blocked: its others are too, while those of a host without labels follow all."""
    made = [f"http://bad.com/de/{k}" for k in range(40)] + ["http://bad.com/en/1"] + [f"http://fine.com/fr/{k}" for k in range(60)] + ["http://fine.com/en/a/b/c/d", "http://new.net/"]
    got = {made[r.page_id]: r for r in urls.judged_urls(pages(spark, made)).collect()}
    assert got["http://bad.com/en/1"].verdict == "block"
    assert got["http://fine.com/en/a/b/c/d"].verdict == "allow"
    assert math.isclose(got["http://new.net/"].blocked_share, 0.4)


def test_deep_branches_are_told_apart(spark):
    rules = (("x.com/a/b/c/d/bad/e", "block"), ("x.com/a/b/c/d/good/e", "allow"))
    made = [f"http://x.com/a/b/c/d/{side}/e{name}" for side in ("bad", "good") for name in "pqrst" * 8]
    made += ["http://x.com/a/b/c/d/bad/other", "http://x.com/a/b/c/d/good/other", "http://x.com/" + "y/" * 30]
    got = {made[r.page_id]: r for r in urls.judged_urls(pages(spark, made), rules).collect()}
    assert got[made[-3]].verdict == "block" and got[made[-2]].verdict == "allow"
    assert got[made[-3]].template.startswith("/*/*/*/*/bad")  # an only branch is as good as any


def test_url_filter_runs_without_python(spark):
    plan = urls.judged_urls(pages(spark, ["http://a.com/fr/1"]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan
