"""Operators that look at one text at a time, against plain Python on small rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from encore.llm import cleaning, decontamination, extraction, packing, tokens
from encore.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
PIECES = ["a", "bc", " ", "  ", "\n", "\t", "'s", "'", "1", "é", "　", "!", "\x1c", "\x85", "\xa0", "Hello", "中", "”", "#", "|", "to be", "."]


def odd_texts(n: int, most: int = 40) -> list[str | None]:
    draw = random.Random(7)
    made = ["".join(draw.choices(PIECES, k=draw.randint(1, most))) for _ in range(n)]
    return [None, "", " ", "\n\n", "x", *made, "la " * 3000, "y" * 5000, made[0]]


def frame(spark, texts, extra: str = "n_words"):
    """Texts with ids, and a column whose name an operator could use itself."""
    return spark.createDataFrame([(i, x, "kept") for i, x in enumerate(texts)], f"doc_id bigint, text string, {extra} string")


def test_token_ids_equal_those_of_the_library_and_decode_to_the_text(spark):
    ranks = tokens.rank_file()
    encoding = tokens.load_encoding(ranks)
    texts = odd_texts(400)
    rows = tokens.encoded_documents(frame(spark, texts, "token_ids"), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.token_ids == encoding.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_encoding_no_rows(spark):
    assert tokens.encoded_documents(frame(spark, []), tokens.rank_file()).count() == 0


@pytest.mark.parametrize("length", [7, 64])
def test_packed_sequences_hold_every_token_once(spark, length):
    ranks = tokens.rank_file()
    texts = odd_texts(150)
    rows = packing.packed_sequences(frame(spark, texts, "token_ids"), ranks, length, pad=-1).collect()
    found: dict[int, list[tuple[int, list[int]]]] = {}
    for row in rows:
        assert len(row.token_ids) == len(row.position_ids) == length
        assert row.cu_seqlens[0] == 0 and len(row.cu_seqlens) == len(row.doc_ids) + 1 == len(row.doc_starts) + 1
        for k, doc in enumerate(row.doc_ids):
            a, b = row.cu_seqlens[k : k + 2]
            assert row.position_ids[a:b] == list(range(b - a))
            found.setdefault(doc, []).append((row.doc_starts[k], row.token_ids[a:b]))
        assert set(row.token_ids[row.cu_seqlens[-1] :]) <= {-1}
    encode = tokens.load_encoding(ranks).encode_ordinary
    for i, text in enumerate(texts):
        assert [x for _, part in sorted(found.get(i, [])) for x in part] == encode(text or "")


def test_best_fit_uses_the_tightest_open_sequence():
    import numpy as np

    draw = random.Random(3)
    sizes = np.array([draw.randint(1, 50) for _ in range(300)])
    sequence, offset, n = packing.best_fit(sizes, 50)
    free: list[int] = []
    for size in sorted(sizes.tolist(), reverse=True):
        fits = [x for x in free if x >= size]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else 50) - size)
    assert n == len(free)
    for k in range(n):
        parts = sorted((offset[i], offset[i] + sizes[i]) for i in np.flatnonzero(sequence == k))
        assert parts[0][0] == 0 and parts[-1][1] <= 50 and all(a[1] == b[0] for a, b in zip(parts, parts[1:]))


def plain_hits(text: str | None, items: list[tuple[int | None, str | None]], size: int = 10):
    def words(x):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))

    own, hit, names = words(text), set(), set()
    for name, item in items:
        other = words(item)
        for at in range(max(1, len(other) - size + 1) if other else 0):
            window = other[at : at + size]
            for k in range(len(own) - len(window) + 1):
                if own[k : k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    names |= {str(name)} if name is not None else set()
    return len(own), len(hit), sorted(names)


@pytest.mark.parametrize("pass_chars", [10_000_000, 300])
def test_benchmark_hits_equal_a_plain_search(spark, monkeypatch, pass_chars):
    monkeypatch.setattr(decontamination, "PASS_CHARS", pass_chars)
    draw = random.Random(5)
    vocabulary = ["the", "a", "É1", "x9", "of", "sum"]
    items = [(k, " ".join(draw.choices(vocabulary, k=draw.choice([1, 4, 9, 10, 11, 25])))) for k in range(2, 14)]
    items += [(1, None), (0, " -- "), (None, "no id of this one"), items[3], (10, "Entirely; different words")]
    texts = [None, "", "no id, of THIS one!", " ".join(vocabulary), *(" ".join(draw.choices(vocabulary, k=60)) for _ in range(20))]
    texts += [f"{draw.choice(texts[4:])} ... {items[k][1].upper()}, {draw.choice(texts[4:])}" for k in range(10)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = decontamination.benchmark_hits(frame(spark, texts, "items"), benchmark, column="found").collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.found.n_words, row.found.n_hit, row.found["items"]) == plain_hits(texts[row.doc_id], items), texts[row.doc_id]


def test_no_benchmark_hits_nothing(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    docs = frame(spark, ["a b c", None])
    assert decontamination.remove_contaminated(docs, none).columns == docs.columns
    assert decontamination.remove_contaminated(docs, none).count() == 2


def plain_counts(text: str | None):
    text = text or ""
    words, seen, doubles = re.findall(WORD, text), set(), 0
    for line in text.split("\n"):
        if re.search(WORD, line):
            doubles += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(x in "#*$%&|<>" for x in text), doubles, len(inside)


def test_text_counts_equal_plain_ones(spark):
    texts = odd_texts(400, 80)
    rows = cleaning.judged_documents(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain_counts(texts[row.doc_id])


def test_lines_are_judged_one_by_one(spark):
    good = "This line has a few plain words and ends well."
    text = "\n".join([good, "Home | News | Shop | Help", "WORDS IN CAPITALS ALL OVER", good, "all rights reserved", "### *** $$$ what", "", "Another good line."])
    row = cleaning.judged_documents(frame(spark, [text])).first()
    assert row.clean == f"{good}\nAnother good line."
    assert row.base_failed and not row.kept
    draw = random.Random(2)
    long = "\n".join(" ".join(f"word{draw.randrange(5000)}" for _ in range(12)) + "." for _ in range(20))
    row = cleaning.judged_documents(frame(spark, [long])).first()
    assert row.kept and row.clean == long


def test_boilerplate_menus_and_lines_without_punctuation():
    from encore.llm.words import text_slices

    bad = [
        "Tous droits réservés", "© 2020 Alle Rechte vorbehalten.", "Todos los derechos reservados", "Home News Shop Contact Login", "Accueil École Actualités Contact",
        "read more", "Leer más »", "> Weiterlesen", "Diese Seite verwendet Cookies, um besser zu werden.", "cheap shoes " * 10,
    ]
    good = [
        "I read more books than anyone.", "The Great Wall", "Neue Wege für Berlin", "Home News Shop Contact Login.", "a line of a text that was wrapped at eighty characters goes on below",
        "In the end, " + "all of these words are part of one sentence " * 4, "我们今天去学校。", "word " * 40 + "The terms of use, as a subject, are fine.", "À",
    ]
    texts = pa.array([x for pair in zip(bad, good, strict=False) for x in pair] + bad[len(good):])
    for size in (1, 1 << 20):
        passing = []
        for first, _, data, bounds in text_slices(texts, size):
            _, owner, _, fine = cleaning.judge_lines(data, bounds)
            passing += [texts[first + k].as_py() for k in owner[fine].tolist()]
        assert passing == good


PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var t="</p>";</script></head><body class="has-sidebar">
<nav><ul><li><a href="/x">Menu</a></li></ul></nav><div class="ad">Buy<div>now</div></div>
<article><h1>Head &amp; line</h1><p>One<b>two</b>  three<br>four<p>5 &lt; 6<aside>no</aside>
<form><input name=q>Find</form><p>end</p><section class="comments"><article><p>Nice!</article></section></article>
<footer>&copy; nobody</footer></body></html>"""


def test_main_text_leaves_the_page_s_other_parts(spark):
    made = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "just text"), (5, "u", "<p>" * 2000 + "deep"), (1, "u", PAGE), (6, "u", "<article><p>cut of")]
    rows = extraction.extracted_pages(spark.createDataFrame([(*x, "other") for x in made], "page_id bigint, url string, html string, text string")).collect()
    want = {1: "Head & line Onetwo three four 5 < 6 end", 2: "", 3: "", 4: "just text", 5: "deep", 6: "cut of"}
    assert sorted((r.page_id, r.text, r.n_chars) for r in rows) == sorted((x[0], want[x[0]], len(want[x[0]])) for x in made)


def test_main_text_without_an_article_element():
    story = "".join(f"<p>{'Some words of the story. ' * 5}</p>" for _ in range(4))
    page = f"<div id='top'><a href=a>One</a></div><div><h1>Title</h1>{story}</div><div class='menu'>a</div><div><a href=b>Two</a></div>"
    text = extraction.main_text(page)
    assert text.startswith("Title Some words") and text.endswith("story.") and "One" not in text and "Two" not in text


def test_main_text_inside_marked_elements():
    """Layout wrappers and articles whose class names a sidebar or comments keep the story; real sidebars still go."""
    story = "".join(f"<p>{'Some words of the story. ' * 5}</p>" for _ in range(4))
    words = " ".join(["Some words of the story."] * 20)
    side = "<div class='sidebar'><p>Other things</p></div>"
    for page in (
        f"<div class='content-sidebar-wrap'><main class='content'><article class='post comments-open'>{story}</article></main>{side}</div>",
        f"<div class='has-sidebar'><article><p>Short.</p></article>{side}</div>",
        f"<div class='has-sidebar'><div>{story}</div>{side}</div>",
        f"<div class='related'><article><p>Other</p></article></div><main class='has-sidebar'>{story}</main>",
        "<aside><article><p>Other</p></article></aside><div class='has-sidebar'><article><p>Short.</p></article></div><div>Some words of another part</div>",
        f"<article><img class='share-icon'>{story}</article><article class='related'><p>Other</p></article>",
    ):
        assert extraction.main_text(page) == ("Short." if "Short" in page else words)


@pytest.mark.parametrize(
    ("part", "text"),
    [
        ("<figure><img src=a><figcaption>A bridge at night.</figcaption></figure>", "A bridge at night."),
        ("<p>So <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds.</p>", "So x=1 holds."),
        ("<h2 class='section-header'>Second part</h2>", "Second part"),
        ("<h2 class='header'>Third part</h2>", "Third part"),
        ("<p class='related-work'>Others did this before.</p>", "Others did this before."),
        ("<p><a href=x>The whole announcement of the story</a> is online.</p>", "The whole announcement of the story is online."),
        ("<p class='ad'>Buy now</p>", ""),
        ("<div class='ad-banner'>Buy now</div>", ""),
        ("<ul class='main-menu'><li><a href=x>Start</a></li></ul>", ""),
    ],
)
def test_parts_of_the_main_text(part, text):
    words = " ".join(["Some words of the story."] * 10)
    story = f"<p>{words[:124]}</p>"
    for page in (f"<header>Site name</header><article>{story}{part}{story}</article>", f"<div class='page-header'>Site name</div><div>{story}{part}{story}</div>"):
        assert extraction.main_text(page) == " ".join(x for x in (words[:124], text, words[:124]) if x)


def test_headline_in_the_header_of_an_article():
    page = "<header><h1>Site</h1></header><article><header><h1>The <a href=x>headline</a></h1><p>By A. Writer</p><nav>Top</nav></header><p>Text.</p></article>"
    assert extraction.main_text(page) == "The headline Text."


def test_main_text_keeps_short_lines_at_its_end():
    story = "".join(f"<p>{'Some words of the story. ' * 5}</p>" for _ in range(4))
    closing = [f"Line {k}" for k in range(9)]
    page = f"<div>{story}{''.join(f'<p>{x}</p>' for x in closing)}</div><div class='menu'>a</div>" + "<p>Other</p>" * 5
    assert extraction.main_text(page).endswith("story. " + " ".join(closing))


def test_articles_of_the_given_pages(spark, sf0001):
    import html

    for page in extraction.extracted_pages(read_table(spark, sf0001, "pages")).join(read_table(spark, sf0001, "pages"), "page_id").collect():
        inner = re.search("<article>(.*)</article>", page.html, re.S)[1]
        blocks = (html.unescape(re.sub("</?b>", "", x)).split() for x in re.split("</?(?:p|h1|br)>", inner))
        assert page.text == " ".join(" ".join(x) for x in blocks if x)


def test_text_slices_cover_each_row():
    from encore.llm.words import text_slices

    texts = pa.array(["aé", None, "", "b" * 50, "c"])[1:]
    for slice_bytes in (1, 10, 1000):
        parts = [(a, z, data.tobytes(), bounds.tolist()) for a, z, data, bounds in text_slices(texts, slice_bytes)]
        assert [k for a, z, _, _ in parts for k in range(a, z)] == [0, 1, 2, 3]
        assert b"".join(x[2] for x in parts) == b"b" * 50 + b"c"


def test_columns_keep_their_functions_pure(spark):
    """An operator's column works beside a column of the same name as its own fields."""
    docs = frame(spark, ["Some text here."], "counts")
    assert docs.select("counts", cleaning.clean_text("text").alias("found")).select("counts", F.col("found.clean")).first()[1] == "Some text here."
