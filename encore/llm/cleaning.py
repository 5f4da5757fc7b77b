"""Line-first text cleaning and the counts that judge a whole text.

Every line is judged by itself: menus (many short items between separators, or
nothing but capitalised words), long lines without any punctuation, lines full of
symbols, shouting, and boilerplate phrases go, as do repeats of an earlier line.
A document is kept if enough of its words are left, and if it is long enough and
does not mostly repeat itself.

That a line recurs in many documents says nothing against it here: quotations and
common sentences do so too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.words import find_words, mix, text_slices, window_hashes
from encore.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
WIDE_MARKS = "…。、，！？：；"
#: Phrases of licence, consent and subscription lines, in English, German, French and Spanish.
BOILERPLATE = (
    "all rights reserved",
    "licensed under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "sign up for our",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "lizenziert unter",
    "allgemeine geschäftsbedingungen",
    "nutzungsbedingungen",
    "datenschutzerklärung",
    "verwendet cookies",
    "verwenden cookies",
    "aktivieren sie javascript",
    "newsletter abonnieren",
    "tous droits réservés",
    "sous licence",
    "conditions d'utilisation",
    "mentions légales",
    "politique de confidentialité",
    "utilise des cookies",
    "utilisons des cookies",
    "activer javascript",
    "notre newsletter",
    "todos los derechos reservados",
    "bajo la licencia",
    "bajo licencia",
    "términos de uso",
    "condiciones de uso",
    "aviso legal",
    "política de privacidad",
    "utiliza cookies",
    "utilizamos cookies",
    "habilite javascript",
    "nuestro boletín",
)
#: Links that stand alone on a line, in the same languages. Within a sentence they are ordinary words.
LINKS = (
    "read more",
    "back to top",
    "log in",
    "sign in",
    "weiterlesen",
    "mehr lesen",
    "nach oben",
    "anmelden",
    "lire la suite",
    "haut de page",
    "se connecter",
    "leer más",
    "volver arriba",
    "iniciar sesión",
)
#: A boilerplate phrase fails lines of at most so many words; in longer ones it may be the subject.
BOILERPLATE_WORDS = 30
LINK_WORDS = max(len(x.split()) for x in LINKS) + 1
#: Signs around a link.
LINK_SIGNS = " \t\r.:>\u00bb\u203a\u2192\u2026".encode()
#: Lines of so many words and more have some punctuation if they are text.
UNPUNCTUATED_WORDS = 20
#: Lines of so many words and more, all capitalised and without punctuation, are menus rather than headings.
MENU_WORDS = 4
#: Shares of a line's words above which it fails.
SYMBOL_SHARE, SEPARATOR_SHARE, SHOUTED_SHARE = 0.3, 0.2, 0.5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kept_words")


def marks(data: np.ndarray, wanted: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(wanted)] = True
    return table[data]


def wide_marks(data: np.ndarray) -> np.ndarray:
    """Last bytes of punctuation outside ASCII: the ellipsis and the full-width signs of Chinese and Japanese."""
    found = np.zeros(len(data), bool)
    for sign in WIDE_MARKS:
        a, b, c = sign.encode()
        found[2:] |= (data[2:] == c) & (data[1:-1] == b) & (data[:-2] == a)
    return found


def accented_capital(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a capital letter from À to Þ begins at each position."""
    following = data[np.minimum(at + 1, len(data) - 1)]
    return (data[at] == 0xC3) & (following >= 0x80) & (following <= 0x9E) & (following != 0x97)


def sums(flags: np.ndarray) -> np.ndarray:
    """Running totals, so that ``t[b] - t[a]`` counts the flags from a to b."""
    return np.append(0, np.cumsum(flags, dtype=np.int64))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    before, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, before


def found_in(data: bytes, phrases: tuple[str, ...]) -> Iterator[int]:
    """Where each of the phrases occurs."""
    for phrase in phrases:
        wanted, at = phrase.encode(), -1
        while (at := data.find(wanted, at + 1)) >= 0:
            yield at


def judge_lines(data: np.ndarray, bounds: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each text; then text, bytes and verdict of each line that has a word."""
    words = find_words(data, bounds, lower=False)
    lines = find_words(data, bounds, b"\n", lower=False)
    first = np.searchsorted(words.start, lines.start)
    n = np.searchsorted(words.start, lines.end) - first
    full = n > 0
    start, end, first, n, text = lines.start[full], lines.end[full], first[full], n[full], lines.text_of_word[full]
    _, again = repeated(mix(lines.hash[full] + text.astype(np.uint64)))

    of_word = words.text_of_word
    windows = window_hashes(words.hash, 3)
    inside = of_word[2:] == of_word[:-2] if len(of_word) > 2 else np.zeros(0, bool)
    twice, _ = repeated(mix(windows[inside] + of_word[:-2][inside].astype(np.uint64)) if len(inside) else windows)
    found = np.zeros(len(of_word) + 2, bool)
    for k in range(3):
        found[np.flatnonzero(inside)[twice] + k] = True

    blank, symbol, bar = marks(data, b" \t\n\v\f\r"), marks(data, SYMBOLS), marks(data, b"|")
    upper, letter = marks(data, bytes(range(65, 91))), marks(data, bytes([*range(65, 91), *range(97, 123)]))
    symbols, bars, uppers, letters = sums(symbol), sums(bar), sums(upper), sums(letter)
    odd_words = sums(symbols[words.end] > symbols[words.start])
    a, b = uppers[words.end] - uppers[words.start], letters[words.end] - letters[words.start]
    shouted = sums((a == b) & (a > 1))
    last = first + n
    fails = again | (odd_words[last] - odd_words[first] > SYMBOL_SHARE * n) | (bars[end] - bars[start] > SEPARATOR_SHARE * n) | ((shouted[last] - shouted[first] > SHOUTED_SHARE * n) & (n > 3))
    points = sums(marks(data, b".,;:!?") | wide_marks(data))
    no_points = points[end] == points[start]
    capitals = sums(upper[words.start] | accented_capital(data, words.start))
    fails |= no_points & ((n >= UNPUNCTUATED_WORDS) | ((n >= MENU_WORDS) & (capitals[last] - capitals[first] == n)))

    lowered = data.tobytes().lower()
    at = np.searchsorted(start, np.fromiter(found_in(lowered, BOILERPLATE), np.int64), "right") - 1
    fails[at[(at >= 0) & (n[at] <= BOILERPLATE_WORDS)]] = True
    links = {x.encode() for x in LINKS}
    for k in np.flatnonzero(n <= LINK_WORDS).tolist():
        if lowered[start[k] : end[k]].strip(LINK_SIGNS) in links:
            fails[k] = True

    def per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        total = sums(flags)
        return total[edges[1:]] - total[edges[:-1]]

    texts = len(bounds) - 1
    counts = {
        "n_words": np.diff(words.first),
        "word_chars": per_text(~blank & (data & 0xC0 != 0x80), bounds),
        "n_symbols": per_text(symbol, bounds),
        "n_dup_lines": np.bincount(text, again, texts).astype(np.int64),
        "n_repeat_words": per_text(found[: len(of_word)], words.first),
        "kept_words": np.bincount(text, n * ~fails, texts).astype(np.int64),
    }
    return counts, text, np.stack([start, end], 1), ~fails


def clean_text(text: Column | str, with_text: bool = True) -> Column:
    """Counts of a whole text, and the text of its passing lines (``clean``) unless that is not asked for.

    ``n_words`` and ``word_chars``: words and their characters; ``n_symbols``:
    characters like ``#`` or ``|``; ``n_dup_lines``: lines with a word that
    equal an earlier one; ``n_repeat_words``: words in windows of three words
    that occur twice or more; ``kept_words``: words of the lines that pass. A
    null text counts as empty. A text whose lines all pass is returned as it is.
    """
    names = COUNTS + ("clean",) * with_text

    @F.arrow_udf(", ".join(f"{x}: {'string' if x == 'clean' else 'bigint'}" for x in names).join(("struct<", ">")))
    def clean(texts: pa.Array) -> pa.Array:
        parts: dict[str, list] = {x: [np.zeros(0, np.int64)] for x in COUNTS}
        cleaned: list[str] = []
        for _, _, data, bounds in text_slices(texts):
            counts, owner, lines, good = judge_lines(data, bounds)
            for name in COUNTS:
                parts[name].append(counts[name])
            if with_text:
                raw, first, whole = data.tobytes(), np.searchsorted(owner, np.arange(len(bounds))), sums(~good)
                for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
                    if whole[b] == whole[a]:
                        cleaned.append(raw[bounds[k] : bounds[k + 1]].decode())
                    else:
                        cleaned.append(b"\n".join(raw[x:y] for x, y in lines[a:b][good[a:b]].tolist()).decode())
        columns = [pa.array(np.concatenate(parts[x]), pa.int64()) for x in COUNTS]
        return pa.StructArray.from_arrays([*columns, pa.array(cleaned, pa.string())] if with_text else columns, list(names))

    return clean.asNondeterministic()(text)


def judged_documents(docs: DataFrame, least_left: float = 0.6, with_text: bool = True) -> DataFrame:
    """Per document the counts of ``clean_text``, its clean text, and whether it is ``kept``.

    ``base_failed`` marks documents of fewer than 50 words and those with more
    than half of their words in repeated windows. The others are kept if at
    least ``least_left`` of their words are in passing lines. Repeated rows give
    repeated rows.
    """
    found = docs.select("doc_id", clean_text("text", with_text).alias("found")).select("doc_id", "found.*")
    return found.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("kept_words") >= least_left * F.col("n_words"))
    )


def run_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word, symbol and repetition counts, and whether line cleaning keeps it."""
    return judged_documents(read_table(spark, root, "documents"), with_text=False).drop("kept_words")
