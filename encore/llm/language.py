"""Language identification with unigram models over the pieces of a public vocabulary.

Each language has a probability for every piece of a byte-level vocabulary. A
word may be cut into pieces in many ways; its probability in a language is the
sum over all of them, which a forward pass over the word's bytes adds up. A text
gets the language in which its words are the most probable.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tokens import load_encoding, piece_encoder, rank_file
from encore.llm.words import find_words, run_hashes, text_slices
from encore.sources.tables import read_table

#: Words whose scores a worker remembers, and bytes that words are padded to when scored together; these bound its memory, not the result.
REMEMBERED, TOGETHER_BYTES = 400_000, 1 << 18
#: Bytes of a word after which its probabilities are scaled up, so that those of long words don't vanish.
SCALED_EVERY = 16
#: ASCII characters other than letters separate words.
NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
#: Marks, symbols and spaces beyond ASCII do so, too.
MARKS = r"[^\x00-\x7F\p{L}\p{M}]+"
UNKNOWN = "und"


@lru_cache(maxsize=2)
def vocabulary(ranks: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Hashes of the vocabulary's pieces in ascending order, their ids, a filter of the hashes' top 22 bits, and the longest piece's bytes."""
    encoding = load_encoding(ranks)
    pieces = [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
    sizes = np.array([len(x) for x in pieces])
    ends = np.cumsum(sizes)
    hashes = run_hashes(np.frombuffer(b"".join(pieces), np.uint8), ends - sizes, ends)
    order = np.argsort(hashes)
    present = np.zeros(1 << 22, bool)
    present[(hashes >> np.uint64(42)).astype(np.int64)] = True
    return hashes[order], order, present, int(sizes.max())


def spaced_words(texts: pa.Array) -> pa.Array:
    """Texts with a space for each stretch of punctuation beyond ASCII, which separates words as other punctuation does."""
    return pc.replace_substring_regex(texts, MARKS, " ")


class LanguageModel:
    """Scores texts in several languages. ``share[piece]`` holds the piece's probability in each of them."""

    def __init__(self, ranks: str, languages: list[str], share: np.ndarray):
        self.ranks, self.languages = ranks, languages
        self.share = np.append(share, np.zeros((1, len(languages))), 0)  # the last row: not a piece
        self.forget()

    def forget(self) -> None:
        self.hash, self.score = np.zeros(0, np.uint64), np.zeros((0, len(self.languages)))

    def __reduce__(self):
        return LanguageModel, (self.ranks, self.languages, self.share[:-1])

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Logarithm of each word's probability in each language, summed over all its segmentations."""
        scores = np.empty((len(words), len(self.languages)))
        order = sorted(range(len(words)), key=lambda k: -len(words[k]))
        while order:  # words of similar length together, the longest first
            n = max(1, TOGETHER_BYTES // (len(words[order[0]]) + 1))
            scores[order[:n]] = self.scores_together([b" " + words[k] for k in order[:n]])
            order = order[n:]
        return scores

    def scores_together(self, words: list[bytes]) -> np.ndarray:
        """The scores of words in order of length, the longest first."""
        hashes, ids, present, longest = vocabulary(self.ranks)
        sizes = np.array([len(x) for x in words])
        data = np.frombuffer(b"".join(words), np.uint8)
        start = np.cumsum(sizes) - sizes
        place = np.arange(len(data)) - np.repeat(start, sizes)  # of a byte in its word
        ending: list[list[tuple[int, np.ndarray]]] = [[] for _ in range(int(sizes[0]) + 1)]  # for each place, lengths of pieces that end there
        for length in range(1, min(longest, int(sizes[0])) + 1):
            at = np.flatnonzero(place >= length - 1)
            found = run_hashes(data, at - length + 1, at + 1)
            likely = present[(found >> np.uint64(42)).astype(np.int64)]
            at, found = at[likely], found[likely]
            rank = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            real = hashes[rank] == found
            if real.any():
                piece = np.full(len(data), len(self.share) - 1, np.int32)
                piece[at[real]] = ids[rank[real]]
                for end in np.unique(place[at[real]]).tolist():
                    ending[end + 1].append((length, piece))
        forward = np.zeros((int(sizes[0]) + 1, len(words), len(self.languages)))
        forward[0] = 1
        scale = np.zeros((len(words), len(self.languages)))
        for end in range(1, int(sizes[0]) + 1):
            n = int(np.searchsorted(-sizes, -end, "right"))  # words of this length or more come first
            for length, piece in ending[end]:
                forward[end, :n] += forward[end - length, :n] * self.share[piece[start[:n] + end - 1]]
            if end % SCALED_EVERY == 0:
                reached = forward[max(0, end + 1 - longest) : end + 1, :n]  # what later pieces go on from
                most = reached.max(0)
                most[most == 0] = 1
                scale[:n] += np.log(most)
                reached /= most
        return np.log(np.maximum(forward[sizes, np.arange(len(words))], 1e-300)) + scale

    def text_scores(self, texts: pa.Array) -> np.ndarray:
        """Summed word scores of each text in each language."""
        out = [np.zeros((0, len(self.languages)))]
        for _, _, data, bounds in text_slices(spaced_words(pc.utf8_lower(texts))):
            words = find_words(data, bounds, NO_LETTERS, lower=False)
            hashes, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
            if len(self.hash) + len(hashes) > REMEMBERED:
                self.forget()
            at = np.searchsorted(self.hash, hashes)
            new = np.ones(len(hashes), bool)
            new[at < len(self.hash)] = self.hash[at[at < len(self.hash)]] != hashes[at < len(self.hash)]
            if new.any():
                raw = data.tobytes()
                scores = self.word_scores([raw[a:b] for a, b in zip(words.start[first[new]].tolist(), words.end[first[new]].tolist(), strict=True)])
                self.hash, self.score = np.insert(self.hash, at[new], hashes[new]), np.insert(self.score, at[new], scores, 0)
            sums = np.zeros((len(which) + 1, len(self.languages)))
            np.cumsum(self.score[np.searchsorted(self.hash, hashes)[which]], 0, out=sums[1:])
            out.append(sums[words.first[1:]] - sums[words.first[:-1]])
        return np.concatenate(out)


def learn_languages(docs: DataFrame, ranks: str, rows_per_language: int = 2000) -> LanguageModel:
    """Piece probabilities of each language in column ``lang``.

    They are learned from about ``rows_per_language`` documents of each, chosen
    by a hash of doc_id, or all where there are fewer. Rows without text or
    language are not used.
    """
    docs = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    rates = {x.lang: rows_per_language / x["count"] for x in docs.groupBy("lang").count().collect()}
    if not rates:
        return LanguageModel(ranks, [], np.zeros((load_encoding(ranks).n_vocab, 0)))
    rate = F.create_map(*(F.lit(x) for pair in rates.items() for x in pair))[F.col("lang")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(ranks)
        for batch in batches:
            ids, sizes = encoder.encode(pc.utf8_lower(batch["text"]))
            languages = np.repeat(np.array(batch["lang"].to_pylist(), object), sizes)
            for language in set(batch["lang"].to_pylist()):
                found, n = np.unique(ids[languages == language], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [language] * len(found), "piece": found.astype(np.int32), "n": n}, pa.schema([("lang", pa.string()), ("piece", pa.int32()), ("n", pa.int64())]))

    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < rate * (1 << 20))
    counts = chosen.select("text", "lang").mapInArrow(count, "lang string, piece int, n bigint").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rates)
    share = np.full((load_encoding(ranks).n_vocab, len(languages)), 0.1)
    share[counts["piece"], [languages.index(x) for x in counts["lang"]]] += counts["n"]
    return LanguageModel(ranks, languages, share / share.sum(0))


def identify(text: Column | str, model: LanguageModel) -> Column:
    """The most probable language of a whole text (``lang``) and its probability among all (``score``).

    A text that is null or has no letter gets ``und`` and score 0, as does
    every text where no language was learned. Ties go to the first language in
    alphabetical order.
    """
    models = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def best(texts: pa.Array) -> pa.Array:
        model = models.value
        scores = model.text_scores(texts)
        known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False) & (scores.shape[1] > 0)
        if not scores.shape[1]:
            scores = np.zeros((len(texts), 1))
        chances = np.exp(scores - scores.max(1, keepdims=True)) if len(scores) else scores
        names = np.array([*model.languages, UNKNOWN], object)[np.where(known, scores.argmax(1) if len(scores) else 0, -1)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(known, 1 / chances.sum(1), 0.0))], ["lang", "score"])

    return best.asNondeterministic()(text)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is kept from learning: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def keep_identified(docs: DataFrame, ranks: str, wanted: Sequence[str] | None = None, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is in a ``wanted`` language, by default any that was learned; ``lang`` becomes that language.

    Texts without a letter go, and so do those whose language is less probable
    than ``least_score``. Where no language could be learned, all texts with a
    letter stay as they are. An empty table gives an empty one.
    """
    found = "language_of_text"
    model = learn_languages(docs.where(~held_out()), ranks)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = F.col(found).lang.isin([x for x in model.languages if wanted is None or x in wanted])
    kept = docs.withColumn(found, identify("text", model)).where(known & (F.col(found).score >= least_score))
    return kept.withColumn("lang", F.col(found).lang).drop(found)


def run_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = read_table(spark, root, "documents")
    model = learn_languages(docs.where(~held_out()), rank_file("byte_bpe_multi_50k.tiktoken"))
    return docs.select("doc_id", held_out().alias("held_out"), identify("text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
