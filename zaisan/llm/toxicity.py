"""Toxic texts by compression distance.

Two zstandard dictionaries are built from labelled texts, one of the words that set
toxic texts apart and one of the words that are common in ordinary texts.  Each word of a text
is compressed with both; the more completely the first one covers it, the more it
speaks for toxicity.  Parts of toxic words can be common in ordinary texts, so a word
that is only partly covered counts as its own kind.  How much each kind says, and how
the words of a text add up to a score between 0 and 1, is calibrated on labelled texts
that the dictionaries have not seen.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from zaisan.llm.batches import map_texts

#: Both dictionaries end with this phrase and every word stands between two of them, so
#: that a window is always stored in compressed form and a single match already shows.
CARRIER = b"<window text follows>"
COVERED = 10  # a word covered but for n bytes is of kind COVERED - n, but at least 1; others are of kind 0
RATIO = 15  # how many times more common a word must be in its class
GAIN = 15  # how significantly so: the likelihood ratio of about one chance in 10,000
COMMON = 0.1  # share of ordinary texts that hold a common word
KNOWN = 200_000  # words remembered with their kind
PUNCTUATION = string.punctuation.encode()


def line_of(text: str | None) -> bytes:
    return b" ".join((text or "").lower().encode("utf-8", "surrogatepass").split())


def contexts(lines: list[bytes]) -> dict[bytes, int]:
    """For each word, in how many texts and after how many different words it stands, whichever is less.

    Unlike a plain count, this grows neither with copies of a text nor with a
    long text that repeats its words.
    """
    seen, texts = defaultdict(set), Counter()
    for line in lines:
        words = [w.strip(PUNCTUATION) for w in line.split()]
        texts.update(set(words))
        for before, word in zip([b"", *words], words):
            seen[word].add(before)
    return {w: min(n, len(seen[w])) for w, n in texts.items()}


def distinctive(own: list[bytes], other: list[bytes]) -> dict[bytes, int]:
    """The words significantly more common in ``own`` texts, with their counts."""
    n, m = len(own), len(other)
    ours, theirs, found = contexts(own), contexts(other), {}
    for word, a in ours.items():
        b = theirs.get(word, 0)
        if a < 3 or len(word) < 4 or a * m < RATIO * (b + 0.5) * n:
            continue
        mean = (a + b) / (n + m)
        gain = 2 * (a * np.log(a / n / mean) + (b * np.log(b / m / mean) if b else 0))
        if gain > GAIN:
            found[word] = a
    return found


def common(lines: list[bytes]) -> dict[bytes, int]:
    """The words that at least one in ten of the texts holds, with their counts."""
    return {w: n for w, n in contexts(lines).items() if len(w) >= 4 and n >= max(3, COMMON * len(lines))}


def listing(words: dict[bytes, int]) -> bytes:
    """Dictionary content: all words, the most common last."""
    return b" " + b" ".join(w for _, w in sorted((n, w) for w, n in words.items())) + b" " if words else b""


class ToxicityModel:
    """Scores texts with two dictionaries and calibrated weights."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        # With as much room behind the words as twice their space, a power of two, they all lie between that
        # distance and twice as far back, where a reference to any of them takes equally many bits.
        space = max(4096, 1 << max(len(toxic), len(ordinary)).bit_length())
        self.contents = [c.rjust(space, b"\0") + bytes(2 * space) + CARRIER for c in (toxic, ordinary)]
        self.weights = np.zeros(COVERED + 1)
        self.curve = np.array([0.0, 0.0, 0.0])
        self._open()
        self.whole = max((self._sizes(w)[0] for w in toxic.split()), default=0)  # size of a word covered completely

    def _open(self) -> None:
        self.by, self.known = [], {}
        for content in self.contents:
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            rules = zstandard.ZstdCompressionParameters.from_level(
                3, source_size=4 * len(CARRIER), dict_size=len(content), min_match=4, search_log=8,
                strategy=zstandard.STRATEGY_LAZY, write_content_size=False, write_dict_id=False)
            words.precompute_compress(compression_params=rules)
            self.by.append(zstandard.ZstdCompressor(dict_data=words, compression_params=rules).compress)

    def _sizes(self, word: bytes) -> list[int]:
        """Bytes that a word takes with either dictionary."""
        return [len(compress(CARRIER + b" " + word + b" " + CARRIER)) for compress in self.by]

    def _kind(self, word: bytes) -> int:
        toxic, ordinary = self._sizes(word.strip(PUNCTUATION))
        return 0 if toxic >= ordinary else max(1, COVERED - max(0, toxic - self.whole))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("by", "known")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self._open()

    def kinds(self, text: str | None) -> np.ndarray:
        """How many of the text's words are of each kind."""
        counts = np.zeros(COVERED + 1, np.int64)
        for word, n in Counter(line_of(text).split()).items():
            kind = self.known.get(word)
            if kind is None:
                if len(self.known) >= KNOWN:
                    self.known.clear()
                kind = self._kind(word)
                if len(word) <= 64:
                    self.known[word] = kind
            counts[kind] += n
        return counts

    def _evidence(self, counts: np.ndarray) -> np.ndarray:
        """Evidence for toxicity, damped, and the logarithm of the number of words."""
        return np.stack([np.ones(len(counts)), np.log1p(counts @ self.weights), np.log1p(counts.sum(1))], 1)

    def calibrate(self, counts: np.ndarray, labels: np.ndarray) -> None:
        """Fits the weight of each kind of word and the curve from evidence to score."""
        seen = [counts[labels == k].sum(0) for k in (1, 0)]
        both, share = seen[0] + seen[1], seen[0].sum() / counts.sum()
        # Five more words as expected by chance keep rare kinds from saying much.
        weights = np.log((seen[0] + 5) / (both * share + 5)) - np.log((seen[1] + 5) / (both * (1 - share) + 5))
        weights[0] = 0  # what compresses no better says nothing for toxicity
        self.weights = np.maximum.accumulate(np.maximum(weights, 0))
        x, curve = self._evidence(counts), np.zeros(3)
        for _ in range(30):  # Newton's method for a lightly bound logistic regression
            p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
            slope = x.T @ (labels - p) - 0.1 * curve
            bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
            curve = curve + np.linalg.solve(bend, slope)
        self.curve = curve

    def score(self, text: str | None) -> float:
        """Between 0 and 1; higher means that the label 1 is likelier."""
        x = self._evidence(self.kinds(text)[None])
        return float(1 / (1 + np.exp(-np.clip(x @ self.curve, -30, 30)))[0])


def draw(column: str) -> Column:
    """A number from 0 to 1 that depends on the column's value alone."""
    return F.shiftrightunsigned(F.xxhash64(column), 11) / float(1 << 53)


def drawn(rows: DataFrame, by: str, per_class: int) -> tuple[DataFrame, dict[int, float]]:
    """About ``per_class`` rows of each label, drawn by the hash of a column, and the share that this is."""
    share = {r["label"]: min(1.0, per_class / r["count"]) for r in rows.groupBy("label").count().collect()}
    limit = F.when(F.col("label") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0))
    return rows.where(draw(by) < limit), share


def learn_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                   per_class: int = 3000) -> ToxicityModel:
    """Learns from about ``per_class`` whole texts of each label, chosen by a hash of their content.

    Rows with a null text or label are left out.  Without both labels, or
    without any word that sets toxic texts apart, all texts get one low score.
    """
    rows, share = drawn(
        labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
        .where("text is not null and label in (0, 1)"), "text", per_class)
    return _model(rows, share)


def learn_from_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "toxic", per_class: int = 3000) -> ToxicityModel:
    """As :func:`learn_toxicity`, with the labels in a table of their own.

    The documents to learn from are chosen among the labels, so only their texts
    leave the scan of ``docs``.  An id labelled both ways counts as toxic; of
    several texts with one id the first in order counts.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")) \
        .where("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    chosen, share = drawn(marks, "id", per_class)
    # About twice per_class ids, however many labels there are: small enough to broadcast.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null") \
        .join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    return _model(rows, share)


def _model(rows: DataFrame, share: dict[int, float]) -> ToxicityModel:
    found = rows.select("text", "label").toPandas().sort_values(["label", "text"], kind="stable")
    lines, labels = [line_of(t) for t in found["text"]], found["label"].to_numpy()
    fold = np.arange(len(lines)) // 8 % 2  # neighbours in order of text are often copies; keep them together

    def build(use: np.ndarray) -> ToxicityModel:
        bad, good = ([lines[i] for i in np.flatnonzero(use & (labels == k))] for k in (1, 0))
        words = distinctive(bad, good)
        usual = {w: n for w, n in common(good).items() if w not in words}
        return ToxicityModel(listing(words), listing(usual))

    model = build(np.ones(len(lines), bool))
    if len(set(labels)) == 2:
        counts = np.zeros((len(lines), COVERED + 1))
        for k in (0, 1):
            other = build(fold != k)
            for i in np.flatnonzero(fold == k):
                counts[i] = other.kinds(found["text"].iloc[i])
        model.calibrate(counts, labels)
        # The classes were drawn at different rates; put their true odds back.
        model.curve[0] += np.log(max(share[0], 1e-9) / share[1])
    else:
        model.curve[0] = -5.0
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity of every whole text: ``(doc_id, score)``.

    Null and empty texts get the score of a text without evidence; repeated rows
    stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, id_col, text_col, [StructField("score", DoubleType())],
                     lambda: lambda text: (shared.value.score(text),))


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns; null texts stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def accepted(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) < threshold for t in texts], dtype=bool)

    return docs.where(accepted(F.col(text_col)))
