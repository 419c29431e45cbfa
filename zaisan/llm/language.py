"""Languages of a text as a mixture: how much of it is in which language.

The n-grams of a text are drawn from an unknown mixture of the learned languages.
Expectation-maximisation finds the proportions that make them most likely, and a
language stays in the set only if it raises the likelihood by more than a penalty
that grows with the logarithm of the text's length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from zaisan.llm.batches import map_texts

BUCKETS = 1 << 16
UNKNOWN = "und"
#: How far the mean log-likelihood of a text's trigrams may lie below the usual one, and how much
#: further for a single trigram.  Texts of the learned languages stay within 3, those of others are beyond 7.
LOOSE, LOOSER = 5.0, 10.0
#: ASCII letters and all bytes of longer characters stay; everything else is a gap.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def grams(text: str) -> np.ndarray:
    """Hashed byte trigrams of a lower-cased text, without those that hold no letter."""
    line = b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(LETTERS).split())
    data = np.frombuffer(b" " + line + b" ", np.uint8).astype(np.uint32)
    codes = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    return (codes * np.uint32(2654435761)) >> np.uint32(16)


class LanguageModel:
    """Learned trigram likelihoods per language."""

    def __init__(self, languages: list[str], counts: np.ndarray, rounds: int = 8, penalty: float = 3.0) -> None:
        """``counts``: one row per trigram bucket, one column per language."""
        smooth = counts + 0.1
        self.languages, self.rounds, self.penalty = languages, rounds, penalty
        self.table = (smooth / smooth.sum(0)).astype(np.float32)
        #: Mean log-likelihood of each language's own trigrams, the lowest of them.
        self.usual = min((c @ np.log(t) / c.sum() for c, t in zip(counts.T, self.table.T) if c.any()), default=0.0)

    def _fit(self, likely: np.ndarray, weight: np.ndarray | None, size: int) -> tuple[np.ndarray, float]:
        """Proportions of the given languages and the log-likelihood under them."""
        share = np.full(likely.shape[1], 1 / likely.shape[1], np.float32)
        if len(share) > 1:
            for _ in range(self.rounds):
                inverse = 1 / (likely @ share)
                share = share * ((inverse if weight is None else inverse * weight) @ likely) / size
        logs = np.log(likely @ share)
        return share, float(logs.sum(dtype=np.float64) if weight is None else logs @ weight)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the largest share of the text, and that share."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        found, weight = grams(text), None
        size = len(found)
        if size > BUCKETS:  # a long text is the same as its counts
            weight = np.bincount(found, minlength=BUCKETS)
            found = np.flatnonzero(weight)
            weight = weight[found].astype(np.float32)
        likely = self.table[found]
        share, _ = self._fit(likely, weight, size)
        order = [i for i in np.argsort(-share, kind="stable") if share[i] > 0.01]
        best, best_value = (order[0], 1.0), -np.inf
        for n in range(1, len(order) + 1):
            share, value = self._fit(likely[:, order[:n]], weight, size)
            value -= self.penalty * n * np.log(size + 1)
            if value <= best_value:
                break
            top = int(share.argmax())
            best, best_value = (order[top], float(share[top] / share.sum())), value
        return self.languages[best[0]], min(1.0, best[1])


    def resembles(self, text: str) -> bool:
        """Whether the text's trigrams are about as likely as those of a learned language, or of several."""
        found = grams(text)
        likely = float(np.log(self.table[found].max(1)).mean())
        return likely >= self.usual - LOOSE - LOOSER / len(found) ** 0.5


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    per_language: int = 2000) -> LanguageModel:
    """Learns trigram counts from about ``per_language`` whole texts of each language.

    The texts are chosen by a hash of their content.  Rows with a null text or
    language are left out; without any other row the model answers ``und``.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .where("text is not null and lang is not null") \
        .withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53))
    # One row per language, and the model holds a far larger column for each: small enough to broadcast.
    share = F.broadcast(rows.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share")))
    chosen = rows.join(share, "lang").where("draw < share").select("lang", "text")

    def count(batches):
        import pyarrow as pa
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                total = sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
                total += np.bincount(grams(text.as_py()), minlength=BUCKETS)
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
                names=["lang", "gram", "n"])

    # At most BUCKETS rows per language come back, however many texts there are.
    found = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")) \
        .toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((BUCKETS, len(languages)))
    counts[found["gram"], found["lang"].map({v: i for i, v in enumerate(languages)}).astype("int64")] = found["n"]
    return LanguageModel(languages, counts)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Main language of every whole text and its share: ``(doc_id, lang_pred, score)``.

    A null text or one without a letter is ``und`` with score 0; repeated rows
    stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, id_col, text_col, [
        StructField("lang_pred", StringType()), StructField("score", DoubleType())], lambda: shared.value.predict)


def with_known_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The documents in the learned languages, with all their columns.

    Null and letterless texts go, and texts that resemble none of the languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        model = shared.value
        return pd.Series([model.predict(t)[0] != UNKNOWN and model.resembles(t) for t in texts], dtype=bool)

    return docs.where(known(F.col(text_col)))
