"""Token counts of whole texts by a two-tier lookup of pre-token lengths.

A pre-token is what the vocabulary's rules encode on its own: a run of letters,
digits or signs with the blank before it.  The first tier is one table of the
lengths of the most frequent pre-tokens, sent to all executors; the second is a
cache in each worker, filled by the tokenizers library.  Pre-tokens are never
shuffled.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField

from zaisan.llm.batches import map_texts
from zaisan.llm.bpe import MOST_CACHED, shared_encoder

SPACE = r"\t-\r \x85\xa0  -     　"
#: A non-blank run with the blank before it, or white space that no run takes.
#: No pre-token crosses the border between two of these.
PIECES = re.compile(f"[{SPACE}]+(?![^{SPACE}])| ?[^{SPACE}]+|[{SPACE}]+")
LONGEST_CACHED = 40


class Counts:
    """Number of tokens per text, for one vocabulary file."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cache: dict[str, int] = {}

    def of_pieces(self, pieces: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]

    def of_text(self, text: str | None, frequent: dict[str, int]) -> int:
        if not text:
            return 0
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        total, missed, cache = 0, [], self.cache
        for piece in PIECES.findall(text):
            size = frequent.get(piece) or cache.get(piece)
            if size:
                total += size
            else:
                missed.append(piece)
        if missed:
            times = Counter(missed)
            for piece, size in zip(times, self.of_pieces(list(times))):
                total += size * times[piece]
                if len(piece) <= LONGEST_CACHED:
                    cache[piece] = size
            if len(cache) > MOST_CACHED:
                cache.clear()
        return total


@lru_cache(maxsize=1)
def counts_of(definition: str) -> Counts:
    """The counter of this worker process, kept with its cache from task to task."""
    return Counts(definition)


def frequent_lengths(docs: DataFrame, path: str, text_col: str = "text", size: int = 20_000,
                     sample: int = 2_000) -> dict[str, int]:
    """Token lengths of at most ``size`` frequent pre-tokens.

    Taken from about ``sample`` texts, drawn evenly and counted where they lie: which
    pre-tokens are in the table changes the time of a lookup and never a count, so a
    bounded look at the texts is enough.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    texts = texts.sample(min(1.0, sample / max(1, docs.count())), seed=1).where("text is not null")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(p for p in PIECES.findall(text.as_py()) if len(p) <= LONGEST_CACHED)
        top = seen.most_common(size)
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in top], pa.string()),
                                          pa.array([n for _, n in top], pa.int64())], names=["piece", "n"])

    found = texts.mapInArrow(pieces, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n")) \
        .orderBy(F.desc("n"), "piece").limit(size).collect()
    with open(path, encoding="utf-8") as file:
        counter = Counts(file.read())
    names = [r["piece"] for r in found]
    return dict(zip(names, counter.of_pieces(names)))


def token_counts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """Bytes and tokens of every whole text: ``(doc_id, n_bytes, n_tokens, over_limit)``.

    Counts equal those of the tokenizers library for the byte-level vocabulary
    file ``path``, without added special tokens; special strings inside a text
    count as it counts them.  Null and empty texts have 0; repeated rows stay.
    """
    definition = shared_encoder(docs.sparkSession, path)
    table = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, path, text_col))

    def prepare():
        counter, frequent = counts_of(definition.value), table.value

        def count(text: str | None) -> tuple[int, int, bool]:
            n = counter.of_text(text, frequent)
            return len((text or "").encode()), n, n > limit
        return count

    return map_texts(docs, id_col, text_col, [
        StructField("n_bytes", LongType()), StructField("n_tokens", LongType()),
        StructField("over_limit", BooleanType())], prepare)
