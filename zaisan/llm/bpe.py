"""Byte-pair encoding by a deterministic automaton, and decoding by its arc labels.

The automaton reads tokens, and accepts a sequence of tokens exactly if it is the
encoding of the word it spells.  It starts as one state with an arc for every
single character.  Each merge ``a b -> ab``, in order of rank, adds one gadget:
arcs ``a`` now lead to a copy of their old target without the arc ``b``, and
wherever ``a`` could be read, ``ab`` can be read, to where ``b`` led.

States keep only how they differ from the state they were copied from, so 50,000
merges take 50,000 short rows instead of a table of tokens by states.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from functools import lru_cache
from itertools import chain

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from zaisan.llm.batches import map_texts

#: Stands for the end-of-word suffix, as one character that no byte maps to.
END = "\ue000"
#: Characters that Python's split() takes for white space and Unicode doesn't.
INFORMATION_SEPARATORS = "\x1c\x1d\x1e\x1f"
WORDS = regex.compile(r"[^\t-\r \x85\p{Z}]+")
MOST_CACHED = 300_000
LONGEST_CACHED = 40


def byte_characters() -> list[str]:
    """The visible character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class Automaton:
    """The token automaton of a merge list: ``word`` encodes one word."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str) -> None:
        def plain(token: str) -> str:
            return token[:-len(suffix)] + END if suffix and token.endswith(suffix) and token != suffix else token

        self.tokens = {plain(t): i for t, i in vocabulary.items()}
        # The length of the longest token by its first three characters.
        self.longest: dict[str, int] = {}
        for token in self.tokens:
            if len(token) > self.longest.get(token[:3], 2):
                self.longest[token[:3]] = len(token)
        size = max(vocabulary.values(), default=-1) + 1
        # Per state: the state it is a copy of, the arc it lacks, the merge that made it.
        self.copied, self.lacks, self.made = [-1], [-1], [-1]
        # Per token: its first half, the merge that made it, the state it leads to.
        self.half, self.born, self.leads = [-1] * size, [-1] * size, [-1] * size
        merged = {plain(a) + plain(b) for a, b in merges}
        for token, i in self.tokens.items():
            if token not in merged:
                self.leads[i] = 0
        for rank, (a, b) in enumerate(merges):
            left, right, both = (self.tokens[plain(x)] for x in (a, b, a + b))
            state = self.leads[left]
            if state < 0 or self.leads[right] < 0 or not self.reads(state, right):
                continue  # an earlier merge always comes between the two
            self.half[both], self.born[both], self.leads[both] = left, rank, self.leads[right]
            self.copied.append(state)
            self.lacks.append(right)
            self.made.append(rank)
            self.leads[left] = len(self.copied) - 1
        self.known: dict[int, bool] = {}

    def reads(self, state: int, token: int) -> bool:
        """Whether ``state`` has an arc ``token``."""
        copied, lacks, made, half, born = self.copied, self.lacks, self.made, self.half, self.born
        while state or born[token] >= 0:
            if made[state] > born[token]:
                if lacks[state] == token:
                    return False
                state = copied[state]
            else:
                token = half[token]
        return True

    def word(self, word: str) -> tuple[int, ...]:
        """The labels of the one accepted path that spells ``word``.

        At most one path reaches each position, so a position left without
        success is never tried again, and the time grows with the word's length.
        """
        tokens, leads, known, size = self.tokens, self.leads, self.known, len(word)
        path: list[int] = []
        ends = [0]
        states = [0]
        dead = set()
        longest = self.longest
        while ends[-1] < size:
            at, state = ends[-1], states[-1]
            for end in range(min(size, at + longest.get(word[at:at + 3], 2)), at, -1):
                token = tokens.get(word[at:end])
                if token is None or end in dead or leads[token] < 0:
                    continue
                key = state << 32 | token
                ok = known.get(key)
                if ok is None:
                    if len(known) >= MOST_CACHED:
                        known.clear()
                    ok = known[key] = self.reads(state, token)
                if ok:
                    path.append(token)
                    ends.append(end)
                    states.append(leads[token])
                    break
            else:
                if not path:
                    raise ValueError(f"the vocabulary cannot spell {word!r}")
                dead.add(at)
                path.pop(), ends.pop(), states.pop()
        return tuple(path)


class Encoder:
    """Encodes and decodes whole texts with the rules of a lower-casing vocabulary file."""

    def __init__(self, definition: str) -> None:
        """``definition``: the JSON text of the vocabulary file."""
        given = json.loads(definition)
        model = given["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in given["added_tokens"]}
        self.automaton = Automaton(model["vocab"], merges, self.suffix)
        self.labels = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        self.split = regex.compile(given["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.apart = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.bytes = byte_characters()
        self.chunks: dict[str, tuple[int, ...]] = {}
        self.words: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a text; a null text counts as empty."""
        if not text:
            return []
        plain = not any(c in text for c in INFORMATION_SEPARATORS)
        return list(chain.from_iterable(map(self._chunk, text.split() if plain else WORDS.findall(text))))

    def decode(self, ids: list[int]) -> str:
        """The labels of all ids, joined by spaces, as the vocabulary file's missing decoder asks for."""
        return " ".join(map(self.labels.__getitem__, ids))

    def _chunk(self, chunk: str) -> tuple[int, ...]:
        found = self.chunks.get(chunk)
        if found is None:
            parts = self.apart.split(chunk) if self.apart and "<" in chunk else [chunk]
            found = tuple(chain.from_iterable(
                (self.special[p],) if p in self.special else self._plain(p) for p in parts if p))
            if len(chunk) <= LONGEST_CACHED:
                if len(self.chunks) >= MOST_CACHED:
                    self.chunks.clear()
                self.chunks[chunk] = found
        return found

    def _plain(self, chunk: str) -> tuple[int, ...]:
        # Lower-casing goes by single characters: no special form of sigma at a word's end.
        chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        words = [chunk] if chunk.isalpha() else self.split.findall(chunk)
        return tuple(chain.from_iterable(map(self._word, words)))

    def _word(self, word: str) -> tuple[int, ...]:
        found = self.words.get(word)
        if found is None:
            shown = word if word.isascii() and word.isprintable() else "".join(self.bytes[b] for b in word.encode())
            found = self.automaton.word(shown + END if self.suffix else shown)
            if len(word) <= LONGEST_CACHED:
                if len(self.words) >= MOST_CACHED:
                    self.words.clear()
                self.words[word] = found
        return found


def shared_encoder(spark: SparkSession, path: str):
    """The vocabulary file's text, sent once to every executor; its size does not depend on the data."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> Encoder:
    """The encoder of this worker process, kept with its caches from task to task."""
    return Encoder(definition)


def encode_documents(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``(doc_id, ids array<int>)``.

    Null and empty texts give an empty array; repeated rows stay repeated;
    other columns are ignored.
    """
    definition = shared_encoder(docs.sparkSession, path)

    def prepare():
        encoder = encoder_of(definition.value)
        return lambda text: (encoder.encode(text),)

    return map_texts(docs, id_col, text_col, [StructField("ids", ArrayType(IntegerType()))], prepare)


def round_trip_digests(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids again, and return digests of both.

    ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: the SHA-256 of the decimal
    ids joined by spaces, and of the decoded text.  Edge cases are those of
    ``encode_documents``.
    """
    definition = shared_encoder(docs.sparkSession, path)

    def prepare():
        encoder = encoder_of(definition.value)
        number = {i: str(i) for i in encoder.labels}

        def digests(text: str | None) -> tuple[int, str, str]:
            ids = encoder.encode(text)
            return (len(ids), hashlib.sha256(" ".join(map(number.__getitem__, ids)).encode()).hexdigest(),
                    hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
        return digests

    return map_texts(docs, id_col, text_col, [
        StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
        StructField("decoded_sha256", StringType())], prepare)
