"""Token ids as Arrow files of equal-length sequences, readable at random without copying.

Each file holds the documents of one range of ids, in order, as one stream of
token ids cut into sequences of fixed length.  Its columns:

* ``ids``: fixed-size list of unsigned integers, two bytes each if the vocabulary allows;
* ``mask``: fixed-size list of booleans, false on the padding of the last sequence;
* ``doc_ids``, ``starts``: the documents that begin in the sequence, and where.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zaisan.llm.bpe import INFORMATION_SEPARATORS, LONGEST_CACHED, WORDS, shared_encoder
from zaisan.llm.storage import shared_path, written

#: Sequences in a record batch: what a writer buffers and a reader maps at once.
BATCH = 64
#: Chunks of text in a worker's cache, about 200 bytes each.
MOST_CACHED = 1_000_000
#: A chunk per line: letters of Latin-1 with the signs after them, or anything else.  These letters have one lower
#: case and one normal form each, and no sign here takes part in a rule for contractions or special strings.
PLAIN = re.compile(r"^(?:([A-Za-zÀ-ÖØ-öø-ÿ]{1,%d})([!-&(-/:;=-@\[-`{-~]{0,%d})|.*)$" % (LONGEST_CACHED, LONGEST_CACHED),
                   re.MULTILINE)
#: Rules under which a run of letters is encoded on its own, by its lower case.
WORD_RULES = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}}


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a URI or plain path, and the path in it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file" or uri.startswith("/"):
        return fs.LocalFileSystem(), "/" + (rest if scheme == "file" else uri).lstrip("/")
    return fs.FileSystem.from_uri(uri)


class LibraryEncoder:
    """Whole texts encoded by the tokenizers library, which sees each distinct chunk once.

    For vocabulary files whose tokens never cross white space.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.width = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.width.itemsize == 2 else "I"
        self.chunks: dict[str, bytes] = {}
        rules, suffix = json.loads(definition), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.words = None
        if suffix and all(rules[k] == v for k, v in WORD_RULES.items()) and all(
                "<" in t["content"] for t in rules["added_tokens"]):
            # The same model without the rules that change nothing in lower-case words.
            self.words = Tokenizer(self.tokenizer.model)
            self.words.pre_tokenizer = pre_tokenizers.Sequence([
                pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
            vocabulary = self.tokenizer.get_vocab()
            self.last = np.zeros(max(vocabulary.values()) + 1, bool)
            self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def ids_of(self, chunks: list[str]) -> dict[str, bytes]:
        """The ids of each distinct chunk.

        Most new chunks are a word, perhaps with signs after it.  Such words are
        encoded together, and their ids are cut after each one that ends a word.
        """
        if self.words is None:
            return self._each(chunks)
        known = self.chunks
        parts = [(w.lower(), s) for w, s in PLAIN.findall("\n".join(chunks))]
        words = list({w for w, _ in parts if w}.difference(known))
        ids = np.array(self.words.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, self.width)
        ends = ((np.flatnonzero(self.last[ids]) + 1) * self.width.itemsize).tolist()
        stream = ids.tobytes()
        known.update(zip(words, [stream[a:b] for a, b in zip([0, *ends], ends)], strict=True))
        known.update(self._each(list({s for _, s in parts if s}.difference(known))))
        found = {c: known[w] + known[s] if s else known[w] for c, (w, s) in zip(chunks, parts, strict=True) if w}
        return found | self._each([c for c, (w, _) in zip(chunks, parts) if not w])

    def _each(self, chunks: list[str]) -> dict[str, bytes]:
        return {c: array(self.code, e.ids).tobytes()
                for c, e in zip(chunks, self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False))}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; a null text counts as empty."""
        parts = [[] if not t else WORDS.findall(t) if any(c in t for c in INFORMATION_SEPARATORS) else t.split()
                 for t in texts]
        if len(self.chunks) > MOST_CACHED:
            self.chunks.clear()
        known = self.chunks
        new = list(set(chain.from_iterable(parts)).difference(known))
        if new:
            known.update(self.ids_of(new))
        out = [np.frombuffer(b"".join(map(known.__getitem__, p)), self.width) for p in parts]
        for c in new:
            if len(c) > LONGEST_CACHED:
                del known[c]
        return out


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> LibraryEncoder:
    """The encoder of this worker process, kept with its cache from task to task."""
    return LibraryEncoder(definition)


class Writer:
    """Appends documents to one Arrow file."""

    def __init__(self, sink, length: int, width: np.dtype, id_type: pa.DataType) -> None:
        self.length, self.width = length, width
        self.schema = pa.schema({
            "ids": pa.list_(pa.from_numpy_dtype(width), length), "mask": pa.list_(pa.bool_(), length),
            "doc_ids": pa.list_(id_type), "starts": pa.list_(pa.int32())}, {"length": str(length)})
        self.file = pa.ipc.new_file(sink, self.schema)
        self.pieces: list[np.ndarray] = []
        self.held = self.tokens = self.documents = 0
        self.begun: list[tuple[int, object]] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.begun.append((self.held, doc_id))
        self.pieces.append(ids)
        self.held += len(ids)
        self.tokens += len(ids)
        self.documents += 1
        if self.held >= self.length * BATCH:
            self._flush(self.held // self.length)

    def close(self) -> None:
        if self.held:
            self._flush(-(-self.held // self.length))
        self.file.close()

    def _flush(self, rows: int) -> None:
        stream, size = np.concatenate(self.pieces), rows * self.length
        ids = np.zeros(size, self.width)
        used = min(size, len(stream))
        ids[:used] = stream[:used]
        starts = np.array([p for p, _ in self.begun], np.int64)
        offsets = np.searchsorted(starts, np.arange(rows + 1) * self.length).astype(np.int32)
        here = int(offsets[-1])
        for first in range(0, rows, BATCH):
            n = min(BATCH, rows - first)
            span = slice(first * self.length, (first + n) * self.length)
            a, b = int(offsets[first]), int(offsets[first + n])
            cut = pa.array(offsets[first:first + n + 1] - a)
            names = pa.array([d for _, d in self.begun[a:b]], self.schema.field("doc_ids").type.value_type)
            self.file.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(ids[span]), self.length),
                pa.FixedSizeListArray.from_arrays(
                    pa.array(np.arange(span.start, span.stop) < used), self.length),
                pa.ListArray.from_arrays(cut, names),
                pa.ListArray.from_arrays(cut, pa.array((starts[a:b] % self.length).astype(np.int32)))],
                schema=self.schema))
        self.pieces = [stream[used:]]
        self.held = len(stream) - used
        self.begun = [(p - size, d) for p, d in self.begun[here:]]


class TokenFile:
    """Random access to the sequences and documents of one file."""

    def __init__(self, uri: str) -> None:
        store, path = locate(uri)
        local = isinstance(store, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))
        self.length = int(self.file.schema.metadata[b"length"])

    def sequence(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence; the ids are a view of the mapped file."""
        batch, row = self.file.get_batch(index // BATCH), index % BATCH
        cut = slice(row * self.length, (row + 1) * self.length)
        ids, mask = (batch.column(i).flatten()[cut] for i in (0, 1))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def documents(self) -> Iterator[tuple[object, list[np.ndarray]]]:
        """Each document's id and its ids, in pieces that are views of the mapped file."""
        current, pieces = None, None
        for k in range(self.file.num_record_batches):
            batch = self.file.get_batch(k)
            ids = batch.column(0).flatten().to_numpy()
            ids = ids[:batch.column(1).flatten().true_count]
            rows = np.repeat(np.arange(batch.num_rows), np.diff(batch.column(3).offsets.to_numpy()))
            starts = rows * self.length + batch.column(3).flatten().to_numpy()
            last = 0
            for doc_id, start in zip(batch.column(2).flatten().to_pylist(), starts.tolist()):
                if pieces is not None:
                    yield current, [*pieces, ids[last:start]]
                current, pieces, last = doc_id, [], start
            if pieces is not None:
                pieces.append(ids[last:])
        if pieces is not None:
            yield current, pieces


def write_token_files(docs: DataFrame, path: str, folder: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text", length: int = 2048, end_id: int = 1) -> DataFrame:
    """Encode all texts with the vocabulary file ``path`` and write them in ascending id order.

    Returns the manifest: ``(part, file, documents, tokens, start)``, one row per
    file, ``start`` being the ids in all files before it.  ``end_id`` closes each
    document, so null and empty texts have one id.  Rows with equal ids stay,
    ordered by text; a null id comes first.  Files go to ``folder``, by default
    on the session's shared storage; a repeated task writes a new file and only
    the finished one is listed.
    """
    spark = docs.sparkSession
    definition = shared_encoder(spark, path)
    folder = folder or shared_path(spark, "tokens")
    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .repartitionByRange("id").sortWithinPartitions("id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out = library_encoder(definition.value), None
        part = TaskContext.get().partitionId()
        name = f"{folder.rstrip('/')}/part-{part:05d}-{uuid.uuid4().hex}.arrow"
        end = np.array([end_id], encoder.width)
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                some = batch.slice(first, 200)
                if out is None:
                    store, at = locate(name)
                    store.create_dir(os.path.dirname(at), recursive=True)
                    sink = store.open_output_stream(at)
                    out = Writer(sink, length, encoder.width, some.column(0).type)
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist())):
                    out.add(doc_id, np.concatenate([ids, end]))
        if out is not None:
            out.close()
            sink.close()
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "file": [name], "documents": [out.documents], "tokens": [out.tokens]})

    parts = written(ordered.mapInArrow(write, "part long, file string, documents long, tokens long"), "manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_documents(spark: SparkSession, manifest: DataFrame, id_type: str = "long", id_col: str = "doc_id") -> DataFrame:
    """Position, length and checksum of every document, read back from the files.

    ``(doc_id, start, n_tokens, ids_crc32)``; the checksum is over the ids as
    little-endian unsigned 32-bit integers.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found, start = [], row["start"]
                for doc_id, pieces in TokenFile(row["file"]).documents():
                    size, crc = sum(map(len, pieces)), 0
                    for piece in pieces:
                        crc = zlib.crc32(piece.astype("<u4").tobytes(), crc)
                    found.append((doc_id, start, size, crc))
                    start += size
                    if len(found) == 10_000:
                        yield _rows(found, id_col)
                        found = []
                if found:
                    yield _rows(found, id_col)

    return manifest.repartition(tasks, "part").mapInArrow(
        read, f"{id_col} {id_type}, start long, n_tokens long, ids_crc32 long")


def _rows(found: list[tuple], id_col: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        list(map(pa.array, zip(*found))), names=[id_col, "start", "n_tokens", "ids_crc32"])
