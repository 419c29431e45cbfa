"""Streaming jobs survive a stop between batches and equal their batch definitions."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from zaisan.operators.ranking import running_max_before
from zaisan.streaming import index_refresh


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _write_parts(df, folder, order_col, parts):
    """Write ``df`` as ``parts`` files of consecutive ``order_col`` ranges, oldest first."""
    staging = tempfile.mkdtemp(prefix="parts-")
    df.repartitionByRange(parts, order_col).write.mode("overwrite").parquet(staging)
    files = sorted(glob.glob(os.path.join(staging, "part-*.parquet")))
    return files


def _deliver(files, folder, start_index):
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files):
        target = os.path.join(folder, f"batch-{start_index + i:04d}.parquet")
        with open(f, "rb") as src, open(target, "wb") as dst:
            dst.write(src.read())
        stamp = 1_700_000_000 + (start_index + i) * 10
        os.utime(target, (stamp, stamp))


def _usage_stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)


def test_running_max_before_equals_plain_loop(spark):
    rows = [(i, v) for i, v in enumerate([5, 3, 9, 1, 9, 12, 2, 0, 15, 4, 4, 7])]
    df = spark.createDataFrame(rows, "seq long, v long")
    got = {r["seq"]: r["m"] for r in running_max_before(df, [F.col("seq")], "v", "m", partitions=3).collect()}
    best = None
    for seq, v in rows:
        assert got[seq] == best
        best = v if best is None else max(best, v)


def test_index_refresh_newest_version_wins(spark):
    # Articles made up for the test: n1 is re-sent with new text, n2 re-sent empty.
    schema = "news_id string, content string, sent int"
    work = tempfile.mkdtemp(prefix="index-")
    first = spark.createDataFrame([("n1", "金利 上昇", 1), ("n2", "株価 下落", 2)], schema)
    second = spark.createDataFrame([("n1", "金利 低下 金利", 3), ("n2", "", 4)], schema)
    first.write.parquet(f"{work}/in/a")
    second.write.parquet(f"{work}/in/b")
    for i, sub in enumerate(("a", "b")):
        for f in glob.glob(f"{work}/in/{sub}/part-*"):
            os.utime(f, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
              .option("recursiveFileLookup", "true").parquet(f"{work}/in"))
    index_refresh.start(stream, f"{work}/out", f"{work}/ckpt", "sent").awaitTermination()
    got = {(r["news_id"], r["term"]): (r["tf"], r["df"])
           for r in index_refresh.current_postings(spark, f"{work}/out").collect()}
    assert got == {("n1", "金利"): (2, 1), ("n1", "低下"): (1, 1)}


def _index_terms(spark, out):
    return {(r["news_id"], r["term"], r["tf"], r["df"]) for r in index_refresh.current_postings(spark, out).collect()}


def test_merged_index_equals_one_pass_and_survives_a_stop(spark, tmp_path, monkeypatch):
    # Articles made up for the test: ten ids re-sent in random order, some of them empty or null.
    random, words, out = Random(5), ["rate", "share", "yield", "fund"], str(tmp_path)
    sent = [(f"n{random.randrange(10)}", random.choice([None, "", *(" ".join(random.choices(words, k=3)) for _ in range(6))]), i)
            for i in range(40)]
    random.shuffle(sent)
    batches = [sent[i:i + 3] for i in range(0, 30, 3)] + [[]]
    make = lambda rows: spark.createDataFrame(rows, "news_id string, content string, sent int")

    def one_pass(rows):
        newest = {}
        for name, text, at in sorted(rows, key=lambda r: r[2]):
            newest[name] = text
        counts = {name: Counter((text or "").split()) for name, text in newest.items()}
        df = Counter(term for terms in counts.values() for term in terms)
        return {(name, term, tf, df[term]) for name, terms in counts.items() for term, tf in terms.items()}

    for number, rows in enumerate(batches):
        if number == 8:  # the batch that merges two levels stops in its last merge
            write = index_refresh._write
            with monkeypatch.context() as patched:
                def stop(out_dir, name, postings, versions):
                    write(out_dir, name, postings, versions)
                    if name == "segment-8-2":
                        raise OSError("stopped")
                patched.setattr(index_refresh, "_write", stop)
                with pytest.raises(OSError):
                    index_refresh.process_batch(make(rows), number, out, "sent", fan_in=3)
            assert _index_terms(spark, out) == one_pass(sum(batches[:8], []))
        index_refresh.process_batch(make(rows), number, out, "sent", fan_in=3)
    assert _index_terms(spark, out) == one_pass(sum(batches, []))
    assert index_refresh.live_segments(spark, out) == ["segment-10-0", "segment-8-2", "segment-9-0"]
