"""Texts sorted under made-up labels, on texts invented for the test."""

import random

from pyspark.sql import functions as F

from zaisan.operators.labels import assign_labels

LABELS = ("税制・相続", "為替・海外", "Real・Estate")
MARKERS = {"税制・相続": "猫猫", "為替・海外": "犬犬", "Real・Estate": "zebra"}


def test_unnamed_texts_follow_what_named_ones_say(spark):
    random.seed(5)
    common = ["市場", "企業", "発表", "予想", "today", "report", "見方", "専門"]
    text = lambda *more: " ".join(random.sample([*random.choices(common, k=12), *more], 12 + len(more)))
    rows, want = [], {}

    def add(title, content, label, named):
        want[len(rows)] = (label, named)
        rows.append((len(rows), title, content))

    for label, marker in MARKERS.items():
        for word in label.split("・") * 30:
            add("x", text(word.upper(), marker), label, 1)
    for label, marker in MARKERS.items():
        for _ in range(20):
            add(None, text(marker), label, 0)
    add("相続と為替", "税制", "税制・相続", 2)
    add("ＲＥＡＬ", None, "Real・Estate", 1)
    add(None, None, "その他", 0)
    add("qqq", "www", "その他", 0)
    docs = spark.createDataFrame(rows, "id int, title string, content string")
    join = F.concat_ws("\n", "title", "content")
    found = {r.id: (r.label, r.named) for r in assign_labels(docs, "id", join, LABELS, "その他").collect()}
    assert found == want
    assert assign_labels(docs.filter("false"), "id", join, LABELS, "その他").count() == 0
    alone = assign_labels(docs.filter("id >= 180"), "id", join, LABELS, "その他")
    assert alone.count() == len(rows) - 180  # hardly any text names a label
