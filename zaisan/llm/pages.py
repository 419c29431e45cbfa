"""Main text of web pages, by wrappers inferred from the pages of a host.

Menus, adverts, forms and the like are left out by their tags and class words.  For the
rest, all pages of a host are aligned by their elements.  Where they agree, the text
belongs to the wrapper; where they differ, the wrapper gets a text slot.  Elements that
some pages lack become optional, and like ones in a row a repeated group, so a wrapper
is one expression without alternatives.  A part of the page without any slot in it is
template and is left out.  A part with a slot is content, and all of its text stays,
also lines that every page repeats.

Alignment needs no order of pages: each element is known by its place in the tree, and
agreement is a sum over all pages, however many a host has.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zaisan.llm.storage import written

TEXT = "#"
#: Comments and declarations, elements whose content is no markup, tags, text.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(script|style|template|noscript|textarea|title|iframe|svg|math)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|</?[a-z](?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|</?[a-z][^>]*>|[^<]+|<", re.I | re.S)
NAME = re.compile(r"</?([a-z][a-z0-9:-]*)", re.I)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CLASSES = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
KEPT = frozenset("html body main article".split())  # their class words describe the page, not a part to leave out
#: Elements that hold a part of a page, unlike those that hold a line of text.
PARTS = frozenset("center details div dl fieldset figure header ol section table ul".split())
LEFT_OUT = frozenset("aside button dialog footer form head menu nav select".split())
LEFT_OUT_MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu modal "
    "nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored "
    "subscribe complementary contentinfo search".split())


class Page:
    """A page as a row of symbols, one per tag or piece of text."""

    def __init__(self, source: str | None) -> None:
        self.symbols: list[str] = []
        self.texts: list[str] = []
        self.inside: list[bool] = []  # in an article
        self.out: list[bool] = []     # in a part that is left out
        self.place: list[int] = []    # number of the innermost part, -1 for none
        self.parts: list[tuple[int, str]] = []  # the part around it, and its own tag and classes
        open_parts: list[tuple[str, bool, bool, int]] = []
        for token in TOKEN.finditer(source or ""):
            text = token[0]
            name = NAME.match(text)
            if token[1] or text.startswith(("<!", "<?")):
                continue
            inside, out, place = open_parts[-1][1:] if open_parts else (False, False, -1)
            if not name:
                if text.strip():
                    self._add(TEXT, text, inside, out, place)
                continue
            tag = name[1].lower()
            if text[1] == "/":
                at = next((i for i in range(len(open_parts) - 1, -1, -1) if open_parts[i][0] == tag), None)
                if at is not None:
                    del open_parts[at:]
                self._add("/" + tag, "", inside, out, place)
                continue
            if tag == "body":  # whatever was left open before it ends here
                open_parts.clear()
                inside, out, place = False, False, -1
            marks = {w for m in MARKS.findall(text) for w in re.split(r"[^a-z]+", "".join(m).lower()) if w}
            article = inside or tag in ("article", "main") or "main" in marks
            out = out or tag in LEFT_OUT or tag not in KEPT and (bool(marks & LEFT_OUT_MARKS) or (
                not article and (tag == "header" or "header" in marks)))
            self._add(tag, "", article, out, place)
            if tag in PARTS:
                self.parts.append((place, tag + "." + ".".join(sorted(re.sub("[0-9]+", "#", "".join(c))
                                                                      for m in CLASSES.findall(text) for c in "".join(m).split()))))
                place = len(self.parts) - 1
            if tag not in EMPTY and tag not in INLINE and tag != "p":
                open_parts.append((tag, article, out, place))
        self.has_article = any(i and not o and s == TEXT for i, o, s in zip(self.inside, self.out, self.symbols))

    def _add(self, symbol: str, text: str, inside: bool, out: bool, place: int) -> None:
        self.place.append(place)
        self.symbols.append(symbol)
        self.texts.append(text)
        self.inside.append(inside)
        self.out.append(out)

    def blocks(self) -> list[str]:
        """The text that no tag or class word leaves out, one line per block, with single blanks inside."""
        return [text for text, _ in self.placed_blocks()]

    def placed_blocks(self) -> list[tuple[str, int]]:
        """The blocks, each with the innermost part that it begins in."""
        lines: list[tuple[list[str], list[int]]] = [([], [])]
        for i, symbol in enumerate(self.symbols):
            if symbol == TEXT:
                if not self.out[i] and (self.inside[i] or not self.has_article):
                    lines[-1][0].append(self.texts[i])
                    lines[-1][1].append(self.place[i])
            elif symbol.strip("/") == "br":
                lines[-1][0].append(" ")
            elif symbol.strip("/") not in INLINE:
                lines.append(([], []))
        found = ((" ".join(html.unescape("".join(x)).split()), places) for x, places in lines)
        return [(x, places[0]) for x, places in found if x]

    def aligned(self) -> tuple[list[dict], list[dict]]:
        """The blocks with the keys of all parts around them, and each part's key, name and digest of its text.

        Parts have the same key on two pages if they have the same tags and classes
        around them.  The first part is the page as a whole, with key 0.
        """
        keys: list[int] = []
        for outer, name in self.parts:
            keys.append(digest(f"{keys[outer] if outer >= 0 else ''}/{name}".encode()))
        texts, whole = [xxhash.xxh3_64() for _ in self.parts], xxhash.xxh3_64()
        blocks = []
        for text, place in self.placed_blocks():
            around, line = [], text.encode("utf-8", "surrogatepass") + b"\n"
            whole.update(line)
            while place >= 0:
                around.append(keys[place])
                texts[place].update(line)
                place = self.parts[place][0]
            blocks.append({"text": text, "within": around})
        used = {k for b in blocks for k in b["within"]}
        page = [{"part": 0, "name": "page", "text": signed(whole.intdigest())}] if blocks else []
        return blocks, page + [{"part": k, "name": name, "text": signed(t.intdigest())}
                               for k, (_, name), t in zip(keys, self.parts, texts) if k in used]


def signed(value: int) -> int:
    """An unsigned 64-bit number as a signed one."""
    return value - (1 << 64) if value >> 63 else value


def digest(data: bytes) -> int:
    return signed(xxhash.xxh3_64_intdigest(data))


def infer_wrappers(aligned: DataFrame) -> DataFrame:
    """The wrapper of each host: ``(host, part, name, pages, optional, repeated, slot)``.

    Takes ``(host, parts)`` of all pages.  ``slot`` tells whether the text of a part
    differs anywhere, between pages or within one; copies of a page count once.
    """
    page = F.xxhash64("parts")
    different = written(aligned.where(F.size("parts") > 0).select("host", page.alias("page"), "parts")
                        .groupBy("host", "page").agg(F.first("parts").alias("parts")), "different")
    total = different.groupBy("host").agg(F.count("*").alias("total"))
    once = different.select("host", "page", F.inline("parts")).groupBy("host", "part", "page").agg(
        F.first("name").alias("name"), F.min("text").alias("low"), F.max("text").alias("high"), F.count("*").alias("times"))
    return once.groupBy("host", "part").agg(
        F.first("name").alias("name"), F.count("*").alias("pages"), (F.max("times") > 1).alias("repeated"),
        (F.min("low") != F.max("high")).alias("slot")).join(total, "host") \
        .select("host", "part", "name", "pages", (F.col("pages") < F.col("total")).alias("optional"), "repeated", "slot")


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  min_pages: int = 3) -> DataFrame:
    """Main text of every page: ``(page_id, url, text, n_chars)``.

    Each host's wrapper is inferred from all of its pages.  Whether a part holds a
    slot only shows on ``min_pages`` different pages; before that it stays.  Blocks
    are joined by a line feed; nothing is cut.  Null and empty pages and pages without
    any text of their own give an empty text; pages with a null or odd address count
    as one host; repeated rows stay; other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")) \
        .withColumn("host", F.coalesce(F.lower(F.regexp_extract("url", r"^[^/?#]*//([^/?#]*)", 1)), F.lit("")))
    block_type = pa.list_(pa.struct({"text": pa.string(), "within": pa.list_(pa.int64())}))
    part_type = pa.list_(pa.struct({"part": pa.int64(), "name": pa.string(), "text": pa.int64()}))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                blocks, parts = zip(*(Page(source.as_py()).aligned() for source in some.column(3)))
                yield pa.RecordBatch.from_arrays([*some.columns[:3], pa.array(blocks, block_type), pa.array(parts, part_type)],
                                                 names=["id", "url", "host", "blocks", "parts"])

    kind = rows.schema["id"].dataType.simpleString()
    found = written(rows.select("id", "url", "host", "html").mapInArrow(
        read, f"id {kind}, url string, host string, blocks array<struct<text: string, within: array<bigint>>>, "
              "parts array<struct<part: bigint, name: string, text: bigint>>"), "blocks")
    template = written(infer_wrappers(found.select("host", "parts")).where(~F.col("slot") & (F.col("pages") >= min_pages))
                       .groupBy("host").agg(F.collect_list("part").alias("template")), "templates")
    own = F.filter("blocks", lambda b: ~F.arrays_overlap(b["within"], "template"))
    kept = F.when(F.col("template").isNull(), F.col("blocks")).otherwise(own)
    return found.join(template, "host", "left") \
        .withColumn("text", F.array_join(F.transform(kept, lambda b: b["text"]), "\n")) \
        .select(F.col("id").alias(id_col), "url", "text", F.length("text").cast("long").alias("n_chars"))
