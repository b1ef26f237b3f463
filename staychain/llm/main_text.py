"""The main text of web pages, by the template that pages of one host share.

Tags that occur equally often as each other on every page of a host form a class. A class
that occurs once a page, on most pages, makes the frame of the host's template; its
elements are the slots that pages fill. The slot with the most running text over all
pages holds the articles.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staychain.llm.tables import read_table, stored

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements and words in class, id or role that mark what is no running text.
ASIDE = set("aside button footer form head iframe menu nav noscript object script select style svg template textarea title".split())
ASIDE_WORDS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "masthead menu modal nav navbar navigation newsletter notice popup promo promoted related reply replies share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split())
ARTICLE = {"article", "main"}
# What closes an open element of the same kind, as its end tag may be left out.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CLOSES |= {t: {"p"} for t in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()}
# Share of a host's pages on which a class must occur to belong to the template.
MOST_PAGES = 0.5


class Page(HTMLParser):
    """The blocks of text of a page, each with the elements around it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        # Open elements: tag, name of the element with those around it, and whether it is set aside.
        self.open: list[tuple[str, str, bool]] = []
        self.names: list[str] = []
        self.blocks: list[tuple[tuple[str, ...], bool, str]] = []
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((tuple(name for _, name, _ in self.open), any(aside for *_, aside in self.open), text))
        self.text = []

    def leave(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` is inside which it would not be."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_block()
            if tag in CLOSES:
                self.leave(CLOSES[tag], {"ul", "ol", "dl", "table", "div", "section", "article", "main", "body"})
        if tag in VOID:
            return
        marks = [v for k, v in attrs if k in ("class", "id", "role") and v]
        outer = next((name for t, name, _ in reversed(self.open) if t not in INLINE), "")
        name = f"{outer}/{tag}" + "".join(f".{m}" for m in marks)
        inside = any(t in ARTICLE for t, *_ in self.open)
        words = {w for m in marks for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", m).lower())}
        aside = tag in ASIDE or tag == "header" and not inside or tag not in ("html", "body", *ARTICLE) and bool(words & ASIDE_WORDS)
        self.open.append((tag, name, aside))
        if tag not in INLINE:
            self.names.append(name)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.leave({tag}, set() if tag not in INLINE else {t for t, *_ in self.open} - INLINE)

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def _occurrences(pages: DataFrame) -> DataFrame:
    """(host, page, name, n, chars): how often each element occurs on a page, and its characters of running text."""

    def convert(batches):
        for batch in batches:
            rows = []
            for host, page, html in zip(*(batch.column(c).to_pylist() for c in ("host", "page", "html"))):
                parsed, counts, chars = Page(html or ""), {}, {}
                for name in parsed.names:
                    counts[name] = counts.get(name, 0) + 1
                for around, aside, text in parsed.blocks:
                    for name in {a for a in around if a in counts and not aside}:
                        chars[name] = chars.get(name, 0) + len(text)
                rows += [(host, page, name, n, chars.get(name, 0)) for name, n in counts.items()]
            columns = list(zip(*rows)) if rows else [[]] * 5
            types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["host", "page", "name", "n", "chars"])

    return pages.mapInArrow(convert, "host string, page long, name string, n long, chars long")


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, slots): the template of each host, as names of elements by the running text that they hold.

    ``pages`` has host, page (a number for each) and html. Elements with the same counts on
    all pages, told by a sum of hashes, are a class. Classes that occur once on each page that
    has them, and on half of the host's pages at least, are valid; an element's name holds
    those around it, so that valid classes are nested as their elements are.
    """
    found = _occurrences(pages)
    vector = F.sum(F.xxhash64("page", "n").cast("decimal(38,0)"))
    elements = found.groupBy("host", "name").agg(vector.alias("vector"), F.count("n").alias("pages"), F.max("n").alias("most"), F.sum("chars").alias("chars"))
    totals = pages.groupBy("host").agg(F.count("page").alias("total"))
    classes = elements.groupBy("host", "vector").agg(F.max("most").alias("most"), F.max("pages").alias("pages"), F.collect_list(F.struct("chars", "name")).alias("members"))
    valid = classes.join(totals, "host").where((F.col("most") == 1) & (F.col("pages") >= MOST_PAGES * F.col("total")))
    return valid.groupBy("host").agg(F.sort_array(F.flatten(F.collect_list("members")), asc=False).alias("slots"))


def article_slot(slots: list[tuple[int, str]]) -> str:
    """The slot of a template that holds the articles: the innermost with nearly all running text.

    An article or main element with most of it comes first.
    """
    most = max((chars for chars, _ in slots), default=0)
    full = [name for chars, name in slots if most and chars >= 0.5 * most]
    named = [name for name in full if re.split(r"[/.]", name.rpartition("/")[2])[0] in ARTICLE]
    nearly = [name for chars, name in slots if most and chars >= 0.9 * most]
    return max(named or nearly, key=lambda name: (name.count("/"), name), default="")


def main_text(html: str, slot: str) -> str:
    """The blocks of running text within ``slot``, one a line; of the whole page if it has no such slot with text."""
    blocks = [(around, text) for around, aside, text in Page(html).blocks if not aside]
    inside = [text for around, text in blocks if slot in around]
    if not inside:
        inside = [text for around, text in blocks if any(re.match(r".*/(article|main)(\.|$)", name) for name in around)]
    return "\n".join(inside or [text for _, text in blocks])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    Text is the page's article without menus, headers, footers, adverts, forms, comments and
    the like: character references decoded, white space turned into single spaces, one block
    a line. Blocks end where block elements begin or end. Pages whose host has no template,
    or which do not follow it, give the text of their article or main element, or else all
    that is not set aside. A null html gives an empty text. Repeated rows give the same text.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), "://([^/?#]*)", 1), F.lit(""))
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html")).withColumn("host", host)
    templates = stored(host_templates(pages.select("host", F.xxhash64("page_id", "url", "html").alias("page"), "html")), "page-templates")

    def convert(batches):
        for batch in batches:
            slots = [article_slot([(s["chars"], s["name"]) for s in found or ()]) for found in batch.column("slots").to_pylist()]
            texts = [main_text(html or "", slot) for html, slot in zip(batch.column("html").to_pylist(), slots)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    joined = pages.join(templates, "host", "left").select("page_id", "url", "html", "slots")
    return joined.mapInArrow(convert, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")


def run_main_text(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_main_text(read_table(spark, source, "pages"))
