"""Main text of web pages by consensus of the pages of a host.

Pages of one host share a template, so their article sits in the same kind of container. Each page
scores its containers by how much running text they hold; in Spark, the pages of a host
vote with these scores on generalised tag-and-class paths. Every page is then read again with the
winning path of its host, widened to the whole article around it. A page without that path uses its
own best container.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.text import map_arrow, text_slices
from salesmart.sources.tables import new_run_dir

# Every alternative takes what it has read, so a page is read once however many tags are left open. A tag
# without its end stops at the next one.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(script|style|template|noscript|textarea|select|svg|iframe|title)\b[^>]*+(?:>.*?(?:</\1\s*+>|\Z)|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|(?=<)|\Z)", re.S | re.I)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")
_ZEROS = re.compile(r"&#0+(?=\d)")
_HUGE = re.compile(r"&#\d{8,};?")

# Elements that hold no text of the article, and those that end a block of text.
SKIPPED = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog", "head"}
VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track"}
BLOCKS = {"address", "article", "blockquote", "body", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
          "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section",
          "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | SKIPPED
CONTAINERS = {"article", "main", "section", "div", "td", "body"}
# Words in a class, id or role that mark menus, notices, adverts and reader comments.
_CLUTTER = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu"
    r"|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|share|sharing|sidebar|social"
    r"|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])", re.I)
# Forms such as has-sidebar and no-ads describe what stands beside or inside an element, not the element.
_BESIDE = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-][^\s]*", re.I)
# Clutter that can be longer than the article, so that its length says nothing.
_LONG = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|consent|cookies?)(?=$|[\s_-])", re.I)

_BLOCK = "\n"


class Page(NamedTuple):
    """A page's text in order and the containers it stands in.

    ``pieces`` are (container, text, in a link); a piece that is ``_BLOCK`` ends a block. Containers with the same
    tags and classes around them are one. Container 0 is the page, and every other one comes after its parent.
    """

    pieces: list[tuple[int, str, bool]]
    parents: list[int]
    names: list[str]  # tag and classes, digits taken out
    keys: list[int]   # hash of the names from the page down


class _Containers:
    """Numbers for containers by their parent and name."""

    def __init__(self):
        self.parents, self.names, self.keys, self.known = [0], [""], [0], {}

    def inside(self, parent: int, name: str) -> int:
        found = self.known.setdefault((parent, name), len(self.names))
        if found == len(self.names):
            self.parents.append(parent)
            self.names.append(name)
            path = self.keys[parent].to_bytes(8, "little", signed=True) + name.encode("utf-8", "replace")
            self.keys.append(int.from_bytes(xxhash.xxh64_digest(path), "little", signed=True))
        return found


def _characters(text: str) -> str:
    """``text`` with its character references decoded, however many digits they have."""
    if "&#" in text:
        text = _HUGE.sub("\ufffd", _ZEROS.sub("&#", text))
    return html.unescape(text)


def parse(page: str | None) -> Page:
    """Read a page once, in time proportional to its length.

    Skipped elements and clutter are left out, unless they hold most of the articles' text (on a page
    without article or main: most of its text). Unclosed and stray tags are tolerated.
    """
    containers = _Containers()
    pieces: list[tuple[int, str, bool, int]] = []
    stack: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]  # (tag, container, clutter around, in an article)
    is_open: Counter[str] = Counter()
    # Characters outside links, all and those in articles: of the page, then of each element of clutter by itself.
    held: list[list[int]] = [[0, 0]]
    around_held = [0]
    long: set[int] = set()
    at, page, linked = 0, page or "", False

    def add(text: str) -> None:
        if text:
            _, container, clutter, article = stack[-1]
            pieces.append((container, text, linked, clutter))
            if not linked:
                size = len(text.strip())
                held[clutter][0] += size
                held[clutter][1] += size * article

    for match in _MARKUP.finditer(page):
        add(_characters(page[at: match.start()]))
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            pieces.append((stack[-1][1], _BLOCK, False, 0))
        elif tag == "br":
            add(" ")
        elif tag == "a":
            linked = not match[2] and "href" in match[4].lower()
        if match[2]:
            while is_open[tag]:
                closed = stack.pop()[0]
                is_open[closed] -= 1
                if closed == tag:
                    break
        elif tag not in VOID and not match[4].endswith("/") and tag in BLOCKS:
            if tag in ("p", "li", "td", "tr", "dd", "dt") and stack[-1][0] == tag:
                stack.pop()  # these end where the next one begins
                is_open[tag] -= 1
            _, container, around, article = stack[-1]
            named = " ".join(a or b or c for _, a, b, c in _ATTRIBUTE.findall(match[4]))
            marks = _BESIDE.sub("", named)
            if article:
                marks = re.sub("header", "", marks, flags=re.I)  # of the article: it holds the headline
            clutter = bool(marks and _CLUTTER.search(marks))
            if tag in CONTAINERS:
                container = containers.inside(container, ".".join([tag, *sorted(re.sub(r"\d+", "", named).split())]))
            if tag in ("article", "main"):
                article = article or not clutter  # single comments are often marked up as articles
            elif tag in SKIPPED and not (article and tag == "header") or clutter and tag not in ("body", "html"):
                around_held.append(around)
                around = len(held)
                held.append([0, 0])
                if _LONG.search(marks):
                    long.add(around)
                    article = False
            stack.append((tag, container, around, article))
            is_open[tag] += 1
    add(_characters(page[at:]))
    for k in range(len(held) - 1, 0, -1):
        for kind in (0, 1):
            held[around_held[k]][kind] += held[k][kind]
    kind = int(held[0][1] > 0)
    dropped = [False]
    for k in range(1, len(held)):
        dropped.append(dropped[around_held[k]] or 2 * held[k][kind] <= held[0][kind] or not kind and k in long)
    return Page([piece[:3] for piece in pieces if not dropped[piece[3]]], containers.parents, containers.names, containers.keys)


def container_scores(page: Page) -> list[float]:
    """Each container's share of the page's text, with nine tenths of what nested containers hold."""
    sizes = [0.0] * len(page.names)
    for container, text, _ in page.pieces:
        sizes[container] += len(text.strip())
    for k in range(len(sizes) - 1, 0, -1):
        sizes[page.parents[k]] += 0.9 * sizes[k]
    sizes[0] = 0.0
    total = sum(sizes)
    return [size / total for size in sizes] if total else sizes


def whole_article(page: Page, container: int) -> int:
    """The container around ``container`` that also holds the article's headline, lead and closing lines.

    That is the nearest article or main. Without one, containers are added as long as the text they
    add stands directly in them and is not mostly links.
    """
    parents, tags = page.parents, [name.partition(".")[0] for name in page.names]
    outer = container
    while outer:
        if tags[outer] in ("article", "main"):
            return outer
        outer = parents[outer]
    own, links = [0] * len(parents), [0] * len(parents)  # pieces directly inside, characters in links less the others
    for k, text, linked in page.pieces:
        if size := len(text.strip()):
            own[k] += 1
            links[k] += size if linked else -size
    full = own.copy()
    for k in range(len(full) - 1, 0, -1):
        full[parents[k]] += full[k]
    while (outer := parents[container]) and tags[outer] != "body":
        if full[outer] != own[outer] + full[container] or links[outer] > 0:
            break
        container = outer
    return container


def main_text(page: Page, container: int) -> str:
    """Blocks inside ``container``, white space made single, joined by an empty line."""
    inside = [container == 0]
    for k in range(1, len(page.parents)):
        inside.append(k == container or inside[page.parents[k]])
    blocks, current = [], []
    for text in [*(text for k, text, _ in page.pieces if inside[k]), _BLOCK]:
        if text is _BLOCK:
            blocks.append(_SPACE.sub(" ", "".join(current)).strip())
            current = []
        else:
            current.append(text)
    return "\n\n".join(b for b in blocks if b)


def article_text(html_text: str | None, key: int | None) -> str:
    """Main text of a page from the container with this key, or from the page's own best one without text there."""
    page = parse(html_text)
    if key in page.keys[1:] and (text := main_text(page, whole_article(page, page.keys.index(key, 1)))):
        return text
    scores = container_scores(page)
    best = max(range(len(scores)), key=lambda k: (scores[k], -k))
    return main_text(page, whole_article(page, best) if best else 0)


def _host(url: F.Column) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every row of ``page_id, url, html``.

    Null or empty html gives empty text. Repeated rows each give a row. Pages without a host in their url vote
    together. Ties between paths go to the one that begins first in a page. Pages of any length and depth are read whole, in time
    proportional to their length. Other columns are ignored.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"),
                         _host(F.col("url")).alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            votes: dict[tuple[str, int, int], float] = {}
            for host, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                page = parse(text)
                for k, score in enumerate(container_scores(page)):
                    if score:
                        votes[host, page.keys[k], k] = votes.get((host, page.keys[k], k), 0.0) + score
            hosts, keys, places = zip(*votes) if votes else ((), (), ())
            yield pa.record_batch([pa.array(hosts, pa.string()), pa.array(keys, pa.int64()), pa.array(places, pa.int64()),
                                   pa.array(list(votes.values()), pa.float64())], names=["host", "path", "place", "score"])

    votes = map_arrow(pages.select("host", "html"), vote, "host string, path long, place long, score double")
    votes = votes.groupBy("host", "path").agg(F.round(F.sum("score"), 6).alias("score"), F.min("place").alias("place"))
    best = votes.groupBy("host").agg(F.min_by("path", F.struct(-F.col("score"), "place", "path")).alias("path"))
    # Written, so that Spark knows its size: pages are joined in place while it is small.
    folder = new_run_dir(spark, "host-paths")
    best.write.parquet(folder)
    chosen = spark.read.schema("host string, path long").parquet(folder)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = map(article_text, batch.column(2).to_pylist(), batch.column(3).to_pylist())
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(list(texts), pa.string())],
                                  names=["page_id", "url", "text"])

    rows = pages.join(chosen, "host", "left").select("page_id", "url", "html", "path")
    return map_arrow(rows, extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = extract_pages(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
