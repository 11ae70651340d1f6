"""Main text of web pages, found by agreement among the pages of a host.

Every page names the container that holds most of its running text and least
besides, as a path of tags and classes without numbers. The path with most votes
on a host then decides where the text of all its pages is read, so a page with a
short article and a long sidebar is read like its siblings. Pages that lack the
path, or hold most of their text elsewhere, are read from their own container.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are left out. Names of classes only suggest such parts: one that holds
the page's article or nearly all its text is read after all. Headings and
paragraphs right beside the container belong to its text. Null and empty pages have an empty text. Pages
without a host are a host of their own. Repeated pages give repeated rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardloom.session import write_scratch_table

NOISE_TAGS = set("""nav header footer aside form script style noscript template iframe object svg canvas button select
    textarea dialog menu head title audio video""".split())
#: Words in a class, id or role that mark what is not the article.
NOISE_WORDS = set("""ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies
    consent gdpr notice alert menu nav navbar navigation breadcrumb breadcrumbs masthead header footer sidebar aside comment
    comments disqus respond share sharing social related recommended newsletter subscribe signup login popup modal overlay
    pagination pager toolbar widget complementary contentinfo search""".split())
#: Words that make a name tell of a page's state or layout, as in "has-sidebar".
STATE_WORDS = set("has have no not with without is open closed enabled disabled".split())
#: Such a header holds the title.
TITLED = set("page post entry article content story title".split())
COMMENT_WORDS = set("comment comments disqus respond".split())
HEADINGS_AND_PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6".split())
CONTENT_WORDS = set("article content entry main post story text".split())
CONTAINERS = set("html body div section article main td center".split())
BLOCKS = CONTAINERS | set("""p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr th caption blockquote pre figure
    figcaption hr address details summary fieldset""".split()) | NOISE_TAGS
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag ends if they are still open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDERS = {"ul", "ol", "dl", "table"} | CONTAINERS


@dataclass
class Container:
    path: str
    parent: int
    bonus: float = 1.0
    clean: int = 0
    noise: int = 0


@dataclass
class Element:
    tag: str
    noise: bool
    container: int
    #: The outermost element around it, or itself, that only its name marks as noise.
    suspect: int | None = None


@dataclass
class Suspect:
    """What an element holds that only its name marks as noise."""

    comments: bool
    chars: int = 0
    article: bool = False
    main: bool = False


@dataclass
class Page:
    """Containers of a page and its blocks of text, each with the container that holds it."""

    containers: list[Container] = field(default_factory=lambda: [Container("", -1, 0.7)])
    blocks: list[tuple[int, str]] = field(default_factory=list)
    #: Places in ``blocks`` of headings and paragraphs that are not mostly links.
    running: set[int] = field(default_factory=set)

    def best(self) -> int:
        """The container with the most text after taking off noise and links; of equals the innermost."""
        score = lambda i: (self.containers[i].clean - self.containers[i].noise) * self.containers[i].bonus
        return max(range(len(self.containers)), key=lambda i: (score(i), i))

    def text(self, path: str | None) -> str:
        """The blocks inside ``path``, or inside the page's own best container."""
        best = self.best()
        chosen = {i for i, c in enumerate(self.containers) if c.path == path}
        if 4 * sum(self.containers[i].clean for i in chosen) < self.containers[best].clean or not chosen:
            chosen = {best}
        beside = {self.containers[i].parent for i in chosen}
        for i, c in enumerate(self.containers):  # parents come before their children
            if c.parent in chosen:
                chosen.add(i)
        return "\n".join(text for k, (i, text) in enumerate(self.blocks)
                         if i in chosen or i in beside and k in self.running)


def names_noise(name: str) -> bool:
    """Whether a class, id or role says that its element is not the article."""
    words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
    found = words & NOISE_WORDS
    return bool(found) and not words & STATE_WORDS and not (found == {"header"} and words & TITLED)


class PageParser(HTMLParser):
    """Reads one page; unclosed and stray tags are tolerated.

    The elements numbered in ``released`` are no noise, whatever their names say.
    """

    def __init__(self, released: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.released, self.seen, self.suspects, self.article = released, 0, {}, False
        self.page, self.open, self.pieces, self.linked = Page(), [Element("", False, 0)], [], 0

    def flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            at, noise = self.open[-1].container, self.open[-1].noise
            linked = 2 * self.linked > len(text)
            if not noise:
                if not linked and any(e.tag in HEADINGS_AND_PARAGRAPHS for e in self.open[-4:]):
                    self.page.running.add(len(self.page.blocks))
                self.page.blocks.append((at, text))
            elif not linked and self.open[-1].suspect is not None and not any(e.tag in NOISE_TAGS for e in self.open):
                self.suspects[self.open[-1].suspect].chars += len(text)
            while at >= 0:
                container = self.page.containers[at]
                if noise or linked:
                    container.noise += len(text)
                else:
                    container.clean += len(text)
                at = container.parent
        self.pieces, self.linked = [], 0

    def _end(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags`` unless one of ``within`` is between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            self._end({"p"}, HOLDERS | NOISE_TAGS)
            if tag in ENDS:
                self._end(ENDS[tag], HOLDERS)
        elif tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        up, suspect = self.open[-1], self.open[-1].suspect
        self.seen += 1
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "style", "hidden", "aria-hidden")}
        words = set(re.findall(r"[a-z]+", " ".join(
            re.sub(r"([a-z])([A-Z])", r"\1 \2", named.get(k, "")) for k in ("class", "id", "role")).lower())) if named else set()
        noise = up.noise or tag in NOISE_TAGS or "hidden" in named or named.get("aria-hidden") == "true" or (
            "display:none" in named.get("style", "").replace(" ", "").lower())
        if tag not in ("html", "body", "article", "main"):
            named_noise = [n for k in ("class", "id", "role") for n in named.get(k, "").split() if names_noise(n)]
            if named_noise and not noise and self.seen not in self.released:
                noise, suspect = True, self.seen
                self.suspects[suspect] = Suspect(bool(words & COMMENT_WORDS))
        elif tag in ("article", "main"):
            if suspect is None:
                self.article = self.article or not noise
            elif not words & NOISE_WORDS:
                setattr(self.suspects[suspect], tag, True)
        if tag == "header" and not up.noise and any(e.tag == "article" for e in self.open):
            noise = False  # an article's own header holds its title
        if noise and not up.noise:
            self.flush()
        at = up.container
        if tag in CONTAINERS and not noise:
            classes = sorted({re.sub(r"\d+", "#", c) for c in named.get("class", "").split()})[:3]
            bonus = 0.7 if tag in ("html", "body") else 1.2 if tag in ("article", "main") or words & CONTENT_WORDS else 1.0
            self.page.containers.append(Container(
                ".".join([f"{self.page.containers[at].path}>{tag}", *classes]), at, bonus))
            at = len(self.page.containers) - 1
        self.open.append(Element(tag, noise, at, suspect))

    def handle_endtag(self, tag: str) -> None:
        if not any(e.tag == tag for e in self.open[1:]):
            return
        if tag in BLOCKS or self.open[-1].noise:
            self.flush()
        self._end({tag}, set() if tag in CONTAINERS | NOISE_TAGS else HOLDERS | NOISE_TAGS)

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)
        if any(e.tag == "a" for e in self.open[-3:]):
            self.linked += len(data)


    def misnamed(self) -> set[int]:
        """Elements with the name of noise that hold the article, or four times the text of the rest."""
        rest = self.page.containers[0].clean
        return {i for i, s in self.suspects.items() if s.main or not s.comments and (
            s.article and not self.article or s.chars > 4 * rest)}


def parse_page(html: str | None) -> Page:
    released = frozenset()
    while True:
        parser = PageParser(released)
        parser.feed(html or "")
        parser.close()
        parser.flush()
        if not (more := parser.misnamed()):
            return parser.page
        released |= more


def host_of(url: Column) -> Column:
    """The host in lower case, '' if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [parse_page(html) for html in batch.column("html").to_pylist()]
        best = [page.containers[page.best()] for page in pages]
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array([c.path for c in best], pa.string()), pa.array([c.clean for c in best], pa.int64())],
            names=["host", "path", "chars"])


def winning_paths(pages: DataFrame) -> DataFrame:
    """``host, path``: the container path that most pages of a host name, longer texts first among equals."""
    votes = (pages.select(host_of(F.col("url")).alias("host"), "html")
             .mapInArrow(_vote, "host string, path string, chars long").where("chars > 0 and host != ''")
             .groupBy("host", "path").agg(F.count("*").alias("votes"), F.sum("chars").alias("chars")))
    return votes.groupBy("host").agg(F.max_by("path", F.struct("votes", "chars", "path")).alias("path"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [parse_page(html).text(path) for html, path in
                 zip(batch.column("html").to_pylist(), batch.column("_path").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``page_id, url, html``."""
    # Written, so that Spark knows the table's size when it chooses the join.
    paths = write_scratch_table(winning_paths(pages), "host-paths")
    hosts = paths.select(F.col("host").alias("_host"), F.col("path").alias("_path"))
    return (pages.select("page_id", "url", "html").join(hosts, host_of(F.col("url")) == F.col("_host"), "left")
            .select("page_id", "url", "html", "_path")
            .mapInArrow(_extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every row of ``pages``."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
