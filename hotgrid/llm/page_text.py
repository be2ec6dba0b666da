"""Main text of web pages from parser events and smoothed text-to-tag ratios.

The standard library's parser reads the page as a stream of events. Each block
of text between block-level tags is one line, with the number of its visible
characters and of the tags met on the way to its end. The ratio of text to tags
is high in articles and low in menus and link lists. The ratios are smoothed
with a Gaussian over the neighbouring lines, so a short paragraph inside an
article keeps the level of its surroundings, and lines above a threshold (the
mean of the two cluster centres of all ratios) mark the content. The content
region is the smallest element that holds nearly all of their text, or the
``article`` around it; its blocks are the result, in page order, without those
in elements that by tag, role, class or id are menus, headers, footers,
sidebars, notices, adverts, forms or comments. Where no ``article`` bounds the
region, titles and short sections may have elements of their own, so the text
around it in ``main``, or else in the page, belongs to the result too; lists of
links and copyright lines there and at the region's edges are left out.

Character references are decoded, white space within a block becomes one space,
and blocks are joined by an empty line. A null or empty page, or one without
text, gives an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.tables import read_columns

SIGMA = 1.5
REGION_SHARE = 0.9

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary "
    "table tbody td template tfoot th thead title tr ul".split()
)
# Elements that can hold a whole article.
CONTAINERS = frozenset("article body center div html main section table tbody td tr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of an article.
UNWANTED = frozenset(
    "aside button canvas dialog fieldset footer form head iframe input label menu nav noscript object option script "
    "select style svg template textarea title".split()
)
UNWANTED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
UNWANTED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|adv|advert\w*|banner|breadcrumbs?|comment(?:s|list|area)?|consent|cookies?|disqus|footer|gdpr|header|login|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notice|notification|pagination|popup|privacy|promo\w*|related|replies|respond|share|sharing|sidebar|"
    r"signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
WHOLE_PAGE = frozenset(("html", "body", "main"))
# Elements whose class or id tells what their text is about.
NAMED_FOR_TEXT = frozenset("h1 h2 h3 h4 h5 h6 p".split())
# Where a name like "userComments" has a new word.
NEW_WORD = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
SPACE = re.compile(r"[\s\x00]+")
# Blocks of nothing but links, in a row, that make a menu.
MENU_LINKS = 3
COPYRIGHT = ("©", "Copyright ", "(c) ")


class PageReader(HTMLParser):
    """Collects blocks of text as ``(text, containers around it, tags, links)``, leaving unwanted elements out.

    ``links`` is the number of links in a block that has no other text, else 0.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, tuple[int, ...], int, int]] = []
        self.articles: set[int] = set()
        self.mains: set[int] = set()
        # Open elements as (tag, number, unwanted, named); an unwanted element makes all inside it unwanted.
        # ``named`` has the elements around that are unwanted by name, unless they turn out to hold the title.
        self.open: list[tuple[str, int, bool, tuple[int, ...]]] = [("", 0, False, ())]
        self.named: list[tuple[int, ...]] = []
        self.titled: set[int] = set()
        self.text: list[str] = []
        self.tags, self.count, self.links, self.plain = 0, 0, 0, False

    def end_block(self) -> None:
        if self.text:
            text = SPACE.sub(" ", "".join(self.text)).strip()
            if text:
                around = tuple(number for tag, number, *_ in self.open if not tag or tag in CONTAINERS)
                # A page's title is no part of a menu, even if it is a link.
                plain = self.plain or any(tag == "h1" for tag, *_ in self.open)
                self.blocks.append((text, around, self.tags, 0 if plain else self.links))
                self.named.append(self.open[-1][3])
                self.tags = 0
            self.text, self.links, self.plain = [], 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_block()
            # A paragraph ends where the next block begins, with or without its end tag.
            self.close_element("p")
            if tag in ("li", "dt", "dd", "tr", "td", "th", "option") and self.open[-1][0] == tag:
                self.open.pop()
        elif tag == "br":
            self.text.append(" ")
        if tag not in VOID:
            self.count += 1
            _, _, unwanted, named = self.open[-1]
            if tag == "h1":
                self.titled.update(named)
            elif self.unwanted_name(tag, attrs):
                named = *named, self.count
            self.open.append((tag, self.count, unwanted or self.unwanted(tag, attrs), named))
            if tag == "article":
                self.articles.add(self.count)
            elif tag == "main":
                self.mains.add(self.count)

    def unwanted(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in UNWANTED:
            return True
        if tag == "header":
            # A header inside an article holds its title; elsewhere it is the page's.
            return all(outer not in ("article", "main") for outer, *_ in self.open)
        return tag not in WHOLE_PAGE and any(name == "role" and value and value.lower() in UNWANTED_ROLES for name, value in attrs)

    def unwanted_name(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether a class or id names page furniture; a heading or paragraph is named for what it says."""
        if tag in WHOLE_PAGE or tag in NAMED_FOR_TEXT or tag == "article" and all(outer != "article" for outer, *_ in self.open):
            return False
        return any(value and name in ("class", "id") and UNWANTED_NAMES.search(NEW_WORD.sub("-", value)) for name, value in attrs)

    def wanted_blocks(self) -> list[tuple[str, tuple[int, ...], int, int]]:
        """The blocks outside elements unwanted by name; one that holds the page's title is kept."""
        return [block for block, named in zip(self.blocks, self.named) if self.titled.issuperset(named)]

    def close_element(self, tag: str) -> None:
        """Close the innermost open ``tag`` and what is open inside it, but no block around a paragraph."""
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth][0]
            if name == tag:
                del self.open[depth:]
                return
            if name in BLOCKS and (tag not in BLOCKS or tag == "p"):
                return

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_block()
        self.close_element(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)
            if any(tag == "a" for tag, *_ in self.open[-3:]):
                self.links += 1
            elif not self.plain:
                self.plain = any(map(str.isalnum, data))


def content_lines(lengths: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which lines lie in regions of high text-to-tag ratio."""
    ratio = lengths / np.maximum(tags, 1)
    reach = np.arange(-4, 5)
    kernel = np.exp(-0.5 * (reach / SIGMA) ** 2)
    smooth = np.convolve(ratio, kernel, "same") if len(ratio) >= len(kernel) else np.convolve(ratio, kernel)[4 : 4 + len(ratio)]
    smooth /= np.convolve(np.ones(len(ratio)), kernel)[4 : 4 + len(ratio)]
    low, high = smooth.min(), smooth.max()
    for _ in range(10):
        upper = smooth >= (low + high) / 2
        if upper.all():
            break
        low, high = smooth[~upper].mean(), smooth[upper].mean()
    return smooth >= (low + high) / 2


def menu_lines(links: list[int]) -> np.ndarray:
    """Which lines are menus: links alone, at least ``MENU_LINKS`` in a row; ``links`` is 0 for lines with other text."""
    menu, start = np.zeros(len(links), bool), 0
    for end in range(len(links) + 1):
        if end == len(links) or not links[end]:
            menu[start:end] = sum(links[start:end]) >= MENU_LINKS
            start = end + 1
    return menu


def main_text(html: str | None) -> str:
    """The article of a page, blocks joined by an empty line."""
    if not html:
        return ""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    blocks = reader.wanted_blocks()
    if not blocks:
        return ""
    lengths = np.array([len(text) for text, *_ in blocks], float)
    menu = menu_lines([links for *_, links in blocks])
    content = content_lines(lengths, np.array([tags for _, _, tags, _ in blocks], float))
    if (content & ~menu).any():
        content &= ~menu
    held: dict[int, float] = {}
    for (_, path, *_), length, chosen in zip(blocks, lengths, content):
        if chosen:
            for element in path:
                held[element] = held.get(element, 0) + length
    # Elements are numbered as they open, so of those that hold enough the last is the smallest.
    region = max(element for element, length in held.items() if length >= REGION_SHARE * held[0])
    inside = next(path for _, path, *_ in blocks if region in path)
    around = inside[: inside.index(region) + 1]
    articles = [element for element in around if element in reader.articles]
    if articles:
        chosen = [k for k, (_, path, *_) in enumerate(blocks) if articles[-1] in path]
    else:
        edge = [menu[k] or text.startswith(COPYRIGHT) for k, (text, *_) in enumerate(blocks)]
        held_by_region = [k for k, (_, path, *_) in enumerate(blocks) if region in path]
        core = [k for k in held_by_region if not edge[k]] or held_by_region
        outer = next((element for element in around if element in reader.mains), 0)
        chosen = [k for k, (_, path, *_) in enumerate(blocks) if outer in path and (core[0] <= k <= core[-1] or not edge[k])]
    return "\n\n".join(blocks[k][0] for k in chosen)


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with its html replaced by ``text``."""
    keep = [field for field in pages.schema.fields if field.name not in (html_col, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(html_col)], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in keep], texts], [*[f.name for f in keep], "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keep) + ", text string"
    return pages.select(*[f.name for f in keep], html_col).mapInArrow(run, schema.removeprefix(", "))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``, with its length in characters."""
    texts = extract(read_columns(spark, folder, "pages", "page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))
