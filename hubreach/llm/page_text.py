"""Main text of web pages by tag-path ratios.

Every piece of text hangs on a path of tags from the root of its page.  Text of
one kind shares its path, so the length of text and the punctuation per path tell
prose from menus.  The two ratios are smoothed over neighbouring pieces, fused
and compared with a threshold; the element that holds the chosen pieces is the
article, and all its text but nested boilerplate is returned.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)(?=[\s/>])[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.S | re.I,
)
"""Comments, elements whose content is no text, tags with their attributes, declarations."""

EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i kbd label mark q s samp small span strong sub sup time tt u var wbr img".split())
"""Tags that don't end a block of text."""

ARTICLE_TAGS = frozenset(["article", "main"])
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu button select dialog head".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner sponsored promo nav navbar navigation menu breadcrumb breadcrumbs sidebar footer header masthead"
    " cookie cookies consent notice popup modal newsletter subscribe share social related comment comments replies disqus".split()
)
PLACING_WORDS = frozenset("site page main top bottom left right primary secondary global mobile box bar block area section container wrapper list links posts articles buttons user users reader readers thread".split())
"""An element whose class, id or role is made of the former words, perhaps with some of the
latter, is something other than the article.  Any other word in the name makes it content."""
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

CLOSED_BY = {
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "td", "th"]),
    "td": frozenset(["td", "th"]),
    "th": frozenset(["td", "th"]),
    "option": frozenset(["option"]),
}
"""Open elements that a new one of the same kind closes, up to the list or table around them."""
ENCLOSING = frozenset("ul ol dl table article section div main body".split())

NEVER_NAMED = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
"""Tags that are not judged by their names."""

SPACE = re.compile(r"\s+")
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？؟।]")


class PageBlock:
    """A run of text without a block boundary, with the names and numbers of the elements around it."""

    __slots__ = ("names", "elements", "text", "path")

    def __init__(self, names: tuple[str, ...], elements: tuple[int, ...], text: str):
        self.names, self.elements, self.text = names, elements, text
        self.path = tuple(n for n in names if n not in INLINE)


def names_boilerplate(attributes: str) -> bool:
    """Whether a class, id or role among the attributes of a tag stands for boilerplate."""
    for found in NAMED.finditer(attributes):
        for name in next(filter(None, found.groups()), "").lower().split():
            words = {w for w in re.split(r"[-_]+", name) if w and not w.isdigit()}
            if not words.isdisjoint(BOILERPLATE_WORDS) and words <= BOILERPLATE_WORDS | PLACING_WORDS:
                return True
    return False


def page_blocks(page: str, spared: frozenset[int] = frozenset()) -> list[PageBlock]:
    """The blocks of a page outside boilerplate elements, in order.

    Character references are decoded and white space becomes single blanks.  Tags
    that are never closed end with their parent.  An element that holds half of the
    text, or of that in article and main elements if there is any, isn't left out for
    its name; ``spared`` has the numbers of those found so far.
    """
    blocks, pending, made = [], [], 0
    texts, articles = Counter(), Counter()  # characters by element with such a name; 0 is the page
    names: list[str] = []
    elements: list[int] = []
    hidden: list[bool] = []
    named: list[tuple[int, ...] | None] = []  # the elements around with such a name; None inside a boilerplate tag

    def flush() -> None:
        if pending:
            text = SPACE.sub(" ", html.unescape("".join(pending))).strip()
            if text:
                blocks.append(PageBlock(tuple(names), tuple(elements), text))
            pending.clear()

    def close(at: int) -> None:
        del names[at:], elements[at:], hidden[at:], named[at:]

    def take(text: str) -> None:
        if not (hidden and hidden[-1]):
            pending.append(text)
        around = named[-1] if named else ()
        if around is not None:
            size, marked = len(text.strip()), not ARTICLE_TAGS.isdisjoint(names)
            for element in (0, *around):
                texts[element] += size
                articles[element] += size * marked

    end = 0
    for found in TOKEN.finditer(page):
        if found.start() > end:
            take(page[end : found.start()])
        end = found.end()
        name = found[3]
        if not name:
            continue
        name = name.lower()
        if name == "br":  # a line of the same block
            pending.append(" ")
            continue
        if name not in INLINE:
            flush()
        if found[2]:
            if name in names:
                close(len(names) - 1 - names[::-1].index(name))
            continue
        if name in EMPTY:
            continue
        if name not in INLINE and "p" in names:  # a paragraph holds no blocks
            close(names.index("p"))
        if name in CLOSED_BY:
            for at in range(len(names) - 1, -1, -1):
                if names[at] in ENCLOSING:
                    break
                if names[at] in CLOSED_BY[name]:
                    close(at)
                    break
        attributes = found[4]
        if attributes.endswith("/") and name not in INLINE:
            continue
        made += 1
        names.append(name)
        elements.append(made)
        around = named[-1] if named else ()
        if name in BOILERPLATE_TAGS:
            around = None
        elif around is not None and "=" in attributes and name not in NEVER_NAMED and names_boilerplate(attributes):
            around = (*around, made)
        named.append(around)
        hidden.append(around is None or not spared.issuperset(around))
    if end < len(page):
        take(page[end:])
    flush()
    held = articles if articles[0] else texts
    large = frozenset(element for element, size in held.items() if element and 2 * size >= held[0] > 0)
    return blocks if large <= spared else page_blocks(page, large)


def path_scores(blocks: list[PageBlock]) -> np.ndarray:
    """For each block, the fused ratio of text length and punctuation of its path, smoothed."""
    paths: dict[tuple[str, ...], list[int]] = {}
    for block in blocks:
        sums = paths.setdefault(block.path, [0, 0, 0])
        sums[0] += 1
        sums[1] += len(block.text)
        sums[2] += len(PUNCTUATION.findall(block.text))
    length = np.array([paths[b.path][1] / paths[b.path][0] for b in blocks])
    marks = np.array([paths[b.path][2] / paths[b.path][0] for b in blocks])

    def smooth(values: np.ndarray) -> np.ndarray:
        return np.convolve(np.pad(values, 1, "edge"), [0.25, 0.5, 0.25], "valid")

    return smooth(length) * (1 + smooth(marks))


def main_text(page: str) -> str:
    """The article of a page, a line for each block; empty if there is none.

    Blocks are chosen whose score reaches the page's mean score less its standard
    deviation.  Where most of their text is in article or main elements, these hold the
    article.  Otherwise it is the lowest element that holds all chosen blocks, and more
    than a single paragraph.
    """
    blocks = page_blocks(page)
    if not blocks:
        return ""
    scores = path_scores(blocks)
    least = min(scores.mean() - scores.std(), scores.max())
    chosen = [b for b, score in zip(blocks, scores) if score >= least]
    marked = [b for b in chosen if not ARTICLE_TAGS.isdisjoint(b.names)]
    if sum(len(b.text) for b in marked) >= 0.8 * sum(len(b.text) for b in chosen):
        chosen = marked
    around = commonprefix([b.elements for b in chosen])
    names = chosen[0].names[: len(around)]
    depth = next((i + 1 for i, name in enumerate(names) if name in ARTICLE_TAGS), 0)
    if not depth:
        held = Counter(element for b in blocks for element in b.elements)
        depth = sum(held[element] > 1 for element in around)
    return "\n".join(b.text for b in blocks if b.elements[:depth] == around[:depth])


def extract_pages(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Per row of ``pages``: page_id, url, text, n_chars.

    Pages that are null, empty or without an article give an empty text.  Repeated
    rows are extracted one by one, an empty table gives an empty result, and other
    columns are ignored.
    """
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(x.as_py() or "") for x in part.column(2)]
                columns = [*part.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select(key, url, page).mapInArrow(extract, f"page_id {kinds[key]}, url {kinds[url]}, text string, n_chars long")
