"""Extract the main text of web pages.

A page is flattened into text blocks.  Each block is described by its words, its share
of link text, the same for its neighbours, and where it stands; a decision tree tells
article text from the rest.  It is trained on a table of labelled blocks from sketches
of page layouts, with and without elements that name the page's parts.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that begin and end a block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td"
    " tfoot th thead tr ul".split()
)
# Elements whose content is no text of the page; that of the first ones ends with the page if nothing closes them.
_RAW = frozenset("script style textarea title template".split())
_HIDDEN = _RAW | frozenset("noscript iframe svg button select".split())
_ASIDE = frozenset("nav footer header aside form menu dialog".split())
_ARTICLE = frozenset("article main".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE = frozenset("p blockquote pre".split())
# A class, id or role names a part beside the article if it has one of the first words and otherwise only others of both lines.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " disqus footer header login masthead menu modal nav navbar navigation newsletter notice notices popup promo promos promotion related replies reply"
    " search share sharing sidebar signup social sponsor sponsored sponsors subscribe subscription widget widgets".split()
)
_PLAIN_WORDS = frozenset(
    "area bar block bottom box container content global group inner item items left links list main outer page primary right secondary section site slot"
    " thread top unit wrap wrapper".split()
)
_NAMED = re.compile(r"""(?<![^\s"'])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A comment, a tag or a declaration; what is never closed ends with the page.  Quotes only count after an equals sign.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""",
    re.I | re.S,
)


class Block(NamedTuple):
    """A block's text and what the tree looks at."""

    text: str
    words: int
    link_density: float
    region: int  # 1 inside an article element, -1 outside one that the page has, 0 if it has none
    set_aside: int  # 1 in a part that is named as no article text
    kind: int  # 2 for a heading, 1 for a paragraph


#: What describes a block, in order: itself, its neighbours, its place.
FEATURES = ("words", "link_density", "words_before", "links_before", "words_after", "links_after", "region", "set_aside", "kind")
_EDGE = Block("", 0, 0.0, 0, 0, 0)


def described(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Each block's features."""
    return [
        (b.words, b.link_density, before.words, before.link_density, after.words, after.link_density, b.region, b.set_aside, b.kind)
        for before, b, after in zip([_EDGE, *blocks], blocks, [*blocks[1:], _EDGE], strict=False)
    ]


def labelled_blocks(pages: int = 100) -> tuple[tuple[float, ...], ...]:
    """Blocks of sketched pages: their features, then 1 for article text.

    Half of the pages mark the article by an element, half mark the parts beside it.
    """
    draw = random.Random(1)
    rows = []
    for page in range(pages):
        inside, outside = ((1, -1), (0, 0))[page % 2]
        named = page // 2 % 2
        blocks: list[tuple[Block, int]] = []

        def put(label: int, words: tuple[int, int], links: float, kind: int, region: int, aside: int, blocks: list = blocks) -> None:
            blocks.append((Block("", draw.randint(*words), links, region, aside, kind), label))

        if draw.random() < 0.5:  # the site's name
            put(0, (1, 5), draw.choice([0.0, 1.0]), 0, outside, named)
        for _ in range(draw.choice([0, 0, 1, 2, 4, 6])):  # a menu
            put(0, (1, 3), 1.0, 0, outside, named)
        if draw.random() < 0.5:  # a line above the article: an advert, a notice
            put(0, (3, 40), draw.choice([0.0, 0.5, 1.0]), draw.choice([0, 0, 1]), outside, 1 if named or not outside else 0)
        if draw.random() < 0.8:
            put(1, (1, 14), 0.0, 2, inside, 0)
        if draw.random() < 0.5:  # who wrote it, or a lead
            put(1, (2, 12), draw.choice([0.0, 0.0, 0.4]), 1, inside, 0)
        for _ in range(draw.randint(1, 4)):
            put(1, (15, 150), draw.choice([0.0, 0.0, 0.1, 0.3]), draw.choice([0, 1, 1]), inside, 0)
            if draw.random() < 0.3:
                put(1, (1, 9), 0.0, draw.choice([1, 2]), inside, 0)
            if draw.random() < 0.3 and inside:  # links that belong to the article
                for _ in range(3):
                    put(1, (1, 8), 1.0, 0, inside, 0)
            if draw.random() < 0.2:  # an advert between paragraphs
                put(0, (2, 60), draw.choice([0.0, 1.0]), draw.choice([0, 1]), inside, 1)
        if draw.random() < 0.5:
            put(1, (1, 12), 0.0, 1, inside, 0)
        for _ in range(draw.randint(0, 3)):  # readers' comments
            put(0, (2, 60), 0.0, draw.choice([0, 1, 2]), draw.choice([inside, outside]), 1)
        for _ in range(draw.choice([0, 0, 1, 2, 3])):  # a footer
            put(0, (1, 12), draw.choice([0.6, 1.0]), draw.choice([0, 1]), outside, named)
        if draw.random() < 0.4:  # whose page it is
            put(0, (2, 12), 0.0, 0, outside, named)
        rows += [(*features, label) for features, (_, label) in zip(described([b for b, _ in blocks]), blocks, strict=True)]
    return tuple(rows)


class Split(NamedTuple):
    """Blocks whose feature is at most the threshold go to ``low``, others to ``high``."""

    feature: int
    threshold: float
    low: Split | int
    high: Split | int


def train_tree(rows: tuple[tuple[float, ...], ...], depth: int = 8) -> Split | int:
    """A decision tree over labelled rows that splits where Gini impurity falls most."""
    labels = [r[-1] for r in rows]
    if depth == 0 or len(set(labels)) == 1:
        return int(2 * sum(labels) >= len(labels))
    best = None
    for feature in range(len(rows[0]) - 1):
        values = sorted({r[feature] for r in rows})
        for a, b in zip(values, values[1:], strict=False):
            sides = [[r[-1] for r in rows if (r[feature] <= (a + b) / 2) == low] for low in (True, False)]
            impurity = sum(sum(s) * (len(s) - sum(s)) / len(s) for s in sides)
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, (a + b) / 2
    if best is None:
        return int(2 * sum(labels) >= len(labels))
    _, feature, threshold = best
    low, high = ([r for r in rows if (r[feature] <= threshold) == side] for side in (True, False))
    return Split(feature, threshold, train_tree(tuple(low), depth - 1), train_tree(tuple(high), depth - 1))


def _keeps(tree: Split | int, features: tuple[float, ...]) -> bool:
    while isinstance(tree, Split):
        tree = tree.low if features[tree.feature] <= tree.threshold else tree.high
    return bool(tree)


@lru_cache(10_000)
def _names_aside(names: str) -> bool:
    """Whether one of the names, as a whole, stands for a part beside the article."""
    for name in names.strip("\"'").split():
        words = {w.lower() for w in _WORD.findall(name)}
        if words & _ASIDE_WORDS and words <= _ASIDE_WORDS | _PLAIN_WORDS:
            return True
    return False


def text_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, white space collapsed and references decoded.

    The page is read once from start to end, whatever it holds.
    """
    blocks: list[Block] = []
    open_tags: list[tuple[str, int, int]] = []  # element, inside an article, set aside
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked: list[str] = []
    in_link, has_article = False, False
    never_closed: set[str] = set()

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            links = len(" ".join(html.unescape(" ".join(linked)).split()))
            name, article, aside = open_tags[-1] if open_tags else ("", 0, 0)
            kind = 2 if name in _HEADINGS else int(name in _PROSE)
            blocks.append(Block(text, text.count(" ") + 1, min(1.0, links / len(text)), article, aside, kind))
        parts.clear()
        linked.clear()

    at = 0
    while token := _TAG.search(page, at):
        text, at = page[at : token.start()], token.end()
        parts.append(text)
        if in_link:
            linked.append(text)
        closes, name = token[1], (token[2] or "").lower()
        if name in _HIDDEN and not closes and not (name == "svg" and token[3].endswith("/")):
            end = None if name in never_closed else re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            if end:
                at = end.end()
            elif name in _RAW:
                at = len(page)
            else:
                never_closed.add(name)
        elif name == "a":
            in_link = not closes
        elif name == "br":
            parts.append(" ")
        if name not in _BLOCKS:
            continue
        end_block()
        if closes:
            while opened[name]:
                last = open_tags.pop()[0]
                opened[last] -= 1
                if last == name:
                    break
        elif name != "hr":
            if name in ("p", "li", "tr", "td", "th", "option", "dd", "dt") and open_tags and open_tags[-1][0] == name:
                open_tags.pop()
                opened[name] -= 1
            _, article, aside = open_tags[-1] if open_tags else ("", 0, 0)
            has_article |= name in _ARTICLE
            named = name not in ("html", "body", "main", "article") and any(_names_aside(m[1]) for m in _NAMED.finditer(token[3]))
            # A heading's own header element belongs to the article it stands in.
            beside = name in _ASIDE and not (name == "header" and article)
            opened[name] += 1
            open_tags.append((name, int(article or name in _ARTICLE), int(aside or named or beside)))
    parts.append(page[at:])
    end_block()
    return [b._replace(region=b.region or -1) for b in blocks] if has_article else blocks


def main_text(page: str, tree: Split | int) -> str:
    """The blocks that the tree takes for article text, one a line."""
    blocks = text_blocks(page)
    return "\n".join(b.text for b, features in zip(blocks, described(blocks), strict=True) if _keeps(tree, features))


def extract_main_text(pages: DataFrame, labelled: tuple[tuple[float, ...], ...] | None = None) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``, from its whole ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, comments
    and markup go.  A page that is null, empty or without an article has an empty
    text.  Other columns are ignored.  ``labelled`` replaces the table that the tree
    learns from, see :func:`labelled_blocks`.
    """
    tree = train_tree(labelled or labelled_blocks())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, tree) for page in batch.column("html").to_pylist()]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    wanted = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    return wanted.mapInArrow(rows, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
