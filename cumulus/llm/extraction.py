"""Main text of web pages, found by agreement among the pages of a host.

Each page votes for the container that holds most of its running text, named
by the generalised tags and classes on the way to it.  Spark counts the votes
of every host, and all pages of the host are read again through the winning
path.  So a page whose own layout is misleading follows the others.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.texts import slices

#: Containers and marked elements deeper than this count as part of the one around them.
DEEPEST = 60
#: A container must keep this share of its parent's text to be preferred to it.
KEPT_SHARE = 0.8

# A tag begins with a letter, slash or mark right after the bracket; any other bracket
# is text.  Quotes only count after an equals sign.  A tag that never ends takes the
# rest of the page, so that each character is read once.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?=[a-zA-Z/!?])([/!?]?)([a-zA-Z][^\s/>]*+)?+((?:[^>=]|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)""", re.S
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements whose content is no text, never the article's text, or ends at once.
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "object", "xmp"}
_ASIDE = {"head", "nav", "footer", "aside", "button", "select", "menu", "dialog"}
# Left out too, unless they hold the article.
_FORMS = {"form", "fieldset"}
# All that a head can hold; anything else ends it.
_IN_HEAD = {"title", "meta", "link", "base", "script", "style", "noscript", "template"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_CONTAINERS = {"article", "main", "section", "div", "td", "body"}
# Elements that a new one of the same group ends.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Words in a class, id or role that mark menus, notices, adverts, comments and the like.
_OTHER_PARTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|overlay|menu|nav\w*|breadcrumbs?"
    r"|pagination|pager|side-?bar|footer|masthead|site-?header|comments?|comment-?list|discussion|feedback|user-feedback|reactions?|guest-?book|respon[ds]\w*|repl(?:y|ies)|disqus|share|sharing|social"
    r"|related|recommend\w*|subscribe|newsletter|signup|login|search|widget|toolbar|skip-?link|hidden|complementary|contentinfo)(?=$|[\s_\d-])",
    re.I,
)
#: Ids of sections that are no part of the article around them.
_COMMENTS = re.compile(r"comments?|respond|replies|disqus\w*", re.I)
# Names of a paragraph that mark it as no part of the article; others tell its topic.
_NO_PARAGRAPH = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|hidden|subscribe|newsletter|breadcrumbs?|share|sharing)(?=$|[\s_-])", re.I)
#: Left-out parts that lie around an article rather than in it.
_AROUND = re.compile(
    r"(?:^|[\s_-])(?:menu|nav\w*|side-?bar|footer|masthead|site-?header|comments?|comment-?list|respond|disqus|complementary|contentinfo)(?=$|[\s_\d-])", re.I
)


class Block(NamedTuple):
    """A stretch of text between block tags, and the path of its containers.

    An empty text stands for a part that was left out and lies around articles.
    """

    path: tuple[str, ...]
    text: str
    linked: int


def _general(tag: str, names: dict[str, str]) -> str:
    classes = sorted({re.sub(r"\d+", "0", c.lower()) for c in names.get("class", "").split()})
    return ".".join([tag, *classes])


def _marked(tag: str, names: dict[str, str], inside: bool) -> bool:
    """Whether an element's names mark it as no part of the article; ids of headings and sections tell their topic."""
    if tag in ("html", "body", "article", "main"):
        return False
    if tag == "p" and inside:
        return any(_NO_PARAGRAPH.search(x) for x in names.values())
    if tag in _HEADINGS or (tag == "section" and inside):
        if tag == "section" and _COMMENTS.fullmatch(names.get("id", "")):
            return True
        names = {key: value for key, value in names.items() if key != "id"}
    return any(_OTHER_PARTS.search(x) for x in names.values())


def _holders(found: list[tuple[Block, tuple[int, ...]]], mains: list[tuple[int, ...]], articles: list[tuple[int, ...]]) -> set[int]:
    """The marked elements that hold the page's main part, its only article or most of its running text."""
    kept = {mark for within in mains for mark in within}
    if len(articles) == 1:
        return kept.union(articles[0])
    sizes: dict[tuple[int, ...], int] = {}
    for block, within in found:
        # Elements in one that is left out count by themselves.
        key = () if kept.issuperset(within) else within
        sizes[key] = sizes.get(key, 0) + len(block.text) - min(block.linked, len(block.text))
    most = max(sizes, key=lambda key: sizes[key], default=())
    if 2 * sizes.get(most, 0) > sum(sizes.values()) or (sizes.get(most) and not sizes.get(())):
        kept.update(most)
    return kept


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page without the parts that are never its article."""
    found_blocks: list[tuple[Block, tuple[int, ...]]] = []
    stack: list[tuple[str, bool, bool, bool]] = []  # tag, left out, container, marked
    path: list[str] = []
    parts: list[str] = []
    within: list[int] = []  # marked elements around this place
    marks = 0
    opened: Counter[str] = Counter()
    borders: list[tuple[tuple[str, ...], int]] = []
    mains: list[tuple[int, ...]] = []
    articles: list[tuple[int, ...]] = []
    out, links, linked, at, end = 0, 0, 0, 0, len(page)

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                found_blocks.append((Block(tuple(path), text, linked), tuple(within)))
            parts.clear()
        linked = 0

    def pop() -> None:
        nonlocal out, links
        tag, left_out, container, marked = stack.pop()
        opened[tag] -= 1
        out -= left_out
        links -= tag == "a"
        if marked:
            flush()
            within.pop()
        if container:
            path.pop()

    while at < end:
        found = _MARKUP.search(page, at)
        text = page[at : found.start() if found else end]
        if stack and stack[-1][0] == "head" and text.strip():
            pop()
        if text and not out:
            parts.append(text)
            linked += len(text) if links else 0
        if not found:
            break
        at, closing, tag = found.end(), found[1], (found[2] or "").lower()
        if not tag or closing in ("!", "?"):
            continue
        if tag not in _INLINE:
            flush()
        if closing:
            if opened[tag]:
                while stack[-1][0] != tag:
                    pop()
                pop()
            continue
        if stack and stack[-1][0] == "head" and tag not in _IN_HEAD:
            pop()
        if tag in _RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = close.end() if close else end
            continue
        if tag in _VOID:
            continue
        while stack and stack[-1][0] in _ENDS.get(tag, ()):
            pop()
        names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(found[3])} if found[3] else {}
        inside = bool(opened["article"] or opened["main"])
        left_out = tag in _ASIDE or (tag == "header" and not inside)
        marked = not left_out and len(within) < DEEPEST and (tag in _FORMS or _marked(tag, names, inside))
        if marked and tag in _INLINE:
            left_out, marked = True, False
        if not out and (tag == "main" or names.get("role", "").lower() == "main"):
            mains.append(tuple(within))
        if not out and tag == "article" and not opened["article"] and not any(_OTHER_PARTS.search(x) for x in names.values()):
            articles.append(tuple(within))
        if not out and (tag in ("nav", "footer", "aside", "menu", "header") and left_out or marked and any(_AROUND.search(x) for x in names.values())):
            borders.append((tuple(path), marks + 1 if marked else 0))
        container = tag in _CONTAINERS and len(path) < DEEPEST
        if container:
            path.append(_general(tag, names))
        stack.append((tag, left_out, container, marked))
        opened[tag] += 1
        if marked:
            marks += 1
            within.append(marks)
        out += left_out
        links += tag == "a"
    flush()
    kept = _holders(found_blocks, mains, articles)
    blocks = [block for block, around in found_blocks if kept.issuperset(around)]
    return blocks + [Block(place, "", 0) for place, mark in borders if mark not in kept] if blocks else []


def best_path(blocks: list[Block]) -> tuple[str, ...]:
    """The container of the article.

    The innermost one that still holds most of the text outside links tells
    where the article is.  The article or main element around it, and then all
    containers without menus, comments and the like beside it, belong to it.
    """
    path: tuple[str, ...] = ()
    weights: dict[tuple[str, ...], int] = {}
    for block in blocks:
        for depth in range(len(block.path) + 1):
            key = block.path[:depth]
            weights[key] = weights.get(key, 0) + len(block.text) - min(block.linked, len(block.text))
    while True:
        inner = [key for key in weights if len(key) == len(path) + 1 and key[: len(path)] == path]
        best = max(inner, key=lambda key: (weights[key], key), default=None)
        if best is None or weights[best] < KEPT_SHARE * weights[path]:
            break
        path = best
    for tag in ("article", "main"):
        depth = next((i for i, name in enumerate(path, 1) if name.split(".")[0] == tag), None)
        if depth:
            path = path[:depth]
            break
    borders = [block.path for block in blocks if not block.text]
    while path and not any(x[: len(path) - 1] == path[:-1] and x[: len(path)] != path for x in borders):
        path = path[:-1]
    return path


def text_at(blocks: list[Block], path: tuple[str, ...]) -> str | None:
    """The text within the container that a path names; null if there is none."""
    texts = [block.text for block in blocks if block.text and block.path[: len(path)] == path]
    return " ".join(texts) if texts else None


def extract_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Extract the main text of every page: ``page_id, url, text, n_chars``.

    A null or empty page has an empty text.  Pages without a host in their url
    vote together, repeated rows are extracted each, other columns are ignored
    and an empty table gives an empty result.  Of paths with equal votes, the
    one first in alphabetical order wins.
    """
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html")).withColumn(
        "host", F.coalesce(F.lower(F.regexp_extract("url", "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    )

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = [best_path(blocks) if (blocks := page_blocks(page or "")) else None for page in batch.column("html").to_pylist()]
            paths = pa.array([None if path is None else " ".join(path) for path in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("host"), paths], ["host", "path"])

    votes = rows.select("host", "html").mapInArrow(vote, "host string, path string").where("path is not null")
    winners = (
        votes.groupBy("host", "path").count()
        .groupBy("host")
        .agg(F.min(F.struct((-F.col("count")).alias("votes"), "path"))["path"].alias("path"))
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = []
            for page, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist(), strict=True):
                blocks = page_blocks(page or "")
                text = text_at(blocks, tuple(path.split())) if path is not None else None
                texts.append(text if text is not None else text_at(blocks, best_path(blocks)) or "")
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    kind = pages.schema[id_column].dataType.simpleString()
    return rows.join(winners, "host", "left").select("page_id", "url", "html", "path").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long"
    )
