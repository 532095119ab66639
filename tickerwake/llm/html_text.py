"""Main text of web pages, by differencing each page with its nearest neighbour.

Pages of a host that have similar paths mostly share a template.  Each page is
paired with the page next to it by path, their text lines are aligned by longest
common subsequence, and lines that both have are deleted.

What the markup itself says comes first: elements such as ``nav`` or ``footer``,
or those with a class like ``sidebar``, are never text, and a marked article is
kept whole, because two articles may well quote the same passage.
"""

from __future__ import annotations

import html
import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerwake.llm.batches import batched_udf
from tickerwake.llm.url_rules import url_host, url_path
from tickerwake.operators.ordering import with_position
from tickerwake.session import checkpoint_root

# Elements whose text is not part of a page's own text.
LEFT_OUT = {
    "aside", "button", "canvas", "dialog", "footer", "form", "head", "header", "iframe", "menu", "nav", "noscript", "object",
    "script", "select", "style", "svg", "template", "textarea", "title",
}
# Words in class, id or role that say the same of any other element, if the whole name consists of them and of words of place or shape.
LEFT_OUT_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "popup", "promo", "related", "respond", "search", "share", "sharing", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "widget",
}
PLACE_WORDS = {
    "area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "column", "container", "desktop", "first", "form", "global",
    "icon", "icons", "inline", "inner", "item", "items", "left", "links", "list", "main", "mobile", "outer", "overlay", "page", "panel", "posts",
    "primary", "right", "second", "secondary", "section", "signup", "site", "slot", "sticky", "stories", "thread", "toggle", "top",
    "unit", "wrap", "wrapper",
}
# Comments and adverts have names of many kinds (reader-comments, comment-body, ad-300x250): one of these words says it all,
# unless another one says that the element only has, lacks or precedes them.
SURE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "comment", "comments", "discussion", "disqus", "sponsored"}
ABOUT_WORDS = {"allowed", "closed", "disabled", "enabled", "free", "has", "hide", "no", "off", "on", "open", "with", "without"}
# Elements that start a new block of text; the rest runs on within one.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav", "ol",
    "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title"}  # markup inside them is text
ARTICLE = {"main": 1, "article": 2}
ENDS_PARAGRAPH = BLOCKS - {"body", "caption", "html", "tbody", "td", "tfoot", "th", "thead", "tr"}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>?""", re.DOTALL
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_BROADCAST_PAGES = 50_000  # with their line numbers a few megabytes


def page_lines(page: str | None) -> list[tuple[bool, str]]:
    """The text blocks of a page in order, and whether each is part of a marked article.

    Character references are decoded and white space inside a block is one space.
    Names leave out neither an article nor, if the page has no other, what it stands in.
    """
    lines, around = _parsed(page or "", set())
    if around:
        lines, _ = _parsed(page or "", around)
    return [(marked > 0, text) for marked, text in lines]


def _named_noise(attributes: str) -> bool:
    names = " ".join(name.strip("\"'") for name in _NAMES.findall(attributes)).lower().split()
    words = [set(re.findall(r"[^\W_]*[^\W\d_][^\W_]*", name)) for name in names]
    sure = any(not own.isdisjoint(SURE_WORDS) and own.isdisjoint(ABOUT_WORDS) for own in words)
    return sure or any(own <= LEFT_OUT_WORDS | PLACE_WORDS and not own.isdisjoint(LEFT_OUT_WORDS) for own in words)


def _parsed(page: str, kept: set[int]) -> tuple[list[tuple[int, str]], set[int]]:
    """The text blocks, and where the elements begin whose names hide the page's only article.

    Blocks are marked 1 in ``main`` and 2 in ``article``.  Names of elements that begin at ``kept`` say nothing.
    """
    lines: list[tuple[int, str]] = []
    open_tags: list[tuple[str, int, int, int]] = []  # name; left out by name 1, as such 2; marked; where it begins
    hidden, around = 0, set()
    block: list[str] = []
    at = 0

    def end_block(marked: int) -> None:
        if text := " ".join("".join(block).split()):
            lines.append((marked, text))
        block.clear()

    while at < len(page):
        found = _MARKUP.search(page, at)
        left_out, marked = open_tags[-1][1:3] if open_tags else (0, 0)
        if not left_out:
            block.append(html.unescape(page[at : found.start() if found else len(page)]))
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if name in BLOCKS:
            end_block(marked)
        elif name == "br":
            block.append("\n")
        if found[1]:
            _close(open_tags, name)
            continue
        if name in ENDS_PARAGRAPH:
            _close(open_tags, "p", ENDS_PARAGRAPH)
            left_out, marked = open_tags[-1][1:3] if open_tags else (0, 0)
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not found[3].endswith("/"):
            mark = ARTICLE.get(name, 0)
            if mark and left_out == 1 and marked < 2:
                hidden = max(hidden, mark)
                around.update(tag[3] for tag in open_tags)
            # Within an article, another one may be a comment or a teaser.
            nameless = name in ("html", "body", "main") or (mark and marked < 2) or found.start() in kept
            noise = 2 if name in LEFT_OUT else int(not nameless and bool(found[3]) and _named_noise(found[3]))
            open_tags.append((name, max(left_out, noise), max(marked, mark), found.start()))
    end_block(open_tags[-1][2] if open_tags else 0)
    return lines, around if hidden > max((marked for marked, _ in lines), default=0) else set()


def _close(open_tags: list[tuple[str, int, int, int]], name: str, within: set[str] = frozenset()) -> None:
    """Close the innermost open ``name`` and what it holds, unless an element of ``within`` stands between."""
    for i in range(len(open_tags) - 1, -1, -1):
        if open_tags[i][0] == name:
            del open_tags[i:]
            return
        if open_tags[i][0] in within:
            return


def common_lines(a: list[int], b: list[int]) -> list[int]:
    """Places in ``a`` of a longest common subsequence with ``b``.

    ``a`` is halved, and ``b`` cut where the two halves have most in common with
    its parts, until single lines are left; lengths come from bit vectors.
    """
    if not a or not b:
        return []
    if len(a) == 1:
        return [0] if a[0] in b else []
    half = len(a) // 2
    ahead = _common_lengths(a[:half], b)
    behind = _common_lengths(a[:half - 1 : -1], b[::-1])[::-1]
    cut = int((ahead + behind).argmax())
    return common_lines(a[:half], b[:cut]) + [half + i for i in common_lines(a[half:], b[cut:])]


def _common_lengths(a: list[int], b: list[int]) -> np.ndarray:
    """The length of the longest common subsequence of ``a`` and each beginning of ``b``."""
    places: dict[int, list[int]] = {line: [] for line in a}
    for i, line in enumerate(b):
        if line in places:
            places[line].append(i)
    # Bits of all lines would take memory by the square of a page; fewer than 256 lines can be this frequent.
    frequent = {line: _bits(own, len(b)) for line, own in places.items() if len(own) > max(1, len(b) // 256)}
    every = (1 << len(b)) - 1
    row = every
    for line in a:
        if places[line]:
            both = row & (frequent.get(line) or _bits(places[line], len(b)))
            row = ((row + both) | (row - both)) & every
    octets = np.frombuffer((every & ~row).to_bytes(len(b) // 8 + 1, "little"), np.uint8)
    return np.concatenate([[0], np.cumsum(np.unpackbits(octets, bitorder="little")[: len(b)], dtype=np.int64)])


def _bits(places: list[int], size: int) -> int:
    """A number with the bits at these places set."""
    if len(places) == 1:
        return 1 << places[0]
    flags = np.zeros(size, np.uint8)
    flags[places] = 1
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _shared(own: list[int], other: list[int]) -> list[int]:
    """Places of the lines of ``own`` that ``other`` has too: the common beginning and end, and what aligns between them."""
    start = _common_start(own, other)
    end = _common_start(own[: start - 1 if start else None : -1], other[: start - 1 if start else None : -1])
    theirs, mine = set(other[start : len(other) - end]), set(own[start : len(own) - end])
    between = [i for i in range(start, len(own) - end) if own[i] in theirs]
    common = common_lines([own[i] for i in between], [line for line in other[start : len(other) - end] if line in mine])
    return [*range(start), *(between[i] for i in common), *range(len(own) - end, len(own))]


def _common_start(a: Sequence, b: Sequence) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _hashed(pages: pd.Series) -> pd.DataFrame:
    """Whether a page marks an article, and a number for each line."""
    lines = pages.map(page_lines)
    hashes = lines.map(lambda page: [xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1 for _, text in page])
    return pd.DataFrame({"article": lines.map(lambda page: any(marked for marked, _ in page)).astype(bool), "lines": hashes})


def _deleted(path: pd.Series, lines: pd.Series, paths: pd.Series, neighbours: pd.Series) -> pd.Series:
    """Lines to delete, by the neighbour whose path has the longest common start with the page's own."""

    def deleted(path: str, lines: np.ndarray, paths: np.ndarray, neighbours: np.ndarray) -> list[int]:
        nearest = max(range(len(paths)), key=lambda i: _common_start(path, paths[i]), default=None)
        if nearest is None:
            return []
        shared = _shared(lines.tolist(), neighbours[nearest].tolist())
        return shared if len(shared) < len(lines) else []

    return pd.Series([deleted(*row) for row in zip(path, lines, paths, neighbours, strict=True)], dtype=object)


def shared_lines(pages: DataFrame) -> DataFrame:
    """``key, deleted`` for rows ``key, url, html``: numbers of the lines that a page shares with its nearest neighbour.

    Neighbours stand next to each other by path within their host.  Equal lines
    under an equal path are the same page.  A page that shares all its lines is a
    copy and keeps them.  Only pages that have lines to delete are returned: none
    with a marked article, and none without a key or host.  Rows with the same
    key are one page.
    """
    hashed = batched_udf("article boolean, lines array<long>")(_hashed)
    place = {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    named = pages.withColumns(place).select("key", "host", "path", hashed("html").alias("page"))
    named = named.where("key is not null and host != ''").select("key", "host", "path", "page.*")
    # A path may lead to many pages, told apart by the query.
    named = named.withColumn("path", F.concat("path", F.lit("#"), F.hex(F.xxhash64("lines"))))
    one = named.groupBy("host", "path").agg(F.min(F.struct("key", "lines")).alias("page"))
    placed = with_position(one.select("host", "path", "page.lines"), [F.col("host"), F.col("path")])
    beside = F.explode(F.array(F.col("pos") - 1, F.col("pos") + 1)).alias("pos")
    near = placed.select("host", beside, F.struct("path", "lines").alias("page")).groupBy("host", "pos")
    paired = placed.select("host", "path", "pos").join(near.agg(F.array_sort(F.collect_list("page")).alias("near")), ["host", "pos"])
    own = named.where("not article").join(paired, ["host", "path"])
    deleted = batched_udf("array<int>")(_deleted)("path", "lines", "near.path", "near.lines")
    return own.select("key", deleted.alias("deleted")).where(F.size("deleted") > 0).dropDuplicates(["key"])


def main_text(pages: DataFrame) -> DataFrame:
    """``key, url, text`` for each row ``key, url, html``: the page's blocks of text, joined by empty lines.

    A page without text, or a null page, has an empty text.
    """
    checkpoint_root(pages.sparkSession)
    deleted = shared_lines(pages).checkpoint()
    if deleted.count() <= _BROADCAST_PAGES:
        deleted = F.broadcast(deleted)

    @batched_udf("string")
    def text_of(pages: pd.Series, deleted: pd.Series) -> pd.Series:
        return pd.Series([_text(*row) for row in zip(pages, deleted, strict=True)], dtype=object)

    return pages.select("key", "url", "html").join(deleted, "key", "left").select("key", "url", text_of("html", "deleted").alias("text"))


def _text(page: str | None, deleted: np.ndarray | None) -> str:
    lines = page_lines(page)
    if any(marked for marked, _ in lines):
        return "\n\n".join(text for marked, text in lines if marked)
    gone = set() if deleted is None else set(deleted)
    return "\n\n".join(text for i, (_, text) in enumerate(lines) if i not in gone)
