"""Main text of web pages: flat text blocks classified by a small decision tree.

A page is read as a flat row of text blocks.  Each has its word count and link
density, those of its neighbours, and what the enclosing elements say about it.
A tree grown from a small labelled table tells main text from menus, notices,
adverts, comments and the like.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.arrow_maps import add_columns
from starloom.llm.labelled_blocks import PAGES

_TOKEN = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(?P<raw>script|style|title|noscript|template|svg|math|iframe|object|textarea|select|button|canvas|audio|video)
      \b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
  | <(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>(?:[^<>"']|"[^"<]*"|'[^'<]*')*+)>
  | <[/!?a-z][^>]*>
""", re.S | re.I | re.X)
_UNFINISHED = re.compile(r"<[/!?a-z]", re.I)
_ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|aria-label|hidden|aria-hidden|style)
    (?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I | re.X)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
SIDE_TAGS = frozenset("aside dialog footer form menu nav".split())
#: Words of classes, ids and roles that name something other than the article.
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsense aside banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright disclaimer discussion disqus feedback footer form gdpr"
    " login masthead menu modal nav navbar navigation newsletter notice notification overlay pager pagination popup"
    " promo promotion recommended related replies reply respond search share sharing sidebar signup skip social"
    " sponsor sponsored subscribe subscription toolbar topbar widget widgets".split())
MAIN_WORDS = frozenset("article content entry main post story".split())
WRAPPER_WORDS = frozenset("area box container grid inner layout outer row wrap wrapper".split())


def _name_hint(name: str) -> str:
    """What one class, id or role says: main, side, head, ``maybe side`` (``has-sidebar``) or nothing."""
    words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower())
    side, main = (any(w in known for w in words) for known in (SIDE_WORDS, MAIN_WORDS))
    if side and main:  # a wrapper holds both; otherwise it is a part of the article's page, like post-comments
        return "" if words[-1] in WRAPPER_WORDS else "side"
    if side:
        return "side" if all(w in SIDE_WORDS for w in words) else "maybe side"
    return "main" if main else "head" if "header" in words else ""


@lru_cache(maxsize=10_000)
def _hint(tag: str, attributes: str) -> str:
    """What an element says of its text: main, side, head (side outside an article) or nothing."""
    if tag in ("article", "main"):
        return "main"
    if tag in SIDE_TAGS:
        return "side"
    if tag == "head":
        return "side"
    if tag in ("html", "body"):
        return ""
    hints: set[str] = set()
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return "side"
        if name == "style":
            if re.search(r"display\s*:\s*none", value, re.I):
                return "side"
            continue
        hints.update(map(_name_hint, value.split()))
    if "side" in hints or "maybe side" in hints and "main" not in hints:
        return "side"
    if tag == "header" or "head" in hints:
        return "head"
    return "main" if "main" in hints else ""


@dataclass
class Block:
    """One run of text between block-level tags."""

    text: str
    region: str
    heading: bool
    words: int
    linked: int


def text_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded, white space as single spaces."""
    blocks: list[Block] = []
    open_: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = link = 0
    heading = False
    region = "none"

    def close() -> None:
        nonlocal linked, parts
        words = html.unescape("".join(parts)).split()
        if words:
            blocks.append(Block(" ".join(words), region, heading, len(words), min(linked, len(words))))
        linked, parts = 0, []

    def take(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            if link:
                linked += len(text.split())

    at, last = 0, page.rfind(">") + 1
    if unfinished := _UNFINISHED.search(page, last):
        page = page[:unfinished.start()]
    for token in _TOKEN.finditer(page, 0, last):
        take(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            link = not token["end"]
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            close()
            names = [name for name, _ in open_]
            if token["end"]:
                if tag in names:
                    del open_[len(names) - 1 - names[::-1].index(tag):]
            else:
                if names and names[-1] == "p" or names and tag == names[-1] in ("li", "dt", "dd", "td", "th", "tr"):
                    open_.pop()
                if tag == "body":
                    open_ = [x for x in open_ if x[0] != "head"]
                outer = open_[-1][1] if open_ else "none"
                hint = _hint(tag, token["attributes"])
                if hint == "head":
                    hint = "" if outer == "main" else "side"
                if outer == "side" and tag != "main":
                    hint = ""
                if tag != "hr":
                    open_.append((tag, hint or outer))
            region = open_[-1][1] if open_ else "none"
            heading = bool(open_) and open_[-1][0] in HEADINGS
            link = 0
    take(page[at:])
    close()
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row per block: its region and kind, and words and link density of it and its neighbours."""
    rows = np.zeros((len(blocks) + 2, 5))
    for row, block in zip(rows[1:], blocks):
        row[:] = (block.region == "main", block.region == "side", block.heading, block.words,
                  block.linked / block.words)
    return np.hstack([rows[1:-1], rows[:-2, 3:], rows[2:, 3:]])


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6, least: int = 2):
    """A classification tree as nested (feature, limit, low branch, high branch), or the majority label."""
    share = labels.mean()
    if depth == 0 or share in (0, 1) or len(labels) < 2 * least:
        return bool(share >= 0.5)
    best = (share * (1 - share) * len(labels) - 1e-9, None, None)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            high = rows[:, feature] > limit
            if least <= high.sum() <= len(high) - least:
                impurity = sum(p * (1 - p) * n for p, n in
                               ((labels[side].mean(), side.sum()) for side in (high, ~high)))
                if impurity < best[0] - 1e-9:
                    best = (impurity, feature, float(limit))
    if best[1] is None:
        return bool(share >= 0.5)
    high = rows[:, best[1]] > best[2]
    return (best[1], best[2], grow_tree(rows[~high], labels[~high], depth - 1, least),
            grow_tree(rows[high], labels[high], depth - 1, least))


def is_main(tree, rows: np.ndarray) -> np.ndarray:
    """The tree's label of each row."""
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    feature, limit, low, high = tree
    return np.where(rows[:, feature] > limit, is_main(high, rows), is_main(low, rows))


def learn_blocks(table: str = PAGES):
    """The tree for a labelled table (see ``labelled_blocks``)."""
    rows, labels = [], []
    for page in table.split("#")[1:]:
        blocks = [line.split() for line in page.splitlines()[1:] if line.strip()]
        rows.append(block_features([Block("", region, kind == "heading", int(words), int(linked))
                                    for region, kind, words, linked, _ in blocks]))
        labels += [label == "1" for *_, label in blocks]
    return grow_tree(np.concatenate(rows), np.array(labels))


def main_text(page: str, tree) -> str:
    """The page's main blocks joined by line breaks."""
    blocks = text_blocks(page)
    if not blocks:
        return ""
    return "\n".join(b.text for b, main in zip(blocks, is_main(tree, block_features(blocks))) if main)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` without the html, plus ``text`` and ``n_chars`` (its code points).

    Null and empty pages, and pages without main text, give an empty text.
    Repeated rows stay, and an empty table gives an empty one.
    """
    tree = learn_blocks()

    def extract(column: pa.Array) -> list[pa.Array]:
        texts = [main_text(page.as_py() or "", tree) for page in column]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return add_columns(pages, [html_column], extract, "text string, n_chars bigint", drop=(html_column,))
