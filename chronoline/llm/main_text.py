"""Main text of web pages, by the distribution of text over their blocks.

Markup is stripped to a list of text blocks.  Text lengths are summed over a
sliding window of blocks; the main text starts where the sum first surges and
ends where it dives to nothing for the last time after a surge.  Navigation,
adverts, forms and the like weigh nothing, and where a page marks its article,
so does everything outside it.  An element that looks like one of those but
holds the article is not passed over.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from chronoline.llm.staging import map_frames, read_table
from chronoline.shipping import ship_by_value

ship_by_value(__name__)

WINDOW = 3  # blocks summed at a time
SURGE = 80  # characters in a window that start the main text of a page without a marked article

# One comment, declaration or tag; quoted attribute values may hold '>'.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>", re.S
)
_LABELS = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
_RAW_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])", re.I | re.A) for name in RAW}
BOILERPLATE = {
    "nav", "header", "footer", "aside", "form", "menu", "dialog", "head", "select", "button", "svg", "canvas", "object",
    "audio", "video", "map", "fieldset", "datalist",
} | RAW
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "input", "ins", "kbd", "label", "mark", "q", "ruby", "rb", "rp", "rt", "s", "samp", "small", "span",
    "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}
# Whole names in class, id or role that mark parts beside the article.
BESIDE = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "masthead",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promoted",
    "promotion", "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget",
    "ad-banner", "ad-container", "ad-slot", "adsbygoogle", "comment-form", "comment-list", "comments-area", "cookie-banner",
    "cookie-consent", "cookie-notice", "main-nav", "main-navigation", "nav-links", "nav-menu", "newsletter-signup",
    "page-footer", "post-navigation", "related-articles", "related-links", "related-posts", "search-form", "share-buttons",
    "share-links", "sidebar-widget", "site-footer", "site-header", "site-nav", "site-navigation", "social-links",
    "social-media", "social-share", "widget-area",
}
# Words that mark such a part in longer names as well, such as "post-comments" or "cookie-bar",
BESIDE_WORDS = {
    "advert", "advertisement", "comment", "comments", "consent", "cookie", "cookies", "disqus", "gdpr", "newsletter", "replies",
    "sponsored",
}
# unless another word there says that it is about the state of something larger, such as "has-comments".
STATE_WORDS = {"closed", "disabled", "enabled", "has", "hide", "is", "no", "not", "open", "show", "with", "without"}
ARTICLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that end where the next of their kind starts.
UNCLOSED = {"p", "li", "dt", "dd", "tr", "td", "th"}


class Block(NamedTuple):
    text: str
    beside: int  # the innermost element beside the article around it, by number; 0 for none
    article: int  # the outermost marked article around it within that element, by number; 0 for none


def _is_beside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's name or labels say that it stands beside the article."""
    if name in HEADINGS:
        return False
    # A header inside the article holds its title.
    passed = {"header"} if in_article else set()
    if name in BOILERPLATE - passed:
        return True
    labels = set()
    for kind, *values in _LABELS.findall(attributes):
        # The id of a section says what it is about.
        if kind.lower() != "id" or name != "section":
            labels.update("".join(values).lower().replace("_", "-").split())
    words = [set(label.split("-")) for label in labels]
    return bool(labels & (BESIDE - passed)) or any(w & BESIDE_WORDS and not w & STATE_WORDS for w in words)


def _blocks(page: str) -> tuple[list[Block], set[int]]:
    """Text blocks in page order, and the elements beside the article that hold a page title."""
    blocks: list[Block] = []
    parts: list[str] = []
    opened: list[tuple[str, int, int]] = []  # open elements, with ``beside`` and ``article`` around them
    held: Counter[str] = Counter()  # open elements by name
    titled: set[int] = set()
    beside = article = 0
    at = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, beside, article))
        parts.clear()

    while True:
        tag = _MARKUP.search(page, at)
        parts.append(page[at : tag.start()] if tag else page[at:])
        if tag is None:
            close()
            return blocks, titled
        at = tag.end()
        if tag[2] is None:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        close()
        last = opened[-1][0] if opened else ""
        if not closing and (last == "p" or (last == name and name in UNCLOSED)):
            _, beside, article = opened.pop()
            held[last] -= 1
        if closing:
            if held[name]:
                # Only its own tag ends an article, so a stray one can't.
                k = len(opened) - 1
                while opened[k][0] != name and (name in ARTICLE or opened[k][0] not in ARTICLE):
                    k -= 1
                if opened[k][0] == name:
                    _, beside, article = opened[k]
                    held.subtract(element[0] for element in opened[k:])
                    del opened[k:]
            continue
        if name not in RAW and (name in VOID or tag[3].endswith("/")):
            continue
        if name == "body" or name == "html":
            continue
        opened.append((name, beside, article))
        held[name] += 1
        if name in ARTICLE:
            article = article or len(blocks) + 1
        elif _is_beside(name, tag[3], article > 0):
            beside, article = at, 0
        elif name == "h1" and beside and not article:
            titled.add(beside)
        if name in RAW:
            # Nothing in here is markup, up to the element's own end.
            end = _RAW_ENDS[name].search(page, at)
            at = end.start() if end else len(page)


def _weights(blocks: list[Block], titled: set[int]) -> tuple[np.ndarray, bool]:
    """Length of each block that may be of the article, else 0; and whether the article is marked."""
    sizes: Counter[tuple[int, int]] = Counter()
    for text, beside, article in blocks:
        sizes[beside, article] += len(text)
    marked = any(article and not beside for beside, article in sizes)
    taken = {place for place in sizes if not place[0] and (place[1] or not marked)}
    size = sum(sizes[place] for place in taken)
    # What looks like a part beside the article holds it if there is more text in an article or under a title there.
    inner = [place for place in sizes if place[0] and (place[1] or place[0] in titled)]
    around, article = max(inner, key=sizes.get, default=(0, 0))
    if sizes[around, article] > size:
        if article and size < SURGE:
            taken = set()
        taken |= {place for place in sizes if place[0] == around and (place[1] or not article)}
        marked = marked or article > 0
    return np.array([len(b.text) if (b.beside, b.article) in taken else 0 for b in blocks], np.int64), marked


def main_text(page: str) -> str:
    """The article of one page: its blocks joined by line breaks, or an empty string."""
    blocks, titled = _blocks(page)
    weight, marked = _weights(blocks, titled)
    if not weight.any():
        return ""
    window = np.convolve(weight, np.ones(WINDOW, np.int64))[WINDOW - 1 :]  # block i and those after it
    # Regions between dives; a marked article needs no surge, however short it is.
    flat = np.flatnonzero(np.diff(np.concatenate(([0], window > 0, [0]))))
    regions = [slice(a, b) for a, b in zip(flat[0::2], flat[1::2])]
    surging = [k for k, r in enumerate(regions) if window[r].max() >= SURGE]
    if surging and not marked:
        # Adverts and link lists may split an article: it goes on to the end of the last surge.
        regions = regions[surging[0] : surging[-1] + 1]
    return "\n".join(blocks[i].text for r in regions for i in range(r.start, r.stop) if weight[i])


def _extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = [main_text(page) if isinstance(page, str) else "" for page in frame["html"]]
        yield frame[["page_id", "url"]].assign(text=texts, n_chars=[len(text) for text in texts])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    ``text`` is empty for null or empty html and for pages without an article.
    White space inside a block is one space, and nothing of the article is
    dropped or cut.
    """
    return map_frames(
        pages.select("page_id", "url", "html"), _extract, "page_id long, url string, text string, n_chars long", ["page_id"]
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
