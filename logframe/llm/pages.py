"""Main-text extraction from HTML pages.

Boosted trees rate every block element of a page by its own and its ancestors'
tags and attribute words, the density of its subtree, its depth and its place
among its siblings. Decoding then labels the whole tree at once: on the way down
a page is first outside the article, then inside, then possibly cut out again,
and never comes back. So no paragraph survives in a removed section, and no
section is kept for one stray paragraph.

There are no labelled pages. The trees learn from a bounded sample of pages that
mark their article themselves, rewritten with other containers and with typical
page furniture around and inside the article, whose place is then known.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from logframe.llm import boosting

_UNREAD = (r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea|noscript|template|svg|iframe|select|button)\b"
           r".*?(?:</(?P=raw)\s*>|\Z)")
_TOKEN = re.compile(_UNREAD + r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>"
                    r"|(?P<text>[^<]+|<)", re.S | re.I)
#: After the last ">" no tag can end, so none is looked for.
_TAIL = re.compile(_UNREAD + "|(?P<text>[^<]+|<)|(?P<tag>(?!))", re.S | re.I)
_ATTRIBUTE = re.compile(r"(class|id|role|data-truth)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_BLOCKS = ("html head body header footer nav aside main article section div form fieldset dialog figure figcaption address "
           "h1 h2 h3 h4 h5 h6 p blockquote pre ul ol li dl dt dd table thead tbody tfoot tr td th details summary").split()
_BLOCK = frozenset(_BLOCKS) | {"hr"}
#: Elements that end an open one of the named kinds when they begin.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
#: Attribute words (or tags) by what they say about an element.
_HINTS = {
    "article": "article main content post entry story body text",
    "menu": "nav menu navigation navbar breadcrumb breadcrumbs links tabs pagination pager toc",
    "edge": "header footer masthead banner bottom copyright legal colophon topbar",
    "side": "aside sidebar related widget rail recommended popular trending more teaser",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion affiliate",
    "comment": "comment comments reply replies disqus discussion respond feedback reviews",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay warning message dialog",
    "form": "form search login signup subscribe newsletter share sharing social input",
}
_KIND = {word: i for i, words in enumerate(_HINTS.values()) for word in words.split()}
_SPLIT = re.compile(r"[^a-z]+|(?<=[a-z])(?=[A-Z])")


@dataclass
class Page:
    """A page's block elements in document order, and its text blocks."""
    parent: list[int] = field(default_factory=lambda: [-1])
    tag: list[str] = field(default_factory=lambda: [""])
    hints: list[int] = field(default_factory=lambda: [0])  # a bit for each kind of hint
    truth: list[str] = field(default_factory=lambda: [""])
    links: list[int] = field(default_factory=lambda: [0])  # characters inside links
    blocks: list[tuple[int, str]] = field(default_factory=list)


def _tokens(source: str) -> Iterator[re.Match]:
    last = source.rfind(">")
    for token in _TOKEN.finditer(source):
        yield token
        if token.end() > last:
            yield from _TAIL.finditer(source, token.end())
            return


def parse(source: str | None) -> Page:
    """Read a page with its faults: unclosed, unopened and wrongly nested tags."""
    page, open_, text, in_link = Page(), [0], [], False

    def end_block() -> None:
        whole = " ".join(html.unescape("".join(text)).split())
        if whole:
            page.blocks.append((open_[-1], whole))
        text.clear()

    for token in _tokens(source or ""):
        if (words := token["text"]) is not None:
            text.append(words)
            if in_link:
                page.links[open_[-1]] += len(words)
        elif token["tag"]:
            tag = token["tag"].lower()
            if tag not in _BLOCK:
                if tag == "a":
                    in_link = not token["end"]
                elif tag in ("br", "img"):
                    text.append(" ")
                continue
            end_block()
            in_link = False
            if token["end"]:
                at = next((i for i in range(len(open_) - 1, 0, -1) if page.tag[open_[i]] == tag), 0)
                if at:
                    del open_[at:]
                continue
            if page.tag[open_[-1]] == "p":
                open_.pop()
            while page.tag[open_[-1]] in _ENDS.get(tag, ()):
                open_.pop()
            if tag == "hr":
                continue
            hints, truth = 1 << _KIND[tag] if tag in _KIND else 0, ""
            for name, *value in _ATTRIBUTE.findall(token["attrs"]) if "=" in token["attrs"] else ():
                if name == "data-truth":
                    truth = "".join(value)
                    continue
                for word in _SPLIT.split("".join(value)):
                    if (word := word.lower()) in _KIND:
                        hints |= 1 << _KIND[word]
            page.parent.append(open_[-1])
            page.tag.append(tag)
            page.hints.append(hints)
            page.truth.append(truth)
            page.links.append(0)
            open_.append(len(page.tag) - 1)
    end_block()
    return page


#: What it costs to cut a section out of an article: one weak sign isn't enough.
_CUT_COST = 2.0
_TAG_NUMBER = {t: i for i, t in enumerate(["", *_BLOCKS])}
_SHIFTS = np.arange(len(_HINTS))


def node_features(page: Page) -> np.ndarray:
    """One row an element: tag, hints of itself and above, density, place."""
    n, parent = len(page.tag), page.parent
    chars, stops = [0] * n, [0] * n
    for node, text in page.blocks:
        chars[node] += len(text)
        stops[node] += text.count(".") + text.count(",")
    own, links, below = list(chars), list(page.links), [1] * n
    children, same = [0] * n, [0] * n
    depth, above, place = [0] * n, [0] * n, [0] * n
    for i in range(1, n):
        up = parent[i]
        depth[i] = depth[up] + 1
        above[i] = above[up] | page.hints[up]
        place[i] = children[up]
        children[up] += 1
        same[up] += page.tag[i] == page.tag[i - 1]
    for i in range(n - 1, 0, -1):
        up = parent[i]
        chars[up] += chars[i]
        stops[up] += stops[i]
        links[up] += links[i]
        below[up] += below[i]
    a = np.array([chars, own, links, below, stops, depth, place, children, same], dtype=float).T
    up = np.maximum(np.array(parent), 0)
    size = np.maximum(a[:, 0], 1)
    hints = (np.array([page.hints, above])[:, :, None] >> _SHIFTS) & 1
    return np.column_stack([
        [_TAG_NUMBER[t] for t in page.tag], [_TAG_NUMBER[page.tag[i]] for i in up], a[:, :2], a[:, 2] / size, a[:, 0] / a[:, 3],
        a[:, 4] / size, a[:, 5:], a[up, 7], a[:, 0] / np.maximum(a[up, 0], 1), a[:, 0] / max(a[0, 0], 1), hints[0], hints[1]])


def decode(page: Page, log_odds: np.ndarray) -> list[bool]:
    """Whether each element is inside the article, by the cheapest labelling of
    the tree as outside, inside or cut out, in that order on every way down."""
    cost = np.logaddexp(0, np.stack([log_odds, -log_odds, log_odds], axis=1)).tolist()
    cost[0] = [0.0, float("inf"), 0.0]  # the document itself is outside
    for i in range(len(cost) - 1, 0, -1):
        outside, inside, cut = cost[i]
        up = cost[page.parent[i]]
        up[0] += min(outside, inside)
        up[1] += min(inside, cut + _CUT_COST)
        up[2] += cut
    state = [0] * len(cost)
    for i in range(1, len(cost)):
        now = state[page.parent[i]]
        state[i] = now if now == 2 or cost[i][now] <= cost[i][now + 1] + _CUT_COST * now else now + 1
    return [s == 1 for s in state]


def main_text(page: Page, log_odds: np.ndarray) -> str:
    inside = decode(page, log_odds)
    return "\n".join(text for node, text in page.blocks if inside[node])


# Made-up page furniture for training: containers of articles, and sections that are no part of one.
_CONTAINERS = ["article", "main", 'article class="post"', 'div class="article-body"', 'div class="post-content"', 'div id="content"',
               'section class="story"', 'div class="entry"', 'div role="main"', 'div class="text"']
_FURNITURE = ['aside', 'aside class="related"', 'div class="sidebar"', 'div id="sidebar"', 'section class="comments"', 'div id="comments"',
              'div class="comment"', 'ol class="comment-list"', 'div class="cookie-notice"', 'div class="notice"', 'div class="alert"',
              'div class="ad"', 'div class="advert"', 'div class="sponsored"', 'div class="promo"', 'form', 'form class="newsletter"',
              'div class="share"', 'nav', 'ul class="menu"', 'div class="breadcrumbs"', 'header', 'footer', 'div class="footer"',
              'div class="header"', 'div class="related"', 'div class="widget"', 'div class="popup"', 'section id="respond"']
_ARTICLE = re.compile(r"<(article|main)\b[^>]*>(.*)</\1\s*>", re.S | re.I)


def _rewritten(source: str, others: list[str], rng: random.Random) -> str | None:
    """A page whose article stands in another container, with furniture whose
    texts come from other pages. ``data-truth`` tells the parts apart."""
    found = _ARTICLE.search(source)
    if not found:
        return None

    def furniture() -> str:
        kind = rng.choice(_FURNITURE)
        inner = "".join(f"<{t}>{rng.choice(others)}</{t}>" for t in rng.choices(["p", "li", "div", "h3"], k=rng.randint(1, 4)))
        return f'<{kind} data-truth="no">{inner}</{kind.split()[0]}>'

    parts = re.split(r"(?=<(?:p|h[1-6]|ul|ol|table|blockquote)\b)", found[2])
    if rng.random() < 0.4:  # its heading may stand elsewhere, and it may be short
        parts = [x for x in parts if not x.startswith("<h")][:rng.randint(2, 12)] or parts
    for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
        parts.insert(rng.randint(1, len(parts)), furniture())
    for _ in range(rng.choice([0, 1, 2])):  # articles have very short paragraphs, too
        parts.insert(rng.randint(1, len(parts)), f"<p>{' '.join(rng.choice(others).split()[:rng.randint(1, 4)])}</p>")
    kind = rng.choice(_CONTAINERS)
    around = ["".join(furniture() for _ in range(rng.choice([0, 1, 2]))) for _ in range(2)]
    article = f'{around[0]}<{kind} data-truth="yes">{"".join(parts)}</{kind.split()[0]}>{around[1]}'
    if rng.random() < 0.3:
        article = f"<div>{article}</div>"
    return source[:found.start()] + article + source[found.end():]


def _assembled(pages: DataFrame, sample: int) -> list[str]:
    """Made-up pages around the texts of some that don't mark their article."""
    few = pages.where(F.length("html") < 50_000).orderBy(F.xxhash64("url", "page_id")).limit(sample).select("html").collect()
    found = [text for r in few for _, text in parse(r["html"]).blocks] or ["some text of a page"]
    found = [html.escape(text) for text in sorted(found, key=len)]
    short, long = found[:len(found) // 2] or found, found[len(found) // 2:]  # articles have the long ones
    rng, made = random.Random(1), []
    for _ in range(sample):
        links = "".join(f'<a href="/">{text}</a>' for text in rng.choices(short, k=rng.randint(1, 5)))
        article = "".join(f"<p>{text}</p>" for text in rng.choices(long, k=rng.randint(1, 9)))
        made.append(f"<html><body><nav>{links}</nav><article>{article}</article><footer><p>{rng.choice(short)}</p></footer></body></html>")
    return made


def train(pages: DataFrame, sample: int = 300, copies: int = 6) -> boosting.Trees:
    """Trees from at most ``sample`` pages (by hash of their address and number)
    that mark their article, each rewritten ``copies`` times. Where no page does,
    as in an empty table, articles are put together from the pages' texts."""
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]") & (F.length("html") < 50_000))
    few = marked.select("page_id", "url").distinct().orderBy(F.xxhash64("url", "page_id"), "page_id", "url").limit(sample)
    keys = [F.col(f"p.{c}").eqNullSafe(F.col(f"f.{c}")) for c in ("page_id", "url")]
    sources = sorted(r["html"] for r in marked.select("page_id", "url", "html").alias("p")
                     .join(F.broadcast(few).alias("f"), keys, "left_semi").select("html").limit(2 * sample).collect())
    sources = sources or _assembled(pages, sample)
    rng = random.Random(0)
    others = [text for s in sources for _, text in parse(s).blocks][:20_000] or ["text"]
    rows, labels = [np.empty((0, 14 + 2 * len(_HINTS)))], []
    for source in sources * copies:
        page = parse(_rewritten(source, others, rng))
        inside = [False] * len(page.tag)
        for i in range(1, len(inside)):
            inside[i] = page.truth[i] == "yes" or (inside[page.parent[i]] and page.truth[i] != "no")
        rows.append(node_features(page))
        labels += inside
    return boosting.fit(np.concatenate(rows), np.array(labels, dtype=float))


def extract(pages: DataFrame, trees: boosting.Trees) -> DataFrame:
    """Every row with ``text``, the main text of its ``html`` (null: empty), in
    place of any column of that name. Blocks stand in page order, one a line."""
    rows = pages.drop("text")
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for at in range(0, len(batch), 100):
                parsed = [parse(s) for s in batch["html"].slice(at, 100).to_pylist()]
                odds = shared.value.log_odds(np.concatenate([node_features(p) for p in parsed]))
                ends = np.cumsum([len(p.tag) for p in parsed])
                found += [main_text(p, o) for p, o in zip(parsed, np.split(odds, ends[:-1]))]
            yield batch.append_column("text", pa.array(found, type=pa.string()))

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("text", T.StringType())]))
