"""Main text of web pages by a recurrent block labeller.

A page is a sequence of leaf blocks (paragraphs, list items, headings ...).
Each block is a vector of its hashed tag path, with class names, its hashed
words and its shape.  A bidirectional LSTM in numpy reads the whole sequence
and says for each block whether it belongs to the article, so a block's
neighbours near and far take part in its label.

The network is trained on pages that this module composes from words of the
given pages: articles between menus, notices, sidebars, adverts, forms and
comments, marked up in the many ways that are common on the web.  The words of
articles and of what stands around them come from such parts of the given pages,
so that a block without a telling tag or name can be known by its words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from html import escape, unescape
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATH_CELLS, WORD_CELLS, SHAPES = 1024, 256, 8
WIDTH = PATH_CELLS + WORD_CELLS + SHAPES
HIDDEN = 16
TRAINING_PAGES, BATCH_PAGES, EPOCHS, RATE = 2400, 32, 8, 0.02
#: Words that the composed training pages take from the given ones.
SAMPLE_PAGES = 500
#: Blocks that the network reads at once; longer pages are read in windows,
#: each of which goes on from the state in which the one before it ended.
WINDOW_BLOCKS = 2000

Batches = Iterator[pa.RecordBatch]

#: Elements that hold plain characters up to their end tag, or to the end of
#: the page if it is missing, as in browsers.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes"}
#: Elements that are left out when they end.  Without an end tag they hide nothing.
SKIPPED = {"noscript", "template", "select", "button", "object", "svg", "math"}
#: Of these, the ones in which an end tag cannot end an element around them,
#: the ones that cannot stand in each other, and drawings and formulas.
CLOSED = {"noscript", "template", "select", "object"}
SINGLE = {"select", "button"}
FOREIGN = {"svg", "math"}
#: Elements that end a drawing or formula in which they begin, but for those
#: that stand in one of its parts for HTML.
HTML_ONLY = set(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre ruby s small "
    "span strong strike sub sup table tt u ul var".split()
)
HTML_PARTS = {"foreignobject", "desc", "annotation-xml", "mi", "mo", "mn", "ms", "mtext"}
INLINE = set("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end when another one of the same kind begins.
SELF_CLOSING = set("p li dt dd option tr td th".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str


class Element(NamedTuple):
    """An open element, its names, and how many blocks came before it."""

    tag: str
    names: tuple[str, ...]
    before: int


def leaf_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, with the tags and class names
    around them.  Character references are decoded, white space in a block
    becomes one space, and elements that never hold text to read are left out.
    The head needs no end tag: what may stand in it is left out by itself."""
    blocks: list[Block] = []
    stack: list[Element] = []
    pieces: list[str] = []
    at = foreign = 0  # foreign: open drawings and formulas

    def close_block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append(Block(tuple(n for e in stack for n in e.names), text))

    def close_from(depth: int, ended: bool) -> None:
        nonlocal foreign
        close_block()
        inside = [e for e in stack[depth:] if e.tag in FOREIGN]
        foreign -= len(inside)
        if ended and stack[depth].tag in SKIPPED:
            inside.insert(0, stack[depth])
        if inside:
            del blocks[inside[0].before :]
        del stack[depth:]

    def innermost(tags: set[str], walls: set[str]) -> int | None:
        for k in range(len(stack) - 1, -1, -1):
            if stack[k].tag in tags:
                return k
            if stack[k].tag in walls:
                return None
        return None

    while True:
        token = _TOKEN.search(html, at)
        pieces.append(html[at : token.start() if token else len(html)])
        if token is None:
            break
        at = token.end()
        closing, tag, attributes = token[1], (token[2] or "").lower(), token[3]
        if not tag:
            continue
        if foreign and tag in HTML_ONLY and not closing:
            while (depth := innermost(FOREIGN, HTML_PARTS)) is not None:
                close_from(depth, True)
        if not closing and attributes.endswith("/") and (foreign or tag in FOREIGN):
            close_block()
        elif tag in RAW:
            close_block()
            if not closing:
                end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif tag in INLINE:
            if tag == "br":
                pieces.append(" ")
        elif closing:
            close_block()
            depth = innermost({tag}, CLOSED)
            if depth is not None:
                close_from(depth, True)
        else:
            close_block()
            if tag in SINGLE and (depth := innermost({tag}, CLOSED)) is not None:
                close_from(depth, False)
            if tag in VOID or tag == "head":
                continue
            if tag in SELF_CLOSING and stack and stack[-1].tag == tag:
                stack.pop()
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower()
            stack.append(Element(tag, (tag, *_WORDS.findall(names)), len(blocks)))
            foreign += tag in FOREIGN
    close_block()
    return blocks


@lru_cache(1 << 16)
def _cell(name: str, cells: int) -> int:
    return crc32(name.encode()) % cells


def vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: hashed path, hashed words, and shape."""
    out = np.zeros((len(blocks), WIDTH), np.float16)
    for row, (path, text) in zip(out, blocks, strict=True):
        for name in set(path):
            row[_cell(name, PATH_CELLS)] = 1
        words = text.lower().split(" ")
        counts = np.bincount([_cell(word, WORD_CELLS) for word in words], minlength=WORD_CELLS)
        row[PATH_CELLS:-SHAPES] = counts / np.sqrt(len(words))
        marks = sum(map(text.count, ".!?,;"))
        row[-SHAPES:] = (
            min(len(text) / 400, 2), min(len(words) / 60, 2), len(words) < 4, len(words) < 12,
            text[-1] in ".!?", min(marks / len(words), 1), "|" in text or "©" in text, 1,
        )
    return out


class Direction(NamedTuple):
    """Weights of one direction: gates from the input, the state, and biases."""

    x: np.ndarray
    h: np.ndarray
    b: np.ndarray


class Labeller(NamedTuple):
    forward: Direction
    backward: Direction
    out: np.ndarray


def _new_labeller(random: np.random.Generator) -> Labeller:
    def direction() -> Direction:
        bias = np.zeros(4 * HIDDEN, np.float32)
        bias[HIDDEN : 2 * HIDDEN] = 1  # remember by default
        return Direction(*(random.normal(0, s, (n, 4 * HIDDEN)).astype(np.float32) for n, s in ((WIDTH, 0.1), (HIDDEN, 0.2))), bias)

    return Labeller(direction(), direction(), random.normal(0, 0.2, 2 * HIDDEN + 1).astype(np.float32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(d: Direction, inputs: np.ndarray, mask: np.ndarray, last: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, list, tuple[np.ndarray, np.ndarray]]:
    """States of a batch (page, block, gate inputs) that goes on from the
    ``last`` state, what training needs, and the new last state."""
    h, c = last or (np.zeros((len(inputs), HIDDEN), np.float32),) * 2
    states, steps = np.empty((*inputs.shape[:2], HIDDEN), np.float32), []
    for t in range(inputs.shape[1]):
        gates = inputs[:, t] + h @ d.h
        i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN :])
        live = mask[:, t, None]
        before, c = (h, c), live * (f * c + i * g)
        squashed = np.tanh(c)
        h = live * o * squashed
        states[:, t] = h
        steps.append((i, f, o, g, squashed, *before))
    return states, steps, (h, c)


def _learn(d: Direction, x: np.ndarray, mask: np.ndarray, steps: list, slope: np.ndarray) -> Direction:
    """Gradients of one direction, from those of its states."""
    gates = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
    dh, dc = np.zeros((len(x), HIDDEN), np.float32), np.zeros((len(x), HIDDEN), np.float32)
    recurrent = np.zeros_like(d.h)
    for t in range(x.shape[1] - 1, -1, -1):
        i, f, o, g, squashed, h, c = steps[t]
        live = mask[:, t, None]
        dh = live * (dh + slope[:, t])
        dc = live * (dc + dh * o * (1 - squashed**2))
        gates[:, t] = np.concatenate(
            [dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1
        )
        recurrent += h.T @ gates[:, t]
        dh, dc = gates[:, t] @ d.h.T, dc * f
    flat = gates.reshape(-1, 4 * HIDDEN)
    return Direction(x.reshape(-1, WIDTH).T @ flat, recurrent, flat.sum(axis=0))


def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x = np.zeros((len(pages), longest, pages[0].shape[1]), np.float32)
    mask = np.zeros((len(pages), longest), np.float32)
    for k, page in enumerate(pages):
        x[k, : len(page)], mask[k, : len(page)] = page, 1
    return x, mask


def _label(net: Labeller, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, tuple]:
    ahead, steps, _ = _read(net.forward, x @ net.forward.x + net.forward.b, mask)
    back, back_steps, _ = _read(net.backward, x[:, ::-1] @ net.backward.x + net.backward.b, mask[:, ::-1])
    states = np.concatenate([ahead, back[:, ::-1]], axis=2)
    return _sigmoid(states @ net.out[:-1] + net.out[-1]), (states, steps, back_steps)


def block_scores(net: Labeller, pages: list[np.ndarray]) -> list[np.ndarray]:
    """Probability of each block to be main text.  Pages of like length are
    read together, each direction from its first window to its last."""
    order = sorted(range(len(pages)), key=lambda k: len(pages[k]))
    out = [np.full(len(page), net.out[-1], np.float32) for page in pages]
    for first in range(0, len(order), 64):
        own = order[first : first + 64]
        windows = range(0, len(pages[own[-1]]), WINDOW_BLOCKS)
        for d, weights, way in ((net.forward, net.out[:HIDDEN], 1), (net.backward, net.out[HIDDEN:-1], -1)):
            last = None
            for a in windows[::way]:
                inputs, mask = _pad([pages[k][a : a + WINDOW_BLOCKS].astype(np.float32) @ d.x + d.b for k in own])
                states, _, last = _read(d, inputs[:, ::way], mask[:, ::way], last)
                for k, row in zip(own, (states @ weights)[:, ::way], strict=True):
                    part = out[k][a : a + WINDOW_BLOCKS]
                    part += row[: len(part)]
    return [_sigmoid(x) for x in out]


#: Tags and names that tell where the words of a given page come from.
ARTICLE, AROUND = {"article", "main"}, {"nav", "aside", "footer"}
LETTERS = list("abcdefghijklmnopqrstuvwxyz")
# Names that mark up the parts of a page, in the article and around it.
MAIN_NAMES = ["article", "main", "content", "post", "entry content", "story body", "article body", "post content", "text", "page", ""]
OTHER_PARTS = {
    "menu": (["nav", "div", "ul", "header"], ["nav", "menu", "navigation", "navbar", "breadcrumb", "site header", "top bar", "links", ""]),
    "header": (["header", "div"], ["header", "masthead", "site header", "banner", "logo", "top"]),
    "footer": (["footer", "div"], ["footer", "site footer", "copyright", "bottom", "legal", ""]),
    "sidebar": (["aside", "div", "section"], ["sidebar", "side", "widget", "related", "recommended", "more stories", "rail", "popular", "tags"]),
    "notice": (["div", "section", "aside"], ["cookie notice", "consent", "notice", "alert", "popup", "modal", "newsletter", "subscribe", "gdpr banner", "paywall"]),
    "advert": (["div", "aside", "section"], ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "promoted", "sponsor"]),
    "form": (["form", "div"], ["form", "search", "login", "signup", "contact form", "search form"]),
    "comments": (["div", "section", "ol", "aside"], ["comments", "comment list", "reader comments", "responses", "discussion", "comment thread", "replies", "disqus"]),
    "share": (["div", "ul"], ["share", "social", "share buttons", "follow", "author bio", "byline", "meta"]),
}


def compose_page(words: np.ndarray, random: np.random.Generator, around: np.ndarray | None = None) -> tuple[str, list[bool]]:
    """A made-up page for training, and for each of its blocks whether it is
    main text.  Where words from ``around`` articles are given, most pages take
    those for the other blocks, and some of these blocks are marked up like the article's."""
    apart = around is not None and random.random() < 0.5
    html, labels = ["<!DOCTYPE html><html><head><title>x</title></head><body>"], []
    # Many pages give each element a crowd of names that say nothing about its part.
    crowd = ["".join(random.choice(LETTERS, random.integers(1, 7))) for _ in range(random.integers(5, 60))] if random.random() < 0.4 else []

    def crowded(own: str = "") -> str:
        return " ".join([own, *random.choice(crowd, random.integers(0, 16))] if crowd else [own])

    def sentence(low: int, high: int, main: bool) -> str:
        out = " ".join(random.choice(around if apart and not main else words, random.integers(low, high)))
        return escape(out[:1].upper() + out[1:] + ("." if random.random() < 0.8 else ""))

    def block(tag: str, low: int, high: int, main: bool) -> None:
        html.append(f'<{tag} class="{crowded()}">{sentence(low, high, main)}</{tag}>')
        labels.append(main)

    def other(kind: str) -> None:
        tags, names = OTHER_PARTS[kind]
        tag, name = random.choice(tags), random.choice(names)
        if not name and tag == "div":
            name = names[0]
        html.append(f'<{tag} {random.choice(["class", "id"])}="{crowded(name)}">')
        if kind in ("menu", "share") or kind == "footer" and random.random() < 0.3:
            for _ in range(random.integers(2, 9)):
                block("li", 1, 4, False)
        elif kind == "comments":
            for _ in range(random.integers(1, 8)):
                html.append(f'<div class="{random.choice(["comment", "reply", "comment body", "message"])} {crowded()}">')
                block("p", 3, 60, False)
                html.append("</div>")
        elif random.random() < 0.4:  # text right in the element
            html.append(sentence(1, 40, False))
            labels.append(False)
        else:
            for _ in range(random.integers(1, 4)):
                block(random.choice(["p", "div", "h3", "li"] if kind != "form" else ["p", "div", "legend"]), 1, 40, False)
        html.append(f"</{tag}>")

    def others(share: float, *kinds: str) -> None:
        for kind in kinds:
            if random.random() < share:
                other(kind)

    others(0.5, "notice", "header", "menu", "advert", "menu", "form", "sidebar")
    wrapper = random.choice(["article", "main", "div", "section", "div"])
    name = random.choice(MAIN_NAMES)
    named = name and random.random() < 0.7 or wrapper in ("div", "section")
    html.append(f'<{wrapper} class="{crowded(name if named else "")}">')
    if random.random() < 0.8:
        block(random.choice(["h1", "h1", "h2"]), 1, 20, True)
    for _ in range(random.integers(1, 5) if random.random() < 0.4 else random.integers(3, 25)):
        kind = random.random()
        if apart and random.random() < 0.06:
            block(random.choice(["p", "p", "div", "li"]), 8, 60, False)
        if kind < 0.06:
            others(1, random.choice(["advert", "share", "sidebar", "notice", "form"]))
        elif kind < 0.14:
            block(random.choice(["h2", "h3", "h4"]), 1, 9, True)
        elif kind < 0.2:
            html.append("<ul>")
            for _ in range(random.integers(1, 6)):
                block("li", 1, 25, True)
            html.append("</ul>")
        else:
            block(random.choice(["p", "p", "p", "p", "blockquote", "pre", "td"]), 1, 120 if random.random() < 0.7 else 8, True)
    if random.random() < 0.2:
        other("comments")
    html.append(f"</{wrapper}>")
    others(0.45, "share", "comments", "sidebar", "advert", "form", "notice", "menu", "footer", "footer")
    return "".join(html), labels


def train_labeller(words: list[str], around: list[str] | None = None, seed: int = 5) -> Labeller:
    """Train the network on pages composed of ``words`` of articles and of
    words from ``around`` them, with Adam steps."""
    random = np.random.default_rng(seed)
    words = np.array(words or ["word", "text", "and", "more"], object)
    other_words = np.array(around, object) if around else None
    pages = []
    while len(pages) < TRAINING_PAGES:
        html, labels = compose_page(words, random, other_words)
        blocks = leaf_blocks(html)
        if len(blocks) == len(labels):
            pages.append((vectors(blocks), np.array(labels, np.float32)))
    net = _new_labeller(random)
    weights = [*net.forward, *net.backward, net.out]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for epoch in range(EPOCHS):
        order = sorted(random.permutation(len(pages)).tolist(), key=lambda k: len(pages[k][1]) // 16)
        starts = random.permutation(np.arange(0, len(pages), BATCH_PAGES))
        for first in starts:
            own = [pages[k] for k in order[first : first + BATCH_PAGES]]
            x, mask = _pad([p for p, _ in own])
            target = np.zeros(mask.shape, np.float32)
            for row, (_, labels) in zip(target, own, strict=True):
                row[: len(labels)] = labels
            scores, (states, steps, back_steps) = _label(net, x, mask)
            error = (scores - target) * mask / mask.sum()
            slope = error[..., None] * net.out[:-1]
            slopes = [
                *_learn(net.forward, x, mask, steps, slope[..., :HIDDEN]),
                *_learn(net.backward, x[:, ::-1], mask[:, ::-1], back_steps, slope[:, ::-1, HIDDEN:]),
                np.append(np.einsum("pbh,pb->h", states, error), error.sum()).astype(np.float32),
            ]
            step += 1
            for w, g, (m, v) in zip(weights, slopes, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= RATE * 0.8**epoch * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def _part_texts(batches: Batches) -> Batches:
    """Texts of blocks, and whether they stand in an article (true), around
    one (false) or in neither (null)."""
    for batch in batches:
        blocks = [b for html in batch.column(0).to_pylist() for b in leaf_blocks(html)]
        parts = [False if AROUND.intersection(b.path) else True if ARTICLE.intersection(b.path) else None for b in blocks]
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.bool_()), pa.array([b.text for b in blocks], pa.string())], ["main", "text"])


def sample_words(pages: DataFrame) -> tuple[list[str], list[str]]:
    """Words of articles and of what stands around them, as often as they
    occur in the sampled pages.  If these mark up only one of both or none,
    all words count as words of articles."""
    place = F.xxhash64("url")
    pages = pages.where("html is not null")
    first = pages.select(place.alias("place")).orderBy("place").limit(SAMPLE_PAGES).agg(F.max("place")).first()[0]
    rows = pages.where(place <= F.lit(first)).select("html").limit(SAMPLE_PAGES).mapInArrow(_part_texts, "main boolean, text string").collect()
    main, around = (sorted(w for r in rows if r.main is part for w in r.text.split()) for part in (True, False))
    return (main, around) if main and around else (sorted(w for r in rows for w in r.text.split()), [])


def _extract(shared) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                pages = [leaf_blocks(html or "") for html in part.column("html").to_pylist()]
                scores = block_scores(shared.value, [vectors(p) for p in pages])
                texts = ["\n\n".join(b.text for b, s in zip(p, own, strict=True) if s >= 0.5) for p, own in zip(pages, scores, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return run


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: its article blocks in order, with an empty
    line between them.

    Returns one row (``page_id``, ``url``, ``text``) per row of ``pages``.  A
    null or empty page and one without main text give an empty text.  Other
    columns are ignored.  The words of the training pages come from the 500
    pages with the smallest hashes of their urls.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return pages.mapInArrow(_extract(spark.sparkContext.broadcast(train_labeller(*sample_words(pages)))), "page_id long, url string, text string")
