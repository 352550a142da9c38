"""Main text of web pages, found by a recurrent block labeller.

A page is read as its sequence of text blocks. Each block is described by hashed
vectors of the tags and class names above it and of its words, its length and its
share of linked text. A bidirectional LSTM reads the whole sequence in both
directions and decides for every block whether it belongs to the article.

The network is trained here, on page layouts that are put together from the usual
names of page parts, filled with words of the given pages.
"""

from __future__ import annotations

import html
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stallwise.llm.text import map_texts, slice_words, slices

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)", re.S)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup "
                   "time tt u var wbr label math semantics mrow mi mn mo ms mtext msup msub msubsup mfrac msqrt mroot mover munder "
                   "munderover mspace mstyle mpadded mphantom mfenced menclose mtable mtr mtd".split())
VOID = frozenset("area base col embed hr img input link meta param source track br".split())
# What browsers read as raw text or keep apart: up to the end tag, or the end of the page without one.
UNSEEN = frozenset("script style template iframe title textarea".split())
# These end a drawing that was left open.
AFTER_SVG = frozenset("blockquote body center dd div dl dt h1 h2 h3 h4 h5 h6 hr li menu ol p pre table ul".split())
PATH_SIZE, WORD_SIZE, HIDDEN = 64, 8, 16

# How page parts are commonly marked up: (path below body, whether the part belongs to the article).
PARTS = {
    True: ["article", "main", "main article", "div.content", "div.post", "div.article-body", "div.entry-content", "section.story",
           "div#main", "div.page div.text"],
    False: ["nav", "header", "footer", "aside", "form", "div.ad", "div.sidebar", "div.menu", "div.nav", "div.footer", "div.header",
            "div.cookie-notice", "div.notice", "div.banner", "div.comments", "section.comments", "div#comments", "ol.comment-list",
            "div.comment", "div.related", "div.share", "div.newsletter", "div.promo", "div.advert", "div.breadcrumbs", "div.popup",
            "ul.menu", "div.login form", "article div.comments", "article aside", "article footer", "article section.comments",
            "article div.ad", "article form", "main aside", "main div.sidebar", "main nav", "article nav", "article div.share"],
}
LEAVES = {True: ["p"] * 8 + ["h1", "h2", "h3", "ul li", "ol li", "blockquote", "blockquote p", "pre", "table tr td", "div", "figcaption", ""],
          False: ["ul li", "p", "div", "h3", "", "", "button", "li", "h2", "td"]}


def _marks(name: str) -> list[str]:
    """``div.cookie-notice`` as its tag, and the words of its names."""
    tag, *names = re.split(r"[.#\s]+", name)
    return [tag, *["." + w for n in names for w in re.split(r"[-_]+", n.lower()) if w]]


def blocks(page: str) -> list[tuple[list[str], str, float]]:
    """(marks of the elements above, text, share of linked text) of every text block, in page order."""
    out, stack, text, linked, at, in_link = [], [], [], 0, 0, False

    def end_block() -> None:
        nonlocal linked
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            out.append(([m for _, marks in stack[-8:] for m in marks], words, min(1.0, linked / len(words))))
        text.clear()
        linked = 0

    while found := TAG.search(page, at):
        piece = page[at:found.start()]
        text.append(piece)
        linked += len(piece) * in_link
        at = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
        elif tag in UNSEEN:
            if not closing and not found[3].endswith("/"):
                end = re.compile(f"</{tag}\\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif tag in INLINE:
            in_link = not closing if tag == "a" else in_link
        else:
            end_block()
            in_link = False
            if closing:
                places = [i for i, (name, _) in enumerate(stack) if name == tag]
                if places:
                    del stack[places[-1]:]
            elif tag not in VOID:
                drawing = next((i for i, (name, _) in enumerate(stack) if name == "svg"), None)
                if drawing is not None and tag in AFTER_SVG:
                    del stack[drawing:]
                elif found[3].endswith("/") and (drawing is not None or tag == "svg"):
                    continue
                if stack and stack[-1][0] in ("p", "li", "td") and (tag == stack[-1][0] or stack[-1][0] == "p"):
                    stack.pop()
                names = " ".join(next(filter(None, m), "") for m in NAMES.findall(found[3]))
                stack.append((tag, _marks(f"{tag} {names}")))
    text.append(page[at:])
    end_block()
    return out


_codes: dict[tuple[str, int], np.ndarray] = {}


def _code(name: str, size: int) -> np.ndarray:
    """A fixed random direction for a mark."""
    if (name, size) not in _codes:
        if len(_codes) > 50_000:
            _codes.clear()
        _codes[name, size] = np.random.default_rng(zlib.crc32(name.encode())).normal(size=size).astype(np.float32)
    return _codes[name, size]


#: A fixed random direction for every word, found by its hash.
WORD_CODES = np.random.default_rng(11).normal(size=(1 << 14, WORD_SIZE)).astype(np.float32)


def _said(texts: pa.Array) -> np.ndarray:
    """Mean direction of all words of every text."""
    out = np.zeros((len(texts), WORD_SIZE), np.float32)
    for first, end, data, offsets in slices(texts):
        at, hashes = slice_words(data, offsets)
        sizes = np.diff(at)
        if len(hashes):
            codes = WORD_CODES[(hashes >> np.uint64(50)).astype(np.int64)]
            out[first:end][sizes > 0] = np.add.reduceat(codes, at[:-1][sizes > 0]) / sizes[sizes > 0][:, None]
    return out


def describe(found: list[tuple[list[str], str, float]]) -> np.ndarray:
    """One row for every block: its marks, all its words, its length and its share of linked text."""
    out = np.ones((len(found), PATH_SIZE + WORD_SIZE + 3), np.float32)
    for row, (marks, text, linked) in zip(out, found, strict=True):
        row[:PATH_SIZE] = sum((_code(m, PATH_SIZE) for m in marks), np.zeros(PATH_SIZE, np.float32)) / 2
        row[-3:-1] = np.log1p(len(text)) / 5, linked
    out[:, PATH_SIZE:-3] = _said(pa.array([text for _, text, _ in found], pa.large_string()))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _lstm(x: np.ndarray, mask: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """States after every step of (steps, pages, inputs); padded steps keep the state."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    states, tape = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
    given = x @ w
    for t in range(len(x)):
        gates = given[t] + h @ u
        i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN] + (k == 1)) for k in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN:])
        new = f * c + i * g
        m = mask[t][:, None]
        tape.append((h, c, i, f, o, g, new, m))
        c, h = m * new + (1 - m) * c, m * o * np.tanh(new) + (1 - m) * h
        states[t] = h
    return states, tape


def _lstm_back(x: np.ndarray, u: np.ndarray, tape: list, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input and state weights for the error of every state."""
    dh, dc, dw, du = 0.0, 0.0, 0.0, 0.0
    for t in range(len(x) - 1, -1, -1):
        h, _, i, f, o, g, new, m = tape[t]
        c = tape[t][1]
        dh = dh + error[t]
        bent = np.tanh(new)
        dnew = m * (dc + dh * o * (1 - bent ** 2))
        gates = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f), m * dh * bent * o * (1 - o), dnew * i * (1 - g ** 2)], 1)
        dw, du = dw + x[t].T @ gates, du + h.T @ gates
        dc = dnew * f + (1 - m) * dc
        dh = gates @ u.T + (1 - m) * dh
    return dw, du


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(len(p) for p in pages)
    x, mask = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32), np.zeros((steps, len(pages)), np.float32)
    for k, p in enumerate(pages):
        x[:len(p), k], mask[:len(p), k] = p, 1
    return x, mask


@dataclass
class BlockLabeller:
    """Weights of both directions and of the output."""

    weights: list[np.ndarray]

    def _run(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list, np.ndarray]:
        w1, u1, w2, u2, v = self.weights
        ahead, tape1 = _lstm(x, mask, w1, u1)
        back, tape2 = _lstm(x[::-1], mask[::-1], w2, u2)
        both = np.concatenate([ahead, back[::-1], x], 2)
        return _sigmoid(both @ v), [tape1, tape2], both

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of belonging to the article for every block; pages of similar length go together."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        for k in range(0, len(order), 64):
            own = order[k:k + 64]
            odds = self._run(*_padded([pages[i] for i in own]))[0]
            for j, i in enumerate(own):
                out[i] = odds[:len(pages[i]), j]
        return out

    @classmethod
    def fit(cls, words: list[str], layouts: int = 600, epochs: int = 5, rate: float = 0.01, seed: int = 3) -> BlockLabeller:
        """Train on made-up page layouts, filled with ``words``."""
        rng = np.random.default_rng(seed)
        size = PATH_SIZE + WORD_SIZE + 3
        shapes = [(size, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN)] * 2 + [(2 * HIDDEN + size,)]
        model = cls([(rng.normal(size=s) * 0.1).astype(np.float32) for s in shapes])
        pages = [_layout(rng, np.array(words)) for _ in range(layouts)]
        mean, square, step = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights], 0
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            for k in range(0, len(order), 32):
                own = [pages[i] for i in order[k:k + 32]]
                x, mask = _padded([p[0] for p in own])
                wanted = _padded([p[1][:, None] for p in own])[0][:, :, 0]
                odds, tapes, both = model._run(x, mask)
                error = ((odds - wanted) * mask / mask.sum()).astype(np.float32)
                below = error[:, :, None] * model.weights[4][:2 * HIDDEN]
                slopes = [*_lstm_back(x, model.weights[1], tapes[0], below[:, :, :HIDDEN]),
                          *_lstm_back(x[::-1], model.weights[3], tapes[1], below[::-1, :, HIDDEN:]), np.einsum("tp,tpk->k", error, both)]
                step += 1
                for n, slope in enumerate(slopes):
                    mean[n] += 0.1 * (slope - mean[n])
                    square[n] += 0.001 * (slope ** 2 - square[n])
                    model.weights[n] -= (rate * (mean[n] / (1 - 0.9 ** step)) / (np.sqrt(square[n] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
        return model


def _layout(rng: np.random.Generator, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Descriptions and labels of the blocks of one made-up page."""
    def part(belongs: bool, path: str, most: int) -> list:
        out = []
        leaf = str(rng.choice(LEAVES[belongs]))
        for _ in range(rng.integers(1, most)):
            leaf = str(rng.choice(LEAVES[belongs])) if belongs or rng.random() < 0.2 else leaf
            marks = [m for name in f"html body {path} {leaf}".split() for m in _marks(name)]
            text = " ".join(rng.choice(words, rng.integers(1, 60 if belongs or rng.random() < 0.3 else 12)))
            out.append(((marks, text, float(not belongs and rng.random() < 0.4)), belongs))
        return out

    def others(n: int) -> list:
        return [b for path in rng.choice(PARTS[False], n) for b in part(False, str(path), 6)]

    main = str(rng.choice(PARTS[True][:3] if rng.random() < 0.5 else PARTS[True]))
    inside = part(True, main, 14)
    if rng.random() < 0.4:
        inside += [b for b in part(False, f"{main} {rng.choice(PARTS[False][3:24])}", 4)] + part(True, main, 8)
    found = others(rng.integers(0, 4)) + inside + others(rng.integers(0, 4))
    return describe([b for b, _ in found]), np.array([float(y) for _, y in found], np.float32)


def extract_text(pages: DataFrame, column: str = "html", keep: list[str] | None = None, sample_pages: int = 50) -> DataFrame:
    """Add ``text``, the article of every whole page, and ``n_chars``, its characters.

    Blocks are joined by one space; white space inside a block becomes one space
    and character references are decoded. Null and empty pages, and pages
    without an article, give an empty text. The words for training come
    from at most ``sample_pages`` pages. Columns named like a new one are replaced."""
    sample = pages.select(F.col(f"`{column}`").alias("page")).filter("page is not null")
    sample = sample.orderBy(F.xxhash64("page")).limit(sample_pages).collect()
    words = sorted({w for row in sample for _, text, _ in blocks(row.page) for w in text.split()}) or ["text"]
    model = pages.sparkSession.sparkContext.broadcast(BlockLabeller.fit(words))

    def work(texts: pa.Array) -> list:
        out = []
        for k in range(0, len(texts), 256):
            found = [blocks(page) for page in texts[k:k + 256].to_pylist()]
            rows = describe([b for page in found for b in page])
            odds = model.value.label(np.split(rows, np.cumsum([len(page) for page in found])[:-1]))
            out += [" ".join(b[1] for b, p in zip(page, own, strict=True) if p >= 0.5) for page, own in zip(found, odds, strict=True)]
        return [pa.array(out, pa.string()), pa.array([len(t) for t in out], pa.int64())]

    return map_texts(pages, [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())], work, text=column, keep=keep)
