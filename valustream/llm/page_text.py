"""Main text of web pages, found by a recurrent network that labels a page's blocks.

A page is read as the sequence of its text blocks.  A bidirectional LSTM sees, for each block,
the tags and class words above it, its hashed words and its size, and so judges a block by the
whole page around it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import escape
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valustream.llm.shared import spread_sample

#: Pages that layouts and texts for training are taken from, and the longest of them in characters.
SAMPLE_PAGES = 400
SAMPLE_LENGTH = 50_000
TRAINING_PAGES = 1500

#: Elements that end a block of text where they begin or end.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot th "
    "thead tr ul".split())
#: Elements whose content is never shown as text.
HIDDEN_TAGS = frozenset("head title script style template noscript iframe object svg math textarea select button".split())
VOID_TAGS = frozenset("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
#: Elements that can stand in a head; any other, and any text, ends it.
HEAD_TAGS = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())

#: Containers, as tag and class words, that the articles of training pages are put in ...
ARTICLE_FRAMES = ("article", "main", "div.article", "main article", "div.post-content", "div.entry-content", "div.article-body", "section.story", "div.content",
                  "div.page div.text", "div.post", "article div.body", "div.main-content", "body")
#: ... and those of everything else on a page.
OTHER_FRAMES = ("nav", "nav ul", "header", "header div.logo", "footer", "footer div.copyright", "aside", "aside.sidebar", "form", "form.search",
                "div.ad", "div.ads", "div.advert", "div.advertisement", "div.banner", "div.sponsored", "div.promo", "div.sidebar", "div.widget",
                "div.menu", "div.nav", "div.navbar", "ul.menu", "div.breadcrumb", "div.breadcrumbs", "div.header", "div.footer", "div.comments",
                "div.comment", "section.comments", "ol.comment-list", "div.cookie", "div.cookie-notice", "div.cookie-banner", "div.notice",
                "div.consent", "div.popup", "div.modal", "div.alert", "div.newsletter", "div.subscribe", "div.signup", "div.login", "div.share",
                "div.social", "div.related", "div.recommended", "div.tags", "div.pagination", "div.legal", "div.disclaimer")

PATH_SIZE, WORD_SIZE = 192, 24
INPUTS = PATH_SIZE + WORD_SIZE + 4
HIDDEN = 24


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: int


@dataclass
class _Reader(HTMLParser):
    """Cuts a page into blocks; unclosed and stray tags are taken as browsers take them."""

    blocks: list[Block] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.pieces: list[str] = []
        self.hidden = self.links = self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block(tuple(x for _, words in self.open for x in words), text, self.linked))
        self.pieces, self.linked = [], 0

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.close_tag("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self.end_head()
        if tag == "br":
            self.pieces.append(" ")
        if tag in BLOCK_TAGS:
            self.flush()
            # A new block ends an open paragraph or item, whatever inline tags were left open in it.
            around = next((t for t, _ in reversed(self.open) if t in BLOCK_TAGS), None)
            if around == "p" or (around == tag and tag in ("li", "tr", "td", "th", "dt", "dd", "option")):
                self.close_tag(around)
        if tag not in VOID_TAGS:
            named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            self.open.append((tag, (tag, *("." + w for w in re.findall(r"[a-z]+", named.lower())))))
            self.hidden += tag in HIDDEN_TAGS
            self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
        if any(t == tag for t, _ in self.open):
            self.close_tag(tag)

    def close_tag(self, tag: str) -> None:
        while self.open:
            t, _ = self.open.pop()
            self.hidden -= t in HIDDEN_TAGS
            self.links -= t == "a"
            if t == tag:
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.hidden:
            self.pieces.append(data)
            self.linked += len(data) * (self.links > 0)


def page_blocks(html: str | None) -> list[Block]:
    """The shown text blocks of a page in order.  A tag that the page's end cuts off is ignored."""
    reader = _Reader()
    reader.feed(re.sub(r"<[a-zA-Z/!][^<>]*\Z", "", html or ""))
    reader.close()
    reader.flush()
    return reader.blocks


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row of network inputs for each block."""
    out = np.zeros((len(blocks), INPUTS), np.float32)
    for row, b in zip(out, blocks, strict=True):
        for name in (*b.path, "in " + (b.path[-1] if b.path else "")):
            row[zlib.crc32(name.encode()) % PATH_SIZE] = 1
        words = b.text.lower().split()
        for w in words:
            row[PATH_SIZE + zlib.crc32(w.encode()) % WORD_SIZE] += 1 / len(words)
        row[-4:] = min(len(b.text), 400) / 400, min(b.linked / len(b.text), 1), b.text[-1] in ".!?", 1
    return out


def _cell(x: np.ndarray, held: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, list]:
    """An LSTM over x (steps x pages x inputs); where ``held`` is false the state passes unchanged."""
    n = x.shape[1]
    h, c = np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32)
    states, kept = np.empty((len(x), n, HIDDEN), np.float32), []
    inputs = x @ w[:INPUTS]
    for t in range(len(x)):
        z = inputs[t] + h @ w[INPUTS:]
        gates = 1 / (1 + np.exp(-np.clip(z[:, : 3 * HIDDEN], -30, 30)))
        i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
        g = np.tanh(z[:, 3 * HIDDEN :])
        m = held[t][:, None]
        new = f * c + i * g
        tanh = np.tanh(new)
        kept.append((h, c, i, f, o, g, tanh, m))
        c, h = np.where(m, new, c), np.where(m, o * tanh, h)
        states[t] = h
    return states, kept


def _cell_slope(x: np.ndarray, w: np.ndarray, kept: list, up: np.ndarray) -> np.ndarray:
    """Slope of the loss by the cell's weights, given that by its states."""
    slope = np.zeros_like(w)
    dh = dc = np.zeros_like(up[0])
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g, tanh, m = kept[t]
        dh = dh + up[t]
        inner = np.where(m, dc + dh * o * (1 - tanh**2), 0)
        dz = np.concatenate((inner * g * i * (1 - i), inner * c * f * (1 - f), np.where(m, dh * tanh * o * (1 - o), 0), inner * i * (1 - g**2)), 1)
        slope[:INPUTS] += x[t].T @ dz
        slope[INPUTS:] += h.T @ dz
        dh, dc = np.where(m, 0, dh) + dz @ w[INPUTS:].T, np.where(m, inner * f, dc)
    return slope


@dataclass(frozen=True)
class BlockLabeller:
    """Weights of the two directions and of the output layer."""

    onward: np.ndarray
    back: np.ndarray
    out: np.ndarray

    def chances(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Chance that each block belongs to the article, for each page; pages of similar length run together."""
        result: list[np.ndarray] = [np.empty(0)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            longest = len(pages[order[-1]])
            own, order = order[-max(1, 8192 // longest) :], order[: -max(1, 8192 // longest)]
            x, held = _stacked([pages[i] for i in own])
            a, b = _cell(x, held, self.onward)[0], _cell(x[::-1], held[::-1], self.back)[0][::-1]
            p = 1 / (1 + np.exp(-(np.concatenate((a, b), -1) @ self.out[:-1] + self.out[-1])))
            for k, i in enumerate(own):
                result[i] = p[: len(pages[i]), k]
        return result


def _stacked(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), INPUTS), np.float32)
    held = np.zeros(x.shape[:2], bool)
    for k, p in enumerate(pages):
        x[: len(p), k], held[: len(p), k] = p, True
    return x, held


def fit_labeller(pages: list[np.ndarray], labels: list[np.ndarray], passes: int = 8) -> BlockLabeller:
    """Fit by Adam on the blocks' labels, with slopes through time worked out here."""
    rng = np.random.default_rng(0)
    shapes = [(INPUTS + HIDDEN, 4 * HIDDEN)] * 2 + [(2 * HIDDEN + 1,)]
    weights = [rng.normal(0, 0.08, s).astype(np.float32) for s in shapes]
    moments, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    order = np.argsort([len(p) for p in pages], kind="stable")
    batches = [order[i : i + 48] for i in range(0, len(order), 48)]
    for _ in range(passes):
        for n in rng.permutation(len(batches)):
            x, held = _stacked([pages[i] for i in batches[n]])
            truth = np.zeros(held.shape, np.float32)
            for k, i in enumerate(batches[n]):
                truth[: len(labels[i]), k] = labels[i]
            a, kept_a = _cell(x, held, weights[0])
            b, kept_b = _cell(x[::-1], held[::-1], weights[1])
            both = np.concatenate((a, b[::-1]), -1)
            p = 1 / (1 + np.exp(-(both @ weights[2][:-1] + weights[2][-1])))
            d = ((p - truth) * held / held.sum()).astype(np.float32)
            up = d[..., None] * weights[2][:-1]
            slopes = [_cell_slope(x, weights[0], kept_a, up[..., :HIDDEN]), _cell_slope(x[::-1], weights[1], kept_b, up[::-1, :, HIDDEN:]),
                      np.append(np.einsum("tn,tnh->h", d, both), d.sum())]
            step += 1
            for k, s in enumerate(slopes):
                moments[k], second[k] = 0.9 * moments[k] + 0.1 * s, 0.99 * second[k] + 0.01 * s**2
                weights[k] = (weights[k] - 0.01 * (moments[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return BlockLabeller(*weights)


def _framed(frame: str, inner: str) -> str:
    for part in reversed(frame.split()):
        tag, _, name = part.partition(".")
        inner = f"<{tag} class='{name}'>{inner}</{tag}>" if name else f"<{tag}>{inner}</{tag}>"
    return inner if frame != "body" else inner.removeprefix("<body>").removesuffix("</body>")


def training_pages(texts: list[str], count: int = TRAINING_PAGES) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Pages laid out at random from block texts of real pages, with the truth for each block.

    Texts are dealt without regard to where they stood, so that the network learns layouts
    rather than the wording of one site.  A third of the articles hold a foreign block, such as
    an advert or comments.
    """
    rng = np.random.default_rng(1)
    pick = lambda options: options[rng.integers(len(options))]
    long = [t for t in texts if len(t) > 60] or texts

    def other() -> str:
        style = rng.integers(3)
        if style == 0:
            inner = "".join(f"<li><a>{escape(pick(texts)[:20])}</a></li>" for _ in range(rng.integers(2, 8)))
        else:
            inner = "".join(f"<p>{escape(pick(texts))}</p>" if style == 1 else escape(pick(texts)) for _ in range(rng.integers(1, 3)))
        return f"\x01{_framed(pick(OTHER_FRAMES), inner)}\x02"

    pages, labels = [], []
    for _ in range(count):
        parts = [f"<p>{escape(pick(long if rng.random() < 0.7 else texts))}</p>" for _ in range(rng.integers(1, 10))]
        if rng.random() < 0.8:
            title = f"<h1>{escape(pick(texts)[:70])}</h1>"
            parts.insert(0, f"<header>{title}</header>" if rng.random() < 0.1 else title)
        if rng.random() < 0.33:
            parts.insert(rng.integers(1, len(parts) + 1), other())
        html = "".join(other() for _ in range(rng.integers(0, 4))) + _framed(pick(ARTICLE_FRAMES), "".join(parts)) + "".join(other() for _ in range(rng.integers(0, 4)))
        if rng.random() < 0.3:
            html = f"<div class='{pick(('wrapper', 'container', 'page', 'site', 'row'))}'>{html}</div>"
        # Marks around foreign parts become the truth, then go.
        reader = _Reader()
        truth: list[int] = []
        for n, piece in enumerate(re.split("[\x01\x02]", f"<html><body>{html}")):
            reader.feed(piece)
            reader.flush()
            truth += [1 - n % 2] * (len(reader.blocks) - len(truth))
        pages.append(block_vectors(reader.blocks))
        labels.append(np.array(truth, np.float32))
    return pages, labels


def learn_labeller(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> BlockLabeller:
    """Fit the network on layouts filled with the texts of ``sample_pages`` pages, chosen by a hash of their ids."""
    chosen = pages.where(F.length("html").between(1, SAMPLE_LENGTH)).select("page_id", "html")
    rows = spread_sample(chosen, F.xxhash64("page_id"), sample_pages).select("html").toPandas()
    texts = [b.text for html in rows["html"] for b in page_blocks(html)]
    return fit_labeller(*training_pages([t.replace("\x01", "").replace("\x02", "") for t in texts] or ["No text."]))


def main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """``pages`` with ``text``, the article's blocks joined by line breaks; replaces a column of that name.

    Null, empty and text-free pages get an empty text.
    """
    def texts(batch: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(batch), 512):
            blocks = [page_blocks(html) for html in batch.iloc[at : at + 512]]
            for own, chance in zip(blocks, labeller.chances([block_vectors(b) for b in blocks]), strict=True):
                out.append("\n".join(b.text for b, p in zip(own, chance, strict=True) if p >= 0.5))
        return pd.Series(out, dtype=object)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from map(texts, batches)

    return pages.withColumn("text", extract("html"))
