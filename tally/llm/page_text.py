"""Main text of web pages by a recurrent block labeller.

A page becomes the sequence of its text blocks. Each block is described by the
tags and classes around it and by its words, both hashed into short vectors, and
a bidirectional LSTM reads the sequence from both ends, so the label of a block
can depend on the whole page.

The network is trained on a bounded sample of pages that mark their article with
an ``article`` or ``main`` element. Every training page is also shown in other
dress: semantic tags replaced by plain ones with telling classes, and menus,
notices, forms, sidebars and comments put in, so that the labeller doesn't depend
on one way of building pages.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.arrow_text import chunks
from tally.sources.tables import load

TRAINING_PAGES = 300  # pages that the network is trained on, each of at most PAGE_BYTES
PAGE_BYTES = 200_000
PATH_SIZE, WORD_SIZE, HIDDEN = 128, 32, 12
SPAN = 48  # blocks of a page that a training step looks at
SIDE_BY_SIDE = 1 << 14  # blocks of all pages that are read together, shorter ones filled up
_INPUTS = PATH_SIZE + WORD_SIZE + 3

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN = frozenset("head title script style noscript template svg iframe object textarea select".split())
_INLINE = frozenset("a abbr b bdi bdo br cite code data dfn del em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_WITHIN = _INLINE | _UNSEEN  # tags that don't end a block
# An opening tag of the first kind ends an open element of the second.
_ENDS_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
_ENDS_OWN = {"li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "th", "option": "option"}

MAIN = frozenset(("article", "main"))
ASIDE = frozenset(("nav", "aside", "footer", "form", "menu", "dialog", "button"))
ASIDE_CLASSES = frozenset("ad ads advert menu sidebar footer comments comment cookie notice banner share related newsletter".split())

# Dress for training pages: classes that take the place of a semantic tag.
_PLAIN = {
    "article": ("content", "post", "entry", "article-body", "main-text", "story"),
    "main": ("content", "main", "page-content"),
    "nav": ("menu", "navbar", "navigation", "breadcrumbs"),
    "footer": ("footer", "bottom", "copyright", "site-info"),
    "ad": ("advert", "ads", "promo", "sponsored"),
}
# Elements that are put in: path below body, whether before (0) or after (1) the article.
_ADDED = (
    ("header/p", 0), ("header/h1", 0), ("div.header/div", 0), ("div.cookie notice/p", 0), ("div.notice/p", 0), ("div.banner/div", 0),
    ("aside/p", 1), ("aside/ul/li", 1), ("div.sidebar/p", 1), ("div.sidebar widget/ul/li", 0), ("form/label", 1), ("form/p", 0),
    ("div.newsletter/form/p", 1), ("section.comments/div.comment/p", 1), ("div.comments/p", 1), ("div#comments/ol/li", 1),
    ("div.related/ul/li", 1), ("div.share/a", 1), ("div.ad/p", 1), ("footer/p", 1),
)


@lru_cache(1 << 16)
def _label_bits(label: str) -> int:
    """The hashed tag, classes and id of an element, as a set of bits."""
    names = re.split(r"[.#\s]+", label.lower())
    names += [part for n in names[1:] if "-" in n for part in n.split("-")]
    bits = 0
    for name in names:
        bits |= 1 << zlib.crc32(name.encode()) % PATH_SIZE
    return bits


@lru_cache(1 << 16)
def _inner_bit(label: str) -> int:
    return 1 << zlib.crc32(b"in " + re.split(r"[.#\s]+", label.lower())[0].encode()) % PATH_SIZE


class Path:
    """The elements around a block. Blocks share what they have in common, so deep pages stay small."""

    __slots__ = ("bits", "label", "outer")

    def __init__(self, outer: Path | None, label: str):
        self.outer, self.label = outer, label
        self.bits: int = (outer.bits if outer else 0) | _label_bits(label)

    def labels(self) -> list[str]:
        """From the outermost element in."""
        out, path = [], self
        while path:
            out.append(path.label)
            path = path.outer
        return out[::-1]


def path_of(labels: Iterable[str]) -> Path | None:
    path = None
    for label in labels:
        path = Path(path, label)
    return path


@dataclass
class Block:
    path: Path | None
    text: str
    linked: float  # share of the text inside links


class _Blocks(HTMLParser):
    """Splits a page into blocks; the labels of a path look like ``div.class names#id``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.stack: list[tuple[str, Path]] = []
        self.open: Counter[str] = Counter()
        self.unseen = self.links = self.linked = 0
        self.pieces: list[str] = []
        self.own: Path | None = None

    def flush(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                self.blocks.append(Block(self.own, text, min(self.linked / len(text), 1.0)))
            self.pieces, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag not in _WITHIN:
            self.flush()
        if tag == "br":
            self.pieces.append(" ")
        if tag == "body":  # ends an unclosed head
            kept = [path.label for name, path in self.stack if name == "html"]
            self.stack, self.unseen, self.links, self.open = [], 0, 0, Counter()
            for label in kept:
                self._push("html", label)
        if tag in _ENDS_P:
            self._close("p", _ENDS_P - {"p"})
        if own := _ENDS_OWN.get(tag):
            self._close(own, {"ul", "ol", "dl", "table"})
            self._close(tag, {"ul", "ol", "dl", "table"})
        if tag in _VOID:
            return
        names = {k: v for k, v in attrs if v and k in ("class", "id")}
        label = tag + (f".{names['class']}" if "class" in names else "") + (f"#{names['id']}" if "id" in names else "")
        self._push(tag, label)
        self.unseen += tag in _UNSEEN
        self.links += tag == "a"

    def _push(self, tag: str, label: str) -> None:
        self.stack.append((tag, Path(self.stack[-1][1] if self.stack else None, label)))
        self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and tag in ("svg", "iframe", "script"):
            self._close(tag, ())

    def handle_endtag(self, tag):
        if tag not in _WITHIN:
            self.flush()
        self._close(tag, () if tag not in _INLINE else _ENDS_P)

    def _close(self, tag: str, within: Iterable[str]) -> None:
        """Close the innermost ``tag`` with all that is open in it, unless one of ``within`` is reached first."""
        if not self.open[tag]:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                for gone, _ in self.stack[i:]:
                    self.open[gone] -= 1
                    self.unseen -= gone in _UNSEEN
                    self.links -= gone == "a"
                del self.stack[i:]
                return
            if self.stack[i][0] in within:
                return

    def handle_data(self, data):
        if self.unseen:
            return
        if not self.pieces:
            self.own = self.stack[-1][1] if self.stack else None
        self.pieces.append(data)
        if self.links:
            self.linked += len(data)


def blocks_of(html: str | None) -> list[Block]:
    """The text blocks of a page in order, white space within each turned into single blanks."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


def _path_bytes(path: Path | None) -> bytes:
    """The tags, classes and ids around a block as bits; the innermost tag counts once more."""
    return (path.bits | _inner_bit(path.label) if path else 0).to_bytes(PATH_SIZE // 8, "little")


class _WordPlaces(dict):
    def __missing__(self, word: str) -> int:
        place = zlib.crc32(word.encode("utf-8", "surrogatepass")) % WORD_SIZE
        if len(self) < 1 << 18:
            self[word] = place
        return place


_PLACES = _WordPlaces()


def _inputs(blocks: list[Block]) -> np.ndarray:
    out = np.zeros((len(blocks), _INPUTS), np.float32)
    paths = np.frombuffer(b"".join(_path_bytes(block.path) for block in blocks), np.uint8)
    out[:, :PATH_SIZE] = np.unpackbits(paths.reshape(len(blocks), -1), axis=1, bitorder="little")
    for row, block in zip(out, blocks, strict=True):
        words = block.text.split(" ")
        counts = np.bincount(np.fromiter(map(_PLACES.__getitem__, words), np.int64, len(words)), minlength=WORD_SIZE)
        row[PATH_SIZE:-3] = np.sqrt(counts / len(words))
        row[-3:] = np.log1p(len(words)) / 5, block.linked, block.text[-1] in ".!?"
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM with one output per block. Sequences are stacked as ``(step, page, input)``."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)

        def start(*shape):
            return (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

        self.weights = {"out": start(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for way in ("f", "b"):
            self.weights |= {way + "x": start(_INPUTS, 4 * HIDDEN), way + "h": start(HIDDEN, 4 * HIDDEN), way + "0": np.zeros(4 * HIDDEN, np.float32)}
            self.weights[way + "0"][:HIDDEN] = 1  # at first remember

    def _read(self, way: str, x: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states of one direction; steps outside a page leave its state as it is."""
        gates = x @ self.weights[way + "x"] + self.weights[way + "0"]
        h, c = np.zeros((2, x.shape[1], HIDDEN), np.float32)
        out = np.zeros((len(x), x.shape[1], HIDDEN), np.float32)
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            g = gates[t] + h @ self.weights[way + "h"]
            s, new = _sigmoid(g[:, : 3 * HIDDEN]), np.tanh(g[:, 3 * HIDDEN :])
            forget, take, show = s[:, :HIDDEN], s[:, HIDDEN : 2 * HIDDEN], s[:, 2 * HIDDEN :]
            on = mask[t][:, None]
            c_new = np.where(on, forget * c + take * new, c)
            shown = np.tanh(c_new)
            if keep is not None:
                keep.append((t, h, c, forget, take, show, new, shown))
            h, c = np.where(on, show * shown, h), c_new
            out[t] = h
        return out

    def score(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._read("f", x, mask), self._read("b", x, mask)], axis=2)
        return _sigmoid(both @ self.weights["out"] + self.weights["bias"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over all blocks."""
        kept: dict[str, list] = {"f": [], "b": []}
        both = np.concatenate([self._read(w, x, mask, kept[w]) for w in "fb"], axis=2)
        off = (_sigmoid(both @ self.weights["out"] + self.weights["bias"]) - label) * mask / mask.sum()
        grad = {"out": np.einsum("tn,tnh->h", off, both), "bias": np.array([off.sum()])}
        for i, way in enumerate("fb"):
            wanted = off[:, :, None] * self.weights["out"][i * HIDDEN : (i + 1) * HIDDEN]
            gates = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            recurrent = np.zeros_like(self.weights[way + "h"])
            dh, dc = np.zeros((2, x.shape[1], HIDDEN), np.float32)
            for t, h, c, forget, take, show, new, shown in reversed(kept[way]):
                on = mask[t][:, None]
                dh = dh + wanted[t]
                inner = np.where(on, dh * show * (1 - shown**2), 0) + dc
                g = np.concatenate([inner * c * forget * (1 - forget), inner * new * take * (1 - take), dh * shown * show * (1 - show), inner * take * (1 - new**2)], axis=1)
                gates[t] = g * on
                recurrent += h.T @ gates[t]
                dh = np.where(on, gates[t] @ self.weights[way + "h"].T, dh)
                dc = np.where(on, inner * forget, dc)
            grad |= {way + "x": np.einsum("tni,tng->ig", x, gates, optimize=True), way + "h": recurrent, way + "0": gates.sum(axis=(0, 1))}
        return grad


def _stack(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages), default=0), len(pages), _INPUTS), np.float32)
    mask = np.zeros(x.shape[:2], bool)
    for i, page in enumerate(pages):
        x[: len(page), i] = page
        mask[: len(page), i] = True
    return x, mask


def _is_main(path: Path | None) -> bool:
    """The training label: inside an article, and inside nothing that never belongs to one."""
    labels = path.labels() if path else []
    tags = [label.split(".")[0].split("#")[0] for label in labels]
    classes = {n for label in labels for n in re.split(r"[.#\s]+", label)[1:]}
    return bool(MAIN & set(tags)) and not ASIDE & set(tags) and not ASIDE_CLASSES & classes


def _dressed(blocks: list[Block], labels: list[bool], rng: random.Random) -> tuple[list[Block], list[bool]]:
    """A page as another site might have built it."""
    plain = {tag: f"div.{rng.choice(names)}" for tag, names in _PLAIN.items()} if rng.random() < 0.6 else {}
    plain["div.ad"] = plain.pop("ad", "div.ad")
    page = [(Block(path_of(plain.get(p, p) for p in b.path.labels()) if b.path else None, b.text, b.linked), on) for b, on in zip(blocks, labels, strict=True)]
    first = labels.index(True)
    last = len(labels) - labels[::-1].index(True)
    around = ([], [])
    for path, side in rng.sample(_ADDED, rng.randrange(2, 10)):
        for _ in range(rng.randrange(1, 4)):
            words = rng.choice(blocks).text.split(" ")[: rng.choice((3, 8, 30, 80))]
            around[side].append((Block(path_of(("html", "body", *path.split("/"))), " ".join(words), float("/a" in path)), False))
    page = page[:first] + around[0] + page[first:last] + around[1] + page[last:]
    return [b for b, _ in page], [on for _, on in page]


_SAMPLE = "<body><nav><a>Home</a></nav><article><h1>A title</h1><p>Some words of a story.</p><p>More words.</p></article><footer>Imprint</footer>"


def train(pages: Iterable[str], epochs: int = 20, seed: int = 0) -> Labeller:
    """Train on the pages of ``pages`` that mark an article; without any, on a built-in page."""
    rng, order = random.Random(seed), np.random.default_rng(seed)
    examples = []
    marked = []
    for html in pages:
        blocks = blocks_of(html)
        labels = [_is_main(b.path) for b in blocks]
        if any(labels):
            marked.append((blocks, labels))
    if not marked:
        blocks = blocks_of(_SAMPLE)
        marked = [(blocks, [_is_main(b.path) for b in blocks])] * 50
    for blocks, labels in marked:
        for found, wanted in ((blocks, labels), *(_dressed(blocks, labels, rng) for _ in range(4))):
            x, y = _inputs(found), np.array(wanted)
            examples += [(x[i : i + SPAN], y[i : i + SPAN]) for i in range(0, len(x), SPAN)]
    model = Labeller(seed)
    moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in model.weights.items()}
    step = 0
    for epoch in range(epochs):
        for group in np.array_split(order.permutation(len(examples)), max(1, len(examples) // 64)):
            x, mask = _stack([examples[i][0] for i in group])
            label = np.zeros(mask.shape, np.float32)
            for column, i in enumerate(group):
                label[: len(examples[i][1]), column] = examples[i][1]
            step += 1
            rate = 0.02 * (1 - epoch / epochs)
            for k, g in model.gradients(x, mask, label).items():  # Adam (Kingma and Ba, 2015)
                first, second = moments[k]
                first += 0.1 * (g - first)
                second += 0.01 * (g * g - second)
                model.weights[k] -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return model


def extract(model: Labeller, pages: list[str | None]) -> list[str]:
    """The main text of each page.

    Pages of like length are read side by side, as many as ``SIDE_BY_SIDE`` blocks
    hold when all are as long as the longest; a longer page is read alone.
    """
    blocks = [blocks_of(html) for html in pages]
    out = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if blocks[i]), key=lambda i: len(blocks[i]))
    while order:
        fits = max((n for n in range(1, min(len(order), 128) + 1) if n * len(blocks[order[n - 1]]) <= SIDE_BY_SIDE), default=1)
        group, order = order[:fits], order[fits:]
        scores = model.score(*_stack([_inputs(blocks[i]) for i in group]))
        for column, i in enumerate(group):
            out[i] = "\n".join(b.text for b, s in zip(blocks[i], scores[:, column], strict=False) if s >= 0.5)
    return out


def main_text(model: Labeller, html: Column) -> Column:
    """Column with the main text of each page, '' if there is none."""

    @F.arrow_udf("string")
    def run(pages: pa.Array) -> pa.Array:
        return pa.array([text for part in chunks(pages, 4 << 20) for text in extract(model, part.to_pylist())], pa.string())

    return run(html)


def training_pages(pages: DataFrame) -> list[str]:
    """The html of ``TRAINING_PAGES`` pages at most, picked by a hash of their page_id."""
    ids = pages.select("page_id").where("page_id IS NOT NULL").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(TRAINING_PAGES)
    picked = pages.select("page_id", "html").where(F.octet_length("html") <= PAGE_BYTES).join(F.broadcast(ids), "page_id")
    rows = picked.orderBy(F.xxhash64("page_id"), "page_id", F.xxhash64("html")).limit(TRAINING_PAGES)
    return [r.html for r in rows.collect()]


def page_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)``, one row per page row; a null or empty html has an empty text."""
    model = train(training_pages(pages))
    found = pages.select("page_id", "url", main_text(model, F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))


def page_texts_from(spark: SparkSession, root: str) -> DataFrame:
    return page_texts(load(spark, root, "pages"))
