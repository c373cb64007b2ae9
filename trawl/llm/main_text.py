"""Main text of web pages: a bidirectional LSTM labels every text block in page context."""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl.llm.common import sampled

# Comments, elements without readable text, and tags. An unclosed one runs to the end.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|select|svg|iframe)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9]*+)((?:"[^"]*+"|'[^']*+'|[^>"'])*+)>"""
    r"|<[!?/a-zA-Z][^>]*+(?:>|\Z)", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.IGNORECASE)
PART = re.compile(r"[a-z]+")
# Tags inside a line of text; all others end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp "
                   "small span strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that end where a sibling starts.
SIBLINGS = frozenset("p li dt dd tr td th option".split())

# Parts of a page that are not its text, by tag or name, and names of its main part.
OTHER = ("nav", "header", "footer", "aside", "form", "menu", "sidebar", "ad", "ads", "advert",
         "banner", "promo", "sponsored", "cookie", "consent", "notice", "alert", "popup", "comment",
         "comments", "reply", "replies", "discussion", "share", "social", "related", "breadcrumb",
         "breadcrumbs", "pagination", "subscribe", "newsletter", "copyright", "widget", "toolbar",
         "navigation", "contentinfo", "complementary", "search", "login", "disclaimer", "recommended")
MAIN = ("article", "main", "content", "post", "entry", "story", "body", "text")

PATH_SLOTS, WORD_SLOTS = 512, 512
# Shares of path and words in a block's vector; words alone must not outvote the path.
PATH_WEIGHT, WORD_WEIGHT = 2.0, 0.2
INPUT, HIDDEN = 16, 12
# Pages that the network is trained on, and how often each is shown with changed surroundings.
SAMPLE, VARIANTS = 200, 5
EPOCHS, BATCH, RATE = 8, 32, 0.01
# Blocks of a training page; longer pages give a window. Labelling always reads whole pages.
WINDOW = 40


class Block(NamedTuple):
    """A run of text between block tags and the names on the way to it."""

    path: tuple[str, ...]
    text: str


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    if "=" not in attributes:
        return (tag,)
    named = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower()
    return (tag, *PART.findall(named))


def page_blocks(page: str | None) -> list[Block]:
    """The blocks of a page in order, references decoded and white space joined."""
    blocks, stack, line, at = [], [], [], 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        if text:
            blocks.append(Block(tuple(n for _, names in stack for n in names), text))
        line.clear()

    page = page or ""
    for token in TOKEN.finditer(page):
        line.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag in INLINE:
            if tag == "br":
                line.append(" ")
        elif tag:
            flush()
            if token[2]:
                depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
                if depth is not None:
                    del stack[depth:]
            elif tag not in VOID:
                if stack and stack[-1][0] in SIBLINGS and (tag == stack[-1][0] or stack[-1][0] == "p"):
                    stack.pop()
                stack.append((tag, _names(tag, token[4])))
    line.append(page[at:])
    flush()
    return blocks


def _slots(blocks: list[Block]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed path names and words of each block."""
    crc = zlib.crc32
    return [(np.array([crc(n.encode()) % PATH_SLOTS for n in dict.fromkeys(b.path)] or [0]),
             np.array([crc(w.encode("utf-8", "replace")) % WORD_SLOTS for w in b.text.split()]))
            for b in blocks]


def _means(slots: list[np.ndarray], table: np.ndarray) -> np.ndarray:
    sizes = np.array([len(s) for s in slots])
    return np.add.reduceat(table[np.concatenate(slots)], np.cumsum(sizes) - sizes) / sizes[:, None]


class BlockLabeller:
    """Block vectors, one LSTM in each direction and a logistic output per block."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.p = {"path": draw.normal(0, 0.5, (PATH_SLOTS, INPUT)), "word": draw.normal(0, 0.1, (WORD_SLOTS, INPUT)),
                  "out": draw.normal(0, 0.3, 2 * HIDDEN + INPUT), "shift": np.zeros(1)}
        for way in "fb":
            self.p["w" + way] = draw.normal(0, 0.25, (INPUT + HIDDEN, 4 * HIDDEN))
            self.p["b" + way] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)
        self.moments = {k: np.zeros_like(v) for k, v in self.p.items()}

    def _run(self, way: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """States over time (steps x pages x HIDDEN) and what the backward pass needs."""
        h = c = np.zeros((x.shape[1], HIDDEN))
        states, kept = np.zeros((*x.shape[:2], HIDDEN)), []
        steps = range(len(x)) if way == "f" else range(len(x) - 1, -1, -1)
        for t in steps:
            joined = np.concatenate([x[t], h], axis=1)
            z = joined @ self.p["w" + way] + self.p["b" + way]
            gates = 1 / (1 + np.exp(-z[:, :3 * HIDDEN]))
            i, f, o = np.split(gates, 3, axis=1)
            g = np.tanh(z[:, 3 * HIDDEN:])
            on = mask[t][:, None]
            new = (f * c + i * g) * on
            kept.append((t, joined, i, f, o, g, c, new, on))
            c = new
            h = o * np.tanh(c) * on
            states[t] = h
        return states, kept

    def _back(self, way: str, kept: list, slope: np.ndarray, grads: dict) -> np.ndarray:
        """Gradient for the inputs; adds those of the weights to ``grads``."""
        dx = np.zeros((*slope.shape[:2], INPUT))
        dh = dc = np.zeros(slope.shape[1:])
        for t, joined, i, f, o, g, before, c, on in reversed(kept):
            dh = (dh + slope[t]) * on
            squashed = np.tanh(c)
            dc = (dc + dh * o * (1 - squashed**2)) * on
            dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f),
                                 dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
            grads["w" + way] += joined.T @ dz
            grads["b" + way] += dz.sum(axis=0)
            both = dz @ self.p["w" + way].T
            dx[t], dh, dc = both[:, :INPUT], both[:, INPUT:], dc * f
        return dx

    def _forward(self, pages: list[list[tuple[np.ndarray, np.ndarray]]]) -> tuple:
        sizes = np.array([len(p) for p in pages])
        flat = [b for p in pages for b in p]
        mask = np.arange(sizes.max())[:, None] < sizes[None]
        x = np.zeros((sizes.max(), len(pages), INPUT))
        # Boolean indexing goes page by page on the transposed view.
        x.transpose(1, 0, 2)[mask.T] = np.tanh(
            PATH_WEIGHT * _means([a for a, _ in flat], self.p["path"])
            + WORD_WEIGHT * _means([b for _, b in flat], self.p["word"]))
        runs = {way: self._run(way, x, mask) for way in "fb"}
        seen = np.concatenate([runs["f"][0], runs["b"][0], x], axis=2)
        logit = np.clip(seen @ self.p["out"] + self.p["shift"], -30, 30)
        return flat, mask, x, runs, seen, 1 / (1 + np.exp(-logit))

    def step(self, pages: list, labels: list[list[bool]]) -> None:
        """One step of gradient descent with scaled gradients."""
        flat, mask, x, runs, seen, chance = self._forward(pages)
        wanted = np.zeros_like(chance)
        wanted.T[mask.T] = np.concatenate(labels)
        slope = (chance - wanted) * mask / mask.sum()
        grads = {k: np.zeros_like(v) for k, v in self.p.items()}
        grads["out"], grads["shift"] = np.einsum("tb,tbk->k", slope, seen), slope.sum(keepdims=True)[0]
        inner = slope[:, :, None] * self.p["out"]
        dx = inner[:, :, 2 * HIDDEN:].copy()
        for k, way in enumerate("fb"):
            dx += self._back(way, runs[way][1], inner[:, :, k * HIDDEN:(k + 1) * HIDDEN], grads)
        before = (dx * (1 - x**2)).transpose(1, 0, 2)[mask.T]
        for k, (name, weight) in enumerate((("path", PATH_WEIGHT), ("word", WORD_WEIGHT))):
            sizes = np.array([len(b[k]) for b in flat])
            np.add.at(grads[name], np.concatenate([b[k] for b in flat]),
                      np.repeat(weight * before / sizes[:, None], sizes, axis=0))
        for k, g in grads.items():
            self.moments[k] = 0.95 * self.moments[k] + 0.05 * g**2
            self.p[k] -= RATE * g / (np.sqrt(self.moments[k]) + 1e-6)

    def keep(self, pages: list[list[Block]]) -> list[list[bool]]:
        """For every block of every page, whether it belongs to the main text."""
        out: list[list[bool]] = [[] for _ in pages]
        order = sorted((k for k, p in enumerate(pages) if p), key=lambda k: len(pages[k]))
        for start in range(0, len(order), 128):
            part = order[start:start + 128]
            chance = self._forward([_slots(pages[k]) for k in part])[-1]
            for column, k in enumerate(part):
                out[k] = (chance[:len(pages[k]), column] >= 0.5).tolist()
        return out


def _weak_label(block: Block) -> bool:
    """Main text by the names around it: inside an article or main part, outside all others."""
    return not set(block.path) & set(OTHER) and bool(set(block.path) & set(MAIN[:2]))


def _variant(blocks: list[Block], labels: list[bool], texts: list[str], draw: np.random.Generator
             ) -> tuple[list[Block], list[bool]]:
    """A page with its main part renamed and other parts, filled with any text, around and in it."""
    name = str(draw.choice(MAIN))
    inner = ("html", "body", *((name,) if name in MAIN[:2] else (str(draw.choice(["div", "section"])), name)))
    # Half of the texts change places, so that no rare word stands for a label.
    page = [(Block((*inner, b.path[-1]) if own else b.path,
                   b.text if draw.random() < 0.5 else texts[int(draw.integers(len(texts)))]), own)
            for b, own in zip(blocks, labels)]
    for _ in range(int(draw.integers(2, 6))):
        other = str(draw.choice(OTHER))
        tag = other if other in OTHER[:5] else str(draw.choice(["div", "section", "ul", "p"]))
        around = inner if draw.random() < 0.3 else ("html", "body")
        path = (*around, *dict.fromkeys((tag, other)), *(("p",) if draw.random() < 0.5 else ()))
        group = [(Block(path, texts[int(draw.integers(len(texts)))]), False) for _ in range(int(draw.integers(1, 4)))]
        at = int(draw.integers(0, len(page) + 1))
        page[at:at] = group
    return [b for b, _ in page], [own for _, own in page]


def train(pages: DataFrame, sample: int = SAMPLE) -> BlockLabeller | None:
    """A labeller from about ``sample`` pages (``page_id``, ``html``).

    Pages whose tags name an article or main part give the labels. Each is shown as it is and with
    other names and surroundings, so the network learns what such names mean on other sites.
    Without any such page there is no labeller.
    """
    rows = sampled(pages.where("html IS NOT NULL").select("page_id", "html", F.lit(1).alias("all")),
                   "all", sample, key="page_id")
    known = [(b, [_weak_label(x) for x in b]) for b in map(page_blocks, rows["html"])]
    known = [(b, own) for b, own in known if any(own)]
    if not known:
        return None
    draw = np.random.default_rng(5)
    texts = [x.text for b, _ in known for x in b]
    shown = known + [_variant(b, own, texts, draw) for b, own in known for _ in range(VARIANTS)]
    data = []
    for blocks, own in shown:
        at = int(draw.integers(0, max(len(blocks) - WINDOW, 0) + 1))
        data.append((_slots(blocks[at:at + WINDOW]), own[at:at + WINDOW]))
    model = BlockLabeller()
    for _ in range(EPOCHS * min(5, -(-sample // len(known)))):
        for part in np.array_split(draw.permutation(len(data)), len(data) // BATCH + 1):
            if len(part):
                model.step([data[k][0] for k in part], [data[k][1] for k in part])
    return model


def main_text(pages: DataFrame) -> DataFrame:
    """All columns of ``pages`` with ``main_text`` (in place of one of that name), the blocks of the article joined by line feeds.

    Every block of the whole page is labelled. Null and empty pages, and pages without a block of
    main text, give an empty text. If no page of the table names its main part, the names around
    a block decide alone.
    """
    model = pages.sparkSession.sparkContext.broadcast(train(pages))

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for start in range(0, len(batch), 512):
                blocks = [page_blocks(p) for p in batch.iloc[start:start + 512]]
                kept = model.value.keep(blocks) if model.value else [
                    [not set(b.path) & set(OTHER) for b in page] for page in blocks]
                out += ["\n".join(b.text for b, own in zip(page, keep) if own)
                        for page, keep in zip(blocks, kept)]
            yield pd.Series(out, dtype=object)

    return pages.withColumn("main_text", F.pandas_udf(extract, "string")("html"))
