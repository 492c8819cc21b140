"""Main text of web pages by a recurrent block labeller.

A page is a sequence of text blocks.  A bidirectional LSTM in numpy reads each
block's tag path and words, both hashed into a vector, and labels every block
as main text or not with the whole page in view: a paragraph between comments
is told from one of the article by what stands around it.  The network learns
from made-up pages whose main blocks are known, a fixed number of them, in a
few seconds; the same seed gives the same weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.html_blocks import Block, blocks_of
from cardlens.llm.sample_pages import sample_page

PATH_SLOTS, WORD_SLOTS, HIDDEN = 192, 24, 20
INPUTS = PATH_SLOTS + WORD_SLOTS + 4
TRAINING_PAGES, EPOCHS, BATCH = 900, 8, 30
#: Blocks of one padded batch when labelling; a longer page is read in stretches of this length.
BLOCKS_AT_ONCE = 20_000


@lru_cache(maxsize=20_000)
def _slot(name: str, slots: int) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % slots


@lru_cache(maxsize=5_000)
def _path_slots(path: tuple[str, ...]) -> np.ndarray:
    return np.unique([_slot(name, PATH_SLOTS) for name in (*path, f"last {path[-1] if path else ''}")])


def vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: names on its path, its words, length, links and whether it ends like a sentence."""
    x = np.zeros((len(blocks), INPUTS), dtype=np.float32)
    for row, block in zip(x, blocks):
        row[_path_slots(block.path)] = 1
        words = block.text.lower().split()
        for word in words:
            row[PATH_SLOTS + _slot(word, WORD_SLOTS)] += 1 / len(words)
        row[-4:] = min(len(words), 100) / 50, np.log1p(len(words)) / 5, block.linked, block.text[-1] in ".!?"
    return x


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class Lstm:
    """One direction over padded sequences (time, page, input); keeps what the backward pass needs."""

    def __init__(self, pick: np.random.Generator) -> None:
        scale = 1 / np.sqrt(HIDDEN)
        self.weights = [pick.uniform(-scale, scale, (INPUTS, 4 * HIDDEN)).astype(np.float32),
                        pick.uniform(-scale, scale, (HIDDEN, 4 * HIDDEN)).astype(np.float32),
                        np.repeat([0, 1, 0, 0], HIDDEN).astype(np.float32)]

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False,
                state: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        """Outputs of all steps, going on from ``state``; what the last one leaves is in ``self.state``."""
        w, u, b = self.weights
        driven = x @ w + b
        h, c = state or (np.zeros((x.shape[1], HIDDEN), np.float32),) * 2
        out, self.steps = np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)):
            z = driven[t] + h @ u
            gates = _sigmoid(z[:, :3 * HIDDEN])
            i, f, o = np.split(gates, 3, axis=1)
            g = np.tanh(z[:, 3 * HIDDEN:])
            here = mask[t][:, None]
            new_c = (f * c + i * g) * here
            squashed = np.tanh(new_c)
            if keep:
                self.steps.append((h, c, i, f, o, g, squashed))
            h, c = o * squashed * here, new_c
            out[t] = h
        self.state = h, c
        return out

    def backward(self, x: np.ndarray, mask: np.ndarray, d_out: np.ndarray) -> list[np.ndarray]:
        u = self.weights[1]
        d_driven = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
        d_u = np.zeros_like(u)
        d_h = d_c = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, squashed = self.steps[t]
            here = mask[t][:, None]
            d_h = (d_out[t] + d_h) * here
            d_c = (d_c + d_h * o * (1 - squashed ** 2)) * here
            d_z = np.hstack([d_c * g * i * (1 - i), d_c * c * f * (1 - f), d_h * squashed * o * (1 - o),
                             d_c * i * (1 - g ** 2)])
            d_driven[t] = d_z
            d_u += h.T @ d_z
            d_h, d_c = d_z @ u.T, d_c * f
        flat = d_driven.reshape(-1, 4 * HIDDEN)
        return [x.reshape(-1, INPUTS).T @ flat, d_u, flat.sum(axis=0)]


class Labeller:
    """Two LSTMs, one from each end of the page, and a logistic output per block."""

    def __init__(self, seed: int = 5) -> None:
        pick = np.random.default_rng(seed)
        self.ahead, self.back = Lstm(pick), Lstm(pick)
        self.output = [pick.uniform(-0.3, 0.3, 2 * HIDDEN).astype(np.float32), np.zeros(1, np.float32)]

    def weights(self) -> list[np.ndarray]:
        return [*self.ahead.weights, *self.back.weights, *self.output]

    def odds(self, x: np.ndarray, mask: np.ndarray, keep: bool = False) -> np.ndarray:
        """Log-odds of main text.  Padding stands at the end; the state stays zero there."""
        self.states = np.concatenate([self.ahead.forward(x, mask, keep),
                                      self.back.forward(x[::-1], mask[::-1], keep)[::-1]], axis=2)
        return self.states @ self.output[0] + self.output[1]

    def odds_of_long_page(self, blocks: list[Block], stretch: int) -> np.ndarray:
        """Log-odds of one page's blocks, read a stretch at a time from each end with the state carried on."""
        odds = np.full(len(blocks), self.output[1][0], np.float32)
        for lstm, turn, w in ((self.ahead, 1, self.output[0][:HIDDEN]), (self.back, -1, self.output[0][HIDDEN:])):
            state = None
            for start in list(range(0, len(blocks), stretch))[::turn]:
                x = vectors(blocks[start:start + stretch])[::turn, None]
                out = lstm.forward(x, np.ones(x.shape[:2], np.float32), state=state)
                odds[start:start + stretch] += (out[:, 0] @ w)[::turn]
                state = lstm.state
        return odds

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        d = (_sigmoid(self.odds(x, mask, keep=True)) - y) * mask / mask.sum()
        d_states = d[:, :, None] * self.output[0]
        return [*self.ahead.backward(x, mask, np.ascontiguousarray(d_states[:, :, :HIDDEN])),
                *self.back.backward(x[::-1], mask[::-1], d_states[::-1, :, HIDDEN:]),
                np.tensordot(d, self.states, ([0, 1], [0, 1])), np.array([d.sum()])]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), INPUTS), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for i, page in enumerate(pages):
        x[:len(page), i], mask[:len(page), i] = page, 1
    return x, mask


@lru_cache(maxsize=1)
def trained(pages: int = TRAINING_PAGES, epochs: int = EPOCHS, seed: int = 5) -> Labeller:
    """A labeller fitted on made-up pages; kept for the life of the process."""
    rows = []
    for i in range(pages):
        markup, main = sample_page(seed * 1_000_000 + i)
        rows.append((vectors(blocks_of(markup)), np.array(main, np.float32)))
    rows.sort(key=lambda r: len(r[0]))
    batches = []
    for start in range(0, pages, BATCH):
        x, mask = _padded([r[0] for r in rows[start:start + BATCH]])
        y = np.zeros_like(mask)
        for i, (_, main) in enumerate(rows[start:start + BATCH]):
            y[:len(main), i] = main
        batches.append((x, mask, y))
    model, pick = Labeller(seed), np.random.default_rng(seed)
    first = [np.zeros_like(w) for w in model.weights()]
    second = [np.zeros_like(w) for w in model.weights()]
    step = 0
    for epoch in range(epochs):
        for b in pick.permutation(len(batches)):
            step += 1
            rate = 0.02 * (1 - epoch / epochs) + 0.001
            for w, g, m, v in zip(model.weights(), model.gradients(*batches[b]), first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return model


def label(pages: list[list[Block]], model: Labeller) -> list[np.ndarray]:
    """For each page, which of its blocks are main text; pages of like length share a batch."""
    found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
    order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
    while order and len(pages[order[-1]]) > BLOCKS_AT_ONCE:
        i = order.pop()
        found[i] = model.odds_of_long_page(pages[i], BLOCKS_AT_ONCE) > 0
    while order:
        n = max(1, min(len(order), BLOCKS_AT_ONCE // len(pages[order[-1]])))
        batch, order = order[-n:], order[:-n]
        x, mask = _padded([vectors(pages[i]) for i in batch])
        odds = model.odds(x, mask)
        for k, i in enumerate(batch):
            found[i] = odds[:len(pages[i]), k] > 0
    return found


def main_text(pages: DataFrame, markup: str = "html") -> Column:
    """Main text of each whole page: its main blocks in page order, joined by one space.

    A null or empty page, and one without main text, gives an empty text.
    ``pages`` only supplies the session that ships the trained weights.
    """
    model = pages.sparkSession.sparkContext.broadcast(trained().weights())

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        labeller = Labeller()
        for into, w in zip(labeller.weights(), model.value):
            into[...] = w
        for batch in batches:
            texts = []
            for start in range(0, len(batch), 256):
                blocks = [blocks_of(page) for page in batch.iloc[start:start + 256]]
                texts += [" ".join(b.text for b, main in zip(page, kept) if main)
                          for page, kept in zip(blocks, label(blocks, labeller))]
            yield pd.Series(texts, dtype=object)

    return extract(F.col(markup))
