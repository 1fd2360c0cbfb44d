"""Main text of web pages, found by a recurrent block labeller.

A page is read as its sequence of text blocks. Each block is described by the hashed names on its
tag path, its hashed words and a few lengths; a bidirectional LSTM (numpy) labels every block as
article or not, with the whole page as context. It is trained on generated practice pages.
"""

from __future__ import annotations

from functools import lru_cache
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from lodestar.llm.page_blocks import CONTENT, PATH_SIZE, Block, blocks, practice_page
from lodestar.llm.texts import add_columns

WORD_SIZE, LENGTHS = 32, 6
INPUTS = PATH_SIZE + WORD_SIZE + LENGTHS
HIDDEN = 16
PRACTICE_PAGES = 2400
#: Blocks labelled at once.
GROUP = 8192


def word_slot(word: str) -> int:
    return crc32(word.lower().encode("utf-8", "replace")) % WORD_SIZE


def describe(page: list[Block]) -> np.ndarray:
    """One row of ``INPUTS`` numbers per block."""
    x = np.zeros((len(page), INPUTS), np.float32)
    paths = np.frombuffer(b"".join(b.path.to_bytes(PATH_SIZE // 8, "little") for b in page), np.uint8)
    x[:, :PATH_SIZE] = np.unpackbits(paths, bitorder="little").reshape(-1, PATH_SIZE)
    for row, b in zip(x, page):
        words = b.text.split()
        row[PATH_SIZE:-LENGTHS] = np.bincount([word_slot(w) for w in words], minlength=WORD_SIZE) / len(words)
        n = len(b.text)
        row[-LENGTHS:] = (np.log1p(len(words)) / 4, min(1.0, b.linked / n), b.text[-1] in ".!?", len(words) < 5, b.tag == "h1", 1)
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """Bidirectional LSTM with one logistic output per block."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.w = {}
        for d in ("ahead", "back"):
            self.w[f"{d}_in"] = rng.normal(0, 0.1, (INPUTS, 4 * HIDDEN)).astype(np.float32)
            self.w[f"{d}_again"] = rng.normal(0, 0.15, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
        self.w["out"] = rng.normal(0, 0.2, (2 * HIDDEN, 1)).astype(np.float32)
        self.w["direct"] = np.zeros((INPUTS, 1), np.float32)

    def pass_over(self, x: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        """Hidden states of one direction for ``x`` (steps, pages, inputs)."""
        steps, pages, _ = x.shape
        drive = (x.reshape(-1, INPUTS) @ self.w[f"{d}_in"]).reshape(steps, pages, -1)
        h = c = np.zeros((pages, HIDDEN), np.float32)
        out = np.zeros((steps, pages, HIDDEN), np.float32)
        for t in range(steps):
            z = drive[t] + h @ self.w[f"{d}_again"]
            gates, new = sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            i, f, o = np.split(gates, 3, axis=1)
            before, c = c, f * c + i * new
            if keep is not None:
                keep.append((h, before, c, i, f, o, new))
            h = out[t] = o * np.tanh(c)
        return out

    def pass_back(self, x: np.ndarray, d: str, kept: list, dout: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one direction's weights."""
        again = self.w[f"{d}_again"]
        dz_all, d_again = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(again)
        dh = dc = np.zeros(dout.shape[1:], np.float32)
        for t in range(len(x) - 1, -1, -1):
            h, before, c, i, f, o, new = kept[t]
            dh, th = dh + dout[t], np.tanh(c)
            dc = dc + dh * o * (1 - th * th)
            dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * th * o * (1 - o), dc * i * (1 - new * new)], axis=1)
            dz_all[t], d_again = dz, d_again + h.T @ dz
            dh, dc = dz @ again.T, dc * f
        return {f"{d}_in": x.reshape(-1, INPUTS).T @ dz_all.reshape(-1, 4 * HIDDEN), f"{d}_again": d_again}

    def forward(self, pages: list[np.ndarray], keep: dict | None = None) -> np.ndarray:
        """Article probabilities (steps, pages) of pages of any lengths."""
        sizes = np.array([len(p) for p in pages])
        x = np.zeros((sizes.max(), len(pages), INPUTS), np.float32)
        for k, p in enumerate(pages):
            x[: len(p), k] = p
        # A page is turned round within its own length, so padding stays at the end.
        turn = np.arange(len(x))[:, None]
        turn = np.where(turn < sizes, sizes - 1 - turn, turn)
        column = np.arange(len(pages))
        y = x[turn, column]
        states = [[], []] if keep is not None else [None, None]
        both = np.concatenate([self.pass_over(x, "ahead", states[0]), self.pass_over(y, "back", states[1])[turn, column]], axis=2)
        if keep is not None:
            keep.update(x=x, y=y, turn=turn, column=column, states=states, both=both, real=np.arange(len(x))[:, None] < sizes)
        return sigmoid((both @ self.w["out"] + x @ self.w["direct"])[..., 0])

    def gradients(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> dict[str, np.ndarray]:
        k: dict = {}
        p = self.forward(pages, k)
        truth = np.zeros_like(p)
        for i, y in enumerate(labels):
            truth[: len(y), i] = y
        d = ((p - truth) * k["real"] / k["real"].sum())[..., None].astype(np.float32)
        dboth = d @ self.w["out"].T
        back = dboth[..., HIDDEN:][k["turn"], k["column"]]
        return (
            {"out": (k["both"] * d).sum(axis=(0, 1))[:, None], "direct": (k["x"] * d).sum(axis=(0, 1))[:, None]}
            | self.pass_back(k["x"], "ahead", k["states"][0], dboth[..., :HIDDEN])
            | self.pass_back(k["y"], "back", k["states"][1], back)
        )

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Article probability of every block of every page, pages of like length together."""
        out: list[np.ndarray] = [np.zeros(0, np.float32)] * len(pages)
        order = [i for i in np.argsort([len(p) for p in pages], kind="stable") if len(pages[i])]
        while order:
            longest = len(pages[order[-1]])
            n = max(1, GROUP // longest)
            group, order = order[-n:], order[:-n]
            p = self.forward([pages[i] for i in group])
            for k, i in enumerate(group):
                out[i] = p[: len(pages[i]), k]
        return out


def practice(n: int, seed: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Descriptions and labels of ``n`` generated pages."""
    rng = np.random.default_rng(seed)
    xs, ys = [], []
    for _ in range(n):
        page = blocks(practice_page(rng))
        ys.append(np.array([CONTENT in b.text for b in page], np.float32))
        for b in page:
            b.text = b.text.replace(CONTENT, "") or "."
        xs.append(describe(page))
    return xs, ys


@lru_cache(maxsize=2)
def train(seed: int = 5, pages: int = PRACTICE_PAGES, rounds: int = 8, batch: int = 48, rate: float = 0.01) -> Labeller:
    """Fit the labeller with Adam; the same arguments give the same weights."""
    model, rng = Labeller(seed), np.random.default_rng(seed)
    xs, ys = practice(pages, seed)
    by_length = np.argsort([len(x) for x in xs], kind="stable")
    groups = [by_length[i : i + batch] for i in range(0, len(xs), batch)]
    first = {k: np.zeros_like(v) for k, v in model.w.items()}
    second = {k: np.zeros_like(v) for k, v in model.w.items()}
    step = 0
    for r in range(rounds):
        for g in rng.permutation(len(groups)):
            step += 1
            for k, d in model.gradients([xs[i] for i in groups[g]], [ys[i] for i in groups[g]]).items():
                d = np.clip(d, -1, 1) + 1e-5 * model.w[k]
                first[k] = 0.9 * first[k] + 0.1 * d
                second[k] = 0.99 * second[k] + 0.01 * d * d
                model.w[k] -= rate * (1 - r / rounds) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def add_main_text(pages: DataFrame, html: str = "html", name: str = "text", seed: int = 5, keep_html: bool = False) -> DataFrame:
    """Append the article text of every page as column ``name``.

    Article blocks are joined in page order by one space; nothing else is dropped or cut. NULL
    pages and pages without an article give an empty text.
    """
    model = train(seed)

    def start():
        def compute(texts):
            found = [blocks(t.decode("utf-8", "replace")) if t else [] for t in texts]
            kept = model.label([describe(page) for page in found])
            return [[" ".join(b.text for b, p in zip(page, k) if p > 0.5) for page, k in zip(found, kept)]]

        return compute

    return add_columns(pages, html, f"`{name}` STRING", start, keep_text=keep_html)
