"""Toxicity scores that see through disguised spelling.

A noisy channel undoes leetspeak, spaced-out letters and stretched repetition: every disguised
token becomes a lattice of possible letters, and a Viterbi search picks the reading that a
character trigram model of the whole corpus finds most likely. The restored words are then
scored: words and word beginnings that mark toxic documents carry weights learned from labels,
and a logistic curve over the two highest weights among a document's words gives its probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.texts import add_columns, quoted, slices
from lodestar.session import checkpoint

#: Characters that stand in for letters.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l",
}
EDGES = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c not in "@$")
STRETCHED = re.compile(r"([^\W\d_])\1\1+")
SPACED = re.compile(r"(?<!\S)(?:[^\W_][ \t]){2,}[^\W_](?!\S)")
NOISE = re.compile(r"^[@$]{3,}|[@$]{3,}$")
PIECE = re.compile(r"([^\W\d_])\1{2,}|.", re.DOTALL)

#: Costs (negative log-probabilities) of reading a stand-in as its letter, of a character that
#: means nothing, and of shortening a stretched letter.
READ, DROP, SHORTEN = 1.0, 7.0, 1.0
#: A separator inside a token joins its sides more readily than it splits them.
JOIN, SPLIT = 0.5, 2.5
BEGINNINGS = range(3, 9)
CACHE_SIZE = 200_000


def letter_code(ch: str) -> int:
    """1-26 for a-z, 27-63 for letters beyond ASCII (folded), 0 for everything between words."""
    c = ord(ch)
    return c - 96 if 97 <= c <= 122 else 27 + c % 37 if c >= 0xC0 else 0


def letter_codes(text: bytes) -> np.ndarray:
    """``letter_code`` of every character of a lower-cased UTF-8 text."""
    c = np.frombuffer(text.decode("utf-8", "replace").lower().encode("utf-32-le"), np.uint32)
    return np.where((c >= 97) & (c <= 122), c - 96, np.where(c >= 0xC0, 27 + c % 37, 0)).astype(np.int64)


def trigram_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Character trigram counts of the whole corpus, as a 64 x 64 x 64 array.

    Tasks count in place and send at most one row per trigram.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 18, np.int64)
        for batch in batches:
            for piece in slices(batch, 0):
                c = letter_codes(b"  ".join(x or b"" for x in piece.column(0).cast(pa.binary()).to_pylist()) + b"  ")
                if len(c) > 2:
                    total += np.bincount(c[:-2] << 12 | c[1:-1] << 6 | c[2:], minlength=1 << 18)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], names=["gram", "n"])

    rows = docs.select(F.col(quoted(text)).alias("text")).mapInArrow(count, "gram BIGINT, n BIGINT")
    out = np.zeros(1 << 18, np.int64)
    for gram, n in rows.groupBy("gram").agg(F.sum("n")).collect():  # at most 64^3 rows
        out[gram] = n
    return out.reshape(64, 64, 64)


def character_model(counts: np.ndarray) -> np.ndarray:
    """Interpolated log-probabilities of a character after the two before it (flat 64^3 array)."""
    tri = counts.astype(np.float64)
    bi, uni = tri.sum(axis=0), tri.sum(axis=(0, 1))
    rate = lambda x: x / np.maximum(x.sum(axis=-1, keepdims=True), 1)
    mixed = 0.7 * rate(tri) + 0.25 * rate(bi)[None] + 0.049 * rate(uni)[None, None] + 0.001 / 64
    return np.log(mixed).astype(np.float32).ravel()


def lattice(token: str) -> Iterator[list[tuple[str, float]]]:
    """Readings ``(letters, cost)`` of every piece of a token; a space ends a word."""
    for piece in PIECE.finditer(token):
        c = piece[0]
        if len(c) > 1:
            yield [(c[0], SHORTEN), (c[:2], SHORTEN), (c, 0.0)]
        elif c in STANDS_FOR:
            yield [(x, READ) for x in STANDS_FOR[c]] + [("", DROP)]
        elif letter_code(c):
            yield [(c, 0.0)]
        else:
            yield [("", JOIN), (" ", SPLIT)]


class Restorer:
    """Turns texts into lists of lower-case words with disguised ones restored."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()
        self.cache: dict[str, list[str]] = {}

    def read(self, token: str) -> list[str]:
        """Most likely words of one disguised token (Viterbi over the last two letters)."""
        paths = {0: (0.0, "")}
        for readings in lattice(token):
            best: dict[int, tuple[float, str]] = {}
            for state, (score, out) in paths.items():
                for letters, cost in readings:
                    s, now = score - cost, state
                    for ch in letters:
                        now = (now << 6 | letter_code(ch)) & 0x3FFFF
                        s += self.model[now]
                        now &= 0xFFF
                    if now not in best or s > best[now][0]:
                        best[now] = (s, out + letters)
            paths = best
        return max((s + self.model[state << 6], out) for state, (s, out) in paths.items())[1].split()

    def restore(self, token: str) -> list[str]:
        token = NOISE.sub("", token)
        if token.isalpha() and not STRETCHED.search(token):
            return [token]
        if not any(c.isalpha() for c in token):
            return []
        if (words := self.cache.get(token)) is None:
            if len(self.cache) >= CACHE_SIZE:
                self.cache.clear()
            words = self.cache[token] = self.read(token)
        return words

    def words(self, text: bytes | None) -> list[str]:
        """All words of a text in order; NULL and empty texts have none."""
        low = (text or b"").decode("utf-8", "replace").lower()
        low = SPACED.sub(lambda m: " ".join(self.restore(m[0])), low)
        stretched = STRETCHED.search(low) is not None
        out: list[str] = []
        for w in low.split():
            if not w.isalpha():
                w = w.strip(EDGES)
            if w.isalpha() and not (stretched and STRETCHED.search(w)):
                out.append(w)
            elif w:
                out += self.restore(w)
        return out


def marks(word: str) -> list[str]:
    """What a word can be recognised by: itself and its beginnings."""
    return [word, *(word[:k] + "*" for k in BEGINNINGS if k <= len(word))]


@dataclass
class ToxicityModel:
    """Character model, weights of marks, and the curve's coefficients (constant first)."""

    characters: np.ndarray
    weights: dict[str, float] = field(default_factory=dict)
    curve: tuple[float, ...] = (-3.0, 0.0, 0.0, 0.0, 0.0)

    def evidence(self, words: list[str]) -> tuple[float, float]:
        """The highest and the second-highest weight of the words; labels decide whether one strong word is enough."""
        first = second = 0.0
        weights, heads = self.weights, self.heads
        for w in words:
            if w[:3] in heads:
                x = max(weights.get(m, 0.0) for m in marks(w))
                if x > first:
                    first, second = x, first
                elif x > second:
                    second = x
        return first, second

    @property
    def heads(self) -> set[str]:
        if "_heads" not in self.__dict__:
            self._heads = {m.rstrip("*")[:3] for m in self.weights}
        return self._heads

    def probability(self, words: list[str]) -> float:
        constant, *factors = self.curve
        return float(1 / (1 + np.exp(-(constant + np.dot(factors, curve_terms(*self.evidence(words)))))))


def curve_terms(first: float, second: float) -> list[float]:
    """What the curve weighs: both weights and their squares."""
    return [first, first * first, second, second * second]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, rounds: int = 50) -> np.ndarray:
    """Logistic regression weights, intercept first, by Newton steps."""
    z = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(z.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge * np.eye(len(w)), z.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, doc_id: str, text: str, per_class: int) -> DataFrame:
    """Up to ``per_class`` labelled documents of each class, as ``(y, fold, text)``.

    The choice follows a hash of the id, so it is the same in every run. Only the chosen ids
    (a bounded number) are broadcast; documents aren't shuffled.
    """
    known = labels.where(F.col(quoted(label)).isin(0, 1)).select(F.col(quoted(doc_id)).alias("id"), F.col(quoted(label)).alias("y"))
    order = F.xxhash64("id", F.lit(1))
    chosen = known.where("y = 1").orderBy(order, "id").limit(per_class).unionByName(known.where("y = 0").orderBy(order, "id").limit(per_class))
    texts = docs.select(F.col(quoted(doc_id)).alias("id"), F.col(quoted(text)).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("y", F.pmod(F.xxhash64("id", F.lit(2)), F.lit(3)).cast("int").alias("fold"), "text")


def train(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", per_class: int = 8000
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the scorer on up to ``per_class`` labelled ones of each class.

    Two thirds of the sample give the weights of marks seen in three or more toxic documents;
    the rest gives the curve. Without both labels the model scores every text low.
    """
    characters = character_model(trigram_counts(docs, text))
    sample = checkpoint(labelled_sample(docs, labels, label, doc_id, text, per_class))
    totals = {r["y"]: r["n"] for r in sample.where("fold < 2").groupBy("y").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return ToxicityModel(characters)

    def documents_with(rows: DataFrame, among: set[str] | None = None) -> DataFrame:
        def start():
            restorer = Restorer(characters)

            def compute(texts):
                found = ({m for w in set(restorer.words(t)) for m in marks(w)} for t in texts)
                return [[list(f if among is None else f & among) for f in found]]

            return compute

        return add_columns(rows.select("text"), "text", "mark ARRAY<STRING>", start, keep_text=False).select(F.explode("mark").alias("mark")).groupBy("mark").agg(F.count("*").alias("n"))

    toxic = dict(documents_with(sample.where("fold < 2 AND y = 1")).where("n >= 3").collect())
    clean = dict(documents_with(sample.where("fold < 2 AND y = 0"), set(toxic)).collect())
    odds = lambda n, total: np.log((n + 0.5) / (total + 1))
    weights = {m: float(odds(n, totals[1]) - odds(clean.get(m, 0), totals[0])) for m, n in toxic.items()}
    model = ToxicityModel(characters, {m: w for m, w in weights.items() if w > 1})

    def start():
        restorer = Restorer(characters)
        return lambda texts: list(zip(*(model.evidence(restorer.words(t)) for t in texts))) or [[], []]

    held = add_columns(sample.where("fold = 2"), "text", "first DOUBLE, second DOUBLE", start, keep_text=False).select("y", "first", "second").collect()
    y = np.array([r["y"] for r in held], float)
    if 0 < y.sum() < len(y):
        model.curve = tuple(map(float, fit_logistic(np.array([curve_terms(r["first"], r["second"]) for r in held]), y)))
    return model


def add_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Append ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every row.

    Whole texts are read; NULL and empty texts get the score of a text without toxic words.
    """

    def start():
        restorer = Restorer(model.characters)

        def compute(texts):
            scores = [model.probability(restorer.words(t)) for t in texts]
            return [scores, [int(s >= threshold) for s in scores]]

        return compute

    return add_columns(docs, text, "score DOUBLE, predicted INT", start)
