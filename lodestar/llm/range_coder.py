"""Adaptive context-mixing range coder for token ids, many blocks at a time.

Each block starts from a fresh model and can be decoded alone. Before an id is coded, three
predictions are made: the id that last followed the same two ids (order 2), the one that last
followed the same id (order 1), and recently used ids (order 0). Adaptive probabilities, mixed from
two contexts, say which prediction holds; the range coder codes that choice and, where needed, the
cache slot or the plain id. All blocks advance together, one id per step, as numpy vectors.

The three inner edges between the four choices' shares lie in one 64-bit number, 16 bits each (the
lowest 16 are the first share's start, 0), so one addition moves all of them.
"""

from __future__ import annotations

import numpy as np

#: Ids per block.
BLOCK = 1024
ORDER1, ORDER2, ORDER0 = 10, 10, 8  # table sizes in bits
FLOOR, RATE = 96, 4
#: A range below 2^32 is widened by 16 bits; 48 bits are in use at a time.
SMALL, WINDOW, DIGIT = 1 << 32, 48, 0xFFFF


def packed(edges: list[int]) -> int:
    return sum(e << 16 * i for i, e in enumerate(edges, 1))


EVEN = packed([1 << 14, 2 << 14, 3 << 14])
#: What moves the edges towards a choice that was right, each time by 1 / 2^RATE of the way.
AIMS = np.array([packed([(i * FLOOR if i <= s else (1 << 16) - (4 - i) * FLOOR) >> RATE for i in (1, 2, 3)]) for s in range(4)], np.uint64)
HALVES, PARTS = np.uint64(packed([DIGIT >> 1] * 3)), np.uint64(packed([DIGIT >> RATE] * 3))
#: Trust in an order-2 prediction after it held (first 16) or failed.
TRUST = np.array([min(t + 1, 15) for t in range(16)] + [t >> 1 for t in range(16)], np.uint32) << 16
#: Bits that follow a choice: none for a prediction, a cache slot, a plain id.
BITS = np.array([0, 0, ORDER0, 16])


class Model:
    """Predictions and probabilities of ``n`` blocks, kept in flat tables with one stretch per block."""

    def __init__(self, n: int):
        self.order2 = np.zeros(n << ORDER2, np.uint32)  # id, and trust in it above
        self.order1, self.order0 = np.zeros(n << ORDER1, np.uint16), np.zeros(n << ORDER0, np.uint16)
        self.by_choice, self.by_trust = np.full((2, n << 4), EVEN, np.uint64)
        self.last = self.before = self.choices = np.zeros(n, np.int64)
        self.shrink(n)

    def shrink(self, n: int) -> None:
        """Go on with the first ``n`` blocks only; the others have ended."""
        row = np.arange(n)
        self.n, self.starts = n, [row << b for b in (ORDER2, ORDER1, ORDER0, 4)]
        self.last, self.before, self.choices = self.last[:n], self.before[:n], self.choices[:n]

    def predict(self) -> None:
        self.at2 = self.starts[0] + (((self.before * 40503 + self.last * 30011) >> 3) & ((1 << ORDER2) - 1))
        self.at1 = self.starts[1] + ((self.last * 40503 >> 5) & ((1 << ORDER1) - 1))
        found = self.order2.take(self.at2)
        self.sure = found >> 16
        self.guess2, self.guess1 = found & DIGIT, self.order1.take(self.at1)
        self.at_choice, self.at_trust = self.starts[3] + self.choices, self.starts[3] + self.sure
        self.a, self.b = self.by_choice.take(self.at_choice), self.by_trust.take(self.at_trust)
        self.edges = (self.a & self.b) + (((self.a ^ self.b) >> 1) & HALVES)

    def interval(self, choice: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the choices' shares, out of 2^16."""
        at = self.edges >> (choice << 4).view(np.uint64)
        begin = at & DIGIT
        return begin.view(np.int64), (((at >> 16) - begin) & DIGIT).view(np.int64)

    def cached(self, slot: np.ndarray) -> np.ndarray:
        return self.order0.take(self.starts[2] + slot)

    def update(self, ids: np.ndarray, choice: np.ndarray) -> None:
        """Learn from the next ids (int64)."""
        aims = AIMS.take(choice)
        self.by_choice[self.at_choice] = self.a - ((self.a >> RATE) & PARTS) + aims
        self.by_trust[self.at_trust] = self.b - ((self.b >> RATE) & PARTS) + aims
        self.order2[self.at2] = ids | TRUST.take(self.sure + ((choice > 0) << 4))
        self.order1[self.at1] = ids
        self.order0[self.starts[2] + slot_of(ids)] = ids
        self.before, self.last = self.last, ids
        self.choices = (self.choices & 3) << 2 | choice


def slot_of(ids: np.ndarray) -> np.ndarray:
    return (ids * 40503 >> 4) & ((1 << ORDER0) - 1)


def encode(ids: np.ndarray) -> list[bytes]:
    """Code ids (uint16) as blocks of ``BLOCK`` ids; the last block may be shorter.

    A block is one long number in digits of 16 bits. Digits are stored before later additions
    may carry into them; the carries are settled at the end.
    """
    n = -(-len(ids) // BLOCK)
    if not n:
        return []
    steps = np.zeros(n * BLOCK, np.uint16)
    steps[: len(ids)] = ids
    steps = np.ascontiguousarray(steps.reshape(n, BLOCK).T)
    short = len(ids) - (n - 1) * BLOCK
    model, low, size = Model(n), np.zeros(n, np.int64), np.full(n, (1 << WINDOW) - 1)
    digits = np.zeros((n, 2 * BLOCK + 4), np.uint32)
    flat, first = digits.reshape(-1), np.arange(n) * digits.shape[1]
    place = first.copy()

    def shift_out(at):
        now = low[at]
        flat[place[at]] = now >> 32
        place[at] += 1
        low[at] = (now & (SMALL - 1)) << 16

    def flush(start):
        for _ in range(WINDOW // 16):
            shift_out(np.arange(start, len(low)))

    for i in range(BLOCK):
        if i == short:
            flush(n - 1)
            low, size = low[: n - 1], size[: n - 1]
            model.shrink(n - 1)
        if not model.n:
            break
        now = steps[i, : model.n].astype(np.int64)
        model.predict()
        slot = slot_of(now)
        choice = np.where(now == model.guess2, 0, np.where(now == model.guess1, 1, np.where(now == model.cached(slot), 2, 3)))
        begin, width = model.interval(choice)
        unit = size >> 16
        low += unit * begin
        size = unit * width >> BITS.take(choice)
        low += size * np.where(choice == 3, now, np.where(choice == 2, slot, 0))
        while len(at := np.flatnonzero(size < SMALL)):
            shift_out(at)
            size[at] <<= 16
        model.update(now, choice)
    if len(low):
        flush(0)
    while (carry := digits >> 16).any():
        digits &= DIGIT
        digits[:, :-1] += carry[:, 1:]
    coded = digits.astype(">u2")
    return [coded[i, :k].tobytes() for i, k in enumerate((place - first).tolist())]


def decode(blocks: list[bytes], total: int) -> np.ndarray:
    """The ``total`` ids of blocks made by :func:`encode` (all full but the last)."""
    n = len(blocks)
    if not n:
        return np.zeros(0, np.uint16)
    width = max(map(len, blocks)) // 2 + 4
    digits = np.frombuffer(b"".join(b.ljust(2 * width, b"\0") for b in blocks), ">u2").astype(np.uint16)
    place = np.arange(n) * width + 3
    code = sum(digits[place - i].astype(np.int64) << 16 * (i - 1) for i in (1, 2, 3))  # less the range's start
    short = total - (n - 1) * BLOCK
    model, size = Model(n), np.full(n, (1 << WINDOW) - 1)
    steps = np.zeros((BLOCK, n), np.uint16)

    for i in range(BLOCK):
        if i == short:
            size, code, place = size[: n - 1], code[: n - 1], place[: n - 1]
            model.shrink(n - 1)
        if not model.n:
            break
        model.predict()
        unit = size >> 16
        # Both numbers have at most 48 bits, so the floating-point quotient rounds down correctly.
        target = np.minimum((code / unit).astype(np.uint64), DIGIT)
        edges = model.edges
        choice = (target >= edges >> 16 & DIGIT).astype(np.int64) + (target >= edges >> 32 & DIGIT) + (target >= edges >> 48)
        begin, share = model.interval(choice)
        code -= unit * begin
        size = unit * share >> BITS.take(choice)
        extra = (code / size).astype(np.int64)  # 0 after a prediction
        code -= size * extra
        cached = model.cached(extra & ((1 << ORDER0) - 1))
        now = np.where(choice == 0, model.guess2, np.where(choice == 1, model.guess1, np.where(choice == 2, cached, extra)))
        while len(at := np.flatnonzero(size < SMALL)):
            code[at] = code[at] << 16 | digits[place[at]]
            place[at] += 1
            size[at] <<= 16
        steps[i, : model.n] = now
        model.update(now, choice)
    return steps.T.reshape(-1)[:total]
