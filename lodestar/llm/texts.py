"""Shared plumbing: compute new columns from a text column, Arrow batch by Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 8_000_000
KNOWN_WORDS = 200_000
_RANDOM = np.random.default_rng(11)
#: Odd factors that tell the places of a word in a window apart.
PLACE_FACTORS = _RANDOM.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits of the result."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words and of windows of words; remembers the words it has seen."""

    def __missing__(self, word: bytes) -> int:
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > KNOWN_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, starts: np.ndarray | slice, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each start on; a slice of starts stands for that many in a row."""
    first = hashes[starts]
    total = np.full(len(first), size, np.uint64)
    for i in range(size):
        at = slice(starts.start + i, starts.stop + i) if isinstance(starts, slice) else starts + i
        total += hashes[at] * PLACE_FACTORS[i % len(PLACE_FACTORS)]
        if i % len(PLACE_FACTORS) == len(PLACE_FACTORS) - 1:
            total = mix(total)
    return mix(total)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without columns called like ``names`` (ignoring case), so results can take those names."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(quoted(c)) for c in df.columns if c.lower() not in taken])


def slices(batch: pa.RecordBatch, column: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of one piece stay within ``most`` bytes (one text at least)."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = total = 0
    for i, n in enumerate(lengths):
        if total and total + n > most:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if start < batch.num_rows:
        yield batch.slice(start)


def add_columns(
    docs: DataFrame,
    text: str,
    fields: str,
    start: Callable[[], Callable[..., list]],
    keep_text: bool = True,
    given: tuple[str, ...] = (),
) -> DataFrame:
    """Append columns computed from the UTF-8 bytes of ``text``, without any shuffle.

    ``start`` runs once per task and returns the function that maps a list of texts (None for
    NULL) to one list or Arrow array per field of the DDL string ``fields``. Columns of
    ``docs`` that carry the name of a new field are replaced. Columns named in ``given`` are
    handed to that function as further lists and then dropped.
    """
    new = T.StructType.fromDDL(fields)
    docs = without(docs, new.fieldNames())
    at = [c.lower() for c in docs.columns].index(text.lower())
    more = [docs.columns.index(c) for c in given]
    kept = [i for i in range(len(docs.columns)) if i not in more and (keep_text or i != at)]
    schema = T.StructType([*(docs.schema.fields[i] for i in kept), *new.fields])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in new.fields]
        compute = start()
        for batch in batches:
            for piece in slices(batch, at):
                made = compute(piece.column(at).cast(pa.binary()).to_pylist(), *(piece.column(i).to_pylist() for i in more))
                made = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(made, types)]
                yield pa.RecordBatch.from_arrays([*(piece.column(i) for i in kept), *made], names=names)

    return docs.mapInArrow(run, schema)
