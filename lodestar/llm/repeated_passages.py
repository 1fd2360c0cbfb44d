"""Remove passages that repeat an earlier document, by fingerprints of word windows dealt out by prefix.

Every word position starts a window of ``window`` words with a 64-bit fingerprint, made from strong hashes
of its words. The fingerprint of the window's first ``PREFIX_WORDS`` words assigns it to a group, so equal
windows meet in one task and texts aren't copied there. Each group is sorted by fingerprint: all
occurrences of a window but those of its smallest document are repeats, and neighbouring ones join
into maximal passages. A group holds every occurrence of its windows, so it grows with the number of
documents that share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.texts import WordHashes, add_columns, quoted, slices, window_hashes

PREFIX_WORDS = 3
#: Text per group of suffixes, and words that a task gathers before it sends them on.
GROUP_BYTES = 48_000_000
LEAST_GROUPS = 64
SEND_WORDS = 1_000_000
SLICE_BYTES = 2_000_000


def planes(values: np.ndarray) -> bytes:
    """The bytes of whole numbers, all lowest ones first, so that high zeros compress away."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


class Suffixes:
    """Fingerprints of the first ``window`` words, and of the prefixes, of all suffixes of some texts."""

    def __init__(self, window: int):
        self.window, self.hashes = window, WordHashes()

    def of(self, texts: list[bytes | None]) -> tuple[np.ndarray, ...]:
        """Arrays (prefix fingerprint, window fingerprint, text number, word number)."""
        split = [(t or b"").split() for t in texts]
        n = np.fromiter(map(len, split), np.int64, len(split))
        hashes = self.hashes.of([w for words in split for w in words])
        text = np.repeat(np.arange(len(texts)), n)
        word = np.arange(len(hashes)) - np.repeat(np.cumsum(n) - n, n)
        at = np.flatnonzero(word + self.window <= np.repeat(n, n))
        prefix = window_hashes(hashes, at, min(PREFIX_WORDS, self.window))
        return prefix, window_hashes(hashes, at, self.window), text[at], word[at]


def group_suffixes(docs: DataFrame, window: int, groups: int) -> DataFrame:
    """Suffixes of ``docs`` (``doc_id``, ``text``) by prefix group, many to a row."""

    def send(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        prefix, node, doc, word = (np.concatenate(x) for x in zip(*held))
        group = prefix % np.uint64(groups)
        order = np.argsort(group, kind="stable")
        group, node, doc, word = group[order], node[order], doc[order], word[order]
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
        rows = []
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                new = np.concatenate([[0], np.flatnonzero(np.diff(doc[a:b])) + 1])
                sizes = np.diff(np.append(new, b - a))
                ids = np.diff(doc[a:b][new], prepend=0)
                rows.append((int(group[a]), node[a:b].tobytes(), planes(word[a:b].astype(np.uint32)), planes(ids), planes(sizes.astype(np.uint32))))
        kinds = [pa.int32(), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[i]) for i in range(5)], names=["group", "nodes", "words", "ids", "sizes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes, held, n = Suffixes(window), [], 0
        for batch in batches:
            for piece in slices(batch, 1, SLICE_BYTES):
                ids = piece.column(0).to_numpy()
                prefix, node, text, word = suffixes.of(piece.column(1).cast(pa.binary()).to_pylist())
                held.append((prefix, node, ids[text], word))
                n += len(node)
                if n >= SEND_WORDS:
                    yield send(held)
                    held, n = [], 0
        if n:
            yield send(held)

    return docs.mapInArrow(run, "group INT, nodes BINARY, words BINARY, ids BINARY, sizes BINARY")


def repeats_of_group(table: pa.Table) -> pa.Table:
    """Word numbers, per document, at which a repeat of a smaller document starts."""
    columns = [c.to_pylist() for c in table.select(["nodes", "words", "ids", "sizes"]).columns]
    node = np.concatenate([np.frombuffer(x, np.uint64) for x in columns[0]])
    word = np.concatenate([from_planes(x, np.uint32) for x in columns[1]])
    doc = np.concatenate([np.repeat(np.cumsum(from_planes(i, np.int64)), from_planes(s, np.uint32)) for i, s in zip(*columns[2:])])
    order = np.argsort(node, kind="stable")
    new = np.flatnonzero(np.concatenate([[True], np.diff(node[order]) != 0]))
    many = np.diff(np.append(new, len(node)))
    least = np.repeat(np.minimum.reduceat(doc[order], new), many)
    again = order[doc[order] > least]
    again = again[np.lexsort((word[again], doc[again]))]
    ids, first = np.unique(doc[again], return_index=True)
    cuts = np.append(first, len(again)).tolist()
    packed = [word[again[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])]
    return pa.table({"id": pa.array(ids, pa.int64()), "starts": pa.array(packed, pa.binary())})


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """Cut every word covered by ``window`` words that also occur in a document with a smaller id.

    Words end at ASCII white space and stay as they are. ``text`` becomes the kept words joined
    by one space; ``n_words`` and ``n_removed`` are appended. Repeats are judged on the input, not
    on what is left, and a document never repeats itself. NULL and empty texts have no words and
    become empty. Ids must be unique; rows that repeat an id are treated alike. No id is smaller or
    larger than a NULL one, so rows without an id keep all their words and cut none elsewhere.

    The number of groups follows the size of the texts. Texts travel once, compressed, to meet
    the repeats found in them.
    """
    id_column, text_column = F.col(quoted(doc_id)), F.col(quoted(text))
    size = docs.agg(F.sum(F.octet_length(text_column).cast("bigint"))).first()[0] or 0
    groups = max(LEAST_GROUPS, -(-size // GROUP_BYTES))
    numbered = docs.where(id_column.isNotNull()).select(id_column.cast("bigint").alias("doc_id"), text_column.alias("text"))
    suffixes = group_suffixes(numbered, window, groups)
    found = suffixes.groupBy("group").applyInArrow(repeats_of_group, "id BIGINT, starts BINARY")
    found = found.groupBy("id").agg(F.collect_list("starts").alias("_starts"))

    def pack():
        packer = zstandard.ZstdCompressor(level=3)
        return lambda texts: [[packer.compress(t or b"") for t in texts]]

    def cut():
        unpacker = zstandard.ZstdDecompressor()

        def compute(texts, starts):
            out = []
            for packed, found in zip(texts, starts):
                words = unpacker.decompress(packed).split()
                edges = np.zeros(len(words) + 1, np.int64)
                for x in found or []:
                    at = np.frombuffer(x, np.uint32)
                    edges[at] += 1
                    edges[np.minimum(at + window, len(words))] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                kept = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
                out.append((b" ".join(kept).decode("utf-8", "replace"), len(words), len(words) - len(kept)))
            return list(zip(*out)) if out else [[], [], []]

        return compute

    packed = add_columns(docs, text, "_packed BINARY", pack, keep_text=False)
    joined = packed.join(found, id_column == F.col("id"), "left").drop("id")
    return add_columns(joined, "_packed", f"{quoted(text)} STRING, n_words BIGINT, n_removed BIGINT", cut, keep_text=False, given=("_starts",))
