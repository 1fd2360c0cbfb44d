"""Token-id files: documents as compressed ids in ascending order of their id.

A file set is a folder of Parquet files whose rows are segments. A segment holds whole documents:
their ids and lengths, and all token ids as independently decodable blocks of the range coder,
each with a checksum. Parquet only carries the segments, so writes are atomic and survive lost
executors on any storage that Spark reaches.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodestar.llm.range_coder import decode, encode
from lodestar.llm.texts import quoted, slices
from lodestar.session import broadcast_if_small

#: Documents without an id come first; ``n_unnamed`` counts them, and their places in ``doc_ids`` hold 0.
SEGMENT = "part INT, segment INT, n_unnamed BIGINT, doc_ids BINARY, lengths BINARY, sizes BINARY, checksums BINARY, blocks BINARY, n_ids BIGINT"
#: Ids gathered into one segment (a longer document makes a longer segment), and words remembered.
SEGMENT_IDS = 2_000_000
CACHE_WORDS = 1_000_000
#: Unseen words encoded at once.
NEW_WORDS = 1000
#: How vocabularies mark a token that ends a word.
WORD_END = "</w>"
PUNCTUATION = string.punctuation.encode()
#: Bytes of text tokenized at once (one text at least).
SLICE_BYTES = 8_000_000


class WordTokenizer:
    """Encodes every distinct word once and remembers the ids of words it has seen.

    Right for tokenizers that never join text across white space, ignore the case of A-Z and take
    letters and ASCII punctuation after them as separate tokens. Ids are 16-bit. ``tokenizer`` is a
    ``Tokenizer`` or its file; ``known`` may be shared by several instances with the same one.
    """

    def __init__(self, tokenizer, known: dict[bytes, bytes] | None = None):
        if isinstance(tokenizer, str):
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(tokenizer)
        if tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("ids must fit 16 bits")
        self.tokenizer = tokenizer
        self.known = {} if known is None else known
        self.ends_word = np.zeros(1 << 16, bool)
        self.ends_word[[i for token, i in tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of every word, as bytes.

        Words of letters are encoded as one text and told apart by their last tokens. Should the
        tokenizer have cut one of them (the count tells), all are encoded one by one.
        """
        if all(map(str.isalpha, words)):
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint16)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(words) and ends[-1] == len(ids):
                joined, ends = ids.tobytes(), (2 * ends).tolist()
                return [joined[i:j] for i, j in zip([0, *ends], ends)]
        return [np.array(x.ids, np.uint16).tobytes() for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def learn(self, words: set[bytes]) -> None:
        """Encode the words that aren't known yet."""
        new = [(w, w.decode("utf-8", "replace")) for w in words if w not in self.known]
        for letters in (True, False):
            kind = [x for x in new if x[1].isalpha() == letters]
            for i in range(0, len(kind), NEW_WORDS):
                part = kind[i : i + NEW_WORDS]
                self.known.update(zip([w for w, _ in part], self.encode_words([text for _, text in part])))

    def lookup(self, words: list[bytes]) -> list[bytes]:
        """Ids of distinct words, as bytes."""
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        known = self.known
        new = [w for w in words if w not in known]
        # Punctuation after letters is a token of its own, so such words need no encoding as a whole.
        parted = {w: core for w in new if (core := w.rstrip(PUNCTUATION)) != w and (core.isalpha() or core.decode("utf-8", "replace").isalpha())}
        self.learn({parted.get(w, w) for w in new} | {w[len(core) :] for w, core in parted.items()})
        whole = {w: known[core] + known[w[len(core) :]] for w, core in parted.items()}
        return [whole[w] if w in whole else known[w] for w in words]

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end``, and how many each text has."""
        # Arrow's text functions misread slices of an array, so a slice is copied first.
        whole = pc.fill_null(pa.concat_arrays([texts]).cast(pa.large_string()), "")
        words = pc.ascii_split_whitespace(pc.ascii_lower(whole))
        counts = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        flat = words.flatten().dictionary_encode()
        distinct = flat.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        coded = pa.array([*self.lookup(distinct), np.array([end], np.uint16).tobytes()], pa.large_binary())
        # The end id follows every text as one more word.
        ends = np.cumsum(counts + 1)
        order = np.full(ends[-1], len(distinct), np.int32)
        is_word = np.ones(len(order), bool)
        is_word[ends - 1] = False
        order[is_word] = flat.indices.to_numpy()
        ids = coded.take(pa.array(order))
        _, offsets, data = ids.buffers()
        reached = np.frombuffer(offsets, np.int64, len(order) + 1)[ends] // 2
        return np.frombuffer(data, np.uint16, reached[-1]), np.diff(reached, prepend=0)


def segment(part: int, number: int, doc_ids: list[int | None], lengths: list[np.ndarray], ids: list[np.ndarray]) -> dict:
    """One row of the file set."""
    joined = np.concatenate(ids)
    blocks = encode(joined)
    return {
        "part": part, "segment": number, "n_unnamed": doc_ids.count(None),
        "doc_ids": np.array([i or 0 for i in doc_ids], np.int64).tobytes(), "lengths": np.concatenate(lengths).astype(np.int64).tobytes(),
        "sizes": np.fromiter(map(len, blocks), np.uint32, len(blocks)).tobytes(),
        "checksums": np.fromiter(map(zlib.crc32, blocks), np.uint32, len(blocks)).tobytes(),
        "blocks": b"".join(blocks), "n_ids": len(joined),
    }


def read_segment(row: dict) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Document ids, lengths and all token ids of one row; damaged blocks raise an error."""
    sizes, sums = np.frombuffer(row["sizes"], np.uint32), np.frombuffer(row["checksums"], np.uint32)
    ends = np.cumsum(sizes, dtype=np.int64)
    blocks = [row["blocks"][e - s : e] for s, e in zip(sizes.tolist(), ends.tolist())]
    for i, (block, expected) in enumerate(zip(blocks, sums.tolist())):
        if zlib.crc32(block) != expected:
            raise ValueError(f"block {i} of segment {row['segment']} in part {row['part']} is damaged")
    doc_ids = np.frombuffer(row["doc_ids"], np.int64)
    return pa.array(doc_ids, mask=np.arange(len(doc_ids)) < row["n_unnamed"]), np.frombuffer(row["lengths"], np.int64), decode(blocks, row["n_ids"])


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end: int = 2, doc_id: str = "doc_id", text: str = "text") -> None:
    """Tokenize whole texts and write them to ``path`` in ascending order of their ids.

    ``tokenizer`` is a vocabulary file on the driver; Spark hands its content to the executors. Every
    document ends with the id ``end``; NULL and empty texts consist of it alone. Documents without
    an id come first. Documents are
    range-partitioned, so no task sees more than its share.
    """
    from tokenizers import Tokenizer

    # A Python worker keeps a broadcast value from task to task, and so the words learned by its earlier tasks.
    shared = docs.sparkSession.sparkContext.broadcast((Tokenizer.from_file(tokenizer), {}))
    ordered = docs.select(F.col(quoted(doc_id)).cast("bigint").alias("doc_id"), F.col(quoted(text)).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    schema = to_arrow_schema(StructType.fromDDL(SEGMENT))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = WordTokenizer(*shared.value), TaskContext.get().partitionId()
        doc_ids, lengths, ids, n, number = [], [], [], 0, 0
        for batch in batches:
            for piece in slices(batch, 1, SLICE_BYTES):
                made, sizes = words.encode(piece.column(1), end)
                doc_ids += piece.column(0).to_pylist()
                ids.append(made)
                lengths.append(sizes)
                n += len(made)
                if n >= SEGMENT_IDS:
                    yield pa.RecordBatch.from_pylist([segment(part, number, doc_ids, lengths, ids)], schema)
                    doc_ids, lengths, ids, n, number = [], [], [], 0, number + 1
        if ids:
            yield pa.RecordBatch.from_pylist([segment(part, number, doc_ids, lengths, ids)], schema)

    ordered.mapInArrow(run, SEGMENT).write.mode("overwrite").option("compression", "none").parquet(path)


def token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a file set back: ``(doc_id, start, n_tokens, ids_crc32)`` for every document.

    ``start`` counts the ids of all documents before it. Offsets come from one small row per
    segment; ``ids_crc32`` covers the ids as little-endian 32-bit integers.
    """
    segments = spark.read.schema(SEGMENT).parquet(path)
    before = F.sum("n_ids").over(W.orderBy("part", "segment").rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("n_ids")
    offsets = segments.select("part", "segment", before.alias("offset"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                doc_ids, lengths, ids = read_segment(row)
                ends = np.cumsum(lengths)
                wide = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(wide[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                same = lambda x: pa.array(np.full(len(doc_ids), x, np.int32))
                yield pa.RecordBatch.from_arrays(
                    [same(row["part"]), same(row["segment"]), doc_ids, pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["part", "segment", "doc_id", "within", "n_tokens", "ids_crc32"],
                )

    documents = segments.mapInArrow(run, "part INT, segment INT, doc_id BIGINT, within BIGINT, n_tokens BIGINT, ids_crc32 BIGINT")
    placed = documents.join(broadcast_if_small(offsets), ["part", "segment"])
    return placed.select("doc_id", (F.col("offset") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
