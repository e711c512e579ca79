"""Byte-level BPE encoding that encodes each distinct word once, and decoding.

Texts travel in chunks. Every chunk lists its distinct words (pre-tokens); the
lists are dealt out by word, so equal words of all chunks meet in one task and
are encoded once. Their ids return to the chunk, which puts them at the words'
positions. Between chunks and words go sorted, compressed blocks rather than a
row for each word and position.

The ids equal those of the tiktoken library for the same ranks and the split
pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm import arrays
from medlake.llm.documents import fields, read

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK_BYTES = 1 << 21
#: Code points hashed at a time.
HASHED_POINTS = 1 << 18
#: Blocks that a chunk's words are dealt out to, by hash.
BLOCKS = 256
#: Encoded words that a task remembers before it starts afresh.
REMEMBERED = 1 << 18
#: Compression levels of texts and of the smaller blocks of words and ids.
TEXT_LEVEL, WORD_LEVEL = 6, 3
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@cache
def _kinds() -> np.ndarray:
    """What each code point is to the split pattern."""
    points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)]).astype("<u4")
    text, kinds = points.tobytes().decode("utf-32-le"), np.full(0x110000, _OTHER, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, text):
            kinds[points[m.start() : m.end()]] = kind
    return kinds


def split_words(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the split pattern's matches begin, over the code points of several
    texts that start at `offsets` (with the total at the end)."""
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kind = _kinds()[points]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    begin = edge[:-1].copy()
    begin[1:] |= kind[1:] != kind[:-1]
    space = kind == _SPACE
    # white space before a word gives its last character away: a blank joins the word
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~edge[1:-1])
    begin[last] = True
    begin[last[points[last] == 0x20] + 1] = False
    # a contraction needs an apostrophe where a match begins
    mark = np.flatnonzero((points == 0x27) & begin)
    after = np.concatenate([points, np.zeros(2, points.dtype)])
    one = mark[np.isin(after[mark + 1], [ord(c) for c in "stmd"]) & ~edge[mark + 1]]
    pair = after[mark + 1].astype(np.int64) << 32 | after[mark + 2]
    pairs = [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]
    two = mark[np.isin(pair, pairs) & ~edge[np.minimum(mark + 1, n)] & ~edge[np.minimum(mark + 2, n)]]
    for found, size in ((one, 2), (two, 3)):
        begin[found + 1] = False
        follow = found + size
        begin[follow[follow < n]] |= ~space[follow[follow < n]] | begin[follow[follow < n]]
    return np.flatnonzero(begin)


class _Chunk:
    """A chunk's texts, its distinct words in hash order, and where they stand."""

    def __init__(self, texts: list[str]) -> None:
        self.text = "".join(texts)
        points = np.frombuffer(self.text.encode("utf-32-le"), "<u4")
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        self.begins = split_words(points, self.offsets)
        ends = np.append(self.begins[1:], len(points))
        hashes = np.empty(len(self.begins), np.uint64)
        for a, b in arrays.slices(np.append(self.begins, len(points)), HASHED_POINTS):
            low = self.begins[a]
            values = arrays.mix(points[low : ends[b - 1]].astype(np.uint64) + np.uint64(1))
            hashes[a:b] = arrays.span_hash(arrays.running(values), self.begins[a:b] - low, ends[a:b] - low)
        self.hashes, self.one, self.code = np.unique(hashes, return_index=True, return_inverse=True)
        self.ends = ends
        self.bounds = np.searchsorted(self.hashes >> np.uint64(32), np.arange(BLOCKS + 1) * (2**32 // BLOCKS))

    def words(self, block: int) -> list[str]:
        chosen = self.one[self.bounds[block] : self.bounds[block + 1]]
        return [self.text[a:b] for a, b in zip(self.begins[chosen].tolist(), self.ends[chosen].tolist(), strict=True)]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Numbered slices of the task's rows. Both passes over the texts number alike."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for a, b in arrays.slices(arrays.text_buffer(batch["text"])[1], CHUNK_BYTES) if batch.num_rows else ():
            yield number, batch.slice(a, b - a)
            number += 1


def _texts(rows: pa.RecordBatch) -> list[str]:
    return [t or "" for t in rows["text"].to_pylist()]


def _pack(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as stream:
        stream.write_batch(rows)
    return zstandard.compress(sink.getvalue().to_pybytes(), TEXT_LEVEL)


def _text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for number, rows in _chunks(batches):
        yield pa.record_batch({"chunk": [number], "block": pa.array([-1], pa.int32()), "content": [_pack(rows)]})


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for number, rows in _chunks(batches):
        chunk = _Chunk(_texts(rows))
        # 0xFF never occurs in UTF-8
        blocks = [zstandard.compress(b"\xff".join(w.encode() for w in chunk.words(i)), WORD_LEVEL) for i in range(BLOCKS)]
        yield pa.record_batch(
            {"chunk": np.full(BLOCKS, number), "block": np.arange(BLOCKS, dtype=np.int32), "content": blocks}
        )


@cache
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def _ids(words: list[str], encoding: tiktoken.Encoding, known: dict[str, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each word one after another, and how many each has."""
    if len(known) > REMEMBERED:
        known.clear()
    found = []
    for word in words:
        if (ids := known.get(word)) is None:
            ids = known[word] = encoding.encode_ordinary(word)
        found.append(ids)
    return np.array([i for ids in found for i in ids], "<u4"), np.array([len(ids) for ids in found], "<u4")


def _pack_ids(words: bytes, ids: np.ndarray, sizes: np.ndarray) -> bytes:
    """A check of the words, their number, and sizes and ids in the fewest bytes that hold them."""
    parts = [hashlib.blake2b(words, digest_size=8).digest(), np.uint32(len(sizes)).tobytes()]
    narrow = [v.astype(np.min_scalar_type(v.max(initial=0))) for v in (sizes, ids)]
    parts += [bytes(v.itemsize for v in narrow), *(v.tobytes() for v in narrow)]
    return zstandard.compress(b"".join(parts), WORD_LEVEL)


def _unpack_ids(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    n, (size_bytes, id_bytes) = int(np.frombuffer(packed, "<u4", 1, 8)[0]), packed[12:14]
    sizes = np.frombuffer(packed, f"<u{size_bytes}", n, 14)
    return np.frombuffer(packed, f"<u{id_bytes}", -1, 14 + n * size_bytes), sizes


def _encoded_blocks(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    encoding, known = _encoding(ranks), {}
    for batch in batches:
        out = []
        for content in batch["content"].to_pylist():
            packed = zstandard.decompress(content)
            words = packed.decode("utf-8", "surrogateescape").split("\udcff") if packed else []
            ids, sizes = _ids(words, encoding, known)
            out.append(_pack_ids(packed, ids, sizes))
        yield pa.record_batch({"chunk": batch["chunk"], "block": batch["block"], "content": out})


def _assembled(rows: pa.RecordBatch, blocks: dict[int, bytes], ranks: bytes) -> pa.RecordBatch:
    """Ids and decoded bytes of each text of a chunk."""
    chunk, encoding = _Chunk(_texts(rows)), _encoding(ranks)
    every_id, every_size = [], []
    for i in range(BLOCKS):
        packed = zstandard.decompress(blocks[i]) if i in blocks else b""
        words = chunk.words(i)
        if packed[:8] == hashlib.blake2b(b"\xff".join(w.encode() for w in words), digest_size=8).digest():
            ids, sizes = _unpack_ids(packed)
        else:  # a recomputed task cut its chunks in another way
            ids, sizes = _ids(words, encoding, {})
        every_id.append(ids.astype("<u4"))
        every_size.append(sizes)
    ids, sizes = np.concatenate(every_id), np.concatenate(every_size).astype(np.int64)
    here = sizes[chunk.code]
    at = np.repeat((np.cumsum(sizes) - sizes)[chunk.code] - (np.cumsum(here) - here), here)
    tokens = ids[at + np.arange(len(at))]
    first = np.concatenate([[0], np.cumsum(here)])[np.searchsorted(chunk.begins, chunk.offsets)]
    decoded, ends = _decoded(tokens, ranks)
    cut = np.concatenate([[0], ends])[first]
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "ids": pa.ListArray.from_arrays(first.astype(np.int32), tokens.view(np.int32)),
            "decoded": pa.array([decoded[a:b] for a, b in zip(cut[:-1], cut[1:], strict=True)], pa.binary()),
        }
    )


@cache
def _token_bytes(ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The token-byte table: all tokens' bytes by id, and each token's end."""
    table = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
    tokens = [table.get(i, b"") for i in range(max(table) + 1)]
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([len(t) for t in tokens])


def _decoded(tokens: np.ndarray, ranks: bytes) -> tuple[bytes, np.ndarray]:
    """The bytes of all tokens, and where each token's end."""
    data, end = _token_bytes(ranks)
    sizes = np.diff(end, prepend=0)[tokens]
    ends = np.cumsum(sizes)
    at = np.repeat(end[tokens] - ends, sizes)
    return data[at + np.arange(len(at))].tobytes(), ends


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id, ids (array of token ids) and decoded (the bytes those ids stand
    for), one row per input row. `ranks` is the content of a rank file. A null
    text is empty and has no ids. Other columns are ignored."""
    texts = docs.select("doc_id", "text")
    block = "chunk long, block int, content binary"
    # a cluster with more tasks than blocks shares each block among several
    shares = -(-int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // BLOCKS)
    encoded = (
        texts.mapInArrow(_word_blocks, block)
        .repartition("block", F.expr(f"pmod(hash(chunk), {shares})"))
        .mapInArrow(lambda it: _encoded_blocks(it, ranks), block)
    )
    chunks = texts.mapInArrow(_text_blocks, block).unionByName(encoded)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, blocks, number = [], {}, None
        for batch in batches:
            for chunk, block, content in zip(*(batch[c].to_pylist() for c in ("chunk", "block", "content")), strict=True):
                if chunk != number:
                    yield from (_assembled(r, blocks, ranks) for r in rows)
                    rows, blocks, number = [], {}, chunk
                if block < 0:
                    rows += pa.ipc.open_stream(zstandard.decompress(content)).read_all().to_batches()
                else:
                    blocks[block] = content
        yield from (_assembled(r, blocks, ranks) for r in rows)

    together = chunks.repartition("chunk").sortWithinPartitions("chunk", "block")
    return together.mapInArrow(assemble, fields(texts, "doc_id", "ids array<int>, decoded binary"))


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """A rank file from the tokenizer folder (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_digest(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Number of ids of each text, and SHA-256 of the ids (little-endian 32-bit)
    and of the decoded bytes."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first = batch["ids"], np.asarray(batch["ids"].offsets, np.int64)
            data = np.asarray(ids.values, "<u4").tobytes()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(first),
                    "ids_sha256": [hashlib.sha256(data[4 * a : 4 * b]).hexdigest() for a, b in zip(first[:-1], first[1:], strict=True)],
                    "decoded_sha256": [hashlib.sha256(d).hexdigest() for d in batch["decoded"].to_pylist()],
                }
            )

    encoded = encode_texts(docs, ranks)
    return encoded.mapInArrow(
        digest, fields(encoded, "doc_id", "n_tokens long, ids_sha256 string, decoded_sha256 string")
    )


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of what they decode to."""
    return token_digest(read(spark, data_dir, "documents"), read_ranks())
