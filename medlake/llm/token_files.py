"""Token ids of a corpus as Arrow files of equal-length sequences.

Documents are sorted by doc_id, encoded, closed with an end id and packed
without gaps into sequences of `length` ids. A file is in Arrow's IPC file
format; its record batches hold two fixed-size-list columns, `ids` and `mask`
(false behind the last id), so a reader maps the file and finds any sequence by
its number without copying. Beside it lies an index of its documents. One file
comes from one range of doc_ids; a manifest lists the files in order.

A text's words are encoded apart from each other, and a process remembers the
ids of words that it has met, which gives the ids of the whole text for tokenizers
that never join ids across white space. For tokenizers that also keep letters,
digits and punctuation apart, words are cut there too, so far fewer differ.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from medlake.llm import arrays
from medlake.llm.documents import fields, read
from medlake.session import work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE = 1024
BATCH_ROWS = 512
#: Words whose ids a process keeps for its next texts (about 20 bytes each).
REMEMBERED = 4_000_000
#: Kinds of bytes: other (also beyond ASCII), apostrophe, letter, digit, punctuation.
_OTHER, _APOSTROPHE, _LETTER, _DIGIT, _MARK = range(5)
_KINDS = np.array(
    [
        _OTHER if i <= 0x20 or i >= 0x7F
        else _APOSTROPHE if i == 0x27
        else _LETTER if chr(i).isalpha()
        else _DIGIT if chr(i).isdigit()
        else _MARK
        for i in range(256)
    ],
    np.uint8,
)
#: Whether a word is cut between two kinds. An apostrophe stays with letters and
#: punctuation, because contractions such as 's depend on what stands before them.
_CUT = np.zeros((5, 5), bool)
_CUT[_DIGIT, 1:] = _CUT[1:, _DIGIT] = _CUT[_LETTER, _MARK] = _CUT[_MARK, _LETTER] = True


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


class WordEncoder:
    """Ids of words by their hash, kept from one slice of texts to the next."""

    def __init__(self, tokenizer: str, kind: np.dtype) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model, self.kind = Tokenizer.from_str(tokenizer), kind
        self.added = [t.content.encode() for t in self.model.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.hashes, self.begins = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, self.kind)

    def learn(self, hashes: np.ndarray, words: Callable[[np.ndarray], list[str]]) -> None:
        """Encode those of the distinct, sorted hashes that aren't known yet."""
        if len(self.hashes) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        known = np.append(self.hashes, np.uint64(0))[at] == hashes
        known &= at < len(self.hashes)
        fresh = np.flatnonzero(~known)
        ids, sizes = [self.ids], []
        for i in range(0, len(fresh), 10_000):
            found = [e.ids for e in self.model.encode_batch_fast(words(fresh[i : i + 10_000]), add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.array([x for f in found for x in f], self.kind))
        sizes = np.array(sizes, np.int64)
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        at = at[fresh]
        self.hashes = np.insert(self.hashes, at, hashes[fresh])
        self.begins, self.sizes = np.insert(self.begins, at, begins), np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate(ids)


_encoder = cache(WordEncoder)


def _cuts(data: np.ndarray) -> np.ndarray:
    """Bytes before which the kind changes so that no id reaches across."""
    kinds = _KINDS[data]
    return np.concatenate([[False], _CUT.ravel()[kinds[:-1] * np.uint8(5) + kinds[1:]]])[: len(kinds)]


def _encoded(texts: pa.Array, tokenizer: str, end_id: int, kind: np.dtype, apart: bool) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per slice of texts: row range, ids, and how many each text has."""
    encoder = _encoder(tokenizer, kind)
    data, offsets = arrays.text_buffer(texts)
    for a, b in arrays.slices(offsets):
        part = data[offsets[a] : offsets[b]]
        whole = part.tobytes()
        # a tokenizer's added tokens mix kinds, so texts that spell one keep whole words
        cuts = _cuts(part) if apart and not any(token in whole for token in encoder.added) else None
        starts, ends, first = arrays.word_spans(part, offsets[a : b + 1] - offsets[a], cuts=cuts)
        hashes = arrays.span_hash(arrays.running_bytes(part), starts, ends)
        distinct, one, code = np.unique(hashes, return_index=True, return_inverse=True)

        def words(chosen: np.ndarray, one=one, whole=whole, starts=starts, ends=ends) -> list[str]:
            spans = zip(starts[one[chosen]].tolist(), ends[one[chosen]].tolist(), strict=True)
            return [whole[i:j].decode() for i, j in spans]

        encoder.learn(distinct, words)
        at = np.searchsorted(encoder.hashes, distinct)
        # the end id closes every text, as one more word
        begins = np.append(encoder.begins[at], len(encoder.ids))
        sizes = np.append(encoder.sizes[at], 1)
        ids = np.append(encoder.ids, kind.type(end_id))
        code = np.insert(code, first[1:], len(distinct))
        here = sizes[code]
        at = np.repeat(begins[code] - (np.cumsum(here) - here), here)
        totals = np.concatenate([[0], np.cumsum(here)])[first + np.arange(len(first))]
        yield a, b, ids[at + np.arange(len(at))], np.diff(totals)


def _batch(ids: np.ndarray, length: int) -> pa.RecordBatch:
    """Sequences from ids; the last one is filled up with zeros that the mask excludes."""
    rows = -(-len(ids) // length)
    filled = np.zeros(rows * length, ids.dtype)
    filled[: len(ids)] = ids
    mask = np.arange(rows * length) < len(ids)
    return pa.record_batch(
        {"ids": pa.FixedSizeListArray.from_arrays(filled, length), "mask": pa.FixedSizeListArray.from_arrays(mask, length)}
    )


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, length: int = SEQUENCE, apart: bool = False
) -> DataFrame:
    """Encode all texts and write them below `folder`, a new folder that all
    executors reach. Returns the manifest: number, path, n_tokens, n_documents.

    `tokenizer` is the content of a tokenizer file; `apart` says that it splits
    texts into contractions, letters, single digits and punctuation. A null text is empty and
    leaves only its end id. Documents without doc_id come first; rows of one
    doc_id are ordered by text. Ids take 16 bits if the vocabulary fits. A task
    that runs twice writes two files, of which the manifest names one."""
    kind = np.dtype("<u2" if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else "<u4")
    _open(folder)[0].create_dir(_open(folder)[1], recursive=True)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        path = f"{folder}/part-{number:06d}-{uuid.uuid4().hex[:8]}"
        system, place = _open(path)
        schema = _batch(np.zeros(1, kind), length).schema
        waiting, held, total, documents = [], 0, 0, 0
        with system.open_output_stream(f"{place}.arrow") as out, pa.ipc.new_file(out, schema) as sequences, \
                system.open_output_stream(f"{place}.index.arrow") as beside:
            index = None
            for batch in batches:
                for a, b, ids, sizes in _encoded(batch["text"], tokenizer, end_id, kind, apart):
                    rows = pa.record_batch({"doc_id": batch["doc_id"].slice(a, b - a), "n_tokens": sizes})
                    index = index or pa.ipc.new_file(beside, rows.schema)
                    index.write_batch(rows)
                    waiting, held = [*waiting, ids], held + len(ids)
                    total, documents = total + len(ids), documents + b - a
                    if held >= length * BATCH_ROWS:
                        ids = np.concatenate(waiting)
                        full = len(ids) // (length * BATCH_ROWS) * length * BATCH_ROWS
                        for i in range(0, full, length * BATCH_ROWS):
                            sequences.write_batch(_batch(ids[i : i + length * BATCH_ROWS], length))
                        waiting, held = [ids[full:]], len(ids) - full
            if held:
                sequences.write_batch(_batch(np.concatenate(waiting), length))
            if index:
                index.close()
        if documents:
            yield pa.record_batch({"number": [number], "path": [path], "n_tokens": [total], "n_documents": [documents]})

    manifest = ordered.mapInArrow(write, "number long, path string, n_tokens long, n_documents long")
    manifest.write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_sequence(path: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a token file."""
    system, place = _open(path)
    local = isinstance(system, fs.LocalFileSystem)
    source = pa.memory_map(f"{place}.arrow") if local else system.open_input_file(f"{place}.arrow")
    batch = pa.ipc.open_file(source).get_batch(number // BATCH_ROWS)
    ids, mask = (batch[c][number % BATCH_ROWS].values for c in ("ids", "mask"))
    return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


def _documents(path: str, start: int) -> Iterator[pa.RecordBatch]:
    """Place, size and CRC-32 of each document of one file, batch by batch."""
    system, place = _open(path)
    with system.open_input_file(f"{place}.arrow") as file, system.open_input_file(f"{place}.index.arrow") as beside:
        sequences, index = pa.ipc.open_file(file), pa.ipc.open_file(beside)
        at, held = 0, np.zeros(0, "<u4")
        for i in range(index.num_record_batches):
            rows = index.get_batch(i)
            sizes, checks = rows["n_tokens"].to_pylist(), []
            for size in sizes:
                check = 0
                while size:
                    if not len(held):
                        batch = sequences.get_batch(at)
                        held, at = batch["ids"].flatten().to_numpy().astype("<u4"), at + 1
                    check, size, held = zlib.crc32(held[:size], check), max(0, size - len(held)), held[size:]
                checks.append(check)
            before = start + np.cumsum(sizes) - sizes
            start += sum(sizes)
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "start": before, "n_tokens": rows["n_tokens"], "ids_crc32": pa.array(checks, pa.int64())}
            )


def read_documents(manifest: DataFrame, doc_id: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, from the files.
    `doc_id` is any frame with that column, for its type."""
    # one row per file, so a single task can add them up
    before = F.sum("n_tokens").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.select("number", "path", F.coalesce(before, F.lit(0)).alias("start"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                yield from _documents(path, start)

    spread = files.repartitionByRange(max(1, manifest.count()), "number")
    return spread.mapInArrow(work, fields(doc_id, "doc_id", "start long, n_tokens long, ids_crc32 long"))


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file from the tokenizer folder (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report each document as read back."""
    docs = read(spark, data_dir, "documents")
    return read_documents(write_token_files(docs, work_dir(spark, "token-files"), read_tokenizer(), apart=True), docs)
