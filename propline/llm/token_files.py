"""Token ids in bit-packed files.

Every id takes just the bits that the vocabulary needs.  A file holds

    blocks | document ids | document starts | block offsets | trailer

where a block packs ``BLOCK`` ids (the last one fewer), a document start counts
ids from the beginning of the file, and the trailer says how wide an id is and
how long each part.  Any range of ids can be read by fetching its blocks alone,
and a block is unpacked by a few vector operations.

Documents are written in ascending order of their id (NULL first, equal ids by
their text), so one file follows the other.

Defined results: a NULL or empty text is the end id alone; repeated documents
are written each time.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenizers import Tokenizer

from propline.llm.files import create, open_input, output_folder
from propline.llm.rows import PerWorker
from propline.sources.store import checkpoint_dir
from propline.sources.tables import read_table

BLOCK = 1 << 16
TRAILER = "<8sIqqq"
MAGIC = b"TOKENS01"
NO_ID = -(1 << 63)
CACHED_WORDS = 300_000


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids of ``width`` bits each, the lowest bits first, in 64-bit words."""
    groups = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    groups.reshape(-1)[:len(ids)] = ids
    words = np.zeros((len(groups), width), np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        words[:, word] |= groups[:, i] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= groups[:, i] >> np.uint64(64 - shift)
    return words.astype("<u8").tobytes()


def unpack(packed: bytes, width: int, n: int) -> np.ndarray:
    words = np.frombuffer(packed, "<u8").reshape(-1, width)
    ids, mask = np.empty((len(words), 64), np.uint32), np.uint64((1 << width) - 1)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            value |= words[:, word + 1] << np.uint64(64 - shift)
        ids[:, i] = value & mask
    return ids.reshape(-1)[:n]


class Writer:
    def __init__(self, stream, width: int):
        self.stream, self.width = stream, width
        self.ids, self.starts, self.offsets = [], [0], [0]
        self.waiting, self.n_waiting = [], 0

    def add(self, doc_id: int | None, tokens: np.ndarray) -> None:
        self.ids.append(NO_ID if doc_id is None else doc_id)
        self.starts.append(self.starts[-1] + len(tokens))
        self.waiting.append(tokens)
        self.n_waiting += len(tokens)
        if self.n_waiting >= BLOCK:
            tokens = np.concatenate(self.waiting)
            whole = len(tokens) // BLOCK * BLOCK
            for at in range(0, whole, BLOCK):
                self.block(tokens[at:at + BLOCK])
            self.waiting, self.n_waiting = [tokens[whole:]], len(tokens) - whole

    def block(self, tokens: np.ndarray) -> None:
        packed = pack(tokens, self.width)
        self.stream.write(packed)
        self.offsets.append(self.offsets[-1] + len(packed))

    def close(self) -> None:
        if self.n_waiting:
            self.block(np.concatenate(self.waiting))
        for part in (self.ids, self.starts, self.offsets):
            self.stream.write(np.array(part, "<i8").tobytes())
        self.stream.write(struct.pack(TRAILER, MAGIC, self.width, len(self.ids), len(self.offsets), self.offsets[-1]))
        self.stream.close()


class Reader:
    """Random access to one file: ``ids`` and ``starts`` of its documents, and
    the tokens of any range."""

    def __init__(self, address: str):
        self.file = open_input(address)
        end = self.file.size() - struct.calcsize(TRAILER)
        trailer = self.file.read_at(struct.calcsize(TRAILER), end)
        magic, self.width, n_docs, _, at = struct.unpack(TRAILER, trailer)
        if magic != MAGIC:
            raise ValueError(f"{address} is no token file")
        index = np.frombuffer(self.file.read_at(end - at, at), "<i8")
        self.ids, self.starts, self.offsets = np.split(index, [n_docs, 2 * n_docs + 1])

    def tokens(self, start: int, end: int) -> np.ndarray:
        if end <= start:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, (end - 1) // BLOCK
        begin, stop = int(self.offsets[first]), int(self.offsets[last + 1])
        total = int(self.starts[-1])
        n = min(total, (last + 1) * BLOCK) - first * BLOCK
        ids = unpack(self.file.read_at(stop - begin, begin), self.width, n)
        return ids[start - first * BLOCK:end - first * BLOCK]

    def documents(self, at_once: int = 16 * BLOCK):
        """Yield (document id, start, tokens), reading many blocks at a time."""
        held, base = np.zeros(0, np.uint32), 0
        for i, doc_id in enumerate(self.ids.tolist()):
            start, end = int(self.starts[i]), int(self.starts[i + 1])
            if end > base + len(held):
                held, base = self.tokens(start, min(int(self.starts[-1]), max(end, start + at_once))), start
            yield None if doc_id == NO_ID else doc_id, start, held[start - base:end - base]


# How byte-level tokenizers split a text into words, numbers, marks and spaces, for
# texts in Latin script; other characters, spaces aside, take the library's way.
LETTERS, DIGITS = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾"
SPLIT = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{DIGITS}]+| ?[^\s{LETTERS}{DIGITS}]+|\s+(?!\S)|\s+")
OTHER = re.compile("[^\t\n\r -~¡-ɏ]")
# Byte-level vocabularies write a byte as its Latin-1 letter if that is visible,
# else as the next letter from U+0100 on.
HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(HIDDEN)}


class Words(dict):
    """The ids of words met lately; others are encoded when they are looked up.

    Words are kept in two generations.  When the younger one is full it becomes
    the older one, from which words that are met again come back; so common
    words stay, and rare ones are dropped."""

    def __init__(self, model, older: dict):
        super().__init__()
        self.model, self.older = model, older

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            letters = word.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        self[word] = ids
        return ids


class Encoder:
    """A tokenizer that remembers the words it has met.

    Byte-level tokenizers split a text by a fixed pattern and encode each part
    alone, so a word met before costs a look-up.  Texts with special tokens or in
    other scripts, and other kinds of tokenizer take the library's whole way.

    One instance serves all tasks of a worker."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
                        and split.get("use_regex", True) and not parts.get("normalizer")
                        and not parts["model"].get("dropout"))
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        ids = chain(parts["model"]["vocab"].values(), (t["id"] for t in parts.get("added_tokens", [])))
        self.width = max(1, int(max(ids)).bit_length())
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark fills the cores
        self.tokenizer = Tokenizer.from_str(definition)
        self.words = Words(self.tokenizer.model, {})

    def encode(self, text: str) -> np.ndarray:
        if not self.by_word or OTHER.search(text) or any(s in text for s in self.special):
            return np.frombuffer(self.whole(text), "<u4")
        if len(self.words) >= CACHED_WORDS:
            self.words = Words(self.tokenizer.model, dict(self.words))
        return np.frombuffer(b"".join(map(self.words.__getitem__, SPLIT.findall(text))), "<u4")

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 0) -> DataFrame:
    """Encode and write all documents; returns the files in order: ``path``,
    ``first`` (ids in all files before it) and ``n_tokens``.

    ``tokenizer`` is the path of a tokenizer definition on the driver."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    with open(tokenizer, encoding="utf-8") as source:
        encoders = PerWorker(spark, source.read(), Encoder)

    def write(batches):
        writer, encoder, end = None, encoders.get(), np.array([end_id], "<u4")
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    path, stream = create(folder, ".tokens")
                    writer = Writer(stream, encoder.width)
                text = text.as_py()
                writer.add(doc_id, np.concatenate([encoder.encode(text), end]) if text else end)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int64()),
                                              "path": [path], "n_tokens": pa.array([writer.starts[-1]], pa.int64())})

    text = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    ordered = text.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    written = ordered.mapInArrow(write, "part bigint, path string, n_tokens bigint").checkpoint()
    # One row a file: few enough for the driver to add up.
    listed, first = [], 0
    for row in written.sort("part").toLocalIterator():
        listed.append((row.path, first, row.n_tokens))
        first += row.n_tokens
    return spark.createDataFrame(listed, "path string, first bigint, n_tokens bigint")


def read_tokens(written: DataFrame) -> DataFrame:
    """Per document in the files: its id, where its tokens start among all,
    how many there are, their CRC-32 as 32-bit integers, and the file they are in."""
    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                rows = [(doc_id, row["first"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                        for doc_id, start, ids in Reader(row["path"]).documents()]
                yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in zip(*rows)], pa.array([row["path"]] * len(rows))],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32", "path"])

    spread = written.repartition(max(1, written.count()), "path")
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, path string")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' tokens to a new folder of the workspace and read
    them back."""
    folder = output_folder(docs.sparkSession, "tokens")
    return read_tokens(write_tokens(docs, tokenizer or default_tokenizer(), folder))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place and checksum in the token files."""
    return encode_documents(read_table(spark, root, "documents"))
