"""Flat binary files of token ids that readers can map into memory.

A folder holds shards. Shard n has ``n.ids``, the token ids of its documents one
after another as unsigned 16-bit or 32-bit little-endian integers; ``n.offsets``,
where each document begins in the whole corpus, and where the last one ends, as
unsigned 64-bit integers; and ``n.documents``, their ids as signed 64-bit integers.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Model

from .tables import written
from .tokens import END_OF_TEXT

NO_ID = -(1 << 63)  # stands for a document without id
REMEMBERED = 400_000
LONGEST = 64  # characters of a remembered word

#: A character outside the Latin, Greek and Cyrillic scripts and common punctuation.
OTHER_SCRIPT = re.compile("[^\0-\u052f\u2010-\u2027\u2030-\u205e\u20a0-\u20bf]")
_SPACE, _NUMBER = r"\t-\r \x85\xa0", r"\d\xb2\xb3\xb9\xbc-\xbe"
#: How the vocabulary cuts a text without such characters before merging bytes.
WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W_{_NUMBER}]+| ?[{_NUMBER}]+| ?(?:[^\w{_SPACE}]|_)+"
                  rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: The vocabulary writes bytes that are no visible Latin-1 character as the characters from 256 on.
BYTE_NAMES = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


class WordIds(dict[str, bytes]):
    """The ids of words, four bytes each. About ``REMEMBERED`` words are kept, and none over ``LONGEST``."""

    def __init__(self, model: Model):
        super().__init__()
        self.tokenize = model.tokenize

    def __missing__(self, word: str) -> bytes:
        tokens = self.tokenize(word.encode().decode("latin-1").translate(BYTE_NAMES))
        ids = b"".join([token.id.to_bytes(4, "little") for token in tokens])
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) <= LONGEST:
            self[word] = ids
        return ids


class VocabularyTokenizer:
    """The ``tokenizers`` library with a memory of words.

    The vocabulary cuts a text into words and merges the bytes of each word apart,
    so a text's ids are those of its words.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_file(path)
        self.known = WordIds(self.tokenizer.model)

    def ids(self, text: str) -> bytes:
        """The text's ids, four bytes each."""
        if END_OF_TEXT in text:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if text.isascii() or not OTHER_SCRIPT.search(text):
            words = WORD.findall(text)
        else:
            words = [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return b"".join(map(self.known.__getitem__, words))


@cache
def vocabulary_tokenizer(tokenizer_dir: str) -> VocabularyTokenizer:
    """One tokenizer for each Python worker."""
    return VocabularyTokenizer(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))


def id_type(tokenizer_dir: str) -> np.dtype:
    """The smallest unsigned type that holds every id of the vocabulary."""
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        published = json.load(file)
    ids = [*published["model"]["vocab"].values(), *(token["id"] for token in published["added_tokens"])]
    return np.dtype("<u2" if max(ids) < 1 << 16 else "<u4")


@contextmanager
def _new_file(path: str) -> Iterator[pa.NativeFile]:
    """A file that appears under its name when it is complete, so a task that runs twice leaves one."""
    system, place = fs.FileSystem.from_uri(path)
    system.create_dir(os.path.dirname(place))
    unfinished = f"{place}.{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished) as file:
        yield file
    system.move(unfinished, place)


def _mapped(path: str, kind: np.dtype | str) -> np.ndarray:
    """A file's numbers; on a file system of the machine they are mapped, not read."""
    system, place = fs.FileSystem.from_uri(path)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(place, kind, "r")
    with system.open_input_file(place) as file:
        return np.frombuffer(file.read_buffer(), kind)


class Shard:
    """The documents of one shard, in ascending order of their ids."""

    def __init__(self, folder: str, number: int):
        self.offsets = _mapped(f"{folder}/{number}.offsets", "<u8")
        self.documents = _mapped(f"{folder}/{number}.documents", "<i8")
        size = int(self.offsets[-1] - self.offsets[0])
        path = f"{folder}/{number}.ids"
        system, place = fs.FileSystem.from_uri(path)
        self.ids = _mapped(path, f"<u{system.get_file_info(place).size // size}")

    def __len__(self) -> int:
        return len(self.documents)

    def __getitem__(self, i: int) -> np.ndarray:
        """The token ids of the ``i``-th document."""
        base = self.offsets[0]
        return self.ids[int(self.offsets[i] - base):int(self.offsets[i + 1] - base)]


def write_token_files(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to ``folder`` and return its shards.

    Documents are in ascending order of their ids, over all shards, and each ends
    with the id 0. A null or empty text is that end alone. Documents without id
    come first, under the number -2**63; repeated rows are documents of their own.
    An empty table gives no shard.

    Each task writes one shard and counts its ids. The sums of the counts before a
    shard are its base, from which its offsets follow. Returns ``shard``, ``base``
    and ``n_docs``. ``folder`` must be one that all executors reach, and
    ``tokenizer_dir`` defaults to the setting TOKENIZER_DIR.
    """
    vocabulary = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    kind = id_type(vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, documents, lengths = TaskContext.get().partitionId(), [], []
        encode = vocabulary_tokenizer(vocabulary).ids
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        with _new_file(f"{folder}/{number}.ids") as file:
            while first is not None:
                for text in first.column("text").to_pylist():
                    ids = np.append(np.frombuffer(encode(text or ""), "<u4"), 0).astype(kind)
                    file.write(ids.tobytes())
                    lengths.append(len(ids))
                documents.append(first.column("id").to_numpy())
                first = next(batches, None)
        with _new_file(f"{folder}/{number}.documents") as file:
            file.write(np.concatenate(documents).astype("<i8").tobytes())
        yield pa.RecordBatch.from_pydict({"shard": [number], "n_docs": [len(lengths)], "n_ids": [sum(lengths)],
                                          "lengths": [np.array(lengths, "<u8").tobytes()]})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, base, lengths in zip(*[batch.column(c).to_pylist() for c in ("shard", "base", "lengths")], strict=True):
                offsets = np.cumsum(np.append(np.uint64(base), np.frombuffer(lengths, "<u8")), dtype="<u8")
                with _new_file(f"{folder}/{number}.offsets") as file:
                    file.write(offsets.tobytes())
            yield batch.select(["shard", "base", "n_docs"])

    key = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    ordered = (docs.select(key.alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("tie"))
               .repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text"))
    shards = written(ordered.mapInArrow(write, "shard long, n_docs long, n_ids long, lengths binary"), "shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(  # one row for each shard
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return written(shards.join(F.broadcast(bases), "shard").select("shard", "base", "n_docs", "lengths").mapInArrow(
        place, "shard long, base long, n_docs long"), "placed")


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each document, from the files of the given shards.

    The checksum is that of the ids as unsigned 32-bit little-endian integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column("shard").to_pylist():
                shard = Shard(folder, number)
                for at in range(0, len(shard), 10_000):
                    some = range(at, min(at + 10_000, len(shard)))
                    starts = shard.offsets[at:at + len(some) + 1].astype(np.int64)
                    documents = shard.documents[at:at + len(some)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(documents, pa.int64(), mask=documents == NO_ID), pa.array(starts[:-1]), pa.array(np.diff(starts)),
                         pa.array([zlib.crc32(shard[i].astype("<u4").tobytes()) for i in some], pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.select("shard").repartition("shard").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
