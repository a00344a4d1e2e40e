"""Packing documents into training sequences of a fixed number of tokens.

A grouping genetic algorithm searches for the fewest sequences. Pieces of
documents are dealt into blocks of bounded size. Each block is solved by
several islands, which are rows of a Spark table: every island evolves its own
population in one task, and between two periods its best packing migrates to
the next island of the block.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written
from .tokens import word_tokenizer

SEPARATOR = (0).to_bytes(4, "little")
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
ISLAND_SCHEMA = "block long, island int, keys array<long>, lengths array<int>, bins array<int>, n_bins int"


def tokenized_pieces(docs: DataFrame, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text",
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's token ids and the separator 0, cut into pieces of at most ``capacity``.

    Only documents longer than ``capacity`` are cut; their first piece takes
    what the full ones leave. A null or empty text is the separator alone, so
    every row gives at least one piece; repeated rows give repeated pieces.
    ``ids_crc32`` is the checksum of the piece's ids as 32-bit little-endian
    numbers. ``tokenizer_dir`` defaults to the setting TOKENIZER_DIR.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer_dir or os.environ["TOKENIZER_DIR"]).ids
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = (encode(text) if text else b"") + SEPARATOR
                total = len(ids) // 4
                ends = range((total - 1) % capacity + 1, total + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
                    start = end
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"]) if rows else batch.slice(0, 0)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        cut, PIECE_SCHEMA)


def best_fit(pieces: np.ndarray, lengths: np.ndarray, bins: np.ndarray, capacity: int) -> None:
    """Put each of ``pieces``, in order, into the fullest bin that has room, or else into a new one."""
    placed = bins >= 0
    fill = np.bincount(bins[placed], lengths[placed]).astype(np.int64)
    rooms = sorted((capacity - int(f), b) for b, f in enumerate(fill) if 0 < f < capacity)
    new = len(fill)
    for piece, length in zip(pieces.tolist(), lengths[pieces].tolist(), strict=True):
        at = bisect_left(rooms, (length, -1))
        if at < len(rooms):
            room, target = rooms.pop(at)
        else:
            room, target, new = capacity, new, new + 1
        bins[piece] = target
        if room > length:
            insort(rooms, (room - length, target))


def _renumbered(bins: np.ndarray) -> np.ndarray:
    return np.unique(bins, return_inverse=True)[1].astype(np.int32)


def _cost(bins: np.ndarray, lengths: np.ndarray) -> tuple[int, float]:
    """Fewer bins first; among equals, fuller ones leave better room in the others."""
    fill = np.bincount(bins, lengths)
    return len(fill), -float((fill ** 2).sum())


def crossover(mother: np.ndarray, father: np.ndarray, lengths: np.ndarray, capacity: int,
              random: np.random.Generator) -> np.ndarray:
    """The mother's packing with some well-filled bins of the father's injected whole.

    Bins of the mother that hold an injected piece are dissolved, as are a few
    of her emptiest, and the pieces left without a bin are placed by best fit.
    """
    fill = np.bincount(father, lengths)
    chosen = (fill >= np.quantile(fill, 0.5)) & (random.random(len(fill)) < 0.3)
    injected = chosen[father]
    own = np.bincount(mother, lengths)
    dissolved = own <= np.partition(own, min(len(own) - 1, 4))[min(len(own) - 1, 4)]
    dissolved[mother[injected]] = True
    child = np.where(dissolved[mother], -1, mother)
    child[injected] = father[injected] + len(own)
    displaced = np.flatnonzero(child < 0)
    child[child >= 0] = _renumbered(child[child >= 0])
    best_fit(displaced[np.argsort(-lengths[displaced], kind="stable")], lengths, child, capacity)
    return _renumbered(child)


def evolve(lengths: np.ndarray, immigrants: list[np.ndarray], capacity: int, generations: int, population: int,
           seed: int) -> np.ndarray:
    """The best packing found; it ends early at the fewest bins that the total length allows."""
    random = np.random.default_rng(seed)
    packings = list(immigrants)
    while len(packings) < population:
        noise = 1 + 0.1 * len(packings) * random.random(len(lengths))
        bins = np.full(len(lengths), -1, np.int32)
        best_fit(np.argsort(-lengths * noise, kind="stable"), lengths, bins, capacity)
        packings.append(bins)
    packings.sort(key=lambda p: _cost(p, lengths))
    least = -(-int(lengths.sum()) // capacity)
    for _ in range(generations):
        if packings[0].max() + 1 <= least:
            break
        mother, father = random.choice(len(packings), 2, replace=False) if len(packings) > 1 else (0, 0)
        packings.append(crossover(packings[mother], packings[father], lengths, capacity, random))
        packings = sorted(packings, key=lambda p: _cost(p, lengths))[:population]
    return packings[0]


def pack_sequences(pieces: DataFrame, capacity: int = 2048, block_pieces: int = 4096, islands: int = 3,
                   migrations: int = 1, generations: int = 12, population: int = 4, seed: int = 7) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, which have a ``length`` of 1 to ``capacity``.

    The pieces of a sequence lie one after another from offset 0. Blocks of
    about ``block_pieces`` random pieces are packed apart, so a block costs at
    most one sequence that a joint packing would fill. Repeated rows are pieces
    of their own; an empty table stays empty.
    """
    numbered = written(pieces.withColumn("piece_key", F.monotonically_increasing_id()), "pieces")
    blocks = max(1, round(numbered.count() / block_pieces))

    def period(generation: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    lengths = np.array(row["lengths"], np.int64)
                    settlers = [np.array(x, np.int32) for x in (row["bins"], row["elite"]) if x is not None]
                    best = evolve(lengths, settlers, capacity, generations, population,
                                  seed + 1000 * generation + row["island"] + 100_003 * row["block"])
                    kept = {k: row[k] for k in ("block", "island", "keys", "lengths")}
                    yield pa.RecordBatch.from_pylist(
                        [kept | {"bins": best, "n_bins": int(best.max()) + 1}],
                        pa.schema([("block", pa.int64()), ("island", pa.int32()), ("keys", pa.list_(pa.int64())),
                                   ("lengths", pa.list_(pa.int32())), ("bins", pa.list_(pa.int32())),
                                   ("n_bins", pa.int32())]))
        return run

    none = F.lit(None).cast("array<int>")
    members = F.array_sort(F.collect_list(F.struct("piece_key", F.col("length").cast("int").alias("length"))))
    state = (numbered.groupBy(F.pmod(F.xxhash64("piece_key"), F.lit(blocks)).alias("block")).agg(members.alias("m"))
             .select("block", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                     F.col("m.piece_key").alias("keys"), F.col("m.length").alias("lengths"),
                     none.alias("bins"), none.alias("elite"))
             .repartition("block", "island"))
    state = written(state.mapInArrow(period(0), ISLAND_SCHEMA), "islands")
    for generation in range(1, migrations + 1):
        elites = state.select("block", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"),
                              F.col("bins").alias("elite"))
        state = written(state.join(elites, ["block", "island"]).select(
            "block", "island", "keys", "lengths", "bins", "elite").mapInArrow(period(generation), ISLAND_SCHEMA),
            "islands")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, bins = np.array(row["best"]["keys"], np.int64), np.array(row["best"]["bins"], np.int64)
                lengths = np.array(row["best"]["lengths"], np.int64)
                order = np.argsort(bins, kind="stable")
                before = np.cumsum(lengths[order]) - lengths[order]
                first = np.searchsorted(bins[order], bins[order])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[order]), pa.array((row["block"] << 32) + bins[order]),
                     pa.array(before - before[first])], ["piece_key", "sequence_id", "offset"])

    best = state.groupBy("block").agg(F.min_by(F.struct("keys", "lengths", "bins"), F.struct("n_bins", "island"))
                                      .alias("best"))
    packed = best.mapInArrow(places, "piece_key long, sequence_id long, offset long")
    return numbered.join(packed, "piece_key").drop("piece_key")
