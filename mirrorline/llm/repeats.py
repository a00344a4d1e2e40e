"""Finding which windows of a text also occur in a document with a smaller id.

Documents are dealt into blocks, which are ranges of ids. A block sends each
distinct window hash once to the bucket of its value, however often the block
holds it, so a passage found in a third of all documents costs one hash a block.
A bucket answers each block with one bit per hash: whether an earlier block
sent it too. What repeats within a block the block sees for itself.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2**64
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(2026).integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
LOWEST = -(1 << 63)
MOST_RANGES = 1 << 14

_powers: dict[str, np.ndarray] = {}


def power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers.get("base", ())) < n:
        size = max(1 << 17, 1 << n.bit_length())
        for name, factor in (("base", BASE), ("inverse", INVERSE)):
            powers = np.full(size, factor)
            powers[0] = 1
            _powers[name] = np.cumprod(powers, dtype=np.uint64)
    return _powers["base"][:n], _powers["inverse"][:n]


def span_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of ``text[start:end]``, each from two sums over the whole text."""
    data = np.frombuffer(text, np.uint8)
    powers, inverses = power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers[:-1], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * inverses[starts]
    return (hashes ^ (hashes >> np.uint64(32))) * BASE


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted numbers as their differences, in as many bytes as the largest one needs."""
    steps = np.diff(values, prepend=np.uint64(0))
    width = max(1, (int(steps[1:].max(initial=0)).bit_length() + 7) // 8)
    rest = steps[1:].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + int(values[0]).to_bytes(8, "little") + rest.tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    width = packed[0]
    rest = np.frombuffer(packed, np.uint8, offset=9).reshape(-1, width)
    steps = np.zeros((len(rest) + 1, 8), np.uint8)
    steps[1:, :width] = rest
    steps[0] = np.frombuffer(packed, np.uint8, 8, offset=1)
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash. Buckets are equal ranges of values, so those of sorted hashes rise."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def filled_buckets(home: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets that occur in the rising numbers ``home``, and where each begins and ends."""
    found, starts = np.unique(home, return_index=True)
    return found, starts, np.append(starts[1:], len(home)).astype(np.int64)


def earlier(blocks: list[int], hashes: list[np.ndarray]) -> list[np.ndarray]:
    """For each block's sorted hashes, whether a block with a smaller number has them too."""
    order = sorted(range(len(blocks)), key=blocks.__getitem__)
    joined = np.concatenate([hashes[i] for i in order])
    by_value = np.argsort(joined, kind="stable")
    ranked = joined[by_value]
    again = np.zeros(len(joined), bool)
    again[by_value[1:][ranked[1:] == ranked[:-1]]] = True
    parts = np.split(again, np.cumsum([len(hashes[i]) for i in order])[:-1])
    return [part for _, part in sorted(zip(order, parts, strict=True), key=lambda x: x[0])]


def in_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int) -> tuple[DataFrame, int]:
    """Rows as ``block``, ``id`` and ``row``, the whole row as a struct; and the bytes of all texts.

    Blocks are ranges of ids, found from at most ``MOST_RANGES`` percentiles,
    however large the corpus. A null id counts as the smallest.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(LOWEST))
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    count = max(1, round(total / block_bytes))
    ranges = min(count, MOST_RANGES)
    shares = [i / ranges for i in range(1, ranges)]
    first, bounds = docs.agg(F.min(F.col(id_col).cast("long")), F.percentile_approx(key, [*shares, 1.0], 100 * ranges)).first()
    limits = np.array(bounds or [0], np.int64)
    begins = np.append(first or 0, limits[:-1])
    within = -(-count // ranges)  # blocks in a range, at equal distances of ids

    @F.arrow_udf("int")
    def block_of(ids: pa.Array) -> pa.Array:
        ids = ids.to_numpy(zero_copy_only=False)
        number = np.minimum(np.searchsorted(limits, ids, side="left"), len(limits) - 1)
        if within == 1:
            return pa.array(number, pa.int32())
        low, high = (edge[number].astype(np.float64) for edge in (begins, limits))
        part = np.clip((ids - low) / np.maximum(high - low, 1) * within, 0, within - 1)
        return pa.array(number * within + part.astype(np.int64), pa.int32())

    return docs.select(block_of(key).alias("block"), key.alias("id"), F.struct(*docs.columns).alias("row")), total


def with_repeats(docs: DataFrame, hashes: Callable[[bytes], np.ndarray], result: Callable[[bytes, np.ndarray], dict],
                 result_type: pa.DataType, result_sql: str, result_col: str, bytes_per_hash: float,
                 id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 8 << 20,
                 bucket_hashes: int = 1_000_000) -> DataFrame:
    """Add the struct ``result_col`` to each row.

    ``hashes`` gives the hash of each window of a text (UTF-8 bytes; null is
    empty). ``result`` gets the text and, for each window, whether a document
    with a smaller id has it, and returns the struct's fields.
    """
    docs = docs.drop(result_col)
    blocked, total = in_blocks(docs, id_col, text_col, block_bytes)
    buckets = max(1, round(total / bytes_per_hash / bucket_hashes))
    position = docs.columns.index(text_col)

    def read(table: pa.Table) -> tuple[pa.Table, list[bytes], list[np.ndarray]]:
        """The block's rows by id, their texts and the hashes of their windows."""
        table = table.take(pc.sort_indices(table.column("id")))
        texts = [chunk.field(position).cast(pa.binary()) for chunk in table.column("row").chunks]
        texts = [x or b"" for chunk in texts for x in chunk.to_pylist()]
        return table, texts, [hashes(x) for x in texts]

    def send(table: pa.Table) -> pa.Table:
        block = table.column("block")[0].as_py()
        own = np.unique(np.concatenate(read(table)[2]))
        full, starts, ends = filled_buckets(bucket_of(own, buckets))
        return pa.table({"bucket": pa.array(full, pa.int32()), "block": pa.array([block] * len(full), pa.int32()),
                         "hashes": pa.array([pack_sorted(own[a:b]) for a, b in zip(starts, ends, strict=True)], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        blocks = table.column("block").to_pylist()
        found = earlier(blocks, [unpack_sorted(x) for x in table.column("hashes").to_pylist()])
        hit = [i for i, bits in enumerate(found) if bits.any()]
        return pa.table({"block": pa.array([blocks[i] for i in hit], pa.int32()),
                         "bucket": table.column("bucket").take(pa.array(hit, pa.int64())),
                         "bits": pa.array([np.packbits(found[i]).tobytes() for i in hit], pa.binary())})

    def mark(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({"row": table.column("row"), "result": pa.array([], result_type)})
        table, texts, own = read(table)
        ids = table.column("id").to_numpy()
        values, first, which = np.unique(np.concatenate(own), return_index=True, return_inverse=True)
        sizes = np.array([len(x) for x in own])
        owners = np.repeat(ids, sizes)
        before = np.zeros(len(values), bool)
        full, starts, ends = filled_buckets(bucket_of(values, buckets))
        at = np.searchsorted(full, answers.column("bucket").to_numpy())
        for a, b, bits in zip(starts[at], ends[at], answers.column("bits").to_pylist(), strict=True):
            before[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
        repeated = before[which] | (owners[first][which] < owners)
        parts = np.split(repeated, np.cumsum(sizes)[:-1])
        return pa.table({"row": table.column("row"),
                         "result": pa.array([result(x, r) for x, r in zip(texts, parts, strict=True)], result_type)})

    sent = blocked.groupBy("block").applyInArrow(send, "bucket int, block int, hashes binary")
    answers = sent.groupBy("bucket").applyInArrow(answer, "block int, bucket int, bits binary")
    row_sql = blocked.schema["row"].dataType.simpleString()
    marked = blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        mark, f"row {row_sql}, result {result_sql}")
    return marked.select("row.*", F.col("result").alias(result_col))


def spans_of(flags: np.ndarray, width: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal stretches covered by flagged windows of ``width``."""
    at = np.flatnonzero(flags)
    if not len(at):
        return at, at
    gap = np.flatnonzero(np.diff(at) > width)
    return at[np.append(0, gap + 1)], np.minimum(at[np.append(gap, len(at) - 1)] + width, length)


def removed_length(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
