"""Removing byte strings that an earlier document already holds.

Texts are parsed at triggers of a rolling hash, as prefix-free parsing does. The
trigger of a window is the smallest hash of a short string in it, so equal
windows have equal triggers, and a phrase is the stretch of windows with one
trigger. Only phrases whose trigger other blocks of documents have too can
repeat. These form a dictionary, whose suffixes are put in order; suffixes that
begin alike stand together, and the first of them names the earliest block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .repeats import (BASE, BYTE_VALUES, bucket_of, filled_buckets, in_blocks, pack_sorted, power_table, spans_of,
                      unpack_sorted)

SEED = 24  # bytes of the strings whose hashes are compared within a window
RESULT_SQL = "struct<n_bytes: long, kept: binary, removed: array<struct<start: int, end: int>>>"
RESULT_TYPE = pa.struct([("n_bytes", pa.int64()), ("kept", pa.binary()),
                         ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def rolling_hashes(text: bytes, width: int) -> np.ndarray:
    """Rabin-Karp hash of every ``width`` bytes."""
    data = np.frombuffer(text, np.uint8)
    if len(data) < width:
        return np.zeros(0, np.uint64)
    powers, inverses = power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers[:-1], out=sums[1:])
    hashes = (sums[width:] - sums[:-width]) * inverses[:len(sums) - width]
    return (hashes ^ (hashes >> np.uint64(32))) * BASE


def phrases(text: bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, end of windows and trigger of each phrase."""
    least = rolling_hashes(text, SEED)
    reach, wanted = 1, window - SEED + 1
    if len(least) < wanted:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    while reach < wanted:  # least[i] is the smallest of the next ``reach`` hashes
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    starts = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
    return starts, np.append(starts[1:], len(least)), least[starts]


def dictionary_repeats(blocks: list[int], texts: list[bytes], lengths: list[np.ndarray], triggers: list[np.ndarray],
                       window: int) -> list[np.ndarray]:
    """For the windows of each block's phrases, whether a block with a smaller number has them too.

    A phrase that an earlier block has is repeated as a whole. The others are
    the dictionary. Where several of them have one trigger, their suffixes of
    at least ``window`` bytes are sorted.
    """
    order = sorted(range(len(blocks)), key=blocks.__getitem__)
    first: dict[bytes, int] = {}
    flags = [np.zeros(int((x - window + 1).sum()), bool) for x in lengths]
    entries = []  # trigger, block's place in the lists, phrase's place in its text, first window, windows
    for i in order:
        at = start = 0
        for length, trigger in zip(lengths[i].tolist(), triggers[i].tolist(), strict=True):
            size = length - window + 1
            if first.setdefault(texts[i][at:at + length], blocks[i]) < blocks[i]:
                flags[i][start:start + size] = True
            else:
                entries.append((trigger, i, at, start, size))
            at, start = at + length, start + size
    trigger, *rest = zip(*entries, strict=True)
    _, which, counts = np.unique(np.array(trigger, np.uint64), return_inverse=True, return_counts=True)
    owner, at, start, size = (np.array(x, np.int64)[counts[which] > 1] for x in rest)
    if len(owner):
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        bases = np.cumsum([0, *(len(x) for x in texts)])
        begin = np.repeat(bases[owner] + at, size) + within
        suffixes = np.lib.stride_tricks.sliding_window_view(np.frombuffer(b"".join(texts), np.uint8), window)[begin]
        suffixes = suffixes.view(f"S{window}").ravel()
        ranked = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[ranked]
        new = np.append(True, suffixes[1:] != suffixes[:-1])
        owner, place = np.repeat(owner, size)[ranked], (np.repeat(start, size) + within)[ranked]
        number = np.array(blocks)[owner]
        again = number > number[np.flatnonzero(new)][np.cumsum(new) - 1]
        for i in np.unique(owner[again]).tolist():
            flags[i][place[again & (owner == i)]] = True
    return flags


def remove_repeated_bytes(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text",
                          result_col: str = "repeats", block_bytes: int = 8 << 20) -> DataFrame:
    """Find the bytes covered by a ``window``-byte string that a smaller id's text holds.

    Adds the struct ``result_col`` with ``n_bytes``, the ``kept`` bytes of the
    UTF-8 text, and the ``removed`` intervals, which are maximal. Strings are
    judged on the input, not on what is left of it, and never span documents. A
    character can be cut, so ``kept`` is binary.

    A null text is empty. A text shorter than ``window`` is kept. Rows with equal
    ids never remove each other's bytes; a null id counts as the smallest.
    """
    docs = docs.drop(result_col)
    blocked, total = in_blocks(docs, id_col, text_col, block_bytes)
    buckets = max(1, round(total / (1 << 20)))
    position = docs.columns.index(text_col)

    def read(table: pa.Table) -> tuple[pa.Table, list[bytes]]:
        table = table.take(pc.sort_indices(table.column("id")))
        texts = [chunk.field(position).cast(pa.binary()) for chunk in table.column("row").chunks]
        return table, [x or b"" for chunk in texts for x in chunk.to_pylist()]

    def parse(texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Document, first window, end of windows and trigger of all phrases."""
        found = [phrases(x, window) for x in texts]
        owner = np.repeat(np.arange(len(texts)), [len(f[0]) for f in found])
        return owner, *(np.concatenate([f[i] for f in found]) for i in range(3))

    def answered(step: int, home: np.ndarray, answers: pa.Table) -> Iterator[tuple[int, int, bytes]]:
        """Where each bucket with an answer begins and ends among the rising ``home``, and the answer's bits."""
        answers = answers.filter(pc.equal(answers.column("step"), step))
        full, starts, ends = filled_buckets(home)
        at = np.searchsorted(full, answers.column("bucket").to_numpy())
        return zip(starts[at].tolist(), ends[at].tolist(), answers.column("bits").to_pylist(), strict=True)

    def spread(triggers: np.ndarray, answers: pa.Table) -> np.ndarray:
        """The first round's answers, for each phrase."""
        values, which = np.unique(triggers, return_inverse=True)
        shared = np.zeros(len(values), bool)
        for a, b, bits in answered(1, bucket_of(values, buckets), answers):
            shared[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
        return shared[which]

    def dictionary(texts: list[bytes], owner: np.ndarray, starts: np.ndarray, ends: np.ndarray, triggers: np.ndarray,
                   shared: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct shared phrases by bucket, their triggers and buckets; the shared phrases, and which distinct one each is."""
        at = np.flatnonzero(shared)
        known: dict[bytes, int] = {}
        rows = zip(owner[at].tolist(), starts[at].tolist(), (ends[at] + window - 1).tolist(), strict=True)
        which = np.array([known.setdefault(texts[d][a:b], len(known)) for d, a, b in rows], np.int64)
        trigger = np.zeros(len(known), np.uint64)
        trigger[which] = triggers[at]
        home = bucket_of(trigger, buckets)
        order = np.argsort(home, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        distinct = list(known)
        return [distinct[i] for i in order], trigger[order], home[order], at, rank[which]

    def send_triggers(table: pa.Table) -> pa.Table:
        own = np.unique(parse(read(table)[1])[3])
        full, starts, ends = filled_buckets(bucket_of(own, buckets))
        return pa.table({"bucket": pa.array(full, pa.int32()),
                         "block": pa.array([table.column("block")[0].as_py()] * len(full), pa.int32()),
                         "hashes": pa.array([pack_sorted(own[a:b]) for a, b in zip(starts, ends, strict=True)], pa.binary())})

    def replies(step: int, table: pa.Table, found: list[np.ndarray]) -> pa.Table:
        hit = [i for i, bits in enumerate(found) if bits.any()]
        picked = table.select(["block", "bucket"]).take(pa.array(hit, pa.int64()))
        return picked.append_column("step", pa.array([step] * len(hit), pa.int32())).append_column(
            "bits", pa.array([np.packbits(found[i]).tobytes() for i in hit], pa.binary()))

    def answer_triggers(table: pa.Table) -> pa.Table:
        own = [unpack_sorted(x) for x in table.column("hashes").to_pylist()]
        joined = np.concatenate(own)
        ranked = np.argsort(joined)
        same = joined[ranked[1:]] == joined[ranked[:-1]]
        shared = np.zeros(len(joined), bool)
        shared[ranked[1:][same]] = shared[ranked[:-1][same]] = True
        return replies(1, table, np.split(shared, np.cumsum([len(x) for x in own])[:-1]))

    def send_phrases(table: pa.Table, answers: pa.Table) -> pa.Table:
        schema = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("phrases", pa.binary()),
                            ("lengths", pa.binary()), ("triggers", pa.binary())])
        if not len(table) or not len(answers):
            return schema.empty_table()
        block, texts = table.column("block")[0].as_py(), read(table)[1]
        parsed = parse(texts)
        distinct, own, home, _, _ = dictionary(texts, *parsed, spread(parsed[3], answers))
        rows = [(b, block, b"".join(distinct[x:y]), np.array([len(p) for p in distinct[x:y]], np.int32).tobytes(),
                 own[x:y].tobytes())
                for b, x, y in zip(*(part.tolist() for part in filled_buckets(home)), strict=True)]
        return pa.table([list(c) for c in zip(*rows, strict=True)], schema=schema) if rows else schema.empty_table()

    def answer_phrases(table: pa.Table) -> pa.Table:
        lengths = [np.frombuffer(x, np.int32).astype(np.int64) for x in table.column("lengths").to_pylist()]
        triggers = [np.frombuffer(x, np.uint64) for x in table.column("triggers").to_pylist()]
        return replies(2, table, dictionary_repeats(table.column("block").to_pylist(),
                                                    table.column("phrases").to_pylist(), lengths, triggers, window))

    def mark(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({"row": table.column("row"), "result": pa.array([], RESULT_TYPE)})
        table, texts = read(table)
        ids = table.column("id").to_numpy()
        owner, starts, ends, triggers = parse(texts)
        flags = [np.zeros(max(0, len(x) - window + 1), bool) for x in texts]

        # Windows that earlier blocks have.
        distinct, _, home, at, which = dictionary(texts, owner, starts, ends, triggers, spread(triggers, answers))
        sizes = np.array([len(p) - window + 1 for p in distinct], np.int64)
        offsets = np.append(0, np.cumsum(sizes))
        repeated = np.zeros(offsets[-1], bool)
        for first, last, bits in answered(2, home, answers):
            a, b = offsets[first], offsets[last]
            repeated[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
        for phrase, number in zip(at.tolist(), which.tolist(), strict=True):
            flags[owner[phrase]][starts[phrase]:ends[phrase]] = repeated[offsets[number]:offsets[number + 1]]

        # Windows that earlier documents of this block have: their triggers come at least twice.
        _, which, counts = np.unique(triggers, return_inverse=True, return_counts=True)
        twice = counts[which] > 1
        hashes, places = [], []
        for doc in np.unique(owner[twice]).tolist():
            own = slice(*np.searchsorted(owner, (doc, doc + 1)))
            chosen = np.repeat(twice[own], (ends - starts)[own])
            places.append((doc, np.flatnonzero(chosen)))
            hashes.append(rolling_hashes(texts[doc], window)[chosen])
        if hashes:
            _, first, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
            by = np.repeat(ids[[doc for doc, _ in places]], [len(x) for x in hashes])
            again = np.split(by[first][which] < by, np.cumsum([len(x) for x in hashes])[:-1])
            for (doc, where), hit in zip(places, again, strict=True):
                flags[doc][where[hit]] = True

        results = []
        for text, own in zip(texts, flags, strict=True):
            begin, end = (x.tolist() for x in spans_of(own, window, len(text)))
            kept = b"".join(text[a:b] for a, b in zip([0, *end], [*begin, len(text)], strict=True))
            results.append({"n_bytes": len(text), "kept": kept,
                            "removed": [{"start": a, "end": b} for a, b in zip(begin, end, strict=True)]})
        return pa.table({"row": table.column("row"), "result": pa.array(results, RESULT_TYPE)})

    reply_sql = "block int, bucket int, step int, bits binary"
    shared = (blocked.groupBy("block").applyInArrow(send_triggers, "bucket int, block int, hashes binary")
              .groupBy("bucket").applyInArrow(answer_triggers, reply_sql))
    sent = blocked.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        send_phrases, "bucket int, block int, phrases binary, lengths binary, triggers binary")
    answers = shared.unionByName(sent.groupBy("bucket").applyInArrow(answer_phrases, reply_sql))
    marked = blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        mark, f"row {blocked.schema['row'].dataType.simpleString()}, result {RESULT_SQL}")
    return marked.select("row.*", F.col("result").alias(result_col))
