"""Joining texts whose sets of word n-grams are similar."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .repeats import span_hashes
from .tables import fresh, written

CHUNK = 4096  # n-grams that are compared at once
BAND_BLOCK = 2048  # members of a band whose sketches are compared in one task
TASK_ROWS = 1 << 18  # rows of small bands that share a task
SIGNATURE_TYPE = pa.struct([("node", pa.int64()), ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])


def choose_bands(similarity: float, recall: float, max_hashes: int = 96) -> tuple[int, int]:
    """Bands and rows per band, with the most selective bands that ``max_hashes`` allows.

    Two sets of the given similarity agree in a band of r rows with probability
    similarity ** r; enough bands make the chance of agreeing somewhere ``recall``.
    """
    choices = []
    for rows in range(1, max_hashes + 1):
        chance = similarity ** rows
        bands = 1 if chance >= recall else math.ceil(math.log(1 - recall) / math.log1p(-chance))
        if bands * rows <= max_hashes:
            choices.append((bands, rows))
    if not choices:
        raise ValueError("no banding reaches this recall; raise max_hashes")
    return choices[-1]


def least_agreement(similarity: float, hashes: int, loss: float = 1e-4) -> int:
    """In how many of their MinHashes two sets of the given similarity agree, but for a chance of ``loss``."""
    below = 0.0
    for agreed in range(hashes):
        below += math.comb(hashes, agreed) * similarity ** agreed * (1 - similarity) ** (hashes - agreed)
        if below > loss:
            return agreed
    return hashes


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams; a shorter text is one n-gram, an empty one none."""
    joined = b" ".join((text or "").encode().split())
    if not joined:
        return np.zeros(0, np.uint64)
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = np.append(0, blanks + 1), np.append(blanks, len(joined))
    size = min(n, len(starts))
    return np.unique(span_hashes(joined, starts[:len(starts) - size + 1], ends[size - 1:]))


def node_of(grams: np.ndarray) -> int:
    """One number for a set of n-grams."""
    return int((grams * (grams >> np.uint64(29) | np.uint64(1))).sum(dtype=np.uint64).view(np.int64))


def similar_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Matrix of the pairs whose Jaccard similarity reaches ``similarity``."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, which, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    column = (np.cumsum(shared) - 1)[which]
    owner, column = owner[shared[which]], column[shared[which]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), CHUNK):
        a, b = np.searchsorted(column, (start, start + CHUNK))
        part = np.zeros((len(sets), CHUNK), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    return common >= similarity * (sizes[:, None] + sizes - common) - 1e-6


def alike_roots(sketches: np.ndarray, least: int) -> np.ndarray:
    """For each row, the first row it hangs together with through rows that agree in ``least`` columns.

    Rows that are reached are not compared again, so a tight group costs one
    pass over it.
    """
    roots, left = np.arange(len(sketches)), np.arange(len(sketches))
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            alike = np.count_nonzero(sketches[left] == sketches[reached.pop()], axis=1) >= least
            roots[left[alike]] = root
            reached.extend(left[alike])
            left = left[~alike]
    return roots


def candidate_groups(nodes: DataFrame, bands: int, least: int) -> DataFrame:
    """``node`` and ``component`` of the nodes to compare on their full sets.

    Nodes are linked if they share one of their ``bands`` and their ``sketch``
    agrees in at least ``least`` bytes. Without the sketches, a text that many
    documents hold in part would tie them all together through bands that agree
    by chance. A large band is compared in blocks, and small ones share tasks.
    """
    keys = nodes.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.ceil(F.count("*") / BAND_BLOCK).cast("int").alias("blocks"),
                                     F.count("*").alias("size")).where("size > 1").drop("size")
    tasks = max(1, -(-nodes.count() * bands // TASK_ROWS))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = (keys.join(shared, "key").join(nodes.select("node", "sketch"), "node")
               .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select(F.when(F.col("blocks") > 1, F.col("key")).otherwise(F.pmod("key", F.lit(tasks))).alias("task"),
                       F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "key", "node", "sketch"))

    def link(table: pa.Table) -> pa.Table:
        node, key = table.column("node").to_numpy(), table.column("key").to_numpy()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(node), -1)
        order, root = np.argsort(key, kind="stable"), np.arange(len(node))
        for band in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
            root[band] = band[alike_roots(sketches[band], least)]
        linked = node != node[root]
        return pa.table({"a": node[linked], "b": node[root][linked]})

    alike = written(members.groupBy("task", "i", "j").applyInArrow(link, "a long, b long"), "alike")
    return connected_components(alike, "candidates")


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row, the first row it is connected with."""
    labels = np.arange(len(linked))
    linked = linked | linked.T | np.eye(len(linked), dtype=bool)
    while True:
        lower = np.where(linked, labels, len(linked)).min(1)
        if (lower == labels).all():
            return labels
        labels = lower


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.999,
                           id_col: str = "doc_id", text_col: str = "text", block_size: int = 256) -> DataFrame:
    """One row per document: ``id_col``, ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their sets of word
    n-grams is at least ``similarity``. ``n_links`` counts the other documents
    linked to this one, and ``class_id`` is the smallest id that links lead to.

    Documents with equal sets are one node with a count. Nodes that share a
    MinHash band, and agree in nearly as many hashes as similar sets do, are
    candidates; the bands find a pair at the threshold with probability
    ``recall``, and a more similar one more surely. Candidates that hang
    together are compared on their full sets, in blocks of ``block_size``
    nodes, so a large group is spread over tasks and gives counts, not pairs.

    Words stand between ASCII white space, unchanged. A text of fewer than ``n``
    words is one n-gram. Null, empty and blank texts have no n-gram and no
    link. Repeated rows are documents of their own that link to each other, and
    rows with the same id but other texts are compared by their own text. A
    null id is kept and never names a class of others.
    """
    bands, rows = choose_bands(similarity, recall)
    factors = np.random.default_rng(5).integers(0, 1 << 63, bands * rows).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    mixers = factors[:rows] ^ np.uint64(0x5851F42D4C957F2D)

    @F.arrow_udf("struct<node: long, bands: array<long>, sketch: binary>")
    def signature(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            grams = ngram_set(text, n)
            if not len(grams):
                found.append(None)
                continue
            least = np.concatenate([(grams * f[:, None]).min(1) for f in np.split(factors, bands)]).reshape(bands, rows)
            keys = (least * mixers).sum(1, dtype=np.uint64) * np.uint64(2 * bands + 1) + np.arange(bands, dtype=np.uint64)
            sketch = (least >> np.uint64(24)).astype(np.uint8).tobytes()
            found.append({"node": node_of(grams), "bands": keys.view(np.int64), "sketch": sketch})
        return pa.array(found, SIGNATURE_TYPE)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = written(texts.select("id", signature("text").alias("s")).select("id", "s.*"), "signatures")
    nodes = signed.where("node IS NOT NULL").groupBy("node").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch"))
    nodes = written(nodes, "nodes")

    groups = candidate_groups(nodes, bands, least_agreement(similarity, bands * rows))

    # Each candidate meets every block of its group once: block i meets block j in task (i, j).
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / block_size).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = (groups.join(sizes, "component").join(nodes.select("node", "first_id", "copies"), "node")
               .select("component", "node", "first_id", "copies", "blocks", own.alias("own")))
    meetings = (texts.join(members, F.col("id") == F.col("first_id"))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                        "own", "node", "copies", "text"))

    def compare(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, about, across = [], {}, False
        for batch in tables:
            names = batch.schema.names
            across = across or batch.column(names.index("i"))[0] != batch.column(names.index("j"))[0]
            for node, own, copies, text in zip(
                    *[batch.column(names.index(c)).to_pylist() for c in ("node", "own", "copies", "text")], strict=True):
                if node in about:  # a repeated row is already counted as a copy
                    continue
                grams = ngram_set(text, n)
                if node_of(grams) == node:  # rows with the same id can have other texts
                    about[node] = own, copies
                    sets.append(grams)
        block, copies = np.array(list(about.values())).T
        linked = similar_pairs(sets, similarity)
        np.fill_diagonal(linked, False)
        if across:  # pairs within a block are counted in that block's own task
            linked &= block[:, None] != block
        near = np.flatnonzero(linked.any(1))
        found = np.array(list(about))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found[near]), pa.array(found[_roots(linked)[near]]), pa.array((linked @ copies)[near])],
            ["node", "root", "links"])

    linked = written(meetings.groupBy("component", "i", "j").applyInArrow(compare, "node long, root long, links long"),
                     "links")
    classes = connected_components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")), "classes")
    first = classes.join(nodes, "node").groupBy("component").agg(F.min("first_id").alias("class_id"))
    linked_nodes = (classes.join(first, "component").join(linked.groupBy("node").agg(F.sum("links").alias("links")),
                                                          "node").select("node", "class_id", "links"))
    known = nodes.join(linked_nodes, "node", "left").select(
        "node", F.coalesce("class_id", "first_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.join(known, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The document with the smallest id of each class, with all its columns.

    Rows that repeat an id and its text count once. A row without id or words
    stays, because nothing is known to repeat it.
    """
    classes = near_duplicate_classes(docs, id_col=id_col, text_col=text_col, **options)
    kept = written(classes.where(F.col(id_col) == F.col("class_id")).select(F.col(id_col).alias("kept_id")).distinct(),
                   "kept")
    once = fresh(docs.columns, "once")
    same_row = Window.partitionBy(id_col, F.xxhash64(text_col)).orderBy(F.lit(0))
    joined = docs.join(kept, docs[id_col] == kept["kept_id"], "left_semi").withColumn(once, F.row_number().over(same_row))
    return joined.where(F.col(once) == 1).drop(once).unionByName(docs.where(F.col(id_col).isNull()))
