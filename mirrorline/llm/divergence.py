"""Auditing how the sources of a language differ in their words.

Only counts decide how much a term sets a source apart, and few pairs of counts
occur. So terms are grouped into cells by (count in the source, count in the
language); the measure is taken once per cell, cells are ranked with the number
of terms in them, and only the cells that reach the top are expanded to terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import written

#: Lower-cases A-Z and turns every other ASCII byte that is no letter into a blank.
LETTERS = bytes(b | 32 if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))
HELD_TERMS = 200_000  # counted terms that a task holds before it passes them on
CELLS = 1 << 21  # counts that a task compares between all sources at once
UNIT = 1_000_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """``n`` occurrences in ``docs`` texts of each (``lang``, ``source``, ``term``), summed per task as far as memory allows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], dict[bytes, list[int]]] = {}
        size = 0

        def passed_on() -> pa.RecordBatch:
            rows = [(lang, source, term, *n) for (lang, source), terms in held.items() for term, n in terms.items()]
            kinds = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            columns[2] = columns[2].cast(pa.string())
            return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for lang, source, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                terms = held.setdefault((lang, source), {})
                before = len(terms)
                words = text.encode().translate(LETTERS).split()
                for word in words:
                    known = terms.get(word)
                    if known is None:
                        terms[word] = [1, 0]
                    else:
                        known[0] += 1
                for word in set(words):
                    terms[word][1] += 1
                size += len(terms) - before
                if size > HELD_TERMS:
                    yield passed_on()
                    held, size = {}, 0
        if size:
            yield passed_on()

    parts = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str, terms: str) -> Column:
    """1 + floor(UNIT * (count + 2) / (total + 2 * terms)), exactly."""
    whole = "CAST({} AS DECIMAL(20, 0))"
    return F.expr(f"1 + ({UNIT} * ({whole.format(count)} + 2)) DIV ({whole.format(total)} + 2 * {whole.format(terms)})")


def _difference(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) DIV ({p} + {q})")


def _compared(table: pa.Table, sources: pa.Table) -> pa.Table:
    """Sums of the measure over some of a language's terms, for each two of its sources."""
    names = sources.column("source").to_pylist()
    place = {name: i for i, name in enumerate(names)}
    _, term = np.unique(table.column("term").combine_chunks().dictionary_encode().indices.to_numpy(), return_inverse=True)
    shares = np.tile(sources.column("p0").to_numpy(), (term.max(initial=-1) + 1, 1))
    shares[term, [place[s] for s in table.column("source").to_pylist()]] = table.column("p").to_numpy()
    shares = np.ascontiguousarray(shares.T)
    rows = []
    for i, own in enumerate(shares[:-1]):
        others = shares[i + 1:]
        value = ((others - own) ** 2 // (others + own)).sum(1)
        rows += [(names[i], names[i + 1 + j], v) for j, v in enumerate(value.tolist())]
    lang = sources.column("lang")[0].as_py() if len(sources) else None
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    a, b, value = (pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True))
    return pa.table({"lang": pa.array([lang] * len(rows), pa.string()), "source": a, "item": b, "value": value})


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10, text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source") -> DataFrame:
    """How far each source's words are from the other sources of its language, and which terms it overuses.

    Terms are runs of ASCII letters (in lower case) and of characters beyond
    ASCII. A language keeps those in at least ``min_docs`` of its documents. With
    p = 1 + floor(10**9 * (count + 2) / (N + 2 * V)) for a term's count among the N
    occurrences of the V kept terms, two shares p and q differ by
    floor((p - q)**2 / (p + q)). All arithmetic is exact.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part 'pair'
    has the sum over all kept terms for each other source of the language. Part
    'term' has the source's ``top`` terms that it uses more than the language does.
    High values come first, then items in UTF-8 order.

    Null texts, languages and sources are empty ones. A source without any term
    still counts as one. Repeated rows are documents of their own.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    groups = docs.select("lang", "source").distinct()
    counts = written(term_counts(docs), "term-counts")
    in_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(
        F.col("docs") >= min_docs).drop("docs")
    counts = written(counts.drop("docs").join(in_lang, ["lang", "term"]), "kept-terms")

    by_lang = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.countDistinct("term").alias("terms"))
    by_group = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    totals = written(groups.join(by_lang, "lang", "left").join(by_group, ["lang", "source"], "left").select(
        "lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "lang_total", "terms")]), "totals")

    # The terms of each source: cells first.
    cells = (counts.groupBy("lang", "source", "n", "lang_n").agg(F.count("*").alias("size")).join(totals, ["lang", "source"])
             .withColumns({"p": _share("n", "total", "terms"), "q": _share("lang_n", "lang_total", "terms")}).where("p > q")
             .withColumn("value", _difference("p", "q")).select("lang", "source", "n", "lang_n", "size", "value"))
    cells = written(cells, "cells")
    down = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = cells.groupBy("lang", "source", "value").agg(F.sum("size").alias("size")).withColumn(
        "place", F.row_number().over(down)).where(F.col("place") <= top)  # each value has a term at least
    reached = values.withColumn("above", F.sum("size").over(down) - F.col("size")).where(F.col("above") < top)
    chosen = cells.join(reached.select("lang", "source", "value"), ["lang", "source", "value"]).drop("size")
    ranking = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = counts.join(chosen, ["lang", "source", "n", "lang_n"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value").withColumn(
        "rank", F.row_number().over(ranking)).where(F.col("rank") <= top)

    # Each two sources of a language, in blocks of its terms.
    sizes = totals.groupBy("lang").agg(F.greatest(F.lit(1), F.ceil(F.count("*") * F.max("terms") / CELLS)).cast("int").alias("blocks"))
    shared = totals.join(sizes, "lang")
    p = _share("n", "total", "terms")
    dealt = counts.join(shared, ["lang", "source"]).select(
        "lang", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"), "source", "term", p.alias("p"))
    sources = shared.where("terms > 0").select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source",
        _share("0", "total", "terms").alias("p0"))
    sums = (dealt.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block"))
            .applyInArrow(_compared, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = sums.unionByName(sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    pairs = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source <> item").join(
        both, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    return pairs.withColumn("rank", F.row_number().over(ranking)).unionByName(terms)
