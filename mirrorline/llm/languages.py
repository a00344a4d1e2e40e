"""Language identification for texts that may mix languages.

A text is cut into words (runs of letters). The script of a word narrows the
candidate languages, character n-grams score each candidate, and the Viterbi
algorithm labels the words, paying a penalty for every switch of language, so
that one odd word does not break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"

#: First code point of each stretch of a script; a stretch ends where the next begins.
SCRIPT_STARTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"),
    (0x0A00, "gurmukhi"), (0x0A80, "gujarati"), (0x0B00, "oriya"), (0x0B80, "tamil"),
    (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"), (0x0D80, "sinhala"),
    (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"), (0x1000, "myanmar"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1780, "khmer"),
    (0x1800, "mongolian"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "han"), (0x3130, "hangul"), (0x3190, "han"),
    (0xAC00, "hangul"), (0xD800, "other"), (0xF900, "han"), (0xFB00, "latin"),
    (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFF00, "latin"), (0xFF65, "kana"),
    (0xFFA0, "hangul"), (0xFFE0, "other"), (0x20000, "han"), (0x323B0, "other"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})

BUCKETS = 1 << 16  # n-grams are counted by hash, which bounds the model's size
SCRIPT_SHARE = 0.01  # a language is written in a script that holds this share of its letters
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
RESULT_TYPE = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", SPAN_TYPE)])


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities by n-gram bucket and language, and each language's scripts."""

    languages: list[str]
    log_prob: np.ndarray  # BUCKETS x languages
    scripts: np.ndarray  # SCRIPTS x languages, boolean


@cache
def _letters_and_scripts() -> tuple[np.ndarray, np.ndarray]:
    """Whether each code point is a letter or a mark within a word, and its script's number."""
    points = np.arange(0x110000)
    starts = np.array([s for s, _ in SCRIPT_STARTS])
    numbers = np.array([SCRIPTS.index(name) for _, name in SCRIPT_STARTS], dtype=np.uint8)
    letters = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    return letters, numbers[np.searchsorted(starts, points, side="right") - 1]


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the lower-cased text between blanks, and where words start and end."""
    lowered = text.lower()
    lowered = lowered if len(lowered) == len(text) else text
    points = np.frombuffer(f" {lowered}  ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters_and_scripts()[0][points]
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    return np.where(letter, points, 32).astype(np.uint32), edges[::2], edges[1::2]


def _gram_buckets(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the pair and the triple of characters that begin at each position but the last two."""
    a, b, c = points[:-2], points[1:-1], points[2:]
    pairs = a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA77)
    triples = pairs * np.uint32(0xC2B2AE3D) ^ c * np.uint32(0x27D4EB2F)
    shift = np.uint32(16)
    return (pairs * np.uint32(0x165667B1)) >> shift, (triples * np.uint32(0x9E3779B1)) >> shift


def train_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         lang_col: str = "lang", texts_per_language: int = 2000) -> LanguageModel:
    """Count n-grams and scripts of labelled texts.

    At most ``texts_per_language`` texts of each language are read, those whose
    ids have the smallest hashes; more do not change the model noticeably. Rows
    without text or language teach nothing. Without any row the model knows no
    language, and every text is undetermined.
    """
    rows = labelled.select(F.col(id_col).cast("string").alias("id"), F.col(lang_col).cast("string").alias("lang"),
                           F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (rows.select("id", "lang").distinct().withColumn("n", F.row_number().over(order))
              .where(F.col("n") <= texts_per_language).select("id", "lang"))
    # The chosen ids are as few as the texts per language allow, so they fit a broadcast.
    sample = rows.join(F.broadcast(chosen), ["id", "lang"], "left_semi").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, scripts = _letters_and_scripts()
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                points, starts, _ = _words(text)
                if len(starts):
                    own = totals.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                    for grams in _gram_buckets(points):
                        own[:BUCKETS] += np.bincount(grams, minlength=BUCKETS)
                    own[BUCKETS:] += np.bincount(scripts[points[letters[points]]], minlength=len(SCRIPTS))
        for lang, own in totals.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(own[at], pa.int64())],
                ["lang", "slot", "n"])

    counted = (sample.mapInArrow(count, "lang string, slot int, n long")
               .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    counts[counted["slot"], [languages.index(x) for x in counted["lang"]]] = counted["n"]
    grams, scripts = counts[:BUCKETS] + 0.1, counts[BUCKETS:]
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32) if languages else grams,
                         scripts >= SCRIPT_SHARE * scripts.sum(0))


def best_labels(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word (row) that maximizes the scores' sum less ``penalty`` per switch."""
    best = int(scores.sum(0).argmax())
    if scores.shape[1] == 1:
        return np.zeros(len(scores), np.int64)
    # One label is optimal if no stretch of words gains a switch's price elsewhere.
    gain = np.cumsum(np.delete(scores, best, 1).max(1) - scores[:, best])
    before = np.minimum.accumulate(np.concatenate([[0.0], gain[:-1]]))
    if (gain - before).max() <= penalty:
        return np.full(len(scores), best)
    came, total = np.empty(scores.shape, np.int64), scores[0].astype(np.float64)
    stay = np.arange(scores.shape[1])
    for i in range(1, len(scores)):
        top = int(total.argmax())
        switch = total[top] - penalty > total
        came[i] = np.where(switch, top, stay)
        total = np.where(switch, total[top] - penalty, total) + scores[i]
    labels = np.empty(len(scores), np.int64)
    labels[-1] = total.argmax()
    for i in range(len(scores) - 1, 0, -1):
        labels[i - 1] = came[i, labels[i]]
    return labels


def label_text(text: str | None, model: LanguageModel, penalty: float) -> dict:
    """One text's main language, the share of letters in it, and the spans of each language."""
    points, starts, ends = _words(text) if text else ([], [], [])
    if not len(starts) or not model.languages:
        return {"lang": UNDETERMINED, "score": 0.0, "spans": []}
    pairs, triples = _gram_buckets(points)
    # A word's n-grams begin at the blank before it and end with the blank after it.
    bounds = np.stack([starts - 1, ends - 1], 1).ravel()
    scores = np.add.reduceat(model.log_prob[pairs] + model.log_prob[triples], bounds)[::2]
    allowed = model.scripts[_letters_and_scripts()[1][points[starts]]]
    scores = np.where(allowed | ~allowed.any(1, keepdims=True), scores, -1e6)
    labels = best_labels(scores, penalty)
    first = np.flatnonzero(np.concatenate([[True], labels[1:] != labels[:-1]]))
    last = np.concatenate([first[1:], [len(labels)]]) - 1
    letters = np.bincount(labels, ends - starts, len(model.languages))
    spans = [{"start": int(starts[a]) - 1, "end": int(ends[b]) - 1, "lang": model.languages[labels[a]]}
             for a, b in zip(first, last, strict=True)]
    return {"lang": model.languages[int(letters.argmax())], "score": float(letters.max() / letters.sum()),
            "spans": spans}


def language_of(text: Column | str, model: LanguageModel, switch_penalty: float = 20.0) -> Column:
    """Struct of ``lang``, ``score`` and ``spans`` for each whole text.

    ``lang`` has the most letters, ``score`` is its share of all letters, and
    ``spans`` gives (start, end, lang) in characters. A text that is null or
    holds no letter is ``und`` with score 0 and no spans. A word in a script
    that no language was seen in is scored by every language.
    """
    @F.arrow_udf("struct<lang: string, score: double, spans: array<struct<start: int, end: int, lang: string>>>")
    def label(texts: pa.Array) -> pa.Array:
        return pa.array([label_text(x, model, switch_penalty) for x in texts.to_pylist()], RESULT_TYPE)

    # Spark would label a text again for each filter and column that uses the result.
    return label.asNondeterministic()(text)
