"""Removing word passages that an earlier document already holds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .repeats import span_hashes, spans_of, with_repeats

SPAN_SQL = "array<struct<start: int, end: int>>"
RESULT_TYPE = pa.struct([("n_words", pa.int64()), ("kept_text", pa.string()),
                         ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text",
                             result_col: str = "passages") -> DataFrame:
    """Find the words covered by a ``window``-word sequence that a smaller id's text holds.

    Words are what stands between ASCII white space, unchanged. The Rabin-Karp
    hash of every window of every text is compared across the corpus, and
    repeated windows that overlap or touch merge into maximal intervals. Adds
    the struct ``result_col`` with ``n_words``, ``kept_text`` (the words left,
    joined by one blank) and ``removed``, intervals of word numbers. Windows are
    judged on the input, not on what is left of it.

    A null or empty text has no words, and a text shorter than the window keeps
    them all. Rows with equal ids never remove each other's words; a null id
    counts as the smallest. Hashes have 64 bits: two of a corpus's n windows
    agree by chance with a probability near n * n / 2**65.
    """
    def hashes(text: bytes) -> np.ndarray:
        joined = b" ".join(text.split())
        blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        starts, ends = np.append(0, blanks + 1), np.append(blanks, len(joined))
        return span_hashes(joined, starts[:1 - window or None], ends[window - 1:])

    def result(text: bytes, repeated: np.ndarray) -> dict:
        words = text.split()
        starts, ends = spans_of(repeated, window, len(words))
        kept, at = [], 0
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            kept += words[at:start]
            at = end
        return {"n_words": len(words), "kept_text": b" ".join(kept + words[at:]).decode(),
                "removed": [{"start": s, "end": e} for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]}

    return with_repeats(docs, hashes, result, RESULT_TYPE,
                        f"struct<n_words: long, kept_text: string, removed: {SPAN_SQL}>", result_col, 6.0,
                        id_col, text_col)
