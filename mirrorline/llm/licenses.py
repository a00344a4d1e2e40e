"""Finding license notices in texts, exactly and with small errors."""

from __future__ import annotations

from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Phrases that name a license, as words; misspelt ones are found too.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Longer notices, found with errors, as words.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the gnu general public license version 2": "gpl-2",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under a creative commons attribution noncommercial": "cc-by-nc",
    "licensed under a creative commons attribution sharealike": "cc-by-sa",
    "licensed under cc by sa": "cc-by-sa",
}
LETTERS_PER_ERROR = 12  # a notice or phrase may differ by one letter for every so many of its own

#: Lower-cases A-Z and blanks every other ASCII character that is no letter or digit.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

SPAN = [("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
RESULT_TYPE = pa.struct([("n_words", pa.int64()), ("exact", pa.list_(pa.struct(SPAN))),
                         ("fuzzy", pa.list_(pa.struct([*SPAN, ("similarity", pa.float64())])))])
RESULT_SQL = ("struct<n_words: long, exact: array<struct<label: string, start: long, end: long>>, "
              "fuzzy: array<struct<label: string, start: long, end: long, similarity: double>>>")


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of ASCII letters, digits and any other non-ASCII characters."""
    return (text or "").encode().translate(_TO_WORDS).split()


class Notice:
    """A notice, its allowed errors, and the parts of which a match holds at least one unchanged."""

    def __init__(self, words: str, label: str):
        self.text, self.label = words.encode(), label
        self.errors = len(words) // LETTERS_PER_ERROR
        cuts = [len(words) * i // (self.errors + 1) for i in range(self.errors + 2)]
        self.seeds = [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        self.pattern = regex.compile(rb"(?b)(?<=\s)(?:%s){e<=%d}(?=\s)" % (regex.escape(self.text), self.errors))

    def matches(self, joined: bytes) -> list[tuple[int, int, int]]:
        """Start, end and errors of the notice's places; ``joined`` has a blank at each end."""
        places = set()
        for offset, seed in self.seeds:
            at = joined.find(seed)
            while at >= 0:
                places.add(at - offset)
                at = joined.find(seed, at + 1)
        found: list[tuple[int, int, int]] = []
        for place in sorted(places):
            if found and place + self.errors < found[-1][1]:
                continue
            start = max(0, place - self.errors - 1)
            match = self.pattern.search(joined, start, place + len(self.text) + self.errors + 1)
            if match and (not found or match.start() >= found[-1][1]):
                found.append((match.start(), match.end(), sum(match.fuzzy_counts)))
        return found


@cache
def misspellings_of(phrase: str, label: str) -> Notice:
    return Notice(phrase, label)


def numbers_in(words: bytes) -> list[bytes]:
    return regex.findall(rb"[0-9]+", words)


def find_licenses(text: str | None, phrases: dict[str, str], notices: list[Notice]) -> dict:
    words = words_of(text)
    joined = b" " + b" ".join(words) + b" "

    def span(label: str, start: int, end: int) -> dict:
        first = joined.count(b" ", 0, start) - 1
        return {"label": label, "start": first, "end": first + joined.count(b" ", start, end) + 1}

    exact = []
    for phrase, label in phrases.items():
        at = joined.find(b" %s " % phrase.encode())
        while at >= 0:
            exact.append(span(label, at + 1, at + 1 + len(phrase)))
            at = joined.find(b" %s " % phrase.encode(), at + 1)
    places = sorted((errors / len(n.text), a, b, n.label) for n in notices for a, b, errors in n.matches(joined))
    # Phrases say less than notices, so they come after them. Another number is another version, no misspelling.
    places += sorted((errors / len(n.text), a, b, n.label) for n in (misspellings_of(*p) for p in phrases.items())
                     for a, b, errors in n.matches(joined) if errors and numbers_in(joined[a:b]) == numbers_in(n.text))
    fuzzy: list[dict] = []
    taken: list[tuple[int, int]] = []
    for share, a, b, label in places:
        if all(b <= start or end <= a for start, end in taken):
            taken.append((a, b))
            fuzzy.append(span(label, a, b) | {"similarity": 1 - share})
    return {"n_words": len(words), "exact": exact, "fuzzy": fuzzy}


def licenses_in(text: Column | str, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> Column:
    """Struct of ``n_words``, ``exact`` and ``fuzzy`` for each whole text.

    ``exact`` has every place where the words of a phrase stand one after
    another, ``fuzzy`` the places of notices with up to one error (a letter
    added, left out or changed) for every 12 letters, and those of phrases with at
    least one error and no more than that, their numbers unchanged. Spans count
    words from 0. A notice with e errors is cut into e + 1 parts, one of which any
    match holds unchanged; only the places of such parts are matched with errors.
    Where notices overlap, the one with the smallest share of errors counts; a
    misspelt phrase counts where no notice does.

    A null or empty text has no words and no places.
    """
    compiled = [(words, label) for words, label in notices.items()]

    @F.arrow_udf(RESULT_SQL)
    def search(texts: pa.Array) -> pa.Array:
        wanted = [Notice(words, label) for words, label in compiled]
        return pa.array([find_licenses(x, phrases, wanted) for x in texts.to_pylist()], RESULT_TYPE)

    return search(text)
