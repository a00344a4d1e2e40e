"""The audit of sources against a plain version over exact integers."""

import random
import re
from collections import Counter, defaultdict

import pytest

from mirrorline.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, item string, term string, value int"


def plain(rows, min_docs, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    found = []
    for lang, in_docs in docs.items():
        kept = [t for t, n in in_docs.items() if n >= min_docs]
        sources = {s: c for (other, s), c in counts.items() if other == lang}

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // total for t in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            differ = lambda a, b: (a - b) ** 2 // (a + b)
            pairs = [(-sum(differ(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-differ(p[s][t], q[t]), t.encode()) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, s, part, item.decode(), -value, n + 1) for n, (value, item) in enumerate(ranked)]
    return sorted(found)


@pytest.mark.parametrize("held", [divergence.HELD_TERMS, 5])
def test_audit(spark, held, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    monkeypatch.setattr(divergence, "CELLS", 30 if held == 5 else divergence.CELLS)
    pick = random.Random(8)
    words = ["Wort", "wORT", "Äpfel", "äpfel", "a1b", "naïve", "日本", "it's", *(f"{a}{b}" for a in "qrst" for b in "xyz")]
    rows = [(i, " ".join(pick.choices(words, k=pick.randint(0, 40))), pick.choice(["en", "en", "de", None]),
             pick.choice(["s1", "s1", "s1", "s2", "é", "", None]), "x", "y", 1) for i in range(150)]
    rows += [(200, None, "en", "none", None, None, None), (201, "12 !", "fr", "a", None, None, None), (202, "x", "fr", "b", None, None, None),
             rows[3], rows[3]]
    found = divergence.audit_sources(spark.createDataFrame(rows, SCHEMA), min_docs=4, top=5)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, 4, 5)


def test_shares_stay_exact_for_huge_counts(spark):
    n, total, terms = 7 * 10 ** 15 + 3, 9 * 10 ** 17 + 1, 10 ** 9 + 7
    row = spark.createDataFrame([(n, total, terms)], "n long, total long, terms long").select(divergence._share("n", "total", "terms"))
    assert row.first()[0] == 1 + 10 ** 9 * (n + 2) // (total + 2 * terms)


def test_empty_table(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
