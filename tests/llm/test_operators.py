"""Each operator against a plain version, on small rows with odd ones among them."""

import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from mirrorline.llm import exact_search, languages, licenses, near_duplicates, neighbours, packing, pages, passages, repeated_bytes, repeats
from mirrorline.llm.components import connected_components
from mirrorline.llm.exact_search import exact_top_k
from mirrorline.llm.mixing import mix_sources
from mirrorline.llm.neighbours import nearest_neighbours
from mirrorline.llm.tokens import word_tokenizer

DOCS = "doc_id long, text string, lang string, source string, result string"


@pytest.fixture(scope="module")
def texts():
    """Invented documents: copies, near copies, shared passages, repeated, empty and null rows."""
    pick = random.Random(4)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(400)]
    fresh = [" ".join(pick.choices(words, k=pick.randint(1, 120))) for _ in range(60)]
    passage = " ".join(pick.choices(words, k=30))
    near = " ".join(pick.choices(words, k=100))
    rows = fresh + [passage + "\n" + fresh[0], fresh[1] + "  " + passage, fresh[2], fresh[2], near,
                    near.replace(near.split()[50], "changed"), "", None, "  \t ", "\x00" * 60, "\x00" * 70]
    return [(i, x) for i, x in enumerate(rows)] + [(5, fresh[5]), (None, fresh[6])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, x, "en", "src1", "kept") for i, x in texts], DOCS)


def removed(texts, units, size):
    """Plain removal: which units a window of a smaller id's text covers."""
    key = lambda i: -1 if i is None else i
    first = {}
    for i, x in texts:
        u = units(x)
        for j in range(len(u) - size + 1):
            w = tuple(u[j:j + size])
            first[w] = min(first.get(w, key(i)), key(i))
    out = []
    for i, x in texts:
        u = units(x)
        gone = [False] * len(u)
        for j in range(len(u) - size + 1):
            if first[tuple(u[j:j + size])] < key(i):
                gone[j:j + size] = [True] * size
        out.append((key(i), len(u), sum(gone), [v for v, g in zip(u, gone, strict=True) if not g]))
    return sorted(out)


def test_repeated_passages(docs, texts):
    found = passages.remove_repeated_passages(docs)
    assert found.columns == [*docs.columns, "passages"]
    got = sorted((-1 if r["doc_id"] is None else r["doc_id"], r["passages"]["n_words"],
                  sum(s["end"] - s["start"] for s in r["passages"]["removed"]),
                  r["passages"]["kept_text"].encode().split()) for r in found.collect())
    assert got == removed(texts, lambda x: (x or "").encode().split(), 13)


@pytest.mark.parametrize("block_bytes", [2_000, 1 << 20])
def test_repeated_bytes(docs, texts, block_bytes):
    found = repeated_bytes.remove_repeated_bytes(docs, block_bytes=block_bytes).collect()
    got = sorted((-1 if r["doc_id"] is None else r["doc_id"], r["repeats"]["n_bytes"],
                  sum(s["end"] - s["start"] for s in r["repeats"]["removed"]), list(r["repeats"]["kept"])) for r in found)
    assert got == removed(texts, lambda x: list((x or "").encode()), 50)


@pytest.mark.parametrize("ranges", [1, 3])
def test_blocks_within_a_range_of_ids(docs, texts, ranges, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_RANGES", ranges)
    blocked, _ = repeats.in_blocks(docs, "doc_id", "text", 2_000)
    order = blocked.select("id", "block").orderBy("id").collect()
    assert [r["block"] for r in order] == sorted(r["block"] for r in order) and len({r["block"] for r in order}) > 4
    test_repeated_bytes(docs, texts, 2_000)


def test_near_duplicates(docs, texts):
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    ids = {x: i for i, x in reversed(texts) if i is not None}
    copies = [i for i, x in texts if x == texts[2][1]]
    assert all(got[i] == (2, len(copies) - 1) for i in copies)
    assert got[64] == (64, 1) and got[65] == (64, 1)
    assert got[ids[""]] == (ids[""], 0) and len(got) == len({i for i, _ in texts})
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    left = [r["doc_id"] for r in kept.collect()]
    assert 64 in left and 65 not in left and left.count(5) == 1


def test_near_duplicate_links_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BAND_BLOCK", 5)  # most bands take several blocks
    pick, rows = random.Random(8), []
    for _ in range(12):  # made-up versions of a text, from nearly equal to rather different ones
        words = [f"w{i}" for i in pick.choices(range(5000), k=200)]
        for changes in (0, 1, 1, 1, 2, 2, 2, 3, 3, 4, 8, 20):
            own = words.copy()
            for at in pick.sample(range(200), changes):
                own[at] = f"x{pick.random()}"
            rows.append(own)
    grams = [{tuple(r[i:i + 5]) for i in range(196)} for r in rows]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in grams) - 1 for a in grams]
    docs = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id long, text string")
    found = {r["doc_id"]: r["n_links"] for r in near_duplicates.near_duplicate_classes(docs, block_size=4).collect()}
    assert all(found[i] <= n for i, n in enumerate(links)) and sum(found.values()) >= 0.98 * sum(links) > 200


def test_shared_boilerplate_makes_no_candidates(spark, monkeypatch):
    pick, compared = random.Random(6), []
    common = " ".join(f"c{i}" for i in range(100))
    rows = [(i, f"{common} " + " ".join(f"w{n}" for n in pick.choices(range(10**6), k=100))) for i in range(600)]
    groups = near_duplicates.candidate_groups
    monkeypatch.setattr(near_duplicates, "candidate_groups", lambda *a: compared.append(groups(*a)) or compared[-1])
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame([*rows, (600, rows[0][1] + " more")],
                                                                         "doc_id long, text string"))
    assert {r["doc_id"] for r in found.where("n_links > 0").collect()} == {0, 600}
    assert compared[0].count() == 2


def test_near_duplicates_with_one_id_on_two_texts(spark):
    pick = random.Random(2)
    a, b, x, y = (" ".join(f"w{i}" for i in pick.choices(range(300), k=100)) for _ in range(4))
    rows = [(1, a), (1, x), (2, a + " more"), (3, y), (3, b), (4, b + " more")]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 0), (1, 1, 1), (2, 1, 1), (3, 3, 0), (3, 3, 1), (4, 3, 1)]


def test_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30), (30, 40), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(21)} | {30: 30, 40: 30}


def test_packing(docs, texts):
    folder = os.environ["TOKENIZER_DIR"]
    rows = packing.pack_sequences(packing.tokenized_pieces(docs, 256), 256, block_pieces=40).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc[r["doc_id"]] = by_doc.get(r["doc_id"], 0) + r["length"]
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    tokens = {i: sum(len(word_tokenizer(folder).ids(x or "")) // 4 + 1 for j, x in texts if j == i) for i, _ in texts}
    assert by_doc == tokens
    for parts in by_sequence.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256


def test_word_tokenizer_equals_the_published_one():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ["a b", "a  b", "a \n b\n\n c ", " x", "x   ", "it's 12é, — ok", "  a  b", "a<|endoftext|> b", "\t \t"]:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(word_tokenizer(folder).ids(text), "<u4").tolist() == ids


def test_word_tokenizer_keeps_nothing_of_the_texts():
    tokenizer = word_tokenizer(os.environ["TOKENIZER_DIR"])
    tokenizer.ids("first")
    tracemalloc.start()
    try:
        for i in range(100):
            tokenizer.ids(" ".join(f"new{i}x{j}" for j in range(200)))
        assert tracemalloc.get_traced_memory()[0] < 200_000
    finally:
        tracemalloc.stop()


def test_mixing_moves_shortages_to_siblings_first(spark):
    rows = [(i, "x " * 9 + "x", lang, source, "") for i, (lang, source) in enumerate(
        [("a", "small")] * 10 + [("a", "large")] * 90 + [("b", "only")] * 100 + [(None, "odd")] * 4)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mix_sources(docs, ["lang", "source"], {(None,): 0.0}, share=100 / 204, max_epochs=1)
    got = {(r["lang"], r["source"]): r["count"] for r in mixed.groupBy("lang", "source").count().collect()}
    assert got == {("a", "small"): 10, ("a", "large"): 40, ("b", "only"): 50}
    assert mix_sources(docs.limit(0), ["lang", "source"], {}).count() == 0


def test_languages_of_mixed_text(spark):
    english, french = "the house and the garden with that thing", "la maison dans les jardins avec une chose"
    rows = [(i, x, lang, "", "") for i, (x, lang) in enumerate([(english, "en"), (french, "fr")] * 5)]
    model = languages.train_language_model(spark.createDataFrame(rows, DOCS))
    mixed = languages.label_text(f"{english} {english}. {french} {french}", model, 5.0)
    assert [s["lang"] for s in mixed["spans"]] == ["en", "fr"]
    odd = spark.createDataFrame([(None,), ("",), ("12 !",), (english,)], "text string")
    assert [r[0]["lang"] for r in odd.select(languages.language_of("text", model)).collect()] == ["und"] * 3 + ["en"]


def test_main_text():
    page = ("<html><head><title>t</title></head><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use"
            " cookies.</div><article><h1>A &amp; B</h1><p>One <b>two</b>\n three<p>Short.</p><div class=comments>Nice</div>"
            "</article><script>x='</p>'</script><footer>&copy; us</footer>")
    assert pages.main_text(page) == "A & B\nOne two three\nShort."
    open_ended = "<main><p class=promo>Buy now<p>The story begins.<ul><li class=share>Share it<li>An item</ul></main>"
    assert pages.main_text(open_ended) == "The story begins.\nAn item"
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<p") == ""


@pytest.mark.parametrize("wrapper", [
    "<body class='has-sidebar'>{}</body>", "<body class='sidebar-right'>{}</body>", "<div class='post no-comments'>{}</div>",
    "<div class='post sidebar-right'>{}</div>", "<form id='page'>{}</form>", "<div class='sidebar-right'><main>{}</main></div>",
    "<article class='post share'>{}</article>"])
@pytest.mark.parametrize("element", ["article", "div"])
def test_wrappers_of_the_article_are_no_asides(wrapper, element):
    story = "The story begins on a long road that leads over the hills and down to the sea."
    comments = f"<div id='comments'><p>{'Nice to read. ' * 40}</p></div>"
    page = f"<{element}><p>{story}</p><p>{story}</p></{element}>{comments}<footer>Our address and other things</footer>"
    assert pages.main_text(wrapper.format(page)) == f"{story}\n{story}"


STORY = "The story begins on a long road that leads over the hills and down to the sea."


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><body><p>{0}</p><p>{0}</p></body></html>",
    "<html><head><title>T</title><meta charset=utf-8><p>{0}<p>{0}",
    "<head><title>T</title><script>x</script>{0}<p>{0}</p>",
    "<ul><li><a href='/'>Home<li><a href='/news'>News</ul><div><p>{0}</p><p>{0}</p></div>",
    "<nav><a href='/'>Home</nav><article><p>{0}</p><p>{0}</p></article>",
    "<div><a name=top><p>{0}</p><p>{0}</p></div>",
    "<article><p>{0}</p><p>{0}</p></article><div class='gdpr'><p>We keep data about your visit, as the law allows us to.</p></div>",
    "<div class='disqus'><p>I have been on this road myself, and it is long.</p></div><article><p>{0}</p><p>{0}</p></article>"])
def test_open_ended_heads_and_links_and_text_outside_the_article(page):
    assert pages.main_text(page.format(STORY)) == f"{STORY}\n{STORY}"


def test_a_teaser_in_an_article_element_leaves_the_story_outside_it():
    page = f"<div><p>{STORY}</p><p>{STORY}</p></div><article><a href='/b'>Another story</a></article>"
    assert pages.main_text(page).startswith(f"{STORY}\n{STORY}")


def test_asides_with_articles_stay_asides():
    story = "The story begins on a long road that leads over the hills and down to the sea."
    related = "<aside class='related'><article><p>Another story that you may like to read.</p></article></aside>"
    comment = "<div id='comments'><article class='comment'><p>I have been on this road myself, and it is long.</p></article></div>"
    for element in ("article", "div"):
        assert pages.main_text(f"<{element}><p>{story}</p></{element}>{related}{comment}") == story
    assert pages.main_text("<div class='cookie-notice'><p>We use cookies to make this site work for you.</p></div>") == ""


def test_licenses():
    notices = [licenses.Notice(a, b) for a, b in licenses.NOTICES.items()]
    found = licenses.find_licenses("Foo. Licnsed under the APACHE License, Version 2.0!", licenses.PHRASES, notices)
    assert found["exact"] == [{"label": "apache-2", "start": 4, "end": 8}]
    assert [(x["label"], x["start"], x["end"]) for x in found["fuzzy"]] == [("apache-2", 1, 9)]
    assert licenses.find_licenses(None, licenses.PHRASES, notices) == {"n_words": 0, "exact": [], "fuzzy": []}


@pytest.mark.parametrize(("text", "places"), [
    ("Licensed under the MIT Licence.", [("mit", 1, 5)]),
    ("It is available under the MIT Licence", [("mit", 3, 7)]),
    ("Use it under Apache Licence version 2", [("apache-2", 3, 7)]),
    ("Apache Licence, Verson 2.0 or under the MIT Licence", [("apache-2", 0, 4), ("mit", 6, 10)]),
    ("Apache License version2", [("apache-2", 0, 3)]), ("under Apache Licence version 1", []), ("under the Apache License version", []), ("under the MIT License", [])])
def test_misspelt_license_phrases(text, places):
    notices = [licenses.Notice(a, b) for a, b in licenses.NOTICES.items()]
    found = licenses.find_licenses(text, licenses.PHRASES, notices)["fuzzy"]
    assert sorted(((x["label"], x["start"], x["end"]) for x in found), key=lambda x: x[1]) == places


@pytest.fixture(scope="module")
def vectors(spark):
    points = np.random.default_rng(1).normal(size=(300, 8))
    points[50:90] = points[50]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [
        (400, None), (420, [1.0, None] * 4), (440, [float("nan")] * 8), (460, [1.0]), (480, [])]
    return points, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


@pytest.mark.parametrize("bins, block, query_group", [(16, 7, 4), (exact_search.BINS, exact_search.BLOCK, 1000)])
def test_exact_top_k(vectors, monkeypatch, bins, block, query_group):
    for name, size in {"BINS": bins, "BLOCK": block, "QUERY_BLOCK": 2, "QUERY_GROUP": query_group}.items():
        monkeypatch.setattr(exact_search, name, size)
    points, table = vectors
    whole = np.floor(64 * points)
    got = [tuple(r) for r in exact_top_k(table, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect()]
    expected = []
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = [j for j in np.lexsort((np.arange(300), -scores)) if j != q][:5]
        expected += [(q, r + 1, j, int(scores[j])) for r, j in enumerate(best)]
    assert got == expected
    assert exact_top_k(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_nearest_neighbours(vectors):
    points, table = vectors
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5).collect()
    hits = sum(r["vec_id"] in [j for j in np.lexsort((np.arange(300), -(points @ points[r["query_id"]])))
                               if j != r["query_id"]][:5] for r in found)
    assert hits >= 0.9 * 5 * 15
    assert nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_neighbour_search_sends_neither_side_through_the_driver(vectors):
    _, table = vectors
    plan = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_tree_sample_is_the_same_whether_or_not_most_rows_stay_behind(spark):
    rows = spark.range(2000).select("id", F.array(F.col("id").cast("double")).alias("v"))
    whole = [list(v) for v in neighbours._sampled(rows, 100, 100)]
    assert len(whole) == 100 and [list(v) for v in neighbours._sampled(rows, 2000, 100)] == whole
    assert len(neighbours._sampled(rows.limit(30), 10 ** 6, 100)) == 30


def test_a_query_in_a_small_outlying_cluster_finds_k_neighbours(spark):
    rows = [(i, [1.0, 2.0] if i < 150 else [-2.0, -1.0]) for i in range(165)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id").isin(*range(0, 150, 7), 153)).groupBy("query_id").count().collect()
    assert len(found) == 23 and {r["count"] for r in found} == {20}


def test_empty_tables(docs):
    none = docs.limit(0)
    assert passages.remove_repeated_passages(none).count() == 0
    assert repeated_bytes.remove_repeated_bytes(none).count() == 0
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert packing.pack_sequences(packing.tokenized_pieces(none)).count() == 0
    assert languages.train_language_model(none).languages == []
