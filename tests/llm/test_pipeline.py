"""The whole pipeline and each of its stages on invented documents with odd rows."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mirrorline.llm.tables import BATCH_ROWS

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, domain string, epoch string, "
          "passages string, once string, leaf string, kept_id string")
OWN = ["own"] * 6  # further columns, named as the stages' own ones are


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    pick = random.Random(8)
    vocabulary = {lang: [f"{lang}{a}{b}" for a in "abcdefgh" for b in "klmnopqr"] for lang in ("en", "de", "fr", "es")}
    texts = [(lang, " ".join(pick.choices(vocabulary[lang], k=60))) for lang in vocabulary for _ in range(12)]
    passage = " ".join(pick.choices(vocabulary["en"], k=55))
    texts += [texts[0], ("en", texts[1][1] + " addendum"), ("en", f"{passage} {texts[2][1][::-1]}"),
              ("en", f"{texts[3][1][::-1]} {passage}"), ("en", None), ("en", ""), (None, "12 34 !"),
              ("de", " ".join(pick.choices(vocabulary["de"], k=30_000)))]
    rows = [(i, x, lang, f"src{i % 5}" if i % 9 else None, len(x or ""), *OWN) for i, (lang, x) in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([*rows, rows[5]], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_stages_keep_columns_and_clean_documents(spark, documents):
    docs = spark.read.parquet(f"{documents}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, documents), "stage")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        assert docs.where(F.array_distinct(F.array(*docs.columns[5:])) != F.array(F.lit("own"))).count() == 0
        left[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    languages, unique, cut, _ = left.values()
    assert set(languages) == set(range(56)) - {52, 53, 54}
    assert set(unique) == set(languages) - {48, 49}
    assert set(cut) == set(unique)
    assert [i for i in cut if cut[i] != unique[i]] == [51] and len(unique[51].split()) - len(cut[51].split()) == 55


def test_mixing_follows_the_weights_and_keeps_every_document(spark):
    langs = ["en"] * 60 + ["de"] * 13 + ["fr"] * 13 + ["es"] * 13
    rows = [(99 * s + i, "x " * 10, lang, f"src{s}", 20) for s in range(4) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "").toPandas()
    assert mixed["doc_id"].nunique() == len(rows)
    assert abs((mixed["source"] == "src0").mean() - 0.4) < 0.02


def test_every_stage_takes_an_empty_table(spark, documents):
    docs = spark.read.parquet(f"{documents}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, documents).count() == 0


def test_pipeline_packs_every_sequence_without_gaps(spark, documents):
    packed = corpus_pipeline.run(spark, documents)
    fill = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert packed.count() > 0 and fill.where("n <> end OR n > 2048").count() == 0


@pytest.mark.parametrize("stage", ["language ID", "n-gram Jaccard join", "substring dedup", "best-fit packing"])
def test_texts_reach_python_in_small_batches(spark, documents, stage):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(batch)]})

    own = spark.conf.get(BATCH_ROWS, None)
    docs = spark.read.parquet(f"{documents}/documents.parquet").limit(0)
    rows = spark.range(0, 3000, 1, 1)
    try:
        for setting, most in ((None, 500), ("2000", 2000)):
            spark.conf.unset(BATCH_ROWS) if setting is None else spark.conf.set(BATCH_ROWS, setting)
            dict(corpus_pipeline.STAGES)[stage](spark, docs, documents)
            assert max(r["n"] for r in rows.mapInArrow(sizes, "n long").collect()) == most
    finally:
        spark.conf.unset(BATCH_ROWS) if own is None else spark.conf.set(BATCH_ROWS, own)
