"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage
before it kept, and returns a DataFrame. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm.languages import UNDETERMINED, language_of, train_language_model
from mirrorline.llm.mixing import mix_sources
from mirrorline.llm.near_duplicates import without_near_duplicates
from mirrorline.llm.packing import pack_sequences, tokenized_pieces
from mirrorline.llm.passages import remove_repeated_passages
from mirrorline.llm.queries import mixing_weights, with_domain
from mirrorline.llm.tables import fresh, read_table, text_batches, written


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; texts without any language are rejected."""
    text_batches(spark)
    model = train_language_model(docs)
    labelled = docs.withColumn("lang", language_of("text", model)["lang"])
    return labelled.where(F.col("lang") != UNDETERMINED).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    text_batches(spark)
    return without_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document of nothing else goes."""
    text_batches(spark)
    name = fresh(docs.columns, "passages")
    found = remove_repeated_passages(docs, result_col=name)
    cut = F.size(f"{name}.removed") > 0
    text = F.when(cut, F.col(f"{name}.kept_text")).otherwise(F.col("text"))
    return (found.where(~cut | (F.col(f"{name}.kept_text") != "")).withColumn("text", text)
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents by the target weights.

    The mix has twice the tokens of the given documents, and scarce ones come up to
    four times, so that the weights hardly cost any document of the common sources.
    """
    domain, epoch = fresh(docs.columns, "domain"), fresh(docs.columns, "epoch")
    return mix_sources(with_domain(docs, domain), [domain, "lang", "source"], mixing_weights(), share=2.0, max_epochs=4,
                       epoch_col=epoch).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    text_batches(spark)
    return pack_sequences(tokenized_pieces(docs))


STAGES = [
    ("language ID", identify_language),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("mixing to target weights", mix_to_weights),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, each reading what the one before it wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
