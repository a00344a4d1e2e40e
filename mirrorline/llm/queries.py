"""Ready-made jobs over a folder of Parquet tables, each ``query(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from .divergence import audit_sources
from .exact_search import exact_top_k
from .hard_negatives import mine_hard_negatives
from .languages import language_of, train_language_model
from .licenses import licenses_in
from .mixing import mix_sources
from .near_duplicates import near_duplicate_classes
from .neighbours import nearest_neighbours
from .packing import pack_sequences, tokenized_pieces
from .pages import main_text_of
from .passages import remove_repeated_passages
from .repeated_bytes import remove_repeated_bytes
from .repeats import removed_length
from .tables import read_table
from .token_files import read_token_files, write_token_files

#: Shares of the languages within each domain of the training mix.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
DOMAINS = 4


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from training: one in five, by its id's checksum."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def with_domain(docs: DataFrame, name: str = "domain") -> DataFrame:
    """Sources have no domain of their own; their numbers deal them into four."""
    number = F.regexp_extract("source", r"(\d+)$", 1).cast("long")
    return docs.withColumn(name, F.concat(F.lit("domain"), F.pmod(number, F.lit(DOMAINS)).cast("string")))


def mixing_weights() -> dict[tuple, float]:
    domains = [f"domain{i}" for i in range(DOMAINS)]
    return {(domains[0],): 2.0} | {(d, lang): w for d in domains for lang, w in LANGUAGE_WEIGHTS.items()}


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents, and the epochs they are used in, of a corpus as large as the
    given one that follows the weights of domains, languages and sources."""
    docs = with_domain(read_table(spark, base_dir, "documents"))
    mixed = mix_sources(docs, ["domain", "lang", "source"], mixing_weights())
    return mixed.select("doc_id", "domain", "lang", "source", "epoch")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's class of near duplicates and how many documents it is linked to."""
    return near_duplicate_classes(read_table(spark, base_dir, "documents"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens."""
    return pack_sequences(tokenized_pieces(read_table(spark, base_dir, "documents")))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's language, predicted by a model of four fifths of the labelled documents."""
    docs = read_table(spark, base_dir, "documents")
    model = train_language_model(docs.where(~held_out("doc_id")))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), language_of("text", model).alias("language")
                       ).select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the 13-word passages of earlier ones."""
    docs = remove_repeated_passages(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "passages.n_words", removed_length(F.col("passages.removed")).alias("n_removed"),
                       F.sha2("passages.kept_text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", main_text_of("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licenses that each document names, and where it names them first and last."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", licenses_in("text").alias("found"))
    starts = F.transform("found.exact", lambda x: x["start"])
    exact = F.transform("found.exact", lambda x: x["label"])
    every = F.concat(exact, F.transform("found.fuzzy", lambda x: x["label"]))
    best = F.array_max(F.transform("found.fuzzy", lambda x: x["similarity"]))
    return docs.select(
        "doc_id", "found.n_words", F.size("found.exact").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(exact)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(every)), ",").alias("labels"),
        F.when(F.size("found.exact") > 0, 1.0).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"))


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def best_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 embeddings with the highest integer inner product for every twentieth one."""
    return exact_top_k(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_byte_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones."""
    docs = remove_repeated_bytes(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "repeats.n_bytes", removed_length(F.col("repeats.removed")).alias("n_removed"),
                       F.size("repeats.removed").cast("long").alias("n_spans"),
                       F.sha2("repeats.kept", 256).alias("kept_sha256"))


def hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, where one label in seven is taken for the next one."""
    mislabelled = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    table = read_table(spark, base_dir, "embeddings").withColumn("label", mislabelled)
    return mine_hard_negatives(table, F.col("vec_id") % 100 == 0)


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each source's words differ from those of its language and of the language's other sources."""
    return audit_sources(read_table(spark, base_dir, "documents"))


def tokenized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document stands in the binary token files of the corpus, read back from them."""
    folder = new_work_dir(spark, "tokens")
    return read_token_files(write_token_files(read_table(spark, base_dir, "documents"), folder), folder)
