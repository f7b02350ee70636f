"""The corpus operators with production settings over a data folder's tables.

Each function takes a session and a folder of Parquet tables.  ``TOKENIZER_DIR``
names the folder of tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.decontamination import find_benchmark_leaks
from tablefit.llm.html_text import extract_main_text
from tablefit.llm.jaccard_join import link_similar_documents
from tablefit.llm.language_id import fit_languages, identify_language
from tablefit.llm.phrase_dedup import remove_repeated_passages
from tablefit.llm.quality import fit_quality, measure_texts, score_quality
from tablefit.llm.retrieval_packing import pack_documents
from tablefit.llm.simhash import link_near_fingerprints
from tablefit.llm.suffix_dedup import remove_repeated_strings
from tablefit.llm.token_store import read_tokens, write_tokens
from tablefit.llm.vector_search import nearest_vectors
from tablefit.session import checkpointed, new_run_dir, table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table of the folder."""
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """The fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings of 200 or more that occur elsewhere."""
    return remove_repeated_strings(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language; a fifth of the documents is held out of training."""
    docs = table(spark, folder, "documents")
    if docs.isEmpty():  # nothing to learn from, and nothing to tell
        return spark.createDataFrame([], "doc_id long, held_out boolean, lang_pred string, score double, ambiguous boolean")
    found = identify_language(docs, fit_languages(docs.where(fold(5) != 0)))
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one holds."""
    return remove_repeated_passages(table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, with up to five percent of their characters edited."""
    return find_benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token ids, read it back and give each document's place and checksum."""
    store = new_run_dir(spark, "tokens")
    write_tokens(table(spark, folder, "documents"), store, tokenizer_path("byte_bpe_50k.json"))
    return read_tokens(spark, store).select(
        "doc_id", "start", F.expr("CAST(octet_length(ids) DIV 4 AS long)").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 ids."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json")).select(
        "doc_id",
        "start",
        F.expr("CAST(octet_length(ids) DIV 4 AS long)").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return extract_main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score; a third of the labelled documents is held out of training."""
    docs = table(spark, folder, "documents")
    if docs.isEmpty():
        return spark.createDataFrame([], "doc_id long, held_out boolean, score double, predicted int")
    measured = checkpointed(measure_texts(docs))
    labels = table(spark, folder, "labels").select("doc_id", "quality")
    model = fit_quality(measured.where(fold(3) != 1).join(labels, "doc_id"))
    return score_quality(measured, model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 85 percent or more of their four-word shingles."""
    return link_similar_documents(table(spark, folder, "documents"), words=4, least=0.85)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most two bits."""
    return link_near_fingerprints(table(spark, folder, "documents"))
