"""The operators of this package applied to the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartotek.llm import (
    exact_dedup,
    html_text,
    line_dedup,
    lm_scoring,
    mixing,
    ngram_join,
    packing,
    token_files,
    toxicity,
    vector_codes,
)
from kartotek.llm.storage import stored


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/conversations.parquet")


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names; every executor needs it."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the row that stays of those with the same text, the one with the largest id."""
    return exact_dedup.exact_duplicates(documents(spark, data_dir), keep="largest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weight takes."""
    mix = mixing.mix_sources(documents(spark, data_dir))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies", "part")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and list what the files hold."""
    files = token_files.write_token_files(documents(spark, data_dir), tokenizer_path())
    return token_files.read_token_files(files, with_ids=False)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return packing.pack(packing.cut_documents(documents(spark, data_dir), tokenizer_path()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learnt from the labelled documents outside the held-out fold."""
    docs = documents(spark, data_dir)
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        (toxicity.fold(F.col("doc_id")) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines that an earlier place has, word for word or one word apart."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return ngram_join.similar_documents(documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")
    return html_text.main_text(pages, html_text.train(pages))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document's words are, each given the words around it."""
    docs = lm_scoring.in_parts(documents(spark, data_dir))
    words = lm_scoring.count_words(docs)
    return lm_scoring.score(docs, words, lm_scoring.train(docs, words))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short code for every whole vector, with its error and that of all vectors with the same label."""
    vectors = vector_codes.whole_vectors(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
    books = vector_codes.learn(vectors)
    codes = stored(vector_codes.encode(vectors, books), "vector-codes")
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))
