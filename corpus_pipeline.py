"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartotek.llm import line_dedup, mixing, ngram_join, packing, queries, toxicity
from kartotek.llm.storage import free_name, stored


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not, learnt from the labels in ``sf_dir``.

    A null or empty text scores below one half unless most labelled texts are toxic.  Rows that repeat are
    judged alike.  All columns stay, whatever their names, as in every stage but the last.
    """
    name = free_name(docs, "toxicity")
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))
    return toxicity.score(docs, model, name).where(F.col(name) < 0.5).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier place has; a document left without words by that goes.

    The earliest place is that with the smallest ``doc_id``, null first.  Null and empty texts stay, and rows
    that repeat both id and text stay alike.
    """
    names = free_name(docs, "n_lines"), free_name(docs, "n_removed")
    found = line_dedup.without_repeated_lines(docs, names)
    return found.where((F.col(names[1]) == 0) | F.col("text").rlike(mixing.WORD)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose word shingles overlap: that with the smallest id.

    Null and empty texts are like no other and stay, as do rows without an id; of rows that repeat both id
    and text one stays.
    """
    return ngram_join.one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that their sources reach the target weights.

    A null source is a source of its own.  Texts without words, null ones included, take nothing from the
    budget and stay once.
    """
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents that remain into training sequences; one row for each piece of a document.

    A null or empty text is its end mark alone, and a repeated row is packed as often as it occurs.
    """
    return packing.pack(packing.cut_documents(docs, queries.tokenizer_path()))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", remove_repeated_lines),
    ("n-gram join", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each to the stored result of the one before."""
    docs = queries.documents(spark, sf_dir)
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if i < len(STAGES) - 1:
            docs = stored(docs, f"pipeline-{name.replace(' ', '-')}")
    return docs
