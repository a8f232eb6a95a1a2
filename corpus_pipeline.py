"""From raw documents to packed training sequences, in four stages.

Low-quality documents go, one of each group of near duplicates stays, long passages that
recur are cut out, and what is left is tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from insightframe.llm import near_duplicates, packing, quality, repeats
from insightframe.llm.pieces import tokenizer_json
from insightframe.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the text rules or are outliers of their language and source.

    NULL and empty texts fail; repeated rows are judged alike."""
    return quality.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Of a row that is there several times one stays, also if it has no id."""
    return near_duplicates.keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 200 bytes or more that occur more than once out of the texts.

    No row goes: a text that consists of such passages becomes empty."""
    return repeats.without_repeats(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenises the texts and packs them into sequences of 2048 tokens; an empty text is its end token."""
    return packing.pack(packing.token_pieces(docs, tokenizer_json("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", one_of_each),
    ("repeated passages", repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
