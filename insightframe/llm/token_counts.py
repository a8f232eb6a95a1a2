"""Token counts of whole texts, as a tokenizer would give them, without keeping any ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightframe.llm.pieces import Words, load_tokenizer, text_batches, tokenizer_json


def token_counts(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row a row of ``docs``: the id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``definition`` is the JSON of a tokenizer that drops white space. Texts are gathered into
    batches of equal bytes and long ones are cut at white space, where no token can span;
    the tokenizer sees each distinct word of a task once and only lengths come back. NULL
    counts as an empty text: 0 bytes, 0 tokens. Repeated rows and ids stay repeated. Other
    columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    counted = rows.mapInArrow(_counter(definition), f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_column)


def _counter(definition: str):
    def run(batches):
        import numpy as np
        import pyarrow as pa

        tokenizer = load_tokenizer(definition)

        def lengths(words: list[bytes]) -> list[int]:
            encoded = tokenizer.encode_batch_fast([word.decode() for word in words], add_special_tokens=False)
            return [len(x) for x in encoded]

        words = Words(lengths)
        for batch in batches:
            texts = batch.column(1)
            sizes = np.zeros(len(texts), np.int64)
            tokens = np.zeros(len(texts), np.int64)
            for part in text_batches(x.as_py() for x in texts):
                for (row, text), counts in zip(part, words.of([text for _, text in part]), strict=True):
                    sizes[row] += len(text)
                    tokens[row] += sum(counts)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(tokens)], names=["id", "n_bytes", "n_tokens"])

    return run


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json", context: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return token_counts(docs, tokenizer_json(tokenizer)).withColumn("over_limit", F.col("n_tokens") > context)
