"""Operators whose Python functions run in workers that cannot import this package."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
import os, sys
sys.path.insert(0, sys.argv[1])  # only this process finds the package
from pyspark.sql import SparkSession, functions as F
from insightframe.llm import alignment, language_model, near_duplicates, repeats, resampling
from insightframe.llm.pieces import tokenizer_json

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
docs = spark.createDataFrame([(i, f"{i % 2} some text of a few words " * 20) for i in range(4)], "doc_id long, text string")
model = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()
for result in (
    near_duplicates.near_duplicate_groups(docs), repeats.remove_repeats(docs), resampling.resample(docs, docs),
    language_model.score_texts(docs, F.lit(False)), alignment.align_tokens(docs, tokenizer_json("byte_bpe_50k.json"), model),
):
    assert len(result.collect()) == 4
try:
    spark.range(1).mapInArrow(lambda batches: __import__("insightframe") and batches, "id long").collect()
except Exception as error:
    assert "insightframe" in str(error)
else:
    raise AssertionError("the workers can import the package, so this test shows nothing")
"""


def test_functions_travel_with_their_tasks(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    paths = [path for path in os.environ.get("PYTHONPATH", "").split(os.pathsep) if path and os.path.abspath(path) != root]
    done = subprocess.run([sys.executable, "-c", SCRIPT, root], cwd=tmp_path, env={**os.environ, "PYTHONPATH": os.pathsep.join(paths)}, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]
