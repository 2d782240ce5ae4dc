"""Input table readers and production settings shared by the corpus jobs and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.sizing import repartition_small_scan
from tallyhouse.sources.inputs import input_path

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 0
SHARDS = 8

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

SOURCE_WEIGHTS = (5, 2, 1)
MIXTURE_SCALE = 1.5
MAX_EPOCHS = 2

NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
# The target is 0.9, plus a small margin because recall is estimated from a sample of the queries.
MIN_RECALL = 0.91

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5

URL_LIST = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
