"""Corpus table reader and the settings used to build training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Assigned round-robin to the sources, in code point order.
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 2048

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3

NUM_SHARDS = 24
NUM_NEIGHBOURS = 20
QUERY_ID_DIVISOR = 20

# The pages table has no timestamp, so all pages are treated as a single crawl.
CRAWL_TIME = "2012-01-24 12:00:00"

# Spark redacts settings with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.stationflow.surrogateSecret"
# For demo runs only: this key is public, so anyone can check guessed values against its surrogates.
DEMO_SURROGATE_KEY = "trial run"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
