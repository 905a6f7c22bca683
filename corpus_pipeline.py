"""Convert raw documents into packed training sequences in five stages.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its result
is written to Parquet and read back, so completed stages are not recomputed after executor loss.

    spark-submit --py-files stationflow.zip corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from stationflow.llm import corpus
from stationflow.llm.line_dedup import deduplicate_lines_and_drop_empty
from stationflow.llm.mixing import mix_sources
from stationflow.llm.packing import pack_documents
from stationflow.llm.quality import filter_by_quality, train_quality_model
from stationflow.llm.simhash import drop_near_duplicates
from stationflow.llm.tokens import vocabulary_path
from stationflow.session import build_session
from stationflow.sources.scratch import ScratchFolder, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or classifier, including null and empty texts."""
    model = train_quality_model(docs, corpus.read_table(spark, sf_dir, "labels"))
    return filter_by_quality(docs, model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans and drop documents that become empty as a result.

    ``n_chars`` is recomputed. Null, empty and short texts pass through, as do duplicate rows.
    """
    return deduplicate_lines_and_drop_empty(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of exact and near duplicates.

    Identical rows are also deduplicated. All texts with no words, including nulls, form one cluster.
    """
    return drop_near_duplicates(
        docs,
        shingle_words=corpus.SHINGLE_WORDS,
        max_distance=corpus.MAX_HAMMING_DISTANCE,
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight. Upsampled copies keep their ``doc_id``.

    A null source is treated as its own source, and a null or empty text has size zero.
    """
    return mix_sources(docs, corpus.SOURCE_WEIGHTS, max_epochs=corpus.MAX_EPOCHS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per chunk with its token ``ids`` and position.

    Every upsampled copy is packed, each into a different sequence. A null or empty text yields
    only the end-of-document token. Only ``doc_id`` and ``text`` are read.
    """
    chunks_df = pack_documents(
        docs,
        vocabulary_path(corpus.VOCABULARY_FILE),
        window=corpus.SEQUENCE_TOKENS,
        end_id=corpus.END_OF_DOCUMENT_ID,
        repeats_apart=corpus.MAX_EPOCHS,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Only the final stage's output is kept."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, last_stage) = STAGES
    with ScratchFolder(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
