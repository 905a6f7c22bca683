"""Queries that run each corpus operator with production settings on a full table in a data folder.

The results are reports for comparing runs: where an operator produces texts, ids or files, most
queries return digests of them. Some have DuckDB reference SQL that the tests compare against.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from stationflow.llm import corpus
from stationflow.llm.capture_index import merge_capture_index
from stationflow.llm.corpus import read_table
from stationflow.llm.frames import text_or_empty, word_count
from stationflow.llm.line_dedup import remove_repeated_lines
from stationflow.llm.mixing import plan_mix, prose_quality
from stationflow.llm.packing import tokenise_and_split, pack_pieces, compute_num_pools
from stationflow.llm.pii import replace_personal_data
from stationflow.llm.quality import score_quality, train_quality_model
from stationflow.llm.secret_scan import PATTERN_KINDS, find_secrets
from stationflow.llm.sharding import assign_shards, text_hash, document_size_bytes
from stationflow.llm.simhash import group_near_duplicates
from stationflow.llm.tokens import vocabulary_path
from stationflow.llm.vector_search import VectorIndex
from stationflow.llm.warc import read_warc, write_warc
from stationflow.sources.scratch import ScratchFolder, materialize

log = logging.getLogger(__name__)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the pattern matches, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(_listed(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        _listed(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix, with repeats."""
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        word_count(text_or_empty()).alias("size"),
        prose_quality(text_or_empty()).alias("quality"),
    )
    mix_plan = plan_mix(
        materialize(doc_stats),
        corpus.SOURCE_WEIGHTS,
        max_epochs=corpus.MAX_EPOCHS,
        size=col("size"),
        quality=col("quality"),
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    documents = _read_texts(spark, data_dir)
    pieces = tokenise_and_split(
        documents,
        vocabulary_path(corpus.VOCABULARY_FILE),
        window=corpus.SEQUENCE_TOKENS,
        end_id=corpus.END_OF_DOCUMENT_ID,
    )
    digests = pieces.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    return pack_pieces(
        digests, window=corpus.SEQUENCE_TOKENS, pools=compute_num_pools(documents)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the heuristics and the classifier."""
    documents = _read_texts(spark, data_dir)
    model = train_quality_model(documents, read_table(spark, data_dir, "labels"))
    return score_quality(documents, model).drop("text")


QUALITY_RULE_COUNTS_SQL = r"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS body,
            regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
            [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\t-\r ]')] AS lines
        FROM documents
    ),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split),
    windows AS (
        SELECT doc_id, i,
            word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w AS three
        FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY i)
    ),
    repeated AS (
        SELECT doc_id, i FROM windows WHERE three IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
    ),
    covered AS (
        SELECT doc_id, count(DISTINCT i) AS n
        FROM (SELECT doc_id, unnest([i, i + 1, i + 2]) AS i FROM repeated) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (doc_id)
"""


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced, using the key from the Spark session config."""
    key = spark.conf.get(corpus.SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is unset, so a public trial key is used", corpus.SURROGATE_KEY_SETTING
        )
    pseudonymised = replace_personal_data(
        _read_texts(spark, data_dir), (key or corpus.DEMO_SURROGATE_KEY).encode()
    )
    n_replaced = size("replacements").cast("bigint").alias("n_replaced")
    return pseudonymised.select(
        "doc_id", "text", n_replaced, _listed(col("replacements")).alias("spans")
    )


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, co-locating identical texts and balancing by bytes."""
    doc_stats = _read_texts(spark, data_dir).select(
        "doc_id",
        document_size_bytes().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        text_hash().alias("copy_of"),
    )
    sharded = assign_shards(
        materialize(doc_stats),
        corpus.NUM_SHARDS,
        group=col("copy_of"),
        size=col("size"),
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and list the records in index order."""
    folder = f"{ScratchFolder(spark).path}/archives"
    write_warc(read_table(spark, data_dir, "pages"), folder, lit(corpus.CRAWL_TIME))
    index = merge_capture_index(
        read_warc(spark, folder, payloads=False).drop("payload")
    )
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(
        *record_columns, "url_key", "captured_at", "position", "capture_no"
    )


ARCHIVED_RECORDS_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
            sha256(coalesce(html, '')) AS payload_digest,
            CASE WHEN payload_bytes >= 100
                THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
            END AS original
        FROM pages
    )
    SELECT * EXCLUDE (original), if(original IS NULL, 'response', 'revisit') AS record_type,
        original AS refers_to
    FROM payloads
"""


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours by inner product for every twentieth id, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % corpus.QUERY_ID_DIVISOR == 0)
    return VectorIndex.build(embeddings).search(queries, k=corpus.NUM_NEIGHBOURS)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    return group_near_duplicates(
        _read_texts(spark, data_dir),
        shingle_words=corpus.SHINGLE_WORDS,
        max_distance=corpus.MAX_HAMMING_DISTANCE,
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line passages from each text and count the removed lines."""
    return remove_repeated_lines(_read_texts(spark, data_dir)).drop("removed_spans")


DEDUPLICATED_LINES_SQL = r"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS i
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    ),
    filled AS (
        SELECT doc_id, i, regexp_replace(line, '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS body
        FROM lines WHERE body <> ''
    ),
    windows AS (
        SELECT doc_id, i AS first, lead(i, 2) OVER w AS last,
            [body, lead(body, 1) OVER w, lead(body, 2) OVER w] AS three
        FROM filled WINDOW w AS (PARTITION BY doc_id ORDER BY i)
    ),
    later AS (
        SELECT * FROM windows WHERE last IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY three ORDER BY doc_id, first) > 1
    ),
    covered AS (SELECT DISTINCT doc_id, unnest(generate_series(first, last)) AS i FROM later),
    rebuilt AS (
        SELECT doc_id, count(covered.i) AS removed,
            coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (covered.i IS NULL), '') AS kept
        FROM lines LEFT JOIN covered USING (doc_id, i) GROUP BY doc_id
    )
    SELECT doc_id, kept AS text, coalesce(removed, 0) AS n_removed_lines
    FROM documents LEFT JOIN rebuilt USING (doc_id)
"""


def _listed(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
