"""Queries that apply each operator to a full corpus table, using the same settings as the pipeline.

The corpus folder contains ``documents``, ``labels``, ``pages``, ``embeddings`` and ``conversations`` as Parquet. Where
a query can be expressed in DuckDB SQL, the equivalent statement is defined next to it and used as a test reference.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, expr, struct

from samplelake.llm import (
    chat_format,
    chat_layouts,
    embedding_dedup,
    language,
    mixing,
    neighbours,
    packing,
    quality,
    simhash,
    suffix_dedup,
    tokens,
    url_filter,
)

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
REPEAT_BYTES = 50
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_COPIES = 2
VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 0

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(
        read_corpus_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations stored as one turn per row, then hash the turns and loss text parsed from the output."""
    turns = chat_layouts.normalize_turns(
        conversations, struct("role", "text"), order_column="turn"
    )
    parsed = chat_format.format_chats(turns).select(
        "*",
        chat_format.parse_turns(col("formatted")).alias("turns"),
        array_join(
            chat_format.extract_loss_texts(col("formatted"), col("loss_spans")), ""
        ).alias("learned"),
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), ''), 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. URLs that match no rule are allowed."""
    rules = url_filter.create_rule_table(spark, URL_RULES)
    return url_filter.classify_urls(
        read_corpus_table(spark, folder, "pages"), rules
    ).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1"""


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours found by inner product for every twentieth id, excluding self-matches."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a quality model on the labels and score all documents.

    If the source is a URL, the host and path are parsed from it. Otherwise they default to the source and language.
    """
    host, path = quality.site_levels(col("source"))
    model = quality.fit_text_model(docs, labels)
    return quality.score_quality(
        docs, model, coalesce(host, "source"), coalesce(path, "lang")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality probability and keep flag, with the underlying text score and priors."""
    scores = quality_scores(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "labels"),
    )
    return scores.select(
        "doc_id",
        "keep",
        "quality",
        "text_score",
        "host",
        "host_prior",
        "path",
        "path_prior",
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's edges at cosine similarity >= 0.9, its connected component and its keep flag."""
    return embedding_dedup.cluster_embeddings(
        read_corpus_table(spark, folder, "embeddings"), threshold=0.9
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences: one row per piece, with its ``ids`` and their checksum."""
    pieces = packing.pack_documents(
        docs, tokens.read_vocabulary(VOCABULARY), SEQUENCE_TOKENS, SEPARATOR_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return packed_pieces(read_corpus_table(spark, folder, "documents")).drop("ids")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    docs = read_corpus_table(spark, folder, "documents")
    plan = mixing.plan_mix(
        docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME, MAX_COPIES
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "rate",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        "score",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and spans each document duplicates from earlier documents, and hash the remaining bytes."""
    return suffix_dedup.find_repeats(
        read_corpus_table(spark, folder, "documents"), REPEAT_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
