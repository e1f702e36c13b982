"""Jobs that run each operator with its production settings over a full corpus table.

Each job takes a Spark session and a directory containing the ``documents``, ``labels``, ``pages`` and ``embeddings``
Parquet tables.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    md5,
    sha2,
    size,
    struct,
    try_element_at,
)

from tablehaul.llm.embedding_dedup import deduplicate_embeddings
from tablehaul.llm.jaccard import jaccard_join
from tablehaul.llm.katz import train_katz
from tablehaul.llm.line_rules import clean_lines
from tablehaul.llm.packing import pack_documents
from tablehaul.llm.quality import classify_quality
from tablehaul.llm.sentence_pieces import encode_pieces
from tablehaul.llm.sharding import link_exact_duplicates, shard_documents
from tablehaul.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity
from tablehaul.llm.url_filter import ALLOW, BLOCK, filter_urls
from tablehaul.session import report_frame

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
NUM_SHARDS = 24

URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on two thirds of the labels. The rest are ``held_out``."""
    documents = read(spark, data_dir, "documents")
    held_out = _is_in_fold(1, 3)
    scores = train_toxicity(
        documents, read(spark, data_dir, "labels").filter(~held_out)
    ).score(documents)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "n_hits",
        "n_misspelled",
        "n_quoted",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on documents labelled good, and whether it is kept."""
    return classify_quality(
        read(spark, data_dir, "documents"), read_trusted_ids(spark, data_dir)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``. Pages that match no rule are allowed."""
    rules = report_frame(spark, URL_RULES, "host string, path string, verdict string")
    return filter_urls(read(spark, data_dir, "pages"), rules)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 4096 tokens, returning each piece's position and token id checksum."""
    pieces = pack_documents(
        read(spark, data_dir, "documents"),
        get_tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT,
    )
    return pieces.withColumn("token_ids", crc32("token_ids")).withColumnRenamed(
        "token_ids", "ids_crc32"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of equal row count, co-locating exact duplicates, and report their stored sizes."""
    documents = read(spark, data_dir, "documents")
    text_bytes = coalesce("text", lit("")).cast("binary")
    storage_stats = struct(
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    sizes = (
        documents.select("doc_id", storage_stats.alias("stored"))
        .groupBy("doc_id")
        .agg(F.max("stored").alias("stored"))
    )
    assignments = shard_documents(
        documents, link_exact_duplicates(documents), NUM_SHARDS
    ).join(sizes, "doc_id")
    return assignments.select(
        "doc_id",
        "stored.*",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and line counts, whether it is kept, and an MD5 of its text without failed lines."""
    cleaned = clean_lines(read(spark, data_dir, "documents"))
    return cleaned.withColumn("clean_text", md5("clean_text")).withColumnRenamed(
        "clean_text", "clean_text_md5"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.9 over three-word shingles."""
    return jaccard_join(read(spark, data_dir, "documents"), width=3, threshold=0.9)


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text, and the number of source bytes covered."""
    model_path = get_tokenizer_path(SENTENCEPIECE_MODEL)
    covered_bytes = coalesce(
        try_element_at("ends", lit(-1)) - get("starts", 0), lit(0)
    ).cast("long")
    encoded = encode_pieces(read(spark, data_dir, "documents"), model_path, decode=True)
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        covered_bytes.alias("covered_bytes"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz trigram model trained on all but a ``held_out`` seventh."""
    documents = read(spark, data_dir, "documents")
    held_out = _is_in_fold(2, 7)
    model = train_katz(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component at a cosine similarity threshold of 0.9, ignoring labels."""
    return deduplicate_embeddings(read(spark, data_dir, "embeddings"), 0.9)
