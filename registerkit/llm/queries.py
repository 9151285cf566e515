"""Report queries that run the operators on a directory of tables, given ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerkit.llm.bpe import Tokenizer
from registerkit.llm.decontamination import find_leaks
from registerkit.llm.encoders import read_encoder
from registerkit.llm.jaccard import JaccardJoin
from registerkit.llm.licences import scan_licences, train_licence_model
from registerkit.llm.repeated_bytes import remove_repeated_bytes
from registerkit.llm.repeated_words import remove_repeated_words
from registerkit.llm.token_files import read_token_files, write_token_files
from registerkit.llm.toxicity import ClassifierChain, score_toxicity, train_chain
from registerkit.llm.vocabulary import read_ranks
from registerkit.session import new_folder, ensure_parallelism

VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def default_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the :data:`VOCABULARY` tokenizer from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    return Tokenizer(
        read_ranks(
            os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
        )
    )


def toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Train a classifier chain on the ``labels`` table to predict ``junk``, then ``toxic``."""
    labels = read_table(spark, data_dir, "labels").withColumn(
        "junk", F.col("quality") == 0
    )
    return train_chain(read_documents(spark, data_dir), labels, ["junk", "toxic"])


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-byte substrings against earlier documents.

    Returns each document's removal counts and a digest of its remaining content.
    """
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word windows against earlier documents.

    Returns each document's removal counts and a digest of its remaining text.
    """
    normalized_text = F.trim(
        F.regexp_replace("kept", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_words(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its cluster of near-duplicates.

    Clusters are connected components at a 75% Jaccard similarity threshold on shingles.
    """
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document and report the item with the highest overlap."""
    docs = read_documents(spark, data_dir)
    leaks = (
        find_leaks(docs, read_table(spark, data_dir, "benchmark"))
        .groupBy("doc_id")
        .agg(
            F.expr("count(*) AS n_items"),
            F.expr("max(struct(overlap, has_answer, cosine, item_id)) AS fullest"),
        )
    )
    return (
        docs.select("doc_id")
        .join(leaks, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "fullest.*",
        )
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each licence notice and its family. Documents with none get one null-filled row."""
    docs = read_documents(spark, data_dir)
    notices = scan_licences(docs, train_licence_model(docs))
    return docs.select("doc_id").distinct().join(notices, "doc_id", "left")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a toxicity flag and the classifier chain's probabilities for each document."""
    scored = score_toxicity(
        read_documents(spark, data_dir), toxicity_chain(spark, data_dir)
    )
    return scored.selectExpr(
        "doc_id", f"p_toxic >= {TOXICITY_THRESHOLD} AS toxic", "p_toxic", "p_junk"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return (
        default_tokenizer()
        .round_trip(read_documents(spark, data_dir))
        .selectExpr(
            "doc_id",
            "bigint(size(token_ids)) AS n_tokens",
            "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
            "sha2(decoded, 256) AS decoded_sha256",
        )
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum.

    ``tokenizer_dir`` must contain :data:`WORD_VOCABULARY` and defaults to ``$TOKENIZER_DIR``.
    """
    encoder = read_encoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    )
    path = new_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), path, encoder, EOS_TOKEN_ID
    )
    return read_token_files(spark, path, packed=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )
