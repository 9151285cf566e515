"""Convert raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. All stages but the last preserve the input columns, regardless of their
names. Rows are never dropped just for having null or empty text, and a row with a null id is never
treated as a duplicate of another document. The second stage removes duplicate rows. Empty input
produces empty output, and no stage truncates long texts. Among duplicate texts or passages, the
one with the lowest id is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerkit.llm.decontamination import find_leaks
from registerkit.llm.jaccard import JaccardJoin
from registerkit.llm.queries import (
    TOXICITY_THRESHOLD,
    default_tokenizer,
    read_table,
    toxicity_chain,
)
from registerkit.llm.repeated_words import remove_repeated_words
from registerkit.llm.tasks import settle
from registerkit.llm.toxicity import score_toxicity
from registerkit.operators.relational import distinct_on
from registerkit.session import scratch_scope, ensure_parallelism


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents with a classifier chain trained on the labels in ``sf_dir``."""
    scored = score_toxicity(_wrap_rows(docs), toxicity_chain(spark, sf_dir))
    return scored.filter(F.col("p_toxic") < TOXICITY_THRESHOLD).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, then deduplicate on id and text.

    Ties between rows that differ only in other columns are broken by hash, not by input order.
    """
    duplicates = JaccardJoin(docs).components().filter("component_id < doc_id")
    retained = _wrap_rows(docs).join(duplicates, "doc_id", "left_anti")
    return distinct_on(
        retained, ["doc_id", "sha2(text, 256)"], ["hash(string(row))"]
    ).select("row.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word windows seen in earlier documents, and drop documents that lose every word."""
    deduped = remove_repeated_words(_wrap_rows(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    updated_row = F.col("row").withField("text", F.col("kept"))
    if "n_chars" in docs.columns:
        length = F.length("kept").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = F.when(F.col("n_removed") > 0, updated_row).otherwise(F.col("row"))
    return deduped.select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a copy or paraphrase of a benchmark item."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    contaminated_ids = settle(leaks.select("doc_id"))
    return (
        _wrap_rows(docs).join(contaminated_ids, "doc_id", "left_anti").select("row.*")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``(doc_id, token_ids, n_tokens, round_trip)``.

    ``round_trip`` is true if the token ids decode back to the original text.
    """
    return (
        default_tokenizer()
        .round_trip(docs.select("doc_id", "text"))
        .selectExpr(
            "doc_id",
            "token_ids",
            "bigint(size(token_ids)) AS n_tokens",
            "decoded = binary(coalesce(text, '')) AS round_trip",
        )
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared folder.

    Once a stage's output is written, its scratch tables and the previous output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_output = []
    for _, stage in STAGES:
        with scratch_scope(spark) as scratch:
            scratch += previous_output
            docs = settle(stage(spark, ensure_parallelism(docs), sf_dir))
            previous_output = [scratch.pop()]
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting all columns in ``row`` so operators cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
