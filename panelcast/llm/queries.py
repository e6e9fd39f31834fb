"""Queries that run each corpus operator on a directory of tables with the production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import settings
from panelcast.llm.decontamination import (
    build_index,
    add_contamination_columns,
    find_matches,
)
from panelcast.llm.jaccard import jaccard_join
from panelcast.llm.mixing import plan_mix
from panelcast.llm.pivot_index import build_pivot_index, quantise
from panelcast.llm.pivot_search import search_top_k
from panelcast.llm.quality import train_quality
from panelcast.llm.secret_scan import PATTERN_RULES, find_secrets
from panelcast.llm.settings import read_corpus_table
from panelcast.llm.sharding import assign_shards, shard_for_key
from panelcast.llm.token_output import read_tokens, token_checksums, write_tokens
from panelcast.llm.toxicity import train_toxicity
from panelcast.session import new_scratch_folder


def packed_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as bit-packed token ids, read it back and return per-document checksums."""
    tokens_dir = output_dir or new_scratch_folder(spark)
    documents = read_corpus_table(spark, data_dir, "documents")
    write_tokens(documents, tokens_dir, settings.training_encoding())
    return token_checksums(read_tokens(spark, tokens_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan which documents to train on in each epoch to meet the target token weights."""
    documents = read_corpus_table(spark, data_dir, "documents")
    token_count = settings.training_encoding().count(spark, "text")
    return plan_mix(documents, settings.training_recipe(), token_count)


def _predict_labels(
    documents: DataFrame, is_holdout: Column, score: Column, threshold: float
) -> DataFrame:
    scored_df = documents.select(
        "doc_id", is_holdout.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the holdout labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_holdout = settings.is_toxicity_holdout()
    model = train_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return _predict_labels(
        documents, is_holdout, model.score(spark), settings.TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the holdout labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_holdout = settings.is_quality_holdout()
    model = train_quality(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return _predict_labels(
        documents, is_holdout, model.score(spark), settings.QUALITY_THRESHOLD
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it matches."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the corpus and report each document's overlap with benchmark items."""
    documents = read_corpus_table(spark, data_dir, "documents")
    index = build_index(documents, output_dir or new_scratch_folder(spark))
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return add_contamination_columns(
        find_matches(index, benchmark_df, settings.BENCHMARK_WINDOW)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if the shard count grew by one."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = assign_shards(
        metadata_df, settings.N_SHARDS, ties=["size", "text_crc32"]
    )
    return sharded_df.withColumn(
        "grown_shard", shard_for_key(F.col("doc_id"), settings.N_SHARDS + 1)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    documents = read_corpus_table(spark, data_dir, "documents")
    pattern_findings = filter_by_kind(*PATTERN_RULES)
    return documents.select("doc_id", find_secrets(spark).alias("found")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_RULES
        ],
        F.sha2(format_spans(pattern_findings), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
        (F.size("found") - F.size(pattern_findings)).cast("long").alias("n_confirmed"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth embedding by quantised inner product."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise(F.col("embedding"), settings.VECTOR_SCALE).alias("vector")
    )
    queries_df = vectors_df.filter(
        F.col("vec_id") % settings.QUERY_SAMPLE_INTERVAL == 0
    )
    return search_top_k(
        build_pivot_index(vectors_df), queries_df, settings.N_NEIGHBOURS
    )
