"""Five-stage pipeline that turns raw documents into packed training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory with the other tables. Each result is written to shared storage as
Parquet and read back, so losing an executor recomputes at most part of one stage.

Every stage handles nulls, empty or very long texts, duplicate rows and empty input. All stages
except the last pass every column through unchanged.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import settings
from panelcast.llm.decontamination import build_index, drop_contaminated, find_matches
from panelcast.llm.jaccard import jaccard_join, deduplicate_by_component
from panelcast.llm.mixing import mix_documents
from panelcast.llm.quality import train_quality
from panelcast.llm.settings import read_corpus_table
from panelcast.llm.token_output import read_tokens, token_checksums, write_tokens
from panelcast.session import build_session, new_scratch_folder
from panelcast.sources.scratch import Scratch, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the quality classifier scores below the threshold.

    Null text is scored as an empty string, and duplicate rows get the same score. If there are no
    labelled documents, all rows are kept.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(
        ~settings.is_quality_holdout()
    )
    return docs.filter(
        train_quality(docs, labels).score(spark) >= settings.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Repeated rows are kept once. Rows with a null id or no words never count as duplicates.
    """
    return deduplicate_by_component(docs, jaccard_join(docs, count_links=False))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item.

    Rows with the same id, including null, are dropped together. Text with no words never matches.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    with Scratch(spark) as scratch:
        index = build_index(docs, scratch.new_path())
        return drop_contaminated(
            docs, find_matches(index, benchmark, settings.BENCHMARK_WINDOW)
        )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target domain, language and source weights.

    A null source maps to the web domain, and a null language is weighted like any unlisted one.
    """
    return mix_documents(
        docs,
        settings.training_recipe(),
        settings.training_encoding().count(spark, "text"),
    )


def pack_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each row as bit-packed token ids and return its position and checksum as read back.

    Null text is encoded as just the end-of-text token. Duplicate rows are all written.
    """
    token_dir = output_dir or new_scratch_folder(spark)
    write_tokens(docs, token_dir, settings.training_encoding())
    return token_checksums(read_tokens(spark, token_dir))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_ids", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing token files to ``output_dir`` or a new directory."""
    *selection_stages, (_, packing_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in selection_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(packing_stage(spark, docs, sf_dir, output_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="new shared folder for the token files")
    args = parser.parse_args()
    packed = run(build_session(), args.data_dir, args.output_dir)
    packed.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
