"""Production settings and input tables shared by the corpus queries and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.labelled import assign_fold
from panelcast.llm.mixing import MixLevel, MixRecipe
from panelcast.llm.tokenizing import WORDS_AND_ENDINGS, Encoding
from panelcast.sources.tables import table_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
BENCHMARK_WINDOW = 10
N_SHARDS = 8
VECTOR_SCALE = 256
QUERY_SAMPLE_INTERVAL = 50
N_NEIGHBOURS = 5

# Sources outside the general web crawl, grouped by domain.
DOMAIN_SOURCES = {
    "books": ["src8", "src9", "src10", "src11"],
    "news": ["src12", "src13", "src14", "src15"],
    "science": ["src16", "src17", "src18", "src19"],
}
DOMAIN_WEIGHTS = {"web": 0.4, "books": 0.25, "news": 0.15, "science": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_quality_holdout() -> Column:
    """Return a predicate for the quality evaluation holdout (one fifth of the documents)."""
    return assign_fold(F.col("doc_id"), 5).eqNullSafe(0)


def is_toxicity_holdout() -> Column:
    """Return a predicate for the toxicity evaluation holdout (one third of the documents)."""
    return assign_fold(F.col("doc_id"), 3).eqNullSafe(1)


def training_encoding(tokenizer_dir: str | None = None) -> Encoding:
    """Return the model's tokenizer config; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Encoding(
        f"{directory}/word_bpe_49k.json", end_id=1, word_rule=WORDS_AND_ENDINGS
    )


def training_recipe() -> MixRecipe:
    """Return the data mix by domain, language and source: 80% of corpus tokens, max two epochs."""
    domain_cases = [
        F.when(F.col("source").isin(sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    levels = [
        MixLevel(
            "domain", DOMAIN_WEIGHTS, names=F.coalesce(*domain_cases, F.lit("web"))
        ),
        MixLevel("lang", LANGUAGE_WEIGHTS, default=0.02),
        MixLevel("source"),
    ]
    return MixRecipe(levels, corpus_share=0.8, max_epochs=2, seed=42)
