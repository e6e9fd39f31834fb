import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelcast.llm import queries
from panelcast.llm.labelled import LabelledSample, SampleLimits, draw_sample
from panelcast.llm.quality import QualitySettings, fit_ftrl, train_quality
from panelcast.llm.settings import read_corpus_table
from panelcast.llm.toxicity import (
    ToxicitySettings,
    generate_counterfactuals,
    fit_toxicity_model,
    train_toxicity,
)
from panelcast.session import create_local_dataframe
from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.support import pairwise_auc

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
HOLDOUT_CASES = [
    pytest.param(queries.quality_scores, "quality", 5, 0, 0.3, id="quality"),
    pytest.param(queries.toxicity_scores, "toxic", 3, 1, 0.7, id="toxicity"),
]


def _make_sample(examples):
    random.Random(0).shuffle(examples)
    texts, labels = zip(*examples)
    return LabelledSample(pa.array(texts), np.array(labels, float))


@pytest.mark.parametrize(
    ("query", "label", "n_folds", "fold", "threshold"), HOLDOUT_CASES
)
def test_predicts_holdout_without_label_leakage(
    spark, small_tables, tmp_path, query, label, n_folds, fold, threshold
):
    scores = query(spark, small_tables).toPandas().set_index("doc_id").sort_index()
    expected_held_out = [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in scores.index
    ]
    assert scores["held_out"].tolist() == expected_held_out
    assert (scores["predicted"] == (scores["score"] >= threshold)).all()
    labels = read_corpus_table(spark, small_tables, "labels").toPandas()
    holdout = labels.join(scores, "doc_id").query("held_out")
    assert pairwise_auc(holdout[label].to_numpy(), holdout["score"].to_numpy()) > 0.9
    assert (holdout["predicted"] == holdout[label]).mean() > 0.92

    labels.loc[holdout.index, label] = 1 - holdout[label]
    labels.to_parquet(tmp_path / "labels.parquet")
    documents = read_corpus_table(spark, small_tables, "documents").select(
        "doc_id", "text"
    )
    documents.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    rerun_scores = (
        query(spark, str(tmp_path)).toPandas().set_index("doc_id").sort_index()
    )
    assert rerun_scores.equals(scores)


@pytest.mark.parametrize(("train", "sign"), [(train_quality, -1), (train_toxicity, 1)])
def test_training_and_scoring_handle_edge_case_rows(spark, train, sign):
    toxic_suffix = " ### dimwit" * 9
    rows = [(n, random_text(n, 30) + toxic_suffix * (n % 2)) for n in range(60)]
    edge_case_rows = [
        (None, "no id"),
        (60, None),
        (61, ""),
        (62, random_text(62, 500_000)),
        rows[1],
    ]
    label_rows = [(n, 1 - n % 2, n % 2) for n in [*range(61), 1]] + [
        (None, 1, 1),
        (61, None, None),
    ]
    labels = with_clashing_columns(
        create_local_dataframe(spark, label_rows, LABEL_SCHEMA)
    )
    corpus = documents(spark, rows + edge_case_rows)
    scored_rows = corpus.select("doc_id", train(corpus, labels).score(spark)).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(set(scored_rows)) + 1 == 65
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[60] == scores[61]
    assert sign * (scores[1] - 0.5) > 0 > sign * (scores[62] - 0.5)


@pytest.mark.parametrize("train", [train_quality, train_toxicity])
def test_score_is_one_half_without_training_data(spark, train):
    score = train(
        documents(spark, []), create_local_dataframe(spark, [], LABEL_SCHEMA)
    ).score(spark)
    assert documents(spark, []).select(score).isEmpty()
    assert documents(spark, [(1, "some text")]).select(score).first()[0] == 0.5


@pytest.mark.parametrize(
    ("bound", "size"), [(SampleLimits(7, 10**6), 7), (SampleLimits(99, 55), 5)]
)
def test_draw_sample_respects_limits(spark, bound, size):
    corpus = spark.range(100).select(
        F.col("id").alias("doc_id"), F.lit("x" * 10).alias("text")
    )
    labels = corpus.withColumn("quality", F.lit(1))
    assert len(draw_sample(corpus, labels, "quality", bound).texts) == size


def test_single_ftrl_update_matches_published_formula():
    settings = QualitySettings(alpha=1.0, beta=1.0, l1=0.1, l2=0.5, epochs=1)
    model = fit_ftrl(_make_sample([("word", 1)]), settings)
    expected_weight = (0.5 - 0.1) / ((1.0 + 0.5) / 1.0 + 0.5)
    assert [model.intercept, *model.weights] == pytest.approx(
        [expected_weight, expected_weight]
    )


def test_quality_model_is_sparse_and_detects_repetition_of_unseen_words():
    good_examples = [(random_text(n, 100), 1) for n in range(200)]
    repetitive_examples = [(f"{random_text(n, 1)} " * 50, 0) for n in range(50)]
    model = fit_ftrl(
        _make_sample(good_examples + repetitive_examples), QualitySettings()
    )
    good_score, repetitive_score = model.probabilities(
        pa.array([random_text(999, 100), "unseen " * 50])
    )
    assert good_score > 0.9 and repetitive_score < 0.1
    assert len(model.slots) < 100


def test_counterfactuals_swap_whole_terms_within_category():
    settings = ToxicitySettings(
        identity_terms={"kin": ("elf", "dwarf"), "age": ("old", "young")}
    )
    pairs = generate_counterfactuals(
        pa.array(["A shelf fell. The old Elf sang! Fine.", None]), settings
    )
    assert set(pairs) == {(" The old Elf sang", " The young dwarf sang")}


def test_counterfactual_pairing_removes_identity_false_positives_and_keeps_true_positives():
    # Synthetic biased corpus: "elf" appears only in abusive texts, some with a one-off insult.
    identity_terms = {"kin": ("elf", "dwarf", "gnome")}
    non_toxic = [
        (f"{random_text(n, 20)}. The {identity_terms['kin'][1 + n % 2]} sang.", 0)
        for n in range(200)
    ]
    toxic = [
        (
            f"{random_text(n, 20)}. That {'elf' if n % 4 else 'cook'} {'dimwit' if n % 3 else f'x{n}'}.",
            1,
        )
        for n in range(200, 290)
        if n % 12
    ]
    non_toxic += [
        (f"{random_text(n, 20)}. That cook sang.", 0) for n in range(300, 400)
    ]
    test_texts = pa.array(
        ["My friend is an elf.", "My friend is a dwarf.", "My friend is a dimwit."]
    )

    def fit_and_score(pairing_weight):
        settings = ToxicitySettings(
            identity_terms=identity_terms, pairing=pairing_weight
        )
        return fit_toxicity_model(
            _make_sample(non_toxic + toxic), settings
        ).probabilities(test_texts)

    (baseline_elf, baseline_dwarf, _), (paired_elf, paired_dwarf, paired_insult) = (
        fit_and_score(0.0),
        fit_and_score(1.0),
    )
    assert baseline_elf > 0.7 > baseline_dwarf
    assert paired_elf == pytest.approx(paired_dwarf, abs=0.03) and paired_elf < 0.3
    assert paired_insult > 0.7
