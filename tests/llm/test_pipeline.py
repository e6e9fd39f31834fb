from collections import Counter

import pytest

import corpus_pipeline
from panelcast.session import create_local_dataframe
from tests.llm.corpus import documents, random_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
CLEAN = range(60)
JUNK = range(100, 130)
COPIES = (200, 201)
LEAK = 300
ROWS = [
    *[
        (n, random_text(n, 120), ["en", "de", None][n % 3], f"src{n % 20}")
        for n in CLEAN
    ],
    *[(n, random_text(n, 60).replace(" ", "### "), "en", "src0") for n in JUNK],
    (200, random_text(1, 120), "en", None),
    (201, random_text(1, 118), "en", "src0"),
    (300, f"{random_text(300, 80)} {random_text(-7000, 12)}", "en", "src0"),
    (2, random_text(2, 120), None, "src2"),
    (None, random_text(400, 120), None, None),
    (401, random_text(401, 450_000), "fr", "src9"),
    *[(402, None, "en", "src0"), (403, "", "en", "src0")],
]


def _write_tables(spark, data_dir, rows):
    labels = [
        (doc_id, int(doc_id not in JUNK))
        for doc_id in [*CLEAN[:40], *JUNK[:20], 402, 403]
    ]
    tables = {
        "documents": documents(spark, rows, DOCUMENT_SCHEMA),
        "labels": create_local_dataframe(spark, labels, "doc_id long, quality int"),
        "benchmark": create_local_dataframe(
            spark, [(1, random_text(-7000, 30))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture
def inputs(monkeypatch):
    """Record the doc_id counts and dtypes of each pipeline stage's input."""
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(spark, docs_df, *args):
            stage_inputs[name] = (
                Counter(row.doc_id for row in docs_df.select("doc_id").collect()),
                docs_df.dtypes,
            )
            return stage(spark, docs_df, *args)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    return stage_inputs


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, inputs):
    data_dir = _write_tables(spark, tmp_path, ROWS)
    output_dir = tmp_path / "tokens"
    packed_rows = (
        corpus_pipeline.run(spark, data_dir, str(output_dir)).orderBy("start").collect()
    )
    (raw, filtered, deduplicated, decontaminated, mixed), schemas = zip(
        *inputs.values()
    )
    assert all(dtypes == schemas[0] for dtypes in schemas)
    assert raw - filtered == Counter(JUNK)
    assert filtered - deduplicated == Counter([*COPIES, 2])
    assert deduplicated - decontaminated == Counter([LEAK])
    assert set(mixed) <= set(decontaminated) and max(mixed.values()) == 2
    assert Counter(row.doc_id for row in packed_rows) == mixed
    assert all(
        a.start + a.n_tokens == b.start for a, b in zip(packed_rows, packed_rows[1:])
    )
    assert list(output_dir.glob("*.ids"))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write_tables(spark, tmp_path, [])).isEmpty()
