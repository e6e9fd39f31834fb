import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import decontamination, postings
from panelcast.llm.decontamination import (
    build_index,
    add_contamination_columns,
    drop_contaminated,
    find_matches,
)
from panelcast.llm.postings import Segment, Windows
from panelcast.llm.words import ALPHANUMERIC_RULE
from tests.llm.corpus import documents, sort_rows, random_text, collect_sorted_tuples

ITEM_SCHEMA = "item_id long, text string"
SHORT_TEXTS = st.lists(
    st.lists(st.sampled_from("aabcd"), max_size=14).map(" ".join), max_size=5
)


def _tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def _brute_force_matches(text, item, window_size, slop):
    """Return token positions covered by the shortest in-order match of any window at any start."""
    text_tokens = _tokenize(text)
    item_tokens = _tokenize(item)
    covered_positions = set()
    for window_start in range(
        max(len(item_tokens) - window_size + 1, bool(item_tokens))
    ):
        window = item_tokens[window_start : window_start + window_size]
        for start in (n for n, token in enumerate(text_tokens) if token == window[0]):
            remaining = list(window)
            for position, token in enumerate(
                text_tokens[start : start + len(window) + slop], start
            ):
                if (
                    remaining
                    and token == remaining[0]
                    and remaining.pop(0)
                    and not remaining
                ):
                    covered_positions.update(range(start, position + 1))
    return covered_positions


@settings(deadline=None, max_examples=300)
@given(
    SHORT_TEXTS,
    SHORT_TEXTS,
    st.integers(1, 5),
    st.integers(0, 3),
    st.sampled_from([3, 1000]),
)
def test_segment_search_matches_brute_force(
    texts, items, window_size, slop, max_candidates
):
    segment = Segment.of(ALPHANUMERIC_RULE.split(pa.array(texts, pa.string())))
    windows = Windows.of(
        ALPHANUMERIC_RULE.split(pa.array(items, pa.string())), window_size
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(postings, "MAX_CANDIDATES", max_candidates)
        spans = segment.search(windows, slop)
    assert sorted(
        (item_index, n) for item_index, start, end in spans.T for n in range(start, end)
    ) == sorted(
        (item_index, offset + n)
        for item_index, item in enumerate(items)
        for offset, text in zip(segment.doc_offsets, texts)
        for n in _brute_force_matches(text, item, window_size, slop)
    )


QUESTION = "What is the boiling point of water at sea level in degrees Celsius?"
ITEMS = [
    *[(2, QUESTION), (2, QUESTION), (10, "water at sea-level"), (11, "Été")],
    *[(12, None), (13, "?!"), (None, "clean")],
]
ROWS = [
    (1, f"Quiz: {QUESTION.upper()} Go."),
    (2, "what is the boiling point of water at sea"),
    (3, "level in degrees Celsius, clean, été"),
    (4, f"{random_text(0, 900_000)} water_at sea\nlevel"),
    *[(5, "Été Été"), (5, "Été Été"), (None, "Été"), (6, None), (7, "")],
]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    return build_index(
        documents(spark, ROWS), str(tmp_path_factory.mktemp("index") / "new")
    )


@pytest.mark.parametrize(
    ("block_bytes", "broadcast_blocks"), [(10**6, 1), (40, 9), (40, 0)]
)
def test_matches_edge_case_rows_regardless_of_benchmark_block_count(
    spark, index, monkeypatch, spread_out, block_bytes, broadcast_blocks
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BLOCKS", broadcast_blocks)
    matches = find_matches(
        index, documents(spark, ITEMS, ITEM_SCHEMA), block_bytes=block_bytes
    )
    assert collect_sorted_tuples(
        add_contamination_columns(matches), "doc_id", "n_words", "n_hit", "item_ids"
    ) == sort_rows(
        [
            *[
                (1, 15, 13, [2, 10]),
                (2, 9, 0, []),
                (3, 6, 0, []),
                (4, 900_004, 4, [10]),
            ],
            *[
                (5, 2, 2, [11]),
                (5, 2, 2, [11]),
                (None, 1, 1, [11]),
                (6, 0, 0, []),
                (7, 0, 0, []),
            ],
        ]
    )


def test_index_supports_proximity_queries(spark, index):
    items = documents(
        spark, [("q", "boiling point water level")], "item_id string, text string"
    )
    matches_by_slop = {
        slop: find_matches(index, items, slop=slop).filter("doc_id = 1")
        for slop in (2, 3)
    }
    assert matches_by_slop[2].first().matches == []
    assert matches_by_slop[3].first().matches == [(4, 11, "q")]


def test_drops_only_contaminated_documents(spark, index):
    corpus = documents(spark, ROWS)
    decontaminated = drop_contaminated(
        corpus, find_matches(index, documents(spark, ITEMS, ITEM_SCHEMA))
    )
    assert decontaminated.columns == corpus.columns
    assert collect_sorted_tuples(decontaminated, "doc_id") == [(2,), (3,), (6,), (7,)]


def test_empty_inputs_produce_no_matches(spark, index, tmp_path):
    matches = find_matches(index, documents(spark, [], ITEM_SCHEMA))
    assert collect_sorted_tuples(matches, "matches") == [([],)] * len(ROWS)
    empty_index = build_index(documents(spark, []), str(tmp_path / "new"))
    assert find_matches(empty_index, documents(spark, ITEMS, ITEM_SCHEMA)).isEmpty()
