import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.llm.tasks import text_slices
from panelcast.llm.words import ALPHANUMERIC_RULE, WHITESPACE_RULE

TEXTS = st.lists(
    st.none() | st.text("aZ9É\u00a0_. \t\n\x00\x1f😀", max_size=12), max_size=6
)


@pytest.mark.parametrize(
    ("rule", "word"),
    [(WHITESPACE_RULE, rb"[^ \t-\r]+"), (ALPHANUMERIC_RULE, rb"[0-9a-z\x80-\xff]+")],
)
@given(texts=TEXTS)
def test_word_splitting_matches_regex(rule, word, texts):
    words = rule.split(pa.array(["cut off", *texts], pa.string())[1:])
    flat_words = words.vocabulary.take(words.ids).to_pylist()
    words_per_text = [
        flat_words[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ]
    assert words_per_text == [
        re.findall(word, (text or "").encode().lower()) for text in texts
    ]


def test_text_slices_limit_batch_size_without_splitting_texts():
    texts = pa.array(["aaa", None, "b" * 50, "cc", "dd"])
    assert list(text_slices(texts, 10)) == [slice(0, 2), slice(2, 3), slice(3, 5)]
