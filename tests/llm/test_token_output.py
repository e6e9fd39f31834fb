import os
import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from panelcast.llm import queries, tokenizing
from panelcast.llm.files import create_file, open_file
from panelcast.llm.packed_file import (
    PackedReader,
    PackedWriter,
    bit_width,
    pack,
    unpack,
)
from panelcast.llm.settings import read_corpus_table, training_encoding
from panelcast.llm.token_output import read_tokens, write_tokens
from panelcast.llm.tokenizing import Encoding
from tests.llm.corpus import documents, random_text, collect_sorted_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's ΟΔΟΣ İstanbul e\u0301 \u0301x\u00a0y\u2003z\x1fq 😀 12,5 'S",
    "before<|endoftext|>after <|startoftext|>",
    "x" * 500,
    "J\u030c T\u0308 <|ENDOFTEXT|>",
    "a.'s b,…c! é. 3.5%, x?\u0301 A\u030a. «Q.» end.<|endoftext|>.",
    random_text(0, 450_000),
]


def _load_byte_level_encoding():
    return Encoding(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=50256
    )


def _expected_ids(encoding, texts):
    tokenizer = Tokenizer.from_file(encoding.path)
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*result.ids, encoding.end_id] for result in encoded]


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_matches_little_endian_integer_and_round_trips(width):
    ids = np.append(
        np.random.default_rng(width).integers(2**width, size=20), 2**width - 1
    )
    packed_int = sum(
        int(token_id) << position * width for position, token_id in enumerate(ids)
    )
    assert pack(ids, width) == packed_int.to_bytes(3 * width, "little")
    assert unpack(pack(ids, width), width).tolist() == [*ids, 0, 0, 0]


def test_bit_width_is_minimal_and_pack_rejects_overflow():
    assert [bit_width(max_id) for max_id in (0, 31_999, 65_535, 65_536)] == [
        1,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="15 bits"):
        pack(np.array([2**15]), 15)


def test_packed_reader_supports_random_access(tmp_path):
    ids = np.random.default_rng(0).integers(2**13, size=30)
    path = str(tmp_path / "some.ids")
    with create_file(path) as stream:
        writer = PackedWriter(stream, 13)
        writer.add_block(pa.array([None, 7]), ids[:11], np.array([0, 4, 11]))
        writer.add_block(pa.array([8]), ids[11:], np.array([0, 19]))
        writer.finish()
    with open_file(path) as file:
        reader = PackedReader(file)
        assert reader.doc_ids.to_pylist() == [None, 7, 8]
        assert reader.document(1).tolist() == ids[4:11].tolist()
        for start in range(31):
            for stop in range(start, 31):
                assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
        with pytest.raises(IndexError):
            reader.ids(0, 31)


def test_failed_write_leaves_no_file_and_reader_rejects_invalid_file(tmp_path):
    with pytest.raises(RuntimeError), create_file(str(tmp_path / "some.ids")) as stream:
        stream.write(b"half")
        raise RuntimeError("stopped on purpose")
    assert not list(tmp_path.iterdir())
    with pytest.raises(ValueError, match="not a complete file"):
        PackedReader(pa.BufferReader(b"half"))


def test_word_cache_overflow_does_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_CACHED_BYTES", 3000)
    encoder = training_encoding().shared(spark)()
    for seed in range(3):
        texts = [*EDGE_CASE_TEXTS[:-1], random_text(seed, 80, vocabulary=100)]
        ids, offsets = encoder.encode(pa.array(texts))
        ids_per_text = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert ids_per_text == _expected_ids(training_encoding(), texts)


def test_per_word_encoding_matches_reference_tokenizer_on_random_text(spark):
    fragments = [
        *"aJsT1é'.,!|<= \t\n\x0c\x1c\x85\u00a0\u030c\u0338Σ한😀",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(20_000)]
    ids, offsets = training_encoding().shared(spark)().encode(pa.array(texts))
    ids_per_text = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert ids_per_text == _expected_ids(training_encoding(), texts)


def test_whitespace_preserving_tokenizer_encodes_whole_texts(spark):
    ids, _ = (
        _load_byte_level_encoding()
        .shared(spark)()
        .encode(pa.array(EDGE_CASE_TEXTS[:-1]))
    )
    assert ids.tolist() == sum(
        _expected_ids(_load_byte_level_encoding(), EDGE_CASE_TEXTS[:-1]), []
    )
    with pytest.raises(ValueError, match="word rule"):
        replace(
            _load_byte_level_encoding(), word_rule=tokenizing.WORDS_AND_ENDINGS
        ).shared(spark)()


def test_edge_case_rows_round_trip_in_doc_id_order_across_files(
    spark, tmp_path, spread_out
):
    texts = [*EDGE_CASE_TEXTS, *[random_text(seed, 40) for seed in range(30)]]
    rows = [(None, "no id"), (-3, "twice"), (-3, "twice"), *enumerate(texts)]
    output_dir = str(tmp_path / "tokens")
    manifest_df = write_tokens(
        documents(spark, rows), output_dir, training_encoding(), file_bytes=1
    )
    assert manifest_df.count() > 4

    start, expected = 0, []
    for (doc_id, _), ids in zip(
        rows, _expected_ids(training_encoding(), [text for _, text in rows])
    ):
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert read_tokens(spark, output_dir).orderBy("start").collect() == expected
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, rows), output_dir, training_encoding())


def test_empty_input_writes_no_tokens(spark, tmp_path):
    assert write_tokens(
        documents(spark, []), str(tmp_path), training_encoding()
    ).isEmpty()
    assert read_tokens(spark, str(tmp_path)).isEmpty()


def test_packed_token_ids_checksums_match_reference_tokenizer(spark, tiny_tables):
    rows = (
        read_corpus_table(spark, tiny_tables, "documents").orderBy("doc_id").collect()
    )
    encoded = _expected_ids(training_encoding(), [row.text for row in rows])
    starts = np.cumsum([0, *map(len, encoded)])
    assert sorted(
        collect_sorted_tuples(queries.packed_token_ids(spark, tiny_tables))
    ) == [
        (row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, start, ids in zip(rows, starts, encoded)
    ]
