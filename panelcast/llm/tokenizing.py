"""Encode full texts as token IDs using a Hugging Face ``tokenizers`` file."""

import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from panelcast.llm.arrays import from_binary_array, offsets_of, to_binary_array
from panelcast.llm.files import open_file
from panelcast.llm.tasks import make_text_udf
from panelcast.llm.words import WHITE_SPACE, WordRule

ID_TYPE = np.dtype("<u4")
MAX_CACHED_BYTES = 32 << 20
TEXTS_PER_CALL = 256

# For tokenizers that drop whitespace and never merge punctuation with a letter or digit. Lowercasing
# is left to the tokenizer, which applies it only after composing accents and matching special tokens.
WORDS_AND_ENDINGS = WordRule(WHITE_SPACE, openers=b"!#$%&*,.:;?", lower=False)
_PROBE = " One  WORD,\tthen\r\nit's 1.\x0bx!?\x0cEnd. "


class Encoder:
    """A loaded tokenizer with a size-bounded cache of token IDs per word."""

    def __init__(self, definition: str, end_id: int, word_rule: WordRule | None):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._word_rule = word_rule
        self._known = pa.schema(
            {"word": pa.large_binary(), "ids": pa.large_binary()}
        ).empty_table()
        self.largest_id = max(end_id, *self._tokenizer.get_vocab().values())
        expected = [
            *self._tokenizer.encode(_PROBE, add_special_tokens=False).ids,
            end_id,
        ]
        if self.encode(pa.array([_PROBE]))[0].tolist() != expected:
            raise ValueError(
                "this tokenizer does not split texts where the word rule does"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with ``end_id`` after each text, and text offsets."""
        if self._word_rule:
            words = self._word_rule.split(texts)
            ids_per_word = self._remembered_ids(words.vocabulary).take(words.ids)
            ids, word_offsets = from_binary_array(ids_per_word, ID_TYPE)
            offsets = word_offsets[words.offsets]
        else:
            ids, offsets = from_binary_array(self._ids(texts.fill_null("")), ID_TYPE)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _ids(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Encode texts independently, batched as pretokenized input to amortize call overhead."""
        raw_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        ids, counts = array("I"), []
        for start in range(0, len(raw_texts), TEXTS_PER_CALL):
            batch = [
                text.decode(errors="replace")
                for text in raw_texts[start : start + TEXTS_PER_CALL]
            ]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.fromlist(encoded.ids)
            counts += np.bincount(
                np.array(encoded.word_ids, int), minlength=len(batch)
            ).tolist()
        return to_binary_array(
            np.array(ids, ID_TYPE), offsets_of(np.array(counts, int))
        )

    def _remembered_ids(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the token IDs of distinct words, encoding only the cache misses.

        The cache is an Arrow table because a dict would use four times as much memory.
        """
        if self._known.get_total_buffer_size() > MAX_CACHED_BYTES:
            # Evict the newer half, since frequent words tend to be cached early.
            cached_batches = self._known.to_batches()
            self._known = pa.Table.from_batches(
                cached_batches[: len(cached_batches) // 2], self._known.schema
            )
        word_indices = pc.index_in(self._known["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.flatnonzero(np.bincount(hits, minlength=len(words)) == 0)
        new_entries = pa.table(
            {"word": words.take(misses), "ids": self._ids(words.take(misses))}
        )
        id_chunks = [
            *self._known["ids"].filter(word_indices.is_valid()).chunks,
            *new_entries["ids"].chunks,
        ]
        if len(new_entries):
            self._known = pa.concat_tables([self._known, new_entries])
        return pa.concat_arrays(id_chunks).take(np.argsort(np.append(hits, misses)))


@lru_cache(maxsize=1)
def _load_encoder(definition: str, end_id: int, word_rule: WordRule | None) -> Encoder:
    return Encoder(definition, end_id, word_rule)


@dataclass(frozen=True)
class Encoding:
    """Tokenization config: the tokenizer file at ``path`` and the ``end_id`` appended to each text.

    No other special tokens are added, and null or empty text encodes to just ``end_id``. If tokens
    never cross the word boundaries of a ``word_rule``, setting that rule produces the same IDs much
    faster, because each distinct word is encoded only once.
    """

    path: str
    end_id: int
    word_rule: WordRule | None = None

    def shared(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Broadcast the tokenizer file and return a getter that loads it once per Python process."""
        with open_file(self.path) as file:
            definition_broadcast = spark.sparkContext.broadcast(file.read().decode())
        return lambda: _load_encoder(
            definition_broadcast.value, self.end_id, self.word_rule
        )

    def count(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the token count of each text, including the end-of-text token."""
        get_encoder = self.shared(spark)

        def count_tokens(texts: pa.Array) -> pa.Array:
            return pa.array(np.diff(get_encoder().encode(texts)[1]))

        return make_text_udf(spark, count_tokens, "long")(text)
