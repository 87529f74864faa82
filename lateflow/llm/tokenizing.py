"""Token ids from a ``tokenizers`` vocabulary file, with a word-level cache to avoid encoding every text in full."""

import os
import string
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lateflow.llm.arrays import to_list_array
from lateflow.llm.words import expand_words

_REMEMBERED_WORDS = 1_000_000
_ENCODE_BATCH_SIZE = 256
_WHITESPACE_PROBE = " It's  two\nwords,\t3 ways . "
_PLAIN_PROBES = ["the", string.ascii_lowercase]


class Encoder:
    """Encodes texts to exactly the tokenizer's ids, without added special tokens, padding or truncation.

    A tokenizer that discards whitespace encodes each word independently, so token ids are cached for a
    bounded number of words. Any other tokenizer encodes whole texts.
    """

    def __init__(self, definition: str):
        # Spark gives a task one core. The tokenizer's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._by_word = self._encode_all([_WHITESPACE_PROBE]).values.equals(
            self._encode_all(_WHITESPACE_PROBE.split()).values
        )
        self._plain_words_pass = self._look_up(_PLAIN_PROBES).equals(
            self._encode_all(_PLAIN_PROBES)
        )
        self._words = pa.array([], pa.string())
        self._ids = self._encode_all([])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        if self._by_word:
            return expand_words(texts.cast(pa.string()), self._encode_words)
        return self._encode_all(texts.fill_null("").to_pylist())

    def _encode_words(self, distinct: pa.Array) -> pa.ListArray:
        # Build the hash table from the block's words (the smaller side) and probe it with the cached words.
        block_indices = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(block_indices >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[block_indices[cache_hits]] = cache_hits
        use_fast_path = (
            np.asarray(pc.match_substring_regex(distinct, "^[a-z]+$"))
            & self._plain_words_pass
        )
        words, ids = [self._words], [self._ids]
        for mask, encode in (
            (use_fast_path, self._look_up),
            (~use_fast_path, self._encode_all),
        ):
            cache_misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[cache_misses] = sum(map(len, words)) + np.arange(
                len(cache_misses)
            )
            words.append(distinct.take(cache_misses))
            ids.append(encode(words[-1].to_numpy(zero_copy_only=False).tolist()))
        ids = pa.concat_arrays(ids)
        # Frequent words appear early, so a full cache never evicts entries.
        self._words, self._ids = (
            pa.concat_arrays(words)[:_REMEMBERED_WORDS],
            ids[:_REMEMBERED_WORDS],
        )
        return ids.take(cache_indices)

    def _look_up(self, plain_words: list[str]) -> pa.ListArray:
        """Tokenize a-z words directly. They need no normalisation or pre-tokenization (two thirds of the cost)."""
        tokenize = self._tokenizer.model.tokenize
        return _to_token_id_lists(
            [token.id for token in tokenize(word)] for word in plain_words
        )

    def _encode_all(self, texts: list[str]) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        return _to_token_id_lists(
            encoding.ids
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
            for encoding in encode(
                texts[start : start + _ENCODE_BATCH_SIZE], add_special_tokens=False
            )
        )


def _to_token_id_lists(rows: Iterable[list[int]]) -> pa.ListArray:
    ids, offsets = array("I"), [0]
    for row in rows:
        ids.fromlist(row)
        offsets.append(len(ids))
    return to_list_array(np.array(ids, np.uint32), offsets)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | Path
) -> Callable[[], Encoder]:
    """Return a function that a task calls to get its Python worker's :class:`Encoder`.

    The file is read on the driver and broadcast, so executors need no local copy. The encoder is stored
    in the worker's copy of the broadcast value, so its word cache is reused across tasks.
    """
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        worker_state = tokenizer_broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder
