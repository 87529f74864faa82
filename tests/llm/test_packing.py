"""Test that sequence packing emits every token exactly once, within all limits and with little padding."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lateflow.llm import queries, tokenizing
from lateflow.llm.packing import (
    SequenceLimits,
    build_conversation_examples,
    fill_sequences,
    pack_documents,
    pack_examples,
)
from tests.builders import make_dataframe
from tests.llm.corpus import make_documents, make_text, read_table_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's İ ΑΣ é ́a\xa0b\x1cc <|endoftext|>x 12.5 🏙",
    "a" * 3000,
    make_text(1, 4000),
]
EXAMPLE_SCHEMA = "example_id long, ids binary, loss_mask binary, length string"


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_file()))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        queries.END_ID,
    ]


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def collect_validated_sequences(segments: list, limits: SequenceLimits) -> list[list]:
    """Group segments by sequence, asserting that each sequence is contiguous and within the limits."""
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        *offsets, n_tokens = accumulate(
            (segment.length for segment in sequence), initial=0
        )
        assert (
            offsets == [segment.offset for segment in sequence]
            and n_tokens <= limits.tokens
            and len(sequence) <= limits.segments
        )
        assert (
            sum(segment.asDict().get("loss_tokens", 0) for segment in sequence)
            <= limits.loss_tokens
        )
    return list(sequences.values())


@pytest.mark.parametrize("file_name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_when_cache_is_full(file_name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 500)
    tokenizer_json = (
        queries.tokenizer_file().with_name(file_name).read_text(encoding="utf-8")
    )
    encoder = tokenizing.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab'stI .,|<>1é̸́=\n ", k=30)) for _ in range(500)
    ]
    for texts in (EDGE_CASE_TEXTS, [], [None], random_texts, EDGE_CASE_TEXTS):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_dot_product_heuristic_pairs_segments_with_complementary_demands():
    # Packing by length alone would leave the two short segments, which together exceed the loss token limit.
    demands = np.array([(50, 1, 5), (50, 1, 5), (45, 1, 45), (45, 1, 45)], float).T
    assert sorted(map(sorted, fill_sequences(demands, np.array([100.0, 4, 50])))) == [
        [0, 2],
        [1, 3],
    ]


def test_packing_preserves_all_tokens_of_edge_case_and_duplicate_rows(spark, encode):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (9, "twice"), (9, "twice")]
    limits = SequenceLimits(64, 4, 64)
    segments = pack_documents(
        make_documents(spark, rows),
        queries.tokenizer_file(),
        queries.END_ID,
        limits,
        16,
    ).collect()
    collect_validated_sequences(segments, limits)
    expected = Counter(
        (doc_id, len(ids), start, as_bytes(ids[start : start + 64]))
        for doc_id, ids in ((doc_id, encode(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    )
    assert (
        Counter(
            (s.example_id, s.example_tokens, s.start, bytes(s.ids)) for s in segments
        )
        == expected
    )


def test_packing_respects_all_limits_with_near_optimal_sequence_count(spark):
    rng = random.Random(2)
    limits = SequenceLimits(512, 6, 200)
    rows = []
    for n in range(900):
        prompt_length = rng.randrange(1, 130)
        answer_length = rng.choice([rng.randrange(1, 90)] * 99 + [450])
        mask = b"\0" * prompt_length + b"\1" * answer_length
        rows.append(
            {"example_id": n, "ids": as_bytes(range(len(mask))), "loss_mask": mask}
        )
    segments = pack_examples(
        make_dataframe(spark, rows, EXAMPLE_SCHEMA).coalesce(1), limits, 400
    ).collect()
    for row in rows:
        example_segments = sorted(
            (s for s in segments if s.example_id == row["example_id"]),
            key=lambda s: s.start,
        )
        assert all(
            b"".join(s[name] for s in example_segments) == row[name]
            for name in ("ids", "loss_mask")
        )
        assert len(example_segments) == 1 or sum(row["loss_mask"]) > limits.loss_tokens
    lower_bound = max(
        sum(s.length for s in segments) / 512,
        len(segments) / 6,
        sum(sum(s.loss_mask) for s in segments) / 200,
    )
    assert len(collect_validated_sequences(segments, limits)) < 1.15 * lower_bound


def test_skips_empty_examples_and_zero_pads_short_loss_mask(spark):
    rows = [
        {"example_id": 1},
        {"example_id": 2, "ids": b""},
        {"ids": as_bytes([5, 6, 7]), "loss_mask": b"\1"},
    ]
    (segment,) = pack_examples(make_dataframe(spark, rows, EXAMPLE_SCHEMA)).collect()
    assert (
        segment.example_id,
        segment.length,
        segment.loss_tokens,
        segment.loss_mask,
    ) == (None, 3, 1, b"\1\0\0")
    assert (
        pack_documents(
            make_documents(spark, []), queries.tokenizer_file(), queries.END_ID
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        SequenceLimits(segments=0)


def test_loss_mask_includes_only_assistant_turns(spark, encode):
    # These chat turns are synthetic test data.
    turns = [
        (1, 1, "assistant", "fine"),
        (1, 0, "user", "how so"),
        (1, 0, "user", "how so"),
        (1, 2, None, None),
    ]
    turns_df = spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    )
    examples = build_conversation_examples(
        turns_df, queries.tokenizer_file(), queries.END_ID, turns_per_example=2
    ).collect()
    assert {(bytes(example.ids), bytes(example.loss_mask)) for example in examples} == {
        (as_bytes(encode("how so") + encode("fine")), b"\0\0\0\1\1"),
        (as_bytes(encode(None)), b"\0"),
    }


def test_packs_entire_sample_corpus_with_little_padding(spark, sample_data, encode):
    segments = queries.packed_documents(spark, sample_data).collect()
    ids_by_doc = {
        row["doc_id"]: encode(row["text"])
        for row in read_table_rows(sample_data, "documents")
    }
    assert sorted(
        (s.doc_id, s.start, s.length, s.ids_crc32, s.doc_tokens) for s in segments
    ) == sorted(
        (
            doc_id,
            start,
            len(ids[start : start + 4096]),
            zlib.crc32(as_bytes(ids[start : start + 4096])),
            len(ids),
        )
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids), 4096)
    )
    assert sum(map(len, ids_by_doc.values())) > 0.97 * 4096 * len(
        collect_validated_sequences(segments, SequenceLimits())
    )


def test_packs_sample_conversations_within_limits(spark, small_data, encode):
    segments = queries.packed_conversations(spark, small_data).collect()
    turns = read_table_rows(small_data, "conversations")
    collect_validated_sequences(segments, queries.CONVERSATION_LIMITS)
    assert sum(s.length for s in segments) == sum(
        len(encode(turn["text"])) for turn in turns
    )
    assert sum(s.loss_tokens for s in segments) == sum(
        len(encode(t["text"])) for t in turns if t["role"] == "assistant"
    )
