import os
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import tokens
from tallyhouse.llm.packing import (
    AttentionCostModel,
    assemble_sequences,
    pack_documents,
    place_by_cost,
)
from tallyhouse.llm.recipe import tokenizer_file
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import explain_plan

# Text fragments that affect word boundaries.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\u200b.,'<aZ7é€😀",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "the",
    "...",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(Path(tokenizer_file()).read_text(encoding="utf-8"))


def encode_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=20),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert encode_texts(encoder, texts) == [
        encode_reference(tokenizer, text) for text in texts
    ]


def test_encoding_matches_reference_for_alphabetic_unicode_blocks(encoder, tokenizer):
    texts = [f"{chr(code_point)}a b{chr(code_point)}s" for code_point in range(0x600)]
    assert encode_texts(encoder, texts) == [
        encode_reference(tokenizer, text) for text in texts
    ]


def test_word_cache_eviction_does_not_change_encoding(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 100)
    for seed in range(3):
        text = generate_text(Random(seed), 200)
        assert encode_texts(encoder, [text]) == [encode_reference(tokenizer, text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    word_tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encode_texts(tokens.Encoder(tokenizer_json), texts) == [
        encode_reference(word_tokenizer, text) for text in texts
    ]


def pack_brute_force(sizes, capacity, cost_model):
    pending = [(size, doc_index, 0) for doc_index, size in enumerate(sizes)]
    free_space = [capacity] * -(-sum(sizes) // capacity)
    sequence_costs = [0.0] * len(free_space)
    while pending:
        size, doc_index, start = longest = min(
            pending, key=lambda item: (-item[0], item[1])
        )
        pending.remove(longest)
        candidates = [
            sequence_id
            for sequence_id, free in enumerate(free_space)
            if free >= min(size, max(free_space))
        ]
        sequence_id = min(candidates, key=sequence_costs.__getitem__)
        length = min(size, free_space[sequence_id])
        yield doc_index, start, length, sequence_id, capacity - free_space[sequence_id]
        free_space[sequence_id] -= length
        sequence_costs[sequence_id] += cost_model.of(length)
        pending += [(size - length, doc_index, start + length)] * (length < size)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70), max_size=40), st.integers(1, 32))
def test_assigns_each_document_to_lowest_cost_sequence_with_capacity(sizes, capacity):
    cost_model = AttentionCostModel(1, 0.25)
    assert list(place_by_cost(sizes, capacity, cost_model)) == list(
        pack_brute_force(sizes, capacity, cost_model)
    )


def test_quadratic_cost_term_changes_placement():
    def get_last_sequence_id(cost_model):
        return list(place_by_cost([60, 35, 30, 10], 100, cost_model))[-1][3]

    assert get_last_sequence_id(AttentionCostModel(1, 0)) == 0
    assert get_last_sequence_id(AttentionCostModel(1, 0.1)) == 1


def test_packs_every_token_exactly_once_without_gaps(spark, tokenizer):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, rng.randrange(1, 90)) for _ in range(200)),
    ] * 2
    df = with_conflicting_columns(documents(spark, texts)).repartition(3)
    chunks_df = pack_documents(df, tokenizer_file(), capacity=128, pool_bytes=20_000)

    tokens_by_doc = defaultdict(list)
    chunks_by_sequence = defaultdict(list)
    for chunk in chunks_df.orderBy("start").collect():
        assert chunk.start == len(
            tokens_by_doc[chunk.doc_id]
        ) and 4 * chunk.length == len(chunk.token_ids)
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.token_ids, "<u4").tolist()
        chunks_by_sequence[chunk.sequence_id].append(chunk)
    assert tokens_by_doc == {
        doc_id: [*encode_reference(tokenizer, text), 0]
        for doc_id, text in enumerate(texts)
    }
    assert sum(map(len, tokens_by_doc.values())) > 0.99 * 128 * len(chunks_by_sequence)

    for sequence in assemble_sequences(chunks_df, 128, padding_id=7).collect():
        chunks = sorted(
            chunks_by_sequence.pop(sequence.sequence_id), key=lambda chunk: chunk.offset
        )
        assert [chunk.offset for chunk in chunks] == [
            sum(sequence.lengths[:i]) for i in range(len(chunks))
        ]
        assert all(
            chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id]) for chunk in chunks
        )
        padding = b"\7\0\0\0" * (128 - sum(sequence.lengths))
        assert (
            sequence.token_ids
            == b"".join(chunk.token_ids for chunk in chunks) + padding
        )
    assert not chunks_by_sequence


def test_packs_documents_with_null_or_duplicate_ids(spark):
    df = table(
        spark,
        [(None, "a"), ("x", "a b"), ("x", "a b"), (None, None)],
        "doc_id string, text string",
    )
    chunks_df = pack_documents(df, tokenizer_file()).select("doc_id", "length")
    assert_same_rows(chunks_df, [(None, 2), ("x", 3), ("x", 3), (None, 1)])


def test_packing_is_independent_of_row_order(spark):
    df = documents(
        spark, [generate_text(Random(seed), 20) for seed in range(50)]
    ).coalesce(1)
    sorted_dfs = (df.sortWithinPartitions(key).limit(50) for key in ("doc_id", "text"))
    assert_same_rows(
        *(
            pack_documents(sorted_df, tokenizer_file(), capacity=64, pool_bytes=1000)
            for sorted_df in sorted_dfs
        )
    )


def test_packing_handles_empty_input_and_does_not_shuffle(spark):
    assert pack_documents(documents(spark, []), tokenizer_file()).count() == 0
    assert "Exchange" not in explain_plan(
        pack_documents(documents(spark, ["a"]), tokenizer_file())
    )
