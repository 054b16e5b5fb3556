"""Tests for tokenization and sequence packing, using round trips and brute-force search."""

import json
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adweave.llm.packing import (
    SequenceLayout,
    WindowPacker,
    DocumentChunk,
    pack_documents,
    explode_chunks,
)
from adweave.llm.token_ids import TokenEncoder, read_tokenizer
from tests.llm.build import EDGE_CASE_TEXTS, documents, generate_text

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003\u3000\u1680'.,-1é書ßΩ\U0001f600\u0301",
    " ",
    "  ",
]
TEXT_FRAGMENTS += [
    *"×÷ÿ\0\x7f",
    "the",
    "Ab",
    "'s",
    "'ll",
    "'r",
    "e",
    "<|endoftext|>",
    ".\n",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(read_tokenizer())


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def get_packed_lengths(sizes, layout):
    packer = WindowPacker(layout)
    docs = [DocumentChunk(n, size, 0, np.ones(size)) for n, size in enumerate(sizes)]
    emitted = [window for doc in docs for window in packer.add(doc)]
    return [
        [len(chunk.ids) for chunk in window] for window in [*emitted, *packer.finish()]
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=1_000)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
def test_word_cache_does_not_change_token_ids(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == list(map(plain_ids, texts))


def test_other_tokenizers_fall_back_to_full_text_encoding(plain_ids):
    lowercase_config = json.loads(read_tokenizer()) | {
        "normalizer": {"type": "Lowercase"}
    }
    actual = encode_texts(TokenEncoder(json.dumps(lowercase_config)), ["Two WORDS", ""])
    assert actual == [plain_ids("two words"), []]


def test_best_level_minimizes_sum_of_squares():
    rng = random.Random(0)
    packer = WindowPacker(SequenceLayout(window=20))

    def compute_placement_cost(level, size):
        counts = packer.counts.copy()
        counts[[level, level + size]] += [-1, 1]
        return (counts[1:20] ** 2).sum()

    for size in rng.choices([3, 4, 7, 11, 12, 19, 20], k=2_000):
        candidates = [
            level for level in range(21 - size) if not level or packer.counts[level]
        ]
        expected = min(
            candidates, key=lambda level: (compute_placement_cost(level, size), -level)
        )
        assert packer.best_level(size) == expected
        list(packer.add(DocumentChunk(0, size, 0, np.ones(size))))


def test_padding_grows_sublinearly_without_splitting_documents():
    padding_ratios = {}
    for count in (2_000, 32_000):
        sizes = random.Random(0).choices(range(1, 900), k=count)
        windows = get_packed_lengths(sizes, SequenceLayout(min_gap=1_024))
        assert sorted(size for window in windows for size in window) == sorted(sizes)
        padding_ratios[count] = 1 - sum(sizes) / (1_024 * len(windows))
    assert padding_ratios[32_000] < min(0.02, padding_ratios[2_000] / 4)


def test_splits_documents_to_fill_gaps_when_none_fit_together():
    windows = get_packed_lengths([600] * 1_000, SequenceLayout(max_open=100))
    assert sum(map(sum, windows)) == 600_000 and max(map(sum, windows)) == 1_024
    assert len(windows) == 10 * 59


def test_pack_documents_round_trip(spark, plain_ids):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, n * n) for n in range(60))]
    sequences_df = pack_documents(
        documents(spark, texts, ids=[None, *range(1, len(texts))])
    )
    chunks = explode_chunks(sequences_df).collect()

    tokens_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(tokens_by_doc[chunk.doc_id or 0])
        tokens_by_doc[chunk.doc_id or 0] += np.frombuffer(chunk.ids, "<u4").tolist()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        assert chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id or 0])
        sequence_lengths[chunk.sequence_id] += chunk.length

    assert tokens_by_doc == {n: [*plain_ids(text), 0] for n, text in enumerate(texts)}
    assert max(sequence_lengths.values()) == 1_024 and sum(
        sequence_lengths.values()
    ) > 0.98 * 1_024 * len(sequence_lengths)


@pytest.mark.parametrize(
    ("copies", "expected"), [(0, []), (2, [(4, 4)]), (3, [(6, 1_024)])]
)
def test_packs_duplicate_rows_and_pads_unless_length_is_power_of_two(
    spark, copies, expected
):
    sequences_df = pack_documents(
        documents(spark, ["a"] * copies, ids=[7] * copies, partitions=1)
    )
    assert [
        (row.n_tokens, len(row.ids) // 4) for row in sequences_df.collect()
    ] == expected
