import os
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from galeray.llm import packing, queries
from galeray.llm.packing import (
    Piece,
    pack_sequences,
    solve_subset_sum,
    pack_documents,
    build_padded_sequences,
)
from galeray.llm.tokens import TextEncoder
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, read_sample_rows

WORD_FILE, BYTE_FILE = (
    f"{os.environ['TOKENIZER_DIR']}/{name}"
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
WORD_TOKENIZER = Tokenizer.from_file(WORD_FILE)
BYTE_TOKENIZER = Tokenizer.from_file(BYTE_FILE)


def encode_with_eos(text):
    return [*WORD_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def check_sequence_lengths(pieces):
    """Assert that each sequence's pieces are contiguous and return the token count per sequence."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda p: p.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    return token_counts


@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=4),
    st.integers(0, 60),
)
def test_subset_sum_maximizes_total_within_capacity(length_counts, capacity):
    totals = (
        np.dot(list(length_counts), counts)
        for counts in product(*(range(count + 1) for count in length_counts.values()))
    )
    selected = solve_subset_sum(length_counts.items(), capacity)
    assert sum(selected.elements()) == max(
        total for total in totals if total <= capacity
    )
    assert selected <= Counter(length_counts)


def packed_lengths_by_window(lengths, window_size, max_slack):
    documents = (
        Piece(doc_id, 0, length, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    )
    return [
        [piece.length for piece in pieces]
        for pieces in pack_sequences(documents, window_size, max_slack)
    ]


def test_packs_exactly_where_first_fit_needs_an_extra_window():
    assert sorted(
        map(sorted, packed_lengths_by_window([5, 4, 4, 3, 2, 2], 10, 10))
    ) == [[2, 3, 5], [2, 4, 4]]


def test_splits_equal_length_documents_to_avoid_excess_padding(monkeypatch):
    monkeypatch.setattr(packing, "POOL_TOKENS", 500)
    totals = [sum(lengths) for lengths in packed_lengths_by_window([53] * 99, 100, 2)]
    assert sum(totals) == 53 * 99
    assert all(98 <= total <= 100 for total in totals[:-1])


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [" ", "\n", "'s", "Σ", "\N{COMBINING CARON}", "<|endoftext|>", ".", "!,"]
)
LATIN_WORDS = st.text(st.characters(max_codepoint=255, categories=["L"]), max_size=6)


@settings(deadline=None)
@given(st.lists(st.lists(st.text(max_size=6) | LATIN_WORDS | EDGE_CASE_FRAGMENTS)))
def test_per_word_encoding_matches_full_text_encoding(fragment_lists):
    texts = ["", *map("".join, fragment_lists)]
    for tokenizer in (WORD_TOKENIZER, BYTE_TOKENIZER):
        ids, offsets = TextEncoder(tokenizer, {}).encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_per_word_encoding_requires_tokenizer_that_drops_whitespace():
    assert TextEncoder(WORD_TOKENIZER, {}).by_word
    assert not TextEncoder(BYTE_TOKENIZER, {}).by_word


def test_edge_case_rows_round_trip_through_padded_sequences(spark):
    packed_df = pack_documents(make_corpus(spark, EDGE_CASE_ROWS), WORD_FILE, 128, 1)
    sequences = {
        row.sequence_id: row for row in build_padded_sequences(packed_df, 128).collect()
    }
    # This second action recomputes the pieces, so their placement must be deterministic.
    pieces, actual = packed_df.collect(), Counter()
    for piece in pieces:
        ids = np.frombuffer(sequences[piece.sequence_id].token_ids, "<u4")
        assert len(ids) == 128
        indexed_tokens = enumerate(
            ids[piece.offset : piece.offset + piece.length].tolist(), piece.start
        )
        actual.update((piece.doc_id, *pair) for pair in indexed_tokens)
    assert actual == Counter(
        (doc_id, *pair)
        for doc_id, text in EDGE_CASE_ROWS
        for pair in enumerate(encode_with_eos(text))
    )
    assert check_sequence_lengths(pieces) == {
        sequence_id: row.n_tokens for sequence_id, row in sequences.items()
    }


def test_empty_corpus_returns_no_pieces(spark):
    assert pack_documents(make_corpus(spark, []), WORD_FILE, 128, 1).isEmpty()


def test_query_packs_all_sample_tokens_with_bounded_padding(spark, sample):
    pieces = queries.packed_pieces(spark, sample).collect()
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda p: p.start):
        pieces_by_doc[piece.doc_id].append(piece)
    for doc_id, text in read_sample_rows(sample):
        ids = np.array(encode_with_eos(text), "<u4")
        start = 0
        for piece in pieces_by_doc[doc_id]:
            assert (piece.start, piece.doc_tokens) == (start, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[start : start + piece.length])
            start += piece.length
        assert start == len(ids)
    sequence_lengths = sorted(check_sequence_lengths(pieces).values())
    assert 2028 <= sequence_lengths[1] <= sequence_lengths[-1] <= 2048
