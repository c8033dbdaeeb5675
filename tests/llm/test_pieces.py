import hashlib
import random
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from galeray.llm import queries
from galeray.llm.pieces import (
    SPACE_MARK,
    BpeSegmenter,
    decode_documents,
    encode_documents,
    load_sentencepiece_model,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_random_text,
    read_sample_rows,
)
from tests.support import get_data_folder, to_sorted_tuples


@pytest.fixture(scope="module")
def model_file():
    return queries.tokenizer_path(queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model(model_file):
    return load_sentencepiece_model(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def reference_bpe_merge(text, scores):
    symbols = list(text)
    while (
        best_score := max(
            pair_scores := [scores.get(a + b, -inf) for a, b in pairwise(symbols)],
            default=-inf,
        )
    ) > -inf:
        index = pair_scores.index(best_score)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return symbols


@settings(deadline=None, derandomize=True, database=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(-4, 0), max_size=30
    ),
    st.text("aabbc"),
)
def test_backtracking_matches_reference_bpe_with_ties_and_unreachable_pieces(
    scores, text
):
    assert BpeSegmenter(scores).split(text * 3) == reference_bpe_merge(text * 3, scores)


def test_token_ids_and_round_trips_match_sentencepiece(spark, model, library):
    rng = random.Random(1)
    fragments = [*model.ids, *" " * 3000, *"\n\t\x00🜁\U0010ffff", SPACE_MARK]
    texts = [
        *("".join(rng.choices(fragments, k=rng.randrange(1, 60))) for _ in range(1500)),
        *(f"{' ' * num_spaces}x{' ' * num_spaces}" for num_spaces in range(50)),
        *(
            " ",
            SPACE_MARK,
            f"a{SPACE_MARK} b",
            "<s> </s><unk><0x41>",
            "\N{REPLACEMENT CHARACTER}",
            "=" * 9999,
        ),
        make_random_text(7, 2000) * 200,
    ]
    rows = [*enumerate(texts, start=2000), *EDGE_CASE_ROWS]
    ids = library.encode([text or "" for _, text in rows], add_bos=True, add_eos=True)
    expected = (
        (doc_id, packed(token_ids), library.decode(token_ids))
        for (doc_id, _), token_ids in zip(rows, ids, strict=True)
    )
    assert to_sorted_tuples(
        decode_documents(encode_documents(make_corpus(spark, rows), model), model)
    ) == sort_rows(expected)


def test_bos_and_eos_are_optional_and_invalid_utf8_is_replaced(spark, model, library):
    docs_df = spark.sql(
        "VALUES (1, ''), (2, 'Hi you'), (3, string(X'61FF')) AS docs (doc_id, text)"
    )
    expected = enumerate(
        map(packed, library.encode(["", "Hi you", "a\N{REPLACEMENT CHARACTER}"])),
        start=1,
    )
    assert to_sorted_tuples(encode_documents(docs_df, model, with_ends=False)) == list(
        expected
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(2)
    id_pool = [
        0,
        1,
        2,
        *map(model.ids.get, (" ", "  ", " the")),
        *(model.byte_ids[byte] for byte in " é€🜁".encode()),
    ]
    sequences = [rng.choices(id_pool, k=rng.randrange(7)) for _ in range(3000)]
    encoded_df = make_corpus(
        spark,
        [*enumerate(map(packed, sequences)), (None, None)],
        "doc_id long, token_ids binary",
    )
    expected = (
        (doc_id, library.decode(ids) if ids else "")
        for doc_id, ids in enumerate(sequences)
    )
    assert to_sorted_tuples(decode_documents(encoded_df, model), "doc_id", "text") == [
        (None, ""),
        *expected,
    ]


def test_empty_corpus_returns_no_rows(spark, model):
    assert decode_documents(
        encode_documents(make_corpus(spark, []), model), model
    ).isEmpty()


@pytest.mark.parametrize(
    ("part", "setting"),
    [("trainer_spec", "model_type"), ("normalizer_spec", "remove_extra_whitespaces")],
)
def test_rejects_unsupported_model(model_file, tmp_path, part, setting):
    unsupported_model = ModelProto.FromString(Path(model_file).read_bytes())
    setattr(getattr(unsupported_model, part), setting, 1)
    (tmp_path / "other.model").write_bytes(unsupported_model.SerializeToString())
    with pytest.raises(ValueError, match="other.model"):
        load_sentencepiece_model(tmp_path / "other.model")


def test_query_token_counts_and_hashes_match_sentencepiece(spark, library):
    def compute_count_and_hashes(text):
        ids = library.encode(text, add_bos=True, add_eos=True)
        return len(ids), *(
            hashlib.sha256(data).hexdigest()
            for data in (packed(ids), library.decode(ids).encode())
        )

    folder = get_data_folder("sf0.01")
    expected = sorted(
        (doc_id, *compute_count_and_hashes(text))
        for doc_id, text in read_sample_rows(folder)
    )
    assert to_sorted_tuples(queries.piece_round_trips(spark, folder)) == expected
