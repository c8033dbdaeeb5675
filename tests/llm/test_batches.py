import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from galeray.llm.batches import hash_words
from tests.llm.corpora import split_words

TEXT_FRAGMENTS = [
    "a",
    "b",
    "\x00",
    "é",
    "abcdefgh",
    " ",
    "\t",
    "\r",
    "\x08",
    "\x0e",
    "\x1f",
]


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=8
    )
)
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashes, word_counts = hash_words(pa.array(["sliced off", *texts])[1:])
    words = [word for text in texts for word in split_words(text)]
    assert list(word_counts) == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )
