"""Encode batches of text as token ids using a `tokenizers` tokenizer file."""

import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from galeray.functions.arrays import lengths_to_offsets
from galeray.llm.batches import get_bytes_and_offsets, split_words

TOKEN_DTYPE = np.dtype("<u4")

# Maximum cache size and cached word length. These only affect speed; uncached words are re-encoded.
REMEMBERED_WORDS, LONGEST_REMEMBERED = 700_000, 24

# Nearly all words consist of Latin-1 letters, optionally followed by these punctuation marks.
_LETTERS, _MARKS = "".join(filter(str.isalpha, map(chr, range(256)))), ".,:;!?#$%&*"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_MARKS}]*)")
_PROBE_TEXT = f" One, two\n\tthree's  45 {_LETTERS}{_MARKS} {' '.join(f'x{mark}' for mark in _MARKS)} "


class TextEncoder:
    """Encodes text to the same ids as the tokenizer, without adding special tokens.

    If the tokenizer drops whitespace and keeps runs of letters together, it is run only on words missing
    from `cache`. Otherwise it is run on whole texts.
    """

    def __init__(self, tokenizer: Tokenizer, cache: dict[str, bytes]) -> None:
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._memo = cache
        added_token_patterns = (
            re.escape(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._has_added_token = re.compile(
            "|".join(added_token_patterns) or "(?!)"
        ).search
        self.by_word = bool(tokenizer.normalizer and tokenizer.pre_tokenizer)
        if self.by_word:
            self._spelling = {
                ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
            }
            self.by_word = self._whole(_PROBE_TEXT) == b"".join(
                map(self._new_word, _PROBE_TEXT.split())
            )

    def _as_the_model_sees(self, text: str) -> str:
        pieces = self._tokenizer.pre_tokenizer.pre_tokenize_str(
            self._tokenizer.normalizer.normalize_str(text)
        )
        return "".join(piece for piece, _ in pieces)

    def _whole(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _new_word(self, word: str) -> bytes:
        if not (match := _PLAIN_WORD.fullmatch(word)) or self._has_added_token(word):
            ids = self._whole(word)
        elif match[2]:
            ids = b"".join(
                [
                    self._memo.get(part) or self._new_word(part)
                    for part in match.groups()
                ]
            )
        else:
            # Call the model directly to avoid computing the offsets and masks of a full encoding.
            ids = array(
                "I",
                [token.id for token in self._tokenize(word.translate(self._spelling))],
            ).tobytes()
        if len(self._memo) < REMEMBERED_WORDS and len(word) <= LONGEST_REMEMBERED:
            self._memo[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and per-text offsets."""
        if self.by_word:
            words = split_words(texts)
            unique_words = words.distinct.to_numpy(zero_copy_only=False).tolist()
            cache_lookups = zip(
                unique_words, map(self._memo.get, unique_words), strict=True
            )
            ids = pa.array(
                [
                    cached_ids or self._new_word(word)
                    for word, cached_ids in cache_lookups
                ],
                pa.large_binary(),
            )
            data, offsets = get_bytes_and_offsets(ids.take(words.indices))
            offsets = offsets[lengths_to_offsets(words.counts)]
        else:
            data, offsets = get_bytes_and_offsets(
                pa.array(map(self._whole, texts.to_pylist()), pa.large_binary())
            )
        return data.view(TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize
