"""Encode and decode text with a SentencePiece BPE model, matching that library's output exactly.

The library merges adjacent symbols, highest score first. The same pieces can be found from left to right, because a
sequence of pieces is a valid BPE result if and only if re-merging the characters of every adjacent pair yields that
same pair (Berglund and van der Merwe, 2023). At each position the longest match, found by an Aho-Corasick automaton,
is tried first, followed by shorter ones, until one is compatible with the previous piece. If none is, the position is
marked in a bitset so that it is never retried, and the search backtracks. This runs in linear time.

Texts are first split at boundaries that no piece can span, and each distinct segment is encoded once per task.
No shuffle is required.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import cache, partial
from itertools import pairwise
from math import inf
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from galeray.functions.arrays import lengths_to_offsets, configure_malloc
from galeray.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    split_by_text_size,
    rebatch_by_text_size,
)
from galeray.llm.corpus import select_id_and_text, with_small_arrow_batches
from galeray.llm.tokens import LONGEST_REMEMBERED, REMEMBERED_WORDS, TOKEN_DTYPE

# SentencePiece escapes spaces with this character. In input text it is treated as a space.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


class SentencePieceModel(NamedTuple):
    """A vocabulary: piece `ids` and `scores`, the fallback id of each byte, and the bytes each id decodes to."""

    ids: Mapping[str, int]
    scores: Mapping[str, float]
    byte_ids: Sequence[int]
    surfaces: Sequence[bytes]
    begin_id: int
    end_id: int
    leading_space: bool


def load_sentencepiece_model(model_file: str) -> SentencePieceModel:
    """Load a `.model` file. The file only needs to be available on the Spark driver.

    It must be a BPE model with byte fallback, no normalization and no user-defined pieces.
    """
    model = ModelProto.FromString(Path(model_file).read_bytes())
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    piece_types = ModelProto.SentencePiece
    all_pieces_supported = all(
        piece.type not in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for piece in model.pieces
    )
    if not (
        trainer.model_type == trainer.BPE
        and trainer.byte_fallback
        and all_pieces_supported
    ):
        raise ValueError(f"{model_file} is not a plain merge model with byte fallback")
    alters_whitespace = (
        normalizer.remove_extra_whitespaces or trainer.treat_whitespace_as_suffix
    )
    if (
        normalizer.precompiled_charsmap
        or alters_whitespace
        or not normalizer.escape_whitespaces
    ):
        raise ValueError(f"{model_file} normalises its input")

    ids = {}
    scores = {}
    byte_ids = [0] * 256
    surfaces = []
    for token_id, piece in enumerate(model.pieces):
        if piece.type == piece_types.NORMAL:
            piece_text = piece.piece.replace(SPACE_MARK, " ")
            ids[piece_text], scores[piece_text] = token_id, piece.score
            surfaces.append(piece_text.encode())
        elif piece.type == piece_types.BYTE:
            byte_ids[byte := int(piece.piece.strip("<>"), 16)] = token_id
            surfaces.append(bytes([byte]))
        else:
            surfaces.append(
                trainer.unk_surface.encode()
                if piece.type == piece_types.UNKNOWN
                else b""
            )
    return SentencePieceModel(
        ids,
        scores,
        byte_ids,
        surfaces,
        trainer.bos_id,
        trainer.eos_id,
        normalizer.add_dummy_prefix,
    )


class BpeSegmenter:
    """Splits strings into BPE pieces according to `scores`. An out-of-vocabulary character becomes its own piece."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._automaton = ahocorasick.Automaton()
        self._shorter = {}
        for piece in scores:
            if len(piece) > 1:
                self._automaton.add_word(piece, piece)
                prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
                self._shorter[piece] = next(
                    filter(scores.__contains__, prefixes), piece[0]
                )
        self._automaton.make_automaton()
        self._stages = cache(self._merge_stages)

    def _merge_stages(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each stage of merging a piece's characters."""
        symbols, stages = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            stages.append(
                (best_score := max(scores, default=-inf), symbols[0], symbols[-1])
            )
            if best_score == -inf:
                return stages
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def may_follow(self, left: str, right: str) -> bool:
        """Check whether BPE on `left + right` yields these two pieces. An empty `left` marks the start of the text."""
        right_stages = self._stages(right)
        if right_stages[-1][1] != right or not left:
            return right_stages[-1][1] == right
        left_stages, i, j = self._stages(left), 0, 0
        while True:
            (left_score, _, tail), (right_score, head, _) = (
                left_stages[i],
                right_stages[j],
            )
            # Score ties are broken in favor of the leftmost merge.
            if left_score < self._scores.get(tail + head, -inf) >= right_score:
                return False
            if left_score < right_score:
                j += 1
            elif left_score > -inf:
                i += 1
            else:
                return True

    def split(self, text: str) -> list[str]:
        """Split a string into BPE pieces."""
        longest_matches = [*text, ""]
        for last_index, piece in self._automaton.iter(text) if self._shorter else ():
            longest_matches[last_index + 1 - len(piece)] = piece
        failed = bytearray(len(text) // 8 + 1)
        pieces = [""]
        position = 0
        piece = longest_matches[0]
        while position < len(text):
            end = position + len(piece)
            if not piece:
                failed[position >> 3] |= 1 << (position & 7)
                position -= len(piece := pieces.pop())
            elif not failed[end >> 3] >> (end & 7) & 1 and self.may_follow(
                pieces[-1], piece
            ):
                pieces.append(piece)
                position, piece = end, longest_matches[end]
                continue
            piece = self._shorter.get(piece, "")
        return pieces[1:]


def _mergeable_byte_pairs(model: SentencePieceModel) -> np.ndarray:
    """Return a lookup table of the byte pairs that can be adjacent within a piece or a UTF-8 character."""
    mergeable = np.zeros((256, 256), bool)
    mergeable[:, 0x80:0xC0] = True
    for pair in {pair for piece in model.ids for pair in pairwise(piece.encode())}:
        mergeable[pair] = True
    return mergeable


class _Encoder:
    """Encodes batches of texts within one task."""

    def __init__(self, model: SentencePieceModel) -> None:
        self._model = model
        self._splitter = BpeSegmenter(model.scores)
        self._joinable = _mergeable_byte_pairs(model)
        self._packed = {
            piece: self._pack(token_id) for piece, token_id in model.ids.items()
        }
        self._remembered: dict[str, bytes] = {}

    @staticmethod
    def _pack(*ids: int) -> bytes:
        return b"".join(
            token_id.to_bytes(TOKEN_DTYPE.itemsize, "little") for token_id in ids
        )

    def _as_bytes(self, character: str) -> bytes:
        return self._pack(*(self._model.byte_ids[byte] for byte in character.encode()))

    def _new_stretch(self, segment: str) -> bytes:
        ids = b"".join(
            [
                self._packed.get(piece) or self._as_bytes(piece)
                for piece in self._splitter.split(segment)
            ]
        )
        if (
            len(self._remembered) < REMEMBERED_WORDS
            and len(segment) <= LONGEST_REMEMBERED
        ):
            self._remembered[segment] = ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and per-text offsets."""
        data, offsets = get_bytes_and_offsets(
            pc.replace_substring(texts, SPACE_MARK, " ")
        )
        if self._model.leading_space:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
            offsets = offsets + lengths_to_offsets(is_nonempty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = (
            to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        )
        distinct = segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(
            [
                self._remembered.get(segment) or self._new_stretch(segment)
                for segment in distinct
            ],
            pa.large_binary(),
        )
        packed, segment_offsets = get_bytes_and_offsets(ids.take(segments.indices))
        return (
            packed.view(TOKEN_DTYPE),
            segment_offsets[np.searchsorted(boundaries, offsets)]
            // TOKEN_DTYPE.itemsize,
        )


def _encode_partition(
    model: SentencePieceModel, with_ends: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    configure_malloc()
    get_encoder = cache(partial(_Encoder, model))
    for batch in rebatch_by_text_size(batches):
        ids, offsets = get_encoder().encode(batch["text"])
        if with_ends:
            ids = np.insert(
                ids,
                offsets.repeat(2)[1:-1],
                np.tile([model.begin_id, model.end_id], len(batch)),
            )
            offsets = offsets + 2 * np.arange(len(offsets))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "token_ids": to_binary_array(ids, offsets)}
        )


def encode_documents(
    docs: DataFrame, model: SentencePieceModel, with_ends: bool = True
) -> DataFrame:
    """Encode the full text of each row, returning `doc_id` and `token_ids` as little-endian unsigned 32-bit integers.

    If `with_ends` is set, BOS and EOS ids are added, and a null or empty text yields only those two. Out-of-vocabulary
    characters fall back to byte ids, and invalid UTF-8 is treated as the replacement character. On a score tie, the
    leftmost merge is applied first. Rows are encoded independently, regardless of length and including those with null
    or duplicate ids. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(with_small_arrow_batches(docs)).withColumn(
        "text", F.make_valid_utf8("text")
    )
    return texts.mapInArrow(
        partial(_encode_partition, model, with_ends), "doc_id long, token_ids binary"
    )


class _Decoder:
    """Decodes batches of ids within one task. Its lookup table has a second entry per id for the start of a text."""

    def __init__(self, model: SentencePieceModel) -> None:
        initial_surfaces = list(model.surfaces)
        for token_id in model.ids.values() if model.leading_space else ():
            initial_surfaces[token_id] = initial_surfaces[token_id].removeprefix(b" ")
        self._table = pa.array(
            [*model.surfaces, *initial_surfaces, _REPLACEMENT_CHAR.encode()],
            pa.large_binary(),
        )
        self._is_silent = np.array([not surface for surface in model.surfaces])
        self._is_continuation = np.isin(
            np.arange(len(model.surfaces)), model.byte_ids[0x80:0xC0]
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode non-null packed token ids into texts."""
        data, offsets = get_bytes_and_offsets(packed)
        ids = data.view(TOKEN_DTYPE).astype(np.int64)
        offsets = offsets // TOKEN_DTYPE.itemsize
        is_control = self._is_silent.take(ids)
        # A multi-byte character cannot span a control token.
        is_orphan = np.append(False, is_control[:-1]) & self._is_continuation.take(ids)
        content_indices = np.append(np.flatnonzero(~is_control), len(ids))
        first_indices = content_indices[np.searchsorted(content_indices, offsets[:-1])]
        ids[first_indices[first_indices < offsets[1:]]] += len(self._is_silent)
        ids[is_orphan] = len(self._table) - 1
        text_bytes, token_offsets = get_bytes_and_offsets(self._table.take(ids))
        texts = to_binary_array(text_bytes, token_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [
                    re.sub("[\udc80-\udcff]", _REPLACEMENT_CHAR, text)
                    for text in escaped
                ],
                pa.string(),
            )


def _decode_partition(
    model: SentencePieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_decoder = cache(partial(_Decoder, model))
    for batch in batches:
        for start, stop in split_by_text_size(batch["token_ids"]):
            yield batch[start:stop].append_column(
                "text", get_decoder().decode(batch["token_ids"][start:stop])
            )


def decode_documents(encoded: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode each row, returning `doc_id`, `token_ids` and the decoded `text`.

    Control tokens and null or empty `token_ids` decode to an empty string. The leading space added during encoding is
    stripped, and each invalid UTF-8 byte becomes the replacement character. An out-of-vocabulary id raises an error.
    Rows are decoded independently. Other columns are ignored, and empty input returns no rows.
    """
    ids = F.coalesce("token_ids", F.lit(b"")).alias("token_ids")
    rows = with_small_arrow_batches(encoded).select(
        F.col("doc_id").cast("long").alias("doc_id"), ids
    )
    return rows.mapInArrow(
        partial(_decode_partition, model), "doc_id long, token_ids binary, text string"
    )
