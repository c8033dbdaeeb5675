"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams in descending order of frequency. A document is
assigned the language with the smallest out-of-place distance to its own profile. N-grams are one to
three characters long. Letters are lowercased, and each run of non-letters is treated as one space.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galeray.errors import InputError
from galeray.functions.arrays import lengths_to_offsets, find_run_starts, count_unique
from galeray.llm.batches import split_by_text_size
from galeray.llm.corpus import with_small_arrow_batches, text_or_empty

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300

# Profiles are shipped to every task, so reject label columns with more distinct values than there are languages.
MAX_LANGUAGES = 8000

_SPACE = ord(" ")
_CODE_POINT_BITS = 21

# Limit each slice to 1,024 texts so that a text index and three letters fit in 63 bits.
_SLICE_BYTES, _ROW_WEIGHT = 256 << 10, 256

# Each task flushes its n-gram counts to the shuffle once its buffer exceeds this many rows.
_MAX_BUFFERED_COUNTS = 1 << 20


class _NgramCounts(NamedTuple):
    """Distinct n-grams and their counts for each group of texts, sorted by group and n-gram."""

    groups: np.ndarray
    indices: np.ndarray
    counts: np.ndarray
    distinct: np.ndarray


def _normalize_code_point(point: int) -> int:
    return ord(chr(point).lower()[0]) if chr(point).isalpha() else _SPACE


def _count_ngrams(texts: list[str], group_ids: np.ndarray) -> _NgramCounts:
    """Count n-grams per group, encoding each n-gram by packing its code points into one integer."""
    code_points = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), np.uint32)
    unique_points = np.flatnonzero(np.bincount(code_points))
    alphabet, symbol_ids = np.unique(
        [0, *map(_normalize_code_point, unique_points.tolist())], return_inverse=True
    )
    base, space = len(alphabet), 1
    key_type = np.uint32 if (int(group_ids.max()) + 1) * base**3 < 2**32 else np.int64
    symbol_lookup = np.zeros(unique_points[-1] + 1, key_type)
    symbol_lookup[unique_points] = symbol_ids[1:]

    # Each n-gram is anchored at one of its letters, so it never crosses a word or text boundary.
    symbols = symbol_lookup[code_points]
    positions = np.flatnonzero(symbols != space)
    letters_per_text = np.diff(
        np.searchsorted(
            positions, lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        )
    )
    group_keys = np.repeat(group_ids.astype(key_type) * base**3, letters_per_text)
    before = symbols[positions - 1]
    letter = symbols[positions]
    after = symbols[positions + 1]
    bigram = before * base + letter
    word_ends = (group_keys + letter * base + after)[after == space]
    keys, counts = count_unique(
        np.concatenate(
            [
                group_keys + letter,
                group_keys + bigram,
                word_ends,
                group_keys + bigram * base + after,
            ]
        )
    )

    encoded = pa.array(keys % base**3).dictionary_encode()
    local_codes = encoded.dictionary.to_numpy()
    packed = sum(
        alphabet[local_codes // base**digit % base] << _CODE_POINT_BITS * digit
        for digit in range(3)
    )
    return _NgramCounts(
        (keys // base**3).astype(np.int64), encoded.indices.to_numpy(), counts, packed
    )


def _merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    sums = (
        pa.concat_tables(counts)
        .group_by(["lang", "gram"], use_threads=False)
        .aggregate([("n", "sum")])
    )
    return (
        sums.select(["lang", "gram", "n_sum"])
        .rename_columns(["lang", "gram", "n"])
        .to_batches()
    )


def _count_language_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.Table] = []
    for batch in batches:
        for start, stop in split_by_text_size(batch["text"], _SLICE_BYTES, _ROW_WEIGHT):
            labels = batch["lang"][start:stop].dictionary_encode()
            ngrams = _count_ngrams(
                batch["text"][start:stop].to_pylist(), labels.indices.to_numpy()
            )
            languages = labels.dictionary.take(ngrams.groups)
            buffer.append(
                pa.table(
                    {
                        "lang": languages,
                        "gram": ngrams.distinct[ngrams.indices],
                        "n": ngrams.counts,
                    }
                )
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                yield from _merge_counts(buffer)
                buffer = []
    if buffer:
        yield from _merge_counts(buffer)


def fit_language_profiles(
    docs: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> dict[str, np.ndarray]:
    """Return the `size` most frequent n-grams per `lang` in rank order, counted over all texts without truncation.

    Rows with a null `lang` or no letters are ignored. Frequency ties are broken by n-gram length and
    then by code points.
    """
    counts = (
        with_small_arrow_batches(docs)
        .select(
            F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
        )
        .filter("lang IS NOT NULL")
        .mapInArrow(_count_language_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles = (
        counts.withColumn("rank", rank)
        .filter(F.col("rank") <= size)
        .groupBy("lang")
        .agg(F.expr("sort_array(collect_list(struct(rank, gram))).gram AS grams"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise InputError(
            f"lang has over {MAX_LANGUAGES} values, so it does not name languages"
        )
    return {profile.lang: np.array(profile.grams, np.int64) for profile in profiles}


def _build_document_profiles(
    ngrams: _NgramCounts, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, n-gram index and rank of each text's `size` most frequent n-grams."""
    count_range = int(ngrams.counts.max(initial=0)) + 1
    n_entries = len(ngrams.counts)
    sort_keys = np.sort(
        (ngrams.groups * count_range + (count_range - 1 - ngrams.counts)) * n_entries
        + np.arange(n_entries)
    )
    starts = find_run_starts(ngrams.groups)
    ranks = np.arange(n_entries) - np.repeat(starts, np.diff(starts, append=n_entries))
    is_top = ranks < size
    return (
        ngrams.groups[is_top],
        ngrams.indices[sort_keys[is_top] % n_entries],
        ranks[is_top],
    )


def _match_closest_profile(
    profiles: dict[str, np.ndarray], size: int, texts: list[str]
) -> pa.StructArray:
    ngrams = _count_ngrams(texts, np.arange(len(texts)))
    text_indices, ngram_indices, ranks = _build_document_profiles(ngrams, size)
    ngrams_per_text = np.bincount(text_indices, minlength=len(texts))
    penalty = max([size, *map(len, profiles.values())])

    min_distance = np.full(len(texts), np.inf)
    best_lang = np.zeros(len(texts), np.int64)
    for lang_index, profile in enumerate(profiles.values(), start=1):
        sort_order = np.argsort(profile)
        nearest = sort_order[
            np.searchsorted(profile, ngrams.distinct, sorter=sort_order).clip(
                max=len(profile) - 1
            )
        ]
        profile_ranks = np.where(
            profile[nearest] == ngrams.distinct, nearest, 2 * penalty
        )
        distance = np.bincount(
            text_indices,
            np.abs(profile_ranks[ngram_indices] - ranks).clip(max=penalty),
            len(texts),
        )
        is_closer = (distance < min_distance) & (ngrams_per_text > 0)
        min_distance[is_closer], best_lang[is_closer] = distance[is_closer], lang_index

    score = np.where(
        best_lang > 0,
        1 - min_distance / (penalty * np.maximum(ngrams_per_text, 1)),
        0.0,
    )
    columns = [
        pa.array([UNDETERMINED, *profiles]).take(best_lang),
        pa.array(score),
        pa.array(ngrams_per_text > 0),
    ]
    return pa.StructArray.from_arrays(columns, ["lang", "score", "has_letter"])


def predict_language(
    profiles: dict[str, np.ndarray], size: int = DOCUMENT_PROFILE_SIZE
) -> Column:
    """Return a struct column of `lang`, `score` and `has_letter`, computed from the full `text` value."""

    def predict_batch(texts: pa.Array) -> pa.Array:
        slices = split_by_text_size(texts, _SLICE_BYTES, _ROW_WEIGHT)
        return pa.concat_arrays(
            [
                _match_closest_profile(profiles, size, texts[start:stop].to_pylist())
                for start, stop in slices
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it once for a filter and again for a projection.
    predict_udf = F.arrow_udf(
        predict_batch, "lang string, score double, has_letter boolean"
    ).asNondeterministic()
    return predict_udf(text_or_empty())


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every row, based only on its text.

    The score is 1 minus the out-of-place distance normalized by its maximum possible value. Null texts
    and texts without letters get `und` with score 0, as do all texts if `profiles` is empty. Ties between
    languages are broken alphabetically. Long texts are not truncated, and null or duplicate IDs do not
    affect the result. Other columns are ignored, and empty input returns no rows.
    """
    predictions = with_small_arrow_batches(docs).select(
        "doc_id", predict_language(profiles).alias("found")
    )
    return predictions.selectExpr("doc_id", "found.lang AS lang_pred", "found.score")


def filter_known_languages(
    docs: DataFrame, profiles: dict[str, np.ndarray], min_score: float = 0.2
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least `min_score` against some profile.

    Texts without letters are dropped, as are texts in a script that no profile covers, which score near 0.
    If `profiles` is empty, every text that contains a letter is kept. Duplicate rows are kept or dropped
    together, input column names cannot collide with internal ones, and empty input returns no rows.
    """
    scored = with_small_arrow_batches(docs).select(
        F.struct("*").alias("document"), predict_language(profiles).alias("found")
    )
    is_accepted = F.col("found.has_letter") & (
        F.col("found.score") >= (min_score if profiles else 0)
    )
    return scored.filter(is_accepted).select("document.*")
