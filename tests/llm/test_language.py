import zlib
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from galeray.llm import queries
from galeray.llm.language import (
    identify_languages,
    filter_known_languages,
    fit_language_profiles,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_random_text,
    read_sample_rows,
)
from tests.support import get_data_folder, index_by_key, to_sorted_tuples

# Synthetic training sentences.
LABELLED_ROWS = [
    (
        1,
        "The wind was strong, and the mill on the hill turned through the whole night.",
        "en",
    ),
    (
        2,
        "Der Wind war stark, und die Mühle auf dem Hügel drehte sich die ganze Nacht.",
        "de",
    ),
    (3, "Ветер был сильным, и мельница на холме крутилась всю ночь.", "ru"),
    (4, make_random_text(4, 300), "xx"),
    (5, "Unlabelled texts teach nothing.", None),
    (6, None, "yy"),
    (7, "1234", "zz"),
]
SCHEMA = "doc_id long, text string, lang string"


def top_ngrams(text, limit):
    words = "".join(
        char.lower()[0] if char.isalpha() else " " for char in text or ""
    ).split()
    counts = Counter(
        f" {word} "[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) + 3 - n)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:limit]


def brute_force_language(text):
    profiles = {lang: top_ngrams(sample, 1000) for _, sample, lang in LABELLED_ROWS[:4]}
    doc_ngrams = top_ngrams(text, 300)
    penalty = max(map(len, profiles.values()))
    distance, lang = min(
        (
            sum(
                abs(profile.index(ngram) - rank) if ngram in profile else penalty
                for rank, ngram in enumerate(doc_ngrams)
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return (
        (lang, 1 - distance / (penalty * len(doc_ngrams)))
        if doc_ngrams
        else ("und", 0.0)
    )


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_language_profiles(make_corpus(spark, LABELLED_ROWS, SCHEMA))


def test_languages_and_scores_match_brute_force(spark, profiles):
    cjk_text = "".join(map(chr, range(0x4E00, 0x6E00)))
    rows = [
        *EDGE_CASE_ROWS,
        (1, "the night wind"),
        (2, "DIE MÜHLE"),
        (3, "на холме"),
        (4, "12 + 3"),
        (5, cjk_text),
    ]
    assert list(profiles) == ["de", "en", "ru", "xx"]
    actual = to_sorted_tuples(identify_languages(make_corpus(spark, rows), profiles))
    assert actual == sort_rows(
        (doc_id, *brute_force_language(text)) for doc_id, text in rows
    )
    assert [lang for doc_id, lang, _ in actual if doc_id in (1, 2, 3, 4)] == [
        "en",
        "de",
        "ru",
        "und",
    ]


def test_filters_out_texts_without_letters_or_in_unknown_script(spark, profiles):
    rows = [
        (None, "the night wind"),
        (2, None),
        (3, "12 + 3"),
        (4, "風が強かった"),
        *[(5, "die Nacht")] * 2,
    ]
    docs_df = make_corpus(spark, rows)
    assert to_sorted_tuples(filter_known_languages(docs_df, profiles)) == [
        row for row in to_sorted_tuples(docs_df) if row[0] in (None, 5)
    ]
    assert to_sorted_tuples(filter_known_languages(docs_df, {}), "doc_id") == [
        (None,),
        (4,),
        (5,),
        (5,),
    ]


def test_handles_empty_corpus_and_empty_profiles(spark, profiles):
    empty_df = make_corpus(spark, [], SCHEMA)
    assert fit_language_profiles(empty_df) == {}
    assert identify_languages(empty_df, profiles).isEmpty()
    assert to_sorted_tuples(
        identify_languages(make_corpus(spark, [(1, "wind")]), {})
    ) == [(1, "und", 0.0)]


def test_identifies_held_out_documents_without_label_leakage(spark, tmp_path):
    folder = get_data_folder("sf0.01")
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    mislabelled_df = docs_df.withColumn(
        "lang", F.when(queries.held_out(0), "wrong").otherwise(F.col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = index_by_key(queries.document_languages(spark, tmp_path), "doc_id")
    labels = read_sample_rows(folder, "doc_id", "lang")
    assert all(
        predictions[doc_id].held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, _ in labels
    )
    assert (
        fmean(
            predictions[doc_id].lang_pred == lang
            for doc_id, lang in labels
            if predictions[doc_id].held_out
        )
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())
