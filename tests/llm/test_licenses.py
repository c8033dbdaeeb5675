import random

import pytest

from galeray.llm import queries
from galeray.llm.license_templates import TEMPLATES
from galeray.llm.licenses import RetrievalConfig, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_random_text,
    read_sample_rows,
)
from tests.support import get_data_folder, make_df, index_by_key, to_sorted_tuples


def test_distinguishes_each_template_from_similar_licenses_at_any_offset(spark):
    cases = [
        (name, text, offset)
        for name, texts in TEMPLATES.items()
        for text in texts
        for offset in range(0, 15, 3)
    ]
    rows = [
        (n, f"{make_random_text(n, offset)} {text} {make_random_text(n, n % 7)}")
        for n, (_, text, offset) in enumerate(cases)
    ]
    result_df = scan_licenses(make_corpus(spark, [*rows, *EDGE_CASE_ROWS]))
    expected = [
        *((n, [name]) for n, (name, _, _) in enumerate(cases)),
        *((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS),
    ]
    assert to_sorted_tuples(result_df, "doc_id", "licenses") == sort_rows(expected)


def test_matches_reformatted_text_but_not_scattered_fragments(spark):
    words = TEMPLATES["MIT"][-1].split()
    scattered_text = " ".join(
        f"{' '.join(words[start : start + 6])} {make_random_text(start, 40)}"
        for start in range(0, len(words), 3)
    )
    rows = [
        *[(None, "\n * ".join(words).upper())] * 2,
        (
            1,
            f"All rights reserved. {make_random_text(1, 30_000)} Released under the MIT licence.",
        ),
        (1, scattered_text),
        (2, "MIT has a license for the apache helicopter, and all rights."),
    ]
    result_df = scan_licenses(make_corpus(spark, rows))
    both_licenses = ["LicenseRef-All-Rights-Reserved", "MIT"]
    assert to_sorted_tuples(result_df, "doc_id", "licenses") == [
        (None, ["MIT"]),
        (None, ["MIT"]),
        (1, []),
        (1, both_licenses),
        (2, []),
    ]
    spans_df = result_df.filter("doc_id = 1").selectExpr("inline(matches)")
    assert to_sorted_tuples(spans_df, "first_word", "end_word") == [
        (0, 3),
        (30_004, 30_008),
    ]


@pytest.mark.parametrize(
    "retrieval", [RetrievalConfig(), RetrievalConfig(band_rows=2, miss=1e-3)]
)
def test_retrieval_matches_brute_force_containment_search(spark, retrieval):
    def get_shingles(words):
        return {tuple(words[start : start + 3]) for start in range(len(words) - 2)}

    rng = random.Random(5)
    template_words = {
        f"L{length}": make_random_text(length, length).split()
        for length in (6, 9, 12, 20, 40, 90)
    }
    rows, expected = [], []
    for doc_id in range(240):
        name = rng.choice(list(template_words))
        words = [
            "other" if rng.random() < 0.07 else word for word in template_words[name]
        ]
        rows.append(
            (
                doc_id,
                f"{make_random_text(1000 + doc_id, doc_id % 9)} {' '.join(words)} {make_random_text(2000, doc_id % 5)}",
            )
        )
        containment = len(
            get_shingles(words) & get_shingles(template_words[name])
        ) / len(get_shingles(template_words[name]))
        expected += [(doc_id, name, containment)] * (containment >= 0.8)
    invalid_templates = [(None, "x y z"), ("A", None), ("B", "other")]
    templates = [
        *((name, " ".join(words)) for name, words in template_words.items()),
        *invalid_templates,
    ]
    result_df = scan_licenses(
        make_corpus(spark, rows),
        make_df(spark, "license string, text string", templates),
        retrieval,
    )
    assert 80 < len(expected) < 200
    assert (
        to_sorted_tuples(
            result_df.selectExpr("doc_id", "inline(matches)"),
            "doc_id",
            "license",
            "containment",
        )
        == expected
    )


def test_rejects_unknown_versions_and_matches_titles_and_spdx_identifiers(spark):
    expected_by_text = {
        "Released under the GNU General Public License, version 1.": [],
        "Released under the GNU Affero General Public License, version 1.": [],
        "Released under the GNU Lesser General Public License, version 2.": [],
        TEMPLATES["MPL-2.0"][-1].replace("2.0", "1.1"): [],
        TEMPLATES["GPL-2.0"][-1].replace("version 2", "version 1"): [],
        TEMPLATES["GPL-2.0"][-1].replace("either", ""): ["GPL-2.0"],
        "Apache License\n Version 2.0, January 2004\n TERMS AND CONDITIONS FOR USE": [
            "Apache-2.0"
        ],
        "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n Everyone is permitted to copy": [
            "GPL-3.0"
        ],
        "// SPDX-License-Identifier: ISC": ["ISC"],
    }
    result_df = scan_licenses(make_corpus(spark, enumerate(expected_by_text)))
    assert to_sorted_tuples(result_df, "doc_id", "licenses") == list(
        enumerate(expected_by_text.values())
    )


def test_overlapping_matches_keep_best_score_including_ties(spark):
    shared_prefix = make_random_text(1, 20)
    templates_df = make_df(
        spark,
        "license string, text string",
        [("A", f"{shared_prefix} one"), ("B", f"{shared_prefix} two")],
    )
    result_df = scan_licenses(
        make_corpus(
            spark, [(1, f"{shared_prefix} three"), (2, f"{shared_prefix} two")]
        ),
        templates_df,
    )
    assert to_sorted_tuples(result_df, "doc_id", "licenses") == [
        (1, ["A", "B"]),
        (2, ["B"]),
    ]


def test_empty_corpus_or_templates_return_no_licenses(spark):
    assert scan_licenses(make_corpus(spark, [])).isEmpty()
    empty_templates_df = make_df(spark, "license string, text string", [])
    assert to_sorted_tuples(
        scan_licenses(
            make_corpus(spark, [(1, "All rights reserved")]), empty_templates_df
        )
    ) == [(1, [], [])]


def test_query_detects_license_notices_in_sample(spark):
    phrases = {
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    folder = get_data_folder("sf0.01")
    rows_by_id = index_by_key(queries.stated_licenses(spark, folder), "doc_id")
    assert {row.license for row in rows_by_id.values()} == {None, *phrases}
    for doc_id, text in read_sample_rows(folder):
        assert rows_by_id[doc_id].licenses == ",".join(
            name for name, phrase in phrases.items() if phrase in text
        )
