from galeray.llm import corpus as corpus_helpers
from galeray.llm import queries
from galeray.llm.decontamination import (
    drop_contaminated,
    flag_contamination,
    tokenize_to_templates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_random_text,
    read_sample_rows,
)
from tests.support import get_data_folder, make_df, index_by_key, to_sorted_tuples

# Synthetic benchmark questions.
QUESTION = "{a} walks {x} {unit} to the mill, and {b} walks {y} {unit} more than {c}. How far does {d} walk?".format
ORIGINAL = QUESTION(a="Anna", b="Ben", c="Anna", d="Ben", x=12, y="three", unit="miles")
LONG = make_random_text(50, 60)
SHORT = "Which gas do plants take in?"
ITEMS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, LONG),
    (3, SHORT),
    (4, "What is 12 + 7 + 5?"),
    (5, None),
    (6, "Why?"),
]

CONTAMINATED = {
    ORIGINAL: (1, False),
    ORIGINAL.lower(): (1, False),
    ORIGINAL.replace(".", "").replace(",", ""): (1, False),
    ORIGINAL.upper().replace(" ", " |\n"): (1, False),
    QUESTION(
        a="Mary Ann", b="Émile", c="Mary Ann", d="Émile", x="4.5", y="1,200", unit="km"
    ): (1, True),
    " ".join(LONG.split()[20:33]): (2, False),
    SHORT: (3, False),
    f"Quiz {SHORT}": (3, False),
    "What is 12 + 7 + 5?": (4, False),
}
CLEAN = [
    QUESTION(a="Carl", b="Dora", c="Emil", d="Fay", x=2, y=4, unit="km"),
    " ".join(LONG.split()[20:32]),
    " ".join(reversed(LONG.split())),
    "What is 13 + 8 + 1?",
    "Why?",
]


def make_contaminated_corpus(spark):
    texts = [
        f"{make_random_text(100 + n, 20)} {text} {make_random_text(200 + n, 20)}"
        for n, text in enumerate([*CONTAMINATED, *CLEAN])
    ]
    return make_corpus(
        spark, [*enumerate(texts), *EDGE_CASE_ROWS, (None, ORIGINAL), (1009, SHORT)]
    )


def make_benchmark(spark, items=ITEMS):
    return make_df(spark, "item_id long, text string", items)


def test_replaces_numbers_names_and_units_with_placeholders(spark):
    row = tokenize_to_templates(
        make_df(
            spark, "text string", [("So Mary Ann paid $4.50 for TWO kg of rice, OK?",)]
        )
    ).first()
    assert (
        " ".join(row.template)
        == "<name> paid <unit> <number> for <number> <unit> of rice ok"
    )


def test_placeholders_match_ordinals_unicode_digits_and_currency_symbols(spark):
    question = "On the {} day of the fair a ticket costs {}, so what do {} tickets cost?".format
    original = question("3rd", "$12", 4)
    texts = [
        question("21st", "₹950", "४"),
        original.upper(),
        question("last", "little", "the"),
    ]
    flags_df = flag_contamination(
        make_corpus(spark, enumerate(texts)), make_benchmark(spark, [(1, original)])
    )
    actual = to_sorted_tuples(flags_df, "doc_id", "share", "reparameterised")
    assert actual == [(0, 1, True), (1, 1, False), (2, None, None)]


def test_counts_literal_words_across_whole_passage(spark):
    # Synthetic questions with at most three literal (non-placeholder) words in any window.
    race = (
        "{} ran {} {} in {} hours and {} ran {} {} in {} hours. Who is faster?".format
    )
    series = "sort {} {} {} {} {} and {} {} {} {} {} or {} {} {}".format
    items = [
        (1, race("Anna", 12, "km", 3, "Ben", 9, "km", 2)),
        (2, f"{series(*range(13))} by their size"),
    ]
    texts = [
        race("Carl", 20, "miles", 5, "Dora", 14, "miles", 4),
        race("Carl", 5, "miles", 5, "Carl", 5, "feet", 5),
        series(*range(20, 33)),
        f"{series(*range(20, 33))} by",
    ]
    flags_df = flag_contamination(
        make_corpus(spark, enumerate(texts)), make_benchmark(spark, items)
    )
    actual = to_sorted_tuples(
        flags_df.filter("contaminated"), "doc_id", "item_id", "share", "reparameterised"
    )
    assert actual == [(0, 1, 1, True), (3, 2, 17 / 19, True)]


def test_flags_only_copies_and_consistently_reparameterised_items(spark):
    docs_df = make_contaminated_corpus(spark)
    flags_df = flag_contamination(docs_df, make_benchmark(spark))
    assert to_sorted_tuples(flags_df, "doc_id") == to_sorted_tuples(docs_df, "doc_id")
    assert to_sorted_tuples(
        flags_df.filter("contaminated"),
        "doc_id",
        "n_items",
        "item_id",
        "reparameterised",
    ) == [
        (None, 1, 1, False),
        *(
            (doc_id, 1, *expected)
            for doc_id, expected in enumerate(CONTAMINATED.values())
        ),
        (1009, 1, 3, False),
    ]


def test_preserves_clean_rows_when_benchmark_is_too_large_to_broadcast(
    spark, configured, monkeypatch
):
    monkeypatch.setattr(corpus_helpers, "BROADCAST_BYTES", 0)
    docs_df = make_contaminated_corpus(spark)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        clean_rows = to_sorted_tuples(drop_contaminated(docs_df, make_benchmark(spark)))
    assert clean_rows == [
        row
        for row in to_sorted_tuples(docs_df)
        if not any(text in (row[1] or "") for text in CONTAMINATED)
    ]


def test_empty_corpus_or_benchmark_flags_nothing(spark):
    assert flag_contamination(make_corpus(spark, []), make_benchmark(spark)).isEmpty()
    flags_df = flag_contamination(
        make_corpus(spark, [(1, ORIGINAL)]), make_benchmark(spark, [])
    )
    assert to_sorted_tuples(flags_df) == [(1, False, 0, None, None, None)]


def test_query_flags_documents_containing_benchmark_items(spark):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    folder = get_data_folder("sf0.01")
    items = [
        normalize(text)
        for (text,) in read_sample_rows(folder, "text", table="benchmark")
    ]
    texts = {doc_id: normalize(text) for doc_id, text in read_sample_rows(folder)}
    expected = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    rows_by_id = index_by_key(queries.benchmark_contamination(spark, folder), "doc_id")
    assert rows_by_id.keys() == texts.keys()
    assert (
        {doc_id for doc_id, row in rows_by_id.items() if row.contaminated}
        == expected
        != set()
    )
