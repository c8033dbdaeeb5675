"""Tests for detecting benchmark items with different parameters or letter case. All questions are synthetic."""

import random

from galeray.llm.decontamination import (
    find_benchmark_matches,
    flag_contamination,
    find_unsearchable_items,
)
from tests.llm.corpora import make_corpus, make_random_text
from tests.llm.test_decontamination import ORIGINAL, QUESTION, make_benchmark
from tests.support import to_sorted_tuples

SLOT_VALUES = {
    "name": "Anna Ben Carl Dora Emil Fay Bea Dan".split(),
    "number": [str(number) for number in range(100)],
    "unit": "km miles kg hours euros litres days feet".split(),
}


def random_template(rng, seed):
    """Return a template of literal words and (kind, variable) slots. A slot is always followed by a word."""
    slots = (
        [(rng.choice(list(SLOT_VALUES)), rng.randrange(3))] * (rng.random() < 0.45)
        for _ in range(16)
    )
    return [
        token
        for slot, word in zip(slots, make_random_text(seed, 16).split(), strict=True)
        for token in (*slot, word)
    ]


def fill_template(rng, template):
    values = {kind: rng.sample(choices, 3) for kind, choices in SLOT_VALUES.items()}
    return " ".join(
        token if isinstance(token, str) else values[token[0]][token[1]]
        for token in template
    )


def holds(text, template):
    """Return whether any 13-gram of the text matches part of the template, checking every alignment."""

    def matches_token(word, token):
        return (
            word == token
            if isinstance(token, str)
            else token[0] == "name" or word in SLOT_VALUES[token[0]]
        )

    words = text.lower().split()
    alignments = (
        (text_start, template_start)
        for text_start in range(len(words) - 12)
        for template_start in range(len(template) - 12)
    )
    return any(
        all(
            map(
                matches_token,
                words[text_start : text_start + 13],
                template[template_start:],
            )
        )
        for text_start, template_start in alignments
    )


def test_reparameterised_items_match_brute_force_regardless_of_case(spark):
    rng = random.Random(5)
    templates = [random_template(rng, seed) for seed in range(20)]
    transforms = (
        str,
        str.lower,
        str.upper,
        str.title,
        lambda text: " ".join(reversed(text.split())),
    )
    variants = [
        transform(fill_template(rng, template))
        for template in templates
        for transform in transforms
    ]
    texts = [
        f"{make_random_text(500 + n, n % 7)} {variant} {make_random_text(900 + n, n % 3)}"
        for n, variant in enumerate(variants)
    ]
    items = [
        (item_id, fill_template(rng, template))
        for item_id, template in enumerate(templates)
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, template in enumerate(templates)
        if holds(text, template)
    ]
    matches_df = find_benchmark_matches(
        make_corpus(spark, enumerate(texts)), make_benchmark(spark, items)
    )
    assert len(expected) == 4 * len(templates)
    assert to_sorted_tuples(matches_df.select("key.doc_id", "item_id")) == expected


def test_handles_title_case_distinct_values_for_repeated_numbers_and_ties(spark):
    shopping = "Tom buys {} pens for {} dollars each and {} books. How much does he pay?".format
    reparameterised = QUESTION(
        a="Carl", b="Dora", c="Carl", d="Dora", x=7, y=9, unit="km"
    )
    inconsistent = QUESTION(a="Carl", b="Dora", c="Emil", d="Fay", x=7, y=9, unit="km")
    texts = [
        ORIGINAL.title(),
        reparameterised.lower(),
        reparameterised.upper(),
        reparameterised.title(),
        shopping(3, 5, 4),
        inconsistent.lower(),
    ]
    items = [(7, ORIGINAL), (1, ORIGINAL), (2, shopping(2, 2, 2))]
    flags_df = flag_contamination(
        make_corpus(spark, enumerate(texts)), make_benchmark(spark, items)
    )
    assert to_sorted_tuples(
        flags_df.filter("contaminated"),
        "doc_id",
        "n_items",
        "item_id",
        "share",
        "reparameterised",
    ) == [
        (0, 2, 1, 1, False),
        *((doc_id, 2, 1, 1, True) for doc_id in (1, 2, 3)),
        (4, 1, 2, 1, True),
    ]


def test_large_numeric_document_does_not_match_every_numeric_item(spark):
    rng = random.Random(6)

    def make_numeric_text(count):
        return " ".join(str(rng.randrange(1000)) for _ in range(count))

    items = [
        (item_id, f"{make_random_text(item_id, 5)} {make_numeric_text(20)}")
        for item_id in range(1000)
    ]
    texts = [
        make_numeric_text(600_000),
        f"{make_numeric_text(50)} {items[3][1].split(' ', 5)[5]}",
        f"{make_random_text(4, 5)} {make_numeric_text(20)}",
    ]
    flags_df = flag_contamination(
        make_corpus(spark, enumerate(texts)), make_benchmark(spark, items)
    )
    assert to_sorted_tuples(flags_df, "doc_id", "item_id", "reparameterised") == [
        (0, None, None),
        (1, 3, False),
        (2, 4, True),
    ]


def test_reports_items_too_short_to_search(spark):
    assert to_sorted_tuples(find_unsearchable_items(make_benchmark(spark))) == [
        (5, 0),
        (6, 1),
    ]
