import random
import zlib
from collections import Counter, defaultdict
from math import log, log10

import pytest

from galeray.llm import queries, suffix_tree
from galeray.llm.suffix_tree import SuffixTreeConfig, fit_suffix_tree, score_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    read_sample_rows,
    split_words,
)
from tests.support import get_data_folder, to_sorted_tuples

END_TOKEN = " "


class ReferenceSuffixTree:
    """Pure-Python reference implementation of the suffix tree model, using dicts keyed by token tuples."""

    def __init__(self, texts, config):
        transition_counts = defaultdict(Counter)
        for text in texts:
            tokens = (END_TOKEN, *split_words(text, lower=True), END_TOKEN)
            for position in range(1, len(tokens)):
                for depth in range(min(config.max_depth, position) + 1):
                    transition_counts[tokens[position - depth : position]][
                        tokens[position]
                    ] += 1
        self.counts = transition_counts.pop((), Counter())
        self.states = {}
        self.retained = set()
        self.root_mass = self.counts.total() + 0.5 * (len(self.counts) + 1)
        frequent_contexts = (
            context
            for context, counts in transition_counts.items()
            if counts.total() >= config.min_context_count
        )
        for context in sorted(frequent_contexts, key=len):
            total = transition_counts[context].total()
            frequent_transitions = {
                token: n
                for token, n in transition_counts[context].items()
                if n >= config.min_count
            }
            parent_probs = {
                token: self.probability(context[1:], token)
                for token in frequent_transitions
            }
            probs = {
                token: (n - config.discount + config.prior_weight * parent_probs[token])
                / (total + config.prior_weight)
                for token, n in frequent_transitions.items()
            }
            remaining_mass = 1 - sum(probs.values())
            self.states[context] = probs, (
                backoff := remaining_mass / (1 - sum(parent_probs.values()))
            )
            divergence = sum(
                p * log(p / parent_probs[token]) for token, p in probs.items()
            ) + remaining_mass * log(backoff)
            if divergence >= max(
                config.min_divergence, config.min_gain * len(probs) / total
            ):
                self.retained |= {context[start:] for start in range(len(context))}

    def probability(self, context, token):
        if not context:
            return (self.counts[token] + 0.5) / self.root_mass
        probs, backoff = self.states[context]
        return probs.get(token) or backoff * self.probability(context[1:], token)

    def scores(self, text):
        tokens = (END_TOKEN, *split_words(text, lower=True), END_TOKEN)
        base_score = 0
        score = 0
        for position, token in enumerate(tokens[1:], start=1):
            depth = 0
            while (
                depth < position
                and tokens[position - depth - 1 : position] in self.retained
            ):
                depth += 1
            base_score += log10(self.probability((), token))
            score += log10(self.probability(tokens[position - depth : position], token))
        return (
            len(tokens) - 1,
            sum(token in self.counts for token in tokens[1:]),
            base_score,
            score,
        )


def make_patterned_text(seed):
    """Generate random text in which `x y` is always followed by `z`, and `w y` by `x`."""
    rng, words = random.Random(seed), ["start"]
    for _ in range(rng.randrange(5, 40)):
        words.append(
            {("x", "y"): "z", ("w", "y"): "x"}.get(tuple(words[-2:]))
            or rng.choice("wxyz")
        )
    return " ".join(words)


def assert_same_scores(actual, expected):
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for column in (3, 4):
        assert [row[column] for row in actual] == pytest.approx(
            [row[column] for row in expected], rel=1e-9
        )


@pytest.fixture(scope="module")
def training():
    return [
        *((seed, make_patterned_text(seed)) for seed in range(300)),
        *(row for row in EDGE_CASE_ROWS if row[0] != 1005),
    ]


@pytest.fixture(scope="module")
def tree(spark, training):
    return fit_suffix_tree(make_corpus(spark, training))


def test_scores_match_reference_implementation(spark, training, tree):
    reference = ReferenceSuffixTree([text for _, text in training], SuffixTreeConfig())
    assert {("x", "y"), ("w", "y"), (END_TOKEN,)} <= reference.retained
    assert len(reference.retained) < len(reference.states) / 4
    rows = [
        *EDGE_CASE_ROWS,
        *((seed, make_patterned_text(seed).upper()) for seed in range(300, 340)),
    ]
    actual = to_sorted_tuples(score_documents(make_corpus(spark, rows), tree))
    assert_same_scores(
        actual, sort_rows((doc_id, *reference.scores(text)) for doc_id, text in rows)
    )


def test_retains_rare_contexts_and_transitions_in_large_corpus(spark):
    # Among four million tokens, the context `p` just meets min_context_count and the transition `r s` just meets min_count.
    texts = [*["a " * 10_000] * 410, *["p q"] * 20, *["r s"] * 4, *["r t"] * 60]
    config = SuffixTreeConfig(max_depth=2)
    reference = ReferenceSuffixTree(texts, config)
    rows = [(1, "p q"), (2, "r s"), (3, "p a")]
    assert {("p",), ("r",)} <= reference.retained
    actual = to_sorted_tuples(
        score_documents(
            make_corpus(spark, rows),
            fit_suffix_tree(make_corpus(spark, enumerate(texts)), config),
        )
    )
    assert_same_scores(
        actual, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    )


@pytest.mark.parametrize("head", [0, 10])
def test_scores_match_reference_when_tree_exceeds_broadcast_limit(
    spark, training, monkeypatch, head
):
    size_limits = {
        "HEAD_GRAMS": head,
        "FILTER_WORDS": 1,
        "BUCKET_TOKENS": 500,
        "PART_GRAMS": 2,
        "FAN_OUT": 6,
    }
    for name, value in size_limits.items():
        monkeypatch.setattr(suffix_tree, name, value)
    reference = ReferenceSuffixTree([text for _, text in training], SuffixTreeConfig())
    rows = [*training, (2000, "x y unseen w y x")]
    actual = to_sorted_tuples(
        score_documents(
            make_corpus(spark, rows), fit_suffix_tree(make_corpus(spark, training))
        )
    )
    assert_same_scores(
        actual, sort_rows((doc_id, *reference.scores(text)) for doc_id, text in rows)
    )


def test_state_probabilities_sum_to_one_over_vocabulary_and_unknown_token(training):
    reference = ReferenceSuffixTree([text for _, text in training], SuffixTreeConfig())
    for context in reference.retained:
        assert sum(
            reference.probability(context, token)
            for token in [*reference.counts, "unseen"]
        ) == pytest.approx(1)


def test_word_order_affects_tree_score_but_not_unigram_score(spark, tree):
    ordered, shuffled = to_sorted_tuples(
        score_documents(
            make_corpus(spark, [(1, "start x y z"), (2, "start z x y")]), tree
        )
    )
    assert ordered[3] == pytest.approx(shuffled[3])
    assert ordered[4] > shuffled[4] + 0.4


def test_handles_empty_scoring_and_training_input(spark, tree):
    assert score_documents(make_corpus(spark, []), tree).isEmpty()
    empty_tree = fit_suffix_tree(make_corpus(spark, []))
    ((_, n_tokens, n_known, *scores),) = to_sorted_tuples(
        score_documents(make_corpus(spark, [(1, "a b")]), empty_tree)
    )
    assert (n_tokens, n_known, scores) == (3, 0, pytest.approx([0, 0]))


def test_query_trains_on_80_percent_and_beats_unigram_baseline_on_holdout(spark):
    sample_dir = get_data_folder("sf0.01")
    rows = read_sample_rows(sample_dir)
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceSuffixTree(
        [text for doc_id, text in rows if doc_id not in held_out_ids],
        SuffixTreeConfig(),
    )
    actual = sorted(queries.language_model_scores(spark, sample_dir).collect())
    assert {row.doc_id for row in actual if row.held_out} == held_out_ids
    assert {row.train_tokens for row in actual} == {reference.counts.total()}
    assert_same_scores(
        [
            (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.score)
            for row in actual
        ],
        sorted((doc_id, *reference.scores(text)) for doc_id, text in rows),
    )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
