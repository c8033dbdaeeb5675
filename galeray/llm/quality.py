"""Score document quality using weak supervision.

Simple labeling rules evaluate a text's metrics and vote good, vote bad or abstain. No labels are
needed: expectation-maximization (EM) estimates each rule's accuracy on good and bad texts from the
agreement between rules (Dawid and Skene, 1979). Texts are then filtered by their posterior probability
of being good, so one failed rule does not reject a text, but a few high-accuracy rules do.

All per-row logic uses column expressions. EM only needs the counts of distinct vote patterns, at most
three to the power of the number of rules, so nothing else is collected to the driver.
"""

from collections.abc import Sequence
from itertools import chain
from math import dist, exp, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeray.llm.corpus import select_id_and_text
from galeray.sources.workspace import stage_as_parquet

GOOD, ABSTAIN, BAD = 1, 0, -1

# Limits the number of vote patterns collected to the driver to about half a million.
MAX_RULES = 12

# Texts that are too short to score or mostly repetitive are rejected regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = (
    *("the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "with", "as"),
    *("der", "die", "und", "den", "von", "zu", "das", "mit", "ist", "nicht"),
    *("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que"),
    *("el", "y", "los", "del", "se", "las", "por", "con", "no"),
)

_PLAIN_LETTERS = r"a-z\p{Ll}\p{Lo}\p{M}"


class LabelingRule(NamedTuple):
    """SQL predicates on `compute_text_metrics` columns for voting good or bad. The rule abstains if neither holds."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return a column of `GOOD`, `BAD` or `ABSTAIN`. Every rule abstains on texts with no words."""
        cases = f"WHEN n_words = 0 THEN {ABSTAIN} WHEN {self.bad} THEN {BAD} WHEN {self.good} THEN {GOOD}"
        return F.expr(f"CASE {cases} ELSE {ABSTAIN} END")


RULES = (
    LabelingRule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    LabelingRule(
        "letters",
        "n_non_letters < 0.1 * word_chars",
        "n_non_letters > 0.2 * word_chars",
    ),
    LabelingRule(
        "wordlike",
        "n_letterless_words < 0.05 * n_words",
        "n_letterless_words > 0.2 * n_words",
    ),
    LabelingRule(
        "capitals", "n_capitals < 0.1 * word_chars", "n_capitals > 0.3 * word_chars"
    ),
    LabelingRule(
        "exclamations",
        "n_exclamations < 0.05 * n_words",
        "n_exclamations > 0.2 * n_words",
    ),
    LabelingRule(
        "repeated_phrases",
        "n_repeat_words < 0.2 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
    LabelingRule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    LabelingRule(
        "variety",
        "n_distinct_words > pow(n_words, 0.9)",
        "n_distinct_words < pow(n_words, 0.7)",
    ),
    LabelingRule(
        "word_length",
        "word_chars / n_words BETWEEN 4 AND 7",
        "word_chars / n_words NOT BETWEEN 3 AND 10",
    ),
    LabelingRule(
        "sentences",
        "n_stops / n_words BETWEEN 0.02 AND 0.3",
        "n_stops < 0.005 * n_words",
    ),
    LabelingRule("function_words", "n_function_words >= 4", "n_function_words < 2"),
)


def _has_equal_neighbour(array_expr: str, key_template: str) -> str:
    """Build SQL that filters a sorted array to items with duplicate keys. `key_template` formats one item's key."""
    neighbor_keys = ", ".join(
        key_template.format(f"get({array_expr}, i {offset})")
        for offset in ("- 1", "+ 1")
    )
    return f"filter({array_expr}, (item, i) -> {key_template.format('item')} IN ({neighbor_keys}))"


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add `repeated`, the start positions of the trigrams that occur more than once in `words`.

    Sorting integers that pack each trigram's hash and position is cheap and leaves few candidates.
    These are then sorted by their text, so hash collisions do not affect the result.
    """
    format_trigram = "words[{0}], words[{0} + 1], words[{0} + 2]".format
    packed = f"transform(sequence(0, size(words) - 3), i -> shiftleft(xxhash64({format_trigram('i')}), 32) | i)"
    positions = f"transform({_has_equal_neighbour('by_hash', 'shiftright({}, 32)')}, item -> int(item & {2**32 - 1}))"
    candidates = f"transform({positions}, place -> struct(concat_ws(' ', {format_trigram('place')}) AS phrase, place))"
    return (
        df.selectExpr(
            "*", f"sort_array(if(size(words) < 3, array(), {packed})) AS by_hash"
        )
        .selectExpr("* EXCEPT (by_hash)", f"sort_array({candidates}) AS by_phrase")
        .selectExpr(
            "* EXCEPT (by_phrase)",
            f"{_has_equal_neighbour('by_phrase', '{}.phrase')}.place AS repeated",
        )
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and count metrics over the full text of each row. A null text has no words.

    Words are delimited by ASCII whitespace. `word_chars` counts their code points, `n_symbols` the
    characters `#*$%&|<>`, `n_dup_lines` the non-blank lines that duplicate an earlier line, and
    `n_repeat_words` the words covered by trigrams that occur more than once.
    """

    def count_matches(pattern: str) -> Column:
        return F.regexp_count("marks", F.lit(pattern))

    tokenized = select_id_and_text(docs).select(
        "doc_id",
        F.regexp_extract_all("text", F.lit(r"\S+"), 0).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        # Collapse each run of lowercase or caseless words to one letter so the regexes below scan less text.
        F.regexp_replace(
            "text",
            f"[{_PLAIN_LETTERS}](?:[{_PLAIN_LETTERS} ]*[{_PLAIN_LETTERS}])?",
            "a",
        ).alias("marks"),
    )
    repeated_positions = F.flatten(
        F.transform("repeated", lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.array_distinct(repeated_positions)),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_function_words": F.size(
            F.array_intersect("words", F.lit(list(FUNCTION_WORDS)))
        ),
        "n_letterless_words": count_matches(r"(?<!\S)[^\s\p{L}]++(?!\S)"),
        "n_non_letters": count_matches(r"[^\s\p{L}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_exclamations": count_matches("!"),
        "n_stops": count_matches("[.?!。]+"),
    }
    return _with_repeated_windows(tokenized).select(
        "doc_id", *(count.cast("long").alias(name) for name, count in metrics.items())
    )


class LabelModel(NamedTuple):
    """The fraction of good texts, and each rule's accuracy on good and bad texts when it does not abstain."""

    good_share: float
    accuracies: Sequence[tuple[float, float]]

    def estimates(self) -> list[float]:
        """Return `good_share` and all accuracies as a flat list."""
        return [self.good_share, *chain.from_iterable(self.accuracies)]

    def weights(self) -> list[dict[int, float]]:
        """Return, for each rule, the contribution of each vote to the log odds that a text is good."""
        return [
            {
                GOOD: log(good_accuracy / (1 - bad_accuracy)),
                ABSTAIN: 0.0,
                BAD: log((1 - good_accuracy) / bad_accuracy),
            }
            for good_accuracy, bad_accuracy in self.accuracies
        ]

    def prior_log_odds(self) -> float:
        """Return the log odds that a text is good when every rule abstains."""
        return log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a text is good, given its array of votes."""
        terms = (
            F.lit([w[BAD], w[ABSTAIN], w[GOOD]])[votes[rule_index] - BAD]
            for rule_index, w in enumerate(self.weights())
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.prior_log_odds()))))


# Priors for the model parameters, and their strength as a pseudo-count of texts.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.4
_PRIOR_TEXTS = 20
_MOST_STEPS, _TOLERANCE = 500, 1e-9


def _smoothed_rate(successes: float, trials: float, prior: float) -> float:
    return (successes + _PRIOR_TEXTS * prior) / (trials + _PRIOR_TEXTS)


def _em_step(
    model: LabelModel, pattern_counts: Sequence[tuple[Sequence[int], int]]
) -> LabelModel:
    """Run one EM iteration: weight each vote pattern's count by its posterior, then re-estimate the parameters."""
    weights = model.weights()
    good_counts, bad_counts = (
        [dict.fromkeys(w, 0.0) for w in weights] for _ in range(2)
    )
    n_good_texts = 0.0
    for votes, count in pattern_counts:
        p_good = 1 / (
            1
            + exp(
                -model.prior_log_odds()
                - sum(w[vote] for w, vote in zip(weights, votes, strict=True))
            )
        )
        n_good_texts += count * p_good
        for rule_index, vote in enumerate(votes):
            good_counts[rule_index][vote] += count * p_good
            bad_counts[rule_index][vote] += count * (1 - p_good)

    accuracies = []
    for votes_on_good, votes_on_bad in zip(good_counts, bad_counts, strict=True):
        good_accuracy = _smoothed_rate(
            votes_on_good[GOOD],
            votes_on_good[GOOD] + votes_on_good[BAD],
            _PRIOR_ON_GOOD,
        )
        bad_accuracy = _smoothed_rate(
            votes_on_bad[BAD], votes_on_bad[GOOD] + votes_on_bad[BAD], _PRIOR_ON_BAD
        )
        # Constrain each rule to be no worse than chance, which prevents label switching.
        accuracies.append((good_accuracy, max(bad_accuracy, 1 - good_accuracy)))
    return LabelModel(
        _smoothed_rate(
            n_good_texts, sum(count for _, count in pattern_counts), _PRIOR_GOOD_SHARE
        ),
        accuracies,
    )


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Estimate the rules' accuracies from the `votes` array column. Empty input returns the priors."""
    if n_rules > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can vote together.")
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    model = LabelModel(_PRIOR_GOOD_SHARE, [(_PRIOR_ON_GOOD, _PRIOR_ON_BAD)] * n_rules)
    for _ in range(_MOST_STEPS):
        previous_model = model
        model = _em_step(model, pattern_counts)
        if dist(model.estimates(), previous_model.estimates()) < _TOLERANCE:
            break
    return model


def score_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the `compute_text_metrics` columns for each row, plus `base_failed`, `votes`, `quality` and `kept`.

    `quality` is the posterior probability that the text is good. The label model is fitted on all
    rows that pass the base check, including duplicates. A text is kept if it passes that check and
    scores at least `min_probability`. Null and empty texts fail the check, long texts are not
    truncated, other columns are ignored, and empty input returns no rows.
    """
    votes = F.array(*(rule.vote() for rule in rules)).alias("votes")
    votes_df = stage_as_parquet(compute_text_metrics(docs), "measures").select(
        "*", F.expr(BASE_FAILURE_CONDITION).alias("base_failed"), votes
    )
    model = fit_label_model(votes_df.filter("NOT base_failed"), len(rules))
    scored_df = votes_df.withColumn("quality", model.posterior(F.col("votes")))
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
    )
