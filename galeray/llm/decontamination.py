"""Detect benchmark items in a corpus, including copies whose numbers, names or units were changed.

Texts are normalised to templates: case and punctuation are dropped, and each number, name and unit is
replaced by a typed placeholder. Sliding windows (n-grams) of each document template are hash-joined to
the benchmark's windows. A template-only match counts if the placeholder values in its passage were
substituted consistently: each original name or unit maps to one new value, and distinct values stay distinct.

Windows containing only placeholders are hashed by value; otherwise all number sequences would share a join key.
Names are detected by capitalisation, which a copy may have lost. Each item therefore also has an anchor: its
most distinctive short window without a name. Wherever the anchor occurs, the item is aligned with the text
using its names as wildcards. Parts of a text that may be in title case are also matched in lower case.

Only column expressions and joins are used. For a benchmark of typical size, document text is never shuffled.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeray.llm.corpus import document_key, join_lookup, text_or_empty
from galeray.operators.joins import balanced_join
from galeray.sources.workspace import stage_as_parquet

PLACEHOLDERS = NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()

# Units of length, mass, volume, time, energy and money: symbols, then nouns that also take a plural s.
UNIT_SYMBOLS = "% ° $ € £ ¥ mm cm km ft feet inches mph mg kg lb lbs oz ml kw kwh mwh percent pence yen".split()
UNIT_NOUNS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot yard mile gram
    kilogram ton tonne ounce pound milliliter millilitre liter litre gallon pint cup second minute hour day week month
    year degree watt joule calorie dollar cent euro""".split()

# Matches a lowercase word, a name of up to three capitalised words, any other word, a number or ordinal, or a unit symbol.
_TOKEN = (
    r"[a-z\p{Ll}][a-z\p{L}\p{M}]*+|\p{Lu}\p{Ll}[\p{L}\p{M}]*+(?: \p{Lu}\p{Ll}[\p{L}\p{M}]*+){0,2}|\p{IsHan}"
    r"|\p{L}[\p{L}\p{M}]*+|\p{N}++(?:[.,:/]\p{N}++){0,8}(?:(?i:st|nd|rd|th)(?!\p{L}))?|[%°\p{Sc}]"
)

# Matches a capitalised word followed by another word that starts with a capital.
_TITLE_CASE = r"\p{Lu}\p{Ll}[\p{L}\p{M}]*+\P{L}++\p{Lu}"

# Matches from one long lowercase word up to the last one before a capital. Titles never contain such words.
_RUNNING_TEXT = r"(?<!\p{L})\p{Ll}{5}\P{Lu}*\P{L}(?=\p{Ll}{5})"

# `rendering` ids of two item variants: the original text, and the text with each word of a name as a separate token.
_AS_WRITTEN, _WORD_BY_WORD = 0, -1

# Grouping keys for matches between a document variant (`reading`) and an item variant (`rendering`).
_MATCH_KEYS = ("key", "reading", "item_id", "rendering", "item_tokens")


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for flagging a document as contaminated by a benchmark item.

    Windows have `window` tokens and anchors have `min_words` tokens. An item shorter than `window` forms a
    single window; one with fewer than `min_words` tokens is too short to be meaningful and is skipped.

    In a passage with fewer than `min_words` non-placeholder words, windows must match verbatim. Otherwise its
    substitutions must reach `min_consistency`: the smaller of the distinct old and distinct new value counts,
    divided by the number of distinct (old, new) pairs. Numbers can be equal by chance, so an old number is
    counted once for each new value it maps to.

    Accepted windows must cover `min_tokens` of the item's tokens or `min_share` of them, whichever is less.
    """

    window: int = 8
    min_words: int = 4
    min_consistency: float = 0.8
    min_tokens: int = 13
    min_share: float = 0.7


DEFAULT_CONFIG = ContaminationConfig()


def _to_template_token(token: Column, value: Column) -> Column:
    units = [*UNIT_SYMBOLS, *UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS)]
    unit_or_number = F.when(value.isin(units), UNIT).otherwise(NUMBER)
    return (
        F.when(value.isin(*units, *NUMBER_WORDS), unit_or_number)
        .when(value < ":", NUMBER)
        .when(token != value, F.when(token != F.upper(token), NAME).otherwise(value))
        # Only run the regexes on the few tokens that start with a non-ASCII character.
        .when(value < "\x80", value)
        .when(value.rlike(r"^\p{Nd}"), NUMBER)
        .when(value.rlike(r"^\p{Sc}"), UNIT)
        .otherwise(value)
    )


def tokenize_to_templates(texts: DataFrame) -> DataFrame:
    """Replace the `text` column with the arrays `values` (lowercased tokens) and `template` (with placeholders)."""
    other_columns = [name for name in texts.columns if name != "text"]
    return (
        texts.select(
            *other_columns,
            F.regexp_extract_all("text", F.lit(_TOKEN), 0).alias("tokens"),
        )
        .select("*", F.transform("tokens", F.lower).alias("values"))
        .select(
            *other_columns,
            "values",
            F.zip_with("tokens", "values", _to_template_token).alias("template"),
        )
    )


def _explode_windows(templates: DataFrame, widths: Column, max_width: int) -> DataFrame:
    """Return one row per sliding window, with its offset (`place`), `width` and hash (`window`)."""
    hashed = templates.select(
        "*", F.transform("template", lambda token: F.xxhash64(token)).alias("hashes")
    ).select("*", F.explode_outer(widths).alias("width"))
    offsets = F.when(
        F.size("hashes") >= F.col("width"),
        F.sequence(F.lit(0), F.size("hashes") - F.col("width")),
    )
    token_hashes = [
        F.when(F.col("width") > i, F.col("hashes")[F.col("place") + i])
        for i in range(max_width)
    ]
    placeholder_hashes = [
        F.xxhash64(F.lit(placeholder)) for placeholder in PLACEHOLDERS
    ]
    has_word = reduce(
        or_, (~token_hash.isin(*placeholder_hashes) for token_hash in token_hashes)
    )
    window_hash = F.when(has_word, F.xxhash64(*token_hashes)).otherwise(
        F.xxhash64(_slice_window("values"))
    )
    return hashed.select("*", F.explode(offsets).alias("place")).withColumn(
        "window", window_hash
    )


def _slice_window(column_name: str, offset_expr: str = "place") -> Column:
    return F.slice(column_name, F.expr(offset_expr) + 1, F.col("width"))


def _drop_placeholders(template: Column | str) -> Column:
    return F.filter(template, lambda token: ~token.isin(*PLACEHOLDERS))


def _benchmark_windows(benchmark: DataFrame, config: ContaminationConfig) -> DataFrame:
    # An all-lowercase or all-uppercase copy has no detectable names, and other separators can merge or split names.
    # Index those variants too, but only allow placeholder substitution for the original text.
    text = text_or_empty()
    separator_variants = (
        F.regexp_replace(text, *rule)
        for rule in ((r"\s+", " "), (r"\s+", "\n"), (r"[.,;:!?]?\s+", " "))
    )
    variants = F.array_distinct(F.array(text, F.lower(text), *separator_variants))
    items = benchmark.select(
        "item_id", F.posexplode(variants).alias("rendering", "text")
    )
    templates = (
        tokenize_to_templates(items)
        .groupBy("item_id", "values", "template")
        .agg(F.min("rendering").alias("rendering"))
    )
    width = F.least(F.size("template"), F.lit(config.window))
    # A passage cannot have more non-placeholder words than its item, so this can be checked up front.
    allows_substitution = (F.col("rendering") == _AS_WRITTEN) & (
        F.size(_drop_placeholders("template")) >= config.min_words
    )
    return (
        _explode_windows(
            templates.withColumn("refillable", allows_substitution),
            F.array(width),
            config.window,
        )
        .filter(F.col("width") >= config.min_words)
        .select(
            "window",
            "width",
            "item_id",
            "rendering",
            F.size("template").alias("item_tokens"),
            F.col("place").alias("item_place"),
            _slice_window("values").alias("item_values"),
            _slice_window("template").alias("item_template"),
            "refillable",
        )
    )


def _select_anchors(benchmark: DataFrame, config: ContaminationConfig) -> DataFrame:
    """For each item that allows substitution, select the name-free `window` with the most non-placeholder characters."""
    items = tokenize_to_templates(
        benchmark.select(
            "item_id", F.regexp_replace(text_or_empty(), r"\s+", "\n").alias("text")
        )
    )
    distinct_items = items.distinct().withColumn(
        "spelling", F.xxhash64("values", "template")
    )
    eligible_items = distinct_items.filter(
        F.size(_drop_placeholders("template")).between(
            config.min_words, F.size("template") - 1
        )
    )
    letter_count = F.length(
        F.array_join(_drop_placeholders(_slice_window("template")), "")
    )
    best_windows = (
        _explode_windows(eligible_items, F.lit([config.min_words]), config.min_words)
        .filter(~F.array_contains(_slice_window("template"), NAME) & (letter_count > 0))
        .groupBy("spelling")
        .agg(F.max(F.struct(letter_count, "place", "window")).alias("anchor"))
    )
    return eligible_items.join(best_windows, "spelling").selectExpr(
        "anchor.window",
        "anchor.place AS anchor_place",
        "item_id",
        "size(template) AS item_tokens",
        "values AS item_values",
        "template AS item_template",
    )


def _text_variants(docs: DataFrame) -> DataFrame:
    """Return each document's full `text`, plus a second variant (`reading`) with any likely titles lowercased."""
    text = text_or_empty()
    lowercase_titles = F.lower(F.regexp_replace(text, _RUNNING_TEXT, "omitted "))
    variants = F.when(
        text.rlike(_TITLE_CASE), F.array(text, lowercase_titles)
    ).otherwise(F.array(text))
    return docs.select(
        document_key().alias("key"),
        F.posexplode_outer(variants).alias("reading", "text"),
    )


def _find_anchored_hits(
    doc_variants: DataFrame,
    anchor_hits: DataFrame,
    anchors: DataFrame,
    config: ContaminationConfig,
) -> DataFrame:
    """Align items with documents at each anchor hit and return the matching windows, treating names as wildcards."""
    context_sizes = anchors.groupBy("window").agg(
        F.expr("max(anchor_place) AS before"),
        F.expr("max(item_tokens - anchor_place) AS after"),
    )
    # The collected set is bounded: a text has at most one anchor hit per token.
    hits_by_doc = balanced_join(anchor_hits, context_sizes, ["window"]).groupBy(
        "key", "reading"
    )
    hits_by_doc = hits_by_doc.agg(
        F.expr(
            "collect_set(struct(window, place, least(before, place) AS before, after)) AS spots"
        )
    )
    contexts = (
        tokenize_to_templates(
            join_lookup(doc_variants, hits_by_doc, ["key", "reading"])
        )
        .selectExpr("key", "reading", "values", "template", "inline(spots)")
        .withColumn("width", F.col("before") + F.col("after"))
        .withColumns(
            {
                name: _slice_window(name, "place - before")
                for name in ("values", "template")
            }
        )
    )
    context_offset = "before - anchor_place + item_place"
    return (
        join_lookup(contexts, anchors, ["window"])
        .withColumn("width", F.least("item_tokens", F.lit(config.window)))
        .withColumn("item_place", F.expr("explode(sequence(0, item_tokens - width))"))
        .filter(f"{context_offset} BETWEEN 0 AND size(values) - width")
        .withColumns(
            {
                name: _slice_window(name, context_offset)
                for name in ("values", "template")
            }
        )
        .withColumns(
            {
                name: _slice_window(name, "item_place")
                for name in ("item_values", "item_template")
            }
        )
        .filter(
            F.array_min(
                F.zip_with(
                    "item_template",
                    "template",
                    lambda item_token, doc_token: item_token.isin(NAME, doc_token),
                )
            )
        )
        .withColumn("place", F.expr("place - anchor_place + item_place"))
        .withColumns({"rendering": F.lit(_WORD_BY_WORD), "refillable": F.lit(True)})
    )


def _find_window_hits(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return one row per pair of document window and item window with matching templates."""
    anchors = stage_as_parquet(_select_anchors(benchmark, config), "benchmark-anchors")
    # Each distinct anchor gets one index row, identified by a null `rendering`.
    anchor_windows = anchors.select(
        "window", F.lit(config.min_words).alias("width")
    ).distinct()
    index = _benchmark_windows(benchmark, config).unionByName(
        anchor_windows, allowMissingColumns=True
    )
    index = stage_as_parquet(index, "benchmark-windows")
    widths = [row.width for row in index.select("width").distinct().collect()] or [
        config.window
    ]
    doc_windows = _explode_windows(
        tokenize_to_templates(_text_variants(docs)),
        F.lit(sorted(widths)),
        config.window,
    )
    doc_windows = doc_windows.select(
        "key", "reading", "place", "window", _slice_window("values").alias("values")
    )
    hits = stage_as_parquet(join_lookup(doc_windows, index, ["window"]), "window-hits")
    anchor_hits = hits.filter("rendering IS NULL").select(
        "key", "reading", "place", "window"
    )
    aligned_hits = _find_anchored_hits(
        _text_variants(docs), anchor_hits, anchors, config
    )
    return hits.filter("rendering IS NOT NULL").union(
        aligned_hits.select(*hits.columns)
    )


def _group_hits_into_passages(
    hits: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Group hits into passages by alignment offset (`diagonal`) and flag consistent substitutions as `refilled`."""
    # Check containment, because a name at either end of a copy may have merged with an adjacent capitalised word.
    join_tokens = "concat_ws(' ', '', {}, '')".format
    is_verbatim = f"contains({join_tokens('values')}, {join_tokens('item_values')})"
    substitutions = f"filter(arrays_zip(item_template, item_values, values), token -> token.item_template IN {PLACEHOLDERS})"
    positions = "sequence(item_place, item_place + width - 1)"
    word_positions = f"filter({positions}, (spot, step) -> item_template[step] NOT IN {PLACEHOLDERS})"
    # The collected sets are bounded: a passage has no more windows than its item has tokens.
    passages = (
        hits.selectExpr(
            "*",
            "place - item_place AS diagonal",
            f"{is_verbatim} AS verbatim",
            f"{substitutions} AS slots",
        )
        .filter("verbatim OR refillable")
        .groupBy(*_MATCH_KEYS, "diagonal")
        .agg(
            F.expr("collect_set(struct(item_place, width, verbatim)) AS windows"),
            F.expr("array_distinct(flatten(collect_set(slots))) AS pairs"),
            F.expr(
                f"size(array_distinct(flatten(collect_set({word_positions})))) AS ordinary_words"
            ),
        )
    )
    old_values = f"transform(pairs, pair -> array(pair.item_values, if(pair.item_template = '{NUMBER}', pair.values, '')))"
    distinct_count = (
        f"least(size(array_distinct({old_values})), size(array_distinct(pairs.values)))"
    )
    is_consistent = f"{distinct_count} >= {config.min_consistency} * size(pairs)"
    return passages.selectExpr(
        "*", f"ordinary_words >= {config.min_words} AND {is_consistent} AS refilled"
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per contaminated document (`key`) and matching benchmark item.

    `tokens` is the number of item tokens matched, `share` is the fraction of the item they cover, and
    `reparameterised` is true if any placeholder value was changed.
    """
    passages = _group_hits_into_passages(
        _find_window_hits(docs, benchmark, config), config
    )
    covered_positions = (
        "flatten(collect_set(sequence(item_place, item_place + width - 1)))"
    )
    return (
        passages.selectExpr(*_MATCH_KEYS, "refilled", "inline(windows)")
        .filter("verbatim OR refilled")
        .groupBy(*_MATCH_KEYS)
        .agg(
            F.expr(f"size(array_distinct({covered_positions})) AS tokens"),
            F.bool_and("verbatim").alias("verbatim"),
        )
        .filter(
            f"tokens >= least({config.min_tokens}, {config.min_share} * item_tokens)"
        )
        .groupBy("key", "item_id")
        .agg(
            F.expr(
                "max(struct(tokens / item_tokens AS share, verbatim, tokens)) AS best"
            )
        )
        .selectExpr(
            "key",
            "item_id",
            "best.tokens",
            "best.share",
            "NOT best.verbatim AS reparameterised",
        )
    )


def find_unsearchable_items(
    benchmark: DataFrame, config: ContaminationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the `item_id` and token count (`tokens`) of items too short to search for. Null text has zero tokens."""
    items = tokenize_to_templates(
        benchmark.select("item_id", text_or_empty().alias("text"))
    )
    return items.select("item_id", F.size("values").alias("tokens")).filter(
        F.col("tokens") < config.min_words
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best match's `item_id`, `share` and `reparameterised` per row.

    `benchmark` must have `item_id` and `text` columns. Null and empty texts on either side never match, and an
    empty benchmark leaves every document clean. Duplicate items count once. The best match is the item with the
    highest coverage, with ties broken by smallest id. The last three columns are null for clean documents.
    Each row is evaluated on its own full text, even if its id is null or duplicated. Other columns are ignored,
    and empty input returns no rows.
    """
    best_match = F.expr(
        "min(struct(-share AS rank, item_id, share, reparameterised)) AS best"
    )
    matches = (
        find_benchmark_matches(docs, benchmark, config)
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), best_match)
    )
    docs_with_matches = docs.select(document_key().alias("key")).join(
        matches, "key", "left"
    )
    return docs_with_matches.selectExpr(
        "key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "best.share",
        "best.reparameterised",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the rows that `flag_contamination` considers clean, unchanged.

    Duplicate rows are preserved, and input column names cannot collide with internal ones.
    """
    contaminated_keys = find_benchmark_matches(docs, benchmark, config).select("key")
    keyed_docs = docs.select(
        F.struct("*").alias("document"), document_key().alias("key")
    )
    return join_lookup(keyed_docs, contaminated_keys, ["key"], "anti").select(
        "document.*"
    )
