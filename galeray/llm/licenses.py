"""License detection using MinHash LSH retrieval and exact shingle containment.

Each text is split into sliding windows of word shingles with 50% overlap. The MinHash bands of each window
are joined to those of the template windows. A collision yields a candidate template and start position,
which is verified by computing the fraction of the template's shingles that occur there.

The number of bands is derived from the worst case. A window that meets the containment threshold has a
known minimum Jaccard similarity to one of the template's windows, and enough bands are used for such a
pair to collide within the configured false negative rate.

The implementation uses only column expressions and joins, and never shuffles the windows.
"""

from dataclasses import dataclass
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galeray.functions.parsing import optimization_barrier
from galeray.llm.corpus import document_key, join_lookup, text_or_empty
from galeray.llm.license_templates import TEMPLATES
from galeray.sources.workspace import stage_as_parquet


@dataclass(frozen=True)
class RetrievalConfig:
    """Words per shingle, shingles per window, MinHash rows per band, false negative rate and containment threshold."""

    shingle_words: int = 3
    window: int = 8
    band_rows: int = 1
    miss: float = 1e-4
    min_containment: float = 0.8

    def bands(self, min_shingles: int) -> int:
        """Return the number of bands needed to retrieve a template of `min_shingles` at false negative rate `miss`."""
        n_shingles = min(min_shingles, self.window)
        n_shared = (
            ceil(self.min_containment * n_shingles)
            if n_shingles < self.window
            else self.min_containment * n_shingles
        )
        # With more than half a window plus one shingles, some may fall outside the best-aligned window.
        n_shared -= max(n_shingles - self.window // 2, 0) // 2
        similarity = max(n_shared, 1) / (self.window + n_shingles - max(n_shared, 1))
        return ceil(log(self.miss) / log(1 - similarity**self.band_rows))


DEFAULT_CONFIG = RetrievalConfig()


def load_default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with `license` and `text` columns."""
    pairs = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    names, texts = (F.lit(list(values)) for values in zip(*pairs, strict=True))
    return (
        spark.range(0, 1, 1, 1)
        .select(F.inline(F.arrays_zip(names, texts)))
        .toDF("license", "text")
    )


def _tokenize(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"[a-z\p{L}\p{N}]+"), 0)


def _shingle_at(
    pos: Column, config: RetrievalConfig, words: Column | str = "words"
) -> Column:
    return F.concat_ws(" ", F.slice(words, pos + 1, config.shingle_words))


def _prepare_templates(templates: DataFrame, config: RetrievalConfig) -> DataFrame:
    """Return one row per valid `template` with its `license`, `words`, distinct `shingles` and `required` shingles."""

    def build_shingles(words: Column) -> Column:
        shingles = F.transform(words, lambda _, pos: _shingle_at(pos, config, words))
        n_complete = F.greatest(F.size(words) - config.shingle_words + 1, F.lit(0))
        return F.array_distinct(F.slice(shingles, 1, n_complete))

    required_passages = F.transform(
        F.regexp_extract_all(text_or_empty(), F.lit(r"(?s)\[\[(.*?)\]\]")), _tokenize
    )
    tokenized = templates.select(
        "license",
        _tokenize(text_or_empty()).alias("words"),
        required_passages.alias("marked"),
    )
    return (
        tokenized.filter(F.size("words") >= config.shingle_words)
        .dropna()
        .distinct()
        .select(
            "license",
            "words",
            F.xxhash64("license", "words", "marked").alias("template"),
            build_shingles(F.col("words")).alias("shingles"),
            F.flatten(F.transform("marked", build_shingles)).alias("required"),
        )
    )


def _lsh_band_keys(
    df: DataFrame, stride: int, n_bands: int, config: RetrievalConfig
) -> DataFrame:
    """Return one row per band and window of `words`, with the window offset as `place` and the band hash as `bucket`."""
    shingle_size = config.shingle_words
    window_size = config.window
    hashed = df.selectExpr(
        "* EXCEPT (words)", "transform(words, word -> xxhash64(word)) AS hashes"
    )
    last_pos = f"size(hashes) - {shingle_size}"
    window_starts = f"if({last_pos} < 0, NULL, sequence(0, greatest({last_pos} - {window_size} + {stride}, 0), {stride}))"
    # A window at the end of a text is padded with the last shingle, which does not change its MinHash values.
    shingle_exprs = (
        f"xxhash64({', '.join(f'hashes[least(place + {step}, {last_pos}) + {word}]' for word in range(shingle_size))}) AS s{step}"
        for step in range(window_size)
    )
    minhash_exprs = (
        f"least({', '.join(f'xxhash64(s{step} ^ (band * {config.band_rows} + {row}))' for step in range(window_size))})"
        for row in range(config.band_rows)
    )
    passthrough_cols = [name for name in df.columns if name != "words"]
    return (
        hashed.selectExpr("*", f"explode({window_starts}) AS place")
        .selectExpr(*passthrough_cols, "place", *shingle_exprs)
        .selectExpr("*", f"explode(sequence(0L, {n_bands - 1}L)) AS band")
        .selectExpr(
            *passthrough_cols,
            "place",
            f"xxhash64({', '.join(minhash_exprs)}) AS bucket",
        )
    )


def _find_candidates(
    docs: DataFrame, templates: DataFrame, config: RetrievalConfig
) -> DataFrame:
    """Return candidate start positions, in units of windows, for each document `key` and retrieved `template`."""
    sizes = (
        templates.select(F.least(F.size("shingles"), F.lit(config.window)))
        .distinct()
        .collect()
    )
    n_bands = max((config.bands(size) for (size,) in sizes), default=1)
    index = (
        _lsh_band_keys(templates.select("template", "words"), 1, n_bands, config)
        .groupBy("bucket", "template")
        .agg(F.min("place").alias("template_place"))
    )

    tokenized = docs.select(
        document_key().alias("key"), _tokenize(text_or_empty()).alias("words")
    )
    return (
        join_lookup(
            _lsh_band_keys(tokenized, config.window // 2, n_bands, config),
            index,
            ["bucket"],
        )
        .groupBy("key", "template")
        .agg(
            F.expr(
                f"collect_set(int(floor((place - template_place) / {config.window}))) AS begins"
            )
        )
    )


def _best_match(config: RetrievalConfig) -> Column:
    """Return the match with the highest exact containment of `shingles` in `words` across the positions in `begins`."""
    # Pad the search range to allow for the window width and for inserted words.
    margin = 2 * config.window + (F.col("length") / 4).cast("int")

    def find_hits(start: Column) -> Column:
        first = F.greatest(start * config.window - margin, F.lit(0))
        last = F.least(
            start * config.window + F.col("length") + margin,
            F.size("words") - config.shingle_words,
        )
        return F.filter(
            F.sequence(first, last),
            lambda pos: F.array_contains("shingles", _shingle_at(pos, config)),
        )

    def build_match(hits: Column) -> Column:
        n_matched = F.size(
            F.array_distinct(F.transform(hits, lambda pos: _shingle_at(pos, config)))
        )
        return F.struct(
            (n_matched / F.size("shingles")).alias("containment"),
            n_matched.alias("shingles"),
            "license",
            F.array_min(hits).alias("first_word"),
            (F.array_max(hits) + config.shingle_words).alias("end_word"),
        )

    def has_required_shingles(hits: Column) -> Column:
        return (
            F.size(
                F.array_except(
                    "required", F.transform(hits, lambda pos: _shingle_at(pos, config))
                )
            )
            == 0
        )

    return F.array_max(
        F.transform(
            F.filter(F.transform("begins", find_hits), has_required_shingles),
            build_match,
        )
    )


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Drop matches that are more than half covered by a higher-scoring match (matched minus missing shingles)."""

    def score(match: Column) -> Column:
        return match.shingles * (2 - 1 / match.containment)

    def suppresses(other: Column, match: Column) -> Column:
        overlap = F.least(match.end_word, other.end_word) - F.greatest(
            match.first_word, other.first_word
        )
        return (score(other) > score(match)) & (
            2 * overlap > match.end_word - match.first_word
        )

    return F.filter(
        matches,
        lambda match: ~F.exists(matches, lambda other: suppresses(other, match)),
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    config: RetrievalConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return `doc_id`, the sorted `licenses` detected in the full text, and their `matches` for every row.

    `templates` has `license` and `text` columns and defaults to `load_default_templates`. Matching ignores
    case, punctuation and line breaks. Every shingle of a passage in [[double brackets]], such as a name and
    version, must be present. Each match contains the `license`, the `containment`, the number of matched
    `shingles`, and the `first_word` and exclusive `end_word` of the best span. When matches mostly
    overlap, as those of related licenses do, only the highest-scoring ones are kept.

    Null and empty texts get empty arrays. Templates with a null license or fewer words than one shingle
    are ignored. Tied matches are all kept. Each row is evaluated on its own full text, even if its ID is
    null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    templates = (
        load_default_templates(docs.sparkSession) if templates is None else templates
    )
    prepared_templates = stage_as_parquet(
        _prepare_templates(templates, config), "license-templates"
    )
    keyed_docs = docs.select(document_key().alias("key"), "text")
    candidates = join_lookup(
        keyed_docs, _find_candidates(docs, prepared_templates, config), ["key"]
    )
    template_details = prepared_templates.withColumn("length", F.size("words")).drop(
        "words"
    )
    verified = (
        join_lookup(candidates, template_details, ["template"])
        .withColumn("words", _tokenize(text_or_empty()))
        .select("key", optimization_barrier(_best_match(config)).alias("match"))
        .filter(F.col("match.containment") >= config.min_containment)
        .groupBy("key")
        .agg(F.collect_set("match").alias("passed"))
    )
    matches = F.sort_array(
        _suppress_overlapping_matches(F.coalesce("passed", F.array())), asc=False
    )
    doc_matches = keyed_docs.join(verified, "key", "left").select(
        "key.doc_id", matches.alias("matches")
    )
    return doc_matches.selectExpr(
        "doc_id", "sort_array(array_distinct(matches.license)) AS licenses", "matches"
    )
