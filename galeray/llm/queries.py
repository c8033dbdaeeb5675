"""Predefined queries that run the corpus operators on a data directory and hash the results for auditing."""

import hashlib
import os
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galeray.errors import InputError
from galeray.llm import (
    decontamination,
    language,
    licenses,
    near_duplicates,
    packing,
    pieces,
    prefix_trie,
    quality,
    repeats,
    secrets,
    sharding,
    suffix_tree,
)
from galeray.llm.corpus import read_corpus_table
from galeray.llm.tokens import TOKEN_DTYPE

TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
SEQUENCE_TOKENS, END_OF_DOCUMENT = 2048, 1
PASSAGE_BYTES = 50
NUM_SHARDS = 8
FOLDS = 5
LANGUAGE_TEST_FOLD = 0
SCORING_TEST_FOLD = 1


def held_out(fold: int) -> Column:
    """Return whether a document is in the given held-out fold. Documents with a null id are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == fold, F.lit(True)
    )


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in the tokenizer directory, which defaults to `$TOKENIZER_DIR`."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into training sequences using the default tokenizer and sequence length."""
    return packing.pack_documents(
        docs,
        tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the training sequences, with a checksum of its token ids."""
    packed = pack_for_training(read_corpus_table(spark, data_dir))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    return near_duplicates.near_duplicate_groups(read_corpus_table(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an item from the `benchmark` table, verbatim or with different parameters."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(
        read_corpus_table(spark, data_dir), benchmark
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, with a digest of the remaining bytes."""
    removed_bytes_sql = (
        "aggregate(removed, 0L, (bytes, span) -> bytes + span.end - span.start)"
    )
    return repeats.remove_repeated_passages(
        read_corpus_table(spark, data_dir), PASSAGE_BYTES
    ).selectExpr(
        "doc_id",
        f"length(kept) + {removed_bytes_sql} AS n_bytes",
        f"{removed_bytes_sql} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shard and slot of each document, with a checksum of its text.

    `law` names the balancing criterion. `grown_shard` is null because adding a shard would move every boundary.
    """
    manifest = read_corpus_table(spark, data_dir).select(
        "doc_id",
        F.expr("crc32(coalesce(text, '')) AS text_crc32"),
        sharding.stored_size().alias("size"),
    )
    return sharding.shard_by_size(
        manifest, NUM_SHARDS, F.col("size"), manifest.columns
    ).selectExpr(
        "document.doc_id",
        "size",
        "document.text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document using profiles fitted on an 80% training split."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = held_out(LANGUAGE_TEST_FOLD)
    predictions = language.identify_languages(
        docs, language.fit_language_profiles(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the plaintext secrets, plus the spans of all secrets.

    A span covers the full regex match, so an assignment's span starts at the variable name.
    """

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)),
            ",",
        )

    def count_plaintext(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext, lambda finding: finding.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext = F.filter("findings", lambda finding: F.size(finding.encodings) == 0)
    return secrets.scan_secrets(
        read_corpus_table(spark, data_dir), whole_matches=True
    ).select(
        "doc_id",
        *(count_plaintext(rule.kind) for rule in secrets.RULES),
        F.sha2(format_spans(plaintext), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        (F.size("findings") - F.size(plaintext)).cast("long").alias("n_encoded"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log10 probability of each document under a suffix tree fitted on an 80% training split."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = held_out(SCORING_TEST_FOLD)
    tree = suffix_tree.fit_suffix_tree(docs.filter(~is_held_out))
    train_tokens = F.lit(tree.train_tokens).cast("long").alias("train_tokens")
    return suffix_tree.score_documents(docs, tree).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, filter decision and probability of being high quality."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = quality.score_quality(read_corpus_table(spark, data_dir))
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, and the best match with its containment score."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(licenses)) AS n_licenses",
        "array_join(licenses, ',') AS licenses",
        "get(matches, 0).license AS license",
        "get(matches, 0).containment AS containment",
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    model = pieces.load_sentencepiece_model(tokenizer_path(PIECE_MODEL_FILE))
    encoded = pieces.encode_documents(read_corpus_table(spark, data_dir), model)
    return pieces.decode_documents(encoded, model).selectExpr(
        "doc_id",
        f"length(token_ids) DIV {TOKEN_DTYPE.itemsize} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def _hash_terminal_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's member ids incrementally, one row at a time, since partial digests cannot be merged."""

    def hash_node(node_key: tuple[int, int], member_rows: Iterator[dict]) -> dict:
        digest = hashlib.sha256()
        for index, row in enumerate(member_rows):
            digest.update(f"{',' if index else ''}{row['members']}".encode())
        return dict(
            zip(
                ("conv_id", "depth", "ends_sha256"),
                (*node_key, digest.hexdigest()),
                strict=True,
            )
        )

    by_node = groupby(
        (row for batch in batches for row in batch.to_pylist()),
        itemgetter("conv_id", "depth"),
    )
    for rows in batched((hash_node(*group) for group in by_node), 10_000):
        yield pa.RecordBatch.from_pylist(list(rows))


def build_trie_with_digests(
    turns: DataFrame, empty_conversations: DataFrame | None = None
) -> DataFrame:
    """Return the `build_prefix_trie` nodes, each with a digest of the sorted, comma-joined ids that end there."""
    nodes, terminals = prefix_trie.build_prefix_trie(turns, empty_conversations)
    sorted_df = terminals.repartition("conv_id", "depth").sortWithinPartitions(
        "conv_id", "depth", F.col("members")[0]
    )
    members_df = sorted_df.withColumn(
        "members", F.array_join(F.col("members").cast("array<string>"), ",")
    )
    digests = members_df.mapInArrow(
        _hash_terminal_ids, "conv_id long, depth long, ends_sha256 string"
    )
    return nodes.join(digests, ["conv_id", "depth"], "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )
