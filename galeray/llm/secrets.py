"""Detect and redact credentials in text, including those inside nested encodings.

A worklist starts with the original text. Each layer is scanned and any content decoded from it
is enqueued, until no new layers appear. Findings in inner layers are mapped back to the document
characters that encode them. No shuffle is required.
"""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from galeray.llm.corpus import with_small_arrow_batches, text_or_empty
from galeray.llm.decoding import (
    BASE64_RUN,
    PERCENT_ESCAPE,
    UNICODE_ESCAPE,
    Layer,
    inner_layers,
)


class SecretRule(NamedTuple):
    """A detection rule: the secret kind, a regex, the capture group holding the secret and its minimum length."""

    kind: str
    pattern: str
    group: int
    min_length: int


class Finding(NamedTuple):
    """The span of a secret in a document, and the encodings that were decoded to find it."""

    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    SecretRule("hex", r"[0-9a-f]{16,}", 0, 16),
)

# Finding kind for content that cannot be decoded within the limits below, such as a decompression bomb.
OPAQUE = "opaque"
KINDS = (*(rule.kind for rule in RULES), OPAQUE)
MAX_DECODE_DEPTH = 64
DECODED_CHARACTERS = 256 << 20
DECODED_PER_CHARACTER = 16

REDACTED = "[REDACTED]"

_TEXT_PREFILTER = "|".join(
    [*(rule.pattern for rule in RULES), PERCENT_ESCAPE, UNICODE_ESCAPE, BASE64_RUN]
)
_BYTES_PREFILTER = rf"{_TEXT_PREFILTER}|[^\t\r\n -~]"
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "encodings": pa.list_(pa.string()),
        }
    )
)


class _ScanState:
    """Scan state for one text: the findings, the visited layers and the remaining decompression budget."""

    def __init__(self, text: str, allowance: int, whole_matches: bool) -> None:
        self.whole_matches = whole_matches
        self.found: dict[tuple[int, int, int], tuple[str, ...]] = {}
        self.seen = {(hash(text), 0, len(text))}
        self.allowance = allowance + DECODED_PER_CHARACTER * len(text)

    def _report(self, kind: str, layer: Layer, start: int, end: int) -> None:
        """Record a finding, keeping the shortest encoding chain if it is found more than once."""
        source_start, source_end = layer.origin(start, end)
        finding_key = source_start, KINDS.index(kind), source_end
        self.found[finding_key] = min(
            self.found.get(finding_key, layer.encodings), layer.encodings, key=len
        )

    def _admits(self, layer: Layer) -> bool:
        if layer.is_opaque or (layer.text and len(layer.encodings) > MAX_DECODE_DEPTH):
            self._report(OPAQUE, layer, 0, len(layer.text))
            # Charge up to half the remaining budget, so many decompression bombs take no longer than two.
            self.allowance -= min(layer.cost, self.allowance // 2)
            return False
        self.allowance = max(self.allowance - layer.cost, 0)
        # Identical content from the same source span means a cycle, or the same decodings in a different order.
        if (
            not layer.text
            or (layer_key := (hash(layer.text), *layer.origin(0, len(layer.text))))
            in self.seen
        ):
            return False
        self.seen.add(layer_key)
        return True

    def work_through(self, root_layer: Layer) -> None:
        """Scan a layer and every nested layer that can be decoded from it."""
        worklist = deque([root_layer])
        while worklist:
            layer = worklist.popleft()
            for rule in RULES:
                for match in re.finditer(rule.pattern, layer.text, re.ASCII):
                    if len(match[rule.group]) >= rule.min_length:
                        self._report(
                            rule.kind,
                            layer,
                            *match.span(0 if self.whole_matches else rule.group),
                        )
            for inner in filter(self._admits, inner_layers(layer, self.allowance + 1)):
                if inner.encodings[-1] != "compressed":
                    worklist.append(inner)
                # Decompressed chunks can be large, so finish scanning each one before reading the next.
                elif pc.match_substring_regex(inner.text, _BYTES_PREFILTER).as_py():
                    self.work_through(inner)


def find_in_text(
    text: str, allowance: int = DECODED_CHARACTERS, whole_matches: bool = False
) -> list[Finding]:
    """Return the findings in a single text. See `scan_secrets` for details."""
    (state := _ScanState(text, allowance, whole_matches)).work_through(Layer(text))
    sorted_findings = sorted(state.found.items())
    return [
        Finding(KINDS[kind], start, end, encodings)
        for (start, kind, end), encodings in sorted_findings
    ]


def _scan_texts(
    texts: pa.Array, allowance: int, whole_matches: bool = False
) -> Iterator[tuple[int, str, list[Finding]]]:
    """Yield the row index, text and findings of each row that has findings."""
    # Prefilter with a single regex pass to skip texts that have nothing to report or decode.
    is_candidate = pc.match_substring_regex(texts, _TEXT_PREFILTER).to_numpy(
        zero_copy_only=False
    )
    for row in np.flatnonzero(is_candidate).tolist():
        text = texts[row].as_py()
        if findings := find_in_text(text, allowance, whole_matches):
            yield row, text, findings


def scan_secrets(
    docs: DataFrame, allowance: int = DECODED_CHARACTERS, whole_matches: bool = False
) -> DataFrame:
    """Scan the full text of every row and return `doc_id` and `findings`. Null and empty texts have no findings.

    A finding has a `kind`, the `start` and exclusive `end` of the secret in code points of the text,
    and the `encodings` that were decoded to find it, outermost first. For an assignment the span covers
    the value; with `whole_matches` it starts at the variable name instead. Findings are sorted by start,
    then by kind in `KINDS` order, then by end.

    The decompression budget of a text is `allowance` bytes plus `DECODED_PER_CHARACTER` per character. A
    compressed stream that exceeds the budget or needs too much memory is reported as `opaque`, as are
    the words around content nested deeper than `MAX_DECODE_DEPTH`. Everything else is always decoded.

    Each row is scanned independently, regardless of its length or a null or duplicate id. Other
    columns are ignored, and empty input returns no rows.
    """

    def find_secrets(texts: pa.Array) -> pa.Array:
        by_row = {
            row: findings
            for row, _, findings in _scan_texts(texts, allowance, whole_matches)
        }
        return pa.array(
            [by_row.get(row, []) for row in range(len(texts))], _FINDINGS_TYPE
        )

    findings = F.arrow_udf(find_secrets, from_arrow_type(_FINDINGS_TYPE))(
        text_or_empty()
    )
    return with_small_arrow_batches(docs).select("doc_id", findings.alias("findings"))


def _redact_text(text: str, findings: list[Finding], marker: str) -> str:
    segments, redacted_end = [], 0
    for finding in findings:
        if not segments or finding.start > redacted_end:
            segments.append(text[redacted_end : finding.start])
        redacted_end = max(redacted_end, finding.end)
    return marker.join([*segments, text[redacted_end:]])


def redact_secrets(
    docs: DataFrame, marker: str = REDACTED, allowance: int = DECODED_CHARACTERS
) -> DataFrame:
    """Replace each span reported by `scan_secrets` with `marker`, preserving all rows and columns.

    Overlapping or adjacent findings share one marker. The `n_chars` column, if present, is updated
    for redacted rows. Other rows are unchanged, including those with null text.
    Duplicate rows are preserved, column names cannot collide, and empty input returns no rows.
    """

    def mask_secrets(texts: pa.Array) -> pa.Array:
        by_row = {
            row: _redact_text(text, findings, marker)
            for row, text, findings in _scan_texts(texts, allowance)
        }
        return pa.array([by_row.get(row) for row in range(len(texts))], pa.string())

    masked = F.arrow_udf(mask_secrets, "string")(text_or_empty())
    masked_df = with_small_arrow_batches(docs).select(
        F.struct("*").alias("document"), masked.alias("masked")
    )
    document = F.col("document").withField(
        "text", F.coalesce("masked", "document.text")
    )
    if "n_chars" in docs.columns:
        length = F.length("masked").cast(docs.schema["n_chars"].dataType)
        document = document.withField("n_chars", F.coalesce(length, "document.n_chars"))
    return masked_df.select(document.alias("document")).select("document.*")
