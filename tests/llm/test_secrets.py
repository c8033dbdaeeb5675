import base64
import bz2
import gzip
import hashlib
import io
import lzma
import re
import zipfile
import zlib
from urllib.parse import quote, unquote

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from galeray.llm import decoding, queries, secrets
from galeray.llm.secrets import redact_secrets, scan_secrets
from tests.llm.corpora import (
    NESTED_ESCAPES,
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_random_text,
    read_sample_rows,
)
from tests.support import get_data_folder, index_by_key, to_sorted_tuples

# All credentials in this file are fake test values.
VALUE = "made-up-Value-123"
ACCESS_KEY = "AKIA" + "MADEUP0TESTKEY00"
SECRET_ASSIGNMENT = f'password = "{VALUE}"'

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def reference_findings(text, whole_matches=False):
    findings = (
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return sorted(findings, key=lambda finding: finding[1])


def b64(data):
    return base64.b64encode(data if isinstance(data, bytes) else data.encode()).decode()


def escape_text(text, template):
    return "".join(template.format(ord(char)) for char in text)


def collect_findings(spark, texts, **options):
    rows_by_id = index_by_key(
        scan_secrets(make_corpus(spark, enumerate(texts)), **options), "doc_id"
    )
    return [rows_by_id[doc_id].findings for doc_id in range(len(texts))]


def test_plaintext_findings_match_reference_patterns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"𝒳é {SECRET_ASSIGNMENT}, API_KEY:'{'0f' * 8}' and x{ACCESS_KEY}y"),
        (2, f"token=short {ACCESS_KEY[:17]} {'a' * 15} ſecret={VALUE} token\t={VALUE}"),
        (3, f"secret=token={VALUE} token=secret: {VALUE}"),
    ]
    actual = scan_secrets(make_corpus(spark, rows)).collect()
    assert sort_rows(
        (row.doc_id, [finding[:3] for finding in row.findings]) for row in actual
    ) == sort_rows((doc_id, reference_findings(text)) for doc_id, text in rows)


def test_decodes_each_layer_and_maps_spans_to_source_offsets(spark):
    compressors = (
        gzip.compress,
        zlib.compress,
        bz2.compress,
        lzma.compress,
        zstandard.compress,
    )
    padded = f"{ACCESS_KEY[:9]} {ACCESS_KEY[9:]} {ACCESS_KEY} ".encode() * 9
    encodings_by_blob = {
        escape_text(ACCESS_KEY, "%{:02X}"): ["url"],
        quote(escape_text(ACCESS_KEY, "%{:02X}")): ["url", "url"],
        **{
            escape_text(ACCESS_KEY, template): ["unicode"]
            for template in ("\\u{:04x}", "\\x{:02x}", "&#{};", "&#x{:x};")
        },
        "\N{ZERO WIDTH SPACE}".join(ACCESS_KEY): ["unicode"],
        "".join(chr(ord(char) + 0xFEE0) for char in ACCESS_KEY): ["unicode"],
        b64(ACCESS_KEY): ["base64"],
        **{b64(compress(padded)): ["base64", "compressed"] for compress in compressors},
        escape_text(
            b64(gzip.compress(b64(escape_text(ACCESS_KEY, "\\u{:04x}")).encode())),
            "%{:02x}",
        ): [*("url", "base64", "compressed", "base64", "unicode")],
    }
    actual = collect_findings(
        spark, [f"é\nsee {blob} here" for blob in encodings_by_blob]
    )
    assert actual == [
        [("access", 6, 6 + len(blob), encodings)]
        for blob, encodings in encodings_by_blob.items()
    ]


def test_decoded_bytes_are_also_read_as_utf8_and_utf16(spark):
    obfuscated_key = "\N{ZERO WIDTH SPACE}".join(ACCESS_KEY)
    encodings_by_blob = {
        quote(obfuscated_key): ["url", "utf-8", "unicode"],
        b64("".join(chr(ord(char) + 0xFEE0) for char in ACCESS_KEY)): [
            "base64",
            "utf-8",
            "unicode",
        ],
        b64(ACCESS_KEY.encode("utf-16-le")): ["base64", "utf-16"],
        b64(gzip.compress(ACCESS_KEY.encode("utf-16-be"))): [
            "base64",
            "compressed",
            "utf-16",
        ],
    }
    actual = collect_findings(spark, [f"see {blob} here" for blob in encodings_by_blob])
    assert actual == [
        [("access", 4, 4 + len(blob), encodings)]
        for blob, encodings in encodings_by_blob.items()
    ]


def test_detects_compressed_streams_at_any_offset(spark):
    filler = make_random_text(1, 300).encode()
    leak = f"{ACCESS_KEY} {make_random_text(2, 300)}".encode()
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        zip_file.writestr("notes.txt", filler)
        zip_file.writestr("keys.txt", leak)
    filler_stream, leak_stream = (
        quote(gzip.compress(content, mtime=0)) for content in (filler, leak)
    )
    # The last stream is intentionally truncated.
    texts = [
        f"?data={filler_stream}{leak_stream}&page=2",
        b64(archive.getvalue()),
        b64(gzip.compress(leak)[:600]),
    ]
    (gzip_finding,), (zip_finding,), (truncated_finding,) = collect_findings(
        spark, texts
    )
    assert texts[0][gzip_finding.start : gzip_finding.end] == leak_stream
    assert len(texts[1]) / 3 < zip_finding.start < zip_finding.end < len(texts[1])
    assert truncated_finding == ("access", 0, len(texts[2]), ["base64", "compressed"])


ENCODERS = (
    b64,
    lambda text: escape_text(text, "%{:02x}"),
    lambda text: escape_text(text, "&#{};"),
    lambda text: b64(text.encode("utf-16-le")),
    lambda text: quote(zlib.compress(text.encode())),
    lambda text: b64(zstandard.compress(text.encode())),
    lambda text: b64(bz2.compress(text.encode())),
)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(ENCODERS), max_size=4))
def test_detects_secret_under_nested_encodings(encoders):
    blob = ACCESS_KEY
    for encode in encoders:
        blob = encode(blob)
    assert ("access", 4, 4 + len(blob)) in [
        finding[:3] for finding in secrets.find_in_text(f"see {blob} here")
    ]


def test_decompression_bombs_cost_at_most_twice_the_budget(monkeypatch):
    decode_costs = []

    def inner_layers_spy(layer, limit):
        for inner in decoding.inner_layers(layer, limit):
            decode_costs.append(max(inner.cost, len(inner.text)))
            yield inner

    monkeypatch.setattr(secrets, "inner_layers", inner_layers_spy)
    text = " ".join([b64(bz2.compress(b" " * 5_000_000))] * 200)
    assert [
        finding.kind for finding in secrets.find_in_text(text, allowance=1_000_000)
    ] == ["opaque"] * 200
    assert sum(decode_costs) <= 2 * (
        1_000_000 + secrets.DECODED_PER_CHARACTER * len(text)
    )


def test_span_covers_only_the_encoded_secret(spark):
    texts = [
        f"?q=1&{quote(SECRET_ASSIGNMENT)}&page=2",
        f"https://example.invalid/a/{b64(f'just some words: {ACCESS_KEY} and more')}",
        base64.encodebytes(f"{'. ' * 25}{ACCESS_KEY}{' .' * 40}".encode()).decode(),
    ]
    texts_with_findings = zip(texts, collect_findings(spark, texts), strict=True)
    query_span, path_span, multiline_span = (
        text[finding.start : finding.end] for text, (finding,) in texts_with_findings
    )
    assert query_span == VALUE
    assert len(path_span) == 28 and b64(ACCESS_KEY[1:19]) in path_span
    assert len(multiline_span) == 29 and "\n" in multiline_span


def test_reports_oversized_or_deeply_nested_content_as_opaque(spark):
    bomb, deeply_nested = b64(gzip.compress(b" " * 5_000_000)), "&" + "#38;" * 100
    actual = collect_findings(spark, [bomb, deeply_nested], allowance=100_000)
    assert [[finding[:3] for finding in findings] for findings in actual] == [
        [("opaque", 0, len(bomb))],
        [("opaque", 0, len(deeply_nested))],
    ]


@pytest.mark.parametrize(
    "rest", [" plain words" * 200_000, "中文" * 1_000_000], ids=["words", "no spaces"]
)
def test_decodes_nested_escapes_without_rescanning_the_whole_line(monkeypatch, rest):
    layer_lengths = []

    def inner_layers_spy(layer, limit):
        layer_lengths.append(len(layer.text))
        return decoding.inner_layers(layer, limit)

    monkeypatch.setattr(secrets, "inner_layers", inner_layers_spy)
    assert secrets.find_in_text(f"see {NESTED_ESCAPES}{rest}", allowance=0) == []
    assert len(layer_lengths) > 10 and max(layer_lengths[1:]) < 100


def test_densely_escaped_text_consumes_no_allowance():
    text = f"{NESTED_ESCAPES} " * 500
    findings = secrets.find_in_text(text + quote(quote(SECRET_ASSIGNMENT)), allowance=0)
    assert [
        (kind, start >= len(text), end - start) for kind, start, end, _ in findings
    ] == [("assign", True, len(VALUE))]


def test_detects_assignment_with_an_escape_at_any_position():
    assignment = f'"password"   =  {VALUE}'
    for index, char in enumerate(assignment):
        for obfuscated_char in (escape_text(char, "%{:02x}"), f"{char}\N{SOFT HYPHEN}"):
            text = f"a%20b c d e {assignment[:index]}{obfuscated_char}{assignment[index + 1 :]} f g h%20i"
            spans = [
                text[finding.start : finding.end]
                for finding in secrets.find_in_text(text)
            ]
            assert VALUE in [
                unquote(span).replace("\N{SOFT HYPHEN}", "") for span in spans
            ]


def test_scans_large_stream_fully_and_across_chunk_boundaries(monkeypatch):
    blob = b64(gzip.compress(b". " * 20_000_000 + ACCESS_KEY.encode()))
    assert secrets.find_in_text(blob) == [
        ("access", 0, len(blob), ("base64", "compressed"))
    ]
    monkeypatch.setattr(decoding, "PIECE_BYTES", 1000)
    monkeypatch.setattr(decoding, "PIECE_OVERLAP", 30)
    for offset in range(975, 1005):
        blob = b64(lzma.compress(f"{' ' * offset}{ACCESS_KEY}{' ' * 3000}".encode()))
        assert [finding[:3] for finding in secrets.find_in_text(blob)] == [
            ("access", 0, len(blob))
        ]


def test_reports_stream_exceeding_memory_limit_as_opaque():
    large_dict_filters = [
        {"id": lzma.FILTER_LZMA2, "dict_size": 192 << 20, "mf": lzma.MF_HC3}
    ]
    blob = b64(lzma.compress(ACCESS_KEY.encode(), filters=large_dict_filters))
    assert ("opaque", 0, len(blob)) in [
        finding[:3] for finding in secrets.find_in_text(blob)
    ]


def test_scan_terminates_when_a_layer_decodes_to_itself(monkeypatch):
    def decode_identity(layer, limit):
        yield layer.unwrapped("compressed", layer.text, lambda start, end: (start, end))

    monkeypatch.setattr(secrets, "inner_layers", decode_identity)
    assert secrets.find_in_text(ACCESS_KEY) == [("access", 0, 20, ())]


def test_redaction_removes_all_secrets_and_preserves_other_content(spark):
    text_with_secrets = f"é token={'0f' * 10} and {b64(ACCESS_KEY)}"
    docs_df = make_corpus(
        spark,
        [*((*row, None) for row in EDGE_CASE_ROWS), (1, text_with_secrets, 0)],
        "doc_id long, text string, n_chars long",
    )
    redacted_df = redact_secrets(docs_df)
    expected_text = "é token=[REDACTED] and [REDACTED]"
    assert redacted_df.columns == docs_df.columns
    assert to_sorted_tuples(redacted_df) == [
        (1, expected_text, len(expected_text), *row[3:]) if row[0] == 1 else row
        for row in to_sorted_tuples(docs_df)
    ]
    assert scan_secrets(redacted_df).filter("size(findings) > 0").isEmpty()


def test_scan_and_redact_handle_empty_input(spark):
    assert scan_secrets(make_corpus(spark, [])).isEmpty()
    assert redact_secrets(make_corpus(spark, [])).isEmpty()


def test_query_matches_reference_hashes_and_counts_on_sample(spark):
    sample_dir = get_data_folder("sf0.01")
    rows_by_id = index_by_key(queries.secret_spans(spark, sample_dir), "doc_id")
    assert any(row.n_assign for row in rows_by_id.values())
    for doc_id, text in read_sample_rows(sample_dir):
        plaintext_spans = [
            ":".join(map(str, finding))
            for finding in reference_findings(text, whole_matches=True)
        ]
        assert (
            rows_by_id[doc_id].base_sha256
            == hashlib.sha256(",".join(plaintext_spans).encode()).hexdigest()
        )
        assert set(plaintext_spans) <= set(rows_by_id[doc_id].spans.split(","))
        for kind in REFERENCE_PATTERNS:
            assert rows_by_id[doc_id][f"n_{kind}"] == sum(
                span.startswith(kind) for span in plaintext_spans
            )


def test_query_spans_whole_assignment_but_applies_min_length_to_value(spark, tmp_path):
    texts = [
        f"𝒳 Token: '{'0f' * 8}'",
        "password = 'too-short'",
        f"see {b64(f'secret={VALUE}')}",
    ]
    make_corpus(spark, enumerate(texts)).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    plaintext_hash, empty_hash = (
        hashlib.sha256(spans).hexdigest() for spans in (b"assign:2:26,hex:10:26", b"")
    )
    assert to_sorted_tuples(queries.secret_spans(spark, tmp_path)) == [
        (0, 1, 0, 1, plaintext_hash, "assign:2:26,hex:10:26", 0),
        (1, 0, 0, 0, empty_hash, "", 0),
        (2, 0, 0, 0, empty_hash, "assign:4:36", 1),
    ]
