"""Decode one layer of encoding from a text while mapping decoded spans back to their source offsets."""

import base64
import bz2
import lzma
import re
import struct
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import zstandard

PERCENT_ESCAPE = r"%[0-9A-Fa-f]{2}"
_HEX_ESCAPE = r"\\x#{2}|[\\%]u#{4}|\\U#{8}|\\u\{#{1,6}\}".replace("#", "[0-9A-Fa-f]")
_ENTITY = r"&#[xX][0-9A-Fa-f]{1,6};|&#[0-9]{1,7};"

# The soft hyphen and the zero-width characters, and the full-width forms of ASCII.
_INVISIBLE_CHARS = "".join(map(chr, (0x00AD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)))
_FULL_WIDTH = "\N{FULLWIDTH EXCLAMATION MARK}-\N{FULLWIDTH TILDE}"
_FULL_WIDTH_SHIFT = 0xFEE0
UNICODE_ESCAPE = (
    rf"""{_HEX_ESCAPE}|{_ENTITY}|\\[\\/"']|[{_INVISIBLE_CHARS}{_FULL_WIDTH}]"""
)

# Decoded layers store one byte per character. Match the same obfuscation characters in UTF-8, and ASCII in UTF-16.
_OBFUSCATION_CHARS = (
    *_INVISIBLE_CHARS,
    *(
        chr(code_point + _FULL_WIDTH_SHIFT)
        for code_point in range(ord("!"), ord("~") + 1)
    ),
)
_UTF8_OBFUSCATION_CHAR = re.compile(
    "|".join(character.encode().decode("latin-1") for character in _OBFUSCATION_CHARS)
)
_UTF16_RUN = re.compile(r"(?:[\t\r\n\x20-\x7e]\x00){15,}+[\t\r\n\x20-\x7e]?")

# A secret spans at most three words of printable ASCII: a key, a separator and a value. This pattern matches the rest
# of the current word plus two more, and also works on reversed text.
_CONTEXT_MARGIN = re.compile(r"[!-~]*+(?: ++[!-~]++){0,2}")

# Up to this depth, escape schemes are decoded in every order. Deeper layers use one fixed order to limit branching.
_ANY_ORDER_DEPTH = 4

# The minimum run length fits the shortest secret. Lines wrapped at common widths are treated as one run.
BASE64_RUN = r"[A-Za-z0-9+/_-]{22,}"
_BASE64_BLOCK = re.compile(
    rf"(?<![A-Za-z0-9+/_-])(?:(?:[A-Za-z0-9+/]{{60,76}}\r?\n)+[A-Za-z0-9+/]+|{BASE64_RUN})=*"
)
_READABLE_RUN = re.compile(rb"(?:[\t\x20-\x7e]|\xc2\xad|[\xe2\xef][\x80-\xbf]{2}){16}")

# Format name -> (magic-byte pattern, decompressor factory).
_COMPRESSION_FORMATS = {
    "gzip": (r"\x1f\x8b\x08", lambda: zlib.decompressobj(zlib.MAX_WBITS | 16)),
    "zlib": (r"x[\x01\x9c\xda]|\Ax\x5e", lambda: zlib.decompressobj()),
    "zip": (
        r"PK\x03\x04.{4}\x08\x00.{20}",
        lambda: zlib.decompressobj(-zlib.MAX_WBITS),
    ),
    "bzip2": (r"BZh[1-9]1AY&SY", lambda: bz2.BZ2Decompressor()),
    "xz": (r"\xfd7zXZ\x00", lambda: lzma.LZMADecompressor(memlimit=128 << 20)),
    "zstandard": (
        r"\x28\xb5\x2f\xfd",
        lambda: zstandard.ZstdDecompressor().decompressobj(),
    ),
}
_STREAM_START = re.compile(
    "|".join(
        f"(?P<{name}>{magic})" for name, (magic, _) in _COMPRESSION_FORMATS.items()
    ),
    re.DOTALL,
)

# Input bytes per decompression call. Zstandard has no output limit option, but this size caps it at 8 MB per call.
_STEP_BYTES = 256

# Approximate size of each buffered chunk of decompressed output, and its overlap with the previous chunk.
PIECE_BYTES, PIECE_OVERLAP = 32 << 20, 1 << 20


class Layer(NamedTuple):
    """A text and the encodings decoded to produce it. `origin` maps its spans to spans of the source document.

    `cost` is the number of bytes decoded or decompressed for this layer. `is_opaque` is set if it could not be read
    within the resource limits.
    """

    text: str
    encodings: tuple[str, ...] = ()
    origin: Callable[[int, int], tuple[int, int]] = lambda start, end: (start, end)
    cost: int = 0
    is_opaque: bool = False

    def unwrapped(
        self, encoding: str, text: str, map_span: Callable[[int, int], tuple[int, int]]
    ) -> "Layer":
        """Return a decoded child layer. `map_span` maps the child's spans to spans of this layer."""
        return Layer(
            text,
            (*self.encodings, encoding),
            lambda start, end: self.origin(*map_span(start, end)),
        )


def _decode_percent_escape(escape: str) -> str:
    return chr(int(escape[1:], 16))


def _decode_unicode_escape(escape: str) -> str:
    if len(escape) == 1:
        return (
            "" if escape in _INVISIBLE_CHARS else chr(ord(escape) - _FULL_WIDTH_SHIFT)
        )
    if len(escape) == 2:
        return escape[1]
    is_decimal = escape[0] == "&" and escape[2] not in "xX"
    code_point = int(escape[2:].strip("xX{};"), 10 if is_decimal else 16)
    return (
        chr(code_point) if code_point <= sys.maxunicode else "\N{REPLACEMENT CHARACTER}"
    )


def _decode_utf8_char(encoded: str) -> str:
    return encoded.encode("latin-1").decode()


def _map_escaped_span(
    starts: np.ndarray, ends: np.ndarray, start: int, end: int
) -> tuple[int, int]:
    return int(starts[start]), int(ends[end - 1])


class _EscapeScheme(NamedTuple):
    """An escape syntax: its name, its pattern and a function that decodes one escape sequence."""

    encoding: str
    pattern: re.Pattern
    character: Callable[[str], str]

    def undone(self, layer: Layer, first: int, end: int) -> Layer:
        starts = np.arange(first, end, dtype=np.int32)
        ends = starts + 1
        keep_mask = np.ones(len(starts), bool)
        for escape in self.pattern.finditer(layer.text, first, end):
            ends[escape.start() - first] = escape.end()
            keep_mask[
                escape.start()
                - first
                + len(self.character(escape[0])) : escape.end()
                - first
            ] = False
        text = self.pattern.sub(
            lambda escape: self.character(escape[0]), layer.text[first:end]
        )
        return layer.unwrapped(
            self.encoding,
            text,
            partial(_map_escaped_span, starts[keep_mask], ends[keep_mask]),
        )


_TEXT_ESCAPE_SCHEMES = (
    _EscapeScheme("url", re.compile(PERCENT_ESCAPE), _decode_percent_escape),
    _EscapeScheme("unicode", re.compile(UNICODE_ESCAPE), _decode_unicode_escape),
)
_BYTE_ESCAPE_SCHEMES = (
    _EscapeScheme("utf-8", _UTF8_OBFUSCATION_CHAR, _decode_utf8_char),
    *_TEXT_ESCAPE_SCHEMES,
)


def _find_escaped_spans(text: str, escape_pattern: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of words containing escapes, with context. Spans separated only by spaces are merged."""
    span_start = span_end = 0
    for word in re.finditer(f"(?:{escape_pattern})[!-~]*+", text):
        context_start = (
            word.start()
            - _CONTEXT_MARGIN.match(text[span_end : word.start()][::-1]).end()
        )
        if text[span_end:context_start].strip(" "):
            yield span_start, span_end
            span_start = context_start
        span_end = _CONTEXT_MARGIN.match(text, word.end()).end()
    yield span_start, span_end


def _decode_escapes(layer: Layer) -> Iterator[Layer]:
    """Decode each escaped span one scheme at a time, including its context so that a value stays next to its key."""
    schemes = _BYTE_ESCAPE_SCHEMES if layer.encodings else _TEXT_ESCAPE_SCHEMES
    for start, end in _find_escaped_spans(
        layer.text, "|".join(scheme.pattern.pattern for scheme in schemes)
    ):
        matched_schemes = [
            scheme
            for scheme in schemes
            if scheme.pattern.search(layer.text, start, end)
        ]
        for scheme in (
            matched_schemes
            if len(layer.encodings) < _ANY_ORDER_DEPTH
            else matched_schemes[:1]
        ):
            yield scheme.undone(layer, start, end)


def _map_base64_span(
    digits: np.ndarray, size: int, block_end: int, start: int, end: int
) -> tuple[int, int]:
    return int(digits[start * 4 // 3]), (
        block_end if end == size else int(digits[(end * 4 - 1) // 3]) + 1
    )


def _find_base64_blocks(text: str) -> Iterator[tuple[int, str]]:
    """Yield the offset and text of each base64 run. Wrapped blocks are yielded both whole and line by line."""
    for block in _BASE64_BLOCK.finditer(text):
        yield block.start(), block[0]
        if "\n" in block[0]:
            yield from (
                (block.start() + line.start(), line[0])
                for line in re.finditer(rf"{BASE64_RUN}=*", block[0])
            )


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    """Decode base64 runs that contain readable text or compressed data.

    All four alignments are tried, because a prefix such as a URL path can shift the digits.
    """
    for block_start, block in _find_base64_blocks(layer.text):
        digits = re.sub(r"[\r\n=]", "", block)
        for shift in range(4):
            aligned_digits = digits[
                shift : len(digits) - ((len(digits) - shift) % 4 == 1)
            ]
            data = base64.urlsafe_b64decode(aligned_digits + "==")
            text = data.decode("latin-1")
            if (
                _STREAM_START.match(text)
                or _READABLE_RUN.search(data)
                or _UTF16_RUN.search(text)
            ):
                is_digit = np.isin(
                    np.frombuffer(block.encode(), np.uint8), list(b"\r\n="), invert=True
                )
                digit_offsets = block_start + np.flatnonzero(is_digit)[shift:]
                map_span = partial(
                    _map_base64_span, digit_offsets, len(data), block_start + len(block)
                )
                yield layer.unwrapped("base64", text, map_span)._replace(cost=len(data))


def _map_utf16_span(first: int, last: int, start: int, end: int) -> tuple[int, int]:
    return first + 2 * start, min(first + 2 * end, last)


def _decode_utf16(layer: Layer) -> Iterator[Layer]:
    """Decode runs of ASCII stored as UTF-16 in either byte order, as found in encoded shell commands."""
    for run in _UTF16_RUN.finditer(layer.text):
        yield layer.unwrapped(
            "utf-16", run[0][::2], partial(_map_utf16_span, *run.span())
        )


class _CompressedStream:
    """A compressed stream, scanned once to find its `size` and `end`, decompressing at most `max_bytes` bytes.

    A corrupt stream yields the data before the corruption. The true end of a corrupt or opaque stream is unknown.
    """

    def __init__(self, header: re.Match, max_bytes: int) -> None:
        self._header = header
        self._limit = max_bytes
        self.start = header.start()
        self.end = self.start
        self.is_complete = False
        self.is_opaque = False
        self.size = sum(map(len, self._read()))

    def _read(self) -> Iterator[bytes]:
        header, size = self._header, 0
        text, format_name, self.end = header.string, header.lastgroup, self.start
        if format_name == "zip":
            # A ZIP local file header ends with the lengths of the file name and the extra field.
            self.end = header.end() + sum(
                struct.unpack("<2H", header[0][-4:].encode("latin-1", "replace"))
            )
        decompressor = _COMPRESSION_FORMATS[format_name][1]()
        while size < self._limit and not decompressor.eof:
            # Some decompressors buffer data beyond the requested output length; drain it before adding input.
            needs_input = getattr(decompressor, "needs_input", True)
            compressed = text[self.end : self.end + _STEP_BYTES * needs_input].encode(
                "latin-1", "replace"
            )
            if needs_input and not compressed:
                break
            max_length_args = (
                [min(self._limit - size, PIECE_BYTES)]
                if hasattr(decompressor, "needs_input")
                else []
            )
            try:
                content = decompressor.decompress(compressed, *max_length_args)[
                    : self._limit - size
                ]
            except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError) as error:
                self.is_opaque = "memory" in str(error).lower()
                return
            size, self.end = size + len(content), self.end + len(compressed) - len(
                decompressor.unused_data
            )
            yield content
        self.is_complete, self.is_opaque = 0 < size < self._limit, size >= self._limit

    def pieces(self) -> Iterator[str]:
        """Decompress the stream again and yield its content in overlapping chunks."""
        buffer = bytearray()
        for content in self._read():
            if len(buffer) >= PIECE_BYTES:
                yield buffer.decode("latin-1")
                del buffer[:-PIECE_OVERLAP]
            buffer += content
        yield buffer.decode("latin-1")


def _find_compressed_streams(text: str, max_bytes: int) -> Iterator[_CompressedStream]:
    """Yield the compressed streams in `text` until their total decompressed size reaches `max_bytes`."""
    position = 0
    while max_bytes > 0 and (header := _STREAM_START.search(text, position)):
        yield (stream := _CompressedStream(header, max_bytes))
        position = max(stream.end, stream.start + 1)
        max_bytes = max_bytes - stream.size


def _decompress_stream(layer: Layer, stream: _CompressedStream) -> Iterator[Layer]:
    """Yield one layer per decompressed chunk.

    Every span maps back to the whole stream. A stream with no known end extends to the end of its parent layer.
    """
    span = stream.start, stream.end if stream.is_complete else len(layer.text)
    for index, chunk in enumerate([""] if stream.is_opaque else stream.pieces()):
        inner_layer = layer.unwrapped("compressed", chunk, lambda *_: span)
        yield inner_layer._replace(
            cost=0 if index else stream.size, is_opaque=stream.is_opaque
        )


def _mask_streams(layer: Layer, streams: Iterable[_CompressedStream]) -> Layer:
    """Replace the given streams with spaces, because compressed bytes can match escape patterns by chance."""
    parts, position = [], 0
    for stream in streams:
        parts += [
            layer.text[position : stream.start],
            " " * (stream.end - stream.start),
        ]
        position = stream.end
    return layer._replace(text="".join([*parts, layer.text[position:]]))


def inner_layers(layer: Layer, max_bytes: int) -> Iterator[Layer]:
    """Yield every layer produced by one decoding step, decompressing at most `max_bytes` bytes in total."""
    if layer.encodings:
        streams = list(_find_compressed_streams(layer.text, max_bytes))
        for stream in streams:
            yield from _decompress_stream(layer, stream)
        layer = _mask_streams(
            layer, (stream for stream in streams if stream.is_complete)
        )
        yield from _decode_utf16(layer)
    yield from _decode_escapes(layer)
    yield from _decode_base64(layer)
