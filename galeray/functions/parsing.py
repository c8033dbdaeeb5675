"""Lenient parsers for manually entered values and raw JSON. Unparseable input becomes null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CHARS = " \t\r\n"
NUMBER_PATTERN = r"\A[ \t\r\n]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*\z"
DAY_MONTH_YEAR_PATTERN = r"\A(\d{1,2})/(\d{1,2})/((?!0000)\d{4})\z"

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d"
_SECONDS = r":\d\d(\.\d+)?"
_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "mismatch",
}


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def to_number(text: Column) -> Column:
    """Parse a plain decimal with optional sign and exponent. `NaN`, `12,5` and `1d` become null."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def strip_percent_sign(text: Column) -> Column:
    """Remove every `%` and trim surrounding whitespace."""
    return trim_whitespace(F.replace(text, F.lit("%")))


def percent_to_fraction(text: Column) -> Column:
    """Parse a percentage as a fraction, so `33.5%` becomes 0.335. A bare `45` is also treated as a percentage."""
    return to_number(strip_percent_sign(text)) / 100


def parse_day_first_date(text: Column) -> Column:
    """Parse a date in day/month/year format."""
    text = trim_whitespace(text)
    year_first = F.regexp_replace(text, DAY_MONTH_YEAR_PATTERN, "$3-$2-$1")
    return F.when(text.rlike(DAY_MONTH_YEAR_PATTERN), year_first.try_cast("date"))


def parse_leading_date(text: Column | str) -> Column:
    """Parse the ISO date at the start of a string, ignoring any trailing text."""
    return F.regexp_extract(text, rf"\A{_DATE}", 0).try_cast("date")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO date or datetime as a timestamp. A missing offset means UTC, regardless of session time zone."""
    normalized = (
        F.when(text.rlike(rf"\A{_DATE}{_TIME}{_SECONDS}{_ZONE}\z"), text)
        .when(text.rlike(rf"\A{_DATE}{_TIME}{_SECONDS}\z"), F.concat(text, F.lit("Z")))
        .when(
            text.rlike(rf"\A{_DATE}{_TIME}{_ZONE}\z"),
            F.regexp_replace(text, _TIME, "$0:00"),
        )
        .when(text.rlike(rf"\A{_DATE}{_TIME}\z"), F.concat(text, F.lit(":00Z")))
        .when(text.rlike(rf"\A{_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")


def parse_strict_json(text: Column, data_type: str) -> Column:
    """Parse text as `data_type`, returning null unless the entire string is valid JSON matching that schema.

    `from_json` alone returns partial results for malformed documents and ignores anything after
    the first value. To detect this, the text is wrapped as the first value of a two-key object, with
    keys derived from its hash. The parsed keys match only if the text is exactly one complete value.
    """
    digest = F.xxhash64(text).cast("string")
    first_key = F.concat(F.lit("first "), digest)
    last_key = F.concat(F.lit("last "), digest)
    envelope = F.from_json(
        F.concat(
            F.lit('{"members":{"'),
            first_key,
            F.lit('":'),
            text,
            F.lit(',"'),
            last_key,
            F.lit('":null}}'),
        ),
        f"members map<string, {data_type}>, mismatch string",
        _STRICT_JSON_OPTIONS,
    )

    def is_valid(parsed: Column) -> Column:
        return (
            F.map_keys(parsed.members) == F.array(first_key, last_key)
        ) & parsed.mismatch.isNull()

    return F.get(
        F.map_values(F.get(F.filter(F.array(envelope), is_valid), 0).members), 0
    )


def optimization_barrier(value: Column) -> Column:
    """Wrap `value` so that downstream filters and projections reuse it instead of recomputing it.

    Catalyst inlines an expression into every pushed-down filter, which would parse the same
    payload several times. It does not inline through a generator.
    """
    return F.explode(F.array(value))


def quoted(name: str) -> str:
    """Escape and backtick-quote an externally supplied column name for use in an expression."""
    return "`" + name.replace("`", "``") + "`"
