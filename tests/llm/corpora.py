"""Small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

type Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally, plus two that require quoting.
CLASHING_NAMES = """document key identity node size shard slot part found masked kept chunk words tokens values score
    n_words repetition start a.b `c""".split()

# The letter A under nested percent-encoding and under nested HTML escaping.
NESTED_ESCAPES = "%2525252541 and &#38;#38;#38;#38;#65;"

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_random_text(seed: int, num_words: int) -> str:
    """Generate `num_words` random words. Texts from different seeds are very unlikely to share word n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvwyé", k=rng.randint(4, 7)))
        for _ in range(num_words)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


EDGE_CASE_ROWS: Rows = [
    (1001, None),
    (1002, ""),
    (1003, " \t\r\n\x0b\x0c "),
    (1004, "Ünï 𝒳 中文  İ \x00 x\x1fy"),
    (1005, make_random_text(1005, 30_000)),
    (1006, "z" * 20_000),
    *[(1007, make_random_text(1007, 60))] * 2,
    (1008, make_random_text(1007, 60)),
    (1009, make_random_text(1, 55)),
    (1009, make_random_text(2, 55)),
    (None, make_random_text(1007, 60)),
    (None, make_random_text(3, 55)),
    (None, None),
    (-5, "word"),
]


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names may collide with an operator's own."""
    extra_cols = (
        F.lit(None if name == "key" else name).cast("string").alias(name)
        for name in CLASHING_NAMES
    )
    return make_df(spark, schema, rows).repartition(3).select("*", *extra_cols)


def read_sample_rows(
    folder: str, *columns: str, table: str = "documents"
) -> list[tuple]:
    """Read the given columns of a sample table as tuples, defaulting to `doc_id` and `text`."""
    arrow_table = pq.read_table(
        f"{folder}/{table}.parquet", columns=list(columns or ("doc_id", "text"))
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching `tests.support.to_sorted_tuples`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
