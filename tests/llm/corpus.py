"""Small test corpora. All texts, including any PII, are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    *(
        "row_key",
        "row",
        "rest",
        "copy",
        "part",
        "start",
        "ids",
        "spans",
        "fingerprint",
        "first",
        "keep",
        "topic",
    ),
    *(
        "n_tokens",
        "bucket",
        "quality",
        "probability",
        "vector",
        "shard",
        "block",
        "score",
        "state",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n ",
    "one",
    "Two  WORDS",
    "Grüße, señor:   naïve 東京 😀\r\nIt's <|endoftext|> é ́ \x00\x1c end  ",
    "x" * 30_000,
)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random text with a long-tailed word frequency distribution."""
    syllables = ["ta", "ri", "mo", "nel", "ku", "sha", "é", "lo", "ven", "di"]
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    return " ".join(
        "".join(rng.choices(syllables, weights, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows: each edge-case text, a very long text, a duplicate row, a duplicate id and a null id."""
    rng = random.Random(1)
    duplicate = (20, generate_text(rng, 60))
    extra_rows = [
        (10, generate_text(rng, 40_000)),
        duplicate,
        duplicate,
        (21, generate_text(rng, 50)),
        (21, generate_text(rng, 50)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, start=-2),
        *extra_rows,
        (None, generate_text(rng, 50)),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, row), n_chars=len(row[1] or "")) for row in rows
    ]
    return with_clashing_columns(
        spark.createDataFrame(
            pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
        ).repartition(3)
    )
