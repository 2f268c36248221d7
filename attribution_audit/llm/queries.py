"""Queries that run each operator on its full input table with production settings.

Texts, ids and spans are reduced to counts and checksums here, so that two runs are cheap to compare.
The operators themselves return the full data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.llm.chat import format_segments, join_segments, unescape
from attribution_audit.llm.kd_search import KdForest
from attribution_audit.llm.mixing import compute_mixture_probabilities
from attribution_audit.llm.multi_index import MultiIndex
from attribution_audit.llm.packing import pack_sequences
from attribution_audit.llm.pii import find_pii
from attribution_audit.llm.pii_examples import generate_synthetic_examples
from attribution_audit.llm.pii_patterns import PATTERN_KINDS
from attribution_audit.llm.pii_tagger import train_tagger
from attribution_audit.llm.quality import importance_resample
from attribution_audit.llm.repeats import deduplicate_substrings
from attribution_audit.llm.simhash import cluster_near_duplicates
from attribution_audit.llm.tables import read_corpus_table
from attribution_audit.llm.token_store import TokenStore
from attribution_audit.llm.tokenizer import tokenizer_file
from attribution_audit.sinks.workspace import new_temp_folder

# Tokenizer files and their end-of-document token ids.
STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2
TRAINING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_END_ID = 1

# Brute-force DuckDB reference query for ``exact_neighbours``.
EXACT_NEIGHBOURS_SQL = """
WITH grid AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS point
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.point, other.point)::BIGINT AS score
    FROM grid AS query JOIN grid AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def _count_spans(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the pattern-matched ones."""
    detections = find_pii(
        read_corpus_table(spark, data_dir, "documents"),
        train_tagger(generate_synthetic_examples(spark)),
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return detections.select(
        "doc_id",
        *(
            _count_spans(pattern_spans, kind).alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a token store, and read back each document's offset, length and checksum."""
    store = TokenStore(spark, output_dir or new_temp_folder(spark, "token-store"))
    store.write(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_file(STORE_TOKENIZER),
        STORE_END_ID,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes, and return each document's removal counts and a checksum of the rest."""
    return deduplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence assigned to each document chunk. Every chunk fills a whole sequence."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return pack_sequences(
        documents, tokenizer_file(TRAINING_TOKENIZER), TRAINING_END_ID
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "bucket",
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for every 20th embedding using multi-index hashing."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return MultiIndex(embeddings).search(
        embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the high-quality target, and whether it is sampled."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return importance_resample(documents, labels)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by integer inner product for every 50th embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return KdForest(embeddings).search(
        embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome in a mixture balanced by source, language and topic."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return compute_mixture_probabilities(documents, tokenizer_file(TRAINING_TOKENIZER))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, parse the result back, and return checksums of the turns and the text used for loss."""
    joined = join_segments(format_segments(conversations))
    turns = F.regexp_extract_all(
        "formatted", F.lit(r"(?s)<\|im_start\|>(.*?)<\|im_end\|>\n")
    )
    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    parsed = joined.withColumns(
        {"turns": turns, "trained": unescape(F.array_join(loss_segments["text"], ""))}
    )
    unescaped_turns = F.transform(
        "turns", lambda turn: F.concat(unescape(turn), F.lit("\n"))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(unescaped_turns, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
        "complete",
    )
