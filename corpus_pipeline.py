"""Convert raw documents into training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is
the input table directory. Every stage except the last preserves its input columns, including extra ones.
See the docstring of each stage's operator for how it handles nulls, empty and very long texts,
duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from attribution_audit.llm.mixing import sample_mixture
from attribution_audit.llm.packing import pack_sequences
from attribution_audit.llm.pii import redact_pii
from attribution_audit.llm.pii_examples import generate_synthetic_examples
from attribution_audit.llm.pii_tagger import train_tagger
from attribution_audit.llm.quality import filter_by_quality
from attribution_audit.llm.queries import TRAINING_END_ID, TRAINING_TOKENIZER
from attribution_audit.llm.simhash import drop_near_duplicates
from attribution_audit.llm.tables import low_memory_writes, read_corpus_table
from attribution_audit.llm.tokenizer import tokenizer_file
from attribution_audit.sinks.workspace import StagingArea


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using those labelled high quality as the target distribution."""
    return filter_by_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``, keeping every row."""
    return redact_pii(docs, train_tagger(generate_synthetic_examples(spark)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token proportions by source, language and topic."""
    return sample_mixture(docs, tokenizer_file(TRAINING_TOKENIZER))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token ids into sequences whose lengths are powers of two."""
    return pack_sequences(docs, tokenizer_file(TRAINING_TOKENIZER), TRAINING_END_ID)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("pii", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from ``documents``, materializing each stage to shared storage for the next."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with StagingArea(spark) as staging, low_memory_writes(spark):
        for _, stage in cleaning_stages:
            docs = staging.save(stage(spark, docs, sf_dir))
        # Packing materializes its own chunks, so its result stays valid after the staging tables are deleted.
        return packing_stage(spark, docs, sf_dir)
