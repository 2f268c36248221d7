"""Sample a corpus to target source, language and topic proportions by raking (Deming and Stephan, 1940).

Token counts are aggregated per cell, i.e. per (source, language, topic) stratum. Iterative proportional
fitting scales the cells one dimension at a time until all three marginals match their targets. Each cell
is capped at its available tokens, so its weight serves as the sampling probability for its documents.
"""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attribution_audit.llm.arrays import ByteRows
from attribution_audit.llm.documents import map_texts, row_key, deterministic_uniform
from attribution_audit.llm.tables import stored
from attribution_audit.llm.tokenizer import (
    ENCODING_SLICE_BYTES,
    ID_TYPE,
    BroadcastTokenizer,
)
from attribution_audit.operators.lookup import lookup_join

logger = logging.getLogger(__name__)

DIMENSIONS = ("source", "lang", "topic")
# Each text is assigned the topic with the most keyword matches. Ties go to the topic listed first.
TOPIC_KEYWORDS = {
    "legal": ("license", "licensed", "copyright", "warranty", "liability", "court"),
    "software": ("token", "function", "import", "server", "database", "compiler"),
    "commerce": ("price", "discount", "shipping", "invoice", "checkout", "subscribe"),
    "science": (
        "theorem",
        "experiment",
        "hypothesis",
        "molecule",
        "protein",
        "equation",
    ),
}
GENERAL_TOPIC = "general"

_SCALE_FACTOR_BOUNDS = (1e-30, 1e30)


@dataclass(frozen=True)
class MarginalTarget:
    """Target proportions for one dimension: explicit ``weights``, or token counts raised to ``exponent``.

    An exponent of 1 preserves the corpus distribution and 0 makes it uniform. If ``weights`` is set,
    unlisted values get zero weight; use None as the key for null.
    """

    exponent: float = 1.0
    weights: Mapping[str | None, float] | None = None

    def tokens(
        self, values: Sequence[str | None], available: np.ndarray, budget: float
    ) -> np.ndarray:
        """Allocate ``budget`` across the values, capping each at ``available`` and redistributing the excess."""
        if self.weights is None:
            weights = available**self.exponent * (available > 0)
        else:
            weights = np.array([self.weights.get(value, 0) for value in values], float)
        is_capped = np.zeros(len(values), bool)
        while True:
            uncapped_weight = weights[~is_capped].sum()
            allocation = (
                weights * (budget - available[is_capped].sum()) / (uncapped_weight or 1)
            )
            if not (allocation > available)[~is_capped].any():
                return np.where(is_capped, available, allocation)
            is_capped |= allocation > available


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture sampling settings. ``token_share`` is the fraction of corpus tokens to sample.

    Topics are read from ``topic_column`` if set, and otherwise inferred from ``topic_keywords``.
    Cells are collected and fitted on the driver, so exceeding ``max_cells`` raises an error.
    """

    source: MarginalTarget = MarginalTarget(exponent=0.5)
    lang: MarginalTarget = MarginalTarget(exponent=0.7)
    topic: MarginalTarget = MarginalTarget(exponent=0.9)
    token_share: float = 0.6
    topic_keywords: Mapping[str, Sequence[str]] = field(
        default_factory=TOPIC_KEYWORDS.copy
    )
    tolerance: float = 1e-7
    max_sweeps: int = 2000
    max_cells: int = 1_000_000
    seed: str = "mix"
    topic_column: str | None = None


def rake(
    token_counts: np.ndarray,
    codes: Sequence[np.ndarray],
    targets: Sequence[np.ndarray],
    tolerance: float,
    max_sweeps: int,
) -> tuple[np.ndarray, float]:
    """Return per-cell sampling probabilities and the maximum marginal error as a fraction of total tokens.

    ``codes[d]`` holds each cell's category code in dimension ``d``, and ``targets[d]`` the target tokens per category.
    """
    weights = np.prod(
        [target[code] > 0 for code, target in zip(codes, targets, strict=True)],
        axis=0,
        dtype=float,
    )
    max_error = 0.0
    for _ in range(max_sweeps):
        max_error = 0.0
        for code, target in zip(codes, targets, strict=True):
            marginal = np.bincount(
                code, token_counts * np.minimum(weights, 1), len(target)
            )
            max_error = max(
                max_error,
                np.abs(marginal - target).max(initial=0) / max(token_counts.sum(), 1),
            )
            factors = np.divide(
                target, marginal, out=np.ones(len(target)), where=marginal > 0
            )
            weights = np.clip(weights * factors[code], *_SCALE_FACTOR_BOUNDS) * (
                weights > 0
            )
        if max_error <= tolerance:
            break
    return np.minimum(weights, 1), max_error


def _classify_topics(
    keywords: Mapping[str, Sequence[str]], texts: ByteRows
) -> pa.Array:
    column = texts.to_arrow()
    patterns = (
        rf"\b(?:{'|'.join(map(re.escape, words))})\b" for words in keywords.values()
    )
    match_counts = [
        pc.count_substring_regex(column, pattern, ignore_case=True).to_numpy()
        for pattern in patterns
    ]
    return pa.array([GENERAL_TOPIC, *keywords]).take(
        np.argmax([np.zeros(len(texts)), *match_counts], axis=0)
    )


def _count_tokens(tokenizer: BroadcastTokenizer, texts: ByteRows) -> pa.Array:
    return pa.array(tokenizer.encode(texts).lengths // ID_TYPE.itemsize + 1)


def _assign_strata(
    documents: DataFrame, config: MixtureConfig, *columns: Column | str
) -> DataFrame:
    """Select ``columns`` along with each row's stratum columns and a deterministic uniform ``draw``."""
    if config.topic_column is None:
        topic = map_texts(
            F.col("text"),
            partial(_classify_topics, dict(config.topic_keywords)),
            "string",
        )
    else:
        topic = F.col(config.topic_column).cast("string")
    return documents.select(
        *columns,
        *(F.col(name).cast("string").alias(name) for name in ("source", "lang")),
        topic.alias("topic"),
        deterministic_uniform(config.seed, row_key(documents)).alias("draw"),
    )


def _profile_documents(
    documents: DataFrame, tokenizer_path: str, config: MixtureConfig
) -> DataFrame:
    count_tokens = partial(
        _count_tokens, BroadcastTokenizer(documents.sparkSession, tokenizer_path)
    )
    n_tokens = map_texts(
        F.col("text"), count_tokens, "long", ENCODING_SLICE_BYTES
    ).alias("n_tokens")
    return stored(_assign_strata(documents, config, "doc_id", n_tokens), "profiles")


def _calibrate(profiles: DataFrame, config: MixtureConfig) -> DataFrame:
    """Fit each cell's sampling ``probability``. The result is bounded by ``max_cells``, so it is safe to broadcast."""
    cell_totals = profiles.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens"))
    cells = cell_totals.orderBy(*DIMENSIONS).limit(config.max_cells + 1).toArrow()
    if cells.num_rows > config.max_cells:
        raise ValueError(
            f"over {config.max_cells} cells: group the sources more coarsely, or raise max_cells"
        )

    token_counts = cells["tokens"].to_numpy().astype(float)
    categories = [pc.unique(cells[name]) for name in DIMENSIONS]
    codes = [
        pc.index_in(cells[name], values).to_numpy()
        for name, values in zip(DIMENSIONS, categories, strict=True)
    ]

    def allocate_budget(available: np.ndarray, budget: float) -> list[np.ndarray]:
        return [
            getattr(config, name).tokens(
                values.to_pylist(), np.bincount(code, available, len(values)), budget
            )
            for name, values, code in zip(DIMENSIONS, categories, codes, strict=True)
        ]

    # Cells excluded by one dimension must not count as available tokens for the others.
    eligibility_masks = [
        target[code] > 0
        for code, target in zip(codes, allocate_budget(token_counts, 1), strict=True)
    ]
    eligible_tokens = token_counts * np.logical_and.reduce(eligibility_masks)
    targets = allocate_budget(
        eligible_tokens,
        min(config.token_share * token_counts.sum(), eligible_tokens.sum()),
    )
    probabilities, max_error = rake(
        token_counts, codes, targets, config.tolerance, config.max_sweeps
    )
    if max_error > config.tolerance:
        logger.warning(
            "the targets cannot all be met; the worst is missed by %.2g of the corpus's tokens",
            max_error,
        )
    table = cells.select(DIMENSIONS).append_column(
        "probability", pa.array(probabilities)
    )
    return F.broadcast(profiles.sparkSession.createDataFrame(table))


def compute_mixture_probabilities(
    documents: DataFrame, tokenizer_path: str, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return each row's ``source``, ``lang``, ``topic``, ``n_tokens``, sampling ``probability`` and ``keep`` flag.

    The sampled tokens meet every target in expectation. A category with too few tokens for its target is
    kept in full. If the targets conflict, a warning is logged and the last iteration's fit is used.

    Token counts cover the full text plus an end token, so a null or empty text has one token and the
    general topic. A null source, language or supplied topic is a separate category. Sampling uses a hash of
    id and text, so it is deterministic, gives duplicate rows the same draw, and supports null ids. Empty
    input returns no rows. Other columns are ignored.
    """
    profiles = _profile_documents(documents, tokenizer_path, config)
    weighted = lookup_join(profiles, _calibrate(profiles, config), DIMENSIONS)
    return weighted.select(
        "doc_id",
        *DIMENSIONS,
        "n_tokens",
        "probability",
        F.expr("draw < probability AS keep"),
    )


def sample_mixture(
    documents: DataFrame, tokenizer_path: str, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return all columns of the rows that ``compute_mixture_probabilities`` keeps, without shuffling any text."""
    cell_probabilities = _calibrate(
        _profile_documents(documents, tokenizer_path, config), config
    )
    stratified = _assign_strata(documents, config, F.struct("*").alias("row"))
    return (
        lookup_join(stratified, cell_probabilities, DIMENSIONS)
        .filter("draw < probability")
        .select("row.*")
    )
