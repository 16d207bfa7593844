"""Temperature-based data mixing: weight sources with one exponent, then sample permuted blocks up to a token budget."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.arrays import with_pushdown_barrier, vector_literal
from tallyforge.llm.frames import unpack_row, pack_row
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import add_global_row_numbers
from tallyforge.runtime import materialize

# Each Spark job evaluates every midpoint that the next six bisection steps could need.
HALVINGS_PER_JOB, BISECTION_JOBS = 6, 5
# Fewer than n keys can each hold more than 1/n of all tokens, which bounds the size of the hot-key broadcast.
MAX_HOT_KEYS = 1_000_000


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for mixing sources.

    ``entropy`` is the minimum entropy of the weights, as a fraction of the entropy of uniform weights. No source is
    repeated more than ``max_epochs`` times, even if that misses the entropy target, so an entropy of 1 gives the most
    uniform mixture within that limit. ``budget`` is the number of tokens to sample, as a multiple of the corpus size.
    """

    entropy: float = 0.97
    max_epochs: float = 2.0
    budget: float = 0.9
    block_tokens: int = 2**16
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.entropy <= 1 and 0 < self.budget <= self.max_epochs < math.inf
        ):
            raise ValueError(
                "The entropy lies between 0 and 1, and the budget above 0 and within a finite max_epochs."
            )


def word_count() -> Column:
    """Count whitespace-separated words in ``text``, as a proxy for the token count before tokenization."""
    return F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))


def compute_source_weights(
    totals_df: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and the token ``quota`` to a materialized DataFrame of positive ``source_tokens``.

    Weights are proportional to ``source_tokens ** exponent``. The exponent is the largest value up to 1 that meets
    the entropy target, increased if needed to respect ``max_epochs``. Sources are never collected to the driver.
    """
    num_sources, total_tokens, min_tokens = totals_df.selectExpr(
        "count(*)", "sum(source_tokens)", "min(source_tokens)"
    ).first()
    token_budget = config.budget * (total_tokens or 0)

    def compute_power_sums(exponents: np.ndarray) -> np.ndarray:
        candidates_df = totals_df.select(
            "source_tokens", F.posexplode(vector_literal(exponents))
        )
        terms_df = candidates_df.selectExpr("pos", "pow(source_tokens, col) AS term")
        sum_rows = (
            terms_df.groupBy("pos")
            .agg(F.sum("term"), F.expr("sum(term * ln(term))"))
            .collect()
        )
        return np.array(sorted(sum_rows))[:, 1:].T

    def is_too_low(exponents: np.ndarray) -> np.ndarray:
        norm, weighted_logs = compute_power_sums(exponents)
        # The smallest source is repeated most, so it is the only one that needs checking.
        exceeds_max_epochs = (
            token_budget * min_tokens ** (exponents - 1) / norm > config.max_epochs
        )
        return exceeds_max_epochs | (
            np.log(norm) - weighted_logs / norm
            >= config.entropy * math.log(num_sources) - 1e-12
        )

    exponent = _bisect(is_too_low) if num_sources else 1.0
    norm = compute_power_sums(np.array([exponent]))[0, 0] if num_sources else 1.0
    weighted_df = totals_df.withColumns(
        {"exponent": F.lit(exponent), "weight": F.pow("source_tokens", exponent) / norm}
    )
    return weighted_df.withColumn(
        "quota", F.round(F.col("weight") * token_budget).cast("bigint")
    )


def _bisect(is_too_low: Callable[[np.ndarray], np.ndarray]) -> float:
    low, high = 0.0, 1.0
    for _ in range(BISECTION_JOBS):
        points = np.linspace(low, high, 2**HALVINGS_PER_JOB + 1)
        too_low = is_too_low(points)
        left = 0
        right = len(points) - 1
        if too_low[right]:
            break
        while right - left > 1:
            middle = (left + right) // 2
            left, right = (middle, right) if too_low[middle] else (left, middle)
        low, high = points[left], points[right]
    return float(high)


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Sample documents by ``source`` into a mixture, returning one row for each time a document is sampled.

    Each source's rows are hashed on the ``identity`` columns into blocks of about ``config.block_tokens`` tokens, so
    no task holds an entire source. Hot keys (many rows with the same identity) are salted to spread them as well.
    Each epoch uses a new seeded permutation of the blocks, and sampling stops at the document boundary nearest to the
    source's quota.

    Adds ``n_tokens`` (``tokens``, defaulting to the word count), the source's ``weight``, ``epoch``, ``block``, the
    ``token_offset`` in the source's token stream, and a ``position`` from 0 to 1 that interleaves all sources evenly.

    A null source is treated as its own source. Rows with no tokens, such as null or empty texts, are never sampled,
    and long texts are never truncated. Duplicates and rows with a null id are sampled like any other. The result does
    not depend on input order or partitioning. Other columns are preserved unless an added one overwrites them.
    """
    rows_df = docs.select(
        pack_row(),
        F.xxhash64("source", F.isnull("source")).alias("origin"),
        F.xxhash64(F.lit(config.seed), *identity).alias("draw"),
        with_pushdown_barrier(
            (word_count() if tokens is None else tokens).cast("bigint")
        ).alias("n_tokens"),
    ).filter("n_tokens > 0")
    rows_df, sizes_df = _salt_hot_keys(
        rows_df, materialize(rows_df.drop("row")), config.block_tokens
    )
    totals_df = sizes_df.groupBy("origin").agg(
        F.sum("n_tokens").alias("source_tokens"), F.count("*").alias("documents")
    )
    quotas_df = compute_source_weights(materialize(totals_df), config).filter(
        "quota > 0"
    )

    def assign_blocks(df: DataFrame) -> DataFrame:
        with_quotas_df = lookup_join(df, quotas_df, ["origin"], uses="documents")
        return with_quotas_df.selectExpr(
            "*", f"pmod(draw, ceil(source_tokens / {config.block_tokens})) AS block"
        )

    schedule_df = _schedule_block_epochs(assign_blocks(sizes_df), config.seed)
    offset_sql = "sum(n_tokens) OVER (PARTITION BY origin, block ORDER BY draw ROWS UNBOUNDED PRECEDING) - n_tokens"
    joined_df = assign_blocks(rows_df).join(
        schedule_df.hint("shuffle_hash"), ["origin", "block"]
    )
    sampled_df = joined_df.selectExpr("*", f"{offset_sql} AS tokens_before").selectExpr(
        "*", "inline(visits)"
    )
    sampled_df = sampled_df.selectExpr(
        "*", "block_offset + tokens_before AS token_offset"
    )
    sampled_df = sampled_df.selectExpr(
        "*", "(token_offset + n_tokens / 2) / quota AS position"
    ).filter("position < 1")
    return unpack_row(
        sampled_df, "n_tokens", "weight", "epoch", "block", "token_offset", "position"
    )


def _salt_hot_keys(
    rows_df: DataFrame, sizes_df: DataFrame, block_tokens: int
) -> tuple[DataFrame, DataFrame]:
    """Return both DataFrames with ``draw`` salted per row for keys whose duplicates would overflow a block."""
    key_stats_df = sizes_df.groupBy("draw").agg(
        F.expr("sum(n_tokens) - max(n_tokens) AS repeated")
    )
    threshold = F.greatest(
        F.lit(block_tokens), sizes_df.agg(F.sum("n_tokens") / MAX_HOT_KEYS).scalar()
    )
    hot_keys_df = materialize(
        key_stats_df.filter(F.col("repeated") > threshold).select("draw")
    )
    if hot_keys_df.isEmpty():
        return rows_df, sizes_df

    # Duplicate rows have no natural tiebreaker, so materialize the non-deterministic one before anything depends on it.
    hot_rows_df = materialize(
        rows_df.join(F.broadcast(hot_keys_df), "draw").withColumn(
            "tie", F.monotonically_increasing_id()
        )
    )
    numbered_df = add_global_row_numbers(
        hot_rows_df, ["draw", "origin", "n_tokens", "tie"], "copy"
    )
    salted_df = numbered_df.withColumn("draw", F.xxhash64("draw", "copy"))

    def replace_hot_rows(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(hot_keys_df), "draw", "left_anti").unionByName(
            salted_df.select(*df.columns)
        )

    return replace_hot_rows(rows_df), replace_hot_rows(sizes_df)


def _schedule_block_epochs(sizes_df: DataFrame, seed: int) -> DataFrame:
    """Return, per block, the epochs in which it starts within the quota, with its offsets in the source's stream."""
    blocks_df = sizes_df.groupBy("origin", "block", "quota", "source_tokens").agg(
        F.sum("n_tokens").alias("tokens")
    )
    block_epochs_df = blocks_df.selectExpr(
        "*", "explode(sequence(0, int(ceil(quota / source_tokens)) - 1)) AS epoch"
    )
    sort_keys = [
        "origin",
        "epoch",
        F.xxhash64(F.lit(seed), "origin", "epoch", "block"),
        "block",
    ]
    offsets_df = add_global_row_numbers(
        block_epochs_df, sort_keys, "turn", totals=["tokens"]
    )
    offsets_df = materialize(
        offsets_df.selectExpr(
            "origin", "block", "epoch", "quota", "running_tokens - tokens AS start"
        )
    )
    source_starts_df = offsets_df.groupBy("origin").agg(
        F.min("start").alias("source_start"), F.count("*").alias("turns")
    )
    joined_df = lookup_join(
        offsets_df, materialize(source_starts_df), ["origin"], uses="turns"
    )
    within_quota_df = joined_df.selectExpr(
        "*", "start - source_start AS block_offset"
    ).filter("block_offset < quota")
    return within_quota_df.groupBy("origin", "block").agg(
        F.expr("collect_list(struct(epoch, block_offset)) AS visits")
    )
