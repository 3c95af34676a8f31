"""Quality selection by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models over hashed unigrams and bigrams represent the target text and the raw
corpus. A document's importance weight is its likelihood ratio under the two models. Adding Gumbel
noise to the log weights and taking the top k samples k documents without replacement, in
proportion to their weights.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm import tasks
from starwright.llm.words import (
    GOLDEN_RATIO_64,
    WHITESPACE_PATTERN,
    WordBatch,
    sizes_to_offsets,
    build_translation_table,
)
from starwright.operators.ranking import add_row_numbers

BUCKET_BITS = 16
NUM_BUCKETS = 1 << BUCKET_BITS

# Tokenization preserves case and treats each run of punctuation as a separate token.
_NORMALIZATION_TABLE = build_translation_table(WHITESPACE_PATTERN, lower_case=False)
_BYTE_CLASSES = bytes(
    0 if byte == 0x20 else 1 + (chr(byte) in string.punctuation) for byte in range(256)
)

# Log ratios are summed as fixed-point integers so that weights don't depend on batching.
_UNITS_PER_NAT = 1_000_000

_COUNTS_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "raw": pa.int64(), "target": pa.int64()}
)


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, WordBatch]:
    """Return the unigram buckets, the buckets of the bigrams ending at each token, and the tokens.

    An immediately repeated bigram, as in "a b a b", maps to bucket 0. Repetition is therefore a
    single feature, regardless of which words are repeated.
    """
    tokens = WordBatch(texts, _NORMALIZATION_TABLE, _BYTE_CLASSES)
    hashes = tokens.hashes
    doc_starts = tokens.first[:-1][tokens.counts > 0]
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[doc_starts] = 0
    bigram_hashes = (prev_hashes * GOLDEN_RATIO_64 + hashes) * GOLDEN_RATIO_64
    is_repeat = np.zeros(len(bigram_hashes) + 1, bool)
    is_repeat[2:-1] = bigram_hashes[2:] == bigram_hashes[:-2]
    is_repeat[doc_starts] = is_repeat[doc_starts + 1] = False
    bigram_hashes[is_repeat[:-1]] = 0
    shift = np.uint64(64 - BUCKET_BITS)
    return (
        (hashes >> shift).view(np.int64),
        (bigram_hashes >> shift).view(np.int64),
        tokens,
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    raw_counts = np.zeros(NUM_BUCKETS, np.int64)
    target_counts = np.zeros(NUM_BUCKETS, np.int64)
    for batch in batches:
        *ngram_buckets, tokens = _hash_features(batch["text"])
        target_mask = np.repeat(
            batch["is_target"].to_numpy(zero_copy_only=False), tokens.counts
        )
        for buckets in ngram_buckets:
            raw_counts += np.bincount(buckets, minlength=NUM_BUCKETS)
            target_counts += np.bincount(buckets[target_mask], minlength=NUM_BUCKETS)
    nonzero = np.flatnonzero(raw_counts)
    yield {
        "bucket": nonzero.astype(np.int32),
        "raw": raw_counts[nonzero],
        "target": target_counts[nonzero],
    }


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of target probability to raw corpus probability."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, is_target: Column, smoothing: float = 100
    ) -> "ImportanceModel":
        """Fit the raw model on every `text` and the target model on `is_target` rows, in one scan.

        Both models are smoothed with the same proportion of the uniform distribution, equivalent to
        `smoothing` target counts per bucket, so rare features favor neither model. If there is no
        target text, all ratios are 1.
        """
        labeled_docs = docs.select(
            "text", F.coalesce(is_target, F.lit(False)).alias("is_target")
        )
        partial_counts = tasks.map_batches(
            labeled_docs, _count_features, _COUNTS_SCHEMA
        )
        totals = (
            partial_counts.groupBy("bucket")
            .agg(F.sum("raw"), F.sum("target"))
            .toArrow()
        )
        raw_counts = np.zeros(NUM_BUCKETS)
        target_counts = np.zeros(NUM_BUCKETS)
        buckets = totals[0].to_numpy()
        raw_counts[buckets], target_counts[buckets] = (
            totals[1].to_numpy(),
            totals[2].to_numpy(),
        )
        expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
        return cls(np.log((target_counts + smoothing) / (expected_counts + smoothing)))

    def weigh(self, docs: DataFrame, passage_tokens: int = 128) -> DataFrame:
        """Add or replace the `log_weight` column, which is 0 for a null or empty `text`.

        The full text is scored, but the log weight of a text longer than `passage_tokens` is
        normalized to that length. Otherwise length would dominate quality.
        """
        spark = docs.sparkSession
        fixed_point_ratios = np.rint(self.log_ratios * _UNITS_PER_NAT).astype(np.int32)
        ratios_bc = spark.sparkContext.broadcast(fixed_point_ratios)

        def compute_log_weights(texts: pa.Array) -> pa.Array:
            unigrams, bigrams, tokens = _hash_features(texts)
            totals = np.diff(
                sizes_to_offsets(ratios_bc.value[unigrams] + ratios_bc.value[bigrams])[
                    tokens.first
                ]
            )
            return pa.array(
                totals / _UNITS_PER_NAT / np.maximum(tokens.counts / passage_tokens, 1)
            )

        log_weight = tasks.make_arrow_udf(spark, compute_log_weights, pa.float64())(
            "text"
        )
        return tasks.with_struct_fields(docs, F.struct(log_weight.alias("log_weight")))


@dataclass(frozen=True)
class GumbelCut:
    """A Gumbel top-k sample, represented by its minimum key (None if the sample is empty).

    The noise is a hash of `doc_id` and the seed, so any DataFrame with the same ids and weights can
    be marked without a join, and task retries are deterministic.
    """

    least_key: float | None
    seed: int

    @staticmethod
    def _key(seed: int) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12)
        return F.col("log_weight") - F.log(-F.log((bits + 0.5) / 2.0**52))

    @classmethod
    def draw(cls, weighted_docs: DataFrame, k: int, seed: int = 0) -> "GumbelCut":
        """Find the exact `k`-th largest key with a range-partitioned sort of only the keys."""
        keys = weighted_docs.select(cls._key(seed).alias("key"))
        ranked = add_row_numbers(
            keys.orderBy(F.desc("key"), F.spark_partition_id()), "rank"
        )
        return cls(ranked.filter(F.col("rank") <= k).agg(F.min("key")).first()[0], seed)

    def mark(self, weighted_docs: DataFrame) -> DataFrame:
        """Add or replace the `gumbel_key` column and the `kept` flag for sampled rows."""
        key = self._key(self.seed)
        is_sampled = F.lit(False) if self.least_key is None else key >= self.least_key
        return weighted_docs.withColumns({"gumbel_key": key, "kept": is_sampled})


def fit_importance_model(
    docs: DataFrame, labels: DataFrame, max_target_docs: int = 100_000
) -> ImportanceModel:
    """Fit a model with documents labeled `quality` 1 as the target and all `docs` as the raw corpus.

    To bound the broadcast size, only the `max_target_docs` target ids with the smallest hashes are
    used. Null labels and ids are ignored, and duplicate labels count once.
    """
    target_ids = (
        labels.filter("quality = 1 and doc_id is not null").select("doc_id").distinct()
    )
    sampled_ids = target_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_target_docs
    )
    target_flags = F.broadcast(sampled_ids.withColumn("is_target", F.lit(True)))
    flagged_docs = docs.select("doc_id", "text").join(target_flags, "doc_id", "left")
    return ImportanceModel.fit(flagged_docs, F.col("is_target"))


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    k: int | None = None,
    log_weight_threshold: float = -12.0,
    seed: int = 0,
) -> DataFrame:
    """Return all `docs` with `log_weight`, `gumbel_key` and a `kept` flag marking a sample of `k`.

    By default, `k` is the number of documents that are plausible under the target model: those
    with a log weight above `log_weight_threshold`. Sampling then acts as a filter that leaves a
    clean corpus intact. A smaller `k` selects the most target-like text for a given budget.

    A null or empty text has no features and gets weight 1. Texts are never truncated. Rows with
    the same id, including null, get the same noise, so duplicate rows tie, and all rows tied at the
    cutoff are kept. The three output columns are replaced if present, and empty input gives empty
    output. Texts are never shuffled; instead, weights are recomputed when the result is read.
    """
    weights = tasks.materialize_and_clean_shuffles(
        model.weigh(docs).select("doc_id", "log_weight")
    )
    if k is None:
        k = weights.filter(F.col("log_weight") > log_weight_threshold).count()
    return GumbelCut.draw(weights, k, seed).mark(model.weigh(docs))
