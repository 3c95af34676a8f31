"""Text quality filters based on distribution divergence, using only built-in Spark functions.

Prose in a given language has a stable distribution of character classes and common words. Symbol
noise, all-caps text, keyword lists and mislabelled text deviate from it. Each document's character
and word histograms are compared, row by row, with its language's using Jensen-Shannon distance.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm import tasks
from starwright.operators.joins import skew_join

# Java regex checks explicitly listed characters with a single lookup, but ranges one at a time.
_WHITESPACE_CHARS = r" \t\n\x0B\f\r"
_SYMBOLS = "#*$%&|<>"

# Character classes in addition to whitespace and "other". Letters from caseless scripts count as
# lowercase.
_LOWERCASE_LETTERS = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"
_UPPERCASE_LETTERS = r"\p{Lu}\p{Lt}"
_DIGITS = r"\p{N}"
_PUNCTUATION = r""".,;:!?'"()\p{Pd}\p{Pi}\p{Pf}¿¡、。，"""
_NUM_CHAR_CLASSES = 6

_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality rules.

    The base rules require at least `min_words`, with at most `max_repeat_percent` of them in
    repeated windows. Character and word distances are computed only for texts with at least
    `min_chars` and `min_words_to_compare`, respectively. They must not exceed `max_char_distance`
    and `max_word_distance`, plus a length-dependent allowance for sampling noise.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_chars: int = 40
    min_words_to_compare: int = 40
    max_char_distance: float = 0.15
    max_word_distance: float = 0.25


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once even if `body` uses it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _array_sum(values: Column, data_type: str = "double") -> Column:
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]"), "")


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))


def _strip_common_characters(text: Column) -> Column:
    """Remove spaces and a-z so that slower patterns have less text to scan."""
    return F.regexp_replace(text, f"[ {string.ascii_lowercase}]+", "")


def _extract_uncommon_characters(stripped_text: Column) -> Column:
    """Return the characters that are neither whitespace nor lowercase letters."""
    return F.regexp_replace(
        stripped_text, f"[{_WHITESPACE_CHARS}{_LOWERCASE_LETTERS}]+", ""
    )


def _char_class_histogram(
    text_length: Column, word_chars: Column, uncommon_chars: Column
) -> Column:
    """Count whitespace, lowercase, other, uppercase, digit and punctuation characters, in order."""
    class_counts = F.array(
        *(
            _count_characters(uncommon_chars, c)
            for c in (_UPPERCASE_LETTERS, _DIGITS, _PUNCTUATION)
        )
    )
    n_uncommon = F.length(uncommon_chars)
    return _let(
        class_counts,
        lambda counts: F.concat(
            F.array(
                text_length - word_chars,
                word_chars - n_uncommon,
                n_uncommon - _array_sum(counts, "int"),
            ),
            counts,
        ),
    )


def _word_histogram(words: Column, common_words: Column) -> Column:
    """Return the count of each of `common_words`, followed by the count of all other words."""
    max_length = F.array_max(
        F.transform(common_words, lambda word: F.octet_length(word))
    )
    short_words = _let(
        max_length,
        lambda size: F.filter(words, lambda word: F.octet_length(word) <= size),
    )

    def count_common_words(candidates: Column) -> Column:
        return F.transform(
            common_words,
            lambda word: F.size(candidates) - F.size(F.array_remove(candidates, word)),
        )

    counts = _let(short_words, count_common_words)
    return _let(
        counts,
        lambda bins: F.array_append(bins, F.size(words) - _array_sum(bins, "int")),
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return _let(
        lines, lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank))
    )


def _keep_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the `values` with a duplicate `key`. Sorting `values` must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_key = key(F.get(sorted_values, index - 1))
            next_key = key(F.get(sorted_values, index + 1))
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, is_duplicate)

    return _let(F.sort_array(values), keep_adjacent_duplicates)


def _find_candidate_repeat_starts(words: Column) -> Column:
    """Return the 1-based starts of windows that share the hash of their first four words."""
    position_bits = 31

    def combine_hashes(hashes: Column, step: int, count: Column) -> Column:
        return _let(
            hashes,
            lambda values: F.zip_with(
                F.slice(values, 1, count),
                F.slice(values, step + 1, count),
                lambda first, second: first.bitwiseXOR(F.shiftleft(second, step)),
            ),
        )

    def pack_hash_and_position(hash_value: Column, index: Column) -> Column:
        return F.shiftleft(hash_value, position_bits).bitwiseOR(index + 1)

    def find_duplicate_starts(hashes: Column) -> Column:
        duplicates = _keep_duplicates_by_key(
            F.transform(hashes, pack_hash_and_position),
            lambda x: F.shiftright(x, position_bits),
        )
        starts = F.transform(
            duplicates, lambda x: x.bitwiseAND(2**position_bits - 1).cast("int")
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, F.array()).otherwise(starts)

    bigram_hashes = combine_hashes(
        F.transform(words, lambda word: F.xxhash64(word)), 1, F.size(words) - 1
    )
    return _let(
        combine_hashes(bigram_hashes, 2, F.size(words) - _REPEAT_WINDOW + 1),
        find_duplicate_starts,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows, finding candidates by hash and verifying them by text."""

    def build_window(start: Column) -> Column:
        window_text = F.array_join(F.slice(words, start, _REPEAT_WINDOW), " ")
        return F.struct(window_text.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(_REPEAT_WINDOW))

        return _array_sum(F.transform(starts, count_new_words), "int")

    repeats = _keep_duplicates_by_key(
        F.transform(_find_candidate_repeat_starts(words), build_window),
        lambda window: window["words"],
    )
    n_covered = _let(F.sort_array(repeats["start"]), count_covered_words)
    return F.when(F.size(words) <= _REPEAT_WINDOW, 0).otherwise(n_covered)


def _normalize_counts(counts: Column) -> Column:
    return _let(
        counts,
        lambda bins: _let(
            _array_sum(bins),
            lambda total: F.transform(bins, lambda x: F.try_divide(x, total)),
        ),
    )


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """Return the Jensen-Shannon distance between two histograms: 0 if proportional, 1 if disjoint."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        _normalize_counts(counts),
        _normalize_counts(other_counts),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return F.sqrt(F.abs(_array_sum(terms)) / 2)


def _build_char_class_references(docs: DataFrame) -> DataFrame:
    """Compute each class's median share in thousandths, per language and pooled (null `lang`)."""
    text = F.col("text")
    text_length = F.length("text")

    def build_histogram(stripped_text: Column) -> Column:
        word_chars = F.length(F.replace(text, F.lit(" "))) - _count_characters(
            stripped_text, _WHITESPACE_CHARS
        )
        return _let(
            word_chars,
            lambda n_chars: _char_class_histogram(
                text_length, n_chars, _extract_uncommon_characters(stripped_text)
            ),
        )

    counts = _let(_strip_common_characters(text), build_histogram)
    shares = F.explode(F.array(_normalize_counts(counts))).alias("shares")
    doc_shares = docs.filter(text != "").select("lang", shares)
    medians = (
        F.median(F.round(1000 * F.col("shares")[i])) for i in range(_NUM_CHAR_CLASSES)
    )
    return (
        doc_shares.withColumn(
            "lang", F.explode(F.array_distinct(F.array("lang", F.lit(None))))
        )
        .groupBy("lang")
        .agg(F.count("*").alias("n_docs"), F.array(*medians).alias("class_counts"))
    )


def _build_word_references(docs: DataFrame, n_common_words: int) -> DataFrame:
    """Compute weighted counts of each language's most common words, plus one bin for the rest."""
    tokenized = docs.filter("lang is not null").select(
        "lang", F.explode(F.array(_split_words(F.col("text")))).alias("words")
    )
    # Integer weights make the sum order-independent, and rounding up avoids zero weights.
    weight = F.ceil(
        1000 * F.try_divide(F.size(F.array_distinct("words")), F.size("words"))
    )
    weighted_docs = tokenized.withColumn("weight", F.explode(F.array(weight)))
    weighted_words = weighted_docs.select(
        "lang", "weight", F.explode("words").alias("word")
    )
    counts = weighted_words.groupBy("lang", "word").agg(F.sum("weight").alias("count"))
    is_lowercase = F.col("word").rlike(f"^[{_LOWERCASE_LETTERS}]+$")
    rank_window = Window.partitionBy("lang").orderBy(
        is_lowercase.desc(), F.desc("count"), "word"
    )
    ranked = counts.withColumn("rank", F.row_number().over(rank_window))
    ranked = ranked.filter((F.col("rank") <= n_common_words) & is_lowercase).groupBy(
        "lang"
    )
    top_words = ranked.agg(
        F.sort_array(F.collect_list(F.struct("word", "count"))).alias("top")
    )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    top_counts = F.col("top")["count"]
    other_count = F.col("total") - _array_sum(top_counts, "long")
    return top_words.join(totals, "lang").select(
        "lang",
        F.col("top")["word"].alias("common_words"),
        F.array_append(top_counts, other_count).alias("word_counts"),
    )


def build_language_references(
    docs: DataFrame, n_common_words: int = 24, min_docs: int = 10
) -> DataFrame:
    """Build reference histograms from `text` for each `lang` with at least `min_docs` documents.

    The word histogram has a bin for each of the `n_common_words` most frequent lowercase words, of
    any length, and one for all other words. Every word of every text is counted, weighted by the
    text's distinct-word ratio in thousandths, so repetition does not increase a text's influence.

    `docs` may be trusted text or the raw corpus itself: the character class medians are robust to
    low-quality documents as long as they are a minority. The row with a null `lang` holds the
    character classes pooled across all languages and has no word histogram.
    """
    class_references = _build_char_class_references(docs).filter(
        F.col("n_docs") >= min_docs
    )
    word_references = _build_word_references(docs, n_common_words)
    return tasks.materialize_and_clean_shuffles(
        class_references.join(word_references, "lang", "left")
    )


def _compute_quality_metrics(
    text: Column, reference: Column, thresholds: QualityThresholds
) -> Column:
    def build_metrics_struct(
        words: Column, uncommon_chars: Column, word_chars: Column
    ) -> Column:
        text_length = F.length(text)
        class_counts = _char_class_histogram(text_length, word_chars, uncommon_chars)
        char_distance = jensen_shannon_distance(class_counts, reference["class_counts"])
        word_distance = jensen_shannon_distance(
            _word_histogram(words, reference["common_words"]), reference["word_counts"]
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": _count_characters(uncommon_chars, _SYMBOLS),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            F.when(text_length >= thresholds.min_chars, char_distance).alias(
                "char_distance"
            ),
            F.when(
                F.size(words) >= thresholds.min_words_to_compare, word_distance
            ).alias("word_distance"),
        )

    def compute_from_words(words: Column) -> Column:
        word_chars = F.length(F.array_join(words, "")).alias("word_chars")
        inputs = F.struct(
            _extract_uncommon_characters(_strip_common_characters(text)).alias(
                "unusual"
            ),
            word_chars,
        )
        return _let(
            inputs,
            lambda fields: build_metrics_struct(
                words, fields["unusual"], fields["word_chars"]
            ),
        )

    return _let(_split_words(text), compute_from_words)


def _exceeds_distance_threshold(
    distance_col: str, threshold: float, n_bins: Column | int, sample_size: Column
) -> Column:
    """Check whether the distance exceeds `threshold` after allowing for sampling noise.

    With n samples over b bins, noise alone gives a squared distance of about b / (5.5 * n). The
    allowance is roughly four times that.
    """
    noise_allowance = F.try_divide(F.lit(0.7) * n_bins, sample_size)
    return F.coalesce(
        F.col(distance_col) ** 2 > threshold**2 + noise_allowance, F.lit(False)
    )


def apply_quality_rules(
    docs: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return every row of `docs` with the following columns added or replaced:

    - `n_words`: number of words, split on ASCII whitespace; `word_chars`: their total code points;
    - `n_symbols`: count of `#*$%&|<>`; `n_dup_lines`: non-blank lines equal to an earlier line;
    - `n_repeat_words`: number of words in five-word windows that occur more than once;
    - `char_distance`, `word_distance`: distances from the `references` for `lang`, null if skipped;
    - `base_failed`: whether the document failed the base rules;
    - `kept`: whether it passed the base rules and neither distance exceeds its threshold.

    Null or empty text has no words and therefore fails. Texts are never truncated. If `lang` is null
    or has no reference, only the character distance is computed, against the pooled reference.
    Thresholds are inclusive, duplicate rows get identical results, and empty input gives empty output.
    """
    pooled = references.filter("lang is null").select("class_counts").first()
    fallback = F.lit(pooled[0] if pooled else None).cast("array<double>")
    reference_col = tasks.temp_column_name()
    histograms = F.struct("class_counts", "common_words", "word_counts").alias(
        reference_col
    )
    joined = skew_join(docs, references.select("lang", histograms), ["lang"], "left")
    reference = F.struct(
        F.coalesce(f"{reference_col}.class_counts", fallback).alias("class_counts"),
        f"{reference_col}.common_words",
        f"{reference_col}.word_counts",
    )
    with_metrics = tasks.with_struct_fields(
        joined,
        _compute_quality_metrics(F.coalesce("text", F.lit("")), reference, thresholds),
    )

    n_words = F.col("n_words")
    n_chars = F.length("text")
    n_word_bins = F.size(f"{reference_col}.word_counts")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    is_char_outlier = _exceeds_distance_threshold(
        "char_distance", thresholds.max_char_distance, _NUM_CHAR_CLASSES, n_chars
    )
    is_word_outlier = _exceeds_distance_threshold(
        "word_distance", thresholds.max_word_distance, n_word_bins, n_words
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~(base_failed | is_char_outlier | is_word_outlier),
    }
    return with_metrics.withColumns(flags).drop(reference_col)
