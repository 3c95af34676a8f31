"""Find and remove passages that are exact or near duplicates of text in earlier documents.

1. For each of several hash functions, group a text's passages into compact windows.
2. Drop windows with a unique min-hash. Initially pair each remaining window with the earliest one
   sharing its min-hash, so a passage in a billion documents produces only a billion pairs.
3. Run an interval join within each document to find passages whose windows map to the same source
   position under enough hash functions. Extract and verify both excerpts.
4. The earliest window may share only part of a passage and mask its true source. Passages that
   collide under every hash function ("contested") but have no exact match yet are therefore matched
   with one another by fingerprint. No exact repeat is missed.
5. Check the remaining text against all its other earlier candidate sources, in `hidden_sources`.

Until the last step, positions are byte offsets into the UTF-8 text.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm import buckets, shared_windows, shingle_counts, spans, tasks
from starwright.llm.buckets import DOC_KEY_FIELDS, Buckets
from starwright.llm.compact_windows import build_compact_windows
from starwright.llm.hidden_sources import (
    REPEATS_SCHEMA,
    RepeatSearch,
    add_hidden_repeats,
)
from starwright.llm.passage_matching import (
    Excerpts,
    coverage_mask,
    fingerprint_windows,
    match_passages,
)
from starwright.llm.words import WordBatch, as_bytes, mix, hash_seeds
from starwright.operators.joins import skew_join
from starwright.runtime import scratch

# The document key is the id plus a text hash, which distinguishes rows that share an id.
_DOC_KEY_TYPE = pa.struct({"id": pa.int64(), "variant": pa.int32()})
# Each row holds either a repeat or packed window fingerprints.
_VERIFIED_SCHEMA = pa.schema([*REPEATS_SCHEMA, *buckets.PACKED_SCHEMA])
_HALVES = ("high", "low")
_SPAN = (*DOC_KEY_FIELDS, "start", "end")
_FINGERPRINT_DTYPE = np.dtype(
    [(name, np.uint64) for name in _HALVES]
    + [(name, shared_windows.WINDOW_DTYPE[name]) for name in _SPAN]
)
_MARKS_SCHEMA = pa.schema(
    [*_DOC_KEY_TYPE, *((name, pa.int64()) for name in ("start", "end", "source_id"))]
)
_PASSAGE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "source_id": pa.int64()}
)
_RESULT_TYPE = pa.struct(
    {
        "passages": pa.list_(_PASSAGE_TYPE),
        "n_repeated_words": pa.int64(),
        "n_removed_words": pa.int64(),
        "deduplicated_text": pa.binary(),
    }
)


@dataclass(frozen=True)
class PassageRule:
    """Thresholds for a repeat: at least `min_words` words and `percent` shingle similarity.

    Text is split on ASCII whitespace, with A-Z lower-cased, and each token is a shingle of
    `shingle_words` words. A passage is verified in the first pass if `min_collisions` of its
    `hash_functions` min-hashes collide with the same source; the remaining text needs only one
    collision. With the defaults, that has a probability of 99.97% at the minimum length and
    similarity, and is more likely for longer or more similar passages.
    """

    min_words: int = 50
    percent: int = 80
    shingle_words: int = 5
    hash_functions: int = 5
    min_collisions: int = 2

    def __post_init__(self):
        if not 1 < self.shingle_words <= self.min_words:
            raise ValueError("shingle_words must lie between 2 and min_words")
        if not 0 < self.min_collisions <= self.hash_functions < 128:
            raise ValueError(
                "min_collisions must lie between 1 and hash_functions, at most 127"
            )

    def windows(
        self, n_ranges: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        """Yield the compact windows of each batch of texts, packed by min-hash range."""
        window_length = self.min_words - self.shingle_words + 1
        for batch in batches:
            words = WordBatch(batch["text"])
            shingles = words.grams(self.shingle_words)
            ends = words.first[1:] - self.shingle_words + 1
            windows_by_seed = [
                build_compact_windows(
                    mix(shingles ^ seed), words.first[:-1], ends, window_length
                )
                for seed in hash_seeds(self.hash_functions)
            ]
            window_counts = [len(min_hashes) for min_hashes, _, _ in windows_by_seed]
            min_hashes, firsts, lasts = map(
                np.concatenate, zip(*windows_by_seed, strict=True)
            )
            text_idx = words.text_of(firsts)
            offset = words.offsets[text_idx]
            yield shared_windows.pack_windows(
                n_ranges,
                id=batch["id"].to_numpy()[text_idx],
                variant=batch["variant"].to_numpy()[text_idx],
                function=np.repeat(np.arange(self.hash_functions), window_counts),
                min_hash=min_hashes.view(np.int64),
                start=words.starts[firsts] - offset,
                last_start=words.starts[lasts] - offset,
                end=words.ends[lasts + self.min_words - 1] - offset,
            )

    def verify(
        self, partitioner: Buckets, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        """Yield each candidate's repeats, and fingerprints of contested windows with no exact match."""
        for batch in batches:
            target = Excerpts(batch["excerpt"], self.shingle_words, self.min_words)
            source = Excerpts(
                batch["source_excerpt"], self.shingle_words, self.min_words
            )
            offsets = batch["start"].to_numpy()
            source_offsets = batch["source_start"].to_numpy()
            runs, similarities, unmatched = match_passages(target, source, self.percent)
            pair_idx, start, end = target.place(runs[0], runs[1])
            _, source_start, source_end = source.place(runs[2], runs[3])
            yield _pad_to_verified_schema(
                doc=batch["doc"].take(pair_idx),
                start=offsets[pair_idx] + start,
                end=offsets[pair_idx] + end,
                source=batch["source"].take(pair_idx),
                source_start=source_offsets[pair_idx] + source_start,
                source_end=source_offsets[pair_idx] + source_end,
                similarity=similarities,
            )

            pair_idx = pc.list_parent_indices(batch["contested"]).to_numpy()
            shift = target.words.offsets[pair_idx] - offsets[pair_idx]
            firsts, lasts = (
                np.searchsorted(target.words.starts, positions.to_numpy() + shift)
                for positions in batch["contested"].flatten().flatten()
            )
            remaining = unmatched[
                coverage_mask(firsts, lasts, len(target.shingles))[unmatched]
            ]
            pair_idx, start, end = target.place(
                remaining, remaining + target.length - 1
            )
            windows = {
                name: batch["doc"].field(name).to_numpy()[pair_idx]
                for name in DOC_KEY_FIELDS
            }
            windows |= {
                "start": offsets[pair_idx] + start,
                "end": offsets[pair_idx] + end,
            }
            windows |= zip(_HALVES, fingerprint_windows(target, remaining), strict=True)
            yield _pad_to_verified_schema(
                **partitioner.by_document(
                    buckets.to_records(_FINGERPRINT_DTYPE, windows)
                )
            )


def _pad_to_verified_schema(**columns) -> dict:
    n_rows = len(next(iter(columns.values())))
    return {
        field.name: pa.nulls(n_rows, field.type) for field in _VERIFIED_SCHEMA
    } | columns


def _doc_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.hash("text").alias("variant")
    )


def _find_shared_windows(
    texts: DataFrame, rule: PassageRule, total_bytes: int, partitioner: Buckets
) -> DataFrame:
    """Return the windows whose min-hash occurs more than once, packed by bucket."""
    build_windows = partial(
        rule.windows, shingle_counts.choose_num_ranges(texts.sparkSession, total_bytes)
    )
    packed_df = tasks.map_batches(
        texts.select("doc.*", "text"),
        build_windows,
        shared_windows.PACKED_WINDOWS_SCHEMA,
    )
    bucket_shared_windows = partial(shared_windows.to_buckets, partitioner)
    return tasks.map_groups(
        packed_df, "range", bucket_shared_windows, buckets.PACKED_SCHEMA
    )


def _candidates(
    shared_df: DataFrame, rule: PassageRule, partitioner: Buckets, temp_dir: str
) -> DataFrame:
    """Pair each window with the earliest sharing its min-hash, then sweep each document for candidates."""
    earliest_df = partitioner.earliest(
        shared_df,
        shared_windows.WINDOW_DTYPE,
        ["min_hash"],
        shared_windows.POSITION_FIELDS,
    )
    earliest_df = tasks.materialize_and_clean_shuffles(earliest_df, temp_dir)
    find_candidates = partial(
        shared_windows.bucket_candidates, rule.hash_functions, rule.min_collisions
    )
    return tasks.map_cogroups(
        shared_df,
        earliest_df,
        "part",
        find_candidates,
        shared_windows.CANDIDATES_SCHEMA,
    )


def _with_excerpts(candidates_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract both excerpts of every candidate in one join, so later shuffles carry no full texts."""
    sides_df = candidates_df.selectExpr(
        *("xxhash64(doc, run) as pair", "struct(doc, run) as candidate"),
        "stack(2, true, doc.id, doc.variant, start, end, contested,"
        " false, source.id, source.variant, source_start, source_end, null)"
        " as (is_own, id, variant, start, end, contested)",
    )
    excerpt = F.expr("substring(cast(text as binary), start + 1, end - start)").alias(
        "excerpt"
    )
    side = F.struct(
        F.struct(*DOC_KEY_FIELDS).alias("doc"), "start", "contested", excerpt
    )
    joined_df = skew_join(
        sides_df.filter("id is not null"), texts.select("doc.*", "text"), DOC_KEY_FIELDS
    )
    pairs_df = joined_df.groupBy("pair", "candidate").agg(
        F.first(F.when(F.col("is_own"), side), True).alias("own"),
        F.first(F.when(~F.col("is_own"), side), True).alias("source"),
    )
    return pairs_df.selectExpr(
        *("own.*", "source.doc as source", "coalesce(source.start, 0) as source_start"),
        "source.excerpt as source_excerpt",
    )


def _find_exact_repeats(bucket: pa.Table, answers: pa.Table) -> dict:
    """Return the windows in a bucket whose fingerprint first occurs in another document."""
    windows = buckets.unpack_records(bucket, _FINGERPRINT_DTYPE)
    sources = buckets.lookup_earliest(windows, answers, _HALVES, _SPAN)
    repeat_idx = np.flatnonzero(buckets.in_other_document(windows, sources))
    repeat_idx = repeat_idx[
        np.lexsort([windows[name][repeat_idx] for name in ("start", "id")])
    ]
    columns = []
    for side in (windows, sources):
        *doc_key, start, end = (side[name][repeat_idx] for name in _SPAN)
        columns += [
            pa.StructArray.from_arrays(doc_key, fields=list(_DOC_KEY_TYPE)),
            start,
            end,
        ]
    return dict(
        zip(REPEATS_SCHEMA.names, [*columns, np.ones(len(repeat_idx))], strict=True)
    )


def _match_fingerprints(verified_df: DataFrame, temp_dir: str) -> DataFrame:
    """Find exact repeats by fingerprint. Contested text has one per word, so buckets are resized."""
    packed_df = verified_df.filter("part is not null").select("records")
    partitioner = Buckets.for_bytes(
        packed_df.sparkSession, shingle_counts.total_text_bytes(packed_df, "records")
    )

    def rebucket(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            partitioner.by_document(buckets.unpack_records(batch, _FINGERPRINT_DTYPE))
            for batch in batches
        )

    windows_df = tasks.map_batches(packed_df, rebucket, buckets.PACKED_SCHEMA)
    earliest_df = tasks.materialize_and_clean_shuffles(
        partitioner.earliest(windows_df, _FINGERPRINT_DTYPE, _HALVES, _SPAN), temp_dir
    )
    return tasks.map_cogroups(
        windows_df, earliest_df, "part", _find_exact_repeats, REPEATS_SCHEMA
    )


def find_passages(docs_df: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """Return each repeat's `doc`, `start` and `end`, its earlier `source` span, and their `similarity`.

    Documents are structs whose `id` is the `doc_id`, and positions are byte offsets. Repeats may
    overlap. See `remove_repeated_passages` for edge cases.
    """
    texts = docs_df.filter("doc_id is not null").select(_doc_key().alias("doc"), "text")
    total_bytes = shingle_counts.total_text_bytes(texts, "text")
    partitioner = Buckets.for_bytes(docs_df.sparkSession, total_bytes)
    with scratch.create_temp_folder(docs_df.sparkSession) as temp_dir:
        shared_df = tasks.materialize_and_clean_shuffles(
            _find_shared_windows(texts, rule, total_bytes, partitioner), temp_dir
        )
        with scratch.create_temp_folder(docs_df.sparkSession) as match_dir:
            candidates_df = tasks.materialize_and_clean_shuffles(
                _candidates(shared_df, rule, partitioner, match_dir), match_dir
            )
            pairs_df = _with_excerpts(candidates_df, texts)
            verify = partial(rule.verify, partitioner)
            verified_df = tasks.materialize_and_clean_shuffles(
                tasks.map_batches(pairs_df, verify, _VERIFIED_SCHEMA), match_dir
            )
            direct_df = verified_df.filter("part is null").select(REPEATS_SCHEMA.names)
            exact_df = _match_fingerprints(verified_df, match_dir)
            repeats_df = tasks.materialize_and_clean_shuffles(
                direct_df.unionByName(exact_df), temp_dir
            )
        search = RepeatSearch(rule.min_words, rule.percent, rule.shingle_words)
        return tasks.materialize_and_clean_shuffles(
            add_hidden_repeats(
                repeats_df, shared_df, partitioner, texts, search, temp_dir
            )
        )


def _build_repeat_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield repeats' target and source spans, merged per batch. Source spans have a null `source_id`."""
    for batch in batches:
        doc_key, source_key = (
            {name: batch[side].field(name).to_numpy() for name in DOC_KEY_FIELDS}
            for side in ("doc", "source")
        )
        bounds = [
            batch[name].to_numpy()
            for name in ("start", "end", "source_start", "source_end")
        ]
        yield buckets.merge_spans(
            doc_key | {"source_id": source_key["id"]}, *bounds[:2]
        )
        source_spans = buckets.merge_spans(source_key, *bounds[2:])
        yield source_spans | {
            "source_id": pa.nulls(len(source_spans["id"]), pa.int64())
        }


def _remove_marked_spans(text: bytes, marks: list[dict]) -> tuple:
    spans_by_source = defaultdict(list)
    for mark in marks:
        spans_by_source[mark["source_id"]].append((mark["start"], mark["end"]))
    source_spans = spans_by_source.pop(None, [])
    repeats = sorted(
        (*span, source_id)
        for source_id, repeat_spans in spans_by_source.items()
        for span in spans.merged(repeat_spans)
    )
    removed_spans = [(start, end) for start, end, _ in repeats]
    code_point_spans = spans.to_code_point_spans(text, removed_spans)

    def count_words(byte_spans: list[spans.Span]) -> int:
        return sum(
            len(text[start:end].split()) for start, end in spans.merged(byte_spans)
        )

    return (
        [
            (*span, repeat[2])
            for span, repeat in zip(code_point_spans, repeats, strict=True)
        ],
        count_words(removed_spans + source_spans),
        count_words(removed_spans),
        b"".join(spans.text_outside_spans(text, removed_spans)),
    )


def _remove_marked_spans_batch(texts: pa.Array, marks: pa.Array) -> pa.Array:
    rows = zip(as_bytes(texts), marks.to_pylist(), strict=True)
    return pa.array(
        [
            _remove_marked_spans(text, doc_marks) if doc_marks else ([], 0, 0, None)
            for text, doc_marks in rows
        ],
        _RESULT_TYPE,
    )


def remove_repeated_passages(
    docs_df: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Deduplicate passages, returning every row of `docs_df` with these columns added or replaced:

    - `passages`: (`start`, `end`, `source_id`) of each repeat of a smaller `doc_id`, in code points;
    - `deduplicated_text` and `n_removed_words`: `text` without those passages, and their word count;
    - `n_repeated_words`: the removed words plus retained words that later documents repeat.

    Only repeats across documents count. Null, empty and short texts are unchanged, as are rows with
    a null id, and texts of any length are searched in full. Duplicate rows count as one document
    and get the same result; different texts with the same id are ordered by hash. Empty input
    produces empty output.

    `doc_id` must be an integer. `docs_df` is scanned five times, so it should be a stored table.
    """
    doc_key_col = tasks.temp_column_name()
    marks_col = tasks.temp_column_name()
    marks_df = tasks.map_batches(
        find_passages(docs_df, rule), _build_repeat_marks, _MARKS_SCHEMA
    )
    # Limit a source to one mark per word, regardless of how many documents copy from it.
    longest_marks_df = marks_df.groupBy(*DOC_KEY_FIELDS, "start", "source_id").agg(
        F.max("end").alias("end")
    )
    doc_marks_df = longest_marks_df.groupBy(
        F.struct(*DOC_KEY_FIELDS).alias(doc_key_col)
    ).agg(F.collect_list(F.struct("start", "end", "source_id")).alias(marks_col))
    marked_df = skew_join(
        docs_df.withColumn(doc_key_col, _doc_key()),
        tasks.materialize_and_clean_shuffles(doc_marks_df),
        [doc_key_col],
        "left",
    )
    remove_spans_udf = tasks.make_arrow_udf(
        docs_df.sparkSession, _remove_marked_spans_batch, _RESULT_TYPE
    )
    result_df = tasks.with_struct_fields(
        marked_df,
        remove_spans_udf(
            F.when(F.col(marks_col).isNotNull(), F.col("text")), marks_col
        ),
    )
    text = F.coalesce(F.col("deduplicated_text").cast("string"), "text")
    return result_df.withColumn("deduplicated_text", text).drop(doc_key_col, marks_col)
