"""Near-duplicate detection using sketches, LSH banding, exact verification and connected components.

An LSH bucket may hold a third of the corpus, so its pairs are never enumerated:

1. Exact duplicates are collapsed into a single node first.
2. Each node is verified against the pivot of each of its buckets: the member with the most
   collisions overall. This connects most of each cluster with work linear in its size.
3. Buckets whose non-pivot members now share a component cannot merge any more components. Nodes
   in the remaining buckets go through a lossless prefix filter, and only the cross-component
   candidate pairs that pass it are verified.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm import tasks
from starwright.llm.similarity_sketch import (
    MAX_BINS,
    compute_band_keys,
    hash_shingle_sets,
    compute_sketches,
)
from starwright.llm.words import as_bytes, sizes_to_offsets
from starwright.operators.components import contract_to_stars
from starwright.operators.joins import skew_join
from starwright.runtime import scratch

_SKETCH_TYPE = pa.struct({"n_shingles": pa.int64(), "buckets": pa.list_(pa.int64())})
_EDGES_SCHEMA = pa.schema({"high": pa.int64(), "low": pa.int64()})

_PARITY_WORDS = 8
_CLASS_SALTS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have a Jaccard similarity of at least `percent`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shingle is `shingle_words`
    consecutive words, or the entire text if it is shorter. Sketches use enough bands of
    `band_width` bins that a pair exactly at the threshold shares no bucket with probability at most
    `max_miss`. `links_per_task` bounds the number of edges that a task contracts at a time.
    """

    percent: int = 80
    shingle_words: int = 5
    band_width: int = 6
    max_miss: float = 3e-7
    links_per_task: int = 1_000_000

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError(f"percent must lie between 1 and 100, not {self.percent}")
        if self.bands * self.band_width > MAX_BINS:
            raise ValueError(
                f"a threshold of {self.percent} percent needs a smaller band_width"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands, which is also the number of buckets per text."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_width
        return (
            math.ceil(math.log(self.max_miss, band_miss_prob)) if band_miss_prob else 1
        )

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingle count and its bucket in each band."""
        shingle_hashes, counts = hash_shingle_sets(texts, self.shingle_words)
        band_keys = compute_band_keys(
            compute_sketches(shingle_hashes, counts, self.bands * self.band_width),
            self.bands,
        )
        offsets = np.arange(len(counts) + 1) * self.bands
        buckets = pa.ListArray.from_arrays(offsets, band_keys.ravel().view(np.int64))
        return pa.StructArray.from_arrays([counts, buckets], type=_SKETCH_TYPE)

    def tokens(self, texts: pa.Array) -> pa.Array:
        """Return each text's set of shingle hashes."""
        shingle_hashes, counts = hash_shingle_sets(texts, self.shingle_words)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(counts), shingle_hashes.view(np.int64)
        )

    def parities(self, texts: pa.Array) -> pa.Array:
        """Return a parity bitmap for each text, in which each shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the symmetric
        difference of their shingle sets.
        """
        shingle_hashes, counts = hash_shingle_sets(texts, self.shingle_words)
        offsets = np.arange(len(counts) + 1) * _PARITY_WORDS
        num_bits = 64 * _PARITY_WORDS
        bit_indices = (
            np.repeat(64 * offsets[:-1], counts)
            + shingle_hashes.view(np.int64) % num_bits
        )
        flip_counts = np.bincount(bit_indices, minlength=num_bits * len(counts))
        return pa.ListArray.from_arrays(
            offsets, np.packbits(flip_counts & 1).view(np.int64)
        )

    def linked(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Return whether each pair meets the Jaccard threshold, using full, unhashed shingle sets."""

        @lru_cache(maxsize=4)
        def build_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            shifted = (
                words[offset:] for offset in range(min(self.shingle_words, len(words)))
            )
            return set(zip(*shifted, strict=False))

        def is_similar(left_text: bytes, right_text: bytes) -> bool:
            left = build_shingles(left_text)
            right = build_shingles(right_text)
            overlap = len(left & right)
            return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)

        return pa.array(
            map(is_similar, as_bytes(left_texts), as_bytes(right_texts)), pa.bool_()
        )


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _prepare_hash_join_keys(keys: DataFrame) -> DataFrame:
    """Hint a narrow table of distinct keys as the build side of a shuffle hash join to the corpus.

    The keys grow with the corpus, so they aren't broadcast, and a hash join avoids sorting texts.
    """
    return keys.hint("shuffle_hash")


def _find_bucket_members(nodes: DataFrame, scratch_dir: str) -> DataFrame:
    """Return (`bucket`, `node`, `pivot`) rows for every bucket with more than one node."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = node_buckets.groupBy("bucket").count().filter("count > 1")
    members = tasks.materialize_and_clean_shuffles(
        skew_join(node_buckets, shared_buckets, ["bucket"]), scratch_dir
    )
    node_collisions = members.groupBy("node").agg(
        F.sum("count").alias("collisions"), F.collect_list("bucket").alias("buckets")
    )
    pivots = (
        node_collisions.withColumn("bucket", F.explode("buckets"))
        .groupBy("bucket")
        .agg(F.max(F.struct("collisions", "node"))["node"].alias("pivot"))
    )
    return tasks.materialize_and_clean_shuffles(
        skew_join(members.drop("count"), pivots, ["bucket"]), scratch_dir
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the node pairs that meet the similarity threshold as distinct (`high`, `low`) edges."""
    node_cols = pairs.columns
    pairs = pairs.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    ).distinct()
    for side in ("high", "low"):
        pairs = skew_join(
            pairs, texts.selectExpr(f"node as {side}", f"text as {side}_text"), [side]
        )
    is_similar_udf = tasks.make_arrow_udf(
        pairs.sparkSession, similarity.linked, pa.bool_()
    )
    flagged_pairs = tasks.with_struct_fields(
        pairs, F.struct(is_similar_udf("high_text", "low_text").alias("linked"))
    )
    return flagged_pairs.filter("linked").select("high", "low")


def _contract_edges(batches: list[pa.RecordBatch]) -> dict:
    """Replace the given edges with an edge from each node to the minimum node in its component."""
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    non_root_mask = roots != np.arange(len(nodes))
    return {"high": nodes[non_root_mask], "low": nodes[roots[non_root_mask]]}


def _find_connected_components(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Return the connected components of the materialized `edges` as star graphs.

    Edges are contracted locally, in chunks, before the first shuffle.
    """

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _contract_edges(buffer)
                buffer = []
        if buffer:
            yield _contract_edges(buffer)

    coalesced_edges = edges.coalesce(edges.count() // edges_per_task + 1)
    return contract_to_stars(
        tasks.map_batches(coalesced_edges, contract_partition, _EDGES_SCHEMA)
    )


def _add_component(df: DataFrame, components: DataFrame) -> DataFrame:
    roots = components.selectExpr("high as node", "low as component")
    labeled = skew_join(df, roots, ["node"], "left")
    return labeled.withColumn("component", F.coalesce("component", "node"))


def _crosses_components() -> Column:
    return (F.min("component") < F.max("component")).alias("crosses")


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for non-pivot nodes in buckets where they span components."""
    non_pivots = _add_component(members.filter("node != pivot"), components)
    bucket_flags = non_pivots.groupBy("bucket").agg(_crosses_components())
    unresolved = skew_join(
        non_pivots, bucket_flags.filter("crosses"), ["bucket"], "left_semi"
    )
    return unresolved.select("node", "component").distinct()


def _find_prefix_filter_pairs(
    texts: DataFrame, similarity: SimilarityConfig, scratch_dir: str
) -> DataFrame:
    """Return all cross-component candidate pairs that pass the positional and length filters.

    Shingles are ranked by descending frequency. If the rarest shingle shared by two sets has rank r
    in one of them, their overlap is at most r, so the other can match only if it has at most
    `reach` shingles. Nodes are first joined to salted classes of nodes with the same component and
    size, so each node can prune a large group at once. Within a class, the join keeps only pairs
    whose parity bitmaps are close enough in Hamming distance.
    """
    percent = similarity.percent
    tokens_udf = tasks.make_arrow_udf(
        texts.sparkSession, similarity.tokens, pa.list_(pa.int64())
    )
    tokens = texts.withColumn("token", F.explode(tokens_udf("text"))).drop("text")
    frequencies = tokens.groupBy("token").agg(
        F.count("*").alias("uses"), _crosses_components()
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("uses"), "token")
    )
    prefixes = (
        skew_join(tokens, frequencies.filter("crosses"), ["token"])
        .withColumn("rank", rank.cast("long"))
        .filter(f"100 * rank >= {percent} * n_shingles")
        .selectExpr(
            *tokens.columns,
            f"rank * {100 + percent} div {percent} - n_shingles as reach",
        )
    )
    parities_udf = tasks.make_arrow_udf(
        texts.sparkSession, similarity.parities, pa.list_(pa.int64())
    )
    bitmaps = texts.select("node", parities_udf("text").alias("bits"))
    prefixes = tasks.materialize_and_clean_shuffles(
        prefixes.join(bitmaps, "node"), scratch_dir
    )

    other_prefixes = prefixes.filter("reach >= n_shingles").select(
        "token",
        F.pmod(F.hash("node"), F.lit(_CLASS_SALTS)).alias("salt"),
        *(
            F.col(name).alias(f"other_{name}")
            for name in prefixes.drop("token").columns
        ),
    )
    class_keys = ["token", "salt", "other_component", "other_n_shingles"]
    classes = other_prefixes.groupBy(*class_keys).agg(
        F.max("other_reach").alias("class_reach")
    )
    candidate_classes = skew_join(prefixes, classes, ["token"]).filter(
        "component != other_component"
        " and other_n_shingles <= least(n_shingles, reach) and n_shingles <= class_reach"
    )
    hamming_expr = " + ".join(
        f"bit_count(bits[{i}] ^ other_bits[{i}])" for i in range(_PARITY_WORDS)
    )
    pairs = skew_join(candidate_classes, other_prefixes, class_keys).filter(
        "n_shingles <= other_reach"
        f" and {100 + percent} * ({hamming_expr}) <= {100 - percent} * (n_shingles + other_n_shingles)"
    )
    return pairs.select("node", "other_node")


def _cluster_nodes(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, scratch_dir: str
) -> DataFrame:
    members = _find_bucket_members(nodes, scratch_dir)
    candidate_nodes = nodes.select("digest", "node", "n_shingles").join(
        members, "node", "left_semi"
    )
    candidate_docs = skew_join(
        docs.select(_text_digest().alias("digest"), "text"),
        _prepare_hash_join_keys(candidate_nodes),
        ["digest"],
    )
    texts = tasks.materialize_and_clean_shuffles(
        candidate_docs.drop("digest").distinct(), scratch_dir
    )

    pivot_pairs = members.filter("node != pivot").select("node", "pivot")
    pivot_edges = tasks.materialize_and_clean_shuffles(
        _verify_candidate_pairs(pivot_pairs, texts, similarity), scratch_dir
    )
    components = _find_connected_components(pivot_edges, similarity.links_per_task)

    unresolved = tasks.materialize_and_clean_shuffles(
        texts.join(_find_unresolved_nodes(members, components), "node"), scratch_dir
    )
    if unresolved.isEmpty():
        return components
    extra_edges = tasks.materialize_and_clean_shuffles(
        _verify_candidate_pairs(
            _find_prefix_filter_pairs(unresolved, similarity, scratch_dir),
            unresolved,
            similarity,
        ),
        scratch_dir,
    )
    return _find_connected_components(
        components.unionByName(extra_edges), similarity.links_per_task
    )


def _build_duplicate_report(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build the `group_near_duplicates` result, plus each row's text `digest` and `component`."""
    spark = docs.sparkSession
    sketch_udf = tasks.make_arrow_udf(spark, similarity.sketches, _SKETCH_TYPE)
    with scratch.create_temp_folder(spark) as scratch_dir:
        hashed_docs = docs.select("doc_id", _text_digest().alias("digest"), "text")
        hashed_docs = tasks.materialize_and_clean_shuffles(
            tasks.with_struct_fields(hashed_docs, sketch_udf("text")).drop("text"),
            scratch_dir,
        )
        grouped_by_digest = hashed_docs.filter("n_shingles > 0").groupBy(
            "digest", "n_shingles", "buckets"
        )
        nodes = grouped_by_digest.agg(F.min("doc_id").alias("least_id"))
        nodes = tasks.materialize_and_clean_shuffles(
            nodes.withColumn("node", F.monotonically_increasing_id()), scratch_dir
        )

        clustered_nodes = _add_component(
            nodes, _cluster_nodes(docs, nodes, similarity, scratch_dir)
        )
        component_ids = clustered_nodes.groupBy("component").agg(
            F.min("least_id").alias("component_id")
        )
        digest_components = skew_join(
            clustered_nodes.select("digest", "component"), component_ids, ["component"]
        )
        report = skew_join(
            hashed_docs.drop("buckets"), digest_components, ["digest"], "left"
        )
        report = report.withColumn("component_id", F.coalesce("component_id", "doc_id"))
        return tasks.materialize_and_clean_shuffles(
            report.withColumn("kept", F.equal_null("doc_id", "component_id"))
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (`doc_id`, `n_shingles`, `component_id`, `kept`) for every row, ignoring other columns.

    `component_id` is the minimum id in the connected component, and the row with that id is `kept`.
    A text that is null or has no words has no shingles and matches nothing. Texts are never
    truncated. `component_id` is null only if every id in the component is null. Duplicate rows get
    the same result, and rows that share only an id are each grouped by their own text. Empty input
    gives empty output.
    """
    return _build_duplicate_report(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per `group_near_duplicates` group, plus all rows that have no words.

    If several rows share a group's minimum id, one with the smallest text digest is kept.
    """
    report = _build_duplicate_report(docs, similarity)
    digest_col = tasks.temp_column_name()
    join_keys = ["doc_id", digest_col]
    report = report.filter("component is not null").withColumnRenamed(
        "digest", digest_col
    )
    kept_by_component = report.filter("kept").groupBy("component", "doc_id")
    ties = kept_by_component.agg(
        F.min(digest_col).alias(digest_col), F.count("*").alias("n")
    ).filter("n > 1")
    ties = tasks.materialize_and_clean_shuffles(ties)
    tied_component_rows = skew_join(
        report, ties.select("component"), ["component"], "left_semi"
    )
    excluded_keys = tasks.materialize_and_clean_shuffles(
        report.filter("not kept")
        .union(tied_component_rows)
        .select(*join_keys)
        .distinct()
    )

    docs = docs.withColumn(digest_col, _text_digest())
    untied_docs = skew_join(
        docs,
        _prepare_hash_join_keys(excluded_keys),
        join_keys,
        "left_anti",
        nulls_match=True,
    )
    tiebreak_docs = skew_join(
        docs, ties.select(*join_keys), join_keys, "left_semi", nulls_match=True
    )
    return untied_docs.union(tiebreak_docs.dropDuplicates(join_keys)).drop(digest_col)
