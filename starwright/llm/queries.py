"""Queries that run each corpus operator on a source folder and report one row per input row.

Long outputs are reported as SHA-256 digests, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright.llm import (
    bpe,
    decontamination,
    divergence,
    importance,
    near_duplicates,
    repeated_passages,
    site_style_tree,
    tasks,
    url_filter,
    warc,
)
from starwright.llm.content_archive import ContentArchive
from starwright.operators.frames import literal_rows
from starwright.operators.joins import skew_join
from starwright.runtime import files, scratch

# Crawl policy rules, as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read the `documents`, `pages`, `benchmark` or `labels` table from a source folder."""
    return spark.read.parquet(files.join(source, f"{table_name}.parquet"))


def _list_digest(values: Column) -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's benchmark contamination: its extent, matching items and location."""
    marked_df = decontamination.mark_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return marked_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _list_digest(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def passage_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages repeated from earlier documents, and report the text and removed spans."""
    deduplicated_df = repeated_passages.remove_repeated_passages(
        read_table(spark, source, "documents")
    )
    return deduplicated_df.select(
        "doc_id",
        (F.col("n_repeated_words") > 0).alias("has_repeat"),
        "n_repeated_words",
        "n_removed_words",
        F.array_sort(F.array_distinct("passages.source_id")).alias("source_doc_ids"),
        "passages",
        F.col("deduplicated_text").alias("text"),
    )


def quality_sample(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's importance weight, fitted to quality labels, and whether it is sampled."""
    docs_df = read_table(spark, source, "documents")
    model = importance.fit_importance_model(
        docs_df, read_table(spark, source, "labels")
    )
    return importance.resample(docs_df, model).select(
        "doc_id", "log_weight", "gumbel_key", "kept"
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    extracted_df = site_style_tree.extract_main_text(read_table(spark, source, "pages"))
    length = F.length("text").cast("long")
    return extracted_df.select("page_id", "url", "text", length.alias("n_chars"))


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's quality metrics, divergences from its language, and filter result."""
    docs_df = read_table(spark, source, "documents").select("doc_id", "text", "lang")
    scored_df = divergence.apply_quality_rules(
        docs_df, divergence.build_language_references(docs_df)
    )
    return scored_df.drop("text", "lang")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's near-duplicate group at 0.85 similarity, and whether it is retained."""
    docs_df = read_table(spark, source, "documents")
    return near_duplicates.group_near_duplicates(
        docs_df, near_duplicates.SimilarityConfig(percent=85)
    )


def archive_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Store all pages in a content-addressed archive, export it to WARC, and list the records."""
    headers = F.col("headers")
    with scratch.create_temp_folder(spark) as temp_dir:
        records_df = warc.build_response_records(read_table(spark, source, "pages"))
        archive = ContentArchive.store(
            records_df, files.join(temp_dir, "archive"), F.col("page_id")
        )
        archive.export(files.join(temp_dir, "export"))
        exported_df = warc.read_warc(spark, files.join(temp_dir, "export")).select(
            warc.extract_header_field(headers, warc.PAGE_ID_HEADER)
            .cast("long")
            .alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            warc.extract_header_field(headers, "WARC-Payload-Digest").alias("digest"),
            warc.extract_header_field(headers, "WARC-Type").alias("record_type"),
            warc.extract_header_field(headers, "WARC-Record-ID").alias("record_id"),
            warc.extract_header_field(headers, "WARC-Refers-To").alias("original"),
        )
        exported_df = tasks.materialize_and_clean_shuffles(exported_df)
    responses_df = exported_df.filter("record_type = 'response'")
    originals_df = responses_df.selectExpr(
        "record_id as original", "page_id as refers_to", "payload_bytes"
    )
    revisits_df = exported_df.filter("record_type = 'revisit'").drop("payload_bytes")
    resolved_df = skew_join(revisits_df, originals_df.distinct(), ["original"], "left")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        F.substring_index("digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report whether the crawl policy allows or blocks each page, and which rule matched."""
    schema = (
        StructType()
        .add("verdict", "string")
        .add("host", "string")
        .add("path", "string")
    )
    index = url_filter.RuleIndex.build(literal_rows(spark, schema, URL_RULES))
    verdicts_df = index.judge(read_table(spark, source, "pages"))
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def token_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    decoded_df = bpe.decode(bpe.encode(read_table(spark, source, "documents")))
    return decoded_df.select(
        "doc_id",
        "n_tokens",
        _list_digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
