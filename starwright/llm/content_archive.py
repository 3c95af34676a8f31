"""A content-addressed store of WARC records with deduplicated payloads and unmodified headers.

    <folder>/payloads/    address (SHA-256) and bytes of each distinct payload
    <folder>/headers/     position, exact header bytes and payload address of each record

Payloads are deduplicated map-side before the shuffle, and records are reassembled with skew joins
that can split a hot address, so any fraction of the records may share one payload.
"""

from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import tasks, warc
from starwright.operators.joins import skew_join
from starwright.runtime import files


def _content_hash(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


@dataclass(frozen=True)
class ContentArchive:
    """An archive stored in `folder`, restricted to addresses whose first byte is in `first_bytes`."""

    spark: SparkSession
    folder: str
    first_bytes: range = range(256)

    @classmethod
    def store(
        cls, records: DataFrame, folder: str, position: Column
    ) -> "ContentArchive":
        """Archive `records` in a new folder; `position` defines their order, with nulls last.

        Only byte-identical payloads are deduplicated. The job fails on a SHA-256 collision, or if a
        response payload doesn't match the SHA-1 in its header. Null headers or payloads are stored
        as empty, payloads may have any size, duplicate records are preserved, other columns are
        ignored, and empty input produces an empty archive. The headers table is written last, so
        its presence indicates a complete archive.
        """
        archive = cls(records.sparkSession, folder)
        headers, payload = (
            F.coalesce(name, F.lit(b"")) for name in ("headers", "payload")
        )
        distinct_payloads = records.select(payload.alias("payload")).distinct()
        hashed_payloads = distinct_payloads.withColumn(
            "address", _content_hash(F.col("payload"))
        )
        tasks.write_table(hashed_payloads, files.join(folder, "payloads"))
        if (
            not archive._table("payloads")
            .groupBy("address")
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            raise ValueError("two different payloads have the same SHA-256")

        metadata = F.struct(
            position.alias("position"),
            headers.alias("headers"),
            _content_hash(payload).alias("address"),
            warc.payload_digest(payload).alias("digest"),
            F.octet_length(payload).cast("long").alias("payload_bytes"),
        )
        headers_df = records.select(F.inline(F.array(metadata)))
        headers_df = headers_df.withColumn(
            "record_type", warc.extract_header_field(F.col("headers"), "WARC-Type")
        )
        declared_digest = warc.extract_header_field(
            F.col("headers"), "WARC-Payload-Digest"
        )
        declared_digest = F.regexp_extract(
            F.upper(declared_digest), "^SHA1:([A-Z2-7]{32})$", 1
        )
        is_mismatch = (F.col("record_type") == "response") & ~declared_digest.isin(
            "", F.col("digest")
        )
        error_message = F.concat(
            F.lit("a payload doesn't have its declared digest "), declared_digest
        )
        validated_digest = F.when(is_mismatch, F.raise_error(error_message)).otherwise(
            F.col("digest")
        )
        tasks.write_table(
            headers_df.withColumn("digest", validated_digest),
            files.join(folder, "headers"),
        )
        return archive

    def _table(self, name: str) -> DataFrame:
        low = bytes([self.first_bytes[0]])
        high = bytes([self.first_bytes[-1]]).ljust(32, b"\xff")
        df = self.spark.read.parquet(files.join(self.folder, name))
        return df.filter(F.col("address").between(low, high))

    def _with_payloads(self, headers_df: DataFrame) -> DataFrame:
        joined_df = skew_join(headers_df, self._table("payloads"), ["address"], "left")
        error_message = F.concat(
            F.lit("the archive has lost or damaged payload "), F.hex("address")
        )
        is_valid = _content_hash(F.col("payload")) == F.col("address")
        payload = F.when(is_valid, F.col("payload")).otherwise(
            F.raise_error(error_message)
        )
        return joined_df.select("position", "headers", payload.alias("payload"))

    def restore(self) -> DataFrame:
        """Return (`position`, `headers`, `payload`) for every record, byte for byte as stored.

        Each payload is validated against its address; a missing or corrupt payload fails the job.
        """
        return self._with_payloads(self._table("headers"))

    def with_revisits(self, min_bytes: int = 0) -> DataFrame:
        """Restore records, rewriting responses with a duplicate payload as revisits of the first.

        Payloads under `min_bytes` are always included in full. Responses tied for the first position
        all remain responses, and revisits refer to the one whose headers sort first.
        """
        headers_df = self._table("headers")
        is_response = F.col("record_type").eqNullSafe("response")
        is_eligible = is_response & (F.col("payload_bytes") >= min_bytes)
        sort_key = F.struct(F.col("position").isNull(), "position", "headers")
        by_address = headers_df.filter(is_eligible).groupBy("address")
        first_responses = by_address.agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        ).filter("n > 1")
        joined_df = skew_join(headers_df, first_responses, ["address"], "left")
        is_revisit = (
            is_eligible
            & F.col("n").isNotNull()
            & ~F.equal_null("position", "first.position")
        )
        revisit_headers = warc.build_revisit_headers(
            F.col("headers"), F.col("first.headers"), F.col("digest")
        )
        revisits = joined_df.filter(is_revisit).select(
            "position", revisit_headers, F.lit(b"")
        )
        return self._with_payloads(joined_df.filter(~is_revisit)).union(revisits)

    def export(self, folder: str, min_bytes: int = 0, num_passes: int = 2) -> None:
        """Write the output of `with_revisits` as WARC files in new subfolders of `folder`.

        A payload and all its records share an address, so address ranges are independent. Each
        pass (at most 256) scans the archive for one range and needs only that range's share of
        the shuffle disk space.
        """
        if not 0 < num_passes <= len(self.first_bytes):
            raise ValueError(
                f"passes must lie between 1 and {len(self.first_bytes)}, not {num_passes}"
            )
        boundaries = [
            len(self.first_bytes) * i // num_passes for i in range(num_passes + 1)
        ]
        for start, end in pairwise(boundaries):
            shard = replace(self, first_bytes=self.first_bytes[start:end])
            name = f"{shard.first_bytes[0]:02x}-{shard.first_bytes[-1]:02x}"
            warc.write_warc(shard.with_revisits(min_bytes), files.join(folder, name))
