"""URL filtering with allowlists and blocklists of any size, stored in a sorted digest array.

A rule is a host and a path, keyed by their concatenation: `example.com/en/`. For each URL, Spark
derives and hashes the few candidate rule keys. Workers look these up in the memory-mapped array, so
pages are classified without a shuffle and hot hosts cause no skew.
"""

from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import digest_array, tasks
from starwright.llm.urls import extract_host, lowercase_ascii, extract_path
from starwright.llm.words import sizes_to_offsets
from starwright.operators.joins import skew_join
from starwright.runtime import files, scratch

VERDICTS = ("allow", "block")

# Maximum number of labels in a domain name, and a path length that no browser exceeds.
_MAX_LABELS, _MAX_PATH = 127, 8192

_load_digest_array = lru_cache(maxsize=2)(digest_array.DigestArray.mapped)


def _look_up(
    file_names: tuple[str, ...], digests: pa.Array, keys: pa.Array
) -> pa.Array:
    values = _load_digest_array(file_names).lookup(
        digests.flatten().to_numpy(), keys.flatten()
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(pc.list_value_length(keys).to_numpy()), values
    )


@dataclass(frozen=True)
class RuleIndex:
    """URL rules stored in `folder`, both as a digest array and as a table for the join fallback."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        rules: DataFrame,
        folder: str | None = None,
        entries_per_file: int = 250_000,
    ) -> "RuleIndex":
        """Index rules (`verdict`, `host`, `path`) in a new folder; by default a scratch folder.

        A null or empty path matches every path. For rules with the same host and path, block takes
        precedence. A rule is ignored if its verdict is neither allow nor block, its host is null,
        empty or contains a slash, or its path is non-empty and doesn't start with a slash.
        """
        spark = rules.sparkSession
        index = cls(spark, folder or scratch.create_temp_folder(spark).path)
        host = lowercase_ascii(F.col("host"))
        path = F.coalesce("path", F.lit(""))
        is_valid = (
            F.col("verdict").isin(*VERDICTS)
            & host.rlike("^[^/]+$")
            & path.rlike("^(/|$)")
        )
        entries = rules.filter(is_valid).groupBy(
            F.concat(host, path).alias("string"),
            F.size(F.split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
        )
        value = F.max((F.col("verdict") == VERDICTS[1]).cast("tinyint")).alias("value")
        tasks.write_table(entries.agg(value), files.join(index.folder, "rules"))
        digest_array.write(
            index._rules(), files.join(index.folder, "digests"), entries_per_file
        )
        return index

    def _rules(self) -> DataFrame:
        return self.spark.read.parquet(files.join(self.folder, "rules"))

    def _candidates(self) -> Column:
        """Build candidate keys from `host` and `path`, one per rule shape (labels, path length)."""
        shapes = self._rules().select("labels", "path_length").distinct()
        within_limits = (F.col("labels") <= _MAX_LABELS) & (
            F.col("path_length") <= _MAX_PATH
        )
        validated = shapes.filter(
            F.assert_true(within_limits, "a rule is longer than any URL").isNull()
        )
        shapes_json = validated.agg(
            F.to_json(F.sort_array(F.collect_list(F.struct("*"))))
        ).first()[0]
        shapes_literal = F.from_json(
            F.lit(shapes_json), "array<struct<labels: int, path_length: int>>"
        )
        return F.transform(
            F.filter(
                shapes_literal, lambda shape: shape.path_length <= F.length("path")
            ),
            lambda shape: F.concat(
                F.call_function(
                    "substring_index", F.col("host"), F.lit("."), -shape.labels
                ),
                F.left("path", shape.path_length),
            ),
        )

    def _probe(
        self, pages: DataFrame, candidates_col: str, values_col: str
    ) -> DataFrame:
        file_names = digest_array.distribute_files(
            self.spark, files.join(self.folder, "digests")
        )
        lookup_udf = tasks.make_arrow_udf(
            self.spark,
            lambda *arrays: _look_up(file_names, *arrays),
            pa.list_(pa.int8()),
        )
        values = lookup_udf(
            F.transform(candidates_col, digest_array.digest), candidates_col
        )
        return tasks.with_struct_fields(pages, F.struct(values.alias(values_col)))

    def _join(
        self, pages: DataFrame, candidates_col: str, values_col: str
    ) -> DataFrame:
        distinct_candidates = pages.select(candidates_col).distinct()
        probes = distinct_candidates.select(
            candidates_col, F.posexplode(candidates_col).alias("place", "string")
        )
        matches = skew_join(probes, self._rules(), ["string"], "left").groupBy(
            candidates_col
        )
        ordered_values = F.sort_array(F.collect_list(F.struct("place", "value")))[
            "value"
        ]
        return skew_join(
            pages,
            matches.agg(ordered_values.alias(values_col)),
            [candidates_col],
            "left",
        )

    def judge(
        self, pages: DataFrame, unlisted: str = "allow", max_mapped_bytes: int = 8 << 30
    ) -> DataFrame:
        """Add the `host` and `path` of each row's `url`, the best matching `rule`, and `verdict`.

        A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
        longest match takes precedence, with ties broken by the longer host. If no rule matches,
        `rule` is null and the verdict defaults to `unlisted`. The same applies to a url that is
        null, empty or missing `://`, whose host and path are empty. URLs may have any length,
        duplicate rows get the same result, and existing columns with these four names are replaced.

        A digest array of up to `max_mapped_bytes` is copied to each executor's disk. Larger indexes
        fall back to a join, which gives the same results.
        """
        candidates_col, values_col, best_match_col = (
            tasks.temp_column_name() for _ in range(3)
        )
        url = F.col("url")
        parsed = tasks.with_struct_fields(
            pages,
            F.struct(extract_host(url).alias("host"), extract_path(url).alias("path")),
        )
        with_candidates = tasks.with_struct_fields(
            parsed, F.struct(self._candidates().alias(candidates_col))
        )
        index_bytes = files.size(self.spark, files.join(self.folder, "digests"))
        lookup = self._probe if index_bytes <= max_mapped_bytes else self._join

        def to_sortable_match(rule: Column, position: Column) -> Column:
            value = F.get(values_col, position).alias("value")
            fields = (
                F.length(rule).alias("length"),
                position.alias("place"),
                rule.alias("rule"),
                value,
            )
            return F.when(value != digest_array.NOT_FOUND, F.struct(*fields))

        with_matches = lookup(with_candidates, candidates_col, values_col)
        with_matches = with_matches.withColumn(
            best_match_col, F.array_max(F.transform(candidates_col, to_sortable_match))
        )
        verdict = F.coalesce(
            F.get(F.lit(list(VERDICTS)), F.col(best_match_col)["value"]),
            F.lit(unlisted),
        )
        classified = with_matches.withColumns(
            {"rule": F.col(best_match_col)["rule"], "verdict": verdict}
        )
        return classified.drop(candidates_col, values_col, best_match_col)
