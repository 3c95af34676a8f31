"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMON_WORDS = {
    "en": "the of and to a in is it that for".split(),
    "de": "der die und in den von zu das mit sich".split(),
}
_SYLLABLES = "ba ne ri so tu la mi ko de fa gu pe är ñu".split()


def words(seed: int, count: int, lang: str = "en") -> list[str]:
    """Generate prose-like words: about a third are `lang` stop words, the rest nearly unique."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(COMMON_WORDS[lang])
            if rng.random() < 1 / 3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_text(seed: int, count: int, lang: str = "en") -> str:
    return " ".join(words(seed, count, lang))


def replace_words(text: str, indices: Iterable[int], marker: str) -> str:
    """Replace the words at `indices` with placeholders that contain `marker`."""
    tokens = text.split()
    for index in indices:
        tokens[index] = f"edit{marker}at{index}"
    return " ".join(tokens)


def table(spark: SparkSession, rows: Iterable[tuple], **column_types: str) -> DataFrame:
    """Create a DataFrame from `rows`, given each column's name and Arrow type alias."""
    schema = pa.schema(
        {name: pa.type_for_alias(dtype) for name, dtype in column_types.items()}
    )
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(2)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, doc_id="int64", text="string")


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, page_id="int64", url="string", html="string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a constant column for each of `names`, plus one with a dot in its name."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "a.b")})


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in `columns`."""
    return Counter(map(tuple, df.select(*columns).collect()))
