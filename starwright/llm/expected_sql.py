"""Reference DuckDB SQL giving expected test results for the corpus queries expressible in SQL."""

from string import ascii_lowercase, ascii_uppercase

from starwright.llm.queries import URL_RULES


def _lower(text_expr: str) -> str:
    return f"translate(coalesce({text_expr}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


def _windows(table: str, key_col: str, word_pattern: str, ngram_size: int) -> str:
    """Build SQL for each text's word n-grams. A text shorter than `ngram_size` is returned whole."""
    return f"""
        SELECT {key_col}, array_to_string(words[start:start + {ngram_size - 1}], ' ') AS run,
            least(len(words), {ngram_size}) AS size
        FROM (SELECT *, unnest(range(1, greatest(len(words) - {ngram_size - 2}, 2))) AS start
            FROM (SELECT {key_col}, regexp_extract_all({_lower("text")}, '{word_pattern}') AS words
                FROM {table})
            WHERE len(words) > 0)"""


_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"

BENCHMARK_OVERLAP = f"""
    WITH patterns AS ({_windows("benchmark", "item_id", _ALPHANUMERIC_PATTERN, 13)}),
    docs AS (
        SELECT doc_id, regexp_extract_all({_lower("text")}, '{_ALPHANUMERIC_PATTERN}') AS words
        FROM documents),
    runs AS (
        SELECT doc_id, size, start, array_to_string(words[start:start + size - 1], ' ') AS run
        FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start
            FROM docs, (SELECT DISTINCT size FROM patterns))),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit,
            list_sort(list(DISTINCT item_id::VARCHAR)) AS items
        FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
            FROM runs JOIN patterns USING (run, size))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
        coalesce(len(items), 0) AS n_items,
        sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
        coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, run FROM ({_windows("documents", "doc_id", _NON_WHITESPACE_PATTERN, 5)})),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other
        FROM sized AS a JOIN sized AS b ON a.run = b.run AND a.doc_id != b.doc_id
        GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
    SELECT doc_id, coalesce(min(n), 0) AS n_shingles, min(reached) AS component_id,
        doc_id = min(reached) AS kept
    FROM reach LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id) GROUP BY doc_id"""

URL_VERDICTS = f"""
    WITH rules(verdict, domain, prefix) AS (VALUES {", ".join(map(str, URL_RULES))}),
    urls AS (
        SELECT page_id, {_lower("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
            coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
        FROM pages)
    SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (
        PARTITION BY page_id ORDER BY len(rule) DESC, len(domain) DESC) = 1"""
