"""Brute-force reference implementations that compute expected results for the corpus operators."""

import base64
import os
import re
import string
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from pathlib import Path

import tiktoken

from starwright.llm.vocabulary import MULTILINGUAL_VOCAB_FILE, SPLIT_PATTERN

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def windows(words: list[str], size: int) -> list[tuple]:
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def lowercase_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall((text or "").translate(_LOWER))


def measure_contamination(
    text: str | None, items: list[tuple], window: int = 13
) -> tuple:
    """Return the word count, the contaminated word count and the matched benchmark item IDs."""

    def tokenize(value: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").translate(_LOWER)
        )

    words = tokenize(text)
    hit_indices = set()
    matched_ids = set()
    patterns = defaultdict(set)
    for item_id, item in items:
        if item_words := tokenize(item):
            for pattern in windows(item_words, min(window, len(item_words))):
                patterns[pattern].add(item_id)
    for size in {len(pattern) for pattern in patterns}:
        for start, ngram in enumerate(windows(words, size)):
            if ngram in patterns:
                hit_indices.update(range(start, start + size))
                matched_ids |= patterns[ngram]
    return len(words), len(hit_indices), sorted(map(str, matched_ids - {None}))


def shingles(text: str | None) -> set[tuple]:
    words = lowercase_words(text)
    return set(windows(words, min(5, len(words)))) if words else set()


def near_duplicate_report(rows: list[tuple], threshold_pct: int) -> Counter:
    """Compare all pairs and return (doc_id, n_shingles, component_id, kept) for each row."""
    shingle_sets, labels = [shingles(text) for _, text in rows], list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        sizes = len(shingle_sets[i]), len(shingle_sets[j])
        if (
            min(sizes)
            and 100 * min(sizes) >= threshold_pct * max(sizes)
            and labels[i] != labels[j]
        ):
            overlap = len(shingle_sets[i] & shingle_sets[j])
            if 100 * overlap >= threshold_pct * (sum(sizes) - overlap):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    ids_by_label = defaultdict(list)
    for label, (doc_id, _) in zip(labels, rows, strict=True):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    component_ids = [min(ids_by_label[label], default=None) for label in labels]
    return Counter(
        (doc_id, len(doc_shingles), component_id, doc_id == component_id)
        for (doc_id, _), doc_shingles, component_id in zip(
            rows, shingle_sets, component_ids, strict=True
        )
    )


def find_exact_repeats(rows: list[tuple], size: int) -> dict[int, set[int]]:
    """Map each doc ID to the word indices in `size`-word windows shared with a lower ID."""
    first_doc_ids, repeated = {}, defaultdict(set)
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        for start, window in enumerate(windows(lowercase_words(text), size)):
            if first_doc_ids.setdefault(hash(window), doc_id) != doc_id:
                repeated[doc_id].update(range(start, start + size))
    return repeated


def find_near_repeats(
    rows: list[tuple], size: int, threshold_pct: int
) -> dict[int, set[int]]:
    """Map each doc ID to the word indices in windows similar to one in a lower-ID document.

    Both windows must have `size` words and share their first five and last five words.
    """
    windows_by_endpoints = defaultdict(list)
    repeated = defaultdict(set)
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        hashes = [hash(ngram) for ngram in windows(lowercase_words(text), 5)]
        length = size - 4
        for i in range(len(hashes) - length + 1):
            candidates = windows_by_endpoints[hashes[i], hashes[i + length - 1]]
            for source_id, source_hashes, j in candidates:
                if source_id == doc_id:
                    break
                overlap = Counter(hashes[i : i + length]) & Counter(
                    source_hashes[j : j + length]
                )
                if 100 * overlap.total() >= threshold_pct * (
                    2 * length - overlap.total()
                ):
                    repeated[doc_id].update(range(i, i + size))
                    break
            candidates.append((doc_id, hashes, i))
    return repeated


def word_indices_in_spans(text: str | None, spans: list[tuple]) -> set[int]:
    """Return the indices of words that start inside any (start, end, ...) code point span."""
    starts = (
        [match.start() for match in WORD_PATTERN.finditer(text or "")] if spans else []
    )
    return {
        i
        for i, pos in enumerate(starts)
        if any(span[0] <= pos < span[1] for span in spans)
    }


def compute_base_metrics(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngram_counts = Counter(windows(words, 5))
    repeated_indices = {
        start + offset
        for start, ngram in enumerate(windows(words, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(words) < 10 or 100 * len(repeated_indices) > 20 * len(words),
    )


def find_secrets_by_pattern(text: str | None) -> list[tuple]:
    """Return (kind, start, end) for each secret that matches a known pattern."""
    keywords = "password|passwd|secret|token|api_?key"
    assignment = rf"""(?ai)({keywords})["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    secrets = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def url_verdict(url: str | None, rules: list[tuple]) -> tuple:
    """Return the URL's host, path, longest matching rule and verdict."""
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].translate(_LOWER), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(prefix)
    ]
    return host, path, *(max(matching_rules)[2:] if matching_rules else (None, "allow"))


@cache
def ranks() -> dict[bytes, int]:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_VOCAB_FILE)
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def build_tokenizer(vocabulary: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={}
    )
