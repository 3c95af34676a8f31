"""Tests for passage matching on synthetic excerpt pairs with multiple alignments."""

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm import passage_matching
from starwright.llm.passage_matching import Excerpts, match_alignments
from tests.llm.corpus import replace_words, generate_text


def get_passage_matches(
    target: str, source: str, alignments: list[tuple]
) -> list[tuple]:
    """Return the target text, source text and similarity of each matched passage."""
    excerpts = (Excerpts(pa.array([text]), 5, 50) for text in (target, source))
    return sorted(
        (
            target.encode()[start:end],
            source.encode()[source_start:source_end],
            similarity,
        )
        for batch in match_alignments(
            *excerpts, *np.split(np.array(alignments).T, 2), 80
        )
        for _, start, end, source_start, source_end, similarity in zip(
            *batch, strict=True
        )
    )


@pytest.mark.parametrize("words_at_once", [1, 700, 10**6])
def test_batched_alignments_match_individual_results(monkeypatch, words_at_once):
    monkeypatch.setattr(passage_matching, "_WORDS_AT_ONCE", words_at_once)
    target = "la " * 90 + generate_text(1, 80)
    source = "do " * 20 + "la " * 60 + generate_text(1, 90)
    alignments = [
        (pos, pos + 30, pos + 110, pos // 2, 40, pos + 100) for pos in range(0, 55, 6)
    ]
    expected = [
        match
        for start, anchor, end, source_start, source_anchor, source_end in alignments
        for match in get_passage_matches(
            " ".join(target.split()[start:end]),
            " ".join(source.split()[source_start:source_end]),
            [
                (
                    0,
                    anchor - start,
                    end - start,
                    0,
                    source_anchor - source_start,
                    source_end - source_start,
                )
            ],
        )
    ]
    assert expected and get_passage_matches(target, source, alignments) == sorted(
        expected
    )


@pytest.mark.parametrize(("edits", "similarities"), [([25], [41 / 51]), ([25, 26], [])])
def test_aligns_pair_only_when_similarity_meets_threshold(edits, similarities):
    source = generate_text(2, 50)
    matches = get_passage_matches(
        replace_words(source, edits, ""), source, [(0, 0, 50, 0, 0, 50)]
    )
    assert [similarity for *_, similarity in matches] == similarities
