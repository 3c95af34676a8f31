"""Utilities for text spans, represented as half-open (start, end) intervals."""

from collections.abc import Iterable

Span = tuple[int, int]


def merged(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    union: list[Span] = []
    for start, end in sorted(spans):
        if union and start <= union[-1][1]:
            union[-1] = (union[-1][0], max(union[-1][1], end))
        else:
            union.append((start, end))
    return union


def text_outside_spans[Text: (str, bytes)](
    text: Text, spans: Iterable[Span]
) -> list[Text]:
    """Return the segments of `text` before, between and after the merged `spans`."""
    offsets = [0, *(offset for span in merged(spans) for offset in span), len(text)]
    return [
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    ]


def to_code_point_spans(text: bytes, spans: list[Span]) -> list[Span]:
    """Convert spans in UTF-8 `text` from byte offsets to code point offsets."""
    char_offsets, previous = {0: 0}, 0
    for offset in sorted({offset for span in spans for offset in span}):
        char_offsets[offset] = char_offsets[previous] + len(
            text[previous:offset].decode(errors="replace")
        )
        previous = offset
    return [(char_offsets[start], char_offsets[end]) for start, end in spans]
