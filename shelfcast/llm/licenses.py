"""Detect short license notices in text, using fuzzy matching to tolerate misspellings."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import pairwise, product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfcast.llm.frames import nest_row, unnest_row


class Notice(NamedTuple):
    """A phrase that identifies a license, and the maximum Levenshtein distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int


# Names and opening words of common licenses. Short phrases allow few edits to avoid false positives in ordinary prose.
NOTICES = (
    Notice("agpl", "affero general public license", 3),
    Notice("apache", "apache license", 2),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 5),
    Notice("cc", "creative commons", 2),
    Notice("cc-by", "cc by 4 0", 0),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc0", "cc0 1 0", 0),
    Notice("epl", "eclipse public license", 3),
    Notice("gpl", "general public license", 3),
    Notice("lgpl", "lesser general public license", 3),
    Notice("mit", "mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 5),
    Notice("mpl", "mozilla public license", 3),
    Notice("proprietary", "all rights reserved", 2),
    Notice("public-domain", "public domain", 1),
)

# Words are runs of ASCII letters, digits and non-ASCII characters.
_WORD = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_MATCH_FIELDS = (
    "label: string, phrase: string, edits: int, word: long, start: long, end: long"
)


def _split_normalized_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class _NoticeMatcher:
    """Matches notices using an Aho-Corasick seed index and fuzzy regexes. Built once per task."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self.seeds = ahocorasick.Automaton()
        self.patterns = {}
        for notice in notices:
            num_seeds, literal = notice.max_edits + 1, regex.escape(notice.phrase)
            self.patterns[notice] = [
                regex.compile(f"(?:{literal}){{e<={edits}}}")
                for edits in range(num_seeds)
            ]
            for start, end in pairwise(
                len(notice.phrase) * i // num_seeds for i in range(num_seeds + 1)
            ):
                seed = notice.phrase[start:end]
                self.seeds.add_word(seed, [*self.seeds.get(seed, []), (notice, end)])
        self.seeds.make_automaton()

    def _candidates(self, normalized: str) -> set[tuple[Notice, int, int]]:
        """Return the word-aligned spans around each seed hit that are close to the notice's phrase in length."""
        spans = set()
        for last_idx, seed_entries in self.seeds.iter(normalized):
            for notice, seed_end in seed_entries:
                start = last_idx + 1 - seed_end
                end, max_edits = start + len(notice.phrase), notice.max_edits
                starts = [
                    i
                    for i in range(max(1, start - max_edits), start + max_edits + 1)
                    if normalized[i - 1 : i] == " "
                ]
                ends = [
                    i
                    for i in range(max(1, end - max_edits), end + max_edits + 1)
                    if normalized[i : i + 1] == " "
                ]
                spans.update(
                    (notice, *span)
                    for span in product(starts, ends)
                    if span[0] < span[1]
                )
        return spans

    def _matches(self, normalized: str) -> list[tuple[int, int, int, Notice]]:
        """Return verified (start, end, edits, notice) matches, resolving a notice's overlaps by fewest edits, then position."""
        verified = []
        for notice, start, end in self._candidates(normalized):
            patterns, span = self.patterns[notice], normalized[start:end]
            if patterns[-1].fullmatch(span):
                edits = next(
                    edits
                    for edits, pattern in enumerate(patterns)
                    if pattern.fullmatch(span)
                )
                verified.append((edits, start, end, notice))
        matches, covered = [], set()
        for edits, start, end, notice in sorted(verified):
            positions = {(notice, i) for i in range(start, end)}
            if covered.isdisjoint(positions):
                covered |= positions
                matches.append((start, end, edits, notice))
        return sorted(matches)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and the matches, with character offsets into the original text."""
        words = _split_normalized_words(text)
        normalized = b" ".join([b"", *words, b""]).decode()
        if not (matches := self._matches(normalized)):
            return len(words), []
        starts = [word.start() for word in _WORD.finditer(normalized)]
        original_spans = [word.span() for word in _WORD.finditer(text.decode())]
        results = []
        for start, end, edits, notice in matches:
            first = bisect_left(starts, start)
            last = bisect_left(starts, end) - 1
            results.append(
                (
                    notice.label,
                    notice.phrase,
                    edits,
                    first,
                    original_spans[first][0],
                    original_spans[last][1],
                )
            )
        return len(words), results


def distinct_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels in an array of matches."""
    return array_sort(array_distinct(matches["label"]))


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Scan for license notices, adding ``n_words``, ``matches``, ``labels`` and ``score`` columns without a shuffle.

    Texts and phrases are normalized to single-space-separated words with A-Z lowercased. A phrase that
    allows k edits is split into k + 1 seeds, at least one of which must match exactly, so fuzzy matching
    only runs around seed hits. Each match has a ``label``, ``phrase``, ``edits``, the zero-based index of
    its first ``word``, and ``start`` and ``end`` (exclusive) character offsets into the original text.
    The score is the maximum of 1 - edits / phrase length over the matches.

    Null texts, empty texts and texts without a notice have no matches and score 0. Rows are scanned independently.
    """
    notices = [
        notice._replace(
            phrase=b" ".join(_split_normalized_words(notice.phrase.encode())).decode()
        )
        for notice in notices
    ]
    if not notices or not all(
        0 <= notice.max_edits < len(notice.phrase) for notice in notices
    ):
        raise ValueError(
            "Give at least one notice, each with fewer edits than characters"
        )
    scan_type = DataType.fromDDL(
        f"n_words long, matches array<struct<{_MATCH_FIELDS}>>"
    )
    arrow_type = to_arrow_type(scan_type)

    @arrow_udf(scan_type)
    def scan_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _NoticeMatcher(notices)
        for texts in batches:
            yield pa.array(
                [matcher.scan(text.as_py() or b"") for text in texts], arrow_type
            )

    matches = col("scan.matches")
    similarities = transform(
        matches, lambda match: 1 - match["edits"] / length(match["phrase"])
    )
    return unnest_row(
        nest_row(docs, scan=scan_udf(make_valid_utf8("text").cast("binary"))),
        n_words=col("scan.n_words"),
        matches=matches,
        labels=distinct_labels(matches),
        score=coalesce(array_max(similarities), lit(0.0)),
    )
