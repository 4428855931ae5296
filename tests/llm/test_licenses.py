import random
import re

import pytest

from shelfcast.llm.licenses import Notice, scan_licenses
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    make_documents,
    edge_case_documents,
    get_physical_plan,
    generate_text,
)


def _scan(spark, texts, **options):
    docs = make_documents(
        spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    )
    return scan_licenses(docs, **options).orderBy("doc_id").collect()


def _edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def _min_substring_edit_distance(text: str, phrase: str) -> int:
    words = text.split()
    spans = (
        " ".join(words[start:end])
        for start in range(len(words))
        for end in range(start + 1, len(words) + 1)
    )
    return min((_edit_distance(span, phrase) for span in spans), default=len(phrase))


def test_match_offsets_refer_to_original_text(spark):
    # The misspellings are intentional.
    text = "Größe 😀: the MIT\n  License; see Apachee-Licence, or the GNU General_Public LICENSE."
    (row,) = _scan(spark, [text])
    assert [
        (match.label, match.edits, match.word, text[match.start : match.end])
        for match in row.matches
    ] == [
        ("mit", 0, 3, "MIT\n  License"),
        ("apache", 2, 6, "Apachee-Licence"),
        ("gpl", 0, 11, "General_Public LICENSE"),
    ]
    assert (row.n_words, row.labels, row.score) == (14, ["apache", "gpl", "mit"], 1.0)


def test_matches_only_whole_words_within_max_edit_distance(spark):
    texts = [
        "submit license",
        "mit licensing",
        "mit lisence",
        "mit licence",
        "mit license mit license",
        "mitlicense",
    ]
    rows = _scan(spark, texts)
    assert [[match.edits for match in row.matches] for row in rows] == [
        [],
        [],
        [],
        [1],
        [0, 0],
        [1],
    ]
    assert rows[3].score == pytest.approx(10 / 11)


def test_seed_filtering_matches_brute_force(spark):
    notices = [Notice("short", "abc cab", 1), Notice("long", "bca abc ccab", 3)]
    rng, texts = random.Random(5), []
    for _ in range(600):
        chars = list(rng.choice(notices).phrase)
        for _ in range(rng.randint(0, 5)):
            index = rng.randint(0, len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choices(
                "abcé ", k=rng.randint(0, 1)
            )
        prefix, suffix = (
            "".join(rng.choices("abc ", k=rng.randint(0, 6))) for _ in range(2)
        )
        texts.append(f"{prefix} {''.join(chars)} {suffix}")
    for text, row in zip(texts, _scan(spark, texts, notices=notices), strict=True):
        for label, phrase, max_edits in notices:
            actual = min(
                (match.edits for match in row.matches if match.label == label),
                default=None,
            )
            assert actual == (
                edits
                if (edits := _min_substring_edit_distance(text, phrase)) <= max_edits
                else None
            ), text


def test_finds_notice_at_end_of_long_text(spark):
    (row,) = _scan(spark, [generate_text(random.Random(0), 200_000) + " CC BY-NC"])
    assert [(match.label, match.word) for match in row.matches] == [
        ("cc-by-nc", 200_000)
    ]


def test_preserves_edge_case_rows_without_matches_or_shuffle(spark):
    scanned = scan_licenses(make_documents(spark, edge_case_documents()))
    assert "Exchange" not in get_physical_plan(scanned)
    rows = scanned.collect()
    words = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        for _, text, _ in edge_case_documents()
    ]
    assert [(row.n_words, row.matches, row.labels, row.score) for row in rows] == [
        (len(w), [], [], 0.0) for w in words
    ]
    assert_extra_columns_unchanged(rows)
    assert _scan(spark, []) == []


def test_notice_length_must_exceed_max_edits(spark):
    with pytest.raises(ValueError, match="fewer edits"):
        scan_licenses(make_documents(spark, []), [Notice("any", "ab", 2)])
