import random
import re
from itertools import pairwise

import pytest

from pestle.llm import queries
from pestle.llm.license_scan import scan_licenses
from pestle.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from tests.llm.support import (
    ASCII_LOWERCASE_MAP,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
)
from tests.support import assert_same_rows


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def find_phrase_matches(words):
    candidates = (
        (start, phrase.split(), label)
        for start in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
    )
    return [
        (start, label)
        for start, phrase, label in candidates
        if words[start : start + len(phrase)] == phrase
    ]


def brute_force_template_matches(words, templates, min_percent):
    for template_id, (label, text) in enumerate(templates):
        template_words = split_words(text)
        template_terms = set(
            pairwise(template_words)
            if 2 <= len(template_words) <= 8
            else template_words
        )
        stride = next(
            2**power for power in range(3, 30) if 2**power >= len(template_words)
        )
        for start in range(0, len(words), stride):
            window = words[start : start + 2 * stride]
            overlap = len(template_terms & {*window, *pairwise(window)})
            if 100 * overlap >= min_percent * len(template_terms):
                yield start, start + len(window), template_id, label, overlap / len(
                    template_terms
                )


def test_prose_sharing_words_with_short_notice_is_not_labelled(spark):
    texts = [
        "She studied at MIT under the dean and lost her driving license",
        "All seats are reserved for the human rights panel",
        "The font is released under the MIT license.",
    ]
    scanned = (
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [{match.label for match in row.matches} for row in scanned] == [
        set(),
        set(),
        {"mit"},
    ]


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_candidate_filters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)
    templates = [
        (f"t{n}", generate_text(n, rng.randint(1, 40), vocabulary=60))
        for n in range(25)
    ]
    texts = [
        generate_text(100 + n, rng.randrange(150), vocabulary=90) for n in range(60)
    ]
    texts += [
        f"{generate_text(n, n)} {text} {generate_text(n, 5)}"
        for n, (_, text) in enumerate(templates * 2)
    ]
    scanned = scan_licenses(
        documents(spark, enumerate(texts)), templates, min_percent=percent
    )
    actual = {row.doc_id: list(map(tuple, row.matches)) for row in scanned.collect()}
    expected = [
        sorted(brute_force_template_matches(split_words(text), templates, percent))
        for text in texts
    ]
    assert sum(map(len, expected)) > 50
    assert actual == dict(enumerate(expected))


def test_finds_rewrapped_and_edited_notice_in_long_text(spark):
    notice = (
        next(text for label, text in LICENSE_TEMPLATES if label == "isc")
        .replace("software", "font")
        .replace(" ", "\n * ")
    )
    text = f"{generate_text(1, 200_000)} {notice} {generate_text(2, 500)}"
    (row,) = scan_licenses(documents(spark, [(1, text)])).collect()
    assert {match.label for match in row.matches} == {"isc"}
    assert all(
        match.start <= 200_003 < match.end and 0.9 <= match.containment < 1
        for match in row.matches
    )


def test_edge_case_rows_are_scanned_and_phrases_do_not_span_documents(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, "all rights"),
        (9, "reserved cc"),
        (None, "BY CC_By, cc-by"),
    ]
    rows += [(9, "ALL\nRIGHTS—RESERVED cc")]
    scanned = scan_licenses(documents(spark, rows).coalesce(1)).collect()
    expected = [
        (doc_id, len(split_words(text)), find_phrase_matches(split_words(text)))
        for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.n_words, list(map(tuple, row.phrases))) for row in scanned],
        expected,
    )
    assert not any(row.matches for row in scanned)


def test_handles_empty_input_and_rejects_template_without_words(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(documents(spark, []), [("none", "...")])


def test_query_combines_base_labels_with_template_labels(spark, small_folder):
    texts = dict(
        queries.read_table(spark, small_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.label_licenses(spark, small_folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = split_words(texts[row.doc_id])
        starts = [start for start, _ in find_phrase_matches(words)]
        base_labels = {label for _, label in find_phrase_matches(words)}
        matches = list(brute_force_template_matches(words, LICENSE_TEMPLATES, 90))
        assert row[1:5] == (
            len(words),
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(sorted(base_labels))
        assert row.labels == ",".join(
            sorted(base_labels | {match[3] for match in matches})
        )
        assert row.score == max((match[4] for match in matches), default=0)
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc"} <= {row.labels for row in rows}
