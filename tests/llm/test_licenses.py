"""Tests for license detection. All notices are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _parser

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    write_archive,
    documents,
    sorted_rows,
    edge_case_rows,
    get_query_plan,
    random_text,
    sample_rows,
)
from tunelake.llm import queries
from tunelake.llm.licenses import (
    confidence,
    scan_licenses,
    parse_rules,
    standard_rules,
    active_detections,
)

NOTICES = {
    "// SPDX-License-Identifier: Apache-2.0": ["apache"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/3.0/": ["cc-by-nd"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "Creative Commons Attribution - Pas d’Utilisation Commerciale": ["cc-by-nc"],
    "the GNU Lesser General\n * Public License": ["lgpl"],
    "GNU AFFERO GENERAL PUBLIC LICENSE": ["agpl"],
    "the GNU General Public License, version 3, or the MIT License": ["gpl-3.0", "mit"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": [
        "mit"
    ],
    "(c) 2001 Nobody. Tous droits réservés.": ["proprietary"],
    "This is not licensed under the MIT License, but is GPL-compatible.": [],
    "Er kam mit Apachen; submit license forms by noon.": [],
}


def spellings(parsed_pattern) -> Iterator[str]:
    """Yield strings matching a parsed regex, expanding each quantifier to its minimum count and that plus one."""
    if not parsed_pattern:
        yield ""
        return
    (opcode, value), suffixes = parsed_pattern[0], list(spellings(parsed_pattern[1:]))
    if opcode is _parser.BRANCH:
        prefixes = [text for branch in value[1] for text in spellings(list(branch))]
    elif opcode is _parser.IN:
        prefixes = [text for member in value for text in spellings([member])]
    elif opcode is _parser.MAX_REPEAT:
        prefixes = [
            text * count
            for text in spellings(list(value[2]))
            for count in (value[0], value[0] + 1)
        ]
    else:
        prefixes = [
            (
                chr(value)
                if opcode is _parser.LITERAL
                else chr(value[0]) if opcode is _parser.RANGE else "x"
            )
        ]
    yield from (prefix + suffix for prefix in prefixes for suffix in suffixes)


def scan(spark, texts, rules=None) -> dict[str, tuple]:
    detections_col = scan_licenses("text", rules)["detections"]
    scanned_df = documents(spark, list(enumerate(texts))).select(
        "text", detections_col.alias("found")
    )
    rows = scanned_df.select(
        "text", active_detections(col("found"))["label"], confidence(col("found"))
    ).collect()
    return {text: (labels, score) for text, labels, score in rows}


def test_keyword_prefilter_has_no_false_negatives():
    rules = standard_rules()
    assert len(set(rules)) == len(rules) > 200
    for rule in rules:
        for text in spellings(list(_parser.parse(rule.pattern))):
            assert re.fullmatch(rule.pattern, text) and " ".join(text.split()) == text
            assert rule.keyword in text.split(), rule


def test_notices_get_their_most_specific_label(spark):
    assert {
        text: labels for text, (labels, _) in scan(spark, NOTICES).items()
    } == NOTICES


def test_overlaps_resolve_by_priority_then_containment_then_order(spark):
    rule_lines = [
        "[90]",
        "strong c c d",
        "[50] Others",
        "long a a b c",
        "short b b",
        "twin b b",
        "next f e f",
        "last f f g",
    ]
    assert scan(
        spark, ["a b c", "a b c d", "e f g", "h", None], parse_rules(rule_lines)
    ) == {
        "a b c": (["long"], 0.5),
        "a b c d": (["short", "strong"], 0.9),
        "e f g": (["next", "last"], 0.5),
        "h": ([], 0.0),
        None: ([], 0.0),
    }


def expected_base_matches(doc_id: int | None, text: str | None) -> tuple:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    phrases = {rule.label: rule.pattern.split() for rule in queries.BASE_PHRASES}
    matches = {
        pos: label
        for label, phrase in phrases.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    }
    first_pos = min(matches, default=None)
    last_pos = max(matches, default=None)
    return (
        doc_id,
        len(words),
        len(matches),
        first_pos,
        last_pos,
        ",".join(sorted(set(matches.values()))),
    )


@pytest.mark.parametrize("has_rows", [True, False])
def test_query_finds_all_base_phrases_without_shuffle(spark, tmp_path, has_rows):
    extra_texts = [
        *NOTICES,
        "cc by cc-by CC_BY",
        "mit license",
        f"{random_text(1, 100_000)} Apache\x00License",
    ]
    rows = (
        [*edge_case_rows(), *enumerate(extra_texts), *sample_rows("sf0.001")]
        if has_rows
        else []
    )
    result_df = queries.license_labels(
        spark, write_archive(documents(spark, rows), tmp_path)
    )
    actual = result_df.collect()
    assert sorted_rows(row[:6] for row in actual) == sorted_rows(
        expected_base_matches(*row) for row in rows
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in actual
    )
    assert "Exchange" not in get_query_plan(result_df)
