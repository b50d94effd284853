"""License detection using prioritized signature rules, in a single pass without a shuffle.

Text is normalized to words, so matching ignores case, punctuation and line breaks. A keyword index
then prefilters the rules, and only the candidate rules' patterns are evaluated.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, arrow_udf, coalesce, least, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tunelake.llm.documents import whole_text

FALSE_POSITIVE_LABEL = "-"

# Lowercases A-Z and maps every non-alphanumeric ASCII character to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_SCAN_SCHEMA = (
    "n_words long, detections array<struct<"
    "rule: int, label: string, priority: int, start: long, stop: long, suppressed: boolean>>"
)


class Rule(NamedTuple):
    """A regex over lowercase words joined by single spaces. Every match must contain the keyword."""

    label: str
    keyword: str
    pattern: str
    priority: int


class Detection(NamedTuple):
    """A match of the rule at index `rule`, covering the word range [`start`, `stop`)."""

    rule: int
    label: str
    priority: int
    start: int
    stop: int
    suppressed: bool = False


def standard_rules() -> list[Rule]:
    """Load the bundled rules for common software, content and data licenses."""
    return parse_rules(
        Path(__file__)
        .with_name("license_rules.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    )


def parse_rules(lines: Iterable[str]) -> list[Rule]:
    """Parse `label keyword pattern` lines. A heading like `[80] Title` sets the priority of the rules below it."""
    rules, priority = [], 1
    for line in filter(None, map(str.strip, lines)):
        if heading := re.match(r"\[(\d+)]", line):
            priority = int(heading[1])
        elif not line.startswith("#"):
            rules.append(Rule(*line.split(maxsplit=2), priority))
    return rules


def scan_licenses(text: Column | str, rules: Sequence[Rule] | None = None) -> Column:
    """Scan text for licenses and return a struct of `n_words` and `detections`, sorted by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. A detection is marked
    `suppressed` if it overlaps an unsuppressed one of higher priority, or is contained in an unsuppressed one.
    Ties go to the earlier rule. Null or empty text has no words and no detections.
    """
    scanner = _Scanner(standard_rules() if rules is None else rules)
    schema = StructType.fromDDL(_SCAN_SCHEMA)

    @arrow_udf(schema)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.scan(data.as_py()) for data in texts], to_arrow_type(schema)
        )

    return scan(whole_text(text).cast("binary"))


def active_detections(detections: Column) -> Column:
    """Filter out suppressed detections and known false positives."""
    return F.filter(
        detections, lambda d: ~d["suppressed"] & (d["label"] != FALSE_POSITIVE_LABEL)
    )


def confidence(detections: Column) -> Column:
    """Return the highest active detection priority divided by 100 and capped at 1, or 0 if there is none."""
    return least(
        coalesce(array_max(active_detections(detections)["priority"]), lit(0)) / 100,
        lit(1.0),
    )


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = list(rules)
        self._compiled = {}
        self._by_keyword = {}
        for rule_id, rule in enumerate(rules):
            self._by_keyword.setdefault(rule.keyword.encode(), []).append(rule_id)
        self._keywords = frozenset(self._by_keyword)

    def scan(self, data: bytes) -> tuple[int, list[Detection]]:
        words = data.translate(_NORMALIZATION_TABLE).split()
        candidates = [
            rule_id
            for keyword in self._keywords.intersection(words)
            for rule_id in self._by_keyword[keyword]
        ]
        normalized = b" ".join([b"", *words, b""]).decode() if candidates else ""
        return len(words), _resolve_overlaps(
            [d for rule_id in candidates for d in self._matches(rule_id, normalized)]
        )

    def _matches(self, rule_id: int, normalized: str) -> Iterator[Detection]:
        rule = self._rules[rule_id]
        word_idx = 0
        position = 0
        if rule_id not in self._compiled:
            self._compiled[rule_id] = re.compile(f" (?:{rule.pattern})(?= )")
        for match in self._compiled[rule_id].finditer(normalized):
            word_idx = word_idx + normalized.count(" ", position, match.start())
            position = match.start()
            yield Detection(
                rule_id,
                rule.label,
                rule.priority,
                word_idx,
                word_idx + match[0].count(" "),
            )


def _resolve_overlaps(detections: list[Detection]) -> list[Detection]:
    """Flag suppressed detections in descending priority, comparing each only with overlapping unsuppressed ones."""
    resolved = []
    unsuppressed_by_word = defaultdict(list)
    for detection in sorted(
        detections, key=lambda d: (-d.priority, d.start - d.stop, d.rule)
    ):
        word_range = range(detection.start, detection.stop)
        suppressed = any(
            other.priority > detection.priority
            or (other.start <= detection.start and detection.stop <= other.stop)
            for word_idx in word_range
            for other in unsuppressed_by_word[word_idx]
        )
        if not suppressed:
            for word_idx in word_range:
                unsuppressed_by_word[word_idx].append(detection)
        resolved.append(detection._replace(suppressed=suppressed))
    return sorted(resolved, key=lambda d: (d.start, d.rule))
