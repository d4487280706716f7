"""Detect license statements in text using prioritised rules. The scan requires no shuffle.

Text is normalised by lowercasing A-Z and collapsing each run of ASCII punctuation and whitespace into one space. Each
rule is a regular expression over the normalised text and runs only if one of its keywords is present, so most texts
skip regex matching entirely. When detections overlap, the higher-priority rule wins: "GNU Lesser General Public
License" is not also reported as the GPL, and "not licensed under the MIT License" is not reported as MIT.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    lit,
    sort_array,
)

from starmart.llm.corpus import utf8
from starmart.llm.license_rules import RULES, TOP_PRIORITY, Rule
from starmart.llm.tasks import map_slices

_NORMALISATION_TABLE = b"".join(
    byte.lower() if byte.isalnum() or byte > b"\x7f" else b" "
    for byte in (bytes([value]) for value in range(256))
)
_SCAN_RESULT_SCHEMA = """struct<n_words long, detections array<struct<
    rule int, label string, priority int, first_word long, end_word long, suppressed boolean
>>>"""


class Detection(NamedTuple):
    """A match of the rule at index ``rule``, covering the word range ``[first_word, end_word)``."""

    rule: int
    label: str
    priority: int
    first_word: int
    end_word: int
    suppressed: bool = False


class LicenseScanner:
    """Applies a list of rules to one text at a time."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self._rules = rules
        self._patterns: dict[int, re.Pattern] = {}
        self._gates = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gates[keyword.encode()].append(rule_id)
        self._keywords = frozenset(self._gates)

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count and all detections in text order, including suppressed ones."""
        words = text.translate(_NORMALISATION_TABLE).split()
        candidate_ids = {
            rule_id
            for keyword in self._keywords.intersection(words)
            for rule_id in self._gates[keyword]
        }
        if not candidate_ids:
            return len(words), []
        detections = _suppress_overlaps(list(self._matches(words, candidate_ids)))
        return len(words), sorted(
            detections, key=lambda detection: (detection.first_word, detection.rule)
        )

    def _matches(
        self, words: list[bytes], candidate_ids: set[int]
    ) -> Iterator[Detection]:
        padded_text = b" %b " % b" ".join(words)
        offsets = list(accumulate((len(word) + 1 for word in words), initial=0))
        for rule_id in candidate_ids:
            rule = self._rules[rule_id]
            if rule_id not in self._patterns:
                self._patterns[rule_id] = re.compile(
                    f" (?:{rule.pattern})(?= )".encode()
                )
            for match in self._patterns[rule_id].finditer(padded_text):
                yield Detection(
                    rule_id,
                    rule.label,
                    rule.priority,
                    *(bisect_left(offsets, pos) for pos in match.span()),
                )


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Scan each row for licenses and add four result columns, replacing any existing columns with the same names.

    ``n_words`` is the word count of the full, untruncated text. ``detections`` lists each :class:`Detection`.
    ``licenses`` holds the distinct, sorted labels of unsuppressed detections, and ``license_score`` is their highest
    priority, scaled from 0 (none) to 1. Null or empty text has no words and no detections. Rows are scanned
    independently, so duplicate rows get identical results and empty input produces empty output.
    """
    scanner = LicenseScanner(rules)
    scan_expr = map_slices(
        utf8(text_column),
        lambda texts: list(map(scanner.scan, texts.to_pylist())),
        _SCAN_RESULT_SCHEMA,
    )
    scan_result = col("detections")
    unsuppressed = F.filter(
        scan_result["detections"], lambda detection: ~detection["suppressed"]
    )
    return docs.withColumn("detections", scan_expr).withColumns(
        {
            "detections": scan_result["detections"],
            "n_words": scan_result["n_words"],
            "licenses": distinct_labels(unsuppressed),
            "license_score": coalesce(array_max(unsuppressed["priority"]), lit(0))
            / TOP_PRIORITY,
        }
    )


def distinct_labels(detections: Column) -> Column:
    """Return the distinct, sorted labels of an array of detections."""
    return sort_array(array_distinct(detections["label"]))


def _suppress_overlaps(detections: list[Detection]) -> Iterator[Detection]:
    """Resolve overlapping detections by priority, then length, then rule order.

    A detection is marked as suppressed if an accepted detection contains it, or overlaps it with a higher priority.
    """
    accepted_by_word = defaultdict(list)
    for match in sorted(
        detections, key=lambda d: (-d.priority, d.first_word - d.end_word, d.rule)
    ):
        span = range(match.first_word, match.end_word)
        suppressed = any(
            other.priority > match.priority
            or other.first_word <= match.first_word
            and match.end_word <= other.end_word
            for word_index in span
            for other in accepted_by_word[word_index]
        )
        if not suppressed:
            for word_index in span:
                accepted_by_word[word_index].append(match)
        yield match._replace(suppressed=suppressed)
