import random
import re

import pytest
from hypothesis import Phase, find, settings
from hypothesis.errors import NoSuchExample
from hypothesis.strategies import from_regex

from claimsieve.llm.license_rules import NO_LABEL, RULES, Rule
from claimsieve.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan, collect_rows

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: MIT": ["mit"],
    "SPDX-License-Identifier: GPL-2.0-or-later WITH Linux-syscall-note": [
        "gpl-2.0-or-later",
        "syscall-note",
    ],
    "Apache-2.0 WITH LLVM-exception": ["apache-2.0", "llvm-exception"],
    "BSD-3-Clause": ["bsd-3-clause"],
    "Licensed under the Apache License, Version 2.0": ["apache-2.0"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "the GNU Lesser General Public Licence v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "GNU General Public License as published by the Free Software Foundation;\n * either version 2"
    " of the License, or (at your option) any later version.": ["gpl-2.0-or-later"],
    "GPLv3 or later, else LGPLv3": ["gpl-3.0-or-later", "lgpl-3.0"],
    "CC BY-NC-SA 4.0 International": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "https://www.gnu.org/licenses/gpl-3.0.html": ["gpl-3.0"],
    "European Union Public Licence v. 1.2": ["eupl-1.2"],
    "Neither the name of Example Ltd nor the names of its contributors may be used to endorse": [
        "bsd-3-clause"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "Copyright (c) 2016 Example. Tous droits réservés.": ["copyright", "reserved"],
    "For non-commercial use only.": ["non-commercial"],
    "It may not be used to train AI.": ["no-ai-training"],
    "This is not licensed under the GNU General Public License, version 3.": [],
    "A GPL-compatible ISC license": ["isc"],
    "Er fährt mit dem Apache 2 Stunden zum public domain name server.": [],
}
RULE_PATTERNS = [re.compile(rule.regex) for rule in RULES]


def collect_license_matches(spark, texts, **options):
    rows = collect_rows(
        scan_licenses(documents(spark, texts), **options), "text", "detections"
    )
    return {
        text: [tuple(match.values())[:3] for match in matches] for text, matches in rows
    }


def brute_force_matches(text):
    """Try every rule at every word and return (start, end, rank) for the matches left after resolving overlaps."""
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.encode().lower().decode())
    suffixes = [" ".join(words[start:]) for start in range(len(words))]
    span_ranks = {}
    for rank, pattern in enumerate(RULE_PATTERNS):
        for start, match in enumerate(map(pattern.match, suffixes)):
            if match:
                span_ranks.setdefault((start, start + len(match[0].split(" "))), rank)
    maximal_spans = [
        a
        for a in span_ranks
        if not any(b != a and b[0] <= a[0] and a[1] <= b[1] for b in span_ranks)
    ]
    return sorted(
        (*a, span_ranks[a])
        for a in maximal_spans
        if not any(
            b[0] < a[1] and a[0] < b[1] and span_ranks[b] < span_ranks[a]
            for b in maximal_spans
        )
    )


@pytest.fixture(scope="module")
def examples():
    """Generate a matching text for each rule, or None if other rules always shadow it."""

    def find_example(rank, pattern):
        strategy = from_regex(
            pattern, alphabet="abcdefghijklmnopqrstuvwxyz0123456789éÉ© "
        )
        search_settings = settings(
            phases=[Phase.generate], database=None, derandomize=True
        )
        try:
            return find(
                strategy,
                lambda text: rank
                in [match_rank for *_, match_rank in brute_force_matches(text)],
                settings=search_settings,
            )
        except NoSuchExample:
            return None

    return [
        find_example(*ranked_pattern) for ranked_pattern in enumerate(RULE_PATTERNS)
    ]


def test_no_rule_is_fully_shadowed(examples):
    assert [rule.pattern for rule, text in zip(RULES, examples) if text is None] == []


def test_single_and_concatenated_notices_match_brute_force(spark, examples):
    rng = random.Random(0)
    notices = [*filter(None, examples), *NOTICES]

    def sample_notice_prefix():
        return " ".join(rng.choice(notices).split()[: rng.randint(1, 12)])

    texts = [
        *notices,
        *(" ".join(sample_notice_prefix() for _ in range(6)) for _ in range(1000)),
    ]
    expected = {
        text: [
            (RULES[rank].label, start, end)
            for start, end, rank in brute_force_matches(text)
            if RULES[rank].label != NO_LABEL
        ]
        for text in texts
    }
    assert collect_license_matches(spark, texts) == expected


def test_common_notices_get_most_specific_label(spark):
    matches = collect_license_matches(spark, list(NOTICES))
    assert {
        text: [label for label, _, _ in matches[text]] for text in matches
    } == NOTICES


def test_every_rule_is_a_valid_regex_starting_with_its_keywords(spark):
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 200
    keywords = sorted({word for rule in RULES for word in rule.keywords})
    assert len(collect_license_matches(spark, keywords)) == len(keywords)
    with pytest.raises(ValueError, match="plain lower-case words"):
        scan_licenses(documents(spark, []), [Rule("x", "(?:the )?license", 1.0)])


def test_resolves_overlaps_by_containment_then_priority(spark):
    patterns = {
        "inner": "b",
        "left": "c d",
        "right": "d e",
        "outer": "a b c",
        "same": "c d",
    }
    rules = [Rule(label, pattern, 0.5) for label, pattern in patterns.items()]
    assert collect_license_matches(
        spark, ["a b c", "c d e", "b d e b", "a bc"], rules=rules
    ) == {
        "a b c": [("outer", 0, 3)],
        "c d e": [("left", 0, 2)],
        "b d e b": [("inner", 0, 1), ("right", 1, 3), ("inner", 3, 4)],
        "a bc": [],
    }


def test_base_phrases_are_reported_regardless_of_rule_suppression(spark):
    texts = [
        "x Lesser General\nPublic LICENSE; cc_by-nc",
        "écc by, all rights",
        "cc cc by by",
    ]
    expected = [
        (8, 2, 2, 5, "cc-by,gpl", "cc-by,cc-by-nc,gpl,lgpl", 0.9),
        (4, 0, None, None, "", "", 0.0),
        (4, 1, 1, 1, "cc-by", "cc-by", 0.7),
    ]
    columns = (
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    )
    assert_rows(scan_licenses(documents(spark, texts)), expected, columns)


def test_scans_long_text_with_many_notices_without_truncation(spark):
    text = "All rights reserved. " * 10_000 + generate_text(0, 50_000) + " MIT license"
    result_df = scan_licenses(documents(spark, [text])).selectExpr(
        "size(detections)", "labels"
    )
    assert collect_rows(result_df) == [(10_001, "mit,reserved")]


def test_scans_edge_case_rows_without_python_udfs_or_shuffle(spark):
    scanned_df = scan_licenses(
        with_conflicting_columns(
            documents(spark, [*EDGE_CASE_TEXTS, *[(None, "CC0")] * 2])
        )
    )
    expected = [(doc_id, "", "extra") for doc_id in range(len(EDGE_CASE_TEXTS))]
    expected += [(None, "cc0-1.0", "extra")] * 2
    assert_rows(scanned_df, expected, ["doc_id", "labels", "row"])
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(scanned_df))


def test_handles_empty_table(spark):
    assert scan_licenses(documents(spark, [])).count() == 0


def test_rejects_rule_exceeding_word_limit():
    assert Rule("x", " ".join(["word"] * 48) + "(?: more)?", 1.0).regex
    with pytest.raises(ValueError, match="48 words"):
        Rule("x", " ".join(["word"] * 49), 1.0).regex
