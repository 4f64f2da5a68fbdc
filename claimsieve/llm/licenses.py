"""Full-text license detection, implemented as a single Spark SQL expression with no shuffle."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.documents import ascii_lower, sanitized_text
from claimsieve.llm.license_rules import MAX_WORDS, NO_LABEL, RULES, Rule

# Phrases that are always reported, regardless of the rules, mapped to their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULES_BY_KEYWORD_TYPE = "map<string, array<struct<priority: int, regex: string, label: string, confidence: double>>>"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Detect license notices in each ``text`` using ``rules``, given in descending priority order.

    A single pass finds all keyword positions, and rules are only evaluated at their keywords. A
    match nested in another is suppressed, e.g. "General Public License" within "Lesser General
    Public License". Remaining overlaps and identical spans are resolved by priority. Adds:

    * ``n_words``: the word count, splitting on non-alphanumeric ASCII characters;
    * ``n_base``, ``first_word``, ``last_word``, ``base_labels``: the number of ``BASE_PHRASES``
      matches, the start of the first and last one (0-based; null if none), and their labels;
    * ``labels``: the base and detection labels, deduplicated, sorted and comma-separated;
    * ``score``: the highest detection confidence, or 0 if there are no detections;
    * ``detections``: ``label``, ``start`` and ``end`` word offsets, and ``confidence``.

    Null text is treated as empty and gets no labels. Each row is scanned independently in linear
    time, so null or duplicate ids need no special handling. Existing columns with the same names
    are replaced.
    """
    rules_by_keyword = defaultdict(list)
    for priority, rule in enumerate(reversed(rules)):
        for keyword in rule.keywords:
            rules_by_keyword[keyword].append(
                {**vars(rule), "priority": priority, "regex": rule.regex}
            )
    rule_map = F.from_json(F.lit(json.dumps(rules_by_keyword)), _RULES_BY_KEYWORD_TYPE)
    keywords = sorted(
        {*rules_by_keyword, *(phrase.split()[0] for phrase in BASE_PHRASES)}
    )

    def scan_words(words: Column) -> Column:
        keyword_positions = F.transform(
            words, lambda word, pos: F.when(word.isin(keywords), pos)
        )
        return _bind_once(
            F.array_compact(keyword_positions),
            lambda positions: _bind_once(
                F.struct(
                    _find_base_phrases(words, positions).alias("base"),
                    _resolve_matches(_match_rules(words, positions, rule_map)).alias(
                        "detections"
                    ),
                ),
                lambda matches: _summarize_detections(
                    words, matches["base"], matches["detections"]
                ),
            ),
        )

    words = F.regexp_extract_all(ascii_lower(sanitized_text()), F.lit(_WORD_PATTERN), 0)
    result = F.inline(F.transform(F.array(words), scan_words))
    return docs.drop(*docs.select(result).columns).select("*", result)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating it once even if nested lambdas reuse it."""
    return F.transform(F.array(value), func)[0]


def _extract_phrase(words: Column, start: Column, length: int) -> Column:
    return F.array_join(F.slice(words, start + 1, length), " ")


def _find_base_phrases(words: Column, positions: Column) -> Column:
    def label_position(pos: Column) -> Column:
        labels = [
            F.when(_extract_phrase(words, pos, len(phrase.split())) == phrase, label)
            for phrase, label in BASE_PHRASES.items()
        ]
        return F.struct(
            pos.cast("bigint").alias("start"), F.coalesce(*labels).alias("label")
        )

    return F.filter(
        F.transform(positions, label_position), lambda match: match["label"].isNotNull()
    )


def _match_rules(words: Column, positions: Column, rule_map: Column) -> Column:
    """Return the longest match at each position, breaking ties by highest priority."""

    def find_best_match(pos: Column, phrase: Column) -> Column:
        def apply_rule(rule: Column) -> Column:
            matched_text = F.regexp_substr(phrase, rule["regex"])
            return F.struct(
                (pos + F.array_size(F.split(matched_text, " "))).alias("end"),
                *(
                    rule[name].alias(name)
                    for name in ("priority", "label", "confidence")
                ),
                pos.alias("start"),
            )

        return F.array_max(
            F.transform(F.try_element_at(rule_map, words[pos]), apply_rule)
        )

    candidates = F.transform(
        positions,
        lambda pos: _bind_once(
            _extract_phrase(words, pos, MAX_WORDS),
            lambda phrase: find_best_match(pos, phrase),
        ),
    )
    return F.filter(candidates, lambda match: match["end"].isNotNull())


def _resolve_matches(matches: Column) -> Column:
    def contains(other: Column, match: Column) -> Column:
        return (other["start"] < match["start"]) & (other["end"] >= match["end"])

    def overlaps_with_higher_priority(other: Column, match: Column) -> Column:
        overlaps = (other["start"] < match["end"]) & (other["end"] > match["start"])
        return overlaps & (other["priority"] > match["priority"])

    resolved = _suppress_matches(
        _suppress_matches(matches, contains), overlaps_with_higher_priority
    )
    return F.transform(
        F.filter(resolved, lambda match: match["label"] != NO_LABEL),
        lambda match: F.struct(
            *(
                match[name].alias(name)
                for name in ("label", "start", "end", "confidence")
            )
        ),
    )


def _suppress_matches(
    matches: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    """Drop matches suppressed by another match.

    Start positions are strictly increasing, so only nearby matches need to be compared.
    """

    def drop_suppressed(candidates: Column) -> Column:
        def is_retained(match: Column, index: Column) -> Column:
            neighbors = F.slice(
                candidates, F.greatest(index - MAX_WORDS, F.lit(0)) + 1, 2 * MAX_WORDS
            )
            return ~F.exists(neighbors, lambda other: suppresses(other, match))

        return F.filter(candidates, is_retained)

    return _bind_once(matches, drop_suppressed)


def _summarize_detections(
    words: Column, base_matches: Column, detections: Column
) -> Column:
    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(F.concat(base_matches["label"], detections["label"])).alias(
            "labels"
        ),
        F.coalesce(F.array_max(detections["confidence"]), F.lit(0.0)).alias("score"),
        detections.alias("detections"),
    )
