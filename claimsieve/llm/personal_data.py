"""Detect and redact personal data (PII) in text using rules and a trained character tagger.

The rules match well-formed values. The tagger also detects non-standard formats, such as a phone
number without a country code or an email address with ``[at]``, and any other kind of span for
which it is given labelled examples.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from claimsieve.llm.batches import (
    to_python_list,
    iter_chunks,
    map_texts,
    with_computed_columns,
)
from claimsieve.llm.char_tagger import CharTagger, text_to_symbols
from claimsieve.llm.contact_rules import PII_KINDS, Span, find_rule_spans, well_shaped
from claimsieve.llm.documents import hash_to_uniform, sanitized_text
from claimsieve.llm.fitting import bounded_sample, load_model, save_model
from claimsieve.operators.arrays import Batches
from claimsieve.operators.joins import quoted
from claimsieve.operators.staging import materialize
from claimsieve.options import require_number

# Templates for synthetic training values by kind; those under "" are negative (non-PII) examples.
# Placeholders: 9 is a digit, N one to three digits, W a word, S a short word, H a hexadecimal key
# and R a run of one repeated character.
_SYNTHETIC_TEMPLATES = {
    "email": (
        "W@W.S",
        "W.W@W.S",
        "W_WN@W.W.S",
        "W[at]W.S",
        "W [at] W [dot] S",
        "W(at)W(dot)S",
    ),
    "ip": ("N.N.N.N", "N[.]N[.]N[.]N"),
    "card": (
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999 999999 99999",
        "9999999999999999",
    ),
    "phone": ("(999) 999-9999", "999-999-9999", "+99 99 9999 9999", "+N 999 999 9999"),
    "": (
        *(
            "N",
            "9999",
            "999999",
            "99999999",
            "N.N",
            "N.N.N",
            "N%",
            "$N,999.99",
            "(N)",
            "(9999)",
        ),
        *(
            "9999-99-99",
            "99/99/9999",
            "99.99.9999",
            "99:99",
            "9999-9999",
            "N-N",
            "+N",
            "N N",
        ),
        *("@W", "W @ N", "www.W.S", "W.S", "W_W", "[W]", "(S)", "[N]", "https://W.S/W"),
        *("H", '"H"', "W=H", "SN", "NS", "WWW", "WWWWWWWW", "R"),
    ),
}
_SNIPPET_SCHEMA = "left string, value string, right string, kind string"
_SPAN_FIELDS = "kind: string, start: bigint, end: bigint"
_SEQUENCE_LENGTH, _BATCH_SIZE = 96, 48
_CHUNK_BYTES = 2**19
_NEAR_MISS_PATTERN = re.compile(r"[0-9@]\S{0,63}")
# The tagger has no useful context deep inside a long unbroken string, so a span of a built-in kind
# must contain "@" or "at" (email), or grouped digits or 9 to 19 consecutive digits (the others).
_REQUIRED_PATTERNS = {
    "email": re.compile(r"@|(?<![a-z])at(?![a-z])", re.IGNORECASE),
    **dict.fromkeys(
        ("ip", "card", "phone"), re.compile(r"\d\W+\d|(?<!\d)\d{9,19}(?!\d)")
    ),
}


def label_by_rules(docs: DataFrame, n_documents: int = 20_000) -> DataFrame:
    """Build weakly labelled training rows of ``text`` and ``spans`` from an unannotated corpus.

    Samples about ``n_documents`` texts by hash and labels every match of a rule's pattern.
    """
    require_number("n_documents", n_documents, whole=True, positive=True)
    texts_df = docs.select(sanitized_text())
    sampled_df = texts_df.where(
        hash_to_uniform(F.col("text")) * docs.count() <= n_documents
    )

    def label_chunk(chunk: pa.Array) -> list:
        return [list(map(well_shaped, to_python_list(chunk)))]

    return materialize(
        with_computed_columns(
            sampled_df,
            F.col("text"),
            f"spans array<struct<{_SPAN_FIELDS}>>",
            label_chunk,
        )
    )


def fit_tagger(
    examples: DataFrame, max_snippets: int = 18_000, steps: int = 1000, seed: int = 0
) -> CharTagger:
    """Train a tagger on rows of ``text`` and ``spans`` (each with ``kind``, ``start`` and ``end``).

    Spark splits the texts into snippets with surrounding context: labelled values, hard negatives
    (unlabelled values with a digit or at sign) and plain text. At most ``max_snippets`` are used,
    a third from each stratum. Null or empty spans are ignored. Without examples, the tagger learns
    only from the synthetic templates.
    """
    require_number("max_snippets", max_snippets, whole=True, positive=True)
    snippets = map_texts(
        examples.select(sanitized_text(), "spans"),
        _extract_snippet_batches,
        _SNIPPET_SCHEMA,
    )
    snippets = materialize(snippets)
    strata_filters = "kind <> ''", "kind = '' AND value <> ''", "value = ''"
    sample_dfs = [
        bounded_sample(snippets.where(condition), -(-max_snippets // 3))
        for condition in strata_filters
    ]
    training_rows = sorted(reduce(DataFrame.union, sample_dfs).collect())
    tagger = CharTagger(
        [*PII_KINDS, *sorted({row.kind for row in training_rows} - {"", *PII_KINDS})],
        seed,
    )
    tagger.fit(
        _generate_training_batches(training_rows, tagger.kinds, random.Random(seed)),
        steps,
    )
    return tagger


def save_tagger(spark: SparkSession, tagger: CharTagger, path: str) -> None:
    """Save a tagger so that later jobs can use it without retraining."""
    save_model(
        spark,
        path,
        kinds=tagger.kinds,
        weights=[param.tolist() for param in tagger.weights],
    )


def load_tagger(spark: SparkSession, path: str) -> CharTagger:
    """Load the tagger most recently saved at ``path``."""
    saved_model = load_model(spark, path)
    tagger = CharTagger(saved_model["kinds"])
    for weights, saved_weights in zip(
        tagger.weights, saved_model["weights"], strict=True
    ):
        weights[...] = saved_weights
    return tagger


def find_personal_data(
    docs: DataFrame, tagger: CharTagger, drop: Sequence[str] = ()
) -> DataFrame:
    """Add the PII ``spans`` found in each ``text``, and drop the columns listed in ``drop``.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``by_rule``
    flag. All rule spans are kept. A tagger span is added in full unless rule spans cover it
    completely; if it is of a built-in kind, it must also pass a loose format check. Spans are
    sorted by start, then by kind in ``PII_KINDS`` order.

    The tagger reads every character and needs about 15 bytes of memory per character, plus a fixed
    overhead. A null or empty text has no spans. Rows are processed independently without a shuffle,
    so null or duplicate ids are safe. An existing ``spans`` column is replaced.
    """

    def find_chunk_spans(chunk: pa.Array) -> list:
        texts = to_python_list(chunk)
        return [list(map(_merge_spans, texts, tagger.find(texts)))]

    spans_schema = f"spans array<struct<{_SPAN_FIELDS}, by_rule: boolean>>"
    return with_computed_columns(
        docs, sanitized_text(), spans_schema, find_chunk_spans, drop, _CHUNK_BYTES
    )


def redact_personal_data(docs: DataFrame, tagger: CharTagger) -> DataFrame:
    """Replace each span that ``find_personal_data`` finds in ``text`` with a tag like ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. A null text becomes an empty
    string. All rows and other columns are preserved.
    """

    def redact_chunk(chunk: pa.Array) -> list:
        texts = to_python_list(chunk)
        return [list(map(_redact, texts, tagger.find(texts)))]

    redacted_df = with_computed_columns(
        docs, sanitized_text(), "text string", redact_chunk, chunk_bytes=_CHUNK_BYTES
    )
    return redacted_df.select(*map(quoted, docs.columns))


def _redact(text: str, tagged: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in _merge_spans(text, tagged):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _merge_spans(text: str, tagged: list[Span]) -> list[tuple]:
    rule_spans = find_rule_spans(text)
    covered = np.zeros(len(text), bool)
    for span in rule_spans:
        covered[span.start : span.end] = True
    spans = [(*span, True) for span in rule_spans]
    for kind, start, end in tagged:
        value = text[start:end]
        start, end = end - len(value.lstrip()), start + len(value.rstrip())
        if (
            start < end
            and _is_plausible(kind, text[start:end])
            and not covered[start:end].all()
        ):
            spans.append((kind, start, end, False))
    return sorted(
        spans, key=lambda span: (span[1], (*PII_KINDS, span[0]).index(span[0]))
    )


def _is_plausible(kind: str, value: str) -> bool:
    pattern = _REQUIRED_PATTERNS.get(kind)
    return not pattern or bool(pattern.search(value))


def _extract_snippet_batches(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        rows = [
            snippet for row in chunk.to_pylist() for snippet in _extract_snippets(**row)
        ]
        columns = [pa.array(column, pa.string()) for column in zip(*rows)]
        if columns:
            yield pa.record_batch(columns, ["left", "value", "right", "kind"])


def _extract_snippets(
    text: str, spans: list[dict] | None
) -> Iterator[tuple[str, str, str, str]]:
    """Yield each labelled value with its context, and up to two negatives per unlabelled gap."""
    parsed_spans = [Span(*map(span.get, Span._fields)) for span in spans or () if span]
    valid_spans = [
        span for span in parsed_spans if None not in span and 0 <= span.start < span.end
    ]
    valid_spans.sort(key=lambda span: span.start)
    boundaries = [
        0,
        *(offset for span in valid_spans for offset in span[1:]),
        len(text),
    ]
    gaps = [text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])]
    context_len = _SEQUENCE_LENGTH
    for left, span, right in zip(gaps, valid_spans, gaps[1:]):
        yield left[-context_len:], text[span.start : span.end], right[
            :context_len
        ], span.kind
    for gap in filter(None, gaps):
        start = zlib.crc32(gap.encode()) % max(1, len(gap) - context_len)
        yield gap[start : start + context_len], "", gap[
            start + context_len : start + 2 * context_len
        ], ""
        if near_miss := _NEAR_MISS_PATTERN.search(
            gap, start
        ) or _NEAR_MISS_PATTERN.search(gap):
            yield gap[: near_miss.start()][-context_len:], near_miss[0], gap[
                near_miss.end() :
            ][:context_len], ""


def _generate_training_batches(
    snippets: Sequence[Row], kinds: Sequence[str], rng: random.Random
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (symbols, tags) batches indefinitely, placing each value at a random offset."""
    plain_text = [row for row in snippets if not row.value] or [("", "", "", "")]
    positives = [row for row in snippets if row.kind] or plain_text
    hard_negatives = [
        row for row in snippets if row.value and not row.kind
    ] or plain_text

    def generate_synthetic_snippet() -> tuple[str, str, str, str]:
        left, _, right, _ = rng.choice(plain_text)
        kind = rng.choice([*PII_KINDS, "", ""])
        template = rng.choice(_SYNTHETIC_TEMPLATES[kind])
        value = re.sub(
            "[NWSHR]", lambda match: _fill_placeholder(match[0], rng), template
        )
        prefix, suffix = rng.choice(
            [*[(" ", " ")] * 3, (": ", ". "), (" ", ", "), (" <", "> ")]
        )
        return left + prefix, value, suffix + right, kind

    while True:
        texts = []
        tags = np.zeros((_SEQUENCE_LENGTH, _BATCH_SIZE), np.int64)
        pools = rng.choices(
            [positives, hard_negatives, plain_text, None], [3, 2, 3, 5], k=_BATCH_SIZE
        )
        for example_index, pool in enumerate(pools):
            left, value, right, kind = (
                rng.choice(pool) if pool else generate_synthetic_snippet()
            )
            start = _sample_value_offset(len(value), rng)
            left_len = max(start, 0)
            n_skipped = max(-start, 0)
            text = (
                left[max(0, len(left) - left_len) :].rjust(left_len)
                + value[n_skipped:]
                + right
            )
            texts.append(text[:_SEQUENCE_LENGTH].ljust(_SEQUENCE_LENGTH))
            if kind and value:
                tags[left_len : start + len(value), example_index] = (
                    2 * kinds.index(kind) + 2
                )
                if not n_skipped:
                    tags[start, example_index] -= 1
        yield text_to_symbols("".join(texts)).reshape(_BATCH_SIZE, -1).T, tags


def _sample_value_offset(length: int, rng: random.Random) -> int:
    """Sample a value's start offset. Overlong values are cropped to their head, tail or middle."""
    slack = _SEQUENCE_LENGTH - length
    max_context = _SEQUENCE_LENGTH // 2
    if slack >= 0:
        return rng.randint(0, slack)
    return rng.randint(
        *rng.choice([(0, max_context), (slack - max_context, slack), (slack, 0)])
    )


def _fill_placeholder(placeholder: str, rng: random.Random) -> str:
    if placeholder == "N":
        return "9" * rng.randint(1, 3)
    if placeholder == "R":
        return rng.choice(string.ascii_lowercase + string.punctuation) * rng.randint(
            3, 90
        )
    if placeholder == "H":
        return "".join(rng.choices(string.hexdigits[:16], k=rng.randint(8, 40)))
    length = rng.randint(3, 9) if placeholder == "W" else rng.randint(2, 3)
    return "".join(rng.choices(string.ascii_lowercase, k=length))
