"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import itertools
import random
import re
import tracemalloc
from types import SimpleNamespace
from unittest import mock

import numpy as np
import pytest

from claimsieve.llm import char_tagger, personal_data, queries
from claimsieve.llm.char_tagger import CharTagger, text_to_symbols, viterbi_decode
from claimsieve.llm.contact_rules import PII_KINDS, find_rule_spans, well_shaped
from claimsieve.llm.documents import read_corpus
from claimsieve.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    label_by_rules,
    load_tagger,
    redact_personal_data,
    save_tagger,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, frame, collect_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def find_reference_spans(text):
    def is_valid(kind, value):
        digits = [int(char) for char in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(
            int(c)
            for position, d in enumerate(digits)
            for c in str(d * (1 + position % 2))
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    candidates = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return sorted(
        (kind, *match.span()) for kind, match in candidates if is_valid(kind, match[0])
    )


@pytest.fixture(scope="module")
def tagger(spark, data_root):
    return fit_tagger(label_by_rules(read_corpus(spark, str(data_root / "sf0.1"))))


def collect_pii_spans(spark, tagger, texts):
    result_df = find_personal_data(
        with_conflicting_columns(documents(spark, texts)), tagger
    )
    return [
        [
            (span["kind"], text[span["start"] : span["end"]], span["by_rule"])
            for span in spans
        ]
        for text, spans in collect_rows(result_df, "text", "spans")
    ]


def test_linear_time_rules_match_reference_regexes():
    fragments = [
        *"@@...  -+()_aé٣019",
        "255",
        "256",
        "0001",
        "1.2",
        "4111",
        "1111",
        "b.c",
        "+44 ",
    ]
    rng, seen_kinds = random.Random(0), set()
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(30)))
        assert sorted(find_rule_spans(text)) == find_reference_spans(text), text
        seen_kinds |= {span.kind for span in find_rule_spans(text)}
    assert seen_kinds == set(PII_KINDS)


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "+1(", " @a.b", "@"])
def test_rules_avoid_excessive_backtracking_on_repetitive_input(unit):
    assert find_rule_spans(unit * 300_000) == []


def test_backpropagation_matches_finite_differences():
    model = CharTagger(["a", "b"])
    rng = np.random.default_rng(0)
    for name in ("embedding", "gates", "output", "transitions"):
        weights = getattr(model, name)
        setattr(model, name, weights + rng.normal(0, 0.1, weights.shape))
    symbols = rng.integers(0, 129, (9, 4))
    tags = rng.integers(0, 5, (9, 4))
    loss, gradients = model.loss_and_gradients(symbols, tags)
    for weights, gradient in zip(model.weights, gradients):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        weights += perturbation
        loss_delta = model.loss_and_gradients(symbols, tags)[0] - loss
        weights -= perturbation
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(6, 3))
    transitions = rng.normal(size=(3, 3))

    def score_path(path):
        return scores[range(6), path].sum() + transitions[[0, *path], [*path, 0]].sum()

    assert tuple(viterbi_decode(scores, transitions)) == max(
        itertools.product(range(3), repeat=6), key=score_path
    )


@pytest.mark.parametrize("seed", range(4))
def test_skipping_non_entity_text_preserves_viterbi_path(seed):
    model = CharTagger(["a", "b"], seed)
    text = generate_text(seed, 60)
    model.transitions += np.random.default_rng(seed).normal(0, 0.05, (5, 5))
    padded_symbols = text_to_symbols(f"{'':32}{text:480}")[:, None]
    median_scores = np.median(
        model.tag_scores(padded_symbols)[32 : 32 + len(text), :, 0], axis=0
    )
    model.output[0, :, 0] += [0.15, 0, 0, 0, 0] - median_scores
    scores = model.tag_scores(padded_symbols)[32 : 32 + len(text), :, 0]
    expected = model.spans_of(viterbi_decode(scores, model.transitions))
    assert expected and model.find([text]) == [expected]


def test_tagger_has_high_precision_and_recall_on_unseen_documents(
    spark, data_dir, tagger
):
    texts = [text for (text,) in collect_rows(read_corpus(spark, data_dir), "text")]
    true_spans, predicted_spans = (
        {(i, span) for i, spans in enumerate(spans_per_text) for span in spans}
        for spans_per_text in (map(well_shaped, texts), tagger.find(texts))
    )
    assert len(true_spans & predicted_spans) >= 0.9 * max(
        len(true_spans), len(predicted_spans)
    )


def test_spans_are_not_split_at_window_boundaries(tagger):
    value = "(415) 555-0123"
    filler = generate_text(0, 100)
    texts = [f"{filler[:start]} {value} {filler}" for start in range(425, 455)]
    for text, [span] in zip(texts, tagger.find(texts), strict=True):
        assert (span.kind, text[span.start : span.end]) == ("phone", value)


def test_tagger_detects_formats_missed_by_rules(spark, tagger):
    expected_spans = [
        ("email", "kim@example.com", True),
        ("email", "robin [at] example [dot] org", False),
        ("phone", "(415) 555-0123", False),
        ("card", "4111 1111 1111 1111", True),
        ("card", "4111 1111 1111 1112", False),
        ("ip", "192[.]0[.]2[.]17", False),
    ]
    text = "🙂 " + " ".join(
        f"{generate_text(i, 9)} {value}"
        for i, (_, value, _) in enumerate(expected_spans)
    )
    assert collect_pii_spans(spark, tagger, [f"{generate_text(0, 20_000)} {text}"]) == [
        expected_spans
    ]


def test_ignores_non_pii_numbers_and_edge_case_rows(spark, tagger):
    non_pii_text = "On 2016-03-07 we paid $1,200.50 for version 1.2.3 and left at 12:30 with 25% off."
    texts = [
        *EDGE_CASE_TEXTS[:7],
        *EDGE_CASE_TEXTS[-2:],
        (None, non_pii_text),
        (None, non_pii_text),
    ]
    assert collect_pii_spans(spark, tagger, texts) == [[]] * len(texts)


def test_redaction_replaces_full_spans_and_preserves_other_text(spark, tagger):
    prefix = generate_text(0, 9)
    suffix = generate_text(1, 9)
    expected_by_text = {
        f"🙂 kim@example.com {prefix} (415) 555-0123 {suffix}": f"🙂 [EMAIL] {prefix} [PHONE] {suffix}",
        f"{prefix} kim@192.0.2.17.example {suffix}": f"{prefix} [EMAIL] {suffix}",
        f"{generate_text(2, 20_000)} 192.0.2.17": f"{generate_text(2, 20_000)} [IP]",
        prefix: prefix,
        "": "",
        None: "",
    }
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in expected_by_text] * 2)
    )
    redacted_df = redact_personal_data(docs_df, tagger)
    assert redacted_df.dtypes == docs_df.dtypes
    assert_rows(
        redacted_df,
        [
            (doc_id, expected_by_text[text], *rest)
            for doc_id, text, *rest in collect_rows(docs_df)
        ],
    )
    assert redact_personal_data(documents(spark, []), tagger).count() == 0


def test_learns_new_entity_type_from_labelled_spans(spark):
    examples = [(None, None), ("x", [None, {"kind": None, "start": 0, "end": 1}])]
    for i in range(100):
        prefix = generate_text(i, 9)
        span = {"kind": "member", "start": len(prefix) + 1, "end": len(prefix) + 9}
        examples.append((f"{prefix} #{i:05}#m {generate_text(-i, 9)}", [span]))
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    fitted_tagger = fit_tagger(frame(spark, examples, schema), steps=200)
    text = f"{generate_text(500, 5)} #77777#m {generate_text(501, 5)}"
    assert collect_pii_spans(spark, fitted_tagger, [text]) == [
        [("member", "#77777#m", False)]
    ]


def test_learns_and_redacts_long_labelled_values_without_truncation(spark):
    # Synthetic keys whose suffix has a different pattern from their first hundred characters.
    def make_key(key_id, n_groups):
        return "#" + f"{key_id:03}#" * n_groups + "~^" * 20

    examples = []
    for i in range(100):
        lead_text = generate_text(i, 9)
        value = make_key(i, 30)
        span = {
            "kind": "key",
            "start": len(lead_text) + 1,
            "end": len(lead_text) + 1 + len(value),
        }
        examples.append((f"{lead_text} {value} {generate_text(-i, 9)}", [span]))
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    fitted_tagger = fit_tagger(frame(spark, examples, schema), steps=200)
    prefix = generate_text(500, 5)
    value = make_key(777, 200)
    suffix = generate_text(501, 5)
    texts = [f"{prefix} {value} {suffix}"]
    assert collect_pii_spans(spark, fitted_tagger, texts) == [[("key", value, False)]]
    redacted_df = redact_personal_data(documents(spark, texts), fitted_tagger)
    assert_rows(redacted_df, [(f"{prefix} [KEY] {suffix}",)], ["text"])


def test_validates_format_of_long_tagged_spans(spark):
    # Synthetic email address.
    address = "robin." * 20 + "lee [at] example [dot] org"
    stub_tagger = SimpleNamespace(
        find=lambda texts: [[("email", 0, len(text))] for text in texts]
    )
    assert collect_pii_spans(spark, stub_tagger, [address]) == [
        [("email", address, False)]
    ]
    assert collect_pii_spans(spark, stub_tagger, ["x" * 500]) == [[]]


def test_handles_empty_table(spark):
    assert (
        collect_pii_spans(
            spark, fit_tagger(label_by_rules(documents(spark, [])), steps=2), []
        )
        == []
    )


@pytest.mark.parametrize(
    "address", ["robin.müller@example.org", "sean.o'brien@example.com"]
)
def test_keeps_full_tagged_span_when_rule_matches_partially(spark, address):
    stub_tagger = SimpleNamespace(
        find=lambda texts: [[("email", 0, len(text))] for text in texts]
    )
    expected = [
        ("email", address, False),
        ("email", re.split("[ü']", address)[1], True),
    ]
    assert collect_pii_spans(spark, stub_tagger, [address]) == [expected]
    redacted_df = redact_personal_data(documents(spark, [address]), stub_tagger)
    assert_rows(redacted_df, [("[EMAIL]",)], ["text"])


def test_small_window_batches_find_same_spans_in_bounded_memory(tagger):
    text = " ".join(
        f"{generate_text(i, 20 + i % 7)} (415) 555-0123" for i in range(1500)
    )
    expected = tagger.find([text])
    with mock.patch.object(char_tagger, "_WINDOWS_AT_ONCE", 40):
        tracemalloc.start()
        actual, (_, peak_bytes) = tagger.find([text]), tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert actual == expected and len(actual[0]) == 1500
    assert peak_bytes < 25 * len(text)


def test_digest_and_span_list_match_reference_regexes(spark, data_dir, tagger):
    texts = dict(collect_rows(read_corpus(spark, data_dir), "doc_id", "text"))
    with mock.patch.object(personal_data, "fit_tagger", return_value=tagger):
        result_df = queries.personal_data_spans(spark, data_dir)
    for doc_id, digest, spans in collect_rows(
        result_df, "doc_id", "base_sha256", "spans"
    ):
        reference_spans = sorted(
            find_reference_spans(texts[doc_id]),
            key=lambda span: (span[1], PII_KINDS.index(span[0])),
        )
        serialized_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in serialized_spans
        ] == serialized_spans


def test_save_and_load_preserves_tagger_kinds_and_weights(spark, tagger, tmp_path):
    save_tagger(spark, tagger, str(tmp_path))
    loaded_tagger = load_tagger(spark, str(tmp_path))
    assert loaded_tagger.kinds == tagger.kinds and all(
        map(np.array_equal, loaded_tagger.weights, tagger.weights)
    )
