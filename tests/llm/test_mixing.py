import itertools
import random
from collections import Counter, defaultdict

import pytest

from claimsieve.llm.mixing import extract_mix_features, fit_mix, mix_documents
from claimsieve.session import MAX_TASK_ROWS
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, configured, frame, collect_rows

CELLS_SCHEMA = "source string, lang string, n_tokens bigint"


def collect_cell_probabilities(mix):
    return {
        tuple(cell): probability
        for cell, probability in collect_rows(mix.cells.frame, "cell", "probability")
    }


def test_sampled_tokens_meet_targets_in_all_three_dimensions(spark):
    features_df = spark.range(60_000).selectExpr(
        "id AS doc_key",
        "if(id % 10 < 6, 'web', if(id % 10 < 8, 'books', NULL)) AS source",
        "if(id % 7 < 4 OR id % 10 = 0, 'en', 'de') AS lang",
        "if(id % 11 < 8, 'general', 'legal') AS topic",
        "50 + id % 10 * 20 AS n_tokens",
    )
    targets = {
        "source": {"web": 2, "books": 1, None: 1},
        "lang": 0,
        "topic": {"general": 3, "legal": 2},
    }
    mix = fit_mix(features_df, targets, keep_share=0.3)
    for target_tokens, expected_tokens in collect_rows(
        mix.report(), "target_tokens", "expected_tokens"
    ):
        assert expected_tokens == pytest.approx(target_tokens, rel=1e-4)
    sampled_df = mix.sample(features_df).where("kept")
    token_budget = 0.3 * 60_000 * 140
    shares = {"web": 0.5, "books": 0.25, None: 0.25, "en": 0.5, "de": 0.5}
    shares |= {"general": 0.6, "legal": 0.4}
    for dimension in targets:
        for level, tokens in collect_rows(
            sampled_df.groupBy(dimension).sum("n_tokens")
        ):
            assert tokens == pytest.approx(shares[level] * token_budget, rel=0.04)
    assert_rows(
        mix.sample(features_df.repartition(3)).where("kept"), collect_rows(sampled_df)
    )


@pytest.mark.parametrize("task_rows", [100, 1])
def test_raking_preserves_cell_odds_ratio(spark, task_rows):
    # With equal marginals and an odds ratio of 4, the only solution is 20, 10, 10 and 20 tokens.
    cells = [("a", "x", 80), ("a", "y", 80), ("b", "x", 16), ("b", "y", 64)]
    with configured(spark, {MAX_TASK_ROWS: task_rows}):
        mix = fit_mix(
            frame(spark, cells, CELLS_SCHEMA), {"source": 0, "lang": 0}, keep_share=0.25
        )
    expected = dict(
        zip(itertools.product("ab", "xy"), [20 / 80, 10 / 80, 10 / 16, 20 / 64])
    )
    assert collect_cell_probabilities(mix) == pytest.approx(expected, abs=1e-5)


def test_keeps_rare_levels_in_full_and_drops_unlisted_levels(spark):
    cells = [
        ("rare", "x", 10),
        ("web", "x", 900),
        ("spam", "x", 90),
        ("web", "x", None),
    ]
    mix = fit_mix(
        frame(spark, cells, CELLS_SCHEMA),
        {"source": {"rare": 1, "web": 1, "absent": 5}},
        0.9,
    )
    assert collect_cell_probabilities(mix) == pytest.approx(
        {("rare",): 1, ("web",): 0.5, ("spam",): 0}
    )


def test_raking_matches_python_reference_in_three_dimensions(spark):
    rng = random.Random(0)
    cells = {
        cell: rng.randrange(1, 400) for cell in itertools.product("abcd", "xyz", "pq")
    }
    weights = dict.fromkeys(cells, 0.5)
    for _, (axis, exponent) in itertools.product(
        range(300), enumerate([0.5, 0.2, 0.9])
    ):
        cells_by_level = {
            level: [cell for cell in cells if cell[axis] == level]
            for level in "abcdxyzpq"
        }
        shares = {
            level: sum(map(cells.get, cells_by_level[level])) ** exponent
            for level in cells_by_level
        }
        for level, level_cells in cells_by_level.items():
            target_tokens = (
                0.5 * sum(cells.values()) * shares[level] / sum(shares.values())
            )
            expected_tokens = sum(
                cells[cell] * min(weights[cell], 1) for cell in level_cells
            )
            weights |= {
                cell: weights[cell] * target_tokens / expected_tokens
                for cell in level_cells
            }
    schema = "source string, lang string, topic string, n_tokens bigint"
    cells_df = frame(spark, [(*cell, tokens) for cell, tokens in cells.items()], schema)
    targets = {"source": 0.5, "lang": 0.2, "topic": 0.9}
    mix = fit_mix(cells_df, targets, 0.5)
    early_stopped_mix = fit_mix(cells_df, targets, 0.5, max_sweeps=2)
    assert collect_cell_probabilities(mix) == pytest.approx(
        {cell: min(weights[cell], 1) for cell in cells}, abs=1e-5
    )
    assert mix.converged and not early_stopped_mix.converged


def test_mixes_by_existing_topic_column(spark):
    docs_df = documents(spark, [generate_text(i, 10) for i in range(400)])
    docs_df = docs_df.selectExpr("*", "if(doc_id % 4 = 0, 'code', 'news') AS topic")
    mixed_df = mix_documents(
        docs_df, targets={"topic": {"news": 1, "code": 1}}, keep_share=0.5
    )
    counts = dict(collect_rows(mixed_df.groupBy("topic").count()))
    assert counts == {"code": 100, "news": pytest.approx(100, abs=20)}
    with pytest.raises(ValueError, match="no weight to any level"):
        mix_documents(docs_df, targets={"topic": {"sports": 1}})


def test_token_counts_match_for_provided_and_learned_topics(spark):
    docs_df = documents(
        spark, [None, " . ", "The COURT, its liability; plain wörds", "a " * 50_000]
    )
    for input_df in (docs_df, with_conflicting_columns(docs_df)):
        assert_rows(
            extract_mix_features(input_df),
            enumerate([0, 0, 6, 50_000]),
            ["doc_key.doc_id", "n_tokens"],
        )


def test_learned_topics_cluster_by_subject_not_language(spark):
    def make_text(doc_id):
        rng = random.Random(doc_id)
        function_words = [
            f"grammar{doc_id % 2}x{word}" for word in rng.sample(range(70), 60)
        ]
        subject_terms = [
            f"subject{doc_id % 3}x{word}" for word in rng.sample(range(60), 30)
        ]
        return " ".join([*function_words, *subject_terms, generate_text(doc_id, 20)])

    rows = [
        (doc_id, make_text(doc_id), ["en", None][doc_id % 2], "web", 0)
        for doc_id in range(900)
    ]
    docs_df = frame(spark, rows, DOCUMENTS_SCHEMA)
    topics = dict(
        collect_rows(extract_mix_features(docs_df), "doc_key.doc_id", "topic")
    )
    subject_counts = defaultdict(Counter)
    for doc_id, topic in topics.items():
        subject_counts[topic][doc_id % 3] += 1
    assert sum(max(counts.values()) for counts in subject_counts.values()) >= 0.97 * 900
    single_topic_df = mix_documents(
        docs_df.repartition(5), targets={"topic": {topics[0]: 1}}, keep_share=1
    )
    assert_rows(single_topic_df, [row for row in rows if topics[row[0]] == topics[0]])


def test_full_sample_preserves_nulls_duplicates_and_extra_columns(spark):
    rows = [
        (i % 3 or None, text, None, None, None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    docs_df = with_conflicting_columns(frame(spark, rows, DOCUMENTS_SCHEMA))
    mixed_df = mix_documents(docs_df, keep_share=1)
    assert mixed_df.columns == docs_df.columns
    assert_rows(mixed_df, collect_rows(docs_df))


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_table_without_tokens(spark, texts):
    assert mix_documents(documents(spark, texts), keep_share=1).count() == len(texts)


@pytest.mark.parametrize(
    "options",
    [{"keep_share": 0}, {"keep_share": 2}, {"targets": {}}, {"targets": {"lang": -1}}],
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        mix_documents(documents(spark, []), **options)
