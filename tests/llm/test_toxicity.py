import itertools
import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimsieve.llm import queries
from claimsieve.llm.documents import read_corpus
from claimsieve.llm.toxicity import (
    drop_toxic,
    find_cues,
    fit_tagger,
    fit_toxicity,
    label_spans,
    load_toxicity,
    save_toxicity,
    score_toxicity,
)
from claimsieve.llm.word_crf import TokenizedTexts, forward_backward
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, frame, collect_rows

# Made-up words used as placeholders for abusive language.
INSULTS = "grobnik", "zuffel", "wexling"
LABELS_SCHEMA = "doc_id bigint, toxic int"
SPANS_SCHEMA = "text string, spans array<struct<start: int, end: int>>"


def abusive(no):
    return f"{generate_text(no, 20)} {INSULTS[no % 3]} {generate_text(-no - 0.5, 20)}"


@pytest.fixture(scope="module")
def model(spark):
    texts = [abusive(i) if i % 5 == 0 else generate_text(i, 40) for i in range(500)]
    labels = [(i, int(i % 5 == 0)) for i in range(500)]
    labels += [(0, 0), (0, 1), (1, None), (None, 1), (500, 1), (501, 0), (9999, 1)]
    docs_df = with_conflicting_columns(documents(spark, [*texts, None, ""]))
    return fit_toxicity(
        docs_df, with_conflicting_columns(frame(spark, labels, LABELS_SCHEMA))
    )


def test_forward_backward_matches_brute_force():
    scores = np.random.default_rng(0).normal(0, 2, 10)
    coupling = 1.3
    offsets = np.array([0, 6, 6, 7, 10])
    marginals, pairwise_marginals = forward_backward(scores, coupling, offsets)
    for start, end in [(0, 6), (6, 7), (7, 10)]:
        paths = np.array(list(itertools.product([0, 1], repeat=end - start)))
        pair_indicators = paths[:, :-1] * paths[:, 1:]
        weights = np.exp(
            paths @ scores[start:end] + coupling * pair_indicators.sum(axis=1)
        )
        assert marginals[start:end] == pytest.approx(weights @ paths / weights.sum())
        assert pairwise_marginals[start:end] == pytest.approx(
            [*(weights @ pair_indicators / weights.sum()), 0]
        )


@pytest.mark.parametrize("coupling", [-8.0, 0.0, 8.0])
def test_forward_backward_matches_sequential_reference_on_long_ambiguous_chain(
    coupling,
):
    scores = np.random.default_rng(1).normal(
        -coupling if coupling > 0 else 4, 0.1, 3000
    )
    transitions = [np.exp([[0, score], [0, score + coupling]]) for score in scores]
    forward = [np.array([1.0, 0])]
    backward = [np.ones(2)]
    for forward_transition, backward_transition in zip(
        transitions, reversed(transitions)
    ):
        forward.append(forward[-1] @ forward_transition / forward[-1].sum())
        backward.append(backward_transition @ backward[-1] / backward[-1].sum())
    weights = np.array(forward[1:]) * backward[-2::-1]
    marginals, _ = forward_backward(scores, coupling, np.array([0, len(scores)]))
    assert marginals == pytest.approx(weights[:, 1] / weights.sum(axis=1), rel=1e-10)


def test_span_offsets_use_code_points_throughout_long_text(spark, model):
    text = f"🙂 é «Zuffel» {generate_text(7, 30_000)} GROBNIK!"
    [(predicted, spans)] = collect_rows(
        score_toxicity(documents(spark, [text]), model), "predicted", "toxic_spans"
    )
    assert predicted == 1
    assert [text[span["start"] : span["end"]] for span in spans] == [
        "Zuffel",
        "GROBNIK",
    ]


def test_tagger_learns_to_tag_word_between_toxic_words(spark):
    examples = [(None, None), ("", [])]
    for i in range(200):
        prefix = generate_text(i, 10)
        insult = f"{INSULTS[i % 3]} you {INSULTS[i % 2]}"
        span = {"start": len(prefix) + 1, "end": len(prefix) + 1 + len(insult)}
        examples += [
            (f"{prefix} {insult} {generate_text(-i, 5)}", [span]),
            (f"{prefix} you {prefix}", None),
        ]
    tagger = fit_tagger(frame(spark, examples, SPANS_SCHEMA))
    marginals = tagger.marginals(
        TokenizedTexts(pa.array(["so zuffel you wexling then", "thank you all"]))
    )
    assert marginals.round().tolist() == [0, 1, 1, 1, 0, 0, 0, 0]


def test_keeps_long_text_with_single_cue_when_such_texts_are_labelled_clean(spark):
    dense_cue_texts = [f"{abusive(i)} {abusive(i + 1000)}" for i in range(150)]
    single_cue_texts = [f"{generate_text(i, 2000)} {INSULTS[i % 3]}" for i in range(20)]
    docs_df = documents(
        spark,
        [
            *dense_cue_texts,
            *single_cue_texts,
            *(generate_text(i + 0.5, 80) for i in range(600)),
        ],
    )
    labels_df = frame(
        spark, [(i, int(i < 150)) for i in range(770) if i % 10], LABELS_SCHEMA
    )
    non_toxic_df = drop_toxic(docs_df, fit_toxicity(docs_df, labels_df))
    assert_rows(non_toxic_df, zip(range(150, 770)), ["doc_id"])


def test_near_duplicate_toxic_documents_do_not_create_spurious_cues(spark):
    rows = [(abusive(i), True) for i in range(60)]
    rows += [(generate_text(i, 40), False) for i in range(99, 600)]
    rows += [
        (f"{abusive(0)} quite harmless {generate_text(i, i)}", True) for i in range(30)
    ]
    labelled_df = frame(spark, rows, "text string, toxic boolean")
    cues = [cue for (cue,) in collect_rows(find_cues(labelled_df), "cue")]
    assert {f"{word}$" for word in INSULTS} <= set(cues)
    assert all(any(f"{word}$".startswith(cue) for word in INSULTS) for cue in cues)


def test_score_depends_only_on_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, abusive(1)]
    single_partition_scores = collect_rows(
        score_toxicity(documents(spark, texts).coalesce(1), model), "text", "score"
    )
    rescored_df = score_toxicity(
        documents(spark, [(None, text) for text in texts * 2]), model
    )
    assert sorted(map(repr, collect_rows(rescored_df, "text", "score"))) == sorted(
        map(repr, single_partition_scores * 2)
    )
    assert all(0 <= score <= 1 for _, score in single_partition_scores)
    assert (
        dict(single_partition_scores)[None]
        == dict(single_partition_scores)[" "]
        == min(score for _, score in single_partition_scores)
    )


def test_drops_only_toxic_rows(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, *[(None, abusive(2)), (None, "fine")] * 2])
    )
    assert_rows(
        drop_toxic(docs_df, model),
        [row for row in collect_rows(docs_df) if row[1] != abusive(2)],
    )


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)]])
def test_empty_or_single_class_labels_drop_no_rows(spark, labels):
    docs_df = documents(spark, [abusive(0), abusive(3)])
    degenerate_model = fit_toxicity(docs_df, frame(spark, labels, LABELS_SCHEMA))
    assert drop_toxic(docs_df, degenerate_model).count() == 2
    assert drop_toxic(documents(spark, []), degenerate_model).count() == 0


# Recall is limited: about 1 in 15 documents labelled toxic is junk text with no toxic words left.
@pytest.mark.parametrize("scale, least_recall", [("sf0.01", 0.8), ("sf0.1", 0.9)])
def test_recall_and_false_positive_rate_on_held_out_documents(
    spark, data_root, scale, least_recall
):
    corpus_dir = str(data_root / scale)
    labels_df = read_corpus(spark, corpus_dir, "labels")
    scored_df = queries.toxicity_scores(spark, corpus_dir).join(labels_df, "doc_id")
    positive_rate_by_label = dict(
        collect_rows(
            scored_df.where("held_out").groupBy("toxic").agg(F.avg("predicted"))
        )
    )
    assert positive_rate_by_label[1] >= least_recall
    assert positive_rate_by_label[0] <= 0.01


def test_score_matches_brute_force_over_all_tag_sequences(spark, model):
    feature_weights = dict(zip(model.tagger.features.to_pylist(), model.tagger.weights))
    texts = ["", "plain words", "Zuffel", "so grobnik wexling zuffelish you grob"]
    expected = []
    for doc_id, words in enumerate(text.lower().split() for text in texts):
        prefix_lengths = 0, 3, 4, 5, 6, 7, None
        scores = [
            sum(
                feature_weights.get(f"{word}$"[:length], 0) for length in prefix_lengths
            )
            for word in words
        ]
        paths = list(itertools.product([0, 1], repeat=len(words)))
        toxic_pair_counts = [
            sum(a * b for a, b in itertools.pairwise(path)) for path in paths
        ]
        path_weights = np.exp(
            np.dot(paths, scores) + model.tagger.coupling * np.array(toxic_pair_counts)
        )
        n_toxic = np.average(list(map(sum, paths)), weights=path_weights)
        calibration_features = (
            1,
            math.log1p(n_toxic),
            math.log1p(1000 * n_toxic / max(len(words), 1)),
        )
        expected.append(
            (doc_id, 1 / (1 + math.exp(-model.calibration @ calibration_features)))
        )
    assert_rows(
        score_toxicity(documents(spark, texts), model),
        expected,
        ["doc_id", "score"],
        1e-9,
    )


def test_detects_all_toxic_words_despite_heavily_duplicated_training_data(spark):
    texts = [abusive(i) if i % 5 == 0 else generate_text(i, 40) for i in range(500)]
    texts += [f"{generate_text('flood', 300)} {INSULTS[0]}"] * 2000
    labels_df = frame(
        spark, [(i, int(i % 5 == 0 or i >= 500)) for i in range(2500)], LABELS_SCHEMA
    )
    fitted_model = fit_toxicity(documents(spark, texts), labels_df)
    unseen_texts = [*map(abusive, range(900, 906)), generate_text("flood", 300)]
    assert_rows(
        drop_toxic(documents(spark, unseen_texts), fitted_model), [(6,)], ["doc_id"]
    )


def test_exceeding_max_cues_raises_instead_of_truncating(spark):
    rows = [
        (abusive(i) if i < 60 else generate_text(i, 40), i < 60) for i in range(400)
    ]
    with pytest.raises(ValueError, match="max_cues"):
        label_spans(frame(spark, rows, "text string, toxic boolean"), max_cues=2)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    docs_df = documents(
        spark, [generate_text(i, 40) if i % 4 else abusive(i) for i in range(300)]
    )
    is_held_out = [zlib.crc32(str(i).encode()) % 3 == 1 for i in range(300)]
    scores = []
    for flipped in (False, True):
        labels = [
            (i, int((i % 4 == 0) != (flipped and is_held_out[i]))) for i in range(300)
        ]
        docs_df.write.parquet(f"{tmp_path}/{flipped}/documents.parquet")
        frame(spark, labels, LABELS_SCHEMA).write.parquet(
            f"{tmp_path}/{flipped}/labels.parquet"
        )
        scored_df = queries.toxicity_scores(spark, f"{tmp_path}/{flipped}")
        scores.append(dict(collect_rows(scored_df, "doc_id", "score")))
    assert scores[0] == scores[1] and scores[0][0] > 0.7 > scores[0][1]


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    save_toxicity(spark, model, str(tmp_path))
    docs_df = documents(spark, [abusive(1), "fine"])
    loaded_model = load_toxicity(spark, str(tmp_path))
    assert collect_rows(score_toxicity(docs_df, loaded_model)) == collect_rows(
        score_toxicity(docs_df, model)
    )
