import pytest

import corpus_pipeline
from claimsieve.llm.documents import read_corpus
from claimsieve.sources.store import read_published
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_jaccard import brute_force_similar_pairs, shingles
from tests.llm.test_toxicity import abusive
from tests.support import assert_scalable, frame, recorded_plans, collect_rows


@pytest.fixture(scope="module")
def stages(spark, data_dir, tmp_path_factory):
    """Run the pipeline and return a {doc_id: text} dict for its input and for each stage's output."""
    output_dir = str(tmp_path_factory.mktemp("corpus"))
    with recorded_plans() as plans:
        assert (
            corpus_pipeline.run(spark, data_dir, output_dir)
            .where("NOT round_trip")
            .isEmpty()
        )
    assert_scalable("".join(plans))
    stage_dfs = [
        read_published(spark, f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    source_df = read_corpus(spark, data_dir)
    assert all(df.dtypes == source_df.dtypes for df in stage_dfs[:-1])
    return [dict(collect_rows(df, "doc_id", "text")) for df in [source_df, *stage_dfs]]


def test_each_filter_drops_rows_and_tokenizer_preserves_rows(stages):
    source, non_toxic, exact_deduped, fuzzy_deduped, mixed, encoded = (
        stage.items() for stage in stages
    )
    assert source > non_toxic > exact_deduped > fuzzy_deduped > mixed == encoded


def test_toxicity_filter_drops_toxic_and_keeps_clean_documents(spark, data_dir, stages):
    labels = collect_rows(read_corpus(spark, data_dir, "labels"), "doc_id", "toxic")
    assert all(doc_id in stages[1] for doc_id, toxic in labels if not toxic)
    # Allow some false negatives: some documents labelled toxic are junk text with no toxic words left.
    false_negative_flags = [doc_id in stages[1] for doc_id, toxic in labels if toxic]
    assert sum(false_negative_flags) <= 0.08 * len(false_negative_flags)


def test_exact_dedup_keeps_max_id_per_text(stages):
    max_id_by_text = {
        text.encode().lower(): doc_id for doc_id, text in sorted(stages[1].items())
    }
    assert set(stages[2]) == set(max_id_by_text.values())


def test_fuzzy_dedup_removes_all_and_only_near_duplicates(stages):
    doc_ids = sorted(stages[2])
    similar_pairs = [
        (doc_ids[a], doc_ids[b])
        for a, b in brute_force_similar_pairs(
            [shingles(stages[2][doc_id]) for doc_id in doc_ids]
        )
    ]
    assert not any(a in stages[3] and b in stages[3] for a, b in similar_pairs)
    assert set(doc_ids) - set(stages[3]) <= {
        doc_id for pair in similar_pairs for doc_id in pair
    }


def test_source_mix_retains_target_fraction_of_words(stages):
    words_before, words_after = (
        sum(len(text.split()) for text in stage.values()) for stage in stages[3:5]
    )
    assert words_after / words_before == pytest.approx(0.6, abs=0.07)


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_pipeline_handles_empty_and_malformed_input(spark, tmp_path, texts):
    rows = [(i % 4 or None, text, None, None, None) for i, text in enumerate(texts)] * 2
    docs_df = with_conflicting_columns(frame(spark, rows, DOCUMENTS_SCHEMA))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    frame(spark, [], "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert (
        read_published(spark, str(tmp_path / "out/source_mix")).dtypes == docs_df.dtypes
    )
    deduped_df = read_published(spark, str(tmp_path / "out/jaccard_join"))
    assert (
        encoded_df.count() <= deduped_df.count() == len({text or "" for text in texts})
    )


def test_removes_toxic_rows_from_malformed_input(spark, tmp_path):
    training_rows = [
        (doc_id, generate_text(doc_id, 40) if doc_id % 4 else abusive(doc_id))
        for doc_id in range(300)
    ]
    edge_case_rows = [(None, text) for text in [*EDGE_CASE_TEXTS, abusive(1000)]] * 2
    docs_df = with_conflicting_columns(
        frame(
            spark,
            [(*row, None, None, None) for row in training_rows + edge_case_rows],
            DOCUMENTS_SCHEMA,
        )
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)),
        (None, 1),
        (1, None),
    ] * 2
    frame(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    non_toxic_df = corpus_pipeline.remove_toxic(spark, docs_df, str(tmp_path))
    assert non_toxic_df.count() == 225 + 2 * len(EDGE_CASE_TEXTS)
