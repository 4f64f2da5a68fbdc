import random
from itertools import combinations
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from claimsieve.llm.divide_skip import search_shard
from claimsieve.llm.jaccard import JaccardJoin, drop_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    }


def brute_force_similar_pairs(sets, threshold_percent=75):
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    }


def make_near_duplicate_texts():
    """Build texts with edits above and below the threshold, a transitive chain, a shared passage and edge cases."""
    texts = [
        replace_random_words(generate_text(i % 4, 100), i, i % 5) for i in range(60)
    ]
    texts += [
        replace_random_words(generate_text("lost original", 120), i, 1 + i % 3)
        for i in range(40)
    ]
    chain_words = generate_text("chain", 300).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 200, 7)]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(f'tail{i}', i)}"
        for i in range(2, 40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c",
        "A  b\nc",
        "a b c d",
        "É",
        "é",
        "x " * 50,
        "x " * 5,
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_divide_skip_matches_brute_force(percent):
    rng = random.Random(percent)
    sets = [set(rng.sample(range(n + 3), n)) for n in rng.choices(range(1, 60), k=150)]
    rows = [
        dict(
            node=i,
            rank=i,
            shingles=list(shingle_set),
            n_shingles=len(shingle_set),
            is_query=is_query,
        )
        for i, shingle_set in enumerate(sets)
        for is_query in (False, True)
    ]
    links = search_shard(pa.Table.from_pylist(rows), percent).to_pylist()
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in brute_force_similar_pairs(sets, percent)
    ]
    assert (
        sorted((link["dst"], link["src"], link["n_common"]) for link in links)
        == expected
    )


def test_components_and_pairs_match_brute_force(spark, either_size):
    texts = make_near_duplicate_texts()
    sets = list(map(shingles, texts))
    links = brute_force_similar_pairs(sets)
    component_ids = find_connected_components(range(len(texts)), links)
    join = JaccardJoin(
        with_conflicting_columns(documents(spark, texts)), shard_shingles=500
    )
    expected = [
        (i, len(sets[i]), component_ids[i], i == component_ids[i])
        for i in component_ids
    ]
    assert_rows(join.components().drop("doc_key"), expected)

    set_ids = [
        sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(sets)
    ]
    assert_rows(join.members(), enumerate(set_ids))
    expected_pairs = [
        (a, b, s) for (a, b), s in links.items() if (a, b) == (set_ids[a], set_ids[b])
    ]
    assert_rows(join.pairs(), expected_pairs)


@pytest.mark.parametrize("width, percent", [(1, 40), (3, 97)])
def test_supports_custom_shingle_width_and_threshold(spark, width, percent):
    texts = make_near_duplicate_texts()
    links = brute_force_similar_pairs(
        [shingles(text, width) for text in texts], percent
    )
    components_df = JaccardJoin(documents(spark, texts), width, percent).components()
    component_ids = find_connected_components(range(len(texts)), links)
    assert_rows(components_df, component_ids.items(), ["doc_id", "component_id"])


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = generate_text(1, 104).split()
    below_threshold = generate_text(2, 104).split()
    texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:79],
            below_threshold,
            below_threshold[:78],
        )
    ]
    components_df = JaccardJoin(documents(spark, texts)).components()
    assert_rows(
        components_df,
        [(100, 0), (75, 0), (100, 2), (74, 3)],
        ["n_shingles", "component_id"],
    )


def test_query_count_is_linear_for_large_near_duplicate_cluster(spark):
    cluster_df = documents(
        spark, [replace_random_words(generate_text(0, 200), i, 1) for i in range(1500)]
    )
    original_search = JaccardJoin._search
    query_counts = []

    def search_spy(self, indexed, routes):
        query_counts.append(routes.count())
        return original_search(self, indexed, routes)

    with mock.patch.object(JaccardJoin, "_search", search_spy):
        components_df = JaccardJoin(cluster_df, shard_shingles=2000).components()
    assert collect_rows(components_df.groupBy("component_id").count()) == [(0, 1500)]
    assert sum(query_counts) <= 2 * 1500


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    rows = [
        (None, text_a),
        (7, replace_random_words(text_a, 0, 1)),
        (9, text_a),
        *[(None, text_b), (4, "x")] * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (7, "other"), (5, None), (6, "")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [rows[1], (None, text_b), (4, "x"), (7, "other"), (5, None), (6, "")]
    assert_rows(deduplicated_df, expected, ["doc_id", "text"])


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_table_without_words(spark, texts):
    assert drop_near_duplicates(documents(spark, texts)).count() == len(texts)


def test_blank_texts_and_large_cluster_do_not_skew_joins(spark, nothing_is_small):
    cluster_texts = [f"{generate_text('family', 16)} end{i}" for i in range(1000)]
    other_texts = [f"{generate_text(i // 2, 16)} end{i}" for i in range(200)]
    docs_df = documents(spark, [*cluster_texts, *other_texts, *[None, " "] * 600])
    original_join = DataFrame.join
    partition_fractions = []

    def join_spy(fact_df, lookup_df, on=None, how=None):
        if on in (["set_key", "_salt"], ["shingle", "_salt"]):
            partition_sizes = [
                n
                for _, n in fact_df.groupBy(F.pmod(F.hash(*on), F.lit(8)))
                .count()
                .collect()
            ]
            partition_fractions.extend(
                n / sum(partition_sizes)
                for n in partition_sizes
                if sum(partition_sizes) >= 2000
            )
        return original_join(fact_df, lookup_df, on, how)

    with mock.patch.object(DataFrame, "join", join_spy):
        assert JaccardJoin(docs_df).components().where("kept").count() == 1 + 100 + 1200
    assert max(partition_fractions) <= 2 / 8
