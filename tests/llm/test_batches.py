import pyarrow as pa

from claimsieve.llm.batches import CachedUnitEncoder, iter_chunks, to_byte_buffer
from claimsieve.llm.fitting import bounded_sample
from tests.llm.corpus import generate_text
from tests.support import collect_rows


def test_chunks_are_size_bounded_and_do_not_split_rows():
    texts = ["a" * 40, None, "b" * 500, "", *["c" * 30] * 10]
    batch = pa.record_batch({"text": texts})
    chunks = [chunk["text"].to_pylist() for chunk in iter_chunks([batch], size=100)]
    assert sum(chunks, []) == texts
    assert max(sum(len(text or "") for text in chunk[:-1]) for chunk in chunks) < 100


def test_full_cache_retains_frequent_units_and_encodes_correctly():
    encoder = CachedUnitEncoder(max_bytes=2000)
    cache_misses = []

    def encode_units(units):
        cache_misses.extend(units.to_pylist())
        return [list(unit.encode()) for unit in units.to_pylist()]

    for seed in range(30):
        texts = [f"{generate_text(seed, 20)} often", "", "x" * 3000]
        data, offsets = to_byte_buffer(pa.array(texts))
        ids = encoder.encode(data, offsets, data == ord(" "), encode_units)
        assert ids.to_pylist() == [list(text.encode()) for text in texts]
    assert (cache_misses.count(" often"), cache_misses.count("x" * 3000)) == (1, 30)


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    input_df = spark.range(20_000)
    first, second = (
        collect_rows(bounded_sample(df, 300))
        for df in (input_df, input_df.repartition(3))
    )
    assert first == second and len(set(first)) == 300


def test_duplicates_do_not_displace_distinct_rows_from_sample(spark):
    skewed_df = spark.range(1_001_000).selectExpr("least(id, 1000) AS id")
    assert bounded_sample(skewed_df, 6000).count() == 1001
