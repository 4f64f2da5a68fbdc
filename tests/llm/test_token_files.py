import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from claimsieve.llm import queries
from claimsieve.llm.documents import read_corpus
from claimsieve.llm.token_files import (
    TokenFileLayout,
    SequenceFile,
    TextEncoder,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_rows, collect_rows, stopping_before_commit

TOKENIZER_PATH = queries.get_tokenizer_path(queries.BYTE_PAIR_TOKENIZER)
SMALL_LAYOUT = TokenFileLayout(end_id=2, sequence_length=16, sequences_per_batch=4)


def encode_with_reference_tokenizer(texts, tokenizer_path=TOKENIZER_PATH):
    encode = Tokenizer.from_file(tokenizer_path).encode
    return [encode(text or "", add_special_tokens=False).ids for text in texts]


def build_expected_documents(rows):
    ids_per_doc = [
        [*ids, 2] for ids in encode_with_reference_tokenizer([text for _, text in rows])
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    packed_ids = [np.array(ids, "<u4").tobytes() for ids in ids_per_doc]
    return list(
        zip([doc_id for doc_id, _ in rows], offsets, map(len, ids_per_doc), packed_ids)
    )


@pytest.mark.parametrize("name", [queries.BYTE_PAIR_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    fragments = [
        *"   \n\n\t\r.,;!'ast1é漢<  　\u0085\x1c",
        "ll",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    tokenizer_path = queries.get_tokenizer_path(name)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)]
    encode = TextEncoder(Path(tokenizer_path).read_bytes())
    assert encode(pa.array(texts)).to_pylist() == encode_with_reference_tokenizer(
        texts, tokenizer_path
    )


def test_round_trip_returns_complete_documents_ordered_by_id(
    spark, tmp_path, either_size
):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "### twice"),
        (50, "### twice"),
    ]
    path = str(tmp_path / "token files")
    write_token_files(
        with_conflicting_columns(documents(spark, rows[::-1])),
        TOKENIZER_PATH,
        path,
        SMALL_LAYOUT,
    )
    assert_rows(read_token_files(spark, path), build_expected_documents(rows))


@pytest.mark.parametrize("end_id, kind", [(2, np.uint16), (70_000, np.uint32)])
def test_sequence_file_supports_zero_copy_random_access(spark, tmp_path, end_id, kind):
    texts = ["word " * 100, "another one"]
    layout = TokenFileLayout(end_id, 7, 16, 4)
    manifest_df = write_token_files(
        documents(spark, texts), TOKENIZER_PATH, str(tmp_path), layout
    )
    [(file_path, n_sequences)] = collect_rows(manifest_df, "file", "n_sequences")
    token_stream = [
        token
        for ids in encode_with_reference_tokenizer(texts)
        for token in [*ids, end_id]
    ]
    sequence_file = SequenceFile(file_path)
    allocated_before = pa.total_allocated_bytes()
    (ids, mask), (last_ids, last_mask) = sequence_file[5], sequence_file[-1]
    assert pa.total_allocated_bytes() <= allocated_before and not ids.flags.owndata
    assert (len(sequence_file), n_sequences, ids.dtype) == (7, 7, kind)
    assert (ids.tolist(), mask.true_count) == (token_stream[80:96], 16)
    assert last_ids.tolist() == (token_stream + [7] * 16)[96:112]
    assert last_mask.to_pylist() == [
        position < len(token_stream) for position in range(96, 112)
    ]
    with pytest.raises(IndexError):
        sequence_file[7]


def test_read_ignores_uncommitted_files(spark, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(documents(spark, ["first"]), TOKENIZER_PATH, path, SMALL_LAYOUT)
    with stopping_before_commit("tokens"):
        write_token_files(
            documents(spark, ["second run"]), TOKENIZER_PATH, path, SMALL_LAYOUT
        )
    assert_rows(read_token_files(spark, path), build_expected_documents([(0, "first")]))


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_token_files(
            documents(spark, []), TOKENIZER_PATH, str(tmp_path), SMALL_LAYOUT
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_query_returns_checksum_for_every_document(spark, data_dir):
    expected = build_expected_documents(
        sorted(collect_rows(read_corpus(spark, data_dir), "doc_id", "text"))
    )
    checksums = [(*row, zlib.crc32(ids)) for *row, ids in expected]
    assert_rows(queries.token_sequences(spark, data_dir), checksums)
