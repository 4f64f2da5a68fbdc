import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from claimsieve.llm import queries
from claimsieve.llm.documents import read_corpus
from claimsieve.llm.piece_model import PieceAutomaton, PieceModel
from claimsieve.llm.pieces import PieceTokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_rows, frame, get_physical_plan, collect_rows

MODEL_PATH = queries.get_tokenizer_path(queries.PIECE_TOKENIZER)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)


def build_unigram_model(scores, piece_type=1):
    """Return a serialized SentencePiece model containing <unk> followed by the given pieces."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, type_id):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, type_id),
        )

    return encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(*pair, piece_type) for pair in scores.items()
    )


def test_automaton_finds_all_pieces_ending_at_each_position():
    pieces = ["he", "she", "his", "hers", "ers", "ushe"]
    text = "ushers his shhe"
    expected = [
        (end, text[start:end])
        for end in range(1, len(text) + 1)
        for start in range(end)
        if text[start:end] in pieces or start == end - 1
    ]
    assert list(PieceAutomaton(pieces).matches(text)) == expected


def test_unigram_prefers_most_likely_segmentation_over_longest_match():
    model = PieceModel(build_unigram_model({"abc": -1, "d": -9, "ab": -2, "cd": -2}))
    assert model.segment("abcd") == ["ab", "cd"]


def test_unigram_ids_match_sentencepiece():
    rng = random.Random(0)
    pieces = ["".join(rng.choices("abcé▁", k=rng.randint(1, 4))) for _ in range(120)]
    model_proto = build_unigram_model(
        {piece: -rng.randint(16, 160) / 16 for piece in pieces}
    )
    texts = [
        "".join(rng.choices("aabbccé  ?漢", k=rng.randrange(40))) for _ in range(2000)
    ]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert PieceModel(model_proto).encode(pa.array(texts)).to_pylist() == expected


def test_bpe_ids_match_sentencepiece():
    rng = random.Random(0)
    fragments = [
        REFERENCE_TOKENIZER.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, len(REFERENCE_TOKENIZER))
    ]
    fragments += [" " * n for n in range(1, 40)] * 50 + [*"\n\t🙂ﬁ=-.ae"] * 500
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    model = PieceModel(Path(MODEL_PATH).read_bytes())
    encoded = model.encode(pa.array(texts))
    assert encoded.to_pylist() == REFERENCE_TOKENIZER.encode(texts)
    assert model.decode(encoded) == texts


def test_rejects_models_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(build_unigram_model({"a": 0}, piece_type=4))


def test_round_trip_preserves_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    tokenizer = PieceTokenizer(spark, MODEL_PATH)
    encoded_df = tokenizer.encode(
        with_conflicting_columns(documents(spark, rows)), drop=["text"]
    )
    expected = [
        (doc_id, REFERENCE_TOKENIZER.encode(text or ""), True, "extra")
        for doc_id, text in rows
    ]
    assert_rows(encoded_df, expected, ["doc_id", "ids", "round_trip", "`odd.name`"])
    decoded_df = tokenizer.decode(encoded_df)
    assert_rows(
        decoded_df, [(doc_id, text or "") for doc_id, text in rows], ["doc_id", "text"]
    )
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_literal_whitespace_marker_is_reported_as_lossy(spark):
    encoded_df = PieceTokenizer(spark, MODEL_PATH).encode(documents(spark, ["a▁b"]))
    assert collect_rows(encoded_df, "n_pieces", "round_trip") == [(2, False)]


def test_decode_handles_null_and_invalid_ids(spark):
    [word_id] = REFERENCE_TOKENIZER.encode("word")
    rows = [
        (None,),
        ([],),
        ([1, word_id, 2],),
        ([word_id, None, -5, 10**6],),
        ([word_id, 3 + 0xFF],),
    ]
    decoded_df = PieceTokenizer(spark, MODEL_PATH).decode(
        frame(spark, rows, "ids array<int>")
    )
    assert_rows(decoded_df, zip(["", "", "word", "word" + " ⁇ " * 3, "word�"]))


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_encode_handles_empty_input_and_missing_text(spark, texts):
    encoded_df = PieceTokenizer(spark, MODEL_PATH).encode(documents(spark, texts))
    assert collect_rows(encoded_df, "ids") == [([],)] * len(texts)


def test_query_encodes_every_document(spark, data_dir):
    rows = collect_rows(read_corpus(spark, data_dir), "doc_id", "text")
    expected = [
        (doc_id, REFERENCE_TOKENIZER.encode(text), True) for doc_id, text in rows
    ]
    assert_rows(
        queries.sentence_pieces(spark, data_dir),
        expected,
        ["doc_id", "ids", "round_trip"],
    )
