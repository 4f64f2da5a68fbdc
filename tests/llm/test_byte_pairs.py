import base64
import hashlib
import itertools
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from claimsieve.llm import queries, utf8_machine
from claimsieve.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    BytePairTokenizer,
    read_ranks,
)
from claimsieve.llm.documents import read_corpus
from claimsieve.llm.merge_transducer import END_OF_PIECE, START_STATE, MergeRules
from claimsieve.llm.transducer import LazyTransducer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, frame, get_physical_plan, collect_rows

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
WHITESPACE_CHARS = [
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
]


def build_rank_file(tokens):
    return b"".join(
        base64.b64encode(token) + b" %d\n" % rank for rank, token in enumerate(tokens)
    )


def build_tiktoken_encoding(content, pattern=SPLIT_PATTERN):
    ranks = read_ranks(content)
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks_file():
    return queries.get_tokenizer_path(queries.MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def codec(ranks_file):
    return BytePairCodec(Path(ranks_file).read_bytes())


@pytest.fixture(scope="module")
def library(ranks_file):
    return build_tiktoken_encoding(Path(ranks_file).read_bytes())


@pytest.fixture(scope="module")
def rules(ranks_file):
    return MergeRules(read_ranks(Path(ranks_file).read_bytes()))


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.text() | st.text([*WHITESPACE_CHARS, *"   aanet's1é.漢"]), min_size=1)
)
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library.encode_ordinary, texts))
    assert codec.decode(ids) == texts


@pytest.mark.parametrize("seed", range(40))
def test_matches_tiktoken_with_shuffled_ranks_and_tokens_unreachable_by_merges(seed):
    rng = random.Random(seed)
    candidates = [
        bytes(word) for n in range(2, 6) for word in itertools.product(b"ab", repeat=n)
    ]
    tokens = [token for token in candidates if rng.random() < 1.6 / len(token)]
    content = build_rank_file(SINGLE_BYTES + rng.sample(tokens, len(tokens)))
    texts = ["".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(200)]
    texts += map(bytes.decode, candidates)
    expected = list(map(build_tiktoken_encoding(content).encode_ordinary, texts))
    assert BytePairCodec(content).encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize(
    "pattern", [r"\S+\s*|\s+", r"[^\n]+|\n", r"(?s).{1,3}", r"a+|b(?= a)"]
)
def test_split_patterns_that_span_whitespace_use_lookahead_or_skip_text(pattern):
    content = build_rank_file(
        [*SINGLE_BYTES, b"a ", b" b", b"ab", b"a b", b"aa", b"  "]
    )
    rng = random.Random(0)
    texts = ["".join(rng.choices("aab  \né", k=rng.randrange(20))) for _ in range(300)]
    codec = BytePairCodec(content, pattern)
    reference = build_tiktoken_encoding(content, pattern)
    for batch in (texts, [""], texts[::-1]):
        assert codec.encode(pa.array(batch)).to_pylist() == list(
            map(reference.encode_ordinary, batch)
        )


@pytest.mark.parametrize(
    "unit", ["a", " ", "ha", "=-", "漢", generate_text(1, 700).replace(" ", "")]
)
def test_unterminated_piece_emits_tokens_with_bounded_delay(rules, unit):
    transducer = LazyTransducer(rules.step)
    state = START_STATE
    max_pending = 0
    for byte in itertools.islice(itertools.cycle(unit.encode()), 20_000):
        _, state = transducer.run(state, [byte])
        max_pending = max(max_pending, len(state[0]))
    assert max_pending <= 64


def test_arcs_are_cached_and_cache_limit_does_not_affect_output(rules):
    symbols = [*generate_text(2, 300).encode(), END_OF_PIECE]
    large_cache = LazyTransducer(rules.step)
    small_cache = LazyTransducer(rules.step, max_arcs=7)
    first_result = large_cache.run(START_STATE, symbols)
    n_arcs = large_cache.n_arcs
    assert (
        first_result
        == large_cache.run(START_STATE, symbols)
        == small_cache.run(START_STATE, symbols)
    )
    assert small_cache.n_arcs <= 7 < large_cache.n_arcs == n_arcs < len(symbols)


@given(
    st.lists(
        st.binary(max_size=4) | st.lists(st.integers(0x7F, 0xF5), max_size=4).map(bytes)
    )
)
@settings(max_examples=1000)
def test_incremental_utf8_decoding_matches_one_shot_decoding(chunks):
    output, pending = b"", b""
    for chunk in [*chunks, b"."]:
        emitted, pending = utf8_machine.advance(pending, chunk)
        output += emitted
    assert output.decode() == b"".join([*chunks, b"."]).decode(errors="replace")


def test_every_lead_byte_accepts_exactly_the_valid_second_bytes():
    for lead, second in itertools.product(range(0x80, 0x100), range(0x70, 0xD0)):
        data = bytes([lead, second, 0x80, 0x80, 0x20])
        assert utf8_machine.advance(b"", data)[0].decode() == data.decode(
            errors="replace"
        )


def test_decode_stream_yields_each_character_once_complete(codec, library):
    ids = [[library.encode_single_token(bytes([byte]))] for byte in "é🙂".encode()]
    assert list(codec.decode_stream(ids)) == ["", "é", "", "", "", "🙂"]
    assert list(codec.decode_stream(ids[:4])) == ["", "é", "", "", "�"]


def test_edge_case_rows_encode_without_shuffle_and_round_trip(
    spark, ranks_file, library
):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, (None, "twice"), (None, "twice")])
    )
    tokenizer = BytePairTokenizer(spark, ranks_file)
    encoded = tokenizer.encode(docs)
    assert "Exchange" not in get_physical_plan(encoded)
    for text, ids, n_tokens, extra in collect_rows(
        encoded, "text", "ids", "n_tokens", "row"
    ):
        assert (ids, n_tokens, extra) == (
            library.encode_ordinary(text or ""),
            len(ids),
            "extra",
        )
    expected = [
        (doc_id, text or "") for doc_id, text in collect_rows(docs, "doc_id", "text")
    ]
    assert_rows(tokenizer.decode(encoded), expected, ["doc_id", "text"])
    assert_rows(tokenizer.round_trip(docs), expected, ["doc_id", "decoded"])
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).count() == 0


def test_null_and_unknown_ids_decode_to_the_replacement_character(
    spark, ranks_file, library
):
    [a_id], lead_id = library.encode_ordinary("a"), library.encode_single_token(b"\xc3")
    id_lists = [None, [], [a_id, None, -5, 2**40, a_id], [lead_id, a_id, lead_id]]
    encoded = frame(spark, list(enumerate(id_lists)), "no int, ids array<bigint>")
    decoded = BytePairTokenizer(spark, ranks_file).decode(encoded)
    assert_rows(decoded, enumerate(["", "", "a���a", "�a�"]))


@pytest.mark.parametrize(
    "content", [build_rank_file([b"a"]), build_rank_file(SINGLE_BYTES) + b"YWI= 7\n"]
)
def test_rejects_invalid_vocabularies(content):
    with pytest.raises(ValueError):
        read_ranks(content)


def test_corpus_token_digests_match_tiktoken(spark, data_dir, library):
    expected = []
    for doc_id, text in collect_rows(read_corpus(spark, data_dir), "doc_id", "text"):
        ids = library.encode_ordinary(text or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode_bytes(ids)
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows(queries.byte_pair_tokens(spark, data_dir), expected)
