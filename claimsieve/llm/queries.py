"""Named queries over the corpus tables in a data directory, using production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.llm import mixing, personal_data, sharding, token_files, toxicity
from claimsieve.llm.byte_pairs import BytePairTokenizer
from claimsieve.llm.contact_rules import PII_KINDS
from claimsieve.llm.digest_index import deduplicate
from claimsieve.llm.documents import doc_id, read_corpus, sanitized_text
from claimsieve.llm.embedding_dedup import deduplicate_vectors
from claimsieve.llm.jaccard import JaccardJoin
from claimsieve.llm.licenses import scan_licenses
from claimsieve.llm.pieces import PieceTokenizer
from claimsieve.operators.staging import materialize
from claimsieve.session import unique_temp_path

PIECE_TOKENIZER = "piece_bpe_32k.model"
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT_ID = 2


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Flag the third of the documents that is excluded from training and reserved for evaluation."""
    return F.expr("coalesce(crc32(string(doc_id)) % 3 = 1, false) AS held_out")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxic-word tagger on the labelled documents that are not held out."""
    labels = read_corpus(spark, data_dir, "labels").where(~held_out())
    return toxicity.fit_toxicity(read_corpus(spark, data_dir), labels)


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    tokenizer = PieceTokenizer(
        spark, get_tokenizer_path(PIECE_TOKENIZER, tokenizer_dir)
    )
    return tokenizer.encode(
        read_corpus(spark, data_dir).select(doc_id(), "text"), drop=["text"]
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical copy and the number of copies of each document's text."""
    return deduplicate(read_corpus(spark, data_dir)).drop("doc_key")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 8 shards, and its shard with a 9th in a new region."""
    text_bytes = sanitized_text().cast("binary")
    doc_stats = read_corpus(spark, data_dir).select(
        doc_id(),
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    scaled_out = sharding.assign_shards(doc_stats, sharding.build_uniform_tree(9))
    scaled_out = scaled_out.withColumnRenamed("shard", "grown_shard")
    sharded = sharding.assign_shards(scaled_out, sharding.build_uniform_tree(8))
    with_slots = sharding.assign_slots(sharded, ["doc_id", "text_crc32"])
    return with_slots.select(
        *doc_stats.columns, "shard", "slot", "grown_shard", "region", "rack"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts of rule-based matches."""
    docs = read_corpus(spark, data_dir).select(doc_id(), "text")
    tagger = personal_data.fit_tagger(personal_data.label_by_rules(docs))
    spans_template = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    count_exprs = [
        f"bigint(size(filter(spans, s -> s.by_rule AND s.kind = '{kind}'))) AS n_{kind}"
        for kind in PII_KINDS
    ]
    return personal_data.find_personal_data(docs, tagger, drop=["text"]).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({spans_template.format('filter(spans, s -> s.by_rule)')}, 256) AS base_sha256",
        f"{spans_template.format('spans')} AS spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome for a flatter source/language/topic mix."""
    features = materialize(mixing.extract_mix_features(read_corpus(spark, data_dir)))
    rows = features.select(
        "doc_key.doc_id", "source", "lang", "topic", "n_tokens", "doc_key"
    )
    return mixing.fit_mix(rows).sample(rows).drop("doc_key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the positions of its toxic words."""
    docs = read_corpus(spark, data_dir).select(doc_id(), held_out(), "text")
    return toxicity.score_toxicity(docs, toxicity_model(spark, data_dir), drop=["text"])


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.75 on 5-word shingles."""
    return JaccardJoin(read_corpus(spark, data_dir)).components().drop("doc_key")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses and rights notices mentioned in each document."""
    docs = read_corpus(spark, data_dir).select(doc_id(), "text")
    return scan_licenses(docs).drop("text")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.9 and its connected component."""
    return deduplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def token_sequences(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    output_path = output_path or unique_temp_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path(BYTE_PAIR_TOKENIZER, tokenizer_dir)
    layout = token_files.TokenFileLayout(END_OF_DOCUMENT_ID)
    token_files.write_token_files(
        read_corpus(spark, data_dir), tokenizer_path, output_path, layout
    )
    stored = token_files.read_token_files(spark, output_path)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def byte_pair_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with hashes of its ids and decoded text."""
    tokenizer = BytePairTokenizer(
        spark, get_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    docs = read_corpus(spark, data_dir).select(doc_id(), "text")
    return tokenizer.round_trip(docs, drop=["text"]).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
