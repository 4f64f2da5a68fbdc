"""Build a filtered, deduplicated, balanced and tokenized training corpus from raw documents.

Each stage receives the full output of the previous one. All stages but the last return rows of the
documents table and preserve its schema, whatever columns it has. Null text is treated as empty, IDs
may be null or duplicated, and empty input produces empty output. Texts are never truncated; a task
needs memory of up to 40 times the size of its longest text.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from claimsieve.llm.digest_index import deduplicate
from claimsieve.llm.documents import select_kept_documents, read_corpus
from claimsieve.llm.jaccard import drop_near_duplicates
from claimsieve.llm.mixing import mix_documents
from claimsieve.llm.pieces import PieceTokenizer
from claimsieve.llm.queries import PIECE_TOKENIZER, get_tokenizer_path, toxicity_model
from claimsieve.llm.toxicity import drop_toxic
from claimsieve.operators.staging import scratch_scope
from claimsieve.session import build_session, unique_temp_path
from claimsieve.sources.store import publish


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on ``sf_dir``'s labels. Keep empty texts."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest ID."""
    return select_kept_documents(docs, deduplicate(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by shingle similarity and keep the smallest ID in each cluster.

    Blank texts are never treated as near-duplicates.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of the corpus by word count, downweighting large sources, languages and topics.

    A null source or language forms its own group. Topics are learned from the texts unless the
    table has a ``topic`` column.
    """
    return mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, adding or replacing ``ids``, ``n_pieces`` and ``round_trip``."""
    return PieceTokenizer(spark, get_tokenizer_path(PIECE_TOKENIZER)).encode(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage publishes its result as Parquet to ``<output>/<stage name>``, and the next stage
    reads it from there. ``output`` defaults to a new temporary path in the shared directory.
    """
    output = output or unique_temp_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        with scratch_scope(spark):
            docs = publish(stage_fn(spark, docs, sf_dir), f"{output}/{stage_name}")
    return docs


def main() -> None:
    """Run the pipeline from ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    args = parser.parse_args()
    encoded = run(build_session(), args.data_dir, args.output)
    encoded.selectExpr("count(*) AS documents", "sum(n_pieces) AS pieces").show()


if __name__ == "__main__":
    main()
