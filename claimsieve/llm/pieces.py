"""SentencePiece encoding and decoding for DataFrame text columns."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.llm.batches import (
    WorkerCachedObject,
    to_python_list,
    with_computed_columns,
)
from claimsieve.llm.documents import sanitized_text
from claimsieve.llm.piece_model import PieceModel, parse_model


class PieceTokenizer:
    """Tokenizer backed by a SentencePiece ``.model`` file, which only needs to exist on the driver.

    Encoding and decoding process whole texts row by row without a shuffle, so null or duplicate ids
    and empty DataFrames are safe. Existing columns named like an output column are replaced.
    """

    def __init__(self, spark: SparkSession, model_file: str):
        content = Path(model_file).read_bytes()
        parse_model(content)
        self._model = WorkerCachedObject(spark, content, PieceModel)

    def encode(self, docs: DataFrame, drop: Sequence[str] = ()) -> DataFrame:
        """Add ``ids`` and ``n_pieces`` for each ``text``, and drop the columns listed in ``drop``.

        A null or empty text has no pieces. ``round_trip`` is true if the ids decode to exactly the
        input text. It is false if normalization changed the text, if the text contains U+2581 (the
        whitespace marker), or if a model without byte fallback encountered an unknown character.
        """
        cached_model = self._model

        def encode_chunk(texts: pa.Array) -> list:
            model = cached_model.get()
            ids = model.encode(texts)
            round_trip = [
                decoded == text
                for decoded, text in zip(model.decode(ids), to_python_list(texts))
            ]
            return [ids, ids.value_lengths(), round_trip]

        output_schema = "ids array<int>, n_pieces bigint, round_trip boolean"
        return with_computed_columns(
            docs, sanitized_text(), output_schema, encode_chunk, drop, chunk_bytes=2**20
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Replace the ``ids`` column with the decoded ``text``.

        A null list decodes to an empty string, control pieces are dropped, and null or out-of-range
        ids map to the unknown piece. Byte pieces that are not valid UTF-8 become U+FFFD.
        """
        cached_model = self._model
        ids = F.col("ids").cast("array<bigint>")
        return with_computed_columns(
            encoded_df,
            ids,
            "text string",
            lambda id_lists: [cached_model.get().decode(id_lists)],
            ["ids"],
        )
