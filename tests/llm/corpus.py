"""Helpers for building small test corpora."""

import random

from pyspark.sql import functions as F

from tests.support import frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "doc_key",
        "digest",
        "place",
        "kept",
        "KEEP_ID",
        "score",
        "predicted",
        "spans",
        "ids",
    ),
    *(
        "node",
        "rank",
        "shard",
        "slot",
        "cell",
        "draw",
        "topic",
        "n_tokens",
        "probability",
        "whole",
    ),
    *(
        "labels",
        "vector",
        "key",
        "weight",
        "count",
        "_0",
        "_source",
        "_salt",
        "odd.name",
        "a`b",
    ),
)


def documents(spark, texts):
    """Build a documents DataFrame from texts (with IDs from 0) or ``(doc_id, text)`` tuples."""
    pairs = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    rows = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in pairs]
    return frame(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(seed, n_words, vocab_size=5000):
    """Generate seeded random text made of synthetic three-syllable words."""
    rng = random.Random(seed)
    syllables = [a + b for a in "bdklmnprst" for b in "aeiou"]
    word_ids = (rng.randrange(vocab_size) * 7919 for _ in range(n_words))
    return " ".join(
        "".join(syllables[n // 50**k % 50] for k in range(3)) for n in word_ids
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def find_connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    labels = {node: node for node in ids}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "a",
    "  two  blanks \n\n and lines\r\n",
    "Ünïcödé ÄÖÜ ß İ ﬁ ① 漢字かな 🙂👍🏽    \u0085 x́",
    "nul\x00 and \x1c controls \x7f",
    "<s> </s> <unk> <0x41> it's  <|endoftext|>\n\n<|endoftext|> we'll, he'd. 1,000.5!?",
    "x" * 20_000,
    generate_text("long", 30_000),
]
