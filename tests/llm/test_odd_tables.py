"""Tables without rows, repeated rows and extra columns named like results, for each text operator."""

import os

import pytest
from pyspark.sql import functions as F

from fieldscope.llm.chat_format import format_conversations
from fieldscope.llm.embedding_duplicates import near_duplicate_vectors
from fieldscope.llm.near_duplicates import near_duplicates
from fieldscope.llm.text_sketches import sketch
from fieldscope.llm.token_counts import count_tokens
from fieldscope.llm.url_templates import judge_urls
from fieldscope.llm.word_bpe import decode_ids, encode_texts


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_and_decoded(docs):
    path = tokenizer("word_bpe_49k.json")
    return decode_ids(encode_texts(docs, path), path)


VECTOR = [1.0, 2.0]
# Operator, columns, a row, and extra columns named like its results.
OPERATORS = {
    "tokens": (lambda df: count_tokens(df, tokenizer("piece_bpe_32k.model")), "doc_id bigint, text string", (1, "a few words"), ["n_tokens", "n_bytes"]),
    "encoding": (encoded_and_decoded, "doc_id bigint, text string", (1, "a few words"), ["token_ids", "decoded"]),
    "urls": (lambda df: judge_urls(df, {"net/": "block"}), "page_id bigint, url string", (1, "http://a.net/b"), ["host", "path", "rule", "verdict"]),
    "vectors": (near_duplicate_vectors, "vec_id bigint, embedding array<double>, label int", (1, VECTOR, 1), ["n_links", "component_id", "kept", "norm"]),
    "sketches": (lambda df: df.select("doc_id", sketch(F.col("text")).alias("sketch")), "doc_id bigint, text string", (1, "a few words"), ["sketch"]),
    "chats": (format_conversations, "conv_id bigint, turn int, role string, text string", (1, 0, "user", "hi"), ["formatted", "loss_spans", "n_turns"]),
    "duplicates": (near_duplicates, "doc_id bigint, text string", (1, "a few words"), ["n_shingles", "component_id", "kept", "a", "b"]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_tables(spark, name):
    run, schema, row, clashing = OPERATORS[name]
    one = spark.createDataFrame([row], schema)
    expected = run(one).collect()
    assert len(expected) == 1
    assert run(one.limit(0)).collect() == []
    wider = one.select("*", *[F.lit("extra").alias(c) for c in clashing])
    found = run(wider)
    assert len(found.columns) == len(set(found.columns))
    assert found.select(*run(one).columns).collect() == expected
    repeated = run(one.union(one)).collect()
    if name == "chats":
        # Two equal turns are two turns of one conversation.
        assert len(repeated) == 1
    elif name == "vectors":
        assert [(r.n_links, r.component_id, r.kept) for r in repeated] == [(1, 1, True)] * 2
    elif name == "urls":
        # The share that a template's verdict rests on changes with the number of pages.
        assert [r[:5] for r in repeated] == [r[:5] for r in expected * 2]
    else:
        assert repeated == expected * 2
