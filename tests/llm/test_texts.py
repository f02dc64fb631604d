"""Operators on document texts, against plain versions of what they compute. All texts are made up."""

import os

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldscope.llm.license_scan import scan_licenses
from fieldscope.llm.near_duplicates import _promising, near_duplicates, without_near_duplicates
from fieldscope.llm.quality import judge_quality, keep_good
from fieldscope.llm.source_mixing import mix_sources, source_weights
from fieldscope.llm.text_sketches import containment, likeness, sketch
from fieldscope.llm.token_counts import count_tokens
from fieldscope.llm.word_bpe import decode_ids, encode_texts

ODD = [
    None, "", " ", "  a   b  ", "\n\n x\t", "▁a▁ b▁", "<s> </s>", "<|endoftext|>a<|startoftext|> b", "é e\u0301 \u0301x",
    "日本語 テキスト", "ΟΔΟΣ. A.,b c.,", "a\x1cb \x1c c\xa0d", "don't 'VE 12a", "w" * 30_000, "one two " * 20_000,
]
DOCS = "doc_id bigint, text string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    found = count_tokens(spark.createDataFrame(list(enumerate(ODD)), DOCS), tokenizer("piece_bpe_32k.model")).collect()
    assert [r.n_tokens for r in found] == [len(model.encode(t or "")) for t in ODD]


def test_encoding_equals_the_library_and_decodes(spark):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(ODD)), DOCS).withColumn("decoded", F.lit("clash"))
    found = decode_ids(encode_texts(docs, path), path).collect()
    for row, text in zip(found, ODD, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def _words(*numbers):
    return " ".join(f"w{n}" for n in numbers)


def test_near_duplicates_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    texts = [None, "", "One  two", "one two", "one three"]
    for base in range(12):
        start = [f"b{base}x{i}" for i in range(60)]
        for edits in (0, 0, 1, 2, 3, 6):
            words = list(start)
            for at in rng.choice(60, edits, replace=False):
                words[at] = f"new{rng.integers(10**9)}"
            texts.append(" ".join(words))

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("keys", F.lit(0))).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (i, len(s), label[i], label[i] == i) for i, s in enumerate(sets)
    }


@pytest.mark.parametrize("block", [12, 2000])
def test_near_duplicates_among_documents_of_one_template(spark, block):
    # Small blocks split these few documents as larger ones split thousands.
    # Any two documents are 0.70 alike by their template; each has one partner with which it is 0.77 alike.
    template, texts = [f"t{i}" for i in range(284)], []
    for pair in range(100):
        shared = [f"p{pair}x{i}" for i in range(16)]
        texts += [" ".join(template + shared + [f"d{pair}{side}x{i}" for i in range(44)]) for side in "ab"]
    one, other = ({tuple(t.split()[i : i + 5]) for i in range(340)} for t in texts[:2])
    assert 0.75 < len(one & other) / len(one | other) < 0.79
    # A chain of ever further edited copies is one group, though its ends differ.
    chain = [f"c{i}" for i in range(200)]
    for step in range(40):
        chain[5 * step : 5 * step + 5] = [f"c{step}new{i}" for i in range(5)]
        texts.append(" ".join(chain))
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS), region_block=block).collect()
    assert len(found) == len(texts)
    assert [r.doc_id for r in found if r.component_id != min(r.doc_id - r.doc_id % 2, 200)] == []


def test_signatures_are_compared_once(spark):
    docs = spark.createDataFrame([(1, [1, 2]), (2, [1, 2]), (3, [-1, -2])], "doc bigint, keys array<bigint>")
    pairs = _promising(spark.createDataFrame([(1, 2), (2, 3)], "a bigint, b bigint"), docs)
    assert [tuple(r) for r in pairs.collect()] == [(1, 2, 1.0)]
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_one_document_of_each_group_stays(spark):
    copy = _words(*range(40))
    rows = [(1, copy), (2, copy), (3, "x"), (3, "x"), (None, copy), (4, None)]
    kept = without_near_duplicates(spark.createDataFrame(rows, DOCS).withColumn("component_id", F.lit("clash")))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect() if r.text) == [(0, copy), (1, copy), (3, "x")]
    assert kept.columns == ["doc_id", "text", "component_id"]


def test_tables_without_rows(spark):
    docs = spark.createDataFrame([], DOCS + ", lang string, source string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    results = [near_duplicates(docs), without_near_duplicates(docs), judge_quality(docs, labels), scan_licenses(docs)]
    assert [r.count() for r in [*results, mix_sources(docs, max_repeats=4)]] == [0] * 5


def test_quality_on_unseen_text(spark):
    rng = np.random.default_rng(1)
    syllables = ["ba", "do", "mi", "tu", "re", "lan", "sor"]

    def good():
        return " ".join("".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(80))

    texts = [good() for _ in range(300)] + [good().upper() + "!!" for _ in range(20)] + ["ba " * 80] * 5 + [None, ""]
    rows = [(i, t, "xx" if i % 3 else None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS + ", lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(200)], "doc_id bigint, quality int, toxic int")
    rejected = {r.doc_id for r in judge_quality(docs, labels).where("rejected").collect()}
    assert rejected >= set(range(300, 325)) and len(rejected) <= 30 and not rejected & {325, 326}
    assert keep_good(docs, labels).count() == len(texts) - len(rejected)
    assert judge_quality(docs, labels.limit(0)).where("rejected").count() == 0


def test_licenses_are_found_within_long_texts(spark):
    notice = "Released under the MIT License."
    texts = [None, "", notice, _words(*range(5000)) + " " + notice + " " + _words(*range(9)), "the MIT License", f"{notice}\n{notice}"]
    found = {r.doc_id: [(x.name, x.first_word) for x in r.licenses] for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert found == {0: [], 1: [], 2: [("MIT", 0)], 3: [("MIT", 5000)], 4: [], 5: [("MIT", 0), ("MIT", 5)]}


def test_mixture_meets_its_weights(spark):
    sizes = {"a": 8000, "b": 2000, "c": 100, None: 500}
    rows = [(i, s, "w") for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    mixed = mix_sources(docs, max_repeats=3).groupBy("doc.source").agg(F.count("*").alias("n"), F.count_distinct("doc.doc_id").alias("ids"), F.max("reading").alias("top")).collect()
    found = {r.source: r.n / sizes[r.source] for r in mixed}
    exponent = 1 - np.log(3) / np.log(80)
    assert found == pytest.approx({s: (n / 8000) ** (exponent - 1) for s, n in sizes.items()}, rel=0.02)
    assert {r.source: r.ids for r in mixed} == sizes and max(r.top for r in mixed) == 2
    totals = spark.createDataFrame([("a", 900), ("b", 100)], "source_key string, tokens bigint")
    weights = [r.weight for r in source_weights(totals, entropy=0.6).collect()]
    assert -sum(w * np.log(w) for w in weights) == pytest.approx(0.6)


def test_sketches_estimate_overlap(spark):
    rows = [(_words(*range(8000)), _words(*range(4000))), (_words(*range(900)),) * 2, ("x", "y"), (None, " ")]
    a, b = sketch(F.col("a")), sketch(F.col("b"))
    found = spark.createDataFrame(rows, "a string, b string").select(likeness(a, b), containment(b, a)).collect()
    assert [tuple(r) for r in found[1:]] == [(1.0, 1.0), (0.0, None), (1.0, None)]
    assert found[0][0] == pytest.approx(0.5, abs=0.07) and found[0][1] > 0.99


def test_short_passages_are_contained_in_their_text(spark):
    words = [f"w{i}" for i in range(1400)]
    rows = [(" ".join(words[i : i + 7]), " ".join(words)) for i in range(0, 1400, 7)] + [("a b c d e f g h " * 9, " ".join(words))]
    found = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(containment(sketch(F.col("a")), sketch(F.col("b")))).collect()]
    assert set(found[:-1]) == {None, 1.0} and found[-1] in (None, 0.0)
