"""The character model against a plain Kneser-Ney model that holds all counts in dictionaries. Texts are made up."""

from collections import Counter, defaultdict
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldscope.llm.kneser_ney import ORDER, log_loss, train


def plain_model(texts):
    """Function from an n-gram to its probability."""
    counts = {ORDER: Counter()}
    for text in texts:
        padded = "\x02" * (ORDER - 1) + (text or "")
        counts[ORDER].update(padded[i : i + ORDER] for i in range(len(text or "")))
    for length in range(ORDER - 1, 0, -1):
        counts[length] = Counter(gram[1:] for gram in counts[length + 1])
    discounts, totals, held = {}, defaultdict(int), defaultdict(float)
    for length, grams in counts.items():
        n = [sum(c == i for c in grams.values()) for i in range(5)]
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
        found = [i - (i + 1) * y * n[i + 1] / n[i] if n[i] else i * (1 - y) for i in (1, 2, 3)]
        discounts[length] = [min(max(d, 0.1 * i), 0.9 * i) for i, d in enumerate(found, 1)]
        for gram, c in grams.items():
            totals[length, gram[:-1]] += c
            held[length, gram[:-1]] += discounts[length][min(c, 3) - 1]

    def probability(gram):
        if not gram:
            return 2.0**-16
        place = len(gram), gram[:-1]
        if place not in totals:
            return probability(gram[1:])
        c = counts[len(gram)][gram]
        own = c - discounts[len(gram)][min(c, 3) - 1] if c else 0
        return (own + held[place] * probability(gram[1:])) / totals[place]

    return probability


@pytest.mark.parametrize("most_common", [0, 50, 1_000_000])
def test_loss_equals_a_plain_model(spark, most_common):
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(list("aabbcde é日"), 60)).replace("  ", " ") for _ in range(40)] + [None, "", "zz", "a\U0001f600b", "𝄞"]
    rows = [(None if i == 3 else i, t, 1) for i, t in enumerate(texts)] + [(7, texts[7], 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, gram int")
    probability = plain_model(texts[:20])
    model = train(docs.where("doc_id < 20 OR doc_id IS NULL").dropDuplicates(["text"]))
    found = log_loss(docs, model, most_common).collect()
    expected = []
    for at, text, _ in rows:
        padded = "\x02" * (ORDER - 1) + (text or "")
        expected.append((at or -1, len(text or ""), -sum(log(probability(padded[i : i + ORDER])) for i in range(len(text or "")))))
    assert np.allclose(sorted((r.doc_id or -1, r.size, r.loss) for r in found), sorted(expected), rtol=1e-9)


def test_a_model_without_texts(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id int, text string")
    found = {r.doc_id: (r.size, r.loss) for r in log_loss(docs, train(docs.limit(0))).collect()}
    assert found == {1: (2, pytest.approx(2 * 16 * log(2))), 2: (0, 0.0)}
    assert log_loss(docs.limit(0), train(docs)).select(F.count("*")).first()[0] == 0
