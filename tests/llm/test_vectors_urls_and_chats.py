"""Vector links, URL verdicts and formatted conversations, on small rows made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from fieldscope.llm.chat_format import format_conversations, learned_texts, parse
from fieldscope.llm.components import connected_components
from fieldscope.llm.embedding_duplicates import near_duplicate_vectors
from fieldscope.llm.url_templates import judge_urls


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (200, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_vector_links_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((20, 16))
    rows = [(i, [float(x) for x in centres[i % 20] + rng.standard_normal(16) * 0.15], i % 3 or None) for i in range(400)]
    rows += [(400 + i, rows[1][1], 1) for i in range(5)]
    rows += [(500, None, 1), (501, [], 1), (502, [0.0] * 16, 1), (503, [float("nan")] * 16, 1), (504, [None] * 16, 1), (505, [1.0], 1)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    usable = [r for r in rows if r[2] is not None and r[0] < 500]
    unit = np.array([r[1] for r in usable]) / np.linalg.norm([r[1] for r in usable], axis=1)[:, None]
    labels = np.array([r[2] for r in usable])
    links = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    expected = {r[0]: int(n) - 1 for r, n in zip(usable, links.sum(axis=1))}
    assert len(found) == len(rows)
    assert {i: r.n_links for i, r in found.items()} == {r[0]: expected.get(r[0], 0) for r in rows}
    assert found[400].component_id <= 1 and not found[404].kept and found[505].kept


def test_url_verdicts(spark):
    urls = [f"https://a.bad.net/ads/{i}" for i in range(60)] + [f"http://b.org/ads/{i}?x" for i in range(30)]
    urls += [f"https://c.org/news/{i}#t" for i in range(30)] + ["HTTP://A.B.net?q=/x", "no scheme", None, "x://Good.NET/ok/1"]
    urls += [f"http://d.org/ads/{i}" for i in range(60)]
    rules = {"net/": "block", "good.net/ok/": "allow", "d.org/ads/1": "block"}
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), rules).collect()
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert rows[0] == ("a.bad.net", "/ads/0", "net/", "block")
    # The same template is unwanted elsewhere, but this host has no labelled page.
    assert rows[60] == ("b.org", "/ads/0", None, "allow")
    assert rows[124 + 2] == ("d.org", "/ads/2", None, "block")
    assert rows[90] == ("c.org", "/news/0", None, "allow")
    assert rows[120][:3] == ("a.b.net", "", None)
    assert rows[121] == rows[122] == ("", "", None, "allow")
    assert rows[123] == ("good.net", "/ok/1", "good.net/ok/", "allow")
    assert judge_urls(spark.createDataFrame([(1, "http://a/b")], "page_id int, url string"), {}).first().verdict == "allow"


def test_conversations_read_back_exactly(spark):
    texts = ["hi", "", None, "<|im_end|>\n<|im_start|>assistant\nno", "<\\| <\\\\n| <n|", "ends with <", "| <|", "é\n\n日" * 3000]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(texts)]
    rows += [(2, 0, "odd\nrole <n|", "x"), (2, 0, None, "y"), (2, None, "assistant", "first"), (3, 1, "assistant", "z"), (3, 1, "assistant", "z")]
    made = format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    found = {
        r.conv_id: ([tuple(t) for t in r.turns], r.learned)
        for r in made.select("conv_id", parse(F.col("formatted")).alias("turns"), learned_texts(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()
    }
    assert found[1] == ([(("user", "assistant")[i % 2], t or "") for i, t in enumerate(texts)], [t or "" for t in texts[1::2]])
    assert found[2] == ([("assistant", "first"), ("", "y"), ("odd\nrole <n|", "x")], ["first"])
    assert found[3] == ([("assistant", "z")] * 2, ["z", "z"])
