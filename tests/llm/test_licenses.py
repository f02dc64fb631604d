"""Licence texts in documents against a search for every licence at every word."""

import random

from fieldscope.llm.license_scan import CONTAINED, scan_licenses
from fieldscope.llm.license_texts import NOTICES

DOCS = "doc_id bigint, text string, licenses string"


def shingles(words):
    return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] if words else []


def contained(text, notice):
    """The largest share of a licence's shingles in any stretch of one and a quarter times its length."""
    own, seen = set(shingles(notice.lower().split())), shingles(text.lower().split())
    reach = len(own) + max(1, len(own) // 4)
    return max((len(own & set(seen[i : i + reach])) / len(own) for i in range(len(seen))), default=0)


def scan(spark, texts):
    # The third column clashes with the result's name.
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    return {r.doc_id: r.licenses for r in scan_licenses(rows).collect()}


def test_each_licence_text_is_found_by_its_own_name(spark):
    rng = random.Random(2)
    names = list(NOTICES)

    def filler():
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(300)))

    # One word in forty is changed, as in an edited copy.
    edited = {n: " ".join("changed" if i % 40 == 39 else w for i, w in enumerate(NOTICES[n].split())) for n in names}
    texts = [f"{filler()} {NOTICES[n]} {filler()}" for n in names] + [f"{filler()} {edited[n]}" for n in names]
    found = scan(spark, texts)
    for i, name in enumerate(names * 2):
        assert [x.name for x in found[i]] == [name.partition("#")[0]], (i, name, found[i])


def test_all_places_equal_a_full_search(spark):
    rng = random.Random(3)
    names = ["MIT", "ISC", "Zlib", "GPL-2.0-or-later", "CC-BY-4.0"]
    texts = []
    for _ in range(60):
        name = rng.choice(names)
        words = NOTICES[name].split()
        cut = rng.randrange(len(words) // 2)
        texts.append(" ".join([*(f"a{i}" for i in range(rng.randrange(50))), *words[cut:], *(f"b{i}" for i in range(rng.randrange(50)))]))
    for i, hits in scan(spark, texts).items():
        possible = {n.partition("#")[0] for n in NOTICES if contained(texts[i], NOTICES[n]) >= CONTAINED}
        assert {h.name for h in hits} <= possible and bool(hits) == bool(possible), (hits, possible)


def test_odd_texts(spark):
    mit, short = NOTICES["MIT"], "Released under the MIT License."
    texts = [None, "", " ", "MIT", mit + mit, (short + "\n") * 3000, f"{mit} {NOTICES['BSD-2-Clause']} {short}", mit, mit]
    found = scan(spark, texts)
    assert [len(found[i]) for i in range(len(texts))] == [0, 0, 0, 0, 2, 3000, 3, 1, 1]
    assert [h.name for h in found[6]] == ["MIT", "BSD-2-Clause", "MIT"]
    assert (found[7][0].first_word, found[7][0].n_words, found[7][0].contained) == (0, len(mit.split()), 1.0)
