"""Fingerprints of texts that keep every shingle hash below a fixed threshold.

The threshold is the same for all texts, so a sketch grows with its text, and
the sketches of two texts of very unequal length still show how much of the
shorter one is in the longer one. Below the threshold, the hashes of several texts'
shingles together are the union of their sketches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: One in so many shingles is kept.
SCALE = 8
_THRESHOLD = -(2**63) + 2**64 // SCALE


def sketch(text: Column) -> Column:
    """Sorted hashes of the kept five-word shingles of a text, as an array of bigint.

    Words are compared in lower case. A text of fewer than five words is one
    shingle. The smallest hash is always kept, so only a text that is NULL or
    has no words has an empty sketch.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")

    def keep(hashes: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.size(hashes) - (SHINGLE_WORDS - 1), F.lit(1)))
        shingles = F.transform(places, lambda i: F.xxhash64(F.slice(hashes, i, SHINGLE_WORDS)))
        # The one-element arrays bind a value that is read many times, so it is computed once.
        return F.transform(
            F.array(shingles),
            lambda s: F.array_sort(F.array_union(F.filter(s, lambda h: h < F.lit(_THRESHOLD)), F.array(F.array_min(s)))),
        )[0]

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.transform(F.array(hashes), lambda h: F.when(F.size(h) == 0, F.array().cast("array<bigint>")).otherwise(keep(h)))[0]


def fingerprint(kept: Column) -> Column:
    """A sketch as text."""
    return F.array_join(F.transform(kept, lambda h: F.hex(h)), " ")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts from their sketches; two empty ones are alike."""
    joined = F.size(F.array_union(a, b))
    return F.when(joined == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / joined)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second one holds.

    NULL when none of the first text's hashes is below the threshold. The smallest hash, which is kept
    at any height, doesn't count, as a longer text keeps another one.
    """
    own = F.filter(a, lambda h: h < F.lit(_THRESHOLD))
    return F.when(F.size(own) > 0, F.size(F.array_intersect(own, b)) / F.size(own))
