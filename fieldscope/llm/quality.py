"""Quality classifier: how surprising a document is to a model of trusted text.

Documents that are labelled good and not toxic are trusted. A character model is
trained on half of them. The other half, new to the model as most documents are,
shows how surprising good text is: a document is rejected when its log loss per
character is above that of nearly all of these in its language.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscope.llm import kneser_ney
from fieldscope.llm.batches import hold_few_texts
from fieldscope.llm.joins import join_usually_small
from fieldscope.sources.sinks import materialize

#: Share of a language's trusted documents that are kept.
TRUSTED_KEPT = 0.998
#: Characters of average text added to every document, so that a few odd characters decide nothing in short ones.
_PRIOR_CHARACTERS = 50


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document and say whether it is rejected.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic`` (0 or 1) for some of them. Returns ``doc_id``,
    ``lang``, ``perplexity`` (per character), ``limit`` and ``rejected``, one row
    per input row.

    Counts and limits use every trusted document. A language without
    any, or a NULL one, gets the limit of all languages together. A NULL or empty
    text scores as average and is kept. Without labels nothing is rejected.
    """
    hold_few_texts(docs.sparkSession)
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()
    taught = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    model = kneser_ney.train(join_usually_small(docs.select("doc_id", "text"), good.where(taught), ["doc_id"], "left_semi"))
    scored = materialize(kneser_ney.log_loss(docs.select("doc_id", "lang", "text"), model))
    trusted = scored.join(good.where(~taught), "doc_id", "left_semi")
    average = F.coalesce(trusted.agg(F.try_divide(F.sum("loss"), F.sum("size"))).scalar(), F.lit(0.0))
    rate = (F.col("loss") + _PRIOR_CHARACTERS * F.col("average")) / (F.col("size") + _PRIOR_CHARACTERS)
    language = F.coalesce("lang", F.lit(""))
    limit = F.percentile_approx("rate", F.lit(TRUSTED_KEPT), F.lit(100_000))
    rated_trusted = trusted.withColumn("average", average).select(language.alias("language"), rate.alias("rate"))
    limits = rated_trusted.groupBy("language").agg(limit.alias("own_limit"))
    rated = scored.withColumn("average", average).select("doc_id", "lang", language.alias("language"), rate.alias("rate"))
    judged = join_usually_small(rated, limits, ["language"], "left").withColumn(
        "limit", F.coalesce("own_limit", rated_trusted.agg(limit).scalar())
    )
    return judged.select(
        "doc_id",
        "lang",
        F.exp("rate").alias("perplexity"),
        F.exp("limit").alias("limit"),
        F.coalesce(F.col("rate") > F.col("limit"), F.lit(False)).alias("rejected"),
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not rejected, with all their columns; rows without a ``doc_id`` stay."""
    rejected = judge_quality(docs, labels).where("rejected AND doc_id IS NOT NULL").select("doc_id").distinct()
    return join_usually_small(docs, rejected, ["doc_id"], "left_anti")
