"""Quality rules whose cutoffs together keep the share of good documents they reject under a limit.

Three ratios mark junk: symbols to word characters, repeated lines to lines and
words in repeated three-word windows to words. In each stratum (language) one half
of the labelled documents proposes a cutoff for each ratio: that which rejects most
junk net of good documents. The other half is held out and tests the rules, first
one, then two, then all three together: an exact binomial test must show that
they reject at most MAX_FALSE_REJECTION of good documents between them. Rules
from the first failed test on are left out. The error rate is shared by the
strata (Bonferroni); tests in a fixed order that end at the first failure need no
further correction. All steps are DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from humus.llm.storage import write_and_read

MAX_FALSE_REJECTION = 0.02
ERROR_RATE = 0.05
STEPS = 200
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "lines": ("n_dup_lines", "n_lines"),
    "repeats": ("n_repeat_words", "n_words"),
}
_SPACE = r" \t\n\x0B\f\r"
_SPACE_LITERAL = " \t\n\x0b\f\r"


def with_measures(docs: DataFrame) -> DataFrame:
    """`docs` with n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words and base_failed.

    Null texts count as empty. Every step is a column of its own, so that no
    lambda computes an array again for each element.
    """
    text = F.coalesce("text", F.lit(""))
    inner = F.btrim(text, F.lit(_SPACE_LITERAL))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(_SPACE_LITERAL))) > 0)
    size = lambda name: F.size(name).cast("long")
    out = docs.withColumns({
        "_words": F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, f"[{_SPACE}]+")),
        "_lines": lines,
        "word_chars": F.length(F.translate(text, _SPACE_LITERAL, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
    }).withColumns({
        "_hashes": F.transform("_words", lambda x: F.xxhash64(x)),
        "n_words": size("_words"),
        "n_lines": size("_lines"),
        "n_dup_lines": size("_lines") - F.size(F.array_distinct("_lines")),
    }).withColumn(
        "_windows", F.transform(F.slice("_hashes", 1, F.greatest(F.size("_hashes") - 2, F.lit(0))),
                                lambda x, i: F.xxhash64(x, F.get("_hashes", i + 1), F.get("_hashes", i + 2))))
    pairs = F.array_sort(F.transform("_windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    out = out.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), pairs))
    twice = F.filter("_sorted", lambda x, i: x["hash"].eqNullSafe(F.get("_sorted", i + 1)["hash"])
                     | x["hash"].eqNullSafe(F.get("_sorted", i - 1)["hash"]))
    out = out.withColumn("_starts", F.array_sort(F.transform(twice, lambda x: x["at"])))
    covered = F.aggregate(
        F.transform("_starts", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1), x + 3) - x)),
        F.lit(0).cast("long"), lambda total, x: total + x)
    out = out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return out.withColumn("base_failed", failed).drop(
        "_words", "_lines", "_hashes", "_windows", "_sorted", "_starts")


def _step(rule: str) -> Column:
    """A rule's ratio as a whole number of steps; more than 1 counts as 1."""
    part, whole = RULES[rule]
    return F.least(F.lit(STEPS), F.floor(STEPS * F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)))).cast("int")


def binomial_log_tail(rejected: Column, total: Column, share: float) -> Column:
    """ln P(X <= rejected) for X ~ Binomial(total, share), exact; for rejected below the mean."""
    odds = (1 - share) / share
    ways = F.aggregate(F.sequence(F.lit(1), F.greatest(rejected, F.lit(1))), F.lit(0.0), lambda s, i: s + F.when(
        rejected > 0, F.ln((total - rejected + i) / i)).otherwise(0.0))
    terms = F.aggregate(
        F.sequence(F.lit(0), rejected), F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda s, i: F.struct((s["term"] * odds * (rejected - i) / (total - rejected + i + 1)).alias("term"),
                              (s["sum"] + s["term"]).alias("sum")), lambda s: s["sum"])
    return ways + rejected * F.log(F.lit(share)) + (total - rejected) * F.log(F.lit(1 - share)) + F.ln(terms)


def choose_cutoffs(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """(stratum, symbols, lines, repeats): the step from which a rule rejects; null where none is proven.

    Labels (doc_id, quality) are read in full; of repeated labels of one document the lowest holds.
    """
    good = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("good"))
    known = measured.where("NOT base_failed").join(good, "doc_id").select(
        "stratum", (F.col("good") > 0).alias("good"), F.struct(*[_step(r).alias(r) for r in RULES]).alias("steps"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1).alias("held_out"))
    proposed = _proposed_cutoffs(known.where("NOT held_out"))
    strata = measured.select("stratum").distinct().count()
    return _proven_cutoffs(known.where("held_out AND good"), proposed, math.log(ERROR_RATE / max(strata, 1)))


def _proposed_cutoffs(known: DataFrame) -> DataFrame:
    """The cutoff of each rule with the largest gain, among those that lose at most half of the rule's share of the limit."""
    steps = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"steps.{r}").alias("step")) for r in RULES]))
    seen = known.select("stratum", "good", steps.alias("x")).groupBy("stratum", "x.rule", "x.step").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("junk"))
    group = Window.partitionBy("stratum", "rule")
    above = group.orderBy(F.desc("step"))
    sums = seen.select("stratum", "rule", "step", F.sum("good").over(above).alias("lost"),
                       F.sum("junk").over(above).alias("caught"), F.sum("good").over(group).alias("total"))
    gain = F.struct((F.col("caught") - F.col("lost")).alias("gain"), "step")
    best = (sums.where(F.col("lost") * 2 * len(RULES) <= MAX_FALSE_REJECTION * F.col("total")).where("caught > lost AND step > 0")
            .groupBy("stratum", "rule").agg(F.max(gain).alias("best")))
    return best.groupBy("stratum").agg(*[F.max(F.when(F.col("rule") == r, F.col("best.step"))).alias(r) for r in RULES])


def _proven_cutoffs(good: DataFrame, proposed: DataFrame, limit: float) -> DataFrame:
    """`proposed` without the rules that good held-out documents don't prove harmless together with the rules before them."""
    rejected, lost = F.lit(False), []
    for rule in RULES:
        rejected = rejected | F.coalesce(F.col(f"steps.{rule}") >= F.col(rule), F.lit(False))
        lost.append(F.count_if(rejected).alias(f"lost_{rule}"))
    tests = good.join(proposed, "stratum").groupBy("stratum", *RULES).agg(F.count("*").alias("total"), *lost)
    proven, cutoffs = F.lit(True), []
    for rule in RULES:
        few = F.col(f"lost_{rule}") <= MAX_FALSE_REJECTION * F.col("total")
        tail = binomial_log_tail(F.col(f"lost_{rule}").cast("int"), F.col("total").cast("int"), MAX_FALSE_REJECTION)
        proven = proven & F.when(few, tail <= limit).otherwise(False)
        cutoffs.append(F.when(proven, F.col(rule)).alias(rule))
    return tests.select("stratum", *cutoffs)


def judged(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """`measured` with kept: base_failed is false and no rule of the stratum rejects the document."""
    rejected = F.lit(False)
    for rule in RULES:
        rejected = rejected | F.coalesce(_step(rule) >= F.col(f"_cut.{rule}"), F.lit(False))
    cuts = cutoffs.select("stratum", F.struct(*RULES).alias("_cut"))
    return measured.join(cuts, "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~rejected).drop("_cut")


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The measures and the verdict of every document.

    A stratum without enough labelled documents to prove a cutoff keeps all that
    pass the base rule; a null language is a stratum of its own.
    """
    measured = with_measures(docs.select(
        "doc_id", "text", F.xxhash64("text").alias("text_key"), F.coalesce("lang", F.lit("")).alias("stratum"))).drop("text")
    measured = write_and_read(measured, "quality-measures")
    cutoffs = write_and_read(choose_cutoffs(measured, labels), "quality-cutoffs")
    return judged(measured, cutoffs)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that the quality rules keep, with all their columns."""
    verdicts = document_quality(docs, labels).where("kept").select(
        F.col("doc_id").alias("_verdict_id"), F.col("text_key").alias("_verdict_key")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_verdict_id")) & (F.xxhash64("text") == F.col("_verdict_key"))
    return docs.join(verdicts, same, "left_semi")
