"""Mixing documents so that domain token totals meet target weights.

A document belongs to a domain softly.  Counts over all rows that name a
source form a classifier (naive Bayes over language, length and layout); a
named source is trusted only in part, and a missing one is inferred.  Each
document then gets a rate, how often it should be seen, by projected-gradient
least squares on expected token totals.  Documents with equal features share
posterior and rate, so all steps run on a table of distinct feature profiles.
"""

from __future__ import annotations

import math
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import table, written

SOURCE_TRUST = 0.95
TEMPERATURE = 0.5
STEPS = 1_000
TOLERANCE = 1e-4
STILL = 1e-6
STORED_STEPS = 5
FEATURES = ("lang", "size", "layout", "wording")
# More domains or profiles than this would not fit the driver or a broadcast.
MAX_DOMAINS = 2_000
BROADCAST_PROFILES = 100_000


def _bin(value: Column) -> Column:
    return F.floor(F.log2(value + F.lit(1.0))).cast("int")


def _profiled(docs: DataFrame) -> DataFrame:
    """``docs`` as ``_row`` with its token count and feature profile."""
    text = F.coalesce("text", F.lit(""))
    counted = docs.select(F.struct(*docs.columns).alias("_row"), "source", "lang",
                          F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("n_tokens"),
                          F.length(text).alias("chars"), F.regexp_count(text, F.lit("\n")).alias("breaks"))
    return counted.select("_row", "n_tokens", F.struct(
        "source", "lang", _bin(F.col("chars")).alias("size"), _bin(F.col("breaks")).alias("layout"),
        F.least(F.round(F.col("chars") / F.greatest("n_tokens", F.lit(1))), F.lit(20)).cast("int").alias("wording")).alias("profile"))


def _vector(values: list[float]) -> Column:
    return F.expr(f"array({','.join(f'{float(v)!r}D' for v in values)})")


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def domain_posteriors(profiles: DataFrame, domains: list[str], trust: float) -> DataFrame:
    """``profiles`` with ``posterior``, the probability of each of ``domains`` in order."""
    features = F.array(*(F.concat_ws("=", F.lit(f), F.coalesce(F.col(f"profile.{f}").cast("string"), F.lit("?"))) for f in FEATURES))
    each = profiles.select("profile", "n_docs", F.explode(features).alias("feature"))
    known = each.where("profile.source is not null")
    sizes = {r["source"]: r["n"] for r in profiles.where("profile.source is not null")
             .groupBy(F.col("profile.source").alias("source")).agg(F.sum("n_docs").alias("n")).collect()}
    names = F.array(*map(F.lit, domains))
    per_domain = _vector([sizes[d] for d in domains])
    likely = (known.groupBy("feature", F.col("profile.source").alias("source")).agg(F.sum("n_docs").alias("n"))
              .groupBy("feature").agg(F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("seen"))
              .select("feature", F.zip_with(F.transform(names, lambda d: F.coalesce(F.element_at("seen", d), F.lit(0))), per_domain,
                                            lambda n, total: F.log((n + 1.0) / (total + 100.0))).alias("logs")))
    start = F.transform(per_domain, lambda total: F.log(total))
    summed = (each.join(likely, "feature", "left").groupBy("profile")
              .agg(F.aggregate(F.collect_list("logs"), start, lambda s, x: F.zip_with(s, x, lambda a, b: a + b)).alias("logs")))
    peak = summed.select("profile", F.transform("logs", lambda x: F.exp(x - F.array_max("logs"))).alias("odds"))
    inferred = F.transform("odds", lambda x: x / _dot(F.col("odds"), F.array_repeat(F.lit(1.0), len(domains))))
    share = F.when(F.col("profile.source").isNull(), 0.0).otherwise(trust)
    return (profiles.join(peak, "profile")
            .withColumn("posterior", F.zip_with(names, inferred, lambda d, p: (1 - share) * p
                                                + share * F.coalesce((d == F.col("profile.source")).cast("double"), F.lit(0.0)))))


def fit_rates(profiles: DataFrame, targets: list[float], steps: int = STEPS) -> DataFrame:
    """``profile`` and ``rate`` >= 0 so that expected token totals come closest to ``targets``.

    Each domain's gap is measured against the domain's own tokens, so small
    domains are met as closely, and as soon, as large ones, and no step size
    has to be tuned.  Steps build up momentum, which starts anew when the gaps
    grow.  The fit ends when every total is within ``TOLERANCE`` of its own
    target or, where that cannot be met, no longer moves; it warns if ``steps``
    run out before.  The driver holds one number per domain and step.
    """
    def totals(rate: Column) -> list[float]:
        # The mass is set below the generator, so once a profile and not once a domain.
        rows = (profiles.select("posterior", (rate * F.col("n_tokens")).alias("mass"))
                .select(F.posexplode("posterior").alias("at", "p"), "mass").groupBy("at").agg(F.sum(F.col("p") * F.col("mass")).alias("total")).collect())
        found = {r["at"]: r["total"] for r in rows}
        return [found.get(i, 0.0) for i in range(len(targets))]

    def step(state: Column, now: Column) -> Column:
        ahead = state["rate"] + now["momentum"] * (state["rate"] - state["before"])
        rate = F.greatest(ahead - _dot(F.col("posterior"), now["gap"]), F.lit(0.0))
        return F.struct(rate.alias("rate"), state["rate"].alias("before"))

    def settled(now: float, last: float, target: float, all_tokens: float) -> bool:
        return abs(now - target) <= TOLERANCE * target or abs(now - last) <= STILL * (target or all_tokens)

    whole = totals(F.lit(1.0))
    profiles = profiles.withColumn("state", F.struct(F.lit(1.0).alias("rate"), F.lit(1.0).alias("before")))
    state, passed, reached, before = F.col("state"), [], whole, whole
    pace, momentum, loss = 1.0, 0.0, math.inf
    for done in range(1, steps + 1):
        gap = [(a + momentum * (a - b) - t) / w if w else 0.0 for a, b, t, w in zip(reached, before, targets, whole)]
        passed.append(F.struct(_vector(gap).alias("gap"), F.lit(momentum).alias("momentum")))
        state = F.aggregate(F.array(*passed), F.col("state"), step)
        if done % STORED_STEPS == 0:  # else each step would repeat all before it
            profiles = written(profiles.withColumn("state", state), "mixing-state")
            state, passed = F.col("state"), []
        before, reached = reached, totals(state["rate"])
        if all(map(settled, reached, before, targets, whole)):
            break
        last, loss = loss, sum((a - t) ** 2 / w for a, t, w in zip(reached, targets, whole) if w)
        pace = 1.0 if loss > last else pace
        following = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        pace, momentum = following, (pace - 1) / following
    else:
        warnings.warn(f"token totals still moved after {steps} steps; some domains may miss their targets", stacklevel=2)
    return profiles.select("profile", state["rate"].alias("rate"))


def mix(docs: DataFrame, targets: dict[str, float] | None = None, trust: float = SOURCE_TRUST,
        temperature: float = TEMPERATURE, steps: int = STEPS) -> DataFrame:
    """``docs`` with ``n_tokens``, ``rate`` and ``copies``, how often to repeat each.

    ``targets`` weighs sources; those it leaves out weigh nothing, and names
    that no document has, or only ones without a token, are ignored.  By default a source weighs its tokens
    to the power ``temperature``.  The corpus keeps its expected number of
    tokens.  ``copies`` rounds ``rate`` up or down by a hash of ``doc_id``, so
    that totals hold on average and a rerun draws the same.  A null text has no
    tokens.  If no document names a source, or no target weighs anything,
    every rate is 1.  Columns of ``docs`` with the new names are replaced.
    """
    docs = docs.drop("n_tokens", "rate", "copies")
    profiled = _profiled(docs)
    profiles = written(profiled.groupBy("profile").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("n_tokens").alias("n_tokens")),
                       "mixing-profiles")
    found = (profiles.where("profile.source is not null").groupBy(F.col("profile.source").alias("source"))
             .agg(F.sum("n_tokens").alias("n")).orderBy("source").limit(MAX_DOMAINS + 1).collect())
    if len(found) > MAX_DOMAINS:
        raise ValueError(f"more than {MAX_DOMAINS} sources; group them into domains first")
    sizes = {r["source"]: r["n"] for r in found}
    weights = [0.0 if not n else targets.get(s, 0.0) if targets is not None else n ** temperature for s, n in sizes.items()]
    if sum(weights):
        tokens = profiles.agg(F.sum("n_tokens")).first()[0]
        posteriors = written(domain_posteriors(profiles, list(sizes), trust), "mixing-posteriors")
        rates = written(fit_rates(posteriors, [tokens * w / sum(weights) for w in weights], steps), "mixing-rates")
    else:
        rates = profiles.select("profile", F.lit(1.0).alias("rate"))
    if rates.count() <= BROADCAST_PROFILES:
        rates = F.broadcast(rates)
    draw = F.pmod(F.xxhash64(F.col("_row.doc_id"), F.lit("mixing")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (profiled.join(rates, "profile")
            .select("_row.*", "n_tokens", "rate", (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")).alias("copies")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate and copies of every document under tempered source weights."""
    return mix(table(spark, tables_dir, "documents")).select("doc_id", "source", "n_tokens", "rate", "copies")
