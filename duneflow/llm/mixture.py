"""Rates at which documents are repeated so that domains get target shares of the tokens.

A document belongs to every domain a little: a classifier trained on labelled
documents gives its probabilities. Its tokens count towards all domains
accordingly. Projected gradient steps on the squared distance of the domains'
expected totals from their targets find the rates. A step moves the rate of a
document by the errors of the domains it belongs to, and then back to the lowest
rate allowed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duneflow.llm.byte_pairs import PairModel, evidence, fit_pairs, posterior
from duneflow.llm.storage import small_batches, stored

#: Byte pairs that a text counts for at most: few, so that mixed texts keep mixed probabilities.
EVIDENCE = 8
#: Lowest rate of a document. At 1 every document stays and only repeats make the mix.
LEAST_RATE = 1.0
#: Steps at most, and the relative error of all targets at which they end.
STEPS, CLOSE = 40, 0.002
#: Documents whose probabilities agree to this are summed up together for the fit.
GRAIN = 0.01


def memberships(docs: DataFrame, model: PairModel) -> DataFrame:
    """``doc_id``, ``tokens`` (words of the whole text) and ``chances``, by domain in the order of the model."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            tokens, chances = [], []
            for text in batch.column("text"):
                text = text.as_py()
                tokens.append(len((text or "").split()))
                chances.append(posterior(evidence(text, model, EVIDENCE) + np.log(model.shares)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(tokens, pa.int64()), pa.array(chances, pa.list_(pa.float64()))],
                names=["doc_id", "tokens", "chances"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, tokens long, chances array<double>")


def fit_rates(members: DataFrame, targets: list[float]) -> Column:
    """The rate of a document as an expression of its ``chances``.

    ``targets`` are the domains' shares, in the order of ``chances``; they are
    scaled to sum to 1. The total is the least at which each domain can reach
    its target with no rate below ``LEAST_RATE``. Domains without tokens are
    left out, and a target of zero leaves a domain at the lowest rate.
    """
    n = len(targets)
    grains = [F.round(F.col("chances")[d] / GRAIN).cast("int").alias(f"g{d}") for d in range(n)]
    cells = stored(members.where("tokens > 0").groupBy(*grains).agg(
        F.sum("tokens").alias("tokens"), *[F.sum(F.col("tokens") * F.col("chances")[d]).alias(f"s{d}") for d in range(n)]).select(
        "tokens", F.array(*[F.col(f"s{d}") / F.col("tokens") for d in range(n)]).alias("chances")), "mixture-cells")

    def totals(rate: Column) -> np.ndarray:
        sums = cells.agg(*[F.sum(F.col("tokens") * rate * F.col("chances")[d]) for d in range(n)]).first()
        return np.array([x or 0.0 for x in sums])

    rate = F.lit(LEAST_RATE)
    have = totals(F.lit(1.0))
    shares = np.where(have > 0, np.maximum(targets, 0), 0.0)
    if not shares.any():
        return rate
    shares = shares / shares.sum()
    wanted = shares * (LEAST_RATE * have[shares > 0] / shares[shares > 0]).max()
    for _ in range(STEPS):
        errors = np.where(wanted > 0, (totals(rate) - wanted) / np.maximum(have, 1e-9), 0.0)
        if (np.abs(errors) * have <= CLOSE * np.maximum(wanted, 1e-9)).all():
            break
        step = sum((F.col("chances")[d] * float(e) for d, e in enumerate(errors)), F.lit(0.0))
        rate = F.greatest(F.lit(LEAST_RATE), rate - step)
    return rate


def mix(docs: DataFrame, label: str, targets: dict[str, float]) -> DataFrame:
    """Rates for ``docs`` (``doc_id``, ``text``), whose column ``label`` names the domain of some.

    Returns ``doc_id``, ``tokens``, ``domain`` (the likeliest), ``chance`` (its
    probability), ``rate`` and ``copies``, a whole number of copies that is the
    rate on average and depends on the id alone. Texts without words get the
    lowest rate, as they add nothing. A target for a domain that no text is
    labelled with is an error, unless there are no documents. Without targets
    and labels all rates are the lowest and domains null. Other columns are
    ignored.
    """
    model = fit_pairs(docs, label)
    unknown = sorted(name for name, share in targets.items() if share > 0 and name not in model.classes)
    if unknown and not docs.isEmpty():
        raise ValueError(f"no text is labelled with these domains, which have targets: {', '.join(unknown)}")
    if not model.classes:
        plain = docs.select(F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("tokens"), F.lit(None).cast("string").alias("domain"),
                            F.lit(None).cast("double").alias("chance"))
        return _copies(plain.withColumn("rate", F.lit(LEAST_RATE)))
    members = stored(memberships(docs, model), "memberships")
    rate = fit_rates(members, [targets.get(name, 0.0) for name in model.classes])
    best = F.array_position("chances", F.array_max("chances")).cast("int")
    return _copies(members.select(
        "doc_id", "tokens", F.element_at(F.array(*map(F.lit, model.classes)), best).alias("domain"), F.array_max("chances").alias("chance"),
        F.when(F.col("tokens") > 0, rate).otherwise(LEAST_RATE).alias("rate")))


def _copies(rated: DataFrame) -> DataFrame:
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("copies"), "doc_id"), 11) / F.lit(2.0**53)
    return rated.withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))
