"""Languages of web pages from all that speaks for them.

Bayes' rule brings together how likely the page's text is in each language, how
often pages of a language declare what this one declares in its markup and lie
under its address suffix, and how common the language is on its host. Hosts with
few pages lean on their domain, domains on the whole web. All of these are
counted over all pages, each page by the probabilities that its text alone gives.
"""

from __future__ import annotations

import html
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duneflow.llm.byte_pairs import PairModel, evidence, posterior
from duneflow.llm.storage import small_batches, stored

#: Byte pairs that a text counts for at most.
EVIDENCE = 60
#: Pages that the next wider level counts for in smoothing.
SMOOTHING = 5.0


#: Lower-cases A-Z and leaves all other characters and the length as they are.
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
#: How a tag or comment starts. A bare < is text.
_TAG = re.compile(r"<[A-Za-z/!?]")


def visible_text(page: str | None) -> str:
    """Text outside tags, comments, scripts and styles. What is opened and never closed runs to the end."""
    page, at, kept = page or "", 0, []
    low = page.translate(_LOWER)
    while found := _TAG.search(page, at):
        tag = found.start()
        kept.append(page[at:tag])
        closing = next((end for start, end in (("<!--", "-->"), ("<script", "</script"), ("<style", "</style")) if low.startswith(start, tag)), ">")
        end = low.find(closing, tag)
        if end >= 0 and closing.startswith("</"):
            end, closing = page.find(">", end), ">"
        if end < 0:
            return html.unescape(" ".join(kept))
        at = end + len(closing)
    return html.unescape(" ".join([*kept, page[at:]]))


def _read(pages: DataFrame, model: PairModel) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            logs = [evidence(visible_text(page.as_py()), model, EVIDENCE) for page in batch.column("html")]
            chances = [posterior(x + np.log(model.shares)) for x in logs]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("page_id", "host", "domain", "suffix", "declared")),
                 pa.array(logs, pa.list_(pa.float64())), pa.array(chances, pa.list_(pa.float64()))],
                names=["page_id", "host", "domain", "suffix", "declared", "logs", "chances"])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]{2,3})\b""", 1))
    return pages.select(F.col("page_id").cast("long"), "html", host.alias("host"), F.substring_index(host, ".", -2).alias("domain"),
                        F.substring_index(host, ".", -1).alias("suffix"), declared.alias("declared")).mapInArrow(
        run, "page_id long, host string, domain string, suffix string, declared string, logs array<double>, chances array<double>")


def identify_languages(pages: DataFrame, model: PairModel) -> DataFrame:
    """The language of each page of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``lang``, ``probability``, ``declared`` (what the
    markup says, or empty) and ``host``. Pages without text go by the other
    evidence, and missing addresses and declarations are values like others.
    All but ``page_id`` is null if the model knows no language.
    Other columns are ignored.
    """
    n = len(model.classes)
    if not n:
        # Without a labelled text no language has a name.
        return pages.select(F.col("page_id").cast("long"), F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"),
                            F.lit(None).cast("string").alias("declared"), F.lit(None).cast("string").alias("host"))
    each = lambda of: F.array(*[of(k) for k in range(n)])
    sums = lambda: each(lambda k: F.sum(F.col("chances")[k]))
    read = stored(_read(pages, model), "page-languages")
    known = read.agg(*[F.sum(F.col("chances")[k]) for k in range(n)]).first()
    known = np.array([x or 0.0 for x in known]) + 1
    overall = known / known.sum()
    total = lambda counts: F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)

    rows = read
    for level in ("declared", "suffix", "domain", "host"):
        rows = rows.join(read.groupBy(level).agg(sums().alias(f"{level}_counts")), level)

    def smoothed(level: str, wider: Column | None, k: int) -> Column:
        """Share of a language at a level, without the page itself."""
        counts = F.col(f"{level}_counts")
        return (F.greatest(counts[k] - F.col("chances")[k], F.lit(0.0)) + SMOOTHING * (F.lit(float(overall[k])) if wider is None else wider)) / (
            F.greatest(total(counts) - 1, F.lit(0.0)) + SMOOTHING)

    def weigh(k: int) -> Column:
        """Markup and suffix say how much likelier than usual the language is, the host how likely it is."""
        hosts = smoothed("host", smoothed("domain", None, k), k)
        usual = float(np.log(overall[k]))
        return F.col("logs")[k] + F.log(smoothed("declared", None, k)) + F.log(smoothed("suffix", None, k)) - 2 * usual + F.log(hosts)

    weighed = rows.select("page_id", "declared", "host", each(weigh).alias("weights"))
    best = F.array_position("weights", F.array_max("weights")).cast("int")
    return weighed.select(
        "page_id", F.element_at(F.array(*map(F.lit, model.classes)), best).alias("lang"),
        (1 / total(F.transform("weights", lambda w: F.exp(w - F.array_max("weights"))))).alias("probability"), "declared", "host")
