"""Personal data in texts: proposed by patterns, confirmed by checksums, scored by context.

Patterns use possessive quantifiers and start only where a run of their
characters starts, so that they take linear time on long runs too. Only
built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters on either side of a match that are searched for context words.
CONTEXT = 40
#: Score from which a match of a kind that needs evidence is taken up.
ACCEPTED = 0.5
#: Matches whose lengths are added up together.
_RUN = 256


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod_97(match: Column) -> Column:
    """Whether an account number's check digits are right: letters count 10 to 35, the first four characters go last."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    rest = F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(
        c.rlike("[0-9]"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97)
    return rest == 1


#: Countries by the length of their account numbers.
_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
_ACCOUNT = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in _COUNTRIES.items())


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``valid`` must hold of a match. The match then scores ``score``, and 0.4
    more if one of the ``near`` words stands by it. If ``taken`` is given, the
    pattern looks ahead at the match, its first group, and takes up only so many
    characters of it, so that the next match may start inside.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    near: str
    taken: int | None = None

    def length_taken(self, match: Column) -> Column:
        return F.length(match) if self.taken is None else F.lit(self.taken)


_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)"

#: In the order in which spans with the same start are listed.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.6, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"), 0.5, "ip|address|host|server"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++",
         lambda m: F.length(_digits(m)).between(14, 19) & F.call_function("luhn_check", _digits(m)), 0.6, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(10, 15), 0.5, "phone|call|tel|mobile|fax"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{_ACCOUNT})(?![A-Za-z0-9])))[A-Z0-9]{{4}}",
         _mod_97, 0.6, "iban|account|bank", taken=4),
    Kind("secret", r"(?<![A-Za-z0-9])[0-9a-f]{32,128}+(?![A-Za-z0-9])",
         lambda m: m.rlike("[0-9]") & m.rlike("[a-f]"), 0.2, "token|key|secret|password|auth"),
)
SPAN = "struct<start: long, kind_no: int, end: long, kind: string, score: double>"


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, n: total + n)


def _spans(kind: Kind) -> Column:
    """Spans of the matches in ``found``, which stand between the texts in ``between``.

    A match starts after all texts and matches before it. Their lengths are
    added up by runs, so that a text full of matches takes little more time for
    each of them than others do.
    """
    steps, runs = F.col(f"{kind.name}.steps"), F.col(f"{kind.name}.runs")
    between = F.col(f"{kind.name}.between")

    def place(match: Column, at: Column) -> Column:
        run = F.floor(at / _RUN).cast("int")
        before = _sum(F.slice(runs, 1, run)) + _sum(F.slice(steps, run * _RUN + 1, at - run * _RUN))
        return F.struct((before + F.length(between[at])).alias("start"), match.alias("match"), F.lower(F.concat_ws(
            " ", F.right(between[at], F.lit(CONTEXT)),
            F.substr(between[at + 1], F.length(match) - kind.length_taken(match) + 1, F.lit(CONTEXT)))).alias("context"))

    def score(m: Column) -> Column:
        return F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), (m["start"] + F.length(m["match"])).alias("end"),
            F.lit(kind.name).alias("kind"), (F.lit(kind.score) + F.when(m["context"].rlike(kind.near), 0.4).otherwise(0.0)).alias("score"))

    placed = F.filter(F.transform(f"{kind.name}.found", place), lambda m: kind.valid(m["match"]))
    return F.filter(F.transform(placed, score), lambda s: s["score"] >= ACCEPTED).cast(f"array<{SPAN}>")


def _lengths(kind: Kind) -> Column:
    """The matches of a kind with the lengths up to the end of each, also added up by runs."""
    found, between = F.col(f"{kind.name}.found"), F.col(f"{kind.name}.between")
    steps = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, b: (kind.length_taken(m) + F.length(b)).cast("long"))
    return F.struct(found.alias("found"), between.alias("between"), steps.alias("steps"))


def _runs(kind: Kind) -> Column:
    steps = F.col(f"{kind.name}.steps")
    starts = F.sequence(F.lit(1), F.greatest(F.size(steps), F.lit(1)), F.lit(_RUN))
    return F.col(kind.name).withField("runs", F.transform(starts, lambda at: _sum(F.slice(steps, at, _RUN))))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in the whole texts of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``spans``, an array of ``SPAN`` by start and then in
    the order of ``KINDS``, for every row, with an empty array where nothing is
    found or the text is null. Starts and ends are counted in code points. Spans
    of one kind never overlap, save for account numbers that can be read from
    two starts; those of two kinds may. Other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("digits", F.col("text").rlike("[0-9]"))
    nothing = F.array().cast("array<string>")
    can_match = {"email": F.col("text").contains("@"), "phone": F.col("text").contains("+")}
    rows = rows.select("doc_id", "text", *[F.when(
        can_match.get(k.name, F.col("digits")), F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0 if k.taken is None else 1))).otherwise(nothing).alias(k.name) for k in KINDS])
    rows = rows.select("doc_id", *[F.struct(F.col(k.name).alias("found"), F.when(
        F.size(k.name) > 0, F.split("text", k.pattern, -1)).otherwise(nothing).alias("between")).alias(k.name) for k in KINDS])
    rows = rows.select("doc_id", *[_lengths(k).alias(k.name) for k in KINDS])
    rows = rows.select("doc_id", *[_runs(k).alias(k.name) for k in KINDS])
    return rows.select("doc_id", F.sort_array(F.concat(*[_spans(k) for k in KINDS])).alias("spans"))


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Count and list the personal data of each document.

    Returns ``doc_id``, the number of spans ``n_email``, ``n_ip``, ``n_card``
    and ``n_phone``, ``base_sha256`` (of those four kinds' spans, each written
    ``kind:start:end``, joined by commas), ``spans`` (all spans, written
    likewise) and ``likely``, the number of spans with a context word.
    """
    base = ("email", "ip", "card", "phone")
    write = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda test: F.size(F.filter("spans", test)).cast("long")
    of_kind = lambda kind: lambda s: s["kind"] == kind
    return find_personal_data(docs).select(
        "doc_id", *[count(of_kind(k)).alias(f"n_{k}") for k in base],
        F.sha2(write(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        write("spans").alias("spans"), count(lambda s: s["score"] >= 0.85).alias("likely"))
