"""Personal data in texts: spans of addresses, card numbers, phone numbers and secrets.

Regular expressions propose spans, checksums and value ranges confirm them,
and words that stand shortly before a span raise its score.  Everything runs
in Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.shared import read_table, text_or_empty

_MARK = "\u0001"
_SPAN = "struct<kind:string,start:int,end:int,score:double>"
CONTEXT_CHARS = 40
ACCEPTED = 0.5


def digits_of(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the digits' Luhn sum, doubling every second one from the right, is a multiple of ten."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an international account number leaves 1 when divided by 97, its first four characters moved last."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    values = F.transform(F.filter(F.split(moved, ""), lambda c: c != ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(values, F.lit(0), lambda a, v: (a * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what proposes a span, what confirms it, and how context changes its score."""

    name: str
    pattern: str
    hint: str  # texts without a match of this short pattern are passed over
    valid: Callable[[Column], Column]
    score: float
    context: str


# Length of an international account number in each country that has them.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}+" for length, countries in IBAN_COUNTRIES.items())

# Possessive repetition and a look at the character before keep long runs of
# letters or digits linear without changing what is found.
BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda found: F.lit(True), 0.9, "mail|contact|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]",
         lambda found: ~found.rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])"), 0.7, "address|server|host|ip"),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])", r"[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]",
         lambda found: luhn(digits_of(found)), 0.8, "card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]",
         lambda found: F.length(digits_of(found)).between(8, 15), 0.8, "phone|call|tel|fax|mobile"),
)
MORE_KINDS = (
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}",
         mod_97, 0.9, "iban|account|konto|compte|cuenta"),
    Kind("secret", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{16,}+(?![A-Za-z0-9_-])", "[=:]",
         lambda found: found.rlike("[0-9].*[0-9].*[0-9]") & found.rlike("[A-Za-z]"), 0.2, r"(?:password|passwd|secret|token|api.?key)\s*[=:]\s*[\"']?$"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]",
         lambda found: ~found.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, "ssn|social security"),
)


def spans_of(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind, by start; code points from 0, end exclusive.

    A mark is set around every match, and the parts' lengths give positions.
    """
    clean = F.replace(text, F.lit(_MARK), F.lit("\u0002"))  # another character that no pattern takes
    parts = F.split(F.regexp_replace(clean, kind.pattern, f"{_MARK}$0{_MARK}"), _MARK, -1)
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"),
                     F.array().cast("array<struct<start:int,end:int,found:string>>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        span = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("found"))
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"),
                        F.when(state["inside"] & kind.valid(part), F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def scored(span: Column) -> Column:
        first = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.lower(F.substr(text, first + 1, span["start"] - first))
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        (F.lit(kind.score) + F.when(before.rlike(kind.context), 0.4).otherwise(0.0)).alias("score"))

    spans = F.transform(F.aggregate(parts, start, step, lambda state: state["spans"]), scored)
    return F.when(text.rlike(kind.hint), spans.cast(f"array<{_SPAN}>")).otherwise(F.array().cast(f"array<{_SPAN}>"))


def find_spans(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with a column of spans for each kind, named ``<kind>_spans``.

    A null or empty text has no spans.  The base kinds keep every confirmed
    span; the others need a score of at least 0.5.  Columns of these names
    that the table already has are replaced.
    """
    content = text_or_empty(text)
    columns = {f"{kind.name}_spans": spans_of(content, kind) for kind in BASE_KINDS}
    columns |= {f"{kind.name}_spans": F.filter(spans_of(content, kind), lambda span: span["score"] >= ACCEPTED) for kind in MORE_KINDS}
    return documents.withColumns(columns)


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_report(documents: DataFrame) -> DataFrame:
    """Counts and places of personal data in each row of ``documents``.

    Repeated rows and null ids give a row each.
    """
    found = find_spans(documents.select(F.col("doc_id").cast("long"), "text"))
    base = F.concat(*(f"{kind.name}_spans" for kind in BASE_KINDS))
    every = F.concat(*(f"{kind.name}_spans" for kind in BASE_KINDS + MORE_KINDS))
    return found.select("doc_id", *(F.size(f"{kind.name}_spans").cast("long").alias(f"n_{kind.name}") for kind in BASE_KINDS),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(every).alias("spans"))


def redact(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with each span replaced by its kind in brackets; overlapping spans become one.

    A null text stays null; all columns and rows stay.
    """
    kinds = BASE_KINDS + MORE_KINDS
    names = [f"{kind.name}_spans" for kind in kinds]
    spans = F.array_sort(F.transform(F.concat(*names), lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        between = F.substr(F.col(text), state["at"] + 1, span["start"] - state["at"])
        label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(between, label))).otherwise(state["parts"]).alias("parts"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substr(F.col(text), state["at"] + 1, F.length(F.col(text))))

    found = find_spans(documents, text).withColumn("_spans", spans)
    replaced = F.when(F.size("_spans") > 0, F.aggregate("_spans", start, step, finish)).otherwise(F.col(text))
    kept = [F.col(f"`{c}`") for c in documents.columns if c != text]
    return found.select(*kept, replaced.alias(text)).select([F.col(f"`{c}`") for c in documents.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, to review before texts are published or trained on."""
    return span_report(read_table(spark, data_dir, "documents"))
