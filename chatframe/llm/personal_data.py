"""Personal data in texts, found with Spark's own functions only.

Regular expressions propose spans, validators confirm them (Luhn for cards,
mod-97 for bank accounts, ranges and digit counts for the rest), and words
nearby raise or lower a span's score. ``split`` with the same pattern gives
the text between the matches, and so the position of every match.

Positions count characters; ends are exclusive. Null texts count as empty and
have no spans. Each row is searched on its own; an empty table gives no rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Context words and the reach, in characters, before and after a span.
REACH = 40
DISTRACTING = r"(?i)\b(version|release|order|invoice|serial|isbn|example|sample)\b"


class Kind(NamedTuple):
    name: str
    sign: str  # a text without a match of this has no span of the kind
    pattern: str
    score: float  # without any context
    context: str  # words that make the kind likelier


# A run that cannot match is tried once, not from each of its characters: a
# match starts where the run does, or where the match before it ended. The
# possessive repeats keep Java from recursing on long runs.
KINDS = [
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, r"mail|contact|write"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, r"\b(ip|host|server|address|login)\b"),
    Kind("card", "[0-9]{2}|[0-9][ -][0-9]", r"[0-9](?:[ -]?[0-9])++", 0.8, r"card|visa|credit|payment|paid"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, r"phone|call|tel|mobile|fax|whatsapp"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", 0.9, r"iban|bank|account|transfer"),
    Kind("ssn", "[0-9]-[0-9]{2}-[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, r"ssn|social security|insurance"),
]
#: Kinds that their validator alone confirms; the others need a score of ``SURE``.
CONFIRMED = {"email", "ip", "card", "phone", "iban"}
SURE = 0.5
SPANS = "array<struct<start:int,end:int,score:double>>"
GROUP = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod97(value: Column) -> Column:
    """The remainder of a bank account number, letters read as 10 to 35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def add(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), add)


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        small = F.transform(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", ""))
        return F.forall(small, lambda part: (F.length(part) <= 3) & (F.when(F.length(part) <= 3, part.cast("int")).otherwise(999) <= 255))
    if kind == "card":
        number = _digits(value)
        return F.length(number).between(16, 19) & F.call_function("luhn_check", number)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    if kind == "iban":
        return _mod97(value) == 1
    return F.lit(True)


def _score(kind: Kind, before: Column, after: Column) -> Column:
    near = F.concat_ws(" | ", F.right(before, F.lit(REACH)), F.left(after, F.lit(REACH)))
    score = F.lit(kind.score) + F.when(near.rlike(f"(?i){kind.context}"), 0.3).otherwise(0.0)
    return F.least(F.lit(1.0), score - F.when(near.rlike(DISTRACTING), 0.3).otherwise(0.0))


def _sure(kind: Kind, value: Column, before: Column, after: Column) -> Column:
    valid = _valid(kind.name, value)
    return valid if kind.name in CONFIRMED else valid & (_score(kind, before, after) >= SURE)


def _gaps(kind: Kind, text: Column) -> Column:
    """The text around the matches; null when there can be none."""
    return F.when(text.rlike(kind.sign), F.split(text, kind.pattern, -1))


def _matches(kind: Kind, text: Column, gaps: Column) -> Column:
    return F.when(F.size(gaps) > 1, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)))


def _parts(kind: Kind, found: Column, gaps: Column) -> Column:
    """Each match's size, the gap before it, whether it is confirmed, and its score."""
    return F.transform(
        found,
        lambda value, i: F.struct(
            F.length(F.get(gaps, i)).alias("gap"),
            F.length(value).alias("size"),
            _sure(kind, value, F.get(gaps, i), F.get(gaps, i + 1)).alias("sure"),
            _score(kind, F.get(gaps, i), F.get(gaps, i + 1)).alias("score"),
        ),
    )


def _located(parts: Column) -> Column:
    """Confirmed matches with their positions and scores. Positions are summed
    in groups of ``GROUP`` matches, then over the groups, as each step copies the
    spans before it."""

    def place(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + part["size"]
        span = F.array(F.struct(start.alias("start"), end.alias("end"), part["score"].alias("score")))
        return F.struct(end.alias("at"), F.when(part["sure"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    def shift(done: Column, group: Column) -> Column:
        moved = F.transform(
            group["spans"], lambda s: F.struct((s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end"), s["score"].alias("score"))
        )
        return F.struct((done["at"] + group["at"]).alias("at"), F.concat(done["groups"], F.array(moved)).alias("groups"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    groups = F.transform(
        F.sequence(F.lit(0), F.floor(F.size(parts) / GROUP).cast("int")),
        lambda k: F.aggregate(F.slice(parts, k * GROUP + 1, GROUP), begin, place),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("groups"))
    located = F.aggregate(groups, start, shift, lambda done: F.flatten(done["groups"]))
    return F.when(parts.isNull(), F.array().cast(SPANS)).otherwise(located)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and, for each kind, its spans in order (``start``, ``end``, ``score``)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    cut = documents.select("doc_id", text.alias("text"), *[_gaps(k, text).alias(f"{k.name}_gaps") for k in KINDS])
    matched = cut.select(
        "doc_id",
        *[F.col(f"{k.name}_gaps") for k in KINDS],
        *[_matches(k, F.col("text"), F.col(f"{k.name}_gaps")).alias(f"{k.name}_found") for k in KINDS],
    )
    # Out of a generator, so that Spark computes the parts once, not again for every group.
    parts = F.struct(*[_parts(k, F.col(f"{k.name}_found"), F.col(f"{k.name}_gaps")).alias(f"{k.name}_parts") for k in KINDS])
    return matched.select("doc_id", F.inline(F.array(parts))).select("doc_id", *[_located(F.col(f"{k.name}_parts")).alias(k.name) for k in KINDS])


def span_text(kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans, by kind and then start, comma-joined."""

    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat(F.lit(f"{kind}:"), s["start"].cast("string"), F.lit(":"), s["end"].cast("string")))

    return F.array_join(F.concat(*[named(kind) for kind in kinds]), ",")


def _masked(kind: Kind, found: Column, gaps: Column) -> Column:
    """The text up to the last match, confirmed matches replaced."""

    def mask(value: Column, i: Column) -> Column:
        sure = _sure(kind, value, F.get(gaps, i), F.get(gaps, i + 1))
        return F.concat(F.get(gaps, i), F.when(sure, F.lit(f"<{kind.name}>")).otherwise(value))

    return F.array_join(F.transform(found, mask), "")


def redact(documents: DataFrame) -> DataFrame:
    """The documents with every confirmed span replaced by ``<kind>``, one kind
    after the other; null texts stay null and all columns are kept."""
    text, gaps, found = F.col("text"), F.col("gaps"), F.col("found")
    rest = documents.select("text", F.struct("*").alias("row"))
    for kind in [KINDS[0], KINDS[4], *KINDS[1:4], KINDS[5]]:
        cut = rest.withColumn("gaps", _gaps(kind, text)).withColumn("found", _matches(kind, text, gaps))
        whole = F.concat(_masked(kind, found, gaps), F.element_at(gaps, -1))
        rest = cut.select(F.coalesce(whole, text).alias("text"), "row")
    return rest.select([text if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])
