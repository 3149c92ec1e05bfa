"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby score them.

Everything is built-in SQL functions. The patterns take each run of characters at once and never
go back into it, so the time is in proportion to the text, however long a run is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Characters of an account number by country; other countries' may have any length.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban() -> str:
    known = "|".join(codes.replace(" ", "|") for codes in _IBAN_LENGTHS.values())
    kinds = [rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"]
    for length, codes in _IBAN_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        end = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
        kinds.append(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{end}")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(kinds)})(?![A-Za-z0-9])"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _fold(items: Column, step: Callable[[Column, Column], Column]) -> Column:
    return F.aggregate(items, F.lit(0).cast("bigint"), lambda a, x: step(a, x).cast("bigint"))


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = lambda x: F.when(x > 4, 2 * x - 9).otherwise(2 * x)
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda c: c.cast("int"))
    return _fold(F.transform(numbers, lambda x, i: F.when(i % 2 == 1, doubled(x)).otherwise(x)), lambda a, x: a + x) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number's check digits fit: 1 modulo 97 with letters as 10 to 35."""
    plain = F.regexp_replace(account, " ", "")
    turned = F.split(F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4)), "")
    value = lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
    return _fold(turned, lambda a, c: (a * F.when(c.rlike("[0-9]"), 10).otherwise(100) + value(c)) % 97) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. A span without a word of ``context`` in the 40 characters before
    it scores ``score``, one with such a word 0.3 more; spans under the threshold are left out."""

    name: str
    needs: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


KINDS = (
    Kind("email", "@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda h: F.lit(True), 0.7, "mail|contact"),
    Kind("ip", ".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda h: h.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), 0.6, "ip|address|host|server"),
    Kind("card", "", r"[0-9](?:[ -]?[0-9])++", lambda h: F.length(_digits(h)).between(13, 19) & luhn(_digits(h)), 0.7, "card|visa|pay|credit"),
    Kind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", lambda h: F.length(_digits(h)).between(9, 15), 0.6, "phone|tel|call|mobile|fax"),
    Kind("iban", "", _iban(), mod97, 0.7, "iban|account|bank"),
    Kind("local_phone", "", r"(?<![0-9+.-])0[0-9]{2,4}[ /-][0-9]{3,4}[ -]?[0-9]{3,4}(?![0-9.-])", lambda h: F.lit(True), 0.3, "phone|tel|call|mobile|fax"),
)
THRESHOLD = 0.5
_BLOCK = 256


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` worked out once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _sum(items: Column) -> Column:
    return _fold(items, lambda a, x: a + x)


def spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind: kind, start, end (code points, end exclusive) and score.

    Matches are the leftmost ones that don't overlap; one that fails its check is dropped.
    """
    span = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"
    parts = F.struct(
        F.split(text, kind.pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("hits")
    )

    def widths(p: Column) -> Column:
        each = F.transform(p["hits"], lambda h, i: (F.length(h) + F.length(F.get(p["gaps"], i))).cast("bigint"))
        tails = F.transform(p["hits"], lambda h, i: F.substring(F.concat(F.get(p["gaps"], i), h), -40, 40))
        return _let(F.struct(p["gaps"].alias("gaps"), p["hits"].alias("hits"), each.alias("each"), tails.alias("tails")), sums)

    def sums(p: Column) -> Column:
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor(F.size(p["hits"]) / _BLOCK).cast("int")),
            lambda b: _sum(F.slice(p["each"], b * _BLOCK + 1, F.lit(_BLOCK))),
        )
        return _let(F.struct(p["gaps"].alias("gaps"), p["hits"].alias("hits"), p["each"].alias("each"), p["tails"].alias("tails"), blocks.alias("blocks")), found)

    def found(p: Column) -> Column:
        def one(hit: Column, i: Column) -> Column:
            block = F.floor(i / _BLOCK).cast("int")
            gap = F.get(p["gaps"], i)
            start = _sum(F.slice(p["blocks"], F.lit(1), block)) + _sum(F.slice(p["each"], block * _BLOCK + 1, i % _BLOCK)) + F.length(gap)
            # Each match and the gap before it have 3 characters or more, so 14 of them cover 40.
            last = F.slice(p["tails"], F.greatest(i - 13, F.lit(1)), F.least(i, F.lit(14)))
            before = F.substring(F.concat(F.array_join(last, ""), gap), -40, 40)
            near = F.lower(before).rlike(kind.context)
            score = F.lit(kind.score) + F.when(near, 0.3).otherwise(0.0)
            ok = kind.valid(hit) & (score >= THRESHOLD)
            return F.when(ok, F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(hit)).alias("end"), score.alias("score")))

        return F.filter(F.transform(p["hits"], one), lambda s: s.isNotNull()).cast(span)

    some = F.contains(text, F.lit(kind.needs)) if kind.needs else text.rlike("[0-9]")
    return F.when(some, _let(parts, widths)).otherwise(F.array().cast(span))


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``personal_data``, the spans by kind and start; a null text has none.

    Other columns stay; one of the new column's name is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumn("personal_data", F.concat(*[spans_of(text, k) for k in kinds]))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
