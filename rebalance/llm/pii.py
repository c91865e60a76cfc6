"""Personal data in texts: spans, their checks and a score, all in Spark expressions.

A regular expression proposes spans of each kind. A validator confirms them: the Luhn
sum for cards, the remainder by 97 for account numbers, value ranges
for addresses. Words nearby then raise a span's score. Kinds that a pattern and a validator
prove are kept at any score; the others need a word that speaks for them.

The patterns can be run over very long texts: each run of characters is tried from
its start only, and loops over groups give nothing back.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """What proposes a span, what confirms it, and which words nearby speak for it."""

    name: str
    pattern: str
    words: str
    score: float
    hint: str  # a text without a match of this short pattern has no span of the kind


# Scores run from 0 to 1; a word nearby adds CONTEXT, and spans of MIN_SCORE or more are kept.
CONTEXT, MIN_SCORE, NEARBY = 0.35, 0.5, 40
# Items of a long array summed together, and characters of a long text's pieces.
BLOCK, PIECE = 128, 2048
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "mail|contact|write", 0.65, "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "address|host|server|login", 0.5, r"[0-9]\.[0-9]"),
    Kind("card", r"(?<![0-9])[0-9](?:[\x20-]?+[0-9])++", "card|credit|debit|visa|payment", 0.6, r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "phone|call|tel|mobile|fax", 0.6, r"\+[0-9]"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", "iban|account|bank|transfer", 0.65, "[A-Z]{2}[0-9]{2}"),
    Kind("local_phone", r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])", "phone|call|tel|mobile|fax", 0.2, r"[0-9][\x20.-][0-9]{4}"),
)
PROVEN = ("email", "ip", "card", "phone")


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _valid_ip(hit: Column) -> Column:
    """All parts are at most 255."""
    return F.forall(F.split(hit, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _valid_iban(hit: Column) -> Column:
    """The number, its first four characters put last and letters read as 10 to 35, leaves 1 when divided by 97."""
    plain = F.replace(hit, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    value = lambda c: F.ascii(c) - F.when(c.rlike("[0-9]"), 48).otherwise(55)
    step = lambda left, c: (left * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda left, c: F.when(c == "", left).otherwise(step(left, c))) == 1


def _confirmed(kind: str, hit: Column) -> Column:
    if kind == "ip":
        return _valid_ip(hit)
    if kind == "card":
        digits = _digits(hit)
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(_digits(hit)).between(10, 15)
    if kind == "iban":
        return _valid_iban(hit)
    return F.lit(True)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each item, all items up to it joined into one, as in running sums.

    Appending to an array copies it, so long arrays are taken in blocks.
    """

    def plain(items: Column) -> Column:
        add = lambda done, x: F.concat(done, F.array(F.coalesce(join(F.get(done, F.size(done) - 1), x), x)))
        return F.aggregate(items, F.array().cast("array<int>"), add)

    def shifted(blocks: Column) -> Column:
        ends = plain(F.transform(blocks, lambda block: F.element_at(block, -1)))
        after = lambda pair: F.transform(pair["block"], lambda x: F.coalesce(join(pair["before"], x), x))
        before = lambda ends: F.concat(F.array(F.lit(None).cast("int")), ends)
        pairs = F.arrays_zip(blocks.alias("block"), before(ends).alias("before"))
        return F.flatten(F.transform(F.filter(pairs, lambda pair: pair["block"].isNotNull()), after))

    def in_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items), F.lit(BLOCK))
        return _let(F.transform(starts, lambda at: plain(F.slice(items, at, BLOCK))), shifted)

    return _let(values, lambda items: F.when(F.size(items) > BLOCK, in_blocks(items)).otherwise(plain(items)))


def _cut(pieces: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to before ``end`` of a text given in pieces of PIECE characters.

    Finding a place in one long text means reading it from its start each time.
    """
    first = F.floor(start / PIECE).cast("int")
    touched = F.slice(pieces, first + 1, F.floor(end / PIECE).cast("int") - first + 1)
    return F.array_join(touched, "").substr(start - first * PIECE + 1, F.greatest(end - start, F.lit(0)))


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """All confirmed spans of a kind: the texts between the matches give their places."""
    hits, gaps = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1)
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,hit:string>>")

    def placed(pairs: Column) -> Column:
        ends = _running(F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["hit"])), lambda a, b: a + b)
        found = F.filter(F.arrays_zip(pairs["hit"].alias("hit"), ends.alias("end")), lambda p: _confirmed(kind.name, p["hit"]))
        return F.transform(found, lambda p: F.struct(
            (p["end"] - F.length(p["hit"])).alias("start"), F.lit(rank).alias("rank"), p["end"].alias("end"), F.lit(kind.name).alias("kind"), p["hit"].alias("hit")
        ))

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), lambda p: p["hit"].isNotNull())
    return F.when(text.rlike(kind.hint), _let(pairs, placed)).otherwise(none)


def _kept(spans: Column) -> Column:
    """Proven spans, and others of a sufficient score that no proven one overlaps. ``spans`` are sorted by start."""
    proven = lambda s: s["kind"].isin(*PROVEN)
    # The farthest end of a proven span up to each span, and the nearest start of one from there on.
    ends = _running(F.transform(spans, lambda s: F.when(proven(s), s["end"]).otherwise(0)), F.greatest)
    starts = F.reverse(_running(F.reverse(F.transform(spans, lambda s: F.when(proven(s), s["start"]).otherwise(2**31 - 1))), F.least))
    free = lambda p: (p["before"] <= p["span"]["start"]) & (p["next"] >= p["span"]["end"])
    rows = F.arrays_zip(spans.alias("span"), ends.alias("before"), starts.alias("next"))
    return F.transform(F.filter(rows, lambda p: proven(p["span"]) | (p["span"]["score"] >= MIN_SCORE) & free(p)), lambda p: p["span"])


def find(docs: DataFrame, text_col: str = "text", to: str = "spans") -> DataFrame:
    """Add the personal data of each text: an array of (start, end, kind, score), in order.

    Places count characters from 0; ``end`` is the first after the span. Spans of
    different kinds may overlap. Null and empty texts have none. All columns of ``docs`` are kept.
    The work grows with the text and its number of spans, however many a text has.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.withColumn(to, F.concat(*(_spans(text, kind, i) for i, kind in enumerate(KINDS))))

    def scored(span: Column, pieces: Column) -> Column:
        near = F.lower(_cut(pieces, F.greatest(span["start"] - NEARBY, F.lit(0)), span["end"] + NEARBY))
        by_kind = [(F.when(near.rlike(k.words), k.score + CONTEXT).otherwise(k.score), k.name) for k in KINDS]
        score = F.coalesce(*(F.when(span["kind"] == name, s) for s, name in by_kind))
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"), score.alias("score"))

    none = F.array().cast("array<struct<start:int,end:int,kind:string,score:double>>")
    scores = _let(_pieces(text), lambda pieces: F.transform(F.array_sort(to), lambda s: scored(s, pieces)))
    return found.withColumn(to, F.when(F.size(to) > 0, _let(scores, _kept)).otherwise(none))


def mask(docs: DataFrame, text_col: str = "text", spans: str = "spans") -> DataFrame:
    """Replace each span in the text by its kind, as in ``<EMAIL>``; overlapping spans become one."""
    text, found = F.col(text_col), F.col(spans)
    ends = F.concat(F.array(F.lit(0)), _running(F.transform(found, lambda s: s["end"]), F.greatest))
    rows = F.arrays_zip(found.alias("span"), ends.alias("at"))  # one more than spans: the rest of the text

    def part(row: Column, pieces: Column) -> Column:
        span, tag = row["span"], F.concat(F.lit("<"), F.upper(row["span"]["kind"]), F.lit(">"))
        before = F.concat(_cut(pieces, row["at"], span["start"]), tag)
        return F.when(span.isNull(), _cut(pieces, row["at"], F.length(text))).when(span["start"] >= row["at"], before).otherwise("")

    masked = _let(_pieces(text), lambda pieces: F.array_join(F.transform(rows, lambda row: part(row, pieces)), ""))
    return docs.withColumn(text_col, F.when(F.size(spans) > 0, masked).otherwise(text))


def named(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
