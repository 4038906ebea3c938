"""Personal data found with column expressions only.

Regular expressions propose spans.  Where a kind has check digits (Luhn for
cards, mod 97 for bank accounts) or limits, they confirm or drop a span.  Every
span gets a score, which words nearby raise; kinds whose pattern alone proves
little are only kept when such a word is near.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Code points before a span, and after it, in which context words count.
NEARBY = 40


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is found.

    ``hint`` is a pattern that every text with such a span has; it is cheap
    and spares most texts the search.  ``pattern`` must match whole runs, so
    possessive: a text of one long run would otherwise take quadratic time.
    With ``head``, a match is only that many code points long, and group 1 looks
    ahead at the run that begins there, so runs may overlap.
    """

    name: str
    hint: str
    pattern: str
    score: float
    words: str
    head: int = 0


_LOCAL = "A-Za-z0-9._%+-"
BASE = (
    Kind("email", "@", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact|write to"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, r"\bip\b|address|host|server"),
    Kind("card", "[0-9][ -]?[0-9]", "[0-9](?:[ -]?[0-9])++", 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, "phone|call|tel|mobile|fax"),
)
#: Found beside the base kinds; a phone number without + needs a word nearby.
MORE = (
    Kind("iban", "[A-Z]{2}[0-9]{2}", r"\b(?=[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11})"
         r"(?=([A-Z0-9]{4,34}+\b(?: [A-Z0-9]{1,30}+\b){0,30}+))[A-Z0-9]{4}", 0.9, "iban|account|bank", head=4),
    Kind("local_phone", r"[0-9][ )-]", r"(?<![0-9+(])(?<!\+[0-9]{1,3} )\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4}(?![0-9])", 0.3,
         "phone|call|tel|mobile|fax"),
)
#: Spans with at least this score are kept, and what a word nearby adds.
KEPT, NEAR_WORD = 0.5, 0.3


def mod_97(account: Column) -> Column:
    """Remainder of an account number whose letters stand for 10 to 35."""
    turned = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))
    digit = lambda c: F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55)
    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0),
                       lambda rest, c: (rest * F.when(c.between("0", "9"), 10).otherwise(100) + digit(c)) % 97)


def _account(run: Column) -> Column:
    """The longest beginning of a run, in whole words, that is a valid account
    number; null without one.  Other capitals and digits may follow it."""
    words = F.split(run, " ")
    heads = F.transform(F.sequence(F.size(words), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(words, 1, n), " "))

    def valid(head: Column) -> Column:
        plain = F.regexp_replace(head, " ", "")
        return F.length(plain).between(15, 34) & (mod_97(plain) == 1)

    return F.get(F.filter(heads, valid), F.lit(0))


def _confirmed(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    size = F.length(digits)
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return size.between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return size.between(9, 15)
    if kind == "iban":
        return match.isNotNull()
    return F.lit(True)


_SPAN = "array<struct<start:int,rank:int,kind:string,end:int,score:double>>"


#: Longest account number with its blanks, and matches handled at a time.
_LONGEST, _BLOCK = 67, 256


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, also where lambdas read it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _near_word(pieces: Column, at: Column, skip: Column, words: str) -> Column:
    """Whether a context word stands close before piece ``at`` or after it and
    ``skip`` more code points.

    ``pieces`` has the beginnings and ends of the matches and of what lies
    between them.  Two neighbours have two code points or more, account numbers
    four, so a fixed number of pieces reaches far enough."""
    reach = 2 * NEARBY
    before = F.array_join(F.slice(pieces["ends"], F.greatest(at - reach, F.lit(0)) + 1, F.least(at, F.lit(reach))), "")
    after = F.substring(F.array_join(F.slice(pieces["beginnings"], at + 2, F.lit(reach)), ""), skip + 1, F.lit(NEARBY))
    return F.lower(F.right(before, F.lit(NEARBY))).rlike(words) | F.lower(after).rlike(words)


def spans_of(text: Column, kind: Kind, rank: int) -> Column:
    """All confirmed spans of one kind, leftmost first and not overlapping.

    A split at the matches gives what lies between them; with the matches'
    lengths that gives their places.  Spans are gathered block by block, since
    an array that grows by one at a time is copied each time."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pairs = F.zip_with(F.split(text, kind.pattern, -1), matches, lambda gap, match: F.array(gap, match))
    reach = F.lit(NEARBY + _LONGEST)
    cut = lambda part: F.transform(F.flatten(pairs), lambda piece: part(piece, reach))
    pieces = F.struct(cut(F.left).alias("beginnings"), cut(F.right).alias("ends"))
    if kind.head:
        confirmed = F.transform(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1)), _account)
    else:
        confirmed = F.transform(matches, lambda match: F.when(_confirmed(kind.name, match), match))

    def measured(pieces: Column) -> Column:
        sizes = F.zip_with(pairs, confirmed, lambda pair, match: F.struct(
            F.length(pair[0]).alias("gap"), F.length(pair[1]).alias("taken"), F.length(match).alias("size")))
        near = lambda m, i: F.when(m["size"].isNotNull(), _near_word(pieces, 2 * i + 1, m["size"] - m["taken"], kind.words))
        return F.transform(sizes, lambda m, i: F.struct(m["gap"], m["taken"], m["size"], near(m, i).alias("near")))

    def step(state: Column, m: Column) -> Column:
        begin = state["at"] + m["gap"]
        score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(m["near"], NEAR_WORD).otherwise(0.0))
        end = begin + m["size"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"), end.alias("end"),
                        score.alias("score"))
        keep = m["size"].isNotNull() & (begin >= state["free"]) & (score >= KEPT)
        found = F.when(keep, F.concat(state["found"], F.array(span).cast(_SPAN))).otherwise(state["found"])
        return F.struct((begin + F.coalesce(m["taken"], F.lit(0))).alias("at"), F.when(keep, end).otherwise(state["free"]).alias("free"),
                        found.alias("found"))

    none = F.array().cast(_SPAN)

    def block(state: Column, part: Column) -> Column:
        start = F.struct(state["at"].alias("at"), state["free"].alias("free"), none.alias("found"))
        return _bound(F.aggregate(part, start, step), lambda own: F.struct(
            own["at"].alias("at"), own["free"].alias("free"), F.concat(state["found"], F.array(own["found"])).alias("found")))

    def gathered(every: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(every), F.lit(1)), F.lit(_BLOCK)), lambda i: F.slice(every, i, F.lit(_BLOCK)))
        start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("free"), F.array().cast(f"array<{_SPAN}>").alias("found"))
        return F.aggregate(blocks, start, block, lambda state: F.flatten(state["found"]))

    return F.when(F.regexp_like(text, F.lit(kind.hint)), _bound(_bound(pieces, measured), gathered)).otherwise(none)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base, spans) of every row: arrays of (start, rank, kind, end, score)
    in the order of their place and kind.

    Places are code points, ends exclusive.  ``base`` has the spans of the base
    kinds, ``spans`` all.  A null text counts as empty; null and repeated ids
    are kept; other columns are ignored.
    """
    kinds = BASE + MORE
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = rows.select("id", *(spans_of(F.col("text"), k, i).alias(k.name) for i, k in enumerate(kinds)))
    return found.select("id", F.array_sort(F.concat(*(k.name for k in BASE))).alias("base"),
                        F.array_sort(F.concat(*(k.name for k in kinds))).alias("spans"))


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
