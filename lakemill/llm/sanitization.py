"""Find and remove personal data, and the terms that give it away.

Patterns find e-mail and IP addresses, payment cards and phone numbers.  A term
that mostly stands next to one such value names it almost as well as the value
itself.  The corpus tells which: for each term near a value, in what share of
its occurrences the value stands beside it, how much of the uncertainty about
the value that takes away, and whether chance could explain it.  None of this
changes as unrelated texts are added.  Terms above the thresholds are
generalised, wherever they stand, and removed if they stand for hardly
anything else.

Only texts that seem to hold such a term are shuffled: a bit map of bounded
size, sent to all executors, tells them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.llm import words as W

# A match starts where a run of its first characters starts or the last match
# ended, and takes that run whole, which keeps the search linear in long runs.
_LOCAL, _DIGITS = "[A-Za-z0-9._%+-]", "[0-9]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": rf"(?:(?<!{_DIGITS})|\G){_DIGITS}++(?:\.[0-9]+){{3}}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"\p{L}{3,}"
NEAR_CHARS = 40
NEAR_TERMS = 3
LEAST_SHARE = 0.5
# share of the uncertainty about a value, in bits, that the term takes away
LEAST_REMOVED = 0.5
# chance explains what is counted with a probability below exp(-LEAST_EVIDENCE)
LEAST_EVIDENCE = 3.0
REMOVED_SHARE = 0.9
LEAST_CONTEXTS = 3
# lists are gone through in stretches, and long texts cut in pieces, of these lengths
STRETCH = 300
PIECE_CHARS = 1000
# copies of a text with revealing terms are dealt over so many parts
SALTS = 32


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        def small(part: Column) -> Column:
            number = F.ltrim(part, F.lit("0"))
            return (F.length(number) <= 3) & (F.coalesce(number.try_cast("int"), F.lit(0)) <= 255)
        return F.forall(F.split(value, r"\."), small)
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, not again for every element that a function inside goes through."""
    return F.transform(F.array(value), use)[0]


def _before(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """What ``join`` makes of 0 and all values before each one.

    Appending to a list copies it, so each stretch has a list of its own.
    """
    def within(stretch: Column, start: Column) -> Column:
        none = F.struct(start.alias("at"), F.array().cast("array<int>").alias("done"))
        return F.aggregate(stretch, none, lambda s, x: F.struct(
            join(s["at"], x).alias("at"), F.concat(s["done"], F.array(s["at"])).alias("done")), lambda s: s["done"])

    def joined(stretches: Column) -> Column:
        starts = within(F.transform(stretches, lambda s: F.aggregate(s, F.lit(0), join)), F.lit(0))
        return F.flatten(F.zip_with(stretches, starts, within))

    count = F.floor(F.greatest(F.size(values) - 1, F.lit(0)) / STRETCH).cast("int")
    return _with(values, lambda v: _with(F.transform(F.sequence(F.lit(0), count), lambda i: F.slice(v, i * STRETCH + 1, STRETCH)), joined))


def _pieces() -> Column:
    return F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))


def _part(pieces: Column, start: Column, end: Column) -> Column:
    """A part of the text, without going through all that stands before it."""
    first, last = (F.floor(at / PIECE_CHARS).cast("int") for at in (start, end))
    return F.substr(F.array_join(F.slice(pieces, first + 1, last - first + 1), ""), start - first * PIECE_CHARS + 1, end - start)


def _places(text: Column, pattern: Column, kind: str) -> Column:
    """Start, end (exclusive, in characters) and value of each match."""
    def place(pairs: Column) -> Column:
        before = _before(F.transform(pairs, lambda p: p["gap"] + p["size"]), lambda at, size: at + size)
        return F.zip_with(before, pairs, lambda at, p: F.struct(
            F.lit(kind).alias("kind"), (at + p["gap"]).alias("start"), (at + p["gap"] + p["size"]).alias("end"), p["value"].alias("value")))

    # the last part of the text follows the last match
    return _with(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: _with(
        F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found, lambda gap, value: F.struct(
            F.length(gap).alias("gap"), F.length(value).alias("size"), value.alias("value"))), place))


def _valid_places(text: Column, pattern: str, kind: str) -> Column:
    return F.filter(_places(text, F.lit(pattern), kind), lambda s: _valid(kind, s["value"]))


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: kind, start, end and value of all pattern matches, by kind and place."""
    text = F.coalesce("text", F.lit(""))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    # most texts lack what a pattern needs, and are told by a plain search
    may_hold = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+")),
                "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}")}
    spans = [F.when(may_hold[kind], _valid_places(text, pattern, kind)).otherwise(empty)
             for kind, pattern in PATTERNS.items()]
    return docs.withColumn("spans", F.concat(*spans))


def revealing_terms(found: DataFrame) -> DataFrame:
    """Terms that give away a protected value: ``term`` and ``share``, the largest share of its occurrences next to one value.

    ``found`` comes from :func:`find_personal_data`.  Each different context
    of a value counts once, so copies of a text prove nothing; a term needs
    ``LEAST_CONTEXTS`` of them.
    """
    contexts = _with(_pieces(), lambda pieces: F.transform("spans", lambda s: F.struct(
        s["value"].alias("value"), _part(pieces, F.greatest(s["start"] - NEAR_CHARS, F.lit(0)), s["start"]).alias("before"),
        _part(pieces, s["end"], s["end"] + NEAR_CHARS).alias("after"))))
    near = found.where(F.size("spans") > 0).select(F.explode(contexts).alias("near")).select("near.*").distinct()
    terms = lambda side: F.regexp_extract_all(F.lower(side), F.lit(rf"(?<!\p{{L}}){TERM}(?!\p{{L}})"), F.lit(0))
    beside = W.stored(near.select("value", F.explode(F.array_distinct(F.concat(
        F.slice(F.reverse(terms("before")), 1, NEAR_TERMS), F.slice(terms("after"), 1, NEAR_TERMS)))).alias("term"))
        .groupBy("term", "value").agg(F.count("*").alias("together")))
    values = beside.groupBy("value").agg(F.sum("together").alias("n_value"))
    every = W.stored(found.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0))).alias("term"))
                     .groupBy("term").agg(F.count("*").alias("n")))
    pairs, terms = (t.agg(F.sum(c)).first()[0] or 1 for t, c in ((beside, "together"), (every, "n")))
    share = F.col("together") / F.greatest("n", "together")
    removed = 1 - F.log2(share) / F.log2(F.least(F.col("n_value") / pairs, F.lit(0.999)))
    # the terms beside a value are this share of all terms; as many as were seen beside it would be there by chance
    # with a probability of at most exp(-evidence)
    chance = F.least(F.col("n_value") / terms, F.lit(0.999))
    apart = F.greatest(F.col("n") - F.col("together"), F.lit(0))
    evidence = F.col("together") * F.log(share / chance) + F.when(apart > 0, apart * F.log((1 - share) / (1 - chance))).otherwise(0)
    return (beside.where(F.col("together") >= LEAST_CONTEXTS).join(values, "value").join(every, "term")
            .where((share >= LEAST_SHARE) & (removed >= LEAST_REMOVED) & (share > chance) & (evidence >= LEAST_EVIDENCE))
            .groupBy("term").agg(F.max(share).alias("share")))


def _with_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``docs`` with ``_terms``, the revealing terms in each text; null if there are none."""
    key = F.xxhash64("text")
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    held = W.stored_table(docs.select(key.alias("_text"), F.explode(words).alias("term")).join(terms, "term")
                          .groupBy("_text").agg(F.collect_set(F.struct("term", "share")).alias("_terms")))
    bit = lambda text: F.shiftrightunsigned(text, 64 - W.MAP_BITS) + 1
    # one row for each 32,768 bits: 16 MB at most
    bits = held.groupBy(F.bitmap_bucket_number(bit(F.col("_text"))).alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit(F.col("_text")))).alias("_bits"))
    place = F.bitmap_bit_position(bit(key))
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False)) & F.col("text").isNotNull()
    dealt = docs.withColumn("_part", F.bitmap_bucket_number(bit(key))).join(F.broadcast(bits), "_part", "left").select(*docs.columns, known.alias("_known"))
    salted = held.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    some = dealt.where("_known").withColumn("_text", key).withColumn("_salt", F.pmod(F.xxhash64(*docs.columns[:1]), F.lit(SALTS)).cast("int"))
    some = some.join(salted, ["_text", "_salt"], "left").select(*docs.columns, "_terms")
    return some.unionByName(dealt.where("not _known").select(*docs.columns), allowMissingColumns=True)


def sanitize(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans`` and ``clean_text``, in which each span is replaced.

    Personal data become ``[email]``, ``[ip]``, ``[card]`` or ``[phone]``;
    revealing terms become ``[term]``, or go if nearly all their occurrences
    stand next to one value.  Overlapping spans are replaced as one, by the
    first one's mark.  A null text has no spans and stays null.  Repeated
    rows and all other columns are kept, but columns named ``spans`` or
    ``clean_text`` are replaced.
    """
    docs = docs.drop("spans", "clean_text")
    found = find_personal_data(docs)
    terms = W.stored_table(revealing_terms(found))  # its true size lets a short list be broadcast
    spans = F.col("spans")
    if not terms.isEmpty():
        found = find_personal_data(_with_terms(docs, terms))
        for kind, test in (("term", lambda t: t["share"] < REMOVED_SHARE), ("removed", lambda t: t["share"] >= REMOVED_SHARE)):
            some = F.transform(F.filter("_terms", test), lambda t: t["term"])
            pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(some, "|"), F.lit(r")(?!\p{L})"))
            spans = F.when(F.size(some) > 0, F.concat(spans, _places(F.col("text"), pattern, kind))).otherwise(spans)
        found = found.withColumn("spans", spans).drop("_terms")
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replaced(pieces: Column, ordered: Column) -> Column:
        def replace(at: Column, s: Column) -> Column:
            mark = F.when(s["kind"] == "removed", F.lit("")).otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
            return F.when(s["start"] >= at, F.concat(_part(pieces, at, s["start"]), mark)).otherwise(F.lit(""))

        ends = F.transform(ordered, lambda s: s["end"])
        kept = F.zip_with(_before(ends, lambda at, end: F.greatest(at, end)), ordered, replace)
        return F.concat(F.array_join(kept, ""), _part(pieces, F.array_max(ends), F.length("text")))

    clean = _with(_pieces(), lambda p: _with(ordered, lambda o: replaced(p, o)))
    return found.withColumn("clean_text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text")))


def span_list(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of the spans of these kinds, comma-joined, by kind as listed, then start."""
    listed = [F.array_sort(F.transform(of_kind(spans, kind), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))) for kind in kinds]
    return F.array_join(F.transform(F.concat(*listed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
