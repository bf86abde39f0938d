"""Judge documents by a table of quality thresholds, compiled into one projection.

Every measure is a column expression over the text alone, so the whole table of
rules costs one pass without shuffles or user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# the most frequent function words of English, German, French and Spanish
STOP_WORDS = (
    "the of and to in is that it for was on are as with be at by this from or "
    "der die und das von mit sich des auf für ist im dem nicht ein eine als auch es "
    "de la le et les à en un du que une est pour qui dans par sur avec au "
    "el y los del se las por con no una su para al lo como más"
).split()


@dataclass(frozen=True)
class Rule:
    """Texts whose ``measure`` lies outside ``least`` to ``most`` are rejected."""

    measure: str
    least: float | None = None
    most: float | None = None


# chosen so that running prose passes in any of the four languages
RULES = [
    Rule("mean_word_chars", 2, 14),
    Rule("symbols_per_word", None, 0.3),
    Rule("upper_share", None, 0.6),
    Rule("stop_word_share", 0.02, None),
    Rule("dup_line_share", None, 0.5),
]


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` with counts and ratios of each text; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    count = lambda column: F.size(column).cast("long")
    split = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.filter(F.split("text", WORD_BREAK), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    hashed = split.withColumn("codes", F.transform("words", lambda w: F.xxhash64(w)))
    last = F.size("codes") - REPEAT_WINDOW
    # a window's hash with its first word's place; equal neighbours after sorting are repeats
    windows = F.when(last >= 1, F.transform(F.slice("codes", 1, last + 1), lambda _, i: F.xxhash64(
        *[F.get("codes", i + k) for k in range(REPEAT_WINDOW)]))).otherwise(F.array().cast("array<long>"))
    placed = hashed.withColumn("windows", windows).withColumn("repeats", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))
    same = lambda x, i, step: F.coalesce(F.get("repeats", i + step)["h"] == x["h"], F.lit(False))
    starts = F.sort_array(F.transform(F.filter("repeats", lambda x, i: same(x, i, -1) | same(x, i, 1)), lambda x: x["at"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda total, at: F.struct((at + REPEAT_WINDOW).alias("end"),
                                   (total["n"] + at + REPEAT_WINDOW - F.greatest(total["end"], at)).alias("n")),
        lambda total: total["n"])
    stop = F.array(*[F.lit(w) for w in sorted(set(STOP_WORDS))])
    n_words, n_lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    counted = placed.select(
        "doc_id", count("words").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"), count("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_upper"),
        F.size(F.filter("words", lambda w: F.array_contains(stop, F.lower(w)))).alias("n_stop"))
    return counted.select(
        *counted.columns[:-2], (F.col("word_chars") / n_words).alias("mean_word_chars"),
        (F.col("n_symbols") / n_words).alias("symbols_per_word"),
        (F.col("n_upper") / F.greatest("word_chars", F.lit(1))).alias("upper_share"),
        (F.col("n_stop") / n_words).alias("stop_word_share"), (F.col("n_dup_lines") / n_lines).alias("dup_line_share"))


def judge(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """:func:`measures` of each row with ``base_failed``, ``kept`` and ``failed_rules``.

    ``base_failed`` marks texts of under ten words or with more than a fifth
    of their words in repeated windows.  Null and empty texts fail.  Repeated
    rows get a row each; only ``doc_id`` and ``text`` are read.
    """
    broken = [F.when((F.col(r.measure) < r.least if r.least is not None else F.lit(False))
                     | (F.col(r.measure) > r.most if r.most is not None else F.lit(False)), F.lit(r.measure)) for r in rules]
    measured = measures(docs)
    failed = measured.withColumns({
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        "failed_rules": F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")})
    return failed.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
