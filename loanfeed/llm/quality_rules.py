"""Rule-based text quality: a table of thresholds compiled into one projection over text measures.

Everything is built from Spark's own functions. Measures are taken in a few stacked projections, so
that a text is split into words once, and each rule becomes one comparison.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
#: Frequent words of English, German, French and Spanish; running text in these languages is full of them.
STOP_WORDS = """
a al and are as at be by con das de del den der des die du ein eine el en er es est et for from für has he il in is ist it
la las le les los mit nicht of on ou para pas per por pour que qui se sich sie su sur that the this to un una une und von was
with y zu à
""".split()


@dataclass(frozen=True)
class Rule:
    """A text fails if the measure lies outside the limits. Texts of fewer than `from_words` words are spared."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


#: Limits that a text must always keep.
BASE_RULES = (Rule("too_short", "n_words", least=20), Rule("repeated_passages", "repeat_percent", most=30))
#: Ratios that tell prose from tables, menus, banners and symbol junk.
RULES = (
    Rule("long_words", "mean_word_chars", most=25),
    Rule("many_symbols", "symbol_ratio", most=0.10),
    Rule("no_stop_words", "stop_word_ratio", least=0.01, from_words=50),
    Rule("repeated_lines", "dup_line_ratio", most=0.5),
    Rule("upper_case", "upper_ratio", most=0.6),
)


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _let(value: Column, body) -> Column:
    """`body(value)` with the value computed once for each row, where it is used inside other lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _words_in_repeated_windows(words: Column, size: int) -> Column:
    """How many words lie in a window of `size` words that is found twice or more in the text."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.xxhash64(F.slice(words, i, size)))

    def covered(h: Column) -> Column:
        # Equal windows stand side by side once sorted by hash; those with an equal neighbour repeat.
        ranked = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        repeats = _let(ranked, lambda r: F.filter(
            F.transform(r, lambda x, i: F.when((F.get(r, i - 1)["hash"] == x["hash"]) | (F.get(r, i + 1)["hash"] == x["hash"]), x["at"])),
            lambda at: at.isNotNull()))
        # A window adds the words that the repeated window before it has not covered.
        start = F.struct(F.lit(-size).alias("last"), F.lit(0).alias("words"))
        return F.aggregate(F.array_sort(repeats), start, lambda s, at: F.struct(
            at.alias("last"), (s["words"] + F.least(F.lit(size), at - s["last"])).alias("words")))["words"]

    return F.when(F.size(words) > size, _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))).otherwise(0)


def measure(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`key` and the measures of each text. A null text has no words; words are runs of anything but ASCII white space."""
    read = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    split = read.select(key, "text", F.filter(F.split("text", f"[{BLANKS}]+"), lambda w: w != "").alias("words"),
                        F.filter(F.split("text", "\n"), lambda line: _without(line, BLANKS) != "").alias("lines"))
    counted = split.select(
        key,
        F.size("words").cast("long").alias("n_words"),
        F.length(_without(F.col("text"), BLANKS)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _words_in_repeated_windows(F.col("words"), WINDOW_WORDS).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        F.length(_without(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ")).alias("not_upper"),
        F.length("text").alias("n_chars"))
    words = F.greatest("n_words", F.lit(1))
    return counted.select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (100 * F.col("n_repeat_words") / words).alias("repeat_percent"),
        (F.col("word_chars") / words).alias("mean_word_chars"),
        (F.col("n_symbols") / F.greatest("word_chars", F.lit(1))).alias("symbol_ratio"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_line_ratio"),
        (F.col("n_stop_words") / words).alias("stop_word_ratio"),
        ((F.col("n_chars") - F.col("not_upper")) / F.greatest("word_chars", F.lit(1))).alias("upper_ratio"))


def failed(rules: tuple[Rule, ...]) -> Column:
    """The names of the rules that a measured text fails."""
    def broken(r: Rule) -> Column:
        m = F.col(r.measure)
        outside = reduce(Column.__or__, [m < r.least if r.least is not None else F.lit(False), m > r.most if r.most is not None else F.lit(False)])
        return F.when(outside & (F.col("n_words") >= r.from_words), F.lit(r.name))

    return F.array_compact(F.array(*[broken(r) for r in rules]))
