"""Texts rearranged for fill-in-the-middle training: prefix, suffix and middle behind markers.

A text is a row of units, such as lines. `regexp_count` says how many there are, hashes of the key pick two
cuts among them, and a pattern made for the row, with possessive counted groups, captures all three parts in
one match. Possessive groups are matched in a loop, never by recursion, so texts may have any number of units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

LINE = r"[^\n]*+\n|[^\n]++"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKER = "<[PSM]>"


def _draw(key: Column, seed: int, number: int) -> Column:
    """The `number`-th unsigned integer of 32 bits drawn for a key; a null key draws as an empty one."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digits, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, text: str = "text", key: str = "doc_id", unit: str = LINE, plain_percent: int = 0, spm_percent: int = 50,
                   seed: int = 0) -> DataFrame:
    """One row per document: `key`, `n` (units), `form`, `prefix`, `middle`, `suffix` and `output`.

    `unit` is a pattern whose matches, side by side, cover any text. The form is `psm` (prefix, suffix, middle), `spm`
    (suffix, prefix, middle) for `spm_percent` of the texts, or `plain`, the text as it was: for `plain_percent` of them,
    for empty texts, and for those that hold a marker already. Plain rows have no parts. A null text is empty. Parts may be
    empty. Repeated keys draw the same cuts. Other columns of `docs` are left out.
    """
    read = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("n", F.regexp_count("text", F.lit(unit)).cast("long"))
    a, b = (F.pmod(_draw(F.col("key"), seed, i), F.col("n") + 1) for i in (0, 1))
    plain = (F.col("text") == "") | F.col("text").rlike(MARKER) | (_draw(F.col("key"), seed, 2) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(_draw(F.col("key"), seed, 3) % 100 < spm_percent, "spm").otherwise("psm")
    drawn = read.select("key", "text", "n", form.alias("form"), F.least(a, b).alias("first"), F.greatest(a, b).alias("second"))
    counted = lambda count: F.concat(F.lit(f"((?:{unit}){{"), count.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"(?s)\A"), counted(F.col("first")), counted(F.col("second") - F.col("first")), F.lit(r"(.*)\z"))
    # The text holds no marker, so markers put between the captured parts tell them apart again.
    parts = F.when(F.col("form") != "plain", F.split(F.regexp_replace("text", pattern, F.lit(f"$1{MIDDLE}$2{MIDDLE}$3")), MIDDLE, -1))
    cut = drawn.withColumn("parts", parts).withColumns({name: F.get("parts", F.lit(i)) for i, name in enumerate(("prefix", "middle", "suffix"))})
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle")).otherwise(F.col("text")))
    return cut.select(F.col("key").alias(key), "n", "form", "prefix", "middle", "suffix", output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that was rearranged, from its output and form alone."""
    psm = F.regexp_replace(output, f"(?s)\\A{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)\\z", "$1$3$2")
    spm = F.regexp_replace(output, f"(?s)\\A{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)\\z", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
