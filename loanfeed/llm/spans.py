"""Places in long texts with Spark's own functions, in time that grows with the text and not with its square.

Taking a piece out of a text counts its characters from the start, and growing an array copies it. Both are done
within blocks of bounded size here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

BLOCK = 256  # array elements scanned together
BLOCK_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once for each row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What `combine` makes of an integer array's elements up to each one, beginning with 0."""

    def scan(part: Column) -> Column:
        grown = F.aggregate(part, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x))))
        return F.slice(grown, 2, F.size(part))

    def joined(blocks: Column) -> Column:
        before = lambda ends, i: F.coalesce(F.get(ends, i - 1), F.lit(0))
        ends = scan(F.transform(blocks, lambda b: F.coalesce(F.try_element_at(b, F.lit(-1)), F.lit(0))))
        return let(ends, lambda ends: F.flatten(F.transform(blocks, lambda b, i: F.transform(b, lambda x: combine(x, before(ends, i))))))

    last = F.floor(F.greatest(F.size(values) - 1, F.lit(0)) / BLOCK).cast("int")
    return let(F.transform(F.sequence(F.lit(0), last), lambda b: scan(F.slice(values, b * BLOCK + 1, F.lit(BLOCK)))), joined)


def blocks(text: Column) -> Column:
    """A text cut into blocks, for `between`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))


def between(parts: Column, start: Column, end: Column) -> Column:
    """The characters from `start` up to `end` (code points) of a text given as blocks; an end beyond the text is its end."""
    block = lambda at: F.floor(at / BLOCK_CHARS).cast("int")
    part = lambda i: F.coalesce(F.get(parts, i), F.lit(""))
    first, last = block(start), block(end)
    one = F.substring(part(first), start % BLOCK_CHARS + 1, F.greatest(end - start, F.lit(0)))
    inner = F.array_join(F.slice(parts, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
    return F.when(first == last, one).otherwise(F.concat(F.substring(part(first), start % BLOCK_CHARS + 1, F.lit(BLOCK_CHARS)), inner, F.substring(part(last), F.lit(1), end % BLOCK_CHARS)))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that don't overlap, as `start`, `end` (code points, end exclusive) and `match`."""

    def placed(both: Column) -> Column:
        ends = let(F.transform(both, lambda x: F.length(x["gap"]) + F.length(x["match"])), lambda sizes: running(sizes, lambda a, b: a + b))
        span = lambda x, end: F.struct((end - F.length(x["match"])).alias("start"), end.alias("end"), x["match"].alias("match"))
        return let(ends, lambda ends: F.transform(both, lambda x, i: span(x, F.get(ends, i))))

    none = F.array().cast("array<struct<start: int, end: int, match: string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, let(F.arrays_zip(found.alias("match"), F.slice(F.split(text, pattern), F.lit(1), F.size(found)).alias("gap")), placed)).otherwise(none))


def replace_spans(text: Column, spans: Column, by: Callable[[Column, Column, Column], Column]) -> Column:
    """The text with its spans replaced. Spans may come in any order and overlap.

    `by` gets a span (`start`, `end`, `kind`), whether it begins after the end of all spans before it, and how many
    characters it covers that those don't.
    """

    def rebuilt(ordered: Column, parts: Column) -> Column:
        def pieces(ends: Column) -> Column:
            covered = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0))
            piece = lambda s, i: F.concat(F.when(s["start"] > covered(i), between(parts, covered(i), s["start"])).otherwise(""),
                                          by(s, s["start"] >= covered(i), F.greatest(s["end"] - F.greatest(s["start"], covered(i)), F.lit(0))))
            return F.concat(F.array_join(F.transform(ordered, piece), ""), between(parts, F.element_at(ends, -1), F.length(text)))

        return let(running(F.transform(ordered, lambda s: s["end"]), F.greatest), pieces)

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.when(F.size(spans) > 0, let(ordered, lambda o: let(blocks(text), lambda parts: rebuilt(o, parts)))).otherwise(text)
