"""Places of pattern matches in text columns, with Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT = 60
RUN = 256


def let(value: Column, use: Callable) -> Column:
    """``use`` of a value that is computed once per row, however often it stands there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def so_far(values: Column, combine: Callable) -> Column:
    """For each place of an array of whole numbers, all earlier values combined, starting from 0.

    Runs of values are combined first. Spark copies what an aggregate passes on at every step, so
    one pass that builds an array would take time with the square of its length.
    """
    def total(of: Column, first: Column, count: Column, start: Column) -> Column:
        return F.aggregate(F.slice(of, first + 1, count), start, combine)

    def within(v: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / RUN).cast("int")), lambda r: total(v, r * RUN, F.lit(RUN), F.lit(0)))
        starts = let(runs, lambda t: F.transform(t, lambda _, r: total(t, F.lit(0), r, F.lit(0))))
        return let(starts, lambda s: F.transform(v, lambda _, i: total(v, i - i % RUN, i % RUN, F.get(s, F.floor(i / RUN).cast("int")))))

    return let(values, within)


def chunks(text: Column) -> Column:
    """A text in pieces of ``RUN`` characters, for ``part``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{RUN}}}"), F.lit(0))


def part(pieces: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text in chunks, without counting from its beginning."""
    first = F.floor(start / RUN).cast("int")
    near = F.array_join(F.slice(pieces, first + 1, F.floor(end / RUN).cast("int") - first + 1), "")
    return F.substring(near, start - first * RUN + 1, end - start)


def matches(text: Column, pattern: str, across: bool = False) -> Column:
    """All matches from left to right that don't overlap: start, end (exclusive, in code points),
    the text found, and up to 60 characters before it, back to the previous match.
    With ``across``, the previous match itself counts among them."""
    found, pieces = F.regexp_extract_all(text, F.lit(pattern), 0), F.split(text, pattern)

    pairs = F.zip_with(found, F.slice(pieces, 1, F.size(found)), lambda f, b: F.struct(f.alias("found"), b.alias("before")))

    def place(pairs: Column) -> Column:
        ends = so_far(F.transform(pairs, lambda p: F.length(p["before"]) + F.length(p["found"])), lambda a, b: a + b)

        def one(pair: Column, i: Column, at: Column) -> Column:
            start = at + F.length(pair["before"])
            before = F.concat(F.coalesce(F.get(pairs, i - 1)["found"], F.lit("")), pair["before"]) if across else pair["before"]
            return F.struct(start.alias("start"), (start + F.length(pair["found"])).alias("end"), pair["found"].alias("found"),
                            F.right(before, F.lit(CONTEXT)).alias("before"))

        return let(ends, lambda e: F.transform(pairs, lambda pair, i: one(pair, i, F.get(e, i))))

    return let(pairs, place)
