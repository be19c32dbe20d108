"""Document fingerprints that tell how much two versions of a text differ.

A fingerprint is an invertible Bloom lookup table of fixed size. Every passage of
the text adds its digest to three cells. Subtracting two fingerprints leaves only
the passages that differ, and peeling, which takes out cells that hold a single
passage one after the other, recovers their digests. Where too many differ, the
passages are dealt to four tables, and so on until every table can be peeled.

A passage is a piece of up to 128 characters of a paragraph, so that a change in a
long paragraph stays small. What follows the next line break is as before. All of this is built
from column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PASSAGE = r"[^\n]{1,128}\n*|\n+"
CELLS = 24  # in three rows of eight
RETRIES = 8  # each with four times as many cells; together enough for some million differing passages


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def passages(text: Column) -> Column:
    """Digests of the distinct passages of ``text``; none for null."""
    return F.array_distinct(F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PASSAGE), F.lit(0)), lambda x: F.xxhash64(x)))


def _hash(digest: Column, level: int) -> Column:
    return F.xxhash64(digest, F.lit(level))


def _check(digest: Column, level: int) -> Column:
    """32 bits by which a cell shows that it holds one passage alone."""
    return F.shiftrightunsigned(_hash(digest, level), 32)


def _cells(digest: Column, level: int) -> Column:
    """The passage's cell in each of the three rows."""
    return _let(_hash(digest, level), lambda h: F.struct(*[(F.shiftright(h, 3 * row).bitwiseAND(7) + 8 * row).cast("int").alias(f"row{row}") for row in range(3)]))


def _cell(n: Column, digest: Column, check: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), digest.alias("digest"), check.alias("check"))


def _without(cell: Column, other: Column) -> Column:
    return _cell(cell["n"] - other["n"], cell["digest"].bitwiseXOR(other["digest"]), cell["check"].bitwiseXOR(other["check"]))


def _placed(digests: Column, sign: int, level: int) -> Column:
    """Each passage as a cell of its own, with the three cells it belongs to."""
    return F.transform(digests, lambda d: F.struct(F.lit(sign).alias("n"), d.alias("digest"), _check(d, level).alias("check"), _cells(d, level).alias("cells")))


def _gathered(placed: Column) -> Column:
    nothing = _cell(F.lit(0), F.lit(0).cast("long"), F.lit(0).cast("long"))

    def row(items: Column, number: int) -> Column:
        cells = F.sequence(F.lit(8 * number), F.lit(8 * number + 7))

        def add(cell: Column, x: Column) -> Column:
            return _cell(cell["n"] + x["n"], cell["digest"].bitwiseXOR(x["digest"]), cell["check"].bitwiseXOR(x["check"]))

        return F.transform(cells, lambda i: F.aggregate(F.filter(items, lambda x: x["cells"][f"row{number}"] == i), nothing, add))

    return _let(placed, lambda items: F.concat(*[row(items, number) for number in range(3)]))


def table(digests: Column) -> Column:
    """The lookup table of an array of digests: per cell how many passages it
    holds, and the exclusive or of their digests and of their checks."""
    return _gathered(_placed(digests, 1, 0))


def fingerprint(table: Column) -> Column:
    """A lookup table as text: for each cell 4, 16 and 8 hexadecimal digits."""
    def digits(value: Column, count: int) -> Column:
        return F.right(F.lpad(F.hex(value), 16, "0"), F.lit(count))

    return F.array_join(F.transform(table, lambda c: F.concat(digits(c["n"].cast("long"), 4), digits(c["digest"], 16), digits(c["check"], 8))), "")


def _subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, _without)


def _peel(difference: Column, level: int) -> Column:
    """Digests on either side alone, from the difference of two tables, as
    ``removed`` and ``added``; null if some cells cannot be told apart."""
    none = F.array().cast("array<long>")

    def result(cells: Column, removed: Column, added: Column, going: Column) -> Column:
        return F.struct(cells.alias("cells"), removed.alias("removed"), added.alias("added"), going.alias("going"))

    def step(state: Column, _: Column) -> Column:
        single = F.get(F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["check"] == _check(c["digest"], level))), F.lit(0))

        def take(one: Column) -> Column:
            rest = _let(_cells(one["digest"], level), lambda own: F.transform(state["cells"], lambda c, i: F.when((own["row0"] == i) | (own["row1"] == i) | (own["row2"] == i), _without(c, one)).otherwise(c)))
            removed = F.when(one["n"] == 1, F.array_append(state["removed"], one["digest"])).otherwise(state["removed"])
            added = F.when(one["n"] == -1, F.array_append(state["added"], one["digest"])).otherwise(state["added"])
            return F.when(one.isNull(), result(state["cells"], state["removed"], state["added"], F.lit(False))).otherwise(result(rest, removed, added, F.lit(True)))

        return F.when(state["going"], _let(single, take)).otherwise(state)

    def recovered(state: Column) -> Column:
        nothing_left = F.forall(state["cells"], lambda c: (c["n"] == 0) & (c["digest"] == 0) & (c["check"] == 0))
        return F.when(nothing_left, F.struct(state["removed"].alias("removed"), state["added"].alias("added")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(CELLS)), result(difference, none, none, F.lit(True)), step, recovered)


def differences(a: Column, b: Column, table_a: Column, table_b: Column) -> Column:
    """Which passages of two texts differ, from their ``passages`` and their lookup
    tables: ``removed`` are the digests only in ``a``, ``added`` those only in ``b``.

    A difference that cannot be peeled is replaced by four tables, each for the
    passages whose digests agree in two more bits, with other cells for every
    passage.
    """

    def recover(left: Column, right: Column, difference: Column, level: int) -> Column:
        if level == RETRIES:
            return _peel(difference, level)

        def part(number: Column) -> Column:
            def own(digests: Column) -> Column:
                return F.filter(digests, lambda d: F.shiftright(d, 2 * level).bitwiseAND(3) == number)

            def retry(x: Column) -> Column:
                both = F.concat(_placed(x["a"], 1, level + 1), _placed(x["b"], -1, level + 1))
                return recover(x["a"], x["b"], _gathered(both), level + 1)

            return _let(F.struct(own(left).alias("a"), own(right).alias("b")), retry)

        def united(parts: Column) -> Column:
            removed, added = F.flatten(F.transform(parts, lambda p: p["removed"])), F.flatten(F.transform(parts, lambda p: p["added"]))
            return F.when(F.forall(parts, lambda p: p.isNotNull()), F.struct(removed.alias("removed"), added.alias("added")))

        return F.coalesce(_peel(difference, level), _let(F.transform(F.sequence(F.lit(0), F.lit(3)), part), united))

    return recover(a, b, _subtract(table_a, table_b), 0)


def likeness(a: Column, b: Column, difference: Column) -> Column:
    """Share of the passages of two texts that both have, from 0 to 1; texts without
    any passage are alike."""
    total = F.size(a) + F.size(b)

    def shared(found: Column) -> Column:
        return (total - F.size(found["removed"]) - F.size(found["added"])) / total

    return F.when(total == 0, 1.0).otherwise(_let(difference, shared))
