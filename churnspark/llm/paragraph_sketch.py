"""Document fingerprints that tell how two versions differ.

A fingerprint is an invertible Bloom lookup table of the digests of a text's
paragraphs, here its lines, sentences and groups of words. Subtracting the
tables of two versions leaves only digests that one of them lacks, and peeling
recovers those one by one. If that fails, the digests are dealt to more tables, and
then to larger ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

TABLES = 3
WIDTH = 4
SHARD_WIDTH = 4
PER_SHARD = 2
GROUP_WORDS = 16


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's parts; none if null or blank.

    Parts end with lines and sentences, after about one in ``GROUP_WORDS``
    words, chosen by its hash, and after a word that repeats the one before.
    Where a part ends depends on the words there alone, never on lengths, so
    what two versions share is cut alike in both.
    """
    ends = lambda words, word, i: (F.pmod(F.hash(word), F.lit(GROUP_WORDS)) == 0) | (word == F.get(words, i - 1))
    cut = _let(F.split(F.coalesce(text, F.lit("")), r"(?<=\s)"), lambda words: F.array_join(F.transform(
        words, lambda word, i: F.when(ends(words, word, i), F.concat(word, F.lit("\n"))).otherwise(word)), ""))
    parts = F.split(cut, r"\s*\n|(?<=[.!?])\s+|(?<=[。！？])")
    return F.array_distinct(F.transform(F.filter(parts, lambda p: F.trim(p) != ""), lambda p: F.xxhash64(p)))


def _check(digest: Column) -> Column:
    return F.hash(digest)


def _add(cell: Column, n: Column, key: Column, check: Column) -> Column:
    return F.struct(cell["mask"].alias("mask"), cell["slot"].alias("slot"), (cell["n"] + n).alias("n"),
                    cell["key"].bitwiseXOR(key).alias("key"), cell["check"].bitwiseXOR(check).alias("check"))


def _cells(digests: Column, width: int, taken_out: Column | None = None) -> Column:
    """All tables' cells. A digest belongs to a table's cell if its bits under
    ``mask`` are ``slot``; a cell holds the number of its digests, and these
    and their checks combined by XOR. The table of ``taken_out`` is subtracted
    cell by cell."""
    long = lambda x: F.lit(x).cast("bigint")
    empty = F.array(*[
        F.struct(long((width - 1) << (18 * t)).alias("mask"), long(i << (18 * t)).alias("slot"), F.lit(0).alias("n"),
                 long(0).alias("key"), F.lit(0).alias("check"))
        for t in range(TABLES) for i in range(width)])

    def filled(cell: Column, start: Column, values: Column, n: int) -> Column:
        return F.aggregate(F.filter(values, lambda d: d.bitwiseAND(cell["mask"]) == cell["slot"]), start,
                           lambda c, d: _add(c, F.lit(n), d, _check(d)))

    if taken_out is None:
        return F.transform(empty, lambda cell: filled(cell, cell, digests, 1))
    return F.transform(empty, lambda cell: filled(cell, filled(cell, cell, digests, 1), taken_out, -1))


def _peeled(cells: Column, width: int, most: Column) -> Column:
    """Number of digests recovered from a difference of at most ``most``, or
    null if cells are left that no step can open.

    Usually every digest lies alone in some cell, so one step finds all. They
    are all if their XOR is that of one table's cells. Otherwise they are taken
    out, which opens further cells, and so on.
    """
    is_open = lambda c: (F.abs(c["n"]) == 1) & (c["check"] == _check(c["key"]))
    xor = lambda values, start: F.aggregate(values, start, lambda total, key: total.bitwiseXOR(key))

    def step(state: Column, _: Column) -> Column:
        return _let(F.array_distinct(F.transform(F.filter(state["cells"], is_open), lambda c: F.struct(
            c["n"].alias("n"), c["key"].alias("key"), c["check"].alias("check")))), lambda singles: F.when(
                F.size(singles) == 0, state).otherwise(F.struct(
                    F.transform(state["cells"], lambda c: F.aggregate(
                        F.filter(singles, lambda s: s["key"].bitwiseAND(c["mask"]) == c["slot"]), c,
                        lambda rest, s: _add(rest, -s["n"], s["key"], s["check"]))).alias("cells"),
                    (state["found"] + F.size(singles)).alias("found"))))

    turns = F.when(most > 0, F.sequence(F.lit(1), most)).otherwise(F.array().cast("array<int>"))
    in_turns = F.aggregate(
        turns, F.struct(cells.alias("cells"), F.lit(0).alias("found")), step,
        lambda end: F.when(F.forall(end["cells"], lambda c: (c["n"] == 0) & (c["key"] == 0)), end["found"]))
    everything = xor(F.slice(cells, 1, width)["key"], F.lit(0).cast("bigint"))
    return _let(F.array_distinct(F.filter(cells, is_open)["key"]), lambda singles: F.when(
        xor(singles, everything) == 0, F.size(singles)).otherwise(in_turns))


def _differing(a: Column, b: Column, width: int) -> Column:
    """Digests recovered from the difference of two tables. If no cell is
    empty there are too many for the table, and peeling isn't tried."""
    most = F.least(F.size(a) + F.size(b), F.lit(TABLES * width))
    return _let(_cells(a, width, b), lambda cells: F.when(
        F.exists(cells, lambda c: c["key"] == 0), _peeled(cells, width, most)))


def differing_paragraphs(a: Column, b: Column) -> Column:
    """How many digests only one of two digest arrays has.

    If the least and the greatest digest are the same, few are likely to
    differ, and the fingerprints themselves may do. Otherwise, or on failure,
    there is a table per about ``PER_SHARD`` digests, and any of these that
    fails is followed by one four times as wide. What even that leaves closed
    is compared directly.
    """
    close = (F.array_min(a) == F.array_min(b)) & (F.array_max(a) == F.array_max(b))
    shards = F.floor(F.sqrt(F.greatest(F.size(a), F.size(b)) / PER_SHARD)).cast("int") + 1
    directly = lambda x, y: F.size(F.array_except(x, y)) + F.size(F.array_except(y, x))
    by_table = lambda x, y: F.coalesce(_differing(x, y, SHARD_WIDTH), _differing(x, y, 4 * SHARD_WIDTH), directly(x, y))

    def dealt(x: Column, y: Column, n: Column, key, count) -> Column:
        """Sum of ``count`` over ``n`` parts of both arrays, dealt by ``key``."""
        part = lambda digests, i: F.filter(digests, lambda d: F.pmod(key(d), n) == i)
        return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), lambda total, i: total + _let(
            F.struct(part(x, i).alias("x"), part(y, i).alias("y")), lambda s: count(s["x"], s["y"])))

    by_shard = lambda n: dealt(a, b, n, lambda d: d, lambda x, y: dealt(
        x, y, n, lambda d: F.shiftrightunsigned(d, 40), by_table))
    return F.coalesce(F.when(close, _differing(a, b, WIDTH)), _let(shards, by_shard))


def likeness(a: Column, b: Column) -> Column:
    """Share of the paragraphs of two digest arrays that both have, from 0 to
    1; two texts without paragraphs are alike."""
    return _let(F.struct(a.alias("a"), b.alias("b")), lambda v: _let(
        F.when(v["a"] == v["b"], F.lit(0)).otherwise(differing_paragraphs(v["a"], v["b"])),
        lambda d: _let(F.size(v["a"]) + F.size(v["b"]), lambda n: F.when(n == 0, F.lit(1.0)).otherwise(
            (n - d) / (n + d)))))


def fingerprint(digests: Column) -> Column:
    """The lookup table as text: per cell count, key and check in hex."""
    return F.array_join(F.transform(_cells(digests, WIDTH), lambda c: F.concat_ws(
        ":", F.hex(c["n"]), F.hex(c["key"]), F.hex(c["check"]))), " ")
