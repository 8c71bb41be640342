"""Fingerprints of documents that tell how many pieces two versions differ in.

Texts are cut at places that their content defines, so an edit changes only the
pieces it touches: at the ends of lines and sentences, and inside longer pieces
after some of the words, chosen by their hashes, and between repeated words.

A fingerprint is an invertible Bloom lookup table of the hashes of a text's
distinct pieces.  Each hash is added to three cells; a cell keeps how many
it holds, their exclusive or, and that of their check hashes.  Subtracting the
tables of two versions cancels what both have.  Cells that hold a single hash
then give it away, it is taken out of its other cells, and so on, until all
differing pieces are known.  If the difference is too large for the table, the
hashes are dealt out to groups, each group gets tables of its own, and the
peeling is tried again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells in each of the three parts of a published fingerprint.
CELLS = 16
PARTS = 3
#: More rounds than peeling needs for tables that are at most a third full.
ROUNDS = 24
#: Fewer blank cells show a difference that is too large to be peeled.
BLANK = 5
#: Hashes of both versions in a group, on average.
GROUP = 5
#: Cells in each of the three parts of a group's table.
GROUP_CELLS = 6
#: Pieces with more characters are cut between words.
LONG = 256
#: One in so many different words ends a piece.
WORDS = 16
_SENTENCE_END = r"\n|(?<=[.!?。！？।])(?:(?<=[.!?])\s+|(?<=[。！？।]))"
#: Scripts without spaces count each character as a word; long codes are cut where letters follow digits.
#: The first test passes over most places quickly: no word ends behind these characters.
_WORD_END = (
    r"(?<![!-/:-~])(?:(?<=\s)|(?<=[\p{IsIdeographic}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
    r"|(?<=[0-9])(?=[A-Za-z]))"
)
_CELL = "struct<held:int,keys:bigint,checks:bigint>"
_PLACES = ("first", "second", "third")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often and deep it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _cut(piece: Column) -> Column:
    """A long piece in parts that end with certain words, or before a word is repeated."""
    words = F.split(F.regexp_replace(piece, r"(?<!\S)(\S{1,64}\s)(?=\1)", "$1\n"), _WORD_END)
    ended = F.transform(words, lambda word: F.when(F.pmod(F.xxhash64(word), F.lit(WORDS)) == 0, F.concat(word, F.lit("\n"))).otherwise(word))
    return F.split(F.array_join(ended, ""), "\n")


def piece_hashes(text: Column) -> Column:
    """Hashes of the distinct non-empty pieces of a text; none for null."""
    pieces = F.split(F.coalesce(text, F.lit("")), _SENTENCE_END)
    parts = F.flatten(F.transform(pieces, lambda piece: F.when(F.length(piece) > LONG, _cut(piece)).otherwise(F.array(piece))))
    return F.array_distinct(F.transform(F.filter(parts, lambda part: part != ""), lambda part: F.xxhash64(part)))


def _add(cell: Column, key: Column, check: Column, held: Column) -> Column:
    """A cell with one more hash, or one less."""
    return F.struct(
        (cell["held"] + held).alias("held"),
        cell["keys"].bitwiseXOR(key).alias("keys"),
        cell["checks"].bitwiseXOR(check).alias("checks"),
    ).cast(_CELL)


def _spread(table: Column, entries: Column, cells: Column) -> Column:
    """Add each entry (key, check, held and its place in each part) to its cells."""

    def filled(added: Column, name: str, part: int) -> Column:
        held_by = lambda number: F.filter(added, lambda e: e[name] == number)
        more = lambda so_far, e: _add(so_far, e["key"], e["check"], e["held"])
        return F.transform(F.slice(table, cells * part + 1, cells), lambda cell, number: F.aggregate(held_by(number), cell, more))

    return _let(entries, lambda added: F.concat(*(filled(added, name, part) for part, name in enumerate(_PLACES))))


def _entry(key: Column, held: Column, cells: Column) -> Column:
    places = (F.pmod(F.xxhash64(key, F.lit(part)), cells).cast("int").alias(name) for part, name in enumerate(_PLACES))
    return F.struct(key.alias("key"), F.xxhash64(key).alias("check"), held.alias("held"), *places)


def _table_of(entries: Column, cells: Column) -> Column:
    empty = F.struct(F.lit(0).alias("held"), F.lit(0).alias("keys"), F.lit(0).alias("checks")).cast(_CELL)
    return _spread(F.array_repeat(empty, cells * PARTS), entries, cells)


def table(hashes: Column, cells: Column) -> Column:
    """The lookup table of distinct hashes, with ``cells`` cells in each part."""
    return _table_of(F.transform(hashes, lambda h: _entry(h, F.lit(1), cells)), cells)


def _blank(cell: Column) -> Column:
    return (cell["held"] == 0) & (cell["keys"] == 0) & (cell["checks"] == 0)


def subtract(left: Column, right: Column) -> Column:
    """The table of what only one side holds; hashes of the right side count as -1."""
    return F.zip_with(left, right, lambda a, b: _add(a, b["keys"], b["checks"], -b["held"]))


def differing(difference: Column, cells: Column) -> Column:
    """The hashes that peeling recovers from a subtracted table; null if some remain."""
    single = lambda c: (F.abs(c["held"]) == 1) & (F.xxhash64(c["keys"]) == c["checks"])
    none = F.array().cast("array<bigint>")
    start = F.struct(difference.alias("cells"), none.alias("found"), F.lit(False).alias("over"))

    def peel(state: Column, _: Column) -> Column:
        keys = F.transform(F.filter(state["cells"], single), lambda c: F.struct(c["keys"].alias("key"), (-c["held"]).alias("held")))
        singles = F.transform(F.array_distinct(keys), lambda c: _entry(c["key"], c["held"], cells))
        taken = lambda out: F.struct(
            F.when(F.size(out) == 0, F.filter(state["cells"], lambda c: ~_blank(c))).otherwise(_spread(state["cells"], out, cells)).alias("cells"),
            F.concat(state["found"], out["key"]).alias("found"),
            (F.size(out) == 0).alias("over"),
        )
        return F.when(state["over"], state).otherwise(_let(singles, taken))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, peel, lambda end: F.when(F.forall(end["cells"], _blank), end["found"]))


def fingerprint(cells: Column) -> Column:
    """A table with ``CELLS`` cells in each part as text: per cell what it holds, in hexadecimal, empty for an empty cell."""
    cell = lambda c: F.when(c["held"] == 0, "").otherwise(F.concat_ws(":", c["held"], F.hex(c["keys"]), F.hex(c["checks"])))
    return F.array_join(F.transform(cells, cell), ",")


def read_fingerprint(text: Column) -> Column:
    """The table of a published fingerprint."""
    number = lambda part: F.conv(part, 16, -10).cast("bigint")

    def cell(written: Column) -> Column:
        part = F.split(written, ":")
        full = F.struct(F.get(part, F.lit(0)).cast("int").alias("held"), number(F.get(part, F.lit(1))).alias("keys"), number(F.get(part, F.lit(2))).alias("checks"))
        empty = F.struct(F.lit(0).alias("held"), F.lit(0).alias("keys"), F.lit(0).alias("checks"))
        return F.when(written == "", empty.cast(_CELL)).otherwise(full.cast(_CELL))

    return F.transform(F.split(text, ","), cell)


def _differing_hashes(left: Column, right: Column) -> Column:
    """How many hashes only one side holds, by peeling a small table for each group of hashes.

    Hashes of the right side are added as -1, which gives the table that
    subtracting one side's from the other's would give.
    """
    groups = F.floor((F.size(left) + F.size(right)) / GROUP).cast("int") + 1

    def peeled(members: Column, cells: int) -> Column:
        return F.array_size(differing(_table_of(members, F.lit(cells)), F.lit(cells)))

    def counted(members: Column) -> Column:
        again = F.transform(members, lambda e: _entry(e["key"], e["held"], F.lit(4 * GROUP_CELLS)))
        side = lambda held: F.filter(members, lambda e: e["held"] == held)["key"]
        rest = F.size(F.array_except(side(1), side(-1))) + F.size(F.array_except(side(-1), side(1)))
        return F.coalesce(peeled(members, GROUP_CELLS), peeled(again, 4 * GROUP_CELLS), rest)

    def signed(hashes: Column, held: int) -> Column:
        return F.transform(hashes, lambda h: _entry(h, F.lit(held), F.lit(GROUP_CELLS)).withField("group", F.pmod(h, groups).cast("int")))

    def summed(entries: Column) -> Column:
        group = lambda number: F.filter(entries, lambda e: e["group"] == number)
        return F.aggregate(F.sequence(F.lit(0), groups - 1), F.lit(0), lambda so_far, number: so_far + _let(group(number), counted))

    return _let(F.concat(signed(left, 1), signed(right, -1)), summed)


def likeness(left: Column, right: Column, left_hashes: Column, right_hashes: Column) -> Column:
    """Share of pieces that two versions have in common, from 0 to 1.

    ``left`` and ``right`` are the tables of the published fingerprints.  The
    blank cells of their difference tell whether it may be small enough to be
    peeled.  If it isn't, tables are built from groups of the hashes.  Two texts
    without pieces are alike.
    """
    total = F.size(left_hashes) + F.size(right_hashes)
    peeled = lambda cells: F.when(F.size(F.filter(cells, _blank)) >= BLANK, F.array_size(differing(cells, F.lit(CELLS))))
    count = F.coalesce(
        F.when(left == right, 0),
        _let(subtract(left, right), peeled),
        _differing_hashes(left_hashes, right_hashes),
    )
    return F.when(total == 0, 1.0).otherwise(1 - count / F.greatest(total, F.lit(1)))


def version_fingerprints(docs: DataFrame, text_col: str, version_cols: list[str]) -> DataFrame:
    """Add the fingerprints of a text and its versions, and how alike each version is.

    Adds ``<column>_fingerprint`` for each of the texts and ``<version>_likeness``
    for each version; both must be new names.  Null and empty texts have no
    pieces, an all-empty fingerprint, and are alike.  Equal texts have equal
    fingerprints, whatever else their rows hold.
    """
    texts = [text_col, *version_cols]
    hashed = docs.withColumns({f"_{name}_hashes": piece_hashes(F.col(name)) for name in texts})
    tables = hashed.withColumns({f"_{name}_table": table(F.col(f"_{name}_hashes"), F.lit(CELLS)) for name in texts})
    printed = {f"{name}_fingerprint": fingerprint(F.col(f"_{name}_table")) for name in texts}
    alike = {
        f"{name}_likeness": likeness(*(F.col(part) for part in (f"_{text_col}_table", f"_{name}_table", f"_{text_col}_hashes", f"_{name}_hashes")))
        for name in version_cols
    }
    return tables.withColumns(printed | alike).drop(*(f"_{name}_{part}" for name in texts for part in ("hashes", "table")))
