"""Find credentials in texts, and mask them.

One pass of an Aho-Corasick automaton finds the places of credential keywords;
regular expressions are then tried only there, anchored at the keyword.  Long
hexadecimal runs have no keyword: their trigger is a run of marks in a copy of
the text in which every hexadecimal digit is one mark.  Issued tokens that
carry a checksum are reported only if the checksum is right.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "issued")
PATTERN_KINDS = KINDS[:3]

_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ACCESS_WORD = "akia"
#: Prefixes of public token formats: 30 random characters, then their CRC-32 as six base-62 digits.
_ISSUED_WORDS = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_ISSUED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_HEX = re.compile(r"[0-9a-f]+")
_HEX_RUN = b"x" * 16
_HEX_MARKS = bytes(120 if chr(code) in "0123456789abcdef" else 46 for code in range(256))
_BASE_62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

Span = tuple[int, int, str]


@functools.cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in (("assign", _ASSIGN_WORDS), ("access", (_ACCESS_WORD,)), ("issued", _ISSUED_WORDS)):
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def checksum_digits(random_part: str) -> str:
    """The six base-62 digits that end an issued token."""
    rest, digits = zlib.crc32(random_part.encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = _BASE_62[digit] + digits
    return digits


def scan_text(text: str | None) -> list[Span]:
    """Spans (start, end, kind) of the secrets of one text, in code points.

    Matches of one kind don't overlap and the leftmost counts; a match that is
    too short to be a secret still uses up its characters.  Null is empty.
    """
    if not text:
        return []
    plain = text.encode("ascii", "replace")  # one byte for each code point
    spans: list[Span] = []
    over = dict.fromkeys(KINDS, 0)
    for last, (kind, length) in _keywords().iter(plain.lower().decode("ascii")):
        start = last + 1 - length
        if start < over[kind]:
            continue
        if kind == "assign":
            found = _ASSIGN.match(text, start)
            good = found and len(found[1]) >= 12
        elif kind == "access":
            found = _ACCESS.match(text, start)
            good = found and found.end() - start >= 18
        else:
            found = _ISSUED.match(text, start)
            good = found and checksum_digits(found[1]) == found[2]
        if found:
            over[kind] = found.end()
        if good:
            spans.append((start, found.end(), kind))
    marks = plain.translate(_HEX_MARKS)
    start = marks.find(_HEX_RUN)
    while start >= 0:
        end = _HEX.match(text, start).end()
        spans.append((start, end, "hex"))
        start = marks.find(_HEX_RUN, end)
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id and ``spans`` (kind, start, end).

    Positions count code points, the end is exclusive.  Null and empty texts
    have no spans; repeated rows and ids each keep their own row; other columns
    are ignored.  Texts of any length are scanned whole.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[{"kind": kind, "start": start, "end": end} for start, end, kind in scan_text(text)] for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "spans": spans})

    id_type = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        scan, f"id {id_type}, spans array<struct<kind string, start bigint, end bigint>>"
    )
    return found.withColumnRenamed("id", id_col)


def mask_text(text: str | None) -> str | None:
    """The text with each secret, or run of overlapping ones, replaced by ``[secret]``."""
    kept, over = [], 0
    for start, end, _ in scan_text(text):
        if start >= over:
            kept += [text[over:start], "[secret]"]
        over = max(over, end)
    return "".join([*kept, text[over:]]) if over else text


def mask_secrets(docs: DataFrame, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """The same rows and columns, with the secrets of ``text_col`` masked.

    ``length_col`` names a column that holds the text's length in code points
    and is brought up to date where the text changes.  Null texts stay null.
    """

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(mask_text, na_action="ignore")

    if length_col is None:
        return docs.withColumn(text_col, masked(text_col))
    changed = docs.withColumn("_masked", masked(text_col))
    length = F.when(F.col("_masked") == F.col(text_col), F.col(length_col)).otherwise(F.length("_masked"))
    columns = {text_col: F.col("_masked"), length_col: length.cast(docs.schema[length_col].dataType)}
    return changed.select(*(columns[name].alias(name) if name in columns else F.col(name) for name in docs.columns))
