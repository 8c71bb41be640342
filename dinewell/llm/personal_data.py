"""Find personal data in texts.

Regular expressions propose spans.  Validators confirm them: the Luhn digit of
card numbers, the remainder modulo 97 of bank account numbers, the range of
address parts, the number of digits of telephone numbers.  Words near a span
then raise or lower its score.  A telephone number in local notation looks like
any other number, so it is reported only where a word nearby speaks for it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans of one start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")
PATTERN_KINDS = KINDS[:4]
#: Spans of the other kinds need this score.
MIN_SCORE = 0.5
#: Characters before and after a span in which words count as near.
NEAR = 40

# Patterns start only where a run of their characters starts and never give a
# character back, so the time grows with the text and not with its square.
# They look back from behind their first character, because a search passes over
# other characters several times faster if a pattern begins with one it requires.
_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?:\x20?[A-Z0-9]){11,30}")
_LOCAL_PHONE = re.compile(r"(?:\((?<![0-9A-Za-z+.].)0|0(?<![0-9A-Za-z+.].))[0-9](?:[\x20()/-]{0,2}[0-9]){5,11}(?![0-9])")

#: Every span holds one of these: a mail host, a number of at least seven characters, or the start of an account number.
_SIGN = r"@[A-Za-z0-9-]+\.|[0-9][\x20()./0-9-]{5,}[0-9]|[A-Z]{2}[0-9]{2}[\x20A-Z0-9]{11}"

#: Length of bank account numbers by country.
_IBAN_LENGTHS = {
    "AD": 24, "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18,
    "FR": 27, "GB": 22, "GI": 23, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27,
}

#: Score of a span by its form alone, and the words that raise it.
_FORM = {"email": 0.8, "ip": 0.5, "card": 0.7, "phone": 0.7, "iban": 0.9, "local_phone": 0.3}
_FOR = {
    "email": "email e-mail mail contact write",
    "ip": "ip address host server client login",
    "card": "card credit debit visa mastercard amex payment carte karte tarjeta",
    "phone": "phone telephone tel call mobile cell fax whatsapp telefon téléphone teléfono móvil handy",
    "iban": "iban bank account konto compte cuenta",
}
_FOR["local_phone"] = _FOR["phone"]
#: Words that speak for a number of another sort.
_AGAINST = frozenset("version release isbn issn order invoice article sku build serial".split())
_WORDS = {kind: frozenset(words.split()) for kind, words in _FOR.items()}
_WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)*")


def luhn(digits: str) -> bool:
    """Whether the last digit of a number checks the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether the two check digits of a bank account number fit the rest."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    over, at = 0, text.find("@")
    while at >= 0:
        found = _MAIL_HOST.match(text, at)
        start = at
        while found and start > over and text[start - 1] in _MAIL_NAME:
            start -= 1
        if start < at:
            over = found.end()
            yield start, over
        at = text.find("@", max(at + 1, over))


def _account_end(text: str, start: int, end: int) -> int | None:
    """Where the account number that starts here ends, if its check digits are right."""
    size, place = _IBAN_LENGTHS.get(text[start : start + 2], 0), start
    account = ""
    while place < end and len(account) < size:
        account += text[place].strip()
        place += 1
    whole = size and len(account) == size and not text[place : place + 1].isalnum()
    return place if whole and mod_97(account) else None


def _confirmed(text: str) -> Iterator[tuple[int, int, str]]:
    """Spans that their validators accept; a match that fails still uses up its characters."""
    for start, end in _emails(text):
        yield start, end, "email"
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found[0].split(".")):
            yield *found.span(), "ip"
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 12:
            digits = found[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                yield *found.span(), "card"
    for found in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, found[0])) <= 15:
            yield *found.span(), "phone"
    for found in _IBAN.finditer(text):
        end = _account_end(text, *found.span())
        if end:
            yield found.start(), end, "iban"


def _score(text: str, start: int, end: int, kind: str) -> float:
    """The form's score, 0.3 more with a fitting word nearby, 0.3 less with one that speaks against it."""
    around = f"{text[max(0, start - NEAR) : start]} {text[end : end + NEAR]}".lower()
    words = set(_WORD.findall(around))
    return round(min(1.0, _FORM[kind] + 0.3 * bool(words & _WORDS[kind]) - 0.3 * bool(words & _AGAINST)), 2)


def scan_text(text: str | None) -> list[tuple[int, int, str, float]]:
    """Spans (start, end, kind, score) of the personal data in one text, in code points.

    Matches of one kind don't overlap and the leftmost counts.  E-mail and
    network addresses, cards and international telephone numbers are reported
    with any score, the other kinds from :data:`MIN_SCORE`, and local telephone
    numbers only outside all other spans.  Null is empty.
    """
    if not text:
        return []
    confirmed = list(_confirmed(text))
    taken = bytearray(len(text))
    for start, end, _ in confirmed:
        taken[start:end] = b"x" * (end - start)
    local = [found.span() for found in _LOCAL_PHONE.finditer(text)]
    confirmed += [(start, end, "local_phone") for start, end in local if not any(taken[start:end])]
    spans = [(start, end, kind, _score(text, start, end, kind)) for start, end, kind in confirmed]
    kept = [span for span in spans if span[2] in PATTERN_KINDS or span[3] >= MIN_SCORE]
    return sorted(kept, key=lambda span: (span[0], KINDS.index(span[2])))


def worth_scanning(texts: pa.Array) -> pa.Array:
    """The texts, with null for those in which :func:`scan_text` can't find anything."""
    return pc.if_else(pc.match_substring_regex(texts, _SIGN), texts, None)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id and ``spans`` (kind, start, end, score).

    Positions count code points, the end is exclusive.  Null and empty texts
    have no spans; repeated rows and ids each keep their own row; other columns
    are ignored.  Texts of any length are scanned whole.
    """

    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = worth_scanning(batch["text"]).to_pylist()
            found = [[dict(zip(("start", "end", "kind", "score"), span, strict=True)) for span in scan_text(text)] for text in texts]
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "spans": pa.array(found, pa.list_(span_type))})

    id_type = docs.schema[id_col].dataType.simpleString()
    spans = "array<struct<kind string, start bigint, end bigint, score double>>"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, f"id {id_type}, spans {spans}").withColumnRenamed("id", id_col)
