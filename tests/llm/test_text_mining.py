"""Personal data, phrases and spellings against plain versions that look at every place of every text."""

# Texts, numbers, addresses and accounts below are made up for the tests.

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from dinewell.llm.collocations import collocations
from dinewell.llm.personal_data import KINDS, PATTERN_KINDS, find_personal_data, scan_text, worth_scanning
from dinewell.llm.spelling import count_words, spelling_groups

DOCS = "doc_id long, text string, lang string, word string, n long, code long"


def table(spark, rows):
    """Documents (id, text, lang) with columns whose names the operators use as well."""
    return spark.createDataFrame([(*row, "x", 7, None) for row in rows], DOCS)


def checked(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def plain_spans(text):
    digits = lambda found: re.sub("[^0-9]", "", found)
    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda found: all(int(part) < 256 for part in found.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda found: 12 <= len(digits(found)) <= 19 and checked(digits(found))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda found: 9 <= len(digits(found)) <= 15),
    }
    spans = [(m.start(), m.end(), kind) for kind, (pattern, good) in tests.items() for m in re.finditer(pattern, text) if good(m[0])]
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def test_personal_data_equals_plain_patterns():
    draw = random.Random(5)
    for _ in range(20_000):
        text = "".join(draw.choice("0123456789 00.@-+(aZ_é1.1@") for _ in range(draw.randint(0, 60)))
        assert [span[:3] for span in scan_text(text) if span[2] in PATTERN_KINDS] == plain_spans(text)


def test_accounts_and_local_phones_equal_plain_patterns():
    account = "NO9386011117947"
    accounts = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}"
    phones = r"(?<![0-9A-Za-z+.])\(?0[0-9](?:[ ()/-]{0,2}[0-9]){5,11}(?![0-9])"
    draw, seen = random.Random(6), Counter()
    for _ in range(20_000):
        text = "tel " + "".join(draw.choices((account, "030", "12", "3456", "(", ")", " ", "-", "+", ".", "a", "é", "A", "\n"), k=9))[:36]
        starts = [m.start() for m in re.finditer(accounts, text) if re.match(rf"{account}(?![^\W_])", text[m.start() :])]
        want = [(start, start + len(account), "iban") for start in starts]
        got = [span[:3] for span in scan_text(text)]
        others = [span for span in got if span[2] != "local_phone"]
        free = lambda m: all(m.end() <= start or end <= m.start() for start, end, _ in others)
        want += [(*m.span(), "local_phone") for m in re.finditer(phones, text) if free(m)]
        assert [span for span in got if span[2] not in PATTERN_KINDS] == sorted(want)
        seen.update(kind for _, _, kind in want)
    assert min(seen["iban"], seen["local_phone"]) > 500


def test_only_texts_that_can_hold_personal_data_are_scanned():
    assert worth_scanning(pa.array([None, "", "In 1998, 12 of 300 (4 %) came @ 7.30 to room B12."])).to_pylist() == [None] * 3
    draw = random.Random(7)
    pieces = ("NO9386011117947", "4111 1111 1111 1111", "+1 (2) 3456789", "0301234", "1.1.1.1", "a@b.c", *"0123456789 00.@-+(aZ_é1.1@\n")
    texts = ["tel " + "".join(draw.choices(pieces, k=draw.randint(0, 12))) for _ in range(20_000)]
    kept = worth_scanning(pa.array(texts)).to_pylist()
    assert [scan_text(text) for text in kept] == [scan_text(text) for text in texts]
    # Each of these is the shortest of its kind.
    shortest = ["a@b.c", "1.1.1.1", "000000000000", "+123456789", "NO9386011117947", "tel 0301234"]
    assert all(map(scan_text, shortest)) and worth_scanning(pa.array(shortest)).to_pylist() == shortest


def test_words_nearby_and_check_digits_decide():
    kinds = lambda text: [(text[start:end], kind, score) for start, end, kind, score in scan_text(text)]
    account = "DE89 3704 0044 0532 0130 00"
    assert kinds(f"Pay {account} NOW") == [(account, "iban", 0.9)]
    assert kinds(account.replace("89", "88", 1)) == []
    assert kinds("sum 030 1234567") == []
    assert kinds("tel. 030 1234567") == [("030 1234567", "local_phone", 0.6)]
    assert kinds("server 10.0.0.1") == [("10.0.0.1", "ip", 0.8)] and kinds("version 10.0.0.1") == [("10.0.0.1", "ip", 0.2)]


def test_personal_data_of_odd_rows(spark):
    long = "a" * 300_000 + "@" + "1." * 100_000
    found = find_personal_data(table(spark, [(1, None, None), (1, "", None), (1, "é a@b.cd", "x"), (None, "a@b.cd", "x"), (2, long, "x")]))
    got = sorted((str(r.doc_id), [(s.start, s.end) for s in r.spans]) for r in found.collect())
    assert got[:4] == [("1", []), ("1", []), ("1", [(2, 8)]), ("2", got[3][1])] and got[4] == ("None", [(0, 6)])
    assert find_personal_data(table(spark, [])).count() == 0
    ids = find_personal_data(table(spark, [(2**53 + 1, "x", "x"), (None, "x", "x")]).coalesce(1))
    assert {row.doc_id for row in ids.collect()} == {2**53 + 1, None}


def plain_collocations(rows, top, min_count):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for length in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[at : at + length]) for at in range(len(words) - length + 1))
    for lang, count in counts.items():
        phrases = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= min_count}
        inside = {part for phrase, a in phrases.items() if len(phrase) == 3 for part in (phrase[:2], phrase[1:]) if 2 * a >= count[part]}
        best = []
        for phrase, a in phrases.items():
            if phrase not in inside:
                score, _, left, right = min(
                    (10**6 * a * a // (count[phrase[:cut]] * count[phrase[cut:]]), cut, count[phrase[:cut]], count[phrase[cut:]]) for cut in range(1, len(phrase))
                )
                best.append((-score, -a, " ".join(phrase), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, phrase, -a, left, right, totals[lang], -score))
    return sorted(out)


def test_collocations_equal_a_count_of_all_phrases(spark):
    draw = random.Random(6)
    words = ["a", "B", "b", "cd", "é", "a.", "b,", "d\tq", "x;y", "\n", "d:", "!"]
    rows = [(n, " ".join(draw.choice(words) for _ in range(draw.randint(0, 80))), draw.choice(["en", "de", None])) for n in range(150)]
    rows += [(200, None, "en"), (201, "", "fr"), (202, "a cd", "en")] + [(203, "one two three four", "en")] * 12
    for top in (2000, 7):
        assert sorted(tuple(r) for r in collocations(table(spark, rows), top=top).collect()) == plain_collocations(rows, top, 10)
    assert collocations(table(spark, [])).count() == 0


@pytest.mark.parametrize("letters", ["abc", "abcdefghijéß"])
def test_spellings_equal_a_comparison_of_all_words(spark, letters):
    draw = random.Random(7)
    texts = ["".join(draw.choice(letters + " ") for _ in range(4000)) for _ in range(3)]
    texts += ["Colour colour colour colouR colour colour color color color colores", None, "", "1 2"]
    docs = table(spark, [(n, text, None) for n, text in enumerate(texts)])
    counts = Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", (text or "").lower()))
    words = {word: n for word, n in counts.items() if len(word) >= 3 and n >= 2}

    def near(a, b):
        short, long = sorted((a, b), key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return len(long) - len(short) == 1 and any(long[:at] + long[at + 1 :] == short for at in range(len(long)))

    want = {}
    for word, n in words.items():
        others = [other for other in words if near(word, other)]
        best = min(others, key=lambda other: (-words[other], other), default=None)
        want[word] = (n, len(others), best if best and words[best] >= 2 * n else None)
    got = spelling_groups(count_words(docs, min_length=3, min_count=2)).collect()
    assert {r.word: (r.n, r.n_near, r.form) for r in got} == want and len(got) == len(want)
    for row in got:
        root = row.word
        while want[root][2]:
            root = want[root][2]
        assert (row.root, row.form_n) == (root, words.get(row.form))


def test_spellings_of_an_empty_table_and_of_a_long_word(spark):
    assert spelling_groups(count_words(table(spark, []))).count() == 0
    long = "ab" * 30_000
    rows = spelling_groups(count_words(table(spark, [(1, f"{long} {long} {long} {long}c", None)] * 3)))
    got = {str(len(r.word)): (r.n, r.n_near, r.form and len(r.form)) for r in rows.collect()}
    assert got == {"60000": (9, 1, None), "60001": (3, 1, 60000)}
