"""Replacing personal data by pseudonyms of the same format.

A found value is checked (digits that must add up, dates that exist), turned into a number,
permuted among all values of its format by a keyed Feistel network, and written back in the
same layout. Equal values get equal pseudonyms in all documents; whoever has the key can
undo it.
"""

from __future__ import annotations

import bisect
import datetime as dt
import functools
import hashlib
import ipaddress
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"]
#: How dates are written. A date that fits two of them is read by the first.
DATE_FORMATS = [re.compile(pattern) for pattern in (
    r"(?P<y>\d{4})(?P<gap>[-/])(?P<m>\d\d)(?P=gap)(?P<d>\d\d)", r"(?P<d>\d\d)(?P<gap>[/.])(?P<m>\d\d)(?P=gap)(?P<y>\d{4})",
    r"(?P<m>\d\d)/(?P<d>\d\d)/(?P<y>\d{4})", rf"(?P<d>\d\d?) (?P<m>{'|'.join(MONTHS)}) (?P<y>\d{{4}})",
    rf"(?P<m>{'|'.join(MONTHS)}) (?P<d>\d\d?), (?P<y>\d{{4}})")]

#: What may be personal; the check decides. A value starts and ends at the edge of a word.
PATTERNS = {
    "secret": r"(?<![0-9A-Za-z_-])(?:[a-z]{2,5}_){0,2}(?=\d*[A-Za-z])[0-9A-Za-z]{16,}(?![0-9A-Za-z_-])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "date": r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![./-]?\d)"
            rf"|(?<![\w./-])(?:\d\d? (?:{'|'.join(MONTHS)})|(?:{'|'.join(MONTHS)}) \d\d?,) \d{{4}}(?!\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\.?\d)"
             r"|(?<![\w(])\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])"
             r"|(?<![\w.+-])\d{3}\.\d{3}\.\d{4}(?![.-]?\d)|(?<!\d )(?<![\w.+-])0\d{2,4} \d{3,4} \d{3,4}(?![ .-]?\d)",
    "ssn": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])",
    "ipv6": r"(?<![\w:.])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
}
NUMBERS = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
#: A match may take in words or numbers beside the value; then parts of it are tried.
WHOLE = {kind: re.compile(f"(?P<{kind}>{pattern})") for kind, pattern in PATTERNS.items()}
GAP = re.compile(r"[ .-]")
#: How cards are written. Among many short numbers some digits always add up, so parts must look like this.
CARD_GROUPS = re.compile(r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{4,5}")
#: Digits that aren't far apart; all numbers lie around them, and most text has none.
AROUND = 40
DIGITS = re.compile(r"\d(?:\D{0,40}\d)*")
EMAIL = re.compile(r"(?<![\w.+%-])([\w.+%-]+)@(?=[\w-]+(?:\.[\w-]+)+)")
SECRET_BEFORE = re.compile(r"(?:key|token|secret|passw(?:or)?d|credential)s?[\"']?\s*[:=]?\s*[\"']?$", re.I)
#: Keys that show by their form what they are.
KNOWN_SECRET = re.compile(r"AKIA[0-9A-Z]{16}|gh[opsur]_[0-9A-Za-z]{36}")


@functools.cache
def _days(month_first: bool) -> list[int]:
    """The days of the period in order; with the month first only those that can't be read the other way round."""
    return [day for day in range(FIRST_DAY, LAST_DAY + 1) if not month_first or dt.date.fromordinal(day).day > 12]


class Feistel:
    """Keyed permutations of 0 to n - 1 for any n."""

    def __init__(self, key: bytes, undo: bool = False):
        self.key, self.undo = hashlib.blake2b(key).digest(), undo

    def _round(self, kind: str, k: int, half: int) -> int:
        text = f"{kind}|{k}|{half}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=self.key, digest_size=32).digest(), "big")

    def permute(self, x: int, n: int, kind: str) -> int:
        """The pseudonym of x. ``kind`` separates formats that have equally many values."""
        wide = math.isqrt(n - 1) + 1 if n > 1 else 1
        narrow = -(-n // wide)
        while True:  # the grid may hold a few numbers from n on; those are permuted again
            left, right = divmod(x, narrow)
            for k in reversed(range(ROUNDS)) if self.undo else range(ROUNDS):
                sign = -1 if self.undo else 1
                if k % 2:
                    right = (right + sign * self._round(kind, k, left)) % narrow
                else:
                    left = (left + sign * self._round(kind, k, right)) % wide
            x = left * narrow + right
            if x < n:
                return x

    def digits(self, digits: str, kind: str) -> str:
        return f"{self.permute(int(digits), 10 ** len(digits), f'{kind}{len(digits)}'):0{len(digits)}d}"

    def characters(self, text: str, kind: str, letters: int = 26) -> str:
        """Digits become digits and letters letters of the same case; all else stays."""
        places = [(10, 48) if "0" <= c <= "9" else (letters, 65 if c < "a" else 97) if "A" <= c <= "Z" or "a" <= c <= "z" else (1, ord(c))
                  for c in text]
        x, n = 0, 1
        for c, (size, first) in zip(text, places):
            x, n = x * size + ord(c) - first, n * size
        layout = "".join("9" if size == 10 else "a" if size > 1 else chr(first) for size, first in places)
        x, out = self.permute(x, n, f"{kind}{layout}"), []
        for size, first in reversed(places):
            x, digit = divmod(x, size)
            out.append(chr(first + digit))
        return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits`` in a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[::-2])
    return str(-(doubled + sum(map(int, digits[-2::-2]))) % 10)


def _iban_rest(country: str, check: str, account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account + country + check)) % 97


def _in_layout(new: str, old: str) -> str:
    """The characters of ``new`` where ``old`` has letters or digits."""
    characters = iter(new)
    return "".join(next(characters) if c.isalnum() else c for c in old)


def _other_date(value: str, feistel: Feistel) -> str | None:
    for layout in DATE_FORMATS:
        if not (match := layout.fullmatch(value)):
            continue
        named = match["m"] in MONTHS
        try:
            day = dt.date(int(match["y"]), MONTHS.index(match["m"]) + 1 if named else int(match["m"]), int(match["d"])).toordinal()
        except ValueError:
            continue
        days = _days(layout is DATE_FORMATS[2])
        place = bisect.bisect_left(days, day)
        if place == len(days) or days[place] != day:
            return None
        new = dt.date.fromordinal(days[feistel.permute(place, len(days), "date")])
        parts = {"y": f"{new.year:04d}", "m": MONTHS[new.month - 1] if named else f"{new.month:02d}", "d": str(new.day) if named else f"{new.day:02d}"}
        for part in sorted(parts, key=match.start, reverse=True):
            value = value[:match.start(part)] + parts[part] + value[match.end(part):]
        return value
    return None


def pseudonym(kind: str, value: str, before: str, feistel: Feistel) -> str | None:
    """The pseudonym of a value, or None if it isn't valid for its kind."""
    plain = re.sub(r"[^0-9A-Za-z]", "", value)
    if kind == "card" and luhn_digit(plain[:-1]) == plain[-1] and len(set(plain)) > 1:
        new = feistel.digits(plain[:-1], kind)
        return _in_layout(new + luhn_digit(new), value)
    if kind == "ip" and all(int(part) < 256 for part in value.split(".")):
        new = feistel.permute(int.from_bytes(bytes(map(int, value.split("."))), "big"), 1 << 32, kind)
        return ".".join(map(str, new.to_bytes(4, "big")))
    if kind == "phone" and 9 <= len(plain) <= 15:
        country = re.match(r"\+(\d{1,3})(?=\D)", value)
        start = country.end() if country else int(value[0] == "0")
        kept = len(country[1]) if country else start
        return value[:start] + _in_layout(feistel.digits(plain[kept:], kind), value[start:])
    if kind == "ssn" and plain[:3] not in ("000", "666") and plain[0] != "9" and plain[3:5] != "00" and plain[5:] != "0000":
        area, rest = divmod(int(plain), 10 ** 6)
        group, serial = divmod(rest, 10 ** 4)
        x = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
        x, serial = divmod(feistel.permute(x, 898 * 99 * 9999, kind), 9999)
        area, group = divmod(x, 99)
        return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"
    if kind == "iban" and _iban_rest(plain[:2], plain[2:4], plain[4:]) == 1:
        account = feistel.characters(plain[4:], plain[:2])
        return _in_layout(f"{plain[:2]}{98 - _iban_rest(plain[:2], '00', account):02d}{account}", value)
    if kind == "ipv6":
        try:
            ipaddress.IPv6Address(value)
        except ValueError:
            return None
        return feistel.characters(value, kind, 6)
    if kind == "date":
        return _other_date(value, feistel)
    if kind == "secret" and (KNOWN_SECRET.fullmatch(value) or SECRET_BEFORE.search(before)):
        if len(value) >= 32 and re.fullmatch("[0-9A-Fa-f]+", value):
            return feistel.characters(value, kind, 6)
        start = 4 if value.startswith("AKIA") else value.rfind("_") + 1  # says whose key it is
        if re.search(r"\d", value[start:]) and re.search("[A-Za-z]", value[start:]):
            return value[:start] + feistel.characters(value[start:], kind)
    return None


def _values(match: re.Match, inner: bool) -> Iterator[str]:
    """The match and the shorter ones from its start that end at a gap. ``inner``: it starts within one that failed."""
    kind, value = match.lastgroup, match[0]
    for end in [len(value), *reversed([gap.start() for gap in GAP.finditer(value)])]:
        part = CARD_GROUPS if kind == "card" and (inner or end < len(value)) else WHOLE[kind]
        if end == len(value) and part is WHOLE[kind] or part.fullmatch(value, 0, end):
            yield value[:end]


def _readings(match: re.Match, end: int) -> Iterator[re.Match]:
    """The match, and what starts at the same place but is of a later kind."""
    yield match
    kinds = list(PATTERNS)
    for kind in kinds[kinds.index(match.lastgroup) + 1:]:
        if other := WHOLE[kind].match(match.string, match.start(), end):
            yield other


def replace_private(text: str, feistel: Feistel) -> tuple[str, Counter]:
    """The text with pseudonyms, and how many values of each kind were replaced."""
    found: Counter = Counter()
    parts, done = [], 0
    for digits in DIGITS.finditer(text):
        at, end = max(done, digits.start() - AROUND), min(len(text), digits.end() + AROUND)
        failed = 0
        while match := NUMBERS.search(text, at, end):
            before = text[max(0, match.start() - 24):match.start()]
            for kind, value in ((m.lastgroup, value) for m in _readings(match, end) for value in _values(m, match.start() < failed)):
                new = pseudonym(kind, value, before, feistel)
                if new is not None:
                    found[kind] += 1
                    parts += text[done:match.start()], new
                    at = done = match.start() + len(value)
                    break
            else:  # a valid value may start at the next group
                gap, failed = GAP.search(match[0]), max(failed, match.end())
                at = match.start() + gap.end() if gap else match.end()
    text = "".join([*parts, text[done:]])

    def email(match: re.Match) -> str:
        found["email"] += 1
        return feistel.characters(match[1], "email") + "@"

    return EMAIL.sub(email, text) if "@" in text else text, found


def _replaced(key: bytes, undo: bool, text_column: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feistel = Feistel(key, undo)
        for batch in batches:
            results = [(None, {}) if text is None else replace_private(text, feistel) for text in (x.as_py() for x in batch.column(text_column))]
            columns = batch.columns
            columns[text_column] = pa.array([text for text, _ in results], pa.string())
            counts = pa.array([list(found.items()) for _, found in results], pa.map_(pa.string(), pa.int64()))
            yield pa.RecordBatch.from_arrays([*columns, counts], [*batch.schema.names, "replaced"])
    return run


def pseudonymise(docs: DataFrame, key: bytes, text_column: str = "text", undo: bool = False) -> DataFrame:
    """Replace personal data in whole texts by pseudonyms of the same format.

    Covers e-mail names, card numbers, bank accounts (IBAN), phone and social security
    numbers, IP addresses, dates from 1900 to 2099 (in figures or with English month names), and
    secrets that follow a word such as "token" or have a known form. Numbers whose check fails are left alone, but a valid one beside
    other numbers or words is found.

    Returns every input row with the text replaced, all other columns as they are, and
    ``replaced``, a map from kind to the number of replaced values; an input column of that
    name gives way. A null text stays null. The same ``key`` always gives the same
    pseudonyms; with ``undo`` it restores the original values, except where a pseudonym and a
    number right beside it happen to form a longer valid number.
    """
    rows = docs.drop("replaced").withColumn(text_column, F.col(text_column).cast("string"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(_replaced(key, undo, rows.columns.index(text_column)), f"{schema}, replaced map<string, long>")
