"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A value is read as an integer in the domain of its format (the dates of two
centuries, the numbers of so many digits), permuted there by a keyed Feistel
network and written back in the same layout.  The permutation depends on the
key and the value alone, so equal values stay linked across documents and
different values never meet.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import secrets
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from revtide.llm.common import read

ROUNDS = 8
# The session setting that holds the key, so that it stays out of code and plans.
KEY_SETTING = "spark.revtide.pseudonym.key"
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73049  # up to 2099-12-31

# Card and account numbers, phone numbers, IPv4 addresses, dates, bank accounts and long hexadecimal secrets.
# A time or zone may follow an ISO date directly, as in 2021-02-28T12:00:00Z.
NUMBERS = re.compile(
    r"(?<![\w.])(?:"
    r"(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?![\w]|\.\d)"
    r"|(?P<date>\d{4}-\d\d-\d\d(?=[Tt]\d\d|Z\b)|(?:\d{4}-\d\d-\d\d|\d{1,2}[./]\d{1,2}[./]\d{4})(?![\w]|[./-]\d))"
    r"|(?P<ssn>\d{3}-\d\d-\d{4})(?![\w]|-\d)"
    r"|(?P<account>\d(?:[ -]?\d){12,18})(?![\w]|-\d)"
    r"|(?P<phone>\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4})(?![\w]|-\d)"
    r"|(?P<secret>(?=[a-f]*\d)[0-9a-f]{32,}|(?=[A-F]*\d)[0-9A-F]{32,})(?!\w))"
    r"|(?<!\w)(?P<iban>[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"
)
DIGIT = re.compile(r"\d")
# Anchored on the @ sign: the part before it is found by looking back from there.
MAIL_DOMAIN = re.compile(r"@(?=[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})")
MAIL_CHARACTER = re.compile(r"[\w.+%-]")
# Characters of a long mail name that are permuted as one number.
NAME_PART = 64


class Feistel:
    """Keyed permutation of ``range(size)`` for any ``size``."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode(), digest_size=32).digest()

    def __call__(self, value: int, size: int, kind: str) -> int:
        if size < 2:
            return value
        half = ((size - 1).bit_length() + 1) // 2
        mask, width = (1 << half) - 1, (half + 7) // 8
        person = f"{kind}:{size}".encode()
        while True:  # walk the cycle until the value is back in its domain
            left, right = value >> half, value & mask
            for step in range(ROUNDS):
                text = b"%d:%b:%b" % (step, person, right.to_bytes(width, "big"))
                noise = int.from_bytes(hashlib.blake2b(text, key=self.key, digest_size=min(64, width)).digest(), "big")
                left, right = right, left ^ (noise & mask)
            value = left << half | right
            if value < size:
                return value


def luhn_digit(digits: str) -> int:
    """The check digit that makes ``digits`` a valid card number."""
    total = 0
    for k, digit in enumerate(reversed(digits)):
        twice = int(digit) * (2 - k % 2)
        total += twice - 9 * (twice > 9)
    return -total % 10


def iban_check(country: str, account: str) -> int:
    """The two check digits of an international bank account number."""
    return 98 - int("".join(str(int(c, 36)) for c in account + country) + "00") % 97


def _filled(layout: str, symbols: str, of: Callable[[str], bool] = str.isdigit) -> str:
    """``layout`` with its symbols (those for which ``of`` holds) replaced in order."""
    rest = iter(symbols)
    return "".join(next(rest) if of(c) else c for c in layout)


class Pseudonyms:
    """Pseudonyms under one key; ``replace`` rewrites a text and counts what it changed."""

    def __init__(self, key: str):
        self.permute = Feistel(key)
        self.of = lru_cache(1 << 16)(self._of)

    def _digits(self, digits: str, kind: str) -> str:
        return f"{self.permute(int(digits), 10 ** len(digits), f'{kind}{len(digits)}'):0{len(digits)}d}"

    def _letters(self, text: str, kind: str) -> str:
        """Permute ASCII letters and digits within their classes, case kept."""
        radix = [10 if c.isdigit() else 26 if c.isascii() and c.isalpha() else 1 for c in text]
        value, size = 0, 1
        for c, r in zip(text, radix):
            value = value * r + (int(c) if r == 10 else ord(c.lower()) - 97 if r == 26 else 0)
            size *= r
        value, out = self.permute(value, size, f"{kind}{radix}"), []
        for c, r in zip(reversed(text), reversed(radix)):
            value, digit = divmod(value, r)
            new = c if r == 1 else str(digit) if r == 10 else chr(97 + digit)
            out.append(new.upper() if c.isupper() and r == 26 else new)
        return "".join(reversed(out))

    def _of(self, kind: str, text: str) -> str | None:
        """The pseudonym of a value, or None where its digits make no valid value."""
        digits = "".join(c for c in text if c.isdigit())
        if not text.isascii() and kind != "mail":
            return None
        if kind == "account":
            body = self._digits(digits[:-1], kind)
            # A number with a valid check digit gets a valid one again; another stays invalid.
            shift = int(digits[-1]) - luhn_digit(digits[:-1])
            return _filled(text, body + str((luhn_digit(body) + shift) % 10))
        if kind == "phone":
            if not 10 <= len(digits) <= 15:
                return None
            country = re.match(r"\+(\d{1,3}?)(?=[ .(-])", text)
            keep = country[1] if country else ""
            return _filled(text, keep + self._digits(digits[len(keep) :], kind + keep))
        if kind == "ssn":
            return _filled(text, self._digits(digits, kind))
        if kind == "ip":
            parts = [int(p) for p in text.split(".")]
            if max(parts) > 255:
                return None
            new = self.permute(int.from_bytes(bytes(parts), "big"), 1 << 32, kind)
            return ".".join(map(str, new.to_bytes(4, "big")))
        if kind == "date":
            return self._date(text)
        if kind == "secret":
            new = f"{self.permute(int(text, 16), 16 ** len(text), kind):0{len(text)}x}"
            return new.upper() if text.isupper() else new
        if kind == "iban":
            compact = text.replace(" ", "")
            if not 15 <= len(compact) <= 34 or iban_check(compact[:2], compact[4:]) != int(compact[2:4]):
                return None
            body = self._letters(compact[4:], kind + compact[:2])
            return _filled(text, f"{compact[:2]}{iban_check(compact[:2], body):02d}{body}", str.isalnum)
        parts = range(0, len(text), NAME_PART)
        return "".join(self._letters(text[k : k + NAME_PART], f"{kind}{k or ''}") for k in parts)

    def _date(self, text: str) -> str | None:
        iso = "-" in text
        parts = [int(p) for p in re.split(r"[-./]", text)]
        year, month, day = parts if iso else (parts[2], parts[1], parts[0])
        month_first = not iso and month > 12
        if month_first:
            month, day = day, month
        try:
            at = dt.date(year, month, day).toordinal() - FIRST_DAY
        except ValueError:
            return None
        if not 0 <= at < DAYS:
            return None
        new = dt.date.fromordinal(self.permute(at, DAYS, "date") + FIRST_DAY)
        if iso:
            return new.isoformat()
        mark = "." if "." in text else "/"
        first, second = (new.month, new.day) if month_first else (new.day, new.month)
        return f"{first:02d}{mark}{second:02d}{mark}{new.year}"

    def replace(self, text: str) -> tuple[str, int]:
        """``text`` with pseudonyms in place of personal values, and their number."""
        out, last = [], 0
        for start, end, kind in self.found(text):
            new = self.of(kind, text[start:end])
            if new is not None:
                out += [text[last:start], new]
                last = end
        return "".join([*out, text[last:]]) if out else text, len(out) // 2

    @staticmethod
    def found(text: str) -> list[tuple[int, int, str]]:
        """Spans that look like personal values, in order and apart: start, end, kind."""
        spans, digit = [], DIGIT.search(text)
        while digit:  # no value crosses lines, and all of these have a digit
            line, end = text.rfind("\n", 0, digit.start()) + 1, text.find("\n", digit.start())
            end = len(text) if end < 0 else end
            spans += [(m.start(), m.end(), m.lastgroup) for m in NUMBERS.finditer(text, line, end)]
            digit = DIGIT.search(text, end)
        for at in MAIL_DOMAIN.finditer(text) if "@" in text else ():
            start = at.start()
            while start and MAIL_CHARACTER.match(text, start - 1):
                start -= 1
            if start < at.start():
                spans.append((start, at.start(), "mail"))
        apart, last = [], 0
        for start, end, kind in sorted(spans, key=lambda s: (s[0], -s[1])):
            if start >= last:
                apart.append((start, end, kind))
                last = end
        return apart


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id, text, n_replaced``: every whole text of ``docs`` with pseudonyms under a secret ``key``.

    Whoever has the key can undo the pseudonyms, so an empty one is an error.
    Invalid values (an impossible date, an address part over 255, a bank
    account with wrong check digits) stay as they are.  A null text stays null
    with 0 replaced; each input row gives one row and other columns are
    ignored.  Texts stream through in Arrow batches, without a shuffle.
    """

    if not key:
        raise ValueError(f"pseudonyms need a secret key, such as the session's {KEY_SETTING}")

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Pseudonyms(key)
        for batch in batches:
            done = [(None, 0) if text.as_py() is None else names.replace(text.as_py()) for text in batch["text"]]
            texts, counts = zip(*done) if done else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.string()), pa.array(counts, pa.int64())], ["doc_id", "text", "n_replaced"]
            )

    return docs.select("doc_id", "text").mapInArrow(rewritten, "doc_id long, text string, n_replaced long")


def pseudonymized_documents(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """``documents`` with personal numbers, dates and mail addresses replaced by stable pseudonyms.

    Without a ``key`` here or in the session's settings, one is drawn and
    forgotten: values are then linked within this result, not with others.
    """
    key = key or spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return pseudonymize(read(spark, base_dir, "documents"), key)
