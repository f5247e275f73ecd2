"""Format-preserving pseudonyms for personal data.

Numbers, dates and addresses that pass the checks of their kind are replaced by others of
the same format. The replacement is a permutation under a secret key: equal values get
equal pseudonyms in every document, so that they stay linked, and different ones never
meet. Separators, letter case and check digits keep their form.

The permutation is a Feistel network on a pair of numbers, with modular addition in place
of exclusive-or; values outside the format's range are permuted again until they fall
into it.
"""

from __future__ import annotations

import re
from calendar import monthrange
from collections.abc import Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from ipaddress import AddressValueError, IPv6Address
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
_HEXADECIMAL = "0123456789abcdef"
#: Longer values are permuted in pieces of so many characters.
PIECE = 512

_FOUND = re.compile(r"""
    (?P<email> (?<![\w.%+-]) [\w.%+-]{1,64} @ (?:[A-Za-z0-9-]{1,63}\.){1,8} [A-Za-z]{2,24} (?![\w@]) )
  | (?P<credential> (?<![A-Za-z0-9]) (?:AKIA|ASIA)[A-Z0-9]{16} (?![A-Za-z0-9])
        | (?i:password|passwd|token|secret|api[_-]?key) ["']? \s{0,3} [=:] \s{0,3} (?:
            "(?:[^"\\\n]|\\.){8,}+(?=") | '(?:[^'\\\n]|\\.){8,}+(?=') | ["']?(?:[^\s"']|["'](?=\w)){8,}+ ) )
  | (?P<account> (?<![A-Za-z0-9]) [A-Z]{2}\d{2} (?:[ ]?[A-Z0-9]{4}){2,7} (?:[ ]?[A-Z0-9]{1,3})? (?![A-Za-z0-9]) )
  | (?<![\w:.]) (?P<long_address> (?:[0-9A-Fa-f]{0,4}:){2,7} [0-9A-Fa-f]{0,4} ) (?![\w:])
  | (?<![\w.+-]) (?:
        (?: (?P<date> \d{4}-\d\d-\d\d | \d\d?[./]\d\d?[./]\d{4} )
          | (?P<identity> \d{3}-\d\d-\d{4} )
          | (?P<address> \d{1,3} (?:\.\d{1,3}){3} ) ) (?! [.-]?\d | (?!T\d\d:) [A-Za-z_] )
      | (?P<card> \d{13,19} | \d{4} (?:[ -]?\d{4}){3} | \d{4} [ -]? \d{6} [ -]? \d{4,5} ) (?! \.?\d | [A-Za-z_] )
      | (?P<digits> \d (?:[ -]?\d){12,18} ) (?! [.-]?\d | [A-Za-z_] )
    )
  | (?P<phone> (?<![\w+]) (?: \+\d{1,3} [ .-]? \(?\d{1,4}\)? (?:[ .-]?\d{2,4}){2,4} | \(\d{3}\)[ ]?\d{3}-\d{4}
        | (?<!\d[.-]) \d{3}(?:-\d{3}-|\.\d{3}\.)\d{4} (?![.-]?\d) ) (?!\d) )
""", re.VERBOSE)
#: A card number in groups of any size, perhaps with other numbers behind it.
_DIGITS = re.compile(r"\d(?:[ -]?\d){12,18}(?![.-]?\d|[A-Za-z_])")
#: No card number is written in more groups.
CARD_GROUPS = 5
_MAY_HOLD = re.compile(r"[\d@]|::|(?i:password|passwd|token|secret|key)[\"']?\s{0,3}[=:]")


@lru_cache(maxsize=10_000)
def alphabet_of(character: str) -> str:
    """The digits, or the letters of the same case beside ``character``; empty for any other character."""
    if "0" <= character <= "9":
        return "0123456789"
    if not character.isalpha():
        return ""
    start = ord(character) & ~63
    return "".join(c for c in map(chr, range(start, start + 64)) if c.isalpha() and c.islower() == character.islower())


def luhn_digit(digits: str) -> str:
    """The check digit that belongs behind ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _account_number(text: str) -> int:
    """An account number's value for its check by 97, with the first four characters last."""
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4]))


def _is_identity(text: str) -> bool:
    """Whether such a nine-digit identity number can exist."""
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def _day(text: str) -> tuple[int, str] | None:
    """The ordinal of a date, and its format; null if no such day exists in the range."""
    parts = re.split(r"[-./]", text)
    if "-" in text:
        orders = [("ymd", parts)]
    else:  # day first, unless only the other order is a date
        orders = [("dmy", parts[::-1])] + [("mdy", [parts[2], parts[0], parts[1]])] * ("/" in text)
    for form, (year, month, day) in orders:
        y, m, d = int(year), int(month), int(day)
        if 1900 <= y <= 2099 and 1 <= m <= 12 and 1 <= d <= monthrange(y, m)[1]:
            return date(y, m, d).toordinal(), form
    return None


class Pseudonymizer:
    """Replaces personal data in texts under one key."""

    def __init__(self, key: bytes):
        self.key = blake2b(key, digest_size=32).digest()
        self.known = lru_cache(maxsize=100_000)(self._pseudonym)

    def permute(self, value: int, size: int, kind: str) -> int:
        """Where a permutation of 0 .. ``size`` - 1 puts ``value``; each ``kind`` has its own."""
        side = isqrt(max(0, size - 1)) + 1
        width = (side.bit_length() + 7) // 8 + 8
        while True:
            high, low = divmod(value, side)
            for step in range(ROUNDS):
                told = blake2b(f"{kind}/{size}/{step}/{low}".encode(), key=self.key, digest_size=64).digest()
                while len(told) < width:
                    told += blake2b(told[-64:], key=self.key, digest_size=64).digest()
                high, low = low, (high + int.from_bytes(told[:width])) % side
            value = high * side + low
            if value < size:
                return value

    def characters(self, text: str, kind: str, alphabet: str = "") -> str:
        """``text`` with each letter and digit replaced by one of ``alphabet``, or of its own where that is empty.

        In a long text, the permutation of each piece depends on all that stands before it.
        """
        if len(text) > PIECE:
            before, out = blake2b(key=self.key), []
            for at in range(0, len(text), PIECE):
                piece = text[at:at + PIECE]
                out.append(self.characters(piece, f"{kind}/{before.hexdigest()}", alphabet))
                before.update(piece.encode())
            return "".join(out)
        own = [alphabet or alphabet_of(c) for c in text]
        value, size = 0, 1
        for c, a in zip(text, own):
            if a:
                value, size = value * len(a) + a.index(c), size * len(a)
        value, out = self.permute(value, size, f"{kind}/{' '.join(a[:1] for a in own)}"), []
        for c, a in zip(reversed(text), reversed(own)):
            if a:
                value, at = divmod(value, len(a))
                c = a[at]
            out.append(c)
        return "".join(reversed(out))

    def _pseudonym(self, kind: str, text: str) -> str | None:
        """The pseudonym of a value; null if it fails the checks of its kind."""
        if kind == "email":
            name, at, host = text.rpartition("@")
            return self.characters(name, kind) + at + host
        if kind == "credential":
            cut = 4 if text.startswith(("AKIA", "ASIA")) else re.match(r".*?[=:]\s*[\"']?", text, re.DOTALL).end()
            value = text[cut:]
            if not any(map(alphabet_of, value)):
                return None
            alphabet = next((a for a in (_HEXADECIMAL, _HEXADECIMAL.upper()) if not value.strip(a)), "")
            return text[:cut] + self.characters(value, kind, alphabet)
        if kind == "date":
            found = _day(text)
            if not found:
                return None
            new = date.fromordinal(self.permute(found[0] - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, kind) + FIRST_DAY)
            numbers = {"y": f"{new.year}", "m": f"{new.month:02}", "d": f"{new.day:02}"}
            return re.search(r"[-./]", text)[0].join(numbers[c] for c in found[1])
        if kind == "address":
            parts = list(map(int, text.split(".")))
            if max(parts) > 255:
                return None
            return ".".join(map(str, self.permute(int.from_bytes(parts), 1 << 32, kind).to_bytes(4)))
        if kind == "long_address":
            try:
                return str(IPv6Address(self.permute(int(IPv6Address(text)), 1 << 128, kind)))
            except AddressValueError:  # a time, for example
                return None
        if kind == "identity":
            if not _is_identity(text):
                return None
            new = self.characters(text, kind)
            while not _is_identity(new):  # the permutation is repeated until it gives a valid number
                new = self.characters(new, kind)
            return new
        if kind == "account":
            plain = text.replace(" ", "")
            if len(plain) < 12 or _account_number(plain) % 97 != 1:
                return None
            rest = self.characters(plain[4:], kind + plain[:2])
            plain = f"{plain[:2]}{98 - _account_number(plain[:2] + '00' + rest) % 97:02}{rest}"
        else:
            plain = re.sub(r"\D", "", text)
            if kind == "card":
                if len(plain) < 13 or luhn_digit(plain[:-1]) != plain[-1] or len(set(plain)) == 1:
                    return None
                plain = self.characters(plain[:-1], kind)
                plain += luhn_digit(plain)
            else:
                country = len(re.match(r"\+?(\d*)", text)[1]) if text[0] == "+" and not text[1:].isdigit() else 0
                if not 7 <= len(plain) <= 15:
                    return None
                plain = plain[:country] + self.characters(plain[country:], kind)
        characters = iter(plain)
        return re.sub(r"[A-Z0-9]", lambda _: next(characters), text)

    def _phone_ends(self, text: str, start: int, ends: list[int]) -> list[int]:
        """``ends`` of a phone number, the likeliest first: other numbers may stand behind it."""

        def rank(end: int) -> tuple[bool, bool, bool, int]:
            other = _FOUND.match(text, end + 1)
            before_other = (other is not None and other.lastgroup in ("date", "address", "card")
                            and self.known(other.lastgroup, other[0]) is not None)
            # Behind +1 stand ten digits; other countries' numbers differ in length.
            complete = text.startswith("+1", start) and sum(map(str.isdigit, text[start:end])) == 11
            inside = re.match(r"[.-]\d", text[end:end + 2]) is not None
            return not before_other, not complete, inside, -end

        return sorted(ends, key=rank)

    def _value(self, text: str, found: re.Match, whole_run: bool) -> tuple[str, int, str] | None:
        """Kind, end and pseudonym of the value that ``found`` starts with; null if there is none.

        A match can reach into a number behind the value, so shorter ones that end at a
        separator count as well. Without ``whole_run``, card numbers need their usual groups.
        """
        kind, start, ends = found.lastgroup, found.start(), [found.end()]
        if kind in ("account", "phone"):
            ends += [start + m.start() for m in re.finditer("[ .-]", found[0])][::-1]
            if kind == "phone":
                ends = self._phone_ends(text, start, ends)
        elif kind in ("card", "digits"):
            ends = ends if kind == "card" else []
            if whole_run and (run := _DIGITS.match(text, start)):
                groups = [start + m.start() for m in re.finditer("[ -]", run[0])]
                ends += [run.end(), *groups[:CARD_GROUPS][::-1]]
            kind = "card"
        for end in ends:
            pseudonym = self.known if end - start <= PIECE else self._pseudonym  # long values aren't remembered
            other = pseudonym(kind, text[start:end])
            if other is not None:
                return kind, end, other
        return None

    def replace(self, text: str) -> tuple[str, dict[str, int]]:
        """``text`` with its personal data replaced, and how many values of each kind it had."""
        counts: dict[str, int] = {}
        if not _MAY_HOLD.search(text):
            return text, counts
        out, copied, at, refused = [], 0, 0, 0
        while found := _FOUND.search(text, at):
            value = self._value(text, found, found.start() >= refused)
            if value:
                kind, at, other = value
                out += text[copied:found.start()], other
                copied = at
                counts[kind] = counts.get(kind, 0) + 1
            else:  # a value may still start behind the first group
                refused = max(refused, found.end())
                space = text.find(" ", found.start(), found.end())
                at = found.end() if space < 0 else space
        return "".join(out) + text[copied:], counts


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``n_replaced``: a map from kind to number of values.

    Kinds are card (valid check digit), account (valid by 97), phone, identity (numbers such
    as 123-45-6789), date (a day from 1900 to 2099), address (IPv4), long_address (IPv6), email
    and credential. Values that fail their check stay as they are. Without a key anyone could
    undo the pseudonyms, so an empty one is refused. A null text stays null with an empty map; repeated rows get the same
    result. All other columns come back unchanged, but for one named n_replaced.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = Pseudonymizer(key.encode())
        for batch in batches:
            done = [worker.replace(t) if t is not None else (None, {}) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([t for t, _ in done], pa.string()),
                 pa.array([list(n.items()) for _, n in done], pa.map_(pa.string(), pa.int32()))], ["row", "text", "n_replaced"])

    others = [c for c in docs.columns if c not in ("text", "n_replaced")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), F.col("text").cast("string"))
    changed = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string, n_replaced map<string,int>")
    return changed.select(*(F.col("text") if c == "text" else F.col("row").getField(c).alias(c)
                            for c in docs.columns if c != "n_replaced"), "n_replaced")
