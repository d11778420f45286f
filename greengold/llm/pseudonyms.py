"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value that passes validation for its PII type is ranked among all values of that format and replaced by its
neighbour in a keyed Feistel permutation. The mapping is consistent across documents, tasks and runs without a
lookup table or a shuffle. Distinct values never collide, and a pseudonym passes the same validation.
"""

import ipaddress
import math
import re
import string
from collections.abc import Callable, Sequence
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greengold.llm.feistel import Permutation
from greengold.llm.tasks import add_columns, rows_to_batch

# Maps a value's rank in a domain of ``size`` values to the rank of its pseudonym: ``move(tweak, size, rank)``.
PermuteFn = Callable[[str, int, int], int]

_FIRST_DAY = date(1900, 1, 1).toordinal()
_LAST_DAY = date(2099, 12, 31).toordinal()
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_PATTERN = "|".join(f"{name[:3]}(?:{name[3:]})?" for name in _MONTHS)
_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


def _permute_choices(
    move: PermuteFn, tweak: str, values: Sequence, choices: Sequence[Sequence]
) -> list:
    """Permute ``values`` as a single mixed-radix number, where ``choices`` gives the domain of each position."""
    rank = 0
    for value, domain in zip(values, choices):
        rank = rank * len(domain) + domain.index(value)
    rank = move(tweak, math.prod(map(len, choices)), rank)
    permuted = []
    for domain in reversed(choices):
        rank, index = divmod(rank, len(domain))
        permuted.append(domain[index])
    return permuted[::-1]


def _permute_characters(
    move: PermuteFn, tweak: str, text: str, alphabets: Sequence[str] = _ALPHABETS
) -> str:
    """Permute each character of ``text`` within its alphabet. Characters outside ``alphabets`` are unchanged."""
    choices = {
        index: alphabet
        for index, char in enumerate(text)
        for alphabet in alphabets
        if char in alphabet
    }
    permuted = dict(
        zip(
            choices,
            _permute_choices(
                move, tweak, [text[index] for index in choices], [*choices.values()]
            ),
        )
    )
    return "".join(permuted.get(index, char) for index, char in enumerate(text))


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _replace_digits(text: str, digits: str) -> str:
    replacements = iter(digits)
    return re.sub("[0-9]", lambda _: next(replacements), text)


def _luhn_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _pseudonymize_card(value: str, move: PermuteFn) -> str | None:
    digits = _extract_digits(value)
    if _luhn_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_characters(move, f"card {digits[0]}", digits[1:-1])
    return _replace_digits(value, payload + _luhn_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(char, 36)) for char in f"{account}{country}00" if char != " "
    )
    return f"{98 - int(number) % 97:02d}"


def _pseudonymize_iban(value: str, move: PermuteFn) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_characters(move, f"iban {country}", account)
    return country + _iban_check_digits(country, account) + account


def _pseudonymize_ssn(value: str, move: PermuteFn) -> str | None:
    fields = [int(field) for field in value.split("-")]
    valid_ranges = [
        [area for area in range(1, 900) if area != 666],
        range(1, 100),
        range(1, 10_000),
    ]
    if not all(field in domain for field, domain in zip(fields, valid_ranges)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *_permute_choices(move, "ssn", fields, valid_ranges)
    )


def _pseudonymize_phone(value: str, move: PermuteFn) -> str | None:
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        return None
    # Preserve the leading digits of the calling code. Numbers without one are treated as North American.
    prefix = (
        ""
        if value[0] != "+" and len(digits) == 10
        else digits[: 1 if digits[0] in "17" else 2]
    )
    return _replace_digits(
        value,
        prefix
        + _permute_characters(move, f"phone {prefix or 1}", digits[len(prefix) :]),
    )


def _pseudonymize_ipv4(value: str, move: PermuteFn) -> str | None:
    octets = value.split(".")
    choices = [_OCTET_RANGES[len(octet)] for octet in octets]
    if not all(int(octet) in domain for octet, domain in zip(octets, choices)):
        return None
    return ".".join(
        map(str, _permute_choices(move, "ip", [*map(int, octets)], choices))
    )


def _pseudonymize_ipv6(value: str, move: PermuteFn) -> str | None:
    """Pseudonymize an IPv6 address, preserving the first group (address type), zero groups and group widths."""
    try:
        groups = [
            int(group, 16)
            for group in ipaddress.IPv6Address(value).exploded.split(":")[1:]
        ]
    except ValueError:
        return None
    if not (nonzero := [group for group in groups if group]):
        return None
    choices = [
        range(16 ** (width - 1), 16**width)
        for width in (len(f"{group:x}") for group in nonzero)
    ]
    replacements = iter(_permute_choices(move, "ipv6", nonzero, choices))
    hex_format = "X" if value.isupper() else "x"
    return value[:4] + re.sub(
        "[^0:][^:]*", lambda _: format(next(replacements), hex_format), value[4:]
    )


def _permute_date(move: PermuteFn, original: date) -> date:
    """Permute a date, preserving whether its day exceeds 12, since that distinguishes ``25/12`` from ``12/25``."""
    permuted = original
    while True:
        permuted = date.fromordinal(
            _FIRST_DAY
            + move(
                "date", _LAST_DAY - _FIRST_DAY + 1, permuted.toordinal() - _FIRST_DAY
            )
        )
        if (permuted.day > 12) == (original.day > 12):
            return permuted


def _pseudonymize_date(value: str, move: PermuteFn) -> str | None:
    """Pseudonymize a date in its original format. Slash-separated dates are parsed month first where possible."""
    fields = re.findall(r"\w+", value)
    if fields[0].isalpha():
        order = "mdy"
    else:
        order = (
            "ymd"
            if len(fields[0]) == 4
            else "mdy" if "/" in value and int(fields[0]) <= 12 else "dmy"
        )
    year, month, day = (fields[order.index(part)] for part in "ymd")
    month_number = (
        [name[:3] for name in _MONTHS].index(month[:3]) + 1
        if month.isalpha()
        else int(month)
    )
    try:
        original = date(int(year), month_number, int(day))
    except ValueError:
        return None
    permuted = _permute_date(move, original)
    padded = day[0] == "0" if month.isalpha() else len(day) == len(month) == 2
    formatted = {
        "y": str(permuted.year),
        "m": f"{permuted.month:0{1 + padded}d}",
        "d": f"{permuted.day:0{1 + padded}d}",
    }
    if month.isalpha():
        formatted["m"] = _MONTHS[permuted.month - 1][: None if month in _MONTHS else 3]
    replacements = (formatted[part] for part in order)
    return re.sub(r"\w+", lambda _: next(replacements), value)


def _pseudonymize_email(value: str, move: PermuteFn) -> str:
    """Pseudonymize an email case-insensitively, preserving its casing. Equal domains map to the same domain."""
    lowercased = value.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    mailbox, host = lowercased.split("@")
    domain, tld = host.rsplit(".", 1)
    permuted = f"{_permute_characters(move, 'mailbox', mailbox)}@{_permute_characters(move, 'domain', domain)}.{tld}"
    return "".join(
        new.upper() if old in string.ascii_uppercase else new
        for old, new in zip(value, permuted)
    )


def _pseudonymize_access_key(value: str, move: PermuteFn) -> str:
    return value[:4] + _permute_characters(
        move, "access key", value[4:], [string.ascii_uppercase + "234567", "0189"]
    )


def _pseudonymize_secret(value: str, move: PermuteFn) -> str | None:
    """Pseudonymize a secret only if it contains a digit, to skip prose such as ``password: forgotten``."""
    prefix, secret = re.fullmatch(r"""(.*?[=:][ "']*)(.*)""", value).groups()
    alphabets = [
        string.digits,
        "abcdef",
        "ABCDEF",
        string.ascii_lowercase[6:],
        string.ascii_uppercase[6:],
    ]
    return (
        prefix + _permute_characters(move, "secret", secret, alphabets)
        if _extract_digits(secret)
        else None
    )


def _with_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` in lookarounds so that it cannot match inside a word or a longer number."""
    return rf"(?<![0-9A-Za-z])(?<![0-9][.-])(?:{pattern})(?![0-9A-Za-z]|[.-][0-9])"


_YEAR_PATTERN = r"(?:19|20)\d\d"
# Maps each PII type to its regex and a function that returns a match's pseudonym, or None if validation fails.
_PII_RULES = {
    "email": (
        r"(?u:(?<![\w%+-])[\w%+-][\w.%+-]{0,63})@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "access_key": (r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b", _pseudonymize_access_key),
    "secret": (
        r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?[\w+/-]{8,512}""",
        _pseudonymize_secret,
    ),
    "ipv6_address": (
        _with_boundaries(
            r"(?i:(?:[23][0-9a-f]{3}|fe80)(?:::?[0-9a-f]{1,4}){1,7}(?:::)?)"
        ),
        _pseudonymize_ipv6,
    ),
    "iban": (
        _with_boundaries(
            r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)"
        ),
        _pseudonymize_iban,
    ),
    "card": (
        _with_boundaries(
            r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
        ),
        _pseudonymize_card,
    ),
    "ssn": (_with_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    "ip_address": (_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ipv4),
    "date": (
        rf"(?<![0-9A-Za-z]){_YEAR_PATTERN}-\d\d-\d\d(?=T\d)|"
        + _with_boundaries(
            rf"{_YEAR_PATTERN}[-/]\d\d?[-/]\d\d?|\d\d?(?:/\d\d?/|\.\d\d?\.|-\d\d?-){_YEAR_PATTERN}"
            rf"|\d\d? (?:{_MONTH_PATTERN}) {_YEAR_PATTERN}|(?:{_MONTH_PATTERN}) \d\d?,? {_YEAR_PATTERN}"
        ),
        _pseudonymize_date,
    ),
    "phone": (
        _with_boundaries(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+1[ .-]?(?:\(\d{3}\)|\d{3}) ?\d{3}[ -]?\d{4}"
            r"|\+[2-9]\d{0,2}(?:[ -]?\(\d{1,4}\))?(?:[ -]?\d){6,12}"
        ),
        _pseudonymize_phone,
    ),
}
PII_KINDS = tuple(_PII_RULES)
_PII_PATTERN = re.compile(
    "|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in _PII_RULES.items()),
    re.ASCII,
)
# Every PII match contains one of these and never spans multiple lines.
_PREFILTER_PATTERN = "[0-9@]|AKIA|ASIA"
_CANDIDATE_LINE_PATTERN = re.compile(f"^.*?(?:{_PREFILTER_PATTERN}).*", re.MULTILINE)


def replace_pii(
    text: str, key: bytes, step: int = 1
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and its ``(kind, start, end)`` spans. ``step=-1`` restores the originals."""

    def permute(tweak: str, size: int, rank: int) -> int:
        return Permutation(key, tweak, size).neighbour(rank, step)

    segments = []
    spans = []
    last_end = 0
    length_delta = 0
    for line in _CANDIDATE_LINE_PATTERN.finditer(text):
        position = line.start()
        while match := _PII_PATTERN.search(text, position, line.end()):
            pseudonym = _PII_RULES[match.lastgroup][1](match[0], permute)
            if pseudonym is None:
                position = match.start() + 1
                continue
            segments += [text[last_end : match.start()], pseudonym]
            spans.append(
                (
                    match.lastgroup,
                    match.start() + length_delta,
                    match.start() + length_delta + len(pseudonym),
                )
            )
            length_delta += len(pseudonym) - len(match[0])
            position = last_end = match.end()
    return "".join([*segments, text[last_end:]]), spans


def pseudonymize(
    documents: DataFrame,
    key: bytes,
    *,
    restore: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Pseudonymize PII in the text of ``documents``, and add or overwrite the ``pii_spans`` column.

    ``pii_spans`` lists each pseudonym's ``kind, start, end`` in code points of the output text. Supported types are
    card numbers (Luhn check), IBANs (modulo 97), US social security numbers (issued ranges), phone numbers, IPv4
    addresses, global and link-local IPv6 addresses, calendar dates from 1900 to 2099, email addresses, access keys
    and secrets in key-value assignments. Matches that fail validation are unchanged. The mapping ignores
    separators: a number or date gets the same pseudonym regardless of formatting.

    ``restore`` reverses a run that used the same ``key``. ISO and dot-separated dates round-trip exactly; other
    formats restore to the same day, but may differ in zero padding or month abbreviation.

    Null text stays null and, like empty text, has no spans. Each input row produces one output row.
    """
    if not key:
        raise ValueError("key must not be empty")
    schema = pa.schema(
        [(text_column, pa.string()), ("pii_spans", pa.list_(_SPAN_TYPE))]
    )
    step = -1 if restore else 1

    def pseudonymize_batch(texts: pa.Array) -> pa.RecordBatch:
        rows = zip(
            texts.to_pylist(),
            pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist(),
        )
        return rows_to_batch(
            (
                replace_pii(text, key, step) if is_candidate else (text, [])
                for text, is_candidate in rows
            ),
            schema,
        )

    return add_columns(
        documents,
        pseudonymize_batch,
        schema,
        F.make_valid_utf8(F.col(text_column).cast("string")),
    )
