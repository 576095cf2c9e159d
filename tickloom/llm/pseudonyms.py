"""Pseudonymise PII with keyed, reversible, format-preserving encryption.

A value that passes validation for its PII type is permuted within the valid values of that type.
Equal values therefore get the same pseudonym in every document, regardless of separators, and
distinct values never collide. No lookup table or shuffle is needed.
"""

import re
import string
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tickloom.llm.batches import chunk_texts
from tickloom.llm.feistel import FeistelCipher

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": _SPANS_TYPE})

_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_FIELDS = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))
_SECRET_BLOCK_CHARS = 256

# Each character of an email address is replaced by one from the same alphabet.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
_ALPHABET_BY_CHAR = {
    char: letters for letters in _ALPHABETS for char in letters + letters.upper()
}

# In a secret, hexadecimal digits stay hexadecimal.
_SECRET_ALPHABET_BY_CHAR = {
    char: letters
    for letters in (string.digits, "abcdef", "ghijklmnopqrstuvwxyz")
    for char in letters + letters.upper()
}


def pseudonymise(docs_df: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add their code point offsets as ``spans``.

    Covers email addresses, IBANs, card numbers, IPv4 addresses, US social security numbers, dates
    from 1900 to 2099, phone numbers, and secrets that contain a digit and are assigned to a name
    such as ``token`` or ``password``. Values that fail validation (e.g. a wrong check digit) are
    left unchanged. Text length is preserved; null and empty texts pass through with no spans.
    Rows are processed independently. Other columns are kept, but an existing ``spans`` is replaced.
    """
    return _pseudonymise_texts(docs_df, FeistelCipher(key))


def restore(docs_df: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymise` using the same ``key``."""
    return _pseudonymise_texts(docs_df, FeistelCipher(key, inverse=True))


def _pseudonymise_texts(docs_df: DataFrame, cipher: FeistelCipher) -> DataFrame:
    if not cipher.key:
        raise ValueError("the key must not be empty")

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def pseudonymise_udf(texts: pa.Array) -> pa.Array:
        results = [
            _pseudonymise_chunk(texts[chunk], cipher) for chunk in chunk_texts(texts)
        ]
        return pa.chunked_array(results, _RESULT_TYPE).combine_chunks()

    nested_df = docs_df.withColumn("text", pseudonymise_udf("text"))
    return nested_df.withColumns(
        {"text": nested_df["text.text"], "spans": nested_df["text.spans"]}
    )


def _pseudonymise_chunk(texts: pa.Array, cipher: FeistelCipher) -> pa.Array:
    candidate_mask = pc.match_substring_regex(
        texts, _PREFILTER_PATTERN.pattern
    ).to_pylist()
    pairs = zip(texts.to_pylist(), candidate_mask)
    return pa.array(
        [
            pseudonymise_text(t, cipher) if is_candidate else (t, [])
            for t, is_candidate in pairs
        ],
        _RESULT_TYPE,
    )


def pseudonymise_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymised ``text`` and a ``(kind, start, end)`` span for each replacement."""
    parts, spans, last_end, line_end = [], [], 0, 0
    while prefilter_match := _PREFILTER_PATTERN.search(text, line_end):
        line_start = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.start()) + 1 or len(text)
        for match in _CANDIDATE_PATTERN.finditer(text, line_start, line_end):
            kind = match.lastgroup
            if pseudonym := _PII_TYPES[kind].permute(match[kind], cipher):
                parts += [text[last_end : match.start(kind)], pseudonym]
                spans.append((kind, *match.span(kind)))
                last_end = match.end()
    return "".join([*parts, text[last_end:]]), spans


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(value: str, digits: Iterable[str]) -> str:
    """Replace the digits in ``value`` with ``digits``, preserving separators."""
    replacements = iter(digits)
    return re.sub("[0-9]", lambda _: next(replacements), value)


def _permute_alphanumerics(
    value: str,
    cipher: FeistelCipher,
    tweak: str,
    alphabet_by_char: Mapping[str, str] = _ALPHABET_BY_CHAR,
) -> str:
    """Jointly permute the letters and digits of ``value``, preserving case and other characters."""
    chars = [char.lower() for char in value if char in alphabet_by_char]
    replacements = iter(
        cipher.permute_fields(chars, [alphabet_by_char[char] for char in chars], tweak)
    )

    def replace_char(char: str) -> str:
        if char not in alphabet_by_char:
            return char
        return next(replacements).upper() if char.isupper() else next(replacements)

    return "".join(map(replace_char, value))


def _pseudonymise_email(value: str, cipher: FeistelCipher) -> str:
    mailbox, _, domain = value.partition("@")
    host, _, tld = domain.rpartition(".")
    return f"{_permute_alphanumerics(mailbox, cipher, 'mailbox')}@{_permute_alphanumerics(host, cipher, 'host')}.{tld}"


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(char, 36)) for char in account.replace(" ", "") + country + "00"
    )
    return f"{98 - int(number) % 97:02}"


def _pseudonymise_iban(value: str, cipher: FeistelCipher) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if len(value.replace(" ", "")) < 15 or check_digits != _iban_check_digits(
        country, account
    ):
        return None
    account = _permute_alphanumerics(account, cipher, f"iban/{country}")
    return country + _iban_check_digits(country, account) + account


def _luhn_check_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _pseudonymise_card(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a card number, preserving the first digit (the major industry identifier)."""
    digits = _extract_digits(value)
    if digits[0] == "0" or digits[-1] != _luhn_check_digit(digits[:-1]):
        return None
    payload = digits[0] + _permute_alphanumerics(
        digits[1:-1], cipher, f"card/{digits[0]}"
    )
    return _replace_digits(value, payload + _luhn_check_digit(payload))


def _pseudonymise_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = [int(part) for part in value.split(".")]
    domains = [_OCTETS_BY_LENGTH[len(part)] for part in value.split(".")]
    if not all(octet in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, cipher.permute_fields(octets, domains, "ipv4")))


def _pseudonymise_ssn(value: str, cipher: FeistelCipher) -> str | None:
    fields = [int(part) for part in value.split("-")]
    if not all(field in domain for field, domain in zip(fields, _SSN_FIELDS)):
        return None
    return "{:03}-{:02}-{:04}".format(
        *cipher.permute_fields(fields, _SSN_FIELDS, "ssn")
    )


def _pseudonymise_date(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a date in YYYY-MM-DD, DD.MM.YYYY or MM/DD/YYYY format."""
    order = "Ymd" if "-" in value else "dmY" if "." in value else "mdY"
    fields = dict(zip(order, map(int, re.split("[-./]", value))))
    try:
        ordinal = date(fields["Y"], fields["m"], fields["d"]).toordinal()
    except ValueError:
        return None
    if ordinal not in _DATE_ORDINALS:
        return None
    permuted_date = date.fromordinal(
        *cipher.permute_fields([ordinal], [_DATE_ORDINALS], "date")
    )
    return _replace_digits(
        value, permuted_date.strftime("".join(f"%{field}" for field in order))
    )


def _pseudonymise_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Permute at most the last ten digits, so pseudonyms match with or without a +1 prefix."""
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_len = max(len(digits) - 10, int(value.startswith("+")))
    return _replace_digits(
        value,
        digits[:prefix_len]
        + _permute_alphanumerics(digits[prefix_len:], cipher, "phone"),
    )


def _pseudonymise_secret(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a secret block by block. Values without a digit are treated as prose and skipped."""
    if not _extract_digits(value):
        return None
    return "".join(
        _permute_alphanumerics(
            value[offset : offset + _SECRET_BLOCK_CHARS],
            cipher,
            f"secret/{offset}",
            _SECRET_ALPHABET_BY_CHAR,
        )
        for offset in range(0, len(value), _SECRET_BLOCK_CHARS)
    )


def _with_token_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` to match in ASCII mode, and never inside a longer word or number."""
    return rf"(?<!\w)(?<!\d[-./])(?a:{pattern})(?!\w)(?![-./]\d)"


class _PiiType(NamedTuple):
    """A PII type whose values match ``pattern`` immediately after the prefix regex ``lead``."""

    permute: Callable[[str, FeistelCipher], str | None]
    pattern: str
    lead: str = ""


_PII_TYPES = {
    "email": _PiiType(
        _pseudonymise_email,
        r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}(?!\w)",
    ),
    "iban": _PiiType(
        _pseudonymise_iban,
        _with_token_boundaries(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"
        ),
    ),
    "card": _PiiType(
        _pseudonymise_card,
        _with_token_boundaries(
            r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
    ),
    "ipv4": _PiiType(
        _pseudonymise_ipv4,
        r"(?<!\w)(?<!\d\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w)(?!\.\d)",
    ),
    "ssn": _PiiType(_pseudonymise_ssn, _with_token_boundaries(r"\d{3}-\d\d-\d{4}")),
    "date": _PiiType(
        _pseudonymise_date,
        _with_token_boundaries(r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}"),
    ),
    "phone": _PiiType(
        _pseudonymise_phone,
        _with_token_boundaries(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}"
            r"|\+\d{8,15}|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ -]\d{1,8}){1,5}"
        ),
    ),
    "secret": _PiiType(
        _pseudonymise_secret,
        r"(?a:[\w+/-]{8,}+(?:\.[\w+/-]++)*+)",
        lead=r"""(?i:token|secret|password|(?:api|access|secret)[_-]?key)["']? *+[=:] *+["']?""",
    ),
}
_CANDIDATE_PATTERN = re.compile(
    "|".join(
        f"{pii_type.lead}(?P<{name}>{pii_type.pattern})"
        for name, pii_type in _PII_TYPES.items()
    )
)

# Only lines containing a digit or "@" are scanned for PII.
_PREFILTER_PATTERN = re.compile("[0-9@]")
