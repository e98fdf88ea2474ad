"""Format-preserving pseudonymization of personal data (PII) in text, using only Spark SQL.

Each value is validated and then permuted, under a secret key, among the valid values of its kind.
A card number stays a card number and a date stays a date. Equal values get equal pseudonyms in
every document and every run, regardless of punctuation, and different values never collide. All
processing is row-local and needs no shuffle.

Day-first dates such as 25/12/1990 are consistent only within that format: they are parsed day
first only because the day is above 12, so the pseudonym's day must be above 12 too.
"""

import string
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    floor,
    format_string,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    upper,
    when,
    zip_with,
)

from modelcensus.functions.values import bind, named
from modelcensus.llm.feistel import FeistelCipher, cycle_walk

# Each character of an email's local part is permuted within its own alphabet.
ACCENTED_LETTERS = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
CYRILLIC_LETTERS = "абвгдежзийклмнопрстуфхцчшщъыьэюя"
LOWERCASE_ALPHABETS = (string.ascii_lowercase, ACCENTED_LETTERS, CYRILLIC_LETTERS)
MAILBOX_ALPHABETS = (
    string.digits,
    *LOWERCASE_ALPHABETS,
    *(letters.upper() for letters in LOWERCASE_ALPHABETS),
)
HEX_DIGITS = "0123456789abcdef"

# The years 1900 to 2099 have 17 * 4297 days, so a date is a two-digit mixed-radix number.
BASE_DATE = date(1900, 1, 1)
DAY_RADICES = (17, 4297)

# Supported date formats. A date is parsed with the first format that matches.
DAY_FIRST_FORMAT = "dd/MM/yyyy"
DATE_PATTERNS = {
    "yyyy-MM-dd": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "yyyy/MM/dd": "[0-9]{4}/[0-9]{2}/[0-9]{2}",
    "dd.MM.yyyy": r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}",
    "MM/dd/yyyy": "(?:0[0-9]|1[0-2])/[0-9]{2}/[0-9]{4}",
    DAY_FIRST_FORMAT: "[0-9]{2}/[0-9]{2}/[0-9]{4}",
}

# A list of four years would otherwise be mistaken for a card number.
YEAR_SEQUENCE_PATTERN = "^(?:(?:19|20)[0-9]{2}){4}$"

# A social security number has an area from 1 to 899 except 666. Its group and serial start at 1.
SSN_RADICES = (898, 99, 9999)
INVALID_SSN_AREA = 666

# A match must not be part of a longer word or a longer dotted number.
LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?<![0-9]\.)"
RIGHT_BOUNDARY = r"(?![0-9A-Za-z]|\.[0-9])"
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# IPv6 patterns: any hextet; the first hextet of a global, private or link-local address; and the
# digits after the leading zeros of a later hextet.
HEXTET = "[0-9A-Fa-f]{1,4}"
FIRST_HEXTET = "(?i:[23][0-9a-f]{3}|f[cd][0-9a-f]{2}|fe80)"
SIGNIFICANT_HEX_PATTERN = "(?<=:0{0,3})[1-9A-Fa-f][0-9A-Fa-f]*"

# Every format contains one of these characters, so texts without any can be skipped cheaply.
PREFILTER_PATTERN = "[0-9@]"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _interleave(separators: Column, items: Column) -> Column:
    return array_join(
        zip_with(separators, items, lambda sep, item: concat_ws("", sep, item)), ""
    )


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits of ``value`` with ``digits`` in order, preserving punctuation."""
    return _interleave(split(value, "[0-9]"), split(digits, ""))


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(char: Column, idx: Column) -> Column:
        weighted = char.cast("int") * (1 + idx % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(iban, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder)


def _pseudonymize_email(value: Column, feistel: FeistelCipher) -> Column:
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    return concat_ws(
        "@", feistel.text(local_part, lower(domain), MAILBOX_ALPHABETS), domain
    )


def _match_case(value: Column, pseudonym: Column) -> Column:
    is_upper = value.rlike("[A-F]")
    return bind(
        pseudonym, lambda text: when(is_upper, upper(text)).otherwise(lower(text))
    )


def _pseudonymize_credential(value: Column, feistel: FeistelCipher) -> Column:
    return _match_case(value, feistel.text(lower(value), lit("hex"), [HEX_DIGITS]))


def _pseudonymize_iban(value: Column, feistel: FeistelCipher) -> Column:
    def build_iban(account: Column) -> Column:
        country = substring(value, 1, 2)
        check_digits = 98 - _iban_remainder(concat(country, lit("00"), account))
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)

    account = substr(value, lit(5))
    account = _replace_digits(
        account, feistel.text(_extract_digits(account), lit("iban"))
    )
    return when(_iban_remainder(value) == 1, bind(account, build_iban))


def _pseudonymize_card(value: Column, feistel: FeistelCipher) -> Column:
    """Pseudonymize a card number, preserving its first digit and Luhn remainder.

    16-digit numbers are replaced even if the Luhn check fails: a mistyped card is still sensitive.
    """

    def permute_digits(digits: Column) -> Column:
        def append_check_digit(payload: Column) -> Column:
            remainder_diff = _luhn_remainder(digits) - _luhn_remainder(
                concat(payload, lit("0"))
            )
            return concat(payload, pmod(remainder_diff, lit(10)).cast("string"))

        middle = feistel.text(substring(digits, 2, length(digits) - 2), lit("card"))
        return bind(concat(substring(digits, 1, 1), middle), append_check_digit)

    def build_pseudonym(digits: Column) -> Column:
        permuted = cycle_walk(
            digits, permute_digits, lambda number: ~number.rlike(YEAR_SEQUENCE_PATTERN)
        )
        is_card = (_luhn_remainder(digits) == 0) | (length(digits) == 16)
        return when(
            is_card & ~digits.rlike(YEAR_SEQUENCE_PATTERN),
            _replace_digits(value, permuted),
        )

    return bind(_extract_digits(value), build_pseudonym)


def _pseudonymize_ssn(value: Column, feistel: FeistelCipher) -> Column:
    def format_ssn(permuted: Column) -> Column:
        area = permuted[0] + 1 + (permuted[0] + 1 >= INVALID_SSN_AREA).cast("int")
        return format_string("%03d-%02d-%04d", area, permuted[1] + 1, permuted[2] + 1)

    area, group, serial = (split(value, "-")[idx].cast("int") for idx in range(3))
    digits = array(
        area - 1 - (area > INVALID_SSN_AREA).cast("int"), group - 1, serial - 1
    )
    is_valid = (
        area.between(1, 899) & (area != INVALID_SSN_AREA) & (group > 0) & (serial > 0)
    )
    permuted = feistel.digits(digits, lit(list(SSN_RADICES)), lit("ssn"))
    return when(is_valid, bind(permuted, format_ssn))


def _pseudonymize_phone(value: Column, feistel: FeistelCipher) -> Column:
    """Pseudonymize a phone number, preserving +1 (North America) or else two digits after a plus."""
    prefix = regexp_extract(value, r"^\+(?:1|[0-9][^0-9]*[0-9])", 0)
    rest = substr(value, length(prefix) + 1)
    return concat(
        prefix, _replace_digits(rest, feistel.text(_extract_digits(rest), lit("phone")))
    )


def _pseudonymize_ipv4(value: Column, feistel: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = split(value, r"\.")
    lower_bounds = transform(octets, lambda octet: lit([0, 10, 100])[length(octet) - 1])
    radices = transform(octets, lambda octet: lit([10, 90, 156])[length(octet) - 1])
    digits = zip_with(octets, lower_bounds, lambda octet, low: octet.cast("int") - low)
    permuted = bind(
        radices, lambda bases: feistel.digits(digits, bases, bases.cast("string"))
    )
    return array_join(
        zip_with(permuted, lower_bounds, lambda d, low: (d + low).cast("string")), "."
    )


def _pseudonymize_ipv6(value: Column, feistel: FeistelCipher) -> Column:
    """Preserve the first hextet and leading zeros so full and compressed forms stay equivalent."""

    def get_lower_bound(hextet: Column) -> Column:
        return lit([0x1, 0x10, 0x100, 0x1000])[length(hextet) - 1]

    hextets = regexp_extract_all(value, lit(SIGNIFICANT_HEX_PATTERN), 0)
    radices = transform(hextets, lambda hextet: 15 * get_lower_bound(hextet))
    digits = transform(
        hextets,
        lambda hextet: conv(hextet, 16, 10).cast("int") - get_lower_bound(hextet),
    )
    permuted = bind(
        radices, lambda bases: feistel.digits(digits, bases, bases.cast("string"))
    )
    new_hextets = zip_with(
        permuted, hextets, lambda digit, hextet: F.hex(digit + get_lower_bound(hextet))
    )
    hextet_count = regexp_count(value, lit(HEXTET)) + value.contains("::").cast("int")
    address = _match_case(
        value, _interleave(split(value, SIGNIFICANT_HEX_PATTERN), new_hextets)
    )
    return when((hextet_count <= 8) & (size(hextets) > 0), address)


def _pseudonymize_date(value: Column, feistel: FeistelCipher) -> Column:
    num_periods, period_days = DAY_RADICES
    date_format = coalesce(
        *(when(value.rlike(pattern), fmt) for fmt, pattern in DATE_PATTERNS.items())
    )

    def offset_to_date(day_offset: Column) -> Column:
        return date_add(lit(BASE_DATE), day_offset)

    def permute_offset(day_offset: Column) -> Column:
        digits = array(floor(day_offset / period_days), day_offset % period_days)
        permuted = feistel.digits(digits, lit(list(DAY_RADICES)), lit("date"))
        return bind(permuted, lambda d: d[0] * period_days + d[1]).cast("int")

    def preserves_format(day_offset: Column) -> Column:
        return (dayofmonth(offset_to_date(day_offset)) > 12) | (
            date_format != DAY_FIRST_FORMAT
        )

    def build_pseudonym(day_offset: Column) -> Column:
        permuted = offset_to_date(
            cycle_walk(day_offset, permute_offset, preserves_format)
        )
        formatted = call_function("date_format", permuted, date_format)
        return when(day_offset.between(0, num_periods * period_days - 1), formatted)

    parsed = call_function("try_to_date", value, date_format)
    return bind(datediff(parsed, lit(BASE_DATE)), build_pseudonym)


class PiiFormat(NamedTuple):
    """A PII regex and its pseudonym function, which returns null if a match fails validation."""

    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]
    before: str = ""
    after: str = RIGHT_BOUNDARY


# If several formats match at the same position, the first takes precedence.
PII_FORMATS = {
    "email": PiiFormat(
        r"[\p{L}0-9._%+-]{1,64}+@[\p{L}0-9-]++(?:\.[\p{L}0-9-]++){1,8}",
        _pseudonymize_email,
    ),
    "credential": PiiFormat(
        "[0-9A-Fa-f]{32,128}",
        _pseudonymize_credential,
        before=r"""(?=\w{32})(?<=(?i:token|secret|key|password)["']? ?[=:] ?["']?)""",
    ),
    "iban": PiiFormat(
        r"[A-Z]{2}[0-9]{2} ?[0-9A-Z]{4}(?: ?(?![A-Z]{4})[0-9A-Z]{4}){1,6}(?: ?[0-9]{1,3})?",
        _pseudonymize_iban,
    ),
    "card": PiiFormat(
        "[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
        _pseudonymize_card,
    ),
    "social_security": PiiFormat("[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymize_ssn),
    "phone": PiiFormat(
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+1(?:[ .-]?[0-9]){10}|\+[2-9](?:[ ()-]{0,2}[0-9]){7,14}",
        _pseudonymize_phone,
    ),
    "ipv4": PiiFormat(rf"{OCTET}(?:\.{OCTET}){{3}}", _pseudonymize_ipv4),
    "ipv6": PiiFormat(
        f"{HEXTET}(?::{HEXTET}){{7}}|{FIRST_HEXTET}(?::{HEXTET}){{0,5}}:(?::{HEXTET}){{1,6}}",
        _pseudonymize_ipv6,
    ),
    "date": PiiFormat(
        "|".join(DATE_PATTERNS.values()),
        _pseudonymize_date,
        after=f"(?:{RIGHT_BOUNDARY}|(?=T[0-9]))",
    ),
}
ANY_PII_PATTERN = "|".join(
    f"{fmt.before}(?:{fmt.pattern}){fmt.after}" for fmt in PII_FORMATS.values()
)
CANDIDATE_PATTERN = f"{LEFT_BOUNDARY}(?:{ANY_PII_PATTERN})"


def pseudonymize_text(text: Column, key: str, *, inverse: bool = False) -> Column:
    """Return a struct of the pseudonymized ``text`` and the ``kinds`` of replaced values, in order.

    Every pseudonym has the same length as its value. Nulls and texts without PII, however long,
    are returned unchanged. ``inverse`` applies the inverse permutations, which restores the
    original values. A digest of the key appears in the query plan, so plans and event logs must
    be protected like the key.
    """
    feistel = FeistelCipher(key, inverse=inverse)

    def build_finding(value: Column) -> Column:
        case_expr = F
        for kind, fmt in PII_FORMATS.items():
            fields = named(
                kind=lit(kind), value=value, pseudonym=fmt.pseudonym(value, feistel)
            )
            case_expr = case_expr.when(
                value.rlike(rf"\A(?:{fmt.pattern})\z"), struct(*fields)
            )
        return case_expr

    def apply_replacements(findings: Column) -> Column:
        replacements = transform(
            findings, lambda finding: coalesce(finding["pseudonym"], finding["value"])
        )
        kinds = F.filter(findings, lambda finding: finding["pseudonym"].isNotNull())[
            "kind"
        ]
        return struct(
            *named(
                text=_interleave(split(text, CANDIDATE_PATTERN), replacements),
                kinds=kinds,
            )
        )

    findings = transform(
        regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0), build_finding
    )
    unchanged = struct(*named(text=text, kinds=array().cast("array<string>")))
    return when(
        text.rlike(PREFILTER_PATTERN), bind(findings, apply_replacements)
    ).otherwise(unchanged)


def pseudonymize(docs: DataFrame, key: str, *, inverse: bool = False) -> DataFrame:
    """Pseudonymize the ``text`` of ``docs``, keeping all columns and rows, including duplicates."""
    return docs.withColumn(
        "text", pseudonymize_text(col("text"), key, inverse=inverse)["text"]
    )
