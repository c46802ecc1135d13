"""Format-preserving pseudonyms for personal numbers, addresses and dates in texts.

Each value that passes its check (Luhn, IBAN remainder, octets, calendar) is replaced
by another valid value of the same format. The replacement is a keyed permutation, a
Feistel network over the value's digits and letters: under one key equal values get
equal pseudonyms in every document, and different values never share one.

All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# Characters of an IBAN by country. They tell where it ends if capitals or digits follow.
IBAN_LENGTHS = {15: "NO", 16: "BE", 18: "DK|FI|FO|GL|NL", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|XK", 21: "CH|HR|LI|LV",
                22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
                25: "PT|ST", 26: "IS|TR", 27: "FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
                29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU", 31: "MT|SC", 32: "LC"}
IBAN_COUNTRIES = "|".join(IBAN_LENGTHS.values())
IBANS = "|".join(rf"(?:{countries})\d\d(?:[ \u00a0-]?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_LENGTHS.items())
# What may stand between two digits of a phone number, and the zero that is dialled inside the country only.
GAP = r"\)?[ .\u00a0/-]?\(?"
TRUNK = r"(?:[ .\u00a0]?\(0\))?"
CALLING_CODE = rf"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{{3}}){TRUNK}"
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}\d\d)(?:{IBANS}|(?!{IBAN_COUNTRIES})[A-Z]{{2}}\d\d(?: ?[A-Z0-9]{{4}}){{2,7}}"
            r"(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "date": r"(?<!\d)(?:\d{4}(?<y>[-/.])\d{1,2}\k<y>\d{1,2}|\d{1,2}(?<d>[-/.])\d{1,2}\k<d>\d{4})(?!\d)",
    # Numbers of countries with one length end there; others do not run into a date or address.
    "phone": rf"(?<![\d+])\+(?:(?:1(?:{GAP}\d){{10}}|3[34]{TRUNK}(?:{GAP}\d){{9}})(?!\d)|\d(?:{GAP}\d){{6,14}}(?!\d|[-./]\d))",
    # In groups of 4-4-4-4 and 4-4-4-4-3, 4-4-5, 4-5-6, 4-6-4, 4-6-5, 4-7-4, 6-13, or in one piece.
    "card": r"(?<!\d)(?:\d{13,19}|\d{6}[ \u00a0-]\d{13}|\d{4}(?<c>[ .\u00a0-])(?:\d{4}\k<c>\d{4}\k<c>"
            r"(?:\d{4}\k<c>\d{1,3}(?!\d|[-./:]\d)|\d{1,7})|\d{4}\k<c>\d{5}|\d{5}\k<c>\d{6}|\d{6}\k<c>\d{4,5}|\d{7}\k<c>\d{4}))(?!\d)",
}
# Numbers start with a digit, a plus or a capital; looking for that first skips most of a text.
NUMBERS = "(?=[0-9+A-Z])(?:" + "|".join(p for kind, p in PATTERNS.items() if kind != "email") + ")"
# Every number that the patterns find holds this, and most texts do not.
ANY_NUMBER = r"[0-9]\.?[0-9]|\+[0-9]"
DIGITS = r"[^0-9]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _digest(key: Column, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", key, *parts), 256)


def _characters(text: Column) -> Column:
    return F.split(text, "")


def _shifted(half: Column, digest: Column) -> Column:
    """Each digit and ASCII letter moved on within its class by a byte of the digest."""
    def move(char: Column, at: Column) -> Column:
        by = F.conv(F.substr(digest, at % 32 * 2 + 1, F.lit(2)), 16, 10).cast("int")
        code = F.ascii(char)
        return (F.when(char.between("0", "9"), F.char((code - 48 + by) % 10 + 48))
                .when(char.between("a", "z"), F.char((code - 97 + by) % 26 + 97))
                .when(char.between("A", "Z"), F.char((code - 65 + by) % 26 + 65)).otherwise(char))

    return F.array_join(F.transform(_characters(half), move), "")


def permute_text(text: Column, key: Column, kind: str) -> Column:
    """A permutation of the strings that have the same classes of characters."""
    middle = F.length(text).cast("int") / 2
    middle = F.floor(middle).cast("int")
    halves = F.struct(F.substr(text, F.lit(1), middle).alias("a"), F.substr(text, middle + 1).alias("b"))

    def turn(pair: Column, number: Column) -> Column:
        digest = _digest(key, F.lit(kind), number.cast("string"), pair["b"])
        return F.struct(pair["b"].alias("a"), _let(digest, lambda d: _shifted(pair["a"], d)).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn, lambda p: F.concat(p["a"], p["b"]))


def permute_number(value: Column, left: Column, right: Column, key: Column, kind: str) -> Column:
    """A permutation of the numbers below ``left * right``."""
    halves = F.struct(F.floor(value / right).cast("long").alias("a"), (value % right).cast("long").alias("b"),
                      left.cast("long").alias("m"), right.cast("long").alias("n"))

    def turn(pair: Column, number: Column) -> Column:
        digest = _digest(key, F.lit(kind), number.cast("string"), pair["b"].cast("string"))
        by = F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")
        return F.struct(pair["b"].alias("a"), ((pair["a"] + by) % pair["m"]).alias("b"),
                        pair["n"].alias("m"), pair["m"].alias("n"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn, lambda p: p["a"] * p["n"] + p["b"])


def laid_out(digits: Column, template: Column) -> Column:
    """``digits`` in the places that the template's digits and capitals have."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))

    def place(done: Column, char: Column) -> Column:
        is_digit = char.between("0", "9") | char.between("A", "Z")
        return F.struct(F.concat(done["out"], F.when(is_digit, F.substr(digits, done["at"], F.lit(1))).otherwise(char)).alias("out"),
                        (done["at"] + is_digit.cast("int")).alias("at"))

    return F.aggregate(_characters(template), start, place, lambda d: d["out"])


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of a number with its check digit; divisible by ten if it is valid."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substr(digits, F.length(digits) + 1 - at, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(at % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def iban_remainder(code: Column) -> Column:
    """Remainder by 97 of an IBAN with its first four characters moved to the end."""
    def add(total: Column, char: Column) -> Column:
        value = F.when(char.between("0", "9"), F.ascii(char) - 48).otherwise(F.ascii(char) - 55)
        return (total * F.when(value > 9, 100).otherwise(10) + value) % 97

    moved = F.concat(F.substr(code, F.lit(5)), F.substring(code, 1, 4))
    return F.aggregate(_characters(moved), F.lit(0), add)


def _first_valid(value: Column, others: Column, valid: Callable[[Column], Column], renew: Callable[[Column], Column]) -> Column:
    """``value`` with the first valid one of itself and ``others``, which start it, renewed."""
    found = F.get(F.filter(F.concat(F.array(value), others), valid), F.lit(0))
    return F.coalesce(_let(found, lambda v: F.concat(renew(v), F.substr(value, F.length(v) + 1))), value)


def _without_last_group(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9A-Z][0-9A-Z]+$", "")


def _card(value: Column, key: Column) -> Column:
    def digits(text: Column) -> Column:
        return F.regexp_replace(text, DIGITS, "")

    def checked(body: Column) -> Column:
        return F.concat(body, ((10 - _let(F.concat(body, F.lit("0")), luhn_sum) % 10) % 10).cast("string"))

    def renewed(text: Column) -> Column:
        body = _let(digits(text), lambda d: permute_text(F.substr(d, F.lit(1), F.length(d) - 1), key, "card"))
        return _let(_let(body, checked), lambda d: laid_out(d, text))

    # A short last group may be another number, such as a security code.
    return _first_valid(value, F.array(_without_last_group(value)),
                        lambda v: _let(digits(v), lambda d: (F.length(d) >= 13) & (luhn_sum(d) % 10 == 0)), renewed)


def _iban(value: Column, key: Column) -> Column:
    def code(text: Column) -> Column:
        return F.regexp_replace(text, "[^0-9A-Z]", "")

    def renewed(text: Column) -> Column:
        country = F.substring(text, 1, 2)

        def checked(account: Column) -> Column:
            check = F.lpad((98 - iban_remainder(F.concat(country, F.lit("00"), account))).cast("string"), 2, "0")
            return F.concat(country, check, account)

        other = _let(permute_text(F.substr(code(text), F.lit(5)), key, "iban"), checked)
        return _let(other, lambda c: laid_out(c, text))

    # Where the length is not known, the last group may be a word that follows.
    others = F.when(value.rlike(f"^(?:{IBAN_COUNTRIES})"), F.array().cast("array<string>")).otherwise(
        F.array(_without_last_group(value)))
    return _first_valid(value, others, lambda v: _let(code(v), iban_remainder) == 1, renewed)


def _address(value: Column, key: Column) -> Column:
    octets = F.transform(F.split(value, "\\."), lambda o: o.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda t, o: t * 256 + o)
    renewed = permute_number(number, F.lit(65536), F.lit(65536), key, "address")

    def dotted(n: Column) -> Column:
        return F.concat_ws(".", *[(F.shiftright(n, by) % 256).cast("string") for by in (24, 16, 8, 0)])

    return F.when(F.array_max(octets) < 256, _let(renewed, dotted)).otherwise(value)


def _date(value: Column, key: Column) -> Column:
    """Another day of the same century. Day-first is tried before month-first."""
    def renewed(text: Column) -> Column:
        result = text
        for form in ("MM-dd-yyyy", "dd-MM-yyyy", "yyyy-MM-dd"):
            day = F.try_to_timestamp(text, F.lit(form)).cast("date")
            century = F.floor((F.year(day) - 1) / 100)
            first = F.make_date((century * 100 + 1).cast("int"), F.lit(1), F.lit(1))
            # Centuries have 36525 = 75 * 487 days, or 36524 = 92 * 397 if they end without a leap year.
            leap = century % 4 == 3
            number = permute_number(F.datediff(day, first), F.when(leap, 75).otherwise(92),
                                    F.when(leap, 487).otherwise(397), key, "date")
            # Only dates that read back as themselves are real ones.
            real = day.isNotNull() & (F.date_format(day, form) == text) & (F.year(day) > 0)
            result = F.when(real, F.date_format(F.date_add(first, number.cast("int")), form)).otherwise(result)
        return result

    def written(text: Column) -> Column:
        """``text`` with the marks of ``value``, and without leading zeros if that lacks one."""
        short = F.when(F.length(value) < 10, F.regexp_replace(text, r"(?<!\d)0(?=\d(?!\d))", "")).otherwise(text)
        return F.replace(short, F.lit("-"), F.regexp_extract(value, "[-/.]", 0))

    full = F.regexp_replace(F.translate(value, "/.", "--"), r"(?<!\d)(?=\d(?!\d))", "0")
    return _let(full, lambda f: _let(renewed(f), lambda r: F.when(r == f, value).otherwise(written(r))))


def _phone(value: Column, key: Column) -> Column:
    code = F.regexp_extract(value, CALLING_CODE, 0)
    rest = F.substr(value, F.length(code) + 1)
    digits = permute_text(F.regexp_replace(rest, DIGITS, ""), key, "phone")
    return F.concat(code, _let(digits, lambda d: laid_out(d, rest)))


def _email(value: Column, key: Column) -> Column:
    return F.concat(permute_text(F.substring_index(value, "@", 1), key, "email"), F.lit("@"),
                    F.substring_index(value, "@", -1))


def number_pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one number or date; what fails its check is returned as it is."""
    def whole(kind: str) -> Column:
        return value.rlike(f"^(?:{PATTERNS[kind]})$")

    return (F.when(value.startswith("+"), _phone(value, key)).when(value.rlike("^[A-Z]"), _iban(value, key))
            .when(whole("address"), _address(value, key)).when(whole("date"), _date(value, key))
            .otherwise(_card(value, key)))


def _replaced(text: Column, pattern: str, renew: Callable[[Column], Column]) -> Column:
    """``text`` with every match of ``pattern`` renewed."""
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), renew)
    return F.array_join(F.zip_with(F.split(text, pattern, -1), found,
                                   lambda before, value: F.concat(before, F.coalesce(value, F.lit("")))), "")


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with every personal value in ``text_col`` replaced by its pseudonym.

    Texts without such values, NULL and empty ones are returned as they are, and so are
    numbers that fail their check. Whoever holds ``key`` can undo the pseudonyms, so it
    comes from a subquery and never stands in a query plan or event log.
    """
    secret = docs.sparkSession.createDataFrame([(key,)], "key string")
    docs, names, key = docs.withColumn("_key", secret.scalar()), docs.columns, F.col("_key")
    text = F.col(text_col)
    emails = _replaced(text, PATTERNS["email"], lambda v: _email(v, key))
    numbers = _replaced(text, NUMBERS, lambda v: number_pseudonym(v, key))
    return (docs.withColumn(text_col, F.when(text.contains("@"), emails).otherwise(text))
            .withColumn(text_col, F.when(text.rlike(ANY_NUMBER), numbers).otherwise(text)).select(*names))
