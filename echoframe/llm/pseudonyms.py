"""Format-preserving pseudonyms for personal data in documents.

Numbers and dates are found in one pass over the text, validated, and replaced by a keyed permutation of
their own format: a valid card number becomes another valid card number, a date another date
of the same century, written the same way.  Equal values get equal pseudonyms in every
document, different values different ones, and without the key neither can be told back.

The permutation is a Feistel network over two halves of mixed radix: the halves take turns in
being shifted by a keyed hash of the other half.  All of it is built from Spark SQL functions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.llm.text import bind, read_documents

ROUNDS = 8


def keyed_number(key: Column, *parts: Column) -> Column:
    """A pseudo-random number below 2**52 that follows from the key and the parts."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", key, *[p.cast("string") for p in parts]), 256), 1, 13), 16, 10).cast("long")


def permute(high: Column, low: Column, high_size: Column, low_size: Column, key: Column) -> Column:
    """Permute the pairs (high, low) with ``0 <= high < high_size`` and ``0 <= low < low_size``; returns a struct of both."""
    def round_of(pair: Column, number: Column) -> Column:
        a, b = pair["high"], pair["low"]
        odd = number % 2 == 1
        return F.struct(F.when(odd, a).otherwise((a + keyed_number(key, number, b)) % high_size).alias("high"),
                        F.when(odd, (b + keyed_number(key, number, a)) % low_size).otherwise(b).alias("low"))

    start = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), start, round_of)


def permute_digits(digits: Column, key: Column) -> Column:
    """Permute the digit strings of each length from 2 to 36."""
    half = (F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.pow(F.lit(10.0), n).cast("long")
    mixed = permute(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), size(half), size(rest),
                    F.concat_ws("|", key, F.length(digits)))
    return bind(mixed, lambda m: F.concat(F.lpad(m["high"].cast("string"), half, "0"), F.lpad(m["low"].cast("string"), rest, "0")))


def fill_digits(pattern: Column, digits: Column) -> Column:
    """Write digits over the digits of a pattern, keeping all its other characters."""
    pieces = F.split(pattern, "[0-9]")
    return F.array_join(F.transform(pieces, lambda piece, i: F.concat(piece, F.substring(digits, i + 1, F.lit(1)))), "")


def only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def check_digit(payload: Column) -> Column:
    """The last digit that makes a card number valid (Luhn)."""
    from_right = F.split(F.reverse(payload), "")
    doubled = lambda d, i: F.when(i % 2 == 1, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))
    total = F.aggregate(F.transform(F.filter(from_right, lambda c: c != ""), lambda c, i: doubled(c.cast("int"), i)), F.lit(0), lambda a, b: a + b)
    return ((10 - total % 10) % 10).cast("string")


def card_pseudonym(value: Column, key: Column) -> Column:
    """The first digit names the kind of card and stays."""
    def of_digits(digits: Column) -> Column:
        payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
        new = F.concat(F.substring(payload, 1, 1), permute_digits(F.substring(payload, F.lit(2), F.length(payload) - 1), key))
        valid = F.substring(digits, -1, 1) == check_digit(payload)
        return F.when(valid, bind(new, lambda p: fill_digits(value, F.concat(p, check_digit(p)))))

    return bind(only_digits(value), of_digits)


def phone_pseudonym(value: Column, key: Column) -> Column:
    """A leading ``+`` and the country code behind it stay, so a number is the same with and without separators."""
    country = F.regexp_extract(value, COUNTRY, 0)
    national = F.substring(value, F.length(country) + 1, F.length(value))
    return F.concat(country, fill_digits(national, permute_digits(only_digits(national), key)))


def address_pseudonym(value: Column, key: Column) -> Column:
    """IPv4 addresses, permuted as pairs of 16-bit numbers."""
    def of_parts(p: Column) -> Column:
        number = lambda i: p[i].cast("long")
        mixed = permute(number(0) * 256 + number(1), number(2) * 256 + number(3), F.lit(65536), F.lit(65536), key)
        text = bind(mixed, lambda m: F.concat_ws(".", *[x.cast("int").cast("string") for half in ("high", "low") for x in (F.floor(m[half] / 256), m[half] % 256)]))
        return F.when(F.forall(p, lambda x: x.cast("int") < 256), text)

    return bind(F.split(value, r"\."), of_parts)


def address6_pseudonym(value: Column, key: Column) -> Column:
    """IPv6 addresses become 32 keyed hexadecimal digits; short forms of one address get the same."""
    def of_sides(sides: Column) -> Column:
        groups = lambda side: F.filter(F.split(F.coalesce(side, F.lit("")), ":"), lambda g: g != "")
        missing = 8 - F.size(groups(sides[0])) - F.size(groups(F.get(sides, F.lit(1))))
        zeros = F.array_repeat(F.lit("0"), F.greatest(missing, F.lit(0)))
        whole = F.transform(F.concat(groups(sides[0]), zeros, groups(F.get(sides, F.lit(1)))), lambda g: F.lpad(F.lower(g), 4, "0"))
        short = F.size(sides) == 2
        valid = (F.size(sides) < 3) & F.when(short, missing > 0).otherwise(missing == 0)
        digits = F.sha2(F.concat_ws("|", key, F.array_join(whole, ":")), 256)
        return F.when(valid, F.regexp_replace(F.substring(digits, 1, 32), "(.{4})(?=.)", "$1:"))

    return bind(F.split(value, "::", -1), of_sides)


def remainder(text: Column) -> Column:
    """Remainder by 97 of digits and capital letters, which count as 10 to 35."""
    def add(total: Column, c: Column) -> Column:
        number = F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
        return (total * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(F.filter(F.split(text, ""), lambda c: c != ""), F.lit(0), add)


def account_pseudonym(value: Column, key: Column) -> Column:
    """International account numbers: country and letters stay, the check digits are made anew."""
    def of_number(number: Column) -> Column:
        country, own = F.substring(number, 1, 2), F.substring(number, F.lit(5), F.length(number))
        valid = remainder(F.concat(own, F.substring(number, 1, 4))) == 1
        new = fill_digits(own, permute_digits(only_digits(own), F.concat_ws("|", key, country)))
        checked = bind(new, lambda n: F.concat(country, F.lpad((98 - remainder(F.concat(n, country, F.lit("00")))).cast("string"), 2, "0"), n))
        return F.when(valid, bind(checked, lambda n: fill_digits(value, only_digits(n))))

    return bind(F.regexp_replace(value, " ", ""), of_number)


def digits_pseudonym(value: Column, key: Column) -> Column:
    return fill_digits(value, permute_digits(only_digits(value), key))


def date_pseudonym(value: Column, key: Column) -> Column:
    """Dates written year-month-day, day-month-year or, with slashes and a day above 12, month-day-year; a date moves within its century.

    A century has 36,525 = 75 * 487 days when its last year is a leap year, else 36,524 = 92 * 397.
    """
    def of_parts(p: Column) -> Column:
        year_first = F.length(p[0]) == 4
        month_first = ~year_first & (p[1].cast("int") > 12) & value.contains("/")
        month, day = F.when(month_first, p[0]).otherwise(p[1]), F.when(year_first, p[2]).when(month_first, p[1]).otherwise(p[0])
        date = F.try_to_date(F.concat_ws("-", F.when(year_first, p[0]).otherwise(p[2]), F.lpad(month, 2, "0"), F.lpad(day, 2, "0")), "yyyy-MM-dd")

        def moved(d: Column) -> Column:
            century = F.floor((F.year(d) - 1) / 100).cast("int")
            first = F.make_date(century * 100 + 1, F.lit(1), F.lit(1))
            long_one = century % 4 == 3
            low_size = F.when(long_one, 487).otherwise(397)
            days = F.datediff(d, first)
            mixed = permute(F.floor(days / low_size), days % low_size, F.when(long_one, 75).otherwise(92), low_size, F.concat_ws("|", key, century))
            return bind(mixed, lambda m: F.date_add(first, (m["high"] * low_size + m["low"]).cast("int")))

        written = lambda d: (F.when(year_first, F.date_format(d, "yyyyMMdd")).when(month_first, F.date_format(d, "MMddyyyy"))
                             .otherwise(F.date_format(d, "ddMMyyyy")))
        new = bind(bind(date, moved), written)
        # Months and days written with one digit get two.
        padded = F.call_function("array_join", F.transform(p, lambda x: F.lpad(x, F.greatest(F.length(x), F.lit(2)), "0")), F.regexp_extract(value, "[-/.]", 0))
        return F.when(date.isNotNull() & (F.year(date) > 0), fill_digits(padded, new))

    return bind(F.split(value, "[-/.]"), of_parts)


def mail_pseudonym(value: Column, key: Column) -> Column:
    """The name before ``@`` becomes 16 keyed hexadecimal digits; the host stays."""
    return F.concat(F.substring(F.sha2(F.concat_ws("|", key, F.lower(value)), 256), 1, 16), F.regexp_extract(value, "@.*$", 0))


class Kind(NamedTuple):
    """What one kind of personal data looks like; ``pseudonym`` gives NULL where the value is not valid."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, Column], Column]


ALONE = r"(?<![0-9A-Za-z_.+-])"
# Country codes have one, two or three digits, and none begins another.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
ENDS = r"(?![0-9A-Za-z_]|[-.][0-9])"
MAIL_NAME = r"\p{L}\p{M}\p{N}_.%+-"
# Where a value fits several kinds, the first one counts.
KINDS = (
    Kind("email", rf"(?<![{MAIL_NAME}])[{MAIL_NAME}]++@[\p{{L}}\p{{N}}-]+(?:\.[\p{{L}}\p{{N}}-]+)+", mail_pseudonym),
    Kind("ip", ALONE + r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}" + ENDS, address_pseudonym),
    Kind("ip6", r"(?<![0-9A-Za-z_.:])(?=[0-9A-Fa-f:]*[0-9])(?:[0-9A-Fa-f]{1,4})?(?::{1,2}[0-9A-Fa-f]{1,4}){2,7}(?:::)?(?![0-9A-Za-z_:])", address6_pseudonym),
    Kind("date", ALONE + r"(?:[0-9]{4}(?<da>[-/.])[0-9]{1,2}\k<da>[0-9]{1,2}|[0-9]{1,2}(?<db>[-/.])[0-9]{1,2}\k<db>[0-9]{4})(?:(?=T[0-9]{2})|" + ENDS + ")",
         date_pseudonym),
    Kind("account", ALONE + r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?" + ENDS, account_pseudonym),
    Kind("ssn", ALONE + r"[0-9]{3}-[0-9]{2}-[0-9]{4}" + ENDS, digits_pseudonym),
    Kind("card", ALONE + r"(?:[0-9]{4}(?<ca>[ -])[0-9]{4}\k<ca>[0-9]{4}\k<ca>[0-9]{4}|[0-9]{4}(?<cb>[ -])[0-9]{6}\k<cb>[0-9]{4,5}|[0-9](?:[ -]?[0-9]){12,18})" + ENDS,
         card_pseudonym),
    Kind("phone", ALONE + r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-][0-9]{4}" + ENDS
         + r"|(?<![\w+])\+[0-9](?:[ ().-]{0,2}[0-9]){7,14}" + ENDS, phone_pseudonym),
)
# A text without these has nothing to replace.
HINT = "[0-9@]"


def replace_all(text: Column, kinds: tuple[Kind, ...], key: Column) -> Column:
    """Struct of the text with all valid values replaced, and the names of their kinds in order."""
    pattern = "|".join(f"(?:{kind.pattern})" for kind in kinds)

    def replaced(value: Column) -> Column:
        """Name of the kind and pseudonym; NULL if the value is not valid as what it looks like."""
        choice = F.lit(None).cast("struct<kind: string, new: string>")
        for kind in reversed(kinds):
            new = kind.pseudonym(value, F.concat_ws("|", key, F.lit(kind.name)))
            choice = F.when(value.rlike(f"^(?:{kind.pattern})$"), F.struct(F.lit(kind.name).alias("kind"), new.alias("new"))).otherwise(choice)
        return choice

    def joined(found: Column) -> Column:
        def fill(new: Column) -> Column:
            pieces = F.transform(F.split(text, pattern, -1), lambda piece, i: F.concat(piece, F.coalesce(F.get(new, i)["new"], F.get(found, i), F.lit(""))))
            return F.struct(F.array_join(pieces, "").alias("text"), F.transform(F.filter(new, lambda x: x["new"].isNotNull()), lambda x: x["kind"]).alias("kinds"))

        return bind(F.transform(found, replaced), fill)

    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, joined(found)))


def pseudonymize(docs: DataFrame, key: str, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Replace personal data in ``text`` and count it per kind in ``n_email``, ``n_ip``, ``n_ip6``, ``n_date``, ``n_account``, ``n_ssn``, ``n_card`` and ``n_phone``.

    All values are looked for in the text as it came, so no pseudonym is taken for a value.  Invalid ones
    (a card number with a wrong check digit, a 31st of February) and numbers that could be anything, such as ten
    digits on their own, stay as they are.  NULL texts stay NULL with counts of 0; columns named like the counts are
    replaced; repeated rows get equal results.
    """
    step = F.when(F.col("text").rlike(HINT), replace_all(F.col("text"), kinds, F.lit(key)))
    counts = {f"n_{kind.name}": F.coalesce(F.size("_step.kinds") - F.size(F.array_remove("_step.kinds", kind.name)), F.lit(0)) for kind in kinds}
    return docs.withColumn("_step", step).withColumns({"text": F.coalesce("_step.text", "text")} | counts).drop("_step")


def pseudonymize_documents(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced: ``doc_id``, ``text`` and counts per kind.

    Pseudonyms agree between runs that are given the same secret key.  Without one a new key is
    drawn and forgotten, so values stay linked within the result, and nobody can tell them back.
    """
    return pseudonymize(read_documents(spark, tables_dir).select("doc_id", "text"), key or secrets.token_hex(32))
