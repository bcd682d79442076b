"""Format-preserving pseudonyms for personal numbers, dates and mail addresses.

Each value found in a text goes through a keyed Feistel network over its own
symbols: in every round one half of them is shifted by a keyed hash of the other
half.  That is a permutation of all values of the format, so equal values get
equal pseudonyms in every document, different values different ones, and who
holds the key can undo it.  Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quay.session import read_table

ROUNDS = 8
KEY_SETTING = "spark.quay.pseudonyms.key"

MAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
PHONE = r"(?<![\w+])\+?1?[ .-]?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\w)"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
DATE = r"(?<![\w/.-])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(?:19|20)\d\d|\d\d\.\d\d\.(?:19|20)\d\d)(?![\w/]|[.-]\d)"
OTHERS = "|".join([MAIL, PHONE, ADDRESS, DATE])
#: Numbers in a row with 13 digits or more, up to one that begins another kind of value.
NUMBERS = rf"(?<![\w-])(?=\d(?:[ -]?\d){{12}})\d++(?!\w)(?:[ -](?!{OTHERS})\d++(?!\w))*+"
ANY = f"{OTHERS}|{NUMBERS}"
#: Digits of a payment card number.
CARD_DIGITS = (13, 19)

#: Days from 1900 to 2099: 17 * 4297 = 73,049.
FIRST_DAY, DAY_RADICES = "1900-01-01", (17, 4297)


def _feistel(symbols: Column, radices: Column, key: str, kind: str) -> Column:
    """Permute an array of integers, each below its radix."""

    def one_round(state: Column, number: Column) -> Column:
        fixed = F.array_join(F.filter(state, lambda x, i: i % 2 != number % 2).cast("array<string>"), ",")

        def shift(x: Column, i: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), number, i, fixed), 256)
            step = F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")
            return F.when(i % 2 == number % 2, ((x + step) % F.get(radices, i)).cast("int")).otherwise(x)

        return F.transform(state, shift)

    return F.aggregate(F.array(*[F.lit(r) for r in range(ROUNDS)]), symbols, one_round)


def _characters(value: Column, first: Column, radix: Column, key: str, kind: str) -> Column:
    """Permute characters: each counts from its ``first`` code and stays within ``radix``."""
    codes = F.transform(F.split(value, ""), F.ascii)
    symbols = F.zip_with(codes, first, lambda c, f: c - f)
    return F.array_join(F.zip_with(_feistel(symbols, radix, key, kind), first, lambda s, f: F.chr((s + f).cast("long"))), "")


def _classes(value: Column) -> tuple[Column, Column]:
    """First code and size of each character's class: digits, small and capital letters; others stay."""
    kinds = ((r"\d", 48, 10), ("[a-z]", 97, 26), ("[A-Z]", 65, 26))

    def pick(which: int, other) -> Column:
        def of(c: Column) -> Column:
            out = other(c)
            for kind in kinds:
                out = F.when(c.rlike(kind[0]), F.lit(kind[which])).otherwise(out)
            return out

        return F.transform(F.split(value, ""), of)

    return pick(1, F.ascii), pick(2, lambda c: F.lit(1))


def _mail(value: Column, key: str) -> Column:
    name = F.substring_index(value, "@", 1)
    return F.concat(_characters(name, *_classes(name), key, "mail"), F.lit("@"), F.substring_index(value, "@", -1))


def _digits_only(value: Column, new: Callable[[Column], Column]) -> Column:
    """``new`` of the digits of ``value``, put back between its other characters.

    So the same number gets the same pseudonym however it is spaced.
    """
    place = lambda i: F.char_length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), r"\D", ""))

    def put_back(digits: Column) -> Column:
        one = lambda c, i: F.when(c.rlike(r"\d"), F.substr(digits, place(i), F.lit(1))).otherwise(c)
        return F.array_join(F.transform(F.split(value, ""), one), "")

    return F.transform(F.transform(F.array(F.regexp_replace(value, r"\D", "")), new), put_back)[0]


def _phone(value: Column, key: str) -> Column:
    """All digits after the country code permute; area codes that nobody was given occur in texts too."""
    head = F.regexp_extract(value, r"^(\+?1?[ .-]?\(?)\d{3}\)?[ .-]", 1)
    rest = F.substr(value, F.char_length(head) + 1)
    return F.concat(head, _digits_only(rest, lambda digits: _characters(digits, *_classes(digits), key, "phone")))


def _address(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.").cast("array<int>")
    return F.array_join(_feistel(parts, F.array(*[F.lit(256)] * 4), key, "address").cast("array<string>"), ".")


def _date(value: Column, key: str) -> Column:
    """Real dates only; with slashes the month comes first unless only the other reading is a date."""
    out = value
    for shape, layout in ((r"\.", "dd.MM.yyyy"), ("/", "dd/MM/yyyy"), ("/", "MM/dd/yyyy"), ("-", "yyyy-MM-dd")):
        day = F.to_date(F.try_to_timestamp(value, F.lit(layout)))
        number = F.date_diff(day, F.to_date(F.lit(FIRST_DAY)))
        a, b = DAY_RADICES
        halves = F.array((number / b).cast("int"), number % b)
        moved = _feistel(halves, F.array(F.lit(a), F.lit(b)), key, "date")
        then = F.date_add(F.to_date(F.lit(FIRST_DAY)), F.get(moved, F.lit(0)) * b + F.get(moved, F.lit(1)))
        out = F.when(value.rlike(shape) & day.isNotNull(), F.date_format(then, layout)).otherwise(out)
    return out


def _luhn(digits: Column) -> Column:
    """Luhn sum of a number whose last digit counts once."""
    each = F.transform(
        F.split(F.reverse(digits), "").cast("array<int>"),
        lambda d, i: F.when(i % 2 == 0, d).otherwise(F.when(d > 4, 2 * d - 9).otherwise(2 * d)),
    )
    return F.aggregate(each, F.lit(0), lambda a, b: a + b)


def _card(value: Column, key: str) -> Column:
    """The first digit stays, and the last is computed anew."""
    first, radix = _classes(value)
    last = F.char_length(value) - 1
    still = lambda i: (i == 0) | (i == last)
    body = F.concat(F.substr(value, F.lit(1), last), F.lit("0"))
    first = F.transform(first, lambda x, i: F.when(still(i), F.ascii(F.substr(body, i + 1, F.lit(1)))).otherwise(x))
    radix = F.transform(radix, lambda x, i: F.when(still(i), F.lit(1)).otherwise(x))
    moved = _characters(body, first, radix, key, "card")
    check = (10 - _luhn(moved) % 10) % 10
    return F.concat(F.substr(moved, F.lit(1), last), check.cast("string"))


def _cards(value: Column, key: str) -> Column:
    """Replace the cards among numbers in a row: from each number on, itself or the longest run, if Luhn-valid."""
    least, most = CARD_DIGITS

    def card_size(numbers: Column, i: Column) -> Column:
        """How many numbers from ``i`` on make a card; 0 if none do."""

        def valid(n: Column) -> Column:
            digits = F.translate(F.array_join(F.slice(numbers, i + 1, n), ""), " -", "")
            return F.char_length(digits).between(least, most) & (_luhn(digits) % 10 == 0)

        sizes = F.concat(F.array(F.lit(1)), F.sequence(F.least(F.lit(most), F.size(numbers) - i), F.lit(1)))
        return F.coalesce(F.get(F.filter(sizes, valid), F.lit(0)), F.lit(0))

    def replace(numbers: Column) -> Column:
        runs = F.transform(numbers, lambda _, i: F.struct(i.alias("at"), card_size(numbers, i).alias("n")))
        end = lambda run: F.coalesce(run["at"] + run["n"], F.lit(0))
        apart = lambda done, run: F.when(run["at"] >= end(F.get(done, F.size(done) - 1)), F.concat(done, F.array(run))).otherwise(done)
        found = F.filter(runs, lambda run: run["n"] > 0)
        return F.transform(F.array(F.aggregate(found, F.array().cast("array<struct<at: int, n: int>>"), apart)), lambda cards: pieces(numbers, cards))[0]

    def pieces(numbers: Column, cards: Column) -> Column:
        text = lambda a, b: F.array_join(F.slice(numbers, a + 1, b - a), "")
        begin = lambda i: F.when(i > 0, F.get(cards, i - 1)["at"] + F.get(cards, i - 1)["n"]).otherwise(0)

        def piece(card: Column, i: Column) -> Column:
            own = text(card["at"], card["at"] + card["n"])
            gap = F.regexp_extract(own, "^[ -]?", 0)
            return F.concat(text(begin(i), card["at"]), gap, _digits_only(F.substr(own, F.char_length(gap) + 1), lambda digits: _card(digits, key)))

        return F.concat(F.array_join(F.transform(cards, piece), ""), text(begin(F.size(cards)), F.size(numbers)))

    return F.transform(F.array(F.regexp_extract_all(value, F.lit(r"([ -]?\d+)"), F.lit(1))), replace)[0]


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; a value that fails its check stays as it is."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(F.contains(value, F.lit("@")), _mail(value, key))
        .when(whole(PHONE), _phone(value, key))
        .when(whole(ADDRESS), _address(value, key))
        .when(whole(DATE), _date(value, key))
        .otherwise(_cards(value, key))
    )


def pseudonymise(text: Column, key: str) -> Column:
    """``text`` with every personal value replaced by its pseudonym; null stays null.

    Found are mail addresses, North American phone numbers, IPv4 addresses, dates
    from 1900 to 2099 and payment card numbers of 13 to 19 digits, also between
    other numbers.
    """
    values = F.regexp_extract_all(text, F.lit(f"({ANY})"), F.lit(1))
    between = F.split(text, ANY, -1)
    new = F.concat(F.transform(values, lambda v: pseudonym(v, key)), F.array(F.lit("")))
    return F.when(text.rlike(ANY), F.array_join(F.zip_with(between, new, lambda gap, v: F.concat(gap, v)), "")).otherwise(text)


def pseudonymised_documents(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """All documents with pseudonyms for their personal values, and whether a text changed.

    Without ``key``, that of the setting ``spark.quay.pseudonyms.key`` counts.  Where that is
    unset too, every run makes a secret one of its own: pseudonyms link documents within the
    run, but not with those of other runs.
    """
    key = key or spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    docs = read_table(spark, base_dir, "documents")
    new = docs.select("doc_id", "text", pseudonymise(F.col("text"), key).alias("new"))
    return new.select("doc_id", F.col("new").alias("text"), (~F.col("new").eqNullSafe(F.col("text"))).alias("changed"))
