"""Pseudonyms for numbers and dates that identify people, in the same format.

Card numbers with a right check digit, telephone and social security numbers, network
addresses and dates are found in a text and replaced by others of their kind: a keyed
Feistel network permutes all values of a format, so equal values get equal pseudonyms in
every document, different ones stay different, and the key's holder can restore them.
E-mail addresses get a keyed name in place of their own and keep their domain; they cannot
be restored.

All of it is column expressions. A number is a pair (a, b) below (m, n). Every round adds a
keyed hash of the one half to the other.

Without a key of the caller's, each run draws a random one and forgets it: its pseudonyms link
equal values within the run, and nobody can restore them.

Odd input: a null text stays null. Numbers that fail their check (card digits, parts of a
network address over 255, days that no month has) are left as they are.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.llm.support import table, unused

ROUNDS = 10
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
ADDRESS = r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\w)"
DATE = r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\w/-]|\.\d)"
PHONE = r"(?:(?<!\w)\+\d{1,3}[ .-]?|(?<![\w.+-]))(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
SOCIAL = r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"
CARD = r"(?<!\w)\d(?:[ -]?\d){12,18}(?!\w)"
FOUND = "|".join((EMAIL, ADDRESS, DATE, PHONE, SOCIAL, CARD))
#: What every find holds; cheap to look for in texts that have none.
HINT = r"@|\d[\d ()./-]{6}"

#: Dates from this day on, as many as the two halves have values (until November 2101).
FIRST_DAY, DAY_HALVES = "1900-01-01", (256, 288)


def _hash(key: str, *parts) -> Column:
    """A keyed hash of the parts as a number below 2 to the power of 60."""
    text = F.concat_ws(":", F.lit(key), *[F.lit(p) if isinstance(p, str) else p for p in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


def permute(a: Column, b: Column, m, n, key: str, kind: str, restore: bool = False) -> Column:
    """The pair that stands for (a, b) among all pairs below (m, n), or back."""
    m, n = (F.lit(x).cast("long") if isinstance(x, int) else x for x in (m, n))
    sign = -1 if restore else 1

    def one_round(pair: Column, number: Column) -> Column:
        new_a = F.pmod(pair["a"] + sign * F.pmod(_hash(key, kind, number, pair["b"]), m), m)
        new_b = F.pmod(pair["b"] + sign * F.pmod(_hash(key, kind, number, pair["a"]), n), n)
        odd = number % 2 == 1
        return F.struct(F.when(odd, new_a).otherwise(pair["a"]).alias("a"), F.when(odd, pair["b"]).otherwise(new_b).alias("b"))

    order = F.sequence(F.lit(ROUNDS), F.lit(1)) if restore else F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(order, F.struct(a.cast("long").alias("a"), b.cast("long").alias("b")), one_round)


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _permute_digits(digits: Column, key: str, kind: str, restore: bool) -> Column:
    size = F.length(digits)
    left = F.floor(size / 2).cast("int")
    halves = digits.substr(F.lit(1), left).cast("long"), digits.substr(left + 1, size - left).cast("long")
    limits = [F.round(F.pow(F.lit(10.0), length)).cast("long") for length in (left, size - left)]
    pair = permute(*halves, *limits, key, kind, restore)
    return _with(pair, lambda p: F.concat(F.lpad(p["a"].cast("string"), left, "0"), F.lpad(p["b"].cast("string"), size - left, "0")))


def _check_digit(payload: Column) -> Column:
    """The digit that makes a card number's weighted digit sum a multiple of ten."""
    size = F.length(payload)

    def weighted(at: Column) -> Column:
        digit = payload.substr(size - at + 1, F.lit(1)).cast("int")
        return F.when(at % 2 == 1, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    total = F.aggregate(F.transform(F.sequence(F.lit(1), size), weighted), F.lit(0), lambda s, x: s + x)
    return F.pmod(-total, F.lit(10)).cast("string")


def _fill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in order, everything else in place."""
    before = lambda at: F.length(F.regexp_replace(shape.substr(F.lit(1), at), r"\D", ""))
    one = lambda at: F.when(shape.substr(at, F.lit(1)).rlike(r"\d"), digits.substr(before(at), F.lit(1))).otherwise(shape.substr(at, F.lit(1)))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), one), "")


def _card(found: Column, key: str, restore: bool) -> Column:
    def changed(digits: Column) -> Column:
        payload = digits.substr(F.lit(1), F.length(digits) - 1)
        new = _with(_permute_digits(payload, key, "card", restore), lambda p: F.concat(p, _check_digit(p)))
        return F.when(_check_digit(payload) == F.right(digits, F.lit(1)), _fill(found, new)).otherwise(found)

    return _with(F.regexp_replace(found, r"\D", ""), changed)


def _number(found: Column, key: str, kind: str, own_digits: int, restore: bool) -> Column:
    """Permute the last ``own_digits``; what stands before them is a country's prefix."""

    def changed(digits: Column) -> Column:
        prefix = digits.substr(F.lit(1), F.length(digits) - own_digits)
        return _fill(found, F.concat(prefix, _permute_digits(F.right(digits, F.lit(own_digits)), key, kind, restore)))

    return _with(F.regexp_replace(found, r"\D", ""), changed)


def _address(found: Column, key: str, restore: bool) -> Column:
    def changed(parts: Column) -> Column:
        pair = permute(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], 65536, 65536, key, "address", restore)
        half = lambda x: [F.floor(x / 256).cast("string"), F.pmod(x, F.lit(256)).cast("string")]
        written = F.concat_ws(".", *[parts[i].cast("string") for i in range(4)])
        valid = F.forall(parts, lambda part: part < 256) & (written == found)
        return F.when(valid, _with(pair, lambda p: F.concat_ws(".", *half(p["a"]), *half(p["b"])))).otherwise(found)

    return _with(F.transform(F.split(found, r"\."), lambda part: part.cast("int")), changed)


def _date(found: Column, key: str, restore: bool, pattern: str) -> Column:
    first = F.lit(FIRST_DAY).cast("date")

    def changed(day: Column) -> Column:
        pair = permute(F.floor(day / DAY_HALVES[1]), F.pmod(day, F.lit(DAY_HALVES[1])), *DAY_HALVES, key, "date", restore)
        new = _with(pair, lambda p: F.date_format(F.date_add(first, (p["a"] * DAY_HALVES[1] + p["b"]).cast("int")), pattern))
        return F.when((day >= 0) & (day < DAY_HALVES[0] * DAY_HALVES[1]), new).otherwise(found)

    return _with(F.datediff(F.to_date(F.try_to_timestamp(found, F.lit(pattern))), first), changed)


def _email(found: Column, key: str) -> Column:
    name = F.lpad(F.pmod(_hash(key, "email", F.lower(found)), F.lit(10**12)).cast("string"), 12, "0")
    return F.concat(F.lit("user"), name, F.lit("@"), F.substring_index(found, "@", -1))


def pseudonym(found: Column, key: str, restore: bool = False) -> Column:
    """What stands for one find; itself if it fails its kind's check."""
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    return (
        F.when(found.contains("@"), found if restore else _email(found, key))
        .when(whole(ADDRESS), _address(found, key, restore))
        .when(found.rlike(r"^\d{4}-\d\d-\d\d$"), _date(found, key, restore, "yyyy-MM-dd"))
        .when(found.rlike(r"^\d\d\.\d\d\.\d{4}$"), _date(found, key, restore, "dd.MM.yyyy"))
        .when(found.rlike(r"^\d\d/\d\d/\d{4}$"), _date(found, key, restore, "MM/dd/yyyy"))
        .when(whole(PHONE), _number(found, key, "phone", 10, restore))
        .when(whole(SOCIAL), _number(found, key, "social", 9, restore))
        .otherwise(_card(found, key, restore))
    )


def pseudonymized(documents: DataFrame, key: str, restore: bool = False) -> DataFrame:
    """``documents`` with ``text`` rewritten, and the number of changed places as ``replaced``.

    With ``restore``, numbers and dates get back the values that the same key replaced. A
    column ``replaced`` of the given table stays as it is; the number is then ``_replaced``.
    """
    text, finds, new, replaced = F.col("text"), *(unused(documents, name) for name in ("_finds", "_new", "replaced"))
    found = F.when(text.rlike(HINT), F.regexp_extract_all("text", F.lit(FOUND), F.lit(0)))
    parts = documents.withColumn(finds, found)
    parts = parts.withColumn(new, F.when(F.size(finds) > 0, F.transform(finds, lambda one: pseudonym(one, key, restore))))
    joined = F.array_join(F.flatten(F.transform(F.arrays_zip(F.split("text", FOUND).alias("kept"), F.col(new).alias("new")), lambda p: F.array(p["kept"], F.coalesce(p["new"], F.lit(""))))), "")
    changed = F.aggregate(F.zip_with(finds, new, lambda old, now: (old != now).cast("int")), F.lit(0), lambda s, x: s + x)
    rewritten = F.when(F.col(new).isNotNull(), joined).otherwise(text)
    return parts.withColumn(replaced, F.coalesce(changed, F.lit(0))).withColumn("text", rewritten).drop(finds, new)


def pseudonymous_documents(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document's text with pseudonyms, and how many places were replaced.

    Pass a secret ``key`` to link values across runs or to restore them later.
    """
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymized(documents, key or secrets.token_hex(32))
