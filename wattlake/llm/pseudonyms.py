"""Format-preserving pseudonyms for personal data, in DataFrame functions only.

Numbers and dates are permuted by a keyed Feistel network within their own
format, so equal values get equal pseudonyms in every document and different
values stay apart:

* card numbers (13 to 19 digits that pass the Luhn test): all digits but the last are
  permuted, and the last makes the new number pass it too;
* telephone numbers: the last ten digits; a country code before them stays;
* social security numbers (3-2-4 digits): among the numbers that can be given out;
* IPv4 addresses: the 32-bit address;
* dates from 1900-01-01 on for 73,000 days, as 2024-01-31, 31/01/2024 or 01/31/2024: the day.
  Where both day and month could come first, the day does.

Numbers that fail these tests are no personal data and stay as they are.

Mail addresses and long hexadecimal secrets have no such order; they become a
keyed hash in their own alphabet.  A network on two halves of sizes a and b adds
to one half modulo its size, so it permutes exactly a * b values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

ROUNDS = 8
FIRST_DAY, DAYS = "1900-01-01", (200, 365)
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Kinds in the order they are tried; each pattern must match the whole value.
KINDS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![0-9A-Za-z])",
    "date": r"(?:(?:19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(?:19|20)\d\d)(?!\d)",
    "ip": rf"{OCTET}(?:\.{OCTET}){{3}}(?!\d|\.\d)",
    "phone": r"(?:\+?\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    "ssn": r"\d{3}-\d{2}-\d{4}(?!\d)",
    "card": r"\d(?:[ -]?\d){12,18}(?!\d)",
}
PERSONAL = r"(?<![A-Za-z0-9._%+-])(?:" + "|".join(KINDS.values()) + r")"


def _feistel(value: Column, a: Column, b: Column, key: str, tweak: Column | str) -> Column:
    """Permute ``value`` within 0 to a * b - 1; ``tweak`` separates kinds and formats."""
    def turn(half: Column, step: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), tweak, step.cast("string"), half.cast("string")), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), size)

    def step(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(F.when(even, (s["x"] + turn(s["y"], i, a)) % a).otherwise(s["x"]).alias("x"),
                        F.when(even, s["y"]).otherwise((s["y"] + turn(s["x"], i, b)) % b).alias("y"))

    start = F.struct(F.floor(value / b).cast("long").alias("x"), (value % b).cast("long").alias("y"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda s: s["x"] * b + s["y"])


def _permute_digits(digits: Column, key: str, tweak: str) -> Column:
    """Permute a string of 2 to 18 digits."""
    def size(n: Column) -> Column:
        return F.rpad(F.lit("1"), n.cast("int") + 1, "0").cast("long")

    def halves(n: Column) -> Column:
        low = F.floor(n / 2)
        high = F.substring(digits, F.lit(1), (n - low).cast("int")).cast("long")
        return F.transform(F.array(F.struct(size(n - low).alias("a"), size(low).alias("b"), high.alias("x"))), lambda h: F.lpad(
            _feistel(h["x"] * h["b"] + F.right(digits, low.cast("int")).cast("long"), h["a"], h["b"], key,
                     F.concat(F.lit(tweak), n.cast("string"))).cast("string"), n.cast("int"), "0"))[0]

    return halves(F.length(digits))


def _luhn(digits: Column) -> Column:
    """Luhn sum of a digit string whose last digit is the check digit."""
    def part(d: Column, i: Column) -> Column:
        n = d.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return n - F.when(n > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), part), F.lit(0), lambda s, x: s + x)


def _fill(value: Column, digits: Column) -> Column:
    """``value`` with its last digits replaced, in order, by ``digits``; other characters stay."""
    def put(s: Column, c: Column) -> Column:
        take = c.rlike("[0-9]") & (F.length(s["rest"]) > 0)
        return F.struct(F.concat(F.when(take, F.right(s["rest"], F.lit(1))).otherwise(c), s["out"]).alias("out"),
                        F.when(take, F.substring(s["rest"], F.lit(1), F.length(s["rest"]) - 1)).otherwise(s["rest"]).alias("rest"))

    start = F.struct(F.lit("").alias("out"), digits.alias("rest"))
    return F.aggregate(F.split(F.reverse(value), ""), start, put, lambda s: s["out"])


def _with(value: Column, use) -> Column:
    """Bind ``value`` once, so that it isn't worked out at each place it is used."""
    return F.transform(F.array(value), use)[0]


def _social_security(value: Column, key: str) -> Column:
    """Permute a social security number among the valid ones: 001 to 899 without 666, 01 to 99, 0001 to 9999."""
    area, group, serial = (value.substr(*place).cast("long") for place in ((1, 3), (5, 2), (8, 4)))
    place = (area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    a, b = F.lit(898 * 99).cast("long"), F.lit(9999).cast("long")

    def write(n: Column) -> Column:
        new = F.floor(n / (99 * 9999)) + 1
        return F.concat_ws("-", F.lpad((new + F.when(new >= 666, 1).otherwise(0)).cast("string"), 3, "0"),
                           F.lpad((F.floor(n / 9999) % 99 + 1).cast("string"), 2, "0"), F.lpad((n % 9999 + 1).cast("string"), 4, "0"))

    return F.when(valid, _with(_feistel(place * 9999 + serial - 1, a, b, key, F.lit("ssn")), write)).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that matches :data:`PERSONAL`."""
    is_kind = {k: value.rlike(f"^(?:{p})$") for k, p in KINDS.items()}
    digits = F.regexp_replace(value, "[^0-9]", "")

    def card(d: Column) -> Column:
        body = F.substring(d, F.lit(1), F.length(d) - 1)
        last = F.right(d, F.lit(1)).cast("int")
        return _with(_permute_digits(body, key, "card"), lambda new: F.concat(new, F.pmod(
            last + _luhn(F.concat(body, F.lit("0"))) - _luhn(F.concat(new, F.lit("0"))), F.lit(10)).cast("string")))

    octets = F.split(value, r"\.")
    address = F.aggregate(octets, F.lit(0).cast("long"), lambda s, o: s * 256 + o.cast("long"))
    half = F.lit(65536).cast("long")
    ip = _with(_feistel(address, half, half, key, F.lit("ip")), lambda n: F.concat_ws(
        ".", *(F.shiftright(n, 8 * k).bitwiseAND(255).cast("string") for k in (3, 2, 1, 0))))
    iso = value.substr(5, 1) == "-"
    day_first = F.try_to_date(value, "dd/MM/yyyy")
    day = F.coalesce(F.try_to_date(value, "yyyy-MM-dd"), day_first, F.try_to_date(value, "MM/dd/yyyy"))
    number = F.datediff(day, F.lit(FIRST_DAY).cast("date")).cast("long")
    a, b = (F.lit(x).cast("long") for x in DAYS)
    new_day = F.date_add(F.lit(FIRST_DAY).cast("date"), _feistel(number, a, b, key, F.lit("date")).cast("int"))
    date = F.when(number.between(0, DAYS[0] * DAYS[1] - 1), F.when(iso, F.date_format(new_day, "yyyy-MM-dd")).when(
        day_first.isNotNull(), F.date_format(new_day, "dd/MM/yyyy")).otherwise(F.date_format(new_day, "MM/dd/yyyy"))).otherwise(value)
    digest = F.sha2(F.concat_ws(":", F.lit(key), F.lower(value)), 512)
    secret = F.substring(F.repeat(digest, F.ceil(F.length(value) / 128).cast("int")), F.lit(1), F.length(value))
    return (F.when(is_kind["email"], F.concat(F.translate(F.substring(digest, 1, 12), "0123456789", "ghijklmnop"), F.lit("@example.org")))
            .when(is_kind["secret"], F.when(value.rlike("[A-F]"), F.upper(secret)).otherwise(secret))
            .when(is_kind["date"], date).when(is_kind["ip"], ip)
            .when(is_kind["phone"], _fill(value, _permute_digits(F.right(digits, F.lit(10)), key, "phone")))
            .when(is_kind["ssn"], _social_security(value, key))
            .when(_luhn(digits) % 10 == 0, _fill(value, card(digits))).otherwise(value))


def pseudonymise(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """Replace the personal data in ``text``; other columns and the order of columns stay.

    ``count`` names a column to add (or replace) with the number of values found.  A null
    text stays null with a count of 0.  Impossible dates (2024-13-45) are left as they are.
    """
    value = F.col(text).cast("string")
    found = F.regexp_extract_all(value, F.lit(f"({PERSONAL})"))
    parts = F.split(value, PERSONAL)
    clean = ~value.rlike("[0-9@]")  # no value is without a digit or an @
    new = F.when(clean, value).otherwise(_with(found, lambda f: F.when(F.size(f) == 0, value).otherwise(F.array_join(F.zip_with(
        parts, F.transform(f, lambda v: pseudonym(v, key)), lambda p, v: F.concat(p, F.coalesce(v, F.lit("")))), ""))))
    out = docs.withColumn(count, F.when(clean, 0).otherwise(F.coalesce(F.size(found), F.lit(0)))) if count else docs
    return out.withColumn(text, new)
