"""Replace personal data by format-preserving pseudonyms.

Found and replaced: e-mail addresses (the part before the "@"), payment card numbers
with a valid check digit, IBANs with valid check digits, phone numbers in international
form, with a bracketed area code or in common local forms, US social security numbers, IPv4 addresses and
calendar dates. A keyed Feistel network permutes each value within its own format: a
letter becomes a letter, a digit a digit, an octet an octet, a date a date, and check
digits are valid again. Signs and blanks within a number, and the country code of a phone
number, don't change its pseudonym. Slashed dates are read as day/month, or as month/day where only that
is a date. The same value gets the same pseudonym in every document, two
values never the same one, and only who has the key can tell which is which.

Numbers that fail their check stay as they are. A null text stays null; texts of any
length are read whole. Repeated rows get equal results. An empty table gives an empty
result. All other columns are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# Possessive and tied to the start of a word, so that long words are tried once. Repeated groups
# are possessive or bounded, as matching others takes a stack as deep as the text is long.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){0,126}\.[A-Za-z]{2,24}"
IBAN = r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
IPV4 = r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9A-Za-z/.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9A-Za-z]|[/.-][0-9])"
SSN = r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z]|-[0-9])"
PHONE = (r"(?<![0-9A-Za-z])(?:(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}"
         r"|\+[0-9]{1,3}[ .-]?(?:\(0\)[ .-]?)?(?:[0-9][ .-])?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4})(?![0-9A-Za-z])")
#: Local phone numbers that can't be part of a card number: 555-123-4567 and 06 12 34 56 78.
LOCAL = (r"(?<![0-9A-Za-z]|[0-9][.-])(?:(?:1[ .-])?(?:[2-9][0-9]{2}-[0-9]{3}-[0-9]{4}|[2-9][0-9]{2}\.[0-9]{3}\.[0-9]{4})"
         r"|0[1-9](?:(?: [0-9]{2}){4}|(?:\.[0-9]{2}){4}|(?:-[0-9]{2}){4}))(?![0-9A-Za-z]|[.-][0-9])")
#: Others: 555 123 4567, 020 7946 0958 and 0171 1234567.
SPACED = r"(?<![0-9A-Za-z]|[0-9][ .-])(?:(?:1 )?[2-9][0-9]{2} [0-9]{3} [0-9]{4}|0[1-9][0-9]{1,3}[ /-][0-9]{3,4}[ -]?[0-9]{3,4})(?![0-9A-Za-z]|[ .-][0-9])"
#: Groups of digits that may hold card numbers, up to a blank before a value of another kind.
CARD = (r"(?<![0-9A-Za-z])(?=[0-9](?:[ -]?[0-9]){12})[0-9]++(?![A-Za-z])"
        rf"(?:(?! (?:{IPV4}|{DATE}|{SSN}|{LOCAL}))[ -][0-9]++(?![A-Za-z]))*+")
#: Country codes of one and two digits; all others have three.
SHORT_CODES = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
#: The part of a phone number that stays: the country code, or the digit that stands for it in local forms.
PHONE_START = rf"^(?:\+(?:{SHORT_CODES}|[0-9]{{3}})[ .-]?(?:\(0\))?|\(?0|1(?=[ .-]))"
#: Where two kinds could begin at the same place, the first wins.
KINDS = (EMAIL, IBAN, IPV4, DATE, SSN, PHONE, LOCAL, SPACED, CARD)


def _is(value: Column, pattern: str) -> Column:
    return value.rlike(f"^(?:{pattern})$")


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often ``then`` uses it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def permuted(values: Column, bases: Column, key: str) -> Column:
    """Permute an array of numbers, the i-th from 0 to bases[i] - 1, by a keyed Feistel network.

    Each round adds to one half of the places amounts that depend on the key, the round
    and the other half.
    """
    def one_round(now: Column, k: Column, x: Column) -> Column:
        first = k % 2 == 0
        fixed = F.when(first, F.slice(now, F.lit(1), x["half"])).otherwise(F.slice(now, x["half"] + 1, F.size(now) - x["half"]))
        seed = F.concat_ws(",", F.lit(key), k.cast("string"), x["form"], F.array_join(fixed.cast("array<string>"), "."))
        # 32 numbers of 16 bits
        amount = lambda stream, i: F.conv(F.substring(stream, (i % 32) * 4 + 1, F.lit(4)), 16, 10).cast("int")
        return once(F.sha2(seed, 512), lambda stream: F.transform(
            now, lambda v, i: F.when((i < x["half"]) == first, v).otherwise((v + amount(stream, i)) % F.get(x["bases"], i))))

    given = F.struct(values.alias("values"), bases.alias("bases"), F.floor(F.size(values) / 2).cast("int").alias("half"),
                     F.array_join(bases.cast("array<string>"), ".").alias("form"))
    return once(given, lambda x: F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), x["values"], lambda now, k: one_round(now, k, x)))


def _characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def permuted_characters(text: Column, key: str) -> Column:
    """Permute the ASCII letters and digits of a text among those of their kind; other characters stay."""
    def read(c: Column) -> Column:
        code = F.ascii(c)
        kind = lambda base, zero: F.struct(c.alias("sign"), F.lit(base).alias("base"), F.lit(zero).alias("zero"), (code - zero).alias("value"))
        return (F.when(code.between(48, 57), kind(10, 48)).when(code.between(65, 90), kind(26, 65)).when(code.between(97, 122), kind(26, 97))
                .otherwise(F.struct(c.alias("sign"), F.lit(1).alias("base"), F.lit(0).alias("zero"), F.lit(0).alias("value"))))

    def moved(signs: Column) -> Column:
        new = permuted(signs["value"], signs["base"], key)
        return F.array_join(F.zip_with(new, signs, lambda v, x: F.when(x["base"] == 1, x["sign"]).otherwise(F.char(v + x["zero"]))), "")

    return once(F.transform(_characters(text), read), moved)


def luhn_digit(digits: Column) -> Column:
    """The check digit that makes a string of digits valid."""
    twice = lambda d: d * 2 - F.when(d > 4, 9).otherwise(0)
    values = F.transform(_characters(F.reverse(digits)), lambda d, i: F.when(i % 2 == 1, d.cast("int")).otherwise(twice(d.cast("int"))))
    return ((10 - F.aggregate(values, F.lit(0), lambda a, d: a + d) % 10) % 10).cast("string")


def iban_remainder(iban: Column) -> Column:
    """An IBAN's number modulo 97; 1 for a valid one."""
    moved = F.concat(F.substring(iban, 5, 40), F.substring(iban, 1, 4))
    return F.aggregate(_characters(moved), F.lit(0), lambda a, c: F.when(c.rlike("[0-9]"), a * 10 + c.cast("int")).otherwise(a * 100 + F.ascii(c) - 55) % 97)


def _respaced(plain: Column, pattern: Column) -> Column:
    """The letters and digits of ``plain``, with the signs of ``pattern`` where they stood."""
    before = lambda i: F.length(F.regexp_replace(F.substring(pattern, F.lit(1), i), "[^0-9A-Za-z]", ""))
    return F.array_join(F.transform(_characters(pattern), lambda c, i: F.when(c.rlike("[0-9A-Za-z]"), F.substring(plain, before(i + 1), F.lit(1))).otherwise(c)), "")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


#: Groups of digits are searched for card numbers in blocks, so that long lists are put together block by block.
GROUPS_AT_ONCE = 512


def _card(value: Column, key: str) -> Column:
    """Groups of digits with a pseudonym for each card number: a valid group, or else the longest valid run of groups, of 13 to 19 digits."""
    def moved(digits: Column) -> Column:
        new = permuted_characters(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
        return once(new, lambda n: F.concat(n, luhn_digit(n)))

    def read(groups: Column) -> Column:
        def card_at(k: Column) -> Column:
            """The number of groups and the text of the card number that begins with group k."""
            sizes = F.array(F.lit(1), *[F.lit(n) for n in range(19, 1, -1)])
            runs = F.transform(F.filter(sizes, lambda n: k + n <= F.size(groups)), lambda n: once(
                F.array_join(F.slice(groups, k + 1, n), ""), lambda run: F.struct(n.alias("n"), run.alias("run"), _digits(run).alias("digits"))))
            return F.get(F.filter(runs, lambda r: F.when(F.length(r["digits"]).between(13, 19), F.call_function("luhn_check", r["digits"])).otherwise(False)), F.lit(0))

        def step(state: Column, k: Column) -> Column:
            found = lambda c: F.when(c.isNull(), F.struct(F.get(groups, k).alias("text"), (k + 1).alias("next"))).otherwise(
                F.struct(once(moved(c["digits"]), lambda new: _respaced(new, c["run"])).alias("text"), (k + c["n"]).alias("next")))
            return F.when(k < state["next"], state).otherwise(
                once(once(card_at(k), found), lambda f: F.struct(F.concat(state["text"], f["text"]).alias("text"), f["next"].alias("next"))))

        def block(state: Column, first: Column) -> Column:
            places = F.sequence(first, F.least(first + GROUPS_AT_ONCE, F.size(groups)) - 1)
            own = F.aggregate(places, F.struct(F.lit("").alias("text"), state["next"].alias("next")), step)
            return once(own, lambda o: F.struct(F.concat(state["text"], o["text"]).alias("text"), o["next"].alias("next")))

        start = F.struct(F.lit("").alias("text"), F.lit(0).alias("next"))
        return F.aggregate(F.sequence(F.lit(0), F.size(groups) - 1, F.lit(GROUPS_AT_ONCE)), start, block, lambda state: state["text"])

    return once(F.split(value, "(?<=[ -])"), read)


def _phone(value: Column, key: str) -> Column:
    """The digits after the country code move, whatever signs part them."""
    start = F.regexp_extract(value, PHONE_START, 0)
    rest = F.substring(value, F.length(start) + 1, F.length(value))
    return F.concat(start, once(permuted_characters(_digits(rest), key), lambda new: _respaced(new, rest)))


def _iban(value: Column, key: str) -> Column:
    def moved(plain: Column) -> Column:
        country = F.substring(plain, 1, 2)
        check = lambda n: F.lpad((98 - iban_remainder(F.concat(country, F.lit("00"), n))).cast("string"), 2, "0")
        return once(permuted_characters(F.substring(plain, 5, 40), key), lambda n: F.concat(country, check(n), n))

    plain = F.replace(value, F.lit(" "), F.lit(""))
    return F.when(iban_remainder(plain) == 1, once(once(plain, moved), lambda new: _respaced(new, value))).otherwise(value)


def _ipv4(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
    return F.array_join(permuted(octets, F.array(*[F.lit(256)] * 4), key).cast("array<string>"), ".")


def _date(value: Column, key: str) -> Column:
    """A date moves within its own stretch of 65,536 days, the one in use being 1900-01-01 to 2079-06-05."""
    start = F.lit("1900-01-01").cast("date")
    forms = {"-": "yyyy-MM-dd", "/": "dd/MM/yyyy", ".": "dd.MM.yyyy"}
    read = lambda form: F.try_to_timestamp(value, F.lit(form)).cast("date")

    def moved(date: Column) -> Column:
        days = F.datediff(date, start)
        inner = F.pmod(days, F.lit(65536))
        new = permuted(F.array(F.floor(inner / 256).cast("int"), inner % 256), F.array(F.lit(256), F.lit(256)), key)
        return once(new, lambda m: F.date_add(start, days - inner + F.get(m, F.lit(0)) * 256 + F.get(m, F.lit(1))))

    # moved on until the day is above 12 again, so that no day/month date has the same pseudonym
    on = lambda date, k: F.when((k > 1) & (F.dayofmonth(date) > 12), date).otherwise(moved(date))
    month_first = F.aggregate(F.sequence(F.lit(1), F.lit(60)), read("MM/dd/yyyy"), on)
    out = F.when(value.contains("/") & read("MM/dd/yyyy").isNotNull(), F.date_format(month_first, "MM/dd/yyyy")).otherwise(value)
    for sign, form in forms.items():
        out = F.when(value.contains(sign) & read(form).isNotNull(), F.date_format(moved(read(form)), form)).otherwise(out)
    return out


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found in a text."""
    at = F.instr(value, "@")
    return (F.when(at > 0, F.concat(permuted_characters(F.substring(value, F.lit(1), at - 1), key), F.substring(value, at, F.length(value))))
            .when(value.rlike("^[A-Z]"), _iban(value, key))
            .when(_is(value, IPV4), _ipv4(value, key))
            .when(_is(value, DATE), _date(value, key))
            .when(_is(value, SSN), permuted_characters(value, key))
            .when(_is(value, LOCAL) | _is(value, SPACED) | value.rlike(r"^[+(]"), _phone(value, key))
            .otherwise(_card(value, key)))


def personal_values(text: Column) -> Column:
    """All values in the text that look like personal data, in order."""
    return F.regexp_extract_all(text, F.lit("|".join(KINDS)), F.lit(0))


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with pseudonyms for personal data in the text column."""
    text = F.col(text_column)
    between = F.split(text, "|".join(KINDS), -1)
    names = F.transform(personal_values(text), lambda v: pseudonym(v, key))
    joined = F.array_join(F.zip_with(between, names, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return docs.withColumn(text_column, F.when(text.rlike("[0-9@]"), joined).otherwise(text))
