"""Format-preserving pseudonyms for personal numbers, dates and mail addresses.

A value that passes its validation is permuted within its own format by a
keyed Feistel network: a card number becomes another valid card number, a
date another date.  The same key maps equal values to equal pseudonyms, so
documents stay linked, and only the key's holder can tell which value it was.

All work is done by column expressions; a text without a match costs one
regular-expression scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import without

ROUNDS = 8
EMAIL = r"(?<![\w.+%-])[\w.+%-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
#: Groups of three or four digits after the area, groups of two at the end, or a single digit before two long groups.
PHONE = (
    r"(?<![\w+])\+(?:\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4}"
    r"|\d{1,3}[ .-]?(?:\(0\)[ .-]?)?(?:\d{1,3}[ .-]?\d{2,3}(?:[ .-]?\d\d){2,3}|\d[ .-]?\d{3,4}[ .-]?\d{3,4}))(?!\d)"
)
#: Country codes of one and of two digits; all others have three.
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
IPV4 = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\d]|\.\d)"
DATE = r"(?<![\d-])(?:1[89]|2[01])\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
#: A whole run of digit groups that may hold card numbers beside others; it ends before a value of another kind.
_GROUP = r"\d++(?![^\W\d]|-(?!\d++(?!\w)))"
CARDS = rf"(?<![\w.-])(?=\d(?:[ -]?\d){{12}}){_GROUP}(?:[ -](?!{EMAIL}|{IPV4}|{DATE}){_GROUP})*+"
ANY = "|".join((EMAIL, PHONE, IPV4, DATE, CARDS))
#: The possible lengths of a card number, the usual ones first.
CARD_DIGITS = (16, 15, 14, 19, 13, 18, 17)

#: 1800-01-01 to 2199-12-31: 400 years, 146,097 = 189 * 773 days.
FIRST_DAY = "1800-01-01"


def _once(value: Column, use) -> Column:
    return F.transform(F.array(value), use)[0]


def _power(base: int, exponent: Column) -> Column:
    return F.round(F.pow(F.lit(float(base)), exponent)).cast("bigint")


def _feistel(left: Column, right: Column, lefts: Column, rights: Column, kind: str, key: str) -> Column:
    """Permute the pairs of 0 <= left < lefts and 0 <= right < rights."""

    def drawn(turn: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), lefts, rights, turn, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")

    def step(pair: Column, turn: Column) -> Column:
        return F.when(
            turn % 2 == 0, F.struct(F.pmod(pair["l"] + F.pmod(drawn(turn, pair["r"]), lefts), lefts).alias("l"), pair["r"].alias("r"))
        ).otherwise(F.struct(pair["l"].alias("l"), F.pmod(pair["r"] + F.pmod(drawn(turn, pair["l"]), rights), rights).alias("r")))

    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _permuted(characters: Column, base: int, kind: str, key: str) -> Column:
    """Permute a string of digits to ``base`` among all strings of its length, 2 to 24."""

    def halves(text: Column) -> Column:
        cut = F.floor(F.char_length(text) / 2).cast("int")
        rest = F.char_length(text) - cut
        number = lambda part: F.conv(part, base, 10).cast("bigint")
        pair = _feistel(number(F.substr(text, F.lit(1), cut)), number(F.substr(text, cut + 1, rest)), _power(base, cut), _power(base, rest), kind, key)
        written = lambda value, size: F.lpad(F.lower(F.conv(value.cast("string"), 10, base)), size, "0")
        return _once(pair, lambda p: F.concat(written(p["l"], cut), written(p["r"], rest)))

    return _once(characters, halves)


def _written_over(value: Column, characters: Column) -> Column:
    """``value`` with its letters and digits replaced in turn by ``characters``; punctuation stays."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def step(done: Column, c: Column) -> Column:
        taken = c.rlike("[A-Za-z0-9]")
        new = F.when(taken, F.substr(characters, done["next"], F.lit(1))).otherwise(c)
        return F.struct(F.concat(done["text"], new).alias("text"), (done["next"] + taken.cast("int")).alias("next"))

    return F.aggregate(F.split(value, ""), start, step, lambda done: done["text"])


def _luhn_digit(payload: Column) -> Column:
    """The check digit that makes ``payload`` with it a valid card number."""
    digits = F.transform(F.reverse(F.split(payload, "")), lambda d, i: d.cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    total = F.aggregate(digits, F.lit(0), lambda done, d: done + d - F.when(d > 9, 9).otherwise(0))
    return ((10 - total % 10) % 10).cast("string")


def _card(value: Column, key: str) -> Column:
    def changed(digits: Column) -> Column:
        payload = F.substr(digits, F.lit(1), F.char_length(digits) - 1)
        new = _once(_permuted(payload, 10, "card", key), lambda p: F.concat(p, _luhn_digit(p)))
        return _once(new, lambda n: _written_over(value, n))

    return _once(F.regexp_replace(value, "[ -]", ""), changed)


def _card_at(groups: Column, at: Column) -> Column:
    """The valid card number that starts with group ``at``, of the most usual length, or null."""
    def valid(ahead: Column) -> Column:
        texts = [F.regexp_extract(ahead, rf"^(\d(?:[ -]?\d){{{n - 1}}})(?!\d)", 1) for n in CARD_DIGITS]
        tried = F.array(*(F.struct(F.lit(k).alias("rank"), t.alias("text")) for k, t in enumerate(texts)))
        return F.get(F.filter(tried, lambda x: (x["text"] != "") & F.call_function("luhn_check", F.regexp_replace(x["text"], "[ -]", ""))), F.lit(0))

    def placed(card: Column) -> Column:
        stop = at + 1 + F.char_length(F.regexp_replace(card["text"], r"\d", ""))
        return F.when(card.isNotNull(), F.struct(card["rank"].alias("rank"), at.alias("at"), stop.alias("stop"), card["text"].alias("text")))

    return _once(_once(F.array_join(F.slice(groups, at + 1, max(CARD_DIGITS)), ""), valid), placed)


def _cards(value: Column, key: str) -> Column:
    """A run of digit groups with its card numbers replaced, and their number.

    Of valid numbers that overlap, the one of the most usual length counts.
    """

    def chosen(cards: Column) -> Column:
        start = F.struct(F.lit(0).alias("free"), F.filter(cards, lambda c: F.lit(False)).alias("taken"))

        def step(done: Column, card: Column) -> Column:
            best = F.array_min(F.slice(cards, card["at"] + 1, card["stop"] - card["at"]))
            more = _once(best, lambda b: F.struct(b["stop"].alias("free"), F.concat(done["taken"], F.array(b)).alias("taken")))
            return F.when(card.isNotNull() & (card["at"] >= done["free"]), more).otherwise(done)

        return F.aggregate(cards, start, step, lambda done: done["taken"])

    def written(groups: Column, taken: Column) -> Column:
        between = lambda a, b: F.array_join(F.slice(groups, a + 1, b - a), "")
        end = lambda k: F.coalesce(F.get(taken, k - 1)["stop"], F.lit(0))
        after = lambda card: F.regexp_extract(F.get(groups, card["stop"] - 1), "[ -]?$", 0)
        parts = F.transform(taken, lambda card, k: F.concat(between(end(k), card["at"]), _card(card["text"], key), after(card)))
        text = F.concat(F.array_join(parts, ""), between(end(F.size(taken)), F.size(groups)))
        return F.struct(text.alias("text"), F.size(taken).alias("n"))

    def replaced(groups: Column) -> Column:
        cards = F.transform(groups, lambda _, at: _card_at(groups, at))
        return _once(_once(cards, chosen), lambda taken: written(groups, taken))

    return _once(F.regexp_extract_all(value, F.lit(r"\d+[ -]?"), F.lit(0)), replaced)


def _phone(value: Column, key: str) -> Column:
    """The country code stays, and so does an optional ``(0)``: all spellings of a number get the same digits."""
    dialled = F.replace(value, F.lit("(0)"), F.lit("()"))

    def changed(digits: Column) -> Column:
        country = F.regexp_extract(digits, COUNTRY, 0)
        rest = F.substr(digits, F.char_length(country) + 1, F.char_length(digits))
        return F.concat(country, _once(rest, lambda r: _permuted(r, 10, "phone", key)))

    new = _once(_once(F.regexp_replace(dialled, r"\D", ""), changed), lambda n: _written_over(dialled, n))
    return F.replace(new, F.lit("()"), F.lit("(0)"))


def _ipv4(value: Column, key: str) -> Column:
    part = lambda k: F.split(value, r"\.")[k].cast("bigint")
    pair = _feistel(part(0) * 256 + part(1), part(2) * 256 + part(3), F.lit(65536), F.lit(65536), "ipv4", key)
    octets = lambda x: (F.floor(x / 256), x % 256)
    return _once(pair, lambda p: F.concat_ws(".", *octets(p["l"]), *octets(p["r"])))


def _date(value: Column, key: str) -> Column:
    first = F.lit(FIRST_DAY).cast("date")
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), first)
    pair = _feistel(F.floor(day / 773), day % 773, F.lit(189), F.lit(773), "date", key)
    moved = _once(pair, lambda p: F.date_add(first, (p["l"] * 773 + p["r"]).cast("int")).cast("string"))
    return F.when(day.isNull(), value).otherwise(moved)


def _email(value: Column, key: str) -> Column:
    """The part before the @ changes, in lower case; more than 24 letters and digits do so in pieces of similar length."""
    local = F.substring_index(value, "@", 1)
    plain = F.regexp_replace(F.lower(local), "[^a-z0-9]", "")

    def permuted(plain: Column) -> Column:
        size = F.char_length(plain)
        pieces = F.ceil(size / 24).cast("int")
        cut = lambda k: F.floor(k * size / pieces).cast("int")
        piece = lambda k: F.substr(plain, cut(k) + 1, cut(k + 1) - cut(k))
        return F.array_join(F.transform(F.sequence(F.lit(0), pieces - 1), lambda k: _permuted(piece(k), 36, "email", key)), "")

    new = F.when(F.char_length(plain) >= 2, _once(plain, permuted))
    one = F.substring(F.sha2(F.concat_ws(":", F.lit(key), F.lit("email"), plain), 256), 1, 1)
    return F.concat(_once(F.coalesce(new, one), lambda n: _written_over(local, n)), F.lit("@"), F.substring_index(value, "@", -1))


def _pseudonym(value: Column, key: str) -> Column:
    """The text that takes the place of ``value``, and the number of values replaced in it."""
    single = (
        F.when(value.contains("@"), _email(value, key))
        .when(value.startswith("+"), _phone(value, key))
        .when(value.rlike(f"^{IPV4}$"), _ipv4(value, key))
        .when(value.rlike(f"^{DATE}$"), _date(value, key))
    )
    counted = lambda new: F.when(new.isNotNull(), F.struct(new.alias("text"), (new != value).cast("int").alias("n"))).otherwise(_cards(value, key))
    return _once(single, counted)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, and their number n_replaced.

    Mail addresses, international phone numbers, IPv4 addresses, ISO dates
    from 1800 to 2199 and card numbers with a valid check digit are replaced,
    the latter also where other numbers stand next to them.  Digits that fail
    the validation stay.  Null texts stay null with 0
    replaced.  An input column named n_replaced is replaced.
    """
    text = F.col("text").cast("string")
    found = F.regexp_extract_all(text, F.lit(ANY), 0)
    docs = without(docs, "n_replaced").withColumn("_values", F.when(text.rlike(ANY), found))
    docs = docs.withColumn("_new", F.transform("_values", lambda v: _pseudonym(v, key)))
    woven = F.zip_with(F.split(text, ANY, -1), "_new", lambda piece, new: F.concat(piece, F.coalesce(new["text"], F.lit(""))))
    changed = F.aggregate("_new", F.lit(0), lambda n, new: n + new["n"])
    return docs.withColumns(
        {
            "text": F.when(F.col("_values").isNull(), text).otherwise(F.concat_ws("", woven)),
            "n_replaced": F.when(F.col("_values").isNull(), 0).otherwise(changed).cast("bigint"),
        }
    ).drop("_values", "_new")
