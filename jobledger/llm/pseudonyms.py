"""Format-preserving pseudonyms for personal numbers, dates and addresses, in SQL functions.

A value's digits are split into two halves that take turns: each is shifted by a keyed digest
of the other (a Feistel network).  With the same key this maps each value to another of the
same format, one to one, so a person's number stays linked across documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: Possessive throughout: a group repeated with backtracking recurses, and a host can have any number of labels.
MAIL = r"(?<![\p{L}\p{M}0-9._%+-])[\p{L}\p{M}0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![A-Za-z0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])"
#: Day and month in either order, then the year.
DAY_DATE = r"(?<![0-9]|[0-9][./-])[0-9]{1,2}(?<sep>[./-])[0-9]{1,2}\k<sep>[0-9]{4}(?![0-9]|[./-][0-9])"
#: Area code and number in the groups usual in some country, without country code and leading 0.
GROUPED = "(?:" + "|".join([
    r"[0-9]\)?(?:[ .-][0-9]{2}){4}",  # 6 12 34 56 78
    r"[0-9]{2,3}\)?(?:[ .-][0-9]{2}){3}",  # 612 34 56 78
    r"[0-9]{1,4}\)?[ .-][0-9]{3}(?:[ .-][0-9]{2}){2}",  # 79 123 45 67
    r"[0-9]{1,5}\)?[ .-][0-9]{3,5}[ .-][0-9]{3,4}",  # 20 7946 0958
    r"[0-9]{5}[ .-][0-9]{5}",  # 98765 43210
    r"[0-9]{2,4}\)?[ ./-][0-9]{6,8}",  # 171 1234567
    r"[0-9][ .-][0-9]{8}",  # 6 12345678
]) + ")(?![0-9])"
PHONE = "|".join([
    r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
    r"(?:\+|(?<![0-9])00)[0-9]{1,3}[ .-](?:\(0\) ?)?\(?" + GROUPED,
    r"\+(?:[0-9][ ().-]{0,2}){7,14}[0-9](?![0-9])"])  # whatever groups
NATIONAL = r"(?<![0-9]|[0-9][.-])(?:" + "|".join([
    r"(?:1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
    r"[0-9]{3}(?:[ .-][0-9]{2}){3}",
    r"\(?0" + GROUPED]) + ")(?![0-9]|[.-][0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
ACCOUNT = r"(?<![0-9])(?:[0-9]{13,19}|(?:[0-9]{4}[ -]){3}[0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9])"
#: Countries by the length of their international bank account numbers (IBAN).
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}
IBAN = r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(
    f"(?:{countries})[0-9]{{2}}(?:[ -]?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_COUNTRIES.items()
) + ")(?![A-Za-z0-9])"
SECRET = r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![A-Za-z0-9])"
ANY = "|".join([MAIL, SECRET, IBAN, ADDRESS, DATE, DAY_DATE, PHONE, SOCIAL, ACCOUNT, NATIONAL])


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _permute(high: Column, low: Column, highs: Column, lows: Column, key: str, kind: str) -> Column:
    """Map ``high`` in [0, highs) and ``low`` in [0, lows) one to one to another such pair."""
    def digest(turn: Column, value: Column) -> Column:
        text = F.concat_ws("|", F.lit(key), F.lit(kind), highs, lows, turn, value)
        return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("bigint")

    def turn(pair: Column, number: Column) -> Column:
        a, b = pair["a"], pair["b"]
        odd = number % 2 == 1
        return F.struct(F.when(odd, (a + digest(number, b)) % highs).otherwise(a).alias("a"),
                        F.when(odd, b).otherwise((b + digest(number, a)) % lows).alias("b"))

    start = F.struct(high.cast("bigint").alias("a"), low.cast("bigint").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _permute_digits(digits: Column, key: str, kind: str, no_zero: bool = False) -> Column:
    """Another string of as many digits; with ``no_zero``, neither of them starts with 0."""
    def whole(text: Column) -> Column:
        left = F.floor((F.length(text) + int(no_zero)) / 2).cast("int")
        right = F.length(text) - left
        highs, lows = [F.rpad(F.lit("1"), n + 1, "0").cast("bigint") for n in (left, right)]
        least = F.floor(highs / 10) if no_zero else F.lit(0)
        high, low = [F.coalesce(part.try_cast("bigint"), F.lit(0))
                     for part in (F.substr(text, F.lit(1), left), F.substr(text, left + 1))]
        pair = _permute(high - least, low, highs - least, lows, key, kind)
        return _let(pair, lambda p: F.concat(F.lpad((p["a"] + least).cast("string"), left, "0"),
                                             F.lpad(p["b"].cast("string"), right, "0")))
    return _let(digits, whole)


def _check_digit(body: Column) -> Column:
    """The digit that makes an account number valid (Luhn's rule)."""
    def term(place: Column) -> Column:
        digit = F.substr(body, F.length(body) - place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    places = F.sequence(F.lit(0), F.length(body) - 1)
    return (10 - F.aggregate(F.transform(places, term), F.lit(0), lambda a, b: a + b) % 10) % 10


def _refill(format_of: Column, digits: Column) -> Column:
    """``digits`` in the places of the digits of ``format_of``."""
    def char(place: Column) -> Column:
        at = F.substr(format_of, place, F.lit(1))
        seen = F.length(F.regexp_replace(F.substr(format_of, F.lit(1), place), "[^0-9]", ""))
        return F.when(at.rlike("[0-9]"), F.substr(digits, seen, F.lit(1))).otherwise(at)
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(format_of)), char), "")


def _is(value: Column, pattern: str) -> Column:
    return value.rlike(f"^(?:{pattern})$")


def _account(value: Column, key: str) -> Column:
    """Valid account numbers stay valid; of the invalid ones, those with 16 digits are changed too."""
    def new(digits: Column) -> Column:
        body = F.substr(digits, F.lit(1), F.length(digits) - 1)
        off = (F.substr(digits, F.length(digits)).cast("int") - _check_digit(body) + 10) % 10
        changed = _let(_permute_digits(body, key, "account"), lambda b: _refill(
            value, F.concat(b, ((_check_digit(b) + off) % 10).cast("string"))))
        return F.when((off == 0) | (F.length(digits) == 16), changed).otherwise(value)
    return _let(F.regexp_replace(value, "[^0-9]", ""), new)


def _ip(value: Column, key: str) -> Column:
    def new(parts: Column) -> Column:
        pair = _permute(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536), key, "ip")
        text = _let(pair, lambda p: F.concat_ws(".", *[F.floor(p[c] / 256) if high else p[c] % 256
                                                       for c in ("a", "b") for high in (True, False)]))
        return F.when(F.forall(parts, lambda x: x < 256), text).otherwise(value)
    return _let(F.transform(F.split(value, r"\."), lambda x: x.cast("int")), new)


def _iban(value: Column, key: str) -> Column:
    """Digits after the check digits change, and these with them: right ones stay right, wrong ones wrong."""
    def check(plain: Column) -> Column:
        text = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(2)), F.lit("00"))

        def add(rest: Column, place: Column) -> Column:
            number = F.conv(F.substr(text, place, F.lit(1)), 36, 10).cast("int")
            return (rest * F.when(number > 9, 100).otherwise(10) + number) % 97
        return 98 - F.aggregate(F.sequence(F.lit(1), F.length(text)), F.lit(0), add)

    def new(plain: Column) -> Column:
        off = F.substr(plain, F.lit(3), F.lit(2)).cast("int") - check(plain) + 100
        body = F.substr(plain, F.lit(5))
        moved = _refill(body, _permute_digits(F.regexp_replace(body, "[^0-9]", ""), key, "iban"))
        return _let(F.concat(F.substr(plain, F.lit(1), F.lit(4)), moved), lambda m: _refill(value, F.concat(
            F.lpad(((check(m) + off) % 100).cast("string"), 2, "0"), F.regexp_replace(F.substr(m, F.lit(5)), "[^0-9]", ""))))
    return _let(F.regexp_replace(value, "[ -]", ""), new)


def _days(date: Column) -> Column:
    """Days since 1800 of a date from 1800 to 2199; null for others and for what is no date."""
    days = F.date_diff(date.try_cast("date"), F.lit("1800-01-01").cast("date"))
    return F.when(days.between(0, 146096), days)


def _move(days: Column, key: str) -> Column:
    """Another day of those 400 years of 146,097 = 189 x 773 days."""
    pair = _permute(F.floor(days / 773), days % 773, F.lit(189), F.lit(773), key, "date")
    return _let(pair, lambda p: (p["a"] * 773 + p["b"]).cast("int"))


def _date_of(days: Column) -> Column:
    return F.date_add(F.lit("1800-01-01").cast("date"), days)


def _date(value: Column, key: str) -> Column:
    """Real dates from 1800 to 2199 move within those years."""
    return _let(_days(value), lambda days: F.when(days.isNotNull(), _date_of(_move(days, key)).cast("string")).otherwise(value))


def _day_date(value: Column, key: str) -> Column:
    """The same for dates that start with the day or else, if only that gives a date, with the month.

    Dates of the second kind have a day after the 12th.  They move on until they reach another
    such date, so that no two dates share a pseudonym.
    """
    short, between = value.rlike("^[0-9][./-]|[./-][0-9][./-]"), F.regexp_extract(value, "[./-]", 0)

    def write(days: Column, first: int, second: int) -> Column:
        def text(parts: Column) -> Column:
            day_month = [F.when(short, F.regexp_replace(parts[i], "^0", "")).otherwise(parts[i]) for i in (first, second)]
            return F.concat(day_month[0], between, day_month[1], between, parts[0])
        return _let(F.split(_date_of(days).cast("string"), "-"), text)

    def new(parts: Column) -> Column:
        day_first, month_first = [_days(F.concat_ws("-", parts[2], parts[i], parts[1 - i])) for i in (1, 0)]
        late = F.aggregate(F.sequence(F.lit(1), F.lit(64)), _move(month_first, key), lambda days, _: F.when(
            F.day(_date_of(days)) > 12, days).otherwise(_move(days, key)))
        return (F.when(day_first.isNotNull(), write(_move(day_first, key), 2, 1))
                .when(month_first.isNotNull(), write(late, 1, 2)).otherwise(value))
    return _let(F.split(value, "[./-]"), new)


def _phone(value: Column, key: str) -> Column:
    """Country code and leading zeros stay, so that all ways to write a number stay linked."""
    country = F.regexp_extract(value, r"^(?:(?:\+|00)(?:[0-9]{1,3}[^0-9])?|1[ .-])", 0)

    def new(rest: Column) -> Column:
        digits = F.regexp_replace(rest, "[^0-9]", "")
        zeros, number = F.regexp_extract(digits, "^0*", 0), F.regexp_replace(digits, "^0+", "")
        changed = F.when(number == "", "").otherwise(_permute_digits(number, key, "phone", no_zero=True))
        return F.concat(country, _refill(rest, F.concat(zeros, changed)))
    return _let(F.substr(value, F.length(country) + 1), new)


def _pseudonym(value: Column, key: str) -> Column:
    keyed = F.sha2(F.concat_ws("|", F.lit(key), F.lower(value)), 256)
    return (F.when(value.contains("@"), F.concat(
                F.translate(F.substring(keyed, 1, 12), "0123456789", "ghijklmnop"), F.regexp_extract(value, "@.*", 0)))
            .when(value.rlike("^[0-9a-fA-F]{32,64}$"), F.when(value.rlike("[A-F]"), F.upper(F.substr(
                keyed, F.lit(1), F.length(value)))).otherwise(F.substr(keyed, F.lit(1), F.length(value))))
            .when(value.rlike("^[A-Z]"), _iban(value, key))
            .when(_is(value, r"(?:[0-9]+\.){3}[0-9]+"), _ip(value, key))
            .when(_is(value, "[0-9]{4}-[0-9]{2}-[0-9]{2}"), _date(value, key))
            .when(_is(value, DAY_DATE), _day_date(value, key))
            .when(_is(value, "[0-9]{3}-[0-9]{2}-[0-9]{4}"), _refill(
                value, _permute_digits(F.regexp_replace(value, "[^0-9]", ""), key, "phone")))
            .when(_is(value, ACCOUNT), _account(value, key))
            .otherwise(_phone(value, key)))


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal values in ``text_col`` replaced; nothing else changes.

    Phone, social security, card and bank account numbers, IP addresses and dates in digits with
    a four-digit year are permuted within their format; the name part of mail addresses and
    hexadecimal secrets become keyed digests of fitting form.  Phone numbers without a country
    code count only when grouped.  Values that fail validation (a 31 February, an address part
    above 255, a card number with neither 16 digits nor a right check digit) stay.  Null and empty
    texts stay as they are.  Whoever holds ``key`` can link the pseudonyms to the values.
    """
    text = F.col(text_col)

    def replace(found: Column) -> Column:
        pieces = F.zip_with(F.split(text, ANY, -1), found, lambda piece, value: F.concat(
            piece, F.when(value.isNotNull(), _pseudonym(value, key)).otherwise("")))
        return F.when(F.size(found) == 0, text).otherwise(F.array_join(pieces, ""))

    changed = _let(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), replace)
    return docs.withColumn(text_col, F.when(text.rlike("[0-9@]"), changed).otherwise(text))
