"""Standardisation of customer contact fields.

Each function maps a raw text column to its standard form; null in gives null
out. The patterns are parameters so callers can swap national conventions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import collapse_whitespace, strip_whitespace, title_case

# Sentinels that stand for 'no value' in phone and name fields (compared upper-cased).
SENTINELS = ("UNKNOWN", "N/A", "NAN", "")

# Russian numbering: ten national digits starting 3, 4, 8 or 9, optionally
# preceded by the country code +7, 7 or the trunk prefix 8.
NATIONAL_PHONE = r"^(?:\+7|7|8)?([3489]\d{9})\z"
# Any other international number: '+' and 8 to 15 digits, not starting with 7.
FOREIGN_PHONE = r"^\+[0-689]\d{7,14}\z"
PHONE_SEPARATORS = r"[\s\-.()]"

# Settlement prefixes removed from the start of a lower-cased city: dotted
# abbreviations with optional white space, or whole words followed by white space.
CITY_PREFIX = r"(?U)^(?:(?:п|ст|г|д|с|к|клх)\.\s*|(?:клх|поселок|город|станция|деревня|село)\s+)"
CITY_BRACKETS = r"(?U)\s*\([^)]*\)"
# Abbreviations and nicknames of cities, after title-casing, and their full names.
CITY_ALIASES = {"Питер": "Санкт-Петербург", "Спб": "Санкт-Петербург", "Мск": "Москва"}

# A leading honorific: 'г-н' or 'товарищ' followed by white space, or 'тов.'.
HONORIFIC = r"(?iuU)^(?:(?:г-н|товарищ)\s+|тов\.\s*)"

EMAIL_PATTERN = r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\z"
EMAIL_SENTINELS = ("unknown", "nan", "null", "")


def _is_sentinel(trimmed: Column) -> Column:
    return F.upper(trimmed).isin(*SENTINELS)


def clean_phone(c: Column | str, national: str = NATIONAL_PHONE,
                foreign: str = FOREIGN_PHONE, country_code: str = "+7") -> Column:
    """Phone text to international form, Russia as the default country."""
    trimmed = strip_whitespace(c)
    digits = F.regexp_replace(trimmed, PHONE_SEPARATORS, "")
    return (
        F.when(trimmed.isNull() | _is_sentinel(trimmed), F.lit(None).cast("string"))
        .when(digits.rlike(national), F.concat(F.lit(country_code), F.regexp_extract(digits, national, 1)))
        .when(digits.rlike(foreign), digits))


def clean_city(c: Column | str, prefix: str = CITY_PREFIX, brackets: str = CITY_BRACKETS,
               aliases: dict[str, str] | None = None) -> Column:
    """City text without settlement prefix and bracketed notes, title-cased, aliases resolved."""
    aliases = CITY_ALIASES if aliases is None else aliases
    s = F.lower(strip_whitespace(c))
    s = F.regexp_replace(s, prefix, "")
    s = F.regexp_replace(s, brackets, "")
    s = title_case(strip_whitespace(s))
    out = None
    for short, full in aliases.items():
        out = (F.when(s == short, F.lit(full)) if out is None else out.when(s == short, F.lit(full)))
    return s if out is None else out.otherwise(s)


def clean_name(c: Column | str, honorific: str = HONORIFIC) -> Column:
    """Personal name: sentinels to null, one leading honorific removed, spaced and title-cased."""
    trimmed = strip_whitespace(c)
    body = collapse_whitespace(F.regexp_replace(trimmed, honorific, ""))
    return F.when(~_is_sentinel(trimmed), title_case(body))


def clean_email(c: Column | str, pattern: str = EMAIL_PATTERN) -> Column:
    """Trimmed lower-case address; sentinels and malformed text to null."""
    s = F.lower(strip_whitespace(c))
    return F.when(~s.isin(*EMAIL_SENTINELS) & s.rlike(pattern), s)


def _reference_sql() -> dict[str, str]:
    from tessera.functions.text import WHITESPACE

    strip = "trim({}, '" + WHITESPACE + "')"
    email = f"""
WITH d AS (SELECT DISTINCT email AS raw_email FROM shop_customers WHERE email IS NOT NULL),
s AS (SELECT raw_email, lower({strip.format('raw_email')}) AS e FROM d)
SELECT raw_email, CASE WHEN e IN ('unknown', 'nan', 'null', '')
                         OR NOT regexp_full_match(e, '[a-z0-9._%+-]+@[a-z0-9.-]+\\.[a-z]{{2,}}') THEN NULL
                       ELSE e END AS email
FROM s
"""
    phone = f"""
WITH d AS (SELECT DISTINCT phone AS raw_phone FROM shop_customers WHERE phone IS NOT NULL),
t AS (SELECT raw_phone, {strip.format('raw_phone')} AS s FROM d),
x AS (SELECT raw_phone, s, regexp_replace(s, '[\\s\\-.()]', '', 'g') AS digits FROM t)
SELECT raw_phone,
       CASE WHEN upper(s) IN ('UNKNOWN', 'N/A', 'NAN', '') THEN NULL
            WHEN regexp_full_match(digits, '(\\+7|7|8)?[3489][0-9]{{9}}')
              THEN '+7' || regexp_extract(digits, '^(\\+7|7|8)?([3489][0-9]{{9}})$', 2)
            WHEN regexp_full_match(digits, '\\+[0-689][0-9]{{7,14}}') THEN digits END AS phone
FROM x
"""
    timestamps = f"""
WITH t AS (SELECT created_at AS raw_text FROM shop_customers UNION SELECT order_timestamp FROM shop_orders
           UNION SELECT payment_timestamp FROM shop_payments UNION SELECT event_timestamp FROM shop_events),
s AS (SELECT raw_text, {strip.format('raw_text')} AS x FROM t WHERE raw_text IS NOT NULL)
SELECT raw_text,
       CASE WHEN regexp_full_match(x, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN try_strptime(x, '%Y-%m-%d %H:%M:%S') END AS parsed
FROM s
"""
    return {"clean_email": email, "clean_phone": phone, "parse_timestamps": timestamps}


# Reference SQL (DuckDB dialect) for the single-column standardisations.
CLEAN_EMAIL_SQL = _reference_sql()["clean_email"]
CLEAN_PHONE_SQL = _reference_sql()["clean_phone"]
PARSE_TIMESTAMPS_SQL = _reference_sql()["parse_timestamps"]
