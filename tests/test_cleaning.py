"""Column standardisation and strict typing on hand-built values, odd ones included."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tessera.functions import (
    clean_city,
    clean_email,
    clean_name,
    clean_phone,
    fold_homoglyphs,
    parse_bool,
    parse_double,
    parse_long,
    parse_timestamp,
    title_case,
)


def apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


# Every name, phone number, email address and city below is made up for the test.


def test_phone(spark):
    values = ["8 (924) 633-61-17", "+7 924 633 61 17", "79246336117", "UNKNOWN", " n/a ", "nan", "",
              "36117", "61-17", "+44 20 7946 0123", "9246336117", "+7 (124) 633-61-17", None, "\t8.924.633.61.17"]
    assert apply(spark, clean_phone, values) == [
        "+79246336117", "+79246336117", "+79246336117", None, None, None, None,
        None, None, "+442079460123", "+79246336117", None, None, "+79246336117"]


def test_city(spark):
    values = ["г. новоречинск (Северная обл.)", "СПБ", "верхне-ольск", "Городнянск", "мск", "питер",
              "поселок  Лесной", "клх Печора", "клх.Печора", "  СВЕТЛОПОЛЬЕ ", "п.Озёрный", "Селоярск", "(х)"]
    assert apply(spark, clean_city, values) == [
        "Новоречинск", "Санкт-Петербург", "Верхне-Ольск", "Городнянск", "Москва", "Санкт-Петербург",
        "Лесной", "Печора", "Печора", "Светлополье", "Озёрный", "Селоярск", ""]


def test_name(spark):
    values = ["г-н  саноенко   елия", "товарищ ЛОРИН", "Товаринов Ян", "тов.Иванов", "Тов. петров",
              "UNKNOWN", " N/A ", "nan", "  ", "anna\tmaria", "ГОСПОДИН-ИКС"]
    assert apply(spark, clean_name, values) == [
        "Саноенко Елия", "Лорин", "Товаринов Ян", "Иванов", "Петров",
        None, None, None, None, "Anna Maria", "Господин-Икс"]


def test_email(spark):
    values = [" Lor.Ex12@Mail.TEST ", "q@w", "q at w.test", "N/A", "unknown", "NULL", "", "a.b@example.com"]
    assert apply(spark, clean_email, values) == [
        "lor.ex12@mail.test", None, None, None, None, None, None, "a.b@example.com"]


def test_title_case(spark):
    assert apply(spark, title_case, ["ростов-на-дону", "o'neil 1abc", "", None]) == [
        "Ростов-На-Дону", "O'Neil 1Abc", "", None]


def test_fold_homoglyphs_laws(spark):
    # Made-up names mixing Cyrillic look-alike letters into Latin words.
    values = ["Тоаster", "сосоа", "Plain", "Ёжик", "Мilk"]
    once = apply(spark, fold_homoglyphs, values)
    assert once == ["Toaster", "cocoa", "Plain", "Ёжиk", "Milk"]
    assert apply(spark, fold_homoglyphs, once) == once
    assert [len(a) for a in once] == [len(v) for v in values]


def test_parse_long(spark):
    assert apply(spark, parse_long, [" 12 ", "+5", "-3", "2.5", "C-12", "12a", "99999999999999999999", ""]) == [
        12, 5, -3, None, None, None, None, None]


def test_parse_double(spark):
    assert apply(spark, parse_double, ["1.5", " -2 ", "1e3", "1 299,00", "amount_err", ".5", "NaN"]) == [
        1.5, -2.0, 1000.0, None, None, None, None]


def test_parse_bool(spark):
    assert apply(spark, parse_bool, ["TRUE", " false ", "1", "0", "Yes", "no", "maybe", ""]) == [
        True, False, True, False, True, False, None, None]


@pytest.mark.parametrize("text,expected", [
    ("2024-01-07 00:05:09", datetime(2024, 1, 7, 0, 5, 9)),
    (" 2021-02-28 23:59:59 ", datetime(2021, 2, 28, 23, 59, 59)),
    ("2021-02-30 10:00:00", None), ("2025-13-01 00:00:00", None), ("2024-19-45", None),
    ("31.12.2021", None), ("31/31/2024", None), ("2024", None), ("no-date", None),
    ("2024-01-07 24:00:00", None), ("2024-01-07 10:00:60", None),
])
def test_parse_timestamp(spark, text, expected):
    assert apply(spark, parse_timestamp, [text]) == [expected]


def test_a_name_without_letters_is_missing(spark):
    from tessera.plans.shop_etl import ShopLoad
    from tessera.sources.tables import SHOP_COLUMNS

    # Made-up customers whose name is only a form of address, and whose city only a prefix.
    raw = spark.createDataFrame([("1", "тов.", None, None, "г.", None), ("2", "тов. Ли Ян", None, None, "г.", None)],
                                ", ".join(f"{c} string" for c in SHOP_COLUMNS["customers"]))
    found = ShopLoad({"customers": raw}, cache=False).validated("customers").collect()
    assert {r.record_id: r.failed for r in found} == {"1": ["full_name:required"], "2": []}
