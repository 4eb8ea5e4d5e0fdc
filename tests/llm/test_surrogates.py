"""Replaced personal data. All names, addresses and numbers here are invented for the tests."""

import re

import pytest

from tessera.llm.surrogates import replace_personal_data
from tessera.sources.tables import read_table

ROWS = [
    (1, "Write to die.55@mail4.example.com or DIE.55@MAIL4.EXAMPLE.COM***. Call +1 (843) 555-7672 170.106.47.218 now"),
    (2, "+1 843-555-7672 again; card 4929348385146306, order 8066356210390011, v1.2.3 of 2020-01-02."),
    (3, 'token = "f3ef4d6b2755a36d7d9c25bd72c4d5f67e061fda" TOKEN = "F3EF4D6B2755A36D7D9C25BD72C4D5F67E061FDA"'),
    (4, "Dear Mrs. Anna Weber, Herr Weber and г-н Иван Петров met Mr Carl Lind. 123-45-6789"),
    (5, "Nothing here, 12 apples.\n"), (6, ""), (7, None), (7, None),
    (8, "Write to die.55@mail4.example.com or DIE.55@MAIL4.EXAMPLE.COM***. Call +1 (843) 555-7672 170.106.47.218 now"),
    (None, "x" * 50_000 + " a@b.org"),
]


def luhn(number):
    digits = [int(c) for c in reversed(number)]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


@pytest.fixture(scope="module")
def texts(spark):
    docs = spark.createDataFrame([("k", i, t) for i, t in ROWS], "value string, doc_id long, text string")
    out = replace_personal_data(docs, "secret")
    assert out.columns == docs.columns
    rows = out.collect()
    assert len(rows) == len(ROWS)
    return {r.doc_id: r.text for r in rows}


def test_form_and_coreference(texts):
    m = re.fullmatch(r"Write to ([a-z]{3}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com) or ([A-Z.\d@]+)\*\*\*\. "
                     r"Call \+1 \((\d{3})\) (\d{3})-(\d{4}) (\d+\.\d+\.\d+\.\d+) now", texts[1])
    assert m and m[1].upper() == m[2] and m[1] != "die.55@mail4.example.com" and m[6] != "170.106.47.218"
    n = re.fullmatch(r"\+1 (\d{3})-(\d{3})-(\d{4}) again; card (\d{16}), order 8066356210390011, "
                     r"v1\.2\.3 of 2020-01-02\.", texts[2])
    assert n and n.groups()[:3] == m.groups()[2:5] != ("843", "555", "7672")
    assert luhn(n[4]) and n[4] != "4929348385146306" and n[4][0] == "4"
    assert texts[8] == texts[1]


def test_tokens_and_names(texts):
    m = re.fullmatch(r'token = "([0-9a-f]{40})" TOKEN = "([0-9A-F]{40})"', texts[3])
    assert m and m[1].upper() == m[2] and not m[1].startswith("f3ef")
    n = re.fullmatch(r"Dear Mrs\. ([A-Z][a-z]+na) ([A-Z][a-z]+), Herr ([A-Z][a-z]+) and г-н ([А-Я][а-я]+н) ([А-Я][а-я]+) "
                     r"met Mr ([A-Z][a-z]+n) ([A-Z][a-z]+)\. (\d{3}-\d\d-\d{4})", texts[4])
    assert n and n[2] == n[3] != "Weber" and n[7] != n[2] and n[8] != "123-45-6789"


def replaced(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in replace_personal_data(docs, "k").orderBy("doc_id").collect()]


def test_long_secrets_are_replaced_whole(spark):
    secret = "".join(f"{i * 7919 % 1000:03}xQ" for i in range(140))  # made up for the test
    new, rule = replaced(spark, f"token={secret} end", "key: ------------ 1")
    assert re.fullmatch(r"token=(\d{3}[a-z][A-Z]){140} end", new) and rule == "key: ------------ 1"
    assert not any(secret[i:i + 12] in new for i in range(len(secret) - 11))


def test_secrets_without_digits_are_found(spark):
    new, = replaced(spark, "Password: correcthorsebattery")  # made up for the test
    assert re.fullmatch("Password: [a-z]{19}", new) and "correct" not in new


def test_names_are_replaced_whole_and_in_later_mentions(spark):
    names = ["Dr Martin Luther King", "Mr McDonald", "Mrs Smith-Jones", "Mr J. Smith", "Mr O'Brien", "Herr Dr. Jan van Dyk"]
    new = replaced(spark, *(n + "'s dog." for n in names), "Mr Carl Lind. Later Carl Lind left, Carl Linden too.")
    word = "[A-Z][a-z]{3,}"
    forms = [f"Dr {word} {word} {word}", f"Mr {word}", f"Mrs {word}", rf"Mr [A-Z]\. {word}", f"Mr {word}",
             rf"Herr Dr\. {word} van {word}"]
    for name, form, text in zip(names, forms, new):
        assert re.fullmatch(form + "'s dog\\.", text), text
        assert not set(re.findall(r"[A-Z]\w{2,}", name)[1:]) - {"Dr"} & set(re.findall(r"\w+", text))
    again = re.fullmatch(rf"Mr ({word} {word})\. Later ({word} {word}) left, Carl Linden too\.", new[-1])
    assert again and again[1] == again[2] != "Carl Lind"


def test_other_texts_stay(texts):
    assert (texts[5], texts[6], texts[7]) == ("Nothing here, 12 apples.\n", "", None)
    assert re.fullmatch(r"x{50000} [a-z]@[a-z]\.org", texts[None])


def test_distinct_values_stay_distinct(spark):
    few = [(i, f"see {i}@a.de") for i in range(10)]  # ten values for few short forms, so some draws collide
    rows = replace_personal_data(spark.createDataFrame(few, "doc_id long, text string").repartition(3), "k").collect()
    assert len({r.text for r in rows}) == 10


def test_documents_lose_their_addresses(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    before = {r.doc_id: r.text for r in docs.collect()}
    after = {r.doc_id: r.text for r in replace_personal_data(docs, "k").collect()}
    mail = re.compile(r"[\w.]+@[\w.]+\w")
    known = {m.lower() for t in before.values() for m in mail.findall(t)}
    assert known and not known & {m.lower() for t in after.values() for m in mail.findall(t)}
    assert before.keys() == after.keys()
    for i, text in before.items():
        if not re.search(r"\d", text):
            assert after[i] == text
    assert replace_personal_data(docs.limit(0), "k").count() == 0


def test_family_names_are_replaced_where_they_stand_alone(spark):
    new = replaced(spark, "Mr Carl Lind spoke. Lind then left Linden.", "Dr Weber came. Later Weber's dog left.")
    word = "([A-Z][a-z]{3,})"
    first, second = (re.fullmatch(p, t) for p, t in zip(
        (rf"Mr {word} {word} spoke\. {word} then left Linden\.", rf"Dr {word} came\. Later {word}'s dog left\."), new))
    assert first and first[2] == first[3] != "Lind"
    assert second and second[1] == second[2] != "Weber"


def test_short_forms_that_run_out_grow(spark):
    few = [(i, f"see {c}@k.de!") for i, c in enumerate("0123456789abcdefghijklmnopqrstuvwxyz")]  # all of one form
    few += [(100 + i, f"see {a}@{b}.de!") for i, (a, b) in enumerate((a, b) for a in "012345" for b in "abcdefghijklmnopqrst")]
    rows = replace_personal_data(spark.createDataFrame(few, "doc_id long, text string").repartition(3), "k").collect()
    texts = {r.text for r in rows}
    assert len(texts) == len({t for _, t in few}) and not texts & {t for _, t in few}
    assert all(re.fullmatch(r"see [a-z]*[a-z0-9]@[a-z]\.de!", t) for t in texts)


def test_columns_with_the_names_of_helpers_stay(spark):
    schema = "_pieces string, _mentions string, _text_key string, _row string, `a.b` string, text string"
    docs = spark.createDataFrame([("p", "m", "t", "r", "x", "to a@b.org")] * 2 + [("p", "m", "t", "r", "x", None)], schema)
    rows = replace_personal_data(docs, "k").collect()
    assert [tuple(r)[:5] for r in rows] == [("p", "m", "t", "r", "x")] * 3 and len({r.text for r in rows}) == 2
