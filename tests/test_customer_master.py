"""Merged customers against a search over all pairs, on customers made up for the test."""

import random

from tessera.plans.identity import customer_persons, person_records


def test_persons_equal_search_over_all_pairs(spark):
    draw = random.Random(4)
    names = ["Анна Ким", "Aннa Ким", "Bo Li", "Eva Oz", "Ян Ли"]  # the second is the first in look-alike letters
    rows = []
    for i in range(1, 90):
        rows.append((i * 7 % 89 + 1, draw.choice(names) + " " * (i % 9) + str(draw.randrange(30)),
                     draw.choice([None, None, f"m{draw.randrange(60)}@x.ru"]),
                     draw.choice([None, None, f"+7{draw.randrange(60):010d}"]), draw.choice([None, "Омск"])))
    rows += [(i, f"Only {i}", None, "+79990000000", None) for i in range(1000, 1400)]  # one phone shared by many
    fold = lambda name: name.replace("Aннa", "Анна")
    person = {r[0]: r[0] for r in rows}
    changed = True
    while changed:
        changed = False
        for a in rows:
            for b in rows:
                linked = (a[2] and a[2] == b[2]) or (a[3] and a[3] == b[3]) or (fold(a[1]), a[4]) == (fold(b[1]), b[4])
                if linked and person[a[0]] < person[b[0]]:
                    person[b[0]], changed = person[a[0]], True
    customers = spark.createDataFrame(rows, "customer_id long, full_name string, email string, phone string, city string")
    orders = spark.createDataFrame([(r[0],) for r in rows for _ in range(r[0] % 3)], "customer_id long")
    persons = customer_persons(customers)
    assert {r.customer_id: r.person_id for r in persons.collect()} == person
    want = set()
    for p in set(person.values()):
        own = sorted(r for r in rows if person[r[0]] == p)
        want.add((p, len(own), next((r[2] for r in own if r[2]), None), next((r[3] for r in own if r[3]), None),
                  sum(r[0] % 3 for r in own)))
    assert set(map(tuple, person_records(customers, persons, orders).collect())) == want
