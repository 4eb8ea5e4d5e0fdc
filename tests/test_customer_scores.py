"""Customer scores against counting the smaller values, with many ties, for every small number of customers."""

from datetime import date, timedelta

from tessera.plans.shop_reports import customer_rfm


def test_scores_count_smaller_values(spark):
    days = [date(2024, 1, 1) + timedelta(i) for i in range(40)]
    dates = spark.createDataFrame([(int(d.strftime("%Y%m%d")), d) for d in days], "date_key int, full_date date")
    for n in (0, 1, 2, 7, 23):
        orders = [(c, int(days[(c * 7 + i) % 40].strftime("%Y%m%d")), float(c * c % 5) + 0.1)
                  for c in range(n) for i in range(1 + c * 3 % 7)]
        facts = spark.createDataFrame(orders, "customer_key long, order_date_key int, total_amount double")
        customers = spark.createDataFrame([(c, 100 + c) for c in range(30)], "customer_key long, customer_id long")
        got = customer_rfm(facts, customers, dates).collect()
        assert sorted(r.customer_id for r in got) == [100 + c for c in range(n)]
        for value, score in (("last_order_date", "recency"), ("orders", "frequency"), ("amount", "monetary")):
            values = [r[value] for r in got]
            assert [r[score] for r in got] == [1 + 5 * sum(v < r[value] for v in values) // n for r in got]
