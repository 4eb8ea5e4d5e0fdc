"""File readers, all-or-nothing publishing and reruns on small built inputs."""

import io
import os
import tempfile
import zipfile

from tessera.plans.shop_etl import ShopLoad
from tessera.plans.shop_publish import load_summary, publish_shop_load, register_star_views, write_run
from tessera.sources import files
from tessera.sources.sinks import latest_run, new_run_id, read_output
from tessera.sources.tables import SHOP_COLUMNS, read_shop_tables


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="tessera-test-")


def test_csv_and_caret_csv(spark):
    d = fresh_dir()
    # A made-up customer export: the name, email, phone and city are invented.
    with open(os.path.join(d, "c.csv"), "w", encoding="utf-8") as f:
        f.write("customer_id,full_name,email,phone,city,created_at\n")
        f.write('1,"г-н  иванов",A@B.CO, 8 (912) 345-67-89,г. казань (Татарстан),2024-01-07 00:05:09\n')
        f.write("NO_ID,N/A,,,,\n")
    df = files.read_csv_text(spark, os.path.join(d, "c.csv"), SHOP_COLUMNS["customers"])
    rows = df.collect()
    assert df.dtypes == [(c, "string") for c in SHOP_COLUMNS["customers"]]
    assert rows[0]["full_name"] == "г-н  иванов" and rows[1]["customer_id"] == "NO_ID"
    with open(os.path.join(d, "p.csv"), "w") as f:
        f.write("payment_id^order_id^payment_method^amount^currency^payment_timestamp\n1^2^card^10.5^KZT^2024-01-01 00:00:00\n")
    p = files.read_csv_text(spark, os.path.join(d, "p.csv"), SHOP_COLUMNS["payments"], sep="^").collect()
    assert p[0]["amount"] == "10.5" and p[0]["currency"] == "KZT"


def test_json_document_and_xml(spark):
    d = fresh_dir()
    with open(os.path.join(d, "o.json"), "w") as f:
        f.write('[{"order_id": 1, "customer_id": "2", "product_id": 3, "quantity": "2.5", "unit_price": 9.99,'
                ' "currency": "USD", "order_timestamp": "2024-01-01 10:00:00", "status": "pending"},'
                ' {"order_id": "x"}]')
    o = files.read_json_document(spark, os.path.join(d, "o.json"), SHOP_COLUMNS["orders"]).collect()
    assert [r["order_id"] for r in o] == ["1", "x"] and o[0]["quantity"] == "2.5" and o[1]["status"] is None
    with open(os.path.join(d, "e.xml"), "w") as f:
        f.write("<events><event><event_id>1</event_id><customer_id>5</customer_id><event_type>login</event_type>"
                "<event_timestamp>2024-07-01 00:00:00</event_timestamp></event>"
                "<event><event_id>NO_ID</event_id><event_type>view</event_type><product_id>7</product_id></event>"
                "</events>")
    e = files.read_xml(spark, os.path.join(d, "e.xml"), SHOP_COLUMNS["events"], "event").collect()
    assert [r["event_id"] for r in e] == ["1", "NO_ID"] and e[0]["product_id"] is None and e[1]["product_id"] == "7"


def make_xlsx(rows) -> bytes:
    """A minimal workbook with one sheet of inline strings."""
    def cell(ref, v):
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>' if v is not None else ""
    body = "".join(
        f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(r)) + "</row>"
        for i, r in enumerate(rows))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                                      "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


def test_workbook_folder(spark):
    d = fresh_dir()
    header = SHOP_COLUMNS["products"]
    with open(os.path.join(d, "a.xlsx"), "wb") as f:
        f.write(make_xlsx([header, ["1", "Lamp", "Home", "10", "USD", "TRUE"]]))
    with open(os.path.join(d, "b.xlsx"), "wb") as f:
        f.write(make_xlsx([header, ["2", "TV", "Electronics", None, "EUR", "yes"], ["3", "X", "Toys", "1,5", "RUB", "0"]]))
    df = files.read_workbooks(spark, d, header)
    rows = sorted(df.collect(), key=lambda r: r["product_id"])
    assert [r["product_id"] for r in rows] == ["1", "2", "3"] and rows[1]["price"] is None


def test_missing_path_reads_empty(spark):
    missing = os.path.join(fresh_dir(), "absent.csv")
    df = files.read_or_empty(spark, lambda: files.read_csv_text(spark, missing, ["a", "b"]), ["a", "b"])
    assert df.count() == 0 and df.columns == ["a", "b"]


def test_stopped_run_is_invisible_and_rerun_is_identical(spark, sf_dir):
    root = fresh_dir()
    load = ShopLoad(read_shop_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")))
    write_run(load, root, new_run_id(), names=["clean_customers", "dim_customer"])
    assert latest_run(spark, root) is None
    first = publish_shop_load(load, root)
    a = sorted(tuple(r) for r in read_output(spark, root, "fact_orders", first).collect())
    second = publish_shop_load(load, root)
    assert latest_run(spark, root) == second
    b = sorted(tuple(r) for r in read_output(spark, root, "fact_orders").collect())
    assert a == b and len(a) > 0
    counts = {r["table_name"]: r["row_count"] for r in register_star_views(spark, root).collect()}
    assert counts["fact_orders"] == len(a)
    assert spark.sql("SELECT count(*) FROM dim_customer").first()[0] == counts["dim_customer"]
    s = {r["source"]: r for r in load_summary(spark, root).collect()}
    for src, r in s.items():
        assert r["clean_rows"] + r["quarantined_rows"] == r["rows_distinct"], src


def test_quarantine_csv_round_trip(spark):
    from tessera.sources.sinks import write_quarantine_csv

    # Made-up rejected rows, one with a comma and a quote in a value.
    q = spark.createDataFrame([("1", 'a,"b"', ["amount:type"], None), ("2", None, [], "order_not_found")],
                              "payment_id string, amount string, failed array<string>, fk_violation_reason string")
    path = os.path.join(fresh_dir(), "q")
    write_quarantine_csv(q, path)
    back = files.read_csv_text(spark, path, ["payment_id", "amount", "failed", "fk_violation_reason"])
    rows = sorted(back.collect())
    assert rows[0]["amount"] == 'a,"b"' and rows[0]["failed"] == '["amount:type"]'
    assert rows[1]["failed"] == "[]" and rows[1]["fk_violation_reason"] == "order_not_found"


def test_csv_with_line_breaks_in_quotes_and_empty_files(spark):
    d = fresh_dir()
    with open(os.path.join(d, "a.csv"), "w", encoding="utf-8") as f:
        f.write('a,b\n"two\nlines","a ""quote"", and a comma"\nplain,x\n')
    with open(os.path.join(d, "b.csv"), "w") as f:
        f.write('a^b\n"1\n2"^"^"\n')
    rows = files.read_csv_text(spark, os.path.join(d, "a.csv"), ["a", "b"]).collect()
    assert [tuple(r) for r in rows] == [("two\nlines", 'a "quote", and a comma'), ("plain", "x")]
    caret = files.read_csv_text(spark, os.path.join(d, "b.csv"), ["a", "b"], sep="^").collect()
    assert [tuple(r) for r in caret] == [("1\n2", "^")]
    empty = os.path.join(d, "empty.csv")
    open(empty, "w").close()
    for line_breaks in (True, False):
        df = files.read_or_empty(spark, lambda: files.read_csv_text(spark, empty, ["a", "b"], ",", line_breaks), ["a", "b"])
        assert df.count() == 0 and df.columns == ["a", "b"]
