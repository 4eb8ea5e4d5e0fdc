"""The shop load from export files equals the load from the stored tables.

The odd tables are written in the five export formats (customers as CSV,
products as a workbook, orders as one JSON document, payments as caret CSV,
events as XML), read back with the library's readers and loaded.
"""

import json
import os
import tempfile

import pyarrow.parquet as pq

from tessera.plans.shop_etl import SOURCES, ShopLoad
from tessera.sources import files
from tessera.sources.tables import SHOP_COLUMNS, SHOP_TABLES, read_shop_tables
from tests.test_files_and_runs import make_xlsx


def rows_of(odd_dir, source):
    return pq.read_table(os.path.join(odd_dir, f"{SHOP_TABLES[source]}.parquet")).to_pylist()


def xml_text(v: str) -> str:
    return v.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def test_load_from_export_files_equals_load_from_tables(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="tessera-files-")
    tables = read_shop_tables(spark, odd_dir)
    # CSV exports: quote every field so that text with separators, quotes or line breaks survives.
    for source, sep in (("customers", ","), ("payments", "^")):
        (tables[source].write.option("header", True).option("sep", sep).option("quoteAll", True)
         .option("escape", '"').option("emptyValue", "")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(os.path.join(out, source)))
    # Workbook: only rows whose cells are all present or absent as stored survive exactly.
    products = rows_of(odd_dir, "products")
    with open(os.path.join(out, "products.xlsx"), "wb") as f:
        f.write(make_xlsx([SHOP_COLUMNS["products"]] +
                          [[r[c] if r[c] is None else xml_text(r[c]) for c in SHOP_COLUMNS["products"]]
                           for r in products]))
    with open(os.path.join(out, "orders.json"), "w", encoding="utf-8") as f:
        json.dump(rows_of(odd_dir, "orders"), f, ensure_ascii=False)
    with open(os.path.join(out, "events.xml"), "w", encoding="utf-8") as f:
        f.write("<events>")
        for r in rows_of(odd_dir, "events"):
            f.write("<event>" + "".join(f"<{c}>{xml_text(r[c])}</{c}>" for c in SHOP_COLUMNS["events"]
                                        if r[c] is not None) + "</event>")
        f.write("</events>")

    raw = {
        "customers": files.read_csv_text(spark, os.path.join(out, "customers"), SHOP_COLUMNS["customers"]),
        "products": files.read_workbooks(spark, out, SHOP_COLUMNS["products"]),
        "orders": files.read_json_document(spark, os.path.join(out, "orders.json"), SHOP_COLUMNS["orders"]),
        "payments": files.read_csv_text(spark, os.path.join(out, "payments"), SHOP_COLUMNS["payments"], sep="^"),
        "events": files.read_xml(spark, os.path.join(out, "events.xml"), SHOP_COLUMNS["events"], "event"),
    }
    from_files, from_tables = ShopLoad(raw, cache=False), ShopLoad(tables, cache=False)
    for s in SOURCES:
        got = sorted((tuple(r) for r in from_files.survivors(s).collect()), key=repr)
        want = sorted((tuple(r) for r in from_tables.survivors(s).collect()), key=repr)
        assert got == want, s
