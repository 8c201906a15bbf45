"""A seven-line delivered CSV goes to five exact tables."""

import datetime as dt

from tillstar.plans.refresh import full_refresh
from tillstar.sources.extract import read_extract_csv

# Made-up sales lines for the test: exact and cleaned-only repeats, mixed dates,
# quoted commas, null tokens, junk numbers and an all-null customer.
GOLDEN_CSV = '''transaction_date,payment_method,cashier_name,transaction_amount,transaction_discount,customer_first_name,customer_last_name,customer_email,customer_phone,customer_city,customer_province,customer_loyalty_tier,customer_since,store_name,store_city,store_province,store_region,store_manager,sku,product_name,category,sub_category,unit_price,cost_price,supplier,qty,line_amount,stock_on_hand,reorder_threshold
03/04/2024,Card,Sam,50,,mary-jane,o'NEIL,MJ@Example.com,0100000001,Alpha,North,Gold,1 Mar 2020,Main,Alpha,North,Inland,Kim,S1,Pen,Office,Writing,10,6,Acme,2,20,40,10
03/04/2024,Card,Sam,50,,mary-jane,o'NEIL,MJ@Example.com,0100000001,Alpha,North,Gold,1 Mar 2020,Main,Alpha,North,Inland,Kim,S1,Pen,Office,Writing,10,6,Acme,2,20,40,10
03/04/2024,Card,Sam,50,, MARY-JANE ,O'neil,mj@example.com,0100000001,Alpha,North,Gold,1 Mar 2020,Main,Alpha,North,Inland,Kim,S1,Pen,Office,Writing,10,6,Acme,2,20,40,10
2024-04-03,Card,Sam,50,0,Mary-Jane,O'Neil,mj@example.com,0100000001,Alpha,North,Gold,2020-03-01,Main,Alpha,North,Inland,Kim,S2,"Pad, ""A4""",Office,Paper,30,18,Acme,1,30,5,10
04/13/2024,Cash,Lee,-12,N/A,,,,,,,,,Pier,Beta,South,Coast,,S1,Pen,Office,Writing,12,6,Acme,-1,-12,41,10
31/02/2024,Cash,Lee,R12,1.5,,,,,,,,never,Pier,Beta,South,Coast,,S1,Pen,Office,Writing,12,6,Acme,1d,12,40,10
15 Apr 2024,Card,Sam,0,10,Mary-Jane,O'Neil,mj@example.com,0100000001,Alpha,North,Silver,1 Mar 2020,Main,Alpha,North,Inland,Kim,S1,Pen,Office,Writing,10,6,Acme,1,0,39,10
'''

D = dt.datetime


def rows(df, key):
    return [tuple(r) for r in df.orderBy(key).collect()]


def test_golden_csv_to_star(spark, scratch):
    path = f"{scratch}/in/extract.csv"
    import os

    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(GOLDEN_CSV)
    raw = read_extract_csv(spark, os.path.dirname(path))
    result = full_refresh(raw, f"{scratch}/staging", f"{scratch}/star")
    t = result.tables
    assert result.counts == {"rows": 7, "customers": 3, "stores": 2, "products": 3, "transactions": 4, "sales": 6}
    assert rows(t["customers"], "customer_id") == [
        (1, "Mary-Jane", "O'Neil", "mj@example.com", "0100000001", "Alpha", "North", "Gold", D(2020, 3, 1)),
        (2, "unknown", "unknown", None, None, None, None, "Bronze", None),
        (3, "Mary-Jane", "O'Neil", "mj@example.com", "0100000001", "Alpha", "North", "Silver", D(2020, 3, 1)),
    ]
    assert rows(t["stores"], "store_id") == [
        (1, "Main", "Alpha", "North", "Inland", "Kim"),
        (2, "Pier", "Beta", "South", "Coast", None),
    ]
    assert rows(t["products"], "product_id") == [
        (1, "S1", "Pen", "Office", "Writing", 10.0, 6.0, "Acme"),
        (2, "S2", 'Pad, "A4"', "Office", "Paper", 30.0, 18.0, "Acme"),
        (3, "S1", "Pen", "Office", "Writing", 12.0, 6.0, "Acme"),
    ]
    assert rows(t["transactions"], "transaction_id") == [
        (1, D(2024, 4, 3), "Card", "Sam", 50.0, 0.0, "Sale"),
        (2, D(2024, 4, 13), "Cash", "Lee", -12.0, 0.0, "Refund"),
        (3, None, "Cash", "Lee", None, 1.5, "Sale"),
        (4, D(2024, 4, 15), "Card", "Sam", 0.0, 10.0, "Sale"),
    ]
    assert rows(t["sales"], "sale_id") == [
        (1, 1, 1, 1, 1, 2.0, 20.0, 40.0, 10.0),
        (2, 1, 1, 1, 1, 2.0, 20.0, 40.0, 10.0),
        (3, 1, 1, 1, 2, 1.0, 30.0, 5.0, 10.0),
        (4, 2, 2, 2, 3, -1.0, -12.0, 41.0, 10.0),
        (5, 3, 2, 2, 3, None, 12.0, 40.0, 10.0),
        (6, 4, 3, 1, 1, 1.0, 0.0, 39.0, 10.0),
    ]
    # Tables are visible to SQL by name.
    assert spark.sql("SELECT count(*) FROM sales").first()[0] == 6


def test_refresh_twice_publishes_identical_tables(spark, scratch):
    import os

    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/extract.csv", "w", encoding="utf-8") as fh:
        fh.write(GOLDEN_CSV)
    first = full_refresh(read_extract_csv(spark, f"{scratch}/in"), f"{scratch}/s1", f"{scratch}/w1")
    second = full_refresh(read_extract_csv(spark, f"{scratch}/in"), f"{scratch}/s2", f"{scratch}/w2")
    for name, df in first.tables.items():
        assert df.exceptAll(second.tables[name]).count() == 0
        assert second.tables[name].exceptAll(df).count() == 0


def test_empty_and_single_line_extracts(spark, scratch):
    from tillstar.schema import POS, RAW_COLUMNS

    schema = ", ".join([f"{POS} long"] + [f"{c} string" for c in RAW_COLUMNS])
    empty = spark.createDataFrame([], schema)
    result = full_refresh(empty, f"{scratch}/s0", f"{scratch}/w0")
    assert result.counts == {"rows": 0, "customers": 0, "stores": 0, "products": 0, "transactions": 0, "sales": 0}
    # Made-up single line with every field null.
    one = spark.createDataFrame([(42,) + (None,) * len(RAW_COLUMNS)], schema)
    result = full_refresh(one, f"{scratch}/s1", f"{scratch}/w1")
    assert result.counts == {"rows": 1, "customers": 1, "stores": 1, "products": 1, "transactions": 1, "sales": 1}
    assert tuple(result.tables["sales"].first()) == (1, 1, 1, 1, 1, None, None, None, None)
    assert tuple(result.tables["customers"].first())[1:3] == ("unknown", "unknown")


def test_csv_positions_follow_file_then_line_order(spark, scratch):
    import os

    os.makedirs(f"{scratch}/many")
    header = GOLDEN_CSV.split("\n")[0]
    body = GOLDEN_CSV.strip("\n").split("\n")[1:]
    # Made-up deliveries: three files whose lines must keep file order, then line order.
    for name, lines in (("a.csv", body[:2]), ("b.csv", body[2:5]), ("c.csv", body[5:])):
        with open(f"{scratch}/many/{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join([header] + lines) + "\n")
    raw = read_extract_csv(spark, f"{scratch}/many")
    ordered = [r["transaction_date"] + "|" + r["qty"] for r in raw.orderBy("src_pos").collect()]
    assert ordered == [line.split(",")[0] + "|" + line.split(",")[-4] for line in body]
    assert raw.select("src_pos").distinct().count() == len(body)
