"""Stage pipelines on small hand-built feeds with odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from retail_mart.plans import mart, quality, staging

T0 = dt.datetime(2024, 1, 1, 6, 0)
T1 = dt.datetime(2024, 2, 1, 6, 0)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_stage_stores_csv(spark):
    rows = [("1", "PORT ALBA", "north coast", "d", "c-13"), ("#8", "saint-rémy", "o'hara bay", "A", "n/a"),
            ("3", "", "HILLS", "b", "007"), (" 7", None, None, None, None), ("3", "", "HILLS", "b", "007")]
    df = spark.createDataFrame(rows, "store_nbr string, city string, state string, type string, cluster string")
    out = [tuple(r) for r in staging.stage_stores_csv(df).collect()]
    assert out == [
        (1, "Port Alba", "North Coast", "D", "13"),
        (None, "Saint-rémy", "O'hara Bay", "A", ""),
        (3, None, "Hills", "B", "007"),
        (None, None, None, None, None),
        (3, None, "Hills", "B", "007"),
    ]


def test_parse_and_stage_store_docs(spark):
    docs = [
        ("a.json", T0, '[{"store_nbr": "#8", "city": "PORT ALBA", "state": "hills", "type": "a", "cluster": "c-4"},'
                       ' {"store_nbr": 9, "CITY": "missed", "state": "hills", "type": "b", "cluster": 12},'
                       ' {"store_nbr": "n/a", "city": "elm", "extra": true}]'),
        ("b.json", T1, '{"store_nbr": "1", "city": "x"}\n{"store_nbr": "2", "city": "y"}'),
        ("c.json", T1, '[{"store_nbr": "1", "city": '),
        ("d.json", T1, '[]'),
    ]
    df = spark.createDataFrame(docs, "file_name string, file_time timestamp, doc string")
    parsed = staging.parse_store_docs(df)
    got = _sorted(parsed.select("FILE_NAME", "store_nbr", "city", "cluster").collect())
    assert got == _sorted([
        ("a.json", "#8", "PORT ALBA", "c-4"), ("a.json", "9", None, "12"), ("a.json", "n/a", "elm", None),
        ("b.json", "1", "x", None), ("c.json", None, None, None),
    ])
    staged = staging.stage_stores_json(parsed).where(F.col("FILE_NAME") == "a.json")
    assert _sorted(staged.select("STORE_NBR", "CITY", "STATE", "TYPE", "CLUSTER").collect()) == _sorted([
        (8, "Port Alba", "Hills", "A", "4"), (9, None, "Hills", "B", "12"), (None, "Elm", None, None, None),
    ])


ITEM_LINES = [
    "item_nbr,family,class,perishable",
    "101,DAIRY,cl-2010,1",
    '007,"BREAD,ROLLS",27 12,no',
    "1.5,frozen,30,p0",
    "102,SHORT,10",
    "103,LONG,10,0,extra",
    "0,ZERO,10,0",
    "-4,NEGATIVE,10,0",
    "7x,TEXT,10,0",
    ",MISSING,10,0",
    "",
    ' 12,"say ""hi""",5,1',
    "3000000000,BIG,1,1",
]


def _item_lines(spark, lines=ITEM_LINES, name="items_1.csv", when=T0):
    rows = [(name, when, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, file_time timestamp, line_no int, line string")


def test_parse_stage_and_quarantine_items(spark):
    lines = _item_lines(spark)
    parsed = staging.parse_item_lines(lines)
    staged = staging.stage_items(parsed)
    assert _sorted(staged.select("LINE_NO", "ITEM_NBR", "FAMILY", "CLASS", "PERISHABLE").collect()) == _sorted([
        (2, "101", "DAIRY", "2010", "1"), (3, "007", "BREAD,ROLLS", "2712", ""), (4, "1.5", "frozen", "30", "0"),
        (12, " 12", 'say "hi"', "5", "1"),
    ])
    quarantined = {(r.LINE_NO, r.REASON) for r in staging.quarantine_item_lines(lines).collect()}
    assert quarantined == {(5, "malformed"), (6, "malformed"), (7, "bad_key"), (8, "bad_key"), (9, "bad_key"),
                           (10, "bad_key"), (13, "bad_key")}
    kept = {r.LINE_NO for r in staged.collect()}
    body = {i + 1 for i, line in enumerate(ITEM_LINES) if i > 0 and line != ""}
    assert kept | {n for n, _ in quarantined} == body and not kept & {n for n, _ in quarantined}


HOLIDAYS = [
    ("2020-01-01", "Holiday", "Local", "Elm", "Town fair", "False"),
    ("2020-01-01", "Holiday", "National", "Land", "New year", "True"),
    ("2020-01-02", "Work Day", "National", "Land", "Make-up day", "False"),
    ("2020-01-02", "Holiday", "Local", "Elm", "Market day", "False"),
    ("2020-01-03", "Holiday", "national", "Land", "Miscased", "False"),
    ("2020-01-03", "Event", "Regional", "Hills", "Harvest", "False"),
    ("2020-01-04", "Holiday", "Local", "Oak", "Founding", "False"),
    ("2020-01-04", "Holiday", "Local", "Ash", "Founding", "False"),
    ("2020-01-05", "", "National", "Land", "No type", "False"),
    ("soon", "Holiday", "Local", "Elm", "Undated one", "False"),
    ("later", "Holiday", "Regional", "Hills", "Undated two", "False"),
]


def _holidays(spark, rows=HOLIDAYS):
    schema = "date string, type string, locale string, locale_name string, description string, transferred string"
    return spark.createDataFrame(rows, schema)


def test_stage_holidays(spark):
    out = _sorted(staging.stage_holidays(_holidays(spark)).collect())
    d = dt.date
    assert out == _sorted([
        (d(2020, 1, 1), "Holiday", "National", "Land", "New year", "True"),
        (d(2020, 1, 3), "Event", "Regional", "Hills", "Harvest", "False"),
        (d(2020, 1, 4), "Holiday", "Local", "Ash", "Founding", "False"),
        (None, "Holiday", "Regional", "Hills", "Undated two", "False"),
    ])


def test_stage_holidays_ignores_input_order(spark):
    a = staging.stage_holidays(_holidays(spark)).collect()
    b = staging.stage_holidays(_holidays(spark, list(reversed(HOLIDAYS))).repartition(3)).collect()
    assert _sorted(a) == _sorted(b)


def test_holiday_priority_ties(spark):
    out = {r.DATE: (r.BEST_RANK, r.CANDIDATES, r.WORK_DAY_POSSIBLE)
           for r in quality.holiday_priority_ties(_holidays(spark)).collect()}
    assert out == {dt.date(2020, 1, 4): (3, 2, False)}


def test_date_dimension_is_gap_free(spark):
    staged = staging.stage_holidays(_holidays(spark))
    dim = mart.date_dimension(spark, staged, "2019-12-30", "2020-01-05").orderBy("DATE").collect()
    assert [r.DATE_KEY for r in dim] == [20191230, 20191231, 20200101, 20200102, 20200103, 20200104, 20200105]
    assert [r.IS_HOLIDAY for r in dim] == [False, False, True, False, True, True, False]
    assert dim[2].TRANSFERRED is True and dim[0].TRANSFERRED is None and dim[0].ISO_WEEKDAY == 1


def test_stage_transactions_and_events(spark):
    rows = [("2020-01-01", "1", "1,204", "f", T0), ("2020-01-02", "1", "-15", "f", T0),
            ("2020-02-30", "2", "12.50", "f", T0), ("2020-01-03", "x", "", "f", T0)]
    df = spark.createDataFrame(rows, "date string, store_nbr string, transactions string, file_name string, "
                                     "file_time timestamp")
    out = [tuple(r)[2:] for r in staging.stage_transactions(df).collect()]
    d = dt.date
    assert out == [(d(2020, 1, 1), 1, "1204"), (d(2020, 1, 2), 1, "15"), (None, 2, "1250"), (d(2020, 1, 3), None, None)]


def test_quarantine_train_rows_names_every_failing_field(spark):
    rows = [
        ("1", "2020-01-01", "1", "101", "7.0", None),
        ("3000000000", "yesterday", "#12", "0", "many", "maybe"),
        ("", "2020-01-01", " 12", "007", " 4", "TRUE"),
        ("5", "2020-1-2", "3", "abc", "1e3", ""),
    ]
    df = spark.createDataFrame([r + ("f.csv", T0) for r in rows],
                               "id string, date string, store_nbr string, item_nbr string, unit_sales string, "
                               "onpromotion string, file_name string, file_time timestamp")
    out = {r.id: r.REASONS for r in staging.quarantine_train_rows(df).collect()}
    assert out == {
        "3000000000": "id,date,store_nbr,item_nbr,unit_sales,onpromotion",
        "": "id,store_nbr",
        "5": "item_nbr,unit_sales",
    }
