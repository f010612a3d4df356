"""Reference SQL (DuckDB dialect) stating what jobs return, for testing them.

Each entry of `REFERENCE_SQL` is one complete query over the raw feed tables,
registered as views under their own names. The typing rules and the derived
tables (current sales rows, dimensions, transactions fact) are written once as
CTE fragments and composed into the queries. Where a job chooses among equally
valid rows (ties on delivery time), the SQL orders the candidates the same way
the job does, so results compare exactly.
"""

from __future__ import annotations


def _null_if_empty(x: str) -> str:
    return f"NULLIF({x}, '')"


def _strict_int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def _lenient_int(x: str) -> str:
    return f"TRY_CAST(regexp_extract({x}, '^ *([+-]?[0-9]+)(\\.[0-9]*)? *$', 1) AS INTEGER)"


def _date(x: str) -> str:
    pattern = "^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T][0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2}(?:\\.[0-9]+)?)?)?$"
    return f"CAST(TRY_STRPTIME(NULLIF(regexp_extract({x}, '{pattern}', 1), ''), '%Y-%m-%d') AS DATE)"


def _decimal(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, ' *[+-]?[0-9]+(\\.[0-9]+)? *') "
            f"THEN TRY_CAST(trim({x}) AS DECIMAL(18,3)) END)")


def _flag(x: str) -> str:
    w = f"lower(trim({x}))"
    return (f"(CASE WHEN {w} IN ('true','t','yes','y','1') THEN true "
            f"WHEN {w} IN ('false','f','no','n','0') THEN false END)")


def _digits(x: str) -> str:
    return f"regexp_replace({x}, '[^0-9]', '', 'g')"


def _title(x: str) -> str:
    return f"array_to_string(list_transform(string_split(lower({x}), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ')"


def _date_key(x: str) -> str:
    return f"(year({x}) * 10000 + month({x}) * 100 + day({x}))"


def _date_key_in_range(x: str) -> str:
    return f"(CASE WHEN {x} BETWEEN DATE '2019-01-01' AND DATE '2024-07-16' THEN {_date_key(x)} ELSE -1 END)"


E = _null_if_empty

TYPED_TRAIN = f"""typed_train AS (
  SELECT {_strict_int(E('id'))} AS ID, {_date(E('date'))} AS DATE, {_strict_int(E('store_nbr'))} AS STORE_NBR,
         {_lenient_int(E('item_nbr'))} AS ITEM_KEY, {_decimal(E('unit_sales'))} AS UNIT_SALES,
         {_flag(E('onpromotion'))} AS ONPROMOTION, file_name AS FILE_NAME, file_time AS FILE_TIME
  FROM train_rows)"""

CURRENT_TRAIN = f"""{TYPED_TRAIN},
current_train AS (
  SELECT ID, DATE, STORE_NBR, ITEM_KEY, UNIT_SALES, ONPROMOTION, FILE_NAME FROM (
    SELECT *, row_number() OVER (PARTITION BY ID ORDER BY FILE_TIME DESC, FILE_NAME DESC,
      DATE DESC NULLS LAST, STORE_NBR DESC NULLS LAST, ITEM_KEY DESC NULLS LAST,
      UNIT_SALES DESC NULLS LAST, ONPROMOTION DESC NULLS LAST) AS rn
    FROM typed_train WHERE ID IS NOT NULL) WHERE rn = 1),
sales AS (
  SELECT * FROM current_train
  WHERE DATE IS NOT NULL AND STORE_NBR IS NOT NULL AND ITEM_KEY IS NOT NULL AND UNIT_SALES IS NOT NULL)"""

STAGED_STORES = f"""docs AS (
  SELECT file_name, file_time,
         CASE WHEN json_valid(doc) THEN doc
              WHEN json_valid(split_part(doc, chr(10), 1)) THEN split_part(doc, chr(10), 1) END AS j
  FROM store_docs),
objs AS (
  SELECT file_name, file_time,
         UNNEST(CASE WHEN j IS NULL THEN [NULL::JSON]
                     WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]')
                     ELSE [j::JSON] END) AS o
  FROM docs),
parsed_stores AS (
  SELECT file_name AS FILE_NAME, file_time AS FILE_TIME,
         json_extract_string(o, '$.store_nbr') AS store_nbr, json_extract_string(o, '$.city') AS city,
         json_extract_string(o, '$.state') AS state, json_extract_string(o, '$.type') AS type,
         json_extract_string(o, '$.cluster') AS cluster
  FROM objs),
staged_stores AS (
  SELECT FILE_NAME, FILE_TIME, TRY_CAST({_digits('store_nbr')} AS INTEGER) AS STORE_NBR,
         {_title('city')} AS CITY, {_title('state')} AS STATE, {_title('type')} AS TYPE,
         {_digits('cluster')} AS CLUSTER
  FROM parsed_stores)"""

DIM_STORES = f"""{STAGED_STORES},
dim_stores AS (
  SELECT STORE_NBR AS STORE_KEY, CITY, STATE, TYPE, TRY_CAST(CLUSTER AS INTEGER) AS CLUSTER FROM (
    SELECT *, row_number() OVER (PARTITION BY STORE_NBR ORDER BY FILE_TIME DESC, FILE_NAME DESC,
      CITY DESC NULLS LAST, STATE DESC NULLS LAST, TYPE DESC NULLS LAST, CLUSTER DESC NULLS LAST) AS rn
    FROM staged_stores WHERE STORE_NBR IS NOT NULL) WHERE rn = 1)"""

# Item lines: split on commas outside quotes. DuckDB's regex engine has no
# look-ahead, so fields are read as a sequence of quoted or unquoted tokens.
ITEM_FIELD = '(?:"(?:[^"]|"")*"|[^,"]*)'

STAGED_ITEMS = f"""item_body AS (
  SELECT file_name, file_time, line_no, line FROM item_lines WHERE line_no > 1 AND line <> ''),
item_split AS (
  SELECT file_name, file_time, line_no, line,
         regexp_full_match(line, '{ITEM_FIELD}(?:,{ITEM_FIELD}){{3}}') AS well_formed,
         regexp_extract(line, '^({ITEM_FIELD}),({ITEM_FIELD}),({ITEM_FIELD}),({ITEM_FIELD})$',
                        ['f1', 'f2', 'f3', 'f4']) AS f
  FROM item_body),
parsed_items AS (
  SELECT file_name AS FILE_NAME, file_time AS FILE_TIME, line_no AS LINE_NO,
         {E("regexp_replace(regexp_replace(f.f1, '^\"(.*)\"$', '\\1'), '\"\"', '\"', 'g')")} AS ITEM_NBR,
         {E("regexp_replace(regexp_replace(f.f2, '^\"(.*)\"$', '\\1'), '\"\"', '\"', 'g')")} AS FAMILY,
         {E("regexp_replace(regexp_replace(f.f3, '^\"(.*)\"$', '\\1'), '\"\"', '\"', 'g')")} AS CLASS,
         {E("regexp_replace(regexp_replace(f.f4, '^\"(.*)\"$', '\\1'), '\"\"', '\"', 'g')")} AS PERISHABLE
  FROM item_split WHERE well_formed),
staged_items AS (
  SELECT FILE_NAME, FILE_TIME, LINE_NO, ITEM_NBR, FAMILY, {_digits('CLASS')} AS CLASS,
         {_digits('PERISHABLE')} AS PERISHABLE
  FROM parsed_items WHERE {_lenient_int('ITEM_NBR')} > 0)"""

DIM_ITEMS = f"""{STAGED_ITEMS},
typed_items AS (
  SELECT FILE_TIME, FILE_NAME, {_lenient_int('ITEM_NBR')} AS ITEM_KEY, FAMILY, TRY_CAST(CLASS AS INTEGER) AS CLASS,
         CASE PERISHABLE WHEN '1' THEN true WHEN '0' THEN false END AS PERISHABLE
  FROM staged_items),
dim_items AS (
  SELECT ITEM_KEY, FAMILY, CLASS, PERISHABLE FROM (
    SELECT *, row_number() OVER (PARTITION BY ITEM_KEY ORDER BY FILE_TIME DESC, FILE_NAME DESC,
      FAMILY DESC NULLS LAST, CLASS DESC NULLS LAST, PERISHABLE DESC NULLS LAST) AS rn
    FROM typed_items) WHERE rn = 1)"""

TYPED_HOLIDAYS = f"""typed_holidays AS (
  SELECT {_date(E('date'))} AS DATE, {E('type')} AS TYPE, {E('locale')} AS LOCALE,
         {E('locale_name')} AS LOCALE_NAME, {E('description')} AS DESCRIPTION, {E('transferred')} AS TRANSFERRED,
         CASE {E('locale')} WHEN 'National' THEN 1 WHEN 'Regional' THEN 2 WHEN 'Local' THEN 3 ELSE 4 END AS LOCALE_RANK
  FROM holiday_rows)"""

STAGED_HOLIDAYS = f"""{TYPED_HOLIDAYS},
staged_holidays AS (
  SELECT DATE, TYPE, LOCALE, LOCALE_NAME, DESCRIPTION, TRANSFERRED FROM (
    SELECT *, row_number() OVER (PARTITION BY DATE ORDER BY LOCALE_RANK, TYPE NULLS LAST, LOCALE NULLS LAST,
      LOCALE_NAME NULLS LAST, DESCRIPTION NULLS LAST, TRANSFERRED NULLS LAST) AS rn
    FROM typed_holidays) WHERE rn = 1 AND TYPE <> 'Work Day')"""

DIM_DATE = f"""{STAGED_HOLIDAYS},
days AS (SELECT CAST(d AS DATE) AS DATE FROM range(DATE '2019-01-01', DATE '2024-07-17', INTERVAL 1 DAY) t(d)),
dim_date AS (
  SELECT {_date_key('d.DATE')} AS DATE_KEY, d.DATE, year(d.DATE) AS YEAR, quarter(d.DATE) AS QUARTER,
         month(d.DATE) AS MONTH, day(d.DATE) AS DAY, isodow(d.DATE) AS ISO_WEEKDAY,
         h.DATE IS NOT NULL AS IS_HOLIDAY, h.TYPE AS HOLIDAY_TYPE, h.LOCALE, h.LOCALE_NAME, h.DESCRIPTION,
         CASE lower(h.TRANSFERRED) WHEN 'true' THEN true WHEN 'false' THEN false END AS TRANSFERRED
  FROM days d LEFT JOIN staged_holidays h ON h.DATE = d.DATE)"""

FACT_TRANSACTIONS = f"""staged_transactions AS (
  SELECT file_name AS FILE_NAME, file_time AS FILE_TIME, {_date(E('date'))} AS DATE,
         {_strict_int(E('store_nbr'))} AS STORE_NBR, {_digits(E('transactions'))} AS TRANSACTIONS
  FROM traffic_rows),
fact_transactions AS (
  SELECT t.DATE, t.STORE_NBR, {_date_key_in_range('t.DATE')} AS DATE_KEY,
         COALESCE(s.STORE_KEY, -1) AS STORE_KEY, TRY_CAST(t.TRANSACTIONS AS BIGINT) AS TRANSACTIONS
  FROM (SELECT * FROM (
          SELECT *, row_number() OVER (PARTITION BY DATE, STORE_NBR ORDER BY FILE_TIME DESC, FILE_NAME DESC,
            TRANSACTIONS DESC NULLS LAST) AS rn
          FROM staged_transactions WHERE DATE IS NOT NULL AND STORE_NBR IS NOT NULL) WHERE rn = 1) t
  LEFT JOIN dim_stores s ON s.STORE_KEY = t.STORE_NBR)"""

CURRENT_EVENTS = f"""typed_events AS (
  SELECT {_strict_int(E('id'))} AS ID, {_date(E('date'))} AS DATE, {_strict_int(E('store_nbr'))} AS STORE_NBR,
         {_lenient_int(E('item_nbr'))} AS ITEM_KEY, {_flag(E('onpromotion'))} AS PROMO,
         file_name AS FILE_NAME, file_time AS FILE_TIME
  FROM event_rows),
current_events AS (
  SELECT ID, DATE, STORE_NBR, ITEM_KEY, PROMO FROM (
    SELECT *, row_number() OVER (PARTITION BY ID ORDER BY FILE_TIME DESC, FILE_NAME DESC, DATE DESC NULLS LAST,
      STORE_NBR DESC NULLS LAST, ITEM_KEY DESC NULLS LAST, PROMO DESC NULLS LAST) AS rn
    FROM typed_events WHERE ID IS NOT NULL) WHERE rn = 1)"""

STORE_DAYS = "store_days AS (SELECT STORE_NBR, DATE, SUM(UNIT_SALES) AS UNITS FROM sales GROUP BY STORE_NBR, DATE)"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


REFERENCE_SQL: dict[str, str] = {}

REFERENCE_SQL["stage_transactions"] = f"""
SELECT file_name AS FILE_NAME, file_time AS FILE_TIME, {_date(E('date'))} AS DATE,
       {_strict_int(E('store_nbr'))} AS STORE_NBR, {_digits(E('transactions'))} AS TRANSACTIONS
FROM traffic_rows"""

REFERENCE_SQL["stage_train_events"] = f"""
SELECT file_name AS FILE_NAME, file_time AS FILE_TIME, {_strict_int(E('id'))} AS ID, {_date(E('date'))} AS DATE,
       {_strict_int(E('store_nbr'))} AS STORE_NBR, {E('item_nbr')} AS ITEM_NBR, {E('unit_sales')} AS UNIT_SALES,
       {E('onpromotion')} AS ONPROMOTION
FROM train_rows"""

REFERENCE_SQL["load_events"] = f"""
SELECT {_strict_int(E('id'))} AS ID, {_date(E('date'))} AS DATE, {_strict_int(E('store_nbr'))} AS STORE_NBR,
       {E('item_nbr')} AS ITEM_NBR, {E('onpromotion')} AS ONPROMOTION
FROM event_rows"""

REFERENCE_SQL["load_stores_csv"] = f"""
SELECT {_strict_int(E('store_nbr'))} AS STORE_NBR, {_title(E('city'))} AS CITY, {_title(E('state'))} AS STATE,
       {_title(E('type'))} AS TYPE, {_digits(E('cluster'))} AS CLUSTER
FROM store_rows"""

REFERENCE_SQL["parse_store_docs"] = _with(STAGED_STORES) + """
SELECT FILE_NAME, store_nbr, city, state, type, cluster FROM parsed_stores"""

REFERENCE_SQL["stage_stores_json"] = _with(STAGED_STORES) + """
SELECT FILE_NAME, STORE_NBR, CITY, STATE, TYPE, CLUSTER FROM staged_stores"""

REFERENCE_SQL["load_stores_json"] = _with(DIM_STORES) + "SELECT * FROM dim_stores"

REFERENCE_SQL["parse_item_lines"] = _with(STAGED_ITEMS) + """
SELECT FILE_NAME, LINE_NO, ITEM_NBR, FAMILY, CLASS, PERISHABLE FROM parsed_items"""

REFERENCE_SQL["stage_items"] = _with(STAGED_ITEMS) + """
SELECT FILE_NAME, LINE_NO, ITEM_NBR, FAMILY, CLASS, PERISHABLE FROM staged_items"""

REFERENCE_SQL["quarantine_item_lines"] = _with(STAGED_ITEMS) + f"""
SELECT b.file_name AS FILE_NAME, b.line_no AS LINE_NO, b.line AS LINE,
       CASE WHEN NOT s.well_formed THEN 'malformed' ELSE 'bad_key' END AS REASON
FROM item_split s JOIN item_body b ON b.file_name = s.file_name AND b.line_no = s.line_no AND b.line = s.line
WHERE NOT s.well_formed
   OR NOT COALESCE({_lenient_int(E("regexp_replace(regexp_replace(s.f.f1, '^\"(.*)\"$', '\\1'), '\"\"', '\"', 'g')"))} > 0, false)"""

REFERENCE_SQL["load_items"] = _with(DIM_ITEMS) + "SELECT * FROM dim_items"

REFERENCE_SQL["family_item_counts"] = _with(DIM_ITEMS) + """
SELECT FAMILY, COUNT(*) AS ITEMS, COUNT(*) FILTER (WHERE PERISHABLE) AS PERISHABLE_ITEMS,
       COUNT(*) FILTER (WHERE PERISHABLE IS NULL) AS UNKNOWN_PERISHABLE
FROM dim_items GROUP BY FAMILY"""

REFERENCE_SQL["stage_holidays"] = _with(STAGED_HOLIDAYS) + "SELECT * FROM staged_holidays"

REFERENCE_SQL["load_holidays"] = _with(DIM_DATE) + "SELECT * FROM dim_date"

REFERENCE_SQL["holiday_priority_ties"] = _with(TYPED_HOLIDAYS) + """,
best AS (
  SELECT DISTINCT DATE, LOCALE_RANK, TYPE, LOCALE, LOCALE_NAME, DESCRIPTION, TRANSFERRED FROM (
    SELECT *, min(LOCALE_RANK) OVER (PARTITION BY DATE) AS b FROM typed_holidays) WHERE LOCALE_RANK = b)
SELECT DATE, CAST(min(LOCALE_RANK) AS INTEGER) AS BEST_RANK, COUNT(*) AS CANDIDATES,
       bool_or(TYPE IS NULL OR TYPE = 'Work Day') AS WORK_DAY_POSSIBLE
FROM best GROUP BY DATE HAVING COUNT(*) > 1"""

REFERENCE_SQL["load_transactions"] = _with(DIM_STORES, FACT_TRANSACTIONS) + "SELECT * FROM fact_transactions"

REFERENCE_SQL["current_train_rows"] = _with(CURRENT_TRAIN) + "SELECT * FROM current_train"

REFERENCE_SQL["current_event_rows"] = _with(CURRENT_EVENTS) + "SELECT * FROM current_events"

REFERENCE_SQL["daily_sales_by_store"] = _with(CURRENT_TRAIN) + """
SELECT DATE, STORE_NBR, CAST(SUM(UNIT_SALES) AS DECIMAL(28,3)) AS UNITS, COUNT(DISTINCT ITEM_KEY) AS ITEMS,
       COUNT(*) AS LINES
FROM sales GROUP BY DATE, STORE_NBR"""

REFERENCE_SQL["sales_by_state_family_holiday"] = _with(CURRENT_TRAIN, DIM_STORES, DIM_ITEMS, DIM_DATE) + """
SELECT st.STATE, i.FAMILY, COALESCE(d.IS_HOLIDAY, false) AS IS_HOLIDAY,
       CAST(SUM(s.UNIT_SALES) AS DECIMAL(28,3)) AS UNITS, COUNT(*) AS LINES
FROM sales s
LEFT JOIN dim_stores st ON st.STORE_KEY = s.STORE_NBR
LEFT JOIN dim_items i ON i.ITEM_KEY = s.ITEM_KEY
LEFT JOIN dim_date d ON d.DATE = s.DATE
GROUP BY 1, 2, 3"""

REFERENCE_SQL["sales_cube_family_promo_holiday"] = _with(CURRENT_TRAIN, DIM_ITEMS, DIM_DATE) + """
SELECT i.FAMILY, s.ONPROMOTION, COALESCE(d.IS_HOLIDAY, false) AS IS_HOLIDAY,
       grouping(i.FAMILY) = 1 AS G_FAMILY, grouping(s.ONPROMOTION) = 1 AS G_PROMO,
       grouping(COALESCE(d.IS_HOLIDAY, false)) = 1 AS G_HOLIDAY,
       CAST(SUM(s.UNIT_SALES) AS DECIMAL(28,3)) AS UNITS, COUNT(*) AS LINES
FROM sales s
LEFT JOIN dim_items i ON i.ITEM_KEY = s.ITEM_KEY
LEFT JOIN dim_date d ON d.DATE = s.DATE
GROUP BY CUBE (i.FAMILY, s.ONPROMOTION, COALESCE(d.IS_HOLIDAY, false))"""

REFERENCE_SQL["weekly_sales_rollup"] = _with(CURRENT_TRAIN, DIM_STORES) + """,
weekly AS (
  SELECT CAST(date_trunc('week', s.DATE) AS DATE) AS WEEK, s.STORE_NBR, st.STATE, st.CITY, s.UNIT_SALES
  FROM sales s LEFT JOIN dim_stores st ON st.STORE_KEY = s.STORE_NBR)
SELECT WEEK,
       CASE grouping(STATE, CITY, STORE_NBR) WHEN 0 THEN 'store' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'all' END
         AS LEVEL,
       STATE, CITY, STORE_NBR, CAST(SUM(UNIT_SALES) AS DECIMAL(28,3)) AS UNITS
FROM weekly
GROUP BY GROUPING SETS ((WEEK, STATE, CITY, STORE_NBR), (WEEK, STATE, CITY), (WEEK, STATE), (WEEK))"""

REFERENCE_SQL["monthly_growth_by_store"] = _with(CURRENT_TRAIN) + """,
monthly AS (
  SELECT STORE_NBR, CAST(date_trunc('month', DATE) AS DATE) AS MONTH, CAST(SUM(UNIT_SALES) AS DECIMAL(28,3)) AS UNITS
  FROM sales GROUP BY 1, 2)
SELECT m.STORE_NBR, m.MONTH, m.UNITS, p.UNITS AS PREV_UNITS,
       CASE WHEN p.UNITS <> 0 THEN CAST(m.UNITS - p.UNITS AS DOUBLE) / CAST(p.UNITS AS DOUBLE) END AS GROWTH
FROM monthly m LEFT JOIN monthly p ON p.STORE_NBR = m.STORE_NBR AND p.MONTH = m.MONTH - INTERVAL 1 MONTH"""

REFERENCE_SQL["rolling_7day_item_sales"] = _with(CURRENT_TRAIN) + """,
daily AS (SELECT STORE_NBR, ITEM_KEY, DATE, CAST(SUM(UNIT_SALES) AS DECIMAL(28,3)) AS UNITS FROM sales GROUP BY 1, 2, 3)
SELECT a.STORE_NBR, a.ITEM_KEY, a.DATE, a.UNITS, CAST(SUM(b.UNITS) AS DECIMAL(28,3)) AS UNITS_7D,
       CAST(COUNT(*) AS INTEGER) AS DAYS_7D, CAST(SUM(b.UNITS) AS DOUBLE) / 7.0 AS AVG_7D
FROM daily a JOIN daily b ON b.STORE_NBR = a.STORE_NBR AND b.ITEM_KEY = a.ITEM_KEY
  AND b.DATE BETWEEN a.DATE - INTERVAL 6 DAY AND a.DATE
GROUP BY a.STORE_NBR, a.ITEM_KEY, a.DATE, a.UNITS"""

REFERENCE_SQL["store_item_first_last_sale"] = _with(CURRENT_TRAIN) + """
SELECT STORE_NBR, ITEM_KEY, min(DATE) AS FIRST_DATE, max(DATE) AS LAST_DATE, COUNT(DISTINCT DATE) AS SALE_DAYS,
       CAST(max(DATE) - min(DATE) + 1 AS INTEGER) AS SPAN_DAYS
FROM sales GROUP BY 1, 2"""

REFERENCE_SQL["returns_by_store_month"] = _with(CURRENT_TRAIN) + """
SELECT STORE_NBR, CAST(date_trunc('month', DATE) AS DATE) AS MONTH,
       CAST(COALESCE(-SUM(UNIT_SALES) FILTER (WHERE UNIT_SALES < 0), 0) AS DECIMAL(28,3)) AS RETURNED,
       CAST(COALESCE(SUM(UNIT_SALES) FILTER (WHERE UNIT_SALES > 0), 0) AS DECIMAL(28,3)) AS SOLD,
       COUNT(*) FILTER (WHERE UNIT_SALES < 0) AS RETURN_LINES,
       CASE WHEN COALESCE(SUM(UNIT_SALES) FILTER (WHERE UNIT_SALES > 0), 0) <> 0
            THEN CAST(COALESCE(-SUM(UNIT_SALES) FILTER (WHERE UNIT_SALES < 0), 0) AS DOUBLE)
                 / CAST(SUM(UNIT_SALES) FILTER (WHERE UNIT_SALES > 0) AS DOUBLE) END AS RETURN_SHARE
FROM sales GROUP BY 1, 2"""

REFERENCE_SQL["top_items_per_store"] = _with(CURRENT_TRAIN) + """
SELECT STORE_NBR, CAST(RANK AS INTEGER) AS RANK, ITEM_KEY, UNITS FROM (
  SELECT STORE_NBR, ITEM_KEY, UNITS,
         row_number() OVER (PARTITION BY STORE_NBR ORDER BY UNITS DESC, ITEM_KEY) AS RANK FROM (
    SELECT STORE_NBR, ITEM_KEY, CAST(SUM(UNIT_SALES) AS DECIMAL(28,3)) AS UNITS FROM sales GROUP BY 1, 2))
WHERE RANK <= 10"""

REFERENCE_SQL["top_stores_per_state"] = _with(CURRENT_TRAIN, DIM_STORES) + """
SELECT STATE, CAST(RANK AS INTEGER) AS RANK, STORE_NBR, UNITS FROM (
  SELECT st.STATE, u.STORE_NBR, u.UNITS,
         row_number() OVER (PARTITION BY st.STATE ORDER BY u.UNITS DESC, u.STORE_NBR) AS RANK
  FROM (SELECT STORE_NBR, CAST(SUM(UNIT_SALES) AS DECIMAL(28,3)) AS UNITS FROM sales GROUP BY 1) u
  JOIN dim_stores st ON st.STORE_KEY = u.STORE_NBR WHERE st.STATE IS NOT NULL)
WHERE RANK <= 3"""

REFERENCE_SQL["item_sales_rank_in_family"] = _with(CURRENT_TRAIN, DIM_ITEMS) + """
SELECT i.FAMILY, u.ITEM_KEY, u.UNITS,
       CAST(dense_rank() OVER (PARTITION BY i.FAMILY ORDER BY u.UNITS DESC) AS INTEGER) AS DENSE_RANK,
       CASE WHEN SUM(u.UNITS) OVER (PARTITION BY i.FAMILY) <> 0
            THEN CAST(u.UNITS AS DOUBLE) / CAST(SUM(u.UNITS) OVER (PARTITION BY i.FAMILY) AS DOUBLE) END AS SHARE
FROM (SELECT ITEM_KEY, CAST(SUM(UNIT_SALES) AS DECIMAL(28,3)) AS UNITS FROM sales GROUP BY 1) u
JOIN dim_items i ON i.ITEM_KEY = u.ITEM_KEY"""

REFERENCE_SQL["perishable_sales_share_by_store"] = _with(CURRENT_TRAIN, DIM_ITEMS) + """
SELECT s.STORE_NBR, year(s.DATE) AS YEAR,
       CAST(COALESCE(SUM(s.UNIT_SALES) FILTER (WHERE i.PERISHABLE), 0) AS DECIMAL(28,3)) AS PERISHABLE_UNITS,
       CAST(SUM(s.UNIT_SALES) AS DECIMAL(28,3)) AS ALL_UNITS,
       CASE WHEN SUM(s.UNIT_SALES) <> 0 THEN CAST(COALESCE(SUM(s.UNIT_SALES) FILTER (WHERE i.PERISHABLE), 0) AS DOUBLE)
            / CAST(SUM(s.UNIT_SALES) AS DOUBLE) END AS SHARE
FROM sales s JOIN dim_items i ON i.ITEM_KEY = s.ITEM_KEY AND i.PERISHABLE IS NOT NULL
GROUP BY 1, 2"""

REFERENCE_SQL["promo_lift_by_family"] = _with(CURRENT_TRAIN, DIM_ITEMS) + """,
agg AS (
  SELECT i.FAMILY,
         CAST(SUM(s.UNIT_SALES) FILTER (WHERE s.ONPROMOTION) AS DOUBLE)
           / NULLIF(COUNT(*) FILTER (WHERE s.ONPROMOTION), 0) AS AVG_PROMO,
         CAST(SUM(s.UNIT_SALES) FILTER (WHERE NOT s.ONPROMOTION) AS DOUBLE)
           / NULLIF(COUNT(*) FILTER (WHERE NOT s.ONPROMOTION), 0) AS AVG_BASE,
         COUNT(*) FILTER (WHERE s.ONPROMOTION) AS PROMO_LINES, COUNT(*) FILTER (WHERE NOT s.ONPROMOTION) AS BASE_LINES
  FROM sales s JOIN dim_items i ON i.ITEM_KEY = s.ITEM_KEY
  WHERE s.ONPROMOTION IS NOT NULL GROUP BY 1)
SELECT FAMILY, AVG_PROMO, AVG_BASE, CASE WHEN AVG_BASE <> 0 THEN AVG_PROMO / AVG_BASE END AS LIFT,
       PROMO_LINES, BASE_LINES
FROM agg"""

REFERENCE_SQL["holiday_vs_normal_sales_by_store"] = _with(CURRENT_TRAIN, DIM_DATE, STORE_DAYS) + """
SELECT sd.STORE_NBR,
       AVG(CAST(sd.UNITS AS DOUBLE)) FILTER (WHERE d.IS_HOLIDAY) AS HOLIDAY_AVG,
       AVG(CAST(sd.UNITS AS DOUBLE)) FILTER (WHERE NOT d.IS_HOLIDAY) AS NORMAL_AVG,
       COUNT(*) FILTER (WHERE d.IS_HOLIDAY) AS HOLIDAY_DAYS, COUNT(*) FILTER (WHERE NOT d.IS_HOLIDAY) AS NORMAL_DAYS
FROM store_days sd JOIN dim_date d ON d.DATE = sd.DATE
GROUP BY 1"""

REFERENCE_SQL["store_type_cluster_daily_sales"] = _with(CURRENT_TRAIN, DIM_STORES, STORE_DAYS) + """
SELECT st.TYPE, st.CLUSTER, COUNT(DISTINCT sd.STORE_NBR) AS STORES, COUNT(*) AS STORE_DAYS,
       AVG(CAST(sd.UNITS AS DOUBLE)) AS AVG_DAILY_UNITS
FROM store_days sd JOIN dim_stores st ON st.STORE_KEY = sd.STORE_NBR
GROUP BY 1, 2"""

SALES_PER_TRANSACTION = """per_transaction AS (
  SELECT sd.DATE, sd.STORE_NBR, CAST(sd.UNITS AS DECIMAL(28,3)) AS UNITS, t.TRANSACTIONS,
         CAST(sd.UNITS AS DOUBLE) / CAST(t.TRANSACTIONS AS DOUBLE) AS UNITS_PER_TRANSACTION
  FROM store_days sd JOIN fact_transactions t ON t.DATE = sd.DATE AND t.STORE_NBR = sd.STORE_NBR
  WHERE t.TRANSACTIONS > 0)"""

REFERENCE_SQL["sales_per_transaction"] = (
    _with(CURRENT_TRAIN, DIM_STORES, FACT_TRANSACTIONS, STORE_DAYS, SALES_PER_TRANSACTION)
    + "SELECT * FROM per_transaction"
)

REFERENCE_SQL["avg_basket_by_weekday"] = _with(
    CURRENT_TRAIN, DIM_STORES, FACT_TRANSACTIONS, STORE_DAYS, SALES_PER_TRANSACTION
) + """
SELECT st.TYPE, isodow(p.DATE) AS ISO_WEEKDAY, COUNT(*) AS STORE_DAYS, AVG(CAST(p.TRANSACTIONS AS DOUBLE))
         AS AVG_TRANSACTIONS,
       CAST(SUM(p.UNITS) AS DOUBLE) / NULLIF(CAST(SUM(p.TRANSACTIONS) AS DOUBLE), 0) AS AVG_UNITS_PER_TRANSACTION
FROM per_transaction p LEFT JOIN dim_stores st ON st.STORE_KEY = p.STORE_NBR
GROUP BY 1, 2"""

REFERENCE_SQL["transactions_without_sales"] = _with(CURRENT_TRAIN, DIM_STORES, FACT_TRANSACTIONS, STORE_DAYS) + """
SELECT COALESCE(t.DATE, sd.DATE) AS DATE, COALESCE(t.STORE_NBR, sd.STORE_NBR) AS STORE_NBR,
       CASE WHEN sd.DATE IS NULL THEN 'transactions_only' ELSE 'sales_only' END AS SIDE,
       CASE WHEN sd.DATE IS NULL THEN t.TRANSACTIONS END AS TRANSACTIONS,
       CASE WHEN t.DATE IS NULL THEN CAST(sd.UNITS AS DECIMAL(28,3)) END AS UNITS
FROM fact_transactions t FULL OUTER JOIN store_days sd ON sd.DATE = t.DATE AND sd.STORE_NBR = t.STORE_NBR
WHERE t.DATE IS NULL OR sd.DATE IS NULL"""

REFERENCE_SQL["store_opening_dates"] = _with(CURRENT_TRAIN, DIM_STORES, FACT_TRANSACTIONS) + """
SELECT COALESCE(c.STORE_NBR, s.STORE_NBR) AS STORE_NBR, c.FIRST_COUNT_DATE, c.LAST_COUNT_DATE,
       s.FIRST_SALE_DATE, s.LAST_SALE_DATE
FROM (SELECT STORE_NBR, min(DATE) AS FIRST_COUNT_DATE, max(DATE) AS LAST_COUNT_DATE
      FROM fact_transactions GROUP BY 1) c
FULL OUTER JOIN (SELECT STORE_NBR, min(DATE) AS FIRST_SALE_DATE, max(DATE) AS LAST_SALE_DATE
                 FROM sales GROUP BY 1) s ON s.STORE_NBR = c.STORE_NBR"""

REFERENCE_SQL["store_missing_days"] = _with(DIM_STORES, FACT_TRANSACTIONS) + """
SELECT STORE_NBR, prev + 1 AS GAP_START, DATE - 1 AS GAP_END, CAST(DATE - prev - 1 AS INTEGER) AS DAYS FROM (
  SELECT STORE_NBR, DATE, lag(DATE) OVER (PARTITION BY STORE_NBR ORDER BY DATE) AS prev FROM fact_transactions)
WHERE DATE - prev > 1"""

STORE_HOLIDAYS = """store_holidays AS (
  SELECT h.DATE, st.STORE_KEY, h.TYPE, h.LOCALE, h.DESCRIPTION
  FROM staged_holidays h JOIN dim_stores st ON
       h.LOCALE = 'National'
    OR (h.LOCALE = 'Regional' AND lower(trim(h.LOCALE_NAME)) = lower(trim(st.STATE)))
    OR (h.LOCALE = 'Local' AND lower(trim(h.LOCALE_NAME)) = lower(trim(st.CITY)))
  WHERE h.DATE IS NOT NULL)"""

REFERENCE_SQL["store_holidays"] = _with(STAGED_HOLIDAYS, DIM_STORES, STORE_HOLIDAYS) + "SELECT * FROM store_holidays"

REFERENCE_SQL["holiday_effect_by_type"] = _with(
    CURRENT_TRAIN, STAGED_HOLIDAYS, DIM_STORES, STORE_HOLIDAYS, STORE_DAYS
) + """,
typed AS (
  SELECT COALESCE(h.TYPE, 'none') AS HOLIDAY_TYPE, COUNT(*) AS STORE_DAYS, AVG(CAST(sd.UNITS AS DOUBLE)) AS AVG_UNITS
  FROM store_days sd LEFT JOIN store_holidays h ON h.DATE = sd.DATE AND h.STORE_KEY = sd.STORE_NBR
  GROUP BY 1)
SELECT HOLIDAY_TYPE, STORE_DAYS, AVG_UNITS,
       AVG_UNITS / NULLIF(max(AVG_UNITS) FILTER (WHERE HOLIDAY_TYPE = 'none') OVER (), 0) AS RATIO_TO_NONE
FROM typed"""

REFERENCE_SQL["duplicate_train_ids"] = f"""
SELECT sale_id AS ID, COUNT(*) AS ROWS, COUNT(DISTINCT file_name) AS FILES,
       COUNT(DISTINCT (date, store_nbr, item_nbr, unit_sales, onpromotion)) AS VERSIONS,
       min(file_time) AS FIRST_FILE_TIME, max(file_time) AS LAST_FILE_TIME
FROM (SELECT *, {_strict_int(E('id'))} AS sale_id FROM train_rows) WHERE sale_id IS NOT NULL
GROUP BY sale_id HAVING COUNT(*) > 1"""

REFERENCE_SQL["late_train_rows"] = f"""
SELECT STORE_NBR, CASE WHEN DELAY <= 30 THEN '8-30' WHEN DELAY <= 90 THEN '31-90' ELSE '91+' END AS BUCKET,
       COUNT(*) AS ROWS, CAST(max(DELAY) AS INTEGER) AS MAX_DELAY
FROM (SELECT {_strict_int(E('store_nbr'))} AS STORE_NBR,
             CAST(file_time AT TIME ZONE 'UTC' AS DATE) - {_date(E('date'))} AS DELAY FROM train_rows)
WHERE STORE_NBR IS NOT NULL AND DELAY > 7
GROUP BY 1, 2"""

TRAIN_REASONS = f"""concat_ws(',',
  CASE WHEN {_strict_int(E('id'))} IS NULL THEN 'id' END,
  CASE WHEN {_date(E('date'))} IS NULL THEN 'date' END,
  CASE WHEN {_strict_int(E('store_nbr'))} IS NULL THEN 'store_nbr' END,
  CASE WHEN NOT COALESCE({_lenient_int(E('item_nbr'))} > 0, false) THEN 'item_nbr' END,
  CASE WHEN NOT COALESCE(regexp_full_match({E('unit_sales')}, ' *[+-]?[0-9]+(\\.[0-9]+)? *'), false)
       THEN 'unit_sales' END,
  CASE WHEN {E('onpromotion')} IS NOT NULL AND {_flag(E('onpromotion'))} IS NULL THEN 'onpromotion' END)"""

REFERENCE_SQL["quarantine_train_rows"] = f"""
SELECT * FROM (SELECT id, date, store_nbr, item_nbr, unit_sales, onpromotion, file_name, file_time,
                      {TRAIN_REASONS} AS REASONS FROM train_rows)
WHERE REASONS <> ''"""

REFERENCE_SQL["train_file_manifest"] = f"""
SELECT file_name AS FILE_NAME, max(file_time) AS FILE_TIME, COUNT(*) AS ROWS,
       min({_date(E('date'))}) AS MIN_DATE, max({_date(E('date'))}) AS MAX_DATE,
       COUNT(*) FILTER (WHERE {TRAIN_REASONS} <> '') AS BAD_ROWS, COUNT(DISTINCT id) AS DISTINCT_IDS
FROM train_rows GROUP BY file_name"""

REFERENCE_SQL["promo_flag_coverage_by_month"] = f"""
SELECT MONTH, COUNT(*) AS ROWS, COUNT(flag) AS KNOWN, COUNT(*) FILTER (WHERE flag) AS PROMO,
       COUNT(*) FILTER (WHERE raw IS NOT NULL AND flag IS NULL) AS UNREADABLE,
       CAST(COUNT(flag) AS DOUBLE) / COUNT(*) AS KNOWN_SHARE
FROM (SELECT CAST(date_trunc('month', {_date(E('date'))}) AS DATE) AS MONTH, {_flag(E('onpromotion'))} AS flag,
             {E('onpromotion')} AS raw FROM train_rows)
WHERE MONTH IS NOT NULL GROUP BY MONTH"""

REFERENCE_SQL["event_promo_share_by_store_day"] = _with(CURRENT_EVENTS) + """
SELECT DATE, STORE_NBR, COUNT(*) AS ITEMS, COUNT(*) FILTER (WHERE PROMO) AS PROMO_ITEMS,
       COUNT(*) FILTER (WHERE PROMO IS NULL) AS UNKNOWN,
       CAST(COUNT(*) FILTER (WHERE PROMO) AS DOUBLE) / NULLIF(COUNT(*) - COUNT(*) FILTER (WHERE PROMO IS NULL), 0)
         AS SHARE
FROM current_events WHERE DATE IS NOT NULL AND STORE_NBR IS NOT NULL GROUP BY 1, 2"""

REFERENCE_SQL["events_unknown_keys"] = _with(CURRENT_EVENTS, DIM_STORES, DIM_ITEMS) + """
SELECT * FROM (
  SELECT e.ID, e.DATE, e.STORE_NBR, e.ITEM_KEY, s.STORE_KEY IS NOT NULL AS STORE_KNOWN,
         i.ITEM_KEY IS NOT NULL AS ITEM_KNOWN
  FROM current_events e LEFT JOIN dim_stores s ON s.STORE_KEY = e.STORE_NBR
  LEFT JOIN dim_items i ON i.ITEM_KEY = e.ITEM_KEY)
WHERE NOT (STORE_KNOWN AND ITEM_KNOWN)"""

REFERENCE_SQL["cold_start_pairs"] = _with(CURRENT_EVENTS, CURRENT_TRAIN) + """
SELECT e.STORE_NBR, e.ITEM_KEY, COUNT(*) AS EVENT_ROWS,
       e.ITEM_KEY IN (SELECT ITEM_KEY FROM sales) AS ITEM_SOLD_ELSEWHERE
FROM current_events e
WHERE e.STORE_NBR IS NOT NULL AND e.ITEM_KEY IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sales s WHERE s.STORE_NBR = e.STORE_NBR AND s.ITEM_KEY = e.ITEM_KEY)
GROUP BY 1, 2"""

REFERENCE_SQL["load_train_events"] = _with(DIM_STORES, DIM_ITEMS) + f"""
SELECT ID, DATE, STORE_NBR, ITEM_NBR, {_date_key_in_range('DATE')} AS DATE_KEY,
       COALESCE((SELECT STORE_KEY FROM dim_stores WHERE STORE_KEY = t.STORE_NBR), -1) AS STORE_KEY,
       COALESCE((SELECT ITEM_KEY FROM dim_items WHERE ITEM_KEY = {_lenient_int('t.ITEM_NBR')}), -1) AS ITEM_KEY,
       {_decimal('UNIT_SALES')} AS UNIT_SALES, {_flag('ONPROMOTION')} AS ONPROMOTION
FROM (SELECT {_strict_int(E('id'))} AS ID, {_date(E('date'))} AS DATE, {_strict_int(E('store_nbr'))} AS STORE_NBR,
             {E('item_nbr')} AS ITEM_NBR, {E('unit_sales')} AS UNIT_SALES, {E('onpromotion')} AS ONPROMOTION
      FROM train_rows) t"""

REFERENCE_SQL["orphan_fact_keys"] = _with(DIM_STORES, DIM_ITEMS) + f""",
fact AS (
  SELECT DATE, STORE_NBR, ITEM_NBR, {_date_key_in_range('DATE')} AS DATE_KEY,
         COALESCE((SELECT STORE_KEY FROM dim_stores WHERE STORE_KEY = t.STORE_NBR), -1) AS STORE_KEY,
         COALESCE((SELECT ITEM_KEY FROM dim_items WHERE ITEM_KEY = {_lenient_int('t.ITEM_NBR')}), -1) AS ITEM_KEY
  FROM (SELECT {_date(E('date'))} AS DATE, {_strict_int(E('store_nbr'))} AS STORE_NBR, {E('item_nbr')} AS ITEM_NBR
        FROM train_rows) t)
SELECT DIMENSION, RAW_VALUE, COUNT(*) AS ROWS FROM (
  SELECT 'date' AS DIMENSION, strftime(DATE, '%Y-%m-%d') AS RAW_VALUE FROM fact WHERE DATE_KEY = -1
  UNION ALL SELECT 'store', CAST(STORE_NBR AS VARCHAR) FROM fact WHERE STORE_KEY = -1
  UNION ALL SELECT 'item', ITEM_NBR FROM fact WHERE ITEM_KEY = -1)
GROUP BY 1, 2"""

# Building blocks over whole feeds.
REFERENCE_SQL["stage_stores_csv"] = REFERENCE_SQL["load_stores_csv"]
REFERENCE_SQL["project_alias"] = REFERENCE_SQL["load_stores_csv"]
REFERENCE_SQL["stage_events"] = f"""
SELECT file_name AS FILE_NAME, file_time AS FILE_TIME, {_strict_int(E('id'))} AS ID, {_date(E('date'))} AS DATE,
       {_strict_int(E('store_nbr'))} AS STORE_NBR, {E('item_nbr')} AS ITEM_NBR, {E('onpromotion')} AS ONPROMOTION
FROM event_rows"""
REFERENCE_SQL["filter_positive_key"] = _with(STAGED_ITEMS) + """
SELECT FILE_NAME, LINE_NO, ITEM_NBR FROM staged_items"""
REFERENCE_SQL["priority_case"] = _with(TYPED_HOLIDAYS) + "SELECT LOCALE, LOCALE_RANK FROM typed_holidays"
RANKED_HOLIDAYS = f"""{TYPED_HOLIDAYS},
ranked_holidays AS (
  SELECT DATE, TYPE, LOCALE, LOCALE_NAME, DESCRIPTION, TRANSFERRED,
         CAST(row_number() OVER (PARTITION BY DATE ORDER BY LOCALE_RANK, TYPE NULLS LAST, LOCALE NULLS LAST,
           LOCALE_NAME NULLS LAST, DESCRIPTION NULLS LAST, TRANSFERRED NULLS LAST) AS INTEGER) AS RANK
  FROM typed_holidays)"""
REFERENCE_SQL["row_number_by_priority"] = _with(RANKED_HOLIDAYS) + "SELECT * FROM ranked_holidays"
REFERENCE_SQL["filter_equal"] = _with(RANKED_HOLIDAYS) + "SELECT * FROM ranked_holidays WHERE RANK = 1"
REFERENCE_SQL["drop_column"] = _with(RANKED_HOLIDAYS) + "SELECT * EXCLUDE (RANK) FROM ranked_holidays WHERE RANK = 1"
REFERENCE_SQL["top1_per_key"] = REFERENCE_SQL["drop_column"]
REFERENCE_SQL["filter_not_equal"] = _with(TYPED_HOLIDAYS) + """
SELECT DATE, TYPE, LOCALE, LOCALE_NAME, DESCRIPTION, TRANSFERRED FROM typed_holidays WHERE TYPE <> 'Work Day'"""
REFERENCE_SQL["digits_only"] = f"""
SELECT file_name AS FILE_NAME, transactions AS RAW_TRANSACTIONS, {_digits('transactions')} AS DIGITS
FROM traffic_rows"""
REFERENCE_SQL["title_case"] = f"""
SELECT city AS RAW_CITY, {_title('city')} AS CITY, state AS RAW_STATE, {_title('state')} AS STATE,
       type AS RAW_TYPE, {_title('type')} AS TYPE
FROM store_rows"""
REFERENCE_SQL["digits_to_int"] = _with(STAGED_STORES) + f"""
SELECT FILE_NAME, store_nbr AS RAW_STORE_NBR, TRY_CAST({_digits('store_nbr')} AS INTEGER) AS STORE_NBR
FROM parsed_stores"""
REFERENCE_SQL["parse_typed_fields"] = f"""
SELECT id AS RAW_ID, {_strict_int(E('id'))} AS ID, date AS RAW_DATE, {_date(E('date'))} AS DATE,
       store_nbr AS RAW_STORE_NBR, {_strict_int(E('store_nbr'))} AS STORE_NBR
FROM train_rows"""
REFERENCE_SQL["stage_all_events"] = REFERENCE_SQL["stage_train_events"]
REFERENCE_SQL["sink_append"] = (
    f"{REFERENCE_SQL['stage_transactions']}\nUNION ALL\n{REFERENCE_SQL['stage_transactions']}"
)
REFERENCE_SQL["sink_overwrite"] = REFERENCE_SQL["stage_transactions"]
REFERENCE_SQL["dim_stores_load"] = REFERENCE_SQL["load_stores_json"]
REFERENCE_SQL["dim_items_load"] = REFERENCE_SQL["load_items"]
REFERENCE_SQL["dim_date_load"] = REFERENCE_SQL["load_holidays"]
REFERENCE_SQL["fact_transactions_load"] = REFERENCE_SQL["load_transactions"]
REFERENCE_SQL["fact_events_load"] = REFERENCE_SQL["load_train_events"]

# Changes between consecutive deliveries of a key: a column changed when any
# pair of rows (one from each delivery) differs in it, NULLs equal.
REFERENCE_SQL["item_attribute_changes"] = _with(DIM_ITEMS) + """,
item_files AS (SELECT DISTINCT ITEM_KEY, FILE_NAME, FILE_TIME FROM typed_items),
ordered AS (
  SELECT *, lag(FILE_NAME) OVER (PARTITION BY ITEM_KEY ORDER BY FILE_TIME, FILE_NAME) AS PREV FROM item_files),
pairs AS (
  SELECT o.ITEM_KEY, o.FILE_NAME,
         bool_or(c.FAMILY IS DISTINCT FROM p.FAMILY) AS fam, bool_or(c.CLASS IS DISTINCT FROM p.CLASS) AS cls,
         bool_or(c.PERISHABLE IS DISTINCT FROM p.PERISHABLE) AS per
  FROM ordered o
  JOIN typed_items c ON c.ITEM_KEY = o.ITEM_KEY AND c.FILE_NAME = o.FILE_NAME
  JOIN typed_items p ON p.ITEM_KEY = o.ITEM_KEY AND p.FILE_NAME = o.PREV
  GROUP BY 1, 2)
SELECT ITEM_KEY, FILE_NAME,
       concat_ws(',', CASE WHEN fam THEN 'family' END, CASE WHEN cls THEN 'class' END,
                 CASE WHEN per THEN 'perishable' END) AS CHANGED
FROM pairs WHERE fam OR cls OR per"""

REFERENCE_SQL["store_attribute_changes"] = _with(STAGED_STORES) + """,
rows AS (SELECT * FROM staged_stores WHERE STORE_NBR IS NOT NULL),
store_files AS (SELECT DISTINCT STORE_NBR, FILE_NAME, FILE_TIME FROM rows),
ordered AS (
  SELECT *, lag(FILE_NAME) OVER (PARTITION BY STORE_NBR ORDER BY FILE_TIME, FILE_NAME) AS PREV FROM store_files),
pairs AS (
  SELECT o.STORE_NBR, o.FILE_NAME, o.PREV,
         bool_or(c.CITY IS DISTINCT FROM p.CITY) AS city, bool_or(c.STATE IS DISTINCT FROM p.STATE) AS state,
         bool_or(c.TYPE IS DISTINCT FROM p.TYPE) AS type, bool_or(c.CLUSTER IS DISTINCT FROM p.CLUSTER) AS cluster
  FROM ordered o
  JOIN rows c ON c.STORE_NBR = o.STORE_NBR AND c.FILE_NAME = o.FILE_NAME
  JOIN rows p ON p.STORE_NBR = o.STORE_NBR AND p.FILE_NAME = o.PREV
  GROUP BY 1, 2, 3)
SELECT STORE_NBR, FILE_NAME, PREV AS PREV_FILE_NAME,
       concat_ws(',', CASE WHEN city THEN 'city' END, CASE WHEN state THEN 'state' END,
                 CASE WHEN type THEN 'type' END, CASE WHEN cluster THEN 'cluster' END) AS CHANGED
FROM pairs WHERE city OR state OR type OR cluster"""

# A file's content as the sorted list of its rows; equal lists are equal multisets.
REFERENCE_SQL["resent_files"] = """
WITH f AS (
  SELECT file_name, max(file_time) AS ft, COUNT(*) AS n,
         list((id, date, store_nbr, item_nbr, unit_sales, onpromotion)
              ORDER BY id, date, store_nbr, item_nbr, unit_sales, onpromotion) AS content
  FROM train_rows GROUP BY file_name)
SELECT a.file_name AS RESENT, b.file_name AS ORIGINAL, a.n AS ROWS
FROM f a JOIN f b ON a.n = b.n AND a.content IS NOT DISTINCT FROM b.content
 AND (a.ft > b.ft OR (a.ft = b.ft AND a.file_name > b.file_name))"""

REFERENCE_SQL["heavy_hitter_items"] = _with(CURRENT_TRAIN) + """,
counts AS (SELECT ITEM_KEY, COUNT(*) AS n FROM sales GROUP BY 1)
SELECT ITEM_KEY, n AS ROWS_APPROX, n / (SELECT SUM(n) FROM counts) AS SHARE_APPROX
FROM counts WHERE n >= 0.01 * (SELECT SUM(n) FROM counts)"""
REFERENCE_SQL["sink_connector"] = REFERENCE_SQL["stage_transactions"]

REFERENCE_SQL["store_history"] = _with(STAGED_STORES) + """,
per_file AS (
  SELECT STORE_NBR, FILE_NAME, FILE_TIME, CITY, STATE, TYPE, CLUSTER FROM (
    SELECT *, row_number() OVER (PARTITION BY STORE_NBR, FILE_NAME, FILE_TIME
      ORDER BY CITY DESC NULLS LAST, STATE DESC NULLS LAST, TYPE DESC NULLS LAST, CLUSTER DESC NULLS LAST) AS rn
    FROM staged_stores WHERE STORE_NBR IS NOT NULL) WHERE rn = 1)
SELECT STORE_NBR AS STORE_KEY, CITY, STATE, TYPE, TRY_CAST(CLUSTER AS INTEGER) AS CLUSTER, FILE_TIME AS VALID_FROM,
       lead(FILE_TIME) OVER (PARTITION BY STORE_NBR ORDER BY FILE_TIME, FILE_NAME) AS VALID_TO, FILE_NAME
FROM per_file"""

REFERENCE_SQL["sales_by_cluster_week"] = _with(CURRENT_TRAIN, DIM_STORES) + """,
weekly AS (
  SELECT CAST(date_trunc('week', s.DATE) AS DATE) AS WEEK, st.CLUSTER, CAST(SUM(s.UNIT_SALES) AS DECIMAL(28,3)) AS UNITS
  FROM sales s LEFT JOIN dim_stores st ON st.STORE_KEY = s.STORE_NBR GROUP BY 1, 2)
SELECT WEEK, CLUSTER, UNITS,
       CASE WHEN SUM(UNITS) OVER (PARTITION BY WEEK) <> 0
            THEN CAST(UNITS AS DOUBLE) / CAST(SUM(UNITS) OVER (PARTITION BY WEEK) AS DOUBLE) END AS SHARE
FROM weekly"""

REFERENCE_SQL["item_history"] = _with(DIM_ITEMS) + """,
per_file AS (
  SELECT ITEM_KEY, FILE_NAME, FILE_TIME, FAMILY, CLASS, PERISHABLE FROM (
    SELECT *, row_number() OVER (PARTITION BY ITEM_KEY, FILE_NAME, FILE_TIME
      ORDER BY FAMILY DESC NULLS LAST, CLASS DESC NULLS LAST, PERISHABLE DESC NULLS LAST) AS rn
    FROM typed_items) WHERE rn = 1)
SELECT ITEM_KEY, FAMILY, CLASS, PERISHABLE, FILE_TIME AS VALID_FROM,
       lead(FILE_TIME) OVER (PARTITION BY ITEM_KEY ORDER BY FILE_TIME, FILE_NAME) AS VALID_TO, FILE_NAME
FROM per_file"""

REFERENCE_SQL["traffic_anomalies"] = _with(DIM_STORES, FACT_TRANSACTIONS) + """,
counted AS (SELECT *, isodow(DATE) AS WD FROM fact_transactions WHERE TRANSACTIONS IS NOT NULL),
norms AS (SELECT STORE_NBR, WD, median(TRANSACTIONS) AS EXPECTED FROM counted GROUP BY 1, 2)
SELECT c.DATE, c.STORE_NBR, c.TRANSACTIONS, CAST(n.EXPECTED AS DOUBLE) AS EXPECTED,
       c.TRANSACTIONS / n.EXPECTED AS RATIO
FROM counted c JOIN norms n ON n.STORE_NBR = c.STORE_NBR AND n.WD = c.WD
WHERE n.EXPECTED > 0 AND (c.TRANSACTIONS / n.EXPECTED > 3.0 OR c.TRANSACTIONS / n.EXPECTED < 1.0 / 3.0)"""

REFERENCE_SQL["item_store_coverage"] = _with(CURRENT_TRAIN) + """,
monthly AS (SELECT STORE_NBR, ITEM_KEY, CAST(date_trunc('month', DATE) AS DATE) AS MONTH FROM sales),
selling AS (SELECT ITEM_KEY, MONTH, COUNT(DISTINCT STORE_NBR) AS STORES FROM monthly GROUP BY 1, 2),
active AS (SELECT MONTH, COUNT(DISTINCT STORE_NBR) AS ACTIVE_STORES FROM monthly GROUP BY 1)
SELECT s.ITEM_KEY, s.MONTH, s.STORES, a.ACTIVE_STORES, s.STORES / a.ACTIVE_STORES AS SHARE
FROM selling s JOIN active a ON a.MONTH = s.MONTH"""

REFERENCE_SQL["holiday_lead_lag_sales"] = _with(CURRENT_TRAIN, STAGED_HOLIDAYS, STORE_DAYS) + """,
expanded AS (
  SELECT DATE AS HOLIDAY, CAST(UNNEST(range(-7, 8)) AS INTEGER) AS day_shift
  FROM staged_holidays WHERE LOCALE = 'National' AND DATE IS NOT NULL),
around AS (SELECT day_shift, CAST(HOLIDAY + day_shift * INTERVAL 1 DAY AS DATE) AS DATE FROM expanded)
SELECT a.day_shift AS "OFFSET", COUNT(*) AS STORE_DAYS, AVG(CAST(sd.UNITS AS DOUBLE)) AS AVG_UNITS
FROM store_days sd JOIN around a ON a.DATE = sd.DATE
GROUP BY a.day_shift"""

REFERENCE_SQL["promo_response_by_store"] = _with(CURRENT_TRAIN) + """,
agg AS (
  SELECT STORE_NBR,
         CAST(SUM(UNIT_SALES) FILTER (WHERE ONPROMOTION) AS DOUBLE)
           / NULLIF(COUNT(*) FILTER (WHERE ONPROMOTION), 0) AS AVG_PROMO,
         CAST(SUM(UNIT_SALES) FILTER (WHERE NOT ONPROMOTION) AS DOUBLE)
           / NULLIF(COUNT(*) FILTER (WHERE NOT ONPROMOTION), 0) AS AVG_BASE,
         COUNT(*) FILTER (WHERE ONPROMOTION) AS PROMO_LINES, COUNT(*) FILTER (WHERE NOT ONPROMOTION) AS BASE_LINES
  FROM sales WHERE ONPROMOTION IS NOT NULL GROUP BY 1)
SELECT STORE_NBR, AVG_PROMO, AVG_BASE, CASE WHEN AVG_BASE <> 0 THEN AVG_PROMO / AVG_BASE END AS LIFT,
       PROMO_LINES, BASE_LINES
FROM agg"""

REFERENCE_SQL["stockout_gaps"] = _with(CURRENT_TRAIN) + """,
days AS (SELECT DISTINCT STORE_NBR, ITEM_KEY, DATE FROM sales),
spans AS (
  SELECT *, COUNT(*) OVER (PARTITION BY STORE_NBR, ITEM_KEY) AS n,
         max(DATE) OVER (PARTITION BY STORE_NBR, ITEM_KEY) - min(DATE) OVER (PARTITION BY STORE_NBR, ITEM_KEY) + 1
           AS span,
         lag(DATE) OVER (PARTITION BY STORE_NBR, ITEM_KEY ORDER BY DATE) AS prev
  FROM days)
SELECT STORE_NBR, ITEM_KEY, prev + 1 AS GAP_START, DATE - 1 AS GAP_END, CAST(DATE - prev - 1 AS INTEGER) AS DAYS
FROM spans WHERE n >= 0.8 * span AND DATE - prev - 1 >= 3"""

REFERENCE_SQL["late_row_impact_by_month"] = _with(CURRENT_TRAIN) + """,
months AS (SELECT DISTINCT date_trunc('month', DATE)::DATE AS MONTH FROM typed_train WHERE DATE IS NOT NULL AND ID IS NOT NULL),
arrived AS (
  SELECT m.MONTH, t.* FROM months m JOIN typed_train t
    ON t.ID IS NOT NULL AND t.FILE_TIME < m.MONTH + INTERVAL 1 MONTH + INTERVAL 8 DAY
  WHERE t.ID IN (SELECT ID FROM typed_train WHERE date_trunc('month', DATE) = m.MONTH)),
at_first AS (
  SELECT MONTH, SUM(UNIT_SALES) AS UNITS FROM (
    SELECT *, row_number() OVER (PARTITION BY MONTH, ID ORDER BY FILE_TIME DESC, FILE_NAME DESC, DATE DESC NULLS LAST,
      STORE_NBR DESC NULLS LAST, ITEM_KEY DESC NULLS LAST, UNIT_SALES DESC NULLS LAST, ONPROMOTION DESC NULLS LAST) AS rn
    FROM arrived)
  WHERE rn = 1 AND date_trunc('month', DATE) = MONTH AND STORE_NBR IS NOT NULL AND ITEM_KEY IS NOT NULL
    AND UNIT_SALES IS NOT NULL
  GROUP BY MONTH),
first_seen AS (SELECT ID, min(FILE_TIME) AS SEEN FROM typed_train GROUP BY ID),
at_last AS (
  SELECT date_trunc('month', DATE)::DATE AS MONTH, SUM(UNIT_SALES) AS UNITS,
         COUNT(*) FILTER (WHERE SEEN >= date_trunc('month', DATE) + INTERVAL 1 MONTH + INTERVAL 8 DAY) AS LATE_ROWS,
         SUM(UNIT_SALES) FILTER (WHERE SEEN >= date_trunc('month', DATE) + INTERVAL 1 MONTH + INTERVAL 8 DAY) AS LATE_UNITS
  FROM sales JOIN first_seen USING (ID) GROUP BY 1),
both_sums AS (
  SELECT MONTH, COALESCE(f.UNITS, 0) AS FIRST_UNITS, COALESCE(LATE_ROWS, 0) AS LATE_ROWS,
         COALESCE(LATE_UNITS, 0) AS LATE_UNITS, COALESCE(l.UNITS, 0) AS FINAL_UNITS
  FROM at_first f FULL JOIN at_last l USING (MONTH))
SELECT MONTH, FIRST_UNITS, LATE_ROWS, LATE_UNITS, FINAL_UNITS - FIRST_UNITS - LATE_UNITS AS CORRECTED_UNITS, FINAL_UNITS,
       CAST(FINAL_UNITS - FIRST_UNITS AS DOUBLE) / NULLIF(CAST(FIRST_UNITS AS DOUBLE), 0) AS CHANGE_SHARE
FROM both_sums"""

REFERENCE_SQL["class_sales_restated"] = _with(CURRENT_TRAIN, DIM_ITEMS) + """,
item_versions AS (
  SELECT ITEM_KEY, FILE_TIME, FILE_NAME, max((FAMILY, CLASS, PERISHABLE)) AS attributes FROM typed_items GROUP BY ALL),
classed AS (
  SELECT s.ITEM_KEY, s.UNIT_SALES,
         (SELECT v.attributes[2] FROM item_versions v WHERE v.ITEM_KEY = s.ITEM_KEY
          ORDER BY v.FILE_TIME::DATE <= s.DATE DESC,
                   CASE WHEN v.FILE_TIME::DATE <= s.DATE THEN -epoch_us(v.FILE_TIME) ELSE epoch_us(v.FILE_TIME) END,
                   CASE WHEN v.FILE_TIME::DATE <= s.DATE THEN v.FILE_NAME END DESC, v.FILE_NAME LIMIT 1) AS SOLD
  FROM sales s),
moves AS (
  SELECT SOLD, i.CLASS AS TODAY, SUM(UNIT_SALES) AS UNITS FROM classed LEFT JOIN dim_items i USING (ITEM_KEY) GROUP BY ALL),
sides AS (
  SELECT SOLD AS CLASS, UNITS AS A, 0 AS B, 0 AS C, CASE WHEN SOLD IS DISTINCT FROM TODAY THEN UNITS ELSE 0 END AS D FROM moves
  UNION ALL
  SELECT TODAY, 0, UNITS, CASE WHEN SOLD IS DISTINCT FROM TODAY THEN UNITS ELSE 0 END, 0 FROM moves)
SELECT CLASS, SUM(A) AS UNITS_WHEN_SOLD, SUM(B) AS UNITS_TODAY, SUM(C) AS MOVED_IN, SUM(D) AS MOVED_OUT FROM sides GROUP BY CLASS"""

REFERENCE_SQL["store_cluster_drift"] = _with(CURRENT_TRAIN, STAGED_STORES, STORE_DAYS) + """,
deliveries AS (
  SELECT STORE_NBR, FILE_NAME, FILE_TIME, FILE_TIME::DATE AS DAY, max(TRY_CAST(CLUSTER AS INTEGER)) AS CLUSTER
  FROM staged_stores WHERE STORE_NBR IS NOT NULL AND TRY_CAST(CLUSTER AS INTEGER) IS NOT NULL GROUP BY ALL),
spans AS (
  SELECT *, lead(DAY) OVER w AS UNTIL, lag(CLUSTER) OVER w AS OLD FROM deliveries
  WINDOW w AS (PARTITION BY STORE_NBR ORDER BY FILE_TIME, FILE_NAME)),
starts AS (
  SELECT *, lag(DAY) OVER w AS PREVIOUS, lead(DAY) OVER w AS FOLLOWING FROM spans WHERE OLD IS DISTINCT FROM CLUSTER
  WINDOW w AS (PARTITION BY STORE_NBR ORDER BY FILE_TIME, FILE_NAME)),
days AS (
  SELECT s.DATE, s.UNITS, p.CLUSTER FROM store_days s LEFT JOIN spans p
    ON p.STORE_NBR = s.STORE_NBR AND s.DATE >= p.DAY AND (p.UNTIL IS NULL OR s.DATE < p.UNTIL)),
by_day AS (SELECT DATE, CLUSTER, SUM(UNITS) AS UNITS FROM days GROUP BY ALL),
sums AS (
  SELECT c.STORE_NBR, c.FILE_NAME, c.DAY, c.OLD, c.CLUSTER,
         SUM(UNITS) FILTER (WHERE d.DATE < c.DAY) AS BEFORE, SUM(UNITS) FILTER (WHERE d.DATE >= c.DAY) AS AFTER,
         COALESCE(SUM(UNITS) FILTER (WHERE d.DATE < c.DAY AND d.CLUSTER = c.OLD), 0) AS OLD_BEFORE,
         COALESCE(SUM(UNITS) FILTER (WHERE d.DATE >= c.DAY AND d.CLUSTER = c.OLD), 0) AS OLD_AFTER,
         COALESCE(SUM(UNITS) FILTER (WHERE d.DATE < c.DAY AND d.CLUSTER = c.CLUSTER), 0) AS NEW_BEFORE,
         COALESCE(SUM(UNITS) FILTER (WHERE d.DATE >= c.DAY AND d.CLUSTER = c.CLUSTER), 0) AS NEW_AFTER
  FROM starts c LEFT JOIN by_day d ON d.DATE >= c.PREVIOUS AND (c.FOLLOWING IS NULL OR d.DATE < c.FOLLOWING)
  WHERE c.OLD IS NOT NULL GROUP BY ALL)
SELECT STORE_NBR, FILE_NAME, DAY AS CHANGE_DATE, OLD AS OLD_CLUSTER, CLUSTER AS NEW_CLUSTER,
       OLD_BEFORE::DOUBLE / NULLIF(BEFORE::DOUBLE, 0) AS OLD_BEFORE, OLD_AFTER::DOUBLE / NULLIF(AFTER::DOUBLE, 0) AS OLD_AFTER,
       NEW_BEFORE::DOUBLE / NULLIF(BEFORE::DOUBLE, 0) AS NEW_BEFORE, NEW_AFTER::DOUBLE / NULLIF(AFTER::DOUBLE, 0) AS NEW_AFTER
FROM sums"""

REFERENCE_SQL["like_for_like_growth"] = _with(CURRENT_TRAIN, DIM_STORES) + """,
store_months AS (
  SELECT STORE_NBR, date_trunc('month', DATE)::DATE AS MONTH, SUM(UNIT_SALES) AS UNITS FROM sales GROUP BY ALL),
compared AS (
  SELECT m.*, CASE WHEN EXISTS (SELECT 1 FROM store_months e WHERE e.STORE_NBR = m.STORE_NBR AND e.MONTH < y.MONTH)
                   THEN y.UNITS END AS YEAR_AGO
  FROM store_months m LEFT JOIN store_months y ON y.STORE_NBR = m.STORE_NBR AND y.MONTH = m.MONTH - INTERVAL 1 YEAR),
sums AS (
  SELECT STATE, MONTH, SUM(UNITS) AS ALL_UNITS, COUNT(YEAR_AGO) AS STORES,
         COALESCE(SUM(UNITS) FILTER (WHERE YEAR_AGO IS NOT NULL), 0) AS UNITS, COALESCE(SUM(YEAR_AGO), 0) AS UNITS_YEAR_AGO
  FROM compared LEFT JOIN dim_stores ON STORE_KEY = STORE_NBR GROUP BY ALL)
SELECT *, CAST(UNITS - UNITS_YEAR_AGO AS DOUBLE) / NULLIF(CAST(UNITS_YEAR_AGO AS DOUBLE), 0) AS GROWTH FROM sums"""

REFERENCE_SQL["reconcile_store_feeds"] = _with(DIM_STORES) + f""",
csv AS (
  SELECT {_strict_int(E('store_nbr'))} AS k, NULLIF(trim({_title(E('city'))}), '') AS city,
         NULLIF(trim({_title(E('state'))}), '') AS state, NULLIF(trim({_title(E('type'))}), '') AS type,
         TRY_CAST({_digits(E('cluster'))} AS INTEGER) AS cluster
  FROM store_rows WHERE k IS NOT NULL),
both_feeds AS (
  SELECT COALESCE(k, STORE_KEY) AS STORE_NBR, bool_or(k IS NOT NULL) AS in_csv, bool_or(STORE_KEY IS NOT NULL) AS in_json,
         concat_ws(',', CASE WHEN bool_or(c.city IS DISTINCT FROM NULLIF(trim(j.CITY), '')) THEN 'city' END,
                   CASE WHEN bool_or(c.state IS DISTINCT FROM NULLIF(trim(j.STATE), '')) THEN 'state' END,
                   CASE WHEN bool_or(c.type IS DISTINCT FROM NULLIF(trim(j.TYPE), '')) THEN 'type' END,
                   CASE WHEN bool_or(c.cluster IS DISTINCT FROM j.CLUSTER) THEN 'cluster' END) AS differing
  FROM csv c FULL JOIN dim_stores j ON k = STORE_KEY GROUP BY ALL)
SELECT STORE_NBR, CASE WHEN NOT in_json THEN 'csv_only' WHEN NOT in_csv THEN 'json_only' ELSE 'different' END AS STATUS,
       CASE WHEN in_csv AND in_json THEN differing END AS DIFFERENT
FROM both_feeds WHERE NOT in_csv OR NOT in_json OR differing <> ''"""
