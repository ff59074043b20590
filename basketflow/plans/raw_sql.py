"""Reference SQL (DuckDB) for jobs over raw till sales, used by the tests.

The fragments restate the transform's rules in plain SQL: presence of a value, title case per run
of letters, the default item grammar, the ten-digit order id and the month-first time rule.
"""

from __future__ import annotations

# Texts that stand for a missing value (same list as the Spark rule).
MISSING_SQL = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')"

SLASH_RE = r"'^\s*(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(:(\d{2}))?\s*$'"
ISO_RE = r"'^\s*(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2})(:(\d{2}))?\s*$'"


def present(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} NOT IN {MISSING_SQL})"


KEPT_WHERE = " AND ".join(present(c) for c in
                          ('"timestamp"', "store", "customer_name", "basket_items", "total_price"))


def title_case(c: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({c}, '(\\pL+|\\PL+)'), "
            f"lambda w: upper(w[1]) || lower(w[2:])), '')")


def item_name(p: str) -> str:
    m = f"regexp_extract({p}, '[a-zA-Z -]+')"
    return f"(CASE WHEN {m} <> '' THEN trim(regexp_replace({m}, '[- ]+$', '')) END)"


def item_price(p: str) -> str:
    return f"(CASE WHEN regexp_matches({p}, '[0-9]+.[0-9]+') THEN regexp_extract({p}, '[0-9]+.[0-9]+') END)"


def order_id(ts: str, store: str, name: str) -> str:
    h = f"sha256({ts} || {store} || {name})"
    return (f"left(list_reduce(list_transform(range(64), lambda i: ('0x' || substr({h}, i + 1, 1))::INT::BIGNUM), "
            f"lambda a, b: a+a+a+a+a+a+a+a+a+a+a+a+a+a+a+a + b)::VARCHAR, 10)")


def sale_time(t: str, day_first: bool = False) -> str:
    def g(i, pat):
        return f"TRY_CAST(regexp_extract({t}, {pat}, {i}) AS INTEGER)"
    a, b = g(1, SLASH_RE), g(2, SLASH_RE)
    day, month = (a, b) if day_first else (f"CASE WHEN {a} > 12 THEN {a} ELSE {b} END",
                                          f"CASE WHEN {a} > 12 THEN {b} ELSE {a} END")
    sec_s = f"coalesce({g(7, SLASH_RE)}, 0)"
    sec_i = f"coalesce({g(7, ISO_RE)}, 0)"
    fmt = "'%Y-%m-%d %H:%M:%S'"
    slash = (f"try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', {g(3, SLASH_RE)}, {month}, {day}, "
             f"{g(4, SLASH_RE)}, {g(5, SLASH_RE)}, {sec_s}), {fmt})")
    iso = (f"try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', {g(1, ISO_RE)}, {g(2, ISO_RE)}, {g(3, ISO_RE)}, "
           f"{g(4, ISO_RE)}, {g(5, ISO_RE)}, {sec_i}), {fmt})")
    return (f"CAST(CASE WHEN regexp_matches({t}, {SLASH_RE}) THEN {slash} "
            f"WHEN regexp_matches({t}, {ISO_RE}) THEN {iso} END AS TIMESTAMP)")


RAW = "raw AS (SELECT DISTINCT ON (source_file, line_no) * FROM till_sales)"
KEPT = f"kept AS (SELECT * FROM raw WHERE {KEPT_WHERE})"


def transform_sql(day_first: bool = False, reject: str = "file") -> str:
    """The clean rows; an unreadable sale rejects its whole ``file`` or only the ``sale`` itself."""
    key = {"file": "source_file", "sale": "(source_file, line_no)"}[reject]
    return f"""WITH {RAW}, {KEPT},
judged AS (
  SELECT *, {order_id('"timestamp"', 'store', 'customer_name')} AS order_id,
         {sale_time('"timestamp"', day_first)} AS sale_time,
         string_split({title_case('basket_items')}, ',') AS pieces
  FROM kept),
items AS (
  SELECT source_file, line_no, order_id, sale_time, store, total_price,
         unnest(pieces) AS piece, CAST(generate_subscripts(pieces, 1) AS INTEGER) AS item_pos FROM judged),
parsed AS (SELECT *, {item_name('piece')} AS product_name, {item_price('piece')} AS price FROM items),
bad AS (
  SELECT DISTINCT {key} AS key FROM parsed
  WHERE product_name IS NULL OR price IS NULL OR sale_time IS NULL)
SELECT source_file, line_no, item_pos, order_id, strftime(sale_time, '%d-%m-%Y %H:%M:%S') AS "timestamp",
       store, TRY_CAST(total_price AS DECIMAL(10,2)) AS total_price, product_name, price
FROM parsed WHERE {key} NOT IN (SELECT key FROM bad)"""


TRANSFORM_SALES_BATCH_SQL = transform_sql()
TRANSFORM_SALES_DAY_FIRST_SQL = transform_sql(day_first=True)

CLEAN_SALES_SQL = f"""WITH {RAW}, {KEPT}
SELECT source_file, line_no, "timestamp", store, customer_name, {title_case('basket_items')} AS basket_items,
       total_price FROM kept"""

DROP_INCOMPLETE_ROWS_SQL = f"""WITH {RAW}, {KEPT}
SELECT source_file, line_no, "timestamp", store, basket_items, total_price FROM kept"""

SALE_TIMESTAMP_PARSE_SQL = f"""WITH {RAW},
t AS (SELECT source_file, line_no, {sale_time('"timestamp"')} AS sale_time FROM raw)
SELECT source_file, line_no, sale_time, strftime(sale_time, '%d-%m-%Y %H:%M:%S') AS shown,
       sale_time IS NOT NULL AS parsed FROM t"""

_JUDGED = f"""judged AS (
  SELECT source_file, line_no,
         list_bool_or(list_transform(string_split({title_case('basket_items')}, ','),
                      lambda p: {item_name('p')} IS NULL OR {item_price('p')} IS NULL)) AS bad_item,
         {sale_time('"timestamp"')} IS NULL AS bad_time,
         len(string_split(basket_items, ',')) AS n_pieces
  FROM kept)"""

QUARANTINE_BAD_RECORDS_SQL = f"""WITH {RAW}, {KEPT}, {_JUDGED}
SELECT source_file, line_no, CASE WHEN bad_item THEN 'bad_item' ELSE 'bad_timestamp' END AS reason
FROM judged WHERE bad_item OR bad_time"""

INGEST_FILE_AUDIT_SQL = f"""WITH {RAW}, {KEPT}, {_JUDGED},
files AS (SELECT source_file, min(landed_at) AS landed_at, count(*) AS lines FROM raw GROUP BY 1),
per AS (SELECT source_file, count(*) AS kept_sales, CAST(sum(n_pieces) AS BIGINT) AS item_rows,
               bool_or(bad_item) AS bi, bool_or(bad_time) AS bt FROM judged GROUP BY 1),
st AS (
  SELECT f.source_file, f.landed_at, f.lines, coalesce(kept_sales, 0) AS kept_sales,
         coalesce(item_rows, 0) AS item_rows,
         CASE WHEN coalesce(bi, false) THEN 'bad_item' WHEN coalesce(bt, false) THEN 'bad_timestamp' ELSE 'ok' END AS status
  FROM files f LEFT JOIN per p ON p.source_file = f.source_file)
SELECT *, CASE WHEN status = 'ok' THEN item_rows ELSE 0 END AS output_rows FROM st"""

PAYMENT_MIX_BY_STORE_SQL = f"""WITH {RAW}, {KEPT},
p AS (SELECT store, CASE WHEN upper(trim(cash_or_card)) IN ('CASH', 'CARD') THEN upper(trim(cash_or_card))
                    ELSE 'UNKNOWN' END AS payment FROM kept)
SELECT store, payment, count(*) AS sales,
       count(*) / sum(count(*)) OVER (PARTITION BY store) AS share FROM p GROUP BY store, payment"""

_NUMERIC = r"regexp_matches(trim(total_price), '^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')"

CUSTOMER_RETURN_COHORTS_SQL = f"""WITH {RAW}, {KEPT},
visits AS (SELECT DISTINCT lower(regexp_replace(customer_name, '^\\s+|\\s+$', '', 'g')) AS customer,
                  CAST(date_trunc('month', {sale_time('"timestamp"', day_first=True)}) AS DATE) AS month FROM kept),
since AS (SELECT *, min(month) OVER (PARTITION BY customer) AS first_month FROM visits WHERE month IS NOT NULL),
sizes AS (SELECT first_month, count(DISTINCT customer) AS n FROM since GROUP BY 1)
SELECT s.first_month, CAST(date_diff('month', s.first_month, month) AS INTEGER) AS months_later, count(*) AS customers,
       count(*) / any_value(n) AS share FROM since s JOIN sizes z ON z.first_month = s.first_month GROUP BY 1, 2"""

MISSING_TILL_DAYS_SQL = r"""
WITH files AS (SELECT DISTINCT regexp_extract(source_file, '^incoming/([^/]+)/(\d{4})/(\d{2})/(\d{2})/[^/]+$', ['store', 'y', 'm', 'd']) AS f
               FROM till_sales),
days AS (SELECT DISTINCT f.store AS store, TRY_CAST(f.y || '-' || f.m || '-' || f.d AS DATE) AS day FROM files WHERE f.store <> ''),
firsts AS (SELECT store, min(day) AS first_day FROM days WHERE day IS NOT NULL GROUP BY store),
wanted AS (SELECT store, CAST(unnest(generate_series(first_day, (SELECT max(day) FROM days), INTERVAL 1 DAY)) AS DATE) AS day FROM firsts),
missing AS (SELECT * FROM wanted EXCEPT SELECT * FROM days),
runs AS (SELECT store, day, day - CAST(row_number() OVER (PARTITION BY store ORDER BY day) AS INTEGER) AS run FROM missing)
SELECT store AS store_folder, min(day) AS missing_from, max(day) AS missing_to, CAST(count(*) AS INTEGER) AS days FROM runs GROUP BY store, run"""

BASKET_VALUE_BY_PAYMENT_SQL = f"""WITH {RAW}, {KEPT}
SELECT store, upper(trim(cash_or_card)) AS payment, count(*) AS sales, avg(CAST(trim(total_price) AS DECIMAL(28,8))) AS avg_basket_value
FROM kept WHERE upper(trim(cash_or_card)) IN ('CASH', 'CARD') AND {_NUMERIC} GROUP BY 1, 2"""

RAW_ARCHIVE_WITHOUT_PERSONAL_DATA_SQL = f"""WITH {RAW}
SELECT source_file, line_no, landed_at, CASE WHEN {KEPT_WHERE} THEN {order_id('"timestamp"', 'store', 'customer_name')} END AS order_id,
       "timestamp", store, basket_items, total_price, cash_or_card FROM raw"""

MISSING_VALUE_TOKENS_SQL = f"""WITH {RAW},
cells AS (
  UNPIVOT (SELECT "timestamp", store, customer_name, basket_items, total_price, cash_or_card, card_number FROM raw)
  ON COLUMNS(*) INTO NAME column_name VALUE token)
SELECT column_name, token, count(*) AS rows FROM cells WHERE token IN {MISSING_SQL} GROUP BY 1, 2"""

_SHORT_IDS = f"""ids AS (SELECT *, {order_id('"timestamp"', 'store', 'customer_name')} AS order_id FROM kept)"""

ORDER_ID_COLLISIONS_SQL = f"""WITH {RAW}, {KEPT}, {_SHORT_IDS}
SELECT order_id, count(DISTINCT ("timestamp", store, customer_name)) AS natural_keys, count(*) AS sales
FROM ids GROUP BY order_id HAVING count(DISTINCT ("timestamp", store, customer_name)) > 1"""

ORDER_HEADER_CONFLICTS_SQL = f"""WITH {RAW}, {KEPT}, {_SHORT_IDS}
SELECT order_id, count(DISTINCT ("timestamp", store, customer_name, basket_items, total_price)) AS sales,
       count(DISTINCT TRY_CAST(trim(total_price) AS DECIMAL(38,10))) AS distinct_totals,
       count(DISTINCT source_file) AS files
FROM ids GROUP BY order_id
HAVING count(DISTINCT ("timestamp", store, customer_name, basket_items, total_price)) > 1"""

_ANCHOR = r"'^\s*(.*\S)\s+-\s+(-?[0-9]+(\.[0-9]+)?)\s*$'"


def anchored_name(p: str) -> str:
    return (f"(CASE WHEN regexp_matches({p}, {_ANCHOR}) AND trim(regexp_extract({p}, {_ANCHOR}, 1)) <> '' "
            f"THEN trim(regexp_extract({p}, {_ANCHOR}, 1)) END)")


def anchored_price(p: str) -> str:
    return (f"(CASE WHEN regexp_matches({p}, {_ANCHOR}) AND trim(regexp_extract({p}, {_ANCHOR}, 1)) <> '' "
            f"THEN TRY_CAST(regexp_extract({p}, {_ANCHOR}, 2) AS DECIMAL(9,2)) END)")


EXTRACT_ITEMS_ANCHORED_SQL = f"""WITH {RAW}, {KEPT},
pieces AS (SELECT source_file, line_no, string_split({title_case('basket_items')}, ',') AS ps FROM kept),
items AS (SELECT source_file, line_no, unnest(ps) AS piece, CAST(generate_subscripts(ps, 1) AS INTEGER) AS item_pos
          FROM pieces)
SELECT source_file, line_no, item_pos, {anchored_name('piece')} AS product_name,
       {anchored_price('piece')} AS price FROM items"""

PRODUCT_PRICE_HISTORY_SQL = f"""WITH {RAW}, {KEPT},
pieces AS (SELECT CAST({sale_time('"timestamp"', day_first=True)} AS DATE) AS day,
                  unnest(string_split({title_case('basket_items')}, ',')) AS piece FROM kept),
sold AS (SELECT {anchored_name('piece')} AS product_name, day, {anchored_price('piece')} AS price, count(*) AS n
         FROM pieces WHERE day IS NOT NULL AND {anchored_price('piece')} > 0 GROUP BY 1, 2, 3),
days AS (SELECT DISTINCT ON (product_name, day) product_name, day, price FROM sold ORDER BY product_name, day, n DESC, price),
marked AS (SELECT *, lag(price) OVER w IS DISTINCT FROM price AS changed FROM days WINDOW w AS (PARTITION BY product_name ORDER BY day)),
numbered AS (SELECT *, sum(CAST(changed AS INTEGER)) OVER (PARTITION BY product_name ORDER BY day) AS period FROM marked),
periods AS (SELECT product_name, min(day) AS valid_from, price, count(*) AS sale_days FROM numbered GROUP BY product_name, period, price)
SELECT product_name, valid_from, CAST(lead(valid_from) OVER (PARTITION BY product_name ORDER BY valid_from) - 1 AS DATE) AS valid_to,
       price, sale_days FROM periods"""

BASKET_TOTAL_MISMATCH_SQL = f"""WITH {RAW}, {KEPT},
s AS (
  SELECT source_file, line_no, TRY_CAST(trim(total_price) AS DECIMAL(10,2)) AS total, {_NUMERIC} AS numeric,
         list_transform(string_split({title_case('basket_items')}, ','),
                        lambda p: {{'n': {anchored_name('p')}, 'p': {anchored_price('p')}}}) AS items
  FROM kept),
j AS (
  SELECT source_file, line_no, total,
         CAST(list_sum(list_transform(items, lambda x: x.p)) AS DECIMAL(12,2)) AS items_total FROM s
  WHERE numeric AND total IS NOT NULL AND list_bool_and(list_transform(items, lambda x: x.n IS NOT NULL AND x.p IS NOT NULL)))
SELECT source_file, line_no, total AS total_price, items_total,
       CAST(total - items_total AS DECIMAL(12,2)) AS difference FROM j WHERE total <> items_total"""

LATE_SALE_REPORT_SQL = f"""WITH {RAW}, {KEPT},
t AS (SELECT source_file, line_no, {sale_time('"timestamp"')} AS sale_time, landed_at FROM kept)
SELECT source_file, line_no, sale_time, landed_at,
       CAST(CAST(landed_at AT TIME ZONE 'UTC' AS DATE) - CAST(sale_time AS DATE) AS INTEGER) AS days_late
FROM t WHERE sale_time IS NOT NULL
  AND CAST(landed_at AT TIME ZONE 'UTC' AS DATE) - CAST(sale_time AS DATE) > 7"""

LATE_REVENUE_RESTATEMENT_SQL = f"""WITH {KEPT.replace('FROM raw', 'FROM till_sales')},
t AS (SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_date,
             CAST({sale_time('"timestamp"')} AS DATE) AS sale_date,
             CASE WHEN {_NUMERIC} THEN TRY_CAST(trim(total_price) AS DECIMAL(20,2)) END AS total FROM kept)
SELECT landing_date, sale_date, count(*) AS sales, CAST(sum(total) AS DECIMAL(20,2)) AS revenue
FROM t WHERE sale_date IS NOT NULL AND total IS NOT NULL AND sale_date < landing_date - 1
GROUP BY 1, 2"""

STORE_NAME_VARIANTS_SQL = f"""WITH {RAW},
k AS (SELECT store, lower(regexp_replace(store, '^\\s+|\\s+$', '', 'g')) AS store_key FROM raw WHERE store IS NOT NULL)
SELECT store_key, list_sort(list_distinct(list(store))) AS variants, count(*) AS rows
FROM k GROUP BY store_key HAVING count(DISTINCT store) > 1"""

REPLAYED_FILE_DETECTION_SQL = f"""WITH {RAW},
files AS (
  SELECT source_file, min(landed_at) AS landed_at, count(*) AS lines,
         list_sort(list(("line_no", "timestamp", store, customer_name, basket_items, total_price,
                          cash_or_card, card_number)::VARCHAR)) AS content
  FROM raw GROUP BY source_file),
grp AS (SELECT *, first_value(source_file) OVER (PARTITION BY content ORDER BY landed_at, source_file) AS original_file
        FROM files)
SELECT source_file, original_file, landed_at, lines FROM grp WHERE source_file <> original_file"""
