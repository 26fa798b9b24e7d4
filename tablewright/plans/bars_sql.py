"""Reference SQL (DuckDB dialect) for the bar reports.

Each constant states what the matching query in ``bars`` returns, over views
named after the input tables. The tests run both and compare the results.
"""

# One row per feed line (bar, row_index): the copy that arrived first among those
# whose time is in a known layout, or else the first of all. Price lists fill a
# missing price from the line's other copies (lines), sales don't (parsed).
_LINES = r"""
copies AS (
  SELECT *, CASE
    WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(datetime, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%m/%d/%Y %H:%M:%S')
    WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%dT%H:%M:%S')
  END AS sale_time
  FROM bar_transactions
),
parsed AS (
  SELECT * EXCLUDE received_at, first_arrival AS received_at FROM (
    SELECT *, min(received_at) OVER line AS first_arrival,
           first_value(price IGNORE NULLS) OVER (line ORDER BY sale_time IS NULL, received_at
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS known_price
    FROM copies WINDOW line AS (PARTITION BY bar, row_index)
    QUALIFY row_number() OVER (line ORDER BY sale_time IS NULL, received_at) = 1)
),
lines AS (SELECT * REPLACE (known_price AS price) FROM parsed)"""

# Corrected inventory, numeric stock per pair and the stocked drink glasses.
_INVENTORY = r"""
inv AS (
  SELECT CASE WHEN glass_type = 'coper mug' THEN 'copper mug' ELSE glass_type END AS glass_type, stock, bar
  FROM bar_inventory
),
glasses AS (
  SELECT row_number() OVER (ORDER BY GlassName) - 1 AS GlassID, GlassName
  FROM (SELECT DISTINCT glass_type AS GlassName FROM inv)
),
stock_by_name AS (
  SELECT bar, GlassName, Stock FROM (
    SELECT bar, glass_type AS GlassName, count(*) AS n,
           max(TRY_CAST(regexp_extract(stock, '^\s*(\d+)', 1) AS BIGINT)) AS Stock
    FROM inv GROUP BY ALL)
  WHERE n = 1 AND Stock IS NOT NULL
)"""

_LOOKUP = r"""
resp AS (
  SELECT search_term, arg_max_null(body, fetched_at) AS body
  FROM drink_lookup WHERE search_kind = 's' AND status = 200 GROUP BY search_term
),
feed_drinks AS (SELECT DISTINCT drink AS DrinkName FROM bar_transactions WHERE drink IS NOT NULL),
drink_glass AS (
  SELECT d.DrinkName, r.search_term IS NOT NULL AS has_response,
         CASE WHEN r.search_term IS NOT NULL THEN coalesce(json_array_length(json_extract(r.body, '$.drinks')), 0) END AS hits,
         json_extract_string(r.body, '$.drinks[0].strDrink') AS first_drink,
         json_extract_string(r.body, '$.drinks[0].strGlass') AS first_glass,
         lower(json_extract_string(r.body, '$.drinks[0].strGlass')) AS glass
  FROM feed_drinks d LEFT JOIN resp r ON r.search_term = d.DrinkName
),
stocked AS (
  SELECT dg.DrinkName, g.GlassName, g.GlassID FROM drink_glass dg JOIN glasses g ON dg.glass = g.GlassName
),
drink_ids AS (SELECT row_number() OVER (ORDER BY DrinkName) - 1 AS DrinkID, DrinkName FROM feed_drinks),
bar_ids AS (
  SELECT row_number() OVER (ORDER BY BarName) AS BarID, BarName FROM (
    SELECT bar AS BarName FROM bar_inventory UNION SELECT bar FROM bar_transactions)
  WHERE BarName IS NOT NULL
)"""

GLASSES_DIM = "WITH " + _INVENTORY + "\nSELECT GlassID, GlassName FROM glasses"

BAR_DIM = "WITH " + _INVENTORY + "," + _LOOKUP + "\nSELECT BarID, BarName FROM bar_ids"

DRINKS_DIM = "WITH " + _INVENTORY + "," + _LOOKUP + """
SELECT i.DrinkID, i.DrinkName, s.GlassID FROM drink_ids i JOIN stocked s USING (DrinkName)"""

PRICES_FACT = "WITH " + _LINES + "," + _INVENTORY + "," + _LOOKUP + """
SELECT i.DrinkID, b.BarID, p.Price FROM (
  SELECT bar, drink, arg_min(price, row_index) AS Price FROM lines WHERE price IS NOT NULL GROUP BY ALL) p
JOIN bar_ids b ON b.BarName = p.bar JOIN drink_ids i ON i.DrinkName = p.drink"""

SALES_FACT = "WITH " + _LINES + "," + _INVENTORY + "," + _LOOKUP + """
SELECT p.sale_time AS datetime, b.BarID, i.DrinkID
FROM parsed p JOIN bar_ids b ON b.BarName = p.bar JOIN drink_ids i ON i.DrinkName = p.drink
WHERE p.sale_time IS NOT NULL"""

STOCK_FACT = "WITH " + _INVENTORY + "," + _LOOKUP + """
SELECT b.BarID, g.GlassID, s.Stock FROM stock_by_name s
JOIN bar_ids b ON b.BarName = s.bar JOIN glasses g ON g.GlassName = s.GlassName"""

GLASS_USAGE_VS_STOCK = "WITH " + _LINES + "," + _INVENTORY + "," + _LOOKUP + """
SELECT CAST(p.sale_time AS DATE) AS date, p.bar AS BarName, s.GlassName,
       max(st.Stock) AS maxStock, count(*) AS glassCount
FROM parsed p JOIN stocked s ON p.drink = s.DrinkName
JOIN stock_by_name st ON st.bar = p.bar AND st.GlassName = s.GlassName
WHERE p.sale_time IS NOT NULL
GROUP BY ALL"""

GLASS_OVERUSE_DAYS = "SELECT * FROM (" + GLASS_USAGE_VS_STOCK + ") WHERE glassCount > maxStock"

GLASS_PEAK_DEMAND = """
SELECT BarName, GlassName, max(maxStock) AS stock, max(glassCount) AS peak_use,
       greatest(max(glassCount) - max(maxStock), 0) AS shortfall,
       CAST(count_if(glassCount > maxStock) AS BIGINT) AS days_over, count(*) AS days_used
FROM (""" + GLASS_USAGE_VS_STOCK + ") GROUP BY ALL"

HOURLY_GLASS_DEMAND = "WITH " + _LINES + "," + _INVENTORY + "," + _LOOKUP + """
SELECT p.bar AS BarName, s.GlassName, CAST(hour(p.sale_time) AS INTEGER) AS hour, count(*) AS glassCount
FROM parsed p JOIN stocked s ON p.drink = s.DrinkName
WHERE p.sale_time IS NOT NULL
GROUP BY ALL"""

STOCK_KEY_VIOLATIONS = "WITH " + _INVENTORY + """,
per_pair AS (
  SELECT bar, glass_type, count(*) AS n,
         count(*) FILTER (WHERE TRY_CAST(regexp_extract(stock, '^\\s*(\\d+)', 1) AS BIGINT) IS NULL) AS bad
  FROM inv GROUP BY ALL
)
SELECT bar, glass_type, 'repeated key' AS problem, n AS rows FROM per_pair WHERE n > 1
UNION ALL
SELECT bar, glass_type, 'null stock' AS problem, bad AS rows FROM per_pair WHERE bad > 0"""

STAR_FOREIGN_KEY_VIOLATIONS = "WITH " + _LINES + "," + _INVENTORY + "," + _LOOKUP + """,
missing AS (
  SELECT dg.DrinkName,
         CASE WHEN coalesce(dg.hits, 0) = 0 THEN 'no lookup hit' ELSE 'glass not stocked' END AS reason,
         CASE WHEN coalesce(dg.hits, 0) > 0 THEN dg.glass END AS glass
  FROM drink_glass dg WHERE dg.DrinkName NOT IN (SELECT DrinkName FROM stocked)
),
facts AS (
  SELECT 'sales' AS fact, drink AS DrinkName, count(*) AS rows FROM parsed WHERE sale_time IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'prices' AS fact, drink, count(*) FROM (
    SELECT DISTINCT bar, drink FROM lines WHERE price IS NOT NULL) GROUP BY ALL
)
SELECT f.fact, i.DrinkID, f.DrinkName, m.reason, m.glass, f.rows
FROM facts f JOIN missing m USING (DrinkName) JOIN drink_ids i USING (DrinkName)"""

BAR_DAILY_REVENUE = "WITH " + _LINES + """
SELECT bar, CAST(sale_time AS DATE) AS date, count(*) AS sales, sum(price) AS revenue,
       CAST(count_if(price IS NULL) AS BIGINT) AS unpriced
FROM parsed WHERE sale_time IS NOT NULL GROUP BY ALL"""

LATE_FEED_LINES = "WITH " + _LINES + """
SELECT bar, row_index, sale_time, received_at AS first_received_at,
       CAST(floor(date_diff('microsecond', sale_time, received_at) / 1000000) AS BIGINT) AS delay_seconds
FROM parsed
WHERE sale_time IS NOT NULL AND date_diff('microsecond', sale_time, received_at) > 86400000000"""

DRINK_SALES_COUNTS = "WITH " + _LINES + """
SELECT bar, drink, count(*) AS sales FROM lines GROUP BY ALL"""

TOP_DRINKS_PER_BAR = """
SELECT bar, CAST(rank AS INTEGER) AS rank, drink, sales FROM (
  SELECT *, row_number() OVER (PARTITION BY bar ORDER BY sales DESC, drink) AS rank FROM (""" + DRINK_SALES_COUNTS + """))
WHERE rank <= 5"""

DRINK_GLASS_LOOKUP = "WITH " + _INVENTORY + "," + _LOOKUP + """
SELECT DrinkName AS drink, hits, first_drink AS first_hit, first_glass AS glass FROM drink_glass"""

CATALOG_BY_LETTER = """
WITH latest AS (
  SELECT search_term, arg_max_null(body, fetched_at) AS body
  FROM drink_lookup WHERE search_kind = 'f' AND status = 200 GROUP BY search_term
),
items AS (
  SELECT search_term, unnest(from_json(json_extract(body, '$.drinks'),
         '[{"idDrink":"VARCHAR","strDrink":"VARCHAR","strGlass":"VARCHAR"}]')) AS d FROM latest
)
SELECT search_term AS letter, d.idDrink AS idDrink, d.strDrink AS strDrink, d.strGlass AS strGlass FROM items"""

LOOKUP_HIT_COUNTS = """
WITH latest AS (
  SELECT search_term, arg_max_null(body, fetched_at) AS body
  FROM drink_lookup WHERE search_kind = 's' AND status = 200 GROUP BY search_term
),
attempts AS (SELECT search_term, count(*) AS attempts FROM drink_lookup WHERE search_kind = 's' GROUP BY ALL)
SELECT l.search_term,
       coalesce(json_array_length(json_extract(l.body, '$.drinks')), 0) AS hits,
       json_extract_string(l.body, '$.drinks[0].strDrink') AS first_hit,
       coalesce(lower(json_extract_string(l.body, '$.drinks[0].strDrink')) = lower(l.search_term), false) AS exact_first,
       a.attempts
FROM latest l JOIN attempts a USING (search_term)"""

UNPARSEABLE_FEED_LINES = "WITH " + _LINES + """
SELECT bar, row_index, datetime, drink FROM parsed WHERE sale_time IS NULL"""

FEED_DUPLICATE_LINES = """
SELECT bar, row_index, count(*) AS copies, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM bar_transactions GROUP BY ALL HAVING count(*) > 1"""

DRINK_PRICE_SPREAD = "WITH " + _LINES + """
SELECT bar, drink, arg_min(price, row_index) AS first_price, min(price) AS min_price, max(price) AS max_price,
       count(*) AS priced_lines
FROM lines WHERE price IS NOT NULL GROUP BY ALL"""

# The incremental sales table after the whole feed has streamed in.
SALES_INCREMENTAL_LOAD = "WITH " + _LINES + """
SELECT bar, row_index, sale_time AS datetime, drink, price FROM parsed WHERE sale_time IS NOT NULL"""

GLASS_RESTOCK_PLAN = """
WITH usage AS (""" + GLASS_USAGE_VS_STOCK + """),
recent AS (SELECT * FROM usage WHERE date > (SELECT max(date) FROM usage) - INTERVAL 28 DAY)
SELECT BarName, GlassName, max(maxStock) AS stock, max(glassCount) AS recent_peak, count(*) AS days_used,
       CAST(greatest(max(glassCount) - max(maxStock), 0) AS BIGINT) AS to_buy
FROM recent GROUP BY ALL"""


DRINK_PRICE_CHANGES = "WITH " + _LINES + """,
priced AS (
  SELECT bar, drink, row_index, sale_time, price,
         lag(price) OVER (PARTITION BY bar, drink ORDER BY row_index) AS previous_price
  FROM lines WHERE price IS NOT NULL
)
SELECT bar, drink, row_index, sale_time, previous_price, price FROM priced
WHERE previous_price IS NOT NULL AND price <> previous_price"""


BAR_HOURLY_REVENUE = "WITH " + _LINES + """
SELECT bar, CAST(hour(sale_time) AS INTEGER) AS hour, count(*) AS sales, sum(price) AS revenue,
       CAST(count_if(price IS NULL) AS BIGINT) AS unpriced
FROM parsed WHERE sale_time IS NOT NULL GROUP BY ALL"""


LATE_LINE_SHARE = "WITH " + _LINES + """
SELECT bar, CAST(date_trunc('week', sale_time) AS DATE) AS week_start, count(*) AS lines,
       CAST(count_if(date_diff('microsecond', sale_time, received_at) > 86400000000) AS BIGINT) AS late_lines,
       CAST(count_if(date_diff('microsecond', sale_time, received_at) > 86400000000) AS DOUBLE) / count(*) AS late_share
FROM parsed WHERE sale_time IS NOT NULL GROUP BY ALL"""

DRINK_LAST_SOLD = "WITH " + _LINES + """
SELECT drink, max(sale_time) AS last_sold, max(price) AS highest_price FROM parsed WHERE sale_time IS NOT NULL GROUP BY drink"""
