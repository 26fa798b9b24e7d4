"""SQL of the glass reports.

SALES_WITHOUT_STOCK runs on Spark over the stored star tables. The others are
reference SQL (DuckDB dialect) over the input tables, which the tests compare
the reports in ``glasses`` with.
"""

from tablewright.plans.bars_sql import _INVENTORY, _LINES, _LOOKUP

SALES_WITHOUT_STOCK = """
WITH daily AS (
  SELECT s.BarID, d.GlassID, CAST(s.datetime AS DATE) AS day, count(*) AS sales
  FROM sales s JOIN drinks_dim d ON s.DrinkID = d.DrinkID
  GROUP BY s.BarID, d.GlassID, CAST(s.datetime AS DATE)
)
SELECT b.BarName, g.GlassName, sum(daily.sales) AS sales, count(*) AS days, max(daily.sales) AS peak_use
FROM daily
JOIN bar_dim b ON daily.BarID = b.BarID
JOIN glasses_dim g ON daily.GlassID = g.GlassID
LEFT ANTI JOIN stock ON daily.BarID = stock.BarID AND daily.GlassID = stock.GlassID
GROUP BY b.BarName, g.GlassName"""

UNSTOCKED_GLASS_SALES = "WITH " + _LINES + "," + _INVENTORY + "," + _LOOKUP + """
SELECT BarName, GlassName, CAST(sum(n) AS BIGINT) AS sales, count(*) AS days, max(n) AS peak_use FROM (
  SELECT p.bar AS BarName, s.GlassName, CAST(p.sale_time AS DATE) AS day, count(*) AS n
  FROM parsed p JOIN stocked s ON p.drink = s.DrinkName
  WHERE p.sale_time IS NOT NULL AND p.bar IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM stock_by_name st WHERE st.bar = p.bar AND st.GlassName = s.GlassName)
  GROUP BY ALL)
GROUP BY ALL"""

PEAK_GLASSES_IN_USE = "WITH " + _LINES + "," + _INVENTORY + "," + _LOOKUP + """,
sold AS (
  SELECT p.bar AS BarName, s.GlassName, st.Stock AS stock, p.sale_time AS t
  FROM parsed p JOIN stocked s ON p.drink = s.DrinkName
  JOIN stock_by_name st ON st.bar = p.bar AND st.GlassName = s.GlassName
  WHERE p.sale_time IS NOT NULL
),
moments AS (
  SELECT BarName, GlassName, stock, t, sum(change) AS change FROM (
    SELECT *, 1 AS change FROM sold UNION ALL
    SELECT BarName, GlassName, stock, t + INTERVAL 60 MINUTE, -1 FROM sold)
  GROUP BY ALL
),
levels AS (
  SELECT *, sum(change) OVER w AS in_use, lead(t) OVER w AS until FROM moments
  WINDOW w AS (PARTITION BY BarName, GlassName ORDER BY t)
)
SELECT BarName, GlassName, stock, CAST(max(in_use) AS BIGINT) AS peak_in_use, CAST(arg_max(t, (in_use, -epoch(t))) AS TIMESTAMP) AS peak_at,
       CAST(coalesce(sum(CASE WHEN in_use > stock THEN epoch(until) - epoch(t) END), 0) AS BIGINT) AS seconds_short
FROM levels GROUP BY ALL"""

INVENTORY_GLASS_TYPOS = """
WITH catalog AS (
  SELECT DISTINCT lower(json_extract_string(drink, '$.strGlass')) AS glass FROM (
    SELECT unnest(CAST(json_extract(body, '$.drinks') AS JSON[])) AS drink FROM drink_lookup WHERE status = 200)
  WHERE json_extract_string(drink, '$.strGlass') IS NOT NULL
),
names AS (
  SELECT glass_type, count(DISTINCT bar) AS bars FROM bar_inventory
  WHERE glass_type NOT IN (SELECT glass FROM catalog) GROUP BY ALL
)
SELECT glass_type, first(glass ORDER BY levenshtein(lower(glass_type), glass), glass) AS closest,
       CAST(min(levenshtein(lower(glass_type), glass)) AS INT) AS distance, bars
FROM names LEFT JOIN catalog ON true GROUP BY glass_type, bars"""

DRINK_NAME_TYPOS = "WITH " + _LINES + """,
catalog AS (
  SELECT DISTINCT unnest(from_json(json_extract(body, '$.drinks'), '[{"strDrink":"VARCHAR"}]')).strDrink AS closest
  FROM drink_lookup WHERE status = 200
),
pairs AS (
  SELECT s.drink, s.sales, c.closest, levenshtein(lower(s.drink), lower(c.closest)) AS distance
  FROM (SELECT drink, count(*) AS sales FROM lines GROUP BY drink) s, catalog c
  WHERE s.drink NOT IN (SELECT closest FROM catalog WHERE closest IS NOT NULL)
)
SELECT drink, closest, CAST(distance AS INTEGER) AS distance, sales FROM pairs WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY drink ORDER BY distance, closest) = 1"""
