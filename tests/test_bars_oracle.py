"""Bar reports against their reference SQL, on the stored tables and on the
copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tablewright.plans import bars, bars_sql
from tests.compare import assert_same

CASES = [
    ("glasses_dim", bars.glasses_dim, bars_sql.GLASSES_DIM),
    ("bar_dim", bars.bar_dim, bars_sql.BAR_DIM),
    ("drinks_dim", bars.drinks_dim, bars_sql.DRINKS_DIM),
    ("prices_fact", bars.prices_fact, bars_sql.PRICES_FACT),
    ("sales_fact", bars.sales_fact, bars_sql.SALES_FACT),
    ("stock_fact", bars.stock_fact, bars_sql.STOCK_FACT),
    ("glass_usage_vs_stock", bars.glass_usage_vs_stock, bars_sql.GLASS_USAGE_VS_STOCK),
    ("glass_overuse_days", bars.glass_overuse_days, bars_sql.GLASS_OVERUSE_DAYS),
    ("glass_peak_demand", bars.glass_peak_demand, bars_sql.GLASS_PEAK_DEMAND),
    ("hourly_glass_demand", bars.hourly_glass_demand, bars_sql.HOURLY_GLASS_DEMAND),
    ("stock_key_violations", bars.stock_key_violations, bars_sql.STOCK_KEY_VIOLATIONS),
    ("star_foreign_key_violations", bars.star_foreign_key_violations, bars_sql.STAR_FOREIGN_KEY_VIOLATIONS),
    ("bar_daily_revenue", bars.bar_daily_revenue, bars_sql.BAR_DAILY_REVENUE),
    ("late_feed_lines", bars.late_feed_lines, bars_sql.LATE_FEED_LINES),
    ("top_drinks_per_bar", bars.top_drinks_per_bar, bars_sql.TOP_DRINKS_PER_BAR),
    ("drink_glass_lookup", bars.drink_glass_lookup, bars_sql.DRINK_GLASS_LOOKUP),
    ("catalog_by_letter", bars.catalog_by_letter, bars_sql.CATALOG_BY_LETTER),
    ("lookup_hit_counts", bars.lookup_hit_counts, bars_sql.LOOKUP_HIT_COUNTS),
    ("unparseable_feed_lines", bars.unparseable_feed_lines, bars_sql.UNPARSEABLE_FEED_LINES),
    ("feed_duplicate_lines", bars.feed_duplicate_lines, bars_sql.FEED_DUPLICATE_LINES),
    ("drink_sales_counts", bars.drink_sales_counts, bars_sql.DRINK_SALES_COUNTS),
    ("drink_price_spread", bars.drink_price_spread, bars_sql.DRINK_PRICE_SPREAD),
    ("glass_restock_plan", bars.glass_restock_plan, bars_sql.GLASS_RESTOCK_PLAN),
    ("drink_price_changes", bars.drink_price_changes, bars_sql.DRINK_PRICE_CHANGES),
    ("bar_hourly_revenue", bars.bar_hourly_revenue, bars_sql.BAR_HOURLY_REVENUE),
    ("drink_last_sold", bars.drink_last_sold, bars_sql.DRINK_LAST_SOLD),
    ("late_line_share", bars.late_line_share, bars_sql.LATE_LINE_SHARE),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_mid, name, query, sql):
    assert_same(query(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)
