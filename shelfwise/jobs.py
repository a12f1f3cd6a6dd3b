"""Every named job as a function of (spark, source_dir).

``source_dir`` is a folder holding the retail tables as
``{source_dir}/{table}.parquet``. Each function returns a DataFrame and
leaves the action (show, write, collect) to the caller, except the jobs
whose purpose is to write (publishing marts, loads), which say so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import (aging, alerts, balance, catalog, catalog_load, contacts, daily, history, ingest, insights,
                             purchasing, quality, sketches, stock, stock_refresh, store_load)
from shelfwise.session import work_dir
from shelfwise.streaming import loads as stream_loads
from shelfwise.streaming import stock as stream_stock
from shelfwise.streaming.common import run_to_end
from shelfwise.sources.tables import Tables


def _t(spark: SparkSession, source_dir: str) -> Tables:
    return Tables(spark, source_dir)


# --- current stock ----------------------------------------------------------

def latest_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest reading per product and warehouse pair, ties to the larger id."""
    return stock.latest_readings(_t(spark, source_dir))


def sales_totals_by_pair(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time units sold and revenue per product and warehouse."""
    return stock.sales_totals_by_pair(_t(spark, source_dir))


def current_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stock mart: latest stock per product and warehouse with sales totals."""
    return stock.current_stock(_t(spark, source_dir))


def low_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """The low-stock mart: current stock at or under 50 units."""
    return stock.low_stock(_t(spark, source_dir))


def stocked_products_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings of known products in known, located warehouses, with names."""
    return stock.stocked_products_listing(_t(spark, source_dir))


def enriched_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reading with product, warehouse and location attributes."""
    return stock.enriched_readings(_t(spark, source_dir))


def warehouses_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct warehouses that ever held each product."""
    return stock.warehouses_per_product(_t(spark, source_dir))


def stocked_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct location names in current stock."""
    return stock.stocked_locations(_t(spark, source_dir))


def current_stock_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """First twenty stock-mart rows in a fixed order, numbered."""
    return stock.current_stock_preview(_t(spark, source_dir))


def low_stock_alert_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alert rows for pairs whose latest quantity is at or under 50."""
    return stock.low_stock_alert_table(_t(spark, source_dir))


def low_stock_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Low-stock rows with every supplier able to restock them."""
    return stock.low_stock_suppliers(_t(spark, source_dir))


# --- marts and dashboard measures -------------------------------------------

def inventory_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """The aging mart: summed reading quantity per product and age band, as of 2024-07-01."""
    return aging.inventory_aging(_t(spark, source_dir))

def daily_inventory_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily mart with its original reading x same-day-sale inflation."""
    return daily.daily_inventory_sales(_t(spark, source_dir))

def daily_inventory_sales_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily stock and sales per warehouse, product and day, each row counted once."""
    return daily.daily_inventory_sales(_t(spark, source_dir), fanout=False)

def same_day_reading_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reading paired with each same-day sale of its product and warehouse."""
    return daily.same_day_reading_sales(_t(spark, source_dir))

def daily_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups where the daily mart's pairing multiplies its measures."""
    return daily.daily_fanout_audit(_t(spark, source_dir))

def stock_valuation_by_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stock per warehouse at cost and selling price."""
    return insights.stock_valuation_by_warehouse(_t(spark, source_dir))

def stock_valuation_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stock per category at cost and selling price."""
    return insights.stock_valuation_by_category(_t(spark, source_dir))

def stock_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stock summed per warehouse location."""
    return insights.stock_by_location(_t(spark, source_dir))

def product_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units on hand, stocked warehouses and availability status per product."""
    return insights.product_availability(_t(spark, source_dir))

def days_of_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of stock left at the last 30 days' sales rate, with a reorder flag."""
    return insights.days_of_cover(_t(spark, source_dir))

def supplier_restock_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each pair to reorder, its suppliers, those with the fewest products first."""
    return insights.supplier_restock_plan(_t(spark, source_dir))


def aging_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity read per product and age band at every month end."""
    return aging.aging_trend(_t(spark, source_dir))


def stock_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units received and units missing per pair that sales do not explain."""
    return balance.stock_reconciliation(_t(spark, source_dir))


def stock_transfer_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfers between warehouses that lift low stock above 50 units."""
    return balance.stock_transfer_plan(_t(spark, source_dir))


def stock_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units on hand per pair and age band, first in, first out."""
    return balance.stock_age(_t(spark, source_dir))


def purchase_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The supplier to reorder each selling pair from, by price and delivery time."""
    return purchasing.purchase_plan(_t(spark, source_dir))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units each product will sell in the four weeks from 2024-05-01."""
    return purchasing.demand_forecast(_t(spark, source_dir))


def catalog_price_shortfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, sales as charged against the catalogue price of their day."""
    return balance.catalog_price_shortfall(_t(spark, source_dir))


def daily_stock_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily mart as numbered lines of text in display order."""
    return daily.daily_stock_report(_t(spark, source_dir))


def reorder_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units to order per reorder-flagged pair, and how many suppliers can supply it."""
    return insights.reorder_suggestions(_t(spark, source_dir))


def abc_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """ABC classes of products by cumulative revenue share."""
    return insights.abc_classification(_t(spark, source_dir))

def product_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fast, medium, slow and non-moving products over the last 30 days."""
    return insights.product_movement(_t(spark, source_dir))

def daily_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue per sale day with the day-on-day change."""
    return insights.daily_sales_trend(_t(spark, source_dir))

def weekly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue per Monday-start week with the change."""
    return insights.weekly_sales_trend(_t(spark, source_dir))

def sale_entry_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of days between sale date and load day."""
    return insights.sale_entry_lag(_t(spark, source_dir))

def top_products_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-selling products by units."""
    return insights.top_products_overall(_t(spark, source_dir))

def top_products_per_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-selling products by units in each warehouse."""
    return insights.top_products_per_warehouse(_t(spark, source_dir))

def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-selling products by units in each category."""
    return insights.top_products_per_category(_t(spark, source_dir))

def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and share per category with a grand-total row."""
    return insights.revenue_by_category(_t(spark, source_dir))

def revenue_by_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and share per warehouse with a grand-total row."""
    return insights.revenue_by_warehouse(_t(spark, source_dir))

def warehouse_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, revenue, stock, low-stock pairs and revenue rank per warehouse."""
    return insights.warehouse_performance(_t(spark, source_dir))

def product_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, units, revenue, cost of goods and margin per product."""
    return insights.product_sales_summary(_t(spark, source_dir))

def supplier_dependency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products per supplier and how many have no other supplier."""
    return insights.supplier_dependency(_t(spark, source_dir))


# --- data quality, history and approximate statistics ----------------------

def sales_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales breaking the sales table's rules, with every reason."""
    return quality.sales_rule_violations(_t(spark, source_dir))

def revenue_recompute_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales whose stored revenue differs from units x unit price."""
    return quality.revenue_recompute_check(_t(spark, source_dir))

def sales_pricing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale priced from the catalogue, falling back only for unknown products."""
    return quality.sales_pricing(_t(spark, source_dir))

def deduplicated_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales table with each sale_id stored once."""
    return quality.deduplicated_sales(_t(spark, source_dir))

def duplicate_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact ids stored more than once, with copy counts and agreement."""
    return quality.duplicate_fact_rows(_t(spark, source_dir))

def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-key values pointing at no parent row."""
    return quality.orphan_references(_t(spark, source_dir))

def unattached_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales the stock mart cannot show, per product and warehouse."""
    return quality.unattached_sales(_t(spark, source_dir))

def stock_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest reading per pair at or before 2024-04-01 00:00 UTC."""
    return history.stock_as_of(_t(spark, source_dir))

def daily_closing_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """End-of-day stock per pair for every day with a reading."""
    return history.daily_closing_stock(_t(spark, source_dir))

def reading_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change between consecutive readings of each pair."""
    return history.reading_changes(_t(spark, source_dir))

def stockout_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pair: days read and days whose closing stock was zero or below."""
    return history.stockout_days(_t(spark, source_dir))


def stock_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory turnover per product and month: units sold over average stock."""
    return history.stock_turnover(_t(spark, source_dir))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings loaded after a newer reading had arrived."""
    return history.late_arrivals(_t(spark, source_dir))

def latest_reading_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs whose newest timestamp is shared, and the reading chosen."""
    return history.latest_reading_ties(_t(spark, source_dir))

def approx_warehouses_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct warehouses per product."""
    return sketches.approx_warehouses_per_product(_t(spark, source_dir))

def units_sold_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of units per sale per product."""
    return sketches.units_sold_quantiles(_t(spark, source_dir))

def approx_top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with at least 1% of all sale rows."""
    return sketches.approx_top_sellers(_t(spark, source_dir))

def supplier_link_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of products and suppliers tied by supply links."""
    return sketches.supplier_link_components(_t(spark, source_dir))


# --- catalog ----------------------------------------------------------------

def catalog_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """One raw record per element of each successful catalog response."""
    return catalog.catalog_records(_t(spark, source_dir))

def catalog_records_with_fallback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per response, its records and count, or fixed fallback records."""
    return catalog.catalog_records_with_fallback(_t(spark, source_dir))

def normalize_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog records as product rows: name, SKU, category, price and cost."""
    return catalog.normalize_catalog(_t(spark, source_dir))

def catalog_record_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog records that cannot become products, with every reason."""
    return catalog.catalog_record_violations(_t(spark, source_dir))

def catalog_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product names that would map to more than one SKU."""
    return catalog.catalog_name_conflicts(_t(spark, source_dir))

def catalog_price_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per SKU, catalog price movement against the stored price."""
    return catalog.catalog_price_drift(_t(spark, source_dir))


# --- contacts and alerts ----------------------------------------------------

def manager_signup_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admit sign-ups unless their e-mail or phone is taken for that role."""
    return contacts.manager_signup_admission(_t(spark, source_dir))

def alert_recipient_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve alert requests to manager name and e-mail."""
    return contacts.alert_recipient_lookup(_t(spark, source_dir))

def contact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """E-mail addresses registered more than once among managers."""
    return contacts.contact_duplicates(_t(spark, source_dir))

def manager_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sign-ups breaking the contact table's required-field rules."""
    return contacts.manager_rule_violations(_t(spark, source_dir))

def low_stock_json_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Low-stock items with a JSON record each, for the alert feed."""
    return alerts.low_stock_json_feed(_t(spark, source_dir))

def low_stock_email_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One low-stock e-mail per qualifying inventory-manager request."""
    return alerts.low_stock_email_digest(_t(spark, source_dir))


# --- loads and publishing -----------------------------------------------------

def catalog_product_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products an insert-if-absent catalog load adds: first SKU wins,
    conflicting responses rejected, ids after the highest stored one."""
    return catalog_load.catalog_product_load(_t(spark, source_dir))


def catalog_rejected_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog responses the load rejects, with the conflicting product names."""
    return catalog_load.catalog_rejected_responses(_t(spark, source_dir))


def unqualified_alert_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alert requests that get no digest, and why."""
    return alerts.unqualified_requests(_t(spark, source_dir))


def batch_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per minute load of readings and sales: counts, failed rules, accepted."""
    return ingest.batch_ingest(_t(spark, source_dir))


def store_load_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all waiting whole loads (in a new folder under the session's
    checkpoint folder); per load its status, reasons and rows added."""
    t = _t(spark, source_dir)
    return store_load.store_loads(t.store_loads, t, work_dir(spark, "loads"))


def store_load_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings and sales that whole loads added, joined back to their stored parents."""
    t, root = _t(spark, source_dir), work_dir(spark, "loads")
    store_load.store_loads(t.store_loads, t, root)
    return store_load.loaded_facts(t, root)


def stock_mart_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all waiting loads, refresh the stock mart, and report the pairs they touched."""
    t = _t(spark, source_dir)
    return stock_refresh.store_and_refresh(t.store_loads, t, work_dir(spark, "loads"))


def partitioned_table_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales table read in eight parallel id slices."""
    return ingest.partitioned_table_read(_t(spark, source_dir))


def publish_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute and replace the four marts (written to a new folder under the
    session's checkpoint folder); returns each mart's written row count."""
    return ingest.publish_marts(_t(spark, source_dir), work_dir(spark, "marts"))


# --- streams (run over everything available now, then read what was published) ---

def stream_current_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest reading per pair, kept up to date as readings stream in."""
    out = work_dir(spark, "stream-current-stock")
    run_to_end(stream_stock.start_current_stock(spark, source_dir, f"{out}/published", f"{out}/checkpoint"))
    return stream_stock.published_current_stock(spark, f"{out}/published")


def stream_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running all-time units and revenue per pair, each sale counted once."""
    out = work_dir(spark, "stream-sales-totals")
    run_to_end(stream_stock.start_sales_totals(spark, source_dir, f"{out}/published", f"{out}/checkpoint"))
    return stream_stock.published_sales_totals(spark, f"{out}/published")


def stream_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue per sale date, kept open for late sales."""
    out = work_dir(spark, "stream-daily-sales")
    run_to_end(stream_stock.start_daily_sales(spark, source_dir, f"{out}/published", f"{out}/checkpoint"))
    return stream_stock.published_daily_sales(spark, f"{out}/published")


def stream_low_stock_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert per arriving reading that becomes its pair's newest at or under 50."""
    out = work_dir(spark, "stream-low-stock-alerts")
    run_to_end(stream_stock.start_low_stock_alerts(_t(spark, source_dir), source_dir, f"{out}/published",
                                                   f"{out}/checkpoint"))
    return stream_stock.published_alerts(spark, f"{out}/published")


def stream_catalog_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """New catalog products loaded continuously as responses land."""
    out = work_dir(spark, "stream-catalog-load")
    run_to_end(stream_loads.start_catalog_load(_t(spark, source_dir), source_dir, f"{out}/published",
                                               f"{out}/checkpoint", f"{out}/rejected"))
    return stream_loads.published_catalog_products(spark, f"{out}/published")


def stream_batch_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minute loads validated and loaded as they land; the verdict per load."""
    out = work_dir(spark, "stream-batch-ingest")
    t = _t(spark, source_dir)
    run_to_end(stream_loads.start_fact_loads(t, source_dir, f"{out}/tables", f"{out}/checkpoint",
                                             trigger={"availableNow": True}))
    stream_loads.finish_fact_loads(t, f"{out}/tables")
    return stream_loads.published_load_summary(spark, f"{out}/tables")
