"""Declared schemas of the retail tables.

Every table is read with its schema declared here, never inferred, so a
changed upstream file fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampType()
_D = T.DateType()
MONEY = T.DecimalType(10, 2)


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


WAREHOUSE_LOCATIONS = _schema(
    ("location_id", _L), ("location_name", _S), ("created_at", _TS))

WAREHOUSE = _schema(
    ("warehouse_id", _L), ("warehouse_name", _S), ("warehouse_address", _S),
    ("location_id", _L), ("created_at", _TS))

SUPPLIERS = _schema(
    ("supplier_id", _L), ("supplier_name", _S), ("supplier_address", _S), ("created_at", _TS))

PRODUCTS = _schema(
    ("product_id", _L), ("product_name", _S), ("sku", _S), ("category", _S),
    ("cost_price", MONEY), ("selling_price", MONEY), ("unit", _S), ("lead_time", _I),
    ("created_at", _TS))

PRODUCT_SUPPLIERS = _schema(
    ("product_id", _L), ("supplier_id", _L), ("created_at", _TS))

INVENTORY = _schema(
    ("inventory_id", _L), ("product_id", _L), ("warehouse_id", _L), ("quantity", _I),
    ("created_at", _TS))

PRODUCT_SALES = _schema(
    ("sale_id", _L), ("product_id", _L), ("warehouse_id", _L), ("sale_date", _D),
    ("units_sold", _I), ("created_at", _TS), ("unit_price", MONEY), ("total_revenue", MONEY))

CATALOG_RESPONSES = _schema(
    ("response_id", _L), ("fetched_at", _TS), ("http_status", _I), ("body", _S))

_CONTACT = (("name", _S), ("email", _S), ("phone", _S), ("store_name", _S),
            ("department", _S), ("address", _S), ("location", _S))

MANAGERS = _schema(("manager_id", _L), ("role", _S), *_CONTACT)

MANAGER_SIGNUPS = _schema(("signup_id", _L), ("submitted_at", _TS), ("role", _S), *_CONTACT)

ALERT_REQUESTS = _schema(
    ("request_id", _L), ("manager_id", _L), ("role", _S), ("requested_at", _TS))

def _rows_of(*fields):
    return T.ArrayType(_schema(*fields))


STORE_LOADS = _schema(
    ("load_id", _L), ("loaded_at", _TS), ("locations", T.ArrayType(_S)),
    ("warehouses", _rows_of(("warehouse_name", _S), ("warehouse_address", _S), ("location_name", _S))),
    ("suppliers", _rows_of(("supplier_name", _S), ("supplier_address", _S))),
    ("products", _rows_of(("sku", _S), ("product_name", _S), ("category", _S), ("cost_price", MONEY),
                          ("selling_price", MONEY), ("unit", _S), ("lead_time", _I))),
    ("links", _rows_of(("sku", _S), ("supplier_name", _S))),
    ("readings", _rows_of(("sku", _S), ("warehouse_name", _S), ("quantity", _I))),
    ("sales", _rows_of(("sku", _S), ("warehouse_name", _S), ("sale_date", _D), ("units_sold", _I))))

SUPPLIER_OFFERS = _schema(
    ("offer_id", _L), ("product_id", _L), ("supplier_id", _L), ("offered_at", _TS), ("unit_cost", MONEY),
    ("lead_time", _I))

TABLES = {
    "warehouse_locations": WAREHOUSE_LOCATIONS,
    "warehouse": WAREHOUSE,
    "suppliers": SUPPLIERS,
    "products": PRODUCTS,
    "product_suppliers": PRODUCT_SUPPLIERS,
    "inventory": INVENTORY,
    "product_sales": PRODUCT_SALES,
    "catalog_responses": CATALOG_RESPONSES,
    "managers": MANAGERS,
    "manager_signups": MANAGER_SIGNUPS,
    "alert_requests": ALERT_REQUESTS,
    "store_loads": STORE_LOADS,
    "supplier_offers": SUPPLIER_OFFERS,
}

# Identifier of a stored row in each fact table; rows repeating it are copies.
FACT_IDS = {"inventory": "inventory_id", "product_sales": "sale_id"}
