"""Whole loads stored one after the other, as a plain loop: the model that the set-based load must equal."""

from decimal import Decimal

LIMIT = Decimal("99999999.99")


def lowest_ids(rows, id_col, name_col):
    out = {}
    for row in sorted(rows, key=lambda r: -r[id_col]):
        if row[name_col] is not None:
            out[row[name_col]] = row
    return out


def outcomes(tables, loads):
    """Tuples of load_id, status, reasons and rows added per table."""
    places = lowest_ids(tables["warehouse_locations"], "location_id", "location_name")
    depots = lowest_ids(tables["warehouse"], "warehouse_id", "warehouse_name")
    makers = lowest_ids(tables["suppliers"], "supplier_id", "supplier_name")
    goods = lowest_ids(tables["products"], "product_id", "sku")
    titles = {p["product_name"] for p in tables["products"]} - {None}
    skus, names = {p["product_id"]: p["sku"] for p in tables["products"]}, {
        s["supplier_id"]: s["supplier_name"] for s in tables["suppliers"]}
    links = {(skus.get(k["product_id"]), names.get(k["supplier_id"])) for k in tables["product_suppliers"]}
    return [_store(load, places, depots, makers, goods, titles, links)
            for load in sorted(loads, key=lambda r: (r["loaded_at"], r["load_id"]))]


def _store(load, places, depots, makers, goods, titles, links):
    lists = {c: [x for x in load[c] or [] if x is not None]
             for c in ("locations", "warehouses", "suppliers", "products", "links", "readings", "sales")}
    if not lists["products"]:
        return (load["load_id"], "empty", [], *[0] * 7)
    reasons = set()
    for column, field, stored, reason in (("warehouses", "warehouse_name", depots, "repeated_warehouse"),
                                          ("suppliers", "supplier_name", makers, "repeated_supplier")):
        brought = [x[field] for x in lists[column] if x[field] is not None]
        if len(set(brought)) < len(brought) or set(brought) & set(stored):
            reasons.add(reason)
    new = {}
    for i, product in enumerate(lists["products"]):
        if product["sku"] not in goods:
            new.setdefault(product["sku"] or i, product)
    brought = [p["product_name"] for p in new.values() if p["product_name"] is not None]
    if len(set(brought)) < len(brought) or set(brought) & titles:
        reasons.add("name_conflict")
    known = {"sku": {**new, **goods}, "location_name": {*places, *lists["locations"]},
             "warehouse_name": {*depots, *(w["warehouse_name"] for w in lists["warehouses"])},
             "supplier_name": {*makers, *(s["supplier_name"] for s in lists["suppliers"])}}
    for column, fields in (("warehouses", ["location_name"]), ("links", ["sku", "supplier_name"]),
                           ("readings", ["sku", "warehouse_name"]), ("sales", ["sku", "warehouse_name"])):
        for x in lists[column]:
            for field in fields:
                if (x[field] is None and column == "links") or (x[field] is not None and x[field] not in known[field]):
                    reasons.add("unknown_parent")
    for sale in lists["sales"]:
        price = (known["sku"].get(sale["sku"]) or {"selling_price": None})["selling_price"] if sale["sku"] else None
        units = sale["units_sold"]
        if sale["sale_date"] is None:
            reasons.add("null_sale_date")
        if units is not None and units < 0:
            reasons.add("negative_units")
        if units is not None and price is not None and price < 0:
            reasons.add("negative_price")
        if units is not None and price is not None and abs(units * price) > LIMIT:
            reasons.add("revenue_overflow")
    if reasons:
        return (load["load_id"], "refused", sorted(reasons), *[0] * 7)
    added = len(set(lists["locations"]) - set(places))
    places.update(dict.fromkeys(lists["locations"]))
    depots.update({w["warehouse_name"]: w for w in lists["warehouses"] if w["warehouse_name"] is not None})
    makers.update({s["supplier_name"]: s for s in lists["suppliers"] if s["supplier_name"] is not None})
    goods.update({sku: p for sku, p in new.items() if isinstance(sku, str)})
    titles.update(brought)
    fresh = {(k["sku"], k["supplier_name"]) for k in lists["links"]} - links
    links |= fresh
    return (load["load_id"], "loaded", [], added, len(lists["warehouses"]), len(lists["suppliers"]), len(new), len(fresh),
            len(lists["readings"]), len(lists["sales"]))
