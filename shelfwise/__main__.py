"""Command line: list the jobs, or run one over a folder of retail tables.

    python -m shelfwise list
    python -m shelfwise run current_stock --source /data/retail --output /data/marts/current_stock
    python -m shelfwise run abc_classification --source /data/retail --show 20
    python -m shelfwise load products --source /data/landed --target /data/retail
    python -m shelfwise stream current_stock --landing /data/landing --target /data/out \
        --checkpoint /data/checkpoints/current_stock --reference /data/retail
"""

from __future__ import annotations

import argparse
import inspect

from shelfwise import jobs
from shelfwise.plans import catalog_load, contacts, ingest, stock_refresh
from shelfwise.session import build_session, checkpoint_dir
from shelfwise.sources.tables import Tables
from shelfwise.streaming import loads as stream_loads
from shelfwise.streaming import stock as stream_stock

STREAMS = ("current_stock", "sales_totals", "daily_sales", "low_stock_alerts", "catalog_load", "fact_loads")


def _jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def _load_facts(spark, source: str, target: str) -> None:
    """Minute loads of readings and sales; those that break a rule go to quarantine."""
    ingest.apply_loads(Tables(spark, source), target)


def _load_products(spark, source: str, target: str) -> None:
    """New products of the landed catalog responses; rejected responses are written beside them."""
    checkpoint_dir(spark)
    stored = Tables(spark, target).with_tables(catalog_responses=Tables(spark, source).catalog_responses)
    catalog_load.load_catalog_products(stored, f"{target}/products", rejected_target=f"{target}/rejected_responses")


def _load_managers(spark, source: str, target: str) -> None:
    """Managers whose sign-ups are admitted."""
    checkpoint_dir(spark)
    stored = Tables(spark, target).with_tables(manager_signups=Tables(spark, source).manager_signups)
    contacts.append_admitted_managers(stored, f"{target}/managers")


def _load_whole(spark, source: str, target: str) -> None:
    """Whole minute loads, stored beside the target's tables, and the stock mart that follows them."""
    stock_refresh.store_and_refresh(Tables(spark, source).store_loads, Tables(spark, target), f"{target}/loads")


LOADS = {"whole": _load_whole, "facts": _load_facts, "products": _load_products, "managers": _load_managers}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder holding {table}.parquet")
    run.add_argument("--output", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    load = sub.add_parser("load", help="append what landed to the stored tables; a rerun adds nothing")
    load.add_argument("job", choices=LOADS)
    load.add_argument("--source", required=True, help="folder of the landed tables")
    load.add_argument("--target", required=True, help="folder of the stored tables")
    load.add_argument("--master", help="Spark master, e.g. local[8]")
    stream = sub.add_parser("stream", help="run a streaming job until stopped")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--landing", required=True, help="folder where new Parquet files land")
    stream.add_argument("--target", required=True, help="folder of the published output")
    stream.add_argument("--checkpoint", required=True, help="stream checkpoint folder (shared storage)")
    stream.add_argument("--reference", help="folder of the stored retail tables (products, warehouses, ...)")
    stream.add_argument("--every", default="1 minute", help="trigger interval")
    stream.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    table = _jobs()
    if args.command == "list":
        for name, fn in sorted(table.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session(master=args.master)
    if args.command == "stream":
        _stream(spark, args)
        return
    if args.command == "load":
        LOADS[args.job](spark, args.source.rstrip("/"), args.target.rstrip("/"))
        return
    df = table[args.job](spark, args.source)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.output and not args.show:
        df.write.format("noop").mode("overwrite").save()


def _stream(spark, args) -> None:
    trigger = {"processingTime": args.every}
    t = Tables(spark, args.reference or args.landing)
    starters = {
        "current_stock": lambda: stream_stock.start_current_stock(spark, args.landing, args.target, args.checkpoint,
                                                                  trigger=trigger),
        "sales_totals": lambda: stream_stock.start_sales_totals(spark, args.landing, args.target, args.checkpoint,
                                                                trigger=trigger),
        "daily_sales": lambda: stream_stock.start_daily_sales(spark, args.landing, args.target, args.checkpoint,
                                                              trigger=trigger),
        "low_stock_alerts": lambda: stream_stock.start_low_stock_alerts(t, args.landing, args.target,
                                                                        args.checkpoint, trigger=trigger),
        "catalog_load": lambda: stream_loads.start_catalog_load(t, args.landing, args.target, args.checkpoint,
                                                                trigger=trigger),
        "fact_loads": lambda: stream_loads.start_fact_loads(t, args.landing, args.target, args.checkpoint,
                                                            trigger=trigger),
    }
    starters[args.job]().awaitTermination()


if __name__ == "__main__":
    main()
