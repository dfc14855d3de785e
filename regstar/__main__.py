"""Command line: build the whole pipeline from a data folder and publish the gold tables.

    python -m regstar --data /lake/raw --out /lake/build [--master local[8]]

Writes stage, quarantine, masters, silver, dimensions, fact, marts and both test
reports under ``--out``, publishes the shared gold tables under ``--out/published``
and prints the cleanse summary, failing tests and the publication manifest.
"""

from __future__ import annotations

import argparse

from regstar.plans import publish
from regstar.plans.build import BatchBuild
from regstar.session import build_session


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="regstar")
    ap.add_argument("--data", required=True, help="folder with the bronze Parquet tables")
    ap.add_argument("--out", required=True, help="folder for the built tables")
    ap.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = ap.parse_args(argv)
    spark = build_session(args.master, "regstar-build")
    build = BatchBuild(spark, args.data, args.out)
    build.build_stage().show(truncate=False)
    build.build_silver().where("status != 'PASS'").show(truncate=False)
    build.build_gold().where("status != 'PASS'").show(truncate=False)
    shared = {"fact_registrations": build.read("fact"), "dim_vehicle": build.read("dim_vehicle"),
              "dim_geography": build.read("dim_geography"), "dim_date": build.read("dim_date"),
              "agg_yoy_growth": build.read("agg_yoy_growth"),
              "agg_regional_adoption": build.read("agg_regional_adoption"),
              "agg_market_share": build.read("agg_market_share")}
    publish.publish_tables(shared, f"{args.out.rstrip('/')}/published").show(truncate=False)


if __name__ == "__main__":
    main()
