"""Command line: the daily reload, and dashboard reports over the stored star schema.

    python -m mercadata refresh --source /data/export --lake /lake [--start-at silver]
    python -m mercadata train --lake /lake
    python -m mercadata report sla_by_region --lake /lake --out /reports/sla_by_region

A scheduler runs ``refresh`` daily, which scores with the saved delay model; ``train`` replaces it. ``report`` writes one question's answer as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from mercadata.plans import analytics
from mercadata.plans.delay_model import ModelVersions, critical_orders
from mercadata.plans.gold import StoredGold
from mercadata.plans.refresh import STEPS, refresh_all
from mercadata.session import build_session

# Questions answered over the gold tables, by name.
REPORTS = {
    "gmv_by_month": lambda m: analytics.gmv_by_month(m.gold),
    "average_ticket": lambda m: analytics.average_ticket(m.gold),
    "delay_rate": analytics.delay_rate,
    "total_orders": lambda m: analytics.total_orders(m.gold.fato_vendas),
    "sla_by_region": analytics.sla_by_region,
    "delay_rate_by_month": analytics.delay_rate_by_month,
    "delay_hotspots": analytics.delay_hotspots,
    "freight_by_state": lambda m: analytics.freight_by_state(m.gold),
    "delivery_time_by_city": analytics.delivery_time_by_city,
    "category_pareto": analytics.category_pareto,
    "strategic_categories": analytics.strategic_categories,
    "customer_ltv": analytics.customer_ltv,
    "average_rating": lambda m: analytics.average_rating(m.gold),
    "rating_distribution": lambda m: analytics.rating_distribution(m.gold),
    "rating_by_delay": analytics.rating_by_delay,
    "delay_rating_correlation": analytics.delay_rating_correlation,
    "worst_categories": analytics.worst_categories,
    "review_terms": lambda m: analytics.review_terms(m.gold),
    "executive_kpis": analytics.executive_kpis,
    "payment_mix": lambda m: analytics.payment_mix(m.gold),
    "seller_delay_ranking": analytics.seller_delay_ranking,
}

# Also a report, but over the predictions of the last refresh.
STORED_PREDICTIONS = "critical_orders"


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mercadata")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="bronze, silver, gold, then predictions")
    refresh.add_argument("--source", required=True, help="folder of the exported source tables")
    refresh.add_argument("--lake", required=True, help="folder of the layers (shared storage)")
    refresh.add_argument("--start-at", choices=STEPS, default="bronze")
    refresh.add_argument("--retries", type=int, default=2)
    refresh.add_argument("--retry-delay", type=float, default=60.0, help="seconds between attempts")
    train = sub.add_parser("train", help="fit the delay model on the stored tables and replace the saved one")
    train.add_argument("--lake", required=True)
    report = sub.add_parser("report", help="answer one dashboard question over the stored gold tables")
    report.add_argument("name", choices=sorted([*REPORTS, STORED_PREDICTIONS]))
    report.add_argument("--lake", required=True)
    report.add_argument("--out", required=True, help="folder to write the answer to, as Parquet")
    args = parser.parse_args(argv)

    spark = build_session(master=None)
    if args.command == "refresh":
        refresh_all(spark, args.source, args.lake.rstrip("/"), args.start_at, args.retries, args.retry_delay).show(100, False)
    elif args.command == "train":
        lake = args.lake.rstrip("/")
        ModelVersions(f"{lake}/models").train(StoredGold(spark, f"{lake}/gold", f"{lake}/silver"),
                                              f"{lake}/gold/dim_ml_feature_importance.parquet")
    else:
        lake = args.lake.rstrip("/")
        marts = analytics.Marts(StoredGold(spark, f"{lake}/gold", f"{lake}/silver"))
        if args.name == STORED_PREDICTIONS:
            answer = critical_orders(spark.read.parquet(f"{lake}/gold/fato_previsoes_logistica.parquet"), marts.gold)
        else:
            answer = REPORTS[args.name](marts)
        answer.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
