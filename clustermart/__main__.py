"""Command line: run one stage, or all four.

    python -m clustermart <stage> --source PATH --work-dir PATH
    spark-submit --py-files clustermart.zip clustermart/__main__.py <stage> --work-dir PATH

``<stage>`` is ``ingest``, ``prepare``, ``train``, ``publish`` or ``all``. Every
stage reads what the previous one wrote under ``--work-dir``, a folder on a file
system the whole cluster shares. ``score`` assigns all products with the saved
model instead of training a new one; ``publish`` then publishes them.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from clustermart.plans.stages import ingest, prepare, publish_predictions, run_pipeline, score, train
from clustermart.sources import replace_parquet, scan_keyed_table
from clustermart.spec import MAX_ITER, MAX_K, MIN_K, SEED, TOLERANCE, WANTED_NAMES, PipelineConfig, features_named


def parse(argv: list[str] | None = None) -> argparse.Namespace:
    """Parse the stage and its settings."""
    p = argparse.ArgumentParser(prog="clustermart", description="Run one stage of the clustering pipeline, or all four.")
    p.add_argument("stage", choices=["ingest", "prepare", "train", "score", "publish", "all"])
    p.add_argument("--source", help="nested product records (Parquet), for ingest")
    p.add_argument("--work-dir", required=True, help="shared folder for tables, model and outputs")
    p.add_argument("--row-cap", type=int, help="products to ingest and train on, at most; all by default")
    p.add_argument("--seed", type=int, default=SEED)
    p.add_argument("--min-k", type=int, default=MIN_K)
    p.add_argument("--max-k", type=int, default=MAX_K)
    p.add_argument("--max-iter", type=int, default=MAX_ITER)
    p.add_argument("--tolerance", type=float, default=TOLERANCE)
    p.add_argument("--nutrients", nargs="+", default=WANTED_NAMES, help="nutriments to read and keep; the same for every stage")
    p.add_argument("--features", nargs="+", help="columns to cluster on; those of all nutrients by default")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    """Run the chosen stage in a new Spark session and stop it afterwards."""
    args = parse(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    config = PipelineConfig(
        source_path=args.source or "",
        work_dir=args.work_dir.rstrip("/"),
        row_cap=args.row_cap,
        seed=args.seed,
        min_k=args.min_k,
        max_k=args.max_k,
        max_iter=args.max_iter,
        tolerance=args.tolerance,
        nutrients=features_named(args.nutrients),
        features=tuple(args.features) if args.features else None,
    )
    spark = SparkSession.builder.appName(f"clustermart-{args.stage}").getOrCreate()
    try:
        if args.stage in ("ingest", "all") and not args.source:
            raise SystemExit("--source is required for ingest")
        if args.stage == "all":
            run_pipeline(spark, config)
        elif args.stage == "ingest":
            source = spark.read.parquet(config.source_path)
            ingest(spark, source, config.raw_table, config.row_cap, config.seed, config.nutrients)
        elif args.stage == "prepare":
            prepare(spark, config.raw_table, config.model_input_path, config.row_cap, config.seed, features=config.nutrients)
        elif args.stage == "train":
            train(
                spark,
                config.model_input_path,
                config.model_path,
                config.metrics_path,
                config.predictions_path,
                config.min_k,
                config.max_k,
                config.seed,
                config.max_iter,
                config.tolerance,
                config.features or [f.column for f in config.nutrients],
            )
        elif args.stage == "score":
            products = scan_keyed_table(spark, config.raw_table)
            scores = score(spark, config.model_path, products, config.nutrients)
            replace_parquet(spark, config.predictions_path, scores)
        else:
            publish_predictions(spark, config.predictions_path, config.clusters_table, config.nutrients)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
