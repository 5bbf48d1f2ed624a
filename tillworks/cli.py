"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks.plans import (
    loading,
    mining,
    models,
    quarterly,
    refresh,
    reporting,
    segments,
)
from tillworks.plans.job import RowCountError
from tillworks.plans.publishing import publish
from tillworks.plans.restating import restate_clean_table
from tillworks.queries.index import run_query
from tillworks.session import build_session
from tillworks.sources import exports, tables
from tillworks.streaming import customers, rules, sales
from tillworks.streaming import loading as arrivals
from tillworks.streaming.runner import Pace, limit_listing_parallelism

COMMANDS: dict[str, Callable] = {
    "refresh": refresh.full_refresh,
    "ingest": loading.ingest,
    "clean": loading.clean_table,
    "audit-cleaning": loading.audit_cleaning,
    "merge-revisions": loading.merge_revisions,
    "restate": restate_clean_table,
    "publish": publish,
    "segment": segments.export_segments,
    "upsert-segments": segments.upsert_segments,
    "segment-history": segments.backfill_history,
    "approximate-scores": segments.score_approximately,
    "mine": mining.export_rules,
    "baskets": mining.store_baskets,
    "encode-baskets": mining.store_matrix,
    "store-recommendations": mining.store_recommendations,
    "update-itemsets": quarterly.update_itemsets,
    "report": reporting.country_report,
    "countries": reporting.list_countries,
    "kpis": reporting.sales_kpis,
    "top-products": reporting.top_products,
    "country-segments": reporting.segments_in_country,
    "segment-mix": reporting.segment_mix,
    "rule-products": reporting.rule_products,
    "recommend": reporting.recommend_products,
    "product-report": reporting.product_report,
    "audit-rules": reporting.audit_rules,
    "outliers": reporting.outlier_lines,
    "premium-bundles": reporting.premium_bundles,
    "rule-points": reporting.rule_points,
    "summarise": reporting.summarise_sales,
    "train-clusters": models.train_clusters,
    "score-clusters": models.score_clusters,
    "train-churn": models.train_churn,
    "score-churn": models.score_churn,
    "train-value": models.train_value,
    "score-value": models.score_value,
    "train-taste": models.train_taste,
    "score-taste": models.score_taste,
    "watch-deliveries": arrivals.watch_deliveries,
    "watch-lines": arrivals.clean_arrivals,
    "watch-kpis": sales.track_daily_kpis,
    "watch-top-products": sales.track_top_products,
    "watch-measures": customers.track_measures,
    "watch-spells": customers.track_spells,
    "watch-rules": rules.monitor_rules,
    "watch-carts": rules.offer_on_carts,
    "current-segments": customers.current_segments,
    "current-spells": customers.current_spells,
    "compact": tables.compact_table,
    "query": run_query,
}

# Help text is shared because each option has the same meaning in every subcommand.
_OPTION_HELP = {
    "allow_empty": "export no rules, instead of failing, if no line has an item",
    "arrivals": "folder in which Parquet files of raw lines arrive",
    "carts": "folder in which Parquet files of carts arrive",
    "clean": "table of clean lines",
    "countries": "folder of the CSV export of countries",
    "country": "one country, spelt exactly; all if left out",
    "data_dir": "folder of input tables",
    "date_formats": "further ways in which dates are written, as Spark patterns",
    "delivery": "folder of workbooks",
    "export": "folder of the CSV export to replace",
    "groups": "number of clusters",
    "history": "table of periods per customer and segment",
    "horizon_days": "the last days, which are held back to judge the model",
    "item": "the column that names a product",
    "limit": "length of each list",
    "limits": "table of quintile limits",
    "matrix": "table of encoded baskets",
    "min_baskets": "least number of baskets that hold an itemset",
    "min_confidence": "confidence that a rule must exceed",
    "min_lift": "lift that a rule must reach",
    "min_share": "least share of all revenue that a bundle earns",
    "min_support": "least share of baskets that hold an itemset",
    "model": "folder of the stored model",
    "name": "name of the query",
    "offers": "table of offers to append to",
    "other_lines": "further tables of raw lines to load",
    "output": "folder for all tables and exports",
    "path": "a stored table",
    "price_factor": "how many times above or below the median a price may be",
    "product": "one product, spelt exactly; all if left out",
    "quantile_count": "number of scores per measure",
    "quantity_factor": "how many times the median a quantity may be",
    "quarantine": "table of dropped lines",
    "quarters_per_pass": "most quarters to catch up on at once",
    "raw": "table of raw lines",
    "rejected": "table of the files that could not be loaded",
    "revisions": "table of invoices that were sent again",
    "rules": "the rules: a table for streams, otherwise a CSV export",
    "segments": "the segments: a CSV export for reports and publishing, otherwise a table",
    "sheets": "the sheets that hold invoice lines",
    "silence_days": "days without a purchase after which a spell ends",
    "store": "folder for the tables that the job keeps between runs",
    "summaries": "table of summaries per month and country",
    "table": "table in which the result is kept",
    "threshold": "lowest score that counts as high",
    "vocabulary": "table of products and their numbers",
}
_OPTION_KWARGS_BY_TYPE = {
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
}
_EXPECTED_FAILURES = (
    FileNotFoundError,
    FileExistsError,
    KeyError,
    ValueError,
    RowCountError,
)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        signature = inspect.signature(job)
        for parameter in list(signature.parameters.values())[1:]:
            _add_option(subparser, parameter)
        if signature.return_annotation == "DataFrame":
            subparser.add_argument(
                "--save", help="store the result as a table instead of showing it"
            )
            subparser.add_argument(
                "--csv", help="export the result as CSV instead of showing it"
            )
            subparser.add_argument(
                "--rows", type=int, default=100, help="how many rows to show"
            )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.annotation == "Pace":
        subparser.add_argument(
            "--files-per-batch",
            type=int,
            default=Pace.files_per_batch,
            help="default: %(default)s",
        )
        subparser.add_argument(
            "--interval", help="keep watching at this interval, like '1 minute'"
        )
        return
    kwargs = {
        "help": _OPTION_HELP[parameter.name],
        **_OPTION_KWARGS_BY_TYPE.get(parameter.annotation, {}),
    }
    if parameter.annotation.startswith("Sequence"):
        kwargs["nargs"] = "+"
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs["default"] = parameter.default
        kwargs["help"] += " (default: %(default)s)" if parameter.default else ""
    subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return its exit code."""
    options = vars(build_parser().parse_args(argv))
    name, table_path, csv_path, num_rows = (
        options.pop(key, None) for key in ("command", "save", "csv", "rows")
    )
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    logging.basicConfig(format="%(message)s", stream=sys.stdout)
    logging.getLogger("tillworks").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"tillworks {name}")
    try:
        result = COMMANDS[name](spark, **options)
        if isinstance(result, StreamingQuery):
            with limit_listing_parallelism(spark):
                result.awaitTermination()
        elif table_path:
            tables.write_table(result, table_path)
        elif csv_path:
            exports.write_csv(exports.with_arrays_as_text(result), csv_path)
        elif isinstance(result, DataFrame):
            result.show(num_rows, truncate=False)
    except _EXPECTED_FAILURES as exc:
        print(f"tillworks {name}:", *exc.args, file=sys.stderr)
        return 1
    return 0
