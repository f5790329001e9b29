"""Check a release of CSV files against a contract, publish clean and quarantined rows, and report on it.

Exit codes: 0 passed, 1 refused (faulty contract or arguments, no files, missing required column), 2 limit breached,
3 the run itself failed.
"""

from __future__ import annotations

import argparse
import sys
import traceback
from collections.abc import Sequence
from typing import NoReturn

from pyspark.sql import SparkSession

from feedwarden.contracts import FEEDS, ContractError
from feedwarden.contracts.loading import read_contract_file
from feedwarden.operators.routing import QualityThresholds
from feedwarden.operators.rules import parse_and_validate_contract
from feedwarden.plans.gate import ExitCode, DeliveryOutcome, run_delivery
from feedwarden.session import local_settings, start_session
from feedwarden.sources.workspace import clear_workspace


class _ArgumentParser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        """Exit with `REFUSED`, since a scheduler would interpret argparse's default code 2 as a threshold breach."""
        self.exit(ExitCode.REFUSED, f"{self.format_usage()}{self.prog}: {message}\n")


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = _ArgumentParser(prog="feedwarden", description=__doc__)
    parser.add_argument(
        "--contract",
        default="loans",
        help=f"a YAML or JSON file, or one of: {', '.join(FEEDS)}",
    )
    parser.add_argument(
        "--current", metavar="PATTERN", help="the files of the release to validate"
    )
    parser.add_argument(
        "--previous",
        metavar="PATTERN",
        help="the files of an earlier release to compare it with",
    )
    parser.add_argument(
        "--out",
        metavar="FOLDER",
        default="output",
        help="where to publish (default: %(default)s)",
    )
    parser.add_argument(
        "--max-quarantine-rate",
        type=float,
        metavar="SHARE",
        help="limit on quarantined rows",
    )
    parser.add_argument(
        "--max-flagged-rate", type=float, metavar="SHARE", help="limit on flagged rows"
    )
    parser.add_argument(
        "--lint", action="store_true", help="only check the contract; no data is read"
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of the cluster",
    )
    args = parser.parse_args(argv)
    if not args.lint and not args.current:
        parser.error("give --current or --lint")
    return args


def run(spark: SparkSession, args: argparse.Namespace) -> ExitCode:
    try:
        contract = FEEDS.get(args.contract) or parse_and_validate_contract(
            spark, read_contract_file(args.contract)
        )
    except ContractError as error:
        print(
            "The contract cannot be used:", *error.problems, sep="\n  ", file=sys.stderr
        )
        return ExitCode.REFUSED
    if args.lint:
        print(
            f"{contract.dataset}: {len(contract.fields)} columns and {len(contract.rules)} rules, no problems"
        )
        return ExitCode.PASSED
    thresholds = QualityThresholds(args.max_quarantine_rate, args.max_flagged_rate)
    outcome = run_delivery(
        spark, contract, args.current, args.out, args.previous, thresholds
    )
    _print_outcome(outcome)
    return outcome.exit_code


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_arguments(argv)
    spark = start_session(local_settings(args.local) if args.local else None)
    try:
        return run(spark, args)
    except Exception:
        traceback.print_exc()
        return ExitCode.FAILED
    finally:
        clear_workspace(spark)
        spark.stop()


def _print_outcome(outcome: DeliveryOutcome) -> None:
    if outcome.refusal:
        print(f"Refused: {outcome.refusal}", file=sys.stderr)
        return
    counts = outcome.validation.report["current"]["split"]
    print(
        "{rows:,} rows checked: {quarantined:,} quarantined, {clean:,} clean ({flagged:,} flagged)".format_map(
            counts
        )
    )
    print(f"Published in {outcome.validation.folder}")
    for breach in outcome.breaches.values():
        print(f"QUALITY GATE FAILED: {breach}")
