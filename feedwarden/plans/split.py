"""Read and write the clean and quarantine tables of a release."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.contracts import Contract
from feedwarden.operators.routing import (
    CLEAN,
    QUARANTINE,
    clean_rows,
    quarantine_rows,
    reapply_rules,
    route_rows,
)
from feedwarden.operators.rules import check_release_with_key_prefilter, check_release
from feedwarden.operators.skew import ROW_ID_COLUMNS
from feedwarden.session import wide_row_settings
from feedwarden.sources.storage import Storage, escape_glob, to_strict_json
from feedwarden.sources.versions import Version, VersionedFolder
from feedwarden.sources.workspace import StagingArea

REPORT_FILE = "quality_report.json"
PAGE_FILE = "quality_report.html"
POINTER_FILE = "latest.json"


def write_split(
    routed: DataFrame,
    folder: str,
    order_by: Sequence[str] = ROW_ID_COLUMNS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Write routed rows to `destination=clean` and `destination=quarantine` in a new folder, and read both back.

    One pass writes both tables, each file in `order_by` order. `within` columns become folders above the two tables.
    Without them, a table that gets no rows is still written, so that it can be read.
    """
    spark = routed.sparkSession
    partition_cols = [*within, "destination"]
    routed.sortWithinPartitions(*partition_cols, *order_by).write.partitionBy(
        *partition_cols
    ).parquet(folder)
    storage = Storage(spark, folder)
    for destination in () if within else (CLEAN, QUARANTINE):
        if not storage.exists(f"{folder}/destination={destination}"):
            routed.drop("destination").limit(0).write.parquet(
                f"{folder}/destination={destination}"
            )
    return spark.read.schema(routed.schema).parquet(escape_glob(folder))


class SplitTables(VersionedFolder):
    """Versioned clean and quarantine tables that are always replaced together.

    A version created by `replay` stores only the newly released clean rows and references earlier versions for the rest.
    For external readers, `latest.json` lists the paths of the latest complete outputs, relative to the root.
    """

    @contextmanager
    def new_version(self, **metadata: Any) -> Iterator[Version]:
        with super().new_version(**metadata) as version:
            yield version
        pointer = {
            "version": version.name,
            "clean": [
                f"{name}/rows/destination={CLEAN}"
                for name in [*metadata.get("also_clean", []), version.name]
            ],
            "quarantine": [f"{version.name}/rows/destination={QUARANTINE}"],
        }
        if self.storage.exists(f"{version.path}/{REPORT_FILE}"):
            pointer |= {
                "report": f"{version.name}/{REPORT_FILE}",
                "page": f"{version.name}/{PAGE_FILE}",
            }
        self.storage.point(f"{self.root}/{POINTER_FILE}", to_strict_json(pointer))

    def rows(self) -> DataFrame:
        """Read both tables, with `destination` and a `released` flag for rows that a replay moved out of quarantine."""
        latest = self.current()
        version_dfs = []
        for index, name in enumerate([*latest.note.get("also_clean", []), latest.name]):
            version_df = self.spark.read.parquet(
                escape_glob(f"{self.root}/{name}/rows")
            )
            active_df = (
                version_df
                if name == latest.name
                else version_df.filter(F.col("destination") == CLEAN)
            )
            version_dfs.append(
                active_df.withColumn(
                    "released", F.lit(index > 0) & (F.col("destination") == CLEAN)
                )
            )
        return reduce(DataFrame.unionByName, version_dfs)

    def clean(self) -> DataFrame:
        return clean_rows(
            self.rows().filter(F.col("destination") == CLEAN).drop("released")
        )

    def quarantine(self) -> DataFrame:
        return quarantine_rows(
            self.rows().filter(F.col("destination") == QUARANTINE).drop("released")
        )

    def publish(
        self,
        typed_df: DataFrame,
        contract: Contract,
        identity: Sequence[str] = ROW_ID_COLUMNS,
        mostly_unique: bool = False,
    ) -> None:
        """Validate a full typed release and replace both tables with the result.

        Set `mostly_unique` for a stored release with few duplicate keys. This costs an extra scan, but only rows
        with potentially duplicate keys are shuffled.
        """
        with wide_row_settings(self.spark), StagingArea(
            self.spark, "shared-keys"
        ) as staging:
            if mostly_unique:
                checked_df = check_release_with_key_prefilter(
                    typed_df, contract, staging, identity
                )
            else:
                checked_df = check_release(typed_df, contract, identity=identity)
            routed_df = route_rows(checked_df, contract)
            with self.new_version(contract_version=contract.version) as version:
                write_split(routed_df, f"{version.path}/rows", identity)

    def replay(
        self, contract: Contract, identity: Sequence[str] = ROW_ID_COLUMNS
    ) -> None:
        """Revalidate quarantined rows against a newer contract and release those that now pass.

        The clean table is neither read nor rewritten, and `key_count` still reflects the full release. PII
        columns were never stored, so rules that depend on them keep their previous results.
        """
        latest = self.current()
        quarantined_df = self.read("rows").filter(F.col("destination") == QUARANTINE)
        checked_df = reapply_rules(
            quarantined_df,
            contract,
            settled=contract.rules_reading(*contract.personal_columns),
        )
        prior_versions = [*latest.note.get("also_clean", []), latest.name]
        with self.new_version(
            contract_version=contract.version, also_clean=prior_versions
        ) as version:
            write_split(
                route_rows(checked_df, contract), f"{version.path}/rows", identity
            )
