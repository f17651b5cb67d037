"""Publish exports, derived tables and report snapshots for downstream consumers.

Republishing to a folder replaces its contents atomically, so readers see either the complete previous result or
the complete new one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from orderloom.session import run_concurrently
from orderloom.sources.versions import VersionedFolder

# Per-format options for a lossless write/read round trip. Spark's defaults would drop null fields from JSON,
# and trim whitespace and split values at line breaks in CSV.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# With a non-empty null marker, an unquoted empty CSV field still reads as null, while a quoted one reads as ''.
_READ_OPTIONS = {"csv": {"nullValue": "\0"}}


@dataclass(frozen=True)
class Publication:
    """The tables that one run published to a folder, and the manifest that describes them."""

    folder: VersionedFolder
    manifest: Mapping[str, Any]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the latest publication at `path`."""
        folder = VersionedFolder(spark, path)
        return cls(folder, folder.manifest(folder.latest_version()))

    def location(self, name: str) -> str:
        """Return the folder containing only this table's files, for tools that read them directly."""
        return self.folder.resolve(self.manifest["tables"][name]["path"])

    def read(self, name: str) -> DataFrame:
        """Read a published table using the schema it was written with."""
        table_entry = self.manifest["tables"][name]
        file_format = self.manifest["format"]
        options = FORMAT_OPTIONS[file_format] | _READ_OPTIONS.get(file_format, {})
        return self.folder.spark.read.load(
            self.location(name), file_format, table_entry["schema"], **options
        )


def publish(
    spark: SparkSession,
    path: str,
    tables: Mapping[str, DataFrame],
    file_format: str = "parquet",
    notes: Mapping[str, Any] | None = None,
    partition_by: Sequence[str] = (),
) -> Publication:
    """Write `tables` and publish them as the next version of `path`. `notes` are added as manifest fields."""
    folder = VersionedFolder(spark, path)
    version = folder.latest_version() + 1
    data_folder = folder.new_data_folder(version)

    def write_table(name: str, df: DataFrame) -> tuple[str, dict[str, str]]:
        writer = (
            df.write.format(file_format)
            .options(**FORMAT_OPTIONS[file_format])
            .partitionBy(*partition_by)
        )
        writer.save(folder.resolve(f"{data_folder}/{name}"))
        return name, {"path": f"{data_folder}/{name}", "schema": df.schema.toDDL()}

    table_entries = dict(
        run_concurrently(
            spark, [partial(write_table, name, df) for name, df in tables.items()]
        )
    )
    manifest = {**(notes or {}), "format": file_format, "tables": table_entries}
    folder.publish(version, manifest)
    return Publication(folder, manifest)


def publish_table(
    df: DataFrame, path: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Publish a single table and read it back."""
    return publish(df.sparkSession, path, {name: df}, file_format).read(name)
