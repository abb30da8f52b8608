"""File formats with the read and write options required for a lossless round trip."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with matching options for writing and reading."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` configured for this format."""
        return df.write.format(self.name).options(**self.write_options)

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        *paths: str,
        root: str | None = None,
    ) -> DataFrame:
        """Read ``paths`` with an explicit schema. A missing path raises; no paths yields an empty DataFrame.

        For paths within a partitioned table, pass its base path as ``root`` to enable partition discovery.
        """
        reader = (
            spark.read.format(self.name).schema(schema).options(**self.read_options)
        )
        if root:
            reader = reader.option("basePath", root)
        return reader.load(list(paths)).select(*schema.names)

    def replace(self, df: DataFrame, path: str, *partition_by: str) -> DataFrame:
        """Overwrite the entire directory with ``df`` and return the data read back from it."""
        writer = (
            self.writer(df).mode("overwrite").option("partitionOverwriteMode", "static")
        )
        writer.partitionBy(*partition_by).save(path)
        return self.read(df.sparkSession, df.schema, path)


PARQUET = FileFormat("parquet")

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Quoted fields may span lines, so files are not splittable and must stay small.
        "maxRecordsPerFile": "1000000",
    },
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
        # The reader only distinguishes an empty field (null) from "" (empty string) when a custom nullValue
        # is set. This sentinel is never written, and is random so that it cannot collide with real data.
        "nullValue": uuid.uuid4().hex,
    },
)

# CSV and GZIPPED_CSV can each read both compressed and uncompressed files.
GZIPPED_CSV = FileFormat(
    "csv", {**CSV.write_options, "compression": "gzip"}, CSV.read_options
)
