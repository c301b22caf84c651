"""Warehouse catalog: typed tables and views, with one namespace per layer."""

import hashlib
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from voltmart.schemas import LAYERS, Table, conform_to_schema, to_ddl
from voltmart.settings import WAREHOUSE_NAME
from voltmart.sources.storage import (
    Counts,
    make_dirs,
    resolve_output_dir,
    write_with_counts,
)
from voltmart.sources.versions import get_current_version_dir, next_version


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables under ``root``, registered as ``<name>_<layer>.<table>``.

    All state is stored in the files. A new session, even one with an empty catalog, can recover the
    tables by opening the same root.
    """

    spark: SparkSession
    root: str
    name: str

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Open the warehouse at ``root``.

        Unless set in the session config, the name is derived from the root so warehouses never share tables.
        """
        root = resolve_output_dir(spark, root, "warehouse")
        name = spark.conf.get(WAREHOUSE_NAME, None)
        if not name:
            return cls(
                spark,
                root,
                f"voltmart_{hashlib.sha256(root.encode()).hexdigest()[:12]}",
            )
        for namespace in spark.catalog.listDatabases(
            "|".join(f"{name}_{layer}" for layer in LAYERS)
        ):
            if unquote(namespace.locationUri).rpartition("/")[0] != unquote(root):
                raise ValueError(
                    f"{namespace.name} belongs to another warehouse, at {namespace.locationUri}."
                )
        return cls(spark, root, name)

    def namespace(self, layer: str) -> str:
        return f"`{self.name}_{layer}`"

    def create(self, table: Table) -> str:
        """Create the table and namespace if missing, point it at the current version, and return its qualified name."""
        name = f"{self.namespace(table.layer)}.{table.name}"
        location = get_current_version_dir(self.spark, table.folder(self.root))
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET {_location_clause(location)}")
        else:
            make_dirs(self.spark, location)
            layer_dir = f"{self.root}/{table.layer}"
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.namespace(table.layer)} {_location_clause(layer_dir)}"
            )
            self.spark.sql(
                f"CREATE TABLE {name} ({to_ddl(table.columns)}) USING parquet {_location_clause(location)}"
            )
        return name

    def read(self, table: Table) -> DataFrame:
        return self.spark.table(self.create(table))

    def replace(
        self,
        table: Table,
        df: DataFrame,
        expected_rows: int | None = None,
        **metrics: Column,
    ) -> Counts:
        """Atomically overwrite the table and return ``rows_written`` and the named ``metrics``.

        Readers see the previous version until the write completes. If ``expected_rows`` is given and the
        row count differs, an error is raised and the new version is not committed.
        """
        with next_version(self.spark, table.folder(self.root)) as version_dir:
            typed_df = conform_to_schema(df, table.columns)
            counts = write_with_counts(
                typed_df,
                lambda observed_df: observed_df.write.parquet(version_dir, "overwrite"),
                **metrics,
            )
            if expected_rows not in (None, counts["rows_written"]):
                raise RuntimeError(
                    f"{table.name} should have {expected_rows} rows. Did its input change?"
                )
        self.create(table)
        return counts


def _location_clause(location: str) -> str:
    return "LOCATION '" + location.replace("'", "\\'") + "'"
