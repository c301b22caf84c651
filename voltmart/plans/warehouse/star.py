"""The silver star schema: manufacturers, vehicles and vehicle specs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from voltmart.sources.tables import read_table


class StarSchema(NamedTuple):
    manufacturers: DataFrame
    vehicles: DataFrame
    specs: DataFrame

    def facts(self) -> DataFrame:
        """Inner join specs to the vehicle and manufacturer dimensions, keeping the columns of all three.

        No join hint is used: Spark broadcasts a side only if it is small enough, and otherwise splits skewed
        partitions, since both sides are plain shuffles. Manufacturer names are joined last to avoid shuffling them.
        """
        return self.specs.join(self.vehicles, "vehicle_id").join(
            self.manufacturers, "manufacturer_id"
        )


def read_star_schema(spark: SparkSession, data_dir: str) -> StarSchema:
    return StarSchema(
        *(
            read_table(spark, data_dir, name)
            for name in ("manufacturers", "vehicles", "vehicle_specs")
        )
    )


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_star_schema(spark, data_dir).facts()
