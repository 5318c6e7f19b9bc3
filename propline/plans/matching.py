"""Staged unit rows matched to the live areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propline.functions.text import fold_key
from propline.sources import store
from propline.sources.tables import read_table

CODES = {"Property_Code": "ExternalBuildingCode", "Floor_code": "ExternalFloorCode", "Unit_Code": "ExternalSuiteCode"}
FILLED = {"areaid": "AreaId", "buildingid": "BuildingId", "ExternalBuildingCode": "ExternalBuildingCode", "Floor": "Floor",
          "ExternalFloorCode": "ExternalFloorCode", "Suite": "Suite", "ExternalSuiteCode": "ExternalSuiteCode"}


def match_units(units: DataFrame, areas: DataFrame) -> DataFrame:
    """Fill each unit's reserved columns from the one area that has its codes,
    compared without case and trailing spaces; else say why not.

    Areas are counted per codes before the join, so a unit stays one row
    however many areas share its codes."""
    keys = [f"_key{i}" for i in range(len(CODES))]
    area = F.struct(*[F.col(c).alias(name) for name, c in FILLED.items()])
    known = (areas.select(area.alias("area"), *[fold_key(F.col(c)).alias(k) for k, c in zip(keys, CODES.values())])
             .where(" AND ".join(f"{k} != ''" for k in keys))
             .groupBy(*keys).agg(F.count("*").alias("n"), F.first("area").alias("area")))
    found = units.select("StagedUnitId", *[fold_key(F.col(c)).alias(k) for k, c in zip(keys, CODES)]).join(known, keys, "left")
    one = F.col("n") == 1
    return found.select("StagedUnitId", *[F.when(one, F.col(f"area.{name}")).alias(name) for name in FILLED],
                        F.when(one, "").when(F.col("n") > 1, "several areas").otherwise("no area").alias("ErrorReason"))


def match_staged_units(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """All staged units with their area; those without one are also written to
    a quarantine table."""
    matched = match_units(read_table(spark, root, "staged_units"), read_table(spark, root, "areas"))
    store.publish(matched.where("ErrorReason != ''"), quarantine or store.table_dir(spark, "quarantine_units"))
    return matched
