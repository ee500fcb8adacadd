"""Intermediate tables in the folder that the cluster's machines share."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from termsift.session import new_output_dir

SHIPPED: dict[str, str] = {}


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    What was computed is then safe from lost executors and computed once,
    however many plans read it.
    """
    folder = new_output_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, whose Python needs it to run the operators' functions."""
    sc = spark.sparkContext
    if SHIPPED.get("to") == sc.applicationId:
        return
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="package-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for module in sorted(package.rglob("*.py")):
            z.write(module, module.relative_to(package.parent))
    sc.addPyFile(str(archive))
    SHIPPED["to"] = sc.applicationId
