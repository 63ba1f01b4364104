"""Making this package importable on every Python worker of a cluster."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

from salesmart.sources import fs
from salesmart.sources.tables import new_run_dir


def ship_package(spark: SparkSession) -> None:
    """Give the package's source files to the executors, once per session.

    The archive is built beside the driver and copied to the shared folder, from which every
    executor fetches it.
    """
    sc = spark.sparkContext
    if getattr(sc, "_salesmart_shipped", False):
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    target = new_run_dir(spark, "pyfiles") + "/salesmart.zip"
    with tempfile.TemporaryDirectory(prefix="salesmart-pyfiles-") as build:
        local = os.path.join(build, "salesmart.zip")
        with zipfile.ZipFile(local, "w") as archive:
            for base, _, names in os.walk(package):
                for name in names:
                    if name.endswith((".py", ".csv")):
                        full = os.path.join(base, name)
                        archive.write(full, os.path.relpath(full, os.path.dirname(package)))
        fs.copy_from_local(spark, local, target)
    sc.addPyFile(target)
    sc._salesmart_shipped = True
