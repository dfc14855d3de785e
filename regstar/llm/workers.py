"""The package on the Python workers of a cluster."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import regstar

_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Send this package to the session's workers, once, as their tasks import it.

    Nothing is sent when the package was itself started from an archive (``--py-files``).
    """
    application = spark.sparkContext.applicationId
    home = os.path.dirname(os.path.dirname(os.path.abspath(regstar.__file__)))
    if application not in _sent and os.path.isdir(home):
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="regstar-"), "regstar"), "zip",
                                      home, "regstar")
        spark.sparkContext.addPyFile(archive)
        _sent.add(application)
