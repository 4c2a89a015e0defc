"""Session helpers: shipping this package to the Python workers that run its UDFs."""

from __future__ import annotations

import hashlib
import io
import os
import zipfile

from pyspark.sql import SparkSession

from ledgerscope.sources.files import exists, qualified, write_bytes

_shipped: set[str] = set()


def _package_zip() -> tuple[bytes, str]:
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(root):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    data = buf.getvalue()
    return data, hashlib.sha1(data).hexdigest()[:16]


def ship_code(spark: SparkSession) -> None:
    """Make ``ledgerscope`` importable in the Python workers of this session, once.

    The package is zipped into the shared folder, on whichever file system that is, and added
    with ``addPyFile``, the same mechanism as ``--py-files``. Where the package is installed on the executors this is
    harmless.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    from ledgerscope.plans.outputs import shared_folder

    data, digest = _package_zip()
    path = f"{shared_folder(spark).rstrip('/')}/ledgerscope/_code/ledgerscope-{digest}.zip"
    if not exists(spark, path):
        write_bytes(spark, path, data)
    sc.addPyFile(qualified(spark, path))
    _shipped.add(app)
