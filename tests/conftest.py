import os
import sys
import tempfile

import pytest
from pyspark import SparkConf

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
# Python workers started by Spark import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [REPO] + [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p])


@pytest.fixture(scope="session")
def spark():
    from skytrack.session import build_session
    extra = {"spark.ui.showConsoleProgress": "false", "spark.driver.memory": "8g"}
    if not SparkConf().get("spark.checkpoint.dir"):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="run-")
    session = build_session("local[4]", app_name="skytrack-tests", shuffle_partitions=8,
                            extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")
