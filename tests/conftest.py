import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
# Python workers must import the package too.
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    from roundtrip.session import build_session, has_checkpoint_root
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("roundtrip-tests", master="local[4]", conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    if not has_checkpoint_root(session):
        # Only where the environment names no checkpoint folder do the tests
        # keep their stored stages in a scratch folder of their own.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roundtrip-ckpt-"))
    yield session
