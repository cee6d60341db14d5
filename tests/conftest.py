import os
import tempfile

import pytest

from textpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="textpulse-tests-")
    session = build_session("local[8]", "textpulse-tests", shuffle_partitions=8, checkpoint_dir=os.path.join(root, "checkpoints"), driver_memory="8g")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark_session_for_properties(spark):
    from textpulse.functions.sentiment import Scorer

    lex = spark.createDataFrame([("good", 2.0), ("bad", -2.5), (":)", 2.0)], "token string, valence double")
    mods = spark.createDataFrame([("very", "booster"), ("not", "negator")], "token string, kind string")
    return spark, Scorer(spark, lex, mods)
