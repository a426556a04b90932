import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="slabflow-test-ckpt-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("slabflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value).hex()
    return value


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame as sorted tuples (NaN as None, floats rounded)."""
    out = [tuple(_norm(v) for v in row) for row in df.collect()]
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


def rows_of_pandas(pdf) -> list[tuple]:
    out = [tuple(_norm(None if (v is None or (isinstance(v, float) and math.isnan(v))) else
                       (v.to_pydatetime().replace(tzinfo=None) if hasattr(v, "to_pydatetime") else v))
                 for v in row) for row in pdf.astype(object).where(pdf.notna(), None).itertuples(index=False)]
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))
