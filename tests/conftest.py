import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from carelake.governance.keys import ENCRYPTION_SETTING, PSEUDONYM_SETTING
from carelake.session import build_session
from tests.support import SAMPLE_TABLES, write_tables

# In these feeds, rows that share an ID are identical, whereas duplicate lab results may have different values.
FEEDS_WITH_EXACT_DUPLICATES = (
    "diagnoses",
    "emergency_visits",
    "staff_schedule",
    "patient_feedback",
)
FEEDS_WITH_DUPLICATES = (*FEEDS_WITH_EXACT_DUPLICATES, "lab_results")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Dummy keys, for tests only.
        PSEUDONYM_SETTING: "test-pseudonym-key",
        ENCRYPTION_SETTING: "test-encryption-key",
    }
    session = build_session("carelake tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_data() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def rough_data(medium_data, tmp_path_factory) -> str:
    """Copy the sample tables, adding nulls in optional columns, duplicates and skew (one patient has 1/3 of rows)."""
    folder = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for table, required_cols in SAMPLE_TABLES.items():
        rows = pq.read_table(f"{medium_data}/{table}.parquet")
        if table in FEEDS_WITH_EXACT_DUPLICATES:
            rows = rows.take(np.unique(rows.column(0).to_numpy(), return_index=True)[1])
        columns = dict(zip(rows.column_names, rows.columns))
        if "patient_id" in columns and table != "patients":
            columns["patient_id"] = pc.if_else(
                rng.random(len(rows)) < 1 / 3, "P000000000", columns["patient_id"]
            )
        for name in (name for name in columns if name not in required_cols.split()):
            columns[name] = pc.if_else(
                rng.random(len(rows)) < 0.04, None, columns[name]
            )
        duplicate_indices = rng.integers(
            len(rows), size=len(rows) // 10 if table in FEEDS_WITH_DUPLICATES else 0
        )
        shuffled_indices = rng.permutation(
            np.concatenate([np.arange(len(rows)), duplicate_indices])
        )
        pq.write_table(
            pa.table(columns).take(shuffled_indices), folder / f"{table}.parquet"
        )
    return str(folder)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that writes the given tables and runs a job on them. Tables persist across calls in a test."""
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))
