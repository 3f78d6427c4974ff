"""Shared test fixtures, including a local Spark session and a small credit model."""

import pytest
from hypothesis import Phase, settings

from tallyhouse.learning.estimators import tuned_boosting
from tallyhouse.plans.credit_training import fit_credit_model
from tallyhouse.session import build_session
from tests.credit.samples import make_application_records
from tests.support import LARGE_TABLE_CONF, session_settings, make_input_df

# Each example runs a Spark job, so use a few deterministic examples and disable shrinking.
settings.register_profile(
    "spark", max_examples=12, deadline=None, derandomize=True, phases=[Phase.generate]
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(scope="session")
def applications(spark):
    return make_input_df(spark, "credit_applications", make_application_records())


@pytest.fixture(scope="session")
def small_model(applications):
    return fit_credit_model(applications, tuned_boosting(n_trees=3))
