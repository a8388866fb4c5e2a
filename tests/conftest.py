import shutil

import pytest

from leadtime.config import Config, GBTParams
from leadtime.plans.preparation import prepare
from leadtime.plans.training import fit_and_save
from leadtime.session import build_session, session_settings
from tests.awkward_shop import generate_edge_case_tables
from tests.support import LARGE_CLUSTER_CONF, sample_data_dir, write_data_folder

TWO_TREE_SETTINGS = GBTParams(iterations=2, depth=3)


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST transitions at midnight to expose any dependence on the session time zone.
    session = build_session(
        8,
        {
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.shuffle.partitions": "4",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_CLUSTER_CONF):
        yield


@pytest.fixture(scope="session")
def sample_shop():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def config(awkward_shop, tmp_path):
    """Return an edge-case dataset config with an empty work directory. Tests need a model, but not an accurate one."""
    return Config(awkward_shop, str(tmp_path / "work"), trees=TWO_TREE_SETTINGS)


@pytest.fixture(scope="session")
def first_run(spark, awkward_shop, tmp_path_factory):
    config = Config(
        awkward_shop, str(tmp_path_factory.mktemp("work")), trees=TWO_TREE_SETTINGS
    )
    fit_and_save(spark, config, prepare(spark, config)["train"])
    return config


@pytest.fixture
def trained(config, first_run):
    """Return a config whose work directory contains the prepared tables and a saved model."""
    shutil.copytree(first_run.work_dir, config.work_dir)
    return config
