import re

import pytest

from earmark.session import build_session
from tests import handmade
from tests.support import get_executed_plan, sample_folder


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose expressions that depend on the session time zone.
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("earmark tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return handmade.write_tables(
        tmp_path_factory.mktemp("odd"), **handmade.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def degenerate_tables(tmp_path_factory) -> str:
    return handmade.write_tables(
        tmp_path_factory.mktemp("degenerate"), **handmade.make_degenerate_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return handmade.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def scalable_plans(spark, monkeypatch):
    """Reject cross joins and row-wise Python UDFs in any DataFrame that is checkpointed, written or collected to Arrow."""
    dataframe_cls = type(spark.range(0))

    def with_plan_check(action):
        def wrapper(df, *args):
            assert not re.search(
                "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(df)
            )
            return action(df, *args)

        return wrapper

    for name in ("checkpoint", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, with_plan_check(getattr(dataframe_cls, name))
        )
    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_check(dataframe_cls.write.fget))
    )
