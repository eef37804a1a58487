import pytest


@pytest.fixture
def shuffle_joins(spark):
    """Disable automatic broadcast joins so that joins are planned as for large tables."""
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(config_key, "-1")
    yield
    spark.conf.unset(config_key)
