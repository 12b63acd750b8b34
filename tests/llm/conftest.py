import pytest
from hypothesis import settings

from cohortkit.session import session_setting

settings.register_profile("repeatable", deadline=None, database=None, derandomize=True)
settings.load_profile("repeatable")


@pytest.fixture(scope="package")
def spark(spark):
    """Use fewer shuffle partitions, since every task in these jobs has Python worker overhead."""
    with session_setting(spark, "spark.sql.shuffle.partitions", 3):
        yield spark
