import pytest

from caudal.session import share_package


@pytest.fixture(autouse=True)
def workers_find_the_package(spark):
    share_package(spark)
