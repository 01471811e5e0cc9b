import pytest

from tarmac.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    return s


@pytest.fixture
def documents(spark):
    """Documents from (doc_id, text), with a column whose name needs quoting."""
    def build(*rows):
        return spark.createDataFrame([(i, text, "en", f"s{(i or 0) % 2}", 0, "x") for i, text in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long, `a.b` string")
    return build
