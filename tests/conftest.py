import os

import pytest

from tillroll.session import local_session


def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 data folders."""
    return os.environ["TEST_DATA_DIR"]


def data_folder(name):
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8, app_name="tillroll-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


TABLES = ["pos_history", "till_feed", "padded_rows", "shopper_names", "product_list", "store_list"]


def duck(folder):
    """A DuckDB connection with a view per input table of ``folder``."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
