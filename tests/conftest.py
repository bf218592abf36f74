import os
import sys

import pytest

HERE = os.path.dirname(os.path.abspath(__file__))
sys.path[:0] = [os.path.dirname(HERE), HERE]
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([os.path.dirname(HERE), os.environ.get("PYTHONPATH", "")])

from market_rows import d, m, make_db, uid


@pytest.fixture(scope="session")
def spark():
    from gigledger.session import build_session

    s = build_session("local[4]", "gigledger-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def golden(spark):
    """Six made-up freelancers (two named Ann) and ten payments around a 2024-06-30 report date."""
    names = ["Ann", "Ann", "Bo", "Cy", "Di", "Ed"]
    freelancers = [(uid(i + 1), n, f"f{i + 1}@mail.test", m("50.00")) for i, n in enumerate(names)]
    client = (uid(100), "Client Co", "Ukraine", "c@mail.test")

    def project(pid, f, status):
        return (pid, uid(100), None if f is None else uid(f), 1, f"Project {pid}", status, m("1000.00"),
                d("2023-01-01"))

    projects = [project(1, 1, "Completed"), project(2, 2, "Completed"), project(3, 3, "Completed"),
                project(4, 3, "Completed"), project(5, 4, "Completed"), project(6, 5, "In Progress"),
                project(7, None, "Completed"), project(8, 4, "Completed")]
    payments = [
        (1, 1, m("300.00"), d("2023-06-30")),
        (2, 2, m("300.00"), d("2024-01-15")),
        (3, 3, m("200.00"), d("2024-02-01")),
        (4, 3, m("200.00"), d("2024-02-01")),
        (5, 4, m("100.00"), d("2024-07-15")),
        (6, 5, m("100.01"), d("2024-03-01")),
        (7, 8, m("900.00"), d("2023-06-29")),
        (8, 6, m("900.00"), d("2024-03-01")),
        (9, 7, m("900.00"), d("2024-03-01")),
        (10, None, m("900.00"), d("2024-03-01")),
    ]
    return make_db(spark, freelancers, projects, payments, [client])
