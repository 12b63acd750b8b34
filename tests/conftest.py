import random
from datetime import datetime, timedelta

import pytest

from cohortkit.session import build_session
from tests.support import make_transactions


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to catch date arithmetic that does not use wall-clock time.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("cohortkit-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def boundary(spark):
    """Rows on and near the boundaries of a 60-day lookback and 28-day horizon at 2024-03-01."""
    rows = [
        ("a", 1, "2024-01-01", 10.0, "P1", "App"),
        ("a", 2, "2024-01-31", 20.0, "P1", "Online"),
        ("a", 3, "2024-02-24", 60.0, "P2", None),
        ("a", 4, "2024-03-02", 5.0, "P3", "App"),
        ("b", 5, "2024-02-10", 40.0, "P1", None),
        ("b", 6, "2024-03-01", 70.0, "P1", "App"),
        ("b", 7, "2024-03-29", 50.0, "P1", "App"),
        ("c", 8, "2024-03-30", 30.0, "P1", "App"),
        ("c", 9, "2024-03-30", 30.0, "P2", "App"),
        ("d", 10, "2023-12-01", 0.0, "P1", "Online"),
    ]
    return make_transactions(spark, rows, "province string, channel string")


@pytest.fixture(scope="session")
def messy_rows():
    """Synthetic transactions with nulls, duplicates, refunds, ties and a hot key (1/3 of rows)."""
    rng = random.Random(7)
    customer_ids = [f"c{i}" for i in range(40)] + [
        "",
        " c1",
        "C1",
        "\uff5e",
        "\U0001f6d2",
    ]

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def make_row(transaction_id):
        time_of_day = rng.choice([0, 0, 1, 9_000, 86_399, rng.randrange(86_400)])
        return (
            maybe_null(
                "guest" if transaction_id % 3 == 0 else rng.choice(customer_ids)
            ),
            maybe_null(transaction_id),
            maybe_null(
                datetime(2024, 1, 1) + timedelta(rng.randrange(150), time_of_day)
            ),
            maybe_null(
                rng.choice([0.1, 0.2, 0.3, -0.3, 0.0, rng.randrange(10**6) / 10**4])
            ),
            maybe_null(rng.choice(["web", "Web", "shop"])),
        )

    rows = [make_row(transaction_id) for transaction_id in range(400)]
    return rows + rows[:30]


@pytest.fixture(scope="session")
def messy(spark, messy_rows):
    return make_transactions(spark, messy_rows, "channel string")
