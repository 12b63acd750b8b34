"""Sample point-of-sale (POS) CSV files for the batch and streaming ingestion tests."""

from collections import Counter
from datetime import date
from pathlib import Path

HEADER = "TransactionID,CustomerID,PurchaseDate,TotalAmount"

# Synthetic data covering every type of validation error a POS file can have.
FILES = {
    "plain.csv": [
        f"{HEADER},ProductID,Age",
        "1,ann,2024-01-05,10.50,00123,30",
        "1,ann,2024-01-05,10.50,00123,30",
        "",
        ',"",,,,',
        "2,bob,2024-01-05,10.50,00123",
        '3,"bob,2024-01-05,10.50,00123,30',
        "4,bob,2024-02-30,ten,00123,30",
        f"{HEADER},ProductID,Age",
        "5,bob,2024-01-05,10.50,00123,99999999999",
    ],
    "sub folder/a+b 100%.csv": [
        '"TotalAmount","Remark","CustomerID","PurchaseDate","TransactionID"',
        '"-3","Age, ""quoted"""," cy ","1500-01-06","6"',
    ],
    "no_amount.csv": ["TransactionID,CustomerID,PurchaseDate", "7,dee,2024-01-07"],
    "twice.csv": [f"{HEADER},CustomerID", "8,eve,2024-01-08,1,eve"],
    "header_only.csv": [HEADER],
}
EXPECTED_ACCEPTED_ROWS = Counter(
    [
        (
            "plain.csv",
            1,
            "ann",
            "00123",
            date(2024, 1, 5),
            None,
            None,
            30,
            None,
            None,
            10.5,
        )
    ]
    * 2
    + [("plain.csv", *[None] * 10)]
    + [
        (
            "sub folder/a+b 100%.csv",
            6,
            " cy ",
            None,
            date(1500, 1, 6),
            *[None] * 5,
            -3.0,
        )
    ]
)


def land(landing_dir: Path, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(landing_dir)
