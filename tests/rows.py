"""Small raw report tables built by the tests (all values are made up for the tests)."""

from __future__ import annotations

from casework.schemas import RAW_NAMES, RAW_SCHEMA

# Edge rows: (id, event_date, primary_naics, hospitalized, amputation, loss_of_eye, nature_title).
EDGE_ROWS = [
    (1, "1/1/2015", "236220", 1.0, 0.0, 0.0, "Fractures"),
    (2, "12/31/2022", "311", 0.0, 1.0, None, "Amputations"),
    (3, "01/01/2023", None, None, None, None, None),
    (3, "12/31/2023", "48-49", 1.0, 0.0, 1.0, "Loss of EYE"),
    (4, " 1/1/2024 ", "23", 0.0, 2.0, 0.0, " Amputations"),
    (5, "2/29/2024", "722511", 2.0, 0.0, 0.0, "Eyelid cuts"),
    (5, "02/29/2024", "722511", 1.0, 0.0, 0.0, "Burns"),
    (6, "2/30/2023", "236220", 1.0, 0.0, 0.0, "Burns"),
    (None, None, "236220", 0.0, 1.0, 1.0, "Amputations"),
]


def raw_row(**values) -> tuple:
    """A full 28-column raw row with the given values and NULL elsewhere."""
    return tuple(values.get(name) for name in RAW_NAMES)


def edge_table(spark):
    rows = [raw_row(id=i, event_date=d, primary_naics=n, hospitalized=h, amputation=a, loss_of_eye=e,
                    nature_title=t, state="TEXAS", event_title="Fall", employer="Acme")
            for i, d, n, h, a, e, t in EDGE_ROWS]
    return spark.createDataFrame(rows, RAW_SCHEMA)
