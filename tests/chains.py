"""Test datasets for two retail chains. All names, addresses and malformed values are synthetic."""

from __future__ import annotations

import random

from tests.support import Tables

DEFAULT_DATE = "2020-01-01"
MAX_INT = 2**31 - 1
MAX_PRICE = "9999999999999999.99"

# Small enough to check by hand. Da Nang has no store, and CU4 lives in a city without an office.
SMALL_TABLES: Tables = {
    "offices": [
        ("HN", "Ha Noi", "1 Lake Road", "North", DEFAULT_DATE),
        ("HCM", "TP.HCM", "2 River Road", "South", DEFAULT_DATE),
        ("DN", "Da Nang", "3 Beach Road", None, DEFAULT_DATE),
    ],
    "stores": [
        ("ST1", "HN", "000-1", DEFAULT_DATE),
        ("ST2", "HN", None, DEFAULT_DATE),
        ("ST3", "HCM", "000-3", DEFAULT_DATE),
    ],
    "products": [
        ("PR1", "Bag", "M", "0.50", 100, DEFAULT_DATE),
        ("PR2", "Case", None, None, 50, DEFAULT_DATE),
    ],
    "customers": [
        ("CU1", "An", "HN", "2024-01-06"),
        ("CU2", "Binh", "HCM", "2023-12-01"),
        ("CU3", "Chi", "DN", "2024-04-01"),
        ("CU4", "Dung", "XX", "2024-04-01"),
    ],
    "travel_customers": [
        ("CU1", "Guide", DEFAULT_DATE),
        ("CU3", "Guide", DEFAULT_DATE),
    ],
    "postal_customers": [
        ("CU1", "Box 1", DEFAULT_DATE),
        ("CU2", "Box 2", DEFAULT_DATE),
    ],
    "order_headers": [
        ("OR1", "2024-01-06", "CU1"),
        ("OR2", "2024-01-07", "CU2"),
        ("OR3", "2024-01-06", "CU2"),
        ("OR4", "2024-03-01", "CU1"),
        ("OR5", "2024-04-01", "CU1"),
        ("OR6", "2024-04-01", "CU3"),
    ],
    "order_lines": [
        ("OR1", "PR1", 2, 50, DEFAULT_DATE),
        ("OR1", "PR2", 2, 50, DEFAULT_DATE),
        ("OR2", "PR1", 1, 150, DEFAULT_DATE),
        ("OR3", "PR2", 1, 150, DEFAULT_DATE),
        ("OR4", "PR1", 1, 0, DEFAULT_DATE),
        ("OR5", "PR1", 1, 80, DEFAULT_DATE),
        ("OR6", "PR2", 5, 10, DEFAULT_DATE),
    ],
    "stock_counts": [
        ("ST1", "PR1", 10, "2024-01-31 09:00"),
        ("ST2", "PR1", 0, "2024-01-31 09:00"),
        ("ST3", "PR2", 10, "2024-01-31 09:00"),
    ],
}

# A later snapshot: a new stock count, ST3 relocated, a new store ST0, a corrected order line, and CU2 as a travel customer.
SMALL_TABLES_UPDATED: Tables = {
    **SMALL_TABLES,
    "stores": [
        ("ST0", "HN", None, DEFAULT_DATE),
        *SMALL_TABLES["stores"][:2],
        ("ST3", "DN", "000-3", DEFAULT_DATE),
    ],
    "travel_customers": [
        *SMALL_TABLES["travel_customers"],
        ("CU2", "Guide", DEFAULT_DATE),
    ],
    "order_lines": [
        (*line[:2], 9, *line[3:]) if line[0] == "OR5" else line
        for line in SMALL_TABLES["order_lines"]
    ],
    "stock_counts": [
        ("ST1", "PR1", 7, "2024-02-29 09:00"),
        *SMALL_TABLES["stock_counts"][1:],
    ],
}

CITY_NAMES = [
    "Port A",
    "Port A",
    "port a",
    "Pert\nB",
    "row",
    "",
    "St. `Q`, Upper",
    "Đèo Cả",
    "x-ĐÈO",
    "😀",
    "￮",
]
DESCRIPTIONS = [
    "steel pan",
    "steel pan",
    "STEEL pan ",
    "café cup",
    "café cup",
    "",
    "100%_\\ steel",
]
PERSON_NAMES = ["Van Jor", "Van Jor", "van\nJOR", "Jor Van", " ", "N" * 200]
DAYS = [
    "0999-12-31",
    "2022-12-31",
    "2023-01-01",
    "2023-03-04",
    "2023-11-05",
    "2024-02-29",
    "2024-03-01",
]
DAYS += [
    "2024-03-31",
    "2024-06-30",
    "2024-07-01",
    "2024-10-03",
    "2024-10-04",
    "2024-12-31",
    "2025-01-01",
]
TIMES = ["00:00:00", "02:30:00", "23:59:59.999999"]
INVALID_CODES = [
    None,
    "",
    " P1",
    "p1",
    "X" * 21,
    "😀" * 20,
    "😀" * 21,
    "'; DROP TABLE x; --",
]
INVALID_DATES = [
    None,
    "",
    "2025-02-30",
    "2025-1-7",
    "2025-01-07\n",
    "2025-01-07 00:00:00",
    "0000-01-01",
    "２０２５-01-07",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "0",
    "-0",
    "-2",
    " 3 ",
    "3\n",
    "\t3",
    "+3",
    "2.5",
    ".5",
    "5.",
    ".",
    "1e3",
    "1E-2",
    "1e",
]
EDGE_CASE_NUMBERS += [
    "9.999",
    "1e999",
    "NaN",
    "Infinity",
    "12,50",
    "3d",
    "0x10",
    "３",
    "007",
]
EDGE_CASE_NUMBERS += ["9" * 9, "9" * 10, "9" * 17, MAX_PRICE]


def generate_edge_case_tables(seed: int = 1) -> Tables:
    """Generate source tables with orphaned foreign keys, duplicate rows, ties, name collisions and extreme values."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> str:
        return f"{choice(DAYS[1:])} {choice(TIMES)}"

    def shuffle_with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 3)
        return rng.sample(rows, len(rows))

    def maybe_corrupt(valid_value: str, bad_values: list[str | None]) -> str | None:
        return choice(bad_values) if rng.random() < 0.15 else valid_value

    # The last codes in each list are orphaned foreign keys: other tables reference them, but they have no parent row.
    cities = [f"CY{index}" for index in range(len(CITY_NAMES))] + ["cy0", "CY0 ", ""]
    stores = [f"S{index}" for index in range(24)] + ["A-NEW", "Z-NEW"]
    products = ["", "P00000001", *[f"P{index}" for index in range(9)], "GONE"]
    customers = ["", *[f"C{index}" for index in range(40)], "A-NEW", "Z-NEW"]
    orders = [f"{choice(['SO', 'IMP', 'imp'])}-{index}" for index in range(260)]
    prices = [0, "0.01", 5, 5, 10, "19.99"] * 9 + [MAX_PRICE]
    quantities = [1, 1, 2, 5] * 12 + [MAX_INT]

    def make_customer_row(code: str) -> tuple:
        return code, choice(PERSON_NAMES), choice(cities), choice(DAYS)

    def make_intake_row(intake_id: int) -> tuple:
        order = maybe_corrupt(
            choice([*orders[-25:], "IMP-A", "IMP-B", "WEB-A"]), INVALID_CODES
        ), maybe_corrupt(choice(DAYS), INVALID_DATES)
        codes = maybe_corrupt(choice(customers), INVALID_CODES), maybe_corrupt(
            choice(products), INVALID_CODES
        )
        numbers = maybe_corrupt(choice("123"), EDGE_CASE_NUMBERS), maybe_corrupt(
            choice(["4", "4.5", "4.50"]), EDGE_CASE_NUMBERS
        )
        return intake_id, *order, *codes, *numbers, choice([None, random_timestamp()])

    sold_products = [*products[:9], "GONE"]
    offices = zip(cities, CITY_NAMES)
    order_line_keys = [
        (order, product)
        for order in orders
        for product in rng.sample(sold_products, choice([0, 1, 3, 7]))
    ]
    stock_count_keys = sorted(
        {
            (choice(stores[3:]), choice(products[1:6] + ["GONE"]), random_timestamp())
            for _ in range(700)
        }
    )
    return {
        "offices": [
            (code, name, "Office", choice(["East", "", None]), DEFAULT_DATE)
            for code, name in offices
        ],
        "stores": [
            (code, choice(cities), choice(["000", None]), DEFAULT_DATE)
            for code in stores[:-2]
        ],
        "products": [
            (
                code,
                choice(DESCRIPTIONS),
                choice(["", None]),
                choice([1, None]),
                choice([0, 5, -3, MAX_PRICE]),
                random_timestamp(),
            )
            for code in products[:-1]
        ],
        "customers": [make_customer_row(code) for code in customers[:-2]],
        "travel_customers": [
            (code, "Guide", random_timestamp()) for code in customers[::2]
        ],
        "postal_customers": [
            (code, "Box", random_timestamp()) for code in customers[::3]
        ],
        "order_headers": [
            (code, choice(DAYS), choice(customers)) for code in orders[:-6]
        ],
        "order_lines": shuffle_with_duplicates(
            [
                (*key, choice(quantities), choice(prices), random_timestamp())
                for key in order_line_keys
            ]
        ),
        "stock_counts": shuffle_with_duplicates(
            [
                (store, product, choice([0] * 9 + quantities), counted_at)
                for store, product, counted_at in stock_count_keys
            ]
        ),
        "store_changes": shuffle_with_duplicates(
            [
                (
                    change_id,
                    choice(stores[14:]),
                    choice(cities),
                    choice(["000", None]),
                    random_timestamp(),
                )
                for change_id in range(-3, 27)
            ]
        ),
        "customer_changes": shuffle_with_duplicates(
            [
                (
                    change_id,
                    *make_customer_row(choice(customers[25:])),
                    random_timestamp(),
                )
                for change_id in range(-3, 40)
            ]
        ),
        "order_intake": [
            make_intake_row(intake_id) for intake_id in rng.sample(range(900), 900)
        ],
    }
