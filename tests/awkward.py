"""A small edge-case dataset that satisfies only its key and required-column constraints.

It contains orphaned foreign keys, tied names and amounts, boundary and out-of-range values,
negative and very large ids, hot keys covering a third of a table, and duplicate feed rows. All
data, including the names, contact details and deliberately malformed text, is synthetic.
"""

import random
from datetime import datetime, timedelta

LARGE_ID = 2**62

EDGE_CASE_STRINGS = [
    "",
    " ",
    "Ann",
    "ann",
    "Ann ",
    "Émile",
    "ﬁne",
    "😀",
    'say "hi", twice',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "\\N",
    "NULL",
    "#1",
    "two\nlines",
    "two\r\nlines\r",
    "\ttab\x00nul",
    "\ufeffmark",
]

# Year boundaries, cutoffs used by the jobs, and a time in New York's daylight saving gap.
EDGE_CASE_TIMESTAMPS = [
    datetime(2023, 1, 1),
    datetime(2023, 6, 30, 23, 59, 59, 999999),
    datetime(2023, 7, 1),
    datetime(2023, 12, 28),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 10, 1, 59),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 9, 30, 23, 59, 59, 999999),
    datetime(2024, 10, 1),
    datetime(2024, 12, 30),
    datetime(2025, 1, 1),
]
UPDATE_TIMESTAMPS = [
    datetime(2024, 11, 5),
    datetime(2025, 1, 1),
    datetime(2025, 1, 31, 23, 59, 59, 999999),
    datetime(2025, 2, 1),
    datetime(2025, 2, 1, 9),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 4, 1),
    datetime(2025, 5, 5),
]
ONE_MICROSECOND = timedelta(microseconds=1)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all twelve source tables, keyed by table name."""
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    regions = [1, 2, 3, 4]
    categories = [-1, 2, 3, 4, LARGE_ID]
    branches = [-7, 2, 3, 4, 5, 6, 7, 8, LARGE_ID]
    employees = [-3, *range(1, 12), LARGE_ID]
    products = [-5, *range(1, 30), LARGE_ID]
    customers = [-9, *range(1, 46), LARGE_ID]
    orders = [-2, *range(1, 500), LARGE_ID]

    def tables(self) -> dict[str, list[tuple]]:
        orders, items = self._sales()
        order_headers = self._headers()
        return {
            "retail_regions": list(
                zip(self.regions, ["North", "North", "north", "Empty"])
            ),
            "retail_categories": list(
                zip(self.categories, ["Teas", "Teas", "teas", "Tools", ""])
            ),
            "retail_branches": [
                (
                    branch_id,
                    self.choice(EDGE_CASE_STRINGS),
                    self.choice([1, 1, 2, 3, 99]),
                )
                for branch_id in self.branches
            ],
            "retail_employees": [
                self._employee(employee_id) for employee_id in self.employees
            ],
            "retail_products": [
                (
                    product_id,
                    self._filled(self.categories),
                    self.choice(EDGE_CASE_STRINGS),
                    self._price(),
                )
                for product_id in self.products
            ],
            "retail_customers": [
                (
                    customer_id,
                    EDGE_CASE_STRINGS[customer_id % len(EDGE_CASE_STRINGS)],
                    "Lee",
                    *self._contact(),
                )
                for customer_id in self.customers
            ],
            "retail_orders": orders,
            "retail_order_items": items,
            "product_updates": self._delivered(
                [self._update(update_id) for update_id in range(200)]
            ),
            "incoming_customers": self._delivered(
                [self._record(record_id) for record_id in range(150)]
            ),
            "incoming_orders": self._delivered(order_headers),
            "incoming_order_items": self._delivered(
                [
                    self._line(line_id, self.choice(order_headers))
                    for line_id in range(500)
                ]
            ),
        }

    def _filled(self, ids: list[int]) -> int:
        """Sample a non-null foreign key: the hot key, any valid id, or occasionally an orphan."""
        return self.choices([ids[1], self.choice(ids), 9999], [6, 12, 1])[0]

    def _any(self, ids: list[int]) -> int | None:
        return self._mostly(self._filled(ids), None)

    def _mostly(self, common_value: object, *rare_values: object) -> object:
        return common_value if self.random() < 0.9 else self.choice(rare_values)

    def _price(self) -> str:
        return self._mostly(
            self.choice(["1.00", "2.50", "0.10"]), "0.00", "-1.00", "0.30"
        )

    def _employee(self, employee_id: int) -> tuple:
        return (
            employee_id,
            self.choice(EDGE_CASE_STRINGS[:8]),
            "Lee",
            f"{employee_id}@staff.example",
            self._any(self.branches),
        )

    def _contact(self) -> tuple[str, str, str | None]:
        digits = f"{self.randrange(70):02}"
        phone = self.choice(
            [f"999 00{digits}", f"(999) 00-{digits}", "000-0000", "n/a 123456"]
        )
        suffix = self.randrange(70)
        email = self.choice(
            [f"é{suffix}@home.example", f" É{suffix}@HOME.example", "", " "]
        )
        return phone, email, self.choice([None, None, *EDGE_CASE_STRINGS])

    def _moment(self) -> datetime:
        if self.random() < 0.3:
            return self.choice(EDGE_CASE_TIMESTAMPS)
        return EDGE_CASE_TIMESTAMPS[0] + timedelta(
            days=self.randrange(730), seconds=self.randrange(86_400)
        )

    def _basket(self) -> list[tuple]:
        product_ids = {
            self._filled(self.products[:25])
            for _ in range(self.choice([0, 1, 1, 3, 12]))
        }
        if self.random() < 0.08:
            product_ids |= {3, 4, 10, 11, -5}
        return [
            (product_id, self._mostly(1, 0, -2, 7), self._price())
            for product_id in product_ids
        ]

    def _sales(self) -> tuple[list[tuple], list[tuple]]:
        orders = []
        items = [(777_777, 1, 1, "1.00"), (1001, 1, 1, "1.00")]
        customer_id, order_ts, branch_id, basket = None, None, None, []
        for order_id in self.orders:
            if order_ts is not None and self.random() < 0.15:
                order_ts += (
                    self.choice([0, 1]) * timedelta(seconds=120)
                    + self.choice([0, 1]) * ONE_MICROSECOND
                )
            else:
                customer_id = self._filled(self.customers)
                branch_id = self._filled(self.branches[:6])
                order_ts, basket = self._mostly(self._moment(), None), self._basket()
            orders.append(
                (order_id, customer_id, order_ts, branch_id, self._any(self.employees))
            )
            items += [(order_id, *line_item) for line_item in basket]
        orders += [
            (600, 2, EDGE_CASE_TIMESTAMPS[0], 7, None),
            (601, 3, EDGE_CASE_TIMESTAMPS[5], 2, 2),
        ]
        items += [(601, 2, 2**31 - 1, "99999999.99"), (601, 3, 1, "99999999.99")]
        return orders, items

    def _update(self, update_id: int) -> tuple:
        return (
            update_id,
            self._mostly(self._filled(self.products), None, 8888),
            self.choice(
                [None, self._filled(self.categories), self.choice(self.categories)]
            ),
            self.choice([None, "Teas", "teas", " Teas", "Tools", ""]),
            self._mostly(self.choice([None, None, "Ann"]), "😀" * 255, "x" * 256),
            self.choice([None, self._price()]),
            self.choice(UPDATE_TIMESTAMPS),
        )

    def _record(self, record_id: int) -> tuple:
        customer_id = self._any([*self.customers, *range(100, 160)])
        phone, email, address = self._contact()
        return (
            record_id,
            customer_id,
            self._mostly("Ann", None, "😀" * 255, "x" * 256),
            self._mostly("Lee", None, "x" * 256),
            self._mostly(phone, None, "9" * 30, "9" * 31),
            self._mostly(email, None, "e" * 100, "e" * 101),
            self._mostly(address, " " * 255, " " * 256),
            self.choice(UPDATE_TIMESTAMPS),
        )

    def _headers(self) -> list[tuple]:
        return [
            (
                order_id,
                self._mostly(self._any(self.customers), *range(100, 106)),
                self._mostly(
                    self.choice([self._moment(), self.choice(UPDATE_TIMESTAMPS)]), None
                ),
                self._any(self.branches),
                self._any(self.employees),
                self.random() < 0.5,
                self.choice(UPDATE_TIMESTAMPS)
                + self.choice([0, 1]) * timedelta(days=1),
            )
            for order_id in [*range(1, 20), *range(1000, 1200)]
        ]

    def _line(self, line_id: int, order_header: tuple) -> tuple:
        delay = self.choice(
            [timedelta(0), timedelta(hours=1), timedelta(hours=1) + ONE_MICROSECOND]
        )
        return (
            line_id,
            self._mostly(order_header[0], None, 555_555, 1001),
            self._any(self.products),
            self._mostly(self.randrange(1, 4), None, 0, -1, 40_000_000, -(2**31)),
            self._mostly(
                "2.50", None, "0.00", "99999999.99", "100000000.00", "9999999999.99"
            ),
            order_header[-1] + self.choice([-1, 1, 30]) * delay,
        )

    def _delivered(self, rows: list[tuple]) -> list[tuple]:
        """Simulate at-least-once delivery: duplicate some rows, repeat one heavily, and shuffle."""
        feed_rows = (
            rows + self.sample(rows, len(rows) // 5) + [rows[5]] * (len(rows) // 2)
        )
        self.shuffle(feed_rows)
        return feed_rows
