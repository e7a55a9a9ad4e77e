"""Generate a small shop dataset with edge cases and key skew (a third of the rows share a key).

All data is synthetic, including the deliberately malformed API pages and cells.
"""

import json
import math
import random
from itertools import count

from tests.landing import address, at, cart, page, product, user

NAN, INF = math.nan, math.inf
BIG_ID = 2**62 + 1

TEXTS = [
    None,
    "",
    " \t\xa0\u3000",
    "None",
    "NA",
    "null",
    '"',
    '""',
    '#1, "big" \\ it\'s\\',
    "\x1c padded\u2003\n",
    "two\r\nlines\rand\nmore",
    "{'a': None}, [True]",
    "ÉCLAIR Посуда 小型 " + "\U0001f33f" * 30,
    "tag\U000e0001\x07\x7f",
]
PRICES = [
    None,
    NAN,
    INF,
    -1.0,
    0.0,
    0.004,
    1.015,
    2.675,
    20.0,
    20.004,
    50.0,
    100.0,
    999.0,
    999.01,
]
RATES = [None, NAN, -INF, -1.0, 0.0, 3.99, 4.0, 5.0, 7.5]
QUANTITIES = [None, NAN, INF, 1e30, 0.0, -2.7, 2.7, 300.0]
CATEGORIES = [
    None,
    "",
    " ",
    "kitchen",
    " KITCHEN\t",
    "Café",
    "посуда",
    "\U0001f33f",
    "\uff41",
]
DATES = [
    None,
    "",
    "pending",
    "06/05/2024",
    "1718807699000",
    "2024-02-30T10:00:00Z",
    "2024-03-01T25:00:00Z",
    "2024-03-01T10:00:00",
    "2024-03-01T10:00:00Z\n",
    "2024-03-01T10:00:00.1234567Z",
    "1970-01-01T00:00:00.000Z",
    "1970-01-01T02:00:00+05:30",
    "2024-03-31T23:45:00.123456Z",
    "2024-04-01T00:15:00.123456Z",
    "2024-04-01T00:45:00.123457Z",
    "2024-09-30T20:00:00-08:00",
]

# Synthetic response bodies and cells, deliberately malformed.
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "<html>Back shortly</html>",
    '{"status":"error"}',
    '[{"id":1},{"id":2,"password":"made-up-sec',
    '[{"id":1}] and more',
    '[{"id":1}],[{"id":2}]',
    '[{"id":1},null]',
    '[{"id":1},7]',
    '["{\\"id\\":1}"]',
    '[[{"id":1}]]',
    "[{'id':1}]",
]
MALFORMED_CELLS = [
    "<unreadable>",
    "None",
    "7",
    "{'a': 1",
    "{'a': 1} x",
    "{'a': null}",
    "[1]",
    " ",
]


class RecordGenerator:
    """Seeded random record generator. Most values are valid so that reports are non-empty."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.seqs = count(1, 3)

    def sometimes(self, edge_cases, default, probability=0.25):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def key(self, max_id):
        skewed_key = (
            1 if self.random.random() < 1 / 3 else self.random.randint(2, max_id)
        )
        return self.sometimes([None, BIG_ID, -5], skewed_key, 0.06)

    def fetched_at(self):
        return at(
            hours=self.random.choice([0, 12, 24, 48]), days=self.random.choice([0, 100])
        )

    def product(self, max_id):
        valid_rate = self.random.randint(20, 50) / 10
        rating = {
            "rate": self.sometimes(RATES, valid_rate),
            "count": self.sometimes([None, 0, -3], self.random.randint(1, 200)),
        }
        return product(
            next(self.seqs),
            self.key(max_id),
            title=self.sometimes(
                TEXTS, self.random.choice(["Tall Mug", "tall\xa0 MUG ", "Lamp"])
            ),
            price=self.sometimes(PRICES, self.random.choice([9.99, 12.5, 30.0]), 0.4),
            description=self.sometimes(TEXTS, "Holds tea."),
            category=self.sometimes(CATEGORIES, "kitchen", 0.6),
            rating=self.sometimes([None], rating, 0.1),
            fetched_at=self.fetched_at(),
        )

    def cart(self, max_id):
        line_items = [
            self.sometimes(
                [None], (self.key(70), self.sometimes(QUANTITIES, 2.0)), 0.05
            )
            for _ in range(self.random.choice([0, 1, 2, 3, 6]))
        ]
        placed_at = at(
            days=self.random.randrange(0, 300, 5),
            minutes=self.random.choice([0, 30, 61]),
        )
        record = cart(
            next(self.seqs),
            self.key(max_id),
            *line_items,
            version=self.random.choice([None, 0, 0, 1, 2]),
            userId=self.key(45),
            date=self.sometimes(DATES, placed_at.isoformat()),
            fetched_at=self.fetched_at(),
        )
        return self.sometimes([{**record, "products": None}], record, 0.04)

    def user(self, max_id):
        home_address = address(
            city=self.sometimes(TEXTS, " KILNBY"), street=self.sometimes(TEXTS, "Row")
        )
        name = {
            "firstname": self.sometimes(TEXTS, "Ada"),
            "lastname": self.sometimes(TEXTS, "D'Or"),
        }
        emails = [
            None,
            "",
            " ",
            "no-at",
            "a@b@c",
            "@b",
            "a b@c",
            " É@Shop.Example\n",
            "555",
        ]
        return user(
            next(self.seqs),
            self.key(max_id),
            address=self.sometimes(
                [None, address(geolocation=None, zipcode=None)], home_address, 0.15
            ),
            email=self.sometimes(
                emails, f"u{self.random.randint(1, 400)}@shop.example"
            ),
            username=self.sometimes(TEXTS, "Ada_1"),
            name=self.sometimes([None], name, 0.1),
            phone=self.sometimes(
                [None, "", "000-000", "(555)", "5-5-5"], f"1-{next(self.seqs)}"
            ),
            fetched_at=self.fetched_at(),
        )

    def with_resent(self, rows):
        resent_rows = [
            {**row, "seq": next(self.seqs)} for row in self.random.sample(rows, 12)
        ]
        return self.shuffled(rows + resent_rows)

    def with_copies(self, rows):
        return self.shuffled(rows + self.random.sample(rows, 12))

    def shuffled(self, rows):
        return self.random.sample(rows, len(rows))

    def snapshot(self, row, *nested_columns):
        row = _non_finite_to_none(row)
        valid_cells = {
            name: None if row[name] is None else repr(row[name])
            for name in nested_columns
        }
        cells = {
            name: self.sometimes([*MALFORMED_CELLS, ""], cell)
            for name, cell in valid_cells.items()
        }
        if "price" in row:
            price = None if row["price"] is None else str(row["price"])
            cells["price"] = self.sometimes(
                ["$4.99", "4,50", "1e2", "NaN", "4d", ".5", ""], price
            )
        return {**row, **cells}

    def pages(self, rows_by_endpoint):
        responses = []
        for endpoint, rows in rows_by_endpoint.items():
            payloads = [self.as_sent(_non_finite_to_none(row)) for row in rows]
            valid_bodies = [page(0, endpoint, payloads[i::6])["body"] for i in range(6)]
            indented = json.dumps(
                json.loads(valid_bodies[0]), indent=2, ensure_ascii=False
            )
            bodies = [
                *valid_bodies,
                valid_bodies[1],
                f"\n{indented} ",
                "[]",
                " [ ] ",
                "[{}]",
                *MALFORMED_BODIES,
            ]
            responses += [(endpoint, text) for text in bodies]
        responses += [("Products", '[{"id":999}]'), ("reviews", "<html>")]
        return [
            page(
                index * 2,
                endpoint,
                body,
                status=self.sometimes([None, 204, 429, 503], 200, 0.5),
            )
            for index, (endpoint, body) in enumerate(self.shuffled(responses))
        ]

    def as_sent(self, row):
        extra_fields = [{"stock": v} for v in (0, "low", {"left": [1]}, None)]
        extra_fields += [
            {"tags": []},
            {"on.sale": False},
            {"position": "5"},
            {"ID": 3},
            {"CITY": "x"},
        ]
        row = {**row, **self.sometimes(extra_fields, {}, 0.5)}
        if "price" in row:
            row["price"] = self.sometimes(
                ["12.5", "call us", True, [1], {"a": 1}], row["price"]
            )
        return {
            k: v for k, v in row.items() if v is not None or self.random.random() < 0.5
        }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every landing table, keyed by table name."""
    generator = RecordGenerator(seed)
    products = generator.with_resent([generator.product(60) for _ in range(140)])
    products.append(product(0, 61, description="long " * 8_000))
    carts = generator.with_resent([generator.cart(300) for _ in range(330)])
    users = generator.with_resent([generator.user(40) for _ in range(80)])
    return {
        "raw_products": products,
        "raw_carts": carts,
        "raw_users": users,
        "product_updates": generator.with_copies(
            [generator.product(66) for _ in range(120)]
        ),
        "cart_updates": generator.with_copies(
            [generator.cart(330) for _ in range(120)]
        ),
        "user_updates": generator.with_copies([generator.user(46) for _ in range(60)]),
        "api_pages": generator.pages(
            {"products": products, "carts": carts, "users": users}
        ),
        "snapshot_products": [generator.snapshot(row, "rating") for row in products],
        "snapshot_carts": [generator.snapshot(row, "products") for row in carts],
        "snapshot_users": [generator.snapshot(row, "address", "name") for row in users],
    }


def _non_finite_to_none(value):
    if isinstance(value, dict):
        return {key: _non_finite_to_none(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_non_finite_to_none(item) for item in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value
