"""Generate a small random export covering the edge cases the schema allows.

It includes ties, nulls, duplicate feed rows, negative and 64-bit ids, hot keys, orphaned foreign keys,
cycles and timestamps that fall in a daylight saving gap. All names, addresses, national ids and
corrupt payloads are synthetic.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

LARGE_ID = 5_000_000_000
NAMES = [
    *("Saw", "saw", "Saw ", " SAW", "Long  saw", "long saw", 'Pipe 3/4", blue'),
    *("Łom", "łom", "～", "🔧", "🔧" * 100),
]
EMAILS = [
    *("a@x.example", "A@X.example", "b@x.example\n"),
    *("b@x.example\r", " c@x.example", "é@x.example", "a@b", "none", ""),
]
PHONES = ["555-0100 1", "(555) 01001", "5550102", "000", "5" * 20]
NATIONAL_IDS = [
    "12345678903",
    "00000000000",
    "12345678901",
    "",
    "123",
    "1234567890\n",
    "\u0661" * 11,
]
PRICES = ["0", "0.01", "1.50", "1.50", "9.99", "1234.56"]
QUANTITIES = ["0", "1", "1", "2", "2", "0.333", "-1.5", "7", "1000000.001"]
ORDER_TIMES = [
    "2021-01-02 08:00",
    "2021-12-31 23:59:59.999999",
    "2022-01-01",
    "2022-01-14 12:00",
    "2022-01-15",
    "2022-02-01",
    "2023-03-12 02:30",
    "2023-12-31 10:00",
    "2024-01-01",
    "2024-02-29 23:59:59.999999",
    "2024-10-02 23:00",
    "2024-10-03",
    "2024-11-03 01:30",
    "2024-12-01",
    "2024-12-31",
    "2024-12-31 00:00:00.000001",
    "2025-01-01",
]
FEED_TIMES = [
    "2024-12-31 23:00",
    "2025-01-01",
    "2025-01-01 23:00",
    "2025-01-02",
    "2025-01-02 00:00:00.000001",
    "2025-02-28 23:59:59.999999",
    "2025-03-08 03:00",
    "2025-03-09 02:30",
]
NUMBER_TEXTS = [
    *(
        "0",
        "007",
        " 1.005 ",
        "1e2",
        ".5",
        "5.",
        "+3",
        "-0",
        "-0.001",
        "2.0",
        "127.5",
        "1e-50",
        "1e400",
        "99999999.995",
    ),
    *(
        "nan",
        "-NaN",
        "Inf",
        "-infinity",
        "12,50",
        "1_0",
        "1d",
        "1\n",
        "\t1",
        "１",
        " ",
        "",
        "9" * 20,
    ),
]
FILE_NAMES = [
    *("a.csv", "a.csv", "_b.csv", "Ż 100%+.CSV"),
    *("c.d.json", "c.d.json", "_e.JSON", "f.csv.tmp", "ż" * 120 + ".csv"),
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"\n\n",
    b"\xff\xfe",
    b"product_name,unit_price\n\xb3om,1\n",
    "\ufeffproduct_name,unit_price\nSaw,1\n".encode(),
    "\ufeff[]".encode(),
    b"product_name;unit_price\nSaw;1\n",
    b'"a,b"\r\n"1,""x,y"""\r\n""\r\n"2"\r\n',
    b'"a,b"\n"1,2",3\n',
    b'a,a,,b\r1,2\r\r3,4,5,6,7\r""\r \r',
    b"a,b",
    b"[]",
    b'{"product_name": "Saw", "unit_price": 1}',
    b'[{"product_name": "Saw", "unit_price": 1}, {"prod',
    b"404 not found",
    b"null",
    b'[null, 1.5, "{\\"a\\": 1}", true, [], [{"a": 1}], {}, {"": 2}]',
]


def generate_edge_case_tables(seed):
    return _ExportGenerator(random.Random(seed)).tables()


class _ExportGenerator:
    def __init__(self, rng):
        self.rng = rng
        self.pick = rng.choice
        self.category_ids = [-1, 2, 7, 8, LARGE_ID]
        self.supplier_ids = [0, 3, 7, LARGE_ID]
        self.product_ids = [-3, *range(1, 28), LARGE_ID]
        self.employee_ids = [-2, *range(1, 40), LARGE_ID]
        self.order_ids = [-5, *range(1, 90), LARGE_ID]

    def maybe(self, values):
        return None if self.rng.random() < 0.15 else self.pick(values)

    def product_id(self):
        """Return a skewed product id: one hot key a third of the time, and sometimes an unknown or not yet assigned id."""
        return (
            1
            if self.rng.random() < 1 / 3
            else self.pick(
                [*self.product_ids, 99, LARGE_ID + 2, LARGE_ID + 4, LARGE_ID + 6]
            )
        )

    def tables(self):
        categories = zip(self.category_ids, ["Tools", "Tools", "tools", "IT", "Świece"])
        inventory_keys = {
            (self.pick([-4, 3, 3, 5, 9]), self.pick([*self.product_ids[:14], 99]))
            for _ in range(40)
        }
        return {
            "product_categories": [
                {"category_id": i, "category_name": n} for i, n in categories
            ],
            "warehouses": [
                {"warehouse_id": i, "warehouse_name": "Depot"} for i in (5, 3, LARGE_ID)
            ],
            "suppliers": [{"supplier_id": i, **self.firm()} for i in self.supplier_ids],
            "customers": [
                {"customer_id": i, **self.firm()} for i in (-1, *range(1, 12), LARGE_ID)
            ],
            "employees": [
                self.employee(index) for index in range(len(self.employee_ids))
            ],
            "products": [self.product(i) for i in self.product_ids],
            "inventory": [
                {"warehouse_id": w, "product_id": p, "quantity": self.maybe(QUANTITIES)}
                for w, p in sorted(inventory_keys)
            ],
            "order_headers": [{"order_id": i, **self.order()} for i in self.order_ids],
            "order_details": [
                line for i in (*self.order_ids, 777) for line in self.lines(i)
            ],
            "order_changes": self.with_repeats(
                [self.change(i) for i in self.rng.sample(range(-9, 900), 300)]
            ),
            "product_requests": self.with_repeats(
                [self.request(i) for i in self.rng.sample(range(-9, 900), 250)]
            ),
            "deliveries": self.deliveries(),
        }

    def with_repeats(self, rows):
        return rows + self.rng.choices(rows, k=len(rows) // 10)

    def firm(self):
        return {
            "company_name": self.pick(NAMES),
            "email": self.maybe(EMAILS),
            "phone": self.maybe(PHONES),
        }

    def employee(self, index):
        reports_to_previous = self.rng.random() < 0.75
        return {
            "employee_id": self.employee_ids[index],
            "first_name": "Test",
            "last_name": "Person",
            "hire_date": "2020-01-01",
            "email": self.maybe(EMAILS),
            "manager_id": (
                self.employee_ids[index - 1]
                if reports_to_previous
                else self.pick([None, 404, index, index + 2])
            ),
            "national_id": self.maybe(NATIONAL_IDS),
        }

    def product(self, product_id):
        return {
            "product_id": product_id,
            "product_name": self.pick(NAMES),
            "category_id": self.maybe([*self.category_ids, 404]),
            "supplier_id": self.maybe([*self.supplier_ids, 404]),
            "unit_price": self.pick(PRICES),
            "discontinued": self.maybe([0, 0, 1, 2]),
            "created_at": self.maybe(["2020-01-01", "2020-01-01", "2021-03-01"]),
            "updated_at": self.maybe(["2024-01-01", "2030-01-01"]),
            **{
                name: self.maybe(QUANTITIES)
                for name in ("units_in_stock", "units_on_order", "reorder_level")
            },
        }

    def order(self):
        order_date = datetime.fromisoformat(self.pick(ORDER_TIMES))
        offset_dates = [
            order_date + timedelta(hours=hours) for hours in (-30, 0, 30, 100, 900)
        ]
        return {
            "customer_id": self.maybe([1, 1, 2, 3, 4, 5, LARGE_ID, 404]),
            "employee_id": self.maybe([*self.employee_ids, 404]),
            "order_date": self.maybe([order_date]),
            "required_date": self.maybe(offset_dates),
            "shipped_date": self.maybe(offset_dates),
            "ship_city": self.maybe(["🏠" * 50, "x" * 51]),
            "ship_country": self.maybe(["Aland", "aland", ""]),
            "status": self.maybe(
                ["NEW", "CANCELLED", " cancelled ", "CANCELLED\n", "x" * 21]
            ),
        }

    def lines(self, order_id):
        product_ids = self.rng.sample(
            [1, 2, 3, 4, 5], self.rng.randint(0, 5)
        ) + self.rng.sample(
            [-3, *range(6, 16), 99, LARGE_ID + 4], self.rng.randint(0, 2)
        )
        return [
            {
                "order_id": order_id,
                "product_id": product_id,
                "unit_price": self.pick(PRICES),
                "quantity": self.pick(QUANTITIES),
                "discount": self.maybe(["0", "0.15", "1.25", "-0.05"]),
            }
            for product_id in product_ids
        ]

    def change(self, change_id):
        line = {
            "product_id": self.maybe([self.product_id()]),
            "unit_price": self.maybe(PRICES),
            "quantity": self.maybe(QUANTITIES),
            "discount": self.maybe(["0.10"]),
        }
        entity, values = self.pick(
            [("LINE", line), ("LINE", line), ("ORDER", self.order())]
        )
        return {
            "change_id": change_id,
            "changed_at": self.pick(FEED_TIMES),
            "received_at": self.pick(FEED_TIMES[1:6]),
            "entity": entity,
            "op": self.pick(["INSERT", "INSERT", "INSERT", "UPDATE", "DELETE"]),
            "order_id": self.pick([*self.order_ids[:9], 500, 500, 501, 502, 777]),
            "user_name": self.maybe(["clerk"]),
            **values,
        }

    def request(self, request_id):
        op = self.pick(["ADD", "UPDATE", "UPDATE", "UPDATE", "DELETE", "add"])
        return {
            "request_id": request_id,
            "requested_at": self.pick(FEED_TIMES),
            "op": op,
            "product_id": (
                self.pick([None, None, 7])
                if op == "ADD"
                else self.maybe([self.product_id()])
            ),
            "product_name": self.maybe([*NAMES, "", "x" * 101, None, None]),
            "category_id": self.maybe([*self.category_ids, 404]),
            "supplier_id": self.maybe([*self.supplier_ids, 404]),
            "unit_price": self.maybe(
                [
                    *PRICES,
                    "1.4950",
                    "0.0049",
                    "-5",
                    "99999999.9949",
                    "99999999.995",
                    "-1e8",
                ]
            ),
            "units_in_stock": self.maybe(QUANTITIES),
            "reorder_level": self.maybe(QUANTITIES),
            "user_name": self.maybe(["clerk"]),
        }

    def record(self, record_type, mixed_types):
        """Generate a record with mostly valid values. With ``mixed_types``, some are non-string JSON values."""

        def pick_value(typical, edge_cases):
            non_strings = (
                [None, 7, 2.0, 2.5, 1e21, True, [], {"a": 1}] if mixed_types else []
            )
            return (
                self.pick(typical)
                if self.rng.random() < 0.85
                else self.pick(self.pick([edge_cases, non_strings or edge_cases]))
            )

        edge_case_texts = ["", " ", "x" * 51, "x" * 101, "two\r\nlines"]
        if record_type == "product":
            numeric_columns = self.rng.sample(
                ["units_in_stock", "units_on_order", "reorder_level", "discontinued"], 2
            )
            return {
                "product_name": pick_value(NAMES, edge_case_texts),
                "unit_price": pick_value(PRICES + NUMBER_TEXTS[:9], NUMBER_TEXTS),
                "category_id": pick_value(
                    ["-1", "2", " 7 ", str(LARGE_ID)], NUMBER_TEXTS
                ),
                "supplier_id": pick_value(["0", "3"], NUMBER_TEXTS),
                **{
                    name: pick_value(NUMBER_TEXTS, NUMBER_TEXTS)
                    for name in numeric_columns
                },
            }
        if record_type == "customer":
            return {
                "company_name": pick_value(NAMES, edge_case_texts),
                "email": pick_value(EMAILS[:3], EMAILS),
                "phone": pick_value(PHONES, edge_case_texts),
            }
        return {
            "employee_id": pick_value(
                [str(number) for number in range(30, 70)], NUMBER_TEXTS
            ),
            "first_name": pick_value(["Test"], edge_case_texts),
            "last_name": pick_value(NAMES, edge_case_texts),
            "email": pick_value(
                [f"{number}@x.example" for number in range(30)], EMAILS
            ),
            "hire_date": pick_value(
                ["2024-02-29", "2022-1-5"],
                ["2023-02-29", "22-01-05", "0000-01-01", "2022-01", ""],
            ),
            "job_title": pick_value(["clerk"], edge_case_texts),
            "salary": pick_value(["4500", "-1.005"], NUMBER_TEXTS),
        }

    def csv_payload(self):
        record_type = self.pick(["product", "customer", "employee", "employee"])
        header = [
            *self.record(record_type, False),
            *self.pick([[], [], ["company_name"]]),
        ]
        self.rng.shuffle(header)
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer, header[self.rng.random() < 0.3 :], extrasaction="ignore"
        )
        writer.writeheader()
        writer.writerows(
            self.record(record_type, False) for _ in range(self.rng.randint(0, 25))
        )
        return buffer.getvalue().encode()

    def json_payload(self):
        record_types = self.rng.choices(
            ["product", "customer", "employee"], [3, 3, 1], k=self.rng.randint(0, 25)
        )
        return json.dumps(
            [self.record(record_type, True) for record_type in record_types],
            ensure_ascii=self.pick([True, False]),
        ).encode()

    def master_payload(self):
        ids = [7, 20, 20, 21, "022", 23.0, "x", None, True]
        names = [*NAMES, "", 5, None, "x" * 101]
        records = [
            {key: self.pick(ids) for key in ("category_id", "supplier_id")}
            | {key: self.pick(names) for key in ("category_name", "company_name")}
            for _ in range(12)
        ]
        return json.dumps([*records, 3]).encode()

    def deliveries(self):
        rows = [
            ("file", name, None, None, payload)
            for payload in MALFORMED_PAYLOADS
            for name in ("x.csv", "x.json")
        ]
        for name in FILE_NAMES * 6:
            payload = (
                self.json_payload()
                if name.lower().endswith("json")
                else self.csv_payload()
            )
            rows += [("file", name, None, None, payload)] * self.pick([1, 1, 1, 2])
        for payload in [*MALFORMED_PAYLOADS, *(self.json_payload() for _ in range(20))]:
            data_type = self.maybe(["products", "customers", "Products"])
            rows.append(
                (
                    "api",
                    "https://partner.example/feed",
                    data_type,
                    self.maybe([200, 200, 399, 400]),
                    payload,
                )
            )
        for data_type in ("categories", "suppliers", "other") * 2:
            rows.append(("master", "list", data_type, None, self.master_payload()))
        columns = ("channel", "source_name", "data_type", "http_status", "payload")
        ids = self.rng.sample([*range(-5, 300), LARGE_ID], len(rows))
        return [
            {
                "delivery_id": delivery_id,
                "received_at": self.pick(FEED_TIMES),
                **dict(zip(columns, row)),
            }
            for delivery_id, row in zip(ids, rows)
        ]
