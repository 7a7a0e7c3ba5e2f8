"""The loading and catalogue rules applied to one row at a time in plain Python, to compare the jobs with."""

import csv
import io
import json
import re
from collections import defaultdict, namedtuple
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

Record = namedtuple("Record", "delivery_id seq file_format value")

UNREADABLE = object()
CUSTOMER_MAX_LENGTHS = {
    "contact_name": 100,
    "email": 100,
    "phone": 20,
    "address": 200,
    "city": 50,
    "country": 50,
}
EMPLOYEE_FIELDS = [
    "employee_id",
    "first_name",
    "last_name",
    "email",
    "hire_date",
    "job_title",
    "salary",
]

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def get_sorted_deliveries(tables, channel):
    chosen = (row for row in tables["deliveries"] if row["channel"] == channel)
    return sorted(chosen, key=lambda row: (row["received_at"], row["delivery_id"]))


def get_file_extension(delivery):
    return delivery["source_name"].lower().rpartition(".")[2]


def csv_rows(payload):
    try:
        return [
            row
            for row in csv.reader(io.StringIO((payload or b"").decode(), newline=None))
            if row
        ]
    except UnicodeDecodeError:
        return UNREADABLE


def csv_values(payload):
    rows = csv_rows(payload)
    if rows is UNREADABLE:
        return []
    return [dict(zip(rows[0], row + [""] * len(rows[0]))) for row in rows[1:]]


def json_document(payload):
    try:
        return json.loads((payload or b"").decode())
    except ValueError:
        return UNREADABLE


def json_values(payload):
    document = json_document(payload)
    return document if isinstance(document, list) else []


def parse_file_records(tables, wanted=lambda name: True):
    readers = {"csv": csv_values, "json": json_values}
    return [
        Record(delivery["delivery_id"], seq, get_file_extension(delivery), value)
        for delivery in get_sorted_deliveries(tables, "file")
        if get_file_extension(delivery) in readers and wanted(delivery["source_name"])
        for seq, value in enumerate(
            readers[get_file_extension(delivery)](delivery["payload"]), 1
        )
    ]


def parse_number(value, places, limit):
    """Return the rounded number, or None if the value is no number or reaches the limit."""
    if (
        not re.fullmatch(_NUMBER_PATTERN, str(value).strip(" "))
        or abs(Decimal(str(value))) > limit
    ):
        return None
    rounded = Decimal(str(value)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)
    return rounded if abs(rounded) < limit else None


def parse_money(value):
    return parse_number(value, 2, 10**8)


def parse_integer(value):
    return (
        int(value)
        if re.fullmatch(" *[+-]?[0-9]+ *", str(value))
        and -(2**63) <= int(value) < 2**63
        else None
    )


def parse_date(text):
    try:
        return (
            date(*map(int, text.split("-")))
            if re.fullmatch(r"[0-9]{4}(-[0-9]{1,2}){2}", text)
            else None
        )
    except ValueError:
        return None


def is_valid_name(value):
    return isinstance(value, str) and len(value) <= 100


def product_problem(value):
    if (
        not isinstance(value, dict)
        or not {"product_name", "unit_price"} <= value.keys()
    ):
        return "MISSING_FIELD"
    if not is_valid_name(value["product_name"]):
        return "BAD_NAME"
    price = str(value["unit_price"]).strip(" ")
    if not re.fullmatch(
        f"{_NUMBER_PATTERN}|[+-]?(nan|inf|infinity)", price, re.IGNORECASE
    ):
        return "BAD_PRICE"
    return "NEGATIVE_PRICE" if float(price) < 0 else None


def customer_problem(value):
    if not isinstance(value, dict) or "company_name" not in value:
        return "MISSING_FIELD"
    if not is_valid_name(value["company_name"]):
        return "BAD_NAME"
    if "email" in value and not re.fullmatch(
        r"(?ai)[\w.%+-]+@[a-z0-9.-]+\.[a-z]{2,}\n?", str(value["email"])
    ):
        return "BAD_EMAIL"
    return None


def classify_record(record):
    if product_problem(record.value) is None:
        return "product"
    if customer_problem(record.value) is None:
        return "customer"
    return "employee" if record.file_format == "csv" else "rejected"


def parse_product_row(value, tables):
    parents = []
    for key, parent in (
        ("category_id", "product_categories"),
        ("supplier_id", "suppliers"),
    ):
        parents.append(parse_integer(value.get(key)))
        if value.get(key) not in (None, "") and parents[-1] not in [
            row[key] for row in tables[parent]
        ]:
            return None
    price = parse_money(value["unit_price"])
    return (
        (value["product_name"], price, *parents)
        if value["product_name"] and price is not None
        else None
    )


def parse_customer_row(value):
    row = [value["company_name"]]
    for name, limit in CUSTOMER_MAX_LENGTHS.items():
        given = value.get(name)
        if isinstance(given, (bool, list, dict)) or len(str(given)) > limit:
            return None
        row.append(None if given in (None, "") else str(given))
    return tuple(row) if row[0] else None


def accept_employees(records, tables, unrouted=False):
    ids = {row["employee_id"] for row in tables["employees"]}
    emails = {row["email"] for row in tables["employees"]}
    accepted = {}
    for record in records:
        value = record.value if unrouted else {"email": "", **record.value}
        if not set(EMPLOYEE_FIELDS) <= value.keys():
            continue
        key, first, last, email, hired, title, salary = map(value.get, EMPLOYEE_FIELDS)
        if not (
            0 < len(first) <= 50
            and 0 < len(last) <= 50
            and len(email) <= 100
            and len(title) <= 100
        ):
            continue
        if (
            parse_integer(key) is None
            or not parse_date(hired)
            or (parse_money(salary) is None and (salary or not unrouted))
        ):
            continue
        if parse_integer(key) in ids or (email and email in emails):
            continue
        ids.add(parse_integer(key))
        emails.add(email)
        row = (
            parse_integer(key),
            first,
            last,
            email or None,
            parse_date(hired),
            title or None,
            parse_money(salary),
        )
        accepted[record[:2]] = row
    return accepted


def load(tables):
    """Return, per entity, the accepted rows by ``(delivery_id, seq)``, in order of arrival."""
    routed = {"product": [], "customer": [], "employee": [], "rejected": []}
    for record in parse_file_records(tables):
        routed[classify_record(record)].append(record)
    return {
        "product": {
            r[:2]: row
            for r in routed["product"]
            if (row := parse_product_row(r.value, tables))
        },
        "customer": {
            r[:2]: row
            for r in routed["customer"]
            if (row := parse_customer_row(r.value))
        },
        "employee": accept_employees(routed["employee"], tables),
    }


def build_ledger(tables):
    loaded = load(tables)
    records = parse_file_records(tables)
    rows = []
    for delivery in get_sorted_deliveries(tables, "file"):
        if parse := {"csv": csv_rows, "json": json_document}.get(
            get_file_extension(delivery)
        ):
            key = delivery["delivery_id"]
            status = "error" if parse(delivery["payload"]) is UNREADABLE else "archive"
            stored_name = "_20250301_000000.".join(
                delivery["source_name"].rsplit(".", 1)
            )
            total = sum(record.delivery_id == key for record in records)
            counts = [
                sum(delivery_id == key for delivery_id, _ in accepted)
                for accepted in loaded.values()
            ]
            rows.append((key, status, stored_name, total, *counts, total - sum(counts)))
    return rows


class Catalogue:
    """The products, changed by one request after another."""

    def __init__(self, tables):
        self.tables = tables
        self.products = {
            row["product_id"]: {**row, "added": False, "updates": 0}
            for row in tables["products"]
        }
        self.last_number = max([0, *self.products])
        self.used = {
            row["product_id"] for row in tables["order_details"] + tables["inventory"]
        }
        self.statuses = {}
        self.log = []
        self.archive = []

    def apply(self, *ops):
        distinct = {
            row["request_id"]: row
            for row in self.tables["product_requests"]
            if row["op"] in ops
        }
        for request in sorted(
            distinct.values(), key=lambda row: (row["requested_at"], row["request_id"])
        ):
            op = request["op"]
            status = self.statuses[request["request_id"]] = getattr(self, op.lower())(
                request
            )
            if status == "OK":
                operation, key = (
                    ("INSERT", self.last_number)
                    if op == "ADD"
                    else (op, request["product_id"])
                )
                self.log.append(
                    (
                        operation,
                        request["request_id"],
                        key,
                        request["requested_at"],
                        request["user_name"],
                    )
                )
        return self

    def add(self, request):
        if request["unit_price"] is not None and request["unit_price"] <= 0:
            return "BAD_PRICE"
        if request["category_id"] not in [
            row["category_id"] for row in self.tables["product_categories"]
        ]:
            return "NO_CATEGORY"
        if request["supplier_id"] not in [
            row["supplier_id"] for row in self.tables["suppliers"]
        ]:
            return "NO_SUPPLIER"
        if (
            not request["product_name"]
            or not is_valid_name(request["product_name"])
            or parse_money(request["unit_price"]) is None
        ):
            return "BAD_VALUE"
        self.last_number += 2
        self.products[self.last_number] = request | {
            "product_id": self.last_number,
            "unit_price": parse_money(request["unit_price"]),
            "units_in_stock": request["units_in_stock"] or 0,
            "reorder_level": request["reorder_level"] or 0,
            "added": True,
            "updates": 0,
        }
        return "OK"

    def update(self, request):
        if request["product_id"] not in self.products:
            return "NOT_FOUND"
        name = request["product_name"] or None
        price = parse_money(request["unit_price"])
        if len(name or "") > 100 or (
            price is None and request["unit_price"] is not None
        ):
            return "BAD_VALUE"
        product = self.products[request["product_id"]]
        patch = {
            "product_name": name,
            "unit_price": price,
            "units_in_stock": request["units_in_stock"],
        }
        product.update(
            {column: value for column, value in patch.items() if value is not None}
        )
        product["updates"] += 1
        return "OK"

    def delete(self, request):
        if request["product_id"] not in self.products:
            return "NOT_FOUND"
        if request["product_id"] in self.used:
            return "BLOCKED"
        product = self.products.pop(request["product_id"])
        kept = ("product_id", "product_name", "unit_price", "units_in_stock")
        self.archive.append({key: product[key] for key in kept})
        return "OK"


def simulate_order_entry(tables):
    """Return ``(change_id, outcome, stock_after, alert)`` for each write of the feed."""
    customers, employees = (
        {None, *(row[f"{name}_id"] for row in tables[f"{name}s"])}
        for name in ("customer", "employee")
    )
    levels = {row["product_id"]: row["reorder_level"] for row in tables["products"]}
    warehouse = min((row["warehouse_id"] for row in tables["warehouses"]), default=None)
    stock = {
        row["product_id"]: row["quantity"]
        for row in tables["inventory"]
        if row["warehouse_id"] == warehouse
    }
    orders = {row["order_id"] for row in tables["order_headers"]}
    lines = defaultdict(set)
    for row in tables["order_details"]:
        lines[row["order_id"]].add(row["product_id"])
    limits = {"status": 20, "ship_city": 50, "ship_country": 50, "ship_address": 200}
    feed = {
        (row["changed_at"], row["change_id"]): row for row in tables["order_changes"]
    }
    results = []
    for _, write in sorted(feed.items()):
        op = write["op"]
        order = write["order_id"]
        product = write["product_id"]
        is_order = write["entity"] == "ORDER"
        if op not in ("INSERT", "UPDATE", "DELETE") or write["entity"] not in (
            "ORDER",
            "LINE",
        ):
            continue
        if is_order:
            keys = orders
            key = order
            valid = all(
                len(write[name] or "") <= limit for name, limit in limits.items()
            )
            has_parents = (
                write["customer_id"] in customers and write["employee_id"] in employees
            )
        else:
            keys = lines[order]
            key = product
            valid = None not in (product, write["quantity"], write["unit_price"])
            has_parents = order in orders and product in levels
        faults = {
            "NOT_FOUND": op != "INSERT" and key not in keys,
            "BAD_VALUE": op != "DELETE" and not valid,
            "DUPLICATE": op == "INSERT" and key in keys,
            "NO_PARENT": op != "DELETE" and not has_parents,
            "HAS_LINES": op == "DELETE" and is_order and lines[order],
        }
        outcome = next(filter(faults.get, faults), "OK")
        after = None
        alert = None
        if outcome == "OK":
            (keys.remove if op == "DELETE" else keys.add)(key)
            if op != "DELETE" and not is_order and warehouse is not None:
                stocked = product in stock
                before = stock.get(product, 0)
                after = stock[product] = (
                    None if before is None else before - write["quantity"]
                )
                alert = (
                    stocked
                    and None not in (after, levels[product])
                    and after <= levels[product]
                )
        results.append((write["change_id"], outcome, after, alert))
    return results


def restore(tables):
    """Return the outcome of each restore request."""
    stored = {row["product_id"] for row in tables["products"]}
    by_age = sorted(
        tables["archived_records"],
        key=lambda row: (row["deletion_date"] or datetime.min, row["archive_id"]),
    )
    images = {
        row["record_id"]: row
        for row in by_age
        if row["table_name"] == "products" and row["record_id"] is not None
    }
    results = []
    requests = {
        (row["requested_at"], row["request_id"], row["product_id"])
        for row in tables["restore_requests"]
    }
    for _, request, key in sorted(requests):
        outcome = (
            (
                "EXISTS"
                if key in stored
                else "BAD_IMAGE" if key in images else "NOT_ARCHIVED"
            ),
            *[None] * 4,
        )
        image = outcome[0] == "BAD_IMAGE" and json_document(
            (images[key]["record_data"] or "").encode()
        )
        if isinstance(image, dict):
            name = image.get("product_name")
            price = parse_money(image.get("unit_price"))
            given = image.get("units_in_stock", 0)
            units = parse_number(given, 3, 10**12)
            if (
                name
                and is_valid_name(name)
                and price is not None
                and (given is None or units is not None)
            ):
                outcome = ("OK", images[key]["archive_id"], name, price, units)
                stored.add(key)
        results.append((request, key, *outcome))
    return results


def retry_quarantine(tables):
    """Return the outcome of each quarantined product and stock row."""
    known = {}
    for data_type, name, key, label in (
        ("categories", "product_categories", "category_id", "category_name"),
        ("suppliers", "suppliers", "supplier_id", "company_name"),
    ):
        lists = [
            row["payload"]
            for row in get_sorted_deliveries(tables, "master")
            if row["data_type"] == data_type
        ]
        offers = [
            offer
            for payload in lists
            for offer in json_values(payload)
            if isinstance(offer, dict)
        ]
        offered = (
            parse_integer(offer.get(key))
            for offer in offers
            if offer.get(label) and is_valid_name(offer[label])
        )
        known[key] = {None, *offered, *(row[key] for row in tables[name])}
    warehouses = {
        row["warehouse_id"] for row in tables["warehouses"] + tables["new_warehouses"]
    }
    products = {row["product_id"] for row in tables["products"]}
    stock_keys = {
        (row["warehouse_id"], row["product_id"]) for row in tables["inventory"]
    }
    waiting = sorted(
        tables["quarantined_records"],
        key=lambda row: (row["quarantined_at"], row["quarantine_id"]),
    )
    last = max([0, *products, *(row["product_id"] or 0 for row in waiting)])
    results = []
    for row in (row for row in waiting if row["target_table"] == "products"):
        key, price = row["product_id"], parse_money(row["unit_price"])
        faults = {
            "BAD_VALUE": not row["product_name"]
            or not is_valid_name(row["product_name"])
            or price is None,
            "NO_CATEGORY": row["category_id"] not in known["category_id"],
            "NO_SUPPLIER": row["supplier_id"] not in known["supplier_id"],
            "DUPLICATE": key in products,
        }
        if (outcome := next(filter(faults.get, faults), "LOADED")) == "LOADED":
            if key is None:
                key = last = last + 1
            products.add(key)
        results.append(
            (
                row["quarantine_id"],
                "products",
                outcome,
                key,
                price if outcome == "LOADED" else None,
            )
        )
    for row in (row for row in waiting if row["target_table"] == "inventory"):
        key = row["warehouse_id"], row["product_id"]
        faults = {
            "BAD_VALUE": None in key,
            "NO_WAREHOUSE": key[0] not in warehouses,
            "NO_PRODUCT": key[1] not in products,
            "DUPLICATE": key in stock_keys,
        }
        if (outcome := next(filter(faults.get, faults), "LOADED")) == "LOADED":
            stock_keys.add(key)
        results.append((row["quarantine_id"], "inventory", outcome, key[1], None))
    return results
