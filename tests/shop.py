"""Sample shop dataset, small enough to calculate expected results by hand."""

from tests.support import table

SHOP_TABLES = {
    "product_categories": table(
        "category_id category_name", (1, "Tools"), (2, "Garden")
    ),
    "suppliers": table("supplier_id company_name", (1, "Acme")),
    "warehouses": table("warehouse_id warehouse_name", (2, "Annex"), (1, "Main")),
    "products": table(
        "product_id product_name category_id unit_price reorder_level",
        (1, "Hammer", 1, 10, 5),
        (2, "Rake", 2, 5, 0),
        (3, "Hammer", 2, 12, 0),
        (4, "Loose", None, 1, 0),
        (5, "Unsold", 1, 3, 0),
    ),
    "inventory": table("warehouse_id product_id quantity", (1, 1, 8)),
    "order_headers": table(
        "order_id order_date created_at",
        (10, "2024-01-31 09:00", "2024-01-31"),
        (11, "2024-01-31 23:59:59", "2024-01-31"),
        (12, "2024-02-01", "2024-02-01"),
        (13, "2024-02-29 12:00", "2024-02-29"),
        (14, "2024-03-05", "2024-03-05"),
    ),
    "order_details": table(
        "order_id product_id unit_price quantity discount",
        (10, 1, 10, 2, "0.50"),
        (10, 2, 5, 3, 0),
        (11, 3, 12, 2, 0),
        (12, 1, 10, 4, 0),
        (12, 2, 10, 4, 0),
        (13, 4, 1, 9, 0),
    ),
}
