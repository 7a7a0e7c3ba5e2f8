"""DuckDB SQL equivalent of the only ``inspection`` job that requires no file parsing."""

REPEAT_DELIVERIES = """
SELECT delivery_id, first_value(delivery_id) OVER copies AS first_delivery_id, row_number() OVER copies AS copy_number,
       row_number() OVER (PARTITION BY source_name ORDER BY received_at, delivery_id) AS name_number,
       coalesce(octet_length(payload), 0) AS size_bytes
FROM deliveries WHERE channel = 'file'
WINDOW copies AS (PARTITION BY coalesce(payload, ''::BLOB) ORDER BY received_at, delivery_id)
"""
