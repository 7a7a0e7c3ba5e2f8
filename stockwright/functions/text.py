"""Validation and normalization of email addresses, national ids, codes and names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.functions.parsing import is_full_match

# Required email address format.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

# Checksum weights for the first ten digits of a Polish national id (PESEL).
NATIONAL_ID_WEIGHTS = (1, 3, 7, 9, 1, 3, 7, 9, 1, 3)


def is_email(text: Column) -> Column:
    """Validate an email address without trimming it. Allows one trailing newline; returns null for null input."""
    return is_full_match(text, EMAIL_PATTERN + r"\n?")


def national_id_check_sql(column: str) -> str:
    """Return the national id check as a SQL expression, so the DataFrame and SQL APIs share one rule.

    The weighted sum plus the check digit must be a multiple of ten. Null and empty strings evaluate to null.
    """
    weighted_sum = " + ".join(
        f"{weight} * int(substr({column}, {position}, 1))"
        for position, weight in enumerate(NATIONAL_ID_WEIGHTS, 1)
    )
    return f"""CASE
        WHEN length({column}) = 11 AND {column} RLIKE '[0-9]{{11}}'
            THEN ({weighted_sum} + int(substr({column}, 11, 1))) % 10 = 0
        WHEN {column} <> '' THEN false
    END"""


def is_national_id(column: str) -> Column:
    return F.expr(national_id_check_sql(column))


def build_product_code(
    category_name: Column, supplier_name: Column, number: Column
) -> Column:
    """Concatenate each name's uppercased three-character prefix and the number, padded or truncated to four digits."""
    prefix = F.concat(
        F.substring(category_name, 1, 3), F.substring(supplier_name, 1, 3)
    )
    return F.concat(F.upper(prefix), F.lpad(number.cast("string"), 4, "0"))


def normalize_name(column: str) -> Column:
    """Normalize a name for comparison: lowercase, trim and collapse repeated spaces."""
    return F.regexp_replace(F.trim(F.lower(column)), " +", " ")


def normalize_email(column: str) -> Column:
    """Lowercase ASCII letters and remove spaces and line breaks, or return null if the address has no ``@``."""
    normalized = F.translate(
        column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ \r\n", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.when(F.col(column).contains("@"), normalized)


def normalize_phone(column: str) -> Column:
    """Return the digits of a phone number, or null if there are fewer than seven."""
    digits = F.regexp_replace(column, "[^0-9]", "")
    return F.when(F.length(digits) >= 7, digits)


def is_cancelled(column: str) -> Column:
    """Check whether an order status is cancelled, ignoring case and surrounding spaces. Returns false for null."""
    return F.coalesce(is_full_match(F.col(column), "(?i) *cancelled *"), F.lit(False))
