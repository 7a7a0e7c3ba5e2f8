"""Parse CSV and JSON payloads into records using only built-in Spark functions.

Deliveries have ``delivery_id``, ``received_at``, ``source_name`` and ``payload``. A delivery split into blocks
has one row per block, with its record offset in ``records_before``. Records keep the first three columns and add:

``seq``
    the 1-based position within the delivery;
``file_format``
    ``csv`` or ``json``;
``fields``
    a map of field name to string value; a JSON null is a key with a null value;
``kinds``
    the JSON type of each value, or null for CSV, where all values are strings.

Spark's CSV reader is unsuitable because it maps columns by position across files, whereas here
each file has its own header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.planning import optimization_barrier
from stockwright.staging import parallelism

ORIGIN_COLUMNS = ["delivery_id", "received_at", "source_name"]
RECORD_KEY = ["delivery_id", "seq"]
RECORD_ORDER = ["received_at", "delivery_id", "seq"]

# Records are distributed across tasks in blocks, so that one very large delivery does not cause skew.
_RECORDS_PER_BLOCK = 256

# A quote is special only at the start of a cell. Possessive quantifiers keep matching linear.
_CSV_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_CSV_CELL_PATTERN = rf'(?:"{_CSV_QUOTED_PATTERN}"?)?+[^,\r\n]*+'
CSV_ROW_PATTERN = rf"(?=[^\r\n]){_CSV_CELL_PATTERN}(?:,{_CSV_CELL_PATTERN})*+"

# Parsing JSON values as strings would lose their types, and Spark would reformat numbers.
# So before parsing, "text" is tagged as ":text" and 1.50 as "1.50:". A value's first character then
# identifies its type. Tagging never makes an invalid document valid.
_JSON_STRING_PATTERN = r'(?:[^"\\]++|\\.)*+'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_UNTAGGED_TOKEN_PATTERN = (
    rf'"({_JSON_STRING_PATTERN})"|({_JSON_NUMBER_PATTERN})(?!\s*:)'
)
_TAGGED_TOKEN_PATTERN = rf'"({_JSON_NUMBER_PATTERN}):"|("):({_JSON_STRING_PATTERN}")'
_JSON_TYPES_BY_PREFIX = {
    ":": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def select_file_deliveries(deliveries_df: DataFrame) -> DataFrame:
    return deliveries_df.filter(F.col("channel") == "file").select(
        *ORIGIN_COLUMNS, "payload"
    )


def file_format() -> Column:
    """Return ``csv`` or ``json`` from the case-insensitive extension of ``source_name``, otherwise null."""
    name = F.col("source_name")
    return F.when(name.rlike(r"(?i)\.csv\z"), "csv").when(
        name.rlike(r"(?i)\.json\z"), "json"
    )


def decode_payload() -> Column:
    """Decode the payload as UTF-8. Invalid UTF-8 yields null, and a null payload yields an empty string."""
    return F.try_validate_utf8(F.coalesce(F.col("payload").cast("string"), F.lit("")))


def is_json_array() -> Column:
    return _parse_json_array().isNotNull()


def is_json() -> Column:
    return _parse_json_document("string").isNotNull()


def is_readable() -> Column:
    """Return whether a CSV or JSON file can be parsed, regardless of whether its records are valid."""
    return F.when(file_format() == "json", is_json()).otherwise(
        decode_payload().isNotNull()
    )


def parse_file_records(files_df: DataFrame) -> DataFrame:
    """Parse all CSV and JSON files into records."""
    return parse_csv_records(filter_by_format(files_df, "csv")).unionByName(
        parse_json_records(filter_by_format(files_df, "json"))
    )


def filter_by_format(files_df: DataFrame, format_name: str) -> DataFrame:
    return files_df.filter(file_format() == format_name)


def split_csv_rows(deliveries_df: DataFrame) -> DataFrame:
    """Split each payload into raw ``rows``, and parse the first row into ``header`` cells.

    CRLF and CR are normalized to LF, and empty lines are skipped. The header is null if there are no rows.
    """
    rows = F.regexp_extract_all(
        F.regexp_replace(decode_payload(), r"\r\n?", "\n"), F.lit(CSV_ROW_PATTERN), 0
    )
    return deliveries_df.select(
        *ORIGIN_COLUMNS,
        _get_record_offset(deliveries_df),
        optimization_barrier(rows).alias("rows"),
    ).withColumn("header", csv_cells(F.get("rows", 0)))


def csv_cells(row: Column) -> Column:
    """Split a raw row into cells and unquote them."""
    cells = F.regexp_extract_all(
        F.concat(F.lit(","), row), F.lit(f",({_CSV_CELL_PATTERN})"), 1
    )
    return F.when(row.contains('"'), F.transform(cells, _unquote_cell)).otherwise(
        F.split(row, ",")
    )


def parse_csv_records(deliveries_df: DataFrame) -> DataFrame:
    """Parse CSV rows into records, using each file's header for the field names.

    Missing cells become empty strings and extra cells are dropped. Duplicate header names use the last column.
    """
    rows_df = (
        _add_header_index(split_csv_rows(deliveries_df))
        .select(
            *ORIGIN_COLUMNS,
            "records_before",
            "names",
            "columns",
            F.posexplode("rows").alias("seq", "row"),
        )
        .filter("seq > 0")
        .withColumn("seq", F.expr("records_before + seq"))
    )
    return (
        _repartition_by_block(rows_df)
        .withColumn("cells", optimization_barrier(csv_cells(F.col("row"))))
        .selectExpr(
            *ORIGIN_COLUMNS,
            "seq",
            "'csv' AS file_format",
            "map_from_arrays(names, transform(columns, c -> coalesce(get(cells, c), ''))) AS fields",
            "CAST(NULL AS map<string, string>) AS kinds",
        )
    )


def parse_json_records(deliveries_df: DataFrame) -> DataFrame:
    """Explode each JSON array payload into one record per element.

    Non-object elements and empty objects become a single field with an empty name.
    Numbers keep their original formatting, and duplicate keys use the last value.
    """
    elements_df = deliveries_df.select(
        *ORIGIN_COLUMNS,
        _get_record_offset(deliveries_df),
        F.posexplode(_parse_json_array()).alias("seq", "element"),
    ).withColumn("seq", F.expr("records_before + seq + 1"))
    members_df = (
        _repartition_by_block(elements_df)
        .withColumn(
            "members",
            F.expr(
                "from_json(if(element LIKE '{%', element, NULL), 'map<string, string>')"
            ),
        )
        .withColumn(
            "members",
            optimization_barrier(
                F.expr("if(size(members) > 0, members, map(':', element))")
            ),
        )
        .withColumn("header", F.map_keys("members"))
    )
    untagged_names = F.transform("names", lambda name: F.substr(name, F.lit(2)))
    return (
        _add_header_index(members_df)
        .withColumns(
            {
                "names": untagged_names,
                "values": F.expr("transform(columns, c -> map_values(members)[c])"),
            }
        )
        .select(
            *ORIGIN_COLUMNS,
            "seq",
            F.lit("json").alias("file_format"),
            F.map_from_arrays("names", F.transform("values", _untag_json_value)).alias(
                "fields"
            ),
            F.map_from_arrays("names", F.transform("values", _get_json_type)).alias(
                "kinds"
            ),
        )
    )


def _get_record_offset(deliveries_df: DataFrame) -> Column:
    return F.expr(
        "records_before"
        if "records_before" in deliveries_df.columns
        else "0L AS records_before"
    )


def _add_header_index(df: DataFrame) -> DataFrame:
    """Add the distinct ``header`` values as ``names``, and the index of each one's last occurrence as ``columns``."""
    return df.withColumn("names", F.array_distinct("header")).withColumn(
        "columns",
        F.expr(
            "transform(names, name -> int(size(header) - array_position(reverse(header), name)))"
        ),
    )


def _repartition_by_block(df: DataFrame) -> DataFrame:
    return df.repartition(
        parallelism(df.sparkSession),
        "delivery_id",
        F.expr(f"seq DIV {_RECORDS_PER_BLOCK}"),
    )


def _unquote_cell(cell: Column) -> Column:
    quoted_text, suffix = (
        F.regexp_extract(cell, rf'(?s)\A"({_CSV_QUOTED_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        cell.startswith('"'),
        F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(cell)


def _parse_json_document(data_type: str) -> Column:
    """Parse the tagged payload into an array with the value at index 0, or null unless it is a single ``data_type``.

    Spark ignores text after the first value. To detect it, the payload is wrapped in an array with an untagged
    ``[0]`` sentinel, which no payload can produce. It is valid only if the sentinel is the second and last element.
    """
    tagged = F.regexp_replace(decode_payload(), _UNTAGGED_TOKEN_PATTERN, '"$2:$1"')
    parsed = F.from_json(
        F.concat(F.lit("["), tagged, F.lit(",[0]]")),
        f"array<{data_type}>",
        _STRICT_JSON_OPTIONS,
    )
    validated = F.filter(
        F.array(parsed),
        lambda values: (F.size(values) == 2) & (values[1].cast("string") == "[0]"),
    )
    return F.get(validated, 0)


def _parse_json_array() -> Column:
    return _parse_json_document("array<string>")[0]


def _get_json_type(tagged: Column) -> Column:
    json_type = F.when(tagged.isNull(), "null")
    for prefix, type_name in _JSON_TYPES_BY_PREFIX.items():
        json_type = json_type.when(tagged.startswith(prefix), type_name)
    return json_type.otherwise("number")


def _untag_json_value(tagged: Column) -> Column:
    return (
        F.when(tagged.startswith(":"), F.substr(tagged, F.lit(2)))
        .when(tagged.endswith(":"), F.substring_index(tagged, ":", 1))
        .otherwise(F.regexp_replace(tagged, _TAGGED_TOKEN_PATTERN, "$1$2$3"))
    )
