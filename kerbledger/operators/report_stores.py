"""Resolve the latest report for multiple Gold stores from a DataFrame of their files.

Each row of `objects` represents one file: `store_name`, `object_key` and `body`. An invalid store
produces a row with an error status and does not affect the other stores.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    from_json,
    get,
    lit,
    octet_length,
    posexplode_outer,
    schema_of_variant,
    size,
    when,
)

from kerbledger.functions.numbers import null_to_zero, read_integer, read_number
from kerbledger.functions.text import (
    blank_to_null,
    csv_fields,
    data_lines,
    field_at,
    first_matching_name,
)
from kerbledger.operators.large_groups import join_lookup_table
from kerbledger.schemas import GOLD_SCHEMA
from kerbledger.sources.gold import POINTER_KEY, REPORTS_PREFIX, ReportStatus
from kerbledger.sources.scratch import truncate_lineage

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_FIELD_PARSERS = {
    "string": blank_to_null,
    "double": read_number,
    "bigint": read_integer,
}


def _parse_pointers(objects: DataFrame) -> DataFrame:
    """Flag whether each store's pointer exists and is a JSON object, and extract its folder name."""
    pointer_body = F.max(when(col("object_key") == POINTER_KEY, col("body")))
    stores = objects.groupBy("store_name").agg(pointer_body.alias("pointer"))

    # Spark's parser stops after the first JSON value, so wrap it in an array to reject trailing text.
    wrapped = concat(lit("["), "pointer", lit(", {}]"))
    parsed = from_json(wrapped, "array<struct<folder_name: variant>>", _STRICT_JSON)
    document = when(size(parsed) == 2, get(parsed, 0))
    folder_variant = col("document.folder_name")
    folder_name = when(
        schema_of_variant(folder_variant) == "STRING", folder_variant.try_cast("string")
    )
    return stores.withColumn("document", document).select(
        "store_name",
        col("pointer").isNotNull().alias("has_pointer"),
        col("document").isNotNull().alias("is_object"),
        blank_to_null(folder_name).alias("folder_name"),
    )


def resolve_latest_reports(objects: DataFrame) -> DataFrame:
    """Return one numbered row per line of each store's latest report, or one error status row."""
    pointers = _parse_pointers(objects)
    object_key = col("object_key")
    listing = objects.select(col("store_name").alias("listed_in"), object_key)
    in_folder = (col("listed_in") == col("store_name")) & object_key.startswith(
        concat(lit(REPORTS_PREFIX), "folder_name")
    )
    report_files = truncate_lineage(
        pointers.join(listing, in_folder, "left")
        .groupBy(*pointers.columns)
        .agg(
            count(object_key).alias("files"),
            F.min(when(object_key.endswith(".csv"), object_key)).alias("object_key"),
        )
    )
    join_keys = ["store_name", "object_key"]
    row_bytes = 64 + octet_length(concat_ws("", *join_keys))
    bodies = join_lookup_table(
        objects, report_files.select(*join_keys), join_keys, "left_semi", row_bytes
    )
    reports = report_files.join(
        bodies.groupBy(*join_keys).agg(F.max("body").alias("report")), join_keys, "left"
    )
    lines = reports.withColumn("has_report", col("report").isNotNull()).select(
        "*", posexplode_outer(data_lines(col("report"))).alias("index", "line")
    )
    status = first_matching_name(
        {
            ReportStatus.NO_POINTER: ~col("has_pointer"),
            ReportStatus.BAD_JSON: ~col("is_object"),
            ReportStatus.NO_FOLDER_NAME: col("folder_name").isNull(),
            ReportStatus.EMPTY_FOLDER: col("files") == 0,
            ReportStatus.NO_CSV: ~col("has_report"),
            ReportStatus.EMPTY_REPORT: col("line").isNull(),
            ReportStatus.OK: lit(True),
        }
    )
    report_columns = (
        _FIELD_PARSERS[data_type](field_at("fields", index)).alias(name)
        for index, (name, data_type) in enumerate(GOLD_SCHEMA.items())
    )
    return lines.withColumn("fields", csv_fields(col("line"))).select(
        "store_name",
        null_to_zero(col("index") + 1).alias("line_number"),
        status.alias("status"),
        "folder_name",
        *report_columns,
    )
