"""Strict, typed parsing of JSON insert payloads.

`from_json` is fast, but it cannot distinguish a missing field from an explicit null, and it
silently coerces between numbers and strings. Both matter when loading, so its output is
validated against the payload's fields, parsed as variants that preserve their JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegralType

from levyline.schema import Field, Table

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_with_checksum(payload: Column, table: Table) -> Column:
    """Parse the payload as the first element of an array whose second element holds its checksum.

    Spark's parser ignores trailing content after the first complete value. The checksum is the
    second element only if the payload was exactly one value; `extract_json_fields` verifies that.
    Fields that are not columns of `table` only need to be well-formed JSON.
    """
    checksum = F.xxhash64(payload).cast("string")
    envelope = F.concat(
        F.lit('{"items":['), payload, F.lit(',{"_seal":'), checksum, F.lit("}]}")
    )
    fields_ddl = ", ".join(f"{name}: variant" for name in [*table.columns, "_seal"])
    return F.from_json(
        envelope,
        f"items array<struct<{fields_ddl}>>, broken string",
        STRICT_JSON_OPTIONS,
    )


def extract_json_fields(envelope: Column, payload: Column, table: Table) -> Column:
    """Return a variant per column, or null unless the payload is one object with no duplicate column."""
    checksum = F.try_variant_get(F.get(envelope["items"], 1)["_seal"], "$", "bigint")
    is_well_formed = envelope["broken"].isNull() & (checksum == F.xxhash64(payload))
    known_keys = F.filter(
        F.json_object_keys(payload), lambda key: key.isin(table.columns)
    )
    has_unique_keys = F.forall(
        F.array(known_keys), lambda keys: F.array_distinct(keys) == keys
    )
    return F.when(is_well_formed, F.when(has_unique_keys, F.get(envelope["items"], 0)))


def parse_payload_row(payload: Column, table: Table) -> Column:
    """Parse the payload as a row of `table`, with null for missing or unparseable fields."""
    options = {"dateFormat": "yyyy-MM-dd", "enableDateTimeParsingFallback": "false"}
    return F.from_json(payload, table.struct, options)


def validate_row_types(row_col: str, variants_col: str, table: Table) -> Column:
    """Return the `parse_payload_row` result in `row_col`, or null if a field has the wrong type.

    A missing field takes its column's default, while an explicit null stays null. Excess decimal
    places are rounded, but a value below its column's minimum is never rounded up to it.
    """
    type_checks = " AND ".join(
        _type_check_sql(row_col, variants_col, field) for field in table.fields
    )
    values = ", ".join(
        f"{_field_value_sql(row_col, variants_col, field)} AS {field.name}"
        for field in table.fields
    )
    # With a plain AND, Spark would eagerly evaluate every table's checks for every record.
    return F.when(
        F.col(row_col).isNotNull(), F.expr(f"if({type_checks}, struct({values}), NULL)")
    )


def _field_value_sql(row_col: str, variants_col: str, field: Field) -> str:
    variant = f"{variants_col}.{field.name}"
    value = f"{row_col}.{field.name}"
    sql_type = field.type.simpleString()
    if isinstance(field.type, DecimalType) and field.minimum is not None:
        rounded_up = f"{value} = {field.minimum} AND try_cast({variant} AS DOUBLE) < {field.minimum}"
        below_minimum = f"CAST({field.minimum} - 1e-{field.type.scale}BD AS {sql_type})"
        value = f"if({rounded_up}, {below_minimum}, {value})"
    if field.default is not None:
        value = f"if({variant} IS NULL, CAST({field.default} AS {sql_type}), {value})"
    return value


def _type_check_sql(row_col: str, variants_col: str, field: Field) -> str:
    variant = f"{variants_col}.{field.name}"
    variant_type = f"coalesce(schema_of_variant({variant}), 'VOID')"
    if isinstance(field.type, IntegralType):
        type_matches = f"{variant_type} = 'BIGINT'"
    elif isinstance(field.type, DecimalType):
        type_matches = f"{variant_type} != 'STRING'"
    elif isinstance(field.type, DateType):
        type_matches = f"CAST({variant} AS STRING) RLIKE r'{ISO_DATE_PATTERN}'"
    else:
        type_matches = f"{variant_type} = 'STRING'"
    return (
        f"if({row_col}.{field.name} IS NULL, {variant_type} = 'VOID', {type_matches})"
    )
