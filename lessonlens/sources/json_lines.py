"""Strict parsing of answers exported as JSON Lines.

``from_json`` would coerce numbers to strings and strings to timestamps. Parsing to a variant keeps
each value's JSON type, so it can be validated against the lane's schema without leaving the JVM.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, VariantType

from lessonlens.lanes import LANES
from lessonlens.sources.schemas import INPUT_SCHEMAS, LONG, STRING, TIMESTAMP, schema

ACCEPTED = "accepted"

# An ISO 8601 timestamp with up to six fractional digits, ending in Z or a UTC offset.
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"

_LANE_FIELDS = {
    lane.name: {
        f.name: f.dataType for f in INPUT_SCHEMAS[lane.log] if f.name != "received_at"
    }
    for lane in LANES
}
_FIELDS = reduce(or_, _LANE_FIELDS.values())
_PAYLOAD_ARRAY_SCHEMA = ArrayType(
    schema(checksum=LONG, **dict.fromkeys(_FIELDS, VariantType()))
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding an ``outcome`` and one typed column per field across all lanes.

    The outcome is ``unknown_lane``, ``malformed`` (not exactly one JSON object), ``bad_field``
    (a value of the wrong type) or ``accepted``. Fields outside the lane's schema are ignored.

    Spark's JSON parser limits nesting to 1,000 levels, numbers to 1,000 digits and field names to
    50,000 characters. A line that exceeds a limit is ``malformed`` even if the offending field
    would be ignored, so the entire line is quarantined.
    """
    lane, raw = F.col("lane"), F.col("_raw")
    typed_df = _with_raw_fields(lines).withColumns(
        {
            name: _cast_variant(raw[name], data_type)
            for name, data_type in _FIELDS.items()
        }
    )

    def is_invalid_field(name: str) -> Column:
        lanes_with_field = [
            lane_name for lane_name, fields in _LANE_FIELDS.items() if name in fields
        ]
        has_value = raw[name].isNotNull() & ~F.is_variant_null(raw[name])
        return F.col(name).isNull() & has_value & lane.isin(lanes_with_field)

    outcome = (
        F.when(lane.isNull() | ~lane.isin(*_LANE_FIELDS), "unknown_lane")
        .when(raw.isNull(), "malformed")
        .when(reduce(or_, map(is_invalid_field, _FIELDS)), "bad_field")
        .otherwise(ACCEPTED)
    )
    return typed_df.select(*lines.columns, outcome.alias("outcome"), *_FIELDS)


def _with_raw_fields(lines: DataFrame) -> DataFrame:
    """Add ``_raw``, a struct of variants that is null unless the payload is one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is
    wrapped in an array followed by its checksum, which must parse as the second element.
    """
    checksum = F.xxhash64("payload")
    wrapped = F.concat(
        F.lit("["), "payload", F.lit(',{"checksum":'), checksum, F.lit("}]")
    )
    parsed_df = lines.withColumn(
        "_objects", F.try_parse_json(wrapped).try_cast(_PAYLOAD_ARRAY_SCHEMA)
    )
    checksum_matches = F.get("_objects", 1)["checksum"] == checksum
    return parsed_df.withColumn("_raw", F.when(checksum_matches, F.get("_objects", 0)))


def _cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null if its JSON type does not match."""
    if data_type == TIMESTAMP:
        return F.regexp_substr(
            _cast_variant(value, STRING), F.lit(_TIMESTAMP_PATTERN)
        ).try_cast(TIMESTAMP)
    type_name = data_type.simpleString()
    return F.when(
        F.schema_of_variant(value) == type_name.upper(),
        F.try_variant_get(value, "$", type_name),
    )
