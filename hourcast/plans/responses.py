"""Parse raw JSON responses into typed hourly rows.

A response body contains the grid point returned by the service and an `hourly` object of parallel
arrays: `time` and one per variable. `decode_responses` parses and validates each body; the other
transformations take its output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.functions.arrays import index_of, let
from hourcast.functions.numeric import finite_or_null, is_int32, parse_number
from hourcast.functions.text import variable_name
from hourcast.functions.times import DEFAULT_TIMEZONE, parse_time
from hourcast.schema import GEO_COLUMNS, MEASURES, RESPONSE_KEY
from hourcast.sources.inputs import read_input

# No usable response: the location is skipped and the run continues.
SKIPPED_STATUSES = ["failed", "unreadable"]

# The response failed validation and cannot be trusted: a batch run aborts.
FATAL_STATUSES = ["incomplete", "ragged", "bad_code"]

_BODY_TYPE = (
    "struct<latitude: variant, longitude: variant, elevation: variant,"
    " hourly: map<string, variant>>"
)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _parse_body(body_type: str) -> Column:
    # from_json ignores anything after the first value. Wrap the body in an envelope ending in its
    # checksum, so that trailing text either fails to parse or fails the checksum comparison.
    body = F.col("body")
    envelope = F.concat(
        F.lit('{"values":['), body, F.lit('],"seal":'), F.crc32(body), F.lit("}")
    )
    schema = f"values array<{body_type}>, seal bigint, corrupt string"
    return F.from_json(envelope, schema, _STRICT_JSON)


def _is_valid_parse(parsed: Column) -> Column:
    return (
        parsed["corrupt"].isNull()
        & F.array_size(parsed["values"]).eqNullSafe(1)
        & parsed["seal"].eqNullSafe(F.crc32("body"))
    )


def _parse_body_as_strings() -> Column:
    """Parse the body with all scalars as strings, as a fallback for objects with duplicate keys.

    A variant cannot hold these. Quoted and unquoted numbers are treated alike, so nothing is lost.
    """
    json_keys = F.json_object_keys("body")
    base_fields = F.from_json(
        "body",
        "latitude string, longitude string, elevation string, hourly struct<time: array<string>>",
    )

    def build_document(base: Column, parsed: Column) -> Column:
        # If any `hourly` field is not an array, use an empty key with a null value as a placeholder.
        ragged = F.create_map(
            F.lit("time"), base["hourly"]["time"], F.lit(""), F.lit(None)
        )
        arrays = F.when(
            _is_valid_parse(parsed), parsed["values"][0]["hourly"]
        ).otherwise(ragged)
        scalars = (
            F.when(
                F.array_contains(json_keys, name), F.coalesce(base[name], F.lit(""))
            ).alias(name)
            for name in ("latitude", "longitude", "elevation")
        )
        return F.struct(*scalars, arrays.alias("hourly")).cast(_BODY_TYPE)

    all_arrays = _parse_body("struct<hourly: map<string, array<string>>>")
    return let(
        base_fields,
        lambda base: let(all_arrays, lambda parsed: build_document(base, parsed)),
    )


def _to_string_array(array: Column) -> Column:
    """Convert a JSON array to an array of strings. Return null for non-array input."""
    return F.from_json(F.to_json(array), "array<string>")


def _to_double(element: Column) -> Column:
    # An unquoted number can overflow to infinity, which would be rejected if parsed as a string.
    is_double = F.schema_of_variant(element) == "DOUBLE"
    from_text = parse_number(element.try_cast("string"))
    return F.when(is_double, element.try_cast("double")).otherwise(from_text)


def _to_double_array(array: Column) -> Column:
    """Convert a JSON array to doubles. Non-numeric elements and non-array input become null."""
    # Fast path: an array of only unquoted numbers and nulls converts several times faster in bulk.
    bulk_parsed = F.from_json(F.to_json(array), "array<double>", _STRICT_JSON)
    elements = F.try_variant_get(array, "$", "array<variant>")
    return F.coalesce(bulk_parsed, F.transform(elements, _to_double))


def _hourly_array(name: str) -> Column:
    """Return the first hourly array whose normalised name is `name`, or null if there is none."""
    return F.get("arrays", index_of("variables", name))


def decode_responses(responses: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """Parse each response into one row with its `status`, grid point and hourly arrays.

    The status is the first that applies: 'failed' (request error), 'unreadable' (invalid JSON),
    'incomplete' (missing coordinates or `hourly.time`), 'ragged' (arrays of unequal length),
    'bad_code' (non-integer weather code) or 'ok'. `body` is retained only for responses that are
    not 'ok', so they can be quarantined. Spark's parser also rejects numbers of over 1,000 digits
    and nesting of about 1,000 levels; these responses are marked 'unreadable'.

    `times` holds the raw `hourly.time` strings and `instants` the parsed timestamps, assuming
    `source_zone` where there is no offset. `variables` holds the normalised names of the other
    `hourly` fields, in order, and `arrays` their numeric values.
    """
    body = F.col("body")
    parsed = F.col("parsed")
    document = F.col("document")
    # Only reparse bodies that do not match the expected schema.
    parsed_or_fallback = F.when(_is_valid_parse(parsed), parsed["values"][0]).otherwise(
        _parse_body_as_strings()
    )
    is_valid_json = _is_valid_parse(parsed) | let(
        _parse_body("string"), _is_valid_parse
    )
    has_coordinates = (
        document["latitude"].isNotNull() & document["longitude"].isNotNull()
    )
    variables = F.filter(
        F.map_entries(document["hourly"]), lambda entry: entry["key"] != "time"
    )
    decoded_fields = F.struct(
        is_valid_json.alias("readable"),
        has_coordinates.alias("located"),
        *(
            finite_or_null(parse_number(document[field].try_cast("string"))).alias(
                column
            )
            for field, column in zip(
                ["latitude", "longitude", "elevation"], GEO_COLUMNS
            )
        ),
        _to_string_array(document["hourly"]["time"]).alias("times"),
        F.transform(variables["key"], variable_name).alias("variables"),
        F.transform(variables["value"], _to_double_array).alias("arrays"),
    )

    def has_length_mismatch(array: Column) -> Column:
        return ~F.array_size(array).eqNullSafe(F.array_size("times"))

    status = (
        F.when(F.col("error").isNotNull(), "failed")
        .when(~F.col("readable"), "unreadable")
        .when(~F.col("located") | F.col("times").isNull(), "incomplete")
        .when(F.exists("arrays", has_length_mismatch), "ragged")
        .when(
            F.exists(_hourly_array("weather_code"), lambda code: ~is_int32(code)),
            "bad_code",
        )
        .otherwise("ok")
    )
    has_record_count = F.col("status").isin("ragged", "bad_code", "ok")
    return (
        responses.dropDuplicates(RESPONSE_KEY)
        # Single-row generators stop the optimiser from re-evaluating these steps in later filters.
        .withColumn("parsed", F.explode(F.array(_parse_body(_BODY_TYPE))))
        .withColumn("document", F.explode(F.array(parsed_or_fallback)))
        .select(*responses.columns, F.inline(F.array(decoded_fields)))
        .withColumn("status", F.explode(F.array(status)))
        .withColumn(
            "hourly_records",
            F.when(has_record_count, F.array_size("times").cast("long")),
        )
        .withColumn(
            "instants", F.transform("times", lambda text: parse_time(text, source_zone))
        )
        .withColumn("body", F.when(F.col("status") != "ok", body))
        .drop("readable", "located")
    )


def filter_usable_responses(decoded: DataFrame) -> DataFrame:
    """Return the responses whose status is 'ok'."""
    return decoded.filter(F.col("status") == "ok")


def flatten_hourly(decoded: DataFrame, variables: Sequence[str] = ()) -> DataFrame:
    """Explode each usable response into one typed row per `hour_index`; invalid values become null.

    Each name in `variables` adds a column alongside the standard measures.
    """
    measures = [*MEASURES, *variables]

    def extract_measure(name: str) -> Column:
        value = finite_or_null(F.get(name, "hour_index"))
        return (value.try_cast("int") if name == "weather_code" else value).alias(name)

    return (
        filter_usable_responses(decoded)
        .withColumns({name: _hourly_array(name) for name in measures})
        # With an inner explode, the optimiser would add a non-empty filter that reparses the times.
        .select("*", F.posexplode_outer("instants").alias("hour_index", "time"))
        .filter(F.isnotnull("hour_index"))
        .select(
            *RESPONSE_KEY,
            "hour_index",
            "location_name",
            *GEO_COLUMNS,
            "time",
            *map(extract_measure, measures),
            "fetched_at",
        )
    )


def extra_variables(decoded: DataFrame) -> DataFrame:
    """Return the hourly variables that are not in the stored table's schema, in long format."""
    name = F.col("variable_name")
    is_first_occurrence = index_of("variables", name) == F.col("member")
    return (
        filter_usable_responses(decoded)
        .select("*", F.posexplode("variables").alias("member", "variable_name"))
        .filter(~name.isin("time", *MEASURES) & is_first_occurrence)
        .select(
            "*", F.posexplode(F.get("arrays", "member")).alias("hour_index", "value")
        )
        .select(
            *RESPONSE_KEY,
            "variable_name",
            "hour_index",
            "location_name",
            parse_time(F.get("times", "hour_index")).alias("time"),
            finite_or_null("value").alias("value"),
        )
    )


def local_time_correction(
    decoded: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Parse each hourly timestamp both as UTC and as local time in `zone`.

    `collides` flags a corrected timestamp that duplicates an earlier one in the same response,
    as happens at the spring DST transition.
    """
    time_text = F.col("time_text")
    timestamp_window = Window.partitionBy(*RESPONSE_KEY, "time_corrected").orderBy(
        "hour_index"
    )
    is_duplicate = F.row_number().over(timestamp_window) > 1
    return (
        filter_usable_responses(decoded)
        .select("*", F.posexplode("times").alias("hour_index", "time_text"))
        .select(
            *RESPONSE_KEY,
            "hour_index",
            "location_name",
            parse_time(time_text).alias("time_as_utc"),
            parse_time(time_text, zone).alias("time_corrected"),
        )
        .withColumn("collides", F.col("time_corrected").isNotNull() & is_duplicate)
    )


def read_decoded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the responses in `data_dir`."""
    return decode_responses(read_input(spark, data_dir, "forecast_responses"))


def query_flatten_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per hour of every usable response, before deduplication."""
    return flatten_hourly(read_decoded_responses(spark, data_dir))


def query_extra_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response values that would not be loaded into the stored table."""
    return extra_variables(read_decoded_responses(spark, data_dir))


def query_local_time_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected timestamps, interpreting the raw strings as London local time."""
    return local_time_correction(read_decoded_responses(spark, data_dir))
