"""Weather service responses to weather observations.

Two readings of a response body are offered:

- the service's fixed text patterns (``extract_*``), which look for the first
  ``temp``/``pressure``/``humidity`` label anywhere in the text, quirks included: the
  temperature pattern's unescaped dot also takes a comma, and the pressure and
  humidity patterns keep only the integer part;
- a JSON reading (``parse_body``) of ``main.temp``, ``main.pressure`` and
  ``main.humidity``, which is what the ingest jobs publish.

Both are native column expressions (Java regular expressions and Spark's JSON reader).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The service's fixed patterns; group 2 holds the value text.
TEMPERATURE_PATTERN = r"(temp?):\s*\.*(\d*.\d*)"
HUMIDITY_PATTERN = r"(humidity?):\s*\.*(\d*)"
PRESSURE_PATTERN = r"(pressure?):\s*\.*(\d*)"

# The prefix of a printed response entity that precedes the JSON text.
JSON_MARKER = "json,"

_MAIN_SCHEMA = "main: struct<temp: double, pressure: double, humidity: double>"


def clean_response_text(entity_text: Column) -> Column:
    """The part of a printed entity after the first ``json,`` and before the next, with
    its last character dropped and every double quote removed."""
    part = F.split_part(entity_text, F.lit(JSON_MARKER), F.lit(2))
    trimmed = F.substring(part, F.lit(1), F.length(part) - 1)
    return F.replace(trimmed, F.lit('"'), F.lit(""))


def unquoted(body: Column) -> Column:
    """Response text with every double quote removed, as the patterns expect."""
    return F.replace(body, F.lit('"'), F.lit(""))


def _first_group(text: Column, pattern: str) -> Column:
    return F.when(F.regexp_like(text, F.lit(pattern)), F.regexp_extract(text, pattern, 2))


def extract_temperature(text: Column) -> Column:
    """First temperature by the fixed pattern, as text; null when there is no match."""
    return _first_group(text, TEMPERATURE_PATTERN)


def extract_humidity(text: Column) -> Column:
    """First humidity, integer part, as text; ``''`` when no digits follow the label."""
    return _first_group(text, HUMIDITY_PATTERN)


def extract_pressure(text: Column) -> Column:
    """First pressure, integer part, as text; ``''`` when no digits follow the label."""
    return _first_group(text, PRESSURE_PATTERN)


def parse_body(body: Column) -> Column:
    """``struct(valid_object, temp_k, pressure, humidity)`` read from a JSON body.

    ``valid_object`` is true when the whole trimmed body is one JSON object. A field is
    null when it is missing, JSON null or not a JSON number; a field of the wrong type
    does not affect the other two.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # As the only element of an array, so that nothing may follow the object.
    wrapped = F.concat(F.lit("["), body, F.lit("]"))
    objects = F.from_json(wrapped, "array<map<string,string>>", strict)
    valid = F.regexp_like(body, F.lit(r"^\s*\{")) & (F.size(objects) == 1) & F.get(objects, 0).isNotNull()
    main = F.get(F.from_json(wrapped, f"array<struct<{_MAIN_SCHEMA}>>", strict), 0).getField("main")
    return F.struct(
        F.coalesce(valid, F.lit(False)).alias("valid_object"),
        F.when(valid, main.getField("temp")).alias("temp_k"),
        F.when(valid, main.getField("pressure")).alias("pressure"),
        F.when(valid, main.getField("humidity")).alias("humidity"),
    )


def response_reason(status: Column, parsed: Column) -> Column:
    """Why a response gives no observation: ``http_status``, ``bad_body`` or
    ``missing_field``; null for a usable response."""
    complete = (
        parsed.getField("temp_k").isNotNull()
        & parsed.getField("pressure").isNotNull()
        & parsed.getField("humidity").isNotNull()
    )
    return (
        F.when(F.coalesce(status != 200, F.lit(True)), F.lit("http_status"))
        .when(~parsed.getField("valid_object"), F.lit("bad_body"))
        .when(~complete, F.lit("missing_field"))
    )


def with_observation(responses: DataFrame) -> DataFrame:
    """Responses plus ``temp_k, pressure, humidity`` from JSON and ``reason``."""
    parsed = responses.withColumn("_p", parse_body(F.col("body")))
    return parsed.select(
        *responses.columns,
        F.col("_p.temp_k").alias("temp_k"),
        F.col("_p.pressure").alias("pressure"),
        F.col("_p.humidity").alias("humidity"),
        response_reason(F.col("status"), F.col("_p")).alias("reason"),
    )
