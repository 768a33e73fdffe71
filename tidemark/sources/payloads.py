"""Turning raw API response bodies into typed fact rows.

A response is *usable* when its HTTP status is 2xx and its body is one
complete JSON array.  Every array element that is a JSON object is a fact:
``ts`` and ``cnt`` keep a value only when the field is a JSON number without
fraction or exponent, and ``group_name`` only when it is a JSON string.
Nothing is coerced: the string ``"300"`` or the number ``12.5`` give NULL.

Array bodies are parsed once, on the executors, with ``from_json`` into one
``VARIANT`` value per element; the JSON type of each field is read from the
parsed value, so the checks need no Python.  Only 2xx responses are parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reasons a response yields no facts, in the order they are tested.
TIMEOUT = "timeout"
HTTP_ERROR = "http_error"
UNPARSABLE = "unparsable"
NOT_ARRAY = "not_array"
REASONS = (TIMEOUT, HTTP_ERROR, UNPARSABLE, NOT_ARRAY)

# JSON white space, the only characters allowed around a value.
_JSON_WS = " \t\n\r"
# Variant types a JSON integer is stored as.
_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def is_2xx(status: Column) -> Column:
    return status.between(200, 299)


def _parse_elements(text: Column) -> Column:
    return F.from_json(text, "array<variant>", _STRICT_JSON)


def _end_mark(body: Column) -> Column:
    """An element to put behind the last one.

    The parser stops after the first complete value, so only a body that is a
    single value yields the mark.  It is the body's hash, which the body itself
    doesn't hold.
    """
    return F.concat(F.lit("end "), F.xxhash64(body).cast("string"))


def _is_complete(elements: Column, mark: Column) -> Column:
    """Whether the mark behind the last element was reached."""
    last = F.try_variant_get(F.try_element_at(elements, F.lit(-1)), "$", "string")
    return F.coalesce(last == mark, F.lit(False))


# Strict JSON: no single quotes and no NaN or Infinity, unlike the reader's defaults.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def classify(responses: DataFrame, body: str = "body", status: str = "http_status") -> DataFrame:
    """Add ``elements`` (the array's items, NULL unless usable) and ``reason``.

    ``reason`` is NULL for a usable response, else the first of
    ``timeout`` (no status), ``http_error`` (status outside 200-299),
    ``unparsable`` (NULL, empty or not one complete JSON value) and
    ``not_array`` (valid JSON that is not an array, such as ``{}`` or ``null``).

    A body that starts with ``[`` and ends with ``]`` is parsed straight
    into an array of per-element variants; only the rare bodies that are
    not arrays are parsed whole to tell invalid JSON from other values.

    JSON allows an object to repeat a name, so the session is set to accept
    that in variants; the last value counts.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    st = F.col(status)
    b = F.col(body)
    end = _end_mark(b)
    trimmed = F.trim(b, F.lit(_JSON_WS))
    looks_like_array = (F.left(trimmed, F.lit(1)) == F.lit("[")) & (F.right(trimmed, F.lit(1)) == F.lit("]"))
    opened = F.rtrim(F.substring(trimmed, F.lit(1), F.length(trimmed) - 1), F.lit(_JSON_WS))
    marked = F.concat(opened, F.when(opened == F.lit("["), F.lit("")).otherwise(F.lit(",")), F.lit('"'), end, F.lit('"]'))
    df = responses.withColumn("_elements", F.when(is_2xx(st) & looks_like_array, _parse_elements(marked)))
    alone = _parse_elements(F.concat(F.lit("["), b, F.lit(',"'), end, F.lit('"]')))
    other_ok = _is_complete(alone, end) & (F.size(alone) == 2)
    reason = (F.when(st.isNull(), F.lit(TIMEOUT))
              .when(~is_2xx(st), F.lit(HTTP_ERROR))
              .when(_is_complete(F.col("_elements"), end), F.lit(None).cast("string"))
              .when(F.left(trimmed, F.lit(1)) == F.lit("["), F.lit(UNPARSABLE))
              .when(other_ok, F.lit(NOT_ARRAY))
              .otherwise(F.lit(UNPARSABLE)))
    return (df.withColumn("reason", reason)
            .withColumn("elements", F.when(
                F.col("reason").isNull(), F.slice("_elements", F.lit(1), F.size("_elements") - 1)))
            .drop("_elements"))


def typed_integer(el: Column, field: str) -> Column:
    """A field as BIGINT when it is a JSON integer, else NULL."""
    v = F.variant_get(el, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(v).isin(*_INTEGRAL), F.variant_get(v, "$", "bigint"))


def typed_string(el: Column, field: str) -> Column:
    """A field as text when it is a JSON string (escapes decoded), else NULL."""
    v = F.variant_get(el, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def explode_facts(classified: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per object element of each usable response.

    Returns ``keep`` columns, ``pos`` (0-based position among all elements),
    and the typed ``ts``, ``group_name`` and ``cnt``.
    """
    # Exploding a NULL array yields no rows, so no filter is needed before
    # the generator (a filter would be pushed below it and parse twice).
    exploded = classified.select(*keep, F.posexplode("elements").alias("pos", "_el"))
    el = F.col("_el")
    return (exploded
            .where(F.schema_of_variant(el).startswith("OBJECT"))
            .select(*keep,
                    F.col("pos").cast("int").alias("pos"),
                    typed_integer(el, "ts").alias("ts"),
                    typed_string(el, "group_name").alias("group_name"),
                    typed_integer(el, "cnt").alias("cnt")))


def element_count() -> Column:
    """Number of array elements of a usable response, else 0."""
    return F.coalesce(F.size(F.col("elements")).cast("long"), F.lit(0).cast("long"))


RESPONSE_KEYS = ("response_id", "source_id", "requested_from", "requested_to", "fetched_at")


def response_facts(responses: DataFrame, keep=RESPONSE_KEYS) -> DataFrame:
    """Classify responses and flatten the usable ones into facts."""
    return explode_facts(classify(responses), keep=list(keep))
