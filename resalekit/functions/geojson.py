"""Reading the geocoder's JSON answers with Spark's VARIANT type.

``try_parse_json`` keeps JSON types exactly, so an object, an array, a missing
member and an empty array can each be told apart without a Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from resalekit.functions.parse import safe_double

ANSWERS = "array<struct<results: array<struct<LATITUDE: string, LONGITUDE: string>>>>"
# By default this parser takes more than JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def first_candidate(body: Column) -> dict[str, Column]:
    """Expressions over a response body: is it an object, how many results, first coordinates.

    Returns ``is_object`` (boolean), ``result_count`` (NULL when ``results`` is
    missing or not an array), ``latitude`` and ``longitude`` (doubles from the
    first result's ``LATITUDE``/``LONGITUDE``, text or number; NULL when missing or
    not a decimal number).
    """
    # The parser stops after the first value; as the only element of an array, a body
    # with anything after its object is not accepted.
    text = F.concat(F.lit("["), body, F.lit("]"))
    # It also refuses an object that repeats a key; read by its known members, the last one counts.
    v = F.coalesce(F.try_parse_json(text), F.try_parse_json(F.to_json(F.from_json(text, ANSWERS, STRICT_JSON))))
    alone = F.array_size(F.try_variant_get(v, "$", "array<variant>")) == 1
    is_object = F.coalesce(alone & F.try_variant_get(v, "$[0]", "map<string,variant>").isNotNull(), F.lit(False))
    results = F.try_variant_get(v, "$[0].results", "array<variant>")
    lat_text = F.try_variant_get(v, "$[0].results[0].LATITUDE", "string")
    lon_text = F.try_variant_get(v, "$[0].results[0].LONGITUDE", "string")
    return {
        "is_object": is_object,
        "result_count": F.array_size(results),
        "latitude": safe_double(lat_text),
        "longitude": safe_double(lon_text),
    }
