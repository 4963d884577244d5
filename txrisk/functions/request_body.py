"""Reading scoring-request bodies: six WoE features out of a JSON object.

The body is parsed once into ``map<string, variant>``, which keeps each
field's JSON type (number, string, null, array, ...) and accepts ``NaN`` and
``Infinity`` as numbers.  Malformed text and JSON that is not an object parse
to a null map.  Everything stays in JVM expressions.

The map and the per-field pieces are added as separate projections: inside
``CASE WHEN`` branches Spark does not reuse common subexpressions, so building
every condition straight from the body would parse it dozens of times per row.
Catalyst keeps such projections apart because their expressions are not cheap
to repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.parsing import DECIMAL_NUMBER_RE, strip_ws
from txrisk.schema import WOE_FEATURES

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
MALFORMED = "body:malformed"


def with_body_map(df: DataFrame, body: str, name: str) -> DataFrame:
    """Adds the fields of a body that is one JSON object and nothing else; null for any other text.

    The parser ignores what follows the first value.  Inside an array it can't:
    further text is malformed there, and a further object a second element.
    """
    options = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
    parsed = df.withColumn(name, F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), "array<map<string,variant>>", options))
    # A projection of its own: in one with the parser, the text would be parsed for the size and again for the object.
    return parsed.withColumn(name, F.when(F.size(name) == 1, F.col(name)[0]))


def with_request_fields(df: DataFrame, body: str = "body") -> DataFrame:
    """Adds the six features, ``parse_error`` and ``reasons`` (empty when valid)."""
    n = range(len(WOE_FEATURES))
    out = with_body_map(df, body, "_bm")
    out = out.withColumns({f"_v{i}": F.element_at(F.col("_bm"), F.lit(WOE_FEATURES[i])) for i in n})
    out = out.withColumns({f"_k{i}": F.schema_of_variant(F.col(f"_v{i}")) for i in n})
    # Only strings are needed as text, and casting a variant is slow.
    out = out.withColumns({f"_t{i}": F.when(F.col(f"_k{i}") == "STRING", strip_ws(F.try_variant_get(F.col(f"_v{i}"), "$", "string"))) for i in n})
    cols = {}
    for i in n:
        kind, text, v = F.col(f"_k{i}"), F.col(f"_t{i}"), F.col(f"_v{i}")
        is_number = kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")
        numeric_text = (kind == "STRING") & text.rlike(DECIMAL_NUMBER_RE)
        cols[f"_x{i}"] = F.when(is_number, F.try_variant_get(v, "$", "double")).when(
            numeric_text, text.try_cast("double")
        )
        cols[f"_miss{i}"] = v.isNull() | F.is_variant_null(v)
        cols[f"_use{i}"] = is_number | numeric_text
    out = out.withColumns(cols)
    reasons = []
    for i, name in enumerate(WOE_FEATURES):
        x = F.col(f"_x{i}")
        nonfinite = F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
        reasons.append(
            F.when(F.col(f"_miss{i}"), F.lit(f"{name}:missing"))
            .when(~F.col(f"_use{i}"), F.lit(f"{name}:not_a_number"))
            .when(nonfinite, F.lit(f"{name}:not_finite"))
        )
    out = out.withColumns(
        {
            **{name: F.col(f"_x{i}") for i, name in enumerate(WOE_FEATURES)},
            "parse_error": F.col("_bm").isNull(),
            "reasons": F.when(F.col("_bm").isNull(), F.array(F.lit(MALFORMED))).otherwise(
                F.array_compact(F.array(*reasons))
            ),
        }
    )
    internal = ["_bm"] + [f"_{p}{i}" for p in ("v", "k", "t", "x", "miss", "use") for i in n]
    return out.drop(*internal)
