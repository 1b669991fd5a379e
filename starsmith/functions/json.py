"""Checks on message bodies, written as JVM-side JSON expressions.

A body is *well formed* when the whole text is one JSON object.  Spark's JSON
functions read the first complete value and ignore what follows it, so the text
is also parsed inside two wrappers, ``[body]`` and ``{"v": body}``.  Trailing text
must close the wrapper to be ignored, and no text can close both wrappers at
once, so a body passes all three tests only if nothing follows the object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys every message must carry, spelled exactly.
REQUIRED_KEYS = ("player_id", "football", "medical", "social")

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


# A bare NaN or infinity token in value position: after ':' , '[' or ',' and
# before ',', '}' or ']'.
_NON_FINITE_TOKEN = r"([:\[,]\s*)(NaN|-?Infinity)(?=\s*[,}\]])"


def checkable(body: Column) -> Column:
    """The body with bare NaN and infinity numbers written as null, for the checks.

    Message writers may emit non-finite numbers as bare tokens, which Spark's
    strict JSON functions reject while ``from_json`` reads them.  The checks
    look at this form; values are still parsed from the original text.  A
    token inside a text value stays a valid text value, so the verdict does
    not change.  Bodies without such a token skip the regular expression.
    """
    has_token = body.contains("NaN") | body.contains("Infinity")
    return F.when(has_token, F.regexp_replace(body, F.lit(_NON_FINITE_TOKEN), F.lit("$1null"))).otherwise(body)


# Read strictly, a body with single quotes or raw line breaks inside text is corrupt.  Of a
# repeated key the last value counts, as JSON readers commonly have it.
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "columnNameOfCorruptRecord": "corrupt"}


def json_player_id(value: Column) -> Column:
    """A JSON value as a bigint when it is an integer number, else null.

    Integer literals count, and so do other numbers with a zero fraction (28.0
    is 28).  Text, booleans, objects and fractional numbers give null.
    """
    kind = F.call_function("schema_of_variant", value)
    as_long = F.call_function("try_variant_get", value, F.lit("$"), F.lit("bigint"))
    as_double = F.call_function("try_variant_get", value, F.lit("$"), F.lit("double"))
    numeric = kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    whole = (
        numeric
        & (as_double == F.floor(as_double))
        & (F.abs(as_double) < F.lit(9.2e18))
    )
    return (
        F.when(kind.isin(*_INTEGER_TYPES), as_long)
        .when(whole, as_double.cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def with_message_checks(df: DataFrame, body: str = "body") -> DataFrame:
    """``df`` with ``well_formed``, ``valid``, ``body_player_id`` and ``reason``.

    ``valid`` only checks the shape: one JSON object holding the four required
    keys, whatever their values, so a null id is valid.  ``body_player_id`` is
    the body's integer ``player_id`` of a valid body.  ``reason`` is null for
    an accepted message, ``malformed`` when the body is not one JSON object,
    ``missing_key`` when a required key is absent and ``null_player_id`` when
    the keys are there but ``player_id`` is not a non-null integer.

    Each JSON function runs once per row: its result is a column of its own
    projection, and later expressions read that column.  Nesting the functions
    inside conditional expressions would parse the body once per reference.
    """
    staged = df.withColumn("_cb", checkable(F.col(body)))
    cb = F.col("_cb")
    staged = staged.select(
        "*",
        F.call_function("json_object_keys", cb).alias("_keys"),
        F.regexp_like(cb, F.lit(r"^[ \t\n\r]*\{")).alias("_starts"),
        (F.call_function("json_array_length", F.concat(F.lit("["), cb, F.lit("]"))) == 1).alias("_one"),
        F.call_function("json_object_keys", F.concat(F.lit('{"v":'), cb, F.lit("}"))).isNotNull().alias("_closed"),
        F.from_json(cb, "player_id variant, corrupt string", _STRICT).alias("_strict"),
    )
    required = F.array(*[F.lit(k) for k in REQUIRED_KEYS])
    staged = staged.select(
        "*",
        F.coalesce(F.col("_starts") & F.col("_keys").isNotNull() & F.col("_one") & F.col("_closed")
                   & F.col("_strict.corrupt").isNull(),
                   F.lit(False)).alias("well_formed"),
    ).select(
        "*",
        (F.col("well_formed") & F.coalesce(F.size(F.array_except(required, F.col("_keys"))) == 0, F.lit(False)))
        .alias("valid"),
    )
    staged = staged.select("*", F.when(F.col("valid"), json_player_id(F.col("_strict.player_id"))).alias("body_player_id"))
    reason = (
        F.when(~F.col("well_formed"), F.lit("malformed"))
        .when(~F.col("valid"), F.lit("missing_key"))
        .when(F.col("body_player_id").isNull(), F.lit("null_player_id"))
    )
    return staged.select("*", reason.alias("reason")).drop("_cb", "_keys", "_starts", "_one", "_closed", "_strict")
