"""Sale messages: encoding, decoding, cleaning and per-message status.

All steps are single projections (no shuffle), so they run the same on a
static table of messages and on each micro-batch of a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawstar.functions.parsing import STREAM_RULES, line_id
from pawstar.functions.text import blank_to_null, code_points, trim_to_null
from pawstar.operators.keys import assign_surrogate_keys, source_order
from pawstar.session import materialize
from pawstar.schema import (
    MAX_LABEL_LENGTH,
    PRODUCT,
    RECORD_COLUMNS,
    RECORD_TYPES,
    STRING_COLUMNS,
    UNBOUNDED_COLUMNS,
)

TOPIC = "sales_data"
MESSAGE_FIELDS = ["id", *RECORD_COLUMNS]
_CORRUPT = "_corrupt_record"
_PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in MESSAGE_FIELDS] + [T.StructField(_CORRUPT, T.StringType())]
)
# A JSON object, possibly surrounded by JSON white space.
_OBJECT_SHAPE = r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*$"


def encode_events(raw_text: DataFrame) -> DataFrame:
    """One JSON message per raw row, numbered ``seq`` in source order.

    Each message holds ``id`` and the 49 record fields as strings, exactly as
    given; blank values are sent as JSON null.
    """
    rows = raw_text.select("source_file", line_id("id").alias("source_id"), *[F.col(c).cast("string").alias(c) for c in MESSAGE_FIELDS])
    # The fields are sorted and stored as columns; their JSON, several times as long, is made last.
    numbered = assign_surrogate_keys(rows, source_order(RECORD_COLUMNS), "seq", sort_only=["source_file", "source_id"])
    fields = [blank_to_null(c).alias(c) for c in MESSAGE_FIELDS]
    return numbered.select("seq", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"))


def decode_events(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Payload text to the 50 named text fields plus ``corrupt_payload``.

    A NULL payload, text that is not JSON, or JSON that is not an object is
    corrupt: ``corrupt_payload`` holds it ('' for NULL) and every field is
    NULL.  Numbers and booleans are kept as their JSON text; a repeated
    member name keeps its last value; unknown members are ignored.
    """
    # Read as the one element of an array, the text has to be JSON to its end, unless it
    # closes the array itself; then it can't be the value of a member.
    strict = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit("["), F.col(payload), F.lit("]")), T.ArrayType(_PAYLOAD_SCHEMA), strict)
    member = F.from_json(F.concat(F.lit('{"value":'), F.col(payload), F.lit("}")), f"value string, {_CORRUPT} string", strict)
    staged = messages.select("*", parsed.alias("_array"), member.alias("_member")).withColumn("_json", F.when(F.size("_array") == 1, F.col("_array")[0])).drop("_array")
    valid = (
        F.col(payload).isNotNull()
        & F.col("_json").isNotNull()
        & F.col(f"_json.{_CORRUPT}").isNull()
        & F.col(f"_member.{_CORRUPT}").isNull()
        & F.col(payload).rlike(_OBJECT_SHAPE)
    )
    keep = list(messages.columns)
    return staged.select(
        *keep,
        F.when(~valid, F.coalesce(F.col(payload), F.lit(""))).alias("corrupt_payload"),
        *[F.when(valid, F.col(f"_json.{c}")).alias(c) for c in MESSAGE_FIELDS],
    )


def clean_events(decoded: DataFrame) -> DataFrame:
    """Stream cleaning of decoded fields.

    Strings are stripped of white space with blank as NULL, then brand and
    colour default to 'Unknown' and size to 'Standard'.  Numbers are read as
    decimals (ints truncated toward zero); dates try yyyy-M-d, M/d/yyyy and
    d.M.yyyy on the untrimmed text.  A missing quantity becomes 0 and a
    missing total price 0.0.
    """
    cols = [F.col(c) for c in decoded.columns if c not in MESSAGE_FIELDS]
    cols.append(trim_to_null("id").alias("id"))
    for name in RECORD_COLUMNS:
        kind = RECORD_TYPES[name]
        if kind == "string":
            value = trim_to_null(name)
            if name in PRODUCT.defaults:
                value = F.coalesce(value, F.lit(PRODUCT.defaults[name]))
        else:
            value = STREAM_RULES[kind](name)
        if name == "sale_quantity":
            value = F.coalesce(value, F.lit(0))
        elif name == "sale_total_price":
            value = F.coalesce(value, F.lit(0.0))
        cols.append(value.alias(name))
    return decoded.select(*cols)


LIMITED_COLUMNS = [c for c in STRING_COLUMNS if c not in UNBOUNDED_COLUMNS]


def with_status(cleaned: DataFrame) -> DataFrame:
    """Add ``status`` and ``reason`` to cleaned messages.

    REJECTED/malformed: the payload did not decode.  REJECTED/no_sequence: nothing says
    where the message belongs in the order of messages.  REJECTED/too_long: a
    cleaned label is over 50 code points; nothing from it is applied.
    Otherwise OK, with reason 'no_sale_date' (no fact) or 'no_release_date'
    (no product member) or NULL.
    """
    too_long = F.lit(False)
    for c in LIMITED_COLUMNS:
        too_long = too_long | F.coalesce(code_points(c) > MAX_LABEL_LENGTH, F.lit(False))
    malformed = F.col("corrupt_payload").isNotNull()
    unordered = F.col("msg_offset").isNull() if "msg_offset" in cleaned.columns else F.lit(False)
    status = F.when(malformed | unordered | too_long, F.lit("REJECTED")).otherwise(F.lit("OK"))
    reason = (
        F.when(malformed, F.lit("malformed"))
        .when(unordered, F.lit("no_sequence"))
        .when(too_long, F.lit("too_long"))
        .when(F.col("sale_date").isNull(), F.lit("no_sale_date"))
        .when(
            F.col("product_name").isNotNull()
            & F.col("product_category").isNotNull()
            & F.col("product_release_date").isNull(),
            F.lit("no_release_date"),
        )
    )
    return cleaned.withColumn("status", status).withColumn("reason", reason)


def prepare_messages(messages: DataFrame) -> DataFrame:
    """Decode, clean and classify messages in one projection."""
    return with_status(clean_events(decode_events(messages)))


def classified_messages(messages: DataFrame) -> DataFrame:
    """``prepare_messages`` written once to the shared folder.

    Filtering on ``status`` directly would let the optimizer push the filter
    below the projection and repeat the whole decoding inside the filter, so
    the classified rows are stored first and filtered afterwards.
    """
    return materialize(prepare_messages(messages), "messages")


def accepted(prepared: DataFrame) -> DataFrame:
    """Messages with status OK (pass the output of ``classified_messages``)."""
    return prepared.where(F.col("status") == "OK")


def cleaned_columns() -> list[str]:
    return ["msg_offset", "id", *RECORD_COLUMNS]
