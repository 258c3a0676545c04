"""From topic records and API responses to typed tick rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.json import (
    json_array,
    json_number,
    json_object,
    json_text,
    json_type,
    utf8_text,
    with_json_object,
)
from tidemark.functions.json import is_json_number
from tidemark.functions.time import iso_timestamp

# First failed check of a record that cannot become a usable tick, in order.
QUARANTINE_REASONS = ("empty", "malformed", "no_event_id", "no_id", "bad_event_time")


def decode_records(records: DataFrame, *extra: str) -> DataFrame:
    """Payload as text (null when not UTF-8) beside the record position and the
    columns named in ``extra``."""
    return records.select(
        utf8_text(F.col("value")).alias("text"), "value",
        F.col("timestamp").alias("kafka_timestamp"), "partition", "offset", *extra,
    )


def message_fields(message: Column) -> list[Column]:
    """The twelve message fields from a variant object, each null unless of
    its JSON type: text fields must be strings, prices numbers."""
    out = []
    for name in schemas.MESSAGE_FIELDS:
        if name in schemas.MESSAGE_NUMBER_FIELDS:
            out.append(json_number(message, name).alias(name))
        else:
            out.append(json_text(message, name).alias(name))
    return out


def parse_ticks(decoded: DataFrame, *extra: str) -> DataFrame:
    """Raw-lake rows from decoded records: the twelve fields with quote and
    send times parsed to UTC instants, the record's time, partition and
    offset, and the UTC date of the quote time. Broken, empty or non-object
    payloads give null fields; the record is kept. Columns named in ``extra``
    come last."""
    # Filters on the fields don't move below a generator. Below a plain column they would, and
    # then parse the text again for every mention of the message.
    parsed = decoded.select("*", F.explode(F.array(json_object(F.col("text")))).alias("_msg"))
    fields = parsed.select(*message_fields(F.col("_msg")), "kafka_timestamp", "partition", "offset", *extra)
    return times_and_date(fields, *extra)


def times_and_date(fields: DataFrame, *extra: str) -> DataFrame:
    """Parse ``event_time`` and ``producer_time`` text; add ``event_date``.
    ``last_updated`` stays text."""
    typed = fields.withColumns({
        "event_time": iso_timestamp(F.col("event_time")),
        "producer_time": iso_timestamp(F.col("producer_time")),
    })
    return typed.withColumn("event_date", F.to_date("event_time")).select(*schemas.LAKE_COLUMNS, *extra)


def quarantine_reason(decoded: DataFrame) -> DataFrame:
    """The first failed check of each record, null when it passes."""
    def first_failure(msg: Column) -> Column:
        return (
            F.when(msg.isNull(), F.lit("malformed"))
            .when(F.coalesce(json_type(msg, "event_id"), F.lit("")) != "STRING", F.lit("no_event_id"))
            .when(F.coalesce(json_type(msg, "id"), F.lit("")) != "STRING", F.lit("no_id"))
            .when(iso_timestamp(json_text(msg, "event_time")).isNull(), F.lit("bad_event_time"))
        )

    empty = F.col("value").isNull() | (F.length("value") == 0)
    reason = F.when(empty, F.lit("empty")).otherwise(with_json_object(F.col("text"), first_failure))
    return decoded.withColumn("reason", reason)


# JSON type each known field must have.
EXPECTED_STRING = schemas.MESSAGE_TEXT_FIELDS
EXPECTED_NUMBER = schemas.MESSAGE_NUMBER_FIELDS


def field_presence(objects: DataFrame) -> DataFrame:
    """One row per (record, top-level key) of JSON objects in ``_msg``, with
    the key's JSON type; a repeated key counts by its last occurrence."""
    spark = objects.sparkSession
    return spark.sql(
        "SELECT o._rec, e.key AS field, schema_of_variant(e.value) AS jtype "
        "FROM {objects} AS o, LATERAL variant_explode(o._msg) AS e",
        objects=objects,
    )


def field_profile(objects: DataFrame) -> DataFrame:
    """Presence, nulls and wrong types per top-level key over all records."""
    keys = field_presence(objects)
    known = F.col("field").isin(*schemas.MESSAGE_FIELDS)
    is_null = F.col("jtype") == "VOID"
    right_type = (
        (F.col("field").isin(*EXPECTED_STRING) & (F.col("jtype") == "STRING"))
        | (F.col("field").isin(*EXPECTED_NUMBER) & is_json_number(F.col("jtype")))
    )
    per_field = keys.groupBy("field").agg(
        F.count(F.lit(1)).alias("present"),
        F.sum(F.when(is_null, 1).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(~is_null & ~right_type, 1).otherwise(0)).cast("bigint").alias("mistyped"),
    ).withColumn("known", known)
    total = objects.agg(F.count(F.lit(1)).alias("records"))
    # ``total`` is a single row, so pairing it with every field is bounded.
    return per_field.crossJoin(total).select(
        "field", "known", "present", "nulls", "mistyped", "records"
    )


def quote_elements(responses: DataFrame) -> DataFrame:
    """One row per JSON-object element of successful responses whose body is
    a JSON array, with its 0-based position and the eight kept fields."""
    ok = responses.filter(F.col("status_code") == 200)
    # A null array gives no rows. Filtering it out, or naming the array as a column first, would
    # parse each body again for the filter.
    array = F.try_variant_get(json_array(F.col("body")), "$", "array<variant>")
    items = ok.select(
        "poll_id", "fetched_at", F.posexplode(array).alias("position", "_item")
    ).filter(F.schema_of_variant("_item").startswith("OBJECT"))
    fields = []
    for name in schemas.QUOTE_FIELDS:
        if name in schemas.MESSAGE_NUMBER_FIELDS:
            fields.append(json_number(F.col("_item"), name).alias(name))
        else:
            fields.append(json_text(F.col("_item"), name).alias(name))
    return items.select("poll_id", "fetched_at", F.col("position").cast("int"), *fields)


def quotes_per_body(body: Column) -> Column:
    """Number of JSON-object elements in a body that parses as a JSON array,
    else 0."""
    items = F.try_variant_get(json_array(body), "$", "array<variant>")
    objects = F.filter(items, lambda v: F.schema_of_variant(v).startswith("OBJECT"))
    return F.when(items.isNull(), F.lit(0)).otherwise(F.size(objects))
