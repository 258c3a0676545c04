"""Tick messages built from exploded API quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.time import iso_timestamp

PRODUCER_ID = "price-poller-v1"


def stable_event_id(*parts: Column, namespace: str = PRODUCER_ID) -> Column:
    """A UUID-shaped id hashed from the producer and the quote's place in its
    response: the same on every rerun, different for every other place, and
    unaffected by task retries."""
    digest = F.sha2(F.concat_ws(":", F.lit(namespace), *[p.cast("string") for p in parts]), 256)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4),
        F.substring(digest, 17, 4), F.substring(digest, 21, 12),
    )


def event_envelope(quotes: DataFrame, producer_id: str = PRODUCER_ID,
                   sent_at: str = "fetched_at") -> DataFrame:
    """Add the producer's envelope: a stable ``event_id``, ``event_time`` as
    the quote's ``last_updated`` text, the ISO send time with six fraction
    digits, and the producer id."""
    return quotes.withColumns({
        "event_id": stable_event_id(F.col("poll_id"), F.col("position"), namespace=producer_id),
        "event_time": F.col("last_updated"),
        "producer_time": F.date_format(sent_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"),
        "producer_id": F.lit(producer_id),
    })


def message_json(enveloped: DataFrame) -> Column:
    """UTF-8 JSON text of the twelve message fields, in message order, nulls
    written as null."""
    return F.to_json(
        F.struct(*[F.col(f) for f in schemas.MESSAGE_FIELDS]),
        {"ignoreNullFields": "false"},
    )


def lake_rows_from_quotes(quotes: DataFrame, producer_id: str = PRODUCER_ID,
                          sent_at: str = "fetched_at") -> DataFrame:
    """Raw-lake rows straight from exploded quotes, with no topic between:
    record time, partition and offset are null."""
    rows = quotes.withColumns({
        "event_id": stable_event_id(F.col("poll_id"), F.col("position"), namespace=producer_id),
        "event_time": iso_timestamp(F.col("last_updated")),
        "producer_time": F.col(sent_at),
        "producer_id": F.lit(producer_id),
        "kafka_timestamp": F.lit(None).cast("timestamp"),
        "partition": F.lit(None).cast("int"),
        "offset": F.lit(None).cast("bigint"),
    }).withColumn("event_date", F.to_date("event_time"))
    return rows.select("poll_id", "position", *schemas.LAKE_COLUMNS)
