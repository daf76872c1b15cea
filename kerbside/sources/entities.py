"""Entity responses: classification and reading of the JSON bodies.

Bodies are ``{"data":[...]}`` documents. Every record member is read as text
(the JSON reader keeps any token as its text), so a quoted or bare id, a time
sent as a number or as ISO text, or an odd attribute never voids the document;
typed columns are derived afterwards with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.functions.timeparse import wire_time_to_millis

RECORD_TEXT_FIELDS = ("id", "captured_at", "exif_orientation", "object_value", "object_type",
                      "aligned_direction", "first_seen_at", "last_seen_at")

GEOJSON_POINT = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.StringType())),
])

RECORD_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("geometry", GEOJSON_POINT)]
    + [T.StructField(n, T.StringType()) for n in RECORD_TEXT_FIELDS[1:]]
)

BODY_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(RECORD_SCHEMA)),
    T.StructField("error", T.StringType()),
])

# Fields requested per entity dataset (the remote projection).
ENTITY_FIELDS = {
    "images": ("id", "geometry", "captured_at", "exif_orientation"),
    "map_features": ("id", "geometry", "object_value", "object_type", "aligned_direction",
                     "first_seen_at", "last_seen_at"),
}

# Time column each dataset's start date applies to.
ENTITY_TIME_COLUMN = {"images": "captured_at", "map_features": "last_seen_at"}


def body_text(body: Column) -> Column:
    """The body as text when it is non-empty valid UTF-8, else null."""
    text = body.cast("string")
    return F.when(body.isNotNull() & (F.octet_length(body) > 0) & F.is_valid_utf8(text), text)


def with_document(payloads: DataFrame) -> DataFrame:
    """Add ``doc``: the parsed body (null data for error, truncated or foreign JSON)."""
    return payloads.withColumn("doc", F.from_json(body_text(F.col("body")), BODY_SCHEMA))


def _is_2xx(status: Column) -> Column:
    return status.isNotNull() & (status >= 200) & (status <= 299)


def classify(payloads: DataFrame) -> DataFrame:
    """Add ``state`` (ok, empty, failed), ``records`` and the failure ``reason``.

    failed: no status or a non-2xx one, a null or zero-byte body, text that is
    not UTF-8 JSON (truncated included), or no array member ``data``. empty:
    ``data`` is an empty array. ok: at least one record.
    """
    df = with_document(payloads)
    data = F.col("doc.data")
    failed = ~_is_2xx(F.col("status")) | data.isNull()
    state = F.when(failed, F.lit("failed")).when(F.size(data) == 0, F.lit("empty")).otherwise(F.lit("ok"))
    reason = (
        F.when(F.col("status").isNull(), F.lit("no_response"))
        .when(~_is_2xx(F.col("status")), F.lit("http_status"))
        .when(F.col("doc.error").isNotNull(), F.lit("error_document"))
        .when(data.isNull(), F.lit("unreadable"))
    )
    return (df.withColumn("state", state)
            .withColumn("records", F.when(~failed, F.size(data)).cast("int"))
            .withColumn("reason", reason))


def ok_payloads(classified: DataFrame) -> DataFrame:
    """The payloads in state ok. The test names the parsed body once, so a filter on it parses each body once."""
    return classified.where(_is_2xx(F.col("status")) & (F.size("doc.data") > 0))


def classification(payloads: DataFrame) -> DataFrame:
    """One row per distinct fetch_id: ``fetch_id, state, records``."""
    return (classify(payloads.dropDuplicates(["fetch_id"]))
            .select("fetch_id", "state", "records"))


def records(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per record of the ok payloads, with its 0-based ``ordinal``.

    Ok means a 2xx status with a non-empty ``data`` array; a null or empty
    array yields no records, so only the status is filtered and each body is
    parsed once.
    """
    ok = classified.where(_is_2xx(F.col("status")))
    # The outer form keeps Spark from adding an inferred size(data) > 0 filter,
    # which would parse every body a second time; its null row is dropped here.
    rec = (ok.select(*keep, "fetch_id", F.posexplode_outer("doc.data").alias("ordinal", "r"))
           .where(F.col("ordinal").isNotNull()))
    r = F.col("r")
    geom_type = r["geometry"]["type"]
    coords = r["geometry"]["coordinates"]
    is_point = (geom_type == "Point") & (F.size(coords) >= 2)
    lon_text = F.when(is_point, F.get(coords, 0))
    lat_text = F.when(is_point, F.get(coords, 1))
    return rec.select(
        *keep, "fetch_id", F.col("ordinal").cast("int").alias("ordinal"),
        r["id"].alias("id"),
        geom_type.alias("geom_type"),
        lon_text.try_cast("double").alias("lon"),
        lat_text.try_cast("double").alias("lat"),
        lon_text.try_cast("decimal(38,18)").alias("lon_dec"),
        lat_text.try_cast("decimal(38,18)").alias("lat_dec"),
        wire_time_to_millis(r["captured_at"]).alias("captured_at"),
        r["exif_orientation"].try_cast("int").alias("exif_orientation"),
        r["object_value"].alias("object_value"),
        r["object_type"].alias("object_type"),
        r["aligned_direction"].try_cast("double").alias("aligned_direction"),
        wire_time_to_millis(r["first_seen_at"]).alias("first_seen_at"),
        wire_time_to_millis(r["last_seen_at"]).alias("last_seen_at"),
    )


def point_records(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records whose geometry is a Point with two readable coordinates."""
    return records(classified, keep).where(
        (F.col("geom_type") == "Point") & F.col("lon").isNotNull() & F.col("lat").isNotNull())


READ_ENTITIES_COLUMNS = ("fetch_id", "ordinal", "id", "geom_type", "lon", "lat", "captured_at",
                         "exif_orientation", "object_value", "object_type", "aligned_direction",
                         "first_seen_at", "last_seen_at")
