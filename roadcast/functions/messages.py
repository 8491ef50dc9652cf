"""Codec of the monitors' wire format: ``{"monitor_id":"0008","speed":"045"}``.

Parsing goes through Spark's variant type: ``try_parse_json`` validates the text once
and later lookups read typed members without re-parsing, all on the JVM. The variant
keeps the JSON type of each member, which is what tells a string id from a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Error codes of a bad message, in the order they are checked.
MALFORMED_JSON = "malformed_json"
MISSING_MONITOR_ID = "missing_monitor_id"
MISSING_SPEED = "missing_speed"
BAD_SPEED = "bad_speed"

#: The wire format as ``encode_message`` writes it, for ids and speeds that need no JSON parser to be read.
PLAIN_MESSAGE = r'^\{"monitor_id":"[0-9A-Za-z_-]+","speed":"[0-9]{1,9}"\}\z'

INT_MAX = 2147483647
_INTEGRAL_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``monitor_id``, ``speed`` and ``error`` to a DataFrame of message texts.

    * ``malformed_json`` when the text is null or not a JSON object;
    * ``missing_monitor_id`` when ``monitor_id`` is absent, null or not a JSON string;
    * ``missing_speed`` when ``speed`` is absent or null;
    * ``bad_speed`` unless ``speed`` is a JSON string of ASCII digits or a JSON
      integer without a sign, with a value from 0 to 2147483647 ('050' is 50).

    The rules are evaluated in stages: the text is
    parsed once, the two members are extracted once, and only the small extracted
    values are type-checked. Separate projections keep Spark from re-parsing the
    text inside every branch of the error cascade. Texts in the plain wire format are
    cut at their quotes instead, which gives the same at a fraction of the time.
    """
    messages = messages.withColumn("_plain", F.coalesce(F.col(value_col).rlike(PLAIN_MESSAGE), F.lit(False)))
    messages = messages.withColumn("_text", F.when(~F.col("_plain"), F.col(value_col)))
    value = F.col("_text")
    # The last of repeated member names counts.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # As the first of two elements, so that text after the object isn't overlooked.
    staged = messages.withColumn("_pair", F.try_parse_json(F.concat(F.lit("["), value, F.lit(",0]"))))
    staged = staged.withColumn(
        "_is_obj",
        F.col("_pair").isNotNull() & F.try_variant_get("_pair", "$[2]", "variant").isNull() & value.rlike(r"^[ \t\r\n]*\{"),
    )
    staged = staged.withColumn("_mid", F.try_variant_get("_pair", "$[0].monitor_id", "variant")).withColumn(
        "_spd", F.try_variant_get("_pair", "$[0].speed", "variant")
    ).drop("_pair")
    staged = staged.select(
        "*",
        F.schema_of_variant("_mid").alias("_mid_type"),
        F.schema_of_variant("_spd").alias("_spd_type"),
        F.try_variant_get("_spd", "$", "string").alias("_spd_text"),
        F.try_variant_get("_spd", "$", "long").alias("_spd_long"),
    )
    from_string = F.when(F.col("_spd_text").rlike(r"^[0-9]+\z"), F.col("_spd_text").try_cast("int"))
    # A parsed -0 has lost its sign, which only the text still shows.
    signed = (F.col("_spd_long") == 0) & value.rlike(r'"speed"[ \t\r\n]*:[ \t\r\n]*-')
    from_number = F.when((F.col("_spd_long") >= 0) & (F.col("_spd_long") <= INT_MAX) & ~signed, F.col("_spd_long").cast("int"))
    staged = staged.withColumn(
        "_speed",
        F.when(F.col("_plain"), F.substring_index(F.substring_index(value_col, '"', -2), '"', 1).cast("int")).when(F.col("_spd_type") == "STRING", from_string).when(
            F.col("_spd_type").isin(*_INTEGRAL_VARIANT_TYPES), from_number
        ),
    )
    error = (
        F.when(F.col("_plain"), F.lit(None))
        .when(~F.coalesce(F.col("_is_obj"), F.lit(False)), F.lit(MALFORMED_JSON))
        .when(F.col("_mid").isNull() | (F.col("_mid_type") != "STRING"), F.lit(MISSING_MONITOR_ID))
        .when(F.col("_spd").isNull() | (F.col("_spd_type") == "VOID"), F.lit(MISSING_SPEED))
        .when(F.col("_speed").isNull(), F.lit(BAD_SPEED))
    )
    staged = staged.withColumn("error", error)
    return staged.withColumn(
        "monitor_id",
        F.when(F.col("_plain"), F.substring_index(F.substring_index(value_col, '"', 4), '"', -1)).when(
            F.col("_is_obj") & (F.col("_mid_type") == "STRING"), F.try_variant_get("_mid", "$", "string")
        ),
    ).withColumn("speed", F.when(F.col("error").isNull(), F.col("_speed"))).drop(
        "_plain", "_text", "_is_obj", "_mid", "_spd", "_mid_type", "_spd_type", "_spd_text", "_spd_long", "_speed"
    )


def encode_message(monitor_id: Column, speed: Column) -> Column:
    """Canonical wire text: id as a JSON string, speed as a JSON string of at least 3 digits."""
    speed_text = F.format_string("%03d", speed)
    return F.to_json(F.struct(monitor_id.alias("monitor_id"), speed_text.alias("speed")))
