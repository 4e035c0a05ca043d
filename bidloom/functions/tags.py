"""Event taggers. A tagger is any Column that evaluates to an array of tags; nulls are ignored."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidloom.functions.text import null_if_empty, utf16_length

# Tag codes for operating systems, network types and carriers, with defaults for unmapped values.
OS_TAGS = {1: "D000100001", 2: "D000100002", 3: "D000100003"}
OTHER_OS_TAG = "D000100004"
NETWORK_TAGS = {
    "WIFI": "D000300001",
    "4G": "D000300002",
    "3G": "D000300003",
    "2G": "D000300004",
}
OTHER_NETWORK_TAG = "D000300005"
CARRIER_TAGS = {"移动": "D000400001", "联通": "D000400002", "电信": "D000400003"}
OTHER_CARRIER_TAG = "D000400004"

# The log fields that the built-in taggers read.
TAGGED_FIELDS = (
    "adspacetype",
    "adspacetypename",
    "adplatformproviderid",
    "client",
    "networkmannername",
    "ispname",
    "device",
    "provincename",
    "cityname",
    "appid",
    "appname",
    "keywords",
    "lat",
    "long",
)

AREA_PREFIX = "BS"
KEYWORD_PREFIX = "K"
KEYWORD_LENGTHS = range(3, 9)
_TRIMMED_WORD = r"[^|\x00-\x20](?:[^|]*[^|\x00-\x20])?"


def text_tag(prefix: str, text: Column) -> Column:
    """Build a prefixed tag from a string, or return null if the string is null or empty."""
    return F.concat(F.lit(prefix), null_if_empty(text))


def number_tag(prefix: str, number: Column, digits: int = 1) -> Column:
    """Build a prefixed tag from a number zero-padded to at least `digits` digits; null unless positive."""
    text = number.cast("string")
    padded = F.when(number >= 10 ** (digits - 1), text).when(
        number > 0, F.lpad(text, digits, "0")
    )
    return F.concat(F.lit(prefix), padded)


def coded_tag(value: Column, codes: Mapping[object, str], default: str) -> Column:
    """Map a value to its tag code, falling back to `default`."""
    return F.coalesce(
        *[F.when(value == key, code) for key, code in codes.items()], F.lit(default)
    )


def ad_slot_tagger() -> Column:
    """Build tags for slot type (LC), slot name (LN) and channel (CN)."""
    return F.array(
        number_tag("LC", F.col("adspacetype"), digits=2),
        text_tag("LN", F.col("adspacetypename")),
        number_tag("CN", F.col("adplatformproviderid")),
    )


def device_tagger() -> Column:
    """Build coded OS, network and carrier tags, plus model (DN), province (ZP) and city (ZC) tags."""
    return F.array(
        coded_tag(F.col("client"), OS_TAGS, OTHER_OS_TAG),
        coded_tag(F.upper("networkmannername"), NETWORK_TAGS, OTHER_NETWORK_TAG),
        coded_tag(F.col("ispname"), CARRIER_TAGS, OTHER_CARRIER_TAG),
        text_tag("DN", F.col("device")),
        text_tag("ZP", F.col("provincename")),
        text_tag("ZC", F.col("cityname")),
    )


def app_tagger(app_name: Column) -> Column:
    """Build the app name tag (APP)."""
    return F.array(text_tag("APP", app_name))


def keyword_tagger() -> Column:
    """Build a tag (K) per distinct trimmed keyword. See `has_valid_keyword_length` for the length filter."""
    keywords = F.regexp_extract_all("keywords", F.lit(_TRIMMED_WORD), 0)
    return _split_with_prefix(KEYWORD_PREFIX, F.array_distinct(keywords), "|")


def has_valid_keyword_length(tag: Column) -> Column:
    """Check that a tag's keyword length is in `KEYWORD_LENGTHS`. Non-keyword tags always pass."""
    length = utf16_length(tag) - len(KEYWORD_PREFIX)
    return ~tag.startswith(KEYWORD_PREFIX) | length.isin(*KEYWORD_LENGTHS)


def area_names(business_areas: Column) -> Column:
    """Split a cell's comma-separated business areas into distinct, non-empty names."""
    return F.array_remove(F.array_distinct(F.split(business_areas, ",")), "")


def business_area_tagger(business_areas: Column) -> Column:
    """Build a tag (BS) for each business area in the event's geohash cell."""
    return _split_with_prefix(AREA_PREFIX, area_names(business_areas), ",")


def media_tagger() -> Column:
    """Build tags for app category (AT) and media type (MT). Profiles exclude these by default."""
    return F.array(
        number_tag("AT", F.col("apptype")), number_tag("MT", F.col("mediatype"))
    )


def _split_with_prefix(prefix: str, values: Column, separator: str) -> Column:
    # Prefix each element by joining and splitting on a separator that no value contains. `transform`
    # would do the same, but its lambda would disable whole-stage codegen for the tagging stage.
    joined = F.concat(F.lit(prefix), F.array_join(values, separator + prefix))
    return F.array_remove(F.split(joined, re.escape(separator)), prefix)
