"""Schema for ad events: logged requests, impressions and clicks with 85 positional fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
DOUBLE = DoubleType()

# Field names and types, in the order they appear in a log line.
FIELD_TYPES = {
    "sessionid": TEXT,  # shared by a request, its impression and its clicks
    "advertisersid": INT,
    "adorderid": INT,  # ad ID; 0 means no ad
    "adcreativeid": INT,
    "adplatformproviderid": INT,  # channel ID
    "sdkversion": TEXT,
    "adplatformkey": TEXT,
    "putinmodeltype": INT,
    "requestmode": INT,  # 1 request, 2 impression, 3 click
    "adprice": DOUBLE,
    "adppprice": DOUBLE,
    "requestdate": TEXT,
    "ip": TEXT,
    "appid": TEXT,
    "appname": TEXT,
    "uuid": TEXT,
    "device": TEXT,
    "client": INT,  # 1 Android, 2 iOS, 3 Windows Phone
    "osversion": TEXT,
    "density": TEXT,
    "pw": INT,
    "ph": INT,
    "long": TEXT,  # longitude
    "lat": TEXT,
    "provincename": TEXT,
    "cityname": TEXT,
    "ispid": INT,
    "ispname": TEXT,
    "networkmannerid": INT,
    "networkmannername": TEXT,
    "iseffective": INT,  # 1 if billable
    "isbilling": INT,  # 1 if billed
    "adspacetype": INT,  # 1 banner, 2 interstitial, 3 full screen
    "adspacetypename": TEXT,
    "devicetype": INT,
    "processnode": INT,  # stage reached: 1 raw, 2 valid, 3 ad request
    "apptype": INT,
    "district": TEXT,
    "paymode": INT,
    "isbid": INT,
    "bidprice": DOUBLE,
    "winprice": DOUBLE,  # per thousand impressions
    "iswin": INT,
    "cur": TEXT,
    "rate": DOUBLE,
    "cnywinprice": DOUBLE,
    "imei": TEXT,
    "mac": TEXT,
    "idfa": TEXT,
    "openudid": TEXT,
    "androidid": TEXT,
    "rtbprovince": TEXT,
    "rtbcity": TEXT,
    "rtbdistrict": TEXT,
    "rtbstreet": TEXT,
    "storeurl": TEXT,
    "realip": TEXT,
    "isqualityapp": INT,
    "bidfloor": DOUBLE,
    "aw": INT,
    "ah": INT,
    "imeimd5": TEXT,
    "macmd5": TEXT,
    "idfamd5": TEXT,
    "openudidmd5": TEXT,
    "androididmd5": TEXT,
    "imeisha1": TEXT,
    "macsha1": TEXT,
    "idfasha1": TEXT,
    "openudidsha1": TEXT,
    "androididsha1": TEXT,
    "uuidunknow": TEXT,
    "userid": TEXT,
    "iptype": INT,
    "initbidprice": DOUBLE,
    "adpayment": DOUBLE,  # per thousand impressions
    "agentrate": DOUBLE,
    "lomarkrate": DOUBLE,
    "adxrate": DOUBLE,
    "title": TEXT,
    "keywords": TEXT,  # pipe-delimited
    "tagid": TEXT,
    "callbackdate": TEXT,
    "channelid": TEXT,
    "mediatype": INT,
}

FIELDS = tuple(FIELD_TYPES)
TEXT_FIELDS = tuple(name for name in FIELDS if FIELD_TYPES[name] == TEXT)
INT_FIELDS = tuple(name for name in FIELDS if FIELD_TYPES[name] == INT)
DOUBLE_FIELDS = tuple(name for name in FIELDS if FIELD_TYPES[name] == DOUBLE)
REGION_COLUMNS = ("provincename", "cityname")

EVENT_SCHEMA = StructType(
    [StructField(name, dtype) for name, dtype in FIELD_TYPES.items()]
)
EVENT_SCHEMA_DDL = ", ".join(
    f"{name} {dtype.simpleString()}" for name, dtype in FIELD_TYPES.items()
)


def fill_null_sql(name: str) -> str:
    """Return SQL that replaces nulls in a log field with '' or 0, depending on its type."""
    default = "''" if FIELD_TYPES[name] == TEXT else "0"
    return f"coalesce({name}, {default})"


def filled(name: str) -> Column:
    """Return a log field with nulls replaced by '' or 0. Other columns are returned unchanged."""
    return (
        F.expr(f"{fill_null_sql(name)} AS {name}")
        if name in FIELD_TYPES
        else F.col(name)
    )
