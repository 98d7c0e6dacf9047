"""Room registry operators: display names, membership checks and misnamed rooms."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def plain_name(name: Column) -> Column:
    """A room id without outer white space, in lower case and composed characters (NFC).

    Spark has no function for the latter, so this runs in Python: apply it to
    distinct ids.
    """

    def plain(names: pa.Array) -> pa.Array:
        return pa.array([n and unicodedata.normalize("NFC", n.strip(WHITE_SPACE).lower()) for n in names.to_pylist()], pa.string())

    plain.__annotations__ = {"names": pa.Array, "return": pa.Array}
    return F.arrow_udf(plain, returnType="string")(name)


def misnamed_rooms(names: DataFrame, wards: DataFrame) -> DataFrame:
    """(room_id, registered_id) of ids that are one registered room's id written differently.

    Ids that are registered themselves, and those whose plain form several
    registered rooms share, give no row.
    """
    registered = wards.select(F.col("room_id").alias("registered_id")).where("registered_id IS NOT NULL").distinct()
    single = registered.groupBy(plain_name(F.col("registered_id")).alias("plain")).agg(F.count("*").alias("n"), F.min("registered_id").alias("registered_id")).where("n = 1")
    unknown = names.select("room_id").where("room_id IS NOT NULL").distinct().join(registered, F.col("room_id") == F.col("registered_id"), "left_anti")
    return unknown.withColumn("plain", plain_name(F.col("room_id"))).join(single, "plain").select("room_id", "registered_id")


def with_display_name(df: DataFrame, wards: DataFrame, room_col: str = "room_id", out_col: str = "display_name") -> DataFrame:
    """Add the room's ward display name: the registry's non-null ``ward_name``
    for an exactly equal room id, else the room id unchanged.

    A left join, which Spark turns into a broadcast at run time only when the
    registry proves small enough; otherwise it stays a shuffled join.
    """
    reg = wards.select(F.col("room_id").alias("_reg_room"), F.col("ward_name").alias("_reg_ward")).where(F.col("_reg_room").isNotNull())
    joined = df.join(reg, df[room_col] == reg["_reg_room"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_reg_ward"), F.col(room_col))).drop("_reg_room", "_reg_ward")


def with_registration(df: DataFrame, wards: DataFrame, room_col: str = "room_id", out_col: str = "allowed") -> DataFrame:
    """Add ``allowed`` = whether the room id equals a registry room id exactly.

    The registry lists each room once.  It is joined as it is, so Spark can
    split the partition of a busy room.
    """
    reg = wards.select(F.col("room_id").alias("_reg_room")).where(F.col("_reg_room").isNotNull())
    joined = df.join(reg, df[room_col] == reg["_reg_room"], "left")
    return joined.withColumn(out_col, F.col("_reg_room").isNotNull()).drop("_reg_room")
