"""Watch-list entries that match nobody as written but do once cleaned."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

PIECE_PATTERN = r"[\p{L}\p{Nd}@.+\-_]+"  # what a login, an email or a user id can be made of


@F.pandas_udf(StringType())
def _compatible_form(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: unicodedata.normalize("NFKC", text), na_action="ignore")


def in_compatible_form(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with column ``name`` in Unicode form NFKC: full-width letters become plain, odd blanks become spaces.

    ASCII text is in that form already, so only the few other rows leave the JVM.
    """
    plain = F.coalesce(~F.col(name).rlike(r"[^\x00-\x7F]"), F.lit(True))
    return rows.where(plain).unionByName(rows.where(~plain).withColumn(name, _compatible_form(F.col(name))))


def _key(text: Column) -> Column:
    return F.lower(F.trim(text))


def watchlist_repairs(matches: DataFrame, tokens: DataFrame, accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Users that lost tokens mean: ``token, binary_user_id, matched_by, is_flagged``.

    ``matches`` holds the tokens that match as written, with their users; all others are lost.  A lost token is put
    into a common form and cut into pieces at everything that no identifier contains.  Each piece is compared with
    logins and emails whatever their case, and with user ids whatever their leading zeros.
    """
    lost = tokens.join(matches.select("loginid"), "loginid", "left_anti").select(F.col("loginid").alias("token"), F.col("loginid").alias("clean"))
    pieces = in_compatible_form(lost, "clean").select("token", F.explode(F.regexp_extract_all("clean", F.lit(PIECE_PATTERN), 0)).alias("piece"))
    keys = pieces.select("token", "piece", _key(F.col("piece")).alias("key")).distinct()

    known = accounts.where("binary_user_id IS NOT NULL")
    logins = in_compatible_form(known.select("binary_user_id", "loginid"), "loginid").select("binary_user_id", _key(F.col("loginid")).alias("key"))
    emails = in_compatible_form(known.select("binary_user_id", "email"), "email").select("binary_user_id", _key(F.col("email")).alias("key"))
    numbers = keys.where(F.col("piece").rlike(r"^[0-9]+\z")).select(
        "token", F.regexp_replace("piece", "^0+", "").try_cast("long").alias("binary_user_id")
    )
    found = [
        ("login", keys.join(logins, "key")),
        ("email", keys.where(F.col("key").contains("@")).join(emails, "key")),
        ("user_id", numbers.join(profiles.select("binary_user_id"), "binary_user_id")),
    ]
    reached = None
    for kind, rows in found:
        rows = rows.select("token", "binary_user_id", F.lit(kind).alias("matched_by"))
        reached = rows if reached is None else reached.unionByName(rows)
    flagged = matches.where("binary_user_id IS NOT NULL").select("binary_user_id", F.lit(True).alias("known")).distinct()
    return reached.distinct().join(flagged, "binary_user_id", "left").select(
        "token", "binary_user_id", "matched_by", F.coalesce("known", F.lit(False)).alias("is_flagged")
    )
