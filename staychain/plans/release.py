"""The cohort as a file without person ids, real dates or extreme ages."""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staychain.plans.survival import cohort_table
from staychain.session import work_folder
from staychain.sources.files import export_csv, read_csv

OLDEST = 90
MAX_SHIFT_DAYS = 365
TIMES = ("chain_start", "chain_end", "first_measurement")


def deidentified(cohort: DataFrame, secret: bytes) -> DataFrame:
    """``cohort`` with a pseudonym for each person and all times of a person moved by the same number of days.

    Pseudonym and days are keyed hashes (HMAC-SHA-256) of the person's id, so neither can be worked
    out, nor tested for a known id, without ``secret``. It is used in Python only and does not
    stand in the query plan. Ages above 89 become 90. Rows are ordered by pseudonym, so that
    their places tell nothing either.
    """

    @F.pandas_udf("person_key string, days int")
    def pseudonym(ids: pd.Series) -> pd.DataFrame:
        digest = lambda use: ids.map(lambda i: hmac.digest(secret, f"{use}:{i}".encode(), "sha256"))
        days = digest("days").map(lambda d: int.from_bytes(d, "big") % (2 * MAX_SHIFT_DAYS) - MAX_SHIFT_DAYS)
        return pd.DataFrame({"person_key": digest("key").map(bytes.hex), "days": days.where(days < 0, days + 1).astype("int32")})

    moved = {name: F.timestamp_add("DAY", F.col("_who.days"), F.col(name)) for name in TIMES}
    out = cohort.withColumn("_who", pseudonym("person_id")).withColumns({**moved, "age": F.when(F.col("age") > OLDEST, OLDEST).otherwise(F.col("age"))})
    kept = [c for c in cohort.columns if c not in ("person_id", "global_chain_id")]
    return out.select("_who.person_key", *kept).repartition("person_key").sortWithinPartitions("person_key", "chain_start")


def release_cohort(cohort: DataFrame, path: str, secret: bytes | None = None) -> DataFrame:
    """Write the de-identified cohort as text with a header to ``path`` and read it back.

    Without ``secret`` a new one is drawn and forgotten. Pass the same one to keep a person's
    pseudonym across releases.
    """
    release = deidentified(cohort, secret or secrets.token_bytes(32))
    export_csv(release, path)
    return read_csv(cohort.sparkSession, path, release.schema)


def run_deidentified_cohort_release(spark: SparkSession, source: str) -> DataFrame:
    """The cohort over ``source``, written and read back without identifying data."""
    return release_cohort(cohort_table(spark, source), f"{work_folder(spark, 'release')}/cohort")
