"""Telling rows with a key of their own from rows that share one, without moving either."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.session import stored, work_folder


def split_by_repeats(rows: DataFrame, *keys: Column | str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``keys`` no other row has, and all others.

    Choosing among the rows of a key sorts and shuffles whole rows, which is
    costly where they carry documents.  Most keys stand once, so only the
    second part needs it.  The keys are told apart by a 64-bit hash: rows with
    equal keys always land in the same part, and a rare row of its own may land
    in the second.
    """
    key = F.xxhash64(*keys)
    shared = rows.select(key.alias("_shared")).groupBy("_shared").count().where("count > 1").select("_shared")
    shared = stored(shared, work_folder(rows.sparkSession, "repeats"))
    return rows.join(shared, key == shared["_shared"], "left_anti"), rows.join(shared, key == shared["_shared"], "left_semi")
