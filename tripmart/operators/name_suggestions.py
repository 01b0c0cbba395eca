"""Suggest the zone meant by a misspelt name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.sizing import small_side

MAX_EDITS = 2


def _plain(name: str) -> Column:
    """Lower case, no white space at the ends and single blanks inside."""
    return F.lower(F.trim(F.regexp_replace(name, r"[ \t\r\n]+", " ")))


def _shortened(text: Column) -> Column:
    """``text`` less each one of its characters in turn, and ``text`` itself."""
    less = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
                       lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_union(F.array(text), less)


def suggest_zone_names(unresolved: DataFrame, name_map: DataFrame) -> DataFrame:
    """For every typed name (``typed_name, uses``) the zone name with the fewest edits, if at most two are needed.

    Edits insert, delete or replace one character; case and extra blanks do not count. Of equally near names the one
    with the highest zone id is taken. Names without a near one keep NULLs.

    Two texts within two edits become equal when up to two characters of each are left out, so texts and names
    are joined on what is left of them, and only pairs that meet are compared.
    """
    names = name_map.select("zone_name", "zone_id", _plain("zone_name").alias("name"))
    longest = names.agg(F.max(F.length("name"))).first()[0] or 0
    typed = unresolved.where("typed_name is not null").select("typed_name", "uses", _plain("typed_name").alias("plain"))

    def keys(rows: DataFrame, text: str) -> DataFrame:
        once = rows.withColumn("once", F.explode(_shortened(F.col(text))))
        return once.withColumn("key", F.explode(_shortened(F.col("once")))).drop("once").distinct()

    texts = typed.where(F.length("plain") <= longest + MAX_EDITS).select("plain").distinct()
    met = keys(texts, "plain").join(small_side(keys(names, "name")), "key").select("plain", "name", "zone_name", "zone_id").distinct()
    near = met.withColumn("edits", F.levenshtein("plain", "name", MAX_EDITS)).where("edits >= 0")
    best = near.groupBy("plain").agg(F.max(F.struct((-F.col("edits")).alias("less"), "zone_id", "zone_name")).alias("best"))
    return typed.join(best, "plain", "left").select(
        "typed_name", "uses", F.col("best.zone_name").alias("suggested_name"), F.col("best.zone_id").alias("zone_id"), (-F.col("best.less")).alias("edits"))
