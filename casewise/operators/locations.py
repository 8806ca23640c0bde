"""Location tree lookups.

The tree is an adjacency list (village -> mandal -> district -> state) with
a second parent link on villages. It is a fixed-size table, so it is
flattened once into one row per village and joined by id; reports never walk
it level by level per fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_villages(locations: DataFrame, village_level: str = "LH8") -> DataFrame:
    """One row per village: village, mandal, district and state ids and names.

    The mandal is the village's parent, or its second parent link when the
    first is missing (one hop, no further fallback); district and state follow
    the parent links of the rows above. Names are returned as stored.
    """
    loc = locations.select("loc_id", "loc_name", "loc_parnt_id")
    villages = locations.filter(F.col("loc_hdr_id") == village_level).select(
        F.col("loc_id").alias("village_id"), F.col("loc_name").alias("village_name"),
        F.coalesce("loc_parnt_id", "old_loc_parnt_id").alias("mandal_id"))
    mandal = loc.select(F.col("loc_id").alias("mandal_id"), F.col("loc_name").alias("mandal_name"),
                        F.col("loc_parnt_id").alias("district_id"))
    district = loc.select(F.col("loc_id").alias("district_id"), F.col("loc_name").alias("district_name"),
                          F.col("loc_parnt_id").alias("state_id"))
    state = loc.select(F.col("loc_id").alias("state_id"), F.col("loc_name").alias("state_name"))
    return (villages.join(mandal, "mandal_id", "left").join(district, "district_id", "left")
            .join(state, "state_id", "left")
            .select("village_id", "village_name", "mandal_id", "mandal_name", "district_id", "district_name",
                    "state_id", "state_name"))


def district_and_state(locations: DataFrame, district_col: str, district_name: str = "district_name",
                       state_name: str = "state_name") -> DataFrame:
    """Lookup table from a district id to its name and its parent's (state's) name."""
    d = locations.select(F.col("loc_id").alias(district_col), F.col("loc_name").alias(district_name),
                         F.col("loc_parnt_id").alias("_state_id"))
    s = locations.select(F.col("loc_id").alias("_state_id"), F.col("loc_name").alias(state_name))
    return d.join(s, "_state_id", "left").drop("_state_id")


def resolve_codes(df: DataFrame, locations: DataFrame, village: str, mandal: str, district: str,
                  prefix: str = "") -> DataFrame:
    """Add ``<prefix>mandal``, ``<prefix>district`` and ``<prefix>state`` names
    for rows carrying village, mandal and district ids, each level falling
    back one hop: a mandal id that does not resolve takes the village's
    parent, a district id that does not resolve takes the mandal's parent,
    and the state is the parent of the district id."""
    loc = locations.select("loc_id", "loc_name", "loc_parnt_id")

    def lookup(key: str, name: str, parent: str | None) -> DataFrame:
        cols = [F.col("loc_id").alias(key), F.col("loc_name").alias(name)]
        if parent:
            cols.append(F.col("loc_parnt_id").alias(parent))
        return loc.select(*cols)

    parent_name = loc.select(F.col("loc_id").alias("_pid"), F.col("loc_name").alias("_pname"))
    out = (df.join(lookup(village, "_v_name", "_v_parent"), village, "left")
           .join(lookup(mandal, "_m_name", "_m_parent"), mandal, "left")
           .join(lookup(district, "_d_name", "_d_parent"), district, "left"))
    for src, dst in (("_v_parent", "_v_parent_name"), ("_m_parent", "_m_parent_name"),
                     ("_d_parent", "_d_parent_name")):
        out = out.join(parent_name.withColumnRenamed("_pid", src).withColumnRenamed("_pname", dst), src, "left")
    return (out.withColumns({
        f"{prefix}mandal": F.when(F.col("_m_name").isNotNull(), F.col("_m_name"))
        .when(F.col("_v_name").isNotNull(), F.col("_v_parent_name")),
        f"{prefix}district": F.when(F.col("_d_name").isNotNull(), F.col("_d_name"))
        .when(F.col("_m_name").isNotNull(), F.col("_m_parent_name")),
        f"{prefix}state": F.col("_d_parent_name")})
        .drop("_v_name", "_v_parent", "_m_name", "_m_parent", "_d_name", "_d_parent", "_v_parent_name",
              "_m_parent_name", "_d_parent_name"))
