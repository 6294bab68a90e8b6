"""Find site codes for facilities known only by name and municipality.

Names are compared by their three-character parts. Two names with a similarity of at least
``least`` share one of the first parts of each, when rare parts come first; so only these
prefixes are joined, within a municipality, and the pairs that meet are compared exactly.
Names with equal parts are as similar as names can be, so they are found by one plain join
before, and only the names without such a partner are looked for among the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions.contacts import normalized_municipality_code, normalized_place_name
from caudal.operators.cleaning import q, site_records
from caudal.session import checkpoint_root, share_package
from caudal.spec import META_COLUMNS, REGISTRY, SiteSpec

PART_CHARS = 3


def name_parts(name: Column) -> Column:
    """The distinct three-character substrings of a name; a shorter name is its only part."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - PART_CHARS + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(PART_CHARS))))


def similar_names(least: float):
    """Keeps the pairs of names with a similarity of at least ``least`` and adds it to them.

    A name meets many others in a row, so its parts are made once and kept for a while.
    """
    chars = PART_CHARS

    def keep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = lru_cache(100_000)(lambda name: frozenset(name[i:i + chars] for i in range(max(len(name) - chars + 1, 1))))
        for frame in frames:
            found = []
            for name, known in zip(frame["facility_name"], frame["known_name"]):
                a, b = parts(name), parts(known)
                shared = len(a & b)
                found.append(shared / (len(a) + len(b) - shared))
            frame["similarity"] = found
            yield frame[frame["similarity"] >= least]

    return keep


def facility_names(rows: DataFrame) -> DataFrame:
    """``facility_name, municipality_code`` of rows with a clean name."""
    named = rows.select(normalized_place_name("nombresede").alias("facility_name"), "municipality_code", *[
        c for c in ("site_code",) if c in rows.columns])
    return named.filter(~F.col("facility_name").isin("NAN", ""))


def registered_names(raw_run: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """The names and site codes of one run's clean sites, placed by their raw municipality code."""
    keeps_place = SiteSpec(required=spec.required, key=spec.key, contacts=spec.contacts, date=spec.date, meta=(*META_COLUMNS, "municipality_code"))
    placed = raw_run.withColumn("municipality_code", normalized_municipality_code("municipiosede"))
    sites = site_records(placed, spec=keeps_place).withColumn("site_code", F.col(q(spec.key)))
    return facility_names(sites.filter(~F.col("site_code").isin("nan", "")))


def match_facilities(listed: DataFrame, registered: DataFrame, least: float = 0.8) -> DataFrame:
    """Per distinct name and municipality of ``listed``: the codes of the registered sites with
    the most similar name in that municipality, if it is similar enough.

    Equal names of a municipality are compared once, however many sites have them. Parts are
    made of the letters, digits and spaces of clean names, so their counts stay a small table.
    """
    checkpoint_root(listed.sparkSession)
    share_package(listed.sparkSession)
    name = ["municipality_code", "facility_name"]
    wanted = listed.select(*name).distinct().checkpoint()
    known = registered.filter("municipality_code is not null").select(*name, "site_code").checkpoint()
    # only names are exchanged; their parts take many times the room and are made where they are needed
    parts_of = lambda c: name_parts(F.col(c))
    with_all = lambda df: df.filter("municipality_code is not null").select(*name).distinct().withColumn(
        "all_parts", F.array_join(F.array_sort(parts_of("facility_name")), ""))
    places, others = with_all(wanted), with_all(known).withColumnRenamed("facility_name", "known_name")
    equal = places.join(others, ["municipality_code", "all_parts"]).select(*name, "known_name", F.lit(1.0).alias("similarity"))
    rest = places.join(others, ["municipality_code", "all_parts"], "left_anti").select(*name)
    times = known.select(*name).distinct().select(F.explode(parts_of("facility_name")).alias("part")).groupBy("part").agg(F.count(F.lit(1)).alias("times"))

    def prefixes(df: DataFrame) -> DataFrame:
        """Each name under its first parts, rare ones first; it shares one with any similar name."""
        ranked = df.select(*name, F.explode(parts_of("facility_name")).alias("part")).join(times, "part", "left").groupBy(*name).agg(
            F.sort_array(F.collect_list(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "part"))).alias("ranked"))
        size = F.size("ranked")
        length = size - F.ceil(size * least - 1e-9).cast("int") + 1
        return ranked.select(*name, size.alias("size"), F.explode(F.slice(F.col("ranked.part"), F.lit(1), length)).alias("part"))

    other = prefixes(known.select(*name).distinct()).withColumnsRenamed({"facility_name": "known_name", "size": "known_size"})
    met = prefixes(rest).join(other, ["municipality_code", "part"]).filter(
        (F.col("size") >= F.col("known_size") * least - 1e-9) & (F.col("known_size") >= F.col("size") * least - 1e-9))
    near = met.select(*name, "known_name").mapInPandas(
        similar_names(least), "municipality_code string, facility_name string, known_name string, similarity double")
    pairs = near.distinct().unionByName(equal)
    best = pairs.groupBy(*name).agg(
        F.max(F.struct("similarity")).alias("top"), F.collect_list(F.struct("similarity", "known_name")).alias("all"))
    names = best.select(*name, F.col("top.similarity").alias("similarity"), F.explode(
        F.filter("all", lambda p: p["similarity"] == F.col("top.similarity"))["known_name"]).alias("known_name"))
    codes = names.join(known.withColumnRenamed("facility_name", "known_name"), ["municipality_code", "known_name"]).groupBy(*name, "similarity").agg(
        F.sort_array(F.collect_set("site_code")).alias("site_codes"))
    found = F.coalesce(F.size("site_codes"), F.lit(0))
    return wanted.join(codes, name, "left").select(
        "facility_name", "municipality_code", F.when(found == 1, "matched").when(found > 1, "ambiguous").otherwise("unmatched").alias("status"),
        "similarity", F.coalesce("site_codes", F.array().cast("array<string>")).alias("site_codes"))
