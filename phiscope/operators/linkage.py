"""Matching photos to roster people by name containment.

A photo matches every roster person whose lower-cased name occurs inside its
lower-cased file stem; the person listed first (smallest ``roster_ord``)
wins, even when a longer name also matches.

Containment has no equality key, so it is rewritten as equi-joins on the
beginnings of names, as in a prefix tree. Places in a stem are first compared with
the first ``KEY_LENGTH`` characters of all names (all, if a name is shorter). Where
more than ``CROWD`` names begin alike, only the places that carry this beginning go
on, with keys twice as long. So a place meets a bounded number of names, however
many share a beginning. Names that lower-case to the same text are first reduced to
the earliest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phiscope.functions.text import lower_text

#: Characters of a name that the join compares first.
KEY_LENGTH = 6
#: Names under one key beyond which longer keys tell them apart.
CROWD = 20

UNMATCHED = {"name": "Unknown", "email": "", "race": "", "gender": ""}


def matched_people(photos: DataFrame, people: DataFrame, stem_col: str = "stem_lower",
                   key: str = "path") -> DataFrame:
    """(key, roster_ord, name, email, race, gender) of each photo that matches somebody.

    ``photos`` needs ``key`` and a lower-cased stem; ``people`` needs name,
    roster_ord, email, race and gender.
    """
    lowered = people.select(lower_text("name").alias("_needle"), "roster_ord", "name", "email", "race", "gender")
    first = lowered.groupBy("_needle").agg(
        F.min_by(F.struct("roster_ord", "name", "email", "race", "gender"), F.col("roster_ord")).alias("_p"))
    first = first.select("_needle", "_p.*").where(F.length("_needle") > 0)
    names = first.checkpoint(eager=True)
    stems = photos.select(key, F.col(stem_col).alias("_stem")).where(F.length(stem_col) > 0)
    spots = stems.withColumn("_at", F.explode(F.sequence(F.lit(1), F.length("_stem"))))
    hits, length = None, KEY_LENGTH
    while True:
        found, spots, names = _compare(spots, names, key, length)
        hits = found if hits is None else hits.union(found)
        if names.isEmpty():
            break
        length *= 2
    return hits.groupBy(key).agg(
        F.min_by(F.struct("roster_ord", "name", "email", "race", "gender"), F.col("roster_ord")).alias("_m")
    ).select(key, "_m.*")


def _compare(spots: DataFrame, names: DataFrame, key: str, length: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Match places ``_at`` in stems with names by their first ``length`` characters.

    Returns the matches, and the places and names that need a longer key.
    """
    names = names.withColumn("_key", F.substring("_needle", 1, length))
    crowded = names.where(F.length("_needle") > length).groupBy("_key").count().where(F.col("count") > CROWD).select(
        "_key", F.lit(True).alias("_crowded"))
    names = names.join(crowded, "_key", "left").withColumn(
        "_longer", F.col("_crowded").isNotNull() & (F.length("_needle") > length)).drop("_crowded").checkpoint(eager=True)
    lengths = [r[0] for r in names.select(F.length("_key")).distinct().collect()]
    usable = F.filter(F.lit(lengths).cast("array<int>"), lambda n: F.col("_at") + n - 1 <= F.length("_stem"))
    pieces = spots.withColumn("_n", F.explode(usable)).withColumn("_key", F.substring("_stem", F.col("_at"), F.col("_n")))
    # Spark judges the pieces by the size of their stems, and would send them all through its driver.
    found = pieces.join(names.where("not _longer").hint("merge"), "_key").where(
        F.substring("_stem", F.col("_at"), F.length("_needle")) == F.col("_needle"))
    left = names.where("_longer")
    onward = pieces.join(left.select("_key").distinct(), "_key", "left_semi").select(key, "_stem", "_at")
    return found.select(key, "roster_ord", "name", "email", "race", "gender"), onward, left.drop("_key", "_longer")


def name_containment_join(photos: DataFrame, people: DataFrame, stem_col: str = "stem_lower",
                          key: str = "path") -> DataFrame:
    """(key, roster_ord, name, email, race, gender) per photo.

    Unmatched photos get the name 'Unknown', empty details and no roster_ord, which
    tells them from photos of a person who is called 'Unknown'.
    """
    out = photos.select(key).join(matched_people(photos, people, stem_col, key), key, "left")
    return out.select(key, "roster_ord", *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in UNMATCHED.items()])
