"""Row sets of the measurement table that the analysis jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phiscope.operators.binning import qcut_codes, qcut_many
from phiscope.operators.cleaning import complete_rows
from phiscope.sources.tables import SIZE


def success_rows(m: DataFrame) -> DataFrame:
    """Measured photos usable for score labels: Success with width, height and score present."""
    return m.where((F.col("status") == "Success") & complete_rows(["face_width", "face_height", "golden_score"]))


def regression_rows(m: DataFrame) -> DataFrame:
    """Success rows with the score and all four face lengths present."""
    return m.where((F.col("status") == "Success") & complete_rows(["golden_score"] + SIZE))


def tercile_rows(m: DataFrame) -> DataFrame:
    """Rows with a score, labelled by its tercile code 0..2 as ``class``."""
    rows = m.where(F.col("golden_score").isNotNull())
    return qcut_codes(rows, "golden_score", 3, name="class")


def fixed_predictions(m: DataFrame) -> DataFrame:
    """Score terciles as truth and mouth-nose-ratio terciles as a stand-in prediction.

    Both codes use edges over their own column's non-null values; rows with
    either code missing are left out.
    """
    coded = qcut_many(m, {"golden_score": (3, "truth"), "mouth_nose_ratio": (3, "predicted")})
    return coded.where(F.col("truth").isNotNull() & F.col("predicted").isNotNull())


def fixed_scores(m: DataFrame) -> DataFrame:
    """Tercile truth and softmax scores of three classes from fixed linear weights.

    t_c = (c − 1)·(face_ratio + 2·mouth_nose_ratio); score_c = softmax(t)_c.
    """
    rows = qcut_codes(m, "golden_score", 3, name="truth")
    rows = rows.where(complete_rows(["face_ratio", "mouth_nose_ratio", "golden_score"]))
    u = F.col("face_ratio") + 2 * F.col("mouth_nose_ratio")
    t = [(c - 1) * u for c in range(3)]
    z = F.exp(t[0]) + F.exp(t[1]) + F.exp(t[2])
    return rows.select("id", "truth", F.array(*[F.exp(t[c]) / z for c in range(3)]).alias("scores"))
