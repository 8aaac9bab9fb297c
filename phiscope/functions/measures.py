"""Landmark geometry and proportion scores as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The golden ratio used as the scoring target.
PHI = 1.618

#: Number of face-mesh points a detection must have for every measure.
MIN_POINTS = 474

#: Landmark index pairs of each pixel length (face-mesh numbering, zero-based).
FACE_HEIGHT = (10, 152)
FACE_WIDTH = (234, 454)
PUPILS = (468, 473)
LEFT_EYE = (33, 133)
RIGHT_EYE = (263, 362)
NOSE = (102, 292)
MOUTH = (61, 291)

#: Every landmark index the measures read.
USED_POINTS = sorted({i for pair in (FACE_HEIGHT, FACE_WIDTH, PUPILS, LEFT_EYE, RIGHT_EYE, NOSE, MOUTH)
                      for i in pair})


def point(landmarks: Column, index: int) -> Column:
    """Point ``index`` (zero-based) of a landmark array; NULL when absent."""
    return F.try_element_at(landmarks, F.lit(index + 1))


def distance(landmarks: Column, width: Column, height: Column, pair: tuple[int, int]) -> Column:
    """Pixel distance between two normalised points of an image of width x height."""
    a, b = point(landmarks, pair[0]), point(landmarks, pair[1])
    dx = a["x"] * width - b["x"] * width
    dy = a["y"] * height - b["y"] * height
    return F.sqrt(dx * dx + dy * dy)


def landmark_lengths(landmarks="landmarks", width="width", height="height") -> dict[str, Column]:
    """The six pixel lengths of a detection, NULL unless it has enough points."""
    lm = F.col(landmarks) if isinstance(landmarks, str) else landmarks
    w = (F.col(width) if isinstance(width, str) else width).cast("double")
    h = (F.col(height) if isinstance(height, str) else height).cast("double")
    complete = lm.isNotNull() & (F.size(lm) >= MIN_POINTS)

    def guarded(expr: Column) -> Column:
        return F.when(complete, expr)

    return {
        "face_height": guarded(distance(lm, w, h, FACE_HEIGHT)),
        "face_width": guarded(distance(lm, w, h, FACE_WIDTH)),
        "pupil_dist": guarded(distance(lm, w, h, PUPILS)),
        "eye_width": guarded((distance(lm, w, h, LEFT_EYE) + distance(lm, w, h, RIGHT_EYE)) / 2),
        "nose_width": guarded(distance(lm, w, h, NOSE)),
        "mouth_width": guarded(distance(lm, w, h, MOUTH)),
    }


def golden_score(face_ratio: Column, mouth_nose_ratio: Column, target: float = PHI) -> Column:
    """100 at the target ratio, falling with the mean relative error; not clamped."""
    phi = F.lit(target)
    errors = F.abs(face_ratio - phi) / phi + F.abs(mouth_nose_ratio - phi) / phi
    return (F.lit(1.0) - errors / 2) * 100


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when either is NULL or the denominator is 0."""
    return F.when(denominator != 0, numerator / denominator)


def proportion_columns(face_height: Column, face_width: Column, pupil_dist: Column,
                       eye_width: Column, nose_width: Column, mouth_width: Column) -> dict[str, Column]:
    """The three ratios and the score, with zero guards on every divisor.

    A zero (or missing) eye width or nose width voids all four values; a zero
    face width voids only face_ratio and the score.
    """
    usable = (eye_width != 0) & (nose_width != 0)
    face_ratio = F.when(usable, safe_ratio(face_height, face_width))
    mouth_nose = F.when(usable, mouth_width / nose_width)
    eye_ratio = F.when(usable, pupil_dist / eye_width)
    return {
        "face_ratio": face_ratio,
        "mouth_nose_ratio": mouth_nose,
        "eye_ratio": eye_ratio,
        "golden_score": golden_score(face_ratio, mouth_nose),
    }
