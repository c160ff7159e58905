"""Data-quality and labeling rules shared by all studies, as Column expressions.

"Finite" means not null, NaN or infinite. Spark orders NaN above infinity, so ``abs(x) < inf`` tests all three.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.tables import IMAGE_SIDE_LENGTH, SAMPLE_ARRAYS

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
MAGNITUDE_PATTERN = r"\A([ABCMX])([0-9]+(?:\.[0-9]+)?)\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return F.when(F.abs(value) < math.inf, value)


def all_finite(columns: Sequence[str]) -> Column:
    """Return a predicate matching rows in which all of the named columns are finite."""
    return reduce(
        and_, (F.abs(F.col(name).cast("double")) < math.inf for name in columns)
    )


def is_finite_array(values: Column | str) -> Column:
    """Check whether every element of a non-empty array is finite.

    Unlike ``forall``, this supports codegen. ``array_contains`` returns false only when no element is null.
    """
    return (
        F.array_contains(values, math.inf).eqNullSafe(False)
        & (F.array_min(values) > -math.inf)
        & (F.array_max(values) < math.inf)
    )


def is_complete_sample() -> Column:
    """Check whether the three arrays of a flare sample have the expected lengths and only finite values."""
    return reduce(
        and_,
        (
            is_finite_array(name) & (F.size(name) == size)
            for name, size in SAMPLE_ARRAYS.items()
        ),
    )


def is_valid_image() -> Column:
    """Check whether ``pixels`` is a full-size grayscale image with non-null values from 0 to 255."""
    return (
        F.array_contains("pixels", F.lit(-1).cast("smallint")).eqNullSafe(False)
        & (F.size("pixels") == IMAGE_SIDE_LENGTH**2)
        & (F.array_min("pixels") >= 0)
        & (F.array_max("pixels") <= 255)
    )


def is_date_string(text: Column, allow_time: bool = True) -> Column:
    """Check whether text is strictly a valid ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``; null input returns null.

    A cast alone is too lenient: it accepts padding, a bare year and trailing text.
    """
    pattern = (
        rf"\A{DATE_PATTERN}( {TIME_PATTERN})?\z"
        if allow_time
        else rf"\A{DATE_PATTERN}\z"
    )
    return F.when(
        text.isNotNull(),
        text.rlike(pattern) & text.substr(1, 10).try_cast("date").isNotNull(),
    )


def is_major_flare(magnitude: Column) -> Column:
    """Check whether a magnitude such as ``M2.4`` exceeds M1.0, ignoring case and padding; null if unparseable."""
    letter, number = (
        F.regexp_extract(F.upper(F.trim(magnitude)), MAGNITUDE_PATTERN, group)
        for group in (1, 2)
    )
    return F.when(
        letter != "",
        (letter == "X") | ((letter == "M") & (number.try_cast("double") > 1.0)),
    )


def high_risk_label(risk_band: Column) -> Column:
    """Return 1 for the High risk band, 0 for Low and Medium, and null for any other value."""
    return F.when(risk_band == "High", 1).when(risk_band.isin("Low", "Medium"), 0)


def malignancy_sign(diagnosis: Column) -> Column:
    """Return 1 for a malignant diagnosis (``M``), -1 for a benign one (``B``), and null for any other value."""
    return F.when(diagnosis == "M", 1).when(diagnosis == "B", -1)
