"""Activity codes and the labelling schemes derived from them. All functions propagate nulls."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import when

from kinetrace.functions.arrays import as_column

# Activities: 1 walking, 2 upstairs, 3 downstairs, 4 sitting, 5 standing, 6 lying,
# 7-12 postural transitions.
MAX_DYNAMIC_ACTIVITY = 3
SITTING = 4
STANDING = 5
TRANSITION = 7
MAX_ACTIVITY = 12

SEVEN_CLASSES = tuple(range(1, TRANSITION + 1))
FOCUS_ACTIVITIES = (SITTING, STANDING)
FOCUS_CLASSES = (0, 1, 2)


def is_activity(activity: Column | str) -> Column:
    """Check whether the value is one of the twelve activity codes."""
    return as_column(activity).between(1, MAX_ACTIVITY)


def binary_label(activity: Column | str, upto: int = MAX_DYNAMIC_ACTIVITY) -> Column:
    """Return 1 for dynamic activities and 0 for static ones."""
    return (as_column(activity) <= upto).cast("int")


def collapse_labels(activity: Column | str, cap: int = TRANSITION) -> Column:
    """Merge all codes greater than or equal to ``cap`` into one class."""
    activity = as_column(activity)
    return when(activity > cap, cap).otherwise(activity)


def encode_labels(
    label: Column | str, mapping: Mapping, default: Column | int | None = None
):
    """Encode labels using ``mapping``, falling back to ``default`` for unmapped labels."""
    label = as_column(label)
    encoded = when(label.isNull(), None)
    for source, target in mapping.items():
        encoded = encoded.when(label == source, target)
    return encoded.otherwise(default)


def focus_labels(
    activity: Column | str, focus: Sequence[int] = FOCUS_ACTIVITIES
) -> Column:
    """Encode the ``focus`` activities as one-based indices and all others as 0."""
    return encode_labels(
        activity, {code: index for index, code in enumerate(focus, 1)}, 0
    )


def decode_focus_labels(
    focus_class: Column | str, focus: Sequence[int] = FOCUS_ACTIVITIES
) -> Column:
    """Map focus classes back to activity codes, leaving 0 and unknown values unchanged."""
    return encode_labels(focus_class, dict(enumerate(focus, 1)), as_column(focus_class))


LABEL_SCHEMES = {
    "activity": as_column,
    "seven": collapse_labels,
    "binary": binary_label,
    "focus": focus_labels,
}
