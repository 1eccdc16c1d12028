"""Label-list expressions: target flags, best class, shown classes, JSON.

A label list is ``array<struct<description, score, ...>>`` in the labeler's
order. Descriptions compare exactly (``Car`` and ``car`` differ, no substring
matches) and a label qualifies only when its own score is strictly above the
threshold. Scores are float32; they are compared as doubles so that float32
0.9 stays below a threshold of 0.90.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Classes the frames table flags by default, and the threshold a label's
# score must exceed.
DEFAULT_TARGETS = ("Car", "Truck")
DEFAULT_THRESHOLD = 0.90
# Classes the detection reports count.
COUNTED_CLASSES = ("Car", "Truck", "Boat")


def _qualifies(label: Column, targets: Sequence[str], threshold: float) -> Column:
    return (
        label["description"].isin(list(targets))
        & label["score"].isNotNull()
        & (label["score"].cast("double") > F.lit(float(threshold)))
    )


def target_flag(labels: Column, targets: Sequence[str] = DEFAULT_TARGETS,
                threshold: float = DEFAULT_THRESHOLD) -> Column:
    """True when some label is a target scoring above the threshold.

    NULL for a NULL list (labelling failed); an empty list gives false.
    """
    found = F.exists(labels, lambda l: _qualifies(l, targets, threshold))
    return F.when(labels.isNotNull(), F.coalesce(found, F.lit(False)))


def shown_classes(labels: Column, classes: Sequence[str] = COUNTED_CLASSES,
                  threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Distinct qualifying descriptions of a list (each class once per frame)."""
    hits = F.filter(labels, lambda l: _qualifies(l, classes, threshold))
    return F.array_distinct(F.transform(hits, lambda l: l["description"]))


def best_class(labels: Column, classes: Sequence[str] = COUNTED_CLASSES,
               threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Struct ``(description, score)`` of the best qualifying label, or NULL.

    Highest score wins; equal scores go to the smaller description in byte
    order.
    """
    hits = F.filter(labels, lambda l: _qualifies(l, classes, threshold))
    keyed = F.transform(
        hits,
        lambda l: F.struct(
            (-l["score"].cast("double")).alias("neg_score"),
            l["description"].alias("description"),
            l["score"].alias("score"),
        ),
    )
    best = F.array_min(keyed)
    return F.when(best.isNotNull(), F.struct(best["description"].alias("description"),
                                             best["score"].alias("score")))


def max_target_score(labels: Column, targets: Sequence[str] = DEFAULT_TARGETS) -> Column:
    """Highest non-null score among labels whose description is a target."""
    scores = F.transform(
        F.filter(labels, lambda l: l["description"].isin(list(targets)) & l["score"].isNotNull()),
        lambda l: l["score"],
    )
    return F.array_max(scores)


def scored_labels(labels: Column) -> Column:
    """The list reduced to ``(description, score)`` pairs, order kept."""
    return F.transform(
        labels,
        lambda l: F.struct(l["description"].alias("description"), l["score"].alias("score")),
    )


def labels_json(labels: Column) -> Column:
    """JSON array of ``{description, score}`` in list order; NULL for NULL.

    Missing scores are written as ``null`` so every object has both keys.
    """
    return F.when(labels.isNotNull(), F.to_json(scored_labels(labels), {"ignoreNullFields": "false"}))
