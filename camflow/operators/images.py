"""Recognize vehicles in decodable camera images, without an outside service.

``images``: ``image_id, camera_id, taken_at, image, reviewed_classes``. An image
that lacks its start or end bytes, or cannot be decoded, is damaged.

A camera's view is fixed, so vehicles are what differs from its usual view. What
is learned is small and bounded: a view per camera from ``VIEW_SAMPLE`` images, and
a network from ``REVIEW_SAMPLE`` reviewed images. Both go to the tasks with the
labeler; every image is then labeled where it lies, without a shuffle of image bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from camflow.functions.labels import COUNTED_CLASSES
from camflow.functions.payload import has_end_marker, has_start_marker
from camflow.functions.pictures import CAPTION_ROWS, DamagedImage, gray_pixels
from camflow.functions.shapes import FORM_SIZE, ShapeNetwork, UsualViews, fit_network, relative_light, shown
from camflow.functions.times import hour_start, seconds_between
from camflow.operators.annotate import LabelError, LabelerFactory, annotate_frames
from camflow.operators.timelines import BUCKET_SECONDS, KEY, camera_id, in_buckets, latest_marker, previous_in_order
from camflow.shipping import ship_package

# Images per camera that its usual view is learned from.
VIEW_SAMPLE = 101
# Reviewed images that the network learns from.
REVIEW_SAMPLE = 4000
DAMAGED = "Bad image data."
# A longer pause between a camera's images starts a new scene.
SCENE_PAUSE_SECONDS = 3.0
ORDER = ["taken_at", "image_id"]


def picture_digest(image: Column) -> Column:
    """Digest of the decoded size and pixels below the caption; NULL for a damaged image."""
    ship_package()

    def digest(image: bytes | None) -> bytes | None:
        try:
            pixels = gray_pixels(image)
        except DamagedImage:
            return None
        return hashlib.sha256(str(pixels.shape).encode() + pixels[CAPTION_ROWS:].tobytes()).digest()

    def run(images: pd.Series) -> pd.Series:
        return images.map(digest, na_action=None)

    run.__annotations__ = {"images": pd.Series, "return": pd.Series}
    return F.pandas_udf(run, "binary").asNondeterministic()(image)


def drop_repeated_pictures(images: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row per picture: the longest run of a camera's images that show the same below the caption.

    Columns: ``image_id, camera_id, taken_at`` of the run's first image,
    ``last_taken_at`` and ``n_images``. Damaged images are left out first. A
    picture that returns after another one gets a new row.
    """
    pictures = images.select("image_id", KEY, "taken_at", picture_digest(F.col("image")).alias("__digest"))
    bucketed = in_buckets(pictures.where(F.col("__digest").isNotNull()), "taken_at", bucket_seconds)
    with_previous = previous_in_order(bucketed, "__digest", ORDER, "__before")
    starts = with_previous.withColumn(
        "__start", F.when(~F.col("__digest").eqNullSafe(F.col("__before")), F.struct(*ORDER)))
    return (
        latest_marker(starts, "__start", ORDER, "__first").groupBy(camera_id(), "__first")
        .agg(F.max("taken_at").alias("last_taken_at"), F.count(F.lit(1)).alias("n_images"))
        .select("__first.image_id", KEY, "__first.taken_at", "last_taken_at", "n_images")
    )


def usual_views(images: DataFrame, per_camera: int = VIEW_SAMPLE) -> UsualViews:
    """The median view of each camera over a stable sample of its images.

    One view of a few kilobytes per camera reaches the driver, however many images there are.
    """
    ship_package()

    def view(group: pd.DataFrame) -> pd.DataFrame:
        seen: dict[tuple, list] = {}
        for image in group["image"]:
            try:
                pixels = gray_pixels(image)
            except DamagedImage:
                continue
            if len(pixels) > CAPTION_ROWS:
                seen.setdefault(pixels.shape, []).append(relative_light(pixels))
        medians = [np.median(np.stack(s), axis=0).astype(np.float32) for s in seen.values()]
        return pd.DataFrame({"columns": [m.shape[1] for m in medians], "view": [m.tobytes() for m in medians]})

    whole = images.where(has_start_marker(F.col("image")) & has_end_marker(F.col("image")))
    chance = Window.partitionBy(KEY).orderBy(F.xxhash64("image_id"), "image_id")
    sample = whole.select(KEY, "image_id", "image").withColumn("__n", F.row_number().over(chance)).where(F.col("__n") <= per_camera)
    rows = sample.groupBy(KEY).applyInPandas(view, "columns int, view binary").collect()
    return UsualViews([np.frombuffer(r["view"], dtype=np.float32).reshape(-1, r["columns"]) for r in rows])


@dataclass
class ImageModel:
    """What was learned: the cameras' usual views, and the network (None without reviews)."""

    views: UsualViews
    network: ShapeNetwork | None

    def labeler(self) -> LabelerFactory:
        """A labeler of images for ``annotate_frames`` and the labeling stream."""
        views, network = self.views, self.network

        def build():
            def label_one(image: bytes):
                try:
                    shapes = views.shapes(image)
                except DamagedImage:
                    return LabelError(DAMAGED)
                forms = np.array([s["form"] for s in shapes]).reshape(-1, FORM_SIZE)
                scores = [0.0] * len(COUNTED_CLASSES) if network is None else shown(
                    network.scores(forms), np.zeros(len(forms), dtype=int), 1)[0]
                return sorted(zip(COUNTED_CLASSES, map(float, scores)), key=lambda label: (-label[1], label[0]))

            return lambda images: [label_one(image) for image in images]

        return build


def fit_image_model(images: DataFrame, reviewed: DataFrame, sample: int = REVIEW_SAMPLE) -> ImageModel:
    """Learn to recognize cars, trucks and boats from the ``reviewed`` images.

    ``images`` only shows what the cameras usually see. At most ``sample`` reviewed
    images are read, chosen by a hash of their ids; a few numbers for each reach the driver.
    """
    views = usual_views(images)
    ship_package()

    def forms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for image, classes in zip(batch["image"], batch["reviewed_classes"]):
                try:
                    shapes = views.shapes(image)
                except DamagedImage:
                    continue
                rows.append(([s["form"] for s in shapes], [float(c in list(classes)) for c in COUNTED_CLASSES]))
            yield pd.DataFrame(rows, columns=["forms", "truth"])

    chosen = (
        reviewed.where(F.col("reviewed_classes").isNotNull() & has_start_marker(F.col("image")) & has_end_marker(F.col("image")))
        .select("image_id", "image", "reviewed_classes").orderBy(F.xxhash64("image_id"), "image_id").limit(sample)
    )
    rows = chosen.repartition("image_id").mapInPandas(forms, "forms array<array<double>>, truth array<double>").collect()
    if not rows:
        return ImageModel(views, None)
    # In a fixed order, so that the same reviews give the same network.
    rows.sort(key=lambda r: (r["truth"], r["forms"]))
    found = np.array([f for r in rows for f in r["forms"]]).reshape(-1, FORM_SIZE)
    owner = np.array([i for i, r in enumerate(rows) for _ in r["forms"]], dtype=int)
    return ImageModel(views, fit_network(found, owner, np.array([r["truth"] for r in rows])))


def learn_image_labeler(images: DataFrame) -> DataFrame:
    """Label every image with a model learned from the reviews of even UTC hours.

    Columns: ``image_id, held_out, label_annotations, is_car, label_error``. Reviews
    of odd hours are held out to measure the labeler. A damaged image has an error
    and no labels; without any review to learn from no image has labels.
    """
    odd_hour = F.hour("taken_at") % 2 == 1
    model = fit_image_model(images, images.where(~odd_hour))
    labeled = annotate_frames(
        images.select("image_id", "image", (F.col("reviewed_classes").isNotNull() & odd_hour).alias("held_out")),
        model.labeler(), payload_col="image")
    learned = F.lit(model.network is not None)
    return labeled.select(
        "image_id", (F.col("held_out") & F.col("label_error").isNull()).alias("held_out"),
        F.when(learned, F.col("label_annotations")).alias("label_annotations"),
        F.when(learned, F.col("is_car")).alias("is_car"), "label_error")


SHAPES = "array<struct<middle:double,width:double,top:double,bottom:double,contrast:double,scores:array<double>>>"


def named_shapes(image: Column, model: ImageModel) -> Column:
    """Moving shapes of an image with their class scores; NULL for a damaged image."""
    ship_package()
    views, network = model.views, model.network

    def shapes_of(image: bytes | None) -> list[dict] | None:
        try:
            shapes = views.shapes(image)
        except DamagedImage:
            return None
        scores = network.scores(np.array([s["form"] for s in shapes]).reshape(-1, FORM_SIZE)) if network else []
        # The middle counts from the picture's centre line.
        return [{"middle": (s["left"] + s["right"] - s["picture_width"]) / 2, "width": s["right"] - s["left"],
                 "top": s["top"], "bottom": s["bottom"], "contrast": s["contrast"], "scores": list(p)}
                for s, p in zip(shapes, scores)]

    def run(images: pd.Series) -> pd.Series:
        return images.map(shapes_of, na_action=None)

    run.__annotations__ = {"images": pd.Series, "return": pd.Series}
    return F.pandas_udf(run, SHAPES).asNondeterministic()(image)


def same_vehicles(before: list, after: list, seconds: float, fastest: float = 60.0) -> list[tuple]:
    """Pairs of shapes in two successive pictures that are one vehicle.

    Pairs overlap in height and are alike in contrast and width; the most alike and
    nearest are matched first. ``fastest`` is in pixels per second.
    """
    reach = 8 + fastest * seconds
    costs = sorted(
        (abs(a["middle"] - b["middle"]) / 16 + 5 * abs(a["contrast"] - b["contrast"]) + abs(a["width"] - b["width"]) / 8, i, j)
        for i, a in enumerate(before) for j, b in enumerate(after)
        if abs(a["middle"] - b["middle"]) <= reach and min(a["bottom"], b["bottom"]) > max(a["top"], b["top"]))
    pairs, used_before, used_after = [], set(), set()
    for _, i, j in costs:
        if i not in used_before and j not in used_after:
            pairs.append((before[i], after[j]))
            used_before.add(i)
            used_after.add(j)
    return pairs


def passings(before: Column, after: Column, seconds: Column) -> Column:
    """Vehicles per counted class whose middle changed sides between two pictures."""
    ship_package()

    def passed(before, after, seconds) -> list[int]:
        counts = [0] * len(COUNTED_CLASSES)
        if before is not None and after is not None:
            for a, b in same_vehicles(list(before), list(after), seconds):
                if (a["middle"] < 0) != (b["middle"] < 0):
                    counts[int(np.argmax(np.add(a["scores"], b["scores"])))] += 1
        return counts

    def run(before: pd.Series, after: pd.Series, seconds: pd.Series) -> pd.Series:
        return pd.Series([passed(*row) for row in zip(before, after, seconds)], dtype=object)

    run.__annotations__ = {"before": pd.Series, "after": pd.Series, "seconds": pd.Series, "return": pd.Series}
    return F.pandas_udf(run, "array<bigint>").asNondeterministic()(before, after, seconds)


def count_passing_vehicles(images: DataFrame, pause_seconds: float = SCENE_PAUSE_SECONDS,
                           bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Cars, trucks and boats that cross the picture's centre line, per camera and UTC hour.

    Columns: ``camera_id, hour_start, n_images, n_cars, n_trucks, n_boats``;
    ``n_images`` counts undamaged images. A vehicle is followed from each image to
    the next, never over a pause longer than ``pause_seconds``. Its class is learned
    from all reviews; without any, no vehicle is counted.
    """
    model = fit_image_model(images, images)
    seen = images.select("image_id", KEY, "taken_at", named_shapes(F.col("image"), model).alias("shapes"))
    return passings_per_hour(seen.where(F.col("shapes").isNotNull()), pause_seconds, bucket_seconds)


def passings_per_hour(seen: DataFrame, pause_seconds: float = SCENE_PAUSE_SECONDS,
                      bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Count the passings among ``seen``: ``image_id, camera_id, taken_at, shapes``."""
    pairs = previous_in_order(in_buckets(seen, "taken_at", bucket_seconds), F.struct("taken_at", "shapes"), ORDER, "__before")
    seconds = seconds_between(F.col("__before.taken_at"), F.col("taken_at"))
    counted = pairs.select(camera_id(), hour_start(F.col("taken_at")).alias("hour_start"), passings(
        F.when(seconds <= pause_seconds, F.col("__before.shapes")), F.col("shapes"), seconds).alias("passed"))
    return counted.groupBy(KEY, "hour_start").agg(
        F.count(F.lit(1)).alias("n_images"),
        *[F.sum(F.col("passed")[i]).alias(f"n_{name.lower()}s") for i, name in enumerate(COUNTED_CLASSES)])
