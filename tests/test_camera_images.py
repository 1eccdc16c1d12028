"""Camera images: decoding, repeated pictures, the learned labeler and passing vehicles."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from camflow.functions.pictures import CAPTION_ROWS, DamagedImage, gray_pixels
from camflow.functions.shapes import fit_network, moving_shapes, shown
from camflow.operators import images as operators
from camflow.sources import read_camera_images


def decoded(image):
    try:
        return gray_pixels(image)
    except DamagedImage:
        return None


def test_pixels_equal_those_of_the_image_source(spark, sf_small, tmp_path):
    rows = read_camera_images(spark, sf_small).orderBy("image_id").limit(40).collect()
    whole = {r.image_id: gray_pixels(r.image) for r in rows if decoded(r.image) is not None}
    for r in rows:
        (tmp_path / f"{r.image_id}.jpg").write_bytes(r.image)
    read = spark.read.format("image").option("dropInvalid", True).load(str(tmp_path)).select("image.*").collect()
    pixels = {int(r.origin.rsplit("/", 1)[1][:-4]): np.frombuffer(r.data, dtype=np.uint8).reshape(r.height, r.width) for r in read}
    assert len(whole) > 30 and set(whole) <= set(pixels)
    for image_id, mine in whole.items():
        # Decoders may round a pixel differently.
        assert np.abs(mine.astype(int) - pixels[image_id]).max() <= 1


def test_cut_and_odd_bytes_are_damaged(spark, sf_small):
    image = read_camera_images(spark, sf_small).orderBy("image_id").first().image
    middle = len(image) - 150
    for bytes_ in (None, b"", b"\xff\xd8\xff\xd9", image[:-2], image[2:], image[:middle] + b"\xff\xd9", b"\xff\xd8" + b"x" * 50 + b"\xff\xd9"):
        with pytest.raises(DamagedImage):
            gray_pixels(bytes_)


@pytest.mark.parametrize("bucket_seconds", [1, 600])
def test_repeated_pictures_equal_one_ordered_pass(spark, sf_small, bucket_seconds):
    images = read_camera_images(spark, sf_small)
    expected, last = [], None
    for r in images.orderBy("camera_id", "taken_at", "image_id").collect():
        pixels = decoded(r.image)
        if pixels is None:
            continue
        key = (r.camera_id, pixels.shape, pixels[CAPTION_ROWS:].tobytes())
        if key == last:
            expected[-1][3:] = [r.taken_at, expected[-1][4] + 1]
        else:
            expected.append([r.image_id, r.camera_id, r.taken_at, r.taken_at, 1])
        last = key
    found = operators.drop_repeated_pictures(images.repartition(5), bucket_seconds).orderBy("image_id").collect()
    assert [list(r) for r in found] == sorted(expected)
    assert any(r.n_images > 1 for r in found)


def test_labeler_agrees_with_held_out_reviews(spark, data_root):
    images = read_camera_images(spark, f"{data_root}/sf0.1")
    rows = operators.learn_image_labeler(images).join(images.select("image_id", "image", "reviewed_classes"), "image_id").collect()
    assert len(rows) == images.count()
    held_out = [r for r in rows if r.held_out]
    agree = [r.is_car == bool({"Car", "Truck"} & set(r.reviewed_classes)) for r in held_out]
    assert len(held_out) > 200 and np.mean(agree) >= 0.95
    for r in rows:
        if decoded(r.image) is None:
            assert (r.label_error, r.label_annotations, r.is_car, r.held_out) == ("Bad image data.", None, None, False)
        else:
            scores = [x.score for x in r.label_annotations]
            assert sorted(x.description for x in r.label_annotations) == ["Boat", "Car", "Truck"]
            assert scores == sorted(scores, reverse=True) and 0 <= scores[-1] <= scores[0] <= 1


def test_without_reviews_no_image_has_labels(spark, sf_small):
    images = read_camera_images(spark, sf_small).limit(5).withColumn("reviewed_classes", F.lit(None).cast("array<string>"))
    for table, n in ((images, 5), (images.where("false"), 0)):
        rows = operators.learn_image_labeler(table).collect()
        assert len(rows) == n and all(r.label_annotations is None and r.is_car is None and not r.held_out for r in rows)
        assert sum(r.n_images for r in operators.count_passing_vehicles(table).collect()) == n
        assert operators.drop_repeated_pictures(table).agg(F.sum("n_images")).first()[0] == (n or None)


def test_network_learns_shapes_from_what_images_show():
    random = np.random.default_rng(1)
    owner = np.repeat(np.arange(300), 2)
    forms = random.normal(size=(600, 3))
    truth = np.zeros((300, 1))
    np.maximum.at(truth, owner, (forms[:, :1] > 0.5).astype(float))
    network = fit_network(forms, owner, truth)
    assert ((network.scores(forms)[:, 0] > 0.5) == (forms[:, 0] > 0.5)).mean() > 0.97
    assert shown(np.zeros((0, 1)), np.zeros(0, dtype=int), 2).tolist() == [[0], [0]]


def test_shapes_of_a_drawn_picture():
    street = np.full((96, 128), 100, dtype=np.uint8)
    drawn = street.copy()
    drawn[40:52, 10:32], drawn[70:88, 90:128], drawn[60, 60] = 20, 180, 0
    found = moving_shapes(drawn, np.ones((88, 128), dtype=np.float32))
    assert [(s["left"], s["right"], s["top"], s["bottom"]) for s in found] == [(10, 32, 32, 44), (90, 128, 62, 80)]


def test_passings_in_a_made_up_scene(spark):
    """A car and a truck pass in opposite directions; a repeated picture, a car that stays and a pause count nothing."""
    def shape(middle, top, contrast, car):
        return {"middle": float(middle), "width": 22.0, "top": float(top), "bottom": top + 12.0, "contrast": contrast,
                "scores": [0.9, 0.1, 0.0] if car else [0.1, 0.9, 0.0]}

    def scene(car, truck):
        return [shape(car, 30, -0.6, True), shape(truck, 60, 0.5, False), shape(40, 30, 0.5, True)]

    hour = pd.Timestamp("2025-03-02 10:59:58")
    taken = [(0, scene(-10, 12)), (0.4, scene(-2, 3)), (0.8, scene(-2, 3)), (2.2, scene(6, -5)), (2.6, scene(14, -13)),
             (6.0, scene(-5, 5)), (6.4, [])]
    rows = [(i, "cam", (hour + pd.Timedelta(seconds=s)).to_pydatetime(), shapes) for i, (s, shapes) in enumerate(taken)]
    seen = spark.createDataFrame(rows, f"image_id long, camera_id string, taken_at timestamp, shapes {operators.SHAPES}")
    for seconds in (1, 600):
        found = operators.passings_per_hour(seen, bucket_seconds=seconds).orderBy("hour_start").collect()
        assert [tuple(r)[2:] for r in found] == [(3, 0, 0, 0), (4, 1, 1, 0)]


def test_passings_do_not_depend_on_row_order(spark, sf_small):
    images = read_camera_images(spark, sf_small)
    first, again = (sorted(map(tuple, operators.count_passing_vehicles(t).collect())) for t in (images, images.orderBy(F.rand(1)).repartition(4)))
    assert first == again and sum(r[3] + r[4] for r in first) > 5
