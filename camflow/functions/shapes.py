"""Moving shapes in a fixed camera's pictures, and a network that names them.

A camera's view does not move, so what differs from its usual view is a
vehicle. The network learns from whole images only: a review says which classes
an image shows, not where. It scores every shape, and an image shows a class
if at least one of its shapes does.
"""

from __future__ import annotations

import numpy as np

from camflow.functions.pictures import CAPTION_ROWS, gray_pixels

# Pixels of fewer connected neighbours, and shapes of fewer pixels, are noise.
LEAST_NEIGHBOURS, LEAST_PIXELS = 2, 12
# Empty rows or columns that part two shapes.
LEAST_GAP = 2
# How far, relative to the picture's usual light, a pixel of a shape differs.
LEAST_CONTRAST = 0.15
PROFILE = 8
FORM_SIZE = 5 + PROFILE


def relative_light(pixels: np.ndarray) -> np.ndarray:
    """The picture below its caption, relative to its median: alike by day and night."""
    view = pixels[CAPTION_ROWS:].astype(np.float32)
    return view / max(float(np.median(view)), 1.0)


def parts(mask: np.ndarray, top: int = 0, left: int = 0, rows_next: bool = True, settled: bool = False):
    """``(top, left, mask)`` of the shapes: cut along empty rows and columns in turn until none is left."""
    filled = np.flatnonzero(mask.any(axis=1 if rows_next else 0))
    if not filled.size:
        return
    pieces = np.split(filled, np.flatnonzero(np.diff(filled) > LEAST_GAP) + 1)
    for piece in pieces:
        lo, hi = piece[0], piece[-1] + 1
        part = mask[lo:hi] if rows_next else mask[:, lo:hi]
        at = (top + lo, left) if rows_next else (top, left + lo)
        if settled and len(pieces) == 1:
            yield *at, part
        else:
            yield from parts(part, *at, not rows_next, len(pieces) == 1 or not rows_next)


def moving_shapes(pixels: np.ndarray, usual: np.ndarray) -> list[dict]:
    """Shapes of one picture that its camera's usual view lacks.

    ``usual`` is the camera's median ``relative_light``. Each shape has its box in
    pixels, its contrast to the view behind it, and ``form``: what the network reads.
    """
    change = relative_light(pixels) - usual
    mask = np.abs(change) > LEAST_CONTRAST
    padded = np.pad(mask, 1).astype(np.int8)
    rows, columns = mask.shape
    near = sum(padded[r:r + rows, c:c + columns] for r in range(3) for c in range(3)) - mask
    mask &= near >= LEAST_NEIGHBOURS
    found = []
    for top, left, part in parts(mask):
        height, width = part.shape
        if part.sum() < LEAST_PIXELS:
            continue
        tall = part.sum(axis=0)[np.arange(PROFILE) * width // PROFILE]
        edges = (left == 0, left + width == columns)
        found.append({
            "picture_width": columns, "left": int(left), "right": int(left + width), "top": int(top), "bottom": int(top + height),
            "contrast": float(np.median(change[top:top + height, left:left + width][part])),
            "form": [width / 32, height / 16, part.sum() / 256, *map(float, edges), *(tall / 16)],
        })
    return found


class UsualViews:
    """The usual view of every camera; a picture is compared with the one most like it."""

    STEP = 6

    def __init__(self, views: list[np.ndarray]):
        self.views = views

    def of(self, pixels: np.ndarray) -> np.ndarray | None:
        """The usual view behind a picture, None if no camera sends pictures of its size."""
        light, step = relative_light(pixels)[::self.STEP, ::self.STEP], self.STEP
        alike = [(float(np.median(np.abs(v[::step, ::step] - light))), i) for i, v in enumerate(self.views)
                 if v.shape == (len(pixels) - CAPTION_ROWS, pixels.shape[1])]
        return self.views[min(alike)[1]] if alike else None

    def shapes(self, image: bytes | None) -> list[dict]:
        """Moving shapes of an encoded image; raises ``DamagedImage``."""
        pixels = gray_pixels(image)
        usual = self.of(pixels) if len(pixels) > CAPTION_ROWS else None
        return [] if usual is None else moving_shapes(pixels, usual)


class ShapeNetwork:
    """One hidden layer from a shape's form to a probability per class."""

    def __init__(self, weights: list[np.ndarray]):
        self.weights = weights

    def hidden(self, forms: np.ndarray) -> np.ndarray:
        return np.tanh(forms @ self.weights[0] + self.weights[1])

    def scores(self, forms: np.ndarray) -> np.ndarray:
        """Shapes by classes."""
        return 1 / (1 + np.exp(-np.clip(self.hidden(forms) @ self.weights[2] + self.weights[3], -12, 12)))


def shown(scores: np.ndarray, owner: np.ndarray, n_images: int) -> np.ndarray:
    """Images by classes: the probability that at least one of an image's shapes has the class."""
    missed = np.zeros((n_images, scores.shape[1]))
    np.add.at(missed, owner, np.log1p(-np.minimum(scores, 1 - 1e-9)))
    return 1 - np.exp(missed)


def fit_network(forms: np.ndarray, owner: np.ndarray, truth: np.ndarray, hidden: int = 16, steps: int = 1500,
                rate: float = 0.02) -> ShapeNetwork:
    """Learn from images: ``owner`` is the image of each shape, ``truth`` images by classes, 0 or 1."""
    random = np.random.default_rng(0)
    w = [random.normal(0, 0.5, (forms.shape[1], hidden)), np.zeros(hidden),
         random.normal(0, 0.1, (hidden, truth.shape[1])), np.full(truth.shape[1], -1.0)]
    mean, spread = [np.zeros_like(x) for x in w], [np.zeros_like(x) for x in w]
    for step in range(1, steps + 1):
        net = ShapeNetwork(w)
        inner, p = net.hidden(forms), net.scores(forms)
        image = np.clip(shown(p, owner, len(truth)), 1e-6, 1)
        # Cross-entropy of the images by the network's output for each shape.
        out = np.where(truth > 0, -(1 - image) / image, 1.0)[owner] * p / len(truth)
        back = (out @ w[2].T) * (1 - inner ** 2)
        slopes = [forms.T @ back + 1e-4 * w[0], back.sum(0), inner.T @ out + 1e-4 * w[2], out.sum(0)]
        for i, slope in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            spread[i] = 0.999 * spread[i] + 0.001 * slope ** 2
            w[i] = w[i] - rate * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(spread[i] / (1 - 0.999 ** step)) + 1e-8)
    return ShapeNetwork(w)
