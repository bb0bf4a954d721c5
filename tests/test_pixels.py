"""Tests for the per-image helpers, using synthetic images and deliberately corrupted files."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from sightmill.functions import pixels
from sightmill.functions.png import decode_png
from tests import brute_force
from tests.builders import make_image, png, make_png, make_corrupt_variants

image_shapes = st.tuples(
    st.integers(1, 9), st.integers(1, 9), st.sampled_from([1, 3, 4])
)


def resize_image(image: np.ndarray, height: int, width: int) -> np.ndarray:
    return pixels.resize(image, (height, width))


@settings(deadline=None, database=None)
@given(
    arrays(np.uint8, image_shapes), st.lists(st.integers(0, 4), min_size=1, max_size=9)
)
def test_png_round_trip_preserves_pixels(image, filters):
    np.testing.assert_array_equal(decode_png(png(image, filters)), image)


@pytest.mark.parametrize("filters", [[3], [4], [4, 0, 3, 1, 4, 2, 3]])
@pytest.mark.parametrize("shape", [(150, 170, 1), (40, 200, 3), (200, 40, 4)])
def test_large_png_avoids_serial_unfiltering(monkeypatch, shape, filters):
    monkeypatch.delattr("sightmill.functions.png._unfilter_serially")
    image = np.random.default_rng(0).integers(256, size=shape, dtype=np.uint8)
    np.testing.assert_array_equal(decode_png(png(image, filters)), image)


def test_decode_png_rejects_any_truncation_or_flipped_byte():
    for corrupted in make_corrupt_variants(png(make_image(0, 3, 3))):
        with pytest.raises(pixels.UnreadableImageError):
            decode_png(corrupted)


@pytest.mark.parametrize(
    "content, problem",
    [
        (make_png(1, 1, 0, b"\x05\x00"), "corrupt"),
        (make_png(1, 2, 0, b"\x00\x00"), "corrupt"),
        (make_png(1, 1, 0, bytes(10**6)), "corrupt"),
        (make_png(0, 0, 0, b""), "corrupt"),
        (make_png(2**32 - 1, 2**32 - 1, 6, b"\x00"), "corrupt"),
        (make_png(1, 1, 0, bytes(3), depth=16), "unsupported_png"),
        (make_png(1, 1, 0, bytes(2), interlace=1), "unsupported_png"),
    ],
    ids=[
        "filter",
        "too_few_rows",
        "too_many_rows",
        "no_size",
        "huge",
        "16_bit",
        "interlaced",
    ],
)
def test_decode_png_rejects_bad_content_with_valid_checksums(content, problem):
    with pytest.raises(pixels.UnreadableImageError, match=problem):
        decode_png(content)


@pytest.mark.parametrize(
    "row, expected",
    [([0, 100], [0, 25, 75, 100]), ([0, 70, 140, 210], [50, 160]), ([0, 1], [1])],
    ids=["enlarged", "antialiased", "half_goes_up"],
)
def test_resize_single_row(row, expected):
    image = np.array(row, np.uint8).reshape(1, -1, 1)
    assert resize_image(image, 1, len(expected))[0, :, 0].tolist() == expected


@pytest.mark.parametrize(
    "height, width",
    [(1, 1), (2, 33), (223, 225), (448, 112), (720, 1280), (3, 1900), (5000, 2)],
)
def test_resize_matches_reference(height, width):
    image = np.random.default_rng(0).integers(0, 256, (height, width, 3), np.uint8)
    for variant in (image, image | 254):
        np.testing.assert_array_equal(
            resize_image(variant, 224, 224), brute_force.resize(variant)
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 150), min_size=4, max_size=4))
def test_resize_matches_reference_for_arbitrary_sizes(sizes):
    image = np.random.default_rng(sizes).integers(0, 256, (*sizes[:2], 3), np.uint8)
    np.testing.assert_array_equal(
        resize_image(image, *sizes[2:]), brute_force.resize(image, *sizes[2:])
    )


def test_resize_to_same_size_is_noop():
    image = make_image(0, 224, 224)
    np.testing.assert_array_equal(resize_image(image, 224, 224), image)


def test_normalisation_constants():
    tensor = pixels.normalize(pixels.to_tensor(np.array([[[255, 0, 128]]], np.uint8)))
    assert tensor.ravel() == pytest.approx([2.2489, -2.0357, 0.4265], abs=1e-4)
