"""A small convolutional network for greyscale images of any size, implemented in NumPy to run inside Spark tasks.

Dilated 3x3 convolutions feed a per-pixel segmentation head and an image classification head with global max pooling.
All weights are stored in one flat vector so that Spark can average them.
"""

import math
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np

_NUM_FILTERS = 8
_DILATIONS = (1, 2, 3)

# The last row of each matrix is its bias.
_LAYER_SHAPES = [
    (9 + 1, _NUM_FILTERS),
    *[(9 * _NUM_FILTERS + 1, _NUM_FILTERS)] * (len(_DILATIONS) - 1),
    *[(_NUM_FILTERS + 1, 1)] * 2,
]
_LAYER_BOUNDS = list(pairwise(accumulate(map(math.prod, _LAYER_SHAPES), initial=0)))

# Lesions cover few pixels, so the pixel loss is upweighted to balance the image loss.
_PIXEL_LOSS_WEIGHT = 20


def init_weights(seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    layers = [
        np.vstack(
            [rng.normal(0, (2 / n_in) ** 0.5, (n_in - 1, n_out)), np.zeros(n_out)]
        )
        for n_in, n_out in _LAYER_SHAPES
    ]
    layers[-2][-1] = -4
    return np.concatenate(layers, axis=None)


def _unpack_layers(weights: np.ndarray) -> list[np.ndarray]:
    return [
        weights[start:end].astype(np.float32).reshape(shape)
        for (start, end), shape in zip(_LAYER_BOUNDS, _LAYER_SHAPES)
    ]


class BufferPool:
    """Buffers reused across a task's batches to avoid repeated memory allocation."""

    def __init__(self):
        self._arrays: dict[str, np.ndarray] = {}

    def array(self, name: str, *shape: int) -> np.ndarray:
        """Return an uninitialised array, valid until the next request for the same ``name``."""
        size = math.prod(shape)
        if len(self._arrays.get(name, ())) < size:
            self._arrays[name] = np.empty(size, np.float32)
        return self._arrays[name][:size].reshape(shape)


@lru_cache(maxsize=4 * len(_DILATIONS))
def _neighbour_indices(height: int, width: int, step: int) -> np.ndarray:
    """Return the flat indices of each pixel's dilated 3x3 neighbourhood. Index ``height * width`` denotes padding."""
    indices = np.pad(
        np.arange(height * width).reshape(height, width),
        step,
        constant_values=height * width,
    )
    shifts = (0, step, 2 * step)
    return np.stack(
        [indices[y : y + height, x : x + width] for y in shifts for x in shifts], axis=2
    )


def _extract_patches(
    maps: np.ndarray, step: int, buffers: BufferPool, name: str
) -> np.ndarray:
    """Gather the channels of each pixel's dilated 3x3 neighbourhood (im2col)."""
    batch_size, height, width, channels = maps.shape
    padded = buffers.array("padded", batch_size, height * width + 1, channels)
    padded[:, :-1], padded[:, -1] = maps.reshape(batch_size, -1, channels), 0
    patches = buffers.array(name, batch_size, height, width, 9, channels)
    # mode="clip" avoids the temporary copy that take makes in its default mode.
    padded.take(
        _neighbour_indices(height, width, step), axis=1, out=patches, mode="clip"
    )
    return patches.reshape(batch_size, height, width, -1)


def _flatten_maps(maps: np.ndarray) -> np.ndarray:
    return maps.reshape(-1, maps.shape[-1])


def _tile_along_row(values: np.ndarray, width: int) -> np.ndarray:
    """Repeat per-filter values across a row of pixels. NumPy broadcasts whole rows much faster than single pixels."""
    return values[..., None, None, :].repeat(width, axis=-2)


def _apply_layer(layer: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return (_flatten_maps(inputs) @ layer[:-1] + layer[-1]).reshape(
        *inputs.shape[:-1], -1
    )


def _forward(
    layers: list[np.ndarray], images: np.ndarray, buffers: BufferPool
) -> tuple[list, list, np.ndarray, np.ndarray]:
    """Standardise each image and run the forward pass. Return layer inputs, convolution outputs and probabilities."""
    smoothed_std = images.std(axis=(1, 2), keepdims=True) + 1
    maps = ((images - images.mean(axis=(1, 2), keepdims=True)) / smoothed_std).astype(
        np.float32
    )[..., None]
    inputs, outputs = [], []
    for depth, (layer, step) in enumerate(zip(layers, _DILATIONS)):
        inputs.append(_extract_patches(maps, step, buffers, f"input {depth}"))
        maps = buffers.array(f"output {depth}", *images.shape, _NUM_FILTERS)
        np.matmul(_flatten_maps(inputs[-1]), layer[:-1], out=_flatten_maps(maps))
        maps += _tile_along_row(layer[-1], images.shape[2])
        outputs.append(np.maximum(maps, 0, out=maps))
    inputs += [maps, maps.max(axis=1).max(axis=1)]
    head_probs = (
        0.5 + 0.5 * np.tanh(_apply_layer(layer, head_input)[..., 0] / 2)
        for layer, head_input in zip(layers[-2:], inputs[-2:])
    )
    return inputs, outputs, *head_probs


def predict(
    weights: np.ndarray, images: np.ndarray, buffers: BufferPool | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-pixel and per-image lesion probabilities."""
    return _forward(_unpack_layers(weights), images, buffers or BufferPool())[2:]


def loss_and_gradient(
    weights: np.ndarray,
    images: np.ndarray,
    masks: np.ndarray,
    buffers: BufferPool | None = None,
) -> tuple[float, np.ndarray]:
    """Compute the cross-entropy loss of both heads and backpropagate its gradient. Images must be the same size."""
    layers = _unpack_layers(weights)
    buffers = buffers or BufferPool()
    width = images.shape[2]
    inputs, outputs, pixel_probs, image_probs = _forward(layers, images, buffers)
    heads = (_PIXEL_LOSS_WEIGHT, pixel_probs, masks > 0), (
        1,
        image_probs,
        masks.any(axis=(1, 2)),
    )
    loss = sum(
        -scale * np.log(np.where(target, p, 1 - p) + 1e-7).mean()
        for scale, p, target in heads
    )
    logit_grads = [
        (scale * (p - target) / p.size)[..., None] for scale, p, target in heads
    ]
    gradients = [
        (_flatten_maps(head_input).T @ _flatten_maps(grad), _flatten_maps(grad).sum(0))
        for head_input, grad in zip(inputs[-2:], logit_grads)
    ]

    is_max = outputs[-1] == _tile_along_row(inputs[-1], width)
    max_pool_grad = (
        logit_grads[1]
        * layers[-1][:-1, 0]
        / is_max.sum(axis=1, dtype=np.float32).sum(axis=1)
    )
    output_grad = buffers.array("flowing", *is_max.shape)
    np.dot(
        _flatten_maps(logit_grads[0]), layers[-2][:-1].T, out=_flatten_maps(output_grad)
    )
    np.add(
        output_grad,
        _tile_along_row(max_pool_grad, width),
        out=output_grad,
        where=is_max,
    )
    for depth in reversed(range(len(_DILATIONS))):
        output_grad *= outputs[depth] > 0
        gradients.insert(
            0,
            (
                _flatten_maps(inputs[depth]).T @ _flatten_maps(output_grad),
                np.einsum("ij->j", _flatten_maps(output_grad)),
            ),
        )
        if depth:
            flipped_kernel = (
                layers[depth][:-1]
                .reshape(9, _NUM_FILTERS, _NUM_FILTERS)[::-1]
                .transpose(0, 2, 1)
            )
            grad_patches = _extract_patches(
                output_grad, _DILATIONS[depth], buffers, f"input {depth}"
            )
            np.matmul(
                _flatten_maps(grad_patches),
                _flatten_maps(flipped_kernel),
                out=_flatten_maps(output_grad),
            )
    return float(loss), np.concatenate(
        [grad for layer_grads in gradients for grad in layer_grads], axis=None
    )
