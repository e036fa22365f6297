"""Batch inference with a pretrained neural network.

A network is given as a *loader*: a zero-argument function that runs once per Python worker and
returns a predict function from a batch x channels x length array to batch x classes logits. It must
score every row independently of the others in its batch.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, lit, when
from pyspark.sql.types import ArrayType, DoubleType

from kinetrace.functions.arrays import is_finite_vector
from kinetrace.functions.scores import top_class, top_probability
from kinetrace.operators.recordings import RAW_SEGMENT, standardized
from kinetrace.sources.files import read_file
from kinetrace.sources.tables import read_table

ModelLoader = Callable[[], Callable[[np.ndarray], np.ndarray]]

MAX_UNITS = 10_000


def score_signals(
    df: DataFrame,
    column: str,
    loader: ModelLoader,
    length: int,
    channels: int = 1,
    batch_size: int = 32,
) -> DataFrame:
    """Replace ``column`` with ``logits``, the zero-based ``prediction`` and its ``confidence``.

    All three are null for rows that do not contain ``channels * length`` finite values.
    """
    predict_udf = predict_batch_udf(
        loader,
        return_type=ArrayType(DoubleType()),
        batch_size=batch_size,
        input_tensor_shapes=[[channels, length]],
    )
    is_valid = is_finite_vector(column, channels * length)
    signal = when(is_valid, col(column)).otherwise(
        array_repeat(lit(0.0), channels * length)
    )
    return _with_predictions(df, when(is_valid, predict_udf(signal))).drop(column)


def score_segments(
    segments_df: DataFrame, loader: ModelLoader, batch_size: int = 32
) -> DataFrame:
    """Standardize raw heart segments and score them as in ``score_signals``."""

    def load_model() -> Callable[..., np.ndarray]:
        predict = loader()
        return lambda content, level, scale: predict(
            standardized(content, level, scale)[:, None]
        )

    predict_udf = predict_batch_udf(
        load_model, return_type=ArrayType(DoubleType()), batch_size=batch_size
    )
    return _with_predictions(segments_df, predict_udf(*RAW_SEGMENT)).drop(*RAW_SEGMENT)


def _with_predictions(df: DataFrame, logits: Column) -> DataFrame:
    prediction_cols = {
        "prediction": top_class("logits"),
        "confidence": top_probability("logits"),
    }
    return df.withColumn("logits", logits).withColumns(prediction_cols)


def conv_network_loader(
    weights_df: DataFrame, name: str, stride: int = 2
) -> ModelLoader:
    """Build a loader for the network ``name`` in a ``network_weights`` table.

    The architecture is one strided convolution with ReLU, global average pooling and a dense layer.
    """
    units = weights_df.filter(col("network") == name).distinct().take(MAX_UNITS + 1)
    if len(units) > MAX_UNITS:
        raise ValueError(f"network {name!r} has more than {MAX_UNITS} units")

    def load_layer(layer: str) -> tuple[np.ndarray, np.ndarray]:
        layer_units = sorted(
            (unit for unit in units if unit.layer == layer),
            key=lambda unit: unit.unit_no,
        )
        if not layer_units:
            raise ValueError(f"network {name!r} has no {layer} layer")
        return np.array([unit.weights for unit in layer_units]), np.array(
            [unit.bias for unit in layer_units]
        )

    (kernels, kernel_bias), (dense_weights, dense_bias) = load_layer(
        "conv"
    ), load_layer("dense")

    def predict(batch: np.ndarray) -> np.ndarray:
        patches = sliding_window_view(batch[:, 0], kernels.shape[1], axis=1)[
            :, ::stride
        ]
        feature_maps = kernels @ np.ascontiguousarray(patches.swapaxes(1, 2))
        # max(x + b, 0) equals max(x, -b) + b, which saves a pass over the feature maps.
        pooled = np.maximum(feature_maps, -kernel_bias[:, None], out=feature_maps).mean(
            axis=2
        )
        return np.vecdot((pooled + kernel_bias)[:, None], dense_weights) + dense_bias

    return lambda: predict


def onnx_network_loader(model: bytes) -> ModelLoader:
    """Build a loader for any ONNX network, such as a residual, recurrent or attention model."""

    def load_model() -> Callable[[np.ndarray], np.ndarray]:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            model, options, providers=["CPUExecutionProvider"]
        )
        input_name = session.get_inputs()[0].name
        return lambda batch: session.run(None, {input_name: batch.astype(np.float32)})[
            0
        ].astype(float)

    return load_model


def resolve_network_loader(
    spark: SparkSession, data_dir: str, network: str
) -> ModelLoader:
    """Return a loader for ``network``, either an ``.onnx`` path or a ``network_weights`` name."""
    if network.endswith(".onnx"):
        return onnx_network_loader(read_file(spark, network))
    return conv_network_loader(read_table(spark, data_dir, "network_weights"), network)
