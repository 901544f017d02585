"""A stub text classifier that sums per-word weights, saved in the same file format as a real model."""

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

from shelflake.models.pretrained import MODEL_FILE, TOKENIZER_FILE

# ONNX protobuf field numbers and tensor data type codes.
_MODEL = {"ir_version": 1, "graph": 7, "opset_import": 8}
_OPSET = {"version": 2}
_GRAPH = {"node": 1, "name": 2, "initializer": 5, "input": 11, "output": 12}
_NODE = {"input": 1, "output": 2, "op_type": 4}
_TENSOR = {"dims": 1, "data_type": 2, "name": 8, "raw_data": 9}
_VALUE = {"name": 1, "type": 2}
_TYPE = {"tensor_type": 1}
_TENSOR_TYPE = {"elem_type": 1}
_FLOAT, _INT64 = 1, 7


def write(model_dir: Path, weights: dict[str, float], unknown_weight: float) -> str:
    """Write a tokenizer and a model whose negative logit is 0 and positive logit is the sum of the token weights."""
    vocabulary = {word: token_id for token_id, word in enumerate(["[UNK]", *weights])}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    model_dir.mkdir()
    tokenizer.save(str(model_dir / TOKENIZER_FILE))
    (model_dir / MODEL_FILE).write_bytes(
        _encode_model([unknown_weight, *weights.values()])
    )
    return str(model_dir)


def _encode_model(weights: list[float]) -> bytes:
    nodes = {
        "per_token": ("Gather", "weights", "input_ids"),
        "is_token": ("Gather", "off_or_on", "attention_mask"),
        "counted": ("Mul", "per_token", "is_token"),
        "total": ("ReduceSum", "counted", "token_axis"),
        "logits": ("Squeeze", "total", "token_axis"),
    }
    graph = _encode_message(
        _GRAPH,
        name="word_weights",
        node=[
            _encode_message(_NODE, op_type=op_type, input=inputs, output=name)
            for name, (op_type, *inputs) in nodes.items()
        ],
        initializer=[
            _encode_tensor(
                "weights", _FLOAT, np.array([[0, weight] for weight in weights], "<f4")
            ),
            _encode_tensor("off_or_on", _FLOAT, np.array([[0], [1]], "<f4")),
            _encode_tensor("token_axis", _INT64, np.array([1], "<i8")),
        ],
        input=[
            _encode_value_info("input_ids", _INT64),
            _encode_value_info("attention_mask", _INT64),
        ],
        output=_encode_value_info("logits", _FLOAT),
    )
    return _encode_message(
        _MODEL,
        ir_version=8,
        graph=graph,
        opset_import=_encode_message(_OPSET, version=13),
    )


def _encode_tensor(name: str, data_type: int, values: np.ndarray) -> bytes:
    return _encode_message(
        _TENSOR,
        name=name,
        data_type=data_type,
        dims=list(values.shape),
        raw_data=values.tobytes(),
    )


def _encode_value_info(name: str, data_type: int) -> bytes:
    return _encode_message(
        _VALUE,
        name=name,
        type=_encode_message(
            _TYPE, tensor_type=_encode_message(_TENSOR_TYPE, elem_type=data_type)
        ),
    )


def _encode_message(field_numbers: dict[str, int], **fields) -> bytes:
    encoded = b""
    for name, values in fields.items():
        for value in values if isinstance(values, list) else [values]:
            if isinstance(value, int):
                encoded += _encode_varint(field_numbers[name] << 3) + _encode_varint(
                    value
                )
            else:
                payload = value.encode() if isinstance(value, str) else value
                encoded += (
                    _encode_varint(field_numbers[name] << 3 | 2)
                    + _encode_varint(len(payload))
                    + payload
                )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
