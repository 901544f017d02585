"""Review sentiment from a pretrained text classifier, run on the executors with ONNX Runtime.

A model is a directory containing `model.onnx` and `tokenizer.json`, the standard export of a transformer for
sequence classification. Its classes (e.g. two, three or five) must be ordered from most negative to most positive.
The executors require the packages in the `pretrained` extra.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MODEL_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"
# Both files are broadcast. Larger models must be quantised first.
MAX_FILE_BYTES = 900 * 2**20

_WINDOWS_PER_CALL = 32

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def positive_score(
    spark: SparkSession, text: Column, model_dir: str, max_tokens: int
) -> Column:
    """Score non-null `text` from 0 (negative) to 1 (positive) using the model in `model_dir`."""
    import pandas as pd

    file_contents = [
        _read_file(spark, f"{model_dir}/{name}")
        for name in (MODEL_FILE, TOKENIZER_FILE)
    ]
    broadcast_files = spark.sparkContext.broadcast(file_contents)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        classifier = _Classifier(*broadcast_files.value, max_tokens)
        for texts in batches:
            yield pd.Series(classifier.score(texts))

    return score(text)


class _Classifier:
    """Per-task model instance. Single-threaded because Spark already runs one task per core."""

    def __init__(self, model_bytes: bytes, tokenizer_bytes: bytes, max_tokens: int):
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(
            model_bytes, options, providers=["CPUExecutionProvider"]
        )
        self.tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self.tokenizer.no_padding()
        # Truncated tokens are not lost: the tokenizer returns them as overflow windows.
        self.tokenizer.enable_truncation(max_tokens)

    def score(self, texts: Iterable[str]) -> np.ndarray:
        """Score each text. Long texts get the length-weighted mean of their window scores."""
        text_indices, windows = [], []
        for text_index, encoding in enumerate(map(self.tokenizer.encode, texts)):
            for window in (encoding, *encoding.overflowing):
                text_indices.append(text_index)
                windows.append(window.ids)
        lengths = np.array([max(len(window), 1) for window in windows])
        scores = np.empty(len(windows))
        # Batch windows of similar length to minimise padding.
        sorted_indices = np.argsort(lengths)
        for start in range(0, len(windows), _WINDOWS_PER_CALL):
            batch_indices = sorted_indices[start : start + _WINDOWS_PER_CALL]
            scores[batch_indices] = self._classify(
                [windows[i] for i in batch_indices], lengths[batch_indices].max()
            )
        return np.bincount(text_indices, scores * lengths) / np.bincount(
            text_indices, lengths
        )

    def _classify(self, windows: Sequence[list[int]], padded_length: int) -> np.ndarray:
        """Return the expected class index of each window, scaled to [0, 1]."""
        input_ids, mask, token_type_ids = np.zeros(
            (3, len(windows), padded_length), np.int64
        )
        for row, window in enumerate(windows):
            input_ids[row, : len(window)], mask[row, : len(window)] = window, 1
        inputs = {
            "input_ids": input_ids,
            "attention_mask": mask,
            "token_type_ids": token_type_ids,
        }
        logits = self.session.run(
            None, {node.name: inputs[node.name] for node in self.session.get_inputs()}
        )[0]
        exp_logits = np.exp(
            logits.astype(np.float64) - logits.max(axis=1, keepdims=True)
        )
        return (
            exp_logits @ np.linspace(0, 1, exp_logits.shape[1]) / exp_logits.sum(axis=1)
        )


def _read_file(spark: SparkSession, path: str) -> bytes:
    file_df = spark.read.format("binaryFile").load(path)
    size = file_df.select("length").first().length
    if size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} has {size} bytes; at most {MAX_FILE_BYTES} can be sent to the executors."
        )
    return bytes(file_df.select("content").first().content)
