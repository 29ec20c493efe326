"""Text embedding: product text to fixed-length unit vectors.

By default texts are encoded by word vectors learnt from them
(``operators.word_vectors``), which needs no weights from outside.

A neural encoder plugs in through ``predict_batch_udf``: pass a factory that
returns ``predict(texts: np.ndarray) -> np.ndarray`` of shape (n, dim).
Spark calls it on batches of ``batch_size`` texts and keeps one model per
Python worker. ``onnx_sentence_encoder`` builds such a factory for a
sentence-transformer exported to ONNX.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.vectors import normalize_vectors
from vitrine.operators.word_vectors import MEANING, SPELLING, encode_texts, fit_word_vectors
from vitrine.session import ship_package

DIM = MEANING + SPELLING
BATCH_SIZE = 128
MODEL_NAME = "all-MiniLM-L6-v2"


def embed_text(df: DataFrame, text_col: str = "text_content", out: str = "vector",
               encoder_factory: Callable[[], Callable[[np.ndarray], np.ndarray]] | None = None,
               batch_size: int = BATCH_SIZE) -> DataFrame:
    """Embed ``text_col`` into unit vectors.

    Without ``encoder_factory`` word vectors are learnt from ``df`` itself and
    texts get ``DIM`` dimensions. With one, texts go to the model in batches of
    ``batch_size``.
    """
    if encoder_factory is None:
        return encode_texts(df, fit_word_vectors(df, text_col), text_col, out)
    ship_package(df.sparkSession)
    udf = predict_batch_udf(encoder_factory, return_type=T.ArrayType(T.FloatType()),
                            batch_size=batch_size, input_tensor_shapes=None)
    raw = df.withColumn(out, udf(F.col(text_col)))
    return normalize_vectors(raw, out, None).withColumn(out, F.col(out).cast("array<float>"))


def onnx_sentence_encoder(model_path: str, tokenizer_path: str, max_length: int = 256):
    """Factory for a sentence-transformer exported to ONNX (mean pooling).

    Needs ``onnxruntime`` and ``tokenizers``; the files must be readable on
    every executor. A text longer than ``max_length`` tokens is encoded in
    pieces, and all its tokens are pooled. Returns the factory that
    ``embed_text`` expects.
    """

    def factory():
        import onnxruntime as ort
        from tokenizers import Tokenizer

        session = ort.InferenceSession(model_path)
        tok = Tokenizer.from_file(tokenizer_path)
        tok.enable_truncation(max_length)
        tok.enable_padding()
        names = {i.name for i in session.get_inputs()}

        def predict(texts: np.ndarray) -> np.ndarray:
            pieces = [[e, *e.overflowing] for e in tok.encode_batch([str(t) for t in texts])]
            flat = [e for text in pieces for e in text]
            parts = [token_sums(flat[i:i + BATCH_SIZE]) for i in range(0, len(flat), BATCH_SIZE)]
            starts = np.cumsum([0, *map(len, pieces[:-1])])
            sums, sizes = (np.add.reduceat(np.concatenate(p), starts) for p in zip(*parts, strict=True))
            return (sums / np.maximum(sizes, 1e-9)).astype(np.float32)

        def token_sums(enc: list) -> tuple[np.ndarray, np.ndarray]:
            ids = np.array([e.ids for e in enc], dtype=np.int64)
            mask = np.array([e.attention_mask for e in enc], dtype=np.int64)
            feeds = {"input_ids": ids, "attention_mask": mask}
            if "token_type_ids" in names:
                feeds["token_type_ids"] = np.zeros_like(ids)
            hidden = session.run(None, feeds)[0]
            weights = mask[..., None].astype(np.float32)
            return (hidden * weights).sum(axis=1), weights.sum(axis=1)

        return predict

    return factory
