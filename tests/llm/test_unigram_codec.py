"""Token ids of a small unigram model with a normaliser, which is put together here, against the SentencePiece library."""

from __future__ import annotations

import struct

import numpy as np
import pytest
import sentencepiece

from chainlab.llm import sentencepiece_codec


def _varint(value: int) -> bytes:
    return bytes([value]) if value < 128 else bytes([value & 127 | 128]) + _varint(value >> 7)


def _field(number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def small_model(byte_fallback: bool) -> bytes:
    """Syllables with made-up scores, the character map of NFKC, and trimming of spaces."""
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    pieces += [(f"<0x{i:02X}>", 0.0, 6) for i in range(256)] if byte_fallback else []
    words = ["▁", *"abcdefi1", "ab", "abc", "bc", "cd", "de", "▁a", "▁ab", "▁fi", "fi", "é", "▁cde", "cde", "ea"]
    pieces += [(word, -2.0 - 0.37 * i % 3 - 0.011 * i, 1) for i, word in enumerate(words)]
    model = b"".join(_field(1, _field(1, p.encode()) + _field(2, s) + _field(3, t)) for p, s, t in pieces)
    normaliser = sentencepiece.SentencePieceNormalizer(rule_name="nfkc").serialized_model_proto()
    (charsmap,) = [dict(sentencepiece_codec._fields(value))[2] for number, value in sentencepiece_codec._fields(normaliser) if number == 3]
    return model + _field(2, _field(3, 1) + _field(35, int(byte_fallback))) + _field(3, _field(1, b"nfkc") + _field(2, charsmap))


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_whole_texts_equal_the_library(spark, tmp_path, byte_fallback):
    source = small_model(byte_fallback)
    path = tmp_path / "small.model"
    path.write_bytes(source)
    rng = np.random.default_rng(4)
    texts = ["", None, "  ab  cde ", "ﬁ ＡＢ ａｂ", "é é", "xyz ab", "①a", *("".join(rng.choice(list("abcdefi  é"), 60)) for _ in range(200))]
    library = sentencepiece.SentencePieceProcessor(model_proto=source)
    encoded = sentencepiece_codec.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(path), threads=2)
    assert {r.doc_id: r.tokens for r in encoded.collect()} == {i: library.encode(t or "") for i, t in enumerate(texts)}
