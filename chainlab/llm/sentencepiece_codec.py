"""SentencePiece encoding and decoding through the tokenizers library.

The model file is parsed here and rebuilt as a tokenizers model: normaliser, white-space marker,
merges or unigram scores, and byte fallback. Pieces never reach across the start of a run of
spaces, so each distinct stretch of spaces and following characters is encoded once per task and
its ids are copied to wherever it stands. Every such stretch is also encoded by the
SentencePiece library itself, and a difference stops the job.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F
from tokenizers import Regex, Tokenizer, models, normalizers

from chainlab.llm.text import chunks, span_hashes

MARK = "▁"
KNOWN_STRETCHES = 400_000
_UNKNOWN, _CONTROL, _BYTE = 2, 3, 6  # piece types of the model format
_UNIGRAM, _BPE = 1, 2


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, message[at : at + size]
            at += size


@dataclass(frozen=True)
class PieceModel:
    """What a SentencePiece model file holds, as far as encoding and decoding need it."""

    pieces: list[str]
    scores: list[float]
    types: list[int]
    kind: int = _UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    trim_spaces: bool = True
    source: bytes = field(default=b"", repr=False)

    @classmethod
    def parse(cls, source: bytes) -> PieceModel:
        pieces, scores, types, more = [], [], [], {}
        for number, value in _fields(source):
            if number == 1:
                piece = dict(_fields(value))
                pieces.append(piece[1].decode())
                scores.append(struct.unpack("<f", piece.get(2, bytes(4)))[0])
                types.append(piece.get(3, 1))
            elif number == 2:
                trainer = dict(_fields(value))
                more |= {"kind": trainer.get(3, _UNIGRAM), "byte_fallback": bool(trainer.get(35, 0))}
            elif number == 3:
                rules = dict(_fields(value))
                more |= {"charsmap": rules.get(2, b""), "dummy_prefix": bool(rules.get(3, 1)), "trim_spaces": bool(rules.get(4, 1))}
        if more.get("kind", _UNIGRAM) not in (_UNIGRAM, _BPE) or any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("only BPE and unigram models whose pieces start at white space are supported")
        return cls(pieces, scores, types, source=source, **more)

    def merges(self) -> list[tuple[str, str]]:
        """All pairs of pieces that join to a piece, the best-scored piece first."""
        ids = {piece: i for i, piece in enumerate(self.pieces) if self.types[i] not in (_UNKNOWN, _CONTROL, _BYTE)}
        found = [(-self.scores[i], ids[piece[:k]], ids[piece[k:]]) for piece, i in ids.items() for k in range(1, len(piece)) if piece[:k] in ids and piece[k:] in ids]
        return [(self.pieces[a], self.pieces[b]) for _, a, b in sorted(found)]

    def tokenizer(self) -> Tokenizer:
        """The same model in the tokenizers library, for texts that the normaliser has been through."""
        unknown = self.types.index(_UNKNOWN)
        if self.kind == _BPE:
            model = models.BPE({p: i for i, p in enumerate(self.pieces)}, self.merges(), unk_token=self.pieces[unknown], fuse_unk=True, byte_fallback=self.byte_fallback)
        else:
            model = models.Unigram(list(zip(self.pieces, self.scores)), unknown, self.byte_fallback)
        out = Tokenizer(model)
        out.normalizer = normalizers.Replace(" ", MARK)
        return out

    def normalizer(self) -> normalizers.Normalizer | None:
        """Character map and trimming of spaces, if the model has them."""
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.trim_spaces:
            steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
        return normalizers.Sequence(steps) if steps else None

    def piece_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that each id stands for, one after the other, and where each begins."""
        texts = []
        for piece, kind in zip(self.pieces, self.types):
            texts.append(b"" if kind == _CONTROL else " ⁇ ".encode() if kind == _UNKNOWN else bytes([int(piece[3:5], 16)]) if kind == _BYTE else piece.replace(MARK, " ").encode())
        return np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])])


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all elements of the given stretches, in order."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class Encoder:
    """Encodes and decodes columns of texts; remembers the ids of the stretches seen so far."""

    def __init__(self, source: bytes, threads: int = 1):
        os.environ["RAYON_NUM_THREADS"] = str(threads)  # read when the library first encodes a batch
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        self.model = PieceModel.parse(source)
        self.tokenizer, self.normalizer = self.model.tokenizer(), self.model.normalizer()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=source)
        self.threads = threads
        self.bytes, self.begins = self.model.piece_bytes()
        self._forget()

    def _forget(self) -> None:
        self.known, self.places, self.sizes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, stretches: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(stretches, add_special_tokens=False)]
        plain = [s[1:] if self.model.dummy_prefix and s[0] == " " else s for s in stretches]
        if self.model.dummy_prefix:  # without it the library may trim the space that a stretch starts with
            for stretch, ours, theirs in zip(stretches, found, self.library.encode(plain, num_threads=self.threads)):
                if ours != theirs and stretch != " ":  # a lone space is the marker of an empty text, which the library leaves out
                    raise ValueError(f"{stretch!r} is encoded as {ours}, by the SentencePiece library as {theirs}")
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for x in found for i in x), np.int32, int(sizes.sum()))
        places = len(self.ids) + np.cumsum(sizes) - sizes
        order = np.argsort(np.concatenate([self.known, hashes]), kind="stable")
        self.known = np.concatenate([self.known, hashes])[order]
        self.places, self.sizes = np.concatenate([self.places, places])[order], np.concatenate([self.sizes, sizes])[order]
        self.ids = np.concatenate([self.ids, ids])

    def normalised(self, texts: pa.Array) -> pa.Array:
        if self.normalizer is None:
            return texts
        return pa.array([self.normalizer.normalize_str(t or "") for t in texts.to_pylist()], pa.string())

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each chunk of normalised texts: its first row, ids, the bounds of each text's ids, and whether they decode to it."""
        for chunk in chunks(texts):
            filled = np.flatnonzero(np.diff(chunk.offsets)) if self.model.dummy_prefix else np.zeros(0, np.int64)
            data = np.insert(chunk.data, chunk.offsets[filled], 32)
            offsets = chunk.offsets + np.searchsorted(filled, np.arange(chunk.rows + 1))
            space = data == 32
            opens = space.copy()
            opens[1:] &= ~space[:-1]
            opens[offsets[:-1][np.diff(offsets) > 0]] = True
            starts = np.flatnonzero(opens)
            ends = np.concatenate([starts[1:], [len(data)]])[: len(starts)]
            hashes = span_hashes(data, starts, ends)
            distinct, first = np.unique(hashes, return_index=True)
            new = ~np.isin(distinct, self.known, assume_unique=True)
            if len(self.known) + new.sum() > KNOWN_STRETCHES:
                self._forget()
                new[:] = True
            if new.any():
                raw = data.tobytes()
                self._learn(distinct[new], [raw[starts[i] : ends[i]].decode() for i in first[new]])
            at = np.searchsorted(self.known, hashes)
            sizes = self.sizes[at]
            ids = self.ids[_ragged(self.places[at], sizes)]
            total = np.concatenate([[0], np.cumsum(sizes)])
            bounds = total[np.searchsorted(starts, offsets)]
            decoded, ends = self.decode(ids, bounds)
            same = np.diff(ends) == np.diff(chunk.offsets)
            if len(decoded) == len(chunk.data):
                wrong = np.flatnonzero(decoded != chunk.data)
                same[np.searchsorted(chunk.offsets, wrong, side="right") - 1] = False
            else:
                for row in np.flatnonzero(same):
                    same[row] = np.array_equal(decoded[ends[row] : ends[row + 1]], chunk.data[chunk.offsets[row] : chunk.offsets[row + 1]])
            yield chunk.first, ids, bounds, same

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts and the bounds of each; the marker that encoding put first is taken off."""
        lengths = self.begins[ids + 1] - self.begins[ids]
        data = self.bytes[_ragged(self.begins[ids], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[bounds]
        if self.model.dummy_prefix:
            full = np.flatnonzero(np.diff(ends) > 0)
            lead = full[data[ends[full]] == 32]
            data = np.delete(data, ends[lead])
            ends = ends - np.searchsorted(lead, np.arange(len(ends)))
        return data, ends


def encode(documents: DataFrame, model_file: str, *, id_col: str = "doc_id", text_col: str = "text", threads: int | None = None) -> DataFrame:
    """Per row: id, ``tokens`` (array of ids), ``n_tokens`` and ``lossless``, whether they decode to the normalised text.

    The model is read where the job is planned and sent to the tasks. NULL and empty texts have no
    tokens. ``threads`` is the number each task encodes with, by default ``spark.task.cpus``.
    """
    threads = threads or int(documents.sparkSession.sparkContext.getConf().get("spark.task.cpus", "1"))
    with open(model_file, "rb") as file:
        source = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        encoder = Encoder(source.value, threads)
        for batch in batches:
            for first, ids, bounds, same in encoder.encode(encoder.normalised(batch.column(1))):
                tokens = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(same)), tokens, pa.array(np.diff(bounds)), pa.array(same)], [id_col, "tokens", "n_tokens", "lossless"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, tokens array<int>, n_tokens long, lossless boolean")


def decode(encoded: DataFrame, model_file: str, *, id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """Per row: id and ``text``, what the token ids stand for; bytes that are no UTF-8 become replacement characters."""
    with open(model_file, "rb") as file:
        source = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        encoder = Encoder(source.value)
        for batch in batches:
            tokens = [np.array(t or [], np.int64) for t in batch.column(1).to_pylist()]
            data, ends = encoder.decode(np.concatenate([np.zeros(0, np.int64), *tokens]), np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int64))
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])], pa.string())], [id_col, "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, F.col(tokens_col).alias("tokens")).mapInArrow(run, f"`{id_col}` {kind}, text string")
