"""SentencePiece tokens of whole documents, with the source bytes that each piece covers."""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from tessera.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
_BLANK = "▁".encode()


class CharacterMap:
    """Longest-prefix replacement rules compiled into a double-array trie.

    The compiled form is the byte length of the trie, its 32-bit units, and the
    zero-terminated replacements that the trie's leaves point to.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        self.texts = compiled[4 + size:]

    def _child(self, at: int) -> int:
        unit = self.units[at]
        return at ^ ((unit >> 10) << ((unit & 512) >> 6))

    def longest(self, source: bytes, begin: int) -> tuple[int, bytes] | None:
        """(length, replacement) of the longest rule that fits ``source`` at ``begin``."""
        at, found = self._child(0), None
        for end in range(begin, len(source)):
            at ^= source[end]
            if at >= len(self.units) or self.units[at] & 0x800000FF != source[end]:
                break
            leaf = self.units[at] & 256
            at = self._child(at)
            if leaf:
                found = end + 1 - begin, self.units[at] & 0x7FFFFFFF
        if found:
            return found[0], self.texts[found[1]:self.texts.index(b"\0", found[1])]
        return None


class Normalised(NamedTuple):
    """Normalised bytes; byte i comes from the source bytes ``begins[i]`` to ``ends[i]``."""

    text: bytes
    begins: np.ndarray
    ends: np.ndarray


class Normaliser:
    """Applies a model's text rules and keeps the alignment with the source."""

    def __init__(self, spec: model_format.NormalizerSpec, blank_last: bool = False):
        self.rules = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.spec, self.blank_last = spec, blank_last

    def __call__(self, source: bytes) -> Normalised:
        text = np.frombuffer(source, np.uint8)
        lead = (text & 0xC0) != 0x80
        heads = np.flatnonzero(lead)
        owner = np.cumsum(lead) - 1
        begins, ends = heads[owner], np.append(heads[1:], len(text))[owner]
        if self.rules:
            parts, at, done = [], 0, 0
            while at < len(source):
                rule = self.rules.longest(source, at)
                if rule:
                    length, new = rule
                    parts.append((text[done:at], begins[done:at], ends[done:at]))
                    parts.append((np.frombuffer(new, np.uint8), np.full(len(new), at), np.full(len(new), at + length)))
                    at = done = at + length
                else:
                    at = int(ends[at])
            parts.append((text[done:], begins[done:], ends[done:]))
            text, begins, ends = (np.concatenate(x) for x in zip(*parts))
        blank = text == 0x20
        if self.spec.remove_extra_whitespaces:
            keep = ~blank
            keep[1:] |= ~blank[:-1]
            solid = np.flatnonzero(~blank)
            keep[solid[-1] + 1 if len(solid) else 0:] = False
            text, begins, ends, blank = text[keep], begins[keep], ends[keep], blank[keep]
        if self.spec.add_dummy_prefix and len(text):
            at = len(text) if self.blank_last else 0
            edge = ends[-1] if self.blank_last else 0
            text, begins, ends = np.insert(text, at, 0x20), np.insert(begins, at, edge), np.insert(ends, at, edge)
            blank = text == 0x20
        if self.spec.escape_whitespaces:
            width = np.where(blank, len(_BLANK), 1)
            place = np.flatnonzero(np.repeat(blank, width))
            text, begins, ends = (np.repeat(x, width) for x in (text, begins, ends))
            text[place] = np.tile(np.frombuffer(_BLANK, np.uint8), len(place) // len(_BLANK))
        return Normalised(text.tobytes(), begins, ends)


class PieceEncoder:
    """Encodes texts to ids, and projects every piece to a span of source bytes."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        parsed = model_format.ModelProto()
        parsed.ParseFromString(model)
        kinds = model_format.ModelProto.SentencePiece
        self.width = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in parsed.pieces])
        self.normalise = Normaliser(parsed.normalizer_spec, parsed.trainer_spec.treat_whitespace_as_suffix)
        self.unknown, self.end = self.processor.unk_id(), self.processor.eos_id()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, begins, ends); the last id ends the text and covers nothing after it."""
        ids = np.array(self.processor.encode(text), np.int32)
        source = text.encode()
        aligned = self.normalise(source)
        width = self.width[ids]
        if (ids == self.unknown).any():
            width = np.array([len(p.encode()) if i == self.unknown else w for p, i, w in
                              zip(self.processor.encode(text, out_type=str), ids, width)])
        bounds = np.concatenate([[0], np.cumsum(width)])
        if bounds[-1] != len(aligned.text):
            raise ValueError("pieces do not cover the normalised text")
        begins = np.append(aligned.begins[bounds[:-1]], len(source))
        ends = np.append(aligned.ends[bounds[1:] - 1], len(source)) if len(ids) else np.array([len(source)])
        return np.append(ids, np.int32(self.end)), begins, ends


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every whole text and decode it again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null counts as an
    empty text, which is the end id alone.  Returns one row per input row: doc_id, ids,
    begins and ends (the source bytes of each piece, in UTF-8), decoded.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", "ids", "begins", "ends", "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(shared.value)
        for batch in batches:
            begin = 0
            while begin < len(batch):  # a few MB of text at a time
                rows, size, end = [], 0, begin
                while end < len(batch) and (size < 1 << 21 or end == begin):
                    text = batch.column(1)[end].as_py() or ""
                    ids, begins, ends = encoder.encode(text)
                    rows.append((ids, begins, ends, encoder.processor.decode(ids.tolist())))
                    size, end = size + len(text), end + 1
                bounds = pa.array(np.cumsum([0, *(len(r[0]) for r in rows)]), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([r[k] for r in rows]), pa.int32()))
                         for k in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[begin:end], *lists, pa.array([r[3] for r in rows], pa.string())], names)
                begin = end

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, ids array<int>, begins array<int>, ends array<int>, decoded string")


def encoding_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Number of ids, and digests of the ids, their source spans and the decoded text."""
    def digest(*lists: str):
        return F.sha2(F.concat_ws("\n", *(F.array_join(c, " ") for c in lists)), 256)

    return encode_texts(docs, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), digest("begins", "ends").alias("spans_sha256"))


def read_model(folder: str | None = None) -> bytes:
    """The tokenizer's model file from ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the encoded and decoded texts of all documents."""
    return encoding_digests(read_table(spark, data_dir, "documents"), read_model())
