"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank vocabulary.

The vocabulary file has one token per line: its bytes in base64 and its rank.
The model is written straight from it: every byte becomes one character, a
token becomes the piece of its characters, and its score is the negative
rank, so that sentencepiece merges in rank order.  Nothing is trained, and
texts pass unchanged because the model normalises by identity.

Texts are split into pre-tokens first, and no merge crosses a pre-token.
Decoding maps every id back to its token's bytes.
"""

from __future__ import annotations

import base64
import codecs
import os
import struct
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from salesmatch.llm.words import in_one_struct

#: The split pattern that the rank vocabularies are meant for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A task remembers encoded pre-tokens with up to so many characters in total, about 50 MB, before it starts afresh.
REMEMBERED_CHARACTERS = 1_000_000
#: Texts with about so many bytes are encoded or decoded at once, so that results stay small beside the batch.
BLOCK_BYTES = 1 << 22

#: The character of every byte, none of which sentencepiece treats as space.
_CHARACTERS = "".join(map(chr, range(0x100, 0x200)))


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """The tokens of a ``.tiktoken`` rank file in rank order, read on the driver.

    ``path`` defaults to the multilingual vocabulary in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"ranks in {path} are not consecutive from 0")
    return [ranks[i] for i in range(len(ranks))]


def _characters(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _CHARACTERS)[0]


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer message."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 0x7F:
            out.append(n & 0x7F | 0x80)
            n >>= 7
        return bytes(out) + bytes([n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    return varint(number << 3) + varint(value)


def model_bytes(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the vocabulary's ranks."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, _characters(t).encode()) + _field(2, -float(rank)) + _field(3, normal) for rank, t in enumerate(vocabulary)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(vocabulary))
    no_prefix, keep_spaces, no_escape = _field(3, 0), _field(4, 0), _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, _field(1, b"identity") + no_prefix + keep_spaces + no_escape)


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class Encoder:
    """Encodes texts inside a task; remembers the ids of recent pre-tokens."""

    def __init__(self, model: bytes):
        import regex
        import sentencepiece

        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._tokens = {self._pieces.id_to_piece(i): _packed([i]) for i in range(self._pieces.unk_id())}
        self._known: dict[str, bytes] = {}
        self._room = REMEMBERED_CHARACTERS

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        parts, known = self._split(text), self._known
        new = set(parts).difference(known)
        if new:
            self._room -= sum(map(len, new))
            if self._room < 0:
                known = self._known = {}
                new = set(parts)
                self._room = REMEMBERED_CHARACTERS - sum(map(len, new))
            pieces = {part: _characters(part.encode()) for part in new}
            # A pre-token that is a token stays one, reachable by merges or not.
            known.update((part, self._tokens[piece]) for part, piece in pieces.items() if piece in self._tokens)
            longer = [part for part in pieces if part not in known]
            known.update(zip(longer, map(_packed, self._pieces.encode([pieces[part] for part in longer], num_threads=1))))
        return b"".join(map(known.__getitem__, parts))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about ``BLOCK_BYTES`` each, one row at least."""
    for batch in batches:
        rows = max(1, BLOCK_BYTES * batch.num_rows // max(1, batch.nbytes))
        yield from (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def _decoded(ids: Iterable[int], vocabulary: list[bytes]) -> bytes:
    return b"".join(map(vocabulary.__getitem__, ids))


def encode_texts(docs: DataFrame, vocabulary: list[bytes], text: str = "text", verify: bool = False) -> DataFrame:
    """Add ``token_ids``: the ids of each whole text, without special tokens.

    Null and empty texts have no ids.  All rows and other columns stay as they
    are, whatever their names; a column named ``token_ids`` is replaced.  With
    ``verify``, the ids are decoded again in the same task, and it is an error if
    they do not give their text.
    """
    model = model_bytes(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in _blocks(batches):
            texts = [t.as_py() or "" for t in batch.column(1)]
            ids = [encoder.encode(t) for t in texts]
            if verify and any(_decoded(array("i", one), vocabulary) != t.encode() for one, t in zip(ids, texts)):
                raise ValueError("token ids do not decode to their text")
            offsets = array("i", [0])
            for one in ids:
                offsets.append(offsets[-1] + len(one) // offsets.itemsize)
            values = pa.array(memoryview(b"".join(ids)).cast("i") if offsets[-1] else [], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)], ["input", "token_ids"])

    packed = docs.select(in_one_struct(docs, ["token_ids"]).alias("input"), docs[text].alias("text"))
    schema = StructType([packed.schema["input"], StructField("token_ids", ArrayType(IntegerType()))])
    return packed.mapInArrow(encode, schema).select("input.*", "token_ids")


def decode_ids(encoded: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Add ``decoded``: the bytes that the ``token_ids`` stand for; null ids give null."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            ids = batch.column(1)
            texts = [_decoded(x.values.to_numpy().tolist(), vocabulary) if x.is_valid else None for x in ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(texts, pa.binary())], ["input", "token_ids", "decoded"])

    packed = encoded.select(in_one_struct(encoded, ["token_ids", "decoded"]).alias("input"), "token_ids")
    schema = StructType([*packed.schema, StructField("decoded", BinaryType())])
    return packed.mapInArrow(decode, schema).select("input.*", "token_ids", "decoded")
