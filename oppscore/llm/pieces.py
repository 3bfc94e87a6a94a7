"""Encode texts into vocabulary pieces by their best total score, and decode them again.

An Aho-Corasick automaton over all pieces reads each word once. At every character its output links
give the pieces that end there, and each may improve the best score reached at that character.
Characters that no piece covers are written as their bytes, so decoding returns every text exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Pieces hold a space at their start only, so words can be encoded one by one.
_WORD = regex.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words whose pieces a worker remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 400_000


@dataclass(frozen=True)
class Vocabulary:
    """``pieces`` maps text to (id, score), ``byte_ids`` has the id of each of the 256 bytes."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model file with byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=str(Path(path)))
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in plain}
    if crossing := [p for p in pieces if SPACE in p.lstrip(SPACE)]:
        raise ValueError(f"a piece spans words: {crossing[0]!r}")
    return Vocabulary(pieces, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        from ahocorasick import Automaton

        self.automaton = Automaton()
        for piece, (at, score) in vocabulary.pieces.items():
            self.automaton.add_word(piece, (len(piece), at, score))
        self.automaton.make_automaton()
        self.byte_ids = vocabulary.byte_ids
        # Worse than any piece, so bytes are written only where no piece fits.
        self.byte_score = min(score for _, score in vocabulary.pieces.values()) - 1
        self.known: dict[str, bytes] = {}

    def best(self, word: str) -> list[int]:
        """Ids of the best-scored split of ``word``; equal scores go to the longer last piece."""
        n = len(word)
        scores, back = [0.0] + [float("-inf")] * n, [(0, -1)] * (n + 1)
        done = 0
        ends = self.automaton.iter(word)
        end, found = next(ends, (n, None))
        for at in range(1, n + 1):
            scores[at], back[at] = scores[at - 1] + self.byte_score, (1, -1)
            while end == at - 1:
                length, piece, score = found
                if (total := scores[at - length] + score) > scores[at] or total == scores[at] and length > back[at][0]:
                    scores[at], back[at] = total, (length, piece)
                end, found = next(ends, (n, None))
        out: list[int] = []
        done = n
        while done:
            length, piece = back[done]
            out += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(word[done - 1].encode())]
            done -= length
        return out[::-1]

    def encode(self, text: str) -> np.ndarray:
        known, parts = self.known, []
        # A text's own space marks are kept apart from spaces as bytes.
        for i, part in enumerate(text.split(SPACE)):
            if i:
                parts.append(np.array([self.byte_ids[b] for b in SPACE.encode()], np.int32).tobytes())
            for word in _WORD.findall(part.replace(" ", SPACE)):
                ids = known.get(word)
                if ids is None:
                    if len(known) > REMEMBERED_WORDS:
                        known.clear()
                    ids = known[word] = np.array(self.best(word), np.int32).tobytes()
                parts.append(ids)
        return np.frombuffer(b"".join(parts), np.int32)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``ids``, the pieces of each whole text, in place of ``text``. Null and empty
    texts have none, repeated rows have equal ids, and no rows give no rows. A column already
    named ``ids`` is replaced."""
    docs = docs.drop("ids")
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = [encoder.encode(t.as_py() or "") for t in batch.column("text")]
                borders = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(borders, np.concatenate(ids))
                yield pa.record_batch([*(batch.column(c) for c in kept), lists], names=[*kept, "ids"])

    return docs.mapInArrow(run, docs.select(*kept, F.lit(None).cast("array<int>").alias("ids")).schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with the ``text`` that each row's ``ids`` spell; null ids count as none."""
    encoded = encoded.drop("text")
    size = max([*(i for i, _ in vocabulary.pieces.values()), *vocabulary.byte_ids]) + 1
    spelled = [b""] * size
    for piece, (at, _) in vocabulary.pieces.items():
        spelled[at] = piece.replace(SPACE, " ").encode()
    for byte, at in enumerate(vocabulary.byte_ids):
        spelled[at] = bytes([byte])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(map(spelled.__getitem__, ids.values.to_numpy() if ids.is_valid else ())).decode() for ids in batch.column("ids")]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    return encoded.mapInArrow(run, encoded.withColumn("text", F.lit(None).cast("string")).schema)
