"""SentencePiece encoding by a Viterbi search shared between words, and exact decoding.

Blanks are marked and texts cut before each mark, so equal words need one search. A batch's
distinct marked words are sorted, which lays them out as a trie read depth-first: a word
keeps the forward scores of the beginning that it shares with the word before it, and only
the rest is searched. Pieces and scores come from a public model file; characters that no
piece covers are encoded as bytes, so decoding gives back every text exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
PIECE = 1 << 23  # characters encoded at once
_OWN_MARK = "\udfff"  # stands for a mark that the text itself holds; no piece has it, so it becomes bytes
REMEMBERED = 400_000  # words whose ids a task keeps from batch to batch


@dataclass
class PieceModel:
    """Pieces with their ids and scores, and the ids of the 256 byte pieces."""

    pieces: list[str]
    scores: list[float]
    ordinary: list[bool]

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a SentencePiece model file that has byte pieces."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        ids = range(model.get_piece_size())
        if not any(model.is_byte(i) for i in ids):
            raise ValueError("the model has no byte pieces, so it can't encode every text")
        ordinary = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids]
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], ordinary)

    @cached_property
    def ids(self) -> dict[str, tuple[float, int]]:
        return {p: (s, i) for i, (p, s, o) in enumerate(zip(self.pieces, self.scores, self.ordinary, strict=True)) if o}

    @cached_property
    def bytes_from(self) -> list[int]:
        place = {p: i for i, p in enumerate(self.pieces)}
        return [place[f"<0x{b:02X}>"] for b in range(256)]

    @cached_property
    def endings(self) -> dict[str, tuple]:
        """Score and id of each piece, and an empty entry for each ending of one: a search from the right stops early."""
        found: dict[str, tuple] = {piece[n:]: () for piece in self.ids for n in range(len(piece))}
        return found | {piece: (score, np.int32(i).tobytes()) for piece, (score, i) in self.ids.items()}

    def as_bytes(self, letter: str) -> bytes:
        """The ids of the bytes of a character that no piece covers."""
        data = letter.replace(_OWN_MARK, MARK).encode("utf-8", "surrogatepass")
        return np.array([self.bytes_from[b] for b in data], dtype=np.int32).tobytes()

    @cached_property
    def unknown(self) -> float:
        """Score of a character without a piece: worse than any piece."""
        return min(s for s, _ in self.ids.values()) - 10

    @cached_property
    def decoded(self) -> list[bytes]:
        """The bytes of each piece; ids of control pieces stand for nothing."""
        known = {i: bytes([b]) for b, i in enumerate(self.bytes_from)}
        return [p.replace(MARK, " ").encode() if o else known.get(i, b"") for i, (p, o) in enumerate(zip(self.pieces, self.ordinary, strict=True))]


def marked_words(text: str) -> list[str]:
    """Cut a text before each run of blanks, with one blank put in front of the text.

    Each word begins with its marks but for the first, which all have.
    """
    text = text.replace(MARK, _OWN_MARK)
    parts = text.split(" ")
    if "" not in parts:
        return parts
    words, held = [], ""
    for part in parts[:-1]:
        if part:
            words.append(held + part)
            held = ""
        else:
            held += MARK
    return [*words, held + parts[-1]]


def best_pieces(words: list[str], model: PieceModel) -> dict[str, bytes]:
    """The ids, as 32-bit numbers, of the highest-scoring split of each word."""
    endings, unknown, found = model.endings, model.unknown, {}
    best, paths, before = [0.0], [b""], ""
    for key in sorted(words):
        word = MARK + key
        shared, most = 0, min(len(word), len(before))
        while shared < most and word[shared] == before[shared]:
            shared += 1
        del best[shared + 1 :], paths[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            start = end - 1
            top, path = best[start] + unknown, None
            while start >= 0 and (piece := endings.get(word[start:end])) is not None:
                if piece and best[start] + piece[0] > top:
                    top, path = best[start] + piece[0], paths[start] + piece[1]
                start -= 1
            best.append(top)
            paths.append(path or paths[end - 1] + model.as_bytes(word[end - 1]))
        found[key] = paths[-1]
        before = word
    return found


def _encoded(model: PieceModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        for batch in batches:
            texts = [t.as_py() or "" for t in batch["text"]]
            own, size, first = [], 0, 0
            for i, text in enumerate(texts):
                own.append(text)
                size += len(text)
                if size >= PIECE or i == len(texts) - 1:
                    yield _batch(batch.slice(first, len(own)), own, known, model)
                    own, size, first = [], 0, i + 1
                    if len(known) > REMEMBERED:
                        known.clear()

    return run


def _batch(rows: pa.RecordBatch, texts: list[str], known: dict[str, bytes], model: PieceModel) -> pa.RecordBatch:
    split = [marked_words(t) if t else [] for t in texts]
    known |= best_pieces(list({w for words in split for w in words} - known.keys()), model)
    ids = [np.frombuffer(b"".join(map(known.__getitem__, words)), dtype=np.int32) for words in split]
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
    column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32)))
    same = [decode(x, model) == t for x, t in zip(ids, texts, strict=True)]
    names = [n for n in rows.schema.names if n != "text"]
    return pa.RecordBatch.from_arrays([*(rows[n] for n in names), column, pa.array(same)], [*names, "ids", "lossless"])


def decode(ids: np.ndarray | list[int], model: PieceModel) -> str:
    """The text of the given ids, without the blank put in front."""
    pieces = model.decoded
    return b"".join(map(pieces.__getitem__, np.asarray(ids).tolist())).decode("utf-8", "surrogatepass")[1:]


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text: ``doc_id``, ``ids``, ``n_ids`` and ``lossless`` (decoding gave the text back).

    Null and empty texts have no ids. A mark that a text itself holds is encoded as bytes. The model is read once, here, and sent to the tasks.
    """
    model = PieceModel.load(model_path)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(_encoded(model), f"doc_id {kind}, ids array<int>, lossless boolean")
    return found.select("doc_id", "ids", F.size("ids").alias("n_ids"), "lossless")
