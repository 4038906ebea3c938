"""SentencePiece encoding and decoding with a Viterbi search over a trie.

A text is cut at blanks into words that carry the mark of the blank before
them.  The distinct words of a block of texts are sorted, so that those with a
common beginning follow each other as in a depth-first walk through their trie;
the scores of the shared beginning are kept from word to word and only the rest
of each word is searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
#: Words whose pieces are remembered, and bytes of text encoded at a time.
REMEMBERED, BLOCK = 400_000, 1 << 22


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model as a trie of its pieces.

    ``trie`` maps every beginning of a piece to (id, log-probability), which is
    minus infinity where no piece ends.  A blank stands for the mark, as no
    word holds one.  ``bytes_`` has the ids of the 256 byte pieces, which spell
    what no other piece holds."""

    trie: dict[str, tuple[int, float]]
    bytes_: tuple[int, ...]

    @classmethod
    def of(cls, pieces: dict[str, tuple[int, float]], bytes_: tuple[int, ...]) -> PieceModel:
        trie = {p[:n]: (-1, -math.inf) for p in pieces for n in range(1, len(p))}
        return cls({p.replace(MARK, " "): x for p, x in (trie | pieces).items()}, bytes_)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file.

        A model of merges (BPE) has no probabilities; its scores are ranks.
        They are read as the ranks of Zipf's law, by which the piece of rank r
        has a probability in proportion to 1 / (r + 1).  The pieces of a word can
        then differ from those that merging gives; they spell the same text."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        bytes_ = tuple(i for i in ids if model.is_byte(i))
        if len(bytes_) != 256:
            raise ValueError(f"{path} has no byte pieces, so not every text could be decoded again")
        plain = {model.id_to_piece(i): (i, model.get_score(i)) for i in ids
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        plain = {p: x for p, x in plain.items() if MARK not in p[1:]}
        if MARK not in plain:
            raise ValueError(f"{path} has no piece for a blank")
        if all(s == int(s) for _, s in plain.values()):
            total = math.log(sum(1 / (r + 1) for r in range(len(plain))))
            plain = {p: (i, -math.log(1 - s) - total) for p, (i, s) in plain.items()}
        return cls.of(plain, bytes_)

    def segment(self, words: list[str]) -> Iterator[tuple[int, ...]]:
        """The most probable pieces of each of the sorted ``words``, which
        start with a blank each."""
        get, none = self.trie.get, (-1, -math.inf)
        rare = min(s for i, s in self.trie.values() if i >= 0) - 10
        # for each place of the word: the best score up to it, the last piece's
        # start and ids, and where pieces start that may go on beyond it
        last, total, back, open_ = "", [0.0], [(0, ())], [[]]
        for word in words:
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            del total[shared + 1:], back[shared + 1:], open_[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                best, step, going = -math.inf, None, []
                for start in (*open_[-1], end - 1):
                    found = get(word[start:end])
                    if found:
                        going.append(start)
                        if total[start] + found[1] > best:
                            best, step = total[start] + found[1], (start, found[:1])
                if get(word[end - 1], none)[0] < 0:
                    spelt = tuple(self.bytes_[b] for b in word[end - 1].encode())
                    if total[end - 1] + rare * len(spelt) > best:
                        best, step = total[end - 1] + rare * len(spelt), (end - 1, spelt)
                total.append(best)
                back.append(step)
                open_.append(going)
            last, end, out = word, len(word), []
            while end:
                end, ids = back[end]
                out.append(ids)
            out.reverse()
            yield tuple(chain.from_iterable(out))


class _Encoder(dict):
    """Pieces of the words seen last, found for a block of texts at once."""

    def __init__(self, model: PieceModel):
        self.model = model

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        words = [x.split(" ") if x else [] for x in texts]
        if len(self) > REMEMBERED:
            self.clear()
        new = sorted({" " + w for w in set(chain.from_iterable(words)) - self.keys()})
        self.update(zip((w[1:] for w in new), self.model.segment(new)))
        return [np.fromiter(chain.from_iterable(map(self.__getitem__, w)), np.int32) for w in words]


def encode(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) of every row: the piece ids of its whole text.

    An empty text has no pieces, a null text null ones.  Null and repeated ids
    are kept; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(model)
        for batch in batches:
            for part in _parts(batch, 1):
                texts = part.column(1).to_pylist()
                found = encoder.encode([x or "" for x in texts])
                yield _lists(part.column(0), found, [x is None for x in texts])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, ids array<int>")


def _parts(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch of about BLOCK bytes; one long row is whole."""
    start = 0
    while start < batch.num_rows:
        size = max(1, int((batch.num_rows - start) * BLOCK / max(batch.slice(start).column(column).nbytes, 1)))
        yield batch.slice(start, size)
        start += size


def _lists(ids: pa.Array, found: list[np.ndarray], missing: list[bool]) -> pa.RecordBatch:
    ends = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
    values = pa.array(np.concatenate([*found, np.zeros(0, np.int32)]))
    lists = pa.ListArray.from_arrays(pa.array(ends), values, mask=pa.array(missing))
    return pa.RecordBatch.from_arrays([ids, lists], ["id", "ids"])


def decode(encoded: DataFrame, model: PieceModel, id_col: str = "id", ids_col: str = "ids") -> DataFrame:
    """(id, ids, text) of every row of piece ids: exactly the text encoded.

    Null ids give a null text.  Ids that are not in the model fail."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelt = {i: p.encode() for p, (i, _) in model.trie.items() if i >= 0}
        spelt |= {i: bytes([b]) for b, i in enumerate(model.bytes_)}
        table = [spelt.get(i) for i in range(max(spelt) + 1)]
        for batch in batches:
            for part in _parts(batch, 1):
                ids, lists = part.column(0), part.column(1)
                texts = [None if x is None else b"".join(map(table.__getitem__, x.to_numpy().tolist()))[1:].decode() for x in (v.values if v.is_valid else None for v in lists)]
                yield pa.RecordBatch.from_arrays([ids, lists, pa.array(texts, pa.string())], ["id", "ids", "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids")).mapInArrow(run, f"id {kind}, ids array<int>, text string")
