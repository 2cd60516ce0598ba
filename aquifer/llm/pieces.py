"""SentencePiece encoding and decoding of whole documents.

A text is a row of marked words: white space, written as a mark, and the word it
precedes. No piece reaches over such a border, so a text's ids are those of its
words, and each distinct word is segmented once. Distinct words are sorted, which
lays them out as the depth-first walk of their trie: a word keeps the forward
states of the prefix it shares with the word before it and adds only the rest.

The forward state of a prefix is its last piece. In a unigram model that is the
piece with the best total score (Viterbi). In a BPE model it is the one piece
that merging leaves standing after the state it follows, which gives the same ids
as merging the word pair by pair.
"""

from __future__ import annotations

import math
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifer.llm.texts import WHITE_SPACE, kept_in_worker, map_slices, utf8
from aquifer.llm.units import PartEncoder, ranges
from aquifer.session import table_path

MARK = "\u2581"
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _USER, _BYTE = 1, 2, 4, 6
#: Pairs of pieces, and pieces, whose merging a worker remembers.
_REMEMBERED = 1 << 17
_DECODED = "doc_id long, piece_ids array<int>, text string"
_RUN = re.compile(f"({MARK}*)([^{MARK}]*)")


class PieceModel:
    """Pieces of a SentencePiece model file, and the segmentation of sorted words."""

    def __init__(self, content: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto.FromString(content)
        if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that leave the text as it is are supported")
        self.bpe = model.trainer_spec.model_type == _BPE
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (_NORMAL, _USER)}
        self.scores = {p.piece: p.score for p in model.pieces if p.type in (_NORMAL, _USER)}
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("the model has pieces that span words")
        self.bytes = {int(p.piece[3:-1], 16): i for i, p in enumerate(model.pieces) if p.type == _BYTE}
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == _UNKNOWN)
        self.lowest = min(self.scores.values()) - 10
        self.longest = max(map(len, self.ids))
        self.backwards: dict = {}
        for piece in self.ids:
            node = self.backwards
            for character in reversed(piece):
                node = node.setdefault(character, {})
            node[""] = piece
        self.joins = lru_cache(_REMEMBERED)(self._joins)
        self.edges = lru_cache(_REMEMBERED)(self._edges)
        content_of = {**{i: p.replace(MARK, " ").encode() for p, i in self.ids.items()},
                      **{i: bytes([b]) for b, i in self.bytes.items()}, self.unknown: " \u2047 ".encode()}
        self.contents = [content_of.get(i, b"") for i in range(len(model.pieces))]

    def encode(self, parts: list[str]) -> list[list[int]]:
        """Ids of each part: white space and the word after it."""
        marked = [part.replace(" ", MARK) for part in parts]
        plain = [MARK not in part[1:] for part in marked]
        runs = [[] if alone else [m.groups() for m in _RUN.finditer(part) if m.group()] for part, alone in zip(marked, plain)]
        words = {part for part, alone in zip(marked, plain) if alone}
        words.update((MARK if marks else "") + word for run in runs for marks, word in run if word)
        found = self._segment(sorted(words))
        return [
            found[part] if alone else [i for marks, word in run for i in self._run(marks, word, found)]
            for part, alone, run in zip(marked, plain, runs)
        ]

    def _run(self, marks: str, word: str, found: dict[str, list[int]]) -> list[int]:
        """Ids of a word and of the marks before it that the word doesn't take."""
        ids = found[(MARK if marks else "") + word] if word else []
        if marks and word:
            ids, marks = (ids[1:], marks) if ids[0] == self.ids.get(MARK) else (ids, marks[1:])
        return [self.ids[MARK * n] for n in self._blanks(len(marks))] + ids

    def _spelled(self, piece: str) -> list[int]:
        """Ids of a character that is no piece: its bytes, where the model has them."""
        return [self.bytes[b] for b in piece.encode()] if self.bytes else [self.unknown]

    def _blanks(self, count: int) -> list[int]:
        """Lengths of the pieces that ``count`` marks in a row are merged into, from the left."""
        sizes: list[int] = []
        for _ in range(count):
            sizes.append(1)
            while len(sizes) > 1 and MARK * min(sizes[-2] + sizes[-1], self.longest + 1) in self.ids:
                last = sizes.pop()
                sizes[-1] += last
        return sizes

    def _segment(self, words: list[str]) -> dict[str, list[int]]:
        """Ids of each word; ``words`` are sorted, so that neighbours share their prefixes."""
        found, before = {}, ""
        step = self._last_by_merges if self.bpe else self._last_by_score
        starts, scores = [0], [0.0]
        for word in words:
            shared = len(os.path.commonprefix((before, word)))
            del starts[shared + 1 :], scores[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                step(word, end, starts, scores)
            ids, end = [], len(word)
            while end:
                start = starts[end]
                known = self.ids.get(word[start:end])
                ids += self._spelled(word[start:end])[::-1] if known is None else (known,)
                end = start
            found[word] = ids[::-1]
            before = word
        return found

    def _last_by_score(self, word: str, end: int, starts: list[int], scores: list[float]) -> None:
        """Append the start of the last piece on the best path to ``end``, and that path's score."""
        best = scores[end - 1] + self.scores.get(word[end - 1], self.lowest), end - 1
        node, start = self.backwards, end
        while start and (node := node.get(word[start - 1])):
            start -= 1
            if "" in node:
                best = max(best, (scores[start] + self.scores[node[""]], start))
        scores.append(best[0])
        starts.append(best[1])

    def _last_by_merges(self, word: str, end: int, starts: list[int], scores: list[float]) -> None:
        """Append the start of the last piece that merging the prefix leaves; scores aren't needed."""
        node, start = self.backwards, end
        while start and (node := node.get(word[start - 1])):
            start -= 1
            if "" in node and self.joins(word[starts[start] : start], node[""]):
                starts.append(start)
                return
        starts.append(end - 1)

    def _joins(self, left: str, right: str) -> bool:
        """True when merging the characters of both pieces gives just these two again.

        That is so if no part at the end of ``left`` could merge with a part at
        the start of ``right`` while both stood alone.
        """
        ends, begins = self.edges(left, -1) if left else (), self.edges(right, 0)
        if begins is None or ends is None:
            return False
        for last, born, gone in ends:
            for first, begun, over in begins:
                score = self.scores.get(last + first)
                if score is not None:
                    at = max(-score, born, begun)
                    if at < gone and at <= over:
                        return False
        return True

    def _edges(self, piece: str, side: int) -> list[tuple[str, float, float]] | None:
        """Parts that stand at one side of a piece while it is merged, with the time each comes and goes.

        Times are negated scores, since better pairs merge first. None if merging never gives the piece.
        """
        parts = list(piece)
        found, now, born = [], -math.inf, -math.inf
        while len(parts) > 1:
            if (pair := self._best_pair(parts)) is None:
                return None
            score, k = pair
            now = max(now, score)
            if k == (len(parts) - 2 if side else 0):
                found.append((parts[side], born, now))
                born = now
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return [*found, (piece, born, math.inf)]

    def _best_pair(self, parts: list[str]) -> tuple[float, int] | None:
        """Negated score and place of the pair that merges next: the best, and the leftmost of equals."""
        known = ((self.scores.get(a + b), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
        return min(((-score, k) for score, k in known if score is not None), default=None)

@kept_in_worker
def _loaded(content: bytes) -> tuple[PieceModel, PartEncoder, np.ndarray, np.ndarray]:
    """This worker's model, its encoder, and the bytes that each id stands for."""
    model = PieceModel(content)
    sizes = np.array([len(c) for c in model.contents])
    return model, PartEncoder(model.encode), np.frombuffer(b"".join(model.contents), np.uint8), np.cumsum([0, *sizes])


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """Columns ``doc_id`` and ``piece_ids`` (array) of every whole text.

    ``model`` is the content of a SentencePiece model file. A null or empty text has no ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_slices(rows, lambda part: _encode(part, shared), "doc_id long, piece_ids array<int>")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Columns ``doc_id``, ``piece_ids`` and ``text``, the text that the ids stand for.

    The text equals the encoded one, but that the character U+2581 comes back as a space.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    rows = encoded.select("doc_id", "piece_ids")
    return rows.mapInArrow(
        lambda batches: (_decode(part, shared) for batch in batches for part in _parts(batch)),
        _DECODED,
    )


def _encode(part: pa.RecordBatch, shared: Broadcast) -> pa.RecordBatch:
    encoder = _loaded(shared.value)[1]
    texts = pc.fill_null(part.column("text"), "")
    # A text begins with a word like any other, so it gets the white space that the others have.
    marked = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    data, bounds = utf8(marked)
    white = WHITE_SPACE[data]
    opens = white.copy()
    opens[1:] &= ~white[:-1]
    opens[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    starts = np.flatnonzero(opens)
    ids, sizes = encoder.ids(data, starts, np.append(starts[1:], len(data))[: len(starts)])
    edges = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, bounds)]
    lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids))
    return pa.record_batch([part.column("doc_id"), lists], names=["doc_id", "piece_ids"])


def _parts(batch: pa.RecordBatch, rows: int = 500) -> list[pa.RecordBatch]:
    return [batch.slice(at, rows) for at in range(0, batch.num_rows, rows)]


def _decode(part: pa.RecordBatch, shared: Broadcast) -> pa.RecordBatch:
    _, _, contents, firsts = _loaded(shared.value)
    lists = pc.fill_null(part.column("piece_ids"), pa.scalar([], pa.list_(pa.int32())))
    ids = lists.flatten().to_numpy()
    sizes = firsts[ids + 1] - firsts[ids]
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    edges = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
    data = contents[ranges(firsts[ids], sizes)].tobytes()
    texts = [data[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(edges, edges[1:])]
    return pa.record_batch([part.column("doc_id"), lists, pa.array(texts, pa.string())], names=["doc_id", "piece_ids", "text"])


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every text of the table ``documents``, and the text decoded from them."""
    return pieces_of(spark.read.parquet(table_path(tables_dir, "documents")), tokenizer_dir)


def pieces_of(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode ``documents`` with the piece model in the folder of tokenizer files.

    The folder defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # One pass for both, so that a task needs one Python worker and one copy of the model.
    return map_slices(rows, lambda part: _decode(_encode(part, shared), shared), _DECODED)
