"""SentencePiece encoding and decoding: the likeliest split of a text into vocabulary pieces.

The vocabulary is a double-array trie over bytes. Texts are first cut wherever no piece could
span the cut, which leaves mostly single words; each distinct one is encoded once per block. The
Viterbi search runs over all of them together, one array operation for a position and a length.

A space is written as the marker at the start of a piece, and one is put before every text.
Bytes outside the vocabulary become byte pieces, and so does a marker character that the text
itself holds, so decoding always returns the text that was encoded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .blocks import segment_hashes, text_blocks, within

MARKER = "▁"
# A byte piece costs this much more than the least likely piece.
BYTE_PENALTY = 10.0


class Pieces(NamedTuple):
    """A vocabulary: its trie, and each piece's score and bytes. ``joins[a, b]``: some piece holds byte b after a."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    byte_score: float
    joins: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model file.

    A merge vocabulary has ranks instead of log probabilities. They become scores by Zipf's law,
    minus the logarithm of the rank, so that few frequent pieces still beat many.
    """
    # Only reading a model needs the package, so it is imported here.
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    usable = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in usable}
    if all(score == int(score) for score in scores.values()):
        scores = {i: -float(np.log(1 - score)) - 1 for i, score in scores.items()}
    byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
    return make_pieces({i: (model.id_to_piece(i), scores[i]) for i in usable}, byte_ids)


def make_pieces(pieces: dict[int, tuple[str, float]], byte_ids: dict[int, int]) -> Pieces:
    """Build the trie from {id: (piece, log score)} and the ids of the 256 byte pieces."""
    texts = {i: piece.replace(MARKER, " ").encode() for i, (piece, _) in pieces.items()}
    size = max([*pieces, *byte_ids.values()]) + 1
    scores, joins = np.zeros(size), np.zeros((256, 256), bool)
    for i, (_, score) in pieces.items():
        scores[i] = score
        joins[list(texts[i][:-1]), list(texts[i][1:])] = True
    base, check, piece = _double_array(texts)
    whole = [texts.get(i, b"") for i in range(size)]
    for byte, i in byte_ids.items():
        whole[i] = bytes([byte])
    bounds = np.append(0, np.cumsum([len(x) for x in whole]))
    byte_score = min(score for _, score in pieces.values()) - BYTE_PENALTY
    ordered = np.array([byte_ids[b] for b in range(256)])
    return Pieces(base, check, piece, scores, ordered, byte_score, joins, np.frombuffer(b"".join(whole), np.uint8), bounds)


def _double_array(texts: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place each trie node's children at base + byte, in slots that no other node uses."""
    trie: dict = {}
    for i, text in texts.items():
        node = trie
        for byte in text:
            node = node.setdefault(byte, {})
        node[-1] = i
    slots = 1 << 20
    base, check, piece = np.zeros(slots, np.int32), np.full(slots, -1, np.int32), np.full(slots, -1, np.int32)
    free = np.ones(slots, bool)
    free[:256] = False
    todo, low = [(0, trie)], 256
    while todo:
        slot, node = todo.pop()
        piece[slot] = node.pop(-1, -1)
        if not node:
            continue
        children = np.array(sorted(node))
        while not free[low]:
            low += 1
        start = low - children[0]
        while True:
            if start + 256 + 4096 > len(free):
                grown = len(free)
                base, check, piece = (np.concatenate([x, np.full(grown, fill, np.int32)]) for x, fill in ((base, 0), (check, -1), (piece, -1)))
                free = np.concatenate([free, np.ones(grown, bool)])
            window = np.arange(start, start + 4096)
            fits = np.logical_and.reduce([free[window + c] for c in children])
            if fits.any():
                start = int(window[fits.argmax()])
                break
            start += 4096
        base[slot] = start
        free[start + children] = False
        check[start + children] = slot
        todo += [(start + byte, child) for byte, child in node.items()]
    last = int(np.flatnonzero(~free)[-1]) + 257
    return base[:last], check[:last], piece[:last]


class Known:
    """Splits of segments met before, by the segments' hashes; it takes no more once it holds ``most``."""

    def __init__(self, most: int = 400_000) -> None:
        self.most = most
        self.hashes = np.zeros(0, np.uint64)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def splits(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(piece ids, where each segment's begin, how many it has) for segments with distinct sorted hashes."""
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        found, counts = best_splits(data, starts[new], ends[new], pieces)
        begin, count = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        begin[~new], count[~new] = self.starts[at[~new]], self.counts[at[~new]]
        begin[new], count[new] = np.cumsum(counts) - counts + len(self.ids), counts
        ids = np.concatenate([self.ids, found])
        if len(self.hashes) + len(counts) <= self.most:
            self.ids = ids
            self.hashes, self.starts, self.counts = (
                np.insert(old, at[new], more[new]) for old, more in ((self.hashes, hashes), (self.starts, begin), (self.counts, count))
            )
        return ids, begin, count


def encode(column: pa.Array, pieces: Pieces, known: Known | None = None) -> pa.ListArray:
    """Piece ids of every text of a column; null for a null, none for an empty text."""
    known = known or Known()
    marked = pc.binary_join_element_wise(pa.scalar(" "), column, pa.scalar(""))
    ids, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for block in text_blocks(pc.if_else(pc.equal(column, ""), "", marked)):
        cut = np.ones(len(block.data), bool)
        cut[1:] = ~pieces.joins[block.data[:-1], block.data[1:]]
        cut[block.bounds[:-1][block.bounds[:-1] < len(block.data)]] = True
        starts = np.flatnonzero(cut)
        hashes = segment_hashes(block.data, starts)
        distinct, first, kind = np.unique(hashes, return_index=True, return_inverse=True)
        ends = np.append(starts[1:], len(block.data))
        found, begin, count = known.splits(distinct, block.data, starts[first], ends[first], pieces)
        own = count[kind]
        ids.append(found[np.repeat(begin[kind] - np.cumsum(own) + own, own) + np.arange(own.sum())])
        until = np.append(0, np.cumsum(own))[np.searchsorted(starts, block.bounds)]
        counts.append(np.diff(until))
    bounds = np.append(0, np.cumsum(np.concatenate(counts))).astype(np.int32)
    valid = pa.array(column.is_null().to_numpy(zero_copy_only=False))
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids).astype(np.int32)), mask=valid)


def best_splits(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The split of each data[start:end] with the highest total score: (piece ids in order, number per segment)."""
    lengths = ends - starts
    segment, place = within(lengths)
    # One slot more than bytes for each segment: a score for having come to each position.
    slots = np.arange(len(segment)) + segment
    text = data[starts[segment] + place]
    best = np.full(len(segment) + len(starts), -np.inf)
    came_by, came_from = np.zeros(len(best), np.int32), np.zeros(len(best), np.int64)
    best[np.cumsum(lengths + 1) - lengths - 1] = 0.0

    node, at = np.zeros(len(text), np.int32), np.arange(len(text))
    step_at, step_length, step_piece = [at], [np.ones(len(at), np.int64)], [pieces.byte_ids[text]]
    length, left = 0, (lengths[segment] - place)
    while len(at):
        nexts = pieces.base[node] + text[at + length]
        on = pieces.check[nexts] == node
        at, node, length = at[on], nexts[on], length + 1
        hit = pieces.piece[node]
        full = hit >= 0
        step_at.append(at[full])
        step_length.append(np.full(int(full.sum()), length))
        step_piece.append(hit[full])
        more = left[at] > length
        at, node = at[more], node[more]
    steps = np.concatenate(step_at)
    spans, ids = np.concatenate(step_length), np.concatenate(step_piece)
    scores = np.concatenate([np.full(len(text), pieces.byte_score), pieces.scores[ids[len(text) :]]])
    # Steps of one length from one position lead to different slots, so each group is one
    # assignment. They were made by length; sorting short integers by position is a radix sort.
    position = place[steps]
    order = np.argsort(position.astype(np.uint16) if lengths.max(initial=0) < 1 << 16 else position, kind="stable")
    kind = position[order] * (1 << 20) + np.minimum(spans, (1 << 19) - 1)[order] * 2 + (order >= len(text))
    cuts = np.flatnonzero(np.diff(kind)) + 1
    source, target, ids, scores = slots[steps][order], (slots[steps] + spans)[order], ids[order], scores[order]
    for i, j in zip(np.append(0, cuts), np.append(cuts, len(order)), strict=True):
        value = best[source[i:j]] + scores[i:j]
        better = value > best[target[i:j]]
        to = target[i:j][better]
        best[to], came_by[to], came_from[to] = value[better], ids[i:j][better], source[i:j][better]

    here, used = np.cumsum(lengths + 1) - 1, np.zeros(len(best), bool)
    floor, chosen = here - lengths, np.zeros(len(best), np.int32)
    while len(here):
        origin = came_from[here]
        used[origin], chosen[origin] = True, came_by[here]
        more = origin > floor
        here, floor = origin[more], floor[more]
    return chosen[used], np.add.reduceat(used.astype(np.int64), np.cumsum(lengths + 1) - lengths - 1) if len(lengths) else lengths


def decode(tokens: pa.ListArray, pieces: Pieces) -> pa.StringArray:
    """The texts whose piece ids are given; null for a null. Bytes that form no valid UTF-8 raise an error."""
    counts = np.diff(tokens.offsets.to_numpy())
    ids = tokens.values.to_numpy()[tokens.offsets[0].as_py() : tokens.offsets[-1].as_py()]
    sizes = np.diff(pieces.bounds)[ids]
    bounds = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]
    data = np.empty(bounds[-1], np.uint8)
    for i in range(0, len(ids), 1 << 20):
        piece, place = within(sizes[i : i + (1 << 20)])
        start = sizes[:i].sum()
        data[start : start + len(piece)] = pieces.data[pieces.bounds[ids[i : i + (1 << 20)]][piece] + place]
    # Leave out the space that was put before each text.
    filled = np.diff(bounds) > 0
    data = np.delete(data, bounds[:-1][filled])
    bounds = bounds - np.append(0, np.cumsum(filled))
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return pc.if_else(tokens.is_null(), None, texts.cast(pa.string()))


def encoded(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """Piece ids of every document: doc_id, tokens, n_tokens and lossless (decoding them returns the text).

    A null text has null tokens, n_tokens 0 and lossless true; an empty one has no tokens. Columns
    other than doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(pieces))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known = Pieces(*shared.value), Known()
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                ids, texts = (x.slice(i, 1024) for x in batch.columns)
                tokens = encode(texts, own, known)
                same = pc.fill_null(pc.equal(decode(tokens, own), texts.cast(pa.string())), True)
                yield pa.RecordBatch.from_arrays(
                    [ids, tokens, pc.fill_null(pc.list_value_length(tokens), 0).cast(pa.int64()), same],
                    names=["doc_id", "tokens", "n_tokens", "lossless"],
                )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, tokens array<int>, n_tokens long, lossless boolean"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
