"""Pack documents into training windows, in order, with cuts where they do least harm."""

from __future__ import annotations

import base64
import zlib
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.arrow import text_parts

# How byte-pair vocabularies of this kind split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# Padding that is accepted, in tokens, to spare a document a cut after a sentence, and to spare a sentence one.
DOCUMENT_CUT, SENTENCE_CUT = 2, 8
# Tokens between the places where a long sentence may be cut.
SENTENCE_STEP = 16
# Tokens for which windows are chosen together.
BLOCK_TOKENS = 1 << 20

_vocabularies: dict[str, Vocabulary] = {}


class Vocabulary:
    """A byte-pair vocabulary: a file with a piece in base64 and its id on each line."""

    def __init__(self, ranks: str):
        from tiktoken import Encoding

        with open(ranks, "rb") as lines:
            pieces = {base64.b64decode(piece): int(i) for piece, i in map(bytes.split, lines)}
        size = max(pieces.values()) + 2  # the sign for the end of a text has the next id
        self.encoding = Encoding("ranks", pat_str=SPLIT, mergeable_ranks=pieces, special_tokens={END_OF_TEXT: size - 1})
        self.stops, self.breaks, self.blank = np.zeros((3, size), bool)
        for piece, i in pieces.items():
            self.stops[i] = piece.rstrip(b"\"')")[-1:] in (b".", b"!", b"?")
            self.breaks[i] = piece.endswith(b"\n")
            self.blank[i] = piece[:1].isspace()

    def encode(self, text: str) -> np.ndarray:
        if END_OF_TEXT in text:
            return np.array(self.encoding.encode(text, allowed_special="all"), np.uint32)
        return np.array(self.encoding.encode_ordinary(text), np.uint32)

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Places between two ids where a sentence or line ends."""
        before, after = ids[:-1], ids[1:]
        return np.flatnonzero(self.stops[before] & self.blank[after] | self.breaks[before]) + 1


def padding(length: int, window: int) -> int:
    """What a sequence is filled up with: a power of two stays as it is, any other length grows to the window."""
    return 0 if length & (length - 1) == 0 else window - length


def best_cuts(places: np.ndarray, penalties: np.ndarray, window: int, ends_here: bool = True) -> list[int]:
    """Cuts, out of ``places`` (ascending, from 0), that make padding and penalties least; no two are further apart than ``window``.

    The cost of the best cuts up to a place is that of the best ones up to an
    earlier place, plus padding and penalty. As padding grows with the earlier
    place's distance from the window's start, a queue of places with rising cost always has the best one in
    front. Powers of two, which need no padding, are looked up apart. The last cut is the last place or, without
    ``ends_here``, the cheapest one in the last window.
    """
    index = np.full(int(places[-1]) + 1, -1)
    index[places] = np.arange(len(places))
    powers = [1 << k for k in range(window.bit_length()) if 1 << k <= window]
    unpadded = [(j, index[places[j] - p]) for p in powers for j in [np.flatnonzero(places >= p)]]
    later = np.concatenate([j[i >= 0] for j, i in unpadded])
    sooner = np.concatenate([i[i >= 0] for _, i in unpadded])
    order = np.argsort(later, kind="stable")
    later, sooner = [*later[order].tolist(), len(places)], sooner[order].tolist()
    at, penalty = places.tolist(), penalties.tolist()
    cost, come_from, rising, pair = [0], [0], deque([(0, 0)]), 0
    for j in range(1, len(at)):
        here = at[j]
        while at[rising[0][1]] < here - window:
            rising.popleft()
        least, source = rising[0]
        least += window - here
        while later[pair] == j:
            if cost[sooner[pair]] < least:
                least, source = cost[sooner[pair]], sooner[pair]
            pair += 1
        least += penalty[j]
        cost.append(least)
        come_from.append(source)
        least += here
        while rising and rising[-1][0] >= least:
            rising.pop()
        rising.append((least, j))
    j = len(at) - 1
    if not ends_here:
        first = int(np.searchsorted(places, places[-1] - window, side="right"))
        j = min(range(max(first, 1), len(at)), key=cost.__getitem__)
    cuts = []
    while j:
        cuts.append(at[j])
        j = come_from[j]
    return [0, *cuts[::-1]]


class Packer:
    """Documents of one task on their way into sequences."""

    def __init__(self, vocabulary: Vocabulary, end_id: int, window: int, part: int):
        self.vocabulary, self.end_id, self.window = vocabulary, end_id, window
        self.next_sequence = part << 33
        self.documents: list[tuple] = []  # doc_id, ids not yet packed, ids packed before
        self.waiting = 0

    def add(self, doc_id: int | None, text: str) -> None:
        self.documents.append((doc_id, np.append(self.vocabulary.encode(text), np.uint32(self.end_id)), 0))
        self.waiting += len(self.documents[-1][1])

    def places(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where sequences may be cut, and what that costs beside padding."""
        penalty = np.full(self.waiting + 1, -1)
        at = 0
        for (_, ids, _), length in zip(self.documents, lengths.tolist()):
            ends = np.concatenate([[0], self.vocabulary.sentence_ends(ids[:-1]), [length]])
            for k in np.flatnonzero(np.diff(ends) > SENTENCE_STEP):
                penalty[at + ends[k] : at + ends[k + 1] : SENTENCE_STEP] = DOCUMENT_CUT + SENTENCE_CUT
            penalty[at + ends] = DOCUMENT_CUT
            at += length
        penalty[np.cumsum(lengths)] = penalty[0] = 0
        found = np.flatnonzero(penalty >= 0)
        return found, penalty[found]

    def pieces(self, ends_here: bool, with_ids: bool) -> pa.RecordBatch:
        """Fill sequences; what is left of the last documents waits for more unless the table ``ends_here``."""
        lengths = np.array([len(ids) for _, ids, _ in self.documents])
        cuts = np.array(best_cuts(*self.places(lengths), self.window, ends_here))
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        starts = np.union1d(bounds[bounds < cuts[-1]], cuts[:-1])
        size = np.diff(starts, append=cuts[-1])
        document, sequence = (np.searchsorted(x, starts, side="right") - 1 for x in (bounds, cuts))
        ids = np.concatenate([ids for _, ids, _ in self.documents]).astype("<u4")
        packed = np.array([before for *_, before in self.documents])
        columns = {
            "doc_id": pa.array([self.documents[d][0] for d in document.tolist()], pa.int64()),
            "start": pa.array(starts - bounds[document] + packed[document]),
            "length": pa.array(size),
            "ids_crc32": pa.array([zlib.crc32(ids[a : a + n]) for a, n in zip(starts.tolist(), size.tolist())], pa.int64()),
            "doc_tokens": pa.array(lengths[document] + packed[document]),
            "sequence_id": pa.array(sequence + self.next_sequence),
            "offset": pa.array(starts - cuts[sequence]),
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(starts, cuts[-1]).astype(np.int32)), pa.array(ids[: cuts[-1]].astype(np.int32)))
        self.next_sequence += len(cuts) - 1
        left = np.flatnonzero(bounds[1:] > cuts[-1])
        skip = np.maximum(cuts[-1] - bounds[:-1], 0)
        self.documents = [(self.documents[i][0], self.documents[i][1][skip[i] :], int(packed[i] + skip[i])) for i in left]
        self.waiting -= int(cuts[-1])
        return pa.RecordBatch.from_pydict(columns)


def packed(docs: DataFrame, ranks: str, end_id: int = 0, window: int = 1024, with_ids: bool = True, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts, each closed by ``end_id``, and fill them into sequences of at most ``window`` tokens.

    One row per piece, which is what a sequence has of a document: doc_id, start
    (the document's tokens before it), length, ids_crc32 (of the ids as little-endian 32-bit
    numbers), doc_tokens (all of the document), sequence_id, offset (tokens before it in the sequence)
    and, if asked for, ids. A null text is empty and has its end sign only; ids may be null or repeated.

    Documents keep the order in which Spark reads them. Sequences end with a document,
    else with a sentence, and rarely inside a long one: of all ways to cut, the one with the least
    padding and penalties is taken (``best_cuts``). Each task packs what it reads, so
    no text is moved, and only the last sequence of a task may be short. About BLOCK_TOKENS tokens are held at once.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if ranks not in _vocabularies:
            _vocabularies[ranks] = Vocabulary(ranks)
        packer = None
        for batch in batches:
            for rows, texts in text_parts(batch, "_text"):
                packer = packer or Packer(_vocabularies[ranks], end_id, window, rows.column("_part")[0].as_py())
                for i, one in zip(rows.column("_id").to_pylist(), texts):
                    packer.add(i, one)
                    if packer.waiting >= BLOCK_TOKENS:
                        yield packer.pieces(False, with_ids)
        if packer and packer.documents:
            yield packer.pieces(True, with_ids)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids array<int>" * with_ids
    rows = docs.select(F.col(doc_id).cast("long").alias("_id"), F.col(text).alias("_text"), F.spark_partition_id().alias("_part"))
    return rows.mapInArrow(run, schema)
