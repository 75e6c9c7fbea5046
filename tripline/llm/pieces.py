"""Encode texts as SentencePiece ids with varied segmentations, and decode them without loss."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.llm.arrow import with_text_columns
from tripline.llm.hashing import mix

BLANK = "▁"  # stands for a blank inside pieces
# Leading blanks go with the word after them; no piece reaches over the end of such a part.
PART = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
# Parts whose ids without dropout a worker remembers.
REMEMBERED_PARTS = 600_000
# Longer parts keep their merges in a heap; shorter ones are merged side by side, so many at once.
SHORT_PART, AT_ONCE = 64, 1 << 15
NEVER = np.iinfo(np.int32).max

_coders: dict[tuple, PieceCoder] = {}


def text_key(text: str, seed: int, copy: int) -> int:
    """A 64-bit key that depends on the whole text, the seed and the number of the copy."""
    digest = hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8, key=f"{seed} {copy}".encode())
    return int.from_bytes(digest.digest(), "little")


def from_pieces(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Stretches of ``values`` one after the other."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


class PieceCoder:
    """Byte-pair merges of a SentencePiece model, each of which is left out with the chance ``dropout``.

    In each part of a text, the merges that its neighbouring pieces allow come up
    one after the other, best score first. Which of them are left out is drawn
    from a hash of the text's key, the part's place in it and the number of the draw: a word
    that occurs again has draws of its own, and the same text and key always give the same ids.
    Dropout 0 gives the model's own segmentation. Every segmentation decodes to the text.
    """

    def __init__(self, model: str, dropout: float):
        from sentencepiece import SentencePieceProcessor

        self.processor = processor = SentencePieceProcessor(model_file=model)
        self.dropout = dropout
        n = processor.vocab_size()
        pieces = [processor.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))]
        ids = {pieces[i]: i for i in plain}
        self.bytes = {int(pieces[i][1:-1], 16): i for i in range(n) if processor.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the model needs a piece for each byte, or characters it doesn't know would be lost")
        self.surface = [pieces[i].replace(BLANK, " ").encode() for i in range(n)]
        for byte, i in self.bytes.items():
            self.surface[i] = bytes([byte])
        self.lengths = [1 if processor.is_byte(i) else len(x) for i, x in enumerate(pieces)]
        self.unknown = n  # stands for characters without a piece that take several bytes
        self.of_character = np.full(0x110000, self.unknown, np.int32)
        self.of_character[:128] = [self.bytes[b] for b in range(128)]
        for i in plain:
            if len(pieces[i]) == 1:
                self.of_character[ord(pieces[i])] = i
        # merged pieces by falling score; a pair of neighbours, as one number, leads to the place of its piece there
        self.by_rank = np.array(sorted(plain, key=lambda i: (-processor.get_score(i), i)), np.int32)
        ranks = {}
        for rank, i in enumerate(self.by_rank.tolist()):
            for cut in range(1, len(pieces[i])):
                left, right = ids.get(pieces[i][:cut]), ids.get(pieces[i][cut:])
                if left is not None and right is not None:
                    ranks[left << 32 | right] = rank
        self.pairs = np.array(sorted(ranks), np.int64)
        self.pair_ranks = np.array([ranks[x] for x in self.pairs.tolist()], np.int32)
        self.forget()

    def forget(self) -> None:
        """Start without any known part. The empty one stands for the sign for blanks, which is itself written in bytes."""
        sign = np.array([self.bytes[b] for b in BLANK.encode()], np.int32)
        self.number = {"": 0}
        self.ids, self.id_counts = sign, np.array([len(sign)])
        self.characters, self.character_counts = np.empty(0, np.int32), np.array([0])
        self.merges, self.alone = np.array([0]), np.array([False])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of two neighbours, NEVER if there is none."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], NEVER)

    def gap(self, key: np.ndarray, draw: np.ndarray | int) -> np.ndarray:
        """How many merges are made before the next one is left out."""
        if not self.dropout:
            return np.full(len(key), NEVER, np.int64)
        uniform = ((mix(key + np.uint64(0x9E3779B97F4A7C15) * np.asarray(draw, np.uint64)) >> np.uint64(12)) + 0.5) * 2.0**-52
        with np.errstate(divide="ignore"):
            return np.minimum(np.log(uniform) / np.log1p(-self.dropout), NEVER).astype(np.int64)

    def merge_alone(self, part: str, key: int | None) -> list[int]:
        """Ids of one part of any length and characters; nothing is left out without a key."""
        keys, draw = np.array([key or 0], np.uint64), 0
        ids = self.of_character[[ord(c) for c in part]].tolist()
        left = NEVER if key is None else int(self.gap(keys, draw)[0])
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self.rank(np.array(ids[:-1], np.int32), np.array(ids[1:], np.int32)).tolist()
        # an entry is the merge's rank and the places of its two pieces
        agenda = [(rank, i, i + 1, ids[i], ids[i + 1]) for i, rank in enumerate(ranks) if rank != NEVER]
        heapq.heapify(agenda)

        def propose(i: int, j: int) -> None:
            pair = ids[i] << 32 | ids[j]
            at = int(np.searchsorted(self.pairs, pair))
            if at < len(self.pairs) and self.pairs[at] == pair:
                heapq.heappush(agenda, (int(self.pair_ranks[at]), i, j, ids[i], ids[j]))

        while agenda:
            rank, i, j, a, b = heapq.heappop(agenda)
            if ids[i] != a or ids[j] != b:
                continue  # one of both has gone into another piece since
            if not left:
                draw += 1
                left = int(self.gap(keys, draw)[0])
                continue
            left -= 1
            ids[i], ids[j], after[i] = int(self.by_rank[rank]), -1, after[j]
            if after[i] < n:
                before[after[i]] = i
                propose(i, after[i])
            if before[i] >= 0:
                propose(before[i], i)
        out, at = [], 0
        for i in ids:
            if i >= 0:  # pieces are as long as their text, so unknown characters are found by counting
                out += [self.bytes[b] for b in part[at].encode("utf-8", "replace")] if i == self.unknown else [i]
                at += 1 if i == self.unknown else self.lengths[i]
        return out

    def merge_together(self, numbers: np.ndarray, keys: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many short parts, one after the other, and how many each has; ``left`` merges are made before the first is left out."""
        lengths = self.character_counts[numbers]
        width = int(lengths.max()) + 1
        rows = np.arange(len(numbers))
        inside = np.arange(width) < lengths[:, None]
        ids = np.full(inside.shape, -1, np.int32)
        starts = np.cumsum(self.character_counts)[numbers] - lengths
        ids[inside] = from_pieces(self.characters, starts, lengths)
        ranks = np.full(inside.shape, NEVER, np.int32)
        pairs = inside[:, 1:]
        ranks[:, :-1][pairs] = self.rank(ids[:, :-1][pairs], ids[:, 1:][pairs])
        after = np.tile(np.arange(1, width + 1, dtype=np.int16), (len(rows), 1))
        before = np.tile(np.arange(-1, width - 1, dtype=np.int16), (len(rows), 1))
        draws = np.zeros(len(rows), np.int64)
        left = left.copy()
        while len(rows):
            place = ranks[rows].argmin(axis=1)
            rank = ranks[rows, place]
            rows, place, rank = rows[rank != NEVER], place[rank != NEVER], rank[rank != NEVER]
            out = left[rows] == 0
            skipped, made, i = rows[out], rows[~out], place[~out]
            ranks[skipped, place[out]] = NEVER
            draws[skipped] += 1
            left[skipped] = self.gap(keys[skipped], draws[skipped])
            left[made] -= 1
            j = after[made, i]
            k = after[made, j]
            ids[made, i], ids[made, j] = self.by_rank[rank[~out]], -1
            ranks[made, j], after[made, i], before[made, k] = NEVER, k, i
            ranks[made, i] = self.rank(ids[made, i], ids[made, k])  # behind the last piece stands -1, which merges with nothing
            h = before[made, i]
            some = h >= 0
            made, h, i = made[some], h[some], i[some]
            ranks[made, h] = self.rank(ids[made, h], ids[made, i])
        return ids[ids >= 0], (ids >= 0).sum(axis=1)

    def learn(self, parts: Iterable[str]) -> None:
        """Find the ids without dropout of parts that aren't known yet.

        The SentencePiece library does so for words of known characters. A
        merge makes one piece of two, so their number follows from the number of pieces.
        """
        if len(self.number) > REMEMBERED_PARTS:
            self.forget()
        new = list(set(parts).difference(self.number))
        if not new:
            return
        counts = np.array([len(x) for x in new])
        points = np.frombuffer("".join(new).encode("utf-32-le", "surrogatepass"), np.uint32)
        characters = self.of_character[points]
        strange = np.logical_or.reduceat(characters == self.unknown, np.cumsum(counts) - counts)
        words = [i for i, x in enumerate(new) if x[0] == BLANK and x[1:2] not in ("", BLANK) and not strange[i]]
        found = dict(zip(words, self.processor.encode([new[i][1:] for i in words], num_threads=1))) if words else {}
        if b"".join([self.surface[i] for ids in found.values() for i in ids]) != "".join([new[i] for i in found]).replace(BLANK, " ").encode():
            found = {}  # the model changes some characters first
        ids = [found[i] if i in found else self.merge_alone(x, None) for i, x in enumerate(new)]
        id_counts = np.array([len(x) for x in ids])
        self.number |= {x: i for i, x in enumerate(new, len(self.number))}
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), np.int32, id_counts.sum()))
        self.characters = np.append(self.characters, characters)
        self.id_counts = np.append(self.id_counts, id_counts)
        self.character_counts = np.append(self.character_counts, counts)
        self.merges = np.append(self.merges, np.where(strange, counts, counts - id_counts))
        self.alone = np.append(self.alone, strange | (counts > SHORT_PART))

    def encode(self, texts: list[str], keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and how many each has; what is left out is drawn from each text's key."""
        split = []
        for text in texts:
            first, *others = (" " * bool(text) + text).split(BLANK)
            parts = PART.findall(first.replace(" ", BLANK))
            for stretch in others:
                parts += ["", *PART.findall(stretch.replace(" ", BLANK))]
            split.append(parts)
        every = list(chain.from_iterable(split))
        self.learn(every)
        sizes = np.array([len(x) for x in split], np.int64)
        numbers = np.fromiter(map(self.number.__getitem__, every), np.int64, len(every))
        place = np.arange(len(every)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        seeds = mix(np.repeat(np.array(keys, np.uint64), sizes) ^ mix(place))
        left = self.gap(seeds, 0)
        counts = self.id_counts[numbers]
        changed = np.flatnonzero(self.merges[numbers] > left)
        together, alone = changed[~self.alone[numbers[changed]]], changed[self.alone[numbers[changed]]]
        together = together[np.argsort(self.character_counts[numbers[together]], kind="stable")]
        values, starts = [self.ids], (np.cumsum(self.id_counts) - self.id_counts)[numbers]
        end = len(self.ids)
        for at in range(0, len(together), AT_ONCE):
            some = together[at : at + AT_ONCE]
            ids, counts[some] = self.merge_together(numbers[some], seeds[some], left[some])
            starts[some] = end + np.cumsum(counts[some]) - counts[some]
            values.append(ids)
            end += len(ids)
        for i in alone.tolist():
            ids = self.merge_alone(every[i], int(seeds[i]))
            starts[i], counts[i] = end, len(ids)
            values.append(np.array(ids, np.int32))
            end += len(ids)
        ends = np.cumsum(np.append(0, counts))[np.cumsum(sizes)]
        return from_pieces(np.concatenate(values), starts, counts), np.diff(ends, prepend=0)

    def decode(self, ids: list[int]) -> str:
        """The text, without the blank that encoding puts before it."""
        return b"".join([self.surface[i] for i in ids])[1:].decode("utf-8", "replace")


def with_pieces(
    docs: DataFrame,
    model: str,
    dropout: float = 0.1,
    seed: int = 0,
    text: str = "text",
    keep: list[str] | None = None,
    vary_copies: bool = False,
) -> DataFrame:
    """Add ``ids`` (the text's pieces) and ``lossless`` (they decode to the very text) to the columns ``keep``.

    Each text has a segmentation of its own, which depends on the whole text and
    on ``seed``; another seed gives another one. Equal texts are segmented alike. With ``vary_copies``, those that
    follow each other, or that different tasks read, are not; the result then depends on how the table is
    stored. Null and empty texts have no ids. Columns named ids or lossless are replaced.
    """

    def start():
        if (model, dropout) not in _coders:
            _coders[model, dropout] = PieceCoder(model, dropout)
        coder = _coders[model, dropout]
        last, copy = None, 0

        def work(texts: list[str], parts: list[int] | None = None) -> list:
            nonlocal last, copy
            keys = []
            for i, one in enumerate(texts):
                if parts:
                    last, copy = one, copy + 1 if one == last else parts[i] << 32
                keys.append(text_key(one, seed, copy))
            ids, counts = coder.encode(texts, keys)
            bounds = np.append(0, np.cumsum(counts)).astype(np.int32)
            each = ids.tolist()
            lossless = [coder.decode(each[a:b]) == x for a, b, x in zip(bounds.tolist(), bounds[1:].tolist(), texts)]
            return [pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids)), lossless]

        return work

    added = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("lossless", T.BooleanType())])
    keep = keep or docs.columns
    if vary_copies:
        docs = docs.withColumn("_part", F.spark_partition_id())
    return with_text_columns(docs, text, added, start, keep, ["_part"] if vary_copies else [])


def decoded(docs: DataFrame, model: str, ids: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """Add ``text`` decoded from the array column ``ids`` to the columns ``keep`` (all by default); null ids give an empty text."""
    kept = [c for c in keep or docs.columns if c != "text"]

    def run(batches):
        coder = PieceCoder(model, 0.0)
        for batch in batches:
            texts = [coder.decode(x or []) for x in batch.column("_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(texts, pa.string())], names=[*kept, "text"])

    schema = T.StructType([*[docs.schema[c] for c in kept], T.StructField("text", T.StringType())])
    return docs.select(*kept, F.col(ids).alias("_ids")).mapInArrow(run, schema)
