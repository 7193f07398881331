"""Byte-level BPE encoding and decoding with a scanned, regex-free pre-tokeniser.

Text is cut as this pattern would cut it, leftmost alternative first:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each character becomes a class, each class a function from scanner state to scanner state.  These
functions form a small closed set under composition, so a table composes any two of them, and since
composition is associative a long text is scanned as many columns at once.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from starforge.llm.common import read, text_batches

VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Character classes: letter, number, other sign, space or other white space with white space or nothing
# behind it, last space and last other white space before a visible character, apostrophe of a
# contraction with one letter ('s) and with two ('re).
LETTER, NUMBER, SIGN, GAP, LAST_SPACE, LAST_GAP, SHORT, LONG = range(8)

# Scanner states: what the character before left behind.  FRESH: whatever follows starts a new piece.
FRESH, IN_LETTERS, IN_NUMBER, IN_SIGNS, IN_GAP, GLUE, ONE_MORE, TWO_MORE = range(8)

CACHED_PIECES = 100_000
SHORT_PIECE = 64  # bytes up to which searching all pairs for the lowest rank beats a heap
NO_RANK = 1 << 31
COLUMN = 256  # characters that one column of a long text scans in sequence


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character of a class, and whether a piece starts at that character."""
    if kind == LETTER and state in (ONE_MORE, TWO_MORE):
        return (FRESH if state == ONE_MORE else ONE_MORE), False
    if kind in (SHORT, LONG) and state not in (IN_SIGNS, GLUE):
        return (ONE_MORE if kind == SHORT else TWO_MORE), True
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBER, GAP: IN_GAP, LAST_SPACE: GLUE, LAST_GAP: FRESH}.get(kind, IN_SIGNS)
    if kind in (LAST_SPACE, LAST_GAP):
        return run, True
    return run, not (state == run or state == GLUE and kind != GAP)


@functools.cache
def _scanner() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Function number of each class; the same for a text's first character, which forgets what came
    before; table composing two functions; state each function makes of FRESH; whether a piece
    starts, by state and class."""
    steps = [tuple(_step(s, k)[0] for s in range(8)) for k in range(8)]
    first = [(f[FRESH],) * 8 for f in steps]
    known = {f: i for i, f in enumerate(dict.fromkeys([tuple(range(8)), *steps, *first]))}
    todo = list(known)
    while todo:
        f = todo.pop()
        for g in steps:
            both = tuple(g[s] for s in f)
            if both not in known:
                known[both] = len(known)
                todo.append(both)
    every = list(known)
    composed = np.array([[known[tuple(g[s] for s in f)] for g in every] for f in every], np.uint8)
    starts = np.array([[_step(s, k)[1] for k in range(8)] for s in range(8)])
    numbers = [np.array([known[f] for f in fs], np.uint8) for fs in (steps, first)]
    return *numbers, composed, np.array([f[FRESH] for f in every], np.uint8), starts


@functools.cache
def _kinds() -> np.ndarray:
    """LETTER, NUMBER, SIGN or GAP for every code point, by the Unicode tables of the tiktoken library."""
    points = np.r_[0:0xD800, 0xE000:0x110000].astype(np.uint32)
    every = points.tobytes().decode("utf-32-le")
    kinds = np.full(0x110000, SIGN, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", GAP)):
        members = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)},
                                    special_tokens={}).encode_ordinary(every)
        kinds[np.frombuffer(bytes(members).decode().encode("utf-32-le"), np.uint32)] = kind
    return kinds


def piece_starts(texts: list[str]) -> np.ndarray:
    """Character offsets at which the pieces of the texts start, counted over all of them in a row."""
    text = "".join(texts)
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    n = len(points)
    if not n:
        return np.empty(0, np.int64)
    begins = np.cumsum([0, *map(len, texts)])
    begins = np.unique(begins[begins < n])
    kinds = _kinds()[points]
    last = (kinds[:-1] == GAP) & (kinds[1:] != GAP)
    last[begins[1:] - 1] = False  # white space at the end of a text has no visible character behind it
    last = np.flatnonzero(last)
    kinds[last] = np.where(points[last] == 0x20, LAST_SPACE, LAST_GAP)
    marks = np.flatnonzero(points == 0x27)
    ends = np.r_[begins[1:], n][np.searchsorted(begins, marks, "right") - 1]
    for at, end in zip(marks.tolist(), ends.tolist()):
        after = text[at + 1:min(at + 3, end)]
        if after[:1] in ("s", "t", "m", "d"):
            kinds[at] = SHORT
        elif after in ("re", "ve", "ll"):
            kinds[at] = LONG
    function_of, first_of, composed, from_fresh, starts = _scanner()
    rows = min(COLUMN, int(n ** 0.5) + 1)
    columns = -(-n // rows)
    steps = np.zeros(columns * rows, np.uint8)  # function 0 changes nothing
    steps[:n] = function_of[kinds]
    steps[begins] = first_of[kinds[begins]]
    steps = np.ascontiguousarray(steps.reshape(columns, rows).T)
    flat, size = composed.reshape(-1), np.uint16(len(composed))
    for row in range(1, rows):
        steps[row] = flat[steps[row - 1] * size + steps[row]]
    table, before = composed.tolist(), [0]
    for whole in steps[-1, :-1].tolist():
        before.append(table[before[-1]][whole])
    states = from_fresh[flat[np.array(before, np.uint16)[None, :] * size + steps]].T.reshape(-1)[:n]
    before_each = np.r_[np.uint8(FRESH), states[:-1]]
    before_each[begins] = FRESH
    return np.flatnonzero(starts.reshape(-1)[before_each * np.uint8(8) + kinds])


class Codec:
    """Encodes and decodes texts by the ranks of a vocabulary file (its bytes)."""

    def __init__(self, vocabulary: bytes):
        lines = (line.split() for line in vocabulary.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        size = max(self.ranks.values(), default=-1) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.fromiter(map(len, tokens), np.int64, size)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.byte_ids = np.array([self.ranks[bytes([i])] for i in range(256)], np.int64)
        joins = {self.ranks[t[:i]] << 32 | self.ranks[t[i:]]: rank for t, rank in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks}
        self.pairs = np.array(sorted(joins), np.int64)
        self.joined = np.array([joins[k] for k in self.pairs.tolist()], np.int64)
        self.cache: dict[bytes, bytes] = {}  # token ids of pieces as int32
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where the ids of each text end."""
        raw = "".join(texts).encode()
        starts, ends = piece_starts(texts), np.cumsum([*map(len, texts)])
        of_text = np.searchsorted(starts, ends)
        if len(raw) > (ends[-1] if len(ends) else 0):  # characters are not bytes
            first = np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)
            starts = first[starts]
        bounds = pa.py_buffer(np.r_[starts, len(raw)].astype(np.int32))
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, bounds, pa.py_buffer(raw)]).dictionary_encode()
        packed = self._merged(pieces.dictionary.to_pylist())
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ids = np.frombuffer(b"".join(packed), np.int32)
        which = pieces.indices.to_numpy()
        counts = np.r_[0, np.cumsum(sizes[which])]
        return _gather(ids, np.cumsum(sizes) - sizes, sizes, which), counts[of_text]

    def forget(self) -> None:
        """Free what the cache holds; a worker outlives its task."""
        self.cache, self.older = {}, {}

    def _merged(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of distinct pieces; those seen lately come from the cache."""
        found = [self.cache.get(p) or self.older.get(p) for p in pieces]
        new = [i for i, ids in enumerate(found) if ids is None]
        new.sort(key=lambda i: len(pieces[i]))
        for at in range(0, len(new), 4096):
            some = new[at:at + 4096]
            short = [i for i in some if len(pieces[i]) <= SHORT_PIECE]
            for i, ids in zip(short, self._merge_short([pieces[i] for i in short])):
                found[i] = ids
            for i in some[len(short):]:
                found[i] = np.array(merge_long(pieces[i], self.ranks), np.int32).tobytes()
        if len(self.cache) > CACHED_PIECES:
            self.cache, self.older = {}, self.cache
        self.cache.update((p, ids) for p, ids in zip(pieces, found) if len(p) <= SHORT_PIECE)
        return found

    def _join(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Token that two neighbours make, which is also the rank of their pair; NO_RANK if none."""
        keys = a << 32 | b
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (a >= 0) & (b >= 0), self.joined[at], NO_RANK)

    def _merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """Of all neighbouring parts of a piece, the pair of lowest rank merges first, in every piece at once."""
        if not pieces:
            return []
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = sizes.max() + 1
        parts = np.full((len(pieces), width), -1)
        parts[np.arange(width) < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        joins = np.full(parts.shape, NO_RANK)
        joins[:, :-1] = self._join(parts[:, :-1], parts[:, 1:])
        done, rows, columns = parts.copy(), np.arange(len(pieces)), np.arange(width)
        while len(rows):
            at = joins.argmin(axis=1)
            rank = joins[np.arange(len(rows)), at]
            over = rank == NO_RANK
            if over.any():
                done[rows[over]] = parts[over]
                go = ~over
                rows, parts, joins, at, rank = rows[go], parts[go], joins[go], at[go], rank[go]
            each = np.arange(len(rows))
            behind = np.minimum(columns + (columns > at[:, None]), width - 1)
            parts = np.take_along_axis(parts, behind, 1)
            joins = np.take_along_axis(joins, behind, 1)
            parts[each, at] = rank
            joins[each, at] = self._join(rank, parts[each, np.minimum(at + 1, width - 1)])
            left = at > 0
            joins[each[left], at[left] - 1] = self._join(parts[each[left], at[left] - 1], rank[left])
        ends = np.cumsum((done >= 0).sum(axis=1)) * 4
        flat = done[done >= 0].astype(np.int32).tobytes()
        return [flat[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of all texts in a row, and where those of each text end."""
        counts = np.r_[0, np.cumsum(self.lengths[ids])]
        return _gather(self.bytes, self.starts, self.lengths, ids).tobytes(), counts[ends]


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The slices numbered ``which`` of ``values``, one behind the other."""
    sizes = sizes[which]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts[which] - ends + sizes, sizes) + np.arange(total)]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a long piece, with the pairs that can merge kept in a heap."""
    n = len(piece)
    end, back = list(range(1, n + 1)), list(range(-1, n))  # of the part that starts here; start of the one before
    pairs = [(r, i) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(pairs)
    while pairs:
        rank, i = heapq.heappop(pairs)
        middle = end[i]
        if middle in (0, n) or ranks.get(piece[i:end[middle]]) != rank:
            continue  # one of the two has merged with another part since
        end[i], end[middle] = end[middle], 0
        if end[i] < n:
            back[end[i]] = i
            if (r := ranks.get(piece[i:end[end[i]]])) is not None:
                heapq.heappush(pairs, (r, i))
        if back[i] >= 0 and (r := ranks.get(piece[back[i]:end[i]])) is not None:
            heapq.heappush(pairs, (r, back[i]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


@functools.lru_cache(2)
def _codec(vocabulary: bytes) -> Codec:
    return Codec(vocabulary)


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids",
           offsets: str | None = None, decoded: str | None = None) -> DataFrame:
    """``df`` with the token ids of each whole text in column ``ids``; a null text has none.

    ``vocabulary`` is the path of a rank file, which the driver reads and sends to the executors (about
    1 MB).  With ``offsets`` that column gets the byte at which each token starts in the UTF-8 text, with
    ``decoded`` that one the bytes that the ids decode to, as ``decode`` returns them.
    Columns of ``df`` with the names of new ones are replaced.
    """
    sent = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    kinds = {ids: ArrayType(IntegerType()), offsets: ArrayType(LongType()), decoded: BinaryType()}
    added = [c for c in kinds if c]
    rest = df.select(*[c for c in df.columns if c not in added], F.coalesce(text, F.lit("")).alias("__text"))
    names = rest.columns[:-1]

    def encoded(batches):
        codec = _codec(sent.value)
        for batch in text_batches(batches, "__text"):
            found, ends = codec.encode(batch.column("__text").to_pylist())
            bounds = pa.array(np.r_[0, ends], pa.int32())
            new = [pa.ListArray.from_arrays(bounds, pa.array(found))]
            if offsets:
                sizes = codec.lengths[found]
                before = np.r_[0, np.cumsum(sizes)]
                at = before[:-1] - np.repeat(before[np.r_[0, ends[:-1]]], np.diff(np.r_[0, ends]))
                new.append(pa.ListArray.from_arrays(bounds, pa.array(at)))
            if decoded:
                new.append(_binary(*codec.decode(found, np.r_[0, ends])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], names=[*names, *added])
        codec.forget()

    return rest.mapInArrow(encoded, StructType(rest.schema.fields[:-1] + [StructField(c, kinds[c]) for c in added]))


def _binary(raw: bytes, ends: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(raw)])


def decode(df: DataFrame, vocabulary: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the token ids stand for in the binary column ``decoded``."""
    sent = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    rest = df.drop(decoded)
    at, names = rest.columns.index(ids), rest.columns

    def texts(batches):
        codec = _codec(sent.value)
        for batch in text_batches(batches, ids):
            lists = batch.column(at).fill_null([])
            ends = np.r_[0, np.cumsum(lists.value_lengths().to_numpy())].astype(np.int64)
            new = _binary(*codec.decode(lists.flatten().to_numpy(), ends))
            yield pa.RecordBatch.from_arrays([*batch.columns, new], names=[*names, decoded])

    return rest.mapInArrow(texts, StructType([*rest.schema.fields, StructField(decoded, BinaryType())]))


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents as token ids: ``doc_id``, ``n_tokens``, ``token_ids`` and the ``decoded`` bytes.

    ``tokenizer_dir`` holds the vocabulary file; by default the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encode(docs.select("doc_id", "text"), path, decoded="decoded").select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids", "decoded")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encode_documents(read(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens", F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
