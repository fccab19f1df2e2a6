"""Byte-level BPE encoding and decoding by dynamic programming over byte prefixes.

The encoding of any byte string ends in exactly one token that is valid there: the one
whose pair with the last token of the rest would be left as it is by the merges. So it
is enough to store, for every prefix, its last token. Encoding reads these tokens from
the end, appending computes only the new prefixes, and after an edit only the prefixes
near it change before the old ones hold again.

Many short pieces are encoded together: one step finds the last tokens of the prefixes of
one length in all of them, with NumPy."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.shingles import text_slices
from kestrel.llm.tables import corpus_table

#: The split pattern that the rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(SPLIT_PATTERN)

#: Every character with the Unicode property White_Space, and words with such before them.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

#: Bytes of memory, about, that a task keeps of words and their ids between texts.
BYTES_KEPT = 64 << 20
#: Checked pairs of tokens that it keeps, and the places of a table that answers for most of them.
PAIRS_KEPT = 500_000
PAIR_PLACES = 1 << 20
#: Pieces up to so many bytes are encoded together.
SHORT = 64
#: Token ids that are decoded at once.
DECODED = 1 << 18
#: A word that is one match of the split pattern, as most are.
_PLAIN = re.compile(" ?[A-Za-z]+")


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: a base64 token and its id on each line.

    The file is read where the driver runs; a vocabulary has a fixed size, so it travels
    to the tasks as a broadcast value."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merged(data: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The merge rule itself: join the adjacent pair of lowest rank until none is left."""
    parts = [data[i : i + 1] for i in range(len(data))]
    while len(parts) > 1:
        options = [ranks.get(parts[i] + parts[i + 1], 1 << 60) for i in range(len(parts) - 1)]
        best = min(options)
        if best == 1 << 60:
            break
        at = options.index(best)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


def stay_apart(left: bytes, right: bytes, ranks: dict[bytes, int]) -> bool:
    """Whether ``merged`` gives ``[left, right]`` for both together, or ``[right]`` with an empty
    ``left``. Stops at the first merge across the border."""
    data, none = left + right, 1 << 60
    parts = [data[i : i + 1] for i in range(len(data))]
    options = [ranks.get(data[i : i + 2], none) for i in range(len(data) - 1)]
    border = len(left) - 1
    while options:
        best = min(options)
        if best == none:
            break
        at = options.index(best)
        if at == border:
            return False
        border -= at < border
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
        del options[at]
        if at:
            options[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
        if at < len(options):
            options[at] = ranks.get(parts[at] + parts[at + 1], none)
    return len(parts) == (2 if left else 1)


class Vocabulary:
    """Token ranks with the answers about single tokens and token pairs found so far."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=1)
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: Stands for the token before the first one.
        self.none = max(self.tokens, default=-1) + 1
        self.tokens[self.none] = b""
        self.sizes = np.zeros(self.none + 1, dtype=np.int64)
        self.sizes[list(self.tokens)] = [len(token) for token in self.tokens.values()]
        # A tree of all tokens from their last byte to their first: edges are sorted by node and byte.
        nodes, ends = {}, {0: -1}
        for token, rank in ranks.items():
            node = 0
            for byte in reversed(token):
                node = nodes.setdefault(node << 8 | byte, len(nodes) + 1)
            ends[node] = rank
        self.edges = np.array(sorted(nodes), dtype=np.int64)
        self.nodes = np.array([nodes[edge] for edge in self.edges.tolist()], dtype=np.int64)
        self.ends = np.array([ends.get(node, -1) for node in range(len(nodes) + 1)], dtype=np.int64)
        self.answers: np.ndarray | None = None

    def adjacent(self, left: bytes, right: bytes) -> bool:
        """Whether the merges leave ``left`` and ``right`` as two tokens side by side;
        with an empty ``left``, whether they make ``right`` one token at all."""
        pair = left, right
        answer = self.pairs.get(pair)
        if answer is None:
            if len(self.pairs) > PAIRS_KEPT:
                self.pairs.clear()
            answer = self.pairs[pair] = stay_apart(left, right, self.ranks)
        return answer

    def all_adjacent(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``adjacent`` for many pairs of token ids."""
        if self.answers is None:
            self.answers = np.full(PAIR_PLACES, -1, dtype=np.int64)
        pairs = left * (self.none + 1) + right
        place = lambda pairs: (pairs * 0x9E3779B97F4A7C1 >> 20) % PAIR_PLACES
        answers = self.answers[place(pairs)]
        found = (answers & 1).astype(bool)
        unknown = np.flatnonzero(answers >> 1 != pairs)
        if len(unknown):
            new, which = np.unique(pairs[unknown], return_inverse=True)
            tokens = self.tokens
            told = [self.adjacent(tokens[a], tokens[b]) for a, b in zip(*(x.tolist() for x in np.divmod(new, self.none + 1)))]
            told = np.array(told, dtype=bool)
            self.answers[place(new)] = new << 1 | told
            found[unknown] = told[which]
        return found

    def encode_all(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of each piece. Takes memory for all pieces at the longest one's length."""
        if not pieces:
            return []
        sizes = np.array([len(piece) for piece in pieces], dtype=np.int64)
        order = np.argsort(-sizes, kind="stable")
        sizes, most = sizes[order], int(sizes.max(initial=0))
        text = np.array(pieces, dtype=f"S{max(most, 1)}")[order].view(np.uint8).reshape(len(pieces), -1).T.astype(np.int64)
        last = np.full((most + 1, len(pieces)), -1, dtype=np.int64)
        last[0] = self.none
        for end in range(1, most + 1):
            rows = np.arange(np.searchsorted(-sizes, -end, side="right"))
            node = np.zeros(len(rows), dtype=np.int64)
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                edge = node << 8 | text[start, rows]
                at = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
                known = self.edges[at] == edge
                rows, node = rows[known], self.nodes[at[known]]
                token = self.ends[node]
                ends = np.flatnonzero(token >= 0)
                ends = ends[self.all_adjacent(last[start, rows[ends]], token[ends])]
                last[end, rows[ends]] = token[ends]
                missing = last[end, rows] < 0
                rows, node = rows[missing], node[missing]
                if not len(rows):
                    break
        rows, ends, found = np.arange(len(pieces)), sizes.copy(), []
        if (last[sizes, rows] < 0).any():
            raise ValueError("the vocabulary has no token for some byte")
        while ends.any():
            found.append(np.where(ends > 0, last[ends, rows], -1))
            ends -= np.where(ends > 0, self.sizes[found[-1]], 0)
        ids = np.array(found[::-1], dtype=np.int64).reshape(-1, len(pieces)).T
        cuts = 4 * np.append(0, np.cumsum((ids >= 0).sum(axis=1)))
        packed, out = ids[ids >= 0].astype("<u4").tobytes(), [b""] * len(pieces)
        for row, start, end in zip(order.tolist(), cuts[:-1].tolist(), cuts[1:].tolist()):
            out[row] = packed[start:end]
        return out


class PrefixTokens:
    """The last token of every prefix of one piece of text, kept up to date over edits.

    ``data`` is one match of the split pattern, or any bytes to encode without a split."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [b""]
        self.append(data)

    def _extend(self, end: int) -> None:
        """Computes the last tokens of all prefixes up to ``end`` bytes."""
        ranks, pairs, longest = self.vocabulary.ranks, self.vocabulary.pairs, self.vocabulary.longest
        data, last = self.data, self.last
        for stop in range(len(last), end + 1):
            for start in range(max(0, stop - longest), stop):
                token = data[start:stop]
                if token in ranks:
                    pair = last[start], token
                    if pairs[pair] if pair in pairs else self.vocabulary.adjacent(*pair):
                        last.append(token)
                        break
            else:
                raise ValueError(f"the vocabulary has no token for byte {data[stop - 1]}")

    def append(self, more: bytes) -> None:
        """Adds bytes at the end; the stored prefixes stay as they are."""
        self.data += more
        self._extend(len(self.data))

    def truncate(self, size: int) -> None:
        """Keeps the first ``size`` bytes; their prefixes stay as they are."""
        self.data = self.data[:size]
        del self.last[size + 1 :]

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Puts ``new`` in the place of bytes ``start`` to ``stop``; how many prefixes were
        computed anew. Once as many prefixes in a row as the longest token has bytes end in
        the same token as before, so do all that follow."""
        tail, moved = self.last[stop + 1 :], start + len(new)
        self.data = self.data[:start] + new + self.data[stop:]
        del self.last[start + 1 :]
        same = 0
        for end in range(start + 1, len(self.data) + 1):
            self._extend(end)
            old = end - moved - 1
            same = same + 1 if old >= 0 and tail[old] == self.last[end] else 0
            if same >= self.vocabulary.longest:
                self.last += tail[old + 1 :]
                return end - start
        return len(self.data) - start

    def tokens(self) -> list[bytes]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.last[end])
        return found[::-1]

    def encode(self) -> list[int]:
        return [self.vocabulary.ranks[token] for token in self.tokens()]


class PieceEncoder:
    """Encodes whole texts, keeping the packed ids of the words met so far.

    No match of the split pattern runs from a word into the white space after it, so a
    word with the white space before it has the same tokens wherever it stands."""

    def __init__(self, ranks: dict[bytes, int] | Vocabulary):
        self.vocabulary = ranks if isinstance(ranks, Vocabulary) else Vocabulary(ranks)
        self.known, self.held = {}, 0

    def _learn(self, words: set[str]) -> None:
        """Encodes new words by the matches of the split pattern in them."""
        split = {word: _SPLIT.findall(word) for word in words if not _PLAIN.fullmatch(word)}
        pieces = list((words - split.keys()) | (set(chain.from_iterable(split.values())) - self.known.keys()))
        self._keep(pieces, self._encoded([piece.encode() for piece in pieces]))
        self._keep(list(split), [b"".join([self.known[piece] for piece in found]) for found in split.values()])

    def _keep(self, words: list[str], ids: list[bytes]) -> None:
        self.known.update(zip(words, ids))
        # A word of a script without spaces may be a whole passage.
        self.held += 200 * len(words) + 4 * sum(map(len, words)) + sum(map(len, ids))

    def _encoded(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of each piece: short ones together, long ones in byte order, so that each
        needs only the prefixes that it doesn't share with the one before."""
        whole = self.vocabulary.packed
        packed = {piece: whole[piece] for piece in pieces if piece in whole}
        short = [piece for piece in pieces if len(piece) <= SHORT and piece not in whole]
        packed.update(zip(short, self.vocabulary.encode_all(short)))
        prefixes = PrefixTokens(self.vocabulary)
        for data in sorted(piece for piece in pieces if piece not in packed):
            before = prefixes.data
            most = min(len(data), len(before))
            differ = int.from_bytes(data[:most]) ^ int.from_bytes(before[:most])
            shared = most - (differ.bit_length() + 7) // 8
            prefixes.truncate(shared)
            prefixes.append(data[shared:])
            packed[data] = b"".join([whole[token] for token in prefixes.tokens()])
        return [packed[piece] for piece in pieces]

    def packed(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, four bytes each, lowest byte first."""
        words = [_WORDS.findall(text) for text in texts]
        if self.held > BYTES_KEPT:
            self.known.clear()
            self.held = 0
        self._learn(set().union(*words) - self.known.keys())
        return [b"".join([self.known[word] for word in row]) for row in words]


class TokenBytes:
    """The bytes of all tokens side by side, to decode many ids at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.data = np.frombuffer(b"".join(ranks), dtype=np.uint8)
        sizes, ids = np.array([len(token) for token in ranks], dtype=np.int64), np.array(list(ranks.values()), dtype=np.int64)
        self.sizes, self.starts = np.full((2, ids.max(initial=-1) + 1), -1)
        self.sizes[ids], self.starts[ids] = sizes, np.cumsum(sizes) - sizes

    def decode(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        if (sizes < 0).any():
            raise IndexError("an id is not in the vocabulary")
        ends = np.cumsum(sizes)
        return self.data[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(sizes.sum())].tobytes()

    def texts(self, column: pa.Array) -> list[bytes]:
        """The bytes of each row of packed ids."""
        found = []
        for row in column:
            ids = np.frombuffer(row.as_py() or b"", dtype="<u4")
            found.append(b"".join([self.decode(ids[at : at + DECODED]) for at in range(0, len(ids), DECODED)]))
        return found


def _packed(columns: Iterator[pa.Array], vocabulary: Vocabulary) -> Iterator[pa.Array]:
    encoder = PieceEncoder(vocabulary)
    for texts in columns:
        out = []
        for first, end, _, _ in text_slices(texts):
            out += encoder.packed([text or "" for text in texts[first:end].to_pylist()])
        yield pa.array(out, pa.binary())


def encoded(
    docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", out: str = "token_ids"
) -> DataFrame:
    """``docs`` with a binary column of token ids, four bytes each, lowest byte first.

    Each match of the split pattern is encoded separately, and strings that look like special
    tokens are ordinary text. A null or empty text has no ids. Other columns pass
    through; a column already named ``out`` is replaced."""
    # Tasks of one worker share the value, and so the pairs that they have checked.
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _packed(batches, shared.value)

    return docs.withColumn(out, encode(F.col(text_col).cast("string")))


def decoded(docs: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the packed ids stand for. Null ids give no bytes; an
    id outside the vocabulary fails the job."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = TokenBytes(shared.value)
        for column in batches:
            yield pa.array(table.texts(column), pa.binary())

    return docs.withColumn(out, decode(F.col(ids_col)))


def token_digests(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, ids_sha256, decoded_sha256)``: proof of what each text encodes to
    and that it decodes to the same bytes."""
    both = decoded(encoded(docs.select(id_col, text_col), ranks, text_col), ranks)
    return both.select(
        id_col,
        F.floor(F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_digests_job(spark: SparkSession, tables: str, ranks_path: str | None = None) -> DataFrame:
    """Token digests of ``documents`` in the 50k byte-level vocabulary of TOKENIZER_DIR."""
    return token_digests(corpus_table(spark, tables, "documents"), load_ranks(ranks_path or default_ranks_path()))


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
