"""Byte-level BPE encoding that guesses first and merges only where it must.

For every new word the longest matching tokens are proposed. An encoding is
exact if and only if each adjacent pair of its tokens is one that merging would
leave apart, and numpy tests all pairs of a batch at once. Words with a pair
that fails are merged exactly. Decoding joins the tokens' bytes.

Null and empty texts have no tokens and decode to an empty text. Strings of
special tokens inside a text become those tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shardloom.llm.token_counts import WORDS, byte_symbols, load_tokenizer, once_per_worker

#: Characters of the encoded words that a worker remembers before it starts afresh.
KNOWN_CHARACTERS = 1 << 21
#: Characters handled at once.
GROUP = 1 << 21
NEVER = np.int64(1 << 40)


def grouped(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about ``GROUP`` characters together; a longer text alone."""
    group, held = [], 0
    for text in texts:
        if group and (held + len(text) > GROUP):
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    if group:
        yield group


class SpeculativeBpe:
    """Encoder and decoder for a ``tokenizers`` file with a byte-level BPE model."""

    def __init__(self, path: str):
        import regex

        self.model = load_tokenizer(path).model
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols, vocab = byte_symbols(), spec["model"]["vocab"]
        self.symbol_of = {b: c for c, b in symbols.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(symbols[c] for c in token) for token, i in vocab.items() if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        size = max(self.bytes_of) + 1
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        parts = np.array([[vocab[a], vocab[b], vocab[a + b]] for a, b in merges], dtype=np.int64).reshape(-1, 3)
        # rank: the merge that makes a token, -1 for single bytes, which are their own halves.
        self.size, self.rank = size, np.full(size, -1, dtype=np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        first = np.unique(parts[:, 2], return_index=True)[1]
        made = parts[first, 2]
        self.rank[made], self.left[made], self.right[made] = first, parts[first, 0], parts[first, 1]
        order = np.argsort(parts[:, 0] * size + parts[:, 1], kind="stable")
        self.pairs, self.pair_rank = (parts[:, 0] * size + parts[:, 1])[order], order.astype(np.int64)
        self.single = {bytes([b]): vocab[c] for c, b in symbols.items() if c in vocab}
        whole = self._reachable(made)
        self.proposals = self.single | {self.bytes_of[i]: i for i in made.tolist() if whole[i]}
        self.longest = max(map(len, self.proposals))
        self.split = regex.compile(WORDS).findall
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        self.digits = list(map(str, range(size)))
        self.ids_of: dict[str, str] = {}
        self.raw_of: dict[str, bytes] = {}
        self.characters = 0

    def _reachable(self, made: np.ndarray) -> np.ndarray:
        """Tokens that their own bytes are encoded to: both halves are, and stay apart until the last merge."""
        whole = self.rank < 0
        apart = self.compatible(self.left[made], self.right[made], self.rank[made])
        for token, stays in sorted(zip(made.tolist(), apart.tolist(), strict=True), key=lambda x: self.rank[x[0]]):
            whole[token] = stays and whole[self.left[token]] and whole[self.right[token]]
        return whole

    def compatible(self, left: np.ndarray, right: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether merging leaves each pair of neighbours apart, or does so for merges ranked below ``before``.

        Undoes both tokens' merges from the last to the first. At each step the
        pieces that touch must have no merge that would have come earlier than
        the one that used them up.
        """
        a, b = left.astype(np.int64), right.astype(np.int64)
        # A merge across the edge wins a tie against one to its right, not against one to its left.
        limit = np.full(len(a), 2 * NEVER) if before is None else 2 * before
        good, active = np.ones(len(a), dtype=bool), np.arange(len(a))
        while len(active):
            x, y = a[active], b[active]
            code = x * self.size + y
            at = np.minimum(np.searchsorted(self.pairs, code), len(self.pairs) - 1)
            crossing = np.where(self.pairs[at] == code, 2 * self.pair_rank[at], 2 * NEVER) if len(self.pairs) else 2 * NEVER
            bad = crossing < limit[active]
            good[active[bad]] = False
            of_x, of_y = self.rank[x], self.rank[y]
            going = ~bad & ((of_x >= 0) | (of_y >= 0))
            active, x, y, of_x, of_y = active[going], x[going], y[going], of_x[going], of_y[going]
            # Of equal merges the left one comes first, so the right one is undone first.
            undo_x = of_x > of_y
            a[active], b[active] = np.where(undo_x, self.right[x], x), np.where(undo_x, y, self.left[y])
            limit[active] = np.where(undo_x, 2 * of_x, 2 * of_y + 1)
        return good

    def propose(self, word: bytes) -> list[int]:
        """The longest token that matches, again and again."""
        tokens, at, get = [], 0, self.proposals.get
        while at < len(word):
            for end in range(min(len(word), at + self.longest), at, -1):
                if (token := get(word[at:end])) is not None:
                    tokens.append(token)
                    at = end
                    break
            else:
                raise ValueError(f"the vocabulary has no token for byte {word[at]}")
        return tokens

    def merge(self, word: bytes) -> list[int]:
        """Exact merging of one word by the vocabulary's own model."""
        return [t.id for t in self.model.tokenize(word.decode("latin-1").translate(self.symbol_of))]

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """The tokens of every word."""
        words = list(words)
        raw = [w.encode() for w in words]
        guesses = [self.propose(w) for w in raw]
        lengths = np.array([len(g) for g in guesses], dtype=np.int64)
        flat = np.fromiter((t for g in guesses for t in g), dtype=np.int64, count=int(lengths.sum()))
        owner = np.repeat(np.arange(len(words)), lengths)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        codes, where = np.unique(flat[inside] * self.size + flat[inside + 1], return_inverse=True)
        failed = owner[inside[~self.compatible(codes // self.size, codes % self.size)[where]]]
        for i in np.unique(failed).tolist():
            guesses[i] = self.merge(raw[i])
        return dict(zip(words, guesses, strict=True))

    def learn(self, words: Iterable[str]) -> None:
        """Remember the ids and the decoded bytes of new words."""
        for word, ids in self.encode_words(words).items():
            self.characters += len(word)
            self.ids_of[word] = ",".join([self.digits[i] for i in ids])
            self.raw_of[word] = b"".join([self.bytes_of[i] for i in ids])

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[str, int, bytes]]:
        """For each text its decimal ids joined by commas, their number, and the bytes they decode to."""
        parts = [[p if p in self.special else self.split(p) for p in self.split_special(t)] if self.split_special
                 else [self.split(t)] for t in texts]
        distinct = {w for text in parts for part in text if isinstance(part, list) for w in part}
        if self.characters > KNOWN_CHARACTERS:
            self.ids_of, self.raw_of, self.characters = {}, {}, 0
        self.learn(distinct.difference(self.ids_of))
        for text in parts:
            ids = [str(self.special[p]) if isinstance(p, str) else ",".join([self.ids_of[w] for w in p]) for p in text if p]
            raw = [self.bytes_of[self.special[p]] if isinstance(p, str) else b"".join([self.raw_of[w] for w in p]) for p in text]
            joined = ",".join(ids)
            yield joined, joined.count(",") + 1 if joined else 0, b"".join(raw)


def encode_documents(docs: DataFrame, tokenizer_path: str, with_ids: bool = False) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every row, and ``ids`` if asked for."""
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = once_per_worker(SpeculativeBpe, tokenizer_path)
        for batch in batches:
            at = 0
            for texts in grouped([t or "" for t in batch.column("text").to_pylist()]):
                counts, ids_digest, decoded_digest, arrays = [], [], [], []
                for ids, count, decoded in bpe.encode(texts):
                    counts.append(count)
                    ids_digest.append(hashlib.sha256(ids.encode()).hexdigest())
                    decoded_digest.append(hashlib.sha256(decoded.decode("utf-8", "replace").encode()).hexdigest())
                    if with_ids:
                        arrays.append(np.array(ids.split(",") if ids else [], dtype=np.int32))
                columns = [batch.column("doc_id").slice(at, len(texts)), pa.array(counts, pa.int64()),
                           pa.array(ids_digest, pa.string()), pa.array(decoded_digest, pa.string())]
                columns += [pa.array(arrays, pa.list_(pa.int32()))] * with_ids
                yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in schema.split(", ")])
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every row of ``documents`` with the byte-level vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
