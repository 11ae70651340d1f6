"""Token counts of whole texts, huge ones included, in bounded memory.

Texts of usual length are cut at their spaces, and the tokens of each distinct
piece are remembered. A huge text is encoded in chunks that
overlap. Where two neighbouring chunks both start a word of the tokenizer at the
same character, everything before it comes from the left chunk and everything
after it from the right one: splitting into words looks only ahead, and merges
never cross words. If an overlap has no such place, the left chunk is widened to
twice its length and tried again.

Null and empty texts have 0 tokens. Repeated rows are counted alike.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator, Sequence
from types import ModuleType

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Characters of a chunk, and how far it reaches into the next one.
CHUNK, OVERLAP = 1 << 15, 1 << 9
HUGE = 2 * CHUNK
#: How byte-level BPE splits a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces, and words, that a worker remembers at least; it keeps up to twice as many.
KNOWN = 200_000


def once_per_worker(kind: type, path: str):
    """``kind(path)``, made once in each Python worker; it replaces what the worker kept before.

    Workers serve many tasks, but every task brings its functions anew, and
    their module's variables with them. A module of its own outlives the task.
    """
    kept = vars(sys.modules.setdefault("_shardloom_worker", ModuleType("_shardloom_worker")))
    if kept.get("key") != (kind.__name__, path):
        kept["value"] = None  # released before the next one is loaded
        kept["value"], kept["key"] = kind(path), (kind.__name__, path)
    return kept["value"]


def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _word_starts(encoding, begin: int) -> dict[int, int]:
    """Tokens before each character at which a word starts."""
    starts, last = {}, object()
    for n, (word, (at, _)) in enumerate(zip(encoding.word_ids, encoding.offsets, strict=True)):
        if word != last:
            starts[begin + at] = n
        last = word
    return starts


def count_huge(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, encoded in overlapping chunks."""
    # A word that a chunk's end cuts, or a special token cut there, may begin this far before the end.
    margin = 1 + max([3, *(len(t.content) for t in tokenizer.get_added_tokens_decoder().values())])

    def encode(begin: int, end: int):
        encoding = tokenizer.encode(text[begin:end], add_special_tokens=False)
        return _word_starts(encoding, begin), len(encoding.ids)

    total, begin, length = 0, 0, chunk
    left, size, first = *encode(0, length + overlap), 0
    while begin + length + overlap < len(text):
        edge, end = begin + length, begin + length + overlap
        right, right_size = encode(edge, edge + chunk + overlap)
        common = next((at for at in sorted(left) if edge < at <= end - margin and at in right), None)
        if common is None:
            length *= 2
            left, size = encode(begin, begin + length + overlap)
            continue
        total += left[common] - first
        left, size, first, begin, length = right, right_size, right[common], edge, chunk
    return total + size - first


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Recent(dict):
    """Remembers what ``find`` gives for each key, of rare keys only the latest."""

    def __init__(self, find: Callable[[str], int]):
        self.find, self.older = find, {}

    def __missing__(self, key: str) -> int:
        count = self.older.get(key)
        if count is None:
            count = self.find(key)
        if len(self) >= KNOWN:
            self.older = dict(self)
            self.clear()
        self[key] = count
        return count


class TokenCounter:
    """Adds up the tokens of the pieces between spaces, each with the space before it.

    The tokenizer's words never go on after a space that follows a character
    other than white space, so such pieces can be counted one by one. White
    space in a row is one word, which pieces would cut: they raise KeyError.
    """

    def __init__(self, path: str):
        import regex

        self.tokenizer, self.split = load_tokenizer(path), regex.compile(WORDS).findall
        self.symbols = {b: c for c, b in byte_symbols().items()}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.word, self.piece = Recent(self._merge_word).__getitem__, Recent(self._count_piece).__getitem__

    def _merge_word(self, word: str) -> int:
        return len(self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.symbols)))

    def _count_piece(self, piece: str) -> int:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise KeyError(piece)
        return self._count_words(" " + piece)

    def _count_words(self, text: str) -> int:
        return sum(map(self.word, self.split(text)))

    def count(self, text: str) -> int:
        """The tokens of ``text``."""
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        first, *pieces = text.split(" ")
        if not first or first[-1].isspace():
            return self._count_words(text)
        try:
            return sum(map(self.piece, pieces), self._count_words(first))
        except KeyError:
            return self._count_words(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024, carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row, without added special tokens.

    ``tokenizer_path`` names a ``tokenizers`` file with byte-level BPE. The
    columns ``carried`` follow unchanged.
    """
    docs = docs.select("doc_id", "text", *carried)
    schema = StructType.fromDDL("doc_id long, n_bytes long, n_tokens long, over_limit boolean")
    schema = StructType(schema.fields + [docs.schema[c] for c in carried])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = once_per_worker(TokenCounter, tokenizer_path)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            counts = [counter.count(t) if len(t) <= HUGE else count_huge(counter.tokenizer, t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(counts, pa.int64()),
                 pa.array([n > limit for n in counts], pa.bool_()), *map(batch.column, carried)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit", *carried])

    return docs.mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the byte-level BPE tokens of every row of ``documents``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path)
