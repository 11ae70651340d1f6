"""Tokenizing documents: the word-hash tokenizer in Spark expressions and
pretrained subword tokenizers in Arrow-batched Python tasks."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from shardloom.functions import EOS_ID, append_eos, word_hash_ids


def tokenize_word_hash(docs: DataFrame, text_col: str = "text", on_null: str = "raise") -> DataFrame:
    """``doc_id, ids, n_tokens`` (plus other columns of ``docs`` but the text).

    No special tokens, truncation or padding. Null text cannot be tokenized:
    with ``on_null="raise"`` the job fails on the first such row, with
    ``"drop"`` those documents are left out (the corpus jobs quarantine
    them before tokenizing).
    """
    if on_null == "drop":
        docs = docs.where(F.col(text_col).isNotNull())
    elif on_null != "raise":
        raise ValueError("on_null must be 'raise' or 'drop'")
    ids = F.when(F.col(text_col).isNull(), F.raise_error(F.lit("null text reached the tokenizer"))).otherwise(
        word_hash_ids(F.col(text_col)))
    rest = [c for c in docs.columns if c != text_col]
    return docs.select(*rest, ids.alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


def with_eos(tokens: DataFrame, eos_id: int = EOS_ID) -> DataFrame:
    """One EOS after every document; an empty document becomes [EOS]."""
    return tokens.withColumn("ids", append_eos(F.col("ids"), eos_id)).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


@dataclass(frozen=True)
class SubwordTokenizer:
    """A pretrained tokenizer file and its library.

    ``kind`` is 'sentencepiece' (a .model file), 'tokenizers' (a JSON file)
    or 'tiktoken' (a rank file with ``pattern``). The spec is small and
    picklable; each Python worker loads the model once.
    """

    kind: str
    path: str
    eos_id: int
    vocab_size: int | None = None
    pattern: str | None = None
    special_tokens: tuple[tuple[str, int], ...] = ()
    # Whether text that spells a special token of a JSON file is ordinary text.
    special_as_text: bool = False

    @property
    def name(self) -> str:
        """The file's name without its ending."""
        return os.path.splitext(os.path.basename(self.path))[0]

    @classmethod
    def from_file(cls, path: str) -> SubwordTokenizer:
        """The tokenizer of a ``.model`` or ``.json`` file, with the vocabulary size and EOS id it declares.

        A ``.json`` file has no field for the EOS: it is the last special token whose
        text names an end.
        """
        if path.endswith(".model"):
            model = _load(cls("sentencepiece", path, eos_id=-1))
            return cls("sentencepiece", path, eos_id=model.eos_id(), vocab_size=model.vocab_size())
        model = _load(cls("tokenizers", path, eos_id=-1))
        ends = [i for i, t in model.get_added_tokens_decoder().items() if re.search(r"end|eos|</s>", t.content)]
        if not ends:
            raise ValueError(f"{path} declares no end-of-text token; name its id in a SubwordTokenizer")
        return cls("tokenizers", path, eos_id=max(ends), vocab_size=model.get_vocab_size(), special_as_text=True)


#: Bytes of text or ids that a task encodes or decodes before it hands them on.
SLICE = 1 << 20

_MODELS: dict[SubwordTokenizer, object] = {}


def _load(spec: SubwordTokenizer):
    model = _MODELS.get(spec)
    if model is not None:
        return model
    if spec.kind == "sentencepiece":
        import sentencepiece as spm

        model = spm.SentencePieceProcessor(model_file=spec.path, num_threads=1)
    elif spec.kind == "tokenizers":
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(spec.path)
        model.no_truncation()
        model.no_padding()
        model.encode_special_tokens = spec.special_as_text
    elif spec.kind == "tiktoken":
        import tiktoken
        from tiktoken.load import load_tiktoken_bpe

        ranks = load_tiktoken_bpe(spec.path)
        model = tiktoken.Encoding(
            name=spec.path, pat_str=spec.pattern, mergeable_ranks=ranks,
            special_tokens=dict(spec.special_tokens),
        )
    else:
        raise ValueError(f"unknown tokenizer kind {spec.kind!r}")
    _MODELS[spec] = model
    return model


def _encode(spec: SubwordTokenizer, model, texts: list[str]) -> list[np.ndarray]:
    """The ids of each text, encoded one by one, since an encoder's full result takes far more memory than the ids."""
    if spec.kind == "sentencepiece":
        encode = model.encode
    elif spec.kind == "tokenizers":
        encode = lambda text: model.encode(text, add_special_tokens=False).ids
    else:
        encode = model.encode_ordinary
    return [np.array(encode(t), dtype=np.int32) for t in texts]


def _decode(spec: SubwordTokenizer, model, ids: list[int]) -> str:
    return model.decode(ids, skip_special_tokens=False) if spec.kind == "tokenizers" else model.decode(ids)


def even_slices(batches: Iterator[pa.RecordBatch], column: str, most: int | None = None) -> Iterator[pa.RecordBatch]:
    """All rows in smaller batches, whose texts or lists in ``column`` have ``most`` bytes or ids together.

    A longer one comes alone. Spark bounds the rows of a batch, not their size.
    """
    most = most or SLICE
    for batch in batches:
        values = batch.column(column)
        sizes = (pc.binary_length if pa.types.is_string(values.type) or pa.types.is_large_string(values.type) else pc.list_value_length)(values)
        start, held = 0, 0
        for i, size in enumerate(sizes.fill_null(0).to_pylist()):
            if i > start and held + size > most:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        yield batch.slice(start)


def tokenize_subword(docs: DataFrame, spec: SubwordTokenizer, text_col: str = "text") -> DataFrame:
    """``doc_id, ids, n_tokens`` (plus other columns of ``docs`` but the text) with a pretrained subword tokenizer.

    Runs in ``mapInArrow``, the model loaded once per worker. A worker holds the
    encoder's result of one text and the ids of about ``SLICE`` bytes at a time.
    Project and filter before calling, as Catalyst cannot push through the
    Python task.
    """
    rest = [c for c in docs.columns if c != text_col]

    def encode(batches):
        model = _load(spec)
        for batch in even_slices(batches, text_col):
            if batch.column(text_col).null_count:
                raise ValueError("null text reached the tokenizer")
            ids = _encode(spec, model, batch.column(text_col).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [
                    *map(batch.column, rest),
                    pa.array(ids, type=pa.list_(pa.int32())),
                    pa.array([len(x) for x in ids], type=pa.int64()),
                ],
                names=[*rest, "ids", "n_tokens"],
            )

    schema = StructType([docs.schema[c] for c in rest]).add("ids", ArrayType(IntegerType(), False)).add("n_tokens", LongType())
    return docs.mapInArrow(encode, schema)


def decode_subword(tokens: DataFrame, spec: SubwordTokenizer) -> DataFrame:
    """``doc_id, text`` decoded back from ``ids`` (for round-trip checks)."""
    def decode(batches):
        model = _load(spec)
        for batch in even_slices(batches, "ids"):
            texts = [_decode(spec, model, ids.as_py()) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, type=pa.string())], names=["doc_id", "text"]
            )

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")
