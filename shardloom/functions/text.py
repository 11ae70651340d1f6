"""Token expressions: the word-hash tokenizer, EOS and id digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word-hash tokenizer constants: ids 0..3 are reserved (0 pad, 2 bos, 3 eos),
# words map to 4 + (first 8 hex digits of md5(word)) mod 64010, so the
# vocabulary has 64014 ids.
EOS_ID = 3
WORD_HASH_BASE = 4
WORD_HASH_BUCKETS = 64010
VOCAB_SIZE = WORD_HASH_BASE + WORD_HASH_BUCKETS

# A word is a maximal run of characters other than space, tab, CR and LF.
WORD_SEPARATORS = "[ \t\r\n]+"
WORD_PATTERN = "[^ \t\r\n]+"


def word_hash_ids(text: Column) -> Column:
    """array<int> of word ids in text order; empty for empty or blank text.

    Runs entirely in the JVM: split, md5 of the UTF-8 bytes, hex prefix to
    number, modulo. Other white space (no-break, zero-width) stays inside
    words, and case and Unicode form are kept as stored.
    """
    words = F.filter(F.split(text, WORD_SEPARATORS), lambda w: F.length(w) > 0)
    return F.transform(
        words,
        lambda w: (
            F.pmod(F.conv(F.substring(F.md5(w), 1, 8), 16, 10).cast("long"), F.lit(WORD_HASH_BUCKETS))
            + F.lit(WORD_HASH_BASE)
        ).cast("int"),
    )


def word_count(text: Column) -> Column:
    """Number of word-hash tokens of ``text``, counted without building word arrays or ids."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def append_eos(ids: Column, eos_id: int = EOS_ID) -> Column:
    """ids followed by exactly one EOS; no BOS."""
    return F.concat(ids, F.array(F.lit(eos_id).cast("int")))


def ids_md5(ids: Column) -> Column:
    """Lower-case hex MD5 of the ids written as decimals joined by ','."""
    return F.md5(F.array_join(F.transform(ids, lambda x: x.cast("string")), ","))


def blank_text(text: Column) -> Column:
    """True for empty text or text of only space, tab, CR and LF."""
    return F.regexp_like(text, F.lit("^[ \t\r\n]*\\z"))
