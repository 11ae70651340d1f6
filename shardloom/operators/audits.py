"""Store manifests and audits: parse metadata.json rows, compare them with
the chunks actually present and check ids against vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardloom.functions import EOS_ID, VOCAB_SIZE

MANIFEST_KEYS = ("tokenizer", "vocab_size", "eos_token_id", "total_tokens", "num_shards", "tokens_per_shard")
NUMERIC_KEYS = ("vocab_size", "eos_token_id", "total_tokens", "num_shards", "tokens_per_shard")

PARSED_COLUMNS = ["valid", "tokenizer", "vocab_size", "eos_token_id", "total_tokens",
                  "num_shards", "tokens_per_shard", "source"]


def parse_manifest(metadata) -> list:
    """Typed columns of a metadata.json text.

    The text must be a JSON object; numbers may be written as JSON strings
    of decimal digits. ``valid`` needs the six keys with usable values
    (a tokenizer name and non-negative integers); extra keys are ignored.
    Unreadable text gives nulls and ``valid = false``.
    """
    # Inside brackets, text after the object makes a second element or an error instead of being ignored.
    objects = F.from_json(F.concat(F.lit("["), metadata, F.lit("]")), "array<map<string,string>>")
    m = F.when(F.size(objects) == 1, F.get(objects, F.lit(0)))
    nums = {}
    for k in NUMERIC_KEYS:
        raw = m.getItem(k)
        nums[k] = F.when(F.regexp_like(raw, F.lit(r"^[0-9]+\z")), raw.try_cast("long"))
    tokenizer = m.getItem("tokenizer")
    usable = F.lit(True)
    for k in NUMERIC_KEYS:
        usable = usable & nums[k].isNotNull()
    valid = m.isNotNull() & tokenizer.isNotNull() & usable
    return [
        F.coalesce(valid, F.lit(False)).alias("valid"),
        tokenizer.alias("tokenizer"),
        *[nums[k].alias(k) for k in NUMERIC_KEYS],
        m.getItem("source").alias("source"),
    ]


def current_manifests(store_manifests: DataFrame) -> DataFrame:
    """Latest manifest per store, parsed: ``store_id, written_at, n_versions, valid, ...``."""
    latest = store_manifests.groupBy("store_id").agg(
        F.max_by(F.struct("written_at", "metadata"), F.col("written_at")).alias("_m"),
        F.count(F.lit(1)).cast("long").alias("n_versions"),
    )
    return latest.select(
        "store_id", F.col("_m.written_at").alias("written_at"), "n_versions", *parse_manifest(F.col("_m.metadata"))
    )


def store_audit(shard_chunks: DataFrame, catalog: DataFrame, chunks: DataFrame, manifests: DataFrame,
                vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """One row per store seen in chunks or manifests.

    ``status`` missing / empty / present; ``n_shards``; ``n_tokens`` (T);
    ``n_bytes`` of the .npy files; ``partial_files`` (ignored names);
    ``has_manifest``; ``counts_agree``; ``stray_shards`` (index at or past
    the manifest's count); ``max_id``; ``out_of_vocab``.
    """
    from shardloom.functions import is_shard_file

    partial = shard_chunks.where(~is_shard_file(F.col("file_name"))).groupBy("store_id").agg(
        F.countDistinct("file_name").cast("long").alias("partial_files")
    )
    outside = F.size(F.filter("ids", lambda x: (x < 0) | (x >= F.lit(vocab_size))))
    id_stats = chunks.groupBy("store_id").agg(
        F.max(F.array_max("ids")).cast("long").alias("max_id"),
        F.sum(outside).cast("long").alias("out_of_vocab"),
    )
    valid = manifests.where("valid").select("store_id", F.col("num_shards").alias("m_shards"),
                                            F.col("total_tokens").alias("m_tokens"))
    per_store = catalog.groupBy("store_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_shards"),
        F.sum("n_tokens").cast("long").alias("n_tokens"),
        F.sum(F.lit(128) + F.lit(4) * F.col("n_tokens")).cast("long").alias("n_bytes"),
    )
    stray = catalog.join(valid, "store_id").where(F.col("shard_index") >= F.col("m_shards")).groupBy(
        "store_id").agg(F.count(F.lit(1)).cast("long").alias("stray"))
    stores = (shard_chunks.select("store_id").union(manifests.select("store_id"))).distinct()
    out = (stores.join(per_store, "store_id", "left").join(partial, "store_id", "left")
           .join(valid, "store_id", "left").join(stray, "store_id", "left").join(id_stats, "store_id", "left"))
    has = F.col("m_shards").isNotNull()
    n_shards = F.coalesce(F.col("n_shards"), F.lit(0))
    n_tokens = F.coalesce(F.col("n_tokens"), F.lit(0))
    return out.select(
        "store_id",
        F.when(F.col("n_shards").isNull(), F.lit("missing")).when(n_tokens == 0, F.lit("empty"))
        .otherwise(F.lit("present")).alias("status"),
        n_shards.cast("long").alias("n_shards"),
        n_tokens.cast("long").alias("n_tokens"),
        F.coalesce(F.col("n_bytes"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce(F.col("partial_files"), F.lit(0)).cast("long").alias("partial_files"),
        has.alias("has_manifest"),
        F.when(has, (n_shards == F.col("m_shards")) & (n_tokens == F.col("m_tokens"))).alias("counts_agree"),
        F.coalesce(F.col("stray"), F.lit(0)).cast("long").alias("stray_shards"),
        "max_id",
        F.coalesce(F.col("out_of_vocab"), F.lit(0)).cast("long").alias("out_of_vocab"),
    )


def stray_shards(catalog: DataFrame, manifests: DataFrame) -> DataFrame:
    """Shard files at or past the count the store's valid manifest records."""
    valid = manifests.where("valid").select("store_id", "num_shards")
    return catalog.join(valid, "store_id").where(F.col("shard_index") >= F.col("num_shards")).select(
        "store_id", "file_name", "shard_index", "n_tokens"
    )


def token_frequency(chunks: DataFrame) -> DataFrame:
    """``store_id, token_id, n``: occurrences of every id per store.

    The explode is combined on the map side, so the shuffle carries one row
    per distinct (task, store, id), however frequent EOS is.
    """
    ids = chunks.select("store_id", F.explode("ids").alias("token_id"))
    return ids.groupBy("store_id", F.col("token_id").cast("long").alias("token_id")).agg(
        F.count(F.lit(1)).cast("long").alias("n")
    )


def top_tokens(frequency: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent ids per store, ties by smaller id, ranks 1..k.

    A rank filter on ``row_number`` lets Spark keep only k rows per store
    and task before the shuffle.
    """
    w = Window.partitionBy("store_id").orderBy(F.col("n").desc(), F.col("token_id").asc())
    ranked = frequency.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("store_id", "rank", "token_id", "n")


def vocab_range_audit(runs: DataFrame, chunks: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per run: stored ids against the run's vocabulary and EOS.

    ``run_id, store_id, vocab_size, max_id, out_of_range, eos_matches, ok``.
    Ids are checked per chunk with array functions (no row per token) and
    summed per (store, vocabulary) after a map-side combine.
    """
    vocabs = runs.select("store_id", "vocab_size").distinct()
    outside = F.size(F.filter("ids", lambda x: (x < 0) | (x >= F.col("vocab_size"))))
    stats = chunks.join(vocabs, "store_id").groupBy("store_id", "vocab_size").agg(
        F.max(F.array_max("ids")).cast("long").alias("max_id"),
        F.sum(outside).cast("long").alias("out_of_range"),
    )
    valid = manifests.where("valid").select("store_id", F.col("eos_token_id").alias("m_eos"))
    out = runs.join(stats, ["store_id", "vocab_size"], "left").join(valid, "store_id", "left")
    eos = F.when(F.col("m_eos").isNotNull(), F.col("eos_token_id") == F.col("m_eos"))
    oor = F.coalesce(F.col("out_of_range"), F.lit(0)).cast("long")
    return out.select(
        "run_id", "store_id", "vocab_size", "max_id", oor.alias("out_of_range"), eos.alias("eos_matches"),
        ((oor == 0) & F.coalesce(eos, F.lit(True))).alias("ok"),
    )


def eos_audit(frequency: DataFrame, lengths: DataFrame, manifests: DataFrame) -> DataFrame:
    """Separator check per store from the id frequencies.

    ``eos_id`` (manifest's, else 3), ``eos_count``, ``mean_doc_tokens`` =
    T / eos_count, ``most_frequent_id`` (ties: smaller id),
    ``eos_is_most_frequent``.
    """
    valid = manifests.where("valid").select("store_id", F.col("eos_token_id").alias("m_eos"))
    top = frequency.groupBy("store_id").agg(
        F.max_by("token_id", F.struct(F.col("n"), -F.col("token_id"))).alias("most_frequent_id")
    )
    stores = lengths.join(valid, "store_id", "left").withColumn(
        "eos_id", F.coalesce(F.col("m_eos"), F.lit(EOS_ID)).cast("long"))
    eos_n = frequency.join(stores.select("store_id", "eos_id"), "store_id").where(
        F.col("token_id") == F.col("eos_id")).select("store_id", F.col("n").alias("eos_count"))
    out = stores.join(eos_n, "store_id", "left").join(top, "store_id", "left")
    cnt = F.coalesce(F.col("eos_count"), F.lit(0)).cast("long")
    return out.select(
        "store_id", "eos_id", cnt.alias("eos_count"),
        F.when(cnt > 0, F.col("T") / cnt).alias("mean_doc_tokens"),
        "most_frequent_id",
        (F.col("most_frequent_id") == F.col("eos_id")).alias("eos_is_most_frequent"),
    )
