"""Near-duplicate documents by an exact Jaccard join on word shingles.

Documents with equal shingle sets are one. The others are put into small groups
of similar documents, by their smallest shingle. A matrix says which tokens occur
in each group. Its tokens are slices of a document's shingle set: two sets as
alike as asked for differ in so few shingles that of one slice more at least one
is equal in both, so groups without a common token hold no partners. Slices,
unlike single shingles, do not meet because of one shared passage. Only groups
that qualify are opened: a document whose overlap with the union of a group's
shingles is too small is passed over, the others are compared in full.

Thousands of copies of one text fill many groups, which all qualify for each
other. So the groups of a token are first compared with one of them, and after
that only those that hold documents which links do not join yet.

Null texts and texts without words have an empty set and link with nothing. A
text with fewer words than a shingle has is one shingle. Repeated rows have equal
results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardloom.llm.components import components
from shardloom.llm.hashed_words import mix, text_blocks, word_hashes
from shardloom.session import write_scratch_table

#: Documents in a group, about.
GROUP = 64
#: Shingles whose tokens one task brings together, about; it takes some 100 bytes for each.
PART_SHINGLES = 1_000_000
#: Tokens that are packed at once.
PACKED_TOKENS = 1_000_000
#: Slices of a set beyond those that partners can differ in, in percent of these; the most frequent are left out again.
SPARE = 50
#: Bits that tell which documents to open; they are broadcast, 64 to a row, so that is a million small rows at most.
FILTER_BITS = 1 << 26
#: Shingles compared at once when groups are opened.
COLUMNS = 1 << 15


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles."""
    odd = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)  # no small factors, or repeated words collide
    for _, data, edges in text_blocks(column):
        hashes, first = word_hashes(data, edges)
        rolled = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for i in range(words):
            rolled += hashes[i : i + len(rolled)] * odd[i]
        rolled = mix(rolled)
        for start, stop in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if stop - start >= words:
                yield np.unique(rolled[start : stop - words + 1])
            elif stop > start:
                short = hashes[start:stop] * odd[: stop - start]
                yield mix(np.array([short.sum(dtype=np.uint64) + np.uint64(stop - start)], np.uint64))
            else:
                yield np.empty(0, np.uint64)


class SetSlicer:
    """Tokens for the matrix from sets of which ``percent`` of the union must be shared."""

    def __init__(self, percent: int):
        self.percent, self.tops, self.cuts = percent, [0, 1], {}

    def size_class(self, n: int) -> int:
        """Sets that can be alike are in the same or in neighbouring classes."""
        while self.tops[-1] < n:
            self.tops.append(max(self.tops[-1] + 1, self.tops[-1] * 100 // self.percent))
        return int(np.searchsorted(self.tops, n))

    def _slices(self, hashes: np.ndarray, size_class: int, level: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
        # The smaller of two partners has at most top shingles, so they differ in at most this many slices.
        differ = (100 - self.percent) * self.tops[size_class] // self.percent
        count = differ + 1 + -(-(differ + 1) * SPARE // 100)
        if count not in self.cuts:
            self.cuts[count] = np.array([(i << 64) // count for i in range(1, count)], np.uint64)
        ends = np.concatenate([[0], np.searchsorted(hashes, self.cuts[count]), [len(hashes)]])
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
        filled = np.flatnonzero(np.diff(ends))
        cut = (size_class << 4) + level
        names = np.arange(count, dtype=np.uint64)[filled] + np.uint64(cut << 32)
        tokens = mix((sums[ends[1:]] - sums[ends[:-1]])[filled] + mix(names + np.uint64(1)))
        spare = max(len(filled) - differ - 1, 0)
        out = [(tokens, np.full(len(tokens), (cut << 32) + spare, np.int64))]
        if len(filled) <= differ and level < 15:
            # The slices that a partner shares might all be empty; cut the same set again in another way.
            out += self._slices(np.sort(mix(hashes + np.uint64(level + 1))), size_class, level + 1)
        return out

    def tokens(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slices for partners of at least this size, and for smaller ones of the class below.

        Beside each token stands how its set was cut (the upper half) and how many
        of the tokens from that cut can be left out with all partners still found,
        if they are the most frequent ones.
        """
        if not len(hashes):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        own = self.size_class(len(hashes))
        tokens, cuts = zip(*(x for c in {own, max(own - 1, 1)} for x in self._slices(hashes, c)), strict=True)
        return np.concatenate(tokens).view(np.int64), np.concatenate(cuts)


def _identity(s: np.ndarray) -> tuple[int, int]:
    """Two numbers that tell sets apart."""
    return tuple(int(mix(x).sum(dtype=np.uint64).view(np.int64)) for x in (s, s ^ np.uint64(0x5555)))


def _bitmap(s: np.ndarray) -> bytes:
    """A bit for each range of hashes that holds a shingle; two to four ranges for each shingle."""
    size = max(3, int(2 * len(s)).bit_length())
    bits = np.zeros(1 << size, bool)
    bits[(s >> np.uint64(64 - size)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def _fold(bitmap: bytes, size: int) -> np.ndarray:
    """A bitmap with fewer, wider ranges."""
    return np.unpackbits(np.frombuffer(bitmap, np.uint8)).reshape(8 * size, -1).any(axis=1)


def _qualifies(one: list[dict], other: list[dict], percent: int) -> bool:
    """Whether some document of ``one`` can be alike to a member of ``other`` that it isn't joined with.

    Each range that a document fills and no member does stands for a shingle
    missing from the group's union, and only few may be missing.
    """
    size = min(len(m["bits"]) for m in one + other)
    others = [(m["component"], _fold(m["bits"], size)) for m in other]
    for component in {m["component"] for m in one}:
        apart = [bits for c, bits in others if c != component]
        if apart:
            union = np.logical_or.reduce(apart)
            if any(100 * int((_fold(m["bits"], size) & ~union).sum()) <= (100 - percent) * m["n"]
                   for m in one if m["component"] == component):
                return True
    return False


def _by_size(members: list[dict]) -> dict[int, list[dict]]:
    found: dict[int, list[dict]] = {}
    for m in members:
        found.setdefault(len(m["bits"]), []).append(m)
    return found


def _some_close(one: list[dict], other: list[dict], percent: int) -> bool:
    """The same question as ``_qualifies``, asked of each two documents rather than of a group's union."""
    for size, rows in _by_size(one).items():
        for other_size, columns in _by_size(other).items():
            n, k = (np.array([m["n"] for m in x]) for x in (rows, columns))
            possible = 100 * np.minimum(n[:, None], k) >= percent * np.maximum(n[:, None], k)
            possible &= np.array([m["component"] for m in rows])[:, None] != np.array([m["component"] for m in columns])
            if not possible.any():
                continue
            a, b = (np.array([_fold(m["bits"], min(size, other_size)) for m in x]) for x in (rows, columns))
            both = np.zeros(possible.shape, np.int64)
            for at in range(0, a.shape[1], COLUMNS):
                both += (a[:, at : at + COLUMNS].astype(np.float32) @ b[:, at : at + COLUMNS].T.astype(np.float32)).astype(np.int64)
            possible &= 100 * (a.sum(axis=1)[:, None] - both) <= (100 - percent) * n[:, None]
            possible &= 100 * (b.sum(axis=1) - both) <= (100 - percent) * k
            if possible.any():
                return True
    return False


def _bound(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            # One pair at a time: as Python objects, the sketches of a whole batch take many times its size.
            for one, other in zip(batch.column("members"), batch.column("other_members"), strict=True):
                a, b = one.as_py(), other.as_py()
                good.append(_qualifies(a, b, percent) and _qualifies(b, a, percent) and _some_close(a, b, percent))
            yield batch.select(["_group", "_other"]).filter(pa.array(good, pa.bool_()))
    return run


def describe(docs: DataFrame, words: int) -> DataFrame:
    """Size, identity, smallest shingle and bitmap of every document's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), *_identity(s), int(s.view(np.int64)[0]) if len(s) else None, _bitmap(s))
                    for s in shingle_sets(batch.column("text"), words)]
            *columns, bits = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns), pa.array(bits, pa.binary())],
                names=["doc_id", "n_shingles", "_one", "_two", "_least", "_bits"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, _one long, _two long, _least long, _bits binary")


def _pack_tokens(sets: dict[int, tuple[np.ndarray, np.ndarray]], parts: int) -> pa.RecordBatch:
    """A row for each part that some tokens of ``sets`` belong to."""
    tokens = np.concatenate([t for t, _ in sets.values()]).view(np.uint64)
    cuts = np.concatenate([c for _, c in sets.values()])
    owners = np.repeat(np.array(list(sets), np.int64), [len(t) for t, _ in sets.values()])
    part = (tokens % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    found, first = np.unique(part[order], return_index=True)
    split = np.split(order, first[1:])
    # Ten bits name the cut; names come again after 64 size classes, never within one set. The others hold the spare tokens.
    short = ((cuts >> 32 << 22) + np.minimum(cuts & 0xFFFFFFFF, (1 << 22) - 1)).astype(np.uint32)
    return pa.RecordBatch.from_arrays(
        [pa.array(found, pa.int64()), *(pa.array([x[k].tobytes() for k in split], pa.binary()) for x in (tokens, owners, short))],
        names=["part", "tokens", "owners", "cuts"])


def matrix_tokens(docs: DataFrame, words: int, percent: int, parts: int) -> DataFrame:
    """The tokens of all sets with the sets that have them, packed by part; equal sets of a batch mostly count once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slicer = SetSlicer(percent)
        for batch in batches:
            sets, size = {}, 0
            for s in shingle_sets(batch.column("text"), words):
                if len(s) and (one := _identity(s)[0]) not in sets:
                    sets[one] = slicer.tokens(s)
                    size += len(sets[one][0])
                if size >= PACKED_TOKENS:
                    yield _pack_tokens(sets, parts)
                    sets, size = {}, 0
            if sets:
                yield _pack_tokens(sets, parts)

    return docs.select("text").mapInArrow(run, "part long, tokens binary, owners binary, cuts binary")


SHARED = "token long, _one long, cut int, spare int, owners int, times int"


def _shared_tokens(table: pa.Table) -> pa.Table:
    """The tokens that several sets have, one for each combination of sets, with the number it stands for."""
    tokens, owners, cuts = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (
        ("tokens", np.int64), ("owners", np.int64), ("cuts", np.uint32)))
    order = np.lexsort((owners, tokens))
    tokens, owners, cuts = tokens[order], owners[order], cuts[order]
    new = np.r_[True, (tokens[1:] != tokens[:-1]) | (owners[1:] != owners[:-1])][: len(tokens)]
    tokens, owners, cuts = tokens[new], owners[new], cuts[new]
    start = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]][: len(tokens)])
    stop = np.r_[start[1:], len(tokens)][: len(start)]
    several = stop - start > 1
    chosen: dict[int, list[int]] = {}
    for a, b in zip(start[several].tolist(), stop[several].tolist(), strict=True):
        chosen.setdefault(hash((owners[a:b].tobytes(), int(cuts[a]) >> 22)), [a, b, 0])[2] += 1
    at = np.concatenate([np.arange(a, b) for a, b, _ in chosen.values()]) if chosen else np.empty(0, np.int64)
    sizes = [b - a for a, b, _ in chosen.values()]
    return pa.table({
        "token": pa.array(tokens[at], pa.int64()), "_one": pa.array(owners[at], pa.int64()),
        "cut": pa.array(cuts[at] >> 22, pa.int32()), "spare": pa.array(cuts[at] & ((1 << 22) - 1), pa.int32()),
        "owners": pa.array(np.repeat(sizes, sizes).astype(np.int32)),
        "times": pa.array(np.repeat([n for *_, n in chosen.values()], sizes).astype(np.int32))})


def without_common(shared: DataFrame) -> DataFrame:
    """``shared`` tokens without those most frequent ones that each set can spare.

    All sets leave tokens out in the same order, so the rarest token that two
    partners share stays with both. Pages whose template makes up less than about
    half of each thus don't meet by the template alone, however many there are.
    """
    order = Window.partitionBy("_one", "cut").orderBy(F.desc("owners"), "token")
    return shared.withColumn("_passed", F.sum("times").over(order)).where("_passed > spare").select("token", "_one")


def _pack_groups(words: int):
    """Store of each group its shingles once, and a bit for each document that has one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, members in zip(batch.column("_group"), batch.column("m"), strict=True):
                ids, wanted, texts = (members.values.field(c) for c in ("doc_id", "_one", "text"))
                # Repeated rows count once. A doc_id may have come with several texts; the group wants one of them.
                rows = {i: s.view(np.int64) for i, one, s in zip(
                    ids.to_pylist(), wanted.to_pylist(), shingle_sets(texts, words), strict=True) if _identity(s)[0] == one}
                if not rows:
                    continue
                sets = list(rows.values())
                union, column = np.unique(np.concatenate(sets), return_inverse=True)
                has = np.zeros((len(sets), len(union)), bool)
                has[np.repeat(np.arange(len(sets)), [len(s) for s in sets]), column] = True
                yield pa.RecordBatch.from_arrays(
                    [pa.array([group.as_py()], pa.int64()), pa.array([list(rows)], pa.list_(pa.int64())),
                     pa.array([union.tobytes()], pa.binary()), pa.array([np.packbits(has, axis=1).tobytes()], pa.binary())],
                    names=["_group", "ids", "shingles", "members"])
    return run


def _unpack(ids: list[int], shingles: bytes, members: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A group's shingles, which documents have them, and the size of each document's set."""
    union = np.frombuffer(shingles, np.int64)
    has = np.unpackbits(np.frombuffer(members, np.uint8).reshape(len(ids), -1), axis=1, count=len(union)).astype(bool)
    return union, has, has.sum(axis=1)


def _linked(one: tuple, other: tuple | None, percent: int) -> list[tuple[int, int]]:
    """Links that join the documents of two opened groups, or of one group if ``other`` is missing."""
    ids, partners = one[0], one[0] if other is None else other[0]
    union, has, size = _unpack(*one)
    other_union, other_has, other_size = (union, has, size) if other is None else _unpack(*other)
    _, here, there = np.intersect1d(union, other_union, assume_unique=True, return_indices=True)
    # A document's overlap with the union of the other group bounds its overlap with each member.
    queries = np.flatnonzero(100 * has[:, here].sum(axis=1) >= percent * size)
    common = np.zeros((len(queries), len(partners)), np.int64)
    for at in range(0, len(here), COLUMNS):
        left = has[np.ix_(queries, here[at : at + COLUMNS])].astype(np.float32)
        common += (left @ other_has[:, there[at : at + COLUMNS]].T.astype(np.float32)).astype(np.int64)
    alike = 100 * common >= percent * (size[queries][:, None] + other_size[None, :] - common)
    head: dict[int, int] = {}

    def find(i: int) -> int:
        while (up := head.get(i, i)) != i:
            i = up
        return i

    out = []
    for i, j in zip(*np.nonzero(alike), strict=True):
        a, b = find(ids[queries[i]]), find(partners[j])
        if a != b:  # links between documents that are joined already add nothing
            head[max(a, b)] = min(a, b)
            out.append((ids[queries[i]], partners[j]))
    return out


def _open_groups(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for k in range(batch.num_rows):
                ids, shingles, members, *other = (batch.column(c)[k].as_py() for c in (
                    "ids", "shingles", "members", "other_ids", "other_shingles", "other_members"))
                found += _linked((ids, shingles, members), None if other[0] is None else tuple(other), percent)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])
    return run


def qualifying(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` of groups that can hold a link between documents of different components."""
    met = pairs.select("_group").union(pairs.select("_other")).distinct()
    sketches = write_scratch_table(members.join(met, "_group").groupBy("_group").agg(F.collect_list(
        F.struct(F.col("n_shingles").alias("n"), F.col("_bits").alias("bits"), "component")).alias("members")), "group-sketches")
    return (pairs.join(sketches, "_group").join(sketches.select(
        F.col("_group").alias("_other"), F.col("members").alias("other_members")), "_other")
        .select("_group", "_other", "members", "other_members").mapInArrow(_bound(percent), "_group long, _other long"))


def only_likely(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most of those whose doc_id ``wanted`` lacks, so that a join shuffles fewer texts.

    With far more wanted documents than ``FILTER_BITS`` all pass.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    word, place = F.shiftright(bit, 6), F.pmod(bit, F.lit(64)).cast("int")
    bits = (wanted.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), place).alias("_bit"))
            .groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    return (docs.withColumn("_word", word).join(F.broadcast(bits), "_word")
            .where(F.getbit("_bits", place) == 1).select(*docs.columns))


def open_groups(docs: DataFrame, members: DataFrame, pairs: DataFrame, words: int, percent: int, inside: bool) -> DataFrame:
    """Links ``a, b`` that join the alike documents of each pair of groups and, if ``inside``, of each single group."""
    opened = pairs.select("_group").union(pairs.select("_other"))
    if inside:
        opened = opened.union(members.groupBy("_group").count().where("count > 1").select("_group"))
    wanted = write_scratch_table(members.select("doc_id", "_one", "_group").join(opened.distinct(), "_group"), "opened-members")
    groups = write_scratch_table(
        only_likely(docs.select("doc_id", "text"), wanted).join(wanted, "doc_id").select("_group", "doc_id", "_one", "text")
        .groupBy("_group").agg(F.collect_list(F.struct("doc_id", "_one", "text")).alias("m"))
        .mapInArrow(_pack_groups(words), "_group long, ids array<long>, shingles binary, members binary"), "opened-groups")
    second = groups.select(*[F.col(c).alias("_other" if c == "_group" else f"other_{c}") for c in groups.columns])
    # A hub has many partners. They travel to it, or it would be copied for each of them.
    both = pairs.join(second, "_other").join(groups, "_group").select(
        "ids", "shingles", "members", "other_ids", "other_shingles", "other_members")
    links = both.mapInArrow(_open_groups(percent), "a long, b long")
    if inside:
        single = groups.where("size(ids) > 1").select(
            "ids", "shingles", "members", F.lit(None).cast("array<long>").alias("other_ids"),
            F.lit(None).cast("binary").alias("other_shingles"), F.lit(None).cast("binary").alias("other_members"))
        links = links.union(single.mapInArrow(_open_groups(percent), "a long, b long"))
    return write_scratch_table(links, "group-links")


def pairs_apart(lists: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of groups with a common token, without those whose documents are all joined already."""
    whole = members.groupBy("_group").agg(F.min("component").alias("low"), F.max("component").alias("high")).select(
        "_group", F.when(F.col("low") == F.col("high"), F.col("low")).alias("whole"))
    # Lists with equal hashes are put together, which only adds pairs to look at.
    named = (lists.select(F.xxhash64("groups").alias("list"), F.explode("groups").alias("_group")).join(whole, "_group")
             .groupBy("list").agg(F.min("whole").alias("low"), F.max("whole").alias("high"), F.count_if(F.isnull("whole")).alias("mixed"),
                                  F.collect_list(F.struct("_group", "whole")).alias("groups"))
             .where("mixed > 0 or low != high"))
    partners = F.transform("groups", lambda g: F.struct(g["_group"].alias("_group"), F.transform(
        F.filter("groups", lambda h: (h["_group"] > g["_group"]) & F.coalesce(h["whole"] != g["whole"], F.lit(True))),
        lambda h: h["_group"]).alias("others")))
    return named.select(F.inline(partners)).select("_group", F.explode("others").alias("_other")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row.

    Two documents link when their sets share at least ``percent`` of their
    union. ``component_id`` is the smallest doc_id that links reach.
    """
    described = write_scratch_table(describe(docs, words), "shingle-sets")
    same = ["n_shingles", "_one", "_two"]
    unique = write_scratch_table(described.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(
        F.min("doc_id").alias("first_id"), F.first("_least").alias("_least"), F.first("_bits").alias("_bits")), "distinct-sets")

    crowds = unique.groupBy("_least").agg(F.ceil(F.count("*") / GROUP).alias("_parts"))
    members = write_scratch_table(unique.join(crowds, "_least").select(
        F.col("first_id").alias("doc_id"), "_one", "n_shingles", "_bits",
        F.xxhash64("_least", F.pmod(F.xxhash64("first_id"), F.col("_parts"))).alias("_group")), "set-groups")

    parts = (described.agg(F.sum("n_shingles")).first()[0] or 0) // PART_SHINGLES + 1
    shared = without_common(matrix_tokens(docs, words, percent, parts).groupBy("part").applyInArrow(_shared_tokens, SHARED))
    lists = write_scratch_table(
        shared.join(members.select("_one", "_group"), "_one").groupBy("token")
        .agg(F.sort_array(F.collect_set("_group")).alias("groups")).where("size(groups) > 1")
        .select("groups").distinct(), "token-groups")

    hubs = write_scratch_table(lists.select(
        F.col("groups")[0].alias("_group"), F.explode(F.slice("groups", 2, F.size("groups") - 1)).alias("_other")).distinct(), "hub-pairs")
    pairs = write_scratch_table(qualifying(hubs, members.withColumn("component", F.col("doc_id")), percent), "group-pairs")
    links = open_groups(docs, members, pairs, words, percent, inside=True)
    found = write_scratch_table(components(links), "hub-components")

    joined = write_scratch_table(members.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                                 .withColumn("component", F.coalesce("component", "doc_id")), "joined-members")
    apart = write_scratch_table(
        pairs_apart(lists, joined).join(hubs, ["_group", "_other"], "left_anti"), "apart-pairs")
    pairs = write_scratch_table(qualifying(apart, joined, percent), "group-pairs")
    if not pairs.isEmpty():
        links = open_groups(docs, members, pairs, words, percent, inside=False)
        found = components(links.unionByName(found.select(F.col("id").alias("a"), F.col("component").alias("b"))))
    found = found.withColumnRenamed("id", "first_id")
    named = unique.drop("_least", "_bits").join(found, "first_id", "left").withColumn("component", F.coalesce("component", "first_id"))
    return described.select("doc_id", *same).join(named, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_first(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the first document, by doc_id, of each component.

    Rows that share a doc_id, or have none, are told apart by their texts and come
    after all others. Wholly repeated rows stay or go together.
    """
    unclear = write_scratch_table(
        docs.groupBy(F.col("doc_id").alias("_unclear")).count().where("count > 1 or _unclear is null").select("_unclear"), "unclear-ids")
    packed = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_document"))
    if not unclear.isEmpty():
        own = F.xxhash64("doc_id", "text").bitwiseAND((1 << 61) - 1) + F.lit(1 << 62)
        packed = packed.join(unclear.withColumn("_known", F.lit(True)), F.col("doc_id").eqNullSafe(F.col("_unclear")), "left").select(
            F.when(F.col("_known"), own).otherwise(F.col("doc_id")).alias("doc_id"), "text", "_document")
    later = near_duplicates(packed.select("doc_id", "text"), words, percent).where("component_id != doc_id").select("doc_id")
    return packed.join(write_scratch_table(later, "later-copies"), "doc_id", "left_anti").select("_document.*")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of ``documents`` that share nine tenths of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=90)
