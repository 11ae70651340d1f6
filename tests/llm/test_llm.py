"""Corpus operators against brute force, the tokenizers library and held-out labels.

All texts here are made up for the tests; some are deliberately odd.
"""

import collections
import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shardloom.llm import (content_sort, page_text, phrase_dedup, quality_rules, raking, shingle_join, slot_shards,
                           speculative_bpe, token_counts, toxicity)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _head string, rule string"


def texts():
    rng = random.Random(5)
    words = ["alpha", "beta", "gamma", "Straße", "日本", "x1", "the", "of", "and"] + [f"w{i}" for i in range(300)]
    make = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = make(120), make(30)
    near = [" ".join("changed" if k == i * 7 else w for k, w in enumerate(base.split())) for i in range(12)]
    return [None, "", " \n\t", "one", "one two", "same text", "sametext", "a a a a a a a", "x" * 3000, "ab " * 400,
            base, base, base + " ", *near, *(make(40) + "\n" + passage + "\n" + make(40) for _ in range(8)),
            "<|endoftext|> it's\x85\xa0fine  ", make(4000), *(make(n) for n in range(1, 30))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None, "h", "r") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_tokens_agree_with_the_library(docs):
    library = token_counts.load_tokenizer(TOKENIZER)
    counts, encoded = by_id(token_counts.count_tokens(docs, TOKENIZER)), by_id(speculative_bpe.encode_documents(docs, TOKENIZER, True))
    for i, text in enumerate(texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert counts[i]["n_tokens"] == len(ids) == encoded[i]["n_tokens"]
        assert encoded[i]["ids"] == ids
        assert encoded[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_pieces_between_spaces_have_the_tokens_of_the_whole_text():
    library, counter, rng = token_counts.load_tokenizer(TOKENIZER), token_counts.TokenCounter(TOKENIZER), random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "B", "1", "é", "!", "\xa0", "'s", "\x85", "\x1c", " x"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_huge_texts_are_spliced_and_overlaps_widened():
    library = token_counts.load_tokenizer(TOKENIZER)
    for text in ("".join(t or "" for t in texts()), "ab" * 700, "<|endoftext|>'re " * 90):
        for chunk, overlap in ((64, 32), (30, 20)):
            assert token_counts.count_huge(library, text, chunk, overlap) == len(library.encode(text, add_special_tokens=False).ids)


def test_page_text():
    html = ("<body><nav>menu</nav><div class='post-12'><article><h1>Title &amp; more</h1><p>First\n part<br>here <b>bold</b>"
            "<p>Second &lt;p&gt;<div class=ad>buy</div><script>x='</p>'</script></article></div><div id=comments>nice</div><footer>c")
    assert page_text.parse_page(html).text(None) == "Title & more\nFirst part here bold\nSecond <p>"
    assert page_text.parse_page(None).text("x") == page_text.parse_page("").text(None) == ""


@pytest.mark.parametrize("start,end", [
    ("<div class='content has-sidebar'>", "</div>"), ("<div class='page no-comments'>", "</div>"),
    ("<div class=sidebar-layout><article>", "</article></div>"), ("<div id=widget><div class=banner>", "</div></div>")])
def test_names_of_noise_do_not_hide_the_article(start, end):
    body = "long body " * 40
    html = f"<body>{start}<h1 class=page-header>Title</h1><p>{body}</p><div class=sidebar>side</div>{end}<div id=comments>{'nice ' * 20}</div>"
    assert page_text.parse_page(html).text(None) == f"Title\n{body.strip()}"


def test_title_and_lead_beside_the_content_are_kept():
    body = "long body " * 40
    html = f"<body><div><h1>Title</h1><p>Lead</p><p class=ad>buy</p><div class=content><p>{body}</p></div></div><div class=box><p>other</p></div>"
    assert page_text.parse_page(html).text(None) == f"Title\nLead\n{body.strip()}"


def test_pages_follow_their_host(spark):
    page = lambda body: f"<body><div class=main-col>{body}</div><div class=box>{'side words ' * 9}</div></body>"
    rows = [(i, "http://h.example/" + str(i), page(f"<p>{'long body ' * 40}{i}</p>")) for i in range(5)]
    rows += [(9, "http://h.example/9", page("<p>" + "short but main " * 4 + "</p>")), (10, None, None)]
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[9] == ("short but main " * 4).strip() and found[10] == "" and len(found) == 7


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_near_duplicates(docs, words, percent):
    sets = {}
    for i, text in enumerate(texts()):
        w = words_of(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[i] = {tuple(w[k:k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    head = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    head[a] = min(head[a], head[b])
    got = by_id(shingle_join.near_duplicates(docs, words, percent))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(s), head[i]) for i, s in sets.items()}


def test_pages_of_one_template_meet_in_few_pairs(spark):
    """Made-up pages that share two fifths of their words; each tenth one has a near copy."""
    rng, template = random.Random(2), " ".join(f"menu{i}" for i in range(80))
    pages = [template + " " + " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(120)) for _ in range(600)]
    pages += [page + " more" for page in pages[::10]]
    docs = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string").repartition(4)
    shared = shingle_join.matrix_tokens(docs, 5, 80, 3).groupBy("part").applyInArrow(shingle_join._shared_tokens, shingle_join.SHARED)
    pairs = lambda tokens: sum(r["n"] * (r["n"] - 1) // 2 for r in tokens.groupBy("token").agg({"_one": "count"}).toDF("token", "n").collect())
    assert pairs(shared) > 100_000 > 10_000 > pairs(shingle_join.without_common(shared))
    got = {i: r["component_id"] for i, r in by_id(shingle_join.near_duplicates(docs, 5, 80)).items()}
    assert got == {i: i if i < 600 else (i - 600) * 10 for i in range(len(pages))}


def peak_mb(work):
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_near_duplicate_tasks_take_little_memory():
    """A part of the matrix, and a batch with many pairs of groups of made-up sketches."""
    n, rng = shingle_join.PART_SHINGLES, np.random.default_rng(1)
    part = pa.table({"tokens": [rng.integers(1 << 62, size=n).tobytes()], "owners": [np.arange(n).tobytes()], "cuts": [bytes(4 * n)]})
    assert peak_mb(lambda: shingle_join._shared_tokens(part)) < 150

    groups = [[{"n": 100, "bits": rng.bytes(32), "component": 64 * g + i} for i in range(64)] for g in range(2)]
    batch = pa.RecordBatch.from_pydict({"_group": [1] * 300, "_other": [2] * 300, "members": groups[:1] * 300, "other_members": groups[1:] * 300})
    assert peak_mb(lambda: list(shingle_join._bound(80)(iter([batch])))) < 5


def test_documents_with_a_shared_or_missing_id_are_told_apart(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(3, text), (5, text + " more"), (5, "another text about quite different things"), (None, text + " end"), (None, "alone"), (None, None)]
    kept = shingle_join.keep_first(spark.createDataFrame(rows, "doc_id long, text string").repartition(2)).collect()
    assert {tuple(r) for r in kept} == {rows[0], rows[2], rows[4], rows[5]}


def test_repeated_passages(docs):
    raw, first = {i: (t or "").encode() for i, t in enumerate(texts())}, {}
    for i, b in raw.items():
        for p in range(len(b) - 49):
            first.setdefault(b[p:p + 50], i)
    got = by_id(phrase_dedup.remove_repeats(docs, 1 << 14))
    for i, b in raw.items():
        gone = bytearray(len(b))
        for p in range(len(b) - 49):
            if first[b[p:p + 50]] < i:
                gone[p:p + 50] = b"\1" * 50
        assert got[i]["kept"] == bytes(c for c, g in zip(b, gone) if not g)
        assert (got[i]["n_removed"], got[i]["n_spans"]) == (sum(gone), len([s for s in bytes(gone).split(b"\0") if s]))


def test_copies_send_their_phrases_once():
    text = " ".join(f"word{i}" for i in range(200))
    table = pa.table({"doc_id": list(range(300)), "text": [text] * 300, "row_key": list(range(300))})
    data, edges = phrase_dedup._texts(table)
    triggers = phrase_dedup.phrases(data, edges)[2] >> np.uint64(1)
    sent = phrase_dedup._dictionary(1)((pa.scalar(0),), table, pa.table({"triggers": [triggers.tobytes()]}))
    assert 0 < sum(len(b) for b in sent.column("bytes").to_pylist() if b) < 10 * len(text)


def test_exact_copies(docs):
    groups = collections.defaultdict(list)
    for i, text in enumerate(texts()):
        groups["".join(words_of(text))].append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    assert {i: (r["keep_id"], r["group_size"]) for i, r in by_id(content_sort.group_copies(docs)).items()} == want
    kept = content_sort.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({k for k, _ in want.values()})


def test_shards_have_equal_bytes_and_no_gaps(docs):
    rows, by_shard = slot_shards.assign_shards(docs, shards=3).collect(), collections.defaultdict(list)
    for r in rows:
        by_shard[r["shard"]].append(r["slot"])
    assert len(rows) == len(texts()) and all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    grown = slot_shards.rebalance(slot_shards.even_map(4, 64), [10] * 64, 5)
    assert sum(a != b for a, b in zip(grown, slot_shards.even_map(4, 64))) <= 13 and 4 in grown


def test_statistics_and_rules(docs, spark):
    got = by_id(quality_rules.text_statistics(docs))
    for i, text in enumerate(texts()):
        w = words_of(text)
        windows = collections.Counter(zip(w, w[1:], w[2:]))
        inside = {k + d for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for d in range(3)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(w), sum(map(len, w)), len(inside))
    rows = [dict.fromkeys(quality_rules.FEATURES, 1.0) | {"symbols_per_word": k / 100, "bad": int(k > 80)} for k in range(100)]
    rules = quality_rules.learn_rules(rows)
    assert rules and all(any(r.holds(x) for r in rules) == bool(x["bad"]) for x in rows if not 75 < x["symbols_per_word"] * 100 < 90)
    assert quality_rules.learn_rules([]) == []


def test_toxicity_on_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    rows = (toxicity.toxicity_scores(spark, folder).where("held_out")
            .join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("score", "toxic").collect())
    good, bad = ([r["score"] for r in rows if r["toxic"] == t] for t in (0, 1))
    assert sum(b > g for b in bad for g in good) > 0.9 * len(bad) * len(good)


def test_mixing_moves_shares_to_their_targets(spark):
    rows = [(i, "word " * 20, "en" if i % 10 else "de", f"s{i % 4}") for i in range(4000)]
    mixed = raking.mix(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"),
                       {"en": 0.8, "de": 0.2}, {"prose": 1.0}, keep=0.4).where("sampled").collect()
    assert abs(len(mixed) / 4000 - 0.4) < 0.05
    assert abs(sum(r["lang"] == "de" for r in mixed) / len(mixed) - 0.2) < 0.04


def test_mixing_weighs_documents_by_their_real_tokens(docs, spark):
    library = token_counts.load_tokenizer(TOKENIZER)
    got = by_id(raking.mix(docs))
    assert {i: r["n_tokens"] for i, r in got.items()} == {
        i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts())}
    # Made-up texts of equal bytes, where one language has several times the tokens of the other.
    text = {"en": "the people of the world " * 5, "de": "q7#Zx9!k" * 15}
    rows = [(i, text[lang], lang, "s") for i in range(4000) for lang in ["de" if i % 2 else "en"]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = raking.mix(table, {"en": 0.5, "de": 0.5}, {"prose": 1.0}, keep=0.3).where("sampled").collect()
    size = {lang: len(library.encode(t, add_special_tokens=False).ids) for lang, t in text.items()}
    tokens = collections.Counter()
    for r in mixed:
        tokens[r["lang"]] += size[r["lang"]]
    assert abs(tokens["de"] / tokens.total() - 0.5) < 0.05


def test_nulls_and_empty_tables(docs, spark):
    labels = spark.createDataFrame([(10, 1, 0), (None, None, None)], "doc_id long, quality int, toxic int")
    for table in (docs.limit(0), docs.selectExpr("cast(null as bigint) as doc_id", *docs.columns[1:]).limit(5)):
        n = table.count()
        for result in (token_counts.count_tokens(table, TOKENIZER), speculative_bpe.encode_documents(table, TOKENIZER),
                       shingle_join.near_duplicates(table), phrase_dedup.remove_repeats(table), content_sort.group_copies(table),
                       slot_shards.assign_shards(table), quality_rules.judge(table, labels), raking.mix(table),
                       toxicity.score(table, toxicity.train(table, labels))):
            assert result.count() == n


def test_filtering_keeps_columns_whose_names_clash(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (quality_rules.keep_good(docs, labels), raking.sample(docs), shingle_join.keep_first(docs)):
        assert result.columns == docs.columns and 0 < result.count() < len(texts())
