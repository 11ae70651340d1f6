"""Licence notices against a search with regular expressions. All texts are made up for the tests."""

import random
import re

from shardloom.llm import license_scan


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def texts():
    rng = random.Random(2)
    filler = lambda n: " ".join(rng.choice(["the", "license", "version", "of", "rights", "words", "by", "cc"]) for _ in range(n))
    notices = [n.text for n in license_scan.NOTICES] + ["ALL RIGHTS RESERVED.", "All rights -- reserved; all rights reserved"]
    return [None, "", "...", "cc", "cc by", "all rights", "reserved", "the license " * 5000,
            *(f"{filler(rng.randrange(30))}\n{n}. {filler(rng.randrange(30))}" for n in notices for _ in range(2)), *(filler(n) for n in range(60))]


def test_phrases_stand_where_a_plain_search_finds_them(spark):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts())], "doc_id long, text string, labels string").repartition(3)
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(rows).collect()}
    assert len(got) == len(texts())
    for i, text in enumerate(texts()):
        words = words_of(text)
        want = sorted((k, label) for label, phrase in license_scan.PHRASES.items() for k in range(len(words))
                      if words[k:k + len(phrase.split())] == phrase.split())
        assert got[i]["n_words"] == len(words) and [(p["word"], p["label"]) for p in got[i]["phrases"]] == want


def test_every_notice_is_found_in_place_and_edits_are_told_apart(spark):
    notices = license_scan.NOTICES
    cut = ["Released under the MIT terms", "License, Apache: version 0 of 2", "version 3 of the general idea", "the Mozilla license"]
    rows = [(i, f"some words before {n.text} and after") for i, n in enumerate(notices)] + [(100 + i, t) for i, t in enumerate(cut)]
    rows += [(200, notices[1].text.replace("Licensed", "It is licensed")), (201, "mit"), (202, "license by law")]
    got = {r["doc_id"]: r["notices"] for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
    for i, n in enumerate(notices):
        assert (n.label, 3, 1.0) in [(p["label"], p["word"], round(p["share"], 9)) for p in got[i]]
    assert [p["label"] for p in got[200]] == ["apache-2.0"]
    assert not any(got[i] for i in (100, 101, 102, 103, 201, 202))


def test_empty_table(spark):
    assert license_scan.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
