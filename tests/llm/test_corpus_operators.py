"""Corpus operators on small made-up texts, against brute force, round trips and held-out rows."""

from __future__ import annotations

import os
import random
import re
import string

import pytest

from panelkit.llm import decontaminate, jaccard_groups, language_spans, merkle, packing
from panelkit.llm import quality_gam, repeated_text, secret_scan, token_counts, url_rules
from panelkit.llm.components import connected_components
from panelkit.llm.deep_shallow import blind_trie_order, deep_shallow_order
from panelkit.llm.word_encoder import tokenizer_file

WORDS = [a + b for a in "ka lo mi ne su ta vo re".split() for b in "ran dol sit mek fup".split()]


def prose(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(50)) for _ in range(n))


ODD = [None, "", " ", "\n\n", "x", "Ünï ©", "it's\tTHE end.", "a" * 5000, "a b c d e f"]


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 300)
    texts = [*ODD, base, base, base + " one more", prose(2, 300), prose(3, 40) + " " + base[:900], prose(4, 3000)]
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    # an extra column with a name that the operators use themselves
    return spark.createDataFrame([*rows, rows[9]], "doc_id long, text string, node string").repartition(3)


@pytest.fixture(scope="module")
def definition():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file("word_bpe_49k.json")


def texts_of(df):
    return [(r["doc_id"], r["text"] or "") for r in df.collect()]


def test_components_of_a_chain_a_star_and_a_pair(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 150)] + [(201, 200), (7, 7), (300, 300)]
    got = dict(connected_components(spark.createDataFrame(edges, "src long, dst long")).collect())
    expected = {i: 0 for i in range(51)} | {i: 100 for i in range(100, 150)} | {200: 200, 201: 200}
    assert got == expected


def test_url_rules_and_aliases(spark):
    urls = [
        "http://Shop.EXAMPLE.com/en/1",
        "https://www.example.com/en/1?x=1",
        "http://old.org/a",
        "http://old.org/b",
        "http://lone.org/",
        "mailto:x",
        None,
    ]
    html = '<link href="http://bad.net/es/9" rel="canonical">'
    pages = spark.createDataFrame([(i, u, html if i == 2 else None) for i, u in enumerate(urls)], "page_id int, url string, html string")
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.page_links(pages), rules).collect()}
    assert got[0] == ("shop.example.com", "example.com/en/", "block")
    assert got[1] == ("www.example.com", "www.example.com/en/", "allow")
    assert got[2] == ("old.org", None, "block")
    assert got[3] == ("old.org", None, "allow")
    assert [got[i] for i in (5, 6)] == [("", None, "allow")] * 2


def test_languages_and_spans(spark):
    one = ["the house and the garden of the man " * 3, "this thing that they said with the others " * 3]
    two = ["der garten und das haus des mannes " * 3, "nicht auch noch ein schönes zimmer für die gäste " * 3]
    rows = [(t, "en") for t in one] + [(t, "de") for t in two]
    model = language_spans.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    asked = [one[0] + two[0], "the other house", None, "123 !?", "ein haus für gäste"]
    df = spark.createDataFrame(list(enumerate(asked)), "doc_id int, text string")
    got = {r.doc_id: r for r in language_spans.identify_languages(df, model).collect()}
    assert [s.lang for s in got[0].spans] == ["en", "de"]
    assert (got[1].lang, got[4].lang, got[2].lang, got[3].lang) == ("en", "de", "und", "und")


def test_quality_model_separates_classes_on_held_out_rows():
    import numpy as np

    random_values = np.random.default_rng(5).normal(size=(2000, 4))
    labels = ((random_values[:, 0] > 0) ^ (random_values[:, 1] > 0)).astype(int)  # needs the pair
    model = quality_gam.fit_additive_model(random_values[:1500], labels[:1500])
    assert ((model.score(random_values[1500:]) >= 0.5) == labels[1500:]).mean() > 0.9
    assert quality_gam.fit_additive_model(np.zeros((0, 4)), np.zeros(0)).score(np.zeros((1, 4)))[0] == 0.5


def test_token_counts_and_pieces_match_the_library(docs, definition):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(definition)
    ids = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts_of(docs)}
    counts = token_counts.count_tokens(docs, definition).collect()
    assert len(counts) == docs.count() and all(r.n_tokens == len(ids[r.doc_id]) for r in counts)
    for r in packing.pack_documents(docs, definition, longest=64).collect():
        own = [int.from_bytes(r.tokens[i : i + 4], "little") for i in range(0, len(r.tokens), 4)]
        assert own == [*ids[r.doc_id], 2][r.start : r.start + r.length]
        assert r.length & (r.length - 1) == 0


def test_fingerprints(spark):
    a = "First one. Second one.\nNew line.\n\nOther part. The end."
    rows = [(a, a), (a, a.replace("end", "END")), (a, "all else"), ("", ""), (None, ""), ("a\n\nb", "a\n\n\nb")]
    from pyspark.sql import functions as F

    prints = [merkle.fingerprint(merkle.merkle_tree(F.col(c))) for c in ("a", "b")]
    changed = merkle.changed_paragraphs(merkle.merkle_tree(F.col("a")), merkle.merkle_tree(F.col("b")))
    df = spark.createDataFrame(rows, "a string, b string").select(
        merkle.likeness(*prints).alias("near"), changed.alias("at"), (prints[0] == prints[1]).alias("same")
    )
    got = df.collect()
    assert [r.near for r in got[:5]] == [1.0, pytest.approx(5 / 6), 0.0, 1.0, 1.0]
    assert [r.same for r in got] == [True, False, False, True, True, False]
    assert [tuple(x) for x in got[1]["at"]] == [(1, 0)]


def test_secrets(spark):
    # these credentials are made up for the test
    key = "q7Zp2XvB9kLmT4wRs8NdYc3H"
    texts = [
        "token=token :abcdefg",
        'Password: "hunter22" and AKIA' + "Q1W2" * 4,
        "see " + "0f" * 14 + " here",
        "use " + key + " now",
        "an extraordinarily-long-identifier stays",
        None,
    ]
    samples = [("".join(random.Random(i).choices(string.ascii_letters + string.digits, k=30)), True) for i in range(200)]
    samples += [(w, False) for w in "extraordinarily long identifier stays with ordinary words".split() * 20]
    ratios = secret_scan.likelihood_ratios(spark.createDataFrame(samples, "value string, random boolean"))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = secret_scan.scan_secrets(df, ratios)
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secret_spans] for r in found.collect()}
    assert got[0] == [] and got[4] == [] and got[5] == []
    assert [k for k, _, _ in got[1]] == ["assign", "access"]
    assert got[2] == [("hex", 4, 32)] and got[3] == [("random", 4, 4 + len(key))]
    clean = found.select(secret_scan.redact(found.text, found.secret_spans).alias("t")).collect()
    assert clean[2].t == "see [SECRET] here"


def test_similar_documents_match_brute_force(docs):
    def shingles(text):
        words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = {i: shingles(t) for i, t in texts_of(docs)}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = jaccard_groups.similar_documents(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), component[i]) for i in sets}


def test_benchmark_items_are_found_with_few_edits(spark):
    item = prose(9, 40)
    words = item.split()
    changed = " ".join([*words[:10], "other", *words[11:25], *words[26:]])
    texts = [prose(10, 200) + " " + item.upper() + " " + prose(11, 50), prose(12, 30) + " " + changed, prose(13, 300), None, ""]
    found = decontaminate.find_benchmark_items(
        spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"),
        spark.createDataFrame([("a", item), ("b", None), ("c", "too short")], "item_id string, text string"),
    )
    assert sorted((r.doc_id, r.item_id, r.start_word, r.edits) for r in found.collect()) == [(0, "a", 200, 0), (1, "a", 30, 2)]


def test_repeats_match_brute_force(docs):
    texts = [(i, t.encode()) for i, t in texts_of(docs)]
    places: dict[bytes, int] = {}
    for _, data in texts:
        for at in range(len(data) - 199):
            places[data[at : at + 200]] = places.get(data[at : at + 200], 0) + 1
    expected = []
    for i, data in texts:
        gone = set()
        for at in range(len(data) - 199):
            if places[data[at : at + 200]] > 1:
                gone.update(range(at, at + 200))
        expected.append((i, bytes(b for at, b in enumerate(data) if at not in gone)))
    got = [(r.doc_id, bytes(r.kept)) for r in repeated_text.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(expected)


def test_deep_shallow_sort():
    chosen = random.Random(3)
    start = bytes(chosen.choices(b"ab", k=150))
    strings = [start[: chosen.randrange(150)] + bytes(chosen.choices(b"ab", k=4)) for _ in range(300)]
    assert [strings[i] for i in deep_shallow_order(strings)] == sorted(strings)
    assert [strings[i] for i in blind_trie_order(strings, list(range(300)))] == sorted(strings)


def test_empty_tables(spark, definition):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert token_counts.count_tokens(none, definition).count() == 0
    assert packing.pack_documents(none, definition).count() == 0
    assert language_spans.identify_languages(none, language_spans.fit_languages(none)).count() == 0
    assert jaccard_groups.similar_documents(none).count() == 0
    assert repeated_text.remove_repeats(none).count() == 0
    assert decontaminate.find_benchmark_items(none, none, item_id_col="doc_id").count() == 0
