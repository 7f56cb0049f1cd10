"""Operators on single texts against plain restatements, with odd rows."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from reelrank.llm import bpe, language, personal_data, personal_examples, quality, url_filter

#: Made up for the tests.
ODD = [None, "", " \n\t", "one", "a" * 5000, "x y " * 2000, "\x1c\x85 é　ü\n\n  z's 12345", "w1 w2 w3 w4 w5 w6 w7 w8 w9 " * 3]
SCHEMA = "doc_id long, text string, kind string, ids string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "k", "clash") for i, t in enumerate(texts)], SCHEMA)


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_rule_counts():
    random.seed(3)
    texts = ODD + [" ".join(random.choices("ab é# \n", k=300)) for _ in range(50)] + [" ".join(random.choices("ab", k=90)) for _ in range(20)]
    for text in texts:
        assert quality.text_counts(text)[:5] == plain_counts(text)


def test_forest_rejects_junk(spark):
    random.seed(5)
    good = [" ".join(random.choices("the of and river stone walked light".split(), k=200)) for _ in range(300)]
    junk = [" ".join(w.upper() + "!!" for w in t.split()) for t in good[:60]]
    docs = table(spark, good + junk + ODD)
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 360, 2)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.keep_good(docs, labels).collect()}
    assert len(kept & set(range(300))) >= 290 and len(kept & set(range(300, 360))) <= 3
    assert 360 not in kept and 361 not in kept
    assert quality.keep_good(docs, labels.limit(0)).count() >= 300
    assert quality.keep_good(docs.limit(0), labels).columns == docs.columns


def plain_spans(text):
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, low, high in ((2, r"[0-9]([\x20-]?[0-9])+", 13, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (kind == 3 or personal_examples.luhn(digits)):
                found.append((kind, *m.span()))
    return found


def test_well_formed_personal_data():
    random.seed(1)
    for _ in range(20000):
        text = "".join(random.choices("a@@..1259-+ ()", k=60))
        assert personal_data.well_formed(text) == plain_spans(text)


def test_numbers_of_any_length():
    assert personal_data.well_formed("0" * 5000 + ".1.1.1") == [(1, 0, 5006)]
    assert personal_data.well_formed("9" * 5000 + ".1.1.1") == []
    assert personal_data._shape("ab1" * 50) != personal_data._shape("ab1" * 50 + "!")


def test_likeliest_tags_of_short_chains():
    rng = np.random.default_rng(1)
    field = personal_data.Field(rng.normal(size=(personal_data.FEATURES, personal_data.TAGS)), rng.normal(size=(personal_data.TAGS,) * 2))
    texts = ["1 a 2", "x@y", "a 1 b 2"]
    data = personal_data.chains([(t, r) for t in texts for r in personal_data.runs(t)])
    own, tags, at = field.emit[data.features].sum(axis=1), field.viterbi(data).tolist(), 0
    for n in (3, 1, 4):
        def score(way):
            return sum(own[at + k, tag] for k, tag in enumerate(way)) + sum(field.move[pair] for pair in zip(way, way[1:]))

        assert tuple(tags[at : at + n]) == max(itertools.product(range(personal_data.TAGS), repeat=n), key=score)
        at += n


def test_field_finds_loose_notation(spark):
    field = personal_data.train(personal_examples.examples())
    # Invented people and numbers, in sentences that the labelled table does not have.
    loose = {
        "please mail kim at works dot org today": ["email", "kim at works dot org"],
        "please call 1 (777) 555-4242 now": ["phone", "1 (777) 555-4242"],
        "we saw 10 . 20 . 30 . 40 there": ["ip", "10 . 20 . 30 . 40"],
        "take 4929.3483.8514.6306 for it": ["card", "4929.3483.8514.6306"],
    }
    clean = ["nothing in 1999 here", "License, Version 2.0.", "a dot on 12 maps", "no 5927243074273351 is known", *ODD]
    rows = {r.text: r for r in personal_data.find(table(spark, [*loose, *clean]), field).collect()}
    for text, (kind, part) in loose.items():
        assert [(s.kind, text[s.start : s.end]) for s in rows[text].loose] == [(kind, part)] and not rows[text].well_formed
    assert all(not rows[t].loose and not rows[t].well_formed for t in clean)
    held_out = personal_examples.examples(copies=5, seed=99)
    found = personal_data.find_all([t for t, _ in held_out], field)
    assert sum(sorted(a + b) == sorted(spans) for (a, b), (_, spans) in zip(found, held_out)) > 0.9 * len(held_out)


def test_field_reads_words_far_from_digits_and_marks():
    field = personal_data.train(personal_examples.examples())
    # An invented person, and broken prose made up for the test.
    text = "They met at noon. " * 50 + "So kim (at) works.com will know. " + "At*** the%%% river&&& of### it.$$$ " * 50
    assert [(k, text[a:b]) for k, a, b in personal_data.find_all([text], field)[0][1]] == [(0, "kim (at) works.com")]
    # Words that are left out as safe are those that a search over all words puts outside too.
    rng = np.random.default_rng(2)
    for shift in (0, 2, 4, 6):
        field = personal_data.Field(rng.normal(size=(personal_data.FEATURES, personal_data.TAGS)), rng.normal(size=(personal_data.TAGS,) * 2))
        field.emit[:, 0] += shift / 3
        texts = [" ".join(rng.choice(["a", "bb", "C.", "(d)", "5"], size=n)) for n in (40, 7, 1)]
        data = personal_data.chains([(t, r) for t in texts for r in personal_data.runs(t)])
        own, tags, at = field.scores(data.features), field.viterbi(data), 0
        for n in (40, 7, 1):
            best = own[at]
            for k in range(1, n):
                best = (best[:, None] + field.move).max(axis=0) + own[at + k]
            way = tags[at : at + n]
            assert np.isclose(own[np.arange(at, at + n), way].sum() + field.move[way[:-1], way[1:]].sum(), best.max())
            at += n


def test_url_rules(spark):
    urls = {
        "https://Sub.Example.NET/en/1": ("sub.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/de/?q": ("a.example.net", "/de/", "net/", "block"),
        "http://example.com/de/x#y": ("example.com", "/de/x", "example.com/de/", "block"),
        "http://badexample.com/de/x": ("badexample.com", "/de/x", None, "allow"),
        "http://x.org/a.net/": ("x.org", "/a.net/", None, "allow"),
        "http://net": ("net", "", None, "allow"),
        "http://big-casino.example.com/": ("big-casino.example.com", "/", None, "block"),
        "http://alphabets.com/" + "long/" * 3000: ("alphabets.com", "/" + "long/" * 3000, None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, rule string")
    for r in url_filter.judge(pages).collect():
        assert (r.host, r.path, r.rule, r.verdict) == urls[r.url]
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_automaton_over_many_words():
    globs = [f"*{'ab' * 40}{k}**" for k in range(9)] + ["a*/b", "a**b", "[xy]z"]
    fits = url_filter.Automaton(globs).matches([b"c" + b"ab" * 40 + b"7/tail", b"a/c/b", b"ac/b", b"yz", b""])
    assert [[k for k, f in enumerate(row) if f] for row in fits] == [[7], [10], [9, 10], [11], []]


@pytest.fixture(scope="module")
def tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return path, tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.read_ranks(path), special_tokens={})


def test_tokens_and_back(spark, tokenizer):
    path, plain = tokenizer
    random.seed(2)
    texts = ODD + ["".join(random.choices("etaoin shrdlu'é漢1 \n", k=400)) for _ in range(40)] + ["".join(random.choices("etaoinshrdlu", k=3000))]
    for r in bpe.decode(bpe.encode(table(spark, texts), path), path).collect():
        assert list(r.ids) == plain.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
    assert bpe.encode(table(spark, texts).limit(0), path).count() == 0


def test_languages_by_compression(spark):
    random.seed(4)
    words = {"en": "the river walked with light".split(), "de": "der fluss ging mit licht und".split()}
    text = lambda lang: " ".join(random.choices(words[lang], k=60))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["en", "de"] * 100)] + [(900, None, "en"), (901, "12 %", None), (902, "Ü", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(docs, language.train(docs.where("doc_id < 100"))).collect()}
    assert all(found[i].lang_pred == lang and 0 < found[i].score <= 1 for i, _, lang in rows[100:200])
    assert [(found[i].lang_pred, found[i].rejected) for i in (900, 901)] == [("und", True)] * 2 and found[902].lang_pred in words
    assert language.identify(docs, {}).first().lang_pred == "und"
