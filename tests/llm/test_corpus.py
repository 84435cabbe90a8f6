"""Corpus operators against brute-force versions and held-out labels. All texts here are made up for the tests."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_boilerplate, keep_one_of_each_group
from strata.llm import html_extraction, language_id, packing, pii, queries
from strata.llm.decontamination import find_contamination
from strata.llm.line_dedup import drop_boilerplate_lines
from strata.llm.ngram_join import link_documents
from strata.llm.quality_classifier import score_quality, train_quality
from strata.llm.quality_rules import judge_quality
from strata.llm.url_filters import UrlRule, beta_bound, host_reputation, judge_urls

DOCS = "doc_id long, text string, lang string, source string, quality string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(seed=1, count=120):
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("ka", "lo", "Mi", "ré", "x") for b in ("n", "ta", "po", "ü", "zz", "9")]
    out = [None, "", " \n\t", "one", "One two", "one TWO", "\u00a0 two words", "ab " * 40, "😀 é\n" * 9]
    while len(out) < count:
        kind = rng.random()
        if kind < 0.4 and out[-1]:
            parts = out[-1].split(" ")
            parts[rng.randrange(len(parts))] = "changed"
            out.append(" ".join(parts))
        elif kind < 0.5:
            out.append(rng.choice(out))
        else:
            out.append(" ".join(rng.choices(words, k=rng.choice([5, 30, 80, 300]))))
    return out


def frame(spark, rows, empty=False):
    """Rows with a null source and a column called as one that an operator adds."""
    made = [(i, t, "en", None if i == 3 else f"s{i % 3}", "extra") for i, t in enumerate(rows)]
    return spark.createDataFrame([] if empty else made, DOCS)


def test_quality_statistics(spark):
    def brute(text):
        words = WORD.findall(text or "")
        seen = collections.Counter(tuple(words[i: i + 8]) for i in range(len(words) - 7))
        hit = {j for i in range(len(words) - 7) if seen[tuple(words[i: i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(hit)

    docs = texts()
    got = {r.doc_id: r.quality for r in judge_quality(frame(spark, docs)).collect()}
    for i, text in enumerate(docs):
        q = got[i]
        assert (q.n_words, q.word_chars, q.n_dup_lines, q.n_repeat_words) == brute(text)
        assert ("too_few_words" in q.failed_base) == (q.n_words < 20) and not (q.failed_base and q.kept)
    assert judge_quality(frame(spark, [], empty=True)).count() == 0


def test_url_rules_and_reputation(spark):
    bad = [("http://bad.a.com/1", True)] * 60 + [("http://ok.b.org/1", False)] * 90 + [("http://new.c.com/", True)]
    bad += [("http://good.d.com/1", False)] * 200
    reputation = host_reputation(spark.createDataFrame([*bad, (None, True), ("x", None)], "url string, bad boolean"))
    urls = ["http://bad.a.com/x", "https://ok.b.org", "http://new.c.com/y", None, "nohost", "HTTP://W.Example.NET/en/1?q",
            "http://example.net", "ftp://net/x#y", "http://xnet/", "a://b/c://d/e"]
    rules = (UrlRule("net/", "block"), UrlRule("example.net/en/", "allow"))
    pages = spark.createDataFrame([(u, "own") for u in urls], "url string, host string")
    got = [r.url_filter for r in judge_urls(pages.coalesce(1), reputation, rules).collect()]
    by = {(g.host, g.path): (g.rule, g.verdict) for g in got}
    assert by == {("bad.a.com", "/x"): (None, "block"), ("ok.b.org", ""): (None, "allow"),
                  ("new.c.com", "/y"): (None, "allow"), ("", ""): (None, "allow"),
                  ("w.example.net", "/en/1"): ("example.net/en/", "allow"), ("example.net", ""): (None, "allow"),
                  ("net", "/x"): ("net/", "block"), ("xnet", "/"): (None, "allow"), ("b", "/c://d/e"): (None, "allow")}
    nothing = host_reputation(spark.createDataFrame([], "url string, bad boolean"))
    assert judge_urls(pages, nothing).where("url_filter.verdict = 'allow'").count() == len(urls)


def test_reputation_follows_the_evidence(spark):
    """Half of all pages are bad, and hosts differ a lot; the estimates are recomputed host by host."""
    pages = [(f"http://h{i}.{'dark' if i % 2 else 'fair'}{i % 6}.com/{k}", (k % 20 > 0) == (i % 2 > 0))
             for i in range(60) for k in range(20)]
    pages += [("http://single.fair0.com/", True), ("http://mild.dark1.com/", False), ("http://www.x.co.uk/", True)]
    labelled = spark.createDataFrame(pages, "url string, bad boolean")
    got = {(r.level, r.name): r for r in host_reputation(labelled).collect()}
    assert {n for level, n in got if level == "suffix"} == {"com", "co.uk"} and ("domain", "x.co.uk") in got

    def groups(key):
        found = collections.defaultdict(lambda: [0, 0])
        for url, bad in pages:
            found[key(url.split("/")[2])][0] += 1
            found[key(url.split("/")[2])][1] += bad
        return found

    suffix = lambda h: "co.uk" if h.endswith("co.uk") else "com"
    domain = lambda h: h.partition(".")[2]
    total = [len(pages), sum(b for _, b in pages)]
    above, strength, expected = {"": (*total, 0.5)}, 1.0, {}
    for level, key, parent in (("suffix", suffix, lambda n: ""), ("domain", domain, suffix), ("host", str, domain)):
        found = groups(key)
        own = {k: (above[parent(k)][1] - b + strength * above[parent(k)][2]) / (above[parent(k)][0] - n + strength)
               for k, (n, b) in found.items()}
        spread = sum((b - n * own[k]) ** 2 - n * own[k] * (1 - own[k]) for k, (n, b) in found.items())
        alike = spread / sum(n * (n - 1) * own[k] * (1 - own[k]) for k, (n, b) in found.items())
        strength = 1 / min(max(alike, 1e-6), 0.9) - 1
        above = {k: (n, b, own[k]) for k, (n, b) in found.items()}
        expected |= {(level, k): (b + strength * own[k]) / (n + strength) for k, (n, b) in found.items()}
    for key, rate in expected.items():
        assert abs(got[key].bad_rate - rate) < 1e-9 and got[key].bad_low <= rate
    hosts = ["h1.dark1.com", "h0.fair0.com", "single.fair0.com", "new.dark1.com", "new.fair0.com"]
    urls = spark.createDataFrame([(f"http://{h}/",) for h in hosts], "url string")
    said = {r.url_filter.host: r.url_filter.verdict for r in judge_urls(urls, host_reputation(labelled)).collect()}
    assert said == dict(zip(hosts, ["block", "allow", "allow", "block", "allow"], strict=True))


def test_beta_bounds_leave_the_stated_share_below():
    rng = np.random.default_rng(1)
    for a, b in ((0.3, 0.4), (2, 1), (5, 90), (300, 700), (9000, 1000)):
        low = beta_bound(np.array([float(a)]), np.array([float(b)]), 0.95)[0]
        assert abs((rng.beta(a, b, 200_000) < low).mean() - 0.05) < 0.003


@pytest.mark.parametrize("percent", [90, 80])
def test_ngram_join_links_exactly(spark, percent):
    docs = texts(5, 260)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for t in docs:
        w = WORD.findall((t or "").translate(lower))
        sets.append({tuple(w[i: i + 3]) for i in range(max(len(w) - 2, 1))} if w else set())
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(frame(spark, docs), 3, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert len(set(group)) < len(docs) - 40


def test_ngram_join_links_short_texts_through_their_common_part(spark):
    """Variants with one more word link to the text they extend (10 of 11 runs), not to each other (10 of 12)."""
    docs, families = [], 60
    for family in range(families):
        text = " ".join(f"w{family}x{i}" for i in range(12))
        docs += [text, *(f"{text} v{i}" for i in range(30))]
    got = {r.doc_id: r.component_id for r in link_documents(frame(spark, docs)).collect()}
    assert got == {i: i - i % 31 for i in range(31 * families)}


def test_one_of_each_group_of_near_copies_stays(spark):
    """Two of 100 words changed: 86 of 106 five-word runs are shared, but only 92 of 104 three-word runs."""
    words = [f"w{i}" for i in range(100)]
    changed = [f"new{i}" if i in (30, 60) else w for i, w in enumerate(words)]
    docs = frame(spark, [" ".join(words), " ".join(changed), " ".join(reversed(words))])
    assert sorted(r.doc_id for r in keep_one_of_each_group(spark, docs, "").collect()) == [0, 2]


def test_ngram_join_of_nothing(spark):
    assert link_documents(frame(spark, [], empty=True)).count() == 0
    odd = spark.createDataFrame([(None, "a b c d"), (2, "a b c d"), (2, "a b c d")], "doc_id long, text string")
    assert sorted(map(str, (r.component_id for r in link_documents(odd).collect()))) == ["2", "2", "None"]


@pytest.mark.parametrize("query,label,least", [(queries.quality_classifier, "quality", 0.93),
                                               (queries.language_id, "lang", 0.97)])
def test_held_out_accuracy(spark, data_root, query, label, least):
    folder = os.path.join(data_root, "sf0.1")
    known = queries.read(spark, folder, "labels" if label == "quality" else "documents").select("doc_id", label)
    said = query(spark, folder).where("held_out").join(known, "doc_id")
    answer = "predicted" if label == "quality" else "lang_pred"
    assert said.agg(F.avg((F.col(answer) == F.col(label)).cast("int"))).first()[0] > least


def test_classifiers_without_labels_or_text(spark):
    docs = frame(spark, texts())
    model = train_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert score_quality(docs, model).where("quality_score BETWEEN 0 AND 1").count() == docs.count()
    model = language_id.train_language(docs)
    said = {r.doc_id: r.language.lang for r in language_id.identify_language(docs, model).collect()}
    assert [said[i] for i in range(4)] == ["und", "und", "und", "en"]
    silent = language_id.train_language(docs.withColumn("lang", F.lit(None).cast("string")))
    assert language_id.identify_language(docs, silent).where("language.lang = 'und'").count() == docs.count()


def test_contamination(spark):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    rng = random.Random(3)
    passage = [" ".join(rng.choices("abcdefghij", k=k)) for k in (1, 3, 12, 13, 14, 40, 40)]
    items = [*enumerate(passage), (50, None), (51, ""), (None, "z"), (5, passage[5])]
    docs = [None, "", "z", passage[2], passage[4][:-2], "z " * 30 + passage[5] + " y", *texts(8, 20)]
    docs += [" ".join(rng.choices(["q", "r", *passage[1:]], k=6)) for _ in range(30)] + [passage[5]] * 2
    windows = collections.defaultdict(set)
    for i, text in items:
        w = words(text)
        for k in range(len(w) - min(13, len(w)) + 1) if w and i is not None else ():
            windows[tuple(w[k: k + 13])].add(str(i))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r.contamination for r in find_contamination(frame(spark, docs), benchmark).collect()}
    for i, text in enumerate(docs):
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if at := windows.get(tuple(w[k: k + n])):
                    hit.update(range(k, k + n))
                    found |= at
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (len(w), len(hit), sorted(found))
        assert got[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))
    assert find_contamination(frame(spark, docs), benchmark.limit(0)).where("contamination.n_hit > 0").count() == 0


def test_personal_data(spark):
    def digits(v):
        return re.sub("[^0-9]", "", v)

    def luhn(v):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits(v)[::-1])) % 10 == 0

    strict = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and luhn(v)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)}
    docs = [None, "", "a@b.c+d@e.f x@y", "1.2.3.4.5.6.7.8 300.1.1.1 0001.02.3.4", "4111 1111 1111 1111 4111-1111-1111-1111",
            "é😀 a.b@c.de 😀 +1 (988) 555-2485", "+123456789012 +1234567890123", "9" * 5000, "1 " * 3000, "a" * 9000 + "@b.c",
            "x@y.z " * 500, "a@b.c@d.e 1.2.3.4@x.yz", "call me at 415-555-0134 now, order 12-34-56", *texts(4, 20)]
    found = pii.find_personal_data(frame(spark, docs), pii.train_spans(spark))
    rows = found.withColumn("clean", pii.redact(F.col("text"), F.col("personal_data"))).collect()
    for r in rows:
        want = sorted((m.start(), n, k, m.end()) for n, (k, (p, ok)) in enumerate(strict.items())
                      for m in re.finditer(p, r.text or "") if ok(m.group()))
        assert [(s.start, s.kind, s.end) for s in r.personal_data if s.strict] == [(a, k, b) for a, _, k, b in want]
    by = {r.doc_id: r for r in rows}
    assert by[5].clean == "é😀 <email> 😀 <phone>"
    assert by[12].clean == "call me at <phone> now, order 12-34-56"


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    docs = [*texts(6, 60), "a   b  ", "<|endoftext|> x", "word " * 9000, *(c * 1_000_001 for c in " \n\t")]
    path = queries.byte_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(frame(spark, docs), path).collect()
    ids = collections.defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        own = np.frombuffer(p.ids, "<u4")
        assert p.start == len(ids[p.doc_id]) and p.length == len(own) and p.ids_crc32 == zlib.crc32(p.ids)
        ids[p.doc_id] += own.tolist()
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(docs)}
    sequences = collections.defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences[p.sequence_id]
        sequences[p.sequence_id] += p.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sequences.values())
    assert packing.pack_documents(frame(spark, [], empty=True), path).count() == 0


def test_hilbert_neighbours_touch():
    corner = np.array([[a, b, c] for a in range(8) for b in range(8) for c in range(8)])
    path = corner[np.argsort(packing.hilbert_keys(corner))]
    assert set(np.abs(np.diff(path, axis=0)).sum(1)) == {1}


def test_main_text(spark):
    model = html_extraction.default_model()
    right = total = 0
    for html, main in html_extraction.labelled_pages(150, seed=77):
        blocks = html_extraction.leaf_blocks(html)
        labels = model.labels(html_extraction.block_features(blocks))
        right, total = right + sum((b[0] in main) == x for b, x in zip(blocks, labels, strict=True)), total + len(blocks)
    assert right > 0.97 * total
    page = ("<head><title>t</title></head><nav><a href='/'>Home</a></nav><article><h1>A &amp; b</h1><p>First\n  line<b>s</b>."
            "<p>Second.<script>x()</script><div class=ad>Buy now.</div></article><footer>&copy; x</footer>")
    deep = "<div>" * 50_000 + page
    pages = spark.createDataFrame([(page,), (None,), ("",), (page.replace("</head>", ""),), (deep,), ("<p",)], "html string")
    got = [r.main_text for r in html_extraction.extract_main_text(pages.coalesce(1), model).collect()]
    assert got[:5] == ["A & b\nFirst lines.\nSecond.", "", "", got[0], got[0]]


def test_boilerplate_lines(spark):
    rows = [(i, f"Body number {i}\nAll rights reserved\n\nMore {i}", "a") for i in range(20)]
    rows += [(100 + i, "Copied page\nwith two lines", "a") for i in range(30)]
    rows += [(200, "All rights reserved", "a"), (201, "All rights reserved\nx", "b"), (202, None, "a"), (203, "y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.line_dedup.text for r in drop_boilerplate_lines(docs, max_share=0.3).collect()}
    assert got == {i: f"Body number {i}\n\nMore {i}" if i < 20 else t for i, t, _ in rows}
    assert drop_boilerplate_lines(docs.limit(0)).count() == 0


def test_one_page_keeps_a_long_passage(spark):
    passage, short = (" ".join(f"p{i}" for i in range(n)) for n in (51, 50))
    rows = [(i, f"Own line {i}\n{passage} \n{short}", f"site{i}") for i in range(4)]
    rows += [(10 + i, f"{passage}x\nA copied page", f"site{i}") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.line_dedup for r in drop_boilerplate_lines(docs).collect()}
    assert sorted(got[i].n_dropped for i in range(4)) == [0, 1, 1, 1]
    assert all(got[i].text == (t if not got[i].n_dropped else f"Own line {i}\n{short}") for i, t, _ in rows)


def test_every_long_passage_stays_somewhere(spark):
    rng = random.Random(9)
    passages = [" ".join(f"p{k}x{i}" for i in range(55)) for k in range(12)]
    rows = [(i, "\n".join([f"Own line {i}", *rng.sample(passages, rng.randint(0, 4))]), rng.choice(["a", "a", "a", "b", None]))
            for i in range(60)]
    rows += [(100 + i, f"Only {i}\n{passages[0]}x", "c") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = [r.line_dedup.text.split("\n") for r in drop_boilerplate_lines(docs, max_share=0.05).collect()]
    for line in {x for _, t, _ in rows for x in t.split("\n")}:
        assert sum(line in kept for kept in got) == 1


def test_near_copies_go_before_their_common_passages(spark):
    line = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passage = line("p", 60)
    rows = [f"{passage}\n{line('a', 99)} {end}" for end in ("one", "two")] + [f"{line('b', 90)}\n{passage}"]
    docs = frame(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    got = keep_one_of_each_group(spark, drop_boilerplate(spark, docs, ""), "").collect()
    assert sorted(r.doc_id for r in got) == [0, 2]
    assert sum(passage in r.text for r in got) == 1 and all(r.n_chars == len(r.text) for r in got)
