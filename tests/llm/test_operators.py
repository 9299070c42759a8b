"""Operators against brute force, exact round trips and held-out accuracy, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm import byte_bpe, language, maxent_lm, packing, quality, repetition, simhash, toxicity, url_rules, vector_search
from shopflow.llm.components import connected_components
from shopflow.llm.jobs import tokenizer_path


def words_of(text):
    return (text or "").encode().split()


def test_packing_cuts_every_text_into_powers_of_two(odd_documents, odd_texts):
    rows = packing.pack_power_of_two(odd_documents, tokenizer_path("word_bpe_49k.json"), context=256).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    assert len({row.sequence_id for row in rows}) == len(rows)
    for i, text in enumerate(odd_texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted((row.start, row.length, bytes(row.ids), row.doc_tokens) for row in rows if row.doc_id == i)
        copies = 2 if i == 5 else 1
        assert all(length & (length - 1) == 0 and length <= 256 for _, length, _, _ in pieces)
        assert sum(length for _, length, _, _ in pieces) == copies * len(want)
        assert {total for *_, total in pieces} == {len(want)}
        assert np.frombuffer(b"".join(ids for _, _, ids, _ in pieces[::copies]), "<u4").tolist() == want


def repeats_by_force(words):
    """Longest repeat from each word on, found by comparing all pairs of starts."""
    longest = [0] * len(words)
    for i in range(len(words)):
        for j in range(i + 1, len(words)):
            n = 0
            while j + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            longest[i], longest[j] = max(longest[i], n), max(longest[j], n)
    return longest


def test_repetition_matches_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("abc" if i % 2 else "abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(0, 90))) for i in range(60)]
    rows = repetition.repetition_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        words = texts[row.doc_id].split()
        longest = repeats_by_force(words)
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        inside = {i + j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(5)}
        spans = {i + j for i, n in enumerate(longest) if n >= repetition.MIN_REPEAT for j in range(n)}
        assert (row.n_words, row.n_repeat_words, row.longest_repeat) == (len(words), len(inside), max(longest, default=0))
        assert row.covered == pytest.approx(len(spans) / max(1, len(words)))
        assert row.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))


def test_long_repeats_fail_texts_that_pass_the_base_rule(spark):
    """Made-up texts of distinct words in which some passages come twice."""
    def text(words, passages, length):
        plain = [f"w{i}" for i in range(words)]
        return " ".join(plain + [word for i in range(passages) for word in [*plain[i * 50:i * 50 + length], f"end{i}"]])

    texts = [text(2000, 8, 20), text(500, 1, 40), text(500, 3, 12)]
    rows = repetition.repetition_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(row.base_failed, row.kept) for row in rows] == [(False, False), (False, False), (False, True)]


def test_repetition_counts_of_odd_texts(odd_documents, odd_texts):
    for row in repetition.repetition_rules(odd_documents).collect():
        text = odd_texts[row.doc_id]
        words = words_of(text)
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        assert row.n_words == len(words) and row.word_chars == sum(len(word.decode()) for word in words)
        assert row.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert not (row.base_failed and row.kept)


def test_byte_bpe_equals_tiktoken_and_decodes_exactly(odd_documents, odd_texts):
    rank_file = tokenizer_path("byte_bpe_50k.tiktoken")
    ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(rank_file)) if token}
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.encode_decode(odd_documents, rank_file).collect()
    assert len(rows) == len(odd_texts) + 1
    for row in rows:
        text = odd_texts[row.doc_id] or ""
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    ids = byte_bpe.encode_text(F.col("text"), rank_file)
    assert odd_documents.where(byte_bpe.decode_ids(ids, rank_file) != F.coalesce("text", F.lit("")).cast("binary")).count() == 0


def fingerprint_by_force(text):
    words = [word.decode() for word in (text or "").encode().lower().split()]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_of_odd_texts(odd_documents, odd_texts):
    rows = simhash.near_duplicates(odd_documents).collect()
    prints = [fingerprint_by_force(text) for text in odd_texts]
    assert len(rows) == len(odd_texts) + 1
    for row in rows:
        assert row.fingerprint == f"{prints[row.doc_id]:016x}"
    groups = {row.doc_id: row.component_id for row in rows}
    assert groups[5] == groups[6] == 5 and groups[0] == groups[1] == groups[2] == 0


def test_larger_tables_share_more_bits():
    assert [simhash.enough_blocks(3, nodes) for nodes in (0, 10**8, 10**9, 10**12)] == [4, 4, 5, 6]
    assert simhash.enough_blocks(0, 10**9) == 1
    assert min(mask.bit_count() for mask in simhash.shared_masks(3, 6)) >= 30


@pytest.mark.parametrize("blocks", [None, 5, 6])
def test_fingerprint_links_miss_none_and_crowded_cells_are_sliced(spark, monkeypatch, blocks):
    """Every link of a comparison of all pairs joins the same groups, also when cells are cut into small slices."""
    monkeypatch.setattr(simhash, "CELL", 40)
    monkeypatch.setattr(simhash, "SLICE", 16)
    monkeypatch.setattr(simhash, "TILE", 8)
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for base in list(prints)[:40]:
        for _ in range(5):
            base ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(base)
    nodes = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(sorted(prints))]
    links = simhash.link_fingerprints(spark.createDataFrame(nodes, "print long, node long"), 3, blocks)
    found = {row.node: row.component for row in connected_components(links).collect()}
    ordered, root = sorted(prints), list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i in range(len(ordered)):
            for j in range(i):
                if (ordered[i] ^ ordered[j]).bit_count() <= 3 and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    assert [found.get(i, i) for i in range(len(root))] == root


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (900, 900)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 201), 0), 501: 500}


def test_vector_search_equals_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 50)
    monkeypatch.setattr(vector_search, "QUERIES", 7)
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.2, (300, 8)).astype(np.float32)
    vectors[100:140] = vectors[0]
    rows = [(i, [float(x) for x in v], "extra") for i, v in enumerate(vectors)]
    rows += [(1000, None, ""), (1010, [1.0, None] * 4, ""), (1020, [float("nan")] * 8, ""), (1030, [float("inf")] * 8, "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found = {(row.query_id, row.rank): (row.vec_id, row.score) for row in vector_search.top_k(table, F.col("vec_id") % 10 == 0).collect()}
    whole = np.floor(256 * vectors.astype(float)).astype(np.int64)
    want = {}
    for query in range(0, 300, 10):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        want.update({(query, rank + 1): (i, scores[i]) for rank, i in enumerate(best)})
    assert found == want
    assert vector_search.top_k(table.where("vec_id = 0"), F.lit(True)).count() == 0


def judge_by_force(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]
    fits = [(len(h + p), h + p, action) for action, h, p in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_url_rules_pick_the_longest_fit(spark):
    urls = [None, "", "no scheme", "http://", "https://a.example.org/es/1?x", "HTTP://EXAMPLE.ORG/en/12", "http://example.org/en/2", "http://badexample.org/es/",
            "http://x.com/fr/a", "http://x.com/de/#t", "http://x.com/DE/", "http://com/de/", "http://org", "http://x.org?q=/es/", "http://a://b.org/x",
            "http://m.ads-track.example.com/en/1", "http://x.net/cgi-bin/a", "http://x.net/a\nb", "http://x.com:80/de/"]
    rows = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    for row in rows:
        host, path, rule, action = judge_by_force(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule), urls[row.page_id]
        assert action is None or row.verdict == action
    verdicts = {urls[row.page_id]: row.verdict for row in rows}
    assert verdicts[None] == "allow" and verdicts["http://m.ads-track.example.com/en/1"] == verdicts["http://x.net/cgi-bin/a"] == "block"


def test_login_pages_are_blocked_whichever_token_is_rarest(spark):
    urls = ["http://x.net/wp-login.php5", "http://x.net/wp-login.php", "http://x.net/wp/login"]
    rows = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert [row.verdict for row in sorted(rows, key=lambda row: row.page_id)] == ["block", "block", "allow"]


def test_thousands_of_rules_decide_as_if_all_were_run(spark):
    """Rules and addresses are drawn from few made-up words, so that most addresses match several rules."""
    rng = random.Random(3)
    words = ["ads", "ad", "shop", "news", "x", "a1", "login", "img", "track", "b"]

    def host():
        return ".".join([*rng.choices(words, k=2), rng.choice(["com", "org", "net"])])

    def path(least=0):
        return "/" + "".join(rng.choice(words) + rng.choice("/-._") for _ in range(rng.randint(least, 3)))

    lines = ["# made-up rules", ""]
    for _ in range(3_000):
        rule = rng.choice([host() + path(1), f"/{rng.choice(words)}{rng.choice('/-._')}{path()[1:]}", f".{rng.choice(words)}.*{path()}"])
        lines.append(f"{rng.choice(['allow', 'block'])} {rule}")
    rules = url_rules.read_rules(lines)
    urls = [f"http://{host()}{path()}{rng.choice(words)}" for _ in range(1_500)]
    rows = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    searches = [(rule, re.compile(rule.pattern).search) for rule in rules]
    seen = set()
    for row in rows:
        matched = [rule for rule, search in searches if search(row.host + row.path)]
        named = max(((len(rule.name), rule.name, rule.action) for rule in matched if rule.name), default=None)
        want = named[1:] if named else (None, "block" if any(rule.action == "block" for rule in matched) else "allow")
        assert (row.rule, row.verdict) == want, urls[row.page_id]
        seen.add((named is None, row.verdict, bool(matched)))
    assert len(rows) == len(urls) and len(seen) >= 4


def test_rule_lists_with_odd_lines():
    rules = url_rules.read_rules(["block Example.org", " allow example.org/ ", "allow /docs/*.html\n"])
    assert [(rule.action, rule.name, rule.tokens) for rule in rules] == [("allow", "example.org/", ("example", "org")), ("allow", None, ("docs",))]
    for line in ("block", "deny x.org", "block *ads*"):
        with pytest.raises(ValueError):
            url_rules.read_rules([line])


def test_rules_are_indexed_by_their_rarest_token():
    rules = [url_rules.host_rule("block", "example.org", "/es/x")]
    assert url_rules.token_index(rules, {"example": 9, "org": 5, "es": 7}) == {"org": [0]}


def segmentations(word, chances):
    """Sum over all ways to cut ``word``, by recursion."""
    if not word:
        return 1.0
    return sum(chances[word[:n]] * segmentations(word[n:], chances) for n in range(1, len(word) + 1) if word[:n] in chances)


def test_word_score_sums_all_segmentations():
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "▁ab"]
    counts = np.array([[5, 1], [3, 2], [2, 8], [4, 1], [1, 1], [6, 2], [2, 9]], float)
    model = language.build_model(pieces, ["x", "y"], counts)
    shares = (counts + 0.5) / (counts.sum(axis=0) + 0.5 * len(pieces))
    for word in ("", "a", "abab", "bba"):
        for i in range(2):
            want = segmentations("▁" + word, {p: s[i] * language.LIFT ** len(p) for p, s in zip(pieces, shares, strict=True)})
            assert language.word_scores([word], model)[0, i] == pytest.approx(math.log(want))


def test_long_words_and_pieces_are_summed_whole():
    """Words far beyond any real one, against the same sum in exact fractions."""
    rng = random.Random(9)
    text = "".join(rng.choice("ab") for _ in range(400))
    pieces = ["▁", "a", "b", *{text[i:i + size] for size in (2, 5, 16) for i in range(0, 380, 7)}]
    counts = np.array([[rng.randint(1, 9), rng.randint(1, 9)] for _ in pieces], float)
    model = language.build_model(pieces, ["x", "y"], counts)
    shares = (counts + 0.5) / (counts.sum(axis=0) + 0.5 * len(pieces))
    words = [text, text[:65], text[:64], text[:31] + "?" + text[40:90], "a"]
    found = language.word_scores(words, model)
    for i in range(2):
        chance = {piece: Fraction(share) for piece, share in zip(pieces, shares[:, i], strict=True)}
        for word, scores in zip(words, found, strict=True):
            marked, sums = "▁" + word, [Fraction(1)]
            for end in range(1, len(marked) + 1):
                unknown = 0 if marked[end - 1] in chance else sums[-1] * Fraction(language.UNKNOWN)
                sums.append(unknown + sum(sums[end - size] * chance.get(marked[end - size:end], 0) for size in (1, 2, 5, 16) if size <= end))
            want = math.log(sums[-1].numerator) - math.log(sums[-1].denominator) + len(marked) * math.log(language.LIFT)
            assert scores[i] == pytest.approx(want, rel=1e-9)


def test_language_held_out_accuracy(labelled):
    documents, _ = labelled
    result = language.identify_languages(documents, tokenizer_path("piece_bpe_32k.model")).where("held_out")
    pairs = result.join(documents.select("doc_id", "lang"), "doc_id").select("lang_pred", "lang").collect()
    assert len(pairs) > 100 and sum(row.lang_pred == row.lang for row in pairs) >= 0.99 * len(pairs)


def test_toxicity_and_quality_held_out_accuracy(labelled):
    documents, labels = labelled
    scored = toxicity.score_documents(documents, labels).where("held_out").join(labels, "doc_id").collect()
    assert sum(row.predicted == row.toxic for row in scored) >= 0.97 * len(scored)
    graded = quality.grade_documents(documents, labels).where("held_out").join(labels, "doc_id").collect()
    assert sum(row.kept == (row.quality == 1) for row in graded) >= 0.97 * len(graded)


def test_ordinal_thresholds_stay_ordered():
    rng = np.random.default_rng(0)
    grades = rng.integers(0, 4, 400)
    model = quality.fit_ordinal(np.arange(400), np.full(400, 5), grades.astype(float), grades)
    assert (np.diff(model.thresholds) > 0).all() and model.weights[5] > 0


def test_language_model_counts_and_beats_word_counts(labelled):
    documents, _ = labelled
    rows = {row.doc_id: row for row in maxent_lm.score_documents(documents).collect()}
    texts = {row.doc_id: row.text.encode().lower().split() for row in documents.collect()}
    counts = Counter()
    for i, words in texts.items():
        if not rows[i].held_out:
            counts.update([*words, None])
    total = sum(counts.values())
    for i, words in texts.items():
        base = sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in [*words, None])
        assert rows[i].base_score == pytest.approx(base) and rows[i].train_tokens == total
        assert (rows[i].n_tokens, rows[i].n_known) == (len(words) + 1, sum(counts[word] > 0 for word in [*words, None]))
    held = [row for row in rows.values() if row.held_out]
    assert sum(row.score for row in held) > sum(row.base_score for row in held)


def test_chances_of_groups_and_shares_of_words_within_them_add_up_to_one():
    rng = np.random.default_rng(1)
    shape = maxent_lm.shape_for(600)
    kinds = rng.integers(0, shape.endings * shape.groups, 600)
    counts = rng.integers(1, 1000, 600)
    by_class = np.append(np.bincount(kinds, counts, shape.endings * shape.groups), 50)
    # Groups without words have a small chance too; one word stands for each.
    empty = np.flatnonzero(by_class == 0)
    share = np.concatenate([counts / by_class[kinds], np.ones(len(empty) + 1)])
    kinds = np.concatenate([kinds, empty, [len(by_class) - 1]])
    tree = maxent_lm.choices(kinds, maxent_lm.class_paths(by_class, shape))
    weights = rng.normal(size=1 << shape.bits).astype(np.float32)
    for _ in range(5):
        features = np.repeat(rng.integers(0, 1 << 32, (maxent_lm.FEATURES, 1), np.uint32), len(kinds), axis=1)
        token, _, chance, _ = maxent_lm.chances(weights, features, np.arange(len(kinds)), tree)
        assert (share * np.exp(np.bincount(token, np.log(chance), len(kinds)))).sum() == pytest.approx(1, abs=1e-4)


def test_context_favours_a_word_over_others_of_its_ending(spark):
    """Made-up texts in which each first word calls for one of thirty equally frequent words with the same ending."""
    rng = random.Random(4)
    texts = []
    for i in range(3000):
        shift = i % 2 if zlib.crc32(str(i).encode()) % 7 == 2 else 0
        pairs = [rng.randrange(30) for _ in range(20)]
        texts.append((i, " ".join(f"first{k}go then{(k + shift) % 30}at" for k in pairs)))
    held = [row for row in maxent_lm.score_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect() if row.held_out]
    fitting, swapped = ([row.score for row in held if row.doc_id % 2 == odd] for odd in (0, 1))
    assert np.mean(fitting) > np.mean(swapped) + 5


@pytest.mark.parametrize("table", ["odd_documents", "no_documents"])
def test_learned_operators_accept_odd_and_empty_tables(request, labelled, table):
    """Without a usable label every text still gets a defined result."""
    documents, labels = request.getfixturevalue(table), labelled[1].limit(0)
    n = documents.count()
    scored = toxicity.score_documents(documents, labels).collect()
    assert len(scored) == n and all(0 <= row.score <= 1 for row in scored)
    assert quality.grade_documents(documents, labels).count() == n
    assert [row.lang_pred for row in language.identify_languages(documents, tokenizer_path("piece_bpe_32k.model")).collect()] == ["und"] * n
    rows = maxent_lm.score_documents(documents).collect()
    assert len(rows) == n and all(math.isfinite(row.score) for row in rows)


def test_other_operators_accept_an_empty_table(spark, no_documents):
    assert packing.pack_power_of_two(no_documents, tokenizer_path("word_bpe_49k.json")).count() == 0
    assert repetition.repetition_rules(no_documents).count() == 0
    assert simhash.near_duplicates(no_documents).count() == 0
    assert byte_bpe.encode_decode(no_documents, tokenizer_path("byte_bpe_50k.tiktoken")).count() == 0
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
    assert vector_search.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_pipeline_drops_poor_texts_and_copies(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    columns = docs.columns
    odd = spark.createDataFrame([(10**9, None, None, None, None), (10**9 + 1, "... ###", "en", "s", 7)], docs.schema)
    docs = docs.unionByName(odd).unionByName(docs.limit(1))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert sorted(kept.columns) == sorted(columns), name
        docs = spark.createDataFrame(kept.collect(), kept.schema)
    rows = docs.collect()
    texts = [hashlib.sha256(row.text.encode()).digest() for row in rows]
    assert len(set(texts)) == len(texts) and not {10**9, 10**9 + 1} & {row.doc_id for row in rows}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).select("doc_id").distinct().count() == len(rows)
