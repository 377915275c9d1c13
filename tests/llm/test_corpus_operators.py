"""Corpus operators against plain scans, on small texts made up for the tests:
nulls, empty and long texts, repeated rows, and columns with clashing names."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from searchtide.llm import (
    language,
    merkle,
    mixing,
    personal_data,
    quality_network,
    quality_rules,
    sentence_pieces,
    simhash,
    toxicity,
    url_reputation,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, score int, size string, label string"


def words(seed: int, n: int, syllables: str = "ba de ki lo mu ne ra so tu vi") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(syllables.split(), k=r.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """(doc_id, text, lang, source) rows with odd ones among them."""
    base = [(i, words(i, 60 + i), "xx", f"s{i % 3}") for i in range(40)]
    near = base[3][1] + " ba"
    odd = [(100, None, None, None), (101, "", "xx", "s0"), (102, " \n\t ", None, "s1"), (103, near, "xx", "s2"), (3, base[3][1], "xx", "s0"),
           (104, words(5, 9000), "xx", "s0"), (104, words(5, 9000), "xx", "s0"), (None, "a b", "xx", "s1"), (105, "né +1 (930) 555-2361", "xx", None)]
    return base + odd


@pytest.fixture(scope="module")
def documents(spark, corpus):
    return spark.createDataFrame([(*r, None if r[1] is None else len(r[1]), "x", 1, "y", "z") for r in corpus], SCHEMA).repartition(4).checkpoint()


@pytest.fixture(scope="module")
def labels(spark, corpus):
    ids = sorted({r[0] for r in corpus if r[0] is not None})
    return spark.createDataFrame([(i, i % 2, i % 2) for i in ids], "doc_id long, quality int, toxic int")


def test_simhash_groups_match_all_pairs(documents, corpus):
    got = simhash.near_duplicates(documents).collect()
    prints = [simhash.fingerprint(t) for _, t, _, _ in corpus]
    group = list(range(len(corpus)))
    for _ in corpus:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    smallest = {g: min((r[0] for r, h in zip(corpus, group) if h == g and r[0] is not None), default=None) for g in group}
    want = Counter((r[0], f"{p:016x}", smallest[g]) for r, p, g in zip(corpus, prints, group))
    assert Counter(map(tuple, got)) == want
    kept = simhash.keep_one_per_group(documents)
    assert kept.columns == documents.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter(smallest.values())


def test_one_document_of_a_group_stays_even_if_its_id_repeats(spark):
    story, other = "one two three four five six seven eight", "quite another text that nobody has copied so far"
    rows = [(1, story), (2, other), (2, story), (None, story), (None, "a text without any id of its own")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in kept if r["doc_id"]) == [(1, story), (2, other)]
    assert [r["text"] for r in kept if r["doc_id"] is None] == [rows[-1][1]]


def test_large_groups_are_linked_without_all_pairs():
    r = np.random.default_rng(0)
    near = np.unique(np.uint64(1) << r.integers(0, 64, 500).astype(np.uint64))
    points = np.unique(np.concatenate((near, r.integers(0, 2**63, 500).astype(np.uint64))))
    left, right = simhash.links_within(points, 4)
    assert (np.bitwise_count(left ^ right) <= 4).all() and len(near) - 1 <= len(left) < len(points)


def test_mix_meets_targets(documents, corpus):
    rows = mixing.mix_counts(documents, block_words=16).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix_counts(documents.repartition(7), block_words=16).collect()), key=str)
    assert len(rows) == len(corpus) and all(r["taken"] <= 3 * r["size"] for r in rows)
    sizes = Counter()
    for _, text, _, source in corpus:
        sizes[source] += len((text or "").split())
    taken = Counter()
    for r in rows:
        taken[r["source_size"], r["target"]] += r["taken"]
    assert sorted(k[0] for k in taken) == sorted(sizes.values())
    assert all(abs(n - target) <= 33 for (_, target), n in taken.items())
    mixed = mixing.mix_documents(documents, block_words=16)
    assert mixed.columns == documents.columns
    parts = mixed.select("doc_id", "text", "n_chars").collect()
    whole = {}
    for i, text, *_ in corpus:
        whole.setdefault(i, []).append(text or "")
    assert all(any(p["text"] in t for t in whole[p["doc_id"]]) and p["n_chars"] == len(p["text"]) for p in parts)
    assert abs(sum(len(p["text"].split()) for p in parts) - sum(sizes.values())) < 100


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutation_reaches_every_block_once(size):
    assert sorted(mixing.permuted(np.arange(size), size, 9).tolist()) == list(range(size))


def test_personal_data_formats(spark):
    # Made-up addresses and numbers.
    text = "é me.x@mail.example.com, b@c.d_e@f.gh 10.0.0.255 1.2.3.999, 4111-1111-1111-1112, +1 (930) 555-2361 +12"
    df = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id int, text string")
    model = personal_data.PersonalDataModel()
    spans = {r["doc_id"]: [(personal_data.KINDS[s["rank"]], text[s["start"] : s["end"]]) for s in r["spans"]] for r in personal_data.with_personal_data(df, model).collect()}
    assert spans == {
        1: [("email", "me.x@mail.example.com"), ("email", "b@c.d"), ("email", "_e@f.gh"), ("ip", "10.0.0.255"), ("phone", "+1 (930) 555-2361")],
        2: [],
        3: [],
    }
    card = spark.createDataFrame([("x 4111 1111 1111 1111 y",)], "text string")
    assert personal_data.redact(card, model).first()["text"] == "x <CARD> y"
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(df, model).collect()}
    assert clean[1].startswith("é <EMAIL>, <EMAIL><EMAIL> <IP> 1.2.3.999, ") and clean[2] is None and clean[3] == ""


def test_trained_trees_add_loose_formats(spark):
    # Made-up numbers in made-up sentences.
    r = random.Random(1)
    phone = lambda: f"+1 ({r.randint(200, 999)}) 555-{r.randint(1000, 9999)}"
    rows = [(i, f"{words(i, 5)} call {phone()} {words(i, 3)} {r.randint(1000, 99999)} items") for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id int, text string")
    model = personal_data.train(df)
    assert "phone" in model.thresholds
    loose = spark.createDataFrame([(1, "please call (212) 555-1234 now"), (2, "we sold 12345 items")], "doc_id int, text string")
    found = {x["doc_id"]: len(x["spans"]) for x in personal_data.with_personal_data(loose, model).collect()}
    assert found[1] >= 1 and found[2] == 0
    text = personal_data.with_personal_data(loose, model)._jdf.queryExecution().toString()
    assert "Python" not in text and "Arrow" not in text


def test_loose_spellings_in_the_corpus_do_not_count_against_themselves(spark):
    # Made-up numbers and addresses: half of the texts write them loosely.
    r = random.Random(2)
    phone = lambda i: f"{'+1 ' if i % 2 else ''}({r.randint(200, 999)}) 555-{r.randint(1000, 9999)}"
    email = lambda i: f"{words(i, 1)}{'@' if i % 2 else ' (at) '}mail.example.com"
    rows = [(i, f"{words(i, 5)} {phone(i)} {words(i, 3)} {email(i)} {words(i, 2)} {r.randint(1000, 99999999)} items, 2019-{r.randint(10, 12)}-{r.randint(10, 28)}") for i in range(800)]
    df = spark.createDataFrame(rows, "doc_id int, text string")
    found = personal_data.with_personal_data(df, personal_data.train(df)).collect()
    assert all([personal_data.KINDS[s["rank"]] for s in x["spans"]] == ["phone", "email"] for x in found)


def test_training_searches_texts_in_all_partitions(spark):
    df = spark.range(60).selectExpr("id AS doc_id", "concat('call +1 (212) 555-', 1000 + id) AS text").repartition(12).checkpoint()
    spark.sparkContext.setJobGroup("personal-data", "training")
    personal_data.train(df, trees=1)
    spark.sparkContext.setJobGroup("", "")
    status = spark.sparkContext.statusTracker()
    stages = {s for j in status.getJobIdsForGroup("personal-data") for s in status.getJobInfo(j).stageIds}
    # One stage counts the texts, the other searches them.
    assert sum(info.numTasks == 12 for info in map(status.getStageInfo, stages) if info and info.numCompletedTasks) == 2


def test_rule_counts_match_plain_loops(documents, labels, corpus):
    def counts(text):
        found, lines, seen = text.split(), 0, set()
        three = Counter(zip(found, found[1:], found[2:]))
        covered = {i + k for i in range(len(found) - 2) if three[tuple(found[i : i + 3])] > 1 for k in range(3)}
        for line in text.split("\n"):
            lines += bool(line.split()) and line in seen
            seen.add(line)
        return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(covered)

    rows = quality_rules.check_quality(documents, quality_rules.train(documents, labels, steps=5)).collect()
    assert Counter((r["doc_id"], *(r[c] for c in quality_rules.COUNTS)) for r in rows) == Counter((i, *counts(t or "")) for i, t, _, _ in corpus)


def test_toxic_passages_are_found_where_they_stand(spark):
    # Made-up insults.
    rows = [(i, words(i, 80) + (" zzug, zzugly zzark" if i % 4 == 0 else "") + " " + words(i + 999, 80), int(i % 4 == 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(df.drop("toxic"), df.select("doc_id", "toxic").where("doc_id < 400"))
    new = {r["doc_id"]: r for r in toxicity.score_toxicity(df.where("doc_id >= 400"), model).collect()}
    assert all((new[i]["score"] >= 0.7) == bool(toxic) for i, _, toxic in rows[400:])
    span = new[400]["passages"][0]
    assert rows[400][1][span["start"] : span["end"]] == "zzug, zzugly zzark"
    assert toxicity.drop_toxic(df, model).count() == 450


def test_toxic_words_beside_typographic_signs_and_in_unspaced_text(spark):
    # Made-up insults, and made-up strings of Chinese and Thai characters.
    r = random.Random(3)
    chars = lambda first, n: "".join(chr(first + r.randrange(40)) for _ in range(n))
    rows = []
    for i in range(900):
        toxic = int(i % 4 == 0)
        first, insult = [(None, "zzug zzugly zzark"), (0x4E00, "龍龜龍龜鼠"), (0x0E01, "ฯะาำฯะาำ")][i % 3]
        if first is None:
            if i >= 600:
                insult = "“zzug”—zzugly…\u00a0‘zzark’"
            text = f"{words(i, 80)} {insult if toxic else ''} {words(i + 999, 80)}"
        else:
            text = chars(first, 80) + insult * toxic + chars(first, 80)
        rows.append((i, text, toxic))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(df.drop("toxic"), df.select("doc_id", "toxic").where("doc_id < 600"))
    got = {x["doc_id"]: x["score"] for x in toxicity.score_toxicity(df.where("doc_id >= 600"), model).collect()}
    assert all((got[i] >= 0.7) == bool(toxic) for i, _, toxic in rows[600:])


def test_maximal_segments_match_definition():
    r = np.random.default_rng(4)
    for _ in range(200):
        scores = r.integers(-5, 6, 12).astype(float)
        total, at = np.concatenate(([0], np.cumsum(scores))), np.flatnonzero(scores > 0)

        def split(low, high):
            best = max(((total[j] - total[i], i - j, i, j) for i in range(low, high) for j in range(i + 1, high + 1)), default=(0,))
            return [] if best[0] <= 0 else [*split(low, best[2]), best[0], *split(best[3], high)]

        got = [s for _, _, s in toxicity.maximal_segments(total[at], total[at + 1])]
        assert sum(got) == pytest.approx(sum(split(0, 12))) and max(got, default=0) == max(split(0, 12), default=0)


def test_fingerprints_and_next_document(documents, corpus):
    got = merkle.compare_with_next(documents.where("doc_id is not null"), ranges=5).collect()
    order = sorted((r for r in corpus if r[0] is not None), key=lambda r: -r[0])
    texts = [r[1] or "" for r in order]  # repeated ids have equal texts here
    want = Counter((r[0], merkle.edited(a, b)) for r, a, b in zip(order, texts, texts[1:] + texts[:1]))
    assert Counter((r["doc_id"], r["edited_text"]) for r in got) == want
    assert all(r["fingerprint"] == merkle.fingerprint(dict((c[0], c[1] or "") for c in corpus)[r["doc_id"]]) for r in got)


def test_differing_branches_locate_an_edit():
    lines = [words(i, 12) + "." for i in range(60)]
    a, b = merkle.fingerprint("\n".join(lines)), merkle.fingerprint("\n".join([*lines[:30], "new.", *lines[30:]]))
    left, right = merkle.changed_sections(a, b)
    assert len(left) == 1 and right and 0.9 < merkle.likeness(a, b) < 1 and merkle.likeness(a, a) == 1


def test_language_of_unseen_texts(spark):
    kinds = {"aa": "ba de ki lo mu", "bb": "tra ple fri gno sku"}
    rows = [(i, words(i, 40, s), lang) for i in range(200) for lang, s in [sorted(kinds.items())[i % 2]]]
    df = spark.createDataFrame([*rows, (900, None, None), (901, "12 !", None), (902, "", "aa")], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify(df, language.sample_text(df.where("doc_id < 100"))).collect()}
    assert all(got[i] == lang for i, _, lang in rows) and {got[i] for i in (900, 901, 902)} == {"und"}


def test_a_rare_language_keeps_its_texts_and_the_samples_of_others(spark):
    # Made-up languages that share most syllables; the third has two labelled texts.
    kinds = {"aa": "ba de ki lo mu ne ra", "bb": "ba de ki lo fri gno sku", "cc": "ba de ki lo tza hop wem"}
    rows = [(i, words(i, 60, kinds[lang]), lang) for i in range(600) for lang in [sorted(kinds)[i % 3]]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language.sample_text(df.where("doc_id < 300 and (lang != 'cc' or doc_id < 6)"))
    assert min(len(samples["aa"]), len(samples["bb"])) > 5 * len(samples["cc"]) and len(samples["aa"]) > 20000
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify(df.where("doc_id >= 300"), samples).collect()}
    assert np.mean([got[i] == lang for i, _, lang in rows[300:]]) > 0.98


def test_automaton_holds_exactly_all_substrings():
    text = b"abbaabab"
    step = language.suffix_automaton(text)

    def accepts(s):
        state = 0
        for c in s:
            state = step[state].get(c)
            if state is None:
                return False
        return True

    every = {bytes(x) for n in range(1, 5) for x in np.array(np.meshgrid(*[[97, 98]] * n)).T.reshape(-1, n).astype(np.uint8)}
    assert all(accepts(s) == (s in text) for s in every)


MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs the folder of public tokenizers")
def test_pieces_round_trip_and_cover_the_text(documents, corpus):
    plain = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = dict((r[0], r[1] or "") for r in corpus)
    for r in sentence_pieces.encode_texts(documents, MODEL).collect():
        text = texts[r["doc_id"]]
        ids, ends = (np.frombuffer(bytes(r[c]), "<u4").tolist() for c in ("ids", "piece_ends"))
        assert ids == plain.encode(text, add_bos=True, add_eos=True) and r["decoded"] == text
        parts = [text.encode()[a:b] for a, b in zip([0, *ends], ends)]
        assert b"".join(parts) == text.encode() and len(parts) == len(ids)


def test_normalisation_follows_the_character_map():
    rule = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True)
    model = sentence_pieces.Encoder.__new__(sentence_pieces.Encoder)
    model.rules = sentence_pieces.model_format.ModelProto.FromString(rule.serialized_model_proto()).normalizer_spec
    model.map = sentence_pieces.CharacterMap(model.rules.precompiled_charsmap)
    for text in ("Ｈｅｌｌｏ  ① ﬁne ", " é é ㍿ x", "½ ™", "plain"):
        out, source = model.normalise(text)
        assert out.decode() == rule.normalize(text) and len(source) == len(out) + 1 and (np.diff(source) >= 0).all()


def test_url_rules_and_reputation(spark):
    bad = [(i, f"http://x.bad.net/fr/{i}") for i in range(60)] + [(100, "HTTP://X.Bad.net/en/?q"), (101, None), (102, "nothing"), (103, "http://good.org/a#b"), (104, "http://www.example.com/en/1")]
    rules = [("allow", "com", "/"), ("block", "net", "/fr/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/")]
    got = {r["page_id"]: tuple(r)[1:5] for r in url_reputation.judge_urls(spark.createDataFrame(bad, "page_id long, url string"), rules).collect()}
    assert got[0] == ("x.bad.net", "/fr/0", "net/fr/", "block") and got[100] == ("x.bad.net", "/en/", None, "block")
    assert got[101][:3] == ("", "", None) and got[103] == ("good.org", "/a", None, "allow") and got[104][2:] == ("www.example.com/en/", "allow")


def test_quality_network_learns_held_out_rows(spark):
    # Made-up junk: a sign after every word.
    rows = [(i, words(i, 60).replace(" ", " " if i % 3 else "!! "), int(i % 3 > 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = quality_network.train(df.drop("quality"), df.select("doc_id", "quality").where("doc_id < 400"))
    got = {r["doc_id"]: r["score"] for r in quality_network.score_quality(df, network).collect()}
    assert np.mean([(got[i] >= 0.5) == bool(q) for i, _, q in rows[400:]]) > 0.97


def test_a_large_vocabulary_keeps_its_word_vectors_apart(spark):
    df = spark.range(200).selectExpr("array_join(transform(sequence(1, 100), i -> translate(string(id * 100 + i), '0123456789', 'abcdefghij')), ' ') AS text")
    assert np.count_nonzero(np.abs(quality_network.word_vectors(df)).sum(axis=1)) > 18000


def test_empty_tables_give_no_rows(spark, documents, labels):
    none, no_labels = documents.limit(0).checkpoint(), labels.limit(0).checkpoint()
    assert simhash.near_duplicates(none).isEmpty() and mixing.mix_counts(none).isEmpty() and mixing.mix_documents(none).isEmpty()
    assert personal_data.redact(none, personal_data.train(none)).isEmpty() and merkle.compare_with_next(none).isEmpty()
    assert toxicity.drop_toxic(none, toxicity.train(none, no_labels)).isEmpty() and language.identify(none, language.sample_text(none)).isEmpty()
    assert quality_rules.check_quality(none, quality_rules.train(none, no_labels)).isEmpty()
    assert quality_network.score_quality(none, quality_network.train(none, no_labels)).isEmpty()
    assert url_reputation.judge_urls(spark.createDataFrame([], "page_id long, url string"), []).isEmpty()
