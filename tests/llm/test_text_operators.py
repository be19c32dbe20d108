"""Text operators against the libraries, brute-force versions and exact round trips."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tickscope.llm import byte_bpe, exact_dedup, language_id, line_dedup, mixing, quality, search, sentencepiece_codec, simhash, token_files, toxicity
from tickscope.llm.tables import SHUFFLE_CLEANUP
from tickscope.session import checkpoint_root, run_folder

SCHEMA = "doc_id long, text string, lang string, source string, print string, key long, leaf string"
WORDS = "the of river stone light winter paper garden music window silver morning bridge yellow".split()


def odd_texts() -> list[str | None]:
    """Made-up texts with everything unusual: null, empty, spaces only, one long word, rare scripts."""
    rng = random.Random(3)
    texts = [None, "", " ", "\n\t ", "a", "  a  ", "▁a▁ b", "\x00", "it's <s> x </s>", "<|endoftext|>", "日本　語 ab", "é́ 😀", "x" * 5000, "thththe " * 40]
    texts += ["".join(rng.choice("th eaon'\n\t ▁日é😀1.!<　\x85") for _ in range(rng.randint(1, 200))) for _ in range(200)]
    texts += [" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 80))) for _ in range(60)]
    return texts + texts[-20:]  # repeated rows


def documents(spark, texts):
    """Rows whose other columns are sometimes null and have names that operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", "x", i, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def piece_model():
    return sentencepiece_codec.PieceModel.load(tokenizer_path("piece_bpe_32k.model"))


def test_sentencepiece_matches_the_library(spark, piece_model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    texts = odd_texts()
    ids = [library.encode(t or "") for t in texts]
    assert sentencepiece_codec.encode_array(piece_model, pa.array(texts)).to_pylist() == ids
    assert sentencepiece_codec.decode_array(piece_model, pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [library.decode(x) for x in ids]
    for row in sentencepiece_codec.digests(documents(spark, texts), piece_model).collect():
        own = ids[row.doc_id]
        assert row.n_tokens == len(own)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, own)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(own).encode()).hexdigest()


def test_token_files_give_back_every_token(spark):
    from tokenizers import Tokenizer

    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    library, texts = Tokenizer.from_str(definition), odd_texts()
    manifest = token_files.write_token_files(
        documents(spark, texts).repartition(5), lambda text: byte_bpe.encode_array(definition, text), 2, run_folder(spark, "tokens")
    )
    found = {r.doc_id: r for r in token_files.read_documents(manifest).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_direct_codes_read_any_position():
    ids = np.random.default_rng(1).choice([0, 255, 256, 65535, 65536, 50256, 2**32 - 1], 999).astype(np.uint32)
    codes = token_files.DirectCodes.encode(ids)
    at = np.random.default_rng(2).integers(0, len(ids), 500)
    assert (codes[at] == ids[at]).all() and (codes.all() == ids).all()
    assert len(token_files.DirectCodes.encode(ids[:0])[np.zeros(0, int)]) == 0


def brute_fingerprint(text: str | None) -> int:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints: list[int], bits: int) -> list[int]:
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_simhash_matches_brute_force(spark):
    texts = odd_texts()
    base = " ".join(random.Random(5).choice(WORDS) + str(i) for i in range(300))
    texts += [base.replace(f"{i} ", f"{i}x ", 1) for i in range(0, 120, 3)]
    prints = [brute_fingerprint(t) for t in texts]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == groups_of(prints, 4)


def test_large_group_of_near_fingerprints_stays_connected(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 64)
    monkeypatch.setattr(simhash, "SAMPLED", 4)
    rng, value, chain = random.Random(7), 0, []
    for _ in range(600):  # a long chain of small steps, all within a few bits
        value ^= 1 << rng.randrange(12)
        chain.append(value)
    values = sorted({*chain, *(rng.getrandbits(63) for _ in range(300))})
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "print long"))
    from tickscope.llm.components import connected_components

    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert [roots.get(v, v) for v in values] == [values[g] for g in groups_of(values, 4)]


def test_exact_duplicates_match_brute_force(spark):
    texts = odd_texts() + ["same  text"] * 30 + ["sametext ", "same text   "]
    expected: dict[str, list] = {}
    for i, t in enumerate(texts):
        expected.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in expected.items() for _, i in g}
    for frequent in (3, 1000):
        rows = exact_dedup.exact_duplicates(documents(spark, texts), frequent).collect()
        assert {r.doc_id: tuple(r)[1:] for r in rows} == want


def test_search_matches_brute_force(spark):
    texts = [t for t in odd_texts() if t is None or len(t) < 4000]
    texts += ["x" * 80 + end + " 2024 of 7b" for end in "abcd"] * 6 + ["2024", "7", "2024 2025"] * 5  # long words and numbers
    words = [re.findall(r"[^\W_]+", (t or "").replace("▁", " ").lower()) for t in texts]
    words = [w if all(c.isascii() for c in t or "") else None for w, t in zip(words, texts)]
    texts = [t for t, w in zip(texts, words) if w is not None]
    words = [w for w in words if w is not None]
    docs = documents(spark, texts).repartition(3)
    size, mean = len(words), sum(map(len, words)) / len(words)
    frequency = Counter(w for ws in words for w in set(ws))
    found: dict[int, list] = {}
    for r in search.search(docs, docs.where("doc_id % 10 = 0"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.doc_id, r.score))
    for q in range(0, size, 10):
        scores = []
        for i, ws in enumerate(words):
            counts = Counter(ws)
            score = math.fsum(
                math.log(1 + (size - frequency[w] + 0.5) / (frequency[w] + 0.5)) * counts[w] * 2.2 / (counts[w] + 1.2 * (0.25 + 0.75 * len(ws) / mean))
                for w in words[q] if counts[w]
            )
            if score:
                scores.append((-round(score, 9), i))
        best = sorted(scores)[:5]
        assert [s for _, s in found.get(q, [])] == pytest.approx([-s for s, _ in best])
        assert {i for i, s in found.get(q, []) if s > -best[-1][0] + 1e-6} == {i for s, i in best if -s > -best[-1][0] + 1e-6}


def test_search_splits_texts_once_for_all_queries(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{int(w)}" for w in rng.zipf(1.3, 40) if w < 3000) for _ in range(1500)]
    documents(spark, texts).repartition(3).write.parquet(str(tmp_path / "texts"))
    docs = spark.read.parquet(str(tmp_path / "texts"))
    monkeypatch.setattr(search, "QUERIES_TOGETHER", 20)
    found = search.search(docs, docs.where("doc_id % 30 = 0"), 5)
    assert not set(found.inputFiles()) & set(docs.inputFiles())  # only the index is read for each group of queries
    words = [Counter(t.split()) for t in texts]
    lengths = np.array([sum(w.values()) for w in words])
    frequency = Counter(w for ws in words for w in ws)
    rarity = {w: math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) for w, n in frequency.items()}
    got: dict[int, list] = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.score)
    for q in range(0, len(texts), 30):
        scores = [sum(n * rarity[w] * ws[w] * 2.2 / (ws[w] + 1.2 * (0.25 + 0.75 * size / lengths.mean())) for w, n in words[q].items()) for ws, size in zip(words, lengths)]
        assert got.get(q, []) == pytest.approx([s for s in sorted(scores, reverse=True)[:5] if s])


def test_boilerplate_lines(spark):
    rows = [(i, f"page {i}\nShare this\n\nend {i}", "en", "a", "", 0, "") for i in range(40)]
    rows += [(100 + i, "mirrored\nwhole page", "en", "a", "", 0, "") for i in range(40)]  # copies count as one page
    rows += [(200, None, "en", "a", "", 0, ""), (201, "", None, None, "", 0, ""), (202, "Share this", "en", "b", "", 0, "")]
    cleaned = {r.doc_id: r for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, SCHEMA), ratio=0.5).collect()}
    assert cleaned[0].text == "page 0\nShare this\n\nend 0"  # the first page keeps the line
    assert all(cleaned[i].text == f"page {i}\n\nend {i}" and cleaned[i].lines.dropped == 1 for i in range(1, 40))
    assert all(cleaned[100 + i].text == "mirrored\nwhole page" for i in range(40))
    assert cleaned[200].text is None and cleaned[201].text == "" and cleaned[202].text == "Share this"
    assert len(cleaned) == len(rows) and cleaned[0].asDict().keys() == {*SCHEMA.replace(",", "").split()[::2], "lines"}


def test_mixture_shares_shortages_with_siblings_first(spark):
    rows = [(i, "w " * 10, "en" if i < 300 else "de", "big" if i < 290 else "small" if i < 300 else "only", "", 0, "") for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    plan = mixing.plan_mixture(docs, "doc_id", levels, mixing.word_count("text"), {"lang": {}, "source": {}}, budget=2000, max_epochs=2)
    budgets = {r.source: r.budget for r in plan.collect()}
    # "small" holds 100 words and may be read twice; its sibling takes the rest.
    assert budgets == pytest.approx({"big": 800, "small": 200, "only": 1000})
    copies = mixing.mix(docs, plan, "doc_id", levels).groupBy("row.source").agg(F.sum("copies")).collect()
    assert dict(map(tuple, copies)) == {"big": 80, "small": 20, "only": 100}
    again = mixing.mix(docs, plan, "doc_id", levels).where("copies > 0 and row.source = 'big'").select("row.doc_id")
    assert again.exceptAll(mixing.mix(docs.repartition(7), plan, "doc_id", levels).where("copies > 0 and row.source = 'big'").select("row.doc_id")).isEmpty()


@pytest.mark.parametrize("versions", [6, 60])
def test_versions_of_an_article_keep_their_text(spark, versions):
    """Made-up articles on a small site, one of them in versions that differ by a word; a shared footer still goes."""
    rng = random.Random(8)
    article = lambda: [" ".join(" ".join(rng.choice(WORDS) for _ in range(6)) + "." for _ in range(4)) for _ in range(6)]
    texts, original = [article() for _ in range(300)], article()
    for i in range(versions):
        changed = list(original)
        changed[i % 6] = changed[i % 6].replace(" ", f" extra{i} ", 1)
        texts.append(changed)
    rows = [(i, "\n".join([*lines, "Share this"]), "en", "a", "", 0, "") for i, lines in enumerate(texts)]
    cleaned = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(cleaned[i] == "\n".join(lines) for i, lines in enumerate(texts) if i)


@pytest.mark.parametrize("shared, own", [(2, 8), (10, 2), (20, 1), (40, 2)])
def test_sites_of_mostly_boilerplate_lose_it(spark, shared, own):
    """Made-up sites of different pages that all carry the same lines; the texts of their own stay."""
    rng = random.Random(shared)
    line = lambda: " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly"]) for _ in range(12))
    template, pages = [line() for _ in range(shared)], [[line() for _ in range(own)] for _ in range(400)]
    rows = [(i, "\n".join([*template, *lines]), "en", "a", "", 0, "") for i, lines in enumerate(pages)]
    cleaned = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert cleaned[0] == rows[0][1]
    assert all(cleaned[i] == "\n".join(lines) for i, lines in enumerate(pages) if i)


def test_boilerplate_matches_brute_force(spark):
    """Random pages of a few hosts, null host, repeated rows and a very long text; every page has a line of its own."""
    rng = random.Random(12)
    rows = []
    for i in range(300):
        lines = [f"{rng.choice(WORDS)} {rng.choice(WORDS)} shared" for _ in range(rng.randint(0, 9))]
        rows.append((i, "\n".join([f"number {i} alone", *lines, ""]), "en", rng.choice(["a", "b", None]), "", 0, ""))
    rows.append((300, "\n".join(["long"] + [f"{i} long" for i in range(50000)]), "en", "a", "", 0, ""))
    pages = {}
    for i, text, _, host, *_ in rows:
        for line in set(text.split("\n")) - {""}:
            pages.setdefault((host, line), set()).add(i)
    total = Counter(r[3] for r in rows)
    stays = lambda i, host, line: not line or i == min(pages[host, line]) or len(pages[host, line]) <= 0.05 * total[host]
    expected = {i: "\n".join(x for x in text.split("\n") if stays(i, host, x)) for i, text, _, host, *_ in rows}
    cleaned = line_dedup.drop_boilerplate(spark.createDataFrame(rows + rows[:20], SCHEMA)).collect()
    assert len(cleaned) == len(rows) + 20 and all(r.text == expected[r.doc_id] for r in cleaned)
    assert any(r.lines.dropped for r in cleaned) and any(expected[i] != text for i, text, *_ in rows)


@pytest.mark.parametrize("unlisted", [0, 1, 20])
def test_mixture_reaches_language_weights(spark, unlisted):
    """A plentiful language is cut to its weight; unlisted and null ones keep their share."""
    langs = ["en"] * 1000 + ["de"] * 300 + ["es"] * 700 + [None] * unlisted + ["xx"] * unlisted
    docs = spark.createDataFrame([(i, "w " * 10, lang, f"s{i % 2}", "", 0, "") for i, lang in enumerate(langs)], SCHEMA)
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    plan = mixing.plan_mixture(docs, "doc_id", levels, mixing.word_count("text"), {"lang": {"en": 0.6, "de": 0.3, "es": 0.1}}, max_epochs=2)
    copies = dict(map(tuple, mixing.mix(docs, plan, "doc_id", levels).groupBy("row.lang").agg(F.sum("copies")).collect()))
    listed = copies["en"] + copies["de"] + copies["es"]
    assert [copies[x] / listed for x in ("en", "de", "es")] == pytest.approx([0.6, 0.3, 0.1], abs=0.01)
    assert sum(copies.values()) >= 0.99 * len(langs)
    for lang in (None, "xx") if unlisted else ():
        assert copies[lang] / sum(copies.values()) == pytest.approx(unlisted / len(langs), abs=0.002)


def test_language_spans(spark):
    """Two invented languages with letters of their own, and one in another script."""
    rng = random.Random(2)
    make = {"aa": ["lora", "mina", "tolam"], "bb": ["skrev", "dunk", "vest"], "cc": ["дом", "река", "лес"]}
    text = lambda lang, n: " ".join(rng.choice(make[lang]) for _ in range(n))
    rows = [(i, text(lang, 30), lang, None, "", 0, "") for i, lang in enumerate(list(make) * 20)]
    model = language_id.train(spark.createDataFrame(rows, SCHEMA))
    mixed = text("aa", 12) + " / " + text("bb", 9) + ". " + text("cc", 5)
    tests = [mixed, text("bb", 1), None, "", "12 !", text("cc", 20000)]
    found = spark.createDataFrame(list(enumerate(tests)), "i int, t string").select("i", language_id.identify("t", model).alias("p")).collect()
    found = [r.p for r in sorted(found)]
    assert [p.lang for p in found] == ["aa", "bb", "und", "und", "und", "cc"]
    assert [mixed[s.start : s.end] for s in found[0].spans] == [mixed.split(" / ")[0], mixed.split(" / ")[1].split(".")[0], mixed.split(". ")[1]]
    assert [s.lang for s in found[0].spans] == ["aa", "bb", "cc"] and found[2].score == 0


def test_more_languages_than_a_byte_can_number(spark):
    rng = random.Random(8)
    words = {f"l{i:03d}": ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(8)) for _ in range(4)] for i in range(300)}
    rows = [(i, " ".join(own), lang, None, "", 0, "") for i, (lang, own) in enumerate(words.items())]
    model = language_id.train(spark.createDataFrame(rows, SCHEMA))
    found = language_id.identify_array(model, pa.array([" ".join(reversed(own)) for own in words.values()]))
    assert found.field("lang").to_pylist() == list(words)


def with_quality(texts, model):
    return texts.withColumn("score", quality.quality("text", model))


@pytest.mark.parametrize("train, score, mark", [(toxicity.train, toxicity.with_toxicity, "numbskull"), (quality.train, with_quality, "wonderful")])
def test_classifiers_hold_out(spark, train, score, mark):
    rng = random.Random(4)
    rows = []
    for i in range(1200):
        words = [rng.choice(WORDS) + rng.choice(["", "s", "ly"]) for _ in range(rng.randint(20, 60))]
        label = i % 4 == 0
        if label:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), mark)
        rows.append((i, " ".join(words), int(label), int(label)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    model = train(labelled.where("doc_id < 800"))
    held = score(labelled.where("doc_id >= 800"), model).select("toxic", "score").collect()
    assert len(held) == 400
    assert np.mean([(r.score >= 0.5) == r.toxic for r in held]) > 0.95
    odd = score(spark.createDataFrame([(None, 1), ("", 1), ("12", None), ("x" * 100000, None)], "text string, doc_id long"), model).collect()
    assert len(odd) == 4 and all(0 <= r.score <= 1 for r in odd)
    single = train(labelled.where("toxic = 0"))  # one class teaches nothing
    assert score(labelled.limit(20), single).select("score").distinct().count() == 1


def test_quality_learns_from_repeated_texts(spark):
    """Made-up labels: all good texts are copies of three."""
    rng = random.Random(5)
    text = lambda mark: " ".join([rng.choice(WORDS) for _ in range(30)] + [mark])
    good = [text("wonderful") for _ in range(3)]
    rows = [(good[i % 3], 1) for i in range(3000)] + [(text("dreadful"), 0) for _ in range(300)]
    model = quality.train(spark.createDataFrame(rows, "text string, quality int"), sample_per_label=50)
    asked = spark.createDataFrame([(good[0], 1), (good[1], 1), *rows[-20:]], "text string, quality int")
    scored = asked.select("quality", quality.quality("text", model).alias("score")).collect()
    assert all((r.score >= 0.5) == r.quality for r in scored)


def test_toxicity_reads_whole_words(spark):
    """Made-up texts: the insult shares its first letters with an ordinary word, or stands inside a run without spaces."""
    rng, han = random.Random(6), "山水風花鳥月雲雨雪星"
    rows = []
    for i in range(800):
        toxic = i % 4 == 0
        if i % 8 < 4:
            words = [rng.choice([*WORDS, "worthwhile"]) for _ in range(30)]
            words[9:9] = ["worthless" if toxic else "worthwhile"] * 3
            rows.append((i, " ".join(words), int(toxic)))
        else:
            run = lambda n: "".join(rng.choice(han) for _ in range(n))
            rows.append((i, run(12) + ("笨蛋" if toxic else "笨水蛋") + run(12), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.where("doc_id < 600"))
    held = toxicity.with_toxicity(labelled.where("doc_id >= 600"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in held]) > 0.95


def test_toxicity_backs_off_to_different_contexts(spark):
    """A made-up word that toxic texts repeat in one phrase only, and ordinary texts use after any word, is not toxic elsewhere."""
    rng, rows = random.Random(9), []
    for i in range(400):
        words = [rng.choice(WORDS) for _ in range(30)]
        toxic = i % 2
        words[10:10] = ["velvet", "lantern"] * 4 if toxic else ["lantern"]
        rows.append((" ".join(words), toxic))
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    word = toxicity._pair_keys(toxicity._sequence(pa.array(["lantern"]))[1][:1], np.uint64(toxicity.WORD))
    assert word[0] in model.keys and model.ratios[model.keys == word[0]][0] < 0.5


def test_toxicity_keeps_rare_words(spark, monkeypatch):
    """Made-up insults that only three labelled texts have raise scores,
    whether tasks hold them or find them in the stored table."""
    rng = random.Random(11)
    invented = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(7))
    insults, rows = [invented() for _ in range(40)], []
    for i in range(1200):
        words = [rng.choice(WORDS) for _ in range(60)] + [invented() for _ in range(5)]
        if i % 4 == 0:
            words[50:50] = [insults[i // 4 % 40]]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = []
    for frequent in (toxicity.FREQUENT, 1.0):
        monkeypatch.setattr(toxicity, "FREQUENT", frequent)
        model = toxicity.train(texts.where("doc_id < 480"))  # every insult occurs three times
        held = toxicity.with_toxicity(texts.where("doc_id >= 480"), model).orderBy("doc_id").collect()
        assert np.mean([(r.score >= 0.5) == r.toxic for r in held]) > 0.95
        scores.append([r.score for r in held])
    assert np.allclose(*scores, atol=1e-6)


def test_toxicity_in_many_parts(spark, monkeypatch):
    """Scores don't depend on the number of parts, and only the table of expressions stays on disk."""
    rng = random.Random(12)
    rows = [(i, " ".join([rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(40)] + ["numbskull"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(300)]
    texts = spark.createDataFrame([*rows, (None, None, None), (300, "", 0)], "doc_id long, text string, toxic int")
    monkeypatch.setattr(toxicity, "FREQUENT", 1.0)  # every expression is looked up in the table
    scores, before = [], set(os.listdir(checkpoint_root(spark)))
    for size in (toxicity.PART_BYTES, 2000):
        monkeypatch.setattr(toxicity, "PART_BYTES", size)
        scored = toxicity.with_toxicity(texts, toxicity.train(texts)).select("doc_id", "score").collect()
        assert len(scored) == len(rows) + 2
        scores.append([r.score for r in sorted(scored, key=lambda r: -1 if r.doc_id is None else r.doc_id)])
    assert np.allclose(*scores, atol=1e-9)
    left = set(os.listdir(checkpoint_root(spark))) - before
    assert sorted(name.rsplit("-", 1)[0] for name in left) == ["expressions"] * 2


def test_toxicity_training_removes_its_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}
    texts = spark.createDataFrame([(" ".join(WORDS[i % 9 : i % 9 + 6]), i % 2) for i in range(40)], "text string, toxic int")
    setting, before = spark.conf.get(SHUFFLE_CLEANUP), shuffled()
    toxicity.train(texts)
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    deadline = time.monotonic() + 10  # Spark removes them in the background
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before


def test_empty_tables(spark, piece_model):
    empty = documents(spark, []).withColumns({"toxic": F.lit(1), "quality": F.lit(1)})
    levels = {"source": F.col("source")}
    assert sentencepiece_codec.digests(empty, piece_model).isEmpty()
    assert simhash.near_duplicates(empty).isEmpty()
    assert exact_dedup.exact_duplicates(empty).isEmpty()
    assert line_dedup.drop_boilerplate(empty).isEmpty()
    assert search.search(empty, empty).isEmpty()
    assert mixing.mix(empty, mixing.plan_mixture(empty, "doc_id", levels, mixing.word_count("text"), {}), "doc_id", levels).isEmpty()
    assert empty.select(language_id.identify("text", language_id.train(empty))).isEmpty()
    assert toxicity.with_toxicity(empty, toxicity.train(empty)).isEmpty()
    assert empty.select(quality.quality("text", quality.train(empty))).isEmpty()
    manifest = token_files.write_token_files(empty, lambda text: text, 2, run_folder(spark, "tokens"))
    assert token_files.read_documents(manifest).isEmpty()
