"""Spelling variants, the conversation trie and document fingerprints against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tickscope.llm import fingerprints, prefix_trie, spelling


def _edits(word: str, alphabet: str) -> set[str]:
    near = {word[:i] + word[i + 1 :] for i in range(len(word))}
    near |= {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in alphabet}
    return (near | {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in alphabet}) - {word}


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(5)
    known = ["".join(rng.choice("aañ日") for _ in range(rng.randint(4, 7))) for _ in range(150)] + ["x" * 3000, "x" * 3001, "aaaaa", "aaaaaa"]
    words = rng.choices(known, [1 / (k + 1) for k in range(len(known))], k=2500) + known * 3 + [None, "", "a"]
    n = {w: k for w, k in Counter(words).items() if w and len(w) >= 5 and k >= 3}
    near = {w: _edits(w, "abñ日x") & n.keys() for w in n}
    form = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in form.items() if n[f] >= 2 * n[w]}

    def root(word):
        return root(form[word]) if word in form else word

    # Columns named as the operator's own must not disturb it.
    rows = spark.createDataFrame([(w, i, None) for i, w in enumerate(words)], "word string, n long, form string")
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(rows).collect()}
    assert found == {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    assert len(form) > 10


def test_filters_of_a_large_vocabulary_come_in_parts(spark, monkeypatch):
    words = spark.range(2000).select(F.format_string("w%05d", F.col("id") * 7).alias("word"), F.lit(5).cast("long").alias("n"))
    whole = {frozenset((r.a, r.b)) for r in spelling.near_words(words).collect()}
    monkeypatch.setattr(spelling, "FILTER_WORDS", 700)
    assert {frozenset((r.a, r.b)) for r in spelling.near_words(words).collect()} == whole != set()


def test_spelling_of_nothing(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,)], "word string")).isEmpty()


def test_conversation_trie_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK", 16)  # so that small conversations span several
    rng = random.Random(9)
    rows = []
    for c in range(60):
        for turn in range(rng.choice([1, 2, 3, 5])):
            rows.append((c, rng.choice([None, turn, turn]), rng.choice(["user", None]), rng.choice(["a b", "c", "", None]), turn))
    rows += [(70, t, "user", f"made-up turn {t}", 0) for t in range(100)] + [(71, t, "user", f"made-up turn {t}", 0) for t in range(60)]
    rows += rows[:5] + [(None, 1, "user", "no conversation", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth long")
    named = spark.createDataFrame([(5,), (90,), (None,)], "conv_id long")
    paths = defaultdict(list)
    for c, turn, role, text, _ in rows:
        if c is not None:
            paths[c].append((turn is not None, turn or 0, role or "", text is not None, text or ""))
    paths = {c: [(x[2], x[4]) for x in sorted(v)] for c, v in paths.items()} | {90: []}
    members, children = defaultdict(list), defaultdict(set)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
            if d:
                children[tuple(path[: d - 1])].add(tuple(path[:d]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = own + sum(saved[k] for k in children[node])
    expected = {
        (min(m), len(node)): (
            min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(m) if len(paths[c]) == len(node)).encode()).hexdigest(),
        )
        for node, m in members.items()
    }
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in prefix_trie.prefix_trie(table, named).collect()}
    assert found == expected


def test_trie_of_no_conversation(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()


def test_fingerprints_recover_every_difference(spark):
    rng = random.Random(2)

    def line() -> str:
        return " ".join(rng.choice("river stone light winter paper".split()) + str(rng.randint(0, 99)) for _ in range(9))

    pairs = [(None, ""), ("", "a"), ("same", "same"), ("\n\n", "\n\n"), ("x" * 4000, "x" * 4001)]
    for size in (3, 30, 3000):
        lines = [line() for _ in range(size)]
        pairs.append(("\n".join(lines), "\n".join(lines[:-1] + [line()])))
        pairs.append(("\n".join(lines), "\n".join(line() for _ in range(size))))
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    rows = rows.select("i", *[fingerprints.passages(F.col(c)).alias(c) for c in "ab"])
    rows = rows.select("*", *[fingerprints.table(F.col(c)).alias(f"{c}_table") for c in "ab"])
    rows = rows.select("*", fingerprints.differences(F.col("a"), F.col("b"), F.col("a_table"), F.col("b_table")).alias("found"))
    rows = rows.select("*", fingerprints.likeness(F.col("a"), F.col("b"), F.col("found")).alias("likeness"), *[fingerprints.fingerprint(F.col(f"{c}_table")).alias(f"{c}_print") for c in "ab"])
    for r in rows.collect():
        a, b = set(r.a), set(r.b)
        assert (sorted(r.found.removed), sorted(r.found.added)) == (sorted(a - b), sorted(b - a)), r.i
        assert r.likeness == (2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0)
        assert (r.a_print == r.b_print) == (a == b) and len(r.a_print) == 28 * fingerprints.CELLS
