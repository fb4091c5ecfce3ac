"""Phrase mining, token alignment and quality rules on small made-up documents, against brute force."""

import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm import phrases, quality_rules, queries, token_alignment

SCHEMA = "doc_id long, text string, lang string, pair long, n int, words string"


def made_up_texts():
    rng = random.Random(11)
    words = ["Red", "sea", "oak", "old\ttown", "néon", "a", "b,", "x\x01", "ﬁ", "don't", "42", "#$%"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [text(rng.randint(1, 80)) for _ in range(40)]
    texts += ["new york city " * 15, "new york " * 4, f"{text(30)}\n\n{text(30)}  \n" * 2, "one two three four five six seven eight " * 2]
    return [*texts, texts[3], None, "", " ", " \t\n", "x" * 3000, "日本語" * 300, "a▁b", "<s> </s> <|endoftext|> <0x41>",
            "  two  blanks ", "  　x \U0001f600\x00", text(4000), "same line\nsame line\nsame line \n"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if i % 13 == 5 else i + 1, t, ["en", None, "de", "und"][i % 4], i, i % 3, "x") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def texts_of(docs, *columns):
    return [tuple(row) for row in docs.select(*columns, "text").collect()]


def phrases_by_brute_force(rows, longest, least, top):
    size, found, out = Counter(), defaultdict(Counter), []
    for lang, text in rows:
        for piece in re.split(rb"[.,;:!?\x0a-\x0d]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            size[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                found[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, n in found.items():
        often = {p: a for p, a in n.items() if a >= least and len(p) > 1}
        kept = []
        for phrase, a in often.items():
            holds = lambda p: any(p[i:i + len(phrase)] == phrase for i in range(len(p) - len(phrase) + 1))
            if any(len(p) > len(phrase) and 100 * b >= 50 * a and holds(p) for p, b in often.items()):
                continue
            score, k = min((1_000_000 * a * a // (n[phrase[:i]] * n[phrase[i:]]), i) for i in range(1, len(phrase)))
            kept.append((-score, -a, b" ".join(phrase), n[phrase[:k]], n[phrase[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, size[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(out)


@pytest.mark.parametrize("longest, budget, top", [(3, 500_000, 2000), (3, 20, 7), (4, 100, 2000)])
def test_phrases_equal_brute_force_however_the_tree_is_divided(docs, longest, budget, top):
    found = phrases.collocations(docs, longest, least=3, top=top, budget=budget)
    assert sorted(map(tuple, found.collect())) == phrases_by_brute_force(texts_of(docs, "lang"), longest, 3, top)


def test_phrases_of_many_groups_are_counted_in_several_passes(docs, monkeypatch):
    saved, stored = phrases.saved, []

    def counted(df, label):
        table = saved(df, label)
        if label == "phrase-counts":
            stored.append(table.count())
        return table

    monkeypatch.setattr(phrases, "saved", counted)
    phrases.collocations(docs, 3, least=3, budget=20).collect()
    assert len(stored) > 1 and max(stored) < 0.6 * sum(stored)


def test_large_prefixes_are_found_without_joining_suffixes(docs, monkeypatch):
    saved, plans, found = phrases.saved, [], []

    def planned(df, label):
        table = saved(df, label)
        if label == "large-prefixes":
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            found.extend(row.prefix.count(" ") + 1 for row in table.collect())
        return table

    monkeypatch.setattr(phrases, "saved", planned)
    phrases.collocations(docs, 3, least=3, budget=20).collect()
    assert set(found) == {1, 2} and not any("Join" in plan for plan in plans)


def test_scores_of_very_frequent_phrases_are_exact(spark):
    row = spark.sql(f"SELECT {phrases.SCORE} AS score FROM VALUES (3000000000007L, 3000000000011L, 3000000000011L) AS t(a, l, r)").first()
    assert row.score == 1_000_000 * 3000000000007 ** 2 // 3000000000011 ** 2


def alignment_by_brute_force(texts):
    """Token ids of both sides, and groups and links found by the bytes that tokens cover."""
    letters = token_alignment.byte_letters()
    first = Tokenizer.from_str(queries.byte_vocabulary())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=queries.piece_model())
    surface = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    out = []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        owner_a = [i for i, token in enumerate(a) for _ in first.id_to_token(token)]
        owner_b = [i for i, token in enumerate(b) for _ in surface(token)]
        if bytes(letters[c] for i in a for c in first.id_to_token(i)) != b"".join(map(surface, b)):
            a, b, owner_a, owner_b = [], [], [], []
        links = sorted(set(zip(owner_a, owner_b)))
        groups, ga, gb = [], [], []
        for at, (i, j) in enumerate(zip(owner_a, owner_b)):
            ga += [i] * (i not in ga[-1:])
            gb += [j] * (j not in gb[-1:])
            if owner_a[at + 1:at + 2] != [i] and owner_b[at + 1:at + 2] != [j]:
                groups.append("|".join(",".join(str(ids[k]) for k in part) for ids, part in ((a, ga), (b, gb))))
                ga, gb = [], []
        out.append((len(a), len(b), groups, [(a[i], b[j]) for i, j in links]))
    return out


def test_byte_level_words_are_encoded_together():
    side, calls = token_alignment.byte_side(queries.byte_vocabulary()), []
    counted = token_alignment.Side(side.surfaces, lambda texts: calls.append(len(texts)) or side.encode(texts), side.joins)
    words = ["Red", "néon", "don't", "日本語", "x\x01", "a\nb", "42", "#$%", "\U0001f600"] * 20
    ids, counts = counted.ids(words)
    assert calls == [1]
    alone = side.encode(words)
    assert ids.tolist() == [i for one in alone for i in one] and counts.tolist() == list(map(len, alone))
    ids, counts = counted.ids(["a", "b ", " c", "d\n"])
    assert calls == [1, 4] and counts.tolist() == [len(one) for one in side.encode(["a", "b ", " c", "d\n"])]


@pytest.mark.parametrize("frequent", [1 << 21, 20, 0])
def test_alignment_equals_brute_force(docs, frequent):
    rows = texts_of(docs, "doc_id")
    aligned = alignment_by_brute_force([text for _, text in rows])
    count = Counter(link for *_, links in aligned for link in links)
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    want = [(doc_id or -1, n_a, n_b, len(groups), len(links), sum(count[l] == most[l[1]] for l in links),
             sum(count[l] for l in links), ";".join(groups)) for (doc_id, _), (n_a, n_b, groups, links) in zip(rows, aligned)]
    found = token_alignment.align_tokens(docs, queries.byte_vocabulary(), queries.piece_model(), frequent)
    assert sorted((row[0] or -1, *row[1:]) for row in found.collect()) == sorted(want)


def test_measurements_equal_brute_force(docs):
    word, want = re.compile(r"[^\x20\x09-\x0D]+"), []
    for doc_id, text in texts_of(docs, "doc_id"):
        words = word.findall(text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        count = Counter(windows)
        covered = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if word.search(line)]
        few = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        want.append((doc_id or -1, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
                     len(lines) - len(set(lines)), len(covered), few))
    ledger = quality_rules.rule_ledger(docs)
    found = ledger.select(F.coalesce("doc_id", F.lit(-1)), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          quality_rules.failed(quality_rules.POLICIES[quality_rules.BASE]))
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_policies_and_ablations_read_the_ledger_alone(spark):
    bits = lambda *rules: quality_rules.mask(rules)
    failures = [0, 0, bits("few_words"), bits("few_words", "few_letters"), bits("many_symbols"), bits("many_symbols")]
    ledger = spark.createDataFrame([(i, f) for i, f in enumerate(failures)], "doc_id long, failures long")
    kept = lambda version: [r.doc_id for r in quality_rules.apply_policy(ledger, version).where("kept").orderBy("doc_id").collect()]
    assert kept(1) == [0, 1, 4, 5] and kept(2) == [0, 1]
    cost = {r.rule: (r.n_docs, r.n_failed, r.n_alone) for r in quality_rules.ablations(ledger, 2).collect()}
    assert cost["few_words"] == (6, 2, 1) and cost["few_letters"] == (6, 1, 0) and cost["many_symbols"] == (6, 2, 2)
    assert {r.n_docs for r in quality_rules.ablations(ledger.limit(0)).collect()} == {0}


def test_empty_tables(docs):
    nothing = docs.limit(0)
    assert phrases.collocations(nothing).count() == 0 and quality_rules.rule_ledger(nothing).count() == 0
    assert token_alignment.align_tokens(nothing, queries.byte_vocabulary(), queries.piece_model()).count() == 0


def test_plan_of_quality_rules_has_no_exchange_and_no_python(docs):
    plan = quality_rules.apply_policy(quality_rules.rule_ledger(docs))._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and plan.count("inline") == 1
