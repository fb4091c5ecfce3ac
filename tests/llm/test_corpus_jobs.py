"""Corpus jobs on small made-up documents, against brute force, SQL and the tokenizer library."""

import hashlib
import random
import re

import duckdb
import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from tidepool.llm import (exact_dedup, language_id, line_dedup, passage_dedup, queries, sentence_pieces, simhash,
                          source_mixing, token_counts, toxicity, vector_search)

SCHEMA = "doc_id long, text string, lang string, source string, copy int, score double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("ba", "Ko", "li", "né") for b in ("ra", "sto", "m,", "ü", "9")]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, notice = text(40), "  This notice stands in many documents. \t"
    texts = [text(rng.randint(1, 60)) for _ in range(12)]
    texts += [f"{text(9)} {passage}\n{notice}\n{text(5)}" for _ in range(5)]
    texts += [passage, passage, passage.replace(" ", "\n"), f"{passage} {passage}"]
    return [*texts, None, "", "", " \t\n", "x", "x" * 50_000, notice, notice.upper(), "a  b ▁c \U0001f600\x00", text(3000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 101, t, ["en", None, "de"][i % 3], ["big", "big", None, "s"][i % 4], 1, 0.5)
            for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_sql(docs, name):
    con = duckdb.connect()
    con.register("documents", docs.select("doc_id", "text").toPandas())
    return sorted(con.sql(queries.reference_sql(name)).fetchall())


def test_line_dedup_equals_sql(docs):
    found = line_dedup.drop_frequent_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256))
    assert sorted(map(tuple, found.collect())) == by_sql(docs, "document_lines")


@pytest.mark.parametrize("weak", [False, True])
def test_exact_dedup_equals_sql_even_when_digests_clash(docs, weak):
    options = {"digest": lambda text: F.unhex(F.substring(F.md5(text), 1, 2))} if weak else {}
    found = exact_dedup.exact_duplicates(docs, **options).select("doc_id", "keep_id", "group_size", "kept")
    assert sorted(map(tuple, found.collect())) == [row[:4] for row in by_sql(docs, "document_copies")]


def test_passages_equal_brute_force(docs):
    want, seen = [], set()
    for doc_id, text in sorted((r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()):
        words = WORD.findall(text or "")
        gone = set()
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            gone.update(range(start, start + 20) if window in seen else ())
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want.append((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert sorted(map(tuple, passage_dedup.remove_repeated_passages(docs).collect())) == want


def test_words_end_where_the_joined_text_has_spaces():
    for text in (None, "", " \t", "x", " né\x0bü\u2028b  \U0001f600 ", "a b c"):
        words = passage_dedup.Words(text)
        assert words.ends.tolist() == [len(b" ".join(words.words[:i + 1])) + 1 for i in range(len(words))]


def test_passages_of_documents_without_id_go_only_when_they_recur(spark):
    # Made up: texts of distinct words, some with a phrase or a passage of others.
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    phrase, passage = words("phrase", 8), words("passage", 30)
    rows = [(1, f"{words('a', 30)} {phrase} {words('b', 30)}"), (None, f"{words('c', 30)} {phrase} {words('d', 30)}"),
            (2, f"{words('e', 9)} {passage}"), (None, f"{passage} {words('f', 7)}"),
            (None, words("g", 25)), (None, words("g", 25)), (None, None)]
    found = passage_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found.collect())
    assert got == [(0, 0, 0), (0, 25, 0), (0, 25, 25), (0, 37, 30), (0, 68, 0), (1, 68, 0), (2, 39, 0)]


def test_near_copies_equal_brute_force(docs):
    prints = {}
    for row in docs.collect():
        words = WORD.findall((row.text or "").translate({i: i + 32 for i in range(65, 91)}))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints[row.doc_id] = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}


def test_large_buckets_link_all_close_fingerprints():
    rng = np.random.default_rng(1)
    prints = np.unique(np.uint64(1) << rng.integers(0, 32, (500, 5)).astype(np.uint64)).astype(np.uint64)
    prints = np.unique(np.bitwise_or.reduce(rng.choice(prints, (500, 4)), axis=1))

    def groups(links):
        of = {int(p): int(p) for p in prints}
        for _ in range(len(of)):
            before = dict(of)
            for a, b in links:
                of[a] = of[b] = min(of[a], of[b])
            if of == before:
                return of

    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    a, b = simhash.bucket_links(prints, 3)
    assert len(a) < len(prints)
    assert groups(list(zip(a.tolist(), b.tolist()))) == groups([(int(prints[i]), int(prints[j])) for i, j in zip(*np.nonzero(near))])


def test_tokens_equal_the_library(docs):
    model = queries.piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    want = {r.doc_id: library.encode(r.text or "") for r in docs.collect()}
    pieces = {r.doc_id: r for r in sentence_pieces.encode_pieces(docs, model).collect()}
    assert {i: r.token_ids for i, r in pieces.items()} == want
    assert [r.doc_id for r in docs.collect() if "▁" in (r.text or "")] == [i for i, r in pieces.items() if not r.restored]
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, model).collect()} == {i: len(t) for i, t in want.items()}


def test_unigram_models_take_the_best_scoring_pieces(docs):
    proto = sentence_pieces.format_pb2.ModelProto()
    proto.ParseFromString(queries.piece_model())
    proto.trainer_spec.model_type = sentence_pieces.format_pb2.TrainerSpec.UNIGRAM
    for piece in proto.pieces:  # the library adds scores in single precision
        piece.score = max(piece.score, -40_000)
    model = proto.SerializeToString()
    texts = ["the nation of ingesting others", "an  erratic thing"]
    ids, counts = sentence_pieces.PieceCodec(model).encode(texts)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert ids.tolist() == sum(library.encode(texts), []) and counts.sum() == len(ids)


def test_mixing_reaches_target_shares(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("abcd").alias("text"),
                                      F.when(F.col("id") % 10 == 0, "small").otherwise("big").alias("source"), F.lit(0).alias("copy"))
    mixed = source_mixing.mix_sources(docs, {"small": 1.0, "big": 1.0})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["small"] == pytest.approx(10_000, rel=0.05) and counts["big"] == pytest.approx(10_000, rel=0.05)
    copies = {r.n: r["count"] for r in mixed.where("source = 'big'").groupBy("doc_id").agg(F.count("*").alias("n")).groupBy("n").count().collect()}
    assert copies[1] == pytest.approx(18_000 * (10 / 18) * np.exp(-10 / 18), rel=0.05)
    order = [r.doc_id for r in mixed.limit(200).collect()]
    assert order != sorted(order) and mixed.columns == docs.columns


def test_models_learn_languages_and_toxic_words(spark):
    """The toxic word is invented for the test."""
    rng = random.Random(5)
    words = {"en": ["the", "thing", "with", "other"], "de": ["der", "schön", "und", "nicht"]}
    rows = [(i, " ".join([rng.choice(words[lang]) for _ in range(30)] + ["grubel"] * (i % 5 == 0)), lang, int(i % 5 == 0))
            for i in range(300) for lang in [["en", "de"][i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    seen, held = docs.where("doc_id < 200"), docs.where("doc_id >= 200")
    languages = language_id.predict_languages(held, language_id.train(seen)).join(held, "doc_id")
    assert languages.where("lang_pred = lang").count() >= 95
    scores = toxicity.score_toxicity(held, toxicity.train(seen, seen.select("doc_id", "toxic"))).join(held, "doc_id")
    assert scores.where("predicted = toxic").count() >= 95


def test_neighbours_equal_brute_force_and_skip_unusable_vectors(spark):
    rng = np.random.default_rng(2)
    good = [(i, [float(x) for x in rng.standard_normal(12)]) for i in range(300)] + [(i, [1.0] * 12) for i in range(300, 330)]
    odd = [(400, None), (401, [0.0] * 12), (402, [float("nan")] * 12), (403, [None] * 12), (404, [1.0]), (500, [float("inf")] * 12)]
    got = vector_search.nearest_vectors(spark.createDataFrame(good + odd, "vec_id long, embedding array<float>")).collect()
    ids, vectors = np.array([i for i, _ in good]), np.array([v for _, v in good], np.float32).astype(np.float64)
    for query in (0, 100, 200, 300):
        distance = np.linalg.norm(vectors - vectors[query], axis=1)
        want = [int(i) for i in np.lexsort((ids, distance)) if i != query][:10]
        assert [r.vec_id for r in sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])] == want
    assert {r.query_id for r in got} == {0, 100, 200, 300}


def test_empty_tables_give_empty_results(spark, nothing):
    model = queries.piece_model()
    for found in (line_dedup.drop_frequent_lines(nothing), exact_dedup.exact_duplicates(nothing), simhash.near_duplicates(nothing),
                  passage_dedup.remove_repeated_passages(nothing), sentence_pieces.encode_pieces(nothing, model),
                  token_counts.count_tokens(nothing, model), source_mixing.mix_sources(nothing),
                  language_id.predict_languages(nothing, language_id.train(nothing)),
                  toxicity.score_toxicity(nothing, toxicity.train(nothing, nothing.select("doc_id", "copy"))),
                  vector_search.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert found.count() == 0


def test_pipeline_handles_odd_rows_and_clashing_columns(spark, docs):
    import corpus_pipeline
    rows = docs.withColumn("lang_pred", F.lit("x"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, rows, "")
        assert found.columns == rows.columns
        rows = corpus_pipeline.saved(found, "stage")
    assert corpus_pipeline.token_ids(spark, rows, "").where("NOT restored").count() <= 3


@pytest.mark.parametrize("stage", ["without_exact_copies", "without_near_copies"])
def test_one_row_of_each_group_stays_when_rows_repeat_or_have_no_id(spark, stage):
    import corpus_pipeline
    # Made up: a document loaded twice, one with a copy under another id, and copies without id.
    a, b, c = (" ".join(f"{word}{i}" for i in range(40)) for word in ("red", "sea", "oak"))
    rows = [(1, a), (1, a), (2, b), (3, b), (None, b), (None, c), (None, c), (None, c)]
    found = getattr(corpus_pipeline, stage)(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, found.collect()), key=lambda row: row[1]) == [(None, c), (1, a), (2, b)]


def test_texts_without_letters_go_also_when_no_language_is_known(spark):
    import corpus_pipeline
    rows = [(1, "some words", None), (2, None, None), (3, "12 + 3", None), (4, "", None)]
    found = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert list(map(tuple, found.collect())) == [rows[0]]
