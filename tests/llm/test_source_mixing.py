"""Mixed sources against the number of copies computed in Python, and with clashing column names."""

import math
from collections import Counter

from pyspark.sql import functions as F

from tidepool.llm.source_mixing import mix_sources, repetition_rates, uniform


def poisson(mean, chance):
    """The smallest number whose cumulative Poisson chance exceeds ``chance``."""
    number, term = 0, math.exp(-mean)
    total = term
    while total <= chance:
        number += 1
        term *= mean / number
        total += term
    return number


def documents(spark):
    # Made-up documents: one source holds most rows, one has no name, one text is null and one row occurs twice.
    rows = [(i, "word " * (1 + i % 7), "hot" if i % 3 else None if i % 2 else "rare") for i in range(600)]
    return spark.createDataFrame(rows + [(600, None, "rare"), rows[5]], "doc_id long, text string, source string")


def test_every_document_has_its_number_of_copies(spark):
    docs = documents(spark)
    weights = {"hot": 1.0, "rare": 3.0}
    rates = {r["source"]: r["mean_copies"] for r in repetition_rates(docs, weights, 0.7, 1.0).collect()}
    sizes = Counter()
    for r in docs.collect():
        sizes[r["source"]] += len(r["text"] or "")
    for source in (None, "hot", "rare"):
        want = weights.get(source, 0.0) / 4.0 * sum(sizes.values()) / sizes[source]
        assert math.isclose(rates[source], want, rel_tol=1e-9, abs_tol=1e-12)
    want = Counter()
    for r in docs.withColumn("chance", uniform(17, F.col("doc_id"), F.col("text"))).collect():
        want[r["doc_id"]] += poisson(rates[r["source"]], r["chance"])
    got = Counter(r["doc_id"] for r in mix_sources(docs, weights).collect())
    assert got == +want


def test_clashing_column_names_are_kept(spark):
    names = ["_source", "_place", "_row", "_copies", "_copy", "_chances", "_drawn", "a.b", "copy"]
    docs = documents(spark)
    plain = mix_sources(docs).select("doc_id", "copy").collect()
    clashing = docs.select("*", *[F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in names])
    mixed = mix_sources(clashing)
    assert mixed.columns == ["doc_id", "text", "source", *names]
    rows = mixed.collect()
    assert sorted((r["doc_id"], r["copy"]) for r in rows) == sorted(map(tuple, plain))
    assert all(r[name] == f"{name}{r['doc_id']}" for r in rows for name in names[:-1])
