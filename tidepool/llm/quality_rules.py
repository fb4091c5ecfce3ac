"""Quality rules over whole documents, kept as a ledger of measurements and failure bits.

Every text is measured and every rule evaluated once. The ledger keeps the measurements and one
bit per failed rule. Policies name the rules that reject a document and read only those bits, so
a new policy version, or the question which documents a single rule costs, never reads a text again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words in a window that counts as repeated, a power of two

# Rule and when it fails. The place in the list is the rule's bit in stored ledgers: append only.
# Tables have up to one separator a word, so only more symbols than words count as many.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "many_symbols": "n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_letters": "100 * n_letters < 60 * word_chars",
}

# Rules that reject a document, by policy version. Published versions stay as they are.
POLICIES = {
    1: ("few_words", "repeated_windows"),
    2: tuple(RULES),
}
BASE, LATEST = 1, max(POLICIES)


def mask(rules: tuple[str, ...]) -> int:
    """The bits of ``rules``."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _covered(hashes: Column) -> Column:
    """Number of words in windows whose hash occurs more than once."""
    marked = F.sort_array(F.transform(hashes, lambda value, place: F.struct(value.alias("value"), place.alias("place"))))

    def again(rows: Column) -> Column:
        same = lambda row, other: F.coalesce(F.get(rows, other)["value"] == row["value"], F.lit(False))
        found = F.filter(rows, lambda row, i: same(row, i - 1) | same(row, i + 1))
        return F.sort_array(F.transform(found, lambda row: row["place"]))

    def total(places: Column) -> Column:
        # Each window adds the words up to the start of the next one, the last one all of its words.
        steps = F.transform(places, lambda place, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - place, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda sum_, step: sum_ + step)

    return _once(marked, lambda rows: _once(again(rows), total))


def repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that the text has more than once, the first one included.

    Windows are compared by 64-bit hashes within the text. A window's hash comes from those of its halves.
    """
    def windows(hashes: Column, step: int = 1) -> Column:
        if step == WINDOW:
            return F.slice(hashes, F.lit(1), F.size(hashes) - WINDOW + 1)
        joined = F.transform(hashes, lambda value, place: F.xxhash64(value, F.get(hashes, place + step)))
        return _once(joined, lambda longer: windows(longer, 2 * step))

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(_covered(found))

    found = _once(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: _once(windows(hashes), count))
    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("long")).otherwise(found)


def _measures(text: Column) -> Column:
    """All measurements of a text as one struct."""
    blank = f"[{BLANKS}]+"
    bare = F.btrim(text, F.lit(BLANKS))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, blank))
    lines = F.split(text, "\n")
    written = F.filter(lines, lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    size = lambda column: F.length(column).cast("long")
    return _once(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        size(F.array_join(w, "")).alias("word_chars"),
        (size(text) - size(F.regexp_replace(text, f"[{SYMBOLS}]+", F.lit("")))).alias("n_symbols"),
        size(F.regexp_replace(text, r"\P{L}+", F.lit(""))).alias("n_letters"),
        F.size(lines).cast("long").alias("n_lines"),
        _once(written, lambda l: F.size(l) - F.size(F.array_distinct(l))).cast("long").alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words")))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failures``, the bits of failed rules, of every row of ``docs``.

    Words lie between ASCII white space. Null and blank texts have no words and fail ``few_words``.
    Repeated rows, and rows without ``doc_id``, each get a row of their own; other columns are
    ignored; an empty table gives an empty ledger. Nothing is exchanged between tasks.
    """
    text = F.coalesce("text", F.lit(""))
    # A generator of one row: the optimizer does not copy its expression into every later use.
    measured = docs.select("doc_id", F.inline(F.array(_measures(text))))
    bits = [F.when(F.expr(failed), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, failed in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long"))


def failed(rules: tuple[str, ...]) -> Column:
    """Whether a row of a ledger fails any of ``rules``."""
    return F.col("failures").bitwiseAND(F.lit(mask(rules))) != 0


def apply_policy(ledger: DataFrame, version: int = LATEST) -> DataFrame:
    """The ledger with ``policy``, the version applied, and ``kept``: no rule of that version failed."""
    return ledger.withColumn("policy", F.lit(version)).withColumn("kept", ~failed(POLICIES[version]))


def ablations(ledger: DataFrame, version: int = LATEST) -> DataFrame:
    """``rule, n_docs, n_failed, n_alone`` for each rule of a policy.

    ``n_alone`` documents are rejected by that rule only: dropping it from the policy would keep
    them. Documents are first counted per combination of bits, of which there are few. An empty
    ledger gives zeros.
    """
    used = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[version])))
    counts = ledger.groupBy(used.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = POLICIES[version]
    sums = [F.coalesce(F.sum("n"), F.lit(0)).alias("n_docs")]
    for i, rule in enumerate(rules):
        bit = mask((rule,))
        sums += [F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.lit(bit)) != 0, F.col("n"))), F.lit(0)).alias(f"any_{i}"),
                 F.coalesce(F.sum(F.when(F.col("bits") == bit, F.col("n"))), F.lit(0)).alias(f"only_{i}")]
    rows = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col("n_docs"), F.col(f"any_{i}").alias("n_failed"),
                              F.col(f"only_{i}").alias("n_alone")) for i, rule in enumerate(rules)])
    return counts.agg(*sums).select(F.inline(rows))
