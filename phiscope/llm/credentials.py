"""Credential scan: fixed patterns, and formats learnt from the credentials that they find."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phiscope.llm.automata import Automaton
from phiscope.llm.frames import stored, table

_VALUE = "[A-Za-z0-9+/_.=-]+"
#: Kinds in the order in which spans with one start are listed. ``learned`` spans come from the automata.
KINDS = ["assign", "access", "hex", "learned"]
ASSIGN = re.compile(rf"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?({_VALUE})""")
ASSIGNED = 12
ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
HEX = re.compile("[0-9a-f]{16,}")
#: What the automata judge: long tokens.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}")
#: Ordinary words, too short for a candidate; each text gives the first one from its middle on.
WORD = re.compile("(?<![^ ])[A-Za-z]{5,11}(?![^ .,])")
#: Distinct labelled credentials per kind that an automaton is learnt from, those with the smallest hashes.
EXAMPLES = 1_000
#: Share of the labelled credentials that their own automaton may find too unlikely.
MISSED = 0.01
_FOUND = "base array<struct<start:int,kind:int,end:int,secret:string>>, tokens array<struct<start:int,end:int,token:string>>, word string"


def fixed_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind, end and secret of every fixed pattern's matches, in order."""
    out = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED]
    out += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    out += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(out)


def candidates(text: str, taken: list[tuple[int, int, int, str]]) -> list[tuple[int, int, str]]:
    """Tokens that could be credentials and do not touch a span found already; ``taken`` is in order."""
    out, i, reached = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while i < len(taken) and taken[i][0] < m.end():
            reached = max(reached, taken[i][2])
            i += 1
        if reached <= m.start():
            out.append((m.start(), m.end(), m[0]))
    return out


def some_word(text: str) -> str | None:
    found = WORD.search(text, len(text) // 2)
    return found[0] if found else None


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        base = [fixed_spans(text or "") for text in batch["text"]]
        tokens = [candidates(text or "", own) for text, own in zip(batch["text"], base)]
        words = [some_word(text or "") for text in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "base": base, "tokens": tokens, "word": words})


def learn_formats(labelled: DataFrame, examples: int = EXAMPLES) -> list[tuple[Automaton, float]]:
    """An automaton for each ``kind`` of ``secret``, with the likelihood that a credential must reach."""
    out = []
    distinct = stored(labelled.select("kind", "secret").distinct())
    for kind in range(len(KINDS) - 1):
        rows = distinct.where(F.col("kind") == kind).orderBy(F.xxhash64("secret"), "secret").limit(examples).collect()
        if rows:
            automaton = Automaton([r["secret"] for r in rows])
            reached = sorted(automaton.likelihood(r["secret"]) for r in rows)
            out.append((automaton, reached[int(MISSED * len(reached))]))
    return out


def learn_words(words: DataFrame, examples: int = EXAMPLES) -> Automaton:
    """An automaton for ordinary words, from those ``word`` with the smallest hashes."""
    rows = words.dropna().distinct().orderBy(F.xxhash64("word"), "word").limit(examples).collect()
    return Automaton([r["word"] for r in rows])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Credentials in ``docs`` (doc_id, text), a row for every document.

    Returns doc_id and ``spans``: start and end in code points (end excluded), ``kind``
    (a position in KINDS) and ``likelihood`` (learned spans only), ordered by start and
    kind. Fixed patterns are matched leftmost and without overlap per kind. Then every
    other long token is scored by automata learnt from the credentials found, and is a
    ``learned`` span if one of them finds it as likely as its own examples, and likelier
    than an automaton learnt from ordinary words does. A null text is empty. Without any credential to learn from, only fixed patterns count.
    """
    found = stored(docs.select("doc_id", "text").mapInPandas(_extract, f"doc_id long, {_FOUND}"))
    learnt = docs.sparkSession.sparkContext.broadcast(
        (learn_formats(found.select(F.inline("base"))), learn_words(found.select("word"))))

    @F.pandas_udf("array<double>")
    def judged(tokens: pd.Series) -> pd.Series:
        def best(token: str) -> float | None:
            formats, words = learnt.value
            reached = [x for x, least in ((a.likelihood(token), least) for a, least in formats) if x >= least]
            return max(reached) if reached and max(reached) > words.likelihood(token) else None

        return tokens.map(lambda own: [best(t) for t in own])

    likelihoods = F.when(F.size("tokens") > 0, judged(F.col("tokens.token")))
    learned = F.filter(F.transform("tokens", lambda t, i: F.struct(
        t["start"].alias("start"), F.lit(3).alias("kind"), t["end"].alias("end"),
        F.get("likelihoods", i).alias("likelihood"))), lambda s: s["likelihood"].isNotNull())
    fixed = F.transform("base", lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
        F.lit(None).cast("double").alias("likelihood")))
    return found.withColumn("likelihoods", likelihoods).select(
        "doc_id", F.array_sort(F.concat(fixed, learned)).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, digest and spans of the credentials in every document."""
    found = find_secrets(table(spark, base_dir, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    fixed = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(written(fixed), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
