from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest

from runledger.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def brute_force(documents, queries, k: int) -> Counter:
    held = [(doc_id, Counter(terms(text))) for doc_id, text in documents if terms(text)]
    count, total = len(held), sum(sum(of.values()) for _, of in held)
    frequency = Counter(term for _, of in held for term in of)
    out = Counter()
    for item_id, text in queries:
        found = []
        for doc_id, of in held:
            m = 10 + 90 * sum(of.values()) * count // total
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * frequency[t] + 1))) * (10**9 * of[t] // (1000 * of[t] + 8 * m))
                for t in set(terms(text)) if t in of
            )
            if score > 0:
                found.append((-score, doc_id is None, doc_id or 0, doc_id))
        for rank, (score, _, _, doc_id) in enumerate(sorted(found, key=lambda f: f[:3])[:k]):
            out[item_id, rank + 1, doc_id, -score] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_benchmark_matches_equal_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{root}/{name}.parquet").select(key, "text").collect()]
    found = Counter(tuple(r) for r in lexical.benchmark_matches(spark, root).collect())
    assert found == brute_force(read("documents", "doc_id"), read("benchmark", "item_id"), 10)


def test_odd_documents_and_queries(spark, monkeypatch):
    """Made-up texts: null, empty, signs only, upper case, beyond ASCII, ties, repeated ids and one very long text."""
    monkeypatch.setattr(lexical, "QUERIES_AT_ONCE", 3)
    documents = [
        (1, "Red fox, red hen"), (2, "red"), (3, "red"), (3, "red"), (4, None), (5, ""), (6, "--- !!"), (None, "RED hen"),
        (7, "Äpfel äpfel x y"), (8, "hen " * 40_000 + "fox"), (9, "ÄPFEL RED_HEN"), *((n, "red fox") for n in range(20, 60)),
    ]
    queries = [(1, "red"), (2, "Fox! hen?"), (2, "Fox! hen?"), (3, None), (4, "???"), (5, "äpfel unknown"), (6, "y Red red"), (None, "hen")]
    rows = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "doc_id AS rank", "text AS query")
    asked = spark.createDataFrame(queries, "item_id long, text string").selectExpr("*", "item_id AS doc_id")
    found = Counter(tuple(r) for r in lexical.ranked_documents(rows.repartition(3), asked, 5).collect())
    assert found == brute_force(documents, queries, 5)


def test_empty_tables(spark):
    none, some = (spark.createDataFrame(rows, "doc_id long, item_id long, text string") for rows in ([], [(1, 1, "red")]))
    assert lexical.ranked_documents(none, some, 3).count() == 0
    assert lexical.ranked_documents(some, none, 3).count() == 0
