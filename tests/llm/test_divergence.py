import re
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from almanac.llm import divergence
from almanac.llm.divergence import count_terms, source_divergence
from tests.llm.support import edge_case_documents, random_text, with_conflicting_columns
from tests.support import LARGE_DATA_CONF, collect_sorted_rows, settings

SCHEMA = "lang string, source string, text string"


def brute_force(rows, min_docs, weight=1):
    """Yield the expected divergence rows by comparing all source pairs term by term.

    Term counts are multiplied by ``weight``.
    """
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    for lang, counts_by_source in term_counts.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_docs]

        def compute_smoothed_probs(counts):
            total = sum(weight * counts[term] + 2 for term in vocabulary)
            return [
                1 + 10**9 * (weight * counts[term] + 2) // total for term in vocabulary
            ]

        lang_probs = compute_smoothed_probs(sum(counts_by_source.values(), Counter()))
        for source, source_counts in counts_by_source.items():
            source_probs = compute_smoothed_probs(source_counts)
            pairs = {
                other: sum(
                    (p - q) ** 2 // (p + q)
                    for p, q in zip(
                        source_probs, compute_smoothed_probs(counts_by_source[other])
                    )
                )
                for other in counts_by_source.keys() - {source}
            }
            terms = {
                term: (p - q) ** 2 // (p + q)
                for term, p, q in zip(vocabulary, source_probs, lang_probs)
                if source_counts[term] and p > q
            }
            for part, values, limit in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(
                    values, key=lambda item: (-values[item], item.encode())
                )[:limit]
                yield from (
                    (lang, source, part, item, values[item], rank)
                    for rank, item in enumerate(ranked, 1)
                )


def make_synthetic_rows():
    """Build rows covering source skew, tied sources, sources with no terms, and languages with one source or no vocabulary."""
    rng = Random(0)
    return [
        *(
            (
                "xx",
                rng.choice(["hot"] * 4 + [*"abcdeé住😀"]),
                random_text(n, rng.randint(1, 40)),
            )
            for n in range(150)
        ),
        *(
            (lang, None, text)
            for _, text in edge_case_documents()
            for lang in (None, "xx")
        ),
        *(
            (None, tied_source, "É é Z z x1y [a]_b`c{d")
            for tied_source in ("￿", "😀", "")
            for _ in range(2)
        ),
        ("xx", "silent", "12 34"),
        ("alone", "only", "word " * 50),
        ("mute", "a", None),
        ("mute", "b", "once"),
    ]


@pytest.mark.parametrize(
    "sizes", [{}, {"block_sources": 3, "shard_postings": 100}], ids=["whole", "cut up"]
)
def test_edge_cases_match_brute_force_regardless_of_block_and_shard_size(spark, sizes):
    docs_df = with_conflicting_columns(
        spark.createDataFrame(make_synthetic_rows(), SCHEMA),
        "term",
        "n",
        "value",
        "block",
    )
    with settings(spark, LARGE_DATA_CONF if sizes else {}):
        assert collect_sorted_rows(
            source_divergence(docs_df, min_docs=3, **sizes)
        ) == sorted(brute_force(make_synthetic_rows(), 3))


def test_large_counts_do_not_lose_precision(spark, monkeypatch):
    monkeypatch.setattr(
        divergence,
        "count_terms",
        lambda docs_df: count_terms(docs_df).withColumn("n", F.col("n") * 10**12),
    )
    rows = [
        ("xx", "a", "one one one two"),
        ("xx", "b", "two three"),
        ("xx", "c", "one"),
    ]
    result_df = source_divergence(spark.createDataFrame(rows, SCHEMA), min_docs=1)
    assert collect_sorted_rows(result_df) == sorted(brute_force(rows, 1, weight=10**12))


def test_invalid_utf8_bytes_do_not_split_terms(spark):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.sql(
        "SELECT 'xx' AS lang, 's' AS source, string(X'41FF622063') AS text"
    )
    assert collect_sorted_rows(count_terms(docs_df), "term", "n", "n_docs") == [
        ("a�b", 1, 1),
        ("c", 1, 1),
    ]


def test_empty_input(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
